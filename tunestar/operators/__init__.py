"""Reusable DataFrame operators.  They take column names and keys as
arguments, so they work on any table; only ``plans`` knows the music schema."""
