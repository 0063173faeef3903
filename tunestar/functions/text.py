"""Text keys that ignore case, accents and spacing."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def folded_text(column: str | Column) -> Column:
    """Text in lower case, without accents or outer white space, inner white space as one space.

    Accents are the combining marks left by canonical decomposition, for which
    Spark has no function.  Apply this to distinct texts, which are few next to
    the rows that hold them.  Workers get the function by value.
    """
    def fold(texts: pd.Series) -> pd.Series:
        from unicodedata import category, normalize

        def plain(text: str) -> str:
            text = text.lower()
            if not text.isascii():
                text = "".join(c for c in normalize("NFD", text) if category(c)[0] != "M")
            return " ".join(text.split())

        return texts.map(plain, na_action="ignore")

    return F.pandas_udf(fold, "string")(column)
