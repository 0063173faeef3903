"""Find benchmark questions in a corpus, also with other numbers, names or units.

Texts become templates: every number, unit after a number, and name turns into a
placeholder of its kind. Names are capitalised words, common ones that begin a
sentence excepted. Hashes of template windows are joined with those of the
benchmark. Where the placeholders of a passage are filled consistently (one
benchmark value always stands for one value of the document), the passage is the
same question with other parameters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import join_small, new_work_dir, stored

NUMBER, UNIT, NAME = "\x01", "\x02", "\x03"
PLACEHOLDER = f"[{NUMBER}{UNIT}{NAME}]"
#: Everything but letters, digits and placeholders, as plain ranges, which match much faster than Unicode classes.
SEPARATORS = r"[\x00\x04-/:-@\[-`{-\u00A9\u00AB-\u00B4\u00B6-\u00B9\u00BB-\u00BF\u00D7\u00F7\u2000-\u206F\u3000-\u3004\u3008-\u3020\uFF01-\uFF0F]+"
UNITS = ("km m cm mm mi miles ft feet inch inches kg g mg lb lbs pounds oz l ml litres liters gallons s sec seconds min minutes "
         "h hours days weeks months years usd eur gbp dollars euros cents percent degrees mph kmh")

#: Words that are no names where they begin a sentence.
COMMON = ("The An In On At If Is Are Was Were Do Does Did Has Have Had Can Could Will Would Should May Must What Which Who Whom Whose When Where Why How "
          "This That These Those There Then It Its He She They We You His Her Their Our Your My And Or But So As By For From To Of With Without After Before "
          "While During Since Until Because Although Each Every All Some Any No Not One Two Three Four Five Many Much More Most Only Also Let Given Suppose "
          "Find Calculate Compute Determine Solve Show Prove Explain Consider Assume Choose Select Write "
          "Der Die Das Ein Eine Einen Im Am Auf Aus Bei Mit Nach Von Zu Und Oder Aber Wenn Wie Was Wer Wo Warum Wann Welche Welcher Welches Es Er Sie Wir Ihr Ist Sind Hat "
          "Le La Les Un Une Des Du De Et Ou Mais Si Dans Sur Sous Pour Par Avec Sans Il Elle Ils Elles Nous Vous Que Qui Quel Quelle Quels Quelles Comment Pourquoi Quand Combien "
          "El Los Las Una Unos Unas En Con Sin Por Para Pero Cuando Como Donde Es Son Si Se Su")
#: Items whose templates have fewer words of their own say too little to be matched with other values.
LEAST_WORDS = 3


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id",
               item_text_column: str = "text", window: int = 8, min_coverage: float = 0.5, min_consistent: float = 0.8) -> DataFrame:
    """Documents that contain a benchmark item: one row per document id and item.

    The values are those of the document's best passage: ``coverage`` is the share of
    the item's template windows found there, ``consistent`` the share of its
    placeholders that are filled consistently (1 without any), and ``changed`` tells
    whether a filled value differs from the benchmark's. Items shorter than ``window``
    words are matched as a whole. Null and empty texts and items match nothing. Rows
    without an id are left out.
    """
    folder = new_work_dir(docs, "leaks")
    text = F.col(item_text_column)
    items = benchmark.where(text.isNotNull()).dropDuplicates([item_column, item_text_column]).select(
        F.col(item_column).alias("item"), F.xxhash64(text).alias("version"), _tokens(_template(text)).alias("template"), _words(text).alias("words"),
        F.array(*(_tokens(_template(t, names)) for t, names in _spellings(text))).alias("spellings"))
    items = stored(items.where(F.size("template") > 0).withColumn("size", F.least(F.lit(window), F.size("template"))), folder, "items")
    spots = stored(items.select("item", "version", "size", F.explode("spellings").alias("spelling"))
                   .select("item", "version", F.posexplode(_windows("spelling", F.col("size"))).alias("at", "key")).distinct(), folder, "item-windows")
    totals = items.select("item", "version", (F.size("template") - F.col("size") + 1).alias("windows"))
    keys = stored(spots.select("key").distinct(), folder, "keys")

    texts = docs.where(F.col(id_column).isNotNull() & F.col(text_column).isNotNull()).select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    templates = texts.select(F.xxhash64("text").alias("body"), _tokens(_template(F.col("text"))).alias("template"))
    sizes = [row.size for row in items.select("size").distinct().collect()] or [window]
    found = [join_small(templates.select("body", F.posexplode(_windows("template", F.lit(size))).alias("place", "key")), keys, "key", "inner") for size in sizes]
    hits = stored(reduce(DataFrame.unionByName, found).distinct(), folder, "hits")

    passage = ["body", "item", "version"]
    covered = (hits.select("body", "key").distinct().join(spots, "key").groupBy(passage).agg(F.countDistinct("at").alias("n")).join(totals, ["item", "version"])
               .where(F.col("n") / F.col("windows") >= min_coverage))
    covered = stored(covered.select(*passage, "windows"), folder, "covered")
    matches = stored(hits.join(spots, "key").join(covered, passage).select(*passage, "windows", "at", "place", (F.col("place") - F.col("at")).alias("shift")),
                     folder, "matches")
    passages = stored(_passages(matches, passage, min_coverage), folder, "passages")

    bodies = stored(passages.select("body").distinct(), folder, "bodies")
    held = join_small(texts.withColumn("body", F.xxhash64("text")), bodies, "body", "inner")
    holders = stored(held.select("doc", "body").distinct(), folder, "holders")
    words = held.dropDuplicates(["body"]).select("body", _words(F.col("text")).alias("own"))
    passage = [*passage, "passage"]
    slots = (passages.select(*passage, F.explode("spots").alias("spot")).join(words, "body").join(items, ["item", "version"])
             .select(*passage, F.explode(F.arrays_zip(
                 F.slice("template", F.col("spot.at") + 1, F.col("size")).alias("kind"), F.slice("words", F.col("spot.at") + 1, F.col("size")).alias("asked"),
                 F.slice("own", F.col("spot.place") + 1, F.col("size")).alias("given"))).alias("slot"))
             .where(F.col("slot.kind").rlike(PLACEHOLDER))
             .select(*passage, F.lower("slot.asked").alias("asked"), F.lower("slot.given").alias("given")))
    filled = slots.groupBy(*passage, "asked").agg((F.min("given") == F.max("given")).alias("same"), F.max(F.col("given") != F.col("asked")).alias("other"))
    judged = filled.groupBy(passage).agg(F.avg(F.col("same").cast("int")).alias("consistent"), F.max("other").alias("changed"))
    telling = items.select("item", "version", (F.size(F.filter("template", lambda t: ~t.rlike(PLACEHOLDER))) >= LEAST_WORDS).alias("telling"))
    leaks = (passages.join(judged, passage, "left").join(telling, ["item", "version"])
             .select("body", "item", "telling", "coverage", F.coalesce("consistent", F.lit(1.0)).alias("consistent"), F.coalesce("changed", F.lit(False)).alias("changed"))
             .where((F.col("consistent") >= min_consistent) & (F.col("telling") | ~F.col("changed"))))
    best = F.max(F.struct("coverage", "consistent", (~F.col("changed")).alias("verbatim"))).alias("best")
    return (holders.join(leaks, "body").groupBy("doc", "item").agg(best)
            .select(F.col("doc").alias("doc_id"), F.col("item").alias("item_id"), "best.coverage", "best.consistent", (~F.col("best.verbatim")).alias("changed")))


def _passages(matches: DataFrame, text_and_item: list[str], min_coverage: float) -> DataFrame:
    """The passages of a text that may be an item, each with its matched windows.

    A copy without insertions has one shift between the places of text and item. With
    insertions it has several that are close together, or, if they are long, any. Each
    of the three readings gives passages; where a window was met more than once in one,
    the shift with the most windows counts.
    """
    shifts = matches.groupBy(*text_and_item, "windows", "shift").agg(F.countDistinct("at").alias("n"))
    ordered = Window.partitionBy(text_and_item).orderBy("shift")
    apart = F.col("shift") - F.lag("shift").over(ordered) > F.greatest(F.lit(1), F.col("windows") / 4)
    shifts = shifts.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn("near", F.sum("apart").over(ordered))
    readings = F.array(F.concat(F.lit("shift "), F.col("shift")), F.concat(F.lit("near "), F.col("near")), F.lit("all"))
    shifts = shifts.select(*text_and_item, "shift", "n", F.explode(readings).alias("passage"))
    return (matches.join(shifts, [*text_and_item, "shift"]).groupBy(*text_and_item, "windows", "passage", "at")
            .agg(F.max_by("place", F.struct("n", "shift")).alias("place"))
            .groupBy(*text_and_item, "windows", "passage").agg(F.collect_list(F.struct("at", "place")).alias("spots"))
            .withColumn("coverage", F.size("spots") / F.col("windows")).where(F.col("coverage") >= min_coverage))


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without those that contain a benchmark item, columns unchanged."""
    leaking = stored(find_leaks(docs, benchmark, id_column, text_column).select(F.col("doc_id").alias(id_column)).distinct(),
                     new_work_dir(docs, "leaking"), "ids")
    return join_small(docs, leaking, id_column, "left_anti")


def _template(text: Column, first_names: bool = True) -> Column:
    """The text with placeholders; each stands in for exactly one of its ``_words``, or for part of one."""
    text = F.regexp_replace(text, r" (?<=[\p{Ll},;] )\p{Lu}\p{L}+", f" {NAME}")
    if first_names:
        common = "|".join(COMMON.split())
        text = F.regexp_replace(text, rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}])(?!(?:{common})(?!\p{{L}}))\p{{Lu}}\p{{L}}+", NAME)
    text = F.regexp_replace(text, r"[0-9]+(?:[.,][0-9]+)*", NUMBER)
    units = "|".join(UNITS.split())
    return F.lower(F.regexp_replace(text, rf"{NUMBER}( ?)(?i:{units})(?![\p{{L}}\p{{N}}])", f"{NUMBER}$1{UNIT}"))


def _spellings(text: Column) -> list[tuple[Column, bool]]:
    """An item as written, inside a sentence, at the start of one, and in small letters."""
    capital = F.concat(F.upper(F.substring(text, 1, 1)), F.substring(text, F.lit(2), F.length(text)))
    return [(text, True), (text, False), (capital, True), (F.lower(text), True)]


def _words(text: Column) -> Column:
    """The words of a text; a number with separators or decimals is one."""
    return _tokens(F.regexp_replace(text, r"(?<=[0-9])[.,](?=[0-9])", NUMBER))


def _tokens(text: Column) -> Column:
    return F.array_remove(F.split(text, SEPARATORS), "")


def _windows(tokens: str, size: Column) -> Column:
    """Hashes of all runs of ``size`` words."""
    count = F.size(tokens) - size
    return F.transform(F.when(count >= 0, F.sequence(F.lit(1), count + 1)), lambda k: F.xxhash64(F.slice(F.col(tokens), k, size)))
