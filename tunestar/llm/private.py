"""Find and remove personal data, and words that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.
Corpus statistics then tell which ordinary words disclose such a value: if a word
that keeps standing near one value hardly occurs elsewhere, reading the word is
as good as reading the value. In terms of information, the pointwise mutual
information of word and value comes close to the information in the value
itself, and what remains uncertain is ``-log2 p(value | word)`` bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import join_small, new_work_dir, stored, unused_name

#: Patterns read each run of characters once, so that long runs cost linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = r"\p{L}[\p{L}\p{N}_-]{2,}"
TERM_EDGE = r"[\p{L}\p{N}_-]"
REMOVED, GENERALISED = "removed", "general"


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_contexts: int = 3,
                  max_uncertainty: float = 1.0, nearby: int = 60) -> DataFrame:
    """``docs`` with the array ``spans`` of ``kind, start, end`` (code points, end exclusive).

    Kinds are those of ``PATTERNS``, ``removed`` for words that identify a value
    with at most half of ``max_uncertainty`` bits left open, and ``general`` for
    words that leave at most ``max_uncertainty`` bits. Only words seen near a value,
    that is within ``nearby`` characters, in ``min_contexts`` different surroundings
    count, so copies of one passage are no evidence. Null and empty texts have no spans.
    A column ``spans`` of ``docs`` is replaced.
    """
    folder = new_work_dir(docs, "personal-data")
    texts = docs.select(F.col(text_column).alias("text"))
    terms = stored(_disclosing_terms(texts, min_contexts, max_uncertainty, nearby, folder), folder, "terms")
    spans = F.concat(*(_valid_spans(F.col(text_column), kind) for kind in PATTERNS))
    if terms.isEmpty():
        return docs.select(*[c for c in docs.columns if c != "spans"], spans.alias("spans"))

    holders = (join_small(texts.select(F.xxhash64("text").alias("body"), F.explode(_words(F.col("text"))).alias("term")), terms, "term", "inner")
               .groupBy("body").agg(F.sort_array(F.collect_set(F.struct("term", "kind"))).alias("terms")))
    body, found = unused_name(docs, "body"), unused_name(docs, "terms")
    holders = stored(holders.select(F.col("body").alias(body), F.col("terms").alias(found)), folder, "holders")
    joined = join_small(docs.withColumn(body, F.xxhash64(text_column)), holders, body, "left")
    more = F.flatten(F.transform(F.col(found), lambda t: _spans(
        F.col(text_column), F.concat(F.lit(f"(?iu)(?<!{TERM_EDGE})"), t["term"], F.lit(f"(?!{TERM_EDGE})")), t["kind"])))
    return joined.select(*[c for c in docs.columns if c != "spans"], F.when(F.col(found).isNull(), spans).otherwise(F.concat(spans, more)).alias("spans"))


def sanitised_text(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    step = lambda done, s: F.when(s["start"] < done["at"], F.struct(F.greatest(done["at"], s["end"]).alias("at"), done["out"].alias("out"))).otherwise(
        F.struct(s["end"].alias("at"), F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]),
                                                F.when(s["kind"] == REMOVED, "").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))).alias("out")))
    return F.aggregate(ordered, start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _spans(text: Column, pattern: Column, kind: Column) -> Column:
    """Spans of all matches, with the matched text: the pieces between matches give their places."""
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,match:string>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("found"))

    def step(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.length(pair["before"])
        end = begin + F.length(pair["match"])
        span = F.struct(kind.alias("kind"), begin.alias("start"), end.alias("end"), pair["match"].alias("match"))
        return F.struct(F.coalesce(end, begin).alias("at"), F.when(pair["match"].isNull(), done["found"]).otherwise(F.concat(done["found"], F.array(span))).alias("found"))

    return F.aggregate(pairs, start, step, lambda done: done["found"])


def _valid_spans(text: Column, kind: str) -> Column:
    possible = {"email": text.contains("@"), "phone": text.contains("+")}.get(kind, text.rlike("[0-9][ .-]?[0-9]"))
    if kind == "ip":
        possible = text.rlike(r"[0-9]\.[0-9]")
    spans = F.filter(_spans(text, F.lit(PATTERNS[kind]), F.lit(kind)), lambda s: _valid(kind, s["match"]))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,match:string>>")
    return F.when(possible, spans).otherwise(none)


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        parts = F.transform(F.split(match, r"\."), lambda part: F.regexp_replace(part, "^0+", ""))
        return F.forall(parts, lambda part: (F.length(part) < 3) | ((F.length(part) == 3) & (part <= "255")))
    if kind == "card":
        def add(total: Column, place: Column) -> Column:
            digit = F.substring(digits, -place, F.lit(1)).cast("int")
            doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
            return total + F.when(place % 2 == 0, doubled).otherwise(digit)
        checksum = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)
        return F.when(F.length(digits).between(16, 19), checksum % 10 == 0).otherwise(False)
    return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0))


def _disclosing_terms(texts: DataFrame, min_contexts: int, max_uncertainty: float, nearby: int, folder: str) -> DataFrame:
    """``term, kind`` of words whose sight nearly identifies a protected value.

    A use of a word near several mentions of a value counts once, at the first.
    """
    spans = F.concat(*(_valid_spans(F.col("text"), kind) for kind in PATTERNS))
    found = texts.select("text", spans.alias("spans")).where(F.size("spans") > 0).select("text", F.explode("spans").alias("s"))
    before = F.substring(F.col("text"), F.greatest(F.col("s.start") - nearby, F.lit(0)) + 1, F.least(F.col("s.start"), F.lit(nearby)))
    after = F.substring(F.col("text"), F.col("s.end") + 1, F.lit(nearby))
    found = found.select(F.xxhash64("text").alias("body"), F.xxhash64(F.lower("s.match")).alias("value"), F.col("s.start").alias("start"), F.col("s.end").alias("end"),
                         F.regexp_replace(before, r"^\S*\s", " ").alias("before"), F.regexp_replace(after, r"\s\S*$", " ").alias("after"))
    words = lambda side, place: F.transform(_spans(F.col(side), F.lit(TERM), F.lit("")), lambda w: F.struct(
        F.lower(w["match"]).alias("term"), (w["start"] + place).alias("at")))
    near = found.select("body", "value", "start", F.xxhash64("before", "after").alias("context"), F.explode(F.concat(
        words("before", F.col("start") - F.length("before")), words("after", F.col("end")))).alias("w")).select("body", "value", "start", "context", "w.term", "w.at")
    mentions = near.groupBy("term", "value", "body", "at", "start").agg(F.count("*").alias("n"), F.min("context").alias("context"))
    first = F.row_number().over(Window.partitionBy("term", "value", "body", "at").orderBy("start")) == 1
    pairs = stored(mentions.withColumn("n", F.when(first, F.col("n")).otherwise(0)).groupBy("term", "value", "context").agg(F.sum("n").alias("n"))
                   .groupBy("term", "value").agg(F.sum("n").alias("together"), F.count("*").alias("contexts")).where(F.col("contexts") >= min_contexts), folder, "pairs")
    if pairs.isEmpty():
        return pairs.select("term", F.lit(REMOVED).alias("kind"))
    candidates = stored(pairs.select("term").distinct(), folder, "candidates")
    totals = join_small(texts.select(F.explode(_words(F.col("text"))).alias("term")), candidates, "term", "inner").groupBy("term").agg(F.count("*").alias("n"))
    open_bits = F.greatest(-F.log2(F.col("together") / F.col("n")), F.lit(0.0))
    return (pairs.join(totals, "term").groupBy("term").agg(F.min(open_bits).alias("bits")).where(F.col("bits") <= max_uncertainty)
            .select("term", F.when(F.col("bits") <= max_uncertainty / 2, REMOVED).otherwise(GENERALISED).alias("kind")))
