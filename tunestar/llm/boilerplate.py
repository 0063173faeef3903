"""Remove lines that are boilerplate of their site.

A line that stands on a large share of a site's pages is a menu, a notice or a
footer, however rare it is elsewhere. Counts are combined before they move, so
one site may hold any share of all pages. The lines above the share are few by
construction: at most the mean number of lines per page divided by the share.
Pages therefore meet them as one small map per site, and texts never move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import join_small, new_work_dir, stored, unused_name


def drop_boilerplate_lines(docs: DataFrame, site_column: str = "source", id_column: str = "doc_id", text_column: str = "text",
                           max_share: float = 0.01, min_pages: int = 5, count_column: str | None = None) -> DataFrame:
    """Drop each line found on more than ``max_share`` and at least ``min_pages`` of its site's pages.

    The page with the site's smallest id keeps the line, so that content which a
    site repeats on purpose, as copies of an article, survives once. Lines
    without a visible character stay. Pages without a site form one site. Null
    texts stay null. ``count_column`` adds the number of lines dropped per page.
    """
    folder = new_work_dir(docs, "boilerplate")
    site = F.when(F.col(site_column).isNull(), "-").otherwise(F.concat(F.lit("+"), F.col(site_column).cast("string")))
    pages = docs.select(site.alias("site"), F.col(id_column).alias("id"), _visible_lines(F.col(text_column)).alias("lines"))
    totals = pages.groupBy("site").agg(F.count("*").alias("pages"))
    frequent = (pages.select("site", "id", F.explode("lines").alias("line"))
                .groupBy("site", "line").agg(F.count("*").alias("n"), F.min("id").alias("first"))
                .where(F.col("n") >= min_pages).join(totals, "site").where(F.col("n") > max_share * F.col("pages"))
                .select("site", "line", "first"))
    by_site = stored(frequent.groupBy("site").agg(F.map_from_entries(F.collect_list(F.struct("line", "first"))).alias("boilerplate")),
                     folder, "by-site")

    site_name, map_name, kept_name = (unused_name(docs, name) for name in ("site", "boilerplate", "kept_lines"))
    known = by_site.select(F.col("site").alias(site_name), F.col("boilerplate").alias(map_name))
    joined = join_small(docs.withColumn(site_name, site), known, site_name, "left")
    first = lambda line: F.element_at(F.col(map_name), F.xxhash64(line))
    lines = F.split(F.col(text_column), "\n", -1)
    stays = lambda line: ~F.coalesce(first(line) != F.col(id_column), F.lit(False))
    text = F.when(F.col(map_name).isNull(), F.col(text_column)).otherwise(F.array_join(F.col(kept_name), "\n"))
    out = joined.withColumn(kept_name, F.when(F.col(map_name).isNotNull(), F.filter(lines, stays)))
    columns = [text.alias(c) if c == text_column else F.col(c) for c in docs.columns if c != count_column]
    if count_column:
        columns.append(F.when(F.col(kept_name).isNull(), 0).otherwise(F.size(lines) - F.size(kept_name)).cast("long").alias(count_column))
    return out.select(*columns)


def _visible_lines(text: Column) -> Column:
    """Hashes of a page's distinct lines that hold a visible character."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x00-\x20]"))
    return F.array_distinct(F.transform(lines, lambda line: F.xxhash64(line)))
