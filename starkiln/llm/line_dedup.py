"""Removal of boilerplate lines by their frequency on their own site.

A navigation bar or footer stands on many of a site's pages, be it only those of
one section, while the same words on another site may be content. For every
site, the share of pages that contain a line is the number of its pages with
that line over all its pages. Lines whose share exceeds a ratio are dropped from
that site's pages.

Lines are compared without surrounding blanks, by a 64-bit hash. A line that
repeats inside one page counts once, and so does a line that repeats in copies
and near copies of one page: they are one page in both counts. Otherwise the
whole text of a page with many copies would pass for boilerplate. Empty lines
are never boilerplate. A line needs a minimum number of pages, so that sites of
one or two pages keep their text; on sites below `min_pages / max_ratio` pages
(2,000 by default) this minimum alone decides. Null sites form a site of their own; null texts stay null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkiln.llm.shingle_join import similar_documents
from starkiln.operators.lookup import lookup_join, max_broadcast_rows

MAX_RATIO = 0.002  # a large site has many sections, each with lines of its own
MIN_PAGES = 4


def _lines(text: str) -> Column:
    return F.split(F.col(text), "\n", -1)


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _copies(docs: DataFrame, text_col: str) -> DataFrame:
    """(page, original): near copies and the page they count as, both by the hashes of their texts."""
    groups = similar_documents(docs.select(F.xxhash64(text_col).alias("page"), F.col(text_col).alias("text")), "page", "text")
    return groups.filter(F.col("page") != F.col("component_id")).select("page", F.col("component_id").alias("original")).distinct()


def boilerplate_lines(
    docs: DataFrame, site_col: str = "source", text_col: str = "text", max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """(site, lines): the hashes of each site's boilerplate lines, sites without any left out.

    A site has at most (lines of an average page / max_ratio) of them, however
    many pages it holds.
    """
    filled = F.filter(_lines(text_col), lambda line: F.trim(line) != "")
    distinct = F.array_distinct(F.transform(filled, _key))
    # A row without lines keeps its page in the site's total (line is null there).
    entries = F.concat(F.array(F.lit(None).cast("bigint")), F.coalesce(distinct, F.array()))
    seen = docs.select(F.col(site_col).alias("site"), F.xxhash64(text_col).alias("page"), F.explode_outer(entries).alias("line")).distinct()
    seen = lookup_join(seen, _copies(docs, text_col).checkpoint(eager=True), "page", how="left")
    pages = seen.select("site", "line", F.coalesce("original", "page").alias("page")).distinct().groupBy("site", "line").agg(F.count(F.lit(1)).alias("pages"))
    frequent = pages.filter((F.col("pages") >= min_pages) | F.col("line").isNull())
    # The null entry of a site counts all its pages; it is joined back to the lines.
    frequent = frequent.checkpoint(eager=True)
    totals = frequent.filter(F.col("line").isNull()).select(F.col("site").alias("_site"), F.col("pages").alias("_total"))
    lines = frequent.filter(F.col("line").isNotNull())
    return (
        lookup_join(lines, totals, F.col("site").eqNullSafe(F.col("_site")))
        .filter(F.col("pages") > F.lit(max_ratio) * F.col("_total"))
        .groupBy("site")
        .agg(F.collect_list("line").alias("lines"))
    )


def drop_boilerplate(
    docs: DataFrame, site_col: str = "source", text_col: str = "text", max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """`docs` with boilerplate lines removed from the text, plus `dropped_lines` (int).

    A column of that name in `docs` is replaced.
    """
    docs = docs.drop("dropped_lines")
    found = boilerplate_lines(docs, site_col, text_col, max_ratio, min_pages).checkpoint(eager=True)
    # Inside a struct, the documents' columns can't clash with those of the join.
    pages = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("page"), F.col(site_col).alias("page_site"))
    # A row of `found` can hold many lines, so these are counted to decide on a broadcast.
    n_lines = found.agg(F.coalesce(F.sum(F.size("lines")), F.lit(0))).first()[0]
    joined = lookup_join(pages, found, F.col("page_site").eqNullSafe(F.col("site")), how="left", max_rows=None if n_lines <= max_broadcast_rows(found) else 0)
    lines = _lines(f"page.{text_col}")
    # A site can have thousands of such lines: they are searched once a page, not once a line.
    found_here = F.array_intersect(F.transform(lines, _key), F.col("lines"))
    kept = F.transform(F.array(found_here), lambda bad: F.filter(lines, lambda line: (F.trim(line) == "") | ~F.array_contains(bad, _key(line))))[0]
    marked = joined.select("page", F.when(F.col("lines").isNotNull(), kept).alias("kept"))
    text = F.when(F.col("kept").isNotNull(), F.array_join("kept", "\n")).otherwise(F.col(f"page.{text_col}"))
    return marked.select(
        *[text.alias(c) if c == text_col else F.col(f"page.`{c}`").alias(c) for c in docs.columns],
        F.when(F.col("kept").isNotNull(), F.size(lines) - F.size("kept")).otherwise(F.lit(0)).alias("dropped_lines"),
    )
