"""Dropping a site's boilerplate: lines that stand on too many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HIDDEN = r"(?is)<(script|style|head)\b.*?</\1\s*>|<!--.*?-->"
_BREAKS = r"(?i)</?(?:p|div|br|hr|li|ul|ol|dl|dt|dd|h[1-6]|table|tr|td|th|nav|header|footer|main|article|section|aside|form|pre|blockquote)\b[^>]*>"


def visible_lines(html: Column) -> Column:
    """The non-blank lines of text that a reader of the page sees, trimmed and in order."""
    text = F.regexp_replace(F.regexp_replace(html, _HIDDEN, "\n"), _BREAKS, "\n")
    text = F.regexp_replace(text, r"<[^>]*>", "")
    return F.filter(F.transform(F.split(text, r"\R"), lambda line: F.trim(line)), lambda line: line != "")


def host(url: Column) -> Column:
    """The lower-cased host of an address; null if it has none."""
    found = F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(found != "", found)


def drop_boilerplate(pages: DataFrame, ratio: float = 0.3, least_pages: int = 3) -> DataFrame:
    """page_id, host, n_lines, n_removed and text (kept lines) of every row.

    `pages` needs columns page_id, url and html; others are ignored. A line is
    boilerplate when it stands on more than `ratio` of its host's pages and on at least
    `least_pages`. A page counts a line once, however often it repeats it. Pages without
    a host belong to no site and keep everything; null html has no lines. Repeated rows
    count as pages of their own.

    A host has at most its mean lines a page divided by `ratio` such lines, so its set of
    them stays small however many pages it has. Counts are merged before each shuffle.
    """
    lined = pages.select("page_id", host(F.col("url")).alias("host"), F.coalesce(visible_lines(F.col("html")), F.array().cast("array<string>")).alias("lines"))
    known = lined.where("host is not null")
    totals = known.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    hashed = F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line)))
    common = (
        known.select("host", F.explode(hashed).alias("line"))
        .groupBy("host", "line")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= least_pages)
        .join(totals, "host")
        .where(F.col("n") > ratio * F.col("pages"))
        .groupBy("host")
        .agg(F.collect_set("line").alias("common"))
    )
    kept = F.when(F.col("common").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda line: ~F.array_contains("common", F.xxhash64(line)))
    )
    return (
        lined.join(common, "host", "left")
        .withColumn("kept", kept)
        .select(
            "page_id",
            "host",
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size("kept")).cast("long").alias("n_removed"),
            F.array_join("kept", "\n").alias("text"),
        )
    )
