"""Boilerplate lines: lines that stand on a large share of a site's pages.

Only built-in functions run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_TAGS = "p|div|br|li|ul|ol|tr|td|th|table|h[1-6]|nav|header|footer|article|section|title|head|body|html|pre"
PART_PAGES = 256
MOST_LARGE_SITES = 10_000
ENTITIES = {"&nbsp;": " ", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&copy;": "©", "&middot;": "·", "&amp;": "&"}


def host_of(url: F.Column) -> F.Column:
    """Lower-cased host of a URL, without port; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1)), F.lit(""))


def visible_lines(html: F.Column) -> F.Column:
    """Text of a page with each block element on lines of its own."""
    text = F.regexp_replace(html, r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z))", " ")
    text = F.replace(F.replace(text, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" "))
    text = F.regexp_replace(text, rf"(?i)</?+(?:{BLOCK_TAGS})\b[^<>]*+>", "\n")
    text = F.regexp_replace(text, r"<[^<>]*+>", "")
    for entity, letter in ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(letter))
    return text


def text_lines(text: F.Column) -> F.Column:
    """The lines of a text, trimmed, without empty ones."""
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.trim(line))
    return F.filter(lines, lambda line: line != "")


def drop_site_boilerplate(
    pages: DataFrame,
    id: str = "page_id",
    host: str = "host",
    text: str = "text",
    most_share: float = 0.05,
    least_pages: int = 3,
) -> DataFrame:
    """Drop the lines that stand on over ``most_share`` of their host's pages.

    A line counts once for each page. It must also stand on ``least_pages``
    pages, so that small sites keep their texts. Returns the id, the host, the
    cleaned ``text`` and ``dropped_lines``, how many were dropped. A null host
    is a site of its own, and a null text is an empty page.

    A host has at most (lines for each page) / ``most_share`` such lines, so
    they fit in one row per host. Large sites are cut into parts by page id, so
    that no task gets all pages of a site.
    """
    lined = pages.select(F.col(id).alias("id"), F.coalesce(F.col(host), F.lit("")).alias("site"), F.col(host).alias("host"), text_lines(F.col(text)).alias("lines"))
    marks = F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line)))
    held = lined.select("site", F.explode(marks).alias("line")).groupBy("site", "line").agg(F.count("*").alias("pages"))
    held = held.where(F.col("pages") >= least_pages)
    totals = lined.groupBy("site").agg(F.count("*").alias("all_pages"))
    boilerplate = (
        held.join(totals, "site")
        .where(F.col("pages") > most_share * F.col("all_pages"))
        .groupBy("site")
        .agg(F.collect_list("line").alias("boilerplate"))
    )
    known = F.coalesce("boilerplate", F.array().cast("array<bigint>"))
    repeated = F.array_intersect(F.transform("lines", lambda line: F.xxhash64(line)), known)
    # At most MOST_LARGE_SITES sites have this many pages, which bounds the broadcast.
    part_pages = max(PART_PAGES, pages.count() // MOST_LARGE_SITES)
    large = totals.where(F.col("all_pages") > part_pages).select(
        "site", F.ceil(F.col("all_pages") / part_pages).alias("parts")
    )
    parts = F.coalesce("parts", F.lit(1))
    dealt = lined.join(F.broadcast(large), "site", "left").withColumn("part", F.pmod(F.xxhash64("id"), parts))
    copied = boilerplate.join(F.broadcast(large), "site", "left").select(
        "site", "boilerplate", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part")
    )
    found = dealt.join(copied, ["site", "part"], "left").select("id", "host", "lines", repeated.alias("repeated"))
    kept = F.filter("lines", lambda line: ~F.array_contains("repeated", F.xxhash64(line)))
    cleaned = found.select("id", "host", "lines", kept.alias("kept"))
    return cleaned.select(
        F.col("id").alias(id),
        F.col("host").alias(host),
        F.array_join("kept", "\n").alias("text"),
        (F.size("lines") - F.size("kept")).alias("dropped_lines"),
    )
