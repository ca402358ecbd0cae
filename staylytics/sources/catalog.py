"""Catalog of source files: links on stored catalog pages, parsed and resolved per city.

Pages are parsed with built-in regular-expression and array functions, one
page per row, so the work spreads over tasks like any other column
expression and nothing is fetched or collected on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Page regions whose anchors are not part of the visible catalog.
_HIDDEN = r"(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>"
_ANCHOR_TAG = r"(?is)<a\b[^>]*>"
_HAS_HREF = r"(?is)\shref\s*="
_HREF_DOUBLE = r"""(?is)\shref\s*=\s*"([^"]*)\""""
_HREF_SINGLE = r"""(?is)\shref\s*=\s*'([^']*)'"""
_FILE_TYPE = r"(\w*)\.csv"


def extract_links(pages: DataFrame, pattern: str | None = "csv") -> DataFrame:
    """(page_id, position, href) for each anchor with an href, in page order.

    Anchors inside comments, scripts and styles are skipped; ``position``
    counts the remaining anchors with an href, from 1.  Only links whose href
    contains ``pattern`` (case-sensitive) are returned; None keeps all.
    """
    visible = F.regexp_replace(F.col("html"), _HIDDEN, " ")
    tags = F.regexp_extract_all(visible, F.lit(_ANCHOR_TAG), 0)
    anchors = F.filter(tags, lambda t: t.rlike(_HAS_HREF))
    exploded = pages.select("page_id", F.posexplode(anchors).alias("pos", "tag"))
    href = F.when(F.col("tag").rlike(_HREF_DOUBLE), F.regexp_extract("tag", _HREF_DOUBLE, 1)).otherwise(
        F.regexp_extract("tag", _HREF_SINGLE, 1))
    links = exploded.select("page_id", (F.col("pos") + 1).cast("int").alias("position"),
                            href.alias("href"))
    if pattern is not None:
        links = links.where(F.col("href").contains(pattern))
    return links


def parse_urls(links: DataFrame) -> DataFrame:
    """Split links into country, state, city (parts 3-5 of '/') and file type.

    The type is the run of word characters right before the first '.csv';
    missing parts and types are null.
    """
    parts = F.split(F.col("href"), "/")

    def part(i: int):
        return F.nullif(F.get(parts, i), F.lit(""))

    return links.select(
        "page_id", "position", F.col("href").alias("link"),
        part(3).alias("country"), part(4).alias("state"), part(5).alias("city"),
        F.nullif(F.regexp_extract(F.col("href"), _FILE_TYPE, 1), F.lit("")).alias("type"))


def resolve_sources(parsed: DataFrame, types: tuple[str, str] = ("listings", "calendar")) -> DataFrame:
    """Per city: the first listings link and the first calendar link in page order."""
    wanted = parsed.where(F.col("city").isNotNull() & F.col("type").isin(*types))

    def first_of(t: str):
        return F.min(F.when(F.col("type") == t, F.struct("page_id", "position", "link")))["link"]

    return wanted.groupBy("city").agg(first_of(types[0]).alias(f"{types[0]}_url"),
                                      first_of(types[1]).alias(f"{types[1]}_url"))


def buildable_markets(resolved: DataFrame) -> DataFrame:
    """Cities with both a listings and a calendar source."""
    return resolved.where(F.col("listings_url").isNotNull() & F.col("calendar_url").isNotNull())


def pending_markets(resolved: DataFrame, built: DataFrame) -> DataFrame:
    """Buildable catalog cities that are not yet in ``built`` (a table with a city column)."""
    done = built.select("city").where(F.col("city").isNotNull()).distinct()
    return buildable_markets(resolved).select("city").join(done, "city", "left_anti")
