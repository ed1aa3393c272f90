"""City lists from archived encyclopedia list pages.

For each country the collector tries a few guessed list-page titles and then
search hits, and takes the first list table that yields at least five
plausible city names. Tables are tokenized once; the column choice, the
filters and the first-table rule are Spark expressions and windows bounded
by one table or one country.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import file_slug, py_strip, python_title
from .extract import hrefs
from .pages import parse_pages

# Header words that mark the city column of a list table.
CITY_HEADER_WORDS = ["city", "name", "town"]

# Lower-cased substrings that mark a linked cell as not a city.
CITY_BLOCKLIST = [
    "census",
    "population",
    "metropolitan",
    "urban agglomeration",
    "state",
    "province",
    "territory",
    "district",
    "region",
    "wikipedia",
    "citation",
    "reference",
    "list of",
    "municipal corporation",
    "capital",
    "country",
]

# Article-link marker, and the namespace prefixes that are not articles.
ARTICLE_MARKER = "/wiki/"
NAMESPACE_MARKERS = ["File:", "Special:", "Category:", "Help:", "Wikipedia:", "Template:"]

# Guessed list-page titles in the order they are tried, then the search phrase.
GUESSED_TITLES = [
    "List_of_cities_in_{}_by_population",
    "List_of_cities_and_towns_in_{}",
    "List_of_largest_cities_in_{}",
    "List_of_cities_in_{}",
]
SEARCH_PHRASE = "list of cities in {} by population"

MIN_TABLE_CITIES = 5
MIN_NAME_LEN, MAX_NAME_LEN = 3, 39


def _contains_any(c: Column, words) -> Column:
    out = None
    for w in words:
        out = c.contains(w) if out is None else out | c.contains(w)
    return out


def city_candidates(city_pages: DataFrame) -> DataFrame:
    """page_id, table_pos, row_pos, city: the linked text of each list row's city cell."""
    parsed = parse_pages(city_pages.select("page_id", "html"), ["tables"])
    tables = parsed.select("page_id", F.explode("tables").alias("t")).select(
        "page_id", F.col("t.table_pos").alias("table_pos"), F.col("t.rows").alias("rows")
    )
    header = F.try_element_at("rows", F.lit(1))
    marked = F.filter(
        F.transform(header, lambda c, i: F.struct(i.alias("i"), F.lower(c["text"]).alias("t"))),
        lambda x: _contains_any(x["t"], CITY_HEADER_WORDS),
    )
    tables = tables.withColumn("city_col", F.try_element_at(marked, F.lit(1))["i"])
    rows = tables.select("page_id", "table_pos", "city_col", F.posexplode("rows").alias("row_pos", "cells"))
    rows = rows.filter((F.col("row_pos") >= 1) & (F.size("cells") >= 1))
    n = F.size("cells")
    chosen = (
        F.when(F.col("city_col").isNotNull() & (F.col("city_col") < n), F.try_element_at("cells", F.col("city_col") + 1))
        .when(n > 1, F.try_element_at("cells", F.lit(2)))
        .otherwise(F.try_element_at("cells", F.lit(1)))
    )
    out = rows.select("page_id", "table_pos", F.col("row_pos").cast("int").alias("row_pos"), chosen["link"].alias("city"))
    return out.filter(F.col("city").isNotNull() & (F.col("city") != ""))


def valid_city_names(candidates: DataFrame) -> DataFrame:
    """Keep plausible names: 3-39 characters, not all digits, no blocked word, first in its table."""
    name = F.col("city")
    ok = (
        F.length(name).between(MIN_NAME_LEN, MAX_NAME_LEN)
        & ~name.rlike(r"^\p{Nd}+$")
        & ~_contains_any(F.lower(name), CITY_BLOCKLIST)
    )
    kept = candidates.filter(ok)
    first = Window.partitionBy("page_id", "table_pos", "city").orderBy("row_pos")
    return kept.withColumn("_r", F.row_number().over(first)).filter("_r = 1").drop("_r")


def first_city_table(valid: DataFrame, city_pages: DataFrame) -> DataFrame:
    """Per country: the valid cities of its first table (by page_rank, table_pos) with >= 5 of them."""
    pages = city_pages.select("page_id", "country", "page_rank")
    v = valid.join(pages, "page_id")
    per_table = Window.partitionBy("page_id", "table_pos")
    v = v.withColumn("_n", F.count(F.lit(1)).over(per_table)).filter(F.col("_n") >= MIN_TABLE_CITIES)
    order = Window.partitionBy("country").orderBy("page_rank", "table_pos", "page_id")
    v = v.withColumn("_rank", F.dense_rank().over(order)).filter("_rank = 1")
    pos = Window.partitionBy("country").orderBy("row_pos")
    return v.select(
        "country", "page_id", "table_pos", F.row_number().over(pos).cast("int").alias("city_pos"), "city"
    )


def resolve_cities(city_pages: DataFrame, chosen: DataFrame) -> DataFrame:
    """country, city_pos, city for every country of the archive; the country itself when no table qualifies."""
    countries = city_pages.select("country").distinct()
    found = chosen.select("country", "city_pos", "city")
    with_cities = countries.join(found, "country", "left")
    return with_cities.select(
        "country",
        F.coalesce(F.col("city_pos"), F.lit(1)).cast("int").alias("city_pos"),
        F.coalesce(F.col("city"), F.col("country")).alias("city"),
    )


def city_page_titles(city_pages: DataFrame) -> DataFrame:
    """country, rank, title: the four guessed titles (ranks 0-3) and the search phrase (rank 4)."""
    countries = city_pages.select("country").distinct()
    c = F.replace(python_title(py_strip("country")), F.lit(" "), F.lit("_"))
    titles = [F.format_string(t.replace("{}", "%s"), c) for t in GUESSED_TITLES]
    titles.append(F.format_string(SEARCH_PHRASE.replace("{}", "%s"), F.col("country")))
    return countries.select("country", F.posexplode(F.array(*titles)).alias("rank", "title")).select(
        "country", F.col("rank").cast("int").alias("rank"), "title"
    )


def article_links(city_pages: DataFrame) -> DataFrame:
    """page_id, link_pos, href: article links of the page, namespace links left out, repeats kept."""
    parsed = parse_pages(city_pages.select("page_id", "html"), ["anchors"])

    def is_article(h: Column) -> Column:
        return h.contains(ARTICLE_MARKER) & ~_contains_any(h, NAMESPACE_MARKERS)

    kept = F.filter(hrefs(), is_article)
    return parsed.select("page_id", F.posexplode(kept).alias("_p", "href")).select(
        "page_id", (F.col("_p") + 1).cast("int").alias("link_pos"), "href"
    )


def city_slugs(resolved: DataFrame) -> DataFrame:
    return resolved.select("country", "city_pos", "city", file_slug("city").alias("slug"))
