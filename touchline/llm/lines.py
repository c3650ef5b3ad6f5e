"""Boilerplate lines: lines that many pages of one site share.

For every site, the number of pages that contain a line is divided by the site's number
of pages; lines above a ratio are boilerplate and leave every page of that site, however
little is left of it. Copies and near copies of a page count as one page, so that an
article's own copies don't turn its lines into boilerplate. Pages that differ in hardly
anything but a few words of a long common frame are near copies too. A boilerplate line is
also on a least number of pages or, on sites with few pages, on two or more and most of them.

A short line, such as a heading of one word, comes up on many pages by itself, so it must be on
a larger share of them. Lines without a letter, such as a bracket in code, always stay.

Lines are compared without the white space around them, and blank lines always stay.
Pages with a null site or text stay as they are. Repeated rows are treated alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.sampling import stored
from touchline.llm.simhash import near_duplicates

BOILERPLATE_RATIO = 0.01
MIN_PAGES = 5
SHORT_LINE = 20  # characters below which the ratio of short lines holds
SHORT_LINE_RATIO = 0.1
_WHITE_SPACE = " \t\x0b\x0c\r"


def _line_hash(line: Column) -> Column:
    """Hash of a line without the white space around it; its last bit tells short lines."""
    bare = F.trim(line, F.lit(_WHITE_SPACE))
    return F.xxhash64(bare).bitwiseAND(F.lit(-2)).bitwiseOR((F.length(bare) < SHORT_LINE).cast("long"))


def boilerplate_lines(pages: DataFrame, site: str, text: str, ratio: float, min_pages: int) -> DataFrame:
    """Each `site` with the hashes of its boilerplate `lines`: at most the mean lines of a page divided by the ratio."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\p{L}"))
    hashes = F.array_distinct(F.transform(lines, _line_hash))
    known = pages.where(F.col(site).isNotNull() & F.col(text).isNotNull())
    different = known.select(F.col(site).alias("site"), F.xxhash64(text).alias("page"), hashes.alias("lines")).dropDuplicates(["site", "page"])
    alike = near_duplicates(known.select(F.xxhash64(text).alias("page"), F.col(text).alias("text")), "page")
    groups = alike.where("component_id != id").select(F.col("id").alias("page"), F.col("component_id").alias("group")).distinct()
    different = stored(different.join(groups, "page", "left").select("site", F.coalesce("group", "page").alias("group"), "lines"), "pages")
    totals = different.groupBy("site").agg(F.count_distinct("group").alias("pages"))
    each = different.select("site", "group", F.explode("lines").alias("line")).distinct()
    frequent = each.groupBy("site", "line").count().where(F.col("count") >= min(2, min_pages))
    enough = (F.col("count") >= min_pages) | (2 * F.col("count") > F.col("pages"))
    least = F.when(F.col("line").bitwiseAND(F.lit(1)) == 1, F.lit(max(ratio, SHORT_LINE_RATIO))).otherwise(F.lit(ratio))
    found = frequent.join(totals, "site").where(enough & (F.col("count") > least * F.col("pages")))
    return found.groupBy("site").agg(F.collect_list("line").alias("lines"))


def drop_boilerplate_lines(
    pages: DataFrame, site: str = "source", text: str = "text", ratio: float = BOILERPLATE_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """All pages and columns, with the site's boilerplate lines gone from `text`."""
    found = stored(boilerplate_lines(pages, site, text, ratio, min_pages), "boilerplate")
    own_site, own_lines = "boilerplate_site", "boilerplate_lines"
    while {own_site, own_lines} & set(pages.columns):
        own_site, own_lines = own_site + "_", own_lines + "_"
    joined = pages.join(found.toDF(own_site, own_lines), F.col(site) == F.col(own_site), "left")
    lines = F.split(text, "\n")
    # The site's list is looked through once for a page; a function's argument holds what the page has of it.
    common = F.array(F.array_intersect(F.transform(lines, _line_hash), own_lines))
    left = F.transform(common, lambda known: F.filter(lines, lambda line: ~F.array_contains(known, _line_hash(line))))
    changed = F.when(F.col(own_lines).isNotNull(), F.array_join(left[0], "\n")).otherwise(F.col(text))
    return joined.withColumn(text, changed).select(pages.columns)


def documents_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document, its text without the lines that many documents of its source share."""
    cleaned = drop_boilerplate_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cleaned.select("doc_id", "source", "text", F.length("text").cast("long").alias("n_chars"))
