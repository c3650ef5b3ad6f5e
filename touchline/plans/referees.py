"""Referees who are probably listed under two ids.

Names at most two edits apart share what is left of both after deleting up to two characters.
Names are matched on these remainders, so only nearly equal names ever meet, however many
referees share a first name. A long name would have too many remainders; it is cut into thirds
instead, one of which two edits must leave whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2
SHORT_NAME = 40  # longest name matched on its remainders


def comparable_name(name: Column) -> Column:
    """Lower case, trimmed, with each run of white space as one space."""
    return F.btrim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))


def match_keys(name: str) -> Column:
    """Hashes that two names at most two edits apart have in common."""
    n = f"char_length({name})"
    remainders = f"""flatten(transform(sequence(1, {n} + 1), i -> transform(sequence(i, {n} + 1), j ->
        xxhash64(concat(left({name}, i - 1), substr({name}, i + 1, greatest(j - i - 1, 0)), substr({name}, j + 1))))))"""
    # Thirds lie at places that depend on the length, so a name also offers its text at the places
    # that names of up to two characters more or less have, moved by up to two characters.
    thirds = f"""flatten(flatten(transform(sequence({n} - 2, {n} + 2), l -> transform(sequence(0, 2), k -> transform(sequence(-2, 2), s ->
        xxhash64(l, k, substr({name}, greatest(l * k div 3 + 1 + s, 1), l * (k + 1) div 3 - l * k div 3)))))))"""
    short, long = f"if({n} <= {SHORT_NAME}, {remainders}, array())", f"if({n} >= {SHORT_NAME - 1}, {thirds}, array())"
    return F.expr(f"array_distinct(concat({short}, {long}))")


def near_names(names: DataFrame) -> DataFrame:
    """Pairs of `name`s of one `nationality` at most two edits apart, each name with itself included."""
    keyed = names.select("nationality", "name", F.explode(match_keys("name")).alias("key"))
    other = keyed.select("nationality", F.col("name").alias("other"), "key")
    pairs = keyed.join(other, ["nationality", "key"]).where("name < other").select("nationality", "name", "other").distinct()
    near = pairs.withColumn("distance", F.levenshtein("name", "other", MAX_EDITS)).where("distance >= 0")
    same = names.select("nationality", "name", F.col("name").alias("other"), F.lit(0).alias("distance"))
    return near.unionByName(same)


def referee_duplicates(bridge: DataFrame) -> DataFrame:
    """Pairs of referee ids with nearly equal names and one nationality, never in one match together."""
    listed = bridge.where(F.col("referee_id").isNotNull() & (comparable_name(F.col("referee_name")) != ""))
    people = listed.groupBy("referee_id").agg(
        F.min("referee_name").alias("referee_name"),
        F.count_distinct("match_id").alias("matches"),
    )
    names = listed.select("referee_id", comparable_name(F.col("referee_name")).alias("name")).distinct()
    nationalities = listed.select("referee_id", "nationality").where("nationality is not null").distinct()
    known = names.join(nationalities, "referee_id")
    near = near_names(known.select("nationality", "name").distinct())
    one = known.select("nationality", "name", "referee_id")
    two = known.select("nationality", F.col("name").alias("other"), F.col("referee_id").alias("other_id"))
    pairs = (
        near.join(one, ["nationality", "name"])
        .join(two, ["nationality", "other"])
        .where("referee_id != other_id")
        .groupBy(F.least("referee_id", "other_id").alias("referee_id"), F.greatest("referee_id", "other_id").alias("other_id"))
        .agg(F.min("distance").alias("distance"))
    )
    appearances = listed.select("match_id", "referee_id").distinct()
    others = appearances.select("match_id", F.col("referee_id").alias("other_id"))
    together = pairs.join(appearances, "referee_id").join(others, ["match_id", "other_id"], "left_semi")
    apart = pairs.join(together.select("referee_id", "other_id").distinct(), ["referee_id", "other_id"], "left_anti")
    other_people = people.toDF("other_id", "other_name", "other_matches")
    return apart.join(people, "referee_id").join(other_people, "other_id").select(
        "referee_id", "other_id", "referee_name", "other_name", "distance", "matches", "other_matches"
    )
