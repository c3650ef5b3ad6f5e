"""Writing bronze back out as JSON envelopes, one per league and season."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Only the ids are kept. As variants they come from one pass over the file; for text fields Spark
# goes back to the file for each value and reads it several times over.
ENVELOPE_READ_SCHEMA = "matches array<struct<id variant>>, file_league string, file_season string"


def export_match_files(bronze: DataFrame, available: DataFrame, out_dir: str) -> None:
    """Write one `{"matches": [...]}` document per league and season, and the availability manifest.

    A document is written line by line from the stored payloads, in order of match id, so
    a season of any size passes through its task as a stream and keeps every field as
    landed. Earlier exports under `out_dir` are replaced.
    """
    partition = ["file_league", "file_season"]
    by_id = Window.partitionBy(*partition).orderBy("match_id")
    opening = F.when(F.row_number().over(by_id) == 1, F.lit('{"matches": [\n')).otherwise(F.lit(""))
    closing = F.when(F.lead(F.lit(1)).over(by_id).isNull(), F.lit("\n]}")).otherwise(F.lit(","))
    lines = bronze.select(*partition, F.concat(opening, "payload", closing).alias("value"))
    lines.write.mode("overwrite").partitionBy(*partition).text(f"{out_dir}/matches")
    manifest = available.agg(
        F.to_json(F.map_from_entries(F.collect_list(F.struct("league_code", "seasons")))).alias("value")
    )
    manifest.coalesce(1).write.mode("overwrite").text(f"{out_dir}/available_seasons.json")


def read_exported_envelopes(spark, out_dir: str) -> DataFrame:
    """The exported envelopes read back: file_league, file_season, n_matches, n_distinct_ids."""
    envelopes = spark.read.schema(ENVELOPE_READ_SCHEMA).option("multiLine", True).json(f"{out_dir}/matches")
    elements = envelopes.select(
        "file_league",
        "file_season",
        F.explode("matches.id").alias("id"),
    )
    return elements.groupBy("file_league", "file_season").agg(
        F.count(F.lit(1)).alias("n_matches"),
        F.count_distinct(F.col("id").cast("string")).alias("n_distinct_ids"),
    )
