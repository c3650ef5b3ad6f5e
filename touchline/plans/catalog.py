"""Registering the warehouse's tables in the session catalog, so SQL can name them.

Published marts become external Parquet tables; bronze becomes a view whose SQL
text keeps only committed load batches, so each query lists the current files.
"""

from __future__ import annotations

from touchline.plans.marts import published_folders
from touchline.plans.store import Warehouse


def register_tables(warehouse: Warehouse, database: str = "touchline") -> list[str]:
    """Create the database if absent and register every published mart and bronze; return the names.

    Registering again after a publication points the tables at the published build.
    """
    spark = warehouse.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    folders = published_folders(warehouse)
    if warehouse.exists("bronze_copy"):
        folders["bronze_copy"] = warehouse.location("bronze_copy")
    names = []
    for table, folder in folders.items():
        name = f"`{database}`.`{table}`"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{folder}'")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(name)
        names.append(f"{database}.{table}")
    if warehouse.exists("bronze"):
        columns = ", ".join(f"`{c}`" for c in (
            "match_id", "utc_date", "matchday", "home_team_id", "away_team_id", "last_updated",
            "status", "file_league", "file_season", "loaded_at", "payload",
        ))
        spark.sql(
            f"CREATE OR REPLACE TEMP VIEW bronze AS SELECT {columns} FROM parquet.`{warehouse.path('bronze')}` "
            f"WHERE load_batch IN (SELECT load_batch FROM parquet.`{warehouse.path('load_log')}`)"
        )
        names.append("bronze")
    return names
