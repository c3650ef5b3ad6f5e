"""Where the warehouse keeps its tables, and how they are written and read.

Tables are Parquet folders under one warehouse root. The root lives in the
shared folder that the session names in `spark.checkpoint.dir`, so every
executor and a restarted application see the same tables.

Bronze is append-only. Each load writes its rows under a new `load_batch`
partition and then records the landings it handled in the load log. The log is
the commit point: readers see only batches the log names, so a load that stops
between the two writes leaves no visible rows, and its rerun handles the same
landings again.
"""

from __future__ import annotations

import hashlib
import io
import json
import re
import tempfile
import uuid
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from touchline.sources.schemas import PAYLOAD_FIELDS_SCHEMA

BRONZE_SCHEMA = StructType(
    [
        StructField("match_id", LongType()),
        StructField("utc_date", StringType()),
        StructField("matchday", IntegerType()),
        StructField("home_team_id", LongType()),
        StructField("away_team_id", LongType()),
        StructField("last_updated", StringType()),
        StructField("status", StringType()),
        StructField("file_league", StringType()),
        StructField("file_season", StringType()),
        StructField("loaded_at", TimestampType()),
        StructField("payload", StringType()),
    ]
)
BRONZE_COLUMNS = BRONZE_SCHEMA.fieldNames()

# Stored bronze also keeps the payload's modelled fields, parsed once as text, and
# which landing and which load each row came from.
BRONZE_STORED_SCHEMA = StructType(
    BRONZE_SCHEMA.fields
    + [
        StructField("fields", PAYLOAD_FIELDS_SCHEMA),
        StructField("landing_file", StringType()),
        StructField("landing_fetched_at", TimestampType()),
        StructField("load_batch", StringType()),
    ]
)

LOAD_LOG_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("n_inserted", LongType()),
        StructField("rejected", BooleanType()),
        StructField("load_batch", StringType()),
        StructField("logged_at", TimestampType()),
        StructField("n_records", LongType()),
        StructField("digest", StringType()),
    ]
)


LOAD_LOG_ARROW_SCHEMA = to_arrow_schema(LOAD_LOG_SCHEMA)

# Bumped whenever the stored layout changes, so old tables are never misread.
LAYOUT_VERSION = "v5"


def shared_root(spark: SparkSession) -> str:
    """The shared folder the session names in `spark.checkpoint.dir`.

    When it is unset, as in local tests, a fresh local folder is created and set as
    the checkpoint folder; on a cluster an unset folder is an error, since a
    machine-local folder would not be seen by the executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="touchline-")
        sc.setCheckpointDir(root)
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def written_step(rows: DataFrame, name: str) -> DataFrame:
    """Write one step of a longer job to a new folder below the shared folder and read it back.

    Unlike a checkpoint, it gives Spark the step's real size, which matters in loops of joins.
    """
    path = f"{shared_root(rows.sparkSession)}/touchline/steps/{name}-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def literal_rows(spark: SparkSession, rows: list[dict], schema: StructType | str) -> DataFrame:
    """A few rows as part of the query plan, so that no Python worker has to start for them."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
    values = F.from_json(F.lit(json.dumps(rows)), ArrayType(fields))
    return spark.range(0, 1, 1, 1).select(F.inline(values))


def dataset_key(source_dir: str) -> str:
    """A readable, collision-free folder name for the tables built from one source folder."""
    clean = source_dir.rstrip("/")
    tail = re.sub(r"[^A-Za-z0-9._-]", "_", clean.rsplit("/", 1)[-1]) or "root"
    digest = hashlib.sha1(clean.encode("utf-8")).hexdigest()[:10]
    return f"{tail}-{digest}"


def new_batch_id(load_time: datetime) -> str:
    """Unique, time-ordered id of one load."""
    return f"{load_time:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def now_utc() -> datetime:
    """The current instant, zone-aware, so that Spark stores it as the same instant."""
    return datetime.now(timezone.utc)


class Warehouse:
    """Tables of one warehouse, kept as Parquet folders under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str, name: str = "main") -> "Warehouse":
        """The warehouse built from the landed tables in `source_dir`."""
        return cls(spark, f"{shared_root(spark)}/touchline/{LAYOUT_VERSION}/{dataset_key(source_dir)}/{name}")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def _entries(self, path: str) -> list[str]:
        """Names of the visible files and folders in `path`; none if it does not exist."""
        fs, hpath = self._fs_path(path)
        if not fs.exists(hpath):
            return []
        return [n for n in (f.getPath().getName() for f in fs.listStatus(hpath)) if n[0] not in "._"]

    def folder_sizes(self, path: str) -> dict[str, int]:
        """The bytes in each visible folder of `path`."""
        fs, hpath = self._fs_path(path)
        sizes = {}
        for entry in fs.listStatus(hpath):
            if entry.isDirectory() and entry.getPath().getName()[0] not in "._":
                sizes[entry.getPath().getName()] = fs.getContentSummary(entry.getPath()).getLength()
        return sizes

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode("utf-8"))

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write one small file, which gets its name once it is whole."""
        fs, hpath = self._fs_path(path)
        folder, name = path.rsplit("/", 1)
        _, part = self._fs_path(f"{folder}/_{name}")
        out = fs.create(part)
        out.write(bytearray(content))
        out.close()
        if not fs.rename(part, hpath):
            raise RuntimeError(f"could not write {path}")

    def location(self, table: str) -> str:
        """Folder of the newest complete version of a replaced table, or of an appended table."""
        versions = self._entries(self.path(table) + "/versions")
        return f"{self.path(table)}/{max(versions)}" if versions else self.path(table)

    def exists(self, table: str) -> bool:
        """True once `table` holds committed data files or a complete version.

        Decided from the table's own files, since clusters may write no success marker.
        """
        return any(
            name == "versions" or "=" in name or name.startswith("part-") for name in self._entries(self.path(table))
        )

    def overwrite(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Replace `table` with the rows of `df`.

        The rows go to a folder of their own, which becomes the table once an empty file in
        `versions` names it. A DataFrame of the version before stays readable, and a stopped
        write changes nothing. Old versions are kept; delete them by age when nobody reads them.
        """
        version = new_batch_id(now_utc())
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.path(table)}/{version}")
        fs, marker = self._fs_path(f"{self.path(table)}/versions/{version}")
        fs.create(marker).close()

    def append(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(table))

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.location(table))

    def read_or_empty(self, table: str, schema: StructType | str) -> DataFrame:
        if self.exists(table):
            return self.read(table, schema)
        return literal_rows(self.spark, [], schema)

    # Bronze and its load log.

    def load_log(self) -> DataFrame:
        """One row per landing a load has handled: accepted with its insert count, or rejected."""
        return self.read_or_empty("load_log", LOAD_LOG_SCHEMA)

    def bronze_stored(self) -> DataFrame:
        """Committed bronze rows with their landing and load columns."""
        if not self.exists("bronze"):
            return literal_rows(self.spark, [], BRONZE_STORED_SCHEMA)
        committed = self.load_log().select("load_batch").distinct()
        rows = self.read("bronze", BRONZE_STORED_SCHEMA)
        return rows.join(committed, "load_batch", "left_semi").select(*BRONZE_STORED_SCHEMA.fieldNames())

    def bronze(self, with_fields: bool = False) -> DataFrame:
        """The bronze table: one row per stored match, keeping its first accepted payload.

        With `with_fields`, the parsed payload fields come along for the staging views.
        """
        return self.bronze_stored().select(*BRONZE_COLUMNS, *(["fields"] if with_fields else []))

    def stored_ids(self) -> DataFrame:
        return self.bronze_stored().select("match_id")

    def batch_ids(self, batches: list[str]) -> DataFrame:
        """The match ids of some committed batches; the other batches' files are not even listed."""
        folders = [f"{self.path('bronze')}/load_batch={batch}" for batch in batches]
        return self.spark.read.schema("match_id bigint").parquet(*folders)

    def write_batch(self, batch: str, rows: DataFrame) -> None:
        """Write the bronze rows of one new batch without listing the batches before it."""
        rows.drop("load_batch").write.parquet(f"{self.path('bronze')}/load_batch={batch}")

    def log_landing(self, entry: dict) -> None:
        """Add one landing to the load log, which commits its batch.

        The file is made here, since a Spark write would list all the log's files first.
        """
        content = io.BytesIO()
        pq.write_table(pa.Table.from_pylist([entry], LOAD_LOG_ARROW_SCHEMA), content)
        self.write_bytes(f"{self.path('load_log')}/part-{entry['load_batch']}.parquet", content.getvalue())


def literal_time(value: datetime):
    """A timestamp literal for a load time fixed on the driver; naive values are read as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value).cast("timestamp")
