"""Bounded samples of labelled rows for fitting classifiers, and tables written between steps."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.plans.store import shared_root

FOLDS = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth that no model learns from; false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS == 0, F.lit(False))


def labelled_sample(rows: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """About `per_label` rows of each label value, chosen by a hash of `key`, one row for each key.

    The choice depends on the keys alone, not on how the rows are partitioned. Rows
    with a null key or label are left out. `label` must have few distinct values.
    """
    known = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull())
    counts = known.groupBy(label).count().collect()
    ticket = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30))
    chosen = F.lit(False)
    for value, n in counts:
        chosen = chosen | ((F.col(label) == F.lit(value)) & (ticket < int((1 << 30) * min(1.0, per_label / n))))
    return known.where(chosen).dropDuplicates([key])


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write `rows` to a new folder under the cluster's shared folder and read them back.

    Cuts the lineage: a lost executor costs no recomputation of what lies before, and
    Spark plans what follows with the table's real size.
    """
    spark = rows.sparkSession
    path = f"{shared_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
