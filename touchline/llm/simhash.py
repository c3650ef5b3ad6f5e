"""SimHash fingerprints of texts, and near duplicates found by multi-index hashing.

A fingerprint has 64 bits; a bit is set if more than half of the text's word shingles
have it set in their hash. Two texts are near duplicates if their fingerprints differ
in few bits. Fingerprints are cut into segments: if two differ in at most r bits, some
segment differs in at most a few, so a table of segment values is asked for every value
within that small radius of each fingerprint's own, and each match is then checked over
all 64 bits. Equal fingerprints are merged first, so copies make no pairs.

Texts are read whole. A null or empty text, or one of white space, has fingerprint 0 and
is linked like any other. Repeated ids count as one document. A row without an id gets a
fingerprint and the component of the rows like it, or null if it has none.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.batches import map_texts, texts_of
from touchline.llm.components import connected_components
from touchline.llm.sampling import stored

SHINGLE_WORDS = 4
MAX_BITS = 4
# Three segments suit up to some hundred million different fingerprints, two beyond that.
SEGMENTS = 3
_SEED = 42


def shingle_hashes(text: str, shingle_words: int) -> list[int]:
    """XXH64 of every run of `shingle_words` words, repeats included; a shorter text is one run."""
    words = text.encode().lower().split()  # bytes: only A to Z change case, only ASCII white space separates
    if not words:
        return []
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, size: end + 1 + size))
    lasts = ends[min(shingle_words, len(words)) - 1 :]
    starts = [0, *(end + 1 for end in ends[: len(lasts) - 1])]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], _SEED) for a, b in zip(starts, lasts, strict=True)]


def fingerprints(texts: list[str], shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The texts' fingerprints as unsigned 64-bit numbers."""
    out = np.zeros(len(texts), np.uint64)
    for row, text in enumerate(texts):
        hashes = np.array(shingle_hashes(text, shingle_words), "<u8")
        if hashes.size:
            bits = np.zeros(64, np.int64)
            for at in range(0, hashes.size, 1 << 16):
                part = hashes[at : at + (1 << 16)]
                bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
            out[row] = np.packbits(2 * bits > hashes.size, bitorder="little").view("<u8")[0]
    return out


def with_fingerprints(rows: DataFrame, key: str, text: str, shingle_words: int) -> DataFrame:
    """Each row's id and fingerprint, as columns `id` and `bits` (a signed long)."""

    def handle(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch({"id": batch.column("id"), "bits": fingerprints(texts_of(batch, "text"), shingle_words).view(np.int64)})

    named = rows.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    return map_texts(named, "text", "id long, bits long", handle)


def _segments(n: int, max_bits: int) -> list[tuple[int, int, int]]:
    """Shift, width and radius of each segment: two fingerprints within `max_bits` agree within one radius."""
    low, extra = divmod(max_bits, n)
    edges = [64 * i // n for i in range(n + 1)]
    found = [(a, b - a, low if i <= extra else low - 1) for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False))]
    return [s for s in found if s[2] >= 0]


def _table_key(number: int, shift: int, width: int, flip: int = 0) -> Column:
    value = F.shiftrightunsigned("bits", shift).bitwiseAND(F.lit((1 << width) - 1))
    return value.bitwiseXOR(F.lit(flip)) + F.lit(number << 48)


def near_links(heads: DataFrame, max_bits: int, segments: int = SEGMENTS) -> DataFrame:
    """Links between different fingerprints within `max_bits`, as the `high` and `low` id of their rows.

    `heads` has one row for each fingerprint: `bits` and `id`.
    """
    own, ball = [], []
    for number, (shift, width, radius) in enumerate(_segments(segments, max_bits)):
        own.append(_table_key(number, shift, width))
        flips = [sum(1 << b for b in chosen) for r in range(radius + 1) for chosen in combinations(range(width), r)]
        ball += [_table_key(number, shift, width, flip) for flip in flips]
    table = heads.select(F.explode(F.array(*own)).alias("slot"), F.col("bits").alias("near"), F.col("id").alias("low"))
    asked = heads.select(F.explode(F.array(*ball)).alias("slot"), "bits", F.col("id").alias("high"))
    distance = F.bit_count(F.col("bits").bitwiseXOR(F.col("near")))
    return asked.join(table, "slot").where((F.col("bits") < F.col("near")) & (distance <= max_bits)).select("high", "low")


def near_duplicates(
    rows: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Each row's `id`, fingerprint `bits`, and `component_id`: the smallest id reachable over links, its own included."""
    marked = stored(with_fingerprints(rows, key, text, shingle_words), "fingerprints")
    heads = stored(marked.groupBy("bits").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "heads")
    components = connected_components(near_links(heads.where("id is not null"), max_bits))
    # An id that occurs with several texts joins their fingerprints.
    reached = heads.join(components.withColumnRenamed("node", "id"), "id", "left")
    moved = reached.where("copies > 1 or component is not null").select("bits", F.coalesce("component", "id").alias("component"))
    found = marked.join(stored(moved, "moved"), "bits", "left")
    return found.select("id", "bits", F.coalesce("component", "id").alias("component_id"))


def drop_near_duplicates(
    rows: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row of each group of near duplicates, the one with the smallest id, with all its columns.

    Rows without an id stay, since no group can name them.
    """
    found = near_duplicates(rows, key, text, shingle_words, max_bits)
    dropped = stored(found.where("component_id != id").select(F.col("id").alias(key)).distinct(), "dropped")
    kept = rows.join(dropped, key, "left_anti").select(rows.columns)
    unnamed = "row_without_id"
    while unnamed in rows.columns:
        unnamed += "_"
    kept = kept.withColumn(unnamed, F.when(F.col(key).isNull(), F.monotonically_increasing_id()))
    return kept.dropDuplicates([key, unnamed]).drop(unnamed)


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's `fingerprint` (16 hex digits) and the smallest document id of its group."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    digits = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return found.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), "component_id")
