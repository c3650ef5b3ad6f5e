"""BPE encoding of a corpus through a table of its different words, and decoding by looking ids up.

Documents are split in blocks. Each block keeps a table of its different words, and each
document the places of its words there. The words of all blocks are dealt out by hash, so
that all uses of a word meet in one task, which encodes it once. Its ids go back to the
blocks and are joined to the documents by position. Every block writes a word once, so
even the commonest word makes no more rows than there are blocks.

This suits vocabularies in lower case that never join what white space parts. Their
decoded text is the ids' pieces, joined by spaces.

Texts are read whole. A null or empty text has no ids, and no ids give an empty text.
Repeated rows are encoded again, and keys may be null.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from touchline.llm.batches import text_slices
from touchline.llm.tokens import WordTokenizer, split_words, words_of

BLOCK_BYTES = 16 << 20  # text of a block; the more, the fewer tables hold the same word
BLOCK_ROWS = 1 << 14


def _packed(places: np.ndarray) -> bytes:
    """Compress whole numbers, all their first bytes before all their second ones."""
    return zstandard.ZstdCompressor(level=1).compress(places.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _blocks(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple]:
    """Blocks of a task's documents: number, rows, bounds and places of their words, different words, first word of each part.

    The words are in order of their part. As a word's part depends on the word alone, the same
    documents give the same block each time.
    """
    first = TaskContext.get().partitionId() << 32
    for block, batch in enumerate(text_slices(batches, "text", BLOCK_BYTES, BLOCK_ROWS), first):
        places, bounds, table = split_words(batch.column("text"))
        words = words_of(table)
        part = np.array([crc32(word.encode()) % parts for word in words])
        order = np.argsort(part, kind="stable")
        place = np.empty(len(words), np.int32)
        place[order] = np.arange(len(words))
        yield block, batch, bounds, place[places], [words[i] for i in order.tolist()], np.unique(part[order], return_index=True)


def _check_sum(words: list[str]) -> int:
    return crc32(" ".join(words).encode())


def document_blocks(rows: DataFrame, key: str, text: str, parts: int) -> DataFrame:
    """One row for each block of documents: their `keys`, the `bounds` of their words and the words' compressed `places`."""
    kind = rows.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, batch, bounds, places, words, _ in _blocks(batches, parts):
            keys = pa.ListArray.from_arrays([0, len(batch)], batch.column("key"))
            columns = {"block": [block], "check_sum": [_check_sum(words)], "keys": keys, "bounds": [bounds.astype(np.int32)]}
            yield from pa.table(columns | {"places": [_packed(places)]}).to_batches()

    named = rows.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return named.mapInArrow(run, f"block long, check_sum long, keys array<{kind}>, bounds array<int>, places binary")


def word_tables(rows: DataFrame, text: str, parts: int) -> DataFrame:
    """The table of different words of each block, in one row for each of `parts` shares of all words.

    A row has the joined `words` of one `part` and the place of the `first` in the block's table.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, _, _, words, (used, firsts) in _blocks(batches, parts):
            ends = [*firsts[1:].tolist(), len(words)]
            joined = [" ".join(words[a:b]) for a, b in zip(firsts.tolist(), ends, strict=True)]
            n = len(joined)
            yield pa.record_batch({"block": [block] * n, "check_sum": [_check_sum(words)] * n, "part": used, "first": firsts, "words": joined})

    return rows.select(F.col(text).alias("text")).mapInArrow(run, "block long, check_sum long, part long, first long, words string")


def encode_words(tables: DataFrame, tokenizer_file: str) -> DataFrame:
    """The `ids` of the words in each row of the blocks' tables, and the number of each word's ids as `sizes`."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = tables.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(definition.value)  # its words go with the task
        for batch in batches:
            encoded = [tokenizer.encode_words(words.split(" ")) for words in batch.column("words").to_pylist()]
            columns = {name: batch.column(name) for name in ("block", "check_sum", "first")}
            columns["ids"] = pa.array([ids.astype(np.int32) for ids, _ in encoded], pa.list_(pa.int32()))
            columns["sizes"] = pa.array([np.diff(bounds).astype(np.int32) for _, bounds in encoded], pa.list_(pa.int32()))
            yield pa.record_batch(columns)

    met = tables.repartition("part").sortWithinPartitions("part")
    return met.mapInArrow(run, "block long, check_sum long, first long, ids array<int>, sizes array<int>")


def encode_documents(rows: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's `key` and its token `ids`.

    Reads `rows` twice, which must find them in the same order each time, as in files or a
    checkpoint; otherwise the job fails.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    documents = document_blocks(rows, key, text, parts)
    words = encode_words(word_tables(rows, text, parts), tokenizer_file)

    def join(documents: pa.Table, words: pa.Table) -> pa.Table:
        words = words.sort_by("first")
        if documents["check_sum"].to_pylist() != words["check_sum"].unique().to_pylist():
            raise ValueError("the documents came in another order when read again: write them to a table first")
        sizes = pc.list_flatten(words["sizes"]).to_numpy()
        bounds = pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32())
        table = pa.ListArray.from_arrays(bounds, pc.list_flatten(words["ids"]).combine_chunks())
        found = table.take(pa.array(_unpacked(documents["places"][0].as_py())))
        bounds = found.offsets.take(documents["bounds"][0].values)
        return pa.table([documents["keys"][0].values, pa.ListArray.from_arrays(bounds, found.values)], [key, "ids"])

    grouped = documents.groupBy("block").cogroup(words.groupBy("block"))
    return grouped.applyInArrow(join, f"`{key}` {rows.schema[key].dataType.simpleString()}, ids array<int>")


def decode_ids(rows: DataFrame, tokenizer_file: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """All rows and columns with the `text` that their `ids` stand for; an id without a piece adds nothing."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    if tokenizer.decoder is not None:
        raise ValueError("this vocabulary joins its pieces in a way of its own")
    vocabulary = {number: piece for piece, number in tokenizer.get_vocab().items()}
    # A constant, so Spark reads the table of pieces once; a piece stands at the place of its id.
    pieces = F.from_json(F.lit(json.dumps([vocabulary.get(i) for i in range(max(vocabulary) + 1)])), "array<string>")
    found = F.transform(ids, lambda i: F.get(pieces, i))
    return rows.withColumn(text, F.coalesce(F.array_join(found, " "), F.lit("")))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's number of tokens, and digests of its ids and of the text they decode to.

    The word-level vocabulary lies in the folder `TOKENIZER_DIR`.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
    return decode_ids(encoded, path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
