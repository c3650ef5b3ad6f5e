"""Packing tokenised documents into training sequences of a fixed length.

Documents follow one another in the order of the table, and a dynamic program chooses
where to cut that stream: after a document for free, after a sentence at a small price,
elsewhere at a higher one, so that padding plus truncation cost least. A sequence whose
length is a power of two needs no padding. The best predecessor of a cut lies within one
window before it, so a monotone queue finds it in constant time.

Each task packs its own part of the table and holds a bounded stretch of it. A null or
empty text is a document with the closing token alone. Repeated rows are packed again.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from touchline.llm.batches import text_slices
from touchline.llm.tokens import word_tokenizer

WINDOW = 4096
CLOSING_ID = 2
SENTENCE_CUT = 8  # price of a cut after a sentence, in tokens of padding
INNER_CUT = 64  # price of a cut elsewhere
STRETCH = 1 << 18  # tokens planned at once
SLICE_BYTES = 8 << 20  # text added to the stretch at once


def plan_cuts(places: list[int], prices: list[int], window: int, last: bool) -> list[int]:
    """Where to end each sequence, among rising `places` at most a window apart, the first being the start.

    Minimises padding plus the prices of the cuts. Unless `last`, the plan may end at
    any place within a window of the final one, and what remains is for the next plan.
    """
    cost, back = [0], [0]
    number = {places[0]: 0}
    best: deque[int] = deque([0])  # places in reach, with rising cost[i] + places[i]
    powers = [window >> k for k in (1, 2, 3)]
    for j in range(1, len(places)):
        place = places[j]
        while place - places[best[0]] > window:
            best.popleft()
        chosen = best[0]
        least = cost[chosen] + places[chosen] + window - place
        for power in powers:
            i = number.get(place - power)
            if i is not None and cost[i] < least:
                chosen, least = i, cost[i]
        cost.append(least + prices[j])
        back.append(chosen)
        number[place] = j
        key = cost[j] + place
        while best and cost[best[-1]] + places[best[-1]] >= key:
            best.pop()
        best.append(j)
    end = len(places) - 1
    if not last:
        end = min((j for j in range(1, len(places)) if places[-1] - places[j] <= window), key=lambda j: (cost[j], -j))
    cuts = []
    while end:
        cuts.append(places[end])
        end = back[end]
    return cuts[::-1]


def split_tail(start: int, end: int, window: int) -> list[int]:
    """Cuts that turn the stream's last sequence into powers of two, if that costs less than padding it."""
    length = end - start
    if (length.bit_count() - 1) * INNER_CUT >= window - length:
        return [end]
    return [start := start + (1 << k) for k in range(length.bit_length() - 1, -1, -1) if length >> k & 1]


class Packer:
    """Plans one stream of documents stretch by stretch and lists the pieces of each sequence."""

    def __init__(self, sentence_ends: np.ndarray, window: int, first_sequence: int):
        self._ends, self._window, self._sequence = sentence_ends, window, first_sequence
        self._keys: list = []
        self._ids: list[np.ndarray] = []
        self._done = 0  # tokens of the first held document that are packed already

    def add(self, key: object, ids: np.ndarray) -> None:
        self._keys.append(key)
        self._ids.append(ids)

    def held(self) -> int:
        return sum(map(len, self._ids)) - self._done

    def pack(self, last: bool) -> Iterator[tuple]:
        """Pieces as (key, start, ids, tokens of the document, sequence, offset)."""
        if not self._ids:
            return
        flat, window = np.concatenate(self._ids), self._window
        stops = np.cumsum([len(x) for x in self._ids])
        prices = np.full(flat.size + 1, -1, np.int32)
        prices[1:][np.isin(flat, self._ends)] = SENTENCE_CUT
        prices[stops] = 0
        places = np.flatnonzero(prices[self._done + 1 :] >= 0) + self._done + 1
        before = np.concatenate(([self._done], places[:-1]))
        far = np.flatnonzero(places - before > window // 4)
        inner = [np.arange(a + window // 4, b, window // 4) for a, b in zip(before[far].tolist(), places[far].tolist(), strict=True)]
        places = np.sort(np.concatenate([[self._done], places, *inner])).astype(np.int64)
        paid = np.where(prices[places] < 0, INNER_CUT, prices[places])
        cuts = plan_cuts(places.tolist(), paid.tolist(), window, last)
        if last:
            start = cuts[-2] if len(cuts) > 1 else self._done
            cuts = cuts[:-1] + split_tail(start, cuts[-1], window)
        begins = np.array([self._done, *cuts[:-1]])
        edges = np.unique(np.concatenate((begins, stops[stops < cuts[-1]], [cuts[-1]])))
        document = np.searchsorted(stops, edges[:-1], side="right")
        sequence = np.searchsorted(begins, edges[:-1], side="right") - 1
        for a, b, d, s in zip(edges.tolist(), edges[1:].tolist(), document.tolist(), sequence.tolist(), strict=False):
            tokens = len(self._ids[d])
            yield self._keys[d], a - int(stops[d]) + tokens, flat[a:b], tokens, self._sequence + s, a - int(begins[s])
        self._sequence += len(cuts)
        gone = int(np.searchsorted(stops, cuts[-1], side="right"))
        self._done = cuts[-1] - (int(stops[gone - 1]) if gone else 0)
        self._keys, self._ids = self._keys[gone:], self._ids[gone:]


def pack_documents(
    rows: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", window: int = WINDOW, with_ids: bool = True
) -> DataFrame:
    """One row for each piece of a document in a sequence of at most `window` tokens (a power of two).

    Columns: `key`, `start` (the document's tokens before the piece), `length`, `ids_crc32`,
    `doc_tokens`, `sequence_id`, `offset` (within the sequence) and, unless left out, `ids`.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = rows.sparkSession.sparkContext.broadcast(file.read())
    kind = rows.schema[key].dataType.simpleString()
    names = [key, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"] + ["ids"] * with_ids

    def pieces(packer: Packer, keys: pa.DataType, last: bool) -> pa.RecordBatch:
        found = [(k, a, len(i), zlib.crc32(i.tobytes()), n, s, o, i) for k, a, i, n, s, o in packer.pack(last)]
        columns = list(zip(*found, strict=True)) or [()] * 8
        arrays = [pa.array(columns[0], keys), *(pa.array(c, pa.int64()) for c in columns[1:7])]
        if with_ids:
            arrays.append(pa.array([x.astype(np.int32) for x in columns[7]], pa.list_(pa.int32())))
        return pa.record_batch(arrays, names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition.value)
        packer = Packer(tokenizer.sentence_ends, window, TaskContext.get().partitionId() << 36)
        keys = pa.int64()
        for batch in text_slices(batches, text, SLICE_BYTES, max_rows=1 << 14):
            keys = batch.column(key).type
            for name, ids in zip(batch.column(key).to_pylist(), tokenizer.encode(batch.column(text)), strict=True):
                packer.add(name, np.append(ids, np.uint32(CLOSING_ID)))
            if packer.held() >= STRETCH:
                yield pieces(packer, keys, last=False)
            pa.default_memory_pool().release_unused()
        yield pieces(packer, keys, last=True)

    schema = f"`{key}` {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return rows.select(key, text).mapInArrow(run, schema + ", ids array<int>" * with_ids)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack every document, tokenised with the word-level vocabulary in the folder `TOKENIZER_DIR`."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pack_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=False)
