"""Text quality: base rules on document statistics, then gradient-boosted trees.

The trees learn the quality label from shares such as repeated words or symbols. On
those where more can only be worse, splits that would say otherwise are not allowed.
The fitted trees are flat numpy arrays, and all texts of a batch go down together.

Words are runs of anything but ASCII white space. Texts are read whole; a null text has
no words and fails the base rules like any text under `MIN_WORDS` words. Repeated rows
get the same verdict. Without rows of both labels the trees keep what the base rules keep.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.batches import WordHashes, code_points, letters_and_lower, map_texts, runs, texts_of
from touchline.llm.sampling import held_out, labelled_sample

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
# Labelled documents that the trees are fitted to.
TRAINING_DOCUMENTS = 10_000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# What the trees see, and whether more of it may only lower (-1) the score or do either (0).
FEATURES = {
    "words": 0, "word_length": 0, "symbol_share": -1, "duplicate_line_share": -1, "repeated_word_share": -1,
    "capital_share": 0, "mark_share": 0, "letter_share": 0,
}
_WHITE = " \t\n\v\f\r"
_IS_WHITE = np.isin(np.arange(128), [ord(c) for c in _WHITE])
_IS_SYMBOL = np.isin(np.arange(128), [ord(c) for c in "#*$%&|<>"])


def repeated_words(hashes: np.ndarray, text: np.ndarray, n_texts: int, window: int = WINDOW_WORDS) -> np.ndarray:
    """For each text, how many of its words lie in a window of words that occurs in it more than once."""
    size = hashes.size - window + 1
    if size <= 0:
        return np.zeros(n_texts, np.int64)
    code = text[:size].astype(np.uint64)
    for i in range(window):
        code = code * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + size]
    at = np.flatnonzero(text[:size] == text[window - 1 :])
    at = at[np.argsort(code[at], kind="stable")]
    equal = np.concatenate(([False], code[at][1:] == code[at][:-1], [False]))
    found = at[equal[1:] | equal[:-1]]
    edges = np.bincount(found, minlength=hashes.size + 1) - np.bincount(found + window, minlength=hashes.size + 1)
    return np.bincount(text, np.cumsum(edges)[:-1] > 0, n_texts).astype(np.int64)


def document_statistics(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each text its `COUNTS` and its `FEATURES`."""
    flat, bounds = code_points(texts)
    low = np.minimum(flat, 127)
    is_letter, lower = letters_and_lower(flat)
    starts, ends = runs(~_IS_WHITE[low])
    text = np.searchsorted(bounds, starts, side="right") - 1

    def within(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(mask)))[bounds])

    n_words = np.bincount(text, minlength=len(texts))
    chars = np.bincount(text, ends - starts, len(texts)).astype(np.int64)
    symbols, letters = within(_IS_SYMBOL[low]), within(is_letter)
    lines = [[line for line in x.split("\n") if line.strip(_WHITE)] for x in texts]
    n_lines = np.array([len(x) for x in lines], np.int64)
    duplicates = n_lines - np.array([len(set(x)) for x in lines], np.int64)
    repeated = repeated_words(WordHashes(flat).spans(starts, ends), text, len(texts))
    counts = np.column_stack((n_words, chars, symbols, duplicates, repeated)).astype(np.int64)
    words, size = np.maximum(n_words, 1), np.maximum(chars, 1)
    capitals = within(lower != flat) / np.maximum(letters, 1)
    shares = (np.log1p(n_words), chars / words, symbols / size, duplicates / np.maximum(n_lines, 1), repeated / words)
    return counts, np.column_stack((*shares, capitals, (chars - letters) / size, letters / size))


@dataclass
class Trees:
    """Complete binary trees, one row each: split feature and threshold of inner nodes, values of leaves."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Each row's log odds of being good."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(value.size.bit_length() - 1):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - feature.size]
        return total


def fit_trees(x: np.ndarray, y: np.ndarray, directions: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64) -> Trees:
    """Boost trees on the logistic loss; `directions` holds -1, 0 or 1 for each column."""
    share = np.clip(y.mean() if y.size else 1.0, 1e-3, 1 - 1e-3)
    model = Trees(float(np.log(share / (1 - share))), np.zeros((0, 2**depth - 1), int), np.zeros((0, 2**depth - 1)), np.zeros((0, 2**depth)))
    if not y.size or y.min() == y.max():
        return model
    n, width = x.shape
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)  # bin b holds what is at most edge b
    place = np.stack([np.searchsorted(edges[:, f], x[:, f], side="left") for f in range(width)], axis=1) + bins * np.arange(width)
    total = np.full(n, model.base)
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        feature, threshold = np.zeros(2**depth - 1, int), np.full(2**depth - 1, np.inf)
        node, low, high, value = np.zeros(n, int), np.full(1, -4.0), np.full(1, 4.0), np.zeros(1)
        for level in range(depth):
            slots = (node[:, None] * width * bins + place).ravel()
            shape = (2**level, width, bins)
            pull = np.bincount(slots, np.repeat(y - p, width), np.prod(shape)).reshape(shape).cumsum(axis=2)
            curve = np.bincount(slots, np.repeat(p * (1 - p), width), np.prod(shape)).reshape(shape).cumsum(axis=2)
            all_pull, all_curve = pull[:, :, -1:], curve[:, :, -1:]
            left = np.clip(pull / (curve + 1), low[:, None, None], high[:, None, None])
            right = np.clip((all_pull - pull) / (all_curve - curve + 1), low[:, None, None], high[:, None, None])
            gain = pull**2 / (curve + 1) + (all_pull - pull) ** 2 / (all_curve - curve + 1) - all_pull**2 / (all_curve + 1)
            gain[:, :, -1] = 0
            gain[(right - left) * directions[None, :, None] < 0] = 0
            best = gain.reshape(2**level, -1).argmax(axis=1)
            f, b = best // bins, best % bins
            nodes = np.arange(2**level)
            split = gain[nodes, f, b] > 1e-3
            at = 2**level - 1 + nodes
            feature[at], threshold[at] = f, np.where(split, edges[np.minimum(b, bins - 2), f], np.inf)
            own = np.clip((all_pull / (all_curve + 1))[:, 0, 0], low, high)
            one, two = np.where(split, left[nodes, f, b], own), np.where(split, right[nodes, f, b], own)
            way, middle = np.where(split, directions[f], 0), (one + two) / 2
            low = np.column_stack((np.where(way < 0, middle, low), np.where(way > 0, middle, low))).ravel()
            high = np.column_stack((np.where(way > 0, middle, high), np.where(way < 0, middle, high))).ravel()
            value = np.column_stack((one, two)).ravel()
            node = 2 * node + (x[np.arange(n), f[node]] > threshold[at][node])
        model.feature = np.vstack((model.feature, feature))
        model.threshold = np.vstack((model.threshold, threshold))
        model.value = np.vstack((model.value, rate * value))
        total += rate * value[node]
    return model


def fit_quality(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> Trees:
    """Fit the trees to a bounded sample of documents labelled 1 (good) or 0."""
    known = labels.where(F.col(label).isNotNull()).select(key, label, F.lit(1).alias("all_rows"))
    chosen = F.broadcast(labelled_sample(known, key, "all_rows", TRAINING_DOCUMENTS).select(key, label))
    sample = documents.select(key, text).join(chosen, key).dropDuplicates([key])

    def handle(batch: pa.RecordBatch) -> pa.RecordBatch:
        features = document_statistics(texts_of(batch, text))[1]
        return pa.record_batch({"y": batch.column(label).cast(pa.float64()), "x": pa.array(list(features), pa.list_(pa.float64()))})

    found = map_texts(sample.select(text, label), text, "y double, x array<double>", handle).orderBy("x", "y").toPandas()
    x = np.stack(found.x) if len(found) else np.zeros((0, len(FEATURES)))
    return fit_trees(x, found.y.to_numpy(float), np.array(list(FEATURES.values())))


def judge_quality(rows: DataFrame, model: Trees, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's `key`, its counts, `base_failed`, `score` (chance of being good) and `kept`."""
    kind = rows.schema[key].dataType.simpleString()

    def handle(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, features = document_statistics(texts_of(batch, text))
        failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEATED_PERCENT * counts[:, 0])
        score = 1 / (1 + np.exp(-model.score(features)))
        columns = {name: counts[:, i] for i, name in enumerate(COUNTS)}
        return pa.record_batch({key: batch.column(key), **columns, "base_failed": failed, "score": score, "kept": ~failed & (score >= 0.5)})

    counts = ", ".join(f"{name} long" for name in COUNTS)
    return map_texts(rows.select(key, text), text, f"`{key}` {kind}, {counts}, base_failed boolean, score double, kept boolean", handle)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every document, learning from the labelled ones outside the held-out fifth."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out()).select("doc_id", "quality")
    model = fit_quality(documents, labels)
    return judge_quality(documents, model)
