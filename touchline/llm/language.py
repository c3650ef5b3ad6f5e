"""Language identification by nearest centroid over TF-IDF vectors of character n-grams.

A text becomes a vector of its letter pairs and triples (word ends count as letters),
weighted by inverse document frequency and scaled to length 1. Each language has
several centroids, found by spherical k-means, and a text gets the language of the
centroid with the highest cosine. A text much farther from its centroid than the
training texts are is marked as rejected: it is written in none of the known languages.

Every text is read whole. A null text, or one without a letter, is `und` with score 0
and counts as rejected. Repeated rows get the same answer, a tie the language that sorts
first. Without labelled rows every text is `und`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.batches import code_points, is_mark, letters_and_lower, map_texts, text_slices, texts_of
from touchline.llm.sampling import held_out, labelled_sample

UNDETERMINED = "und"

# Labelled documents of each language that the centroids are fitted to.
TRAINING_DOCUMENTS = 600
CENTROIDS = 4
# A text is rejected below this share of the lowest cosine common among its centroid's training texts.
REJECTION_SHARE = 0.25

DIMENSIONS = 1 << 13

# Text bytes and texts counted at once: each text takes a whole row of counts, however short it is.
COUNTED_BYTES = 1 << 20
COUNTED_TEXTS = 128


def count_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A row of hashed n-gram counts for each text, and each text's number of letters."""
    flat, bounds = code_points(texts)
    is_letter, lower = letters_and_lower(flat)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    kept = is_letter | np.concatenate(([False], is_letter[:-1]))  # letters, and one gap after each word
    symbols, text = np.where(is_letter, lower, 0)[kept].astype(np.uint32), text[kept]
    counts = np.zeros(len(texts) * DIMENSIONS, np.float32)
    code = symbols * np.uint32(0x9E3779B1)
    for n in (1, 2):
        code = code[:-1] * np.uint32(0x85EBCA6B) + symbols[n:] * np.uint32(0xC2B2AE35)
        within = text[n:] == text[:-n]
        slots = text[n:] * DIMENSIONS + ((code ^ (code >> np.uint32(15))) * np.uint32(0x27D4EB2F) >> np.uint32(19))
        counts += np.bincount(slots[within], minlength=counts.size)
    letters = np.bincount(text, (symbols != 0) & ~is_mark(symbols), len(texts))
    return counts.reshape(len(texts), DIMENSIONS), letters


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; rows of zeros stay."""
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class LanguageModel:
    """Centroids (rows of length 1) with their language and lowest accepted cosine, and the n-gram weights."""

    languages: list[str]
    centroids: np.ndarray
    floors: np.ndarray
    idf: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Each text's language, its cosine to the nearest centroid, and whether it is rejected."""
        counts, letters = count_ngrams(texts)
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        cosines = unit(counts * self.idf) @ self.centroids.T
        best = cosines.argmax(axis=1)
        score = np.clip(cosines[np.arange(len(texts)), best].astype(float), 0, 1) * (letters > 0)
        names = [self.languages[k] if n else UNDETERMINED for k, n in zip(best.tolist(), letters.tolist(), strict=True)]
        return names, score, (score < self.floors[best]) | (letters == 0)


def cluster(vectors: np.ndarray, k: int, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means: centroids and each vector's cosine to its own; starts from mutually far vectors."""
    chosen = [0]
    nearest = vectors @ vectors[0]
    while len(chosen) < min(k, len(vectors)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, vectors @ vectors[chosen[-1]])
    centroids = vectors[chosen]
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = unit(np.stack([vectors[nearest == j].sum(axis=0) if (nearest == j).any() else c for j, c in enumerate(centroids)]))
    return centroids, vectors @ centroids.T


def document_frequencies(rows: DataFrame, text: str) -> tuple[np.ndarray, int]:
    """In how many of all rows each hashed n-gram occurs, and the number of rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(DIMENSIONS + 1, np.int64)
        for batch in text_slices(batches, text, COUNTED_BYTES, COUNTED_TEXTS):
            found[:-1] += (count_ngrams(texts_of(batch, text))[0] > 0).sum(axis=0)
            found[-1] += batch.num_rows
        yield pa.record_batch({"slot": np.arange(DIMENSIONS + 1), "n": found})

    found = rows.select(text).mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(DIMENSIONS + 1)
    for slot, n in found:
        counts[slot] = n
    return counts[:-1], int(counts[-1])


def fit_languages(rows: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang") -> LanguageModel:
    """Fit centroids to a bounded sample of each language; n-gram weights come from all rows."""
    known = rows.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    frequencies, n = document_frequencies(known, text)
    idf = (np.log((1 + n) / (1 + frequencies)) + 0.05).astype(np.float32)
    sample = labelled_sample(known.select(key, text, language), key, language, TRAINING_DOCUMENTS)

    def vectors(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, letters = count_ngrams(texts_of(batch, text))
        packed = [x.astype("<f2").tobytes() for x in unit(counts * idf)]
        return pa.record_batch({"lang": batch.column(language), "letters": letters, "vector": pa.array(packed, pa.binary())})

    packed = map_texts(sample, text, "lang string, letters double, vector binary", vectors, COUNTED_BYTES, COUNTED_TEXTS)
    found = packed.where("letters > 0").toArrow().to_pandas()
    languages, centroids, floors = [], [np.zeros((0, DIMENSIONS), np.float32)], []
    for name, group in found.sort_values(["lang", "vector"]).groupby("lang"):
        members = unit(np.stack([np.frombuffer(x, "<f2") for x in group.vector]).astype(np.float32))
        own, cosines = cluster(members, CENTROIDS)
        nearest = cosines.argmax(axis=1)
        languages += [name] * len(own)
        centroids.append(own)
        low = float(np.quantile(cosines.max(axis=1), 0.01))
        floors += [REJECTION_SHARE * min(low, float(cosines[nearest == j, j].min(initial=1))) for j in range(len(own))]
    return LanguageModel(languages, np.concatenate(centroids), np.array(floors), idf)


def predict_languages(rows: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's `key`, language (`lang_pred`), cosine (`score`) and whether it is `rejected`."""
    kind = rows.schema[key].dataType.simpleString()

    def handle(batch: pa.RecordBatch) -> pa.RecordBatch:
        names, score, rejected = model.predict(texts_of(batch, text))
        return pa.record_batch({key: batch.column(key), "lang_pred": pa.array(names, pa.string()), "score": score, "rejected": rejected})

    schema = f"`{key}` {kind}, lang_pred string, score double, rejected boolean"
    return map_texts(rows.select(key, text), text, schema, handle, COUNTED_BYTES, COUNTED_TEXTS)


def drop_unknown_languages(rows: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The rows whose text is in a known language, with all their columns."""

    def handle(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(~model.predict(texts_of(batch, text))[2]))

    return map_texts(rows, text, rows.schema, handle, COUNTED_BYTES, COUNTED_TEXTS)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, learning from the documents outside the held-out fifth."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit_languages(documents.where(F.col("doc_id").isNotNull() & ~held_out()))
    predicted = predict_languages(documents, model)
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
