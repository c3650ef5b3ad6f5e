"""Toxic passages and document scores from a linear-chain conditional random field.

The field tags words, one sequence for each sentence (a very long sentence makes
several). Labels exist for documents only, so the words to learn from are labelled
first: a sparse document model finds the few words and word stems that account for
the toxic label, and words that match one count as toxic wherever they stand in a
toxic document. The field then learns from the labelled words and their stems.

Every text is scored whole. A null or empty text, or one without letters, scores 0.
Repeated rows are scored alike. If the labelled rows lack either label, every score is 0.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import crf
from touchline.llm.batches import WordHashes, code_points, letters_and_lower, map_texts, runs, texts_of
from touchline.llm.sampling import held_out, labelled_sample

# Labelled documents of each label to learn from, and the longest one used for that.
TRAINING_DOCUMENTS = 1000
TRAINING_CHARS = 20_000

SCORED_BYTES = 1 << 19  # text bytes scored at once; their words' features take many times that

_STEMS = range(3, 8)  # lengths of the word beginnings that serve as features beside the whole word
_SENTENCE_ENDS = np.isin(np.arange(128), [ord(c) for c in ".!?\n"])
_SEQUENCE_WORDS = 128


@dataclass
class Words:
    """The words of some texts: position, hashed features, whether a sentence starts, and the text's number."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    first: np.ndarray
    text: np.ndarray


def read_words(texts: list[str]) -> tuple[Words, np.ndarray]:
    """The texts' words, and where each text starts among their code points."""
    flat, bounds = code_points(texts)
    is_letter, lower = letters_and_lower(flat)
    starts, ends = runs(is_letter)
    hashes = WordHashes(lower)
    features = np.zeros((starts.size, 1 + len(_STEMS)), np.uint64)
    features[:, 0] = hashes.spans(starts, ends)
    for column, length in enumerate(_STEMS, 1):
        longer = np.flatnonzero(ends - starts > length)
        features[longer, column] = hashes.spans(starts[longer], starts[longer] + length) ^ np.uint64(length)
    stops = np.cumsum(_SENTENCE_ENDS[np.minimum(flat, 127)])[starts]
    first = np.diff(stops, prepend=-1) != 0
    place = np.arange(starts.size) - np.flatnonzero(first)[np.cumsum(first) - 1] if starts.size else starts
    first |= place % _SEQUENCE_WORDS == 0
    return Words(starts, ends, features, first, np.searchsorted(bounds, starts, side="right") - 1), bounds


@dataclass
class ToxicityModel:
    """The fitted field (sorted feature hashes with their weights, the bias, the chain) and the document weights."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float
    chain: crf.Chain
    document: np.ndarray

    def probabilities(self, words: Words) -> np.ndarray:
        """Each word's probability of being toxic, given its sentence."""
        known = np.zeros(1 << 20, bool)
        known[self.keys >> np.uint64(44)] = True
        emissions = np.zeros(words.starts.size)
        for hashes in words.features.T:
            maybe = np.flatnonzero(known[hashes >> np.uint64(44)])
            at = np.minimum(np.searchsorted(self.keys, hashes[maybe]), self.keys.size - 1)
            hit = self.keys[at] == hashes[maybe]
            emissions[maybe[hit]] += self.weights[at[hit]]
        return self.chain.marginals(emissions + self.bias, words.first)

    def score(self, texts: list[str]) -> tuple[np.ndarray, list[list[dict[str, int]]]]:
        """Each text's score and its toxic passages as code-point offsets."""
        words, bounds = read_words(texts)
        spans: list[list[dict[str, int]]] = [[] for _ in texts]
        if not words.starts.size or not self.keys.size:
            return np.zeros(len(texts)), spans
        p = self.probabilities(words)
        scores = 1 / (1 + np.exp(-np.clip(evidence(words.text, p, len(texts)) @ self.document, -30, 30)))
        scores[np.bincount(words.text, minlength=len(texts)) == 0] = 0
        tagged = p >= 0.5
        joined = tagged & np.roll(tagged, 1) & ~words.first
        for i in np.flatnonzero(tagged).tolist():
            text = int(words.text[i])
            start, end = int(words.starts[i] - bounds[text]), int(words.ends[i] - bounds[text])
            if joined[i]:
                spans[text][-1]["end"] = end
            else:
                spans[text].append({"start": start, "end": end})
        return scores, spans


def evidence(text: np.ndarray, p: np.ndarray, n_texts: int) -> np.ndarray:
    """What a document's score weighs: a constant, its likeliest toxic word, and how many to expect.

    Only words above one in twenty count towards the number, so that length alone adds nothing.
    """
    highest = np.zeros(n_texts)
    np.maximum.at(highest, text, p)
    strong = p > 0.05
    return np.column_stack((np.ones(n_texts), highest, np.log1p(np.bincount(text[strong], p[strong], n_texts))))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1, rounds: int = 30) -> np.ndarray:
    """Weights of a logistic model with a squared penalty, by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curvature = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(x.shape[1])
        weights += np.clip(np.linalg.solve(curvature, x.T @ (y - p) - penalty * weights), -5, 5)
    return weights


def toxic_stems(words: Words, toxic: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Hashes of the words and stems that account for the toxic documents.

    A logistic model of whole documents with one non-negative weight for each word and
    stem, by how often it occurs, and an absolute-value penalty: one that merely occurs
    beside toxic words, as in copies of one document, explains nothing more and loses
    its weight.
    """
    vocabulary, count = np.unique(words.features[toxic[words.text] == 1], return_counts=True)
    vocabulary = vocabulary[(count >= 3) & (vocabulary != 0)]
    if not vocabulary.size:
        return vocabulary
    pairs = []
    for column in words.features.T:
        at = np.minimum(np.searchsorted(vocabulary, column), vocabulary.size - 1)
        found = vocabulary[at] == column
        pairs.append(words.text[found] * vocabulary.size + at[found])
    pairs, count = np.unique(np.concatenate(pairs), return_counts=True)
    text, word, amount = pairs // vocabulary.size, pairs % vocabulary.size, np.minimum(np.log2(1 + count), 3)
    total, in_toxic = np.bincount(word, amount), np.bincount(word, amount * toxic[text])
    usable = (np.bincount(word, toxic[text]) >= 3) & (in_toxic >= 0.75 * total)
    keep = usable[word]
    text, word, amount = text[keep], word[keep], amount[keep]
    weights, bias = np.zeros(vocabulary.size), -3.0
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(bias + np.bincount(text, weights[word] * amount, toxic.size), -30, 30)))
        pull = np.bincount(word, (toxic - p)[text] * amount, vocabulary.size)
        weights = np.maximum(0, weights + 0.3 * (pull - 1) / np.maximum(total, 1) * usable)
    return vocabulary[weights > 0.25 * weights.max()] if weights.any() else vocabulary[:0]


def holds_any(features: np.ndarray, marked: np.ndarray) -> np.ndarray:
    """Which rows of `features` hold one of the sorted, non-empty `marked`; column by column, to bound memory."""
    found = np.zeros(len(features), bool)
    for column in features.T:
        found |= marked[np.minimum(np.searchsorted(marked, column), marked.size - 1)] == column
    return found


def fit_texts(texts: list[str], toxic: np.ndarray, share: float | None = None) -> ToxicityModel:
    """Fit the field, then the document weights, to texts whose label says whether they are toxic.

    `share` is that of toxic documents in the corpus, if the texts hold more or fewer.
    """
    empty = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 0.0, crf.Chain(), np.zeros(3))
    if not texts or toxic.min() == toxic.max():
        return empty
    parts = [read_words(texts[i : i + 200])[0] for i in range(0, len(texts), 200)]  # in parts, to bound memory
    for i, part in enumerate(parts):
        part.text += 200 * i
    columns = {}
    for f in fields(Words):  # each part lets go of what is joined
        columns[f.name] = np.concatenate([part.__dict__.pop(f.name) for part in parts])
    words = Words(**columns)
    marked = toxic_stems(words, toxic.astype(float))
    if not marked.size:
        return empty
    like_toxic = holds_any(words.features, marked)
    labels = (like_toxic & (toxic[words.text] == 1)).astype(np.int64)
    keys = np.unique(words.features[labels == 1])
    keys = keys[keys != 0]
    sentence = np.cumsum(words.first) - 1
    held = np.bincount(sentence, labels) > 0
    held |= np.bincount(sentence, like_toxic) > 0
    held |= np.random.default_rng(7).random(held.size) < held.mean()  # ordinary sentences beside the toxic ones
    chosen = held[sentence]
    hashes = words.features[chosen]
    at = np.minimum(np.searchsorted(keys, hashes), keys.size - 1)
    slots = np.where(keys[at] == hashes, at + 2, 0)  # 0 is the absent feature, 1 the bias
    features = np.column_stack((np.ones(len(slots), np.int64), slots))
    chain, weights = crf.fit(features, keys.size + 2, words.first[chosen], labels[chosen])
    model = ToxicityModel(keys, weights[2:], float(weights[1]), chain, np.zeros(3))
    model.document = fit_logistic(evidence(words.text, model.probabilities(words), len(texts)), toxic)
    if share:
        own = toxic.mean()
        model.document[0] += np.log(share / (1 - share)) - np.log(own / (1 - own))
    return model


def fit_toxicity(documents: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id") -> ToxicityModel:
    """Fit the field to a bounded sample of the labelled documents (see `TRAINING_DOCUMENTS`)."""
    share = labels.agg(F.avg(label)).first()[0]
    chosen = F.broadcast(labelled_sample(labels.select(key, label), key, label, TRAINING_DOCUMENTS))
    short = documents.select(key, text).where(F.length(text) <= TRAINING_CHARS)
    sample = short.join(chosen, key).dropDuplicates([key]).orderBy(key).select(text, label).toArrow()
    return fit_texts(sample.column(0).to_pylist(), sample.column(1).to_numpy().astype(np.int64), share)


def score_toxicity(rows: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's `key`, toxicity `score` and toxic passages (`spans`, code-point offsets, end exclusive)."""
    kind = rows.schema[key].dataType.simpleString()

    def handle(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores, spans = model.score(texts_of(batch, text))
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.record_batch({key: batch.column(key), "score": scores, "spans": pa.array(spans, span)})

    schema = f"`{key}` {kind}, score double, spans array<struct<start:int,end:int>>"
    return map_texts(rows.select(key, text), text, schema, handle, SCORED_BYTES)


def drop_toxic(rows: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows whose text scores below `threshold`, with all their columns."""

    def handle(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(model.score(texts_of(batch, text))[0] < threshold))

    return map_texts(rows, text, rows.schema, handle, SCORED_BYTES)


def toxicity_model(spark: SparkSession, documents: DataFrame, sf_dir: str) -> ToxicityModel:
    """The field fitted to the labelled documents outside the held-out fifth."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out()).select("doc_id", "toxic")
    return fit_toxicity(documents, labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document: `doc_id`, `held_out`, `score`, `predicted` (1 from a score of 0.5) and `spans`."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scored = score_toxicity(documents, toxicity_model(spark, documents, sf_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
