"""Memory that a task takes for its texts: bounded, however many texts come in one batch."""

from __future__ import annotations

import os
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from touchline.llm import language, toxicity
from touchline.llm.crf import Chain
from touchline.llm.tokens import WordTokenizer


def run_here(batch: pa.RecordBatch) -> SimpleNamespace:
    """Rows whose `mapInArrow` runs at once in this process, where its memory can be traced."""
    return SimpleNamespace(schema=None, mapInArrow=lambda run, schema: list(run(iter([batch]))))


def peak_mb(work) -> float:
    work()  # tables that are made once don't count
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_languages_of_many_short_texts_take_little_memory():
    centroids = language.unit(np.ones((1, language.DIMENSIONS), np.float32))
    model = language.LanguageModel(["en"], centroids, np.zeros(1), np.ones(language.DIMENSIONS, np.float32))
    rows = run_here(pa.record_batch({"text": ["a short text"] * 1000}))
    assert sum(batch.num_rows for batch in language.drop_unknown_languages(rows, model)) == 1000
    assert peak_mb(lambda: language.drop_unknown_languages(rows, model)) < 40


def test_toxicity_of_long_texts_takes_little_memory():
    model = toxicity.ToxicityModel(np.array([1], np.uint64), np.zeros(1), -5.0, Chain(), np.array([-5.0, 0, 0]))
    rows = run_here(pa.record_batch({"text": ["some plain words of a text. " * 1000] * 70}))
    assert sum(batch.num_rows for batch in toxicity.drop_toxic(rows, model)) == 70
    assert peak_mb(lambda: toxicity.drop_toxic(rows, model)) < 60


def test_tokens_of_large_batches_take_little_memory():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        words = WordTokenizer(file.read())
    texts = pa.array(["some plain words of a text " * 1000] * 300)
    assert len(words.encode(texts)) == 300
    assert peak_mb(lambda: words.encode(texts)) < 40
