"""Periodic runs against brute force, on words that the tests make up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from touchline.llm import repeats


def every_run(words: list) -> list[tuple[int, int, int]]:
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            stop = start
            while stop + period < n and words[stop] == words[stop + period]:
                stop += 1
            length = stop - start + period
            shorter = any(words[start : stop + period - q] == words[start + q : stop + period] for q in range(1, period))
            if length >= max(6, 4 * period) and not shorter:
                found.append((start, length, period))
            start = stop + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up_words(pick: random.Random) -> list[int]:
    words, size = [], pick.randint(1, 60)
    while len(words) < size:
        words += [pick.randrange(pick.choice([1, 2, 3, 9])) for _ in range(pick.randint(1, 5))] * pick.choice([1, 1, 2, 4, 5])
    return words


@pytest.mark.parametrize("seed", range(4))
def test_runs_equal_brute_force(seed):
    pick = random.Random(seed)
    texts = [made_up_words(pick) for _ in range(500)]
    for words in texts:
        assert repeats.find_runs(words) == every_run(words)
    # Looking at the repeated stretches alone finds the same runs.
    bounds = np.cumsum([0, *map(len, texts)])
    flat = np.array([word for words in texts for word in words])
    found = [(int(a) + s, n, q) for a, b in zip(*repeats.repeated_stretches(flat, bounds), strict=True) for s, n, q in repeats.find_runs(flat[a:b].tolist())]
    assert found == [(int(a) + s, n, q) for a, words in zip(bounds, texts, strict=False) for s, n, q in every_run(words)]


def test_odd_texts_keep_what_does_not_repeat(spark):
    texts = [None, "", " \n\t ", "a b c d e", "no " * 5, "no " * 6, "\x0bwell  a b\ta b a b\na b end ", "x" * 5000, "one two three four " * 3000]
    rows = [(i, text, 7) for i, text in enumerate(texts)]
    documents = spark.createDataFrame([*rows, rows[-1], (None, "a " * 9, 7)], "doc_id long, text string, runs int")
    found = repeats.periodic_runs(documents).collect()
    expected = ["", "", "", "a b c d e", "no no no no no", "no", "well a b end", "x" * 5000, "one two three four"]
    assert [r.collapsed for r in found] == [*expected, expected[-1], "a"]
    assert [[tuple(run) for run in r.runs] for r in found[5:9]] == [[(0, 6, 1)], [(1, 8, 2)], [], [(0, 12000, 4)]]
    digests = repeats.run_digests(documents).collect()
    assert tuple(digests[6])[1:6] == (1, 1, 8, 2, 4000) and tuple(digests[0])[1:6] == (0, None, None, None, None)
    assert repeats.run_digests(documents.where("false")).count() == 0
