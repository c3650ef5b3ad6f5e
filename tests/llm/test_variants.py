"""Spelling variants against brute force, on words that the tests make up."""

from __future__ import annotations

import random

import pytest

from touchline.llm import variants


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    start = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and (a[start + 1 :] if len(a) == len(b) else a[start:]) == b[start + 1 :]


def made_up_words(seed: int) -> dict[str, int]:
    pick = random.Random(seed)
    words = {"".join(pick.choices("abé", k=pick.randint(6, 9))) for _ in range(150)} | {"aaaaaa", "aaaaaaa", "aaabaaa"}
    return {word: pick.choice([1, 1, 2, 5, 10, 60]) for word in sorted(words)}


@pytest.mark.parametrize("indexed_words", [7, 1 << 15])
def test_near_words_equal_brute_force(spark, indexed_words):
    counts = made_up_words(3)
    found = variants.near_words(spark.createDataFrame(list(counts.items()), "word string, n long"), indexed_words=indexed_words)
    expected = {}
    for word in counts:
        if near := [other for other in counts if one_letter_apart(word, other)]:
            best = min(near, key=lambda other: (-counts[other], other))
            expected[word] = (len(near), best, counts[best])
    assert {r.word: (r.n_near, r.near, r.near_n) for r in found.collect()} == expected


def test_variants_of_odd_texts_lead_to_their_root(spark):
    texts = ["Receive! RECEIVE receive, Éreceive " * 20, "recieve recive " * 3 + "receve\nreceves " * 4, "receves" * 2000, None, "", "§ 12 x short"]
    rows = spark.createDataFrame([(text, "x") for text in [*texts, texts[1]]], "text string, word string")
    found = {r.word: tuple(r)[1:] for r in variants.spelling_variants(rows, min_count=6).collect()}
    assert found == {
        "receive": (None, "receive", 60, 3, None),
        "Éreceive": (None, "Éreceive", 20, 1, None),
        "recieve": (None, "recieve", 6, 2, None),
        "recive": ("receive", "receive", 6, 3, 60),
        "receve": ("receive", "receive", 8, 4, 60),
        "receves": (None, "receves", 8, 1, None),
    }
    assert variants.spelling_variants(rows.where("false")).count() == 0


def test_forms_of_forms_end_at_one_root(spark):
    chain = [(f"w{i}", f"w{i + 1}") for i in range(9)] + [("x", "w3")]
    found = variants.follow_forms(spark.createDataFrame(chain, "word string, form string"))
    assert {tuple(r) for r in found.collect()} == {(word, "w9") for word, _ in chain}
