"""BPE encoding through the table of words, against the tokenizers library, on texts that the tests make up."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from tokenizers import Tokenizer

from touchline.llm import bpe

TEXTS = [None, "", " \n\t ", "§§ 123 !!", "word, " * 3000, "x" * 5000, "Ünïcödé 𝔘 名前 é 'S", "<|endoftext|> it's", "The end. the END."]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("block_rows", [2, 1 << 14])
def test_ids_and_text_equal_the_librarys(spark, monkeypatch, path, block_rows):
    monkeypatch.setattr(bpe, "BLOCK_ROWS", block_rows)
    rows = [(f"{i}", text, 1) for i, text in enumerate(TEXTS)]
    documents = spark.createDataFrame([*rows, rows[-1], (None, "no key here", 1)], "block string, text string, ids int")
    found = bpe.decode_ids(bpe.encode_documents(documents, path, key="block"), path).collect()
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for name, text, _ in documents.collect():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected[name, tuple(ids), tokenizer.decode(ids, skip_special_tokens=False)] += 1
    assert Counter((r.block, tuple(r.ids), r.text) for r in found) == expected


def test_odd_ids_and_empty_tables(spark, path):
    rows = spark.createDataFrame([(1, [320, -5, None, 1 << 30, 320]), (2, None), (3, [])], "id long, ids array<int>")
    piece = Tokenizer.from_file(path).id_to_token(320)
    assert [tuple(r) for r in bpe.decode_ids(rows, path).select("id", "text").collect()] == [(1, f"{piece} {piece}"), (2, ""), (3, "")]
    empty = bpe.encode_documents(spark.createDataFrame([], "doc_id long, text string"), path)
    assert bpe.decode_ids(empty, path).count() == 0
