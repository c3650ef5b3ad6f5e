"""Word-wise token ids against the tokenizers library, on random texts that the tests make up."""

from __future__ import annotations

import os
import random

import pyarrow as pa
from tokenizers import Tokenizer

from touchline.llm.tokens import WordTokenizer

LETTERS = ["a b  e", "then on", "\n  xé名𝔘=-", "aaa ---=", "İiIßẞǅΣσς'.,", "é́̈'s 't.,\x85\xa0 \t\r", "½²ªº12٣", "̸=<>", "가힣", "\x1c\x00", "ﬁｆ"]
WORDS = ["the", "The", "don't", "it's", "İ", "é", "<|endoftext|>", ".", ",", "'", '"', "(", ")", " ", "\n"]


def test_ids_equal_the_librarys():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        words = WordTokenizer(file.read())
    pick = random.Random(9)
    texts = ["".join(pick.choice(pick.choice(LETTERS)) for _ in range(pick.randint(1, 30))) for _ in range(20_000)]
    texts += ["".join(pick.choices(WORDS, k=20)) for _ in range(5000)] + [None, "", "word." * 50]
    expected = Tokenizer.from_file(path).encode_batch([text or "" for text in texts], add_special_tokens=False)
    assert [ids.tolist() for ids in words.encode(pa.array(texts))] == [encoding.ids for encoding in expected]
