"""Token ids of words, for byte-level BPE vocabularies in lower case that never join what white space parts."""

from __future__ import annotations

import functools
from array import array
from itertools import accumulate
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from touchline.llm.batches import text_slices

CACHED_WORDS = 200_000  # they stay in a worker's memory, also while it does other work
ENCODED_BYTES = 2 << 20  # text bytes encoded at once
_MARKS_AFTER_LETTER = r"""([0-9A-Za-zÀ-ÖØ-öø-ÿ])([.,;:!?%$*&#"')]+)$"""
# Byte-level vocabularies write a visible byte as its own character, the n-th other one as character 256 + n.
_HIDDEN_BYTES = [*range(33), *range(127, 161), 173]
_BYTE_CHARACTERS = {byte: 256 + n for n, byte in enumerate(_HIDDEN_BYTES)}


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Each word's place in the table of different words, the bounds of each text's places, and that table.

    White space parts words, and so do marks after a word's last letter. Words are in small ASCII
    letters, but for those that may name a special token. Some may be empty. A null text is an empty one.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    whole = lists.flatten().dictionary_encode()
    parted = pc.replace_substring_regex(whole.dictionary, _MARKS_AFTER_LETTER, r"\1 \2")
    parted = pc.if_else(pc.match_substring(parted, "<|"), parted, pc.ascii_lower(parted))
    parts = pc.ascii_split_whitespace(parted)
    words = parts.flatten().dictionary_encode()
    places, ends = take_lists(words.indices.to_numpy(), parts.offsets.to_numpy(), whole.indices.to_numpy())
    return places, ends[lists.offsets.to_numpy()], words.dictionary


def words_of(table: pa.Array) -> list[str]:
    """The words of a table that `split_words` returns."""
    return pc.binary_join(pa.ListArray.from_arrays([0, len(table)], table), " ")[0].as_py().split(" ") if len(table) else []


def take_lists(flat: np.ndarray, bounds: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen ones of the lists that `bounds` cut from `flat`, joined, and the bounds of each in the result."""
    sizes = np.diff(bounds)[chosen]
    ends = np.concatenate(([0], np.cumsum(sizes)))
    places = np.arange(ends[-1]) + np.repeat(bounds[chosen] - ends[:-1], sizes)
    return flat[places], ends


class WordTokenizer:
    """Encodes each word once and then looks it up; when its table is full, only the words in use stay."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        self._model._resize_cache(0)  # this table takes the place of the model's own
        self._ids: dict[str, bytes] = {"": b""}
        vocabulary = self._tokenizer.get_vocab()
        self.sentence_ends = np.array([i for i in (vocabulary.get(f"{c}</w>", vocabulary.get(c)) for c in ".!?") if i is not None])

    def _learn(self, words: list[str]) -> None:
        """Encode new words."""
        # Composed words of small letters need no normalising and no splitting, only their bytes spelled as characters.
        plain = [x for x in words if x.isalpha() and x == x.lower() and is_normalized("NFC", x)]
        tokenize = self._model.tokenize
        spelled = [x if x.isascii() else x.encode().decode("latin-1").translate(_BYTE_CHARACTERS) for x in plain]
        self._ids.update((x, array("I", [token.id for token in tokenize(y)]).tobytes()) for x, y in zip(plain, spelled, strict=True))
        self._encode_others([x for x in words if x not in self._ids])

    def _encode_others(self, words: list[str]) -> None:
        """Encode words joined by spaces, which saves calls, and tell their ids apart by position."""
        for at in range(0, len(words), 512):
            some = words[at : at + 512]
            encoding = self._tokenizer.encode(" ".join(some), add_special_tokens=False)
            ends = np.array(list(accumulate(map(len, some), lambda end, size: end + 1 + size)))
            word = np.searchsorted(ends, [a for a, _ in encoding.offsets], side="right")
            cuts = np.searchsorted(word, np.arange(len(some) + 1)) * 4
            ids = np.array(encoding.ids, "<u4").tobytes()
            self._ids.update((w, ids[a:b]) for w, a, b in zip(some, cuts.tolist(), cuts[1:].tolist(), strict=False))

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of different words, joined, and the bounds of each word's ids."""
        found = list(map(self._ids.get, words))
        if new := [word for word, ids in zip(words, found, strict=True) if ids is None]:
            self._learn(new)
            found = [self._ids[word] if ids is None else ids for word, ids in zip(words, found, strict=True)]
        if len(self._ids) > CACHED_WORDS:
            self._ids = {"": b""} | dict(zip(words, found, strict=True))
        bounds = np.zeros(len(found) + 1, np.int64)
        np.cumsum([len(x) // 4 for x in found], out=bounds[1:])
        return np.frombuffer(b"".join(found), "<u4"), bounds

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Each text's ids."""
        found: list[np.ndarray] = []
        for part in text_slices([pa.record_batch({"text": texts})], "text", ENCODED_BYTES, len(texts)):
            places, bounds, words = split_words(part.column("text"))
            ids, ends = take_lists(*self.encode_words(words_of(words)), places)
            cuts = ends[bounds].tolist()
            found += [ids[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
        return found


@functools.lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The worker's tokenizer, kept with its words from task to task."""
    return WordTokenizer(definition)
