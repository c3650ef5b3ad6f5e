"""Encoding texts into SentencePiece ids with one pass over their characters, and decoding them.

An Aho-Corasick automaton over all pieces reads a string once. Wherever pieces end, its
output links name them all. What happens next depends on the model's type:

- Unigram: each piece relaxes the best score of that position (Viterbi). Of equally good
  segmentations, the one whose last piece is longest wins.
- BPE: scores are the order of merges. Merging leaves exactly one segmentation in which
  every two neighbours, taken alone, would stay as they are. So a string's start up to any
  position has one last piece, the one that may follow the last piece before it.

What no piece covers becomes byte pieces, or the unknown piece if the vocabulary has none.
Every text is encoded whole and decodes to itself, a null text like the empty one: no ids.
Repeated rows get the same ids.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2

from touchline.llm.batches import text_slices, texts_of

SPACE = "▁"  # stands for a space in pieces
CACHED_WORDS = 400_000
CACHED_PAIRS = 400_000
_UNKNOWN_PENALTY = 10.0


class PieceCodec:
    """Encoder and decoder over the pieces and scores of a SentencePiece model file's content."""

    def __init__(self, model: bytes):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = vocabulary.get_piece_size()
        names = [vocabulary.id_to_piece(i) for i in range(size)]
        self._bytes = [names.index(f"<0x{b:02X}>") for b in range(256)] if "<0x00>" in names else None
        plain = [i for i in range(size) if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i) or vocabulary.is_byte(i))]
        self._unknown = vocabulary.unk_id()
        self._unknown_score = min(vocabulary.get_score(i) for i in plain) - _UNKNOWN_PENALTY
        self._single = {names[i] for i in plain if len(names[i]) == 1}
        self._automaton = ahocorasick.Automaton()
        kind = sentencepiece_model_pb2.ModelProto.FromString(model).trainer_spec
        self._merges = kind.model_type == kind.BPE
        self._names, self._ids = names, {names[i]: i for i in plain}
        self._scores = {names[i]: vocabulary.get_score(i) for i in plain if len(names[i]) > 1}
        self._halves = {name: self._last_merge(name) for name in self._scores} if self._merges else {}
        self._stay: dict[tuple[str, str], bool] = {}
        for i in plain:
            if self._halves.get(names[i], True):
                self._automaton.add_word(names[i], (len(names[i]), vocabulary.get_score(i), i))
        self._automaton.make_automaton()
        self._spelled = [b""] * size
        for i in plain:
            self._spelled[i] = names[i].replace(SPACE, " ").encode()
        for value, i in enumerate(self._bytes or []):
            self._spelled[i] = bytes([value])
        # No piece joins a letter to a later space or line end, so words can be encoded apart.
        joined = any(re.search(f"[^{SPACE}]{SPACE}|.\n|\n.", names[i]) for i in plain)
        self._words = re.compile(".+" if joined else f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+", re.DOTALL if joined else 0)
        self._known: dict[str, bytes] = {}

    def segment(self, word: str) -> list[int]:
        """The ids of the pieces that the model's own rule, merges or the highest total score, spells `word` with."""
        return self._merged(word) if self._merges else self._likeliest(word)

    def _last_merge(self, name: str) -> tuple[str, str] | None:
        """The two parts that merging the characters of a piece joins last, or None if it never gets to the piece."""
        parts = list(name)
        while len(parts) > 2:
            scores = [self._scores.get(a + b, -np.inf) for a, b in pairwise(parts)]
            if (best := max(scores)) == -np.inf:
                return None
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def _stays(self, left: str, right: str) -> bool:
        """Whether merging the characters of two neighbouring pieces gives these two pieces.

        Their merges are undone from the last one back. A merge across the border must never
        have been due before the merge undone; of equal scores, the one further left is.
        """
        scores, halves = self._scores, self._halves
        if left + right in scores:
            return False
        while True:
            first, second = scores.get(left, np.inf), scores.get(right, np.inf)
            if first < second:
                left = halves[left][1]
                if scores.get(left + right, -np.inf) > first:
                    return False
            elif second < np.inf:
                right = halves[right][0]
                if scores.get(left + right, -np.inf) >= second:
                    return False
            else:
                return True

    def _merged(self, word: str) -> list[int]:
        """The ids that are left of `word` once all merges are done."""
        names, stay = self._names, self._stay
        back = ["", *word]  # the last piece up to each position: its character, unless a longer piece fits
        for last, (length, _, piece) in self._automaton.iter(word):
            if length > 1 and len(back[last + 1]) == 1:
                pair = back[last + 1 - length], names[piece]
                if (fits := stay.get(pair)) is None:
                    fits = stay[pair] = not pair[0] or self._stays(*pair)
                if fits:
                    back[last + 1] = pair[1]
        ids: list[int] = []
        size = len(word)
        while size:
            name = back[size]
            if name in self._ids:
                ids.append(self._ids[name])
            else:
                ids += [self._bytes[b] for b in reversed(name.encode())] if self._bytes else [self._unknown]
            size -= len(name)
        return ids[::-1]

    def _likeliest(self, word: str) -> list[int]:
        """The ids of the pieces with the highest total score that spell `word`."""
        size = len(word)
        best, back = [0.0] + [-np.inf] * size, [(1, self._unknown)] * (size + 1)
        strange = [i for i, c in enumerate(word) if c not in self._single]
        passed = 0
        for last, (length, score, piece) in self._automaton.iter(word):
            while passed < len(strange) and strange[passed] < last:
                self._skip(strange[passed], best, back)
                passed += 1
            total = best[last + 1 - length] + score
            if total > best[last + 1]:
                best[last + 1], back[last + 1] = total, (length, piece)
        for at in strange[passed:]:
            self._skip(at, best, back)
        ids: list[int] = []
        while size:
            length, piece = back[size]
            if piece == self._unknown and self._bytes:
                ids += [self._bytes[b] for b in reversed(word[size - 1].encode())]
            else:
                ids.append(piece)
            size -= length
        return ids[::-1]

    def _skip(self, at: int, best: list[float], back: list[tuple[int, int]]) -> None:
        """Let the character at `at`, which is no piece by itself, stand as unknown."""
        if best[at] + self._unknown_score > best[at + 1]:
            best[at + 1], back[at + 1] = best[at] + self._unknown_score, (1, self._unknown)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Each text's ids; words seen before are looked up."""
        words = [self._words.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        if len(self._known) > CACHED_WORDS:
            self._known = {}
        if len(self._stay) > CACHED_PAIRS:
            self._stay.clear()
        for word in set(chain.from_iterable(words)) - self._known.keys():
            self._known[word] = np.array(self.segment(word), np.int32).tobytes()
        return [np.frombuffer(b"".join(map(self._known.__getitem__, found)), np.int32) for found in words]

    def decode(self, ids: np.ndarray) -> str:
        """The text that `ids` spell."""
        return b"".join(map(self._spelled.__getitem__, ids.tolist())).decode(errors="replace")[1:]


_codecs: dict[bytes, PieceCodec] = {}


def _codec(model: bytes) -> PieceCodec:
    """The worker's codec, kept with its words from task to task."""
    if model not in _codecs:
        _codecs.clear()
        _codecs[model] = PieceCodec(model)
    return _codecs[model]


def encode_pieces(rows: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's `key`, its text's piece `ids`, their number `n_ids`, and whether they decode to the text (`exact`).

    A text is only inexact if it holds a SentencePiece space mark or, without byte pieces, unknown characters.
    """
    with open(model_file, "rb") as file:
        model = rows.sparkSession.sparkContext.broadcast(file.read())
    kind = rows.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value)
        for batch in text_slices(batches, text):
            texts = texts_of(batch, text)
            ids = codec.encode(texts)
            sizes = np.array([len(x) for x in ids], np.int32)
            lists = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32), np.concatenate(ids))
            exact = pa.array([codec.decode(x) == t for x, t in zip(ids, texts, strict=True)])
            yield pa.record_batch({key: batch.column(key), "ids": lists, "n_ids": sizes, "exact": exact})

    return rows.select(key, text).mapInArrow(run, f"`{key}` {kind}, ids array<int>, n_ids int, exact boolean")


def decode_pieces(rows: DataFrame, model_file: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """Each row's `key` and the `text` that its `ids` spell; null ids spell the empty text."""
    with open(model_file, "rb") as file:
        model = rows.sparkSession.sparkContext.broadcast(file.read())
    kind = rows.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value)
        for batch in batches:
            texts = [codec.decode(np.array(x or [], np.int32)) for x in batch.column(ids).to_pylist()]
            yield pa.record_batch({key: batch.column(key), "text": pa.array(texts, pa.string())})

    return rows.select(key, ids).mapInArrow(run, f"`{key}` {kind}, text string")


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document with the vocabulary of pieces in the folder `TOKENIZER_DIR`, and decode it again."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return encode_pieces(documents, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
