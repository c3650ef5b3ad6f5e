"""Spelling variants: words of a corpus one letter away from a far more frequent one.

Near words are found with a bit-sliced index. For each position and letter it keeps one
bit for every word of the vocabulary that has this letter there. A word is looked up
letter by letter: the set of words equal so far, and the sets with one letter replaced,
added or left out so far, follow from the sets before by a few operations on whole bitsets,
those for added and left-out letters with positions shifted by one.

Two words one letter apart share their first letters or their last ones. So the vocabulary
is split by both, and each share has its own index. Large shares are split further: each part
of their words is looked up in each part's index, and only counts and the best near word leave a task.

Texts are read whole. A null or empty text has no words, and repeated rows count each time.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.sampling import stored

MIN_LETTERS = 6
MIN_COUNT = 5
FORM_RATIO = 5  # how many times as frequent a word's form must be
INDEXED_WORDS = 1 << 15  # words in one index
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def count_words(rows: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Each frequent `word` of Latin-1 letters, A to Z in small ones, and its number `n` over all texts."""
    small = F.translate(text, _CAPITALS, _CAPITALS.lower())
    words = rows.select(F.explode(F.split(small, "[^a-z\\u00C0-\\u00FF]+")).alias("word")).where(F.length("word") >= min_letters)
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


class PositionIndex:
    """Bitsets over a list of words: for each position and letter, which words have that letter there."""

    def __init__(self, words: list[str]):
        places, sizes = defaultdict(list), defaultdict(list)
        for number, word in enumerate(words):
            sizes[len(word)].append(number)
            for place in enumerate(word):
                places[place].append(number)
        self._all = (1 << len(words)) - 1
        self._places = {place: self._bits(numbers) for place, numbers in places.items()}
        self._sizes = {size: self._bits(numbers) for size, numbers in sizes.items()}

    def _bits(self, numbers: list[int]) -> int:
        mask = np.zeros(self._all.bit_length(), np.uint8)
        mask[numbers] = 1
        return int.from_bytes(np.packbits(mask, bitorder="little").tobytes(), "little")

    def near(self, word: str, unlike_first: int = 0) -> int:
        """Which words differ from `word` by one letter, without those that share its first `unlike_first` letters."""
        letters = self._places
        same, replaced, added, left_out, alike = self._all, 0, 0, 0, 0
        for at, letter in enumerate(word):
            if at == unlike_first:
                alike = same if at else 0
            here = letters.get((at, letter), 0)
            added = (added | same) & letters.get((at + 1, letter), 0)
            left_out = left_out & letters.get((at - 1, letter), 0) | same
            still = same & here
            replaced = replaced & here | same ^ still
            same = still
            if not (same or replaced or added or left_out):
                return 0
        n = len(word)
        found = replaced & self._sizes.get(n, 0) | (added | same) & self._sizes.get(n + 1, 0) | left_out & self._sizes.get(n - 1, 0)
        return found & ~alike


def near_words(words: DataFrame, min_letters: int = MIN_LETTERS, indexed_words: int = INDEXED_WORDS) -> DataFrame:
    """Each `word` with near ones, their number `n_near`, and the most frequent of them as `near`, seen `near_n` times.

    `words` holds different words of at least `min_letters` letters as `word`, with their count `n`.
    Ties go to the smallest near word in the order of code points.
    """
    half = min_letters // 2
    first = F.struct(F.lit(0).alias("end"), F.substring("word", 1, half).alias("letters"))
    last = F.struct(F.lit(half).alias("end"), F.right("word", F.lit(half)).alias("letters"))
    keyed = words.select("word", "n", F.inline(F.array(first, last)))
    parts = keyed.groupBy("end", "letters").agg(F.ceil(F.count("*") / indexed_words).cast("int").alias("parts"))
    keyed = keyed.join(parts, ["end", "letters"]).withColumn("own", F.pmod(F.hash("word"), "parts"))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    indexed = keyed.select("end", "letters", F.col("own").alias("index_part"), every.alias("word_part"), "word", "n", F.lit(True).alias("indexed"))
    asked = keyed.select("end", "letters", every.alias("index_part"), F.col("own").alias("word_part"), "word", "n", F.lit(False).alias("indexed"))

    def look_up(rows: pa.Table) -> pa.Table:
        known = rows.filter(rows["indexed"]).sort_by([("n", "descending"), ("word", "ascending")])
        names, counts = known["word"].to_pylist(), known["n"].to_pylist()
        index = PositionIndex(names)
        first = rows["end"][0].as_py()
        found = []
        for word in rows.filter(pc.invert(rows["indexed"]))["word"].to_pylist():
            if near := index.near(word, unlike_first=first):
                best = (near & -near).bit_length() - 1  # the index is in order of preference
                found.append((word, near.bit_count(), names[best], counts[best]))
        columns = list(zip(*found, strict=True)) or [()] * 4
        kinds = [pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.table([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], ["word", "n_near", "near", "near_n"])

    # Little data but long work: a fixed number of partitions keeps Spark from merging them by size.
    partitions = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = ["end", "letters", "index_part", "word_part"]
    met = indexed.unionByName(asked).repartition(partitions, *share).groupBy(*share)
    found = met.applyInArrow(look_up, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    total = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    return total.select("word", "n_near", "best.near", (-F.col("best.rank")).alias("near_n"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """Each `word` and the last word reached from it over `form`s, as its `root`. Forms must not go round in a circle.

    Each round doubles the steps taken, and each step leads to a word several times as frequent, so there are few rounds.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        reached = step.select("word", "root")
        if step.where("moved").isEmpty():
            return reached


def spelling_variants(
    rows: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, form_ratio: int = FORM_RATIO
) -> DataFrame:
    """Every frequent `word`, its `form` (the most frequent near word, if at least `form_ratio` times as frequent) and its `root`.

    The root is where the forms of forms end, the word itself if it has none. Further columns:
    `n`, `n_near` and `form_n`.
    """
    words = stored(count_words(rows, text, min_letters, min_count), "words")
    near = words.join(near_words(words, min_letters), "word", "left")
    is_form = F.col("near_n") >= form_ratio * F.col("n")
    near = stored(
        near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")),
        "near",
    )
    roots = follow_forms(near.where("form is not null"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
