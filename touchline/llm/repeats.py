"""Periodic runs: stretches of a text that repeat the same words over and over, as found in generated or broken pages.

A run repeats a period of q words at least `MIN_REPEATS` times and can't be made longer.
A suffix automaton over the words has one state for each set of repeated phrases that end
at the same places; its suffix links form a tree in which a prefix's own suffixes lie on one
path to the root. Word by word, that path is accessed as in a link-cut tree. The access finds the path in a
few segments, each with the place where its phrases last ended, and recolours them with the
present place. If a phrase of a segment is as long as the distance between the two places, it stands
there twice in a row: a square, which is extended in both directions to its run.

Each word of a run belongs to a phrase of five words that occurs elsewhere in the text, so
only stretches of such phrases go through the automaton.

Texts are read whole. A null or empty text has no runs. Repeated rows are handled alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import map_texts, runs

MIN_REPEATS = 4
MIN_WORDS = 6
# For every period q, a run of at least MIN_WORDS and MIN_REPEATS * q words is covered by phrases of this length that occur twice in it.
_PHRASE_WORDS = 5


def suffix_links(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton's links and longest phrases by state, and each prefix's state; state 1 is the root."""
    edges: list[dict[int, int]] = [{}, {}]
    link, longest, prefixes = [0, 0], [0, 0], []
    last = 1
    for word in words:
        state, at = len(link), last
        edges.append({})
        longest.append(longest[last] + 1)
        while at and word not in edges[at]:
            edges[at][word] = state
            at = link[at]
        if not at:
            link.append(1)
        else:
            follower = edges[at][word]
            if longest[follower] == longest[at] + 1:
                link.append(follower)
            else:
                split = state + 1
                link += [split, link[follower]]
                edges.append(edges[follower].copy())
                longest.append(longest[at] + 1)
                link[follower] = split
                while at and edges[at].get(word) == follower:
                    edges[at][word] = split
                    at = link[at]
        last = state
        prefixes.append(state)
    return link, longest, prefixes


class LastEnds:
    """A link-cut tree over the automaton's suffix links: each preferred path has the place where its phrases last ended."""

    def __init__(self, link: list[int]):
        self._up = link.copy()  # parent in the splay tree, or from its top the node above the path
        self._less, self._more = [0] * len(link), [0] * len(link)  # children nearer to the root, and further from it
        self._end, self._new = [-1] * len(link), [-1] * len(link)  # last end, and one still to hand on to the children

    def _splay(self, node: int) -> None:
        up, less, more, end, new = self._up, self._less, self._more, self._end, self._new
        above, at = [node], node
        while (top := up[at]) and (less[top] == at or more[top] == at):
            above.append(top)
            at = top
        for at in reversed(above):
            if new[at] >= 0:
                for child in (less[at], more[at]):
                    end[child] = new[child] = new[at]
                new[at] = -1
        depth = len(above) - 1
        while depth:
            parent = up[node]
            if depth > 1:
                grand = up[parent]
                self._rotate(parent if (less[parent] == node) == (less[grand] == parent) else node)
                depth -= 1
            self._rotate(node)
            depth -= 1

    def _rotate(self, node: int) -> None:
        up, less, more = self._up, self._less, self._more
        parent = up[node]
        grand = up[parent]
        if less[parent] == node:
            moved = less[parent] = more[node]
            more[node] = parent
        else:
            moved = more[parent] = less[node]
            less[node] = parent
        if moved:
            up[moved] = parent
        up[parent], up[node] = node, grand
        if less[grand] == parent:
            less[grand] = node
        elif more[grand] == parent:
            more[grand] = node

    def access(self, node: int, now: int) -> list[tuple[int, int]]:
        """The path's segments as (deepest state, last end), deepest first; then the whole path last ended `now`."""
        segments, below = [], 0
        while node:
            self._splay(node)
            segments.append((node, self._end[node]))
            self._more[node] = below
            below, node = node, self._up[node]
        self._end[below] = self._new[below] = now
        self._less[0] = self._more[0] = 0
        return segments


def find_runs(words: list[int], min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """All runs as (start, length, period), by start and period."""
    link, longest, prefixes = suffix_links(words)
    tree, n = LastEnds(link), len(words)
    reached: dict[int, int] = {}  # for each period, how far its latest run goes
    found = []
    for now, state in enumerate(prefixes):
        segments = tree.access(state, now)
        for (deepest, end), (above, _) in zip(segments, [*segments[1:], (0, 0)], strict=True):
            period = now - end
            if end < 0 or not longest[above] < period <= longest[deepest] or reached.get(period, -1) >= now:
                continue
            start, stop = now + 1 - 2 * period, now + 1
            while start and words[start - 1] == words[start - 1 + period]:
                start -= 1
            while stop < n and words[stop] == words[stop - period]:
                stop += 1
            reached[period] = stop - 1
            if stop - start >= max(min_words, min_repeats * period):
                found.append((start, stop - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def repeated_stretches(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of phrases that occur twice in one text; `bounds` are the texts' own."""
    size = words.size - _PHRASE_WORDS + 1
    covered = np.zeros(words.size + 1, np.int64)
    if size > 0:
        key = np.repeat(np.arange(bounds.size - 1), np.diff(bounds))[:size].astype(np.uint64)
        for at in range(_PHRASE_WORDS):
            key = (key ^ (key >> np.uint64(29)) ^ words[at : at + size].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        order = np.argsort(key)
        again = np.flatnonzero(key[order[1:]] == key[order[:-1]])
        starts = np.unique(np.concatenate((order[again], order[again + 1])))
        text = np.searchsorted(bounds, starts, side="right")
        starts = starts[starts + _PHRASE_WORDS <= bounds[text]]
        covered[starts] += 1
        covered[starts + _PHRASE_WORDS] -= 1
    inside = np.insert(np.cumsum(covered)[:-1] > 0, bounds[1:], False)  # a gap after each text
    starts, ends = runs(np.append(inside, False))
    gaps = np.searchsorted(bounds + np.arange(bounds.size), starts, side="right") - 1
    return starts - gaps, ends - gaps


def periodic_runs(rows: DataFrame, key: str = "doc_id", text: str = "text", min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS) -> DataFrame:
    """Each row's `key`, its `runs` and the text `collapsed`: of each run only the first period stays.

    A run has the number of its first word as `start`, its `length` in words and its `period`.
    Words are parted by ASCII white space; the collapsed text has one space between them.
    At least four repeats and six words are asked for.
    """
    if min_repeats < MIN_REPEATS or min_words < MIN_WORDS:
        raise ValueError(f"runs have at least {MIN_REPEATS} repeats and {MIN_WORDS} words")

    def handle(batch: pa.RecordBatch) -> pa.RecordBatch:
        lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(batch.column("text"), "")))
        words, bounds = lists.flatten().dictionary_encode().indices.to_numpy(), lists.offsets.to_numpy().astype(np.int64)
        found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(batch))]
        starts, ends = repeated_stretches(words, bounds)
        for row, start, end in zip((np.searchsorted(bounds, starts, side="right") - 1).tolist(), starts.tolist(), ends.tolist(), strict=True):
            if end - start >= min_words:
                shift = start - int(bounds[row])
                found[row] += [(shift + a, n, q) for a, n, q in find_runs(words[start:end].tolist(), min_repeats, min_words)]
        kept = np.ones(words.size, bool)
        for row, own in enumerate(found):
            for start, length, period in own:
                kept[bounds[row] + start + period : bounds[row] + start + length] = False
        left = np.concatenate(([0], np.cumsum(kept)))[bounds]
        collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(left, pa.int32()), lists.flatten().filter(pa.array(kept))), " ")
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        spans = pa.array([[dict(zip(("start", "length", "period"), run, strict=True)) for run in own] for own in found], kind)
        return pa.record_batch([batch.column("key"), spans, collapsed], [key, "runs", "collapsed"])

    kind = rows.schema[key].dataType.simpleString()
    named = rows.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return map_texts(named, "text", f"`{key}` {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string", handle)


def run_digests(rows: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's number of runs, the run with the most repeats, and digests of all runs and of the collapsed text."""
    found = periodic_runs(rows, key, text)
    order = F.transform("runs", lambda r: F.struct((r.length / r.period).alias("repeats"), (-r.start).alias("a"), (-r.period).alias("b"), r.alias("run")))
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r.start, r.length, r.period))
    most = found.withColumn("most", F.when(F.size("runs") > 0, F.array_max(order)).getField("run"))
    return most.select(
        key,
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
