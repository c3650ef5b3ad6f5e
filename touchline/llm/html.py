"""Main text of web pages from a conditional random field over their blocks.

A page is read into leaf blocks, the runs of text between block-level tags, each with
features of its ancestors' tags and names and of its text. A linear chain tags the blocks
as main text or not, and the likeliest tagging (Viterbi) decides. It learns from pages
whose own markup names the article; in a quarter of them that markup is hidden from the
features, so that the text features carry pages without it.

Pages are read whole. A null or empty page, or one without main text, gives the empty
text. Repeated rows give the same text. Unclosed tags end where their container does.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import crf
from touchline.llm.batches import map_texts, texts_of
from touchline.llm.sampling import labelled_sample

# Pages to learn from.
TRAINING_PAGES = 1000

_ATTRIBUTES = r"""((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)"""
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b[^>]*+(?<=/)>"
    r"|<(script|style|title|textarea|template|noscript|iframe|svg|select|button)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+){_ATTRIBUTES}(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
# Names such as `has-sidebar` tell what stands elsewhere on the page, those such as `category-search` what it is about.
_WORDS = re.compile(r"\b(?:has|no|with|without)[-_][a-z]+|(?<![\w-])(?:category|tag|format|type|status)[-_][\w-]+|([a-z]+)")
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words in tag names, classes, ids and roles that usually stand for the article, or for what surrounds it.
_MAIN = frozenset("article articlebody content entry main post story".split())
_AROUND = frozenset(
    "ad ads advert advertisement alert aside banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disclaimer "
    "discussion footer form login menu modal nav navbar navigation newsletter notice pagination popup promo promoted related replies reply "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Surroundings that hold articles or posts of their own.
_APART = frozenset("comment comments discussion related replies reply".split())
_CLOSED_BY_SAME = frozenset("p li dt dd option tr td th".split())


@dataclass
class Block:
    """A leaf block: its text, the tag it stands in, what its nearest telling ancestor stands for, and its linked share."""

    text: str
    tag: str
    place: str
    linked: float


def _place(tag: str, attributes: str, outer: str) -> str:
    """Whether an element stands for the article (`main`), its surroundings (`around`) or neither, as its parent does.

    An article may stand within surroundings, unless these hold texts of their own (`apart`).
    The page's body, and a form outside the article, may hold the whole page and tell nothing.
    An element that is an article by its tag is one whatever its names say, unless one names a comment or the like.
    """
    if outer == "apart" or tag in ("html", "body"):
        return outer
    names = {tag}
    if tag in ("article", "main"):
        whole = {name for value in _NAMES.findall(attributes) for name in value.lower().strip("\"'").split()}
        return "apart" if whole & _APART else "main"
    if "=" in attributes:
        names.update(word for value in _NAMES.findall(attributes) for word in _WORDS.findall(value.lower()))
    if tag == "form" and outer != "main":
        names.discard("form")
    if names & _APART:
        return "apart"
    if names & _AROUND:
        return "around"
    if names & _MAIN:
        return "main"
    return "around" if "header" in names and outer != "main" else outer


def read_blocks(page: str) -> list[Block]:
    """The page's blocks in order, without scripts, styles, comments and form controls."""
    blocks: list[Block] = []
    stack: list[tuple[str, str]] = [("", "none")]
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def close() -> None:
        nonlocal linked
        if text := " ".join("".join(parts).split()):
            tag, place = stack[-1]
            blocks.append(Block(text, tag, "around" if place == "apart" else place, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(html.unescape(text) if "&" in text else text)
            linked += len(parts[-1]) * in_link

    for found in _MARKUP.finditer(page):
        add(page[at : found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            in_link = not found[2] if tag == "a" else in_link
        elif tag == "br":
            parts.append(" ")
        else:
            close()
            if found[2]:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), None)
                if depth:
                    del stack[depth:]
            elif tag not in _VOID:
                if stack[-1][0] == "p" or stack[-1][0] == tag and tag in _CLOSED_BY_SAME:
                    stack.pop()
                stack.append((tag, _place(tag, found[4], stack[-1][1])))
    add(page[at:])
    close()
    return blocks


def features_of(block: Block, hidden: bool = False) -> list[str]:
    """Names of the block's features: its tag, its text and, unless they don't tell or are `hidden`, what its ancestors stand for."""
    place = "" if hidden or block.place == "none" else f"place {block.place}"
    words = block.text.count(" ") + 1
    text = f"words {min(words.bit_length(), 8)}, linked {round(3 * block.linked)}, stop {block.text[-1] in '.!?:;'}"
    return [place, text, f"tag {block.tag}", "letter" if block.text[0].isalnum() else f"mark {block.text[0]}"]


@dataclass
class PageModel:
    """The fitted field: feature names with their weights, the bias and the chain."""

    weights: dict[str, float]
    bias: float
    chain: crf.Chain

    def extract(self, pages: list[str]) -> list[str]:
        """Each page's main blocks, joined by blank lines."""
        read = [read_blocks(page) for page in pages]
        blocks = [block for page in read for block in page]
        get = self.weights.get
        # Where everything stands within surroundings, these are a frame of the whole page and tell nothing.
        framed = [hidden for page in read for hidden in [all(block.place == "around" for block in page)] * len(page)]
        names = map(features_of, blocks, framed)
        emissions = np.array([self.bias + sum(get(name, 0.0) for name in found) for found in names])
        sizes = np.array([len(page) for page in read], np.int64)
        first = np.zeros(len(blocks), bool)
        first[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
        main = iter(self.chain.decode(emissions, first).tolist())
        return ["\n\n".join([block.text for block in page if next(main)]) for page in read]


def fit_pages(pages: list[str]) -> PageModel:
    """Fit the field to pages, taking as main text what the markup of those that name an article puts there."""
    names: dict[str, int] = {"": 0, "bias": 1}
    rows, first, labels = [], [], []
    random = np.random.default_rng(11)
    for number, page in enumerate(pages):
        blocks = read_blocks(page)
        if not any(block.place == "main" for block in blocks):
            continue
        hidden = number % 4 == 3
        main = [block for block in blocks if block.place == "main"]
        for block in [b for b in blocks if b.place == "around" and random.random() < 0.5]:
            # Notices and comments may stand anywhere, also within an article, and be paragraphs too.
            # Only the place tells notices that read like the article from lists of links within it.
            blocks.remove(block)
            like = block if hidden else main[random.integers(len(main))]
            moved = Block(like.text, str(random.choice([block.tag, "p"])), block.place, like.linked)
            blocks.insert(int(random.integers(len(blocks) + 1)), moved)
            if not hidden:
                blocks.insert(int(random.integers(len(blocks) + 1)), Block(block.text, block.tag, "main", block.linked))
        for i, block in enumerate(blocks):
            rows.append([1] + [names.setdefault(name, len(names)) for name in features_of(block, hidden)])
            first.append(i == 0)
            labels.append(int(block.place == "main"))
    # Where no page names an article, a block counts as main for its place alone.
    if not rows:
        return PageModel({"place around": -4.0}, 1.0, crf.Chain())
    chain, weights = crf.fit(np.array(rows), len(names), np.array(first), np.array(labels), rounds=300, decay=0.005)
    return PageModel({name: float(weights[i]) for name, i in names.items() if i > 1}, float(weights[1]), chain)


def fit_extraction(rows: DataFrame, key: str = "page_id", page: str = "html") -> PageModel:
    """Fit the field to a bounded sample of pages."""
    sample = labelled_sample(rows.where(F.length(page) > 0).select(key, page, F.lit(1).alias("all")), key, "all", TRAINING_PAGES)
    return fit_pages(sorted(sample.select(page).toArrow().column(0).to_pylist()))


def extract_text(rows: DataFrame, model: PageModel, key: str = "page_id", page: str = "html") -> DataFrame:
    """Each row's `key` and the main `text` of its page."""
    kind = rows.schema[key].dataType.simpleString()

    def handle(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch({key: batch.column(key), "text": pa.array(model.extract(texts_of(batch, page)), pa.string())})

    return map_texts(rows.select(key, page), page, f"`{key}` {kind}, text string", handle)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page, with its `url` and length in characters."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    named = pages.select(F.struct("page_id", "url").alias("page"), "html", "page_id")
    found = extract_text(named, fit_extraction(named), "page")
    return found.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))
