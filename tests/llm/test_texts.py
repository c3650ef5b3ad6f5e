"""Toxicity, language, quality and packing against brute force, on small texts that the tests make up."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from touchline.llm import language, packing, pieces, quality, toxicity

ODD_TEXTS = [None, "", " \n\t ", "§§ 123 !!", "word " * 3000, "x" * 5000, "Ünïcödé ▁ 𝔘 名前 é 'S", "a\nb\na\n\n \na"]
DOCUMENTS = "doc_id long, text string, score string, id string"


def documents(spark, texts):
    """Rows with a null id, a repeated row, and extra columns named like those that operators add."""
    rows = [(i, text, "own", "own") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], (None, "no id here", None, None)], DOCUMENTS)


def made_up_corpus(n: int = 400) -> tuple[list[str], np.ndarray]:
    """Invented sentences; the toxic ones hold an invented insult, some only its stem with an ending."""
    pick = random.Random(5)
    words = ["".join(pick.choice("bdklmnrst") + pick.choice("aeiou") for _ in range(pick.randint(1, 4))) for _ in range(300)]
    texts, toxic = [], []
    for i in range(n):
        text = [pick.choice(words) for _ in range(pick.randint(15, 60))]
        if i % 4 == 0:
            for _ in range(2):
                text.insert(pick.randrange(len(text)), pick.choice(["grumpf", "zworkel" + pick.choice(["in", "ak", "om", "us", "ei"])]))
        texts.append(" ".join(text) + ".")
        toxic.append(i % 4 == 0)
    return texts, np.array(toxic, np.int64)


def test_toxicity_learns_words_and_stems_and_names_them(spark):
    texts, toxic = made_up_corpus()
    model = toxicity.fit_texts(texts[:300], toxic[:300])
    scores, spans = model.score(texts[300:])
    assert ((scores >= 0.5) == toxic[300:]).mean() > 0.97
    text = "Bado keli. ZWORKELUM natu grumpf."
    found = model.score([text])[1][0]
    assert {text[s["start"] : s["end"]] for s in found} == {"ZWORKELUM", "grumpf"}
    scored = toxicity.score_toxicity(documents(spark, [*ODD_TEXTS, texts[0]]), model).collect()
    assert len(scored) == len(ODD_TEXTS) + 3
    assert all(row.score == 0 for row in scored[:4])
    kept = toxicity.drop_toxic(documents(spark, [*ODD_TEXTS, texts[0]]), model)
    assert kept.columns == ["doc_id", "text", "score", "id"] and kept.count() == len(ODD_TEXTS) + 1


def test_toxicity_without_labels_scores_zero(spark):
    empty = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(documents(spark, ["a b"]), empty)
    assert [row.score for row in toxicity.score_toxicity(documents(spark, ["a b"]), model).collect()] == [0, 0, 0]


def test_language_of_clear_texts_and_odd_ones(spark):
    one = [f"the cat and the dog went with number {i} through the thick forest" for i in range(30)]
    two = [f"der Hund und die Katze gingen mit Nummer {i} durch den dichten Wald" for i in range(30)]
    rows = spark.createDataFrame([(i, t, "en" if i < 30 else "de") for i, t in enumerate(one + two)], "doc_id long, text string, lang string")
    model = language.fit_languages(rows)
    names, score, rejected = model.predict(["the dog and the forest", "die Katze und der Wald", "", "12 §", "かなカナ漢字"])
    assert names[:4] == ["en", "de", "und", "und"] and rejected[2:].all() and not rejected[:2].any()
    assert (score >= 0).all() and (score <= 1).all()
    assert language.predict_languages(documents(spark, ODD_TEXTS), model).count() == len(ODD_TEXTS) + 2
    # Digits, an emoji with its variation selector, and accents without a letter.
    assert model.predict(["☀️ 123", "123 !", "\u0301 \u0308", ""])[0] == ["und"] * 4
    nothing = language.fit_languages(rows.where("false"))
    assert nothing.predict(["the dog"])[0] == ["und"]


@pytest.mark.parametrize("seed", range(4))
def test_quality_counts_match_brute_force(seed):
    pick = random.Random(seed)
    texts = [x or "" for x in ODD_TEXTS] + [" ".join(pick.choice("ab|\n") for _ in range(pick.randint(1, 80))) for _ in range(40)]
    counts, features = quality.document_statistics(texts)
    assert np.isfinite(features).all()
    for text, found in zip(texts, counts.tolist(), strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        assert found == [len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)]


def test_quality_trees_keep_their_direction():
    rng = np.random.default_rng(1)
    x = rng.random((2000, 2))
    y = (x[:, 0] + rng.normal(0, 0.3, 2000) < 0.5).astype(float)
    model = quality.fit_trees(x, y, np.array([-1, 0]))
    assert ((model.score(x) > 0) == (y == 1)).mean() > 0.75
    line = np.column_stack((np.linspace(0, 1, 200), np.full(200, 0.5)))
    assert (np.diff(model.score(line)) <= 1e-9).all()


def test_packing_holds_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [*ODD_TEXTS, *made_up_corpus(60)[0]]
    rows = packing.pack_documents(documents(spark, texts).where("doc_id is not null").dropDuplicates(["doc_id"]).coalesce(1), path, window=256).collect()
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.CLOSING_ID]
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [t for r in own for t in r.ids] == ids and {r.doc_tokens for r in own} == {len(ids)}
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.length == len(r.ids) for r in own)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    padding = sum(256 - n for n in sequences.values() if n.bit_count() > 1)
    assert max(sequences.values()) <= 256 and padding < 0.05 * sum(sequences.values())


@pytest.mark.parametrize("seed", range(5))
def test_cut_plan_costs_least(seed):
    pick = random.Random(seed)
    window = 16
    places = [0]
    while len(places) < 12:
        places.append(places[-1] + pick.randint(1, 7))
    prices = [0] + [pick.choice([0, 2, 5]) for _ in places[1:]]
    useful = {window >> k for k in (0, 1, 2, 3)}

    def cost(cuts):
        lengths = [b - a for a, b in zip([0, *cuts], cuts, strict=False)]
        return sum(0 if n in useful else window - n for n in lengths) + sum(prices[places.index(c)] for c in cuts) if max(lengths) <= window else np.inf

    every = [[p for i, p in enumerate(places[1:-1]) if mask >> i & 1] + [places[-1]] for mask in range(1 << 10)]
    assert cost(packing.plan_cuts(places, prices, window, last=True)) == min(map(cost, every))


def test_pieces_round_trip_and_best_score(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = documents(spark, [text and text.replace("▁", "") for text in ODD_TEXTS])
    encoded = pieces.encode_pieces(rows, path)
    assert all(row.exact for row in encoded.collect())
    decoded = {r.doc_id: r.text for r in pieces.decode_pieces(encoded, path).collect()}
    assert all(decoded[r.doc_id] == (r.text or "") for r in rows.collect())
    with open(path, "rb") as file:
        model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    codec = pieces.PieceCodec(model.SerializeToString())
    known = {word: score for word, (_, score, _) in codec._automaton.items()}
    for word in ["▁thereafter", "▁andand", "ononthe"]:
        best = [0.0] + [-np.inf] * len(word)
        for end in range(1, len(word) + 1):
            best[end] = max((best[a] + known[word[a:end]] for a in range(end) if word[a:end] in known), default=-np.inf)
        spelled = [codec._spelled[i].decode().replace(" ", "▁") for i in codec.segment(word)]
        assert "".join(spelled) == word and sum(known[p] for p in spelled) == best[-1]


def test_merged_pieces_equal_the_models_own_encoder():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    codec, own = pieces.PieceCodec(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    pick = random.Random(6)
    texts = ["the cat and the other one", *filter(None, ODD_TEXTS), *made_up_corpus(40)[0]]
    texts += ["".join(pick.choice(pick.choice(["a b  e", "then on", "\n  xé名𝔘=-", "aaa   ---="])) for _ in range(pick.randint(1, 30))) for _ in range(2000)]
    assert [ids.tolist() for ids in codec.encode(texts)] == own.encode(texts)
