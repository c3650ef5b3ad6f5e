"""Near duplicates, boilerplate lines, top-k search, page extraction and archives on small made-up rows."""

from __future__ import annotations

import io
import random
from itertools import combinations, product

import numpy as np
import xxhash

from touchline.llm import crf, html, lines, nearest, simhash, warc
from touchline.llm.components import connected_components


def reach(nodes, links):
    """The smallest node reachable from each, by repeated passes."""
    found = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    return found


def test_components_match_brute_force(spark):
    pick = random.Random(3)
    links = [(pick.randrange(80), pick.randrange(80)) for _ in range(60)] + [(i, i + 1) for i in range(100, 140)]
    expected = {n: c for n, c in reach({n for link in links for n in link}, links).items() if n != c}
    found = connected_components(spark.createDataFrame([*links, links[0], (None, 5)], "high long, low long"))
    assert dict(map(tuple, found.collect())) == expected
    assert connected_components(spark.createDataFrame([], "high long, low long")).count() == 0


def test_near_links_find_all_pairs_in_reach(spark):
    pick = random.Random(4)
    bits = [pick.getrandbits(64) for _ in range(30)]
    bits += [b ^ sum(1 << i for i in pick.sample(range(64), pick.randint(1, 6))) for b in bits for _ in range(4)]
    bits = sorted(set(bits))
    signed = [b - (1 << 64) if b >> 63 else b for b in bits]
    heads = spark.createDataFrame(list(enumerate(signed)), "id long, bits long")
    expected = {(a, b) for a, b in combinations(range(len(bits)), 2) if (bits[a] ^ bits[b]).bit_count() <= 4}
    for segments in (2, 3):
        assert {tuple(sorted(r)) for r in simhash.near_links(heads, 4, segments).collect()} == expected


def test_fingerprint_and_duplicates_of_odd_texts(spark):
    text = "One two three FOUR five six seven"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(4)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2)
    assert simhash.fingerprints([text, "", " \n"]).tolist() == [expected, 0, 0]
    rows = [(5, text, "x"), (3, text + "\n", "x"), (7, None, "x"), (6, "", "x"), (9, "quite another text", "x"), (9, "quite another text", "x"), (None, text, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits string")
    found = {(r.id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {(5, 3), (3, 3), (7, 6), (6, 6), (9, 9), (None, 3)}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id or 0 for r in kept.collect()) == [0, 3, 6, 9]
    assert simhash.drop_near_duplicates(docs.where("false")).count() == 0


def test_boilerplate_lines_go_and_copies_stay(spark):
    frame = "Subscribe to the list"
    rows = [("a", f"story {i} begins and goes on for quite a while\n {frame} \nits end, number {i}") for i in range(20)]
    rows += [("b", f"{frame}\nonly here, in one text of this site")] + [("c", "one article\ncopied many times")] * 20
    rows += [(None, frame), ("a", None), ("a", "")]
    pages = spark.createDataFrame([(s, t, "x") for s, t in rows], "source string, text string, boilerplate_site string")
    found = lines.drop_boilerplate_lines(pages, ratio=0.3)
    expected = [(s, t.replace(f" {frame} \n", "") if s == "a" and t else t, "x") for s, t in rows]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert lines.drop_boilerplate_lines(pages.where("false")).count() == 0


def test_short_pages_lose_boilerplate_and_near_copies_keep_their_lines(spark):
    pick = random.Random(8)

    def words(n):
        return " ".join("".join(pick.choices("abcdefghij", k=6)) for _ in range(n))

    menu, article = "Home, results, tables, teams and the whole archive", [words(60) for _ in range(10)]
    stories = [f"{menu}\n{words(30)}" for _ in range(20)]
    copies = ["\n".join([*article, f"Seen {i} times"]) for i in range(10)]
    pages = spark.createDataFrame([("a", text) for text in [*stories, f"{menu}\nSoon.", menu, *copies]], "source string, text string")
    found = [row.text for row in lines.drop_boilerplate_lines(pages, ratio=0.1).collect()]
    assert sorted(found) == sorted([*(story.split("\n")[1] for story in stories), "Soon.", "", *copies])


def test_blank_lines_code_and_common_headings_stay(spark):
    menu, pick = "Home, results, tables, teams and the whole archive", random.Random(9)

    def body(i):
        story = " ".join("".join(pick.choices("abcdefghij", k=6)) for _ in range(30))
        return f"{story}\r\n\r\n\t\n{{\n}}\n" + ("Introduction\n" if i % 25 == 0 else "") + f"number {i}"

    bodies = [body(i) for i in range(300)]
    pages = spark.createDataFrame([("a", f" {menu}\t\r\n{text}" if i % 9 == 0 else text) for i, text in enumerate(bodies)], "source string, text string")
    assert sorted(row.text for row in lines.drop_boilerplate_lines(pages).collect()) == sorted(bodies)


def test_boilerplate_is_every_line_on_enough_pages(spark):
    pick = random.Random(10)
    frame = [f"the {name} line of this site's many frames" for name in "abcdefgh"]
    pages = []
    for i in range(120):
        own = [" ".join("".join(pick.choices("abcdefghij", k=6)) for _ in range(40)) for _ in range(2)]
        pages.append((f"s{i % 2}", "\n".join([own[0], *(line for n, line in enumerate(frame) if pick.random() < n / 20), own[1]])))
    found = lines.drop_boilerplate_lines(spark.createDataFrame(pages, "source string, text string"), ratio=0.15)
    expected = []
    for site, text in pages:
        near = [other.split("\n") for s, other in pages if s == site]
        kept = [line for line in text.split("\n") if sum(line in other for other in near) <= max(0.15 * len(near), 4)]
        expected.append((site, "\n".join(kept)))
    assert sorted(map(tuple, found.collect())) == sorted(expected) != sorted(pages)


def test_small_sites_lose_lines_that_most_of_their_pages_share(spark):
    menu = "Home and results"
    rows = [("four", f"{menu}\nstory {n} of this site") for n in ("one", "two", "three", "four")] + [("single", f"{menu}\nall there is")]
    rows += [("six", f"{menu}\nreport {n} on it" if n in "abc" else f"report {n} on it") for n in "abcdef"]
    pages = spark.createDataFrame(rows, "source string, text string")
    expected = [(site, text.replace(f"{menu}\n", "") if site == "four" else text) for site, text in rows]
    assert sorted(map(tuple, lines.drop_boilerplate_lines(pages).collect())) == sorted(expected)


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-9, 9, (300, 6)).astype(float)
    vectors[40:120] = vectors[40]  # copies, so that ties are settled by id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(500, None), (501, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (502, [float("nan")] * 6), (503, [1.0]), (None, [99.0] * 6), (504, [])]
    data = spark.createDataFrame(rows + odd, "id long, vector array<double>")
    found = {(r.query_id, r["rank"]): (r.id, r.score) for r in nearest.top_k(data, data.where("id % 10 = 0"), 3).collect()}
    expected = {}
    for q in range(0, 300, 10):
        order = sorted((i for i in range(300) if i != q), key=lambda i: (-(vectors[i] @ vectors[q]), i))[:3]
        expected |= {(q, n): (i, vectors[i] @ vectors[q]) for n, i in enumerate(order, 1)}
    assert found == expected
    assert nearest.top_k(data.where("false"), data.where("false"), 3).count() == 0
    assert nearest.top_k(data.where("id < 2"), data.where("id = 0"), 3).count() == 1


def test_pages_keep_the_article_only(spark):
    page = (
        '<html><head><title>t</title></head><body><nav><a href="/">Home</a></nav><article><h1>Title {0}</h1><p>First &amp; <b>bold</b> words of {0}.'
        '<p>Second\n part, long enough to read.</article><div class="ad">Buy it now.</div><footer>&copy; site</footer>'
    )
    model = html.fit_pages([page.format(i) for i in range(40)])
    expected = "Title 7\n\nFirst & bold words of 7.\n\nSecond part, long enough to read."
    assert model.extract([page.format(7), "", "<script>if (a < b) {}</script>", "<p"]) == [expected, "", "", ""]
    other = '<div class="content"><h1>News</h1><p>A sentence of the story.</p><div class="comments"><p>I disagree, as ever.</p></div></div>'
    assert model.extract([other]) == ["News\n\nA sentence of the story."]
    rows = spark.createDataFrame([(1, page.format(1), "x"), (1, None, "x"), (None, "", "x")], "page_id long, html string, text string")
    assert sorted(r.text for r in html.extract_text(rows, model).collect()) == ["", "", expected.replace("7", "1")]
    assert html.fit_extraction(rows.where("false")).extract([""]) == [""]


def test_articles_within_forms_and_framed_bodies_are_kept():
    page = (
        '<body><nav><a href="/">Home</a></nav><article><h1>Title {0}</h1><p>First words of {0}.<p>Second part, long enough to read.</article>'
        '<div class="ad">Buy it now.</div><footer>&copy; site</footer>'
    )
    model = html.fit_pages([page.format(i) for i in range(40)])
    story = "<h1>Cup final</h1><p>The home side won again.</p>"
    around = '<nav><a href="/">Home</a></nav>{}<div class="sidebar"><p>Tables.</p></div>'
    for frame in ['<form id="aspnetForm">{}</form>', '<body class="has-sidebar">{}</body>', '<div class="sidebar-page">{}</div>']:
        assert model.extract([frame.format(around.format(f"<article>{story}</article>"))]) == ["Cup final\n\nThe home side won again."]
    assert model.extract([f'<div class="sidebar"><nav><a href="/">Home</a></nav>{story}</div>']) == ["Cup final\n\nThe home side won again."]
    replies = f'<article>{story}</article><div class="comments"><article><p>I disagree, as ever.</p></article></div>'
    assert model.extract([replies]) == ["Cup final\n\nThe home side won again."]


def test_articles_are_kept_whatever_their_names_say():
    page = (
        '<body><nav><a href="/">Home</a></nav><article><h1>Title {0}</h1><p>First words of {0}.<p>Second part, long enough to read.</article>'
        '<div class="ad">Buy it now.</div><footer>&copy; site</footer>'
    )
    model = html.fit_pages([page.format(i) for i in range(40)])
    story = "<h1>Cup final</h1><p>The home side won again.</p>"
    for tag, names in [("article", "category-search"), ("article", "tag-ads"), ("article", "category-social comment-status-open"), ("div", "tag-ads")]:
        text = f'<a class="skip" href="#c">Skip</a><nav><a href="/">Home</a></nav><{tag} class="post hentry {names}">{story}</{tag}><div class="sidebar"><p>Tables.</p></div>'
        assert "Cup final\n\nThe home side won again." in model.extract([text])[0]
        assert "Tables" not in model.extract([text])[0]
    reply = f'<article>{story}</article><section><article class="comment"><p>I disagree, as ever.</p></article></section>'
    assert model.extract([reply]) == ["Cup final\n\nThe home side won again."]


def test_tags_and_marginals_equal_enumeration():
    rng = np.random.default_rng(3)
    for _ in range(60):
        sizes = rng.integers(1, 7, 3)
        chain = crf.Chain(float(rng.normal()), rng.normal(size=(2, 2)))
        emissions, first = rng.normal(size=sizes.sum()), np.zeros(sizes.sum(), bool)
        first[np.cumsum(sizes) - sizes] = True
        states, shares = chain.decode(emissions, first), chain.marginals(emissions, first)
        for start, n in zip(np.cumsum(sizes) - sizes, sizes, strict=True):
            every = np.array(list(product((0, 1), repeat=int(n))))
            score = every @ emissions[start : start + n] + every[:, 0] * chain.start + chain.transitions[every[:, :-1], every[:, 1:]].sum(axis=1)
            assert (states[start : start + n] == every[score.argmax()]).all()
            weight = np.exp(score) / np.exp(score).sum()
            assert np.allclose(shares[start : start + n], weight @ every)


def test_text_after_a_self_closing_icon_is_kept():
    page = '<p>Before</p><svg class="icon"/><p>Between</p><svg width="9"><path d="M0"/><text>icon</text></svg><p>After</p>'
    assert [block.text for block in html.read_blocks(page)] == ["Before", "Between", "After"]


def test_archives_round_trip_with_and_without_dictionary(spark, scratch):
    pages = [(f"urn:{i}", f"http://h/{i}" if i % 3 else None, "urn:0" if i == 5 else None, "D", f"<p>page {i % 7}</p>" * i) for i in range(60)] + [("urn:x", None, None, "D", None)]
    records = spark.createDataFrame(pages, "record_id string, url string, refers_to string, payload_digest string, payload string")
    trained = warc.train_dictionary(records.where("length(payload) > 0"), "record_id", "payload")
    for number, dictionary in enumerate((b"", trained)):
        archives = warc.write_archives(records, f"{scratch}/{number}", dictionary)
        found = {r.record_id: r for r in warc.read_archives(archives).collect()}
        assert len(found) == 61 and all(r.error is None for r in found.values())
        for name, url, refers_to, _, payload in pages:
            data, row = (payload or "").encode(), found[name]
            assert (row.url, row.refers_to, row.payload_bytes) == (url, refers_to, len(data))
            assert row.payload == (None if refers_to else data)


def test_broken_archives_are_named():
    record = warc.format_record("response", "urn:1", None, None, "D", b"text")
    assert warc.parse_record(record)["error"] is None
    assert warc.parse_record(record[:-5])["error"] == "wrong record length"
    assert warc.parse_record(record.replace(b"WARC/1.1", b"HTTP/1.1"))["error"] == "no WARC version"
    whole = warc.zstandard.ZstdCompressor().compress(record)
    assert [r["error"] for r in warc.read_archive(io.BytesIO(whole + whole[:-3]))] == [None, "broken frame: the archive ends within it"]
    assert list(warc.read_archive(io.BytesIO(b""))) == []
