"""Each operator on small made-up rows, against a plain Python version, an
exact round trip or labels it hasn't seen. All tables hold nulls, empty texts,
repeated rows and a column that clashes with an operator's own."""

from __future__ import annotations

import itertools
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from curbscope.llm import benchmark_leaks, jaccard_join, packing, page_text, quality, secrets, sharding, toxicity
from curbscope.llm.chat_template import TemplateError, compile_template, escape, fold, parse, unescape
from curbscope.llm.conversations import conversation_digests, format_conversations
from curbscope.llm.stages import Stages
from curbscope.llm.tokens import tokenizer

SCHEMA = "doc_id long, text string, source string, label string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Documents made up for the tests: copies, near copies, shared openings, odd rows."""
    rng, rows = random.Random(5), []
    opening = sentence(rng, 30)
    for i in range(60):
        words = (opening + " " + sentence(rng, rng.randint(5, 150))).split()
        rows.append(" ".join(words))
        for _ in range(i % 4):
            changed = list(words)
            for _ in range(rng.randint(0, 4)):
                changed[rng.randrange(len(changed))] = sentence(rng, 1)
            rows.append(" ".join(changed).upper() if i % 2 else "\t".join(changed))
    rows += ["", None, "  \n", "one", "ONE", "two words", "a b c", "one  <|endoftext|> two<|endoftext|>\n", sentence(rng, 8000), "été 你好 \U0001f600"]
    out = [(i, t, f"s{i % 3}" if i % 5 else None, "x") for i, t in enumerate(rows)]
    return [*out, out[3], out[-1], (None, rows[0], None, None)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(3)


def shingles(text: str | None, n: int) -> set[tuple]:
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", folded)
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("words,percent,block", [(3, 90, 2048), (5, 80, 2048), (1, 60, 2048), (2, 60, 3)])
def test_near_copy_groups(documents, texts, words, percent, block, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)  # a small one parts large groups
    sets = [shingles(text, words) for _, text, *_ in texts]
    parent = list(range(len(sets)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in itertools.combinations(range(len(sets)), 2):
        common = len(sets[i] & sets[j])
        if common and 100 * common >= percent * len(sets[i] | sets[j]):
            parent[root(i)] = root(j)
    least = defaultdict(list)
    for i, (doc_id, *_) in enumerate(texts):
        least[root(i)] += [doc_id] if doc_id is not None else []
    want = Counter((d, len(s), min(least[root(i)]) if s else d) for i, ((d, *_), s) in enumerate(zip(texts, sets)))
    got = jaccard_join.jaccard_groups(documents, words, percent).select("doc_id", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, got)) == want


def test_texts_travel_only_for_sets_that_can_be_similar(spark, monkeypatch):
    rng, asked, texts_of = random.Random(8), [], jaccard_join._texts_of
    passage = sentence(rng, 30)
    rows = [f"{passage} {sentence(rng, 90)}" for _ in range(12)]  # these share a passage, no more
    rows += [f"{rows[0]} end", f"{rows[1]} end"]

    def noted(wanted, *others):
        asked.append(wanted.count())
        return texts_of(wanted, *others)

    monkeypatch.setattr(jaccard_join, "_texts_of", noted)
    got = jaccard_join.jaccard_groups(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), 3, 90)
    assert {r.doc_id: r.component_id for r in got.collect()} == {i: i for i in range(12)} | {12: 0, 13: 1}
    assert all(n <= 4 for n in asked)


def test_tokenizer_remembers_a_bounded_number_of_pieces():
    encoder = tokenizer()
    text = " ".join(f"x{i}" for i in range(300_000))
    first = encoder.encode(text)
    assert len(encoder.known) <= 250_000
    assert encoder.encode(text) == first == encoder._whole(text)


def test_similar_sets_share_one_of_their_first_shingles():
    rng = np.random.default_rng(7)
    for percent, common, others in ((80, 80, 10), (80, 28, 3), (90, 90, 5), (60, 30, 10), (90, 9, 0), (80, 1, 0)):
        for _ in range(200):
            hashes = rng.integers(0, 2**63, common + 2 * others).astype(np.uint64)
            one, two = (np.sort(np.concatenate([hashes[:common], x])) for x in np.split(hashes[common:], 2))
            assert 100 * common >= percent * len(hashes)
            commonness = rng.integers(2, 12, jaccard_join.COUNTERS).astype(np.uint8) if _ < 3 else commonness
            first = [set(jaccard_join.first_shingles(x, commonness, percent)) for x in (one, two)]
            assert first[0] & first[1]


def test_count_tree_finds_all_that_the_bound_allows():
    rng = np.random.default_rng(2)
    points = rng.poisson(3, (300, jaccard_join.COORDINATES)) + 4 * rng.integers(0, 2, (300, 1))
    tree = jaccard_join.CountTree(points)
    for q in points[:20]:
        overlap, size = np.minimum(points, q).sum(1), points.sum(1) + q.sum()
        assert set(tree.search(q, 70)) == set(np.flatnonzero(170 * overlap >= 70 * size))


def test_contained_items(spark, documents, texts):
    item = " ".join(texts[0][1].split()[5:40])
    changed = item.split()
    changed[17] = "other"  # breaks 5 of 31 shingles
    items = [(1, item.upper(), "x"), (0, item.replace(" ", ", "), "x"), (2, "few words", "x"), (3, None, "x"), (4, " ".join(changed), "x")]
    got = benchmark_leaks.contained_items(documents, spark.createDataFrame(items, "item_id long, text string, lang string"))
    want = set()
    for i, text in ((0, item), (1, item), (4, " ".join(changed))):
        own = shingles(text, 5)
        want |= {(d, i, len(own & shingles(t, 5))) for d, t, *_ in texts if 100 * len(own & shingles(t, 5)) >= 80 * len(own)}
    assert {(r.doc_id, r.item_id, r.n_shared) for r in got.collect()} == want and len(want) > 3


def test_secrets(spark):
    # keys and tokens made up for this test
    random_token = "q7Zt0VxK2mPdR9sLwB4nYc8HfJ3gTa6UeXi1oM5vD-kQzWbN"
    rows = [
        (0, f"so token = \"abcd1234\" and \U0001f600 PASSWORD:short, passwd=longenoughé {random_token} end"),
        (1, "AKIA" + "A1" * 8 + " AKIA123 " + "0f" * 16 + " " + "ab" * 15),
        (2, None),
        (3, ""),
        (4, "internationalizationalisticness ordinarywordsthatareverylong " * 30),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [(secrets.KINDS[s.kind - 1], dict(rows)[r.doc_id][s.start : s.end]) for s in r.secrets] for r in secrets.find_secrets(docs).collect()}
    assert found[0] == [("assign", 'token = "abcd1234'), ("assign", "passwd=longenough"), ("random", random_token)]
    assert found[1] == [("access", "AKIA" + "A1" * 8), ("hex", "0f" * 16)]
    assert found[2] == found[3] == found[4] == []
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(docs).collect()}
    assert clean[0] == "so [SECRET]\" and \U0001f600 PASSWORD:short, [SECRET]é [SECRET] end"
    assert clean[2] is None and clean[4] == rows[4][1]


def test_base_spans_equal_those_of_python(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("doc_id", "text")
    letters = "password secret= token: AKIA 0123456789abcdef Zé \n'\"".split(" ")
    rng = random.Random(10)
    made_up = [(-i - 1, "".join(rng.choice(letters) * rng.randrange(1, 4) for _ in range(rng.choice([5, 40, 900])))) for i in range(60)]
    rows = rows.unionAll(spark.createDataFrame(made_up, rows.schema))
    for r in secrets.find_secrets(rows).collect():
        want = set()
        for kind, pattern, least in ((1, secrets.ASSIGN, 8), (2, secrets.ACCESS, 0), (3, secrets.HEX, 0)):
            matches = re.finditer(pattern, r.text or "")
            want |= {(m.start(), m.end(), kind) for m in matches if len(m[2] if kind == 1 else m[0]) >= least}
        assert {tuple(x) for x in r.secrets if x.kind < 4} == want


def test_secrets_in_a_long_text_and_clashing_names(spark):
    # Made-up credentials.
    line = "an ordinary_token_of_some_length and password=hunter2hunter2 é\n"
    names = ["secrets", "_base", "_limits", "_tokens", "_tested", "row", "stays", "key", "_key"]
    rows = [(1, line * 20_000, *names), (2, None, *names), (3, "", *names), (3, "", *names)]
    schema = ", ".join(["doc_id long, text string", *(f"{n} string" for n in names)])
    got = secrets.redact_secrets(spark.createDataFrame(rows, schema)).collect()
    want = [(1, line.replace("password=hunter2hunter2", "[SECRET]") * 20_000, *names), *rows[1:]]
    assert sorted(map(tuple, got), key=lambda r: r[0]) == want


def test_random_key_after_an_equals_sign(spark):
    # a key made up for this test, after names that no pattern knows
    key = "q7Zt0VxK2mPdR9sLwB4nYc8HfJ3gTa6UeXi1oM5vD-kQzWbN"
    rows = [(i, f"{name}={key}") for i, name in enumerate(("private_key", "AccountKey", "https://example.org/?sig"))]
    found = secrets.redact_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {i: text.replace(key, "[SECRET]") for i, text in rows}


def test_random_keys_of_every_encoding(spark):
    # keys and ordinary tokens made up for this test
    rng, rows = random.Random(8), []
    word = lambda: "".join(rng.choice("eeeettaaooiinnsshrrdlucmfwygpbvk") for _ in range(rng.randint(3, 9)))
    for i in range(3000):
        words = [word() for _ in range(8)]
        number = str(rng.randrange(10**25, 10**26))
        kinds = ("/".join(words), "_".join(words), "".join(words).upper(), number, f"{''.join(words[:5])}{i}".upper())
        rows.append((i, rng.choice(kinds)[:40]))
    alphabets = ("0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/")
    keys = {(k, n, i): "".join(rng.choice(letters) for _ in range(n)) for k, letters in enumerate(alphabets) for n in (32, 40) for i in range(20)}
    rows += [(5000 + i, f"key {key} end") for i, key in enumerate(keys.values())]
    found = {r.doc_id for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect() if r.secrets}
    by_kind = Counter(name[:2] for i, name in enumerate(keys) if 5000 + i in found)
    assert len(by_kind) == 6 and min(by_kind.values()) >= 18, by_kind
    assert sum(i < 5000 for i in found) <= 2


def test_packing_covers_every_token_once(documents, texts):
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = Counter((d, *encoder.encode(t or "", add_special_tokens=False).ids, 0) for d, t, *_ in texts)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(documents).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        pieces[r.doc_id].append((r.start, r.doc_tokens, ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    for own in sequences.values():
        assert [o for o, _ in sorted(own)] == [sum(n for _, n in sorted(own)[:i]) for i in range(len(own))]
    filled = sorted(sum(n for _, n in own) for own in sequences.values())
    assert filled[1:] == [packing.LENGTH] * (len(filled) - 1)
    for doc_id in {d for d, *_ in want}:
        copies = sum(n for key, n in want.items() if key[0] == doc_id)
        covered = Counter((s + i, x) for s, _, ids in pieces[doc_id] for i, x in enumerate(ids))
        assert covered == Counter(x for key, n in want.items() if key[0] == doc_id for _ in range(n) for x in enumerate(key[1:])), (doc_id, copies)


def test_windows_keep_the_mixture():
    queues = {0: [(i, 700) for i in range(300)], 1: [(1000 + i, 90) for i in range(1000)], 2: [(5000, 30_000)]}
    total, served, most = sum(n for q in queues.values() for _, n in q), Counter(), 0
    owner = {piece: q for q, pieces in queues.items() for piece, _ in pieces}
    for window, part in itertools.groupby(packing.fill_windows(queues), key=lambda x: x[0]):
        for _, _, piece, _, n in part:
            served[owner[piece]] += n
        done = sum(served.values())
        assert done == min(total, (window + 1) * packing.LENGTH)
        most = max(most, *(abs(served[q] - done * sum(n for _, n in own) / total) for q, own in queues.items()))
    assert sum(served.values()) == total and most < 2 * packing.LEAST_PIECE


def test_mixture_blocks_meet():
    mixture = packing.Mixture({0: 9_000_000, 1: 500_000, 2: 3}, {0: 0.5, 1: 0.5})
    for queue, total in mixture.totals.items():
        cuts = [mixture.position(queue, b) for b in range(mixture.blocks + 1)]
        assert cuts[0] == 0 and cuts[-1] == total and cuts == sorted(cuts)
        for at in {0, total // 2, total - 1, *(c for c in cuts if c < total)}:
            assert cuts[(b := mixture.block(queue, at))] <= at < cuts[b + 1]


def test_shards(spark, documents, texts):
    keys = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 40_000)
    eight, nine = sharding.jump_hash(keys, 8), sharding.jump_hash(keys, 9)
    assert set(nine[eight != nine]) == {8} and abs((eight != nine).mean() - 1 / 9) < 0.01
    assert np.abs(np.bincount(eight) - 5000).max() < 350
    rows = sharding.numbered(documents.withColumn("shard", sharding.shard_of(F.col("doc_id"), 4)), "shard", Stages(spark, "test")).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert len(rows) == len(texts) and all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_ordered_grades():
    rng, words = random.Random(4), {0: "bad", 1: "poor", 2: "good", 3: "great"}
    grades = np.array([i % 4 for i in range(400)])
    texts = [" ".join(rng.choice([words[g], words[min(3, g + 1)], "the", "of"]) for _ in range(60)) for g in grades]
    model = quality.GradeModel(*quality.fit_grades(grades[:300], pa.chunked_array([texts[:300]])))
    assert list(model.thresholds) == sorted(model.thresholds) and model.grades == [0, 1, 2, 3]
    above = model.above(pa.array([*texts[300:], "", None]))
    assert (np.abs(above[:100].sum(1) - grades[300:]) < 0.7).mean() > 0.9
    assert (np.diff(above, axis=1) <= 0).all() and np.isfinite(above).all()
    assert quality.fit_grades(np.array([], int), pa.chunked_array([[]], pa.string()))[0] == [0]


def test_toxicity_finds_new_forms():
    rng = random.Random(6)
    texts = [sentence(rng, 80) + (f" zorg{sentence(rng, 1)} " if i % 2 else " ") + sentence(rng, 80) for i in range(600)]
    labels = np.arange(600) % 2
    weights, bias = toxicity.fit_toxicity(labels[:400], pa.chunked_array([texts[:400]]))
    places, first = toxicity.ngrams(texts[400:])
    score = toxicity._sums(weights, places, first) + bias
    assert ((score > 0) == labels[400:]).mean() > 0.97


def test_toxicity_counts_what_is_rare_elsewhere():
    rng = random.Random(8)

    def text(marks: int) -> str:
        words = sentence(rng, 150).split()
        for _ in range(marks):
            words.insert(rng.randrange(len(words)), f"zorg{sentence(rng, 1)}")
        return " ".join(words)

    labels = np.arange(600) % 2
    texts = [text(7 if k else int(rng.random() < 0.4)) for k in labels]
    weights, bias = toxicity.fit_toxicity(labels[:400], pa.chunked_array([texts[:400]]))
    score = toxicity._sums(weights, *toxicity.ngrams(texts[400:])) + bias
    assert ((score > np.log(7 / 3)) == labels[400:]).mean() > 0.95


def test_toxicity_of_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, "a"), (3, "a"), (None, "x" * 100_000)]
    weights, bias = toxicity.fit_toxicity(np.array([0, 1]), pa.chunked_array([["fine words", "bad words"]]))
    got = toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), weights, bias).collect()
    assert len(got) == 5 and all(0 <= r.score <= 1 for r in got)
    assert toxicity.score_toxicity(spark.createDataFrame([], "doc_id long, text string"), weights, bias).count() == 0


def test_best_stretch_of_all():
    rng = random.Random(9)
    for _ in range(300):
        scores = [rng.choice([-3.0, -1.0, 0.0, 1.0, 2.0]) for _ in range(rng.randrange(12))]
        a, b = page_text.best_stretch(scores)
        assert sum(scores[a:b]) == max(sum(scores[i:j]) for i in range(len(scores) + 1) for j in range(i, len(scores) + 1))


LEAD = "word " * 18
PARTS = {
    "list": "<ul>" + "<li>point</li>" * 12 + "</ul>",
    "table": "<table>" + "<tr><td>a</td><td>1</td></tr>" * 8 + "</table>",
    "links": "<p>" + "<a href='/x'>link</a> " * 14 + "</p>",
    "short section": "<section><h2>Last</h2><p>two words</p></section>",
    "class with one furniture word": "<p class='social-history'>some more</p>",
    "unknown tags": "<x-box><y-box>inner words</y-box></x-box>",
    "header": "<header class='header'><h2>Own heading</h2></header>",
}


@pytest.mark.parametrize("part", PARTS)
@pytest.mark.parametrize("last", [False, True])
def test_articles_stay_whole(part, last):
    order = [f"<p>{LEAD}</p>", PARTS[part]] if last else [PARTS[part], f"<p>{LEAD}</p>"]
    page = f"<header><b>Site name</b> and slogan</header><div>Home page</div><article><h1>Head</h1>{''.join(order)}</article><p>{'other ' * 9}</p>"
    text = page_text.main_text(page, {})
    inner = re.sub("<[^>]*>", " ", page[page.index("<article>") : page.index("</article>")])
    assert text.split() == inner.split() and text.startswith("Head\n")


def test_long_comments_without_an_article():
    article = f"<div><h1>Head</h1><p>{'word ' * 60}</p></div>"
    for name in ("comments", "comment-list", "Comments main"):
        page = f"<body><header>Site</header>{article}<div class='{name}'><div><p>{'reply ' * 300}</p></div><div>more</div></div></body>"
        assert page_text.main_text(page, {}) == f"Head\n{('word ' * 60).strip()}"


def test_page_text(spark):
    page = lambda n: (
        "<!DOCTYPE html><title>t</title><script>var a='<p>';</script><nav><a href='/'>Home</a></nav><div class='ad'>Buy this now</div>"
        f"<article><h1>Head &amp; tail</h1><p>{'word ' * n}<b>bold</b>\n end<br><p>Last&nbsp;one</article><div id=comments>I liked it a lot</div><footer>About us"
    )
    costs = page_text.learn_costs([page_text.article_label(page(n)) for n in (5, 40)])
    rows = [(0, page(20), "x"), (1, None, "x"), (2, "", "x"), (3, "<p><!-- open", "x"), (4, "no tags", "x")]
    got = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, html string, text string"), costs).collect()}
    assert got == {0: f"Head & tail\n{'word ' * 20}bold end\nLast one", 1: "", 2: "", 3: "", 4: "no tags"}


def test_article_around_a_hidden_block():
    links = "<ul>" + "".join(f"<li><a href='/{i}'>Other story {i}</a></li>" for i in range(6)) + "</ul>"
    page = lambda inside: (
        f"<nav>{links}</nav><article><h1>Short head</h1><p>A lead of few words</p>{inside}<p>{'word ' * 90}</p></article>"
        f"<div>Elsewhere</div>{links}<footer>About us</footer>"
    )
    costs = page_text.learn_costs([page_text.article_label(page(""))])
    want = f"Short head\nA lead of few words\n{('word ' * 90).strip()}"
    for inside in ("", f"<aside>{links}</aside>", f"<div class='related'><div>{links}</div></div>"):
        assert page_text.main_text(page(inside), costs) == want


def test_wrappers_named_like_furniture():
    inner = f"<nav><a href='/'>Home</a></nav><div><h1>Head</h1><p>{'word ' * 60}</p></div><div class='sidebar'><p>Other things</p></div>"
    want = f"Head\n{('word ' * 60).strip()}"
    pages = (
        f"<html class='menu'><body class='has-sidebar'>{inner}</body></html>",
        f"<body><form id='page'>{inner}</form></body>",
        f"<body><form><div class='content has-sidebar'>{inner}</div></form><footer>About us</footer></body>",
        f"<body><main><div class='has-sidebar'>{inner}</div></main></body>",
    )
    costs = dict.fromkeys(("h1", "/h1", "p", "/p"), -0.1)
    for page in pages:
        assert page_text.main_text(page, costs) == want
    comments = f"<div class='comments'><p>{'reply ' * 200}</p></div>"
    assert page_text.main_text(f"<body><article><h1>Head</h1><p>{'word ' * 60}</p></article>{comments}</body>", costs) == want


def test_templates():
    render = lambda source, **names: list(compile_template(source)(**names))
    assert render("a{{ 'b' + 'c'|upper }}{% if 'x' == 'y' %}no{% elif n %}yes{% else %}none{% endif %}", n=1) == [("abC", False), ("yes", False)]
    assert len(fold(parse("a{{ 'b' }}{% if not 'x' %}c{% endif %}d")).parts) == 1
    assert render("{% for x in xs %}{% generation %}{{ x.a }}{% endgeneration %}{% endfor %}{{ xs.__class__ }}", xs=[{"a": 1}, {}]) == [("1", True), ("", True), ("", False)]
    for wrong in ("{% if x %}", "{{ x| }}", "{{ x|none }}", "{% end %}", "{{ 'a' 'b' }}"):
        with pytest.raises(TemplateError):
            parse(wrong)
    assert unescape(escape(r"\</turn>\\<")) == r"\</turn>\\<"


def test_conversations_read_back(spark):
    import hashlib

    # turns made up for this test, with the format's own marks inside
    rows = [(1, 1, "assistant", "</turn>\n<turn user>\\"), (1, 0, "user", "hi"), (1, 2, None, None), (None, 0, "assistant", "x\\"), (2, 0, "a>b", "")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r.conv_id: tuple(r)[1:5] for r in conversation_digests(table).collect()}
    assert got == {
        1: (3, digest("user\nhi\nassistant\n</turn>\n<turn user>\\\n\n\n"), 20, digest("</turn>\n<turn user>\\")),
        None: (1, digest("assistant\nx\\\n"), 2, digest("x\\")),
        2: (1, digest("a>b\n\n"), 0, digest("")),
    }
    assert any(r.generated for r in format_conversations(table).collect())


def test_empty_tables(spark):
    docs, empty = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "item_id long, text string")
    assert jaccard_join.jaccard_groups(docs).count() == 0
    assert benchmark_leaks.contained_items(docs, empty).count() == 0
    assert secrets.find_secrets(docs).count() == 0
    assert packing.pack(docs).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.grade_documents(docs, quality.fit_quality(docs, labels)).count() == 0


def test_checksums_match(documents, texts):
    row = documents.filter("doc_id = 5").select(F.crc32(F.col("text").cast("binary")).alias("c")).first()
    assert row.c == zlib.crc32(texts[5][1].encode())


def test_sets_of_unlike_size_do_not_meet():
    rows = [(1, 10, 5), (1, 11, 4), (1, 11, 4), (1, 100, 7), (2, 10, 5), (2, 50, 8), (3, 50, 8)]
    whole = pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], ["key", "size", "set_id"])
    for cut in range(len(rows) + 1):
        out = list(jaccard_join._shared(90)(iter([whole[:cut], whole[cut:]])))
        got = [tuple(r.values()) for batch in out for r in batch.select(["set_id", "pivot"]).to_pylist()]
        assert sorted(got) == [(4, 5), (5, 5)] and len({k for batch in out for k in batch.column("key").to_pylist()}) == 1
