"""Ranked search and token alignment equal plain versions; language identification is right on held-out texts."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from relfeat.llm import alignment, language, lexical_search

SCHEMA = "doc_id long, text string, score string, `list` int"
# Invented texts with odd white space, signs, letters beyond ASCII and a special token's string.
TEXTS = [
    "The red fox, the blue fox and the dog.", "the  red   fox\n\n ran \t home ", "RED red Red fox-dog", "été là-bas: 東京 ３ naïve ½",
    "", None, " ", "...", "<|endoftext|> is text here", "zzz " * 3000, "a▁b", "the red fox, the blue fox and the dog.",
    "don't 12345 stop😀now", "x" * 5000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "s", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0], rows[12]], SCHEMA).repartition(3)


def _ranking(docs, items, k):
    """Every document scored for every item, term by term."""
    terms = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})

    def found(text):
        return Counter(terms.findall((text or "").translate(lower)))

    held = [(d, found(t)) for d, t in docs]
    n, total = sum(1 for _, h in held if h), sum(sum(h.values()) for _, h in held)
    df, wanted, out = Counter(t for _, h in held for t in h), defaultdict(set), []
    for item, text in items:
        wanted[item] |= set(found(text))
    for item, query in wanted.items():
        scores = []
        for d, h in held:
            m = 10 + 90 * sum(h.values()) * n // total
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * h[t] // (1000 * h[t] + 8 * m))
                                for t in query if t in h), d))
        out += [(item, i + 1, d, -s) for i, (s, d) in enumerate(sorted(scores)[:k]) if s < 0]
    return sorted(out)


@pytest.mark.parametrize("at_once", [1, 500_000])
def test_search_equals_scoring_every_document(spark, docs, monkeypatch, at_once):
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", at_once)
    items = [(1, "red fox"), (2, "The BLUE fox, the dog"), (2, "zzz"), (3, None), (4, "!?"), (5, "unseen"), (6, "red fox the dog été 東京")]
    got = lexical_search.best_documents(docs, spark.createDataFrame(items, "item_id long, text string"), k=4)
    plain = _ranking([(r.doc_id, r.text) for r in docs.collect()], items, 4)
    assert sorted(map(tuple, got.collect())) == plain
    assert {r[0] for r in plain} == {1, 2, 6}


def test_shared_sums_equal_plain_sums_with_fewer_additions():
    rng = np.random.default_rng(0)
    queries = [sorted(set(rng.zipf(1.3, 30).clip(1, 50) - 1)) for _ in range(60)]
    shared = lexical_search.SharedSums.mine(queries, 50)
    values = rng.integers(0, 1000, (50, 7))
    assert np.array_equal(shared.totals(values), [values[q].sum(axis=0) for q in queries])
    assert sum(map(len, shared.levels)) + len(shared.nodes) < 0.7 * sum(map(len, queries))


def test_search_without_documents_or_items(spark, docs):
    none = docs.filter("false")
    assert lexical_search.best_documents(none, docs.selectExpr("doc_id item_id", "text")).count() == 0
    assert lexical_search.best_documents(docs, none.selectExpr("doc_id item_id", "text")).count() == 0


def _alignment(pair, texts):
    """Alignment by walking along both token lists; None for texts without tokens."""
    out = []
    for text in texts:
        a, b = pair.a.encode(f" {text}", add_special_tokens=False).ids if text else [], pair.b.encode(text or "")
        if not text or not b"".join(pair.a_bytes[i] for i in a) == f" {text}".encode() == b"".join(pair.b_bytes[i] for i in b):
            out.append(None)
            continue
        spans = [[(int(e - len(t)), int(e), i) for t, e, i in zip(ts, np.cumsum([len(t) for t in ts]), ids)]
                 for ts, ids in (([pair.a_bytes[i] for i in a], a), ([pair.b_bytes[i] for i in b], b))]
        cuts = sorted({s[1] for s in spans[0]} & {s[1] for s in spans[1]})
        links, j = [], 0
        for start, stop, x in spans[0]:
            while spans[1][j][1] <= start:
                j += 1
            k = j
            while k < len(b) and spans[1][k][0] < stop:
                links.append((x, spans[1][k][2]))
                k += 1
        groups, i, j = [], 0, 0
        for c in cuts:
            x, y = i, j
            while i < len(a) and spans[0][i][1] <= c:
                i += 1
            while j < len(b) and spans[1][j][1] <= c:
                j += 1
            groups.append(",".join(map(str, a[x:i])) + "|" + ",".join(map(str, b[y:j])))
        out.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    return out


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (alignment.BYTE_LEVEL, alignment.PIECES)]


def test_texts_aligned_in_sections_give_the_same(paths, monkeypatch):
    pair, rows = alignment.TokenizerPair(*paths), []
    for size in (alignment.SECTION, 30):
        monkeypatch.setattr(alignment, "SECTION", size)
        block = alignment.Block(pair)
        for i, text in enumerate(TEXTS):
            block.add(i, text)
        row = block.row(0).to_pylist()[0]
        which, links = np.frombuffer(row.pop("entry_pair"), "<i4"), np.frombuffer(row.pop("entry_links"), "<i8")
        text, pairs = np.repeat(np.arange(len(TEXTS)), row["entries"]), row.pop("pair")
        row["held"] = sorted((t, pairs[w], n) for t, w, n in zip(text.tolist(), which.tolist(), links.tolist()))
        row["holders"] = sorted(zip(pairs, row["holders"]))
        rows.append(row)
    assert rows[0] == rows[1] and rows[0]["n_a"][9] > 3000


def test_alignment_equals_a_walk_along_the_tokens(spark, docs, paths):
    rows = docs.collect()
    plain = _alignment(alignment.TokenizerPair(*paths), [r.text for r in rows])
    holders = Counter(link for p in plain if p for link in set(p[3]))
    most = defaultdict(int)
    for (a, _), n in holders.items():
        most[a] = max(most[a], n)
    expected = [(r.doc_id, 0, 0, 0, 0, 0, 0, "") if p is None else
                (r.doc_id, *p[:3], len(p[3]), sum(holders[x] == most[x[0]] for x in p[3]), sum(holders[x] for x in p[3]), p[4])
                for r, p in zip(rows, plain)]
    assert sorted(map(tuple, alignment.align_tokens(docs, *paths).collect())) == sorted(expected)
    assert sum(p is None for p in plain) == 3  # empty, null, and the character that stands for a space
    assert alignment.align_tokens(docs.filter("false"), *paths).count() == 0


def test_languages_of_held_out_texts(spark, sf001):
    got = language.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    held = got.filter("held_out").toPandas()
    assert len(held) > 200 and (held.lang == held.lang_pred).mean() > 0.97
    assert held.score.between(0, 1).all()


def test_languages_of_odd_texts(spark):
    words = {"a": "lorem ipsum dolor", "b": "xyz qqq wvu", "c": "été çà où"}
    rows = [(i, f"{words[x]} {words[x][i % 5:]}", x) for i in range(30) for x in words]
    texts = spark.createDataFrame([*rows, (90, None, "a"), (91, "123", "b"), (92, "xyz", None)], "doc_id long, text string, lang string")
    model = language.train(texts)
    assert model.names == ["a", "b", "c"]
    odd = spark.createDataFrame([(1, None), (2, ""), (3, " 12 ½ !"), (4, "XYZ! QQQ"), (5, "dolor ipsum " * 50_000), (6, "été")],
                                "doc_id long, text string")
    found = {r.doc_id: r for r in language.identify_languages(odd, model).collect()}
    assert [found[i].lang_pred for i in range(1, 7)] == ["und", "und", "und", "b", "a", "c"]
    assert found[1].score == 0 and found[5].score > 0.5
    nothing = language.train(texts.filter("false"))
    assert [r.lang_pred for r in language.identify_languages(odd, nothing).collect()] == ["und"] * 6
