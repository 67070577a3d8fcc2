"""Text operators against brute-force versions, on small tables that the tests build.

All texts, credentials and dialogues here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from relfeat.llm import (chat_rotation, decontaminate, kneser_ney, line_dedup, packing, quality, secrets, simhash,
                         suffix_dedup, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, score double"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up(n: int, seed: int = 1) -> list[str]:
    rng = random.Random(seed)
    words = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 9))) for _ in range(400)]
    return [" ".join(rng.choice(words) + rng.choice(["", "", "", "."]) for _ in range(rng.randint(20, 120))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with copies, near copies, an empty and a null one, a very long one, and a clashing column."""
    texts = made_up(60)
    texts += [texts[0], texts[1] + " one more", texts[2] + "\n" + texts[3], "", None, "Two words", texts[4] * 40]
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else "s", 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA)


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def lower(text: str) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))


def test_line_dedup_keeps_first_occurrence(spark):
    line = "this line has quite enough words in it"
    rows = [(3, f"Other words. {line.upper()}! The end"), (1, f"{line}\nsomething else here"), (2, None), (4, "short line\nshort line")]
    out = line_dedup.remove_repeated_units(spark.createDataFrame(rows, "doc_id long, text string"), min_words=5).collect()
    out.sort(key=lambda r: r.doc_id)
    assert [(r.doc_id, r.text) for r in out] == [(3, "Other words. The end"), (4, "short line\n")]
    assert out[0].removed[0].kept_doc_id == 1 and out[0].removed[0].kept_start == 0


def test_line_dedup_finds_passages_of_short_units(spark):
    verse = "Red sun.\nCold sea!\nNo wind, no sail.\nWe wait."
    rows = [(1, f"First of all. {verse}\nGone."), (2, f"Hm. Well. {verse} Yes"), (3, verse.upper()), (4, "Ho! " * 40), (5, "Ho! " * 40)]
    out = {r.doc_id: r.text.strip() for r in line_dedup.remove_repeated_units(
        spark.createDataFrame(rows, "doc_id long, text string"), min_words=5).collect()}
    assert out == {2: "Hm. Well. Yes", 3: "", 4: "Ho! " * 4 + "Ho!", 5: ""}


def test_line_dedup_equals_plain_version(spark):
    rng, sentences = random.Random(3), [" ".join(w.split()) for t in made_up(30, 5) for w in t.split(".") if w.strip()]
    rows = [(i, " ".join(f"{s.upper() if rng.random() < 0.2 else s}." for s in rng.choices(sentences, k=rng.randint(1, 9)))) for i in range(80)]
    first, want = {}, {}
    for doc, text in rows:
        for start, end, words in sorted(line_dedup.unit_spans(text, line_dedup.MIN_WORDS)):
            if first.setdefault(" ".join(words), (doc, start, end)) != (doc, start, end):
                kept = first[" ".join(words)]
                begin = max(start, kept[2]) if kept[0] == doc else start
                want.setdefault(doc, set()).update(range(begin, end))
    out = line_dedup.remove_repeated_units(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in out} == {
        doc: "".join(c for i, c in enumerate(text) if i not in want[doc]) for doc, text in rows if want.get(doc)}


def test_line_dedup_leaves_single_common_sentences(spark):
    common = "Thank you very much for your kind letter."
    passage = "The old mill stood by the river. Nobody had ground corn there for years. Its wheel was green with moss and did not turn."
    rows = [(1, f"{common} {passage}"), (2, f"First words here. {common} Last words here."), (3, f"Some say so. {passage} Others do not.")]
    out = line_dedup.remove_repeated_units(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, " ".join(r.text.split())) for r in out] == [(3, "Some say so. Others do not.")]


def test_line_dedup_removes_repeated_lines_of_any_length(spark):
    rows = [(1, "Contents\nRed sun. Cold sea.\nOne page"), (2, "CONTENTS\nAnother page\n- Red sun, cold sea!"), (3, "Red sun. Warm sea."), (4, "Yes\nContents\nNo\nYes")]
    out = line_dedup.remove_repeated_units(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text.split("\n") for r in out} == {2: ["", "Another page", ""], 4: ["Yes", "", "No", ""]}


def test_packing_with_few_known_words_gives_the_same_tokens(monkeypatch):
    path, texts = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER), made_up(450)
    want = packing.WordEncoder(path).encode(texts, 2)
    monkeypatch.setattr(packing, "CACHED_BYTES", 30_000)
    assert packing.WordEncoder(path).encode(texts, 2) == want


def test_packing_looks_up_repeated_words_once():
    class Known(dict):
        looked_up = 0

        def __getitem__(self, word):
            Known.looked_up += 1
            return super().__getitem__(word)

    encoder = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    encoder.known = Known()
    encoder.encode(["the same few words. " * 500], 2)
    assert Known.looked_up < 50


def test_packing_gives_back_all_tokens(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    pieces = packing.pack(docs.dropDuplicates(["doc_id"]), path, length=64).orderBy("sequence_id", "offset").collect()
    at, got = 0, {}
    for p in pieces:
        assert p.sequence_id * 64 + p.offset == at
        at += p.length
        got.setdefault(p.doc_id, []).append((p.start, np.frombuffer(p.ids, f"<u{p.width}").tolist()))
    plain = Tokenizer.from_file(path)
    for doc, text in texts.items():
        assert [i for _, ids in sorted(got[doc]) for i in ids] == [*plain.encode(text, add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("text", ["A.B, c.. d. It's 3.5, 10.\n\n x,y", "ÀÉ. ΣΑΣ. don't, 'll", "\t a b . ,",
                                  "a\x1cb. क़क x", "İstanbul. ab½. éx!", "", "a.b,c ab12%%% (x) --"])
def test_words_have_the_tokens_of_the_text(text):
    encoder = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    ids = np.frombuffer(encoder.encode([text], 2)[0], encoder.kind).tolist()
    assert ids == [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 2]


def test_toxicity_tolerates_gaps_on_held_out_texts(spark):
    rng = random.Random(5)
    clean = made_up(400, 3)
    bad = [t.replace(" ", f" {rng.choice(['zonkhead', 'grubface'])} ", 1) for t in made_up(200, 4)]
    rows = [(i, t, int(i >= 400)) for i, t in enumerate(clean + bad)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    odd = spark.createDataFrame([(-1, "you zonkxhead there"), (-2, "you grub-face there"), (-3, None), (-4, "")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(
        table.select("doc_id", "text").unionByName(odd), table.filter("doc_id % 4 > 0").select("doc_id", "toxic")).collect()}
    held_out = [(toxic, scores[i] >= 0.5) for i, _, toxic in rows if i % 4 == 0]
    assert np.mean([t == p for t, p in held_out]) > 0.95
    assert scores[-1] > 0.5 and scores[-2] > 0.5 and scores[-3] == scores[-4] < 0.5


def test_quality_statistics(docs, texts):
    for r in quality.quality_verdicts(docs).collect():
        words = WORD.findall(texts[r.doc_id])
        triples = list(zip(words, words[1:], words[2:]))
        often = {t for t, n in Counter(triples).items() if n > 1}
        repeated = {j for i, t in enumerate(triples) if t in often for j in (i, i + 1, i + 2)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.base_failed and r.kept)


def test_quality_rejects_outliers_of_a_group(spark):
    good = [" ".join(t.split()[:40] + made_up(1, i)[0].split()) for i, t in enumerate(made_up(300, 8))]
    rows = [*((i, t) for i, t in enumerate(good)), (1000, " ".join("#$% | <a> &" for _ in range(80)) + good[0])]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"lang": F.lit("en"), "source": F.lit("x")})
    out = {r.doc_id: r for r in quality.quality_verdicts(table, max_repeated=100).collect()}
    assert not out[1000].kept
    assert np.mean([out[i].kept for i in range(300) if not out[i].base_failed]) > 0.98


def test_suffix_dedup_equals_brute_force(docs, texts):
    got, seen = {r.doc_id: r for r in suffix_dedup.remove_repeated_bytes(docs).collect()}, set()
    for doc in sorted(texts):
        data = texts[doc].encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = True
            seen.add(data[i:i + 100])
        assert bytes(got[doc].kept) == bytes(np.frombuffer(data, np.uint8)[~gone])


def test_suffix_dedup_sorts_only_what_may_repeat_and_compares_parts(spark, monkeypatch):
    """A passage with ever new surroundings has more text than is sorted at once; the texts are made up for the test."""
    monkeypatch.setattr(suffix_dedup, "SORTED_BYTES", 3000)
    fresh, (passage,) = made_up(90, 31), made_up(1, 32)
    texts = {i: t[:150] + passage[:140] + t[150:] for i, t in enumerate(fresh)} | {100: "=" * 5000, 101: "ab-" * 70, 102: "\0" * 300}
    names, _ = suffix_dedup._named_runs(np.frombuffer(" ".join(fresh).encode(), np.uint8))
    assert len(names) < len(" ".join(fresh)) / 25
    rows = spark.createDataFrame([*texts.items(), (None, "no id " * 60)], "doc_id long, text string")
    got = {r.doc_id: r for r in suffix_dedup.remove_repeated_bytes(rows.repartition(3)).collect()}
    seen = set()
    for doc, data in ((doc, t.encode()) for doc, t in sorted(texts.items())):
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = True
            seen.add(data[i:i + 100])
        assert bytes(got[doc].kept) == np.frombuffer(data, np.uint8)[~gone].tobytes()
    assert bytes(got[None].kept) == b"no id " * 60


@pytest.mark.parametrize("cut", ["", r"\B\w"])  # the second leaves first letters, all of them very frequent words
def test_language_model_is_a_distribution_and_equals_brute_force(docs, texts, cut):
    rows = docs.dropDuplicates(["doc_id"])
    if cut:
        rows, texts = rows.withColumn("text", F.regexp_replace("text", cut, "")), {d: re.sub(cut, "", t) for d, t in texts.items()}
    got = {r.doc_id: r for r in kneser_ney.score_texts(rows, rows.filter("doc_id % 3 > 0")).collect()}
    train = {d: [*lower(t), ""] for d, t in texts.items() if d % 3}
    single, triples = Counter(w for t in train.values() for w in t), Counter(p for t in train.values() for p in zip(["", "", *t], ["", *t], t))
    pairs = Counter((b, c) for _, b, c in triples)
    after = Counter(b for _, b in pairs)

    def discounts(counts):
        n = Counter(counts)
        return kneser_ney._discounts(*(n[k] for k in range(1, 5)))

    d3, d2, d1, types = discounts(triples.values()), discounts(pairs.values()), discounts(after.values()), len(pairs)
    unseen = sum(d1[min(n, 3)] for n in after.values()) / types / (len(single) + 1)
    alone = lambda w: (after[w] - d1[min(after[w], 3)]) / types + unseen
    taken, total = Counter(), Counter()
    for counts, d in ((pairs, d2), (triples, d3)):
        for (*context, _), n in counts.items():
            taken[*context] += d[min(n, 3)]
            total[*context] += n

    def after_context(counts, d, words, lower):
        n, context = counts[words], words[:-1]
        return (n - d[min(n, 3)] + taken[context] * lower) / total[context] if total[context] else lower

    assert math.isclose(sum(map(alone, single)) + unseen, 1, rel_tol=1e-9)
    for doc, text in texts.items():
        t = [*lower(text), ""]
        want = sum(math.log10(after_context(triples, d3, (a, b, c), after_context(pairs, d2, (b, c), alone(c))))
                   for a, b, c in zip(["", "", *t], ["", *t], t))
        assert math.isclose(got[doc].score, want, rel_tol=1e-6)
        assert got[doc].n_known == sum(w in single for w in t)


def test_decontamination_finds_changed_values(spark):
    item = ("If Anna buys 12 apples for 3 dollars each and gives 12 apples to her brother then how much money did Anna "
            "spend on all of these apples in the end")
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "short")], "item_id long, text string")
    rows = [(1, f"Well, {item} ok"), (2, item.replace("12", "15").replace("Anna", "Maria")), (3, None), (4, ""),
            (5, made_up(1)[0]), (5, made_up(1)[0])]
    out = {r.doc_id: r for r in decontaminate.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()}
    assert set(out) == {1, 2}
    assert out[1].verbatim and not out[2].verbatim and out[2].consistency == 1


ITEM = ("If Anna buys 12 apples for 3 dollars each and gives 12 apples to her brother then how much money did Anna "
        "spend on all of these apples in the end")


def test_decontamination_ignores_letter_case(spark):
    table = spark.createDataFrame([(1, ITEM.upper()), (2, ITEM.lower()), (3, made_up(1)[0].upper())], "doc_id long, text string")
    out = {r.doc_id: r for r in decontaminate.contaminated(table, spark.createDataFrame([(1, ITEM)], "item_id long, text string")).collect()}
    assert set(out) == {1, 2} and out[1].verbatim and out[2].verbatim


def test_decontamination_judges_each_occurrence(spark):
    variants = [ITEM.replace("12", str(n)).replace("3 d", f"{n + 1} d").replace("Anna", name)
                for n, name in ((15, "Maria"), (27, "Olga"), (31, "Paul"))]
    longer = ITEM.replace("each and", "each one and")
    rows = [(1, " ".join([ITEM, *variants])), (2, "\n".join(variants)), (3, f"{variants[0]} {longer} {variants[1]}")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    out = {r.doc_id: r for r in decontaminate.contaminated(table, spark.createDataFrame([(1, ITEM)], "item_id long, text string")).collect()}
    assert set(out) == {1, 2, 3} and all(r.consistency == 1 for r in out.values())
    assert out[1].verbatim and not out[2].verbatim


def test_every_speaker_becomes_the_assistant_once(spark):
    turns = [(1, 0, "system", "A scene."), (1, 1, "ann", "Hello"), (1, 2, "bob", "Hi ann"), (1, 3, "ann", None), (1, 2, "bob", "Hi ann"),
             (2, None, None, "nobody"), (1, 600, "ann", "later")]
    out = chat_rotation.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    got = {(r.conv_id, r.section, r.speaker): [r.text[s.start:s.end] for s in r.trained] for r in out}
    end = chat_rotation.TURN_END
    assert got == {(1, 0, "ann"): ["Hello" + end, end], (1, 0, "bob"): ["Hi ann" + end], (1, 1, "ann"): ["later" + end],
                   (1, 1, "bob"): []}
    assert all("user name=" + r.speaker not in r.text for r in out)


def test_every_section_has_its_scene_and_all_participants(spark):
    turns = [(1, 0, "system", "A scene."), (1, 1, "ann", "Hello"), (1, 2, "bob", "Hi"), (1, 3, "system", "It rains."), (1, 4, "cat", "Oh"),
             (1, 5, "system", "Night."), (None, 0, "ann", "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    out = {(r.conv_id, r.section, r.speaker): r.text for r in chat_rotation.rotate_perspectives(table, section=2).collect()}
    assert set(out) == {(1, s, who) for s in range(3) for who in ("ann", "bob", "cat")} | {(None, 0, "ann")}
    turn = lambda who, words: f"{chat_rotation.TURN_START}{who}\n{words}{chat_rotation.TURN_END}"
    assert out[1, 1, "ann"] == turn("system", "A scene.") + turn("user name=bob", "Hi") + turn("system", "It rains.")
    assert out[1, 2, "cat"] == "".join([turn("system", "A scene."), turn("system", "It rains."), turn("assistant", "Oh"), turn("system", "Night.")])


def test_fingerprints_and_components(docs, texts):
    import xxhash

    def plain(text):
        words = lower(text)
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {d: plain(t) for d, t in texts.items()}
    component = {d: d for d in prints}
    for _ in prints:
        component = {d: min(component[e] for e in prints if (prints[d] ^ prints[e]).bit_count() <= 4) for d in prints}
    for crowd in (256, 1):  # the second links by midpoints
        for r in simhash.near_duplicates(docs, crowd=crowd).collect():
            assert r.fp % 2**64 == prints[r.doc_id] and r.component_id == component[r.doc_id]


def test_secrets_and_links(spark):
    key = "Zx9" + "aB3d" * 9 + "Q"  # made up, like all credentials here
    rows = [(1, f"\u0001password: hunter2hunter é AKIA{'A1' * 8} then {key}"), (2, f"only {key}"), (3, "token=abc secret = abcdef"),
            (4, None), (5, ""), (5, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("spans", F.lit(1))
    out = {r.doc_id: r for r in secrets.find_secrets(table).collect()}
    kinds = lambda spans: [list(secrets.KINDS)[s["rank"]] for s in spans]
    assert kinds(out[1].strong) == ["assign", "access"] and kinds(out[1].linked) == ["opaque"]
    assert not out[2].strong and not out[2].linked and kinds(out[3].strong) == ["assign"]
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(table).collect()}
    assert clean[1] == "\u0001[secret] é [secret] then [secret]" and clean[2] == rows[1][1] and clean[4] is None


def test_opaque_secrets_of_any_length(spark):
    rng = random.Random(2)  # the keys are made up
    signs = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789-_"
    keys = ["aB3" + "".join(rng.choice(signs) for _ in range(n - 4)) + "Z" for n in (20, 32, 39, 40, 44, 64, 86)] + ["aB3+/" * 8 + "xyz="]
    rows = [(i, f"login: ann then {k} end") for i, k in enumerate(keys)] + [(100 + i, f"only {k} end") for i, k in enumerate(keys)]
    rows += [(200, "login: ann reads internationalization-of-everything"), (201, f"login: ann AKIA{'A1' * 8}")]
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows[:len(keys)]:
        assert clean[i] == "[secret] then [secret] end"
    assert all(clean[i] == text for i, text in rows[len(keys):-1])
    assert clean[201] == "login: ann [secret]"


def test_language_model_files_are_small(spark, tmp_path, monkeypatch):
    # Random words, made up for the test: nearly all triples differ.
    rng = random.Random(3)
    invented = [[f"w{int(rng.paretovariate(0.6)) % 5000}" for _ in range(500)] for _ in range(200)]
    triples = {t for words in invented for t in zip(["", "", *words], ["", *words, ""], [*words, ""])}
    monkeypatch.setattr(kneser_ney, "work_path", lambda *_: str(tmp_path / "model"))
    rows = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(invented)], "doc_id long, text string")
    assert kneser_ney.score_texts(rows, rows).filter("score < 0").count() == len(invented)
    assert sum(f.stat().st_size for f in (tmp_path / "model").rglob("*") if f.is_file()) < 30 * len(triples)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    for out in (line_dedup.remove_repeated_units(none), packing.pack(none, path), toxicity.toxicity_scores(none, labels),
                quality.quality_verdicts(none), suffix_dedup.remove_repeated_bytes(none), kneser_ney.score_texts(none, none),
                decontaminate.contaminated(none, none.select(F.col("doc_id").alias("item_id"), "text")),
                chat_rotation.rotate_perspectives(turns), simhash.near_duplicates(none), secrets.find_secrets(none)):
        assert out.count() == 0
