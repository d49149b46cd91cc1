"""Operators on documents, against plain versions of the same rules on small made-up rows."""

import os
import random

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from farebox.llm import classifier, licenses, lines, packing, pieces, quality_rules, simhash, substrings

SCHEMA = "doc_id long, text string, source string, n_words string, row int, gone string"
RNG = random.Random(3)
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu") for b in ("ra", "te", "so", "vi", "é")]


def prose(n):
    return " ".join(RNG.choice(WORDS) + RNG.choice(["", "", ".\n"]) for _ in range(n))


# Made up: copies, near copies, a shared passage, odd white space, nulls, empty texts, repeated rows.
SHARED, LONG = prose(30), prose(400)
TEXTS = [
    (1, LONG), (2, prose(50) + " " + SHARED), (3, LONG), (4, LONG + " more"), (5, SHARED + " x " + prose(20)), (6, None), (7, ""),
    (8, " \n\t\n"), (9, "one\ntwo\nthree\n\nfour\none\ntwo\nthree"), (10, "zero\none\ntwo\nthree\nfive"), (None, SHARED), (11, "a b"), (11, "a b"), (12, "a b"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "host" if i and i % 2 else None, "x", 1, None) for i, t in TEXTS], SCHEMA).repartition(3).cache()


def split(text):
    return (text or "").encode().split()


def test_passages_match_brute_force(docs):
    first = {}
    for i, t in sorted((x for x in TEXTS if x[0]), key=lambda x: x[0]):
        for k in range(len(split(t)) - 12):
            first.setdefault(tuple(split(t)[k : k + 13]), i)
    expected = []
    for i, t in TEXTS:
        w = split(t)
        gone = {j for k in range(len(w) - 12) if i and first[tuple(w[k : k + 13])] < i for j in range(k, k + 13)}
        expected.append((str(i), len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()))
    got = substrings.remove_repeats(docs, into="new").select("doc_id", "new.*", "source").collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, b" ".join(split(r.text)).decode()) for r in got) == sorted(expected)


def test_repeated_runs_of_lines_go(docs):
    got = {r.doc_id: r.new for r in lines.remove_repeated_lines(docs, into="new").select("doc_id", "new").collect()}
    assert got[9].text == "one\ntwo\nthree\n\nfour" and got[9].n_removed == 3
    assert got[10].text == "zero\nfive" and got[6].text is None and got[7].text == "" and got[8].text == " \n\t\n"


def test_long_lines_and_short_documents_count_as_runs(spark):
    # Made up: one long line, a long and a short one, and short documents.
    long, half = " ".join(WORDS + WORDS[:5]), " ".join(WORDS[:12])
    texts = [f"a\n{long}\nb", f"c\n\n{long}\nd", f"{half}\n{half} x\ne", f"f\n{half}\n{half} x", "a", "one\ntwo", "two", " \none\ntwo", f"g\n{long}\nb"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.new.text for r in lines.remove_repeated_lines(rows, into="new").collect()}
    expected = {1: "c\n\nd", 3: "f", 7: " ", 8: "g"}
    assert got == dict(enumerate(texts)) | expected


def test_removed_lines_match_brute_force(spark):
    # Made up: few different lines, so that runs of all lengths repeat, overlap and meet.
    rng = random.Random(5)
    pool = [" ".join(WORDS[:n] * 2) + f" {n}" for n in (1, 2, 5, 8, 11, 12, 13)] + ["", " "]
    texts = [[rng.choice(pool) for _ in range(rng.choice([1, 2, 3, 6, 12]))] for _ in range(60)]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        full = [k for k, x in enumerate(text) if x.strip()]
        runs = [full[a:b] for a in range(len(full)) for b in range(a + 1, min(a + 3, len(full)) + 1)]
        runs = [r for r in runs if len(r) == 3 or r == full or sum(len(text[k].split()) for k in r) >= lines.WORDS]
        gone = set()
        for run in runs:
            short = len(full) < 3 and run == full and sum(len(text[k].split()) for k in run) < lines.WORDS
            key = (short, *(text[k] for k in run))
            gone |= set(run) if key in seen else set()
            seen.add(key)
        expected[i] = "\n".join(x for k, x in enumerate(text) if k not in gone)
    rows = spark.createDataFrame([(i, "\n".join(x)) for i, x in enumerate(texts)], "doc_id long, text string").repartition(4)
    assert {r.doc_id: r.new.text for r in lines.remove_repeated_lines(rows, into="new").collect()} == expected


def test_trie_finds_all_near_fingerprints():
    rng = np.random.default_rng(0)
    base = rng.integers(0, 2**63, 300, dtype=np.uint64)
    flips = [base ^ (np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64)) for _ in range(3)]
    values = np.unique(np.concatenate([base, *flips, flips[0] ^ np.uint64(5)]))
    apart = np.bitwise_count(values[:, None] ^ values[None, :])
    expected = {(i, j) for i, j in zip(*np.nonzero(apart <= 2)) if i < j}
    i, j = simhash.trie_pairs(values, None, 2)
    assert {(min(a, b), max(a, b)) for a, b in zip(i.tolist(), j.tolist())} == expected and len(i) == len(expected)
    i, j = simhash.trie_pairs(values[:500], values[500:], 2)
    assert {(a, b + 500) for a, b in zip(i.tolist(), j.tolist())} == {(a, b) for a, b in expected if a < 500 <= b}


def test_links_do_not_depend_on_the_size_of_subtrees(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(-(2**62), 2**62, 60)
    values = sorted({int(x) for x in np.concatenate([base, base ^ 3, base ^ 15, base ^ (1 << 61)])})
    prints = spark.createDataFrame([(x,) for x in values], "fingerprint long")
    root = {x: x for x in values}
    for _ in values:
        new = {a: min(root[b] for b in values if ((a ^ b) & (2**64 - 1)).bit_count() <= 2) for a in values}
        if new == root:
            break
        root = new
    found = simhash.components(simhash.fingerprint_links(prints, limit=16)).collect()
    got = {x: x for x in values} | {r.node: r.component for r in found}
    assert got == root


def test_near_duplicates_name_their_smallest_id(docs):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert [got[i].component_id for i in (1, 3, 6, 7, 8, 11, 12)] == [1, 1, 6, 6, 6, 11, 11] and got[6].fingerprint == 0
    assert got[11].fingerprint % 2**64 == xxhash.xxh64_intdigest(b"a b", 42)


def test_different_texts_under_one_id_are_judged_each(spark):
    # Made up: id 2 stands on a copy of 1 and on two texts of its own, one of them twice.
    own, other = prose(60), prose(60)
    rows = spark.createDataFrame([(1, LONG), (2, LONG), (2, own), (2, own), (2, other), (3, other)], "doc_id long, text string")
    got = corpus_pipeline.remove_near_duplicates(spark, rows, "").collect()
    assert sorted((r.doc_id, r.text) for r in got) == sorted([(1, LONG), (2, own), (2, other)])


def test_rules_count_and_hosts_are_judged(spark, docs):
    assert quality_rules.profile("a b c a b c # x\nq\n \nq") == (10, 10, 1, 1, 6)
    assert quality_rules.profile(None) == (0, 0, 0, 0, 0)
    bad = [(i, "x", "bad") for i in range(200)] + [(500, prose(400), "bad"), (501, prose(400), "good"), (502, prose(400), None)]
    bad += [(600 + i, prose(400), f"h{i % 9}") for i in range(90)]
    kept = {r.doc_id for r in quality_rules.judge(spark.createDataFrame(bad, "doc_id long, text string, source string")).where("kept").collect()}
    assert 500 not in kept and {501, 502, 600, 689} <= kept
    assert quality_rules.judge(docs).count() == len(TEXTS)


def test_every_token_is_packed_once(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(path)
    got = packing.pack(docs, path, window=64).toPandas().sort_values(["sequence_id", "offset"])
    for _, own in got.groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]]
        assert own["length"].sum() == 64 or own["length"].sum().bit_count() == 1
    expected = sorted((str(i), model.encode(t or "", add_special_tokens=False).ids + [1]) for i, t in TEXTS if i != 11)
    made = [(str(i) if i == i else "None", np.frombuffer(b"".join(own.sort_values("start")["ids"]), "<u4").tolist()) for i, own in got[got["doc_id"] != 11].groupby("doc_id", dropna=False)]
    assert sorted((i.removesuffix(".0").replace("<NA>", "None"), x) for i, x in made) == expected


def test_chunks_give_the_ids_of_the_whole_text(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    texts = ["".join(RNG.choice(["a", "the", "ing", " ", "  ", "\n", "==", "é", "日", "\U0001f600"]) for _ in range(150)) for _ in range(12)]
    rows = spark.createDataFrame(list(enumerate([*texts, None, ""])), "doc_id long, text string")
    got = pieces.decode(pieces.encode(rows, path, chunk=40), path).toPandas().sort_values(["doc_id", "part"]).groupby("doc_id")
    library = pieces.pieces(path).model
    assert [[int(x) for part in own["ids"] for x in part] for _, own in got] == [library.encode(t or "") for t in [*texts, "", ""]]
    assert ["".join(own["text"]) for _, own in got] == [*texts, "", ""]


def test_scores_hold_for_documents_never_seen(spark):
    # Made up: good texts are plain words, bad ones carry marks.
    rows = [(i, prose(40) if i % 2 else " ".join(w + "%%" for w in prose(40).split()), i % 2) for i in range(300)]
    docs = spark.createDataFrame([x[:2] for x in rows] + [(900, None), (None, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(1, None), (3, 0)], "doc_id long, quality int")
    scored = {r.doc_id: r.score for r in classifier.score(docs, classifier.fit(docs, labels, "quality")).collect()}
    held = {r.doc_id for r in docs.where(classifier.held_out("doc_id")).collect()}
    assert len(held) > 30 and all((scored[i] > 0.5) == bool(i % 2) for i in held if i < 300)
    assert 0 <= scored[900] <= 1 and scored[900] == scored[None]


def test_notices_are_named_and_prose_is_not(spark, docs):
    model = licenses.fit(docs)
    text = "Licensed under the Apache License, Version 2.0.\nThe license to fish was granted in 1920.\nAll rights reserved."
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.scan(rows, model).collect()}
    assert got[1].families == ["Apache-2.0", "all-rights-reserved"] and [n.line for n in got[1].notices] == [0, 2]
    assert got[2].families == [] and got[3].n_paragraphs == 0


def test_notices_are_found_in_wordings_that_training_lacks():
    prose_lines = [prose(n) for n in range(3, 200)] + ["The license to fish was granted in 1920.", "Under the terms of the contract the public may use the hall."]
    model = licenses.train(prose_lines)
    # Made up: sentences that no training example has.
    wordings = ["You can use this library under the terms of the {}", "{} applies to every file", "Made available under the {}", "Copyright 2020 Ann Example, {}"]
    cases = [(family, w.format(name)) for family, (names, _) in licenses.NAMES.items() for name in names for w in wordings]
    found = [licenses.classify(text, model)[0] for _, text in cases]
    assert sum(a == b for a, (b, _) in zip(found, cases)) >= 0.9 * len(cases)
    assert all(a in (b, "unknown") for a, (b, _) in zip(found, cases))
    assert {licenses.classify(x, model)[0] for x in prose_lines} == {"unknown"}
    for text, family in (("MIT License", "MIT"), ("# SPDX-License-Identifier: LGPL-2.1-or-later", "LGPL"), ("obtaining a copy of this software and associated documentation files", "MIT")):
        assert licenses.classify(text, model)[0] == family


def test_frequent_lines_leave_room_for_others(spark, monkeypatch):
    # Made up: every line but the last stands there 50 times.
    rows = spark.createDataFrame([(f"line {i}\n" * 50,) for i in range(9)] + [("line 9",)], "text string")
    monkeypatch.setattr(licenses, "train", lambda paragraphs: paragraphs)
    assert licenses.fit(rows, rows=10) == [f"line {i}" for i in range(10)]
    assert len(licenses.fit(rows, rows=4)) == 4 and licenses.fit(rows.limit(0)) == []


def test_empty_tables(docs):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    for made in (substrings.remove_repeats(none), lines.remove_repeated_lines(none), simhash.near_duplicates(none), quality_rules.judge(none), packing.pack(none, path)):
        assert made.count() == 0
