"""Text operators against brute force, on small documents with odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tidemark.llm import exact_copies as exact_copies_module
from tidemark.llm import licences, mixing, shingle_links
from tidemark.llm.edit_fingerprints import edit_fingerprints, fingerprint, likeness
from tidemark.llm.exact_copies import exact_copies, without_copies
from tidemark.llm.personal_data import personal_spans
from tidemark.llm.repeated_passages import remove_repeats
from tidemark.llm.shingle_links import link_documents
from tidemark.llm.text import word_count
from tidemark.llm.toxicity import Lexicon, count_terms, learn_terms, toxicity_score

SCHEMA = "doc_id long, text string, source string, row string, copies int"


def documents() -> list[tuple]:
    """Random texts, copies, near copies, a shared passage, and empty, null and long texts."""
    chance = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(chance.choices(words, k=chance.randint(1, 120))) for _ in range(30)]
    passage = " ".join(chance.choices(words, k=40))
    texts += [f"{t} {passage} {t[:20]}" for t in texts[:6]]
    base = chance.choices(words, k=200)
    for i in range(8):
        base[20 * i] = f"x{i}"
        texts.append(" ".join(base))
    texts += [texts[3], texts[3].replace(" ", "\n\t"), "", None, None, " ", "one", " ".join(words * 20)]
    return [(i, t, [None, "a", "b"][i % 3], "clash", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs):
    first: dict[str, int] = {}
    for i, text, *_ in documents():
        first.setdefault(re.sub(r"[ \t-\r]+", " ", text or ""), i)
    expected = {i: first[re.sub(r"[ \t-\r]+", " ", t or "")] for i, t, *_ in documents()}
    assert {r.id: r.keep_id for r in exact_copies(docs).collect()} == expected
    kept = without_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(first.values())


def test_links_match_all_pairs(docs):
    sets = {}
    for i, text, *_ in documents():
        words = (text or "").lower().split()
        n = min(5, len(words))
        sets[i] = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if n else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.id: (r.n_shingles, r.component_id) for r in link_documents(docs).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}


def test_links_match_all_pairs_across_blocks(docs, monkeypatch):
    monkeypatch.setattr(shingle_links, "BLOCK", 2)
    test_links_match_all_pairs(docs)


def test_long_index_lists_are_cut_into_blocks(spark):
    rows = [(1, i, 100 + i % 3, 0 if i < 90 else i) for i in range(100)]
    lists = spark.createDataFrame(rows, "token long, node long, n int, team long")
    found = shingle_links._block_pairs(lists, 80, 10).collect()
    pairs = {}
    for r in found:
        pairs.setdefault((r.low, r.high), set()).add(r.node)
    # Nine blocks are one group; only the last has others to compare with.
    assert set(pairs) == {(i, 9) for i in range(10)} and max(map(len, pairs.values())) == 20


def test_repeated_passages_match_all_windows(docs):
    seen, expected = set(), {}
    for i, text, *_ in documents():
        words, cut = (text or "").split(), set()
        for s in range(len(words) - 19):
            window = tuple(words[s : s + 20])
            if window in seen:
                cut.update(range(s, s + 20))
            seen.add(window)
        expected[i] = (len(words), len(cut))
    assert {r.id: (r.n_words, r.n_removed) for r in remove_repeats(docs).collect()} == expected


def test_rows_without_an_id_are_documents_of_their_own(spark):
    passage = " ".join(f"p{i}" for i in range(30))
    long = " ".join(f"l{i}" for i in range(90)) + " " + passage
    rows = [(None, long), (None, "a short text"), (None, " ".join(f"s{i}" for i in range(40))), (7, passage), (8, "one"), (None, "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.n_words, r.n_removed) for r in remove_repeats(docs).collect())
    assert found == [(1, 0), (1, 0), (3, 0), (30, 30), (40, 0), (120, 0)]
    kept = [(r.doc_id, r.text) for r in without_copies(docs).collect()]
    assert sorted(kept, key=str) == sorted(rows[:5], key=str)


def test_no_text_is_shuffled_to_find_copies(spark, monkeypatch):
    plans, settle = [], exact_copies_module.settle

    def noted(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return settle(df)

    monkeypatch.setattr(exact_copies_module, "settle", noted)
    without_copies(spark.createDataFrame(documents(), SCHEMA))
    assert plans and not [p for p in plans if "Join" in p and re.search(r"text#", p)]


def test_mix_takes_about_its_targets(docs):
    sized = docs.withColumn("size", word_count(F.col("text")))
    mixed = mixing.copies(sized.drop("copies"), mixing.rotating_weights(docs)).collect()
    assert len(mixed) == docs.count()
    for source in (None, "a", "b"):
        own = [r for r in mixed if r.source == source]
        taken = sum(r.copies * r["size"] for r in own)
        assert abs(taken - own[0].target) <= max(r["size"] for r in own)
        assert max(r.copies for r in own) <= 3


def test_fingerprints_follow_edits(docs):
    rows = {r.id: r for r in edit_fingerprints(docs).collect()}
    assert len(rows) == docs.count()
    text = documents()[43][1]
    assert likeness(fingerprint(text), fingerprint(text)) == 1
    assert likeness(fingerprint(text), fingerprint(text[:-30])) > likeness(fingerprint(text), fingerprint(text[::-1]))


def test_fingerprints_of_near_copies_agree_at_any_length():
    chance = random.Random(3)
    for size in (256, 1024, 4096):
        text = "".join(chance.choices("abcdefghij klmnop", k=size + 12))
        assert likeness(fingerprint(text), fingerprint(text[: size + 2])) > 0.8


def test_personal_data_keeps_positions(spark):
    text = "é a.b@c.example x +1 (202) 555-0101, 4111 1111 1111 1111 and 10.0.0.256 or 10.0.0.25"
    rows = personal_spans(spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")).collect()
    found = {r.id: [text[s.start : s.end] for s in r.base] for r in rows}
    assert found == {1: ["a.b@c.example", "10.0.0.25", "4111 1111 1111 1111", "+1 (202) 555-0101"], 2: [], 3: []}


def test_licence_phrases(spark):
    docs = spark.createDataFrame([(1, "Under the MIT  License, or CC-BY."), (2, None)], "doc_id long, text string")
    found = {r.id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in licences.scan_licences(docs).collect()}
    assert found == {1: (7, 2, 2, 5, "cc-by,mit"), 2: (0, 0, None, None, "")}


def test_licence_texts_and_headers(spark):
    texts = {
        "mit-text": "Copyright (c) A. Person\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\n"
        'of this software and associated documentation files (the "Software"), to deal\nin the Software without restriction',
        "isc": "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby "
        "granted, provided that the above\ncopyright notice and this permission notice appear in all copies.",
        "epl-header": "This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0",
    }
    for label in licences.NOTICES.keys() - texts.keys():
        texts[label] = licences.NOTICES[label][0].capitalize() + "."
    docs = spark.createDataFrame([*texts.items(), ("", "plain words")], "doc_id string, text string")
    found = {r.id: r.labels.split(",") for r in licences.scan_licences(docs).collect()}
    assert all(label in labels for label, labels in found.items())
    assert found["mit-text"] == ["mit-text"] and found["isc"] == ["isc"] and found[""] == [""]


def test_lexicon_matches_one_misspelling():
    lexicon = Lexicon({"awful": 3.0, "nast*": 2.0})
    assert lexicon.match("awful") == (3.0, 0) and lexicon.match("nastiest") == (2.0, 0)
    assert lexicon.match("awfull") == lexicon.match("awfl") == lexicon.match("awfxl") == (1.5, 1)
    assert lexicon.match("lawful") == (1.5, 1) and lexicon.match("nest") is None


def test_lexicon_matches_any_letter_and_two_in_long_words():
    lexicon = Lexicon({"loser": 3.0, "disgusting": 3.0})
    assert lexicon.match("xoser") == (1.5, 1) and lexicon.match("xosxr") is None
    assert lexicon.match("dsgustng") == lexicon.match("xisgustxng") == (1.0, 2)


def test_learnt_words_match_misspelt(spark):
    rows = [(f"plain words {i % 7}" + (" you idiot and moron" if i % 2 else " and you"), i % 2, i % 4 // 2) for i in range(80)]
    training = spark.createDataFrame(rows, "text string, toxic int, half long")
    lexicon = Lexicon(learn_terms(count_terms(training)))
    assert all(lexicon.match(word) for word in ("idiot", "idiots", "idjot", "mxron"))
    assert lexicon.match("plain") is None


def test_toxicity_is_learnt(spark):
    rows = [(i, f"plain words {i % 7}" + (" you awful fool" if i % 2 else ""), i % 2) for i in range(80)]
    docs = spark.createDataFrame([*rows, (80, None, None)], "doc_id long, text string, toxic int")
    scores = {r.doc_id: r.score for r in docs.select("doc_id", toxicity_score(docs, docs.where("doc_id < 60").select("doc_id", "toxic")).alias("score")).collect()}
    assert all((scores[i] >= 0.5) == bool(i % 2) for i in range(60, 80)) and scores[80] < 0.5


def test_toxicity_keeps_the_ratio_of_classes_in_a_sample(spark):
    # Half of the toxic documents hold no sign of it: 30 of 630 such texts are toxic.
    rows = [(i, f"plain words {i % 7}" + (" you awful fool" if i < 30 else ""), int(i < 60)) for i in range(660)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = docs.select("doc_id", "toxic")
    plain = docs.where("doc_id = 659")
    whole, sampled = (
        plain.select(toxicity_score(docs, labels, training_docs=n).alias("score")).first().score for n in (1000, 60)
    )
    assert whole < 0.1 and sampled < 0.1


@pytest.mark.parametrize("operator", [exact_copies, link_documents, remove_repeats, edit_fingerprints, personal_spans, licences.scan_licences])
def test_empty_table(none, operator):
    assert operator(none).count() == 0


def test_a_very_long_mail_address_is_found(spark):
    # A made-up address with 30,000 labels.
    text = "to a@b" + ".cd" * 30_000 + " now"
    found = personal_spans(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [(s.kind, s.start, s.end) for s in found.base] == [("email", 3, len(text) - 4)]
