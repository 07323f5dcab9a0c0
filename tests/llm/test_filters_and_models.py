"""Quality rules, decontamination, licences, tokens, languages and line quality on small made-up texts."""

import os
import random
import re
import unicodedata
from collections import Counter

import numpy as np
import pytest
import pyarrow as pa
import sentencepiece

from tierflow.llm.decontamination import BenchmarkIndex, benchmark_indexes, find_benchmark_items, without_benchmark_items
from tierflow.llm.language_id import ngram_parts, ngrams, predict_languages, train_language_model
from tierflow.llm.license_scan import scan_licenses
from tierflow.llm.line_quality import LineField, score_lines, train_line_field
from tierflow.llm.quality_rules import COUNTS, judge_quality, keep_good_documents
from tierflow.llm.sentence_pieces import Pieces, decode_tokens, default_model, encode_and_decode, encode_texts

SCHEMA = "doc_id long, text string, lang string, source string, token_ids int, distance int"


def sentences(rng: random.Random, syllables: str, words: int) -> str:
    """Made-up prose of the given syllables."""
    parts = syllables.split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) + rng.choice(["", "", "", ".", "\n"]) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    clean = [(i, sentences(rng, "ta re mo li", 120), "aa", "web") for i in range(40)]
    other = [(i, sentences(rng, "ßu kö grü zwi", 120), "bb", None) for i in range(40, 80)]
    junk = [(80, " ".join(["ta#### |", "re$$$$ |"] * 60), "aa", "web"), (81, "mo " * 200, "aa", "web")]
    odd = [(82, None, None, None), (83, "", "aa", "web"), (84, " \n\t ", "aa", None), (None, clean[3][1], None, "web"), clean[5]]
    return [(*r, 7, 8) for r in (*clean, *other, *junk, *odd)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    again = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again)


def test_quality_counts_and_verdicts(docs, rows):
    texts = {r[0]: r[1] for r in rows}
    judged = judge_quality(docs).collect()
    assert len(judged) == len(rows)
    for row in judged:
        assert tuple(row[c] for c in COUNTS) == counts(texts[row.doc_id])
        assert row.kept == (row.doc_id is None or row.doc_id < 80)
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(r[0] for r in rows if r[0] is None or r[0] < 80)


def test_quality_rules_run_without_python(docs):
    plan = judge_quality(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_benchmark_items(spark, docs):
    rng = random.Random(2)
    items = [(i, sentences(rng, "vo ne pla ti su", 30).replace("\n", ". ") + " Why so? Vone plati suvo.") for i in range(60)]
    benchmark = spark.createDataFrame([*items, (98, None), (None, "x y"), (99, "")], "item_id long, text string")
    filler = sentences(rng, "ta re mo li", 400)
    held = [(1, filler + " " + items[7][1].upper() + " " + filler), (2, filler), (3, items[8][1][:60]), (4, None), (5, items[9][1] + "\n" + items[10][1])]
    texts = spark.createDataFrame(held, "doc_id long, text string")
    scores = []
    for parts in (20_000, 25, 6):
        indexes = benchmark_indexes(benchmark, max_items=parts)
        found = find_benchmark_items(texts, indexes).collect()
        scores.append({(r.doc_id, r.item_id): round(r.score, 5) for r in found})
        assert scores[0] == scores[-1]
        assert {(r.doc_id, r.item_id) for r in found} == {(1, 7), (5, 9), (5, 10)}
        assert {r.doc_id for r in without_benchmark_items(texts, indexes).collect()} == {2, 3, 4}
    none = benchmark_indexes(benchmark.where("false"))
    assert find_benchmark_items(docs, none).count() == 0
    assert without_benchmark_items(docs, none).count() == docs.count()


@pytest.mark.parametrize("at_once", [3, 1 << 20])
def test_retrieval_finds_every_item_above_the_threshold(monkeypatch, at_once):
    monkeypatch.setattr("tierflow.llm.decontamination._POSTINGS_AT_ONCE", at_once)
    rng = random.Random(4)
    words = [f"w{i}".encode() for i in range(60)]

    def some(count: int) -> list[bytes]:
        return [words[min(int(rng.expovariate(0.06)), 59)] for _ in range(count)]

    items = [some(rng.randint(1, 12)) for _ in range(90)]
    items.append(items[3])
    index = BenchmarkIndex([(i, b" ".join(item).decode()) for i, item in enumerate(items)], 0.5, 0.8)
    texts = [some(rng.randint(0, 60)) for _ in range(40)] + [items[5], [b"unknown"], []]
    held_in = Counter(w for item in items for w in set(item))
    average = sum(map(len, items)) / len(items)

    def weight(item: list[bytes], passage: set[bytes]) -> float:
        return sum(
            np.log(1 + (len(items) - held_in[w] + 0.5) / (held_in[w] + 0.5)) * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(item) / average))
            for w, n in Counter(item).items()
            if w in passage
        )

    wanted = {}
    for text, own in enumerate(texts):
        for passage in range(len(own) // index.reach + 1):
            said = set(own[passage * index.reach : (passage + 2) * index.reach])
            for i, item in enumerate(items):
                score = weight(item, said) / weight(item, set(item))
                if score >= 0.5:
                    wanted[text, passage, i] = pytest.approx(score)
    found = list(index.retrieve(texts))
    assert len(found) == len(wanted) > 100
    assert {(text, passage, item): score for text, passage, item, score in found} == wanted


def test_benchmark_items_in_other_case_encoding_and_punctuation(spark):
    # Questions made up for the test.
    items = [
        (1, "Où l'été éphémère précède-t-il la forêt gelée près du château ? L'été précède la forêt."),
        (2, "¿Cuántos años cumplió aquel niño pequeñísimo según la canción? Cumplió años según la canción."),
        (3, "長い川はどの山から海まで流れていますか"),
        (4, "Which \"old\" river runs past the mill and the town? It runs past the town."),
    ]
    indexes = benchmark_indexes(spark.createDataFrame(items, "item_id long, text string"))
    held = [
        (1, items[0][1].upper().replace("'", "\u2019")),
        (2, unicodedata.normalize("NFD", items[1][1].upper())),
        (3, "昨日の質問「" + items[2][1] + "」に答えます"),
        (4, "\u2014" + items[3][1].replace('"old"', "\u201cold\u201d").replace(" ", "\u00a0") + "\u2014"),
        (5, "Où la forêt gelée ? 山から海"),
    ]
    found = find_benchmark_items(spark.createDataFrame(held, "doc_id long, text string"), indexes).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 2), (3, 3), (4, 4)}


def test_licenses(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal"
    texts = [
        "CC-BY cc by, all rights reserved",
        "GNU general public license",
        "x " + notice + " y",
        "cc. All rights are reserved by the general public",
        None,
        "",
    ]
    found = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [(p.label, p.start, p.stop) for p in found[0].phrases] == [("cc-by", 0, 2), ("cc-by", 2, 4), ("reserved", 4, 7)]
    assert [(p.label, p.start) for p in found[1].phrases] == [("gpl", 1)]
    assert [(n.label, n.start) for n in found[2].notices] == [("mit", 1)] and found[2].notices[0].covered > 0.8
    assert all(not found[i].phrases and not found[i].notices for i in (3, 4, 5))


def test_licences_of_one_family_are_told_apart(spark):
    work = "This work is licensed under a Creative Commons {} License."
    gnu = "is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation"
    texts = {
        work.format("Attribution 4.0 International"): "cc-by",
        work.format("Attribution 3.0 Unported"): "cc-by",
        work.format("Attribution-ShareAlike 4.0 International"): "cc-by-sa",
        work.format("Attribution-NoDerivs 3.0 Unported"): "cc-by-nd",
        work.format("Attribution-NonCommercial-ShareAlike 4.0 International"): "cc-by-nc-sa",
        "Licensed under CC BY-NC 4.0.": "cc-by-nc",
        "Licensed under CC BY 4.0.": "cc-by",
        "This program " + gnu.format(""): "gpl",
        "This library " + gnu.format("Lesser "): "lgpl",
        "This program " + gnu.format("Affero "): "agpl",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice": "isc",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use": "unlicense",
        "To the extent possible under law, Ann Example has waived all copyright and related or neighboring rights to Example": "cc0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at": "epl",
        "Distributed under the Boost Software License, Version 1.0.": "boost",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications": "zlib",
    }
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: {n.label for n in r.notices} for r in found} == {i: {label} for i, label in enumerate(texts.values())}


@pytest.fixture(scope="module")
def pieces():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return Pieces(default_model())


def test_tokens_restore_every_text(docs, pieces, spark):
    odd = ["  two  blanks\n\n\tand ▁ marks é🎉漢字 ", "x" * 3000, "\x00", " ", "\n"]
    texts = docs.unionByName(spark.createDataFrame([(100 + i, t, None, None, 1, 2) for i, t in enumerate(odd)], SCHEMA))
    out = decode_tokens(encode_texts(texts, pieces), pieces)
    assert set(out.columns) == {*docs.columns, "decoded"}
    for row in out.collect():
        assert row.decoded == row.text
        assert (row.token_ids is None) == (row.text is None)
    assert encode_texts(docs.where("false"), pieces).count() == 0


def test_long_texts_without_spaces(spark, pieces):
    rng = random.Random(4)
    texts = ["".join(rng.choices("漢字仮名ab,é", k=60_000)), "x" * 5000, None, "", "漢 " * 9, *(f"{i} short" for i in range(300))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, decoded string")
    for row in encode_and_decode(docs, pieces).collect():
        assert row.decoded == row.text == texts[row.doc_id]
    word = texts[0][:500]
    whole = pieces.encode_words([" " + word])[" " + word]
    assert pieces.encode([word])[0].tobytes() == whole


def test_bytes_that_are_no_text(pieces):
    byte = pieces.of_byte[0xFF]
    assert pieces.decode(pa.array([[byte, byte], None, []], pa.list_(pa.int32()))).to_pylist() == ["\ufffd", None, ""]


def test_tokens_have_the_highest_score(pieces):
    """Against a plain search over all segmentations."""
    model = sentencepiece.SentencePieceProcessor(model_file=default_model())
    score = {model.id_to_piece(i).replace("▁", " "): model.get_score(i) for i in range(259, model.get_piece_size())}
    for word in (" internationalisation", " therein", " hest", " Donaudampf", "  x"):
        best = [0.0] + [-np.inf] * len(word)
        for end in range(1, len(word) + 1):
            best[end] = max((best[a] + score[word[a:end]] for a in range(end) if word[a:end] in score), default=-np.inf)
        found = pieces.encode_words([word])[word]
        assert sum(model.get_score(i) for i in np.frombuffer(found, np.int32).tolist()) == best[-1]


def test_languages(docs):
    held_in = docs.where("doc_id % 4 != 0")
    found = {r.doc_id: r for r in predict_languages(docs, train_language_model(held_in)).where("doc_id is not null").collect()}
    assert all(found[i].lang_pred == ("aa" if i < 40 else "bb") and 0.5 < found[i].score <= 1 for i in range(80))
    assert {found[i].lang_pred for i in (82, 83, 84)} == {"und"}
    unseen = predict_languages(docs, train_language_model(docs.where("false")))
    assert {(r.lang_pred, r.score) for r in unseen.collect()} == {("und", 0.0)}


def test_line_marginals_match_all_labellings():
    rng = np.random.default_rng(4)
    field = LineField(rng.normal(size=3), rng.normal(size=(2, 2)))
    documents = [rng.normal(size=(n, 3)) for n in (1, 4, 6)]
    for x, got in zip(documents, field.marginals(documents)):
        weights = {}
        for labels in np.ndindex(*[2] * len(x)):
            value = sum(x[i] @ field.weights for i, good in enumerate(labels) if good)
            weights[labels] = np.exp(value + sum(field.pairs[a, b] for a, b in zip(labels, labels[1:])))
        total = sum(weights.values())
        want = [sum(w for labels, w in weights.items() if labels[i]) / total for i in range(len(x))]
        assert np.allclose(got, want)


def test_line_quality(spark, docs):
    rng = random.Random(8)
    rows = [(i, sentences(rng, "ta re mo li", 60) if i % 2 else "TA!! RE!! MO!!\n" * 9, i % 2) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    field = train_line_field(table.select("doc_id", "text"), table.where("doc_id < 150").select("doc_id", "quality"))
    scores = {r.doc_id: r.score for r in score_lines(table, field).collect()}
    assert all((scores[i] >= 0.5) == bool(i % 2) for i in range(150, 200))
    untrained = train_line_field(table.select("doc_id", "text"), table.where("false").select("doc_id", "quality"))
    assert {r.score for r in score_lines(docs, untrained).collect()} == {0.5}


def test_ngrams_do_not_depend_on_pieces():
    for text in ("Ab c, déf!  ghi", "  ..", "..a", "a..", "x", "", "12 34 \U00030001 z " * 3):
        whole = np.sort(ngrams(text))
        for size in range(1, 12):
            assert np.array_equal(np.sort(np.concatenate([np.zeros(0, int), *ngram_parts(text, size)])), whole)
    assert len(ngrams(" 12, ..")) == 0 and len(ngrams("\U00030001")) > 0


def test_long_labelled_texts_train(spark):
    rng = random.Random(6)
    # Texts made up for the test, all of more lines than a run has.
    rows = [(i, "\n".join(sentences(rng, "ta re mo li", 8).replace("\n", " ") if i % 2 else "BUY!! NOW!! $$$" for _ in range(90 + i)), i % 2) for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    field = train_line_field(table.select("doc_id", "text"), table.where("doc_id < 40").select("doc_id", "quality"), max_runs=70)
    found = {r.doc_id: r.score for r in score_lines(table, field).collect()}
    assert all((found[i] > 0.8) == bool(i % 2) for i in range(40, 60))
