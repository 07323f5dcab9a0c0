"""The document jobs and the corpus pipeline over a small table with odd rows, against plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from tierflow.llm import queries
from tierflow.session import new_run_folder

BLANK = " \t\n\x0b\x0c\r"
WORD = re.compile("[^\x20\x09-\x0d]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def digest(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def made_texts() -> list[str | None]:
    """Texts made up for the test: shared lines and passages, notices, junk, copies, NULL, empty and long ones."""
    rng = random.Random(8)

    def line(words: int) -> str:
        return " ".join("".join(rng.choices(["ta", "re", "mo", "li", "é", "So"], k=rng.randint(1, 4))) for _ in range(words))

    shared = [line(20) for _ in range(4)]
    texts = ["\n".join([line(30), rng.choice(shared).upper(), line(9) + "\t" + rng.choice(shared), line(25)]) for _ in range(70)]
    odd = [None, "", " \n\t", "x", "All rights reserved. CC-BY; general public\nlicense", "same words " * 40, "# $ % & ! 12 　", texts[3], texts[3], line(6000)]
    return texts + odd


@pytest.fixture(scope="module")
def texts():
    return made_texts()


@pytest.fixture(scope="module")
def folder(spark, texts):
    root = new_run_folder(spark, "made-documents")
    rows = [(i, t, ("aa", "bb", None)[i % 3], "web" if i % 4 else None, len(t or ""), "extra") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, component_id string").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, texts[5].split("\n")[0] + ". Why? " + texts[5].split("\n")[3]), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def by_id(df, texts):
    rows = {r.doc_id: r for r in df.collect()}
    assert df.count() == len(rows) == len(texts)
    return [rows[i] for i in range(len(texts))]


def test_shared_lines(spark, folder, texts):
    lines = [(t or "").split("\n") for t in texts]

    def key(line: str) -> str:
        return lower(line.strip(BLANK))

    holders = defaultdict(set)
    for doc, own in enumerate(lines):
        for one in own:
            holders[key(one)].add(doc)
    for doc, row in enumerate(by_id(queries.shared_lines(spark, folder), texts)):
        kept = [one for one in lines[doc] if len(key(one)) < 10 or min(holders[key(one)]) == doc]
        assert (row.n_lines, row.n_dropped, row.kept_sha256) == (len(lines[doc]), len(lines[doc]) - len(kept), digest("\n".join(kept)))


def gone(documents: list, width: int) -> list[list[bool]]:
    """Which units lie in a window of ``width`` that also starts in an earlier document."""
    first, out = {}, []
    for doc, units in enumerate(documents):
        mark = [False] * len(units)
        for i in range(len(units) - width + 1):
            if first.setdefault(tuple(units[i : i + width]), doc) < doc:
                mark[i : i + width] = [True] * width
        out.append(mark)
    return out


def test_repeated_passages_and_strings(spark, folder, texts):
    words = [WORD.findall(t or "") for t in texts]
    for own, mark, row in zip(words, gone(words, 13), by_id(queries.repeated_passages(spark, folder), texts)):
        kept = " ".join(w for w, m in zip(own, mark) if not m)
        assert (row.n_words, row.n_removed, row.kept_sha256) == (len(own), sum(mark), digest(kept))
    data = [(t or "").encode() for t in texts]
    for own, mark, row in zip(data, gone(data, 50), by_id(queries.repeated_strings(spark, folder), texts)):
        spans = sum(m and not before for before, m in zip([False, *mark], mark))
        kept = bytes(b for b, m in zip(own, mark) if not m)
        assert (row.n_bytes, row.n_removed, row.n_spans, row.kept_sha256) == (len(own), sum(mark), spans, digest(kept))


def test_quality_counts(spark, folder, texts):
    for text, row in zip(texts, by_id(queries.quality_verdicts(spark, folder), texts)):
        words, text = WORD.findall(text or ""), text or ""
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [one for one in text.split("\n") if WORD.search(one)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.base_failed and row.kept)


def test_license_phrases(spark, folder, texts):
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    for text, row in zip(texts, by_id(queries.license_notices(spark, folder), texts)):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
        places = [(i, label) for i in range(len(words)) for phrase, label in phrases.items() if tuple(words[i : i + len(phrase)]) == phrase]
        starts, labels = [i for i, _ in places], {label for _, label in places}
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted(labels)) and labels <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_scores_and_held_out_documents(spark, folder, texts):
    for doc, row in enumerate(by_id(queries.line_quality_scores(spark, folder), texts)):
        assert row.held_out == (zlib.crc32(str(doc).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= 0.3)
    for doc, row in enumerate(by_id(queries.document_languages(spark, folder), texts)):
        assert row.held_out == (zlib.crc32(str(doc).encode()) % 4 == 2)
        assert (row.lang_pred == "und") == (not re.search(r"[^\W\d_]", texts[doc] or "")) and 0 <= row.score <= 1


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_pipeline(spark, folder, texts):
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality rules", "line dedup", "near-duplicate removal", "benchmark decontamination", "tokens"]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.run(spark, folder)
    assert kept.columns == [*docs.columns, "token_ids"]
    rows = {r.doc_id: r for r in kept.collect()}
    assert 3 in rows and len(rows) == kept.count()
    assert 5 not in rows  # it holds a benchmark item
    # Two copies of document 3 lose all their lines; of such empty documents, one stays.
    assert 78 not in rows and [i for i, r in rows.items() if not r.text] == [77]
    assert not {i for i, t in enumerate(texts) if len(WORD.findall(t or "")) < 50} & set(rows)
    assert all(r.n_chars == len(r.text) and bool(r.token_ids) == bool(r.text) and r.component_id == "extra" for r in rows.values())
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), folder).count() == 0
