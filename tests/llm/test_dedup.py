"""Line, passage, string and near-duplicate removal against brute force on small tables with odd rows."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash
import zstandard

from tierflow.llm.components import components
from tierflow.llm.line_dedup import dedup_lines
from tierflow.llm.passage_dedup import _normal, dedup_passages, earlier_by_sorting
from tierflow.llm.shingle_units import anchor_marks, word_units
from tierflow.llm.simhash_dedup import index_positions, keep_one_of_each_class, near_duplicates, near_links
from tierflow.llm.suffix_dedup import dedup_substrings, longest_previous_factors, suffix_array
from tierflow.llm.superkmers import Chunk, Windows, common_anchors, repeated_ranges

# Columns whose names the operators might use themselves.
SCHEMA = "doc_id long, text string, id int, position int, fingerprint string, gone_id int"


def invented_texts(seed: int = 3) -> list[str | None]:
    """Texts of few words (made up for the test), some sharing passages, one long, some empty."""
    rng = random.Random(seed)
    words = ["ab", "Cd", "éf", "ghi", "j", "kl m", "nop\t", "q\nr"]
    shared = [" ".join(rng.choices(words, k=30)) for _ in range(3)]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 40))) + "\n" + rng.choice(shared) + rng.choice(["", " x", "\nend"]) for _ in range(40)]
    return [*texts, None, "", "   ", "a", texts[0], texts[0], " ".join(rng.choices(words, k=3000)), "same " * 60, "same " * 70]


@pytest.fixture(scope="module")
def texts():
    return invented_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, 1, 2, "x", 3) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, texts[1], 1, 2, "x", 3)], SCHEMA).repartition(5)


def covered(units: list, length: int, first: dict, doc: int) -> list[bool]:
    gone = [False] * len(units)
    for i in range(len(units) - length + 1):
        if first[tuple(units[i : i + length])] < doc:
            gone[i : i + length] = [True] * length
    return gone


def first_documents(documents: list[list], length: int) -> dict:
    first = {}
    for doc, units in enumerate(documents):
        for i in range(len(units) - length + 1):
            first.setdefault(tuple(units[i : i + length]), doc)
    return first


def test_passages(docs, texts):
    words = [(t or "").split() for t in texts]
    first = first_documents(words, 13)
    rows = dedup_passages(docs, buckets=7).collect()
    assert len(rows) == docs.count()
    for row in rows:
        own = words[1 if row.doc_id is None else row.doc_id]
        gone = [False] * len(own) if row.doc_id is None else covered(own, 13, first, row.doc_id)
        assert row.kept_text == " ".join(w for w, g in zip(own, gone) if not g)
        assert (row.n_words, row.n_removed) == (len(own), sum(gone))


def test_strings(docs, texts):
    data = [(t or "").encode() for t in texts]
    first = first_documents([list(d) for d in data], 50)
    for row in dedup_substrings(docs, buckets=7).where("doc_id is not null").collect():
        own = data[row.doc_id]
        gone = covered(list(own), 50, first, row.doc_id)
        assert bytes(row.kept) == bytes(b for b, g in zip(own, gone) if not g)
        assert row.n_removed == sum(gone) == sum(s.stop - s.start for s in row.spans)


@pytest.mark.parametrize("depth, at_once", [(1, 4), (5, 16), (13, 8), (20, 1 << 14)])
def test_suffixes_and_their_earlier_matches(monkeypatch, depth, at_once):
    monkeypatch.setattr("tierflow.llm.suffix_dedup._SORTED_AT_ONCE", at_once)
    rng = random.Random(depth)
    text = b"".join(bytes(rng.choices([0, 1, 255], k=9)) * rng.randint(1, 4) for _ in range(30)) + bytes(40)
    starts = np.array(sorted(rng.sample(range(len(text) - depth + 1), 300 if len(text) > 400 else len(text) // 2)))
    docs = np.array([rng.randint(0, 9) for _ in starts])
    suffixes = [text[i : i + depth] for i in starts]

    def common(a: bytes, b: bytes) -> int:
        return next((i for i in range(depth) if a[i] != b[i]), depth)

    order, shared = suffix_array(np.frombuffer(text, np.uint8), starts, depth)
    own = [suffixes[i] for i in order]
    assert sorted(order) == list(range(len(starts))) and own == sorted(suffixes)
    assert shared.tolist() == [0, *map(common, own, own[1:])]
    factors = longest_previous_factors(np.frombuffer(text, np.uint8), starts, docs, depth)
    wanted = [max((common(s, t) for t, e in zip(suffixes, docs) if e < d), default=0) for s, d in zip(suffixes, docs)]
    assert factors.tolist() == wanted


def test_windows_around_a_frequent_word_pair_spread_over_buckets(spark):
    rng = random.Random(8)
    anchors = {w: int(anchor_marks(word_units(np.frombuffer(f"{w} the ".encode(), np.uint8))[2], 2)[0]) for w in map("of{}".format, range(200))}
    pair = f"{min(anchors, key=anchors.get)} the"  # its hash is small, so that most windows around it would choose it
    texts = [" ".join(f"{pair} " + " ".join(f"w{rng.randrange(10**6)}" for _ in range(9)) for _ in range(60)) for _ in range(40)]
    texts += [texts[3][200:900], f"{pair} " * 40, f"{pair} " * 50]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    how = Windows(13, 2, _normal, word_units, earlier_by_sorting, chunk_bytes=2000)
    common = common_anchors(docs, how)

    def largest(common) -> float:
        sizes = defaultdict(int)
        for doc, text in enumerate(texts):
            data = _normal(text.encode())
            chunk = Chunk(how, data, np.array([doc]), np.array([0]), np.array([data.count(b" ")]))
            for bucket, _, body in chunk.packets(64, common):
                sizes[bucket] += len(zstandard.decompress(body))
        return max(sizes.values()) / sum(sizes.values())

    assert largest(None) > 0.5 and largest(common) < 0.1
    words = [t.split() for t in texts]
    first = first_documents(words, 13)
    found = defaultdict(set)
    for row in repeated_ranges(docs, how, "id", "text", 64).collect():
        found[row.id].update(range(row.start, row.stop))
    assert found == {i: {n for n, g in enumerate(gone) if g} for i, w in enumerate(words) if any(gone := covered(w, 13, first, i))}


@pytest.mark.parametrize("min_docs", [2, 3])
def test_lines(docs, texts, min_docs):
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line).strip(" \t\n\x0b\x0c\r")

    holders = defaultdict(set)
    for doc, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    out = dedup_lines(docs, min_docs=min_docs, lines_col="n_lines", dropped_col="n_dropped")
    assert out.columns == [*docs.columns, "n_lines", "n_dropped"]
    for row in out.where("doc_id is not null").collect():
        lines = (texts[row.doc_id] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < min_docs or min(holders[key(x)]) == row.doc_id]
        assert (row.text or "") == "\n".join(kept)
        assert (row.n_lines, row.n_dropped) == (len(lines), len(lines) - len(kept))
        assert (row.text is None) == (texts[row.doc_id] is None)


def test_one_id_with_two_texts_keeps_each_texts_own_lines(spark):
    rows = [(1, "a line of one"), (2, "a line of one\nb"), (2, "c\na line of one")]
    out = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.text for r in out.collect()) == ["a line of one", "b", "c"]


def connected(values: list[int], linked) -> dict[int, int]:
    """The smallest value that links reach from each value."""
    least = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if least[b] < least[a] and linked(a, b):
                    least[a], changed = least[b], True
    return least


def test_links_connect_all_close_fingerprints(spark):
    rng = random.Random(5)
    centre = rng.getrandbits(63)
    values = {centre, 0, 15, 31, 2**62}
    for _ in range(60):  # a chain of near copies and scattered ones
        centre ^= sum(1 << b for b in rng.sample(range(63), 3))
        values |= {centre, rng.getrandbits(63)}
    values = sorted(values)
    want = connected(values, lambda a, b: (a ^ b).bit_count() <= 4)
    links = near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    found = {r.node: r.component for r in components(links).collect()}
    assert {v: found.get(v, v) for v in values} == want


def test_near_duplicates(docs, texts):
    def mark(text):
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = [mark(t) for t in texts]
    classes = connected(sorted(set(marks)), lambda a, b: (a ^ b).bit_count() <= 4)
    first = {}
    for doc, value in enumerate(marks):
        first.setdefault(classes[value], doc)
    for row in near_duplicates(docs).collect():
        doc = 1 if row.doc_id is None else row.doc_id
        assert (row.fingerprint, row.component_id) == (f"{marks[doc]:016x}", first[classes[marks[doc]]])
    kept = keep_one_of_each_class(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*first.values(), None}


def test_empty_tables(docs):
    none = docs.where("false")
    for result in (dedup_lines(none), dedup_passages(none), dedup_substrings(none), near_duplicates(none), keep_one_of_each_class(none)):
        assert result.count() == 0


def test_links_of_a_large_family_grow_with_its_size(spark):
    # Fingerprints made up for the test: all differ from one value in one or two bits.
    family = sorted({(1 << a | 1 << b) ^ 0x0123456789ABCDEF for a in range(60) for b in range(a, 60)})
    links = near_links(spark.createDataFrame([(v,) for v in family], "fingerprint long")).collect()
    assert len(links) < 30 * len(family)
    assert len({r.component for r in components(spark.createDataFrame(links)).collect()}) == 1


@pytest.mark.parametrize("shared", range(1, 9))
def test_any_shared_bytes_hold_a_choice_of_the_index(shared):
    choices = [set(c) for c in index_positions(shared)]
    assert all(any(c <= set(s) for c in choices) for s in itertools.combinations(range(8), shared))
