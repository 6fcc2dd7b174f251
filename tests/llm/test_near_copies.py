"""Both near-duplicate joins against a comparison of all pairs, also when clusters are divided and buckets are full."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from ledgerlake.llm import jaccard_join, meetings
from ledgerlake.llm.jaccard_join import CountPoints, near_duplicates, packed_counts
from ledgerlake.llm.signature_join import CHUNKS, DISTANCE, Signatures, chunk_buckets, near_copies

SCHEMA = "doc_id long, text string, _id int, component_id string"  # the last two clash with names used inside


def made_texts() -> list[tuple[int | None, str | None]]:
    """Texts made up for the test: families of edited copies, a passage that many share, odd and repeated rows."""
    draw = random.Random(8)
    vocabulary = ["".join(draw.choice("abcdefgh") for _ in range(5)) for _ in range(3000)]
    passage = [draw.choice(vocabulary) for _ in range(40)]
    texts: list[str | None] = [None, "", " \n", "one two", "One  two", "one two three"]
    for _ in range(12):
        words = [draw.choice(vocabulary) for _ in range(draw.choice((8, 60, 200)))]
        for _ in range(draw.choice((1, 3, 12))):
            copy = list(words)
            for _ in range(draw.randrange(1 + len(words) // 30)):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            texts.append(" ".join(copy).title())
    texts += [" ".join([*passage, *(draw.choice(vocabulary) for _ in range(draw.randrange(5, 60)))]) for _ in range(40)]
    draw.shuffle(texts)
    rows = list(enumerate(texts))
    return [*rows, *rows[:5], (None, rows[9][1])]


def expected(rows: list, size: int) -> dict[int, tuple[int, int]]:
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()

    sets = {i: shingles(text) for i, text in rows if i is not None}
    least = {i: i for i in sets}
    for a, x in sets.items():
        for b, y in sets.items():
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                old, new = max(least[a], least[b]), min(least[a], least[b])
                least = {i: new if c == old else c for i, c in least.items()}
    return {i: (len(s), least[i]) for i, s in sets.items()}


@pytest.mark.parametrize(("join", "size"), [(near_duplicates, 5), (near_copies, 4)])
@pytest.mark.parametrize(("weight", "many"), [(jaccard_join.GROUP_WEIGHT, meetings.MANY), (1500, 3)])
def test_components_equal_a_comparison_of_all_pairs(spark, monkeypatch, join, size, weight, many):
    monkeypatch.setattr(jaccard_join, "GROUP_WEIGHT", weight)
    monkeypatch.setattr(meetings, "MANY", many)
    rows = made_texts()
    docs = spark.createDataFrame([(i, text, 0, "own") for i, text in rows], SCHEMA)
    found = join(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == expected(rows, size)
    assert [r.component_id for r in found if r.doc_id is None] == [None]
    assert join(docs.limit(0)).count() == 0


def test_close_signatures_share_a_bucket():
    draw = np.random.default_rng(2)
    for _ in range(500):
        both = np.repeat(draw.integers(0, 1 << 16, (1, 4 * CHUNKS), np.uint16), 2, axis=0)
        both[1, draw.permutation(4 * CHUNKS)[:DISTANCE]] ^= 1
        first, second = chunk_buckets(both)
        assert set(first) & set(second)
        assert Signatures(both.view(np.uint8)).near(0).tolist() == [0, 1]


def test_counts_never_rule_out_a_likeness():
    """The bound on the overlap holds, also for sets so large that their counts fill a byte."""
    draw = np.random.default_rng(3)
    for size in (5, 100, 3000, 60_000):
        whole = draw.integers(0, 1 << 63, size + size // 4, np.uint64)
        points = CountPoints(np.stack([np.frombuffer(packed_counts(s), np.uint8) for s in (whole, whole[size // 4:])]))
        assert points.alike(np.array([0]), np.array([1])).all() and points.near(1).tolist() == [1, 0]


def test_a_forest_connects_what_its_pairs_do():
    draw = np.random.default_rng(5)

    def parts(pairs):
        of = {}
        for a, b in pairs.tolist():
            both = of.get(a, {a}) | of.get(b, {b})
            of.update(dict.fromkeys(both, both))
        return {frozenset(part) for part in of.values()}

    for count in (0, 1, 5, 40, 300):
        pairs = draw.integers(0, 100, (count, 2))
        pairs = pairs[pairs[:, 0] != pairs[:, 1]] * 1_000_003
        kept = meetings.forest(pairs)
        assert parts(kept) == parts(pairs)
        assert len(kept) == sum(len(part) - 1 for part in parts(pairs))
