"""Periodic runs against a search that tries every period."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ledgerlake.llm import periodic_runs
from ledgerlake.llm.periodic_runs import find_runs


def every_run(words: list, least: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for end in range(len(words) - period + 1):
            if end + period == len(words) or words[end] != words[end + period]:
                length = end - start + period
                if length >= max(least, 2 * period):
                    found.setdefault((start, length), period)
                start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("least", [2, 12])
def test_runs_equal_a_search_of_all_periods(monkeypatch, least):
    monkeypatch.setattr(periodic_runs, "LEAST", least)
    draw = random.Random(11)
    for _ in range(3000):
        words = [draw.randrange(draw.choice((1, 2, 3, 4))) for _ in range(draw.randrange(70))]
        if words and draw.random() < 0.5:
            start = draw.randrange(len(words))
            period = draw.randrange(1, len(words) - start + 1)
            words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
        assert [tuple(run) for run in periodic_runs.periodic_runs(np.array(words, np.int64)).tolist()] == every_run(words, least)


def test_runs_of_odd_texts(spark):
    """Texts made up for the test: null, empty, repeated ids, one very long run and runs across two texts."""
    verse = "la li lu le lo"
    texts = [(1, None), (2, ""), (3, " \t\n"), (4, " ".join([verse] * 3) + " end"), (4, "one two"), (None, " ".join(["ha"] * 12)),
             (5, "ha " * 11), (6, "ha " * 11), (7, "a b " * 50_000), (8, "Ha ha " * 6)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id long, text string, runs int").coalesce(1)
    found = [(r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in find_runs(docs).collect()]
    assert found == [(1, [], ""), (2, [], ""), (3, [], ""), (4, [(0, 15, 5)], verse + " end"), (4, [], "one two"), (None, [(0, 12, 1)], "ha"),
                     (5, [], " ".join(["ha"] * 11)), (6, [], " ".join(["ha"] * 11)), (7, [(0, 50_000, 1)], "a b"),
                     (8, [(0, 12, 2)], "Ha ha")]
    assert find_runs(docs.limit(0)).count() == 0
