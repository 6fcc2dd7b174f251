"""Spelling variants against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from ledgerlake.llm import spelling_variants as module
from ledgerlake.llm.spelling_variants import spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    best = {w: min(found, key=lambda x: (-counts[x], x)) for w, found in near.items() if found}
    form = {w: x for w, x in best.items() if counts[x] >= 10 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("group_rows", [8192, 20])
def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, group_rows):
    """Also with groups so large that they are dealt into parts."""
    monkeypatch.setattr(module, "GROUP_ROWS", group_rows)
    draw = random.Random(4)
    counts = Counter()
    for _ in range(400):
        word = "".join(draw.choice("abé") for _ in range(draw.randrange(7, 10)))
        counts[word] = draw.choice((1, 2, 3, 40, 500))
    texts = [" ".join([w] * n) for w, n in counts.items()]
    docs = spark.createDataFrame([(t, 0) for t in texts], "text string, word int")
    found = {r.word: tuple(r)[1:] for r in spelling_variants(docs).collect()}
    assert found == expected({w: n for w, n in counts.items() if n > 1})


def test_chains_and_odd_texts(spark):
    """Words made up for the test: a chain of ever more frequent forms, other letters, one endless word, null and empty texts."""
    chain = {"abcdefg": 2, "abcdefgh": 20, "abcdefghi": 200, "abcdefghij": 2000}
    long = "x" * 100_000
    texts = [" ".join([w.upper()] * n) for w, n in chain.items()] + [None, "", "short", "слово-словами словами", f"{long} {long}", f"{long}x,{long}x"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = {r.word: tuple(r)[1:] for r in spelling_variants(docs).collect()}
    assert found == {**expected(chain), long: (None, long, 2, 1, None), long + "x": (None, long + "x", 2, 1, None)}
    assert spelling_variants(docs.limit(0)).count() == 0
