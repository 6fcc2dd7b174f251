"""Periodic runs: stretches of words that repeat themselves, found by a dictionary of basic factors."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LEAST = 12
CHARS_AT_ONCE = 500_000
RESULT = "_id long, n_runs long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def basic_factors(words: np.ndarray) -> list[np.ndarray]:
    """Names for the factors of 1, 2, 4 and more words that begin at each place, up to the longest that repeats.

    Equal factors have equal names.  One that occurs once has a negative name
    of its own, so the dictionary only grows where words repeat.
    """
    single = -1 - np.arange(len(words) + 1)
    _, names, counts = np.unique(words, return_inverse=True, return_counts=True)
    levels = [np.r_[np.where(counts[names] > 1, names, single[:-1]), single[-1]]]
    while (levels[-1] >= 0).any():
        names, width = levels[-1], 1 << (len(levels) - 1)
        at = np.flatnonzero(names[:-width] >= 0)
        at = at[names[at + width] >= 0]
        _, pairs, counts = np.unique(names[at] * len(names) + names[at + width], return_inverse=True, return_counts=True)
        again = counts[pairs] > 1
        longer = single.copy()
        longer[at[again]] = pairs[again]
        levels.append(longer)
    return levels[:-1]


def proposals(names: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods from ``width`` to twice that, proposed by the factors of ``width`` words.

    The occurrences of a factor that begin at these distances after one of
    its places are an arithmetic progression.  A run with such a period has a
    place from which its period is the first or the last of them.
    """
    at = np.flatnonzero(names >= 0)
    span = 4 * len(names)
    keys = np.sort(names[at] * span + at)
    near = keys[np.flatnonzero(np.diff(keys) < 2 * width)]
    first = np.searchsorted(keys, near + width)
    last = np.searchsorted(keys, near + 2 * width) - 1
    near, first, last = (x[first <= last] for x in (near, first, last))
    found = np.unique(np.r_[(keys[first] - near) * span + near % span, (keys[last] - near) * span + near % span])
    periods, places = found // span, found % span
    fresh = np.r_[True, (np.diff(periods) > 0) | (np.diff(places) > width)][:len(found)]
    return places[fresh], periods[fresh]


def agreement(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
    """How many words from ``a`` on, or before ``a``, equal those at ``b``; a is less than b."""
    total = np.zeros_like(a)
    for level in range(len(levels) - 1, -1, -1):
        width, names = 1 << level, levels[level]
        if forward:
            same = names[a + total] == names[b + total]
        else:
            left = a - total - width
            same = (left >= 0) & (names[np.maximum(left, 0)] == names[b - total - width])
        total += width * same
    return total


def periodic_runs(words: np.ndarray) -> np.ndarray:
    """All runs in a sequence of numbers, as rows of start, length and smallest period, in this order.

    A run has at least ``LEAST`` words and two periods, and no neighbouring
    word continues it.
    """
    levels = basic_factors(words)
    if not levels:
        return np.zeros((0, 3), np.int64)
    places, periods = (np.concatenate(x) for x in zip(*(proposals(names, 1 << k) for k, names in enumerate(levels)), strict=True))
    before = agreement(levels, places, places + periods, forward=False)
    length = before + agreement(levels, places, places + periods, forward=True) + periods
    runs = np.c_[places - before, length, periods][length >= np.maximum(LEAST, 2 * periods)]
    runs = runs[np.lexsort(runs.T[::-1])]
    return runs[np.r_[True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)][:len(runs)]]


def described(ids: list, texts: list[str]) -> pa.RecordBatch:
    """The runs of each text, and the text without their repetitions."""
    words = [WORD.findall(text) for text in texts]
    sizes = np.array([len(w) for w in words])
    firsts = np.r_[0, np.cumsum(sizes)]
    own, names = pd.factorize(np.array([w for ws in words for w in ws], object)) if firsts[-1] else (np.zeros(0, np.int64), [])
    runs = periodic_runs(own + np.repeat(np.arange(len(texts)), sizes) * (len(names) + 1))
    edges = np.searchsorted(runs[:, 0], firsts)
    starts = runs[:, 0] - np.repeat(firsts[:-1], np.diff(edges))
    repeated = np.zeros(firsts[-1] + 1, np.int64)
    np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeated, runs[:, 0] + runs[:, 1], -1)
    repeated = np.cumsum(repeated) > 0
    collapsed = []
    for doc, found in enumerate(words):
        if edges[doc] < edges[doc + 1]:
            found = [w for w, drop in zip(found, repeated[firsts[doc]:].tolist(), strict=False) if not drop]
        collapsed.append(" ".join(found))
    spans = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (starts, runs[:, 1], runs[:, 2])], ["start", "length", "period"])
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(np.diff(edges), pa.int64()), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), spans),
         pa.array(collapsed)], ["_id", "n_runs", "runs", "collapsed"])


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the periodic runs of every whole text: ``id_col``, ``n_runs``, ``runs``, ``collapsed``.

    Words are what ASCII white space separates, numbered from 0.  A run is a
    stretch of at least 12 words that repeats its first ``period`` words, the
    smallest such number, at least once in full, and that no neighbouring word
    continues.  ``runs`` holds start, length and period, by start and period.
    ``collapsed`` has the words joined by one space, without those that follow
    the first period of a run they are in.

    Null and empty texts have no runs and collapse to the empty text.  Ids may
    be null or repeat: every row is described by itself.  Extra columns are
    ignored.  An empty table gives an empty result.  Memory grows with the
    longest text of a task, not with their number.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, size = [], [], 0
            for doc, text in zip(*batch.columns, strict=True):
                ids.append(doc.as_py())
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size > CHARS_AT_ONCE:
                    yield described(ids, texts)
                    ids, texts, size = [], [], 0
            if ids:
                yield described(ids, texts)

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(found, RESULT).withColumnRenamed("_id", id_col)
