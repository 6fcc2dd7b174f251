"""Joins and groupings that keep a hot key from landing in one task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 32


def join_spread(rows: DataFrame, groups: DataFrame, keys: list[str], by: str, how: str = "left",
                salts: int = SALTS) -> DataFrame:
    """Join many ``rows`` to one row per key in ``groups``, each key split over ``salts`` partitions.

    ``by`` names a column of ``rows`` that differs between the rows of a key.
    ``groups`` must hold one narrow row per key: it is repeated ``salts``
    times, so a key with a third of all rows still spreads evenly.  Both sides
    are shuffled: a table repeated so often is too large to broadcast, even
    when its file is small.
    """
    left = rows.withColumn("_salt", F.pmod(F.xxhash64(by), F.lit(salts)).cast("int"))
    right = groups.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return left.join(right.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Cut a stream of batches, already sorted by ``keys``, into one table per key."""
    held: list[pa.RecordBatch] = []
    held_key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = list(zip(*(batch.column(batch.schema.get_field_index(k)).to_pylist() for k in keys), strict=True))
        start = 0
        for i in range(1, len(rows) + 1):
            if i < len(rows) and rows[i] == rows[start]:
                continue
            if held and rows[start] != held_key:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, i - start))
            held_key = rows[start]
            start = i
    if held:
        yield pa.Table.from_batches(held)


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows from a stream sorted by ``key``, none of which ends within a key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < rows:
            continue
        table = pa.Table.from_batches(held)
        keys = table[key].to_numpy()
        whole = int((keys != keys[-1]).sum())
        if whole:
            yield table.slice(0, whole)
        held = table.slice(whole).to_batches()
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held)
