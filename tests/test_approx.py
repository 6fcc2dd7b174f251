"""Sketches and samples: error bounds and strata."""

from __future__ import annotations

import datetime as dt

from ledgerlake.operators.approx import approx_distinct_cards_per_terminal, review_sample_by_day


def test_distinct_cards_within_five_per_cent(spark):
    rows = [(f"T{n}", f"card{i}") for n in (1, 7, 60, 3000) for i in range(n) for _ in range(2)]
    found = approx_distinct_cards_per_terminal(spark.createDataFrame(rows, "terminal string, card_num string")).collect()
    assert len(found) == 4
    for r in found:
        exact = int(r.terminal[1:])
        assert abs(r.cards_estimate - exact) <= 0.05 * exact


def test_sample_has_every_stratum_and_repeats(spark):
    rows = [(f"{i:09d}", dt.datetime(2025, 3, 1 + i % 3, 12), None if i % 5 == 0 else "ok", "c", 1) for i in range(600)]
    df = spark.createDataFrame(rows, "trans_id string, trans_date timestamp_ntz, oper_result string, card_num string, amt int")
    first = {tuple(r) for r in review_sample_by_day(df).collect()}
    assert {(r[1], r[2]) for r in first} == {(dt.date(2025, 3, d), x) for d in (1, 2, 3) for x in (None, "ok")}
    assert first == {tuple(r) for r in review_sample_by_day(df.repartition(7)).collect()}
