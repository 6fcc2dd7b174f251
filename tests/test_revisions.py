"""Reports revised after late files, and the worklist of hits that no case has taken up."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from ledgerlake import jobs
from ledgerlake.operators import cases, fraud

KEY = ["fraud_dt", "passport", "fio", "phone", "fraud_type"]


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def hits(report) -> Counter:
    return Counter(tuple(r) for r in report.select(*KEY).collect())


def test_revisions_equal_the_difference_of_daily_reports(spark, folder):
    wh = jobs.build_warehouse(spark, folder)
    revised = jobs.fraud_report_revisions(spark, folder).collect()
    changed = {r.report_day for r in revised}
    for day in [*sorted(changed)[:2], dt.date(2025, 3, 28)]:
        first = hits(fraud.fraud_report(wh.loaded_up_to(day), day, dt.datetime(2025, 4, 1)))
        final = hits(fraud.fraud_report(wh, day, dt.datetime(2025, 4, 1)))
        found = {(*(r[k] for k in KEY), r.change): r.hits for r in revised if r.report_day == day}
        assert found == {**{(*k, "added"): n for k, n in (final - first).items()},
                         **{(*k, "withdrawn"): n for k, n in (first - final).items()}}


def test_view_holds_the_last_run_alone(spark, folder):
    day = dt.date(2025, 3, 28)
    wh = jobs.build_warehouse(spark, folder)
    last = day + dt.timedelta(days=3)
    view = jobs.fraud_report_view(spark, folder, day)
    assert hits(view) == hits(fraud.fraud_report(wh.loaded_up_to(last), day, dt.datetime(2025, 4, 1)))
    assert {r.report_dt for r in view.collect()} <= {dt.datetime(2025, 3, 31, 23)}


def test_worklist_leaves_out_hits_taken_up(spark):
    # Made-up hits and cases.
    def at(hour):
        return dt.datetime(2025, 3, 10, hour)

    found = spark.createDataFrame(
        [("t1", "A", at(1), "x"), ("t1", "A", at(1), "b"), ("t2", "A", at(2), "x"), ("t3", "B", at(3), "x"),
         ("t4", "C", at(4), "x"), ("t5", "C", at(6), "x"), ("t6", "D", at(5), "x")],
        "trans_id string, card_num string, fraud_dt timestamp_ntz, fraud_type string")
    opened = spark.createDataFrame([("t3", "Z", at(1)), (None, "C", at(4)), (None, "D", None)],
                                   "trans_id string, card_num string, opened_at timestamp_ntz")
    loaded = spark.createDataFrame([(f"t{i}", None if i == 6 else i) for i in range(1, 7)], "trans_id string, amt int").selectExpr(
        "trans_id", "cast(amt as decimal(18,2)) as amt")
    holders = spark.createDataFrame([("A", "1", "N", None)], "card_num string, passport string, fio string, phone string")
    rows = {r.card_num: r for r in cases.investigation_worklist(found, opened, loaded, holders).collect()}
    assert {c: (r.hits, r.fraud_types, r.first_hit, r.last_hit, r.amount) for c, r in rows.items()} == {
        "A": (2, ["b", "x"], at(1), at(2), 3), "C": (1, ["x"], at(6), at(6), 5), "D": (1, ["x"], at(5), at(5), None)}
    assert (rows["A"].passport, rows["C"].passport) == ("1", None)


def test_worklist_over_tables(spark, small_dir):
    rows = jobs.investigation_worklist(spark, small_dir)
    assert rows.count() == rows.select("card_num").distinct().count() > 0


def test_facts_are_read_once_for_both_window_rules(spark):
    """Made-up facts: three falling declines in one city, then a success in another."""
    import datetime as dt
    from types import SimpleNamespace

    from ledgerlake.operators import fraud
    from ledgerlake.schemas import DECLINE, FRAUD_AMOUNT_PROBING, FRAUD_MULTI_CITY, SUCCESS

    read = spark.sparkContext.accumulator(0)

    def noted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    day = dt.date(2025, 3, 10)
    rows = [(day, str(i), "C1", 1, dt.datetime(2025, 3, 10, 9, 3 * i), city, result, 100 - i)
            for i, (city, result) in enumerate([("A", DECLINE)] * 3 + [("B", SUCCESS)])]
    schema = ("report_day date, trans_id string, card_num string, card_key long, trans_date timestamp_ntz, terminal_city string, "
              "oper_result string, amt long")
    facts = spark.createDataFrame(rows, schema).mapInArrow(noted, schema)
    hits = fraud._series_hits(SimpleNamespace(with_city=lambda f: f), facts, ["card_num"]).collect()
    assert {(h.trans_id, h.fraud_type) for h in hits} == {("3", FRAUD_MULTI_CITY), ("3", FRAUD_AMOUNT_PROBING)}
    assert read.value == 4
