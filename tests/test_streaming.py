"""Micro-batches of the continuous jobs, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from ledgerlake.operators import quality
from ledgerlake.schemas import STAGED_SCHEMA
from ledgerlake.streaming import ingest, stateful
from tests.helpers import feed_df, feed_row


def test_a_batch_is_read_and_validated_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def noted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    at = dt.datetime(2025, 3, 10, 9)
    rows = feed_df(spark, [feed_row("1", at), feed_row("1", at), feed_row("1", at, source_file="txn_20250311.csv"),
                           feed_row("2", at, phone="89000000001")]).mapInArrow(noted, STAGED_SCHEMA)
    facts, quarantine = str(tmp_path / "facts"), str(tmp_path / "quarantine")
    added = ingest.ingest_feed_batch(rows, 0, facts, quarantine, (dt.date(2025, 3, 1), dt.date(2025, 4, 1)))
    assert [(r.trans_id, r.source_file) for r in added.collect()] == [("1", "txn_20250310.csv")]
    assert [(r.trans_id, r.rules) for r in spark.read.parquet(quarantine).collect()] == [("2", ["phone_prefix"])]
    assert read.value == 4


def test_a_late_row_withdraws_the_alert_of_the_next_day(spark, tmp_path):
    def batch(number, *rows):
        stateful.card_alert_batch(feed_df(spark, list(rows)), number, str(tmp_path / "state"), {"multi_city": str(tmp_path / "alerts")})
        return {(r.alert_day.day, r.alert_ts.hour) for r in stateful.final_snapshot(spark, str(tmp_path / "alerts")).collect()}

    evening, night = dt.datetime(2025, 3, 10, 23, 50), dt.datetime(2025, 3, 11, 0, 10)
    assert batch(0, feed_row("1", evening, city="A"), feed_row("2", night, city="B")) == {(11, 0)}
    assert batch(1, feed_row("3", evening + dt.timedelta(minutes=5), city="B")) == {(10, 23)}


def test_only_rows_whose_id_comes_again_are_compared(spark, tmp_path, monkeypatch):
    compared, flag = [], quality.flag_violations

    def noted(feed, *args, **kw):
        compared.append(sorted(r.trans_id for r in feed.select("trans_id").collect()))
        return flag(feed, *args, **kw)

    monkeypatch.setattr(quality, "flag_violations", noted)
    at, period = dt.datetime(2025, 3, 10, 9), (dt.date(2025, 3, 1), dt.date(2025, 4, 1))

    def added(number, *ids):
        rows = feed_df(spark, [feed_row(i, at) for i in ids])
        facts = ingest.ingest_feed_batch(rows, number, str(tmp_path / "facts"), str(tmp_path / "quarantine"), period)
        return sorted(r.trans_id for r in facts.collect())

    assert added(0, "1", "2", "2", "3") == ["1", "2", "3"]
    assert added(1, "3", "4") == ["4"]
    assert compared == [["2", "2"], ["3"]]


def test_both_kinds_of_alerts_come_from_one_pass(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def noted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    at = [dt.datetime(2025, 3, 10, 9, minute) for minute in range(4)]
    rows = feed_df(spark, [feed_row(str(i), t, city="B" if i == 1 else "A", amt=str(90 - i), result="Отказ" if i < 3 else "Успешно")
                           for i, t in enumerate(at)])
    paths = {kind: str(tmp_path / kind) for kind in ("multi_city", "amount_probing")}
    found = stateful.card_alerts_of(rows.mapInArrow(noted, STAGED_SCHEMA))
    stateful.card_alert_batch(rows, 0, str(tmp_path / "state"), paths)
    assert {r.alert_ts for r in found.collect()} == {at[2], at[3]}
    assert read.value == 4
    assert [r.alert_ts for r in stateful.final_snapshot(spark, paths["multi_city"]).collect()] == [at[2]]
    assert [r.alert_ts for r in stateful.final_snapshot(spark, paths["amount_probing"]).collect()] == [at[3]]


def test_turnover_reads_a_batch_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def noted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    at = dt.datetime(2025, 3, 10, 9)
    rows = feed_df(spark, [feed_row("1", at), feed_row("2", at), feed_row("3", at, card="C2", amt=None)])
    stateful.turnover_batch(rows.mapInArrow(noted, STAGED_SCHEMA), 0, str(tmp_path / "state"), str(tmp_path / "totals"))
    assert [(r.transactions, int(r.amount), r.cards) for r in stateful.final_snapshot(spark, str(tmp_path / "totals")).collect()] == [(3, 200, 2)]
    assert read.value == 3
