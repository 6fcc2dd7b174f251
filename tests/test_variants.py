"""Loads of two channels, withdrawn files and case evidence on small made-up rows."""

from __future__ import annotations

import csv
import datetime as dt
import io

from ledgerlake import jobs
from ledgerlake.operators.cases import case_dossiers
from ledgerlake.plans.variants import changed_by_withdrawal, facts_of_both_channels
from ledgerlake.plans.warehouse import Warehouse
from ledgerlake.schemas import FEED_COLUMNS, STAGED_SCHEMA
from ledgerlake.sources import tables
from ledgerlake.sources.csv_feed import parse_feed_lines

from .helpers import empty_clients, empty_terminals, feed_df, feed_row


def at(day: int, hour: int = 9) -> dt.datetime:
    return dt.datetime(2025, 3, day, hour)


def lines_of(rows, time_format):
    """Upload lines of feed rows, with times in the given format."""
    out = []
    for number, row in enumerate(rows, 2):
        text = io.StringIO()
        csv.writer(text, lineterminator="").writerow(
            ["" if v is None else v.strftime(time_format) if isinstance(v, dt.datetime) else v for v in row[:-1]])
        out.append((row[-1], number, text.getvalue()))
    return out


def test_uploads_and_feed_load_in_order_of_their_dates(spark):
    feed = feed_df(spark, [feed_row("1", at(5), source_file="txn_20250305.csv"),
                           feed_row("3", at(6), city="B", terminal="T1", source_file="txn_20250306.csv")])
    day_first = [feed_row("1", at(5, 10), source_file="upload_20250305.csv"),  # this id came in the feed first
                 feed_row("2", at(5, 11), city="C", terminal="T1", source_file="upload_20250305.csv")]
    plain = [feed_row("3", at(4), source_file="upload_20250304.csv"), feed_row("4", dt.datetime(2025, 3, 4, 1, 2, 3, 500000), source_file="upload_20250304.csv")]
    lines = spark.createDataFrame([(name, 1, ",".join(FEED_COLUMNS)) for name in ("upload_20250304.csv", "upload_20250305.csv")]
                                  + lines_of(day_first, "%Y-%d-%m %H:%M:%S.%f") + lines_of(plain, "%Y-%m-%d %H:%M:%S.%f"),
                                  "source_file string, line_no long, line string")
    uploads = parse_feed_lines(lines, either_time_order=True).where("reason is null")
    found = {r.trans_id: r for r in facts_of_both_channels(feed, uploads, empty_terminals(spark), empty_clients(spark)).collect()}
    assert {i: (r.source_file, r.trans_date) for i, r in found.items()} == {
        "1": ("txn_20250305.csv", at(5)), "2": ("upload_20250305.csv", at(5, 11)), "3": ("upload_20250304.csv", at(4)),
        "4": ("upload_20250304.csv", dt.datetime(2025, 3, 4, 1, 2, 3, 500000))}
    assert found["1"].card_start == found["2"].card_start == at(4, 0) and found["2"].terminal_start == at(5, 0)


def test_uploads_are_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    def noted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    uploads = feed_df(spark, [feed_row("2", at(5), source_file="upload_20250305.csv")]).mapInArrow(noted, STAGED_SCHEMA)
    feed = feed_df(spark, [feed_row("1", at(5))])
    found = facts_of_both_channels(feed, uploads, empty_terminals(spark), empty_clients(spark)).collect()
    assert {r.trans_id for r in found} == {"1", "2"} and read.value == 1


def test_a_withdrawn_file_leaves_what_a_load_without_it_gives(spark):
    rows = [feed_row("1", at(10), source_file="txn_20250310.csv"),
            feed_row("2", at(11), phone="+79000000002", source_file="txn_20250311.csv"),  # opens a client version
            feed_row("3", at(11, 10), phone="+79000000002", amt="5.00", source_file="txn_20250311.csv"),
            feed_row("3", at(11, 10), phone="+79000000002", amt="6.00", source_file="txn_20250312.csv"),
            feed_row("4", at(12), phone="+79000000002", source_file="txn_20250312.csv")]
    warehouse = Warehouse(feed_df(spark, rows), empty_terminals(spark), empty_clients(spark))
    found = {r.trans_id: r for r in changed_by_withdrawal(warehouse, "txn_20250311.csv").collect()}
    assert {i: (r.change, r.source_file, r.client_start) for i, r in found.items()} == {
        "2": ("removed", None, None), "3": ("replaced", "txn_20250312.csv", at(12, 0)), "4": ("rebound", "txn_20250312.csv", at(12, 0))}
    assert str(found["3"].amt) == "6.00"
    assert changed_by_withdrawal(warehouse, "txn_20250399.csv").count() == 0


def test_dossiers_equal_a_search_through_all_rows(spark, odd_dir):
    loaded = jobs.new_transactions(spark, odd_dir).collect()
    cases = tables.read_case_outcomes(spark, odd_dir)
    holders = {r.card_num: r for r in jobs.card_holder_lookup(spark, odd_dir).collect()}
    by_id = {r.trans_id: r for r in loaded}
    found = {r.case_id: r for r in jobs.case_dossiers(spark, odd_dir).collect()}
    rows = cases.collect()
    assert len(found) == len(rows)
    for case in rows:
        got, disputed, holder = found[case.case_id], by_id.get(case.trans_id), holders.get(case.card_num)
        until = disputed.trans_date if disputed else case.opened_at
        near = sorted((r.trans_date, r.trans_id) for r in loaded
                      if r.card_num == case.card_num and until - dt.timedelta(hours=24) <= r.trans_date <= until)
        assert [(r.trans_date, r.trans_id) for r in got.activity] == near
        assert (got.amt, got.terminal) == ((disputed.amt, disputed.terminal) if disputed else (None, None))
        assert (got.passport, got.phone) == ((holder.passport, holder.phone) if holder else (None, None))
        assert got.earlier_cases == sum(c.card_num == case.card_num and c.opened_at < case.opened_at for c in rows)
        assert got.fraud_types == sorted(got.fraud_types)


def test_dossiers_name_the_rules_a_transaction_hit(spark):
    cases = spark.createDataFrame([(1, "t", "C1", at(3)), (2, None, None, None)], "case_id long, trans_id string, card_num string, opened_at timestamp_ntz")
    hits = spark.createDataFrame([("t", "b"), ("t", "a"), ("t", "b"), (None, "c")], "trans_id string, fraud_type string")
    holders = spark.createDataFrame([], "card_num string, passport string, fio string, phone string")
    found = {r.case_id: r for r in case_dossiers(cases, hits, feed_df(spark, [feed_row("t", at(2))]), holders).collect()}
    assert found[1].fraud_types == ["a", "b"] and [r.trans_id for r in found[1].activity] == ["t"]
    assert (found[2].fraud_types, found[2].activity, found[2].earlier_cases) == ([], [], 0)
