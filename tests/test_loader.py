"""Files loaded one at a time into the stored warehouse give the replayed tables, also after a stop."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.operators import fraud, quality
from ledgerlake.plans.loader import PROFILED, TABLES, MonthlyWarehouses, StoredWarehouse
from ledgerlake.plans.warehouse import Warehouse
from ledgerlake.schemas import REPORT_COLUMNS, STAGED_COLUMNS
from ledgerlake.sources import tables

from .helpers import feed_df, feed_row

FILES = 4


def rows(df, columns):
    return sorted(tuple(str(v) for v in r) for r in df.select(*columns).collect())


def named(accounts, clients):
    """Account versions with the client version they refer to by its id and start: key values may differ between loads."""
    owner = clients.select("client_key", "client_id", F.col("start_dt").alias("client_start"))
    return accounts.join(owner, "client_key", "left")


@pytest.fixture(scope="module")
def loaded(spark, small_dir, tmp_path_factory):
    """A load of the first files that stops in the third one, before its facts are visible, and is started again."""
    feed = tables.read_card_feed(spark, small_dir)
    names = sorted(r[0] for r in feed.select("source_file").distinct().collect())[:FILES]
    feed = feed.where(F.col("source_file").isin(names))
    stored = tables.read_terminal_versions(spark, small_dir), tables.read_client_versions(spark, small_dir)
    warehouse = StoredWarehouse(spark, str(tmp_path_factory.mktemp("warehouse")), quality.feed_period(feed))
    warehouse.start(feed, *stored)
    finish = warehouse._finish

    def stopped(load, *rest):
        if load == 3:
            raise RuntimeError("stopped")
        finish(load, *rest)

    warehouse._finish = stopped
    with pytest.raises(RuntimeError, match="stopped"):
        warehouse.load_feed(feed, quarantine=True)
    assert warehouse.read("fact_transactions").count() == sum(r.facts_loaded for r in warehouse.loads()) > 0
    warehouse._finish = finish
    warehouse.start(feed, *stored)
    warehouse.load_feed(feed, quarantine=True)
    return warehouse, Warehouse(feed, *stored, period=warehouse.period), feed, names


def test_loaded_tables_equal_the_replay(loaded):
    warehouse, replay, _, names = loaded
    assert [r.source_file for r in warehouse.loads()] == [None, *names]
    facts = TABLES["fact_transactions_for_scd1"].fieldNames()
    assert rows(warehouse.read("fact_transactions_for_scd1"), facts) == rows(replay.fact_transactions_natural(), facts)
    for table, history in (("dim_terminals_hist", replay.terminal_history), ("dim_clients_hist", replay.client_history)):
        columns = TABLES[table].fieldNames()[1:]
        assert rows(warehouse.read(table), columns) == rows(history, columns)
    columns = ["account_num", "valid_to", "client_id", "client_start", "start_dt", "end_dt"]
    clients = warehouse.read("dim_clients_hist")
    assert rows(named(warehouse.read("dim_accounts_hist"), clients), columns) == \
        rows(named(replay.account_history, replay.client_history), columns)

    cards = warehouse.read("dim_cards_hist").join(warehouse.read("dim_cards_directory"), "card_dir_key")
    versions = [(cards, warehouse.read("dim_terminals_hist"), warehouse.read("fact_transactions")),
                (replay.card_history, replay.terminal_history, replay.fact_transactions_keyed())]
    bound = [rows(facts.join(cards.select("card_key", "card_num", F.col("start_dt").alias("card_start")), "card_key")
                  .join(terminals.select("terminal_key", "terminal_id", F.col("start_dt").alias("terminal_start")), "terminal_key"),
                  ["trans_id", "card_num", "card_start", "terminal_id", "terminal_start"]) for cards, terminals, facts in versions]
    assert bound[0] == bound[1] and len(bound[0]) == sum(r.facts_loaded for r in warehouse.loads())

    audit = replay.audit()
    for dimension in ("terminals", "clients", "accounts", "cards"):
        columns = TABLES["meta_cards"].fieldNames()
        assert rows(warehouse.read(f"meta_{dimension}"), columns) == rows(audit.where(F.col("dimension") == dimension), columns)
    assert warehouse.read("quarantine").count() == sum(r.rows_rejected for r in warehouse.loads())


def test_profile_and_statistics_follow_each_load(loaded):
    warehouse, _, feed, _ = loaded
    profile = {r.table_name: r for r in warehouse.read("meta_table").collect()}
    assert {name: r.count_rows for name, r in profile.items()} == {name: warehouse.read(name).count() for name in PROFILED}
    assert all(r.size_t > 0 and r.date_last_operation for r in profile.values())
    found = {r.column_name: r for r in warehouse.statistics().collect()}
    for exact in quality.column_statistics(feed, STAGED_COLUMNS).collect():
        got = found.pop(exact.column_name)
        assert (got.rows, got.nulls, got.min_value, got.max_value) == (exact.rows, exact.nulls, exact.min_value, exact.max_value)
        assert got.distinct_values == pytest.approx(exact.distinct_values, rel=0.05)
    assert not found


def test_the_first_of_a_month_opens_new_tables(spark, tmp_path):
    march, april = dt.date(2025, 3, 1), dt.date(2025, 4, 1)
    files = [feed_df(spark, [feed_row("1", dt.datetime(2025, 3, 31, 9), source_file="txn_20250331.csv"),
                             feed_row("2", dt.datetime(2031, 1, 1, 9), source_file="txn_20250331.csv")]),  # a wrong date opens nothing
             feed_df(spark, [feed_row("3", dt.datetime(2025, 4, 1, 9), source_file="txn_20250401.csv")])]
    for feed in (files[0], files[0].unionByName(files[1])):
        months = MonthlyWarehouses(spark, str(tmp_path / "months"))
        months.load_feed(feed, quarantine=True)
    assert months.months() == [march, april]
    assert [[r.trans_id for r in months.warehouse(month).read("fact_transactions").collect()] for month in (march, april, None)] == \
        [["1"], ["3"], ["3"]]
    assert months.warehouse(march).read("quarantine").first().rules == ["date_in_period"]
    assert [r.source_file for r in months.warehouse(april).loads()] == [None, "txn_20250401.csv"]


def test_one_day_reads_one_folder(loaded):
    warehouse, _, _, _ = loaded
    facts = warehouse.read("fact_transactions")
    day = facts.agg(F.max("trans_day")).first()[0]
    assert all(f"/trans_day={day}/" in r[0] for r in
               facts.where(F.col("trans_day") == day).select(F.col("_metadata.file_path")).distinct().collect())


def test_reports_and_current_tables_of_the_stored_warehouse(loaded):
    warehouse, replay, _, _ = loaded
    day = fraud.resolve_day(replay.loaded, None)
    for _ in range(2):
        report = warehouse.report(day)
    assert rows(report, REPORT_COLUMNS) == rows(fraud.fraud_report(replay, day, fraud.default_report_ts(day)), REPORT_COLUMNS)
    assert warehouse.read("report").count() == report.count() > 0
    for table, current in (("dim_terminals", replay.terminal_current()), ("dim_clients", replay.client_current()),
                           ("dim_accounts", replay.account_current()), ("dim_cards", replay.card_current())):
        columns = TABLES[table].fieldNames()
        assert rows(warehouse.read(table), columns) == rows(current, columns)


def test_a_repeated_file_adds_nothing_and_bad_rows_stop_a_load(loaded):
    warehouse, _, feed, names = loaded
    before = {name: warehouse.read(name).count() for name in TABLES if not name.startswith("meta_")}
    assert [r.load for r in warehouse.loads()] == [0, 1, 2, *range(4, FILES + 2)]  # the third attempt was stopped
    first = feed.where(F.col("source_file") == names[0])
    assert warehouse.load_file(first, names[0], quarantine=True) == 0
    with pytest.raises(ValueError, match="amt_positive"):
        warehouse.load_file(first.withColumn("amt", -F.col("amt")), "txn_20250331.csv")
    assert {name: warehouse.read(name).count() for name in before} == before


def test_tables_can_be_read_before_they_have_rows(spark, small_dir, tmp_path):
    for _ in range(2):
        found = {r.table_name: r for r in jobs.create_warehouse(spark, small_dir, str(tmp_path)).collect()}
        assert {name: (r.columns, r.rows) for name, r in found.items()} == {name: (len(s), 0) for name, s in TABLES.items()}
    assert found["report"].range_column == "fraud_dt" and found["dim_cards"].range_start is None
    assert found["dim_clients"].range_start < found["dim_clients"].range_end
