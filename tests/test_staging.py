"""How the feed is moved while it is staged."""

from __future__ import annotations

import datetime as dt

from ledgerlake.operators import quality
from ledgerlake.schemas import STAGED_SCHEMA
from ledgerlake.session import checkpoint
from tests.helpers import feed_row


def test_staging_sorts_the_feed_once(spark):
    staged = checkpoint(spark.createDataFrame([], STAGED_SCHEMA))
    plan = quality.new_transactions(staged, dt.date(2025, 3, 1), dt.date(2025, 4, 1))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and plan.count("Exchange ") == 1


def test_repaired_rows_are_checked_where_the_feed_was_moved_to(spark):
    staged = checkpoint(spark.createDataFrame([], STAGED_SCHEMA))
    plan = quality.flag_repaired(staged, dt.date(2025, 3, 1), dt.date(2025, 4, 1))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and plan.count("Exchange ") == 1


def test_only_rows_whose_id_comes_again_are_moved(spark):
    # Made up for the test: repeats, a conflict, a broken rule and corrections in a later file.
    at, later = dt.datetime(2025, 3, 10, 10), "txn_20250311.csv"
    rows = [feed_row("1", at), feed_row("2", at, amt="-1.00"),
            feed_row("3", at), feed_row("3", at),
            feed_row("4", at), feed_row("4", at, amt="7.00"),
            feed_row("4", at, amt="8.00", source_file=later),
            feed_row("5", at), feed_row("5", at, amt="9.00", source_file=later)]
    feed = checkpoint(spark.createDataFrame(rows, STAGED_SCHEMA))
    period = dt.date(2025, 3, 1), dt.date(2025, 4, 1)

    marked = quality.mark_repeated(feed)
    assert {r["trans_id"] for r in marked.where("_repeated").collect()} == {"3", "4", "5"}
    assert marked.count() == len(rows)

    def ordered(found):
        return sorted(found.collect(), key=str)

    assert ordered(quality.loaded_rows(feed, *period)) == ordered(quality.new_transactions(feed, *period))
    columns = feed.columns + [quality.RULES_COL, quality.FIRST_COL]
    everywhere = quality.mark_first(quality.flag_violations(feed, *period))
    assert ordered(quality.checked_feed(feed, *period).select(columns)) == ordered(everywhere.select(columns))
