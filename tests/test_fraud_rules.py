"""Hand-made cases for the fraud rules, one card per case, report day 2025-03-10.

All names, card numbers and places are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import re

import pytest

from ledgerlake.functions.time import hours
from ledgerlake.operators import fraud
from ledgerlake.plans.warehouse import Warehouse

from .helpers import empty_clients, empty_terminals, feed_df, feed_row

D = dt.date(2025, 3, 10)
TS = dt.datetime(2025, 3, 11)


def at(h, m, day=D):
    return dt.datetime.combine(day, dt.time(h, m))


def _case(card, rows, **kw):
    """Rows for one card: (time, city, result, amount) tuples; each card has its own account and client."""
    out = []
    for i, (ts, city, result, amt) in enumerate(rows):
        f = kw.get("files", {}).get(i, "txn_20250310.csv")
        account = kw.get("accounts", {}).get(i, f"ACC{card}")
        out.append(feed_row(f"{card}{i:02d}", ts, card=card, city=city, result=result, amt=amt, source_file=f,
                            account=account, client=kw.get("client", card),
                            passport_valid_to=kw.get("passport", dt.date(2030, 1, 1)),
                            valid_to=kw.get("valid_to", dt.date(2030, 1, 1))))
    return out


OK, NO = "Успешно", "Отказ"


@pytest.fixture(scope="module")
def wh(spark):
    rows = []
    # multi-city
    rows += _case("M1", [(at(10, 0), "A", OK, "10"), (at(10, 30), "B", OK, "10")])
    rows += _case("M2", [(at(10, 0), "A", OK, "10"), (at(11, 0), "B", OK, "10")])
    rows += _case("M3", [(at(10, 0), "A", OK, "10"), (at(10, 10), "A", OK, "10"), (at(10, 20), "B", OK, "10")])
    rows += _case("M4", [(at(8, 0), "A", OK, "10"), (at(8, 10), "A", OK, "10"),
                         (at(20, 0), "B", OK, "10"), (at(20, 10), "B", OK, "10")])
    prev_day = D - dt.timedelta(days=1)
    rows += _case("M5", [(at(23, 40, prev_day), "A", OK, "10"), (at(0, 10), "B", OK, "10")],
                  files={0: "txn_20250309.csv"})
    rows += _case("M6", [(at(23, 40, prev_day), "A", OK, "10"), (at(0, 10), "B", OK, "10")],
                  files={0: "txn_20250309.csv"}, accounts={0: "ACCM6a", 1: "ACCM6b"})
    # amount probing
    base = [(at(10, 0), "A", NO, "400"), (at(10, 5), "A", NO, "300"), (at(10, 10), "A", NO, "200"),
            (at(10, 15), "A", OK, "100")]
    rows += _case("P1", base)
    rows += _case("P2", base[:3] + [(at(10, 20), "A", OK, "100")])
    rows += _case("P3", base[1:])
    rows += _case("P4", [base[0], (at(10, 5), "A", NO, "400"), base[2], base[3]])
    rows += _case("P5", base[:3] + [(at(10, 15), "A", NO, "100")])
    rows += _case("P6", base + [(at(18, 0), "A", OK, "50")])
    # documents expiring the day before, on and after the report day
    for i, delta in enumerate((-1, 0, 1)):
        rows += _case(f"E{i}", [(at(12, 0), "A", OK, "10")], passport=D + dt.timedelta(days=delta),
                      valid_to=D + dt.timedelta(days=delta))
    feed = feed_df(spark, rows)
    return Warehouse(feed, empty_terminals(spark), empty_clients(spark))


def _hits(df):
    return sorted((r.card_num, r.fraud_dt) for r in df.collect())


def test_multi_city(wh):
    assert _hits(fraud.multi_city(wh, D, TS)) == [
        ("M1", at(10, 30)), ("M3", at(10, 20)), ("M5", at(0, 10)), ("M6", at(0, 10))]


def test_multi_city_literal(wh):
    got = sorted(r.fraud_dt for r in fraud.multi_city_literal(wh, D, TS).collect())
    # M1 at 10:30, M4 at 20:10 and M5 at 00:10; M3 (A, A, B) and M6 (new card version) are missed.
    assert got == sorted([at(10, 30), at(20, 10), at(0, 10)])


def test_amount_probing(wh):
    assert _hits(fraud.amount_probing(wh, D, TS)) == [("P1", at(10, 15)), ("P6", at(10, 15))]


def test_amount_probing_literal(wh):
    got = sorted(r.fraud_dt for r in fraud.amount_probing_literal(wh, D, TS).collect())
    assert got == [at(10, 15)]


def test_expiry_boundaries(wh):
    passport = {r.card_num for r in fraud.expired_passport(wh, D, TS).collect()}
    contract = {r.card_num for r in fraud.expired_contract(wh, D, TS).collect()}
    assert passport == {"E0", "E1"} and contract == {"E0", "E1"}


def test_report_is_union_for_the_day(wh):
    report = fraud.fraud_report(wh, D, TS).collect()
    assert all(r.fraud_dt.date() == D and r.report_dt == TS for r in report)
    assert len(report) == 2 + 2 + 4 + 2


def test_backfill_day_equals_daily_report(wh):
    def ts_of(_day):
        return fraud.ts_lit(TS)

    back = fraud.fraud_report_all_days(wh, ts_of).where(f"report_day = DATE'{D}'")
    cols = fraud.REPORT_COLUMNS
    assert sorted(tuple(r) for r in back.select(*cols).collect()) == \
        sorted(tuple(r) for r in fraud.fraud_report(wh, D, TS).select(*cols).collect())


def test_close_neighbours_strict_bounds(wh):
    got = {r.card_num for r in fraud.close_neighbours(wh, D, hours(1)).collect()}
    assert "M2" not in got and "M1" in got


def test_holders_are_attached_once_for_all_rules(spark, wh):
    """Card versions are joined for the document dates and for the holders of all hits, not for each rule."""
    plan = fraud.fraud_report_all_days(wh, lambda d: d)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Join \w+, .*card_key", plan)) == 2
