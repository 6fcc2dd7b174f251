"""Tables derived from the histories and loaded transactions equal what plain Python makes of the same rows."""

from __future__ import annotations

import datetime as dt
import statistics
from collections import Counter, defaultdict

import pytest

from ledgerlake import jobs
from ledgerlake.operators.cases import rule_precision_by_label
from ledgerlake.operators.scd import history_check
from ledgerlake.schemas import CLIENT_ATTRS, TERMINAL_ATTRS, TERMINAL_VERSION_SCHEMA


def by_key(rows, key, version_key):
    """The versions of each natural key in the order in which they began."""
    found = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r.start_dt, r[version_key])):
        found[row[key]].append(row)
    return found


def latest_change(versions, value):
    return next((new.start_dt for old, new in reversed(list(zip(versions, versions[1:]))) if value(old) != value(new)), None)


def open_version(versions):
    return [v for v in versions if v.end_dt is None][-1]


@pytest.fixture(scope="module")
def stored(spark, small_dir):
    """The loaded transactions and the histories, as rows."""
    names = {"loaded": jobs.new_transactions, "clients": jobs.client_history_scd2, "accounts": jobs.account_history_scd2,
             "cards": jobs.card_history_scd2, "terminals": jobs.terminal_history_scd2}
    return {name: job(spark, small_dir).collect() for name, job in names.items()}


def test_current_tables(spark, small_dir, stored):
    clients, accounts = by_key(stored["clients"], "client_id", "client_key"), by_key(stored["accounts"], "account_num", "account_key")
    cards = by_key(stored["cards"], "card_num", "card_key")
    owner = {r.client_key: r.client_id for r in stored["clients"]}
    account = {r.account_key: r.account_num for r in stored["accounts"]}

    want = {k: (*(open_version(v)[a] for a in CLIENT_ATTRS), v[0].start_dt, open_version(v).start_dt if len(v) > 1 else None)
            for k, v in clients.items()}
    assert {r.client_id: tuple(r[c] for c in (*CLIENT_ATTRS, "create_dt", "update_dt"))
            for r in jobs.client_current_scd1(spark, small_dir).collect()} == want

    want = {k: (open_version(v).valid_to, owner[open_version(v).client_key], v[0].start_dt,
                latest_change(v, lambda r: (r.valid_to, owner[r.client_key]))) for k, v in accounts.items()}
    assert {r.account_num: (r.valid_to, r.client_id, r.create_dt, r.update_dt)
            for r in jobs.account_current_scd1(spark, small_dir).collect()} == want

    want = {k: (account[open_version(v).account_key], v[0].start_dt, latest_change(v, lambda r: account[r.account_key]))
            for k, v in cards.items()}
    assert {r.card_num: (r.account_num, r.create_dt, r.update_dt) for r in jobs.card_current_scd1(spark, small_dir).collect()} == want


def test_card_keys_and_holders(spark, small_dir, stored):
    first = {}
    for row in stored["loaded"]:
        first[row.card_num] = min(first.get(row.card_num, row.source_file), row.source_file)
    keys = {r.card_num: r.card_dir_key for r in jobs.card_directory(spark, small_dir).collect()}
    assert sorted(keys, key=keys.get) == sorted(first, key=lambda card: (first[card], card))
    assert sorted(keys.values()) == list(range(min(keys.values()), min(keys.values()) + len(keys)))

    account, client = {r.account_key: r for r in stored["accounts"]}, {r.client_key: r for r in stored["clients"]}
    holders = {}
    for card, versions in by_key(stored["cards"], "card_num", "card_key").items():
        holder = client[account[open_version(versions).account_key].client_key]
        holders[card] = (holder.passport_num, " ".join((holder.last_name, holder.first_name, holder.patronymic)), holder.phone)
    assert {r.card_num: (r.passport, r.fio, r.phone) for r in jobs.card_holder_lookup(spark, small_dir).collect()} == holders


def test_clients_at_a_moment_and_with_expiring_passports(spark, small_dir, stored):
    clients = by_key(stored["clients"], "client_id", "client_key")
    at = dt.datetime(2025, 3, 15)
    valid = {k: [r.client_key for r in v if r.start_dt <= at and (r.end_dt is None or at < r.end_dt)] for k, v in clients.items()}
    assert {r.client_id: r.client_key for r in jobs.client_dimension_as_of(spark, small_dir, at).collect()} == \
        {k: v[-1] for k, v in valid.items() if v}

    day = max(r.trans_date for r in stored["loaded"]).date() - dt.timedelta(days=3)
    last = {}
    for row in stored["loaded"]:
        if row.trans_date.date() <= day:
            last[row.client] = max(last.get(row.client, row.trans_date), row.trans_date)
    want = {k: (open_version(clients[k]).passport_valid_to, t) for k, t in last.items() if (day - t.date()).days < 7
            and 1 <= (open_version(clients[k]).passport_valid_to - day).days <= 2000}
    found = jobs.expiring_documents_watchlist(spark, small_dir, day=day, horizon_days=2000).collect()
    assert {r.client_id: (r.passport_valid_to, r.last_trans) for r in found} == want and want


def test_terminal_changes(spark, small_dir, stored):
    held = {r.terminal_key for r in spark.read.parquet(f"{small_dir}/terminal_versions.parquet").collect()}
    want = {}
    for terminal, versions in by_key(stored["terminals"], "terminal_id", "terminal_key").items():
        for old, new in zip([None, *versions], versions):
            if new.terminal_key not in held:
                want[terminal, new.start_dt] = ("update", [a for a in TERMINAL_ATTRS if old[a] != new[a]]) if old else ("insert", [])
    found = jobs.terminal_change_log(spark, small_dir).collect()
    assert {(r.terminal_id, r.valid_from): (r.change_kind, r.changed) for r in found} == want and len(found) == len(want)


def test_busy_terminals_and_amount_quantiles(spark, small_dir, stored):
    counts = Counter(r.terminal for r in stored["loaded"])
    shares = {t: n / len(stored["loaded"]) for t, n in counts.items()}
    found = {r.terminal: r.share_estimate for r in jobs.approx_top_terminals(spark, small_dir).collect()}
    assert {t for t, share in shares.items() if share >= 0.01} <= set(found)
    assert all(found[t] == pytest.approx(shares[t], abs=0.001) and shares[t] >= 0.005 for t in found)

    amounts = defaultdict(list)
    for row in stored["loaded"]:
        if row.amt is not None and row.oper_type is not None:
            amounts[row.oper_type].append(float(row.amt))
    found = {r.oper_type: r.p50 for r in jobs.approx_amount_quantiles(spark, small_dir).collect()}
    assert found == {kind: statistics.median_low(values) for kind, values in amounts.items()}


def test_repaired_times(spark, small_dir):
    rows = jobs.repair_day_month(spark, small_dir).collect()
    for row in rows:
        t = row.trans_date
        try:
            want = t and t.replace(month=t.day, day=t.month, microsecond=0)
        except ValueError:
            want = None
        assert row.repaired == want
    assert any(r.repaired for r in rows) and any(r.repaired is None for r in rows)


def test_broken_histories_are_told_apart(spark):
    day = [dt.datetime(2025, 1, n) for n in range(1, 8)]
    periods = {"good": [(1, 2), (2, None)], "gap": [(1, 2), (3, None)], "overlap": [(1, 4), (4, 5), (2, 3)],
               "open": [(1, None), (3, None)], "backwards": [(2, 2)]}
    rows = [(n, name, "ATM", "A", "a", day[start], None if end is None else day[end])
            for name, versions in periods.items() for n, (start, end) in enumerate(versions)]
    found = defaultdict(set)
    for row in history_check(spark.createDataFrame(rows, TERMINAL_VERSION_SCHEMA), "terminal", "terminal_id", "terminal_key").collect():
        found[row.natural_id].add(row.problem)
        assert (row.entity, row.versions) == ("terminal", len(periods[row.natural_id]))
    assert found == {"gap": {"gap"}, "overlap": {"overlap", "gap"}, "open": {"several_open", "overlap"}, "backwards": {"end_not_after_start"}}


def test_expiry_bands(spark, small_dir, stored):
    accepted = jobs.accepted_feed_rows(spark, small_dir).collect()
    first = [r for r in accepted if r.source_file == min(r.source_file for r in accepted)]
    cut = dt.date(2025, 4, 1)
    want = {}
    for entity, key, column in (("account", "account_num", "valid_to"), ("client", "client", "passport_valid_to")):
        low, high = min(r[column] for r in first), max(r[column] for r in first)
        for row in stored["loaded"]:
            day = row[column]
            want[entity, row[key], day] = "before_cut" if low <= day < cut else "from_cut" if cut <= day <= high else "default"
    found = jobs.expiry_bands(spark, small_dir).collect()
    assert {(r.entity, r.natural_id, r.expiry): r.band for r in found} == want and len(found) == len(want)


def test_profile_counts_the_rows_of_each_table(spark, small_dir, stored):
    profile = {r.table_name: r for r in jobs.table_profile(spark, small_dir).collect()}
    want = {"fact_transactions": "loaded", "fact_transactions_for_scd1": "loaded", "dim_terminals_hist": "terminals",
            "dim_clients_hist": "clients", "dim_accounts_hist": "accounts", "dim_cards_hist": "cards"}
    assert {name: profile[name].count_rows for name in want} == {name: len(stored[rows]) for name, rows in want.items()}
    assert profile["dim_clients"].count_rows == len({r.client_id for r in stored["clients"]})
    assert len(profile) == 11 and all(r.size_t > 0 and r.operation and r.date_last_operation for r in profile.values())


def test_precision_of_a_rule_takes_the_last_closed_case(spark):
    hits = spark.createDataFrame([("r", "1"), ("r", "1"), ("r", "2"), ("r", "3"), ("s", "4")], "fraud_type string, trans_id string")
    closed = [dt.datetime(2025, 3, n) for n in range(1, 4)]
    outcomes = spark.createDataFrame([(1, "1", closed[0], "legit"), (2, "1", closed[1], "fraud"), (3, "2", closed[2], "fraud"),
                                      (4, "2", closed[2], "legit"), (5, "3", None, None)],
                                     "case_id long, trans_id string, closed_at timestamp_ntz, outcome string")
    found = {tuple(r) for r in rule_precision_by_label(hits, outcomes).collect()}
    assert found == {("r", 3, 2, 1, 1, 0.5), ("s", 1, 0, 0, 0, None)}
