"""The set-based replay equals a file-by-file load simulated in plain Python.

The simulation follows the load literally: files in ascending name order,
each at midnight of the date in its name; per key the latest row of the
file's batch; a missing open version is inserted, a differing tuple closes
every open version and opens a new one; new keys follow the largest stored
key in (file, natural id) order; accounts see the client versions of the
same file and cards the account versions.
"""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.scd import latest_per_key, merge_scd2
from ledgerlake.plans.warehouse import Warehouse
from ledgerlake.schemas import CLIENT_ATTRS, TERMINAL_ATTRS


def _load_time(name):
    return dt.datetime.strptime(re.search(r"(\d{8})", name).group(1), "%Y%m%d")


class History:
    def __init__(self, rows, key, attrs, vkey):
        self.rows = [dict(r) for r in rows]
        self.key, self.attrs, self.vkey = key, attrs, vkey
        self.next = max([r[vkey] for r in self.rows], default=0) + 1

    def current(self, nid):
        opens = [r for r in self.rows if r[self.key] == nid and r["end_dt"] is None]
        return max(opens, key=lambda r: (r["start_dt"], r[self.vkey])) if opens else None

    def load(self, incoming, ts):
        """incoming: natural id -> attribute tuple; returns natural id -> change."""
        changes = {}
        for nid in sorted(incoming):
            tup = incoming[nid]
            cur = self.current(nid)
            if cur is None:
                changes[nid] = "insert"
            elif tuple(cur[a] for a in self.attrs) != tup:
                changes[nid] = "update"
                for r in self.rows:
                    if r[self.key] == nid and r["end_dt"] is None:
                        r["end_dt"] = ts
            else:
                continue
            self.rows.append({self.vkey: self.next, self.key: nid, **dict(zip(self.attrs, tup)),
                              "start_dt": ts, "end_dt": None})
            self.next += 1
        return changes


def simulate(loaded, stored_terminals, stored_clients):
    terms = History(stored_terminals, "terminal_id", TERMINAL_ATTRS, "terminal_key")
    clients = History(stored_clients, "client_id", CLIENT_ATTRS, "client_key")
    accounts = History([], "account_num", ["valid_to", "client_key"], "account_key")
    cards = History([], "card_num", ["account_key"], "card_key")
    bound = {}
    for f in sorted({r["source_file"] for r in loaded}):
        ts = _load_time(f)
        batch = sorted((r for r in loaded if r["source_file"] == f), key=lambda r: (r["trans_date"], r["trans_id"]))
        latest = {}
        for kind, col in (("t", "terminal"), ("c", "client"), ("a", "account_num"), ("k", "card_num")):
            for r in batch:
                latest[(kind, r[col])] = r
        terms.load({k[1]: tuple(r[a] for a in TERMINAL_ATTRS) for k, r in latest.items() if k[0] == "t"}, ts)
        clients.load({k[1]: tuple(r[a] for a in CLIENT_ATTRS) for k, r in latest.items() if k[0] == "c"}, ts)
        accounts.load({k[1]: (r["valid_to"], clients.current(r["client"])["client_key"])
                       for k, r in latest.items() if k[0] == "a"}, ts)
        cards.load({k[1]: (accounts.current(r["account_num"])["account_key"],)
                    for k, r in latest.items() if k[0] == "k"}, ts)
        for r in batch:
            bound[r["trans_id"]] = (cards.current(r["card_num"])["card_key"],
                                    terms.current(r["terminal"])["terminal_key"])
    return terms.rows, clients.rows, accounts.rows, cards.rows, bound


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _canon(rows, cols):
    return sorted(tuple(str(r[c]) for c in cols) for r in rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def replayed(request, spark, data_root):
    import os

    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("missing tables")
    wh = Warehouse.from_dir(spark, path)
    expected = simulate(_rows(wh.loaded), _rows(wh.stored_terminals), _rows(wh.stored_clients))
    return wh, expected


def test_terminal_history(replayed):
    wh, (terms, _, _, _, _) = replayed
    cols = ["terminal_key", "terminal_id", *TERMINAL_ATTRS, "start_dt", "end_dt"]
    assert _canon(_rows(wh.terminal_history), cols) == _canon(terms, cols)


def test_client_history(replayed):
    wh, (_, clients, _, _, _) = replayed
    cols = ["client_key", "client_id", *CLIENT_ATTRS, "start_dt", "end_dt"]
    assert _canon(_rows(wh.client_history), cols) == _canon(clients, cols)


def test_account_and_card_history(replayed):
    wh, (_, _, accounts, cards, _) = replayed
    acols = ["account_key", "account_num", "valid_to", "client_key", "start_dt", "end_dt"]
    assert _canon(_rows(wh.account_history), acols) == _canon(accounts, acols)
    ccols = ["card_key", "card_num", "account_key", "start_dt", "end_dt"]
    assert _canon(_rows(wh.card_history), ccols) == _canon(cards, ccols)


def test_fact_keys_bound_at_load(replayed):
    wh, (_, _, _, _, bound) = replayed
    got = {r.trans_id: (r.card_key, r.terminal_key) for r in wh.fact_transactions_keyed().collect()}
    assert got == bound


def test_scd1_equals_open_versions(replayed):
    wh, _ = replayed
    cur = {r.terminal_id: (r.terminal_type, r.terminal_city, r.terminal_address)
           for r in wh.terminal_current().collect()}
    opens = {}
    for r in wh.terminal_history.where("end_dt IS NULL").orderBy("start_dt", "terminal_key").collect():
        opens[r.terminal_id] = (r.terminal_type, r.terminal_city, r.terminal_address)
    assert cur == opens


def test_one_open_version_per_loaded_key(replayed):
    wh, _ = replayed
    loaded_cards = {r.card_num for r in wh.loaded.select("card_num").distinct().collect()}
    opens = wh.card_history.where("end_dt IS NULL").groupBy("card_num").count().collect()
    assert {r.card_num for r in opens} == loaded_cards
    assert all(r["count"] == 1 for r in opens)


def test_incremental_merge_equals_replay(spark, small_dir):
    """Loading the first files one by one with merge_scd2 gives the replayed terminal history."""
    full = Warehouse.from_dir(spark, small_dir)
    files = sorted(r.source_file for r in full.feed.select("source_file").distinct().collect())[:4]
    feed = full.feed.where(full.feed.source_file.isin(files))
    wh = Warehouse(feed, full.stored_terminals, full.stored_clients, period=full.period)
    hist = full.stored_terminals
    loaded = wh.loaded
    for f in files:
        batch = latest_per_key(loaded.where(loaded.source_file == f), "terminal", TERMINAL_ATTRS,
                               by_file=False, key_alias="terminal_id")
        first = (hist.agg({"terminal_key": "max"}).first()[0] or 0) + 1
        hist, _ = merge_scd2(hist, batch, "terminal_id", TERMINAL_ATTRS, "terminal_key", _load_time(f), first)
        hist = hist.cache()
    cols = ["terminal_key", "terminal_id", *TERMINAL_ATTRS, "start_dt", "end_dt"]
    assert _canon(_rows(hist), cols) == _canon(_rows(wh.terminal_history), cols)


def test_replay_of_a_file_adds_nothing(spark, small_dir):
    """Loading the same file twice changes no dimension and adds no fact."""
    full = Warehouse.from_dir(spark, small_dir)
    first_file = full.feed.agg({"source_file": "min"}).first()[0]
    once = full.feed.where(full.feed.source_file == first_file)
    resent = F.concat(F.substring("source_file", 1, 12), F.lit("_resent.csv"))
    twice = once.unionByName(once.withColumn("source_file", resent))
    a = Warehouse(once, full.stored_terminals, full.stored_clients, period=full.period)
    b = Warehouse(twice, full.stored_terminals, full.stored_clients, period=full.period)
    assert a.loaded.count() == b.loaded.count()
    assert a.client_history.count() == b.client_history.count()
    audit = {(r.source_file, r.dimension): (r.quality_update, r.quality_insert) for r in b.audit().collect()}
    assert all(v == (0, 0) for (f, _), v in audit.items() if f.endswith("_resent.csv"))
