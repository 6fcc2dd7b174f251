"""Shared helpers: canonical row comparison and small feed builders."""

from __future__ import annotations

import datetime as dt
import decimal

import numpy as np
import pandas as pd

from ledgerlake.schemas import STAGED_SCHEMA


def canon(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return "<null>"
    if isinstance(v, float) and np.isnan(v):
        return "<null>"
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    if isinstance(v, (decimal.Decimal, float, np.floating, int, np.integer)):
        return f"{float(v):.9g}"
    if isinstance(v, (pd.Timestamp, dt.datetime, dt.date)):
        return str(pd.Timestamp(v))
    if isinstance(v, (list, tuple, np.ndarray)):
        return str([canon(x) for x in v])
    return str(v)


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return sorted(tuple(canon(v) for v in row) for row in pdf[columns].astype(object).itertuples(index=False))


def duck_views(data_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in ["card_feed", "feed_lines", "terminal_versions", "client_versions", "case_outcomes"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def feed_row(trans_id, ts, card="C1", city="A", result="Успешно", amt="100.00", source_file="txn_20250310.csv",
             account="ACC1", client="1", passport_valid_to=dt.date(2030, 1, 1), valid_to=dt.date(2030, 1, 1),
             terminal=None, phone="+79000000001", oper_type="Оплата", last_name="Иванов"):
    """A feed row for hand-made cases; names, numbers and places are made up for the tests."""
    return (trans_id, ts, card, account, valid_to, client, last_name, "Иван", "Иванович", dt.date(1980, 1, 1),
            "0000000001", passport_valid_to, phone, oper_type, decimal.Decimal(amt) if amt is not None else None,
            result, terminal or f"T{city}", "POS", city, f"{city} street 1", source_file)


def feed_df(spark, rows):
    return spark.createDataFrame(rows, STAGED_SCHEMA)


def empty_terminals(spark):
    from ledgerlake.schemas import TERMINAL_VERSION_SCHEMA

    return spark.createDataFrame([], TERMINAL_VERSION_SCHEMA)


def empty_clients(spark):
    from ledgerlake.schemas import CLIENT_VERSION_SCHEMA

    return spark.createDataFrame([], CLIENT_VERSION_SCHEMA)


def _is_float(v):
    """Any non-null number: Spark gives decimals and integers where pandas may give floats."""
    if isinstance(v, (bool, np.bool_)) or v is None or v is pd.NA:
        return False
    if isinstance(v, (float, np.floating)):
        return not np.isnan(v)
    return isinstance(v, (int, np.integer, decimal.Decimal))


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, columns: list[str], rel: float = 1e-9) -> None:
    """Equal multisets of rows; doubles (summed in any order) are compared with a relative tolerance."""
    import math

    def split(pdf):
        out = []
        for row in pdf[columns].astype(object).itertuples(index=False):
            exact = tuple("<float>" if _is_float(v) else canon(v) for v in row)
            floats = tuple(float(v) for v in row if _is_float(v))
            out.append((exact, floats))
        return sorted(out)

    a, b = split(got), split(want)
    assert len(a) == len(b)
    for (ea, fa), (eb, fb) in zip(a, b):
        assert ea == eb
        assert len(fa) == len(fb) and all(math.isclose(x, y, rel_tol=rel, abs_tol=1e-9) for x, y in zip(fa, fb))
