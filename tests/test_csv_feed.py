"""Raw upload parsing against Python's csv module, and hand-made awkward lines.

The hand-made lines (names, numbers, addresses) are made up for the tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import re

from ledgerlake.schemas import FEED_COLUMNS
from ledgerlake.sources import csv_feed
from ledgerlake.sources.tables import read_feed_lines

_TS = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$")
_DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")
_AMT = re.compile(r"^-?\d+(\.\d{1,2})?$")


def brute_force(lines):
    """(good rows, bad lines) of (source_file, line_no, line) tuples, parsed one by one."""
    good, bad = {}, {}
    for f, n, line in lines:
        text = line[:-1] if line.endswith("\r") else line
        if n == 1 or text == "":
            continue
        fields = next(csv.reader([text]))
        if len(fields) != 20:
            bad[(f, n)] = "field_count"
            continue
        values, reason = [], None
        for name, raw in zip(FEED_COLUMNS, fields):
            v = None if raw == "" else raw
            if v is not None and name == "trans_date":
                try:
                    v = dt.datetime.fromisoformat(v) if _TS.match(v) else None
                except ValueError:
                    v = None
                reason = reason or (None if v else "bad_trans_date")
            elif v is not None and name in ("valid_to", "date_of_birth", "passport_valid_to"):
                try:
                    v = dt.date.fromisoformat(v) if _DATE.match(v) else None
                except ValueError:
                    v = None
                reason = reason or (None if v else f"bad_{name}")
            elif v is not None and name == "amt":
                v = decimal.Decimal(v).quantize(decimal.Decimal("0.01")) if _AMT.match(v) else None
                reason = reason or (None if v is not None else "bad_amt")
            values.append(v)
        if reason:
            bad[(f, n)] = reason
        else:
            good[(f, n)] = tuple(values)
    return good, bad


def _check(spark, lines_df):
    lines = [(r.source_file, r.line_no, r.line) for r in lines_df.collect()]
    good, bad = brute_force(lines)
    got_good = {(r.source_file, r.line_no): tuple(r[c] for c in FEED_COLUMNS)
                for r in csv_feed.read_feed_csv(lines_df).collect()}
    got_bad = {(r.source_file, r.line_no): r.reason for r in csv_feed.malformed_feed_lines(lines_df).collect()}
    assert got_bad == bad
    assert got_good == good


def test_upload_lines_small(spark, small_dir):
    _check(spark, read_feed_lines(spark, small_dir))


def test_upload_lines_odd(spark, odd_dir):
    _check(spark, read_feed_lines(spark, odd_dir))


def test_awkward_lines(spark):
    header = ",".join(FEED_COLUMNS)
    good = ('1,2025-03-01 10:00:00.5,2200,4081,2030-01-01,7,"Ли, Ян","Он ""Я""",X,1990-01-01,1,2030-01-01,'
            '+7900,Оплата,12.5,Успешно,T1,POS,Город,"ул. Мира, д. 1"\r')
    rows = [("f.csv", 1, "﻿" + header), ("f.csv", 2, good), ("f.csv", 3, ""),
            ("f.csv", 4, good.replace("12.5", '"12,50"')), ("f.csv", 5, good.replace("2025-03-01", "2025-21-03")),
            ("f.csv", 6, "a,b,c")]
    df = spark.createDataFrame(rows, "source_file string, line_no bigint, line string")
    _check(spark, df)
    row = csv_feed.read_feed_csv(df).collect()[0]
    assert row.last_name == "Ли, Ян" and row.first_name == 'Он "Я"' and row.terminal_address == "ул. Мира, д. 1"


def _feed_file(tmp_path, amount):
    from ledgerlake.schemas import FEED_COLUMNS, FEED_SCHEMA

    values = {"timestamp_ntz": "2025-03-01 10:00:00", "date": "2026-01-01", "decimal(18,2)": amount}
    row = [values.get(f.dataType.simpleString(), "x") for f in FEED_SCHEMA.fields]
    path = tmp_path / "txn_20250301.csv"
    path.write_text(",".join(FEED_COLUMNS) + "\n" + ",".join(row) + "\n")
    return str(path)


def test_strict_reading_fails_on_a_bad_amount(spark, tmp_path):
    import pytest

    from ledgerlake.sources.csv_feed import read_feed_files

    with pytest.raises(Exception, match="MALFORMED"):
        read_feed_files(spark, _feed_file(tmp_path, "abc"))


def test_permissive_reading_keeps_the_bad_line_each_time(spark, tmp_path):
    from ledgerlake.sources.csv_feed import read_feed_files

    path = _feed_file(tmp_path, "abc")
    for _ in range(2):
        assert "abc" in read_feed_files(spark, path, strict=False).first()["_corrupt_record"]


def test_long_quoted_field_and_nine_digit_fraction(spark):
    from ledgerlake.schemas import FEED_SCHEMA
    from ledgerlake.sources.csv_feed import read_feed_csv

    long = "y" * 1_100_000
    values = {"timestamp_ntz": "2025-03-01 10:00:00.123456789", "date": "2026-01-01", "decimal(18,2)": "1.50"}
    row = [values.get(f.dataType.simpleString(), "x") for f in FEED_SCHEMA.fields]
    row[-1] = f'"{long}"'
    lines = spark.createDataFrame([("f.csv", 2, ",".join(row))], "source_file string, line_no long, line string")
    found = read_feed_csv(lines).first()
    assert found[FEED_SCHEMA.fields[-1].name] == long
