"""CSV scanners and load rules against a plain-Python statement of the rules."""

from __future__ import annotations

import datetime
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from starkiln.operators import conform
from starkiln.plans import loads
from starkiln.sources.csv_lines import scan_header, scan_positional
from tests import plain_rules as R
from tests.conftest import data_root
from tests.support import row_multiset, spark_rows

FOLDERS = ["sf0.01", "odd"]

# Made up for the test: delivered lines covering quoting, blanks, BOM, CRLF,
# short and long rows, and the dirty values the loaders must classify.
ODD_LINES = [
    ("a.csv", 1, "\ufeffTransaction ID,Date,Customer ID,Gender,Age,Product Category,Quantity,Price per Unit,Total Amount\r"),
    ("a.csv", 2, '1,2023-11-24,C001,Male,34,"Toys, Games",3,50,150\r'),
    ("a.csv", 3, '2,2023-2-7,C002,Female,26,"12"" Vinyl",2,500.00,"1,000.00"\r'),
    ("a.csv", 4, "3,2023-02-30,C003, Male,abc,Books,1,10,10"),
    ("a.csv", 5, "4,2023-01-05,C004,Male,30.5,Books,1,10,10"),
    ("a.csv", 6, "5,2023-01-05,C005,Male,30,Books,1"),
    ("a.csv", 7, "6,2023-01-05,C006,Male,30,Books,1,10,10,x"),
    ("a.csv", 8, "7,2023-01-05,C007,Not disclosed,30,Books,1,10,10"),
    ("a.csv", 9, "8,2023-01-05,C008,Male,30,Books,1,2.675,2.675"),
    ("a.csv", 10, "9,2023-01-05,C009,Male,30,Books,1,10,100000000"),
    ("a.csv", 11, '10,2023-01-05,C010,Male,30,"Books,1,10,10'),
    ("a.csv", 12, ",,,,,,,,"),
    ("a.csv", 13, ""),
    ("a.csv", 14, "\r"),
    ("a.csv", 15, "11,,C011,,,,,,"),
    ("a.csv", 16, '12,2023-01-05,C012,Male,30,"ab"cd,1,$9.99,9.99'),
    ("a.csv", 17, '"",2023-01-05,C013,Male,-3,Books,+2,-1.50,-3.00'),
    ("b.csv", 1, "Transaction ID,Date,Customer ID,Age,Gender,Product Category,Quantity,Price per Unit,Total Amount,Store ID"),
    ("b.csv", 2, "20,2024-02-29,C020,41,Female,Books,2,0.10,0.20,S01"),
    ("b.csv", 3, "21,2024-02-29,C021,41,Female,Books,2,0.10"),
    ("b.csv", 4, '22,2024-02-29,C022,41,Female,"Books,2,0.10,0.20,S01'),
]


def pos_lines(folder):
    table = pq.read_table(os.path.join(data_root(), folder, "pos_lines.parquet"))
    return list(zip(table.column("file_name").to_pylist(), table.column("line_no").to_pylist(), table.column("line").to_pylist()))


def lines_df(spark, rows):
    ts = datetime.datetime(2024, 1, 1)
    return spark.createDataFrame(
        [(f, n, ts, line) for f, n, line in rows], "file_name string, line_no bigint, arrived_at timestamp, line string"
    )


def sources(spark):
    out = [("made-up", lines_df(spark, ODD_LINES), ODD_LINES)]
    for folder in FOLDERS:
        path = os.path.join(data_root(), folder)
        if os.path.isdir(path):
            out.append((folder, spark.read.parquet(os.path.join(path, "pos_lines.parquet")), pos_lines(folder)))
    return out


def expected_positional(rows):
    out = []
    for f, n, line in rows:
        raw = R.clean(line, n)
        fields, ok = R.split(raw, True)
        out.append((f, n, raw, *(fields + [None] * 9)[:9], len(fields), ok))
    return out


def expected_lenient(rows):
    out = []
    for f, n, line in rows:
        status, values = R.lenient(line, n)
        if status != "discarded":
            out.append((f, n, *(values or [None] * 9), status == "rejected"))
    return out


def header_records(rows):
    headers = {}
    for f, n, line in rows:
        if n == 1:
            headers[f] = R.header_positions(line)
    for f, n, line in rows:
        if n > 1 and R.clean(line, n) != "":
            positions, width = headers[f]
            yield f, n, R.header_bound(line, positions, width)


def test_positional_scan(spark):
    for name, df, rows in sources(spark):
        actual = row_multiset(spark_rows(scan_positional(df)))
        assert actual == row_multiset(expected_positional(rows)), name


def test_lenient_rules(spark):
    for name, df, rows in sources(spark):
        result = conform.conform_lenient(scan_positional(df))
        got = [(*r[:-1], r[-1] is not None) for r in spark_rows(result)]
        assert row_multiset(got) == row_multiset(expected_lenient(rows)), name


def test_header_scan_and_strict_rules(spark):
    for name, df, rows in sources(spark):
        bound = [(f, n, *[rec[c] for c in R.COLUMNS], ok) for f, n, (rec, ok) in header_records(rows)]
        assert row_multiset(spark_rows(scan_header(df))) == row_multiset(bound), name
        strict = []
        for f, n, (rec, ok) in header_records(rows):
            values = R.strict(rec, ok)
            strict.append((f, n, *(values or [None] * 9), values is None))
        got = [(*r[:-1], r[-1] is not None) for r in spark_rows(conform.classify_strict(scan_header(df)))]
        assert row_multiset(got) == row_multiset(strict), name


def test_load_summary_counts_every_line(spark):
    for name, df, rows in sources(spark):
        summary = dict(spark_rows(conform.load_summary(conform.classify_lenient(scan_positional(df)))))
        expected = Counter(R.lenient(line, n)[0] for _, n, line in rows)
        assert summary == {s: expected.get(s, 0) for s in ("loaded", "rejected", "discarded")}, name
        assert sum(summary.values()) == len(rows)


def test_rejects_keep_raw_line_and_reason(spark):
    _, df, rows = sources(spark)[0]
    rejects = spark_rows(conform.rejects(conform.classify_lenient(scan_positional(df))))
    expected = {(f, n, R.clean(line, n)) for f, n, line in rows if R.lenient(line, n)[0] == "rejected"}
    assert {r[:3] for r in rejects} == expected
    assert all(r[3] for r in rejects)


def test_profile_differences_are_exactly_disagreements(spark, sf001):
    result = {(r[0], r[1]): (r[2], r[3]) for r in spark_rows(loads.profile_differences(spark, sf001))}
    rows = pos_lines("sf0.01")
    expected = {}
    lookup = {(f, n): line for f, n, line in rows}
    for f, n, (rec, ok) in header_records(rows):
        strict_ok = R.strict(rec, ok) is not None
        lenient_ok = R.lenient(lookup[(f, n)], n)[0] == "loaded"
        if strict_ok != lenient_ok:
            expected[(f, n)] = (strict_ok, lenient_ok)
    assert result == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_date_text_variants(spark, folder):
    path = os.path.join(data_root(), folder)
    result = {r[0]: (r[1], r[2]) for r in spark_rows(loads.date_text_variants(spark, path))}
    texts = {}
    for f, n, line in pos_lines(folder):
        status, values = R.lenient(line, n)
        if status == "loaded":
            day = R.ymd(values[1])
            if day is not None:
                texts.setdefault(day, Counter())[values[1]] += 1
    expected = {d: (len(c), sum(c.values())) for d, c in texts.items() if len(c) >= 2}
    assert result == expected


def test_rejects_by_reason_totals(spark, sf001):
    rows = spark_rows(loads.rejects_by_reason(spark, sf001))
    expected = Counter(R.lenient(line, n)[0] for _, n, line in pos_lines("sf0.01"))["rejected"]
    assert sum(r[1] for r in rows) == expected
    assert all(r[2] >= 1 and r[5] for r in rows)


def test_dedup_load_equals_all_files_minus_copies(spark, sf001):
    staged = spark_rows(loads.dedup_staging_load(spark, sf001))
    copies = {r[0] for r in spark_rows(loads.resent_files(spark, sf001))}
    expected = []
    for f, n, line in pos_lines("sf0.01"):
        status, values = R.lenient(line, n)
        if status == "loaded" and f not in copies:
            expected.append((f, n, *values))
    assert copies and row_multiset(staged) == row_multiset(expected)
