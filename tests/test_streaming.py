"""Streaming jobs: exact semantics on small made-up deliveries, with restarts."""

from __future__ import annotations

import datetime
import os
import time
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from starkiln.operators import dimensions
from starkiln.streaming import jobs
from tests.support import row_multiset, spark_rows

UTC = datetime.timezone.utc


def land(landing: str, number: int, table: pa.Table) -> None:
    """Land one delivery as a Parquet file whose modification time orders it."""
    os.makedirs(landing, exist_ok=True)
    path = os.path.join(landing, f"delivery-{number:05d}.parquet")
    pq.write_table(table, path)
    stamp = time.time() + number
    os.utime(path, (stamp, stamp))


TXN_ARROW = pa.schema(
    [
        ("transaction_id", pa.string()),
        ("transaction_date", pa.date32()),
        ("customer_id", pa.string()),
        ("gender", pa.string()),
        ("age", pa.int64()),
        ("product_category", pa.string()),
        ("quantity", pa.int64()),
        ("price_per_unit", pa.decimal128(10, 2)),
        ("total_amount", pa.decimal128(10, 2)),
        ("source_file", pa.string()),
        ("loaded_at", pa.timestamp("us", tz="UTC")),
    ]
)


def txn(tid, day, cid, gender, age, cat, total, source, loaded):
    return {
        "transaction_id": tid,
        "transaction_date": day,
        "customer_id": cid,
        "gender": gender,
        "age": age,
        "product_category": cat,
        "quantity": 1,
        "price_per_unit": Decimal(total),
        "total_amount": Decimal(total),
        "source_file": source,
        "loaded_at": loaded,
    }


def made_up_loads():
    """Made up for the test: five load groups, with late rows, repeated ids,
    NULL ids and a customer whose second (gender, age) tuple arrives later."""
    d = datetime.date

    def t(day, hour=0):
        return datetime.datetime(2024, 1, day, hour, tzinfo=UTC)

    return [
        [
            txn("A", d(2024, 1, 1), "C1", "F", 30, "Books", "10.00", "f1", t(2)),
            txn("B", d(2024, 1, 2), "C2", "M", 40, "Toys", "5.50", "f1", t(2)),
            txn(None, d(2024, 1, 2), "C2", "M", 40, "Toys", "1.00", "f1", t(2)),
        ],
        [
            txn("C", d(2024, 1, 20), "C1", "F", 30, "Books", "7.00", "f2", t(21)),
            txn("A", d(2024, 1, 1), "C1", "F", 30, "Books", "10.00", "f2", t(21)),
        ],
        [
            txn("D", d(2024, 1, 12), "C1", "F", 31, "Books", "3.00", "f3", t(22)),
            txn("E", d(2024, 1, 13), "C3", None, None, None, "2.00", "f3", t(22)),
            txn("B", d(2024, 1, 2), "C2", "M", 40, "Toys", "5.50", "f0", t(22)),
        ],
        [
            txn("F", d(2024, 1, 14), "C2", "M", 40, "Games", "4.00", "f4", t(23)),
            txn(None, d(2024, 1, 25), None, "F", 22, "Books", "9.00", "f4", t(23)),
        ],
        [
            txn("G", d(2024, 1, 13), "C3", "F", 50, "Toys", "8.00", "f5", t(24, 1)),
        ],
    ]


def arrow(rows):
    return pa.Table.from_pylist(rows, schema=TXN_ARROW)


def run_in_two_parts(spark, start, groups, root):
    landing, out = os.path.join(root, "landing"), os.path.join(root, "out")
    half = len(groups) // 2
    for part in (groups[:half], groups[half:]):
        for rows in part:
            land(landing, groups.index(rows) + 1, arrow(rows))
        start(spark, landing, out, files_per_batch=1).awaitTermination()
    return out


def test_daily_revenue_watermark(spark, workdir):
    groups = made_up_loads()
    out = run_in_two_parts(spark, jobs.start_daily_revenue, groups, workdir)
    kept, dropped, latest = defaultdict(lambda: [0, Decimal(0)]), defaultdict(lambda: [0, Decimal(0)]), None
    for rows in groups:
        watermark = None if latest is None else latest - datetime.timedelta(days=7)
        for r in rows:
            if watermark is not None and r["transaction_date"] < watermark:
                dropped[r["loaded_at"].date()][0] += 1
                dropped[r["loaded_at"].date()][1] += r["total_amount"]
            else:
                kept[r["transaction_date"]][0] += 1
                kept[r["transaction_date"]][1] += r["total_amount"]
        group_max = max(r["transaction_date"] for r in rows)
        latest = group_max if latest is None else max(latest, group_max)
    expected = [(day, n, total) for day, (n, total) in kept.items()]
    assert row_multiset(spark_rows(jobs.daily_revenue_totals(spark, out))) == row_multiset(expected)
    assert row_multiset(spark_rows(jobs.late_rows_dropped(spark, out))) == row_multiset([(day, n, total) for day, (n, total) in dropped.items()])
    assert dropped


def test_transaction_dedup_keeps_first_arrival(spark, workdir):
    groups = made_up_loads()
    out = run_in_two_parts(spark, jobs.start_transaction_dedup, groups, workdir)
    rows = [r for g in groups for r in g]
    order = [c for c in ("loaded_at", "source_file")] + [c for c in TXN_ARROW.names if c not in ("loaded_at", "source_file")]
    best = {}
    for r in rows:
        if r["transaction_id"] is None:
            continue
        key = tuple((v is not None, v) for v in (r[c] for c in order))
        if r["transaction_id"] not in best or key < best[r["transaction_id"]][0]:
            best[r["transaction_id"]] = (key, r)
    expected = [tuple(r.values()) for _, r in best.values()] + [
        tuple(r.values()) for r in rows if r["transaction_id"] is None
    ]
    got = spark_rows(jobs.deduplicated_rows(spark, out))
    assert row_multiset(got) == row_multiset(expected)
    ids = [r[0] for r in got if r[0] is not None]
    assert len(ids) == len(set(ids))


LINES_ARROW = pa.schema(
    [("file_name", pa.string()), ("line_no", pa.int64()), ("arrived_at", pa.timestamp("us", tz="UTC")), ("line", pa.string())]
)


def test_file_loader_loads_whole_files_once(spark, workdir):
    header = "Transaction ID,Date,Customer ID,Gender,Age,Product Category,Quantity,Price per Unit,Total Amount"
    # Made up for the test: three small delivered files, one with dirty lines.
    files = {
        "s1.csv": [header, "1,2024-01-01,C1,F,30,Books,1,2.00,2.00", "2,2024-01-01,C1,F,30,Books,x,2.00,2.00"],
        "s2.csv": ["\ufeff" + header + "\r", "3,2024-1-2,C2,M,41,Toys,1,1.00,1.00\r", ",,,,,,,,", ""],
        "s3.csv": [header, "4,2024-01-03,C3,Not disclosed,20,Toys,1,1.00,1.00", "5,2024-01-03,,F,20,Toys,2,1.00,2.00"],
    }
    landing, out = os.path.join(workdir, "landing"), os.path.join(workdir, "out")
    names = list(files)
    for part in (names[:1], names[1:]):
        for name in part:
            arrived = datetime.datetime(2024, 1, 5 + names.index(name), tzinfo=UTC)
            rows = [{"file_name": name, "line_no": i + 1, "arrived_at": arrived, "line": t} for i, t in enumerate(files[name])]
            land(landing, names.index(name) + 1, pa.Table.from_pylist(rows, schema=LINES_ARROW))
        jobs.start_file_loader(spark, landing, out, files_per_batch=1).awaitTermination()
    log = {r[0]: r[2:] for r in spark_rows(jobs.file_load_log(spark, out))}
    assert log == {"s1.csv": (1, 2, 0), "s2.csv": (1, 1, 2), "s3.csv": (1, 2, 0)}
    for name, counts in log.items():
        assert sum(counts) == len(files[name])
    staged = spark_rows(jobs.loaded_staging(spark, out))
    assert sorted((r[0], r[1]) for r in staged) == [("s1.csv", 2), ("s2.csv", 2), ("s3.csv", 3)]
    assert Counter(r[0] for r in spark_rows(jobs.load_rejects(spark, out))) == Counter({"s1.csv": 2, "s2.csv": 1, "s3.csv": 2})


def test_late_arrivals_stream_equals_batch(spark, workdir):
    from starkiln.operators import reports

    groups = made_up_loads()
    out = run_in_two_parts(spark, jobs.start_late_arrivals, groups, workdir)
    streamed = spark_rows(jobs.late_arrivals_totals(spark, out))
    batch = spark_rows(reports.late_arrivals_by_load_day(spark.read.parquet(os.path.join(workdir, "landing"))))
    assert row_multiset(streamed) == row_multiset(batch)


def change(tid, revision, action, day, total, loaded):
    made = dict.fromkeys([f.name for f in jobs.CHANGE_SCHEMA.fields])
    amount = None if total is None else Decimal(total)
    return made | {"transaction_id": tid, "revision": revision, "action": action, "transaction_date": day, "total_amount": amount, "source_file": "c", "loaded_at": loaded}


CHANGE_ARROW = pa.schema([("revision", pa.int64()), ("action", pa.string())] + [f if f.name != "transaction_date" else pa.field(f.name, pa.string()) for f in TXN_ARROW])


def plain_recount(sales, changes):
    """Daily (sales, revenue) counted anew from all sales and changes."""
    latest = {}
    for c in changes:
        dated = c["transaction_date"] is not None and c["transaction_date"] != "soon"
        if c["action"] == "withdraw" or (c["action"] == "correct" and dated):
            latest[c["transaction_id"]] = max(c, latest.get(c["transaction_id"], c), key=lambda x: x["revision"])
    days = defaultdict(lambda: [0, Decimal(0)])
    counted = [(s["transaction_date"], s["total_amount"]) for s in sales if s["transaction_id"] is None or s["transaction_id"] not in latest]
    sold = {s["transaction_id"] for s in sales}
    counted += [(datetime.date.fromisoformat(c["transaction_date"]), c["total_amount"]) for t, c in latest.items() if t in sold and c["action"] == "correct"]
    for day, total in counted:
        days[day][0] += 1
        days[day][1] += total or 0
    return {day: tuple(v) for day, v in days.items()}


def test_corrected_revenue_equals_a_recount_after_every_delivery(spark, workdir):
    # Made-up sales and changes: repeats, missing ids and amounts, changes before their sale, old revisions last.
    days = [datetime.date(2024, 3, d) for d in (1, 2, 3)]
    at = datetime.datetime(2024, 3, 4, tzinfo=UTC)
    sale = lambda tid, day, total: txn(tid, days[day], "C1", "F", 30, "Toys", total, "s", at)
    unpaid = sale("T7", 2, "1.00") | {"total_amount": None}
    deliveries = [
        ([sale("T1", 0, "10.00"), sale("T1", 0, "10.00"), sale("T2", 0, "5.00"), sale(None, 1, "2.00")], [change("T3", 2, "correct", "2024-03-03", "8.00", at)]),
        ([sale("T3", 0, "7.00"), sale("T4", 1, "4.00"), unpaid], [change("T1", 1, "correct", "2024-03-02", "11.00", at), change("T2", 1, "resend", "2024-03-02", "1.00", at)]),
        ([sale("T1", 2, "10.00"), sale("T3", 1, "7.00")], [change("T3", 1, "withdraw", None, None, at), change("T4", 1, "correct", "soon", "1.00", at), change("T9", 1, "withdraw", None, None, at)]),
        ([sale("T5", 2, "3.00")], [change("T1", 3, "withdraw", None, None, at), change("T4", 2, "correct", "2024-03-01", None, at), change("T5", 1, "withdraw", None, None, at)]),
    ]
    sales, changes = [], []
    for number, (new_sales, new_changes) in enumerate(deliveries):
        land(f"{workdir}/in/sales", number, pa.Table.from_pylist(new_sales, TXN_ARROW))
        land(f"{workdir}/in/changes", number, pa.Table.from_pylist(new_changes, CHANGE_ARROW))
        sales, changes = sales + new_sales, changes + new_changes
        jobs.start_corrected_revenue(spark, f"{workdir}/in", f"{workdir}/out", files_per_batch=1).awaitTermination()
        found = {r[0]: (r[1], r[2]) for r in spark_rows(jobs.corrected_revenue_totals(spark, f"{workdir}/out"))}
        assert found == plain_recount(sales, changes)
    aside = {(r.transaction_id, r.reason) for r in jobs.invalid_changes(spark, f"{workdir}/out").collect()}
    assert aside == {("T2", "unknown action"), ("T4", "no valid date")}
