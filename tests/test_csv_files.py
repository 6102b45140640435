"""Reading delivered CSV files into numbered lines, across file splits."""

from __future__ import annotations

import os

from starkiln.sources.csv_files import read_delivered_files
from tests.support import spark_rows

HEADER = "Transaction ID,Date,Customer ID,Gender,Age,Product Category,Quantity,Price per Unit,Total Amount"


def test_line_numbers_survive_file_splits(spark, workdir):
    # Made up for the test: one large export, one with a BOM, one with an empty last line.
    files = {
        "big.csv": [HEADER] + [f"{i},2024-01-01,C{i % 97},F,30,Books,1,{i}.00,{i}.00" for i in range(1, 3000)],
        "bom.csv": ["\ufeff" + HEADER, "1,2024-01-02,C1,M,41,Toys,2,1.00,2.00"],
        "tail.csv": [HEADER, "1,2024-01-03,C2,F,22,Books,1,5.00,5.00", ""],
    }
    folder = os.path.join(workdir, "exports")
    os.makedirs(folder)
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        df = read_delivered_files(spark, folder)
        assert df.rdd.getNumPartitions() > 3
        got = sorted((os.path.basename(r[0]), r[1], r[3]) for r in spark_rows(df))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    # Spark's text reader drops a leading byte order mark.
    expected = sorted(
        (name, i + 1, line.removeprefix("\ufeff") if i == 0 else line)
        for name, lines in files.items()
        for i, line in enumerate(lines)
    )
    assert got == expected


def test_files_on_disk_build_the_star(spark, workdir):
    from starkiln.plans import builds

    # Made up for the test: the clean fixture as a CRLF export.
    rows = [
        HEADER,
        "1,2023-11-24,C001,Male,34,Books,3,50,150",
        "2,2023-02-27,C002,Female,26,Garden,2,500.00,1000.00",
        "3,2023-11-24,C001,Male,34,Garden,1,30.50,30.50",
        '4,2024-02-29,C003,Female,50,"Toys, Games",4,25,100',
        "5,2023-12-31,C002,Female,26,Books,1,19.99,19.99",
        "6,2023-11-22,C004,Male,41,Books,2,0.10,0.20",
    ]
    folder = os.path.join(workdir, "exports")
    os.makedirs(folder)
    with open(os.path.join(folder, "sales.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write("\r\n".join(rows) + "\r\n")
    tables = os.path.join(workdir, "tables")
    read_delivered_files(spark, folder).write.parquet(os.path.join(tables, "pos_lines.parquet"))
    counts = dict(spark_rows(builds.lenient_star_build(spark, tables, warehouse_dir=os.path.join(workdir, "wh"))))
    assert counts == {
        "STAGING": 6, "REJECTS": 1, "DIM_CUSTOMER": 4, "DIM_PRODUCT": 3, "DIM_DATE": 5, "FACT_SALES": 6,
    }


def test_no_line_is_lost_when_split_sizes_change_before_the_read(spark, workdir):
    path = os.path.join(workdir, "large.csv")
    with open(path, "w") as file:
        file.writelines(f"line {i}\n" for i in range(50_000))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
        lines = read_delivered_files(spark, path)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "33333")
        found = sorted((r.line_no, r.line) for r in lines.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == [(i + 1, f"line {i}") for i in range(50_000)]


def test_many_folders_are_listed_by_few_tasks(spark, workdir):
    folders = 40 * spark.sparkContext.defaultParallelism
    for i in range(folders):
        os.makedirs(os.path.join(workdir, f"store={i}"))
        with open(os.path.join(workdir, f"store={i}", "sales.csv"), "w") as file:
            file.write(f"line {i}\n")
    before = spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism")
    spark.sparkContext.setJobGroup("listing", "many folders")
    try:
        lines = read_delivered_files(spark, workdir)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(j).stageIds]
    assert 0 < max(s.numTasks for s in stages if s) < folders / 2
    assert spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism") == before
    assert sorted(r.line for r in lines.collect()) == sorted(f"line {i}" for i in range(folders))
