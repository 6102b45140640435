"""Exchange of hashed values between tasks in packed form.

Millions of small rows cost more to shuffle than their data. A task therefore
splits its values by hash into a fixed number of buckets and sends one row per
bucket with the values as bytes. All occurrences of a value meet in one bucket.
A frequent value does not make a bucket large as long as tasks combine equal
values first. The number of buckets follows spark.sql.shuffle.partitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession


def bucket_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of 64-bit hashes, from their upper half."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def by_bucket(hashes: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """(bucket, positions of its values in their order) for each bucket that has values."""
    at = bucket_of(hashes, buckets)
    order = np.argsort(at, kind="stable")
    edges = np.searchsorted(at[order], np.arange(buckets + 1))
    for bucket in np.flatnonzero(np.diff(edges)).tolist():
        yield bucket, order[edges[bucket] : edges[bucket + 1]]


def joined(column: pa.ChunkedArray | pa.Array, dtype) -> np.ndarray:
    """The arrays packed in a binary column, one after the other."""
    return np.frombuffer(b"".join(x for x in column.to_pylist() if x), dtype)


def narrow(counts: np.ndarray) -> np.ndarray:
    """Counts in the smallest type that holds them all, as most are below 256."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def joined_counts(column: pa.ChunkedArray | pa.Array, hashes: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Narrow counts packed in a binary column, one after the other; `hashes` has a 64-bit value for each."""
    lengths = pc.binary_length(hashes).to_pylist()
    found = [np.frombuffer(x, f"u{8 * len(x) // n}") for x, n in zip(column.to_pylist(), lengths) if x]
    return np.concatenate([np.zeros(0, np.int32), *found]).astype(np.int32)


def packed_rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Rows as a record batch; numpy arrays become bytes."""
    columns = zip(*rows) if rows else [[] for _ in schema]
    plain = [[x.tobytes() if isinstance(x, np.ndarray) else x for x in column] for column in columns]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(plain, schema)], schema=schema)
