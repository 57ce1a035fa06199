"""Size-checked broadcast of small derived tables."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Derived tables above this many rows are joined with a regular shuffle join.
DEFAULT_MAX_BROADCAST_ROWS = 200_000
# Budget for a broadcast table whose rows carry arrays: rows * elements * 8 bytes.
DEFAULT_MAX_BROADCAST_BYTES = 64 << 20


def rows_within(bytes_per_row: int, max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> int:
    """How many rows of ``bytes_per_row`` fit the broadcast budget (at least 1)."""
    return max(1, min(DEFAULT_MAX_BROADCAST_ROWS, max_bytes // max(1, bytes_per_row)))


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Return ``df`` ready to be the small side of a join.

    At most ``max_rows + 1`` rows are fetched to check the size.  Within the
    bound the rows become a local, lineage-free relation with a broadcast hint
    (so losing an executor never recomputes the table).  Beyond it, ``df`` is
    returned unchanged and the join falls back to a shuffle join, where the
    adaptive planner still handles skewed keys.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return df
    local = df.sparkSession.createDataFrame(rows, df.schema)
    return F.broadcast(local)


def local_table(spark, rows: list, schema: T.StructType | str, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """A small table built on the driver, broadcast when its row count is within bound.

    It goes to Spark as one Arrow table: unlike a list of rows, that takes no job to read.
    """
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(schema)
    df = spark.createDataFrame(pa.table({f.name: pa.array(c) for f, c in zip(schema, columns)}), schema)
    return F.broadcast(df) if len(rows) <= max_rows else df
