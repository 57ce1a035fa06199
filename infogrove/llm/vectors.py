"""What the vector operators share: which rows take part, and their values as matrices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame) -> DataFrame:
    """(vec_id, embedding array<double>, dims, label) of the rows whose vector can be compared.

    Null and empty vectors, those that hold nulls, NaN or infinities, and
    all-zero vectors are left out.  ``label`` is null where the table has none.
    """
    label = F.col("label").cast("bigint") if "label" in table.columns else F.lit(None).cast("bigint")
    rows = table.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"),
                        F.size("embedding").alias("dims"), label.alias("label"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where("vec_id is not null and embedding is not null").where(
        F.coalesce(finite, F.lit(False)) & F.exists("embedding", lambda x: x != 0))


def matrix(column: pd.Series) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return np.stack(column.to_numpy()).astype(np.float64) if len(column) else np.empty((0, 0))


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """Each row divided by its length; scaled first, so that very large or small values survive."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
