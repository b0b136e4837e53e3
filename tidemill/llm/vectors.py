"""Reading vector columns: which vectors can be compared, and their Arrow batches as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Rows ``id``, ``vector`` (doubles) without nulls, NaN or infinite components, and of the table's most common length."""
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    size = rows.where(F.size("vector") > 0).agg(F.mode(F.size("vector"), True)).first()[0] or 0
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return rows.where(F.col("id").isNotNull() & (F.size("vector") == size) & finite)


def sample(rows: DataFrame, n: int) -> np.ndarray:
    """At most ``n`` vectors, picked by a hash of their id so that the choice repeats."""
    found = rows.orderBy(F.xxhash64("id"), "id").limit(n).select("vector").collect()
    return np.array([r[0] for r in found], float) if found else np.zeros((0, 1))


def matrix(batch: pa.RecordBatch, column: str = "vector") -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
