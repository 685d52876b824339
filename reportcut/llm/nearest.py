"""Exact search for the vectors with the highest inner products.

A vector-approximation file holds one byte per component: the cell that the component
lies in. Scanning it bounds every score from below and above. Only vectors whose upper
bound reaches a query's k-th highest lower bound are then read and multiplied exactly,
so that the result is that of a full comparison.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reportcut.session import reliable_checkpoint

#: Components are compared as the floor of so many times their value.
SCALE = 256
_CELLS = 256
_BLOCK_QUERIES = 2048


def whole_components(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``(vec_id, components)`` with floor(256 x) for each component x. Vectors that
    are null, empty, or hold a null or non-finite component are left out."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(embedding, lambda x: F.floor(x.cast("double") * SCALE))
    return vectors.where(finite & (F.size(embedding) > 0)).select(F.col(vec_id).alias("vec_id"), whole.alias("components"))


def _matrix(column: pa.Array, kind: type) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Rows of equal length as matrices, by length: row numbers and values."""
    lengths = column.value_lengths().to_numpy()
    values = column.flatten().to_numpy()
    starts = np.cumsum(lengths) - lengths
    out = {}
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        out[length] = rows, values[starts[rows][:, None] + np.arange(length)].astype(kind)
    return out


def approximation_file(vectors: DataFrame, k: int) -> tuple[DataFrame, int, int]:
    """Cells of all vectors, with the lowest component and the width of a cell.

    Of vectors that are equal in all components, the k + 1 with the smallest ids go in:
    ties go to smaller ids, so no other can be among a query's k best.
    """
    equal = Window.partitionBy("components").orderBy("vec_id")
    vectors = vectors.withColumn("_place", F.row_number().over(equal)).where(F.col("_place") <= k + 1)
    edge = vectors.agg(F.min(F.array_min("components")), F.max(F.array_max("components"))).first()
    lowest, highest = (edge[0] or 0), (edge[1] or 0)
    width = (highest - lowest) // _CELLS + 1
    cells = F.transform("components", lambda x: F.floor((x - lowest) / width).cast("smallint"))
    return reliable_checkpoint(vectors.select("vec_id", cells.alias("cells"))), lowest, width


def _scan(cells: DataFrame, queries: list, k: int, lowest: int, width: int) -> DataFrame:
    """Score bounds of the vectors that may be among a query's k best of their batch."""
    by_length: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for length in {len(q.components) for q in queries}:
        own = [q for q in queries if len(q.components) == length]
        by_length[length] = np.array([q.vec_id for q in own]), np.array([q.components for q in own], dtype=np.float64)
    shared = cells.sparkSession.sparkContext.broadcast(by_length)

    def run(batches):
        for batch in batches:
            ids = batch["vec_id"].to_numpy()
            for length, (rows, cell) in _matrix(batch["cells"], np.float64).items():
                if length not in shared.value:
                    continue
                query_ids, wanted = shared.value[length]
                corner = wanted @ (cell * width + lowest).T
                # A component lies up to width - 1 above its cell's corner.
                below = np.minimum(wanted, 0).sum(axis=1) * (width - 1)
                above = np.maximum(wanted, 0).sum(axis=1) * (width - 1)
                best = min(k + 1, corner.shape[1])  # one may be the query itself
                least = np.partition(corner, -best, axis=1)[:, -best] + below
                query, at = np.nonzero(corner + above[:, None] >= least[:, None])
                score = corner[query, at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (query_ids[query], ids[rows[at]], score + below[query], score + above[query])],
                    ["query_id", "vec_id", "lower", "upper"],
                )

    return cells.mapInArrow(run, "query_id long, vec_id long, lower double, upper double")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, block: int = _BLOCK_QUERIES) -> DataFrame:
    """The ``k`` highest scores of each query among all other vectors, all if fewer.

    Both tables come from :func:`whole_components` and have unique ids. Equal scores go
    by the smaller ``vec_id``. Vectors of another length than the query's aren't compared.
    Queries go to the tasks in blocks, each of which scans the cells once.
    """
    cells, lowest, width = approximation_file(vectors, k)
    n_blocks = max(1, -(-queries.count() // block))
    of_query = Window.partitionBy("query_id")
    rank = F.row_number().over(of_query.orderBy(F.desc("lower")))
    maybe = None
    for number in range(n_blocks):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)) == number).collect()
        found = _scan(cells, own, k, lowest, width).where("query_id <> vec_id").withColumn("_rank", rank)
        least = F.coalesce(F.max(F.when(F.col("_rank") == k, F.col("lower"))).over(of_query), F.lit(float("-inf")))
        found = found.withColumn("_least", least).where("upper >= _least").select("query_id", "vec_id")
        maybe = found if maybe is None else maybe.unionAll(found)
    product = F.aggregate(F.zip_with("components", "wanted", lambda a, b: a * b), F.lit(0).cast("long"), lambda n, x: n + x)
    scored = (
        maybe.join(vectors, "vec_id")
        .join(queries.select(F.col("vec_id").alias("query_id"), F.col("components").alias("wanted")), "query_id")
        .select("query_id", "vec_id", product.alias("score"))
    )
    best = F.row_number().over(of_query.orderBy(F.desc("score"), "vec_id"))
    return scored.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
