"""Compare a set of queries with all rows, one block of queries and one block of rows at a time."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motionkit.llm.common import send_with_tasks

send_with_tasks(__name__)

#: Rows and queries that meet in a task, about. They bound its memory.
ROW_BLOCK, QUERY_BLOCK = 8192, 4096


def finite(vector: Column) -> Column:
    """Whether a vector is given and all its components are finite numbers."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & whole, F.lit(False))


def as_matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Vectors as the rows of a matrix of doubles, short ones filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` highest scores, highest first, ties to the smaller id."""
    at = np.arange(len(scores))
    if len(scores) > count:
        at = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return at[np.lexsort((ids[at], -scores[at]))][:count]


def compare_in_blocks(queries: DataFrame, rows: DataFrame, key: str,
                      compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """All that ``compare`` returns for the queries and rows that agree in ``key``.

    Both sides have ``vec_id`` and ``key``. A key is divided into as many blocks as its rows
    and queries fill, so that a task holds one block of each, however common the key is.
    """
    sizes = rows.groupBy(key).agg(F.ceil(F.count("*") / ROW_BLOCK).alias("row_blocks")).join(
        queries.groupBy(key).agg(F.ceil(F.count("*") / QUERY_BLOCK).alias("query_blocks")), key)
    mixed = F.xxhash64("vec_id")
    dealt_rows = rows.join(sizes, key).withColumns({
        "row_block": F.pmod(mixed, "row_blocks"),
        "query_block": F.explode(F.sequence(F.lit(0).cast("long"), F.col("query_blocks") - 1))})
    dealt_queries = queries.join(sizes, key).withColumns({
        "query_block": F.pmod(mixed, "query_blocks"),
        "row_block": F.explode(F.sequence(F.lit(0).cast("long"), F.col("row_blocks") - 1))})
    dealt_rows, dealt_queries = (  # new names, as both sides hold the columns of ``sizes``
        side.drop("row_blocks", "query_blocks").toDF(*[c for c in side.columns if c not in ("row_blocks", "query_blocks")])
        for side in (dealt_rows, dealt_queries))
    blocks = [key, "row_block", "query_block"]
    return dealt_queries.groupBy(*blocks).cogroup(dealt_rows.groupBy(*blocks)).applyInArrow(compare, schema)


def ranked(found: DataFrame, of: list[str], score: str, tie: str, count: int) -> DataFrame:
    """The ``count`` highest of each group with their ``rank``, from 1."""
    order = Window.partitionBy(*of).orderBy(F.desc(score), tie)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def one_of_each(rows: DataFrame) -> DataFrame:
    """One row for each ``vec_id``: of several, the least by its other columns."""
    others = [c for c in rows.columns if c != "vec_id"]
    return rows.groupBy("vec_id").agg(F.min(F.struct(*others)).alias("row")).select("vec_id", "row.*")
