"""Nearest neighbours by inner product, found with randomly rotated one-bit codes.

Each vector is turned by one random rotation and stored as the signs of its coordinates, one
bit each, with two numbers that correct for what the signs lose. The rotated query times the
signs, times the first number, estimates the inner product; the second bounds its error. The
best estimates are scored exactly, and then every vector whose estimate plus error could still
reach the last of them. All vectors are indexed and none is skipped by a coarser step.

Vectors that are null, zero or hold a null or non-finite component take no part, nor do rows
without an id. A query is not its own neighbour. Shorter vectors count as filled up with zeros.
Of queries that share an id one counts; other rows that share one are found separately.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionkit.llm.blocks import as_matrix, best, compare_in_blocks, finite, one_of_each, ranked
from motionkit.llm.common import send_with_tasks, settled

send_with_tasks(__name__)

#: Signs stored for each vector, unless it has more components. More signs, smaller errors.
CODE_BITS = 256
#: How many standard deviations of its error an estimate may fall short by.
CERTAINTY = 3.0
#: Queries that are estimated together, which bounds a task's memory.
TOGETHER = 128

FOUND = "query_id long, vec_id long, score double"


def rotation(width: int) -> np.ndarray:
    """A random rotation of ``width`` components into the space of the codes; always the same one."""
    bits = max(CODE_BITS, -(-width // 8) * 8)
    turned, _ = np.linalg.qr(np.random.default_rng(12).standard_normal((bits, width)))
    return np.ascontiguousarray(turned.T)


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, the factor that makes estimates of them, and the standard deviation of the
    error, for a query of length one."""
    bits = turn.shape[1]
    turned = vectors @ turn
    length = np.linalg.norm(vectors, axis=1)
    kept = np.abs(turned).sum(axis=1) / np.sqrt(bits) / length  # cosine between a vector and its signs
    error = length * np.sqrt(np.maximum(1 - kept**2, 0)) / kept / np.sqrt(bits - 1)
    return np.packbits(turned > 0, axis=1), length / kept / np.sqrt(bits), error


def build_index(vectors: DataFrame, width: int) -> DataFrame:
    """``vec_id``, ``embedding``, ``code``, ``factor`` and ``error`` of every usable vector."""
    turn = rotation(width)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, factor, error = encode(as_matrix(batch.column("embedding"), width), turn)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([code.tobytes() for code in codes], pa.binary()), pa.array(factor), pa.array(error)],
                ["vec_id", "embedding", "code", "factor", "error"])

    return vectors.mapInArrow(encoded, "vec_id long, embedding array<float>, code binary, factor double, error double")


def search_block(queries: np.ndarray, query_ids: np.ndarray, rows: pa.Table, turn: np.ndarray, count: int) -> pa.Table:
    """The ``count`` nearest rows of a block for each query."""
    ids = rows["vec_id"].to_numpy()
    if not len(ids):
        queries = queries[:0]
    vectors = as_matrix(rows["embedding"], turn.shape[0])
    codes = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint8).reshape(len(ids), -1)
    signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
    factor, error = rows["factor"].to_numpy(), rows["error"].to_numpy()
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for start in range(0, len(queries), TOGETHER):
        some = queries[start : start + TOGETHER]
        estimates = ((some @ turn).astype(np.float32) @ signs.T) * factor
        slack = CERTAINTY * np.linalg.norm(some, axis=1)[:, None] * error
        estimates[query_ids[start : start + TOGETHER, None] == ids] = -np.inf
        for query, own, estimate, reach in zip(some, query_ids[start:], estimates, estimates + slack):
            first = np.argpartition(estimate, -count)[-count:] if len(ids) > count else np.arange(len(ids))
            least = (vectors[first] * query).sum(axis=1).min() if np.isfinite(estimate[first]).all() else -np.inf
            chosen = np.flatnonzero((reach >= least) & (ids != own))
            chosen = np.union1d(chosen, first[ids[first] != own])
            scores = (vectors[chosen] * query).sum(axis=1)
            top = best(scores, ids[chosen], count)
            found.append((np.full(len(top), own), ids[chosen][top], scores[top]))
    columns = [np.concatenate(parts) for parts in zip(*found)] if found else [np.array([], t) for t in ("i8", "i8", "f8")]
    return pa.table(columns, ["query_id", "vec_id", "score"])


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, count: int = 20) -> DataFrame:
    """The ``count`` nearest of ``vectors`` for each of ``queries``, nearest first, ties to the smaller id.

    Both have ``vec_id`` and ``embedding``. Columns: query_id, rank, vec_id, score, the inner
    product in double precision.
    """
    def usable(rows: DataFrame) -> DataFrame:
        kept = rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>").alias("embedding"))
        return kept.where(F.col("vec_id").isNotNull() & finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0))

    rows = usable(vectors)
    asked = one_of_each(usable(queries))
    width = max(r[0] or 1 for r in (side.agg(F.max(F.size("embedding"))).first() for side in (rows, asked)))
    turn = rotation(width)
    # one key for all rows: every query is held against every code
    index = settled(build_index(rows, width).withColumn("table", F.lit(0)), "vector-index")
    asked = settled(asked.withColumn("table", F.lit(0)), "queries")

    def search(some: pa.Table, block: pa.Table) -> pa.Table:
        return search_block(as_matrix(some["embedding"], width), some["vec_id"].to_numpy(), block, turn, count)

    found = compare_in_blocks(asked, index, "table", search, FOUND)
    return ranked(found, ["query_id"], "score", "vec_id", count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every row whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors)
