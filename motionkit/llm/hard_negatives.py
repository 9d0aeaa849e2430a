"""Hard negatives: rows of another label that score nearly as high with an anchor as its positives.

Scores are inner products of whole numbers, so ties are real ties. Most pairs need none: every
row stores its angle to the nearest of a few reference directions, every anchor its angle to
all of them. By the triangle inequality the angle between row and anchor lies between the
difference and the sum of the two; times the norms, its cosine bounds the score. Only rows
whose bounds overlap what an anchor looks for are scored, and an anchor is not even sent to
references none of whose rows can.

Rows with a null id or label, or a null vector, or any null or non-finite component take no
part. Shorter vectors count as filled up with zeros. Of anchors that share an id one counts;
other rows that share one are separate candidates, but none is its anchor's partner. Scores
beyond 64 bits count as the largest or least 64-bit number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionkit.llm.blocks import as_matrix, best, compare_in_blocks, finite, one_of_each, ranked
from motionkit.llm.common import send_with_tasks, settled

send_with_tasks(__name__)

#: Reference directions, picked among this many rows. They decide only how much need not be scored.
REFERENCES, SAMPLE = 32, 2048
#: Components are multiplied by this and rounded down.
SCALE = 256
#: Anchors that are bounded together, which bounds a task's memory.
TOGETHER = 64
#: Added to bounds, as a share of the two norms: more than angles can lose to rounding.
ROUNDING = 1e-6

POSITIVES = "anchor_id long, positive_id long, positive_score long"
NEGATIVES = f"{POSITIVES}, negative_id long, negative_score long"


def pick_references(vectors: np.ndarray, count: int = REFERENCES) -> np.ndarray:
    """Unit vectors among ``vectors`` that lie far from each other."""
    length = np.linalg.norm(vectors, axis=1)
    unit = vectors[length > 0] / length[length > 0, None]
    if not len(unit):
        return np.eye(1, vectors.shape[1])
    picked = [0]
    nearest = unit @ unit[0]
    while len(picked) < min(count, len(unit)) and nearest.min() < 1 - 1e-9:
        picked.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, unit @ unit[picked[-1]])
    return unit[picked]


def angles_to(references: np.ndarray, vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Angle of each vector to each reference; a vector of length 0 has any angle, here a right one."""
    return np.arccos(np.clip(vectors @ references.T / np.where(norms > 0, norms, 1)[:, None], -1, 1))


def score_bounds(anchor_angles: np.ndarray, anchor_norms: np.ndarray, angles: np.ndarray,
                 norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest possible score of anchors (down) and rows (across), from angles to common references."""
    most = np.minimum(anchor_angles + angles, 2 * np.pi - anchor_angles - angles)
    product = anchor_norms[:, None] * norms
    slack = 1 + ROUNDING * product
    return product * np.cos(most) - slack, product * np.cos(anchor_angles - angles) + slack


def whole_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of vectors of whole numbers."""
    if not len(anchors) or not len(rows):
        return np.zeros((len(anchors), len(rows)), np.int64)
    if np.linalg.norm(anchors, axis=1).max() * np.linalg.norm(rows, axis=1).max() < 2**52:
        return (anchors @ rows.T).astype(np.int64)  # no sum on the way is beyond what a double holds exactly
    whole = np.frompyfunc(int, 1, 1)
    limits = np.iinfo(np.int64)
    return np.clip(whole(anchors) @ whole(rows).T, limits.min, limits.max).astype(np.int64)


class _Block:
    """The rows of a block as arrays."""

    def __init__(self, table: pa.Table, width: int):
        self.ids, self.labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        self.vectors, self.norms = as_matrix(table["vector"], width), table["norm"].to_numpy()


def _bounded_scores(anchors: pa.Table, rows: pa.Table, width: int, wanted) -> Iterator[tuple]:
    """(position of the anchor, its scores, positions of the rows scored) for all anchors.

    ``wanted(low, high, some)`` tells which rows the anchors ``some`` look for, given the bounds.
    """
    if not anchors.num_rows or not rows.num_rows:
        return
    asking, block = _Block(anchors, width), _Block(rows, width)
    angles, reference = rows["angle"].to_numpy(), rows["reference"].to_numpy()
    to_references = as_matrix(anchors["angles"], REFERENCES)
    for start in range(0, anchors.num_rows, TOGETHER):
        some = slice(start, start + TOGETHER)
        low, high = score_bounds(to_references[some][:, reference], asking.norms[some], angles, block.norms)
        overlap = wanted(low, high, some) & (asking.ids[some, None] != block.ids)
        scored = np.flatnonzero(overlap.any(axis=0))
        scores = whole_scores(asking.vectors[some], block.vectors[scored])
        for at, (row, keep) in enumerate(zip(scores, overlap[:, scored]), start):
            yield at, row[keep], scored[keep]


def _table(found: list[tuple], schema: str) -> pa.Table:
    names = [part.split()[0] for part in schema.split(", ")]
    columns = [np.concatenate(parts) for parts in zip(*found)] if found else [np.array([], np.int64)] * len(names)
    return pa.table(columns, names)


def _positives_in_block(anchors: pa.Table, rows: pa.Table, width: int, count: int) -> pa.Table:
    def wanted(low: np.ndarray, high: np.ndarray, some: slice) -> np.ndarray:
        if low.shape[1] <= count + 1:
            return np.ones(low.shape, bool)
        # count + 1 rows, one of which may be the anchor itself, surely score this much
        return high >= np.partition(low, -count - 1, axis=1)[:, -count - 1, None]

    found, anchor_ids, ids = [], anchors["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
    for at, scores, scored in _bounded_scores(anchors, rows, width, wanted):
        top = best(scores, ids[scored], count)
        found.append((np.full(len(top), anchor_ids[at]), ids[scored[top]], scores[top]))
    return _table(found, POSITIVES)


def negative_range(positive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest score from 50% to 95% of a positive's, without leaving 64 bits."""
    return -(-positive // 2), positive + (-positive) // 20


def _negatives_in_block(anchors: pa.Table, rows: pa.Table, width: int, count: int) -> pa.Table:
    least, most = anchors["least"].to_numpy(), anchors["most"].to_numpy()
    anchor_ids, ids = anchors["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
    anchor_labels, labels = anchors["label"].to_numpy(), rows["label"].to_numpy()

    def wanted(low: np.ndarray, high: np.ndarray, some: slice) -> np.ndarray:
        return (high >= least[some, None]) & (low <= most[some, None]) & (anchor_labels[some, None] != labels)

    found, positives = [], anchors["positives"].to_pylist()
    for at, scores, scored in _bounded_scores(anchors, rows, width, wanted):
        for positive in positives[at]:
            lowest, highest = negative_range(positive["positive_score"])
            fit = np.flatnonzero((scores >= lowest) & (scores <= highest))
            top = fit[best(scores[fit], ids[scored[fit]], count)]
            same = np.ones(len(top), np.int64)
            found.append((same * anchor_ids[at], same * positive["positive_id"], same * positive["positive_score"],
                          ids[scored[top]], scores[top]))
    return _table(found, NEGATIVES)


def _measured(rows: DataFrame, references: np.ndarray, width: int) -> DataFrame:
    """Rows as whole numbers with their norms and their angles to all references and to the nearest."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = np.floor(as_matrix(batch.column("embedding"), width) * SCALE)
            norms = np.linalg.norm(vectors, axis=1)
            angles = angles_to(references, vectors, norms)
            nearest = angles.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(list(vectors)), pa.array(norms), pa.array(list(angles)),
                 pa.array(nearest, pa.int32()), pa.array(angles[np.arange(len(angles)), nearest])],
                ["vec_id", "label", "vector", "norm", "angles", "reference", "angle"])

    return rows.mapInArrow(measure, "vec_id long, label long, vector array<double>, norm double, angles array<double>, "
                                    "reference int, angle double")


def _reachable(anchors: DataFrame, rows: DataFrame) -> DataFrame:
    """Each anchor once for every ``reference`` near which some row may have a score that it looks for.

    There are at most REFERENCES of them, each summed up in the range of its rows' angles and norms.
    """
    ranges = rows.groupBy("reference").agg(F.min("angle").alias("nearest"), F.max("angle").alias("farthest"),
                                           F.max("norm").alias("longest"))
    pairs = anchors.select("*", F.posexplode("angles").alias("reference", "away")).join(F.broadcast(ranges), "reference")
    apart = F.greatest(F.col("nearest") - F.col("away"), F.col("away") - F.col("farthest"), F.lit(0.0))
    product = F.col("norm") * F.col("longest")
    highest = product * F.greatest(F.cos(apart), F.lit(0.0)) + 1 + ROUNDING * product
    return pairs.where(highest >= F.col("least")).drop("away", "nearest", "farthest", "longest")


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` that score 50% to 95% as high.

    ``rows`` and ``anchors`` have ``vec_id``, ``embedding`` and ``label``. Positives are other
    rows of the anchor's label, negatives rows of another; ties go to the smaller id. Columns:
    anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    def usable(part: DataFrame) -> DataFrame:
        kept = part.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<float>"))
        return kept.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite(F.col("embedding")))

    rows, asked = usable(rows), one_of_each(usable(anchors))
    width = max(r[0] or 1 for r in (side.agg(F.max(F.size("embedding"))).first() for side in (rows, asked)))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()
    references = pick_references(as_matrix(sample["embedding"], width))
    measured = settled(_measured(rows, references, width).drop("angles"), "measured-vectors")
    asking = settled(_measured(asked, references, width).drop("reference", "angle"), "measured-anchors")

    found = compare_in_blocks(asking, measured, "label",
                              lambda some, block: _positives_in_block(some, block, width, positives), POSITIVES)
    pairs = ranked(found, ["anchor_id"], "positive_score", "positive_id", positives).where("positive_score >= 0")
    looked_for = pairs.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"),
        F.min(F.expr("positive_score div 2")).alias("least"), F.max("positive_score").alias("most"))
    looking = settled(asking.join(looked_for, "vec_id"), "anchors-with-positives")

    found = compare_in_blocks(_reachable(looking, measured), measured, "reference",
                              lambda some, block: _negatives_in_block(some, block, width, negatives), NEGATIVES)
    return ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
