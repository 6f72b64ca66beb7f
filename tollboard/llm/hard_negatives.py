"""Hard negatives: rows of another label that score close below an anchor's true neighbours.

The search uses an inverted multi-index. Two codebooks, one for each half of the vectors, are fitted to
a sample; a pair of codes is a cell. The score of a row is the sum of two half scores, and no half score
in a cell exceeds that of its code plus the length of the query's half times the radius around the code.
A heap merges the two sorted lists of these bounds and visits the cells from the highest sum down. The
search ends as soon as the rows found in every wanted window of scores lie above all that is left.

Rows are dealt evenly into blocks of fixed size, each with its own lists, and every block is searched for
every anchor; the best rows of all blocks are then ranked together. So the result is exact, whatever the
codebooks are like, and a task never holds more than one block of rows and one of anchors.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollboard.session import materialize

#: Vectors read to fit the codebooks; they affect speed, never the result.
SAMPLE = 4096
#: Codes for each half of the vectors.
CODES = 8
#: Rows, and anchors, that a task holds at once.
ROW_BLOCK, ANCHOR_BLOCK = 16_384, 65_536
#: Cells visited between two tests for the end of a search.
STEP = 8

FOUND = "anchor_id long, positive_id long, id long, score double"


def fit_codes(vectors: np.ndarray, codes: int = CODES, rounds: int = 10) -> np.ndarray:
    """Centres of ``codes`` groups of vectors (k-means, started from evenly spaced rows)."""
    centres = vectors[np.linspace(0, len(vectors) - 1, codes).astype(int)].copy()
    for _ in range(rounds):
        nearest = codes_of(vectors, centres)
        for code in np.unique(nearest):
            centres[code] = vectors[nearest == code].mean(axis=0)
    return centres


def codes_of(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


class MultiIndex:
    """The rows of one block, listed by cell."""

    def __init__(self, vectors: np.ndarray, centres: tuple[np.ndarray, np.ndarray]):
        self.centres, self.half = centres, centres[0].shape[1]
        halves = vectors[:, : self.half], vectors[:, self.half :]
        codes = [codes_of(part, own) for part, own in zip(halves, centres)]
        self.radii = []
        for part, code, own in zip(halves, codes, centres):
            radius = np.zeros(len(own))
            np.maximum.at(radius, code, np.linalg.norm(part - own[code], axis=1))
            self.radii.append(radius)
        cell = codes[0] * len(centres[1]) + codes[1]
        self.rows = np.argsort(cell, kind="stable")
        self.vectors = vectors[self.rows]
        self.edges = np.searchsorted(cell[self.rows], np.arange(len(centres[0]) * len(centres[1]) + 1))

    def visit(self, query: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """Cells by falling bound: the bound, and where the cell's rows begin and end."""
        parts = query[: self.half], query[self.half :]
        bounds = [own @ part + np.linalg.norm(part) * radius for own, part, radius in zip(self.centres, parts, self.radii)]
        first, second = (np.argsort(-bound) for bound in bounds)
        left, right = bounds[0][first].tolist(), bounds[1][second].tolist()
        heap = [(-left[0] - right[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            cell = first[i] * len(right) + second[j]
            yield -bound, self.edges[cell], self.edges[cell + 1]
            if j + 1 < len(right):
                heapq.heappush(heap, (-left[i] - right[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(left):
                heapq.heappush(heap, (-left[i + 1] - right[0], i + 1, 0))

    def search(self, query: np.ndarray, allowed: np.ndarray, windows: list[tuple[float, float]], count: int) -> tuple[np.ndarray, np.ndarray]:
        """Allowed rows (in the order of ``self.rows``) and their scores, among them the ``count`` best
        of every window ``low <= score <= high``, with all that tie with the last."""
        places, scores = [np.zeros(0, int)], [np.zeros(0)]
        for visited, (bound, start, end) in enumerate(self.visit(query)):
            # scores are rounded, so the bound gets some room
            bound += 1e-9 * (1 + abs(bound))
            if visited % STEP == 0 and visited:
                known = np.concatenate(scores)
                if all(bound < low or np.count_nonzero((known > bound) & (known >= low) & (known <= high)) >= count for low, high in windows):
                    break
            if start < end:
                at = start + np.flatnonzero(allowed[start:end])
                places.append(at)
                scores.append((self.vectors[start:end] @ query)[at - start])
        return np.concatenate(places), np.concatenate(scores)


def search_blocks(rows: DataFrame, anchors: DataFrame, centres: tuple[np.ndarray, np.ndarray], blocks: tuple[int, int], same_label: bool, count: int) -> DataFrame:
    """For every anchor and window, the ``count`` best rows of each block whose label is the anchor's
    (``same_label``) or another.

    ``rows`` has ``id, label, vector``, ``anchors`` also ``windows``, an array of ``positive_id, low,
    high``. ``blocks`` says how many blocks of rows and of anchors there are.
    """

    def search(key: tuple, held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"anchor_id": [], "positive_id": [], "id": [], "score": []})]
        if len(held) and len(asked):
            index = MultiIndex(np.stack(held["vector"].to_numpy()), centres)
            ids, labels = held["id"].to_numpy()[index.rows], held["label"].to_numpy()[index.rows]
            for anchor, label, vector, windows in zip(asked["asked_id"], asked["asked_label"], asked["asked_vector"], asked["asked_windows"]):
                allowed = ((labels == label) & (ids != anchor)) if same_label else labels != label
                places, scores = index.search(vector, allowed, [(w["low"], w["high"]) for w in windows], count)
                for window in windows:
                    inside = np.flatnonzero((scores >= window["low"]) & (scores <= window["high"]))
                    if len(inside) > count:
                        last = np.partition(scores[inside], -count)[-count]
                        inside = inside[scores[inside] >= last]
                    best = inside[np.lexsort([ids[places[inside]], -scores[inside]])][:count]
                    found.append(pd.DataFrame({"anchor_id": anchor, "positive_id": window["positive_id"], "id": ids[places[best]], "score": scores[best]}))
        return pd.concat(found).astype({"anchor_id": "int64", "positive_id": "int64", "id": "int64", "score": "float64"})

    def deal(table: DataFrame, own: str, other: str, parts: tuple[int, int]) -> DataFrame:
        place = F.pmod(F.xxhash64("id"), F.lit(parts[0])).alias(own)
        return table.select("*", place, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts[1] - 1).cast("long"))).alias(other))

    held = deal(rows, "row_block", "anchor_block", blocks).groupBy("row_block", "anchor_block")
    # names of their own, because Spark confuses columns that both sides of a cogroup have from one table
    asked = deal(anchors, "anchor_block", "row_block", blocks[::-1]).select(
        *[F.col(name).alias(f"asked_{name}") for name in ("row_block", "anchor_block", "id", "label", "vector", "windows")]
    ).groupBy("asked_row_block", "asked_anchor_block")
    return held.cogroup(asked).applyInPandas(search, FOUND)


def whole_multiples(vector: Column, scale: int) -> Column:
    """The components as whole multiples of ``1 / scale``, rounded down."""
    return F.transform(vector.cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))


def mine_hard_negatives(
    table: DataFrame,
    every: int = 100,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Hard negatives for all rows whose key is divisible by ``every``, the anchors.

    Components are first rounded down to multiples of ``1 / scale``, so that scores (inner products) are
    whole numbers and ties are real ones. An anchor's positives are the ``positives`` highest-scoring
    other rows of its label. For each of them the ``negatives`` highest-scoring rows of other labels are
    returned whose score lies within ``window``, in per cent of the positive's. Ties go to the smaller key.

    Returns ``anchor_id, positive_id, rank`` (from 1), ``negative_id, positive_score, negative_score``.
    Rows without a key, label or vector, with a null or non-finite component, or with another than the
    most common number of components take no part. Rows with equal vectors compete like any others. An
    empty table, or one without anchors, gives an empty result; other columns are ignored.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.where(F.col(key).isNotNull() & F.col(label).isNotNull() & (F.size(vector) > 0) & finite)
    rows = materialize(rows.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), whole_multiples(F.col(vector), scale).alias("vector")))
    is_anchor = F.col("id") % every == 0
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.count_if(is_anchor).alias("anchors"))
    common = sizes.orderBy(F.desc("n"), "size").first()
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if common is None or not common["anchors"]:
        return table.sparkSession.createDataFrame([], result)
    rows = rows.where(F.size("vector") == common["size"])
    share = min(1.0, 2 * SAMPLE / common["n"])
    sampled = rows.where(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1 << 20)) < int(share * (1 << 20))).limit(SAMPLE).select("vector").collect()
    sample = np.array([row["vector"] for row in sampled] or [[0.0] * common["size"]])
    centres = fit_codes(sample[:, : common["size"] // 2]), fit_codes(sample[:, common["size"] // 2 :])
    blocks = -(-common["n"] // ROW_BLOCK), -(-common["anchors"] // ANCHOR_BLOCK)

    anchors = rows.where(is_anchor)
    anywhere = F.array(F.struct(F.col("id").alias("positive_id"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    near = search_blocks(rows, anchors.withColumn("windows", anywhere), centres, blocks, True, positives)
    order = [F.desc("score"), F.col("id")]
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("anchor_id").orderBy(*order))).where(F.col("rank") <= positives)
    chosen = materialize(ranked.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))

    low, high = (F.col("positive_score") * share_of / 100 for share_of in window)
    wanted = chosen.where(low <= high).groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", low.alias("low"), high.alias("high"))).alias("windows"))
    far = search_blocks(rows, anchors.join(wanted, "id"), centres, blocks, False, negatives)
    place = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(*order))
    best = far.withColumn("rank", place).where(F.col("rank") <= negatives).join(chosen, ["anchor_id", "positive_id"])
    return best.select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
        F.col("positive_score").cast("long").alias("positive_score"), F.col("score").cast("long").alias("negative_score"),
    )
