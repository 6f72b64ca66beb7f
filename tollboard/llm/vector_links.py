"""Near-duplicate vectors by a pigeonhole join over low-dimensional subspaces.

Unit vectors with a cosine of at least c lie within a squared distance of 2 - 2c. The vectors are
rotated to the axes along which they vary most and split into blocks of dimensions; each
block gets a share of that squared distance, in proportion to its part of the variance. Two close
vectors must keep to the share in at least one block, so joining every block by its own range finds
all of them. Candidates are then compared in full, in double precision. A pair counts in the first
block that finds it.

Distinct vectors are stored once, packed into chunks. Every two chunks meet in one task, which reads
them from there: no vector is copied for the join, so disk use grows with the table only, while the
comparisons grow with its square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollboard.llm.components import Forest, components, spread
from tollboard.session import materialize

#: Vectors read to choose axes and shares; they affect speed, never the result.
SAMPLE = 4096
#: Distinct vectors that each side of a task is meant to hold.
SHARD_SIZE = 65_536
#: Pairs compared at once.
BLOCK = 1 << 21


class Layout:
    """Rotation, blocks and shares of the squared distance, fitted to a sample."""

    def __init__(self, sample: np.ndarray, reach: float, blocks: int):
        size = sample.shape[1]
        spread_of, axes = np.linalg.eigh(np.cov(sample.T).reshape(size, size) + 1e-12 * np.eye(size))
        blocks = min(blocks, size)
        order = np.concatenate([np.arange(size)[::-1][b::blocks] for b in range(blocks)])
        self.axes = axes[:, order]
        self.edges = np.cumsum([0, *(len(range(b, size, blocks)) for b in range(blocks))])
        variance = np.add.reduceat(spread_of[order], self.edges[:-1]) + 1e-9
        self.shares = reach * variance / variance.sum() * (1 + 1e-5) + 1e-6

    def part(self, rotated: np.ndarray, block: int) -> np.ndarray:
        return rotated[:, self.edges[block] : self.edges[block + 1]]


def near_pairs(left: np.ndarray, right: np.ndarray, share: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of rows within a squared distance of ``share``, and few others."""
    reach = np.sqrt(share)
    todo = [(np.arange(len(left)), np.arange(len(right)))]
    while todo:
        a, b = todo.pop()
        if not len(a) or not len(b):
            continue
        if len(a) * len(b) > BLOCK:
            own = left[a]
            axis = int(own.std(axis=0).argmax())
            middle = np.median(own[:, axis])
            low, other = own[:, axis] <= middle, right[b, axis]
            near = (other <= middle + reach).sum() * low.sum() + (other > middle - reach).sum() * (~low).sum()
            if near < 0.9 * len(a) * len(b):
                todo.append((a[low], b[other <= middle + reach]))
                todo.append((a[~low], b[other > middle - reach]))
                continue
        own, facing = left[a], right[b]
        # with both squared lengths as further dimensions, one product gives the squared distances
        own = np.column_stack([-2 * own, (own**2).sum(axis=1), np.ones(len(a), own.dtype)])
        facing = np.column_stack([facing, np.ones(len(b), facing.dtype), (facing**2).sum(axis=1)]).T
        step = max(1, BLOCK // len(b))
        for start in range(0, len(a), step):
            i, j = np.divmod(np.flatnonzero(own[start : start + step] @ facing <= share + 1e-5), len(b))
            yield a[start + i], b[j]


def pack(classes: DataFrame) -> DataFrame:
    """Rows of distinct vectors, as chunks of one row each: arrays of all columns but ``vector``,
    which becomes one run of bytes."""

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                held = {name: [batch[name].to_numpy()] for name in batch if name != "vector"}
                yield pd.DataFrame(held | {"vector": [np.stack(batch["vector"].to_numpy()).tobytes()]})

    kinds = [f"{name} " + ("binary" if name == "vector" else f"array<{kind}>") for name, kind in classes.dtypes]
    return classes.mapInPandas(join, ", ".join(kinds))


def link_vectors(chunks: DataFrame, size: int, kind: str, min_cosine: float, blocks: int = 2) -> DataFrame:
    """Links between distinct vectors: ``node``, ``links`` and ``root``, in several rows per node.

    ``chunks`` holds ``node``, ``copies``, ``mark`` (a hash) and ``vector``, packed, with ``size``
    components of the type ``kind`` each. The sum of ``links`` is the number of vectors linked to the
    node, copies counted; ``root`` is a node reachable from it, so that these links connect what the
    full set of links connects.
    """
    spark, result = chunks.sparkSession, "node long, links long, root long"
    total = chunks.agg(F.sum(F.size("node"))).first()[0]
    if not total:
        return spark.createDataFrame([], result)
    bound = -(2**63) + 2**64 * min(SAMPLE, total) // total

    def unpack(packed: bytes) -> np.ndarray:
        return np.frombuffer(packed, np.float32 if kind == "float" else np.float64).reshape(-1, size).astype(float)

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"vector": [unpack(v)[m < bound].tobytes() for v, m in zip(batch["vector"], batch["mark"])]})

    chosen = chunks.select("vector", "mark").mapInPandas(choose, "vector binary").where("length(vector) > 0").collect()
    sample = np.frombuffer(b"".join(row["vector"] for row in chosen), float).reshape(-1, size)
    # too few vectors to tell how they vary: any axes do
    sample = sample / np.linalg.norm(sample, axis=1, keepdims=True) if len(sample) > 1 else np.eye(max(size, 2), size)
    layout = Layout(sample, 2 - 2 * min_cosine, blocks)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [pd.DataFrame({"node": [], "root": [], "links": []}, dtype="int64")]
        for batch in batches:
            for chunk in batch.itertuples(index=False):
                found.append(search(chunk))
        yield pd.concat(found).groupby(["node", "root"], as_index=False)["links"].sum()[["node", "links", "root"]]

    def search(pair: tuple) -> pd.DataFrame:
        vectors, node, copies, own = unpack(pair.vector), pair.node, pair.copies, len(pair.node)
        alone = node[0] == pair.other_node[0]
        if not alone:
            vectors = np.concatenate([vectors, unpack(pair.other_vector)])
            node, copies = np.concatenate([node, pair.other_node]), np.concatenate([copies, pair.other_copies])
        lengths, other = (vectors**2).sum(axis=1), 0 if alone else own
        rotated = (vectors / np.sqrt(lengths)[:, None] @ layout.axes).astype(np.float32)
        forest, links = Forest(len(node)), np.zeros(len(node), np.int64)
        for block, share in enumerate(layout.shares):
            part = layout.part(rotated, block)
            for left, right in near_pairs(part[:own], part[other:], share):
                right = right + other
                once = left < right
                left, right = left[once], right[once]
                for start in range(0, len(left), BLOCK // size + 1):
                    i, j = left[start : start + BLOCK // size + 1], right[start : start + BLOCK // size + 1]
                    away = np.add.reduceat((rotated[i].astype(float) - rotated[j]) ** 2, layout.edges[:-1], axis=1) <= layout.shares
                    first = away[:, block] & ~away[:, :block].any(axis=1)
                    i, j = i[first], j[first]
                    close = (vectors[i] * vectors[j]).sum(axis=1) / np.sqrt(lengths[i] * lengths[j]) >= min_cosine
                    i, j = i[close], j[close]
                    np.add.at(links, i, copies[j])
                    np.add.at(links, j, copies[i])
                    forest.join(i, j)
        forest.links()
        linked = links > 0
        return pd.DataFrame({"node": node[linked], "root": node[forest.root[linked]], "links": links[linked]})

    parts = max(-(-total // SHARD_SIZE), int(np.ceil(2 * spark.sparkContext.defaultParallelism**0.5)))
    held = chunks.select("node", "copies", "vector").coalesce(parts)
    facing = held.toDF("other_node", "other_copies", "other_vector")
    # this join reads both sides where they are stored and shuffles nothing
    pairs = held.hint("shuffle_replicate_nl").join(facing, F.get("node", F.lit(0)) <= F.get("other_node", F.lit(0)))
    return pairs.mapInPandas(compare, result)


def usable(vector: Column, size: int) -> Column:
    """Whether a vector has the common length, only finite components, and is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == size) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def group_vectors(table: DataFrame, min_cosine: float = 0.9, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """Link all vectors with a cosine of at least ``min_cosine``; one row per input row.

    Returns the key, ``n_links`` (other vectors linked directly), ``component_id`` (the smallest
    key reachable over links, the row's own included) and ``kept``, true where both are equal.

    Vectors that are null, empty or zero, that hold null or non-finite components, or whose length
    is not the most common one, link with nothing. Equal vectors link with each other and are
    compared once. A row without a key has links but no say in ``component_id``. Other columns
    are ignored; an empty table gives an empty result.
    """
    kind = "float" if table.select(vector).dtypes[0][1] == "array<float>" else "double"
    rows = table.select(F.col(key).cast("long").alias("id"), F.col(vector).cast(f"array<{kind}>").alias("vector"))
    lengths = rows.where(F.size("vector") > 0).groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = lengths["size"] if lengths else 0
    good = usable(F.col("vector"), size)
    # two 64-bit hashes stand for a vector wherever it need not be read, so that no join moves it
    marks = [F.xxhash64("vector").alias("mark"), F.xxhash64(F.lit(1), "vector").alias("mark2")]
    classes = rows.where(good).groupBy("vector").agg(F.count("*").alias("copies"), F.min("id").alias("first_id"))
    named = F.col("first_id").isNotNull().alias("named")
    chunks = materialize(pack(classes.select(
        F.monotonically_increasing_id().alias("node"), "copies", F.coalesce("first_id", F.lit(0)).alias("first_id"), named, *marks, "vector"
    )))
    found = materialize(link_vectors(chunks, size, kind, min_cosine))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    each = chunks.select(F.explode(F.arrays_zip("node", "copies", "first_id", "named", "mark", "mark2")).alias("x")).select("x.*")
    marked = each.join(links, "node", "left").join(roots, "node", "left")
    marked = materialize(marked.select(
        "mark", "mark2", F.when(F.col("named"), F.col("first_id")).alias("first_id"), F.coalesce("root", "node").alias("root"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    ))
    lowest = spread(marked.groupBy("root").agg(F.min("first_id").alias("component_id")))
    groups = marked.join(lowest, "root").select("mark", "mark2", "n_links", "component_id")
    whole = rows.where(good).select("id", *marks).join(groups, ["mark", "mark2"]).select("id", "n_links", "component_id")
    alone = rows.where(~good).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return whole.unionByName(alone).select(F.col("id").alias(key), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
