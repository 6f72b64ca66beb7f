"""Near-duplicate documents by SimHash fingerprints, searched with vantage-point trees.

A fingerprint has 64 bits; bit i is set when more than half of the hashes of the document's word
shingles set it. Fingerprints that differ in few bits are linked, and linked documents form a
group. A vantage-point tree splits fingerprints by their Hamming distance to a chosen point: one
branch holds those within the median distance, the other the rest. By the triangle inequality a
partner within ``max_bits`` can only lie in branches whose bounds the query reaches when widened by
``max_bits``, so all other branches are skipped and no pair is missed.

Random fingerprints lie at nearly the same distance from any point, so a tree over all of them would
send each to ever more branches as the table grows. Trees are therefore grown in cells: two
fingerprints that differ in ``max_bits`` bits agree in one of ``max_bits + 1`` parts, and a cell holds
those that begin one part alike. Each fingerprint has as many copies as there are parts, however
large the table is. A crowded cell is dealt out to shards by the upper levels of a tree, where a
fingerprint near a boundary also visits the neighbouring shards. Inside a shard the splitting goes on
until the rest is small enough to be compared outright.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollboard.llm.components import Forest, components, spread
from tollboard.llm.samples import lowest_hashes
from tollboard.session import materialize

#: Fingerprints read to choose the upper vantage points; they affect balance, never the result.
VANTAGE_SAMPLE = 4096
#: Distinct fingerprints that a shard is meant to hold.
SHARD_SIZE = 32_768
#: Pairs compared at once.
BLOCK = 1 << 21


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of a text; 0 for a text without words (or null)."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    totals = np.zeros(64, np.int64)
    for start in range(0, n, 65_536):
        stop = min(n, start + 65_536)
        parts = [words[start + k : stop + k] for k in range(min(shingle_words, len(words)))]
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in map(b" ".join, zip(*parts))]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        totals += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(totals * 2 > n, bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and its signed 64-bit ``bits``, one row per input row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = np.fromiter((fingerprint(t, shingle_words) for t in batch["text"]), np.uint64, len(batch))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "bits": made.view(np.int64)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, bits long")


def plant(sample: np.ndarray, levels: int) -> list[tuple[int, int]]:
    """Vantage points and median distances of a full binary tree, in heap order."""
    tree: list[tuple[int, int]] = []
    nodes = [sample]
    for _ in range(levels):
        below = []
        for held in nodes:
            point = held[0] if len(held) else np.uint64(0)
            away = np.bitwise_count(held ^ point)
            middle = int(np.median(away)) if len(held) else 32
            tree.append((int(point), middle))
            below += [held[away <= middle], held[away > middle]]
        nodes = below
    return tree


def visits(bits: np.ndarray, tree: list[tuple[int, int]], levels: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of (position, shard) for every shard whose bounds lie within ``reach``."""
    at, node = np.arange(len(bits)), np.zeros(len(bits), np.int64)
    points = np.array([p for p, _ in tree], np.uint64)
    middles = np.array([m for _, m in tree], np.int64)
    for _ in range(levels):
        away = np.bitwise_count(bits[at] ^ points[node]).astype(np.int64)
        inner, outer = away <= middles[node] + reach, away > middles[node] - reach
        at, node = np.concatenate([at[inner], at[outer]]), np.concatenate([2 * node[inner] + 1, 2 * node[outer] + 2])
    return at, node - (2**levels - 1)


def close_pairs(left: np.ndarray, right: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of (left, right) that differ in at most ``reach`` bits."""
    todo = [(np.arange(len(left)), np.arange(len(right)))]
    while todo:
        a, b = todo.pop()
        if not len(a) or not len(b):
            continue
        if len(a) * len(b) > BLOCK:
            point = left[a[len(a) // 2]]
            da = np.bitwise_count(left[a] ^ point).astype(np.int64)
            db = np.bitwise_count(right[b] ^ point).astype(np.int64)
            middle = int(np.median(da))
            inner = da <= middle
            if not inner.all():
                todo.append((a[inner], b[db <= middle + reach]))
                todo.append((a[~inner], b[db > middle - reach]))
                continue
        step = max(1, BLOCK // len(b))
        for start in range(0, len(a), step):
            part = a[start : start + step]
            i, j = np.nonzero(np.bitwise_count(left[part][:, None] ^ right[b][None, :]) <= reach)
            if len(i):
                yield part[i], b[j]


def link_fingerprints(distinct: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect exactly the ``bits`` reachable over close pairs.

    ``distinct`` holds distinct values in the column ``bits``. A shard returns one link per
    joined fingerprint rather than all close pairs, so a large group costs as many rows as it
    has members.
    """
    parts = max_bits + 1
    width = 64 // parts
    depth = min(width, 16, max(0, int(np.ceil(np.log2(max(1, distinct.count()) / SHARD_SIZE)))))
    begins = [F.shiftrightunsigned("bits", width * (p + 1) - depth).bitwiseAND((1 << depth) - 1) + (p << depth) for p in range(parts if depth else 1)]
    cells = distinct.select("bits", F.explode(F.array(*begins)).alias("cell"))

    # at most 65,536 cells for each part, so this table is small at any size
    levels = F.ceil(F.log2(F.count("*") / SHARD_SIZE)).cast("int")
    crowded = materialize(cells.groupBy("cell").agg(levels.alias("levels")).where("levels > 1"))
    most = crowded.agg(F.max("levels")).first()[0] or 0
    rows = []
    if most:
        held = cells.join(F.broadcast(crowded), "cell", "left_semi")
        rows = lowest_hashes(held, F.xxhash64("bits", "cell"), VANTAGE_SAMPLE).collect()
    tree = plant(np.array([r["bits"] for r in rows], np.int64).view(np.uint64), most)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (levels,), rows in batch.groupby(["levels"]):
                bits, cell = rows["bits"].to_numpy(np.int64).view(np.uint64), rows["cell"].to_numpy()
                at, home = visits(bits, tree, levels, 0)
                own = np.empty(len(bits), np.int64)
                own[at] = home
                at, shard = visits(bits, tree, levels, max_bits)
                wanted = shard >= own[at]  # a pair is found in the later of its two home shards
                at, shard = at[wanted], shard[wanted]
                yield pd.DataFrame({"cell": cell[at], "shard": shard, "bits": bits[at].view(np.int64), "home": shard == own[at]})

    def search(held: pd.DataFrame) -> pd.DataFrame:
        held = held.sort_values("home", ascending=False, ignore_index=True)
        bits = held["bits"].to_numpy(np.int64).view(np.uint64)
        forest = Forest(len(bits))
        for i, j in close_pairs(bits[: int(held["home"].sum())], bits, max_bits):
            forest.join(i, j)
        child, root = forest.links()
        return pd.DataFrame({"a": bits[child].view(np.int64), "b": bits[root].view(np.int64)})

    if most:
        placed = cells.join(F.broadcast(crowded), "cell", "left").fillna(0, ["levels"])
        dealt = placed.mapInPandas(deal, "cell long, shard long, bits long, home boolean")
    else:
        dealt = cells.select("cell", F.lit(0).alias("shard"), "bits", F.lit(True).alias("home"))
    return dealt.groupBy("cell", "shard").applyInPandas(search, "a long, b long")


def group_by_fingerprint(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns, for every input row,
    ``doc_id``, ``fingerprint`` (16 lowercase hex digits) and ``component_id``, the smallest
    doc_id of the group. A null or wordless text has fingerprint zero and is linked like any
    other. Repeated rows come back as often as they came in; a group whose ids are all null has
    a null component. An empty table gives an empty result.
    """
    marked = materialize(add_fingerprints(docs, shingle_words))
    distinct = materialize(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    found = components(link_fingerprints(distinct, max_bits))
    rooted = distinct.join(found, F.col("bits") == F.col("node"), "left").select("bits", "first_id", F.coalesce("root", "bits").alias("root"))
    rooted = materialize(rooted)
    lowest = spread(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")))
    groups = rooted.select("bits", "root").join(lowest, "root").select("bits", "component_id")
    text = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return marked.join(groups, "bits").select("doc_id", text.alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest ``doc_id``.

    All columns of ``docs`` are returned. Rows that repeat the kept ``doc_id`` stay only once;
    which one is not defined if they differ. Rows without an id cannot be told apart and stay.
    """
    groups = group_by_fingerprint(docs.where("doc_id is not null"), shingle_words, max_bits)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_kept_id")).distinct()
    chosen = docs.join(kept, docs["doc_id"] == F.col("_kept_id"), "left_semi").dropDuplicates(["doc_id"])
    return chosen.unionByName(docs.where("doc_id is null"))
