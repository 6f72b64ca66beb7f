"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollboard.session import materialize


def spread(df: DataFrame) -> DataFrame:
    """Place rows evenly, so that a join on a hot key deals both sides anew and can split it."""
    return df.hint("rebalance")


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node reachable from it.

    ``links`` has two columns, ``a`` and ``b``, in any order and with repeats; rows with a null
    are ignored. Returns ``node`` and ``root``, one row per node that has a link to another node.

    Alternates two steps until nothing changes: every node hands its larger neighbours to the
    smallest node it knows, then every node hands its smaller neighbours to the smallest one.
    The number of steps grows with the logarithm of the longest chain. Each round is stored in
    the shared checkpoint folder, so a lost executor repeats one round at most.
    """
    known = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    known = materialize(known)
    seen = _digest(known)
    while seen[0]:
        both = known.union(known.select("b", "a")).toDF("u", "v")
        lowest = spread(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))
        larger = both.where("v > u").join(lowest, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
        larger = materialize(larger)
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(spread(lowest), "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        known = materialize(smaller.union(lowest.select("a", F.col("m").alias("b"))).distinct())
        now = _digest(known)
        if now == seen:
            break
        seen = now
    return known.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        known.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )


def _digest(links: DataFrame) -> tuple:
    """Number of links and a sum over their hashes: equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


class Forest:
    """Joins positions 0..n-1 within one task and lists one link per joined position."""

    def __init__(self, n: int):
        import numpy as np

        self.root = np.arange(n)

    def find(self, i: int) -> int:
        root = self.root
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    def join(self, left, right) -> None:
        """Join many pairs of positions, given as two arrays."""
        import numpy as np

        while len(left):
            left, right = self.root[left], self.root[right]
            apart = left != right
            left, right = left[apart], right[apart]
            settled = (self.root[left] == left) & (self.root[right] == right)
            if settled.all():
                break
        pairs = np.unique(np.stack([np.minimum(left, right), np.maximum(left, right)], axis=1), axis=0)
        for a, b in pairs.tolist():
            a, b = self.find(a), self.find(b)
            if a != b:
                self.root[max(a, b)] = min(a, b)

    def links(self):
        """Positions that are not the smallest of their group, and that smallest position."""
        import numpy as np

        while (self.root[self.root] != self.root).any():
            self.root = self.root[self.root]
        child = np.nonzero(self.root != np.arange(len(self.root)))[0]
        return child, self.root[child]
