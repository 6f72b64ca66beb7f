"""Packing of documents into fixed-length token sequences, as a cutting-stock problem.

Documents are cut into full sequences and a remainder. Remainders are counted by length, in steps
of ``UNIT`` tokens, and a linear program finds how often each pattern (a set of lengths that fits
one sequence) is to be used. Its columns are generated as needed: a knapsack over the lengths,
valued by the program's dual prices, gives the pattern that would save most, until none saves
anything. Whole uses of each pattern are taken as they are, the few lengths left over are placed
largest first. Pieces, ranked within their length, then take the places of their length in turn.

The program sees only the histogram of lengths, whose size does not depend on the data; ranking
and placing run on all executors.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tollboard.llm.components import spread
from tollboard.session import materialize

#: Step of the length histogram, in tokens. A piece wastes less than this.
UNIT = 16
#: Words whose ids a worker remembers at most; beyond that it starts afresh.
REMEMBERED = 1_000_000
#: Pieces that are ranked together.
RANKED = 500


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's description; by default that of ``word_bpe_49k.json`` in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


class WordIds(dict):
    """Token ids of words, as little-endian 32-bit numbers, each found once and then remembered.

    For tokenizers that lower-case the text, drop white space and never join letters to anything
    else: a text's ids are then those of its words in order, and a word's those of its letters
    and of the signs that follow them.
    """

    signs = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"

    def __init__(self, description: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(description)
        #: tokens found in a text before it is cut into words; they can span or split words
        self.added = [t.content.encode("utf-8").lower() for t in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8")
        letters = text.rstrip(self.signs)
        if len(letters) < len(text) and letters.isalpha():
            coded = self[letters.encode("utf-8")] + self[text[len(letters) :].encode("utf-8")]
        elif text.isascii() and text.isalpha():
            coded = np.array([t.id for t in self.tokenizer.model.tokenize(text)], "<u4").tobytes()
        else:
            coded = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = coded
        return coded

    def encode(self, text: str | None) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        plain = (text or "").encode("utf-8").lower()
        if any(token in plain for token in self.added):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.__getitem__, plain.split()))


def cut_documents(docs: DataFrame, description: str, size: int = 4096, end_id: int = 2) -> DataFrame:
    """Encode every document, end it with ``end_id`` and cut it every ``size`` tokens."""
    end = np.uint32(end_id).tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = WordIds(description)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                coded = ids.encode(text) + end
                for start in range(0, len(coded), 4 * size):
                    piece = coded[start : start + 4 * size]
                    rows.append((doc_id, start // 4, len(piece) // 4, zlib.crc32(piece), len(coded) // 4))
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
            yield out.astype({"doc_id": "Int64"})

    kinds = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(run, kinds)


def best_pattern(values: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits ``room``, and its value."""
    best = np.zeros(room + 1)
    chosen = np.full(room + 1, -1)
    for u in range(int(sizes[0]), room + 1):
        fits = bisect_right(sizes, u)
        worth = best[u - sizes[:fits]] + values[:fits]
        i = int(worth.argmax())
        best[u], chosen[u] = (worth[i], i) if worth[i] > best[u - 1] else (best[u - 1], -1)
    pattern, u = np.zeros(len(sizes)), room
    while u > 0:
        if chosen[u] < 0:
            u -= 1
        else:
            pattern[chosen[u]] += 1
            u -= int(sizes[chosen[u]])
    return float(best[room]), pattern


def solve(sizes: np.ndarray, demand: np.ndarray, room: int, steps: int = 5_000) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one per column) and how often each is used, fractions included.

    ``sizes`` ascend. Stops when the number of sequences is proven to be within a thousandth of
    the lowest (it is at least the present number over the best pattern's value). The result is
    valid after any number of ``steps``, each of which replaces one pattern by a better one.
    """
    patterns = np.diag(room // sizes).astype(float)
    inverse = np.diag(1 / np.diag(patterns))
    used = inverse @ demand
    for _ in range(steps):
        value, pattern = best_pattern(inverse.sum(axis=0), sizes, room)
        if value <= 1.001:
            break
        change = inverse @ pattern
        ratio = np.divide(used, change, out=np.full(len(used), np.inf), where=change > 1e-9)
        out = int(ratio.argmin())
        patterns[:, out] = pattern
        used = used - ratio[out] * change
        used[out] = ratio[out]
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
    return patterns, np.maximum(used, 0)


def plan_sequences(counts: dict[int, int], room: int) -> dict[int, tuple[list[int], list[int], list[int]]]:
    """Places for ``counts[size]`` pieces of every size in sequences that hold ``room``.

    For each size: the ranks at which a new stretch of places begins, the first sequence of each
    stretch, and the number of places per sequence in it.
    """
    sizes = np.array(sorted(counts))
    demand = np.array([counts[s] for s in sizes], float)
    patterns, used = solve(sizes, demand, room) if len(sizes) else (np.zeros((0, 0)), np.zeros(0))
    stretches = [(p.astype(int), int(n + 1e-6)) for p, n in zip(patterns.T, used)]
    left = demand.astype(int) - sum((p * n for p, n in stretches), np.zeros(len(sizes), int))
    while (left < 0).any():  # rounding noise took one use too many
        i = next(i for i, (p, n) in enumerate(stretches) if n and p[left < 0].any())
        stretches[i] = (stretches[i][0], stretches[i][1] - 1)
        left = left + stretches[i][0]
    open_sequences: list[list] = []
    for i in reversed(range(len(sizes))):
        for _ in range(left[i]):
            fit = min((q for q in open_sequences if q[0] >= sizes[i]), key=lambda q: q[0], default=None)
            if fit is None:
                open_sequences.append(fit := [room, np.zeros(len(sizes), int)])
            fit[0] -= sizes[i]
            fit[1][i] += 1
    places: dict = {int(s): ([], [], []) for s in sizes}
    ranks, sequence = np.zeros(len(sizes), int), 0
    for pattern, n in [*stretches, *((q[1], 1) for q in open_sequences)]:
        for i in np.flatnonzero(pattern) if n else ():
            begin, first, each = places[int(sizes[i])]
            begin.append(int(ranks[i]))
            first.append(sequence)
            each.append(int(pattern[i]))
            ranks[i] += pattern[i] * n
        sequence += n
    return places


def pack(pieces: DataFrame, size: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``size`` tokens.

    Needs ``doc_id``, ``start`` and ``length``. The pieces of a sequence lie side by side from
    offset 0 on. Equal pieces are interchangeable and each gets a place of its own.
    """
    pieces = materialize(pieces.withColumn("units", F.ceil(F.col("length") / UNIT).cast("int")))
    counts = {r["units"]: r["count"] for r in pieces.groupBy("units").count().collect()}
    places = plan_sequences(counts, size // UNIT)
    salts = max(1, sum(counts.values()) // RANKED)

    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "start"), F.lit(salts)))
    order = [c for c in salted.columns if c not in ("units", "salt")]
    ranked = salted.withColumn("rank", F.row_number().over(Window.partitionBy("units", "salt").orderBy(*order)) - 1)
    before = Window.partitionBy("units").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    sums = salted.groupBy("units", "salt").agg(F.count("*").alias("n"))
    sums = sums.select("units", "salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    @F.pandas_udf("long")
    def sequence(units: pd.Series, rank: pd.Series) -> pd.Series:
        out = np.empty(len(units), np.int64)
        for unit, own in units.groupby(units).indices.items():
            begin, first, each = (np.array(x) for x in places[int(unit)])
            at = rank.to_numpy()[own]
            stretch = np.searchsorted(begin, at, side="right") - 1
            out[own] = first[stretch] + (at - begin[stretch]) // each[stretch]
        return pd.Series(out)

    placed = ranked.join(spread(sums), ["units", "salt"]).withColumn("sequence_id", sequence("units", F.col("rank") + F.col("before")))
    ahead = Window.partitionBy("sequence_id").orderBy(F.desc("length"), *order).rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(ahead), F.lit(0))).drop("units", "salt", "rank", "before")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, size: int = 4096, end_id: int = 2) -> DataFrame:
    """Encode, cut and pack all documents; one row per piece.

    Returns ``doc_id``, ``start`` (tokens of the document before the piece), ``length``,
    ``ids_crc32`` (of the ids as little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id``
    and ``offset``. ``tokenizer`` is the path of a tokenizer file, read on the driver.

    A null or empty text is a document of one token, its end. Repeated rows are packed as often
    as they occur; a null id stays null; an empty table gives an empty result; columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    return pack(cut_documents(docs, read_tokenizer(tokenizer), size, end_id), size)
