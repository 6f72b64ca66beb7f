"""Removal of passages that occur more than once, by a distributed merge sort of suffixes.

Every byte covered by a string of ``length`` bytes that also starts anywhere else is removed. To
find such strings without sorting a suffix for every byte, each string is represented by one
suffix: the one that starts at its anchor, the place with the smallest hash in the string's first
part. Equal strings have their anchor at the same offset, so their suffixes meet in sorted order.

1. Anchors are located with vector operations, and those whose first ``CORE`` bytes occur nowhere
   else are dropped; they cannot belong to a repeated string.
2. Each task sorts the suffixes it holds and front-codes them: an entry stores how many leading
   bytes it shares with the one before, and the rest. These runs are dealt out by key range.
3. A loser tree merges the runs of a range. It remembers how many leading bytes each entry shares
   with the last one it gave out, so known prefixes are never compared again.
4. Neighbours that share at least ``CORE`` bytes are compared in full, string by string, and the
   repeated ones are reported back to their documents.

Identical suffixes are counted before they are exchanged, so a passage that a large part of the
documents hold costs one entry. A common line with different text around it gives many suffixes that
start alike. Their strings are counted one by one instead, each under its own hash, so no task holds
them all.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollboard.llm.components import spread
from tollboard.session import materialize

#: Bytes from an anchor on that all strings represented by it share.
CORE = 64
#: Bytes hashed to choose an anchor.
GRAM = 32
#: Text handled at once, in bytes; a longer document is handled alone.
BATCH = 1 << 21
#: Entries in one sorted run, and those that one merging task is meant to read.
RUN = 32_768
PART = 65_536

#: Different suffixes with one core that a merging task compares; of more, each string is counted.
SHARED = 16_384

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
MIX = [np.uint64(x) for x in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD)]
SPREAD = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


class Hashes:
    """Hashes of any substrings of a byte array, from running sums."""

    powers = np.ones(1, np.uint64)
    inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(Hashes.powers) <= len(data):
            size = max(len(data) + 1, BATCH + BATCH // 4)
            Hashes.powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, BASE)]), dtype=np.uint64)
            Hashes.inverses = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, INVERSE)]), dtype=np.uint64)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(SPREAD[data] * Hashes.powers[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        out = (self.sums[stop] - self.sums[start]) * Hashes.inverses[start]
        out ^= out >> np.uint64(31)
        out *= MIX[0]
        return out ^ (out >> np.uint64(29))


def anchors(texts: list[bytes], length: int) -> pd.DataFrame:
    """The anchors of all strings of ``length`` bytes, by document.

    ``place`` packs the first start of the strings that an anchor represents, the anchor's
    distance from it, and the last start's. ``core`` and ``whole`` are hashes of the anchor's
    first CORE bytes and of everything its strings cover; ``head`` orders anchors by their first
    eight bytes.
    """
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(texts) + bytes(length + GRAM), np.uint8)
    total, reach = int(ends[-1]), length - CORE + 1
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    rank = words[:total] * MIX[0]
    for k in range(1, GRAM // 8):
        rank += words[8 * k : 8 * k + total] * MIX[k]
    rank ^= rank >> np.uint64(32)
    rank *= MIX[1]
    rank &= np.uint64(0xFFFFFFFF00000000)
    rank |= np.arange(total, dtype=np.uint64)
    lowest, span = rank, 1
    while 2 * span <= reach:
        lowest = np.minimum(lowest[:-span], lowest[span:])
        span *= 2
    if span < reach and len(lowest) > reach - span:
        lowest = np.minimum(lowest[: -(reach - span)], lowest[reach - span :])
    counts = np.maximum(sizes - length + 1, 0)
    doc = np.repeat(np.arange(len(texts)), counts)
    start = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(ends - sizes, counts)
    at = (lowest[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.nonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (doc[1:] != doc[:-1])]))[0] if len(at) else np.zeros(0, np.int64)
    last = np.concatenate([first[1:] - 1, [len(at) - 1]]) if len(at) else first
    hashes = Hashes(data)
    lo, hi, at, doc = start[first], start[last], at[first], doc[first]
    head = words[at].byteswap().astype(np.uint64) ^ np.uint64(1 << 63)
    begin = (ends - sizes)[doc]
    return pd.DataFrame(
        {
            "doc": doc,
            "place": ((lo - begin) << 32) | ((at - lo) << 16) | (hi - lo),
            "core": hashes.of(at, at + CORE).view(np.int64),
            "whole": (hashes.of(lo, hi + length) + ((at - lo).astype(np.uint64) << np.uint64(20)) * MIX[2]).view(np.int64),
            "head": head.view(np.int64),
        }
    )


def to_bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def find_anchors(docs: DataFrame, length: int) -> DataFrame:
    """One row per document with the arrays ``core``, ``whole``, ``head`` and ``place``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [to_bytes(t) for t in batch["text"]]
            cuts = np.cumsum([len(t) for t in texts]) // BATCH
            for cut in np.unique(cuts):
                own = np.nonzero(cuts == cut)[0]
                found = anchors([texts[i] for i in own], length)
                edge = np.searchsorted(found["doc"].to_numpy(), np.arange(1, len(own)))
                out = batch.iloc[own][["doc_id", "text_hash"]].reset_index(drop=True)
                for name in ("core", "whole", "head", "place"):
                    out[name] = np.split(found[name].to_numpy(), edge)
                yield out

    kinds = "doc_id long, text_hash long, core array<long>, whole array<long>, head array<long>, place array<long>"
    return docs.select("doc_id", "text_hash", "text").mapInPandas(run, kinds)


def shared_bytes(a: bytes, b: bytes, known: int) -> int:
    """Number of equal leading bytes, of which ``known`` are known to be equal."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[known:n], "big") ^ int.from_bytes(b[known:n], "big")
    return n - (differ.bit_length() + 7) // 8


def front_code(entries: list[tuple[bytes, bytes, int, int]]) -> bytes:
    """Pack sorted entries (suffix, bytes before it, id, number of copies)."""
    shared, tails, before = [], [], b""
    for suffix, *_ in entries:
        shared.append(shared_bytes(before, suffix, 0))
        tails.append(suffix[shared[-1] :])
        before = suffix
    numbers = np.array([shared, [len(t) for t in tails], [len(e[1]) for e in entries], [min(e[3], 2) for e in entries]], "<u2")
    ids = np.array([e[2] for e in entries], "<i8")
    return b"".join([np.uint32(len(entries)).tobytes(), numbers.tobytes(), ids.tobytes(), *tails, *(e[1] for e in entries)])


def read_run(packed: bytes) -> Iterator[tuple[int, bytes, bytes, int, int]]:
    """Entries of a front-coded run, each led by the bytes it shares with the one before."""
    n = int(np.frombuffer(packed, "<u4", 1)[0])
    shared, tails, backs, copies = np.frombuffer(packed, "<u2", 4 * n, 4).reshape(4, n).tolist()
    ids = np.frombuffer(packed, "<i8", n, 4 + 8 * n).tolist()
    at = 4 + 16 * n
    behind, suffix = at + sum(tails), b""
    for same, tail, back, one, many in zip(shared, tails, backs, ids, copies):
        suffix = suffix[:same] + packed[at : at + tail]
        yield same, suffix, packed[behind : behind + back], one, many
        at, behind = at + tail, behind + back


def merge_runs(runs: list[Iterator]) -> Iterator[tuple[int, bytes, bytes, int, int]]:
    """Merge sorted runs with a loser tree; each entry is led by the bytes it shares with the last.

    A waiting entry keeps the number of bytes it shares with the entry that beat it. Of two
    entries, the one sharing more with the last output comes first; only on a tie are bytes
    compared, and only beyond the shared ones.
    """
    n = len(runs)
    end = (-1, b"", b"", 0, 0)
    losers: list = [None] * n

    def climb(entry, run, node):
        while node:
            held = losers[node]
            if held is None:
                losers[node] = (entry, run)
                return None
            other, other_run = held
            if other[0] > entry[0]:
                losers[node] = (entry, run)
                entry, run = other, other_run
            elif other[0] == entry[0] >= 0:
                same = shared_bytes(entry[1], other[1], entry[0])
                if other[1][same : same + 1] < entry[1][same : same + 1]:
                    entry, run, other, other_run = other, other_run, entry, run
                losers[node] = ((same, *other[1:]), other_run)
            node //= 2
        return entry, run

    best = None
    for run in range(n):
        best = climb(next(runs[run], end), run, (run + n) // 2) or best
    while best and best[0][0] >= 0:
        yield best[0]
        run = best[1]
        best = climb(next(runs[run], end), run, (run + n) // 2)


def repeated_starts(entries: list[tuple[bytes, bytes, int, int]], length: int) -> pd.DataFrame:
    """For each entry, ranges of starts (counted from its first one) of strings found twice.

    Strings are compared by hash. An entry that stands for several copies repeats itself.
    """
    data = [back + suffix for suffix, back, _, _ in entries]
    sizes = np.array([len(d) for d in data])
    counts = sizes - length + 1
    owner = np.repeat(np.arange(len(data)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = (np.cumsum(sizes) - sizes)[owner] + place
    hashes = Hashes(np.frombuffer(b"".join(data), np.uint8)).of(start, start + length)
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    twice = np.array([copies > 1 for *_, copies in entries])[owner]
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    broken = ~(twice[1:] & twice[:-1] & (owner[1:] == owner[:-1]))
    first = np.flatnonzero(twice & np.concatenate([[True], broken]))
    last = np.flatnonzero(twice & np.concatenate([broken, [True]]))
    whole = np.array([e[2] for e in entries], np.int64)
    return pd.DataFrame({"whole": whole[owner[first]], "first": place[first], "last": place[last]})


def merge_part(length: int):
    """The merging task of one key range: merge its runs and report repeated strings."""

    def run(held: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"whole": [], "first": [], "last": []}, dtype="int64")]
        ready: list = []
        group: list = []
        for same, *entry in merge_runs([read_run(p) for p in held["run"]]):
            if same < CORE:
                if len(group) > 1 or group and group[0][3] > 1:
                    ready += group
                group = []
                if len(ready) * length > BATCH:
                    found.append(repeated_starts(ready, length))
                    ready = []
            group.append(entry)
        if len(group) > 1 or group and group[0][3] > 1:
            ready += group
        if ready:
            found.append(repeated_starts(ready, length))
        return pd.concat(found)

    return run


def with_keys(docs: DataFrame) -> DataFrame:
    """``doc_id`` as a long, a hash of the text, and the text: what tells documents apart."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))


def same_document(a: str, b: str) -> Column:
    return F.expr(f"{a}.doc_id <=> {b}.doc_id AND {a}.text_hash = {b}.text_hash")


def count_strings(keyed: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """``whole``, ``first`` and ``last`` of repeated strings, as ``merge_part`` reports them, found
    by counting every string that the ``wanted`` suffixes stand for."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, asked in zip(batch["text"], batch["asked"]):
                hashes = Hashes(np.frombuffer(to_bytes(text), np.uint8))
                places = np.array([x["place"] for x in asked], np.int64)
                counts = (places & 0xFFFF) + 1
                owner = np.repeat(np.arange(len(asked)), counts)
                first = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
                start = (places >> 32)[owner] + first
                whole, copies = (np.array([x[name] for x in asked], np.int64)[owner] for name in ("whole", "copies"))
                yield pd.DataFrame({"string": hashes.of(start, start + length).view(np.int64), "whole": whole, "first": first, "copies": copies})

    asked = wanted.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("whole", "copies", "place")).alias("asked"))
    texts = keyed.alias("d").join(asked.alias("w"), same_document("d", "w")).select("text", "asked")
    # rows that repeat each other ask for the same suffixes, whose copies are already counted
    strings = texts.distinct().mapInPandas(run, "string long, whole long, first long, copies long")
    twice = strings.groupBy("string").agg(F.sum("copies").alias("n")).where("n > 1").select("string")
    return strings.join(spread(twice), "string").select("whole", "first", F.col("first").alias("last"))


def repeated_ranges(docs: DataFrame, length: int = 400) -> DataFrame:
    """First and last starts of repeated strings, per document that has any.

    Returns ``doc_id``, ``text_hash`` and ``ranges``, an array of (first, last) byte positions.
    """
    keyed = with_keys(docs)
    found = materialize(find_anchors(keyed, length))
    cores = found.select(F.explode("core").alias("core")).groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core")
    each = found.select("doc_id", "text_hash", F.explode(F.arrays_zip("core", "whole", "head", "place")).alias("x")).select("doc_id", "text_hash", "x.*")
    members = materialize(each.join(spread(cores), "core"))

    wanted = members.groupBy("whole").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "text_hash", "place", "head", "core")).alias("x")
    )
    wanted = materialize(wanted.select("whole", "copies", "x.*"))
    crowded = materialize(wanted.groupBy("core").agg(F.count("*").alias("n")).where(F.col("n") > SHARED).select("core"))
    counted = None
    if not crowded.isEmpty():
        counted = count_strings(keyed, wanted.join(spread(crowded), "core"), length)
        wanted = materialize(wanted.join(spread(crowded), "core", "left_anti"))
    total = wanted.count()
    parts = max(1, -(-total // PART))
    edges = wanted.agg(F.percentile_approx("head", F.lit([i / parts for i in range(1, parts)]), 10_000)).first()[0] if parts > 1 else []
    edges = sorted(edges or [])

    def make_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list = []

        def flush() -> pd.DataFrame:
            held.sort(key=lambda e: (e[0], e[1][0]))
            cuts = np.flatnonzero(np.diff([e[0] for e in held])) + 1
            spans = list(zip([0, *cuts], [*cuts, len(held)]))
            out = pd.DataFrame({"part": [held[a][0] for a, _ in spans], "run": [front_code([e[1] for e in held[a:b]]) for a, b in spans]})
            held.clear()
            return out

        for batch in batches:
            for text, asked in zip(batch["text"], batch["asked"]):
                data = to_bytes(text)
                for x in asked:
                    place = x["place"]
                    lo, back, more = place >> 32, (place >> 16) & 0xFFFF, place & 0xFFFF
                    # a head that fills several ranges is dealt out by what follows it
                    part = bisect_left(edges, x["head"])
                    part += x["core"] % (bisect_right(edges, x["head"]) - part + 1)
                    held.append((part, (data[lo + back : lo + more + length], data[lo : lo + back], x["whole"], x["copies"])))
                if len(held) >= RUN:
                    yield flush()
        if held:
            yield flush()

    asked = wanted.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("whole", "copies", "place", "head", "core")).alias("asked"))
    runs = keyed.alias("d").join(asked.alias("w"), same_document("d", "w")).select("text", "asked").mapInPandas(make_runs, "part int, run binary")
    verdicts = runs.groupBy("part").applyInPandas(merge_part(length), "whole long, first long, last long")
    if counted is not None:
        verdicts = verdicts.union(counted)
    hits = members.select("doc_id", "text_hash", "whole", F.shiftright("place", 32).alias("lo")).join(spread(verdicts), "whole")
    spans = F.struct((F.col("lo") + F.col("first")).alias("first"), (F.col("lo") + F.col("last")).alias("last"))
    return hits.groupBy("doc_id", "text_hash").agg(F.collect_list(spans).alias("ranges"))


def cut(data: bytes, ranges, length: int) -> tuple[list[bytes], int]:
    """What is left of ``data`` without the strings that start in ``ranges``, in pieces, and the
    number of runs removed. ``ranges`` holds (first, last) starts in any order."""
    kept, at, runs = [], 0, 0
    for first, last in sorted(tuple(r) for r in ranges):
        if first > at or not runs:
            kept.append(data[at:first])
            runs += 1
        at = max(at, last + length)
    return [*kept, data[at:]], runs


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """The columns of ``docs``, the text without passages that occur more than once.

    Every byte of the UTF-8 text is removed that a string of ``length`` bytes covers which also
    starts elsewhere, in the same document or another; so of two equal passages neither stays.
    A character that loses some of its bytes goes too. ``n_chars``, if there, follows the text.

    A null text stays null and counts as empty. Rows that repeat each other repeat their whole
    text. Documents shorter than ``length`` bytes, and empty tables, come back as they are.
    """
    ranges = repeated_ranges(docs, length)

    @F.pandas_udf("string")
    def left(text: pd.Series, ranges: pd.Series) -> pd.Series:
        return pd.Series([b"".join(cut(to_bytes(t), [(r["first"], r["last"]) for r in x], length)[0]).decode("utf-8", "ignore") for t, x in zip(text, ranges)])

    joined = docs.alias("d").join(
        ranges.alias("r"),
        F.col("d.doc_id").cast("long").eqNullSafe(F.col("r.doc_id")) & (F.xxhash64(F.coalesce("d.text", F.lit(""))) == F.col("r.text_hash")),
        "left",
    )
    text = F.when(F.col("r.ranges").isNull(), F.col("d.text")).otherwise(left("d.text", F.coalesce("r.ranges", F.array())))
    out = joined.select(*[text.alias("text") if c == "text" else F.col(f"d.`{c}`") for c in docs.columns])
    return out.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"])) if "n_chars" in docs.columns else out


def digest_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """What ``remove_repeats`` does to each document: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (unbroken removed runs) and ``kept_sha256``, the hash of the bytes left."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, ranges in zip(batch["text"], batch["ranges"]):
                data = to_bytes(text)
                kept, runs = cut(data, [(r["first"], r["last"]) for r in ranges], length) if ranges is not None else ([data], 0)
                digest = hashlib.sha256()
                for piece in kept:
                    digest.update(piece)
                rows.append((len(data), len(data) - sum(map(len, kept)), runs, digest.hexdigest()))
            out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    ranges = repeated_ranges(docs, length)
    joined = with_keys(docs).alias("d").join(ranges.alias("r"), same_document("d", "r"), "left").select("d.doc_id", "text", "ranges")
    return joined.mapInPandas(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
