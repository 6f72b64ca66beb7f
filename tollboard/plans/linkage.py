"""Finding the history record that a delivered death without ids describes."""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from math import log2
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollboard.schema import DELIVERED_COLUMNS

#: What describes a death: all delivered columns but the ids.
DESCRIPTION = [c for c in DELIVERED_COLUMNS if c not in ("record_id", "crash_id")]
#: Columns that tell the deaths of one crash apart; they share all others.
PERSON = ("road_user", "gender", "age")
#: Parts of a description. Records are compared if they agree in any three, so that a true pair may
#: be damaged in two of them; three together are rare enough to keep the groups small.
PARTS = (("time",), ("lga_name",), ("year", "month"), ("age", "gender"), ("dayweek", "road_user", "speed_limit"))
#: Bits that a differing column counts against a pair: one value in 64 is recorded differently.
DIFFERENCE = 6.0


def agreement_bits(history: DataFrame) -> tuple[dict[str, float], int]:
    """For each column, how many bits of evidence an equal value is, and the number of records.

    Two random records agree in a column with the sum of its values' squared shares. Only one row
    per column reaches the driver.
    """
    pairs = ", ".join(f"'{c}', string({c})" for c in DESCRIPTION)
    values = history.select(F.expr(f"stack({len(DESCRIPTION)}, {pairs}) AS (name, value)"))
    counts = values.groupBy("name", "value").agg(F.count("*").cast("double").alias("n"))
    known = F.when(F.col("value").isNotNull(), F.col("n"))
    rows = counts.groupBy("name").agg(F.sum("n").alias("all"), F.sum(known).alias("n"), F.sum(known * known).alias("squares")).collect()
    return {r["name"]: log2(r["n"] ** 2 / r["squares"]) if r["n"] else 0.0 for r in rows}, int(max((r["all"] for r in rows), default=0))


def needed_keys(bits: dict[str, float], spare: float) -> list[tuple]:
    """The combinations of three parts that suffice to find every pair that can be accepted.

    A part that does not agree costs a pair the evidence of one of its columns at least. Where that is
    more than the ``spare`` bits that an accepted pair can lack, no combination has to do without it.
    """
    cost = {part: min(bits.get(c, 0.0) for c in part) for part in PARTS}
    keys: list[tuple] = []
    for size in (2, 1, 0):
        for lost in combinations(PARTS, size):
            if sum(cost[part] for part in lost) <= spare + 1e-6 and all(set(key) & set(lost) for key in keys):
                keys.append(tuple(part for part in PARTS if part not in lost)[:3])
    return keys


def by_place(keys: list[tuple], bits: dict[str, float]) -> dict[tuple, list[tuple]]:
    """Few parts of which every combination holds one, with the combinations that each serves."""
    places: dict[tuple, list[tuple]] = {}
    while keys:
        part = max(PARTS, key=lambda p: (sum(p in key for key in keys), sum(bits.get(c, 0.0) for c in p)))
        places[part] = [key for key in keys if part in key]
        keys = [key for key in keys if part not in key]
    return places


def short_codes() -> list[Column]:
    """The columns of DESCRIPTION as codes of 16 bits, four to a number; 0 stands for null."""
    codes = [F.when(F.col(c).isNull(), F.lit(0).cast("long")).otherwise(F.pmod(F.xxhash64(c), F.lit(65535)) + 1) for c in DESCRIPTION]
    return [reduce(add, [F.shiftleft(code, 16 * i) for i, code in enumerate(codes[k : k + 4])]).alias(f"codes{k // 4}") for k in range(0, len(codes), 4)]


def code_of(name: str, row: str = "") -> Column:
    """The code of one column of DESCRIPTION in a row of :func:`short_codes`."""
    at = DESCRIPTION.index(name)
    return F.shiftrightunsigned(F.col(f"{row}codes{at // 4}"), 16 * (at % 4)).bitwiseAND(F.lit(65535))


def hash_of(number: int, parts: tuple) -> Column:
    """A hash of the codes of some parts, null if one of their columns is."""
    codes = [code_of(c) for part in parts for c in part]
    return F.when(reduce(lambda a, b: a & b, [code > 0 for code in codes]), F.xxhash64(F.lit(number), *codes))


def link_records(history: DataFrame, delivered: DataFrame, certainty: float = 10.0) -> DataFrame:
    """``file_id``, ``row_number`` and the ``record_id`` of the history record for the same death.

    ``delivered`` holds ``file_id``, ``row_number`` and the columns of DESCRIPTION, any of which may be
    null or differ from the history. An equal value counts for a pair by its rarity, a different one
    against it, a null not at all. A pair is accepted if

    - the evidence exceeds what the best of all history records reaches by chance, by ``certainty``
      bits (most delivered deaths are new, so doubtful pairs are mostly wrong), and
    - the columns about the person speak for it by themselves, as others may have died in the crash.

    A row that fits no record, or several equally well, is left out: a death counted twice can still be
    merged later, one merged with a stranger's is lost. Copies in the history count once; a row that
    was delivered again is linked again. An empty table on either side gives an empty result.

    Only rows that agree in three parts meet. A row is sent once for each of the few parts in which all
    pairs that can be accepted must agree in turn, and compared there by the combinations with that part.
    It travels as short codes of its values: that two different ones share a code is rarer by far
    than the chance agreement which ``certainty`` allows for. Equal descriptions in the history are one
    row before they are compared, so no combination gathers copies.
    """
    bits, records = agreement_bits(history)
    least = log2(max(records, 1)) + certainty
    places = by_place(needed_keys(bits, sum(bits.values()) - least), bits)
    if not places:
        return delivered.select("file_id", "row_number", F.lit(None).cast("long").alias("record_id")).where(F.lit(False))
    codes = [f"codes{k}" for k in range((len(DESCRIPTION) + 3) // 4)]

    no_row = [F.lit(None).cast(delivered.schema[c].dataType).alias(c) for c in ("file_id", "row_number")]
    known = history.where("record_id IS NOT NULL").select("record_id", *no_row, *short_codes())
    rows = known.union(delivered.select(F.lit(None).cast("long"), "file_id", "row_number", *short_codes()))
    # the last two bits of a place tell which part it stands for
    at = [F.shiftleft(hash_of(i, (part,)), 2).bitwiseOR(F.lit(i)) for i, part in enumerate(places)]
    rows = rows.withColumn("place", F.explode(F.array_compact(F.array(*at)))).repartition("place")
    # both groupings start with the place, so the rows stay where they are
    rows = rows.groupBy("place", "file_id", "row_number", *codes).agg(F.min("record_id").alias("first_id"), F.max("record_id").alias("last_id"))
    keys = F.lit(None)
    for i, served in enumerate(places.values()):
        keys = F.when(F.col("place").bitwiseAND(F.lit(3)) == i, F.array(*[hash_of(k, key) for k, key in enumerate(served)])).otherwise(keys)
    is_known = F.col("first_id").isNotNull()
    met = rows.withColumn("key", F.explode(F.array_compact(keys))).groupBy("place", "key").agg(
        F.collect_list(F.when(~is_known, F.struct("file_id", "row_number", *codes))).alias("own"),
        F.collect_list(F.when(is_known, F.struct("first_id", "last_id", *codes))).alias("known"),
    )
    pairs = met.where((F.size("own") > 0) & (F.size("known") > 0)).select("known", F.explode("own").alias("own")).select("own", F.explode("known").alias("known"))

    def evidence(columns) -> Column:
        terms = []
        for c in columns:
            own, other = code_of(c, "own."), code_of(c, "known.")
            terms.append(F.when((own == 0) | (other == 0), 0.0).when(own == other, bits.get(c, 0.0)).otherwise(-DIFFERENCE))
        return reduce(add, terms)

    pairs = pairs.select("own.file_id", "own.row_number", "known.first_id", "known.last_id", evidence(DESCRIPTION).alias("bits"), evidence(PERSON).alias("personal"))
    accepted = pairs.where((F.col("bits") >= least) & (F.col("personal") > 0))
    best = accepted.groupBy("file_id", "row_number").agg(
        F.max(F.struct("bits", "last_id")).alias("last"), F.max(F.struct("bits", (-F.col("first_id")).alias("first_id"))).alias("first")
    )
    return best.where("last.last_id = -first.first_id").select("file_id", "row_number", F.col("last.last_id").alias("record_id"))
