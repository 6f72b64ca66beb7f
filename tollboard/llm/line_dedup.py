"""Lines that several documents share, kept in one of them only.

Texts are split into lines, and each line is reduced to the hash of its normalised form. Counting the
different documents of every hash tells which lines are shared; their positions are collected for each
document, and the text between them is put together again. Only hashes and positions are shuffled for
this, and each text once, to meet its positions. All of it runs as Spark SQL expressions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollboard.llm.components import spread
from tollboard.session import materialize

#: ASCII white space, which does not count at the ends of a line.
SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty one has a single empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def trimmed(line: Column) -> Column:
    """``line`` without ASCII white space at its ends. Trimming reads a line character by character, so
    lines that need none are left as they are."""
    padded = reduce(or_, [line.startswith(c) | line.endswith(c) for c in SPACE])
    return F.when(padded, F.btrim(line, F.lit(SPACE))).otherwise(line)


def text_hash(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def shared_lines(docs: DataFrame, min_chars: int = 10, min_documents: int = 2) -> DataFrame:
    """Positions (from 1) of the lines to drop: ``doc_id, text_hash, dropped``.

    A line counts by its key: no ASCII white space at the ends, A to Z in lower case. Keys of at least
    ``min_chars`` characters that ``min_documents`` different documents hold are dropped everywhere but
    in the document with the smallest id, which keeps all its lines.

    Keys are told apart by 128 bits of hashes. A frequent line is counted in parts, and the join deals
    its lines anew, so no task gets all of them.
    """
    lines = docs.select("doc_id", text_hash(F.col("text")).alias("text_hash"), F.posexplode(lines_of(F.col("text"))).alias("at", "line"))
    # a line has at least as many bytes as characters, so most short ones go before they are read
    lines = lines.where(F.octet_length("line") >= min_chars).select("doc_id", "text_hash", "at", trimmed(F.col("line")).alias("line"))
    lines = lines.where(F.char_length("line") >= min_chars).select("doc_id", "text_hash", "at", F.translate("line", UPPER, LOWER).alias("key"))
    lines = materialize(lines.select("doc_id", "text_hash", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")))
    holders = lines.select("h1", "h2", "doc_id").distinct().groupBy("h1", "h2")
    shared = holders.agg(F.count("*").alias("documents"), F.min("doc_id").alias("first_id")).where(F.col("documents") >= min_documents)
    found = lines.join(spread(shared), ["h1", "h2"]).where(~F.col("doc_id").eqNullSafe(F.col("first_id")))
    return found.groupBy("doc_id", "text_hash").agg(F.collect_set(F.col("at") + 1).alias("dropped"))


def drop_shared_lines(docs: DataFrame, min_chars: int = 10, min_documents: int = 2) -> DataFrame:
    """The columns of ``docs``, the text without lines that other documents hold too.

    See :func:`shared_lines` for what is dropped. Adds ``n_lines``, the lines before dropping, and
    ``n_dropped``; input columns of these names are replaced. One row per input row: a null text stays
    null and counts as one empty line, rows with the same id count as one document, and rows without
    an id as another one that comes last. An empty table gives an empty table.
    """
    drops = shared_lines(docs, min_chars, min_documents)
    joined = docs.alias("d").join(
        drops.alias("s"), F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")) & (text_hash(F.col("d.text")) == F.col("s.text_hash")), "left"
    )
    text, dropped = F.col("d.text"), F.col("s.dropped")
    # the lines are a column of their own, so that each text is split once and not for every line
    joined = joined.select("d.*", dropped.alias("_dropped"), F.when(dropped.isNotNull(), lines_of(text)).alias("_lines"))
    text, dropped = F.col("text"), F.col("_dropped")
    places = F.array_except(F.sequence(F.lit(1), F.size("_lines")), dropped)
    left = F.array_join(F.transform(places, lambda at: F.get("_lines", at - 1)), "\n")
    kept = F.when(dropped.isNull(), text).otherwise(left)
    columns = [kept.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns if c not in ("n_lines", "n_dropped")]
    breaks = F.char_length(text) - F.char_length(F.replace(text, F.lit("\n"), F.lit("")))
    return joined.select(
        *columns,
        (F.coalesce(breaks, F.lit(0)) + 1).cast("long").alias("n_lines"),
        F.coalesce(F.size(dropped), F.lit(0)).cast("long").alias("n_dropped"),
    )
