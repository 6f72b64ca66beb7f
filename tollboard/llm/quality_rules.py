"""Quality rules for documents: counts within each text, and lines that a host repeats.

Within a text, words, symbols, repeated lines and repeated three-word windows are counted. Across
documents, every normalised line is hashed and counted over the distinct documents of its host;
lines above the limits (menus, notices, signatures) are removed, and a document that consists
mostly of such lines is rejected. Copies of one text say nothing about a host's habits, so
documents count as distinct only when their smallest window hash outside the counted line differs,
which copies and near copies share.

Everything is built-in column functions. Lines are aggregated before they are shuffled, so a host
or a line that holds a large part of the rows costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollboard.llm.components import spread
from tollboard.session import materialize

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


def line_array(text: Column) -> Column:
    """The text's lines in order, as written."""
    return F.split(text, "\n")


def line_hash(line: Column) -> Column:
    """Hash of a line without regard to case and white space; null for a line without words."""
    plain = F.trim(F.regexp_replace(F.lower(line), SPACE, " "))
    return F.when(plain != "", F.xxhash64(plain))


def measure(docs: DataFrame, host: str = "source") -> DataFrame:
    """Counts within each text, one row per document, with its hashed lines for later steps.

    ``lowest`` is the smallest hash of a three-word window within a line, and that line;
    ``next_mark`` is the smallest in any other line.

    ``n_repeat_words`` counts words inside a three-word window that occurs twice or more. Windows
    are found by sorting their hashes, whose low bits carry the window's place in the text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    out = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(host).cast("string").alias("host"), text.alias("text"))
    out = out.select("*", F.array_remove(F.split("text", SPACE), "").alias("words"))
    out = out.select(
        "*",
        F.size("words").cast("long").alias("n_words"),
        F.expr("cast(pow(2, ceil(log2(size(words) + 1))) as bigint) - 1").alias("low"),
    )
    windows = F.expr(
        "CASE WHEN n_words < 3 THEN array() ELSE transform(sequence(0, cast(n_words as int) - 3),"
        " i -> (xxhash64(words[i], words[i + 1], words[i + 2]) | low) ^ i) END"
    )
    out = out.select("*", F.sort_array(windows.cast("array<bigint>")).alias("windows"))
    repeated = F.expr(
        "transform(filter(windows, (x, i) -> coalesce((x | low) = (get(windows, i - 1) | low), false)"
        " OR coalesce((x | low) = (get(windows, i + 1) | low), false)), x -> (x & low) ^ low)"
    )
    lines = F.filter(line_array(F.col("text")), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    out = out.select("*", F.sort_array(repeated).alias("places"), lines.alias("lines"))
    out = out.select("*", F.transform("lines", lambda x: F.array_remove(F.split(x, SPACE), "")).alias("line_words"))
    least = "array_min(transform(sequence(0, greatest(size(w) - 3, 0)), i -> xxhash64(w[i], get(w, i + 1), get(w, i + 2))))"
    hashed = F.transform("lines", lambda x: line_hash(x))
    out = out.select("*", hashed.alias("line"), F.expr(f"transform(line_words, w -> {least})").alias("mark"))
    out = out.select("*", F.array_sort(F.arrays_zip("mark", "line")).alias("marks"))
    covered = F.expr("aggregate(transform(places, (p, i) -> least(3L, coalesce(get(places, i + 1) - p, 3L))), 0L, (a, x) -> a + x)")
    counted = F.expr("transform(line, (x, i) -> struct(x AS line, size(line_words[i]) AS n))")
    return out.select(
        "doc_id",
        "host",
        F.xxhash64("text").alias("text_hash"),
        "n_words",
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
        F.expr("get(marks, 0)").alias("lowest"),
        F.expr("get(filter(marks, x -> x.line <> marks[0].line), 0).mark").alias("next_mark"),
        counted.alias("lines"),
    )


def frequent_lines(measured: DataFrame, min_documents: int, min_share: float) -> DataFrame:
    """``host`` and ``line`` of the lines that at least ``min_documents`` distinct documents of
    the host hold, and at least ``min_share`` of all its distinct documents."""
    rows = measured.select("host", "lowest", "next_mark", F.explode(F.array_distinct(F.col("lines.line"))).alias("line"))
    outside = F.when(F.col("line") == F.col("lowest.line"), F.col("next_mark")).otherwise(F.col("lowest.mark"))
    rows = rows.select("host", "line", outside.alias("content"))
    counts = rows.distinct().groupBy("host", "line").agg(F.count("*").alias("documents")).where(F.col("documents") >= min_documents)
    hosts = measured.select("host", "lowest.mark", "next_mark").distinct().groupBy("host").agg(F.count("*").alias("of_host"))
    both = spread(counts).alias("c").join(spread(hosts).alias("h"), F.expr("c.host <=> h.host"))
    return both.where(F.col("documents") >= min_share * F.col("of_host")).select("c.host", "line")


def judge(
    docs: DataFrame,
    host: str = "source",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_documents: int = 10,
    min_share: float = 0.005,
    max_removed_share: float = 0.5,
) -> DataFrame:
    """Apply the rules to every document; one row per input row.

    Returns ``doc_id``, the counts, ``base_failed`` (fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` percent of them in repeated windows), ``kept``, ``removed_words``,
    ``removed_lines`` (hashes of the lines to remove) and ``text_hash``. A document is kept when
    its counts pass and at most ``max_removed_share`` of its words stand in removed lines.

    A null text counts as empty and fails; a null host is a host of its own; repeated rows are
    judged alike; an empty table gives an empty result. Columns other than ``doc_id``, ``text``
    and the host column are ignored.
    """
    measured = materialize(measure(docs, host))
    lines = measured.select("doc_id", "text_hash", "host", F.explode("lines").alias("x"))
    lines = lines.select("doc_id", "text_hash", "host", F.col("x.line").alias("line"), F.col("x.n").alias("n"))
    often = spread(frequent_lines(measured, min_documents, min_share)).alias("o")
    hits = lines.alias("l").join(often, F.expr("l.host <=> o.host AND l.line = o.line"))
    # copies of a row meet here, so words are summed per copy
    copies = measured.groupBy("doc_id", "text_hash", "host").agg(F.count("*").alias("copies")).alias("k")
    hits = hits.groupBy("l.doc_id", "l.text_hash", "l.host").agg(F.sum("n").alias("words"), F.collect_set("l.line").alias("removed_lines")).alias("r")
    same = "{0}.doc_id <=> {1}.doc_id AND {0}.text_hash = {1}.text_hash AND {0}.host <=> {1}.host"
    hits = hits.join(copies, F.expr(same.format("r", "k"))).select("r.*", (F.col("words") / F.col("copies")).cast("long").alias("removed_words"))
    out = measured.drop("lines", "lowest", "next_mark").alias("m").join(hits.alias("r"), F.expr(same.format("m", "r")), "left")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    removed = F.coalesce("removed_words", F.lit(0))
    return out.select(
        "m.doc_id",
        *["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
        failed.alias("base_failed"),
        (~failed & (removed <= max_removed_share * F.col("n_words"))).alias("kept"),
        removed.alias("removed_words"),
        F.coalesce("removed_lines", F.array().cast("array<bigint>")).alias("removed_lines"),
        "m.text_hash",
        "m.host",
    )


def clean(docs: DataFrame, host: str = "source", **limits) -> DataFrame:
    """The documents that pass, without the lines that their host repeats.

    Returns the columns of ``docs``; ``n_chars``, if there, follows the new text. ``limits`` are
    those of ``judge``. Documents whose text loses no line come back unchanged.
    """
    verdicts = judge(docs, host, **limits).where("kept").select("doc_id", "text_hash", "host", "removed_lines").distinct().alias("v")
    same = (
        F.col("d.doc_id").cast("long").eqNullSafe(F.col("v.doc_id"))
        & (F.xxhash64(F.coalesce("d.text", F.lit(""))) == F.col("v.text_hash"))
        & F.col(f"d.{host}").cast("string").eqNullSafe(F.col("v.host"))
    )
    left = F.filter(line_array(F.col("d.text")), lambda x: ~F.coalesce(F.array_contains("v.removed_lines", line_hash(x)), F.lit(False)))
    text = F.when(F.size("v.removed_lines") > 0, F.array_join(left, "\n")).otherwise(F.col("d.text"))
    out = docs.alias("d").join(verdicts, same).select(*[text.alias("text") if c == "text" else F.col(f"d.`{c}`") for c in docs.columns])
    return out.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"])) if "n_chars" in docs.columns else out
