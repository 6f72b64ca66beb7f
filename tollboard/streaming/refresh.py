"""Keeping the stored report tables current as records arrive, with Structured Streaming.

The running state is the report summary (clean rows per field, year and value) plus one count
per raw year, so the default comparison years follow every row seen, cleaned or not. It is a
stateful streaming aggregate whose size is bounded by years times distinct values. Each
micro-batch emits the whole state (complete mode) to ``foreachBatch``, which derives every
report from it and replaces the stored report tables; replaying a batch rewrites the same
tables, so the output is exactly-once. No watermark is used: a record for an old year must
still count whenever it arrives. The checkpoint folder holds the source offsets and the state,
so a restart reads only files it has not seen and never counts a file twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollboard.operators.weights import settle
from tollboard.plans.bundle import bundle_from_summary
from tollboard.plans.summary import STATE_KEYS, clean_part, raw_year_bounds, summary_with_raw_years
from tollboard.schema import DEATH_RECORD_COLUMNS, DEATH_RECORD_SCHEMA, DELIVERY_SCHEMA
from tollboard.session import materialize
from tollboard.sinks.reports import report_sink
from tollboard.sources.deliveries import parsed_records


def running_summary(records: DataFrame) -> DataFrame:
    """``field, year, label, num, n``: the summary with raw-year counts, as one aggregate."""
    return summary_with_raw_years(records)


def publish(summary: DataFrame, out_dir: str) -> None:
    """Resolve the default years from the raw-year counts and replace the stored reports.

    The summary is stored first, so what computes it runs once.
    """
    stored = materialize(settle(summary))
    bounds = raw_year_bounds(stored).first()
    if bounds is None or bounds["min_year"] is None:
        return
    lo, hi = int(bounds["min_year"]), int(bounds["max_year"])
    report_sink(bundle_from_summary(clean_part(stored), lo, hi, stored=True), f"{out_dir}/reports")


def merge_counts(*parts: DataFrame) -> DataFrame:
    """Summaries added up."""
    together = reduce(DataFrame.unionByName, parts)
    return together.groupBy(*STATE_KEYS).agg(F.sum("n").cast("bigint").alias("n"))


def stored_counts(spark: SparkSession, folder: str) -> tuple[DataFrame | None, object]:
    """The newest counts stored in ``folder``, and the load time that they reach (None at first)."""
    try:
        versions = spark.read.parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None, None
    reached = versions.agg(F.max("reached")).first()[0]
    return versions.where(F.col("reached") == F.lit(reached)).select(*STATE_KEYS, "n"), reached


def counted_history(history: DataFrame, folder: str) -> DataFrame:
    """The running summary of the whole history, reading only rows that were not counted before.

    ``folder`` keeps the counts of all rows loaded before a moment: the newest load time seen, exclusive,
    because a load that is still being written shares its time. Each call reads the rows from that moment
    on, adds them and stores the counts anew. Rows are appended with the time of their loading, so none
    turns up before that moment later; rows without a load time are counted each time.
    """
    spark = history.sparkSession
    before, reached = stored_counts(spark, folder)
    loaded = F.col("loaded_at")
    fresh = history if before is None else history.where(loaded.isNull() | (loaded >= F.timestamp_micros(F.lit(reached))))
    newest = fresh.agg(F.max(F.unix_micros("loaded_at"))).first()[0]
    settled = F.coalesce(F.unix_micros("loaded_at") < F.lit(newest).cast("bigint"), F.lit(False))
    counted = materialize(settle(summary_with_raw_years(fresh.withColumn("_settled", settled), ["_settled"])))
    parts = [counted.where("_settled").drop("_settled"), *([] if before is None else [before])]
    if newest is not None and newest != reached:
        # one file, so a stop leaves either all of it or nothing
        merge_counts(*parts).withColumn("reached", F.lit(newest)).coalesce(1).write.mode("append").parquet(folder)
    return materialize(settle(merge_counts(counted.where("NOT _settled").drop("_settled"), *parts)))


def _run(query_builder, checkpoint: str, name: str):
    q = query_builder.option("checkpointLocation", checkpoint).queryName(name).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def history_stream_refresh(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 1
) -> None:
    """Maintain the report tables while history records land as parquet files in ``landing_dir``.

    Processes every file not yet seen (one micro-batch per ``max_files_per_trigger`` files),
    rewriting ``<out_dir>/reports`` after each batch, then stops; run it again to pick up new
    files. The final tables equal a full run over all rows with the data's default years.
    """
    records = (
        spark.readStream.schema(DEATH_RECORD_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )
    state = running_summary(records.select(*DEATH_RECORD_COLUMNS))
    writer = state.writeStream.outputMode("complete").foreachBatch(lambda batch, _id: publish(batch, out_dir))
    _run(writer, f"{checkpoint_dir}/summary", "history_stream_refresh")


def stream_refresh(
    spark: SparkSession,
    history: DataFrame,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
) -> None:
    """Maintain the report tables over the history plus delivery files as they land.

    ``landing_dir`` receives parquet files of delivery rows (``file_id, file_name, provider,
    received_at, content``). Each new file is read and parsed once. Its records are added to the
    running counts and ``<out_dir>/reports`` is rewritten, so that after each batch it equals the
    appended-history run over the files seen so far. Records that cannot be loaded go to
    ``<out_dir>/quarantine`` (the rows of the quarantine job).

    Both are stored under the number of the batch: ``<out_dir>/counts/<batch>`` adds a batch to
    what the one before it stored. A batch that is repeated after a failure replaces its own
    results. Each call also counts the history rows appended since the last one; see
    :func:`counted_history`, which keeps its counts in ``<out_dir>/history``.
    """
    history_counts = counted_history(history.select(*DEATH_RECORD_COLUMNS), f"{out_dir}/history")
    deliveries = (
        spark.readStream.schema(DELIVERY_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )

    def add(batch: DataFrame, number: int) -> None:
        parsed = materialize(parsed_records(batch))
        rejected = parsed.where("reason IS NOT NULL").select("file_id", "row_number", "reason", "column_name")
        rejected.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={number}")
        loaded = parsed.where("reason IS NULL").withColumnRenamed("received_at", "loaded_at").select(*DEATH_RECORD_COLUMNS)
        counts = [running_summary(loaded)]
        if number:
            counts.append(spark.read.parquet(f"{out_dir}/counts/{number - 1}"))
        merge_counts(*counts).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/counts/{number}")
        publish(merge_counts(history_counts, spark.read.parquet(f"{out_dir}/counts/{number}")), out_dir)

    _run(deliveries.writeStream.foreachBatch(add), f"{checkpoint_dir}/deliveries", "stream_refresh")
