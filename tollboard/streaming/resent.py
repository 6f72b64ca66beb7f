"""Noticing, while deliveries arrive, every file that repeats an earlier one.

Each file is reduced to the hash of its text before anything is shuffled. A stateful operator keeps,
per hash, the id of the first file that had it: a few bytes for each different text ever seen, held in
the checkpoint, so a repeat is noticed however late it comes and whatever was restarted in between.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tollboard.schema import DELIVERY_SCHEMA

REPEATS = "file_id long, received_at timestamp, original_file_id long"


def name_original(key: tuple, files: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The files of one text that are not its first, each with the id of the first.

    Of files that arrive together the earliest received counts as first, then the smallest id. Only
    their ids and times are held.
    """
    if not state.exists:
        arrived = pd.concat(list(files)).sort_values(["received_at", "file_id"], ignore_index=True)
        state.update((int(arrived["file_id"][0]),))
        files = iter([arrived[1:]])
    (original,) = state.get
    for batch in files:
        if len(batch):
            yield batch[["file_id", "received_at"]].assign(original_file_id=original)


def resent_files(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 1
) -> None:
    """Append a row to ``<out_dir>/resent`` for every delivery whose text an earlier one had.

    ``landing_dir`` receives parquet files of delivery rows in the order of receipt. Processes what
    has not been seen yet, then stops; run it again to pick up new files. Output: ``file_id,
    received_at, original_file_id``. Texts are equal if every character is; names and senders do not
    matter. Deliveries without a text repeat nothing.
    """
    files = spark.readStream.schema(DELIVERY_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir)
    known = files.where("content IS NOT NULL").select("file_id", "received_at", F.sha2("content", 256).alias("text_hash"))
    repeats = known.groupBy("text_hash").applyInPandasWithState(
        name_original, REPEATS, "original long", "append", GroupStateTimeout.NoTimeout
    )
    query = (
        repeats.writeStream.format("parquet")
        .option("path", f"{out_dir}/resent")
        .option("checkpointLocation", f"{checkpoint_dir}/resent")
        .queryName("resent_files")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
