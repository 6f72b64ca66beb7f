"""Dialogues seen from each speaker in turn, for training a model to play any of them.

For every participant of a conversation the whole dialogue is rendered once: that speaker's turns
become the assistant's and are to be learned, everyone else speaks as a named user, and system
turns stay instructions. The result has one row per rendered turn, so a conversation of any
length is spread over tasks; a dialogue is the ``rendered`` text of its rows in the order of
``turn``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollboard.llm.components import spread

START, END = "<|im_start|>", "<|im_end|>"


def rotate(turns: DataFrame, speaker: str = "role", system: str = "system") -> DataFrame:
    """Render every conversation from the perspective of each of its speakers.

    Needs ``conv_id``, ``turn``, ``text`` and the column that names the speaker. Returns
    ``conv_id``, ``perspective`` (the speaker shown as assistant), ``turn``, ``role`` (assistant,
    user or system), ``name`` (of users), ``rendered``, ``learned`` (whether the turn is trained
    on) and ``mask_start`` and ``mask_end``, the code points of ``rendered`` that are: the
    assistant's words and the end mark after them; both are 0 for turns that are only read.

    A turn without a speaker belongs to a user called ``unknown``, who gets no perspective of
    their own. A conversation without any speaker but the system is rendered once, its
    perspective null. A null text is empty, a null conversation id is a conversation of its own,
    repeated turns stay repeated, and marks inside a text are broken up so that they end no
    turn. Other columns are ignored.
    """
    who = F.trim(F.col(speaker).cast("string"))
    said = turns.select("conv_id", "turn", F.when(who != "", who).alias("speaker"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    views = said.where(F.col("speaker") != system).select("conv_id", F.col("speaker").alias("perspective")).distinct()
    both = said.alias("t").join(spread(views).alias("v"), F.expr("t.conv_id <=> v.conv_id"), "left")

    role = F.when(F.col("speaker") == system, "system").when(F.col("speaker") == F.col("perspective"), "assistant").otherwise("user")
    name = F.substring(F.regexp_replace(F.coalesce("speaker", F.lit("unknown")), r"[^\p{L}\p{N}_-]+", "_"), 1, 64)
    out = both.select("t.conv_id", "perspective", "turn", role.alias("role"), name.alias("name"), F.regexp_replace("text", r"<\|(?=im_(start|end)\|>)", "< |").alias("text"))
    out = out.withColumn("name", F.when(F.col("role") == "user", F.col("name")))
    head = F.concat(F.lit(START), "role", F.coalesce(F.concat(F.lit(" name="), "name"), F.lit("")), F.lit("\n"))
    learned = F.col("role") == "assistant"
    return out.select(
        *["conv_id", "perspective", "turn", "role", "name"],
        F.concat(head, "text", F.lit(END + "\n")).alias("rendered"),
        learned.alias("learned"),
        F.when(learned, F.length(head)).otherwise(0).alias("mask_start"),
        F.when(learned, F.length(head) + F.length("text") + len(END)).otherwise(0).alias("mask_end"),
    )
