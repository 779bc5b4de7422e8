"""Dialogues rendered once from the perspective of every participant.

In each rendering one speaker is the assistant, whose messages a model learns, and all others are
users with their names. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from revlens.storage import stored

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
SYSTEM = "system"
UNKNOWN = "unknown"
# Messages in one rendering at most; longer dialogues are rendered in parts.
PART_TURNS = 512


def _header(role: Column, speaker: Column) -> Column:
    name = F.when(role == SYSTEM, F.lit(SYSTEM)).when(role == speaker, F.lit("assistant")).otherwise(F.concat(F.lit("user name="), role))
    return F.concat(F.lit(OPEN), name, F.lit("\n"))


def _plain(text: Column) -> Column:
    """A text in which no marker of the format can occur."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def _numbered_parts(turns: DataFrame) -> DataFrame:
    """(chat, message, part) of long dialogues, with ``PART_TURNS`` different messages in each part but the last.

    Messages are numbered over sorted pieces of the table, so that a very long dialogue is not sorted in one task.
    """
    pieces = stored(turns.distinct().repartitionByRange("chat", "message").withColumn("piece", F.spark_partition_id()), "long-dialogues")
    earlier = Window.partitionBy("chat").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    sizes = pieces.groupBy("chat", "piece").count().withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    sizes = stored(sizes.select(F.col("chat").alias("_chat"), F.col("piece").alias("_piece"), "before"), "dialogue-pieces")
    place = F.row_number().over(Window.partitionBy("chat", "piece").orderBy("message")) - 1
    numbered = pieces.withColumn("place", place).join(sizes, F.col("chat").eqNullSafe(F.col("_chat")) & (F.col("piece") == F.col("_piece")))
    return numbered.select("chat", "message", F.floor((F.col("before") + F.col("place")) / PART_TURNS).alias("part"))


def perspectives(turns: DataFrame, chat_column: str, turn_column: str = "turn", speaker_column: str = "role", text_column: str = "text") -> DataFrame:
    """(chat, part, speaker, text, targets): each dialogue as every one of its speakers sees it.

    ``targets`` holds the (start, end) of what the model learns, in characters of ``text``: the speaker's
    messages with their end marker. Messages of ``system`` open no perspective and stay what they are. A
    dialogue is cut into parts of ``PART_TURNS`` messages, so that no part outgrows a task, and each part is rendered for
    every speaker of the whole dialogue; without any speaker it has one rendering with a null speaker and no targets.
    ``whole_dialogues`` puts the parts together again.

    Turns are ordered by number, then speaker and text, null numbers first. A repeated row is
    the same message and appears once. Null speakers are called ``unknown``, null texts are empty, markers inside
    messages are broken up by a space, and other columns are ignored.
    """
    message = F.struct(
        F.col(turn_column).alias("turn"), F.regexp_replace(_plain(F.coalesce(F.col(speaker_column), F.lit(UNKNOWN))), r"\s+", " ").alias("role"), _plain(F.col(text_column)).alias("text")
    )
    turns = turns.select(F.col(chat_column).alias("chat"), message.alias("message"))
    role = F.col("message")["role"]
    sizes = turns.groupBy("chat").agg(F.count("*").alias("size"), F.collect_set(F.when(role != SYSTEM, role)).alias("speakers"))
    long = stored(sizes.filter(F.col("size") > PART_TURNS).select(F.col("chat").alias("long_chat"), "speakers"), "long-dialogue-speakers")
    is_long = F.col("chat").eqNullSafe(F.col("long_chat"))
    parts = turns.join(long, is_long, "left_anti").withColumn("part", F.lit(0).cast("long")).unionByName(_numbered_parts(turns.join(long, is_long, "left_semi")))
    chats = parts.groupBy("chat", "part").agg(F.array_sort(F.collect_set("message")).alias("messages")).join(long, is_long, "left")
    speakers = F.coalesce("speakers", F.array_distinct(F.filter(F.col("messages")["role"], lambda role: role != SYSTEM)))
    seen = chats.withColumn("speaker", F.explode_outer(speakers))
    speaker = F.coalesce("speaker", F.lit(""))
    text = F.array_join(F.transform("messages", lambda m: F.concat(_header(m["role"], speaker), m["text"], F.lit(CLOSE))), "")
    spans = "array<struct<start:int,end:int>>"

    def step(state: Column, m: Column) -> Column:
        start = state["at"] + F.length(_header(m["role"], speaker))
        end = start + F.length(m["text"]) + len(CLOSE)
        own = F.when(m["role"] == F.col("speaker"), F.array(F.struct(start.alias("start"), end.alias("end")))).otherwise(F.array().cast(spans))
        return F.struct(end.alias("at"), F.concat(state["spans"], own).alias("spans"))

    targets = F.aggregate("messages", F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("spans")), step, lambda state: state["spans"])
    return seen.select(F.col("chat").alias(chat_column), "part", "speaker", text.alias("text"), targets.alias("targets"))


def whole_dialogues(renderings: DataFrame, chat_column: str) -> DataFrame:
    """(chat, speaker, text, targets): the parts that ``perspectives`` returns, joined in order to one text per speaker.

    Every text then holds all that was said before a message, and has to fit the memory of one task.
    """
    earlier = Window.partitionBy(chat_column, "speaker").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = renderings.withColumn("before", F.coalesce(F.sum(F.length("text")).over(earlier), F.lit(0)).cast("int"))
    moved = F.transform("targets", lambda t: F.struct((t["start"] + F.col("before")).alias("start"), (t["end"] + F.col("before")).alias("end")))
    parts = placed.groupBy(chat_column, "speaker").agg(F.array_sort(F.collect_list(F.struct("part", "text", moved.alias("targets")))).alias("parts"))
    return parts.select(chat_column, "speaker", F.array_join("parts.text", "").alias("text"), F.flatten("parts.targets").alias("targets"))
