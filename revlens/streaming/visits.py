"""Visits: the events of each user of the site, split where the user paused."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from revlens.operators.joins import join_stored
from revlens.schemas import EVENTS
from revlens.session import fresh_folder
from revlens.storage import stored_briefly
from revlens.streaming.sinks import EpochLog, run_until_caught_up, stream_table

GAP = timedelta(minutes=30)
VISITS = StructType(
    [StructField("user_id", LongType()), StructField("visit_start", TimestampNTZType()), StructField("visit_end", TimestampNTZType()), StructField("events", LongType())]
)


def visits_of(events: DataFrame, gap: timedelta = GAP) -> DataFrame:
    """(user_id, visit_start, visit_end, events) from rows of ``user_id``, ``ts`` and ``event_id``.

    An event belongs to the visit of the one before it when at most ``gap`` lies between them. ``events`` counts different ids.
    Events are first put together within each day, so that one user's many events are spread over tasks, and
    then the few parts of each user are joined where they touch.
    """
    late = lambda before, at: before.isNull() | (at - before > F.lit(gap))
    of_day = Window.partitionBy("user_id", "day").orderBy("ts")
    dated = events.select("user_id", "ts", "event_id").distinct().withColumn("day", F.to_date("ts"))
    dated = dated.withColumn("new", late(F.lag("ts").over(of_day), F.col("ts"))).withColumn("part", F.count_if("new").over(of_day))
    parts = dated.groupBy("user_id", "day", "part").agg(F.min("ts").alias("start"), F.max("ts").alias("end"))
    of_user = Window.partitionBy("user_id").orderBy("start")
    parts = parts.withColumn("new", late(F.lag("end").over(of_user), F.col("start")))
    parts = parts.withColumn("visit_start", F.last(F.when(F.col("new"), F.col("start")), ignorenulls=True).over(of_user))
    named = join_stored(dated, parts.select("user_id", "day", "part", "visit_start"), ["user_id", "day", "part"])
    return named.groupBy("user_id", "visit_start").agg(F.max("ts").alias("visit_end"), F.count_distinct("event_id").alias("events")).select(*VISITS.names)


def visit_sessions(
    spark: SparkSession, root: str, gap: timedelta = GAP, output: str | None = None, checkpoint: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Group the events of each site user into visits as they arrive, late ones included.

    Each micro-batch adds its events to ``output/events`` and writes the visits of the users it names anew to ``output/visits``,
    from all their events so far: no event comes too late, and one may join two visits. The last visits written for a
    user are current. A micro-batch that runs again replaces what it wrote.
    """
    base = None if output and checkpoint else fresh_folder(spark, "visits")
    output, checkpoint = output or f"{base}/output", checkpoint or f"{base}/checkpoint"
    events, visits = EpochLog(spark, f"{output}/events"), EpochLog(spark, f"{output}/visits")

    def add(batch: DataFrame, epoch: int) -> None:
        events.write(batch.filter("user_id IS NOT NULL AND ts IS NOT NULL"), epoch)
        arrived = events.read(EVENTS, [epoch])
        with stored_briefly(arrived.select("user_id").distinct(), "visitors") as named:
            known = events.read(EVENTS, [n for n in events.epochs() if n <= epoch])
            visits.write(visits_of(known.join(named, "user_id", "left_semi"), gap), epoch)

    run_until_caught_up(stream_table(spark, root, "events", max_files_per_trigger).writeStream.foreachBatch(add), checkpoint)
    written = visits.read(VISITS)
    last = written.groupBy("user_id").agg(F.max("epoch").alias("epoch"))
    return join_stored(written, last, ["user_id", "epoch"]).select(*VISITS.names)
