"""Stream sources over stored tables and an idempotent per-micro-batch sink."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from revlens.schemas import TABLE_SCHEMAS
from revlens.session import child_names, is_directory, path_exists
from revlens.sources.tables import table_path


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored table ``name`` under ``root`` read as a stream of its files.

    A table stored as a folder streams its files; a table stored as one file
    streams the parent folder filtered to that file's name. Files arrive
    oldest first; ``max_files_per_trigger`` cuts them into micro-batches.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    parent, _, base = path.rpartition("/")
    return reader.option("pathGlobFilter", base).parquet(parent)


class EpochLog:
    """A folder with one partition per micro-batch (``epoch=N``).

    Writing an epoch overwrites only its own partition, so a micro-batch that
    runs again after a failure replaces what its first attempt wrote, and the
    streaming checkpoint makes sure the next epoch is never written twice.
    """

    def __init__(self, spark: SparkSession, path: str, snapshot_every: int = 100):
        self.spark = spark
        self.path = path.rstrip("/")
        self.snapshot_every = snapshot_every

    def write(self, df: DataFrame, epoch: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/epoch={int(epoch)}")

    def writer(self, transform: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function writing ``transform(batch)`` as the batch's epoch."""

        def run(df: DataFrame, epoch: int) -> None:
            self.write(transform(df) if transform else df, epoch)

        return run

    def epochs(self, after: int = -1) -> list[int]:
        """The numbers of the epochs written so far that are greater than ``after``."""
        written = (int(name.partition("=")[2]) for name in child_names(self.spark, self.path) if name.startswith("epoch="))
        return sorted(number for number in written if number > after)

    def read(self, schema: StructType, epochs: Sequence[int] | None = None) -> DataFrame:
        """The rows of the given epochs, or of all, with an ``epoch`` column; empty without any."""
        epochs = self.epochs() if epochs is None else epochs
        shape = StructType([*schema.fields, StructField("epoch", IntegerType())])
        if not epochs:
            return self.spark.createDataFrame([], shape)
        return self.spark.read.schema(shape).option("basePath", self.path).parquet(*(f"{self.path}/epoch={n}" for n in epochs))

    def _snapshot(self) -> tuple[int, str | None]:
        """The last epoch of the newest complete snapshot, and its folder."""
        folder = f"{self.path}-snapshots"
        for name in sorted(child_names(self.spark, folder), key=lambda name: int(name.split("-")[1]), reverse=True):
            if path_exists(self.spark, f"{folder}/{name}/_SUCCESS"):
                return int(name.split("-")[1]), f"{folder}/{name}"
        return -1, None

    def latest(self, keys: Sequence[str], schema: StructType) -> DataFrame:
        """Per key, the row of the greatest epoch: the current value of an upserted table.

        After every ``snapshot_every`` epochs the result is saved beside the log, and later calls read only that
        snapshot and the epochs after it. Call it between runs of the stream, when no epoch can be written again.
        """
        through, saved = self._snapshot()
        later = self.epochs(after=through)
        rows = self.read(schema, later)
        if saved:
            rows = rows.unionByName(self.spark.read.schema(schema).parquet(saved).withColumn("epoch", F.lit(through)))
        values = [c for c in schema.fieldNames() if c not in keys]
        best = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("_v"))
        current = best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
        if len(later) < self.snapshot_every:
            return current
        folder = f"{self.path}-snapshots/through-{later[-1]}-{uuid.uuid4().hex}"
        current.write.parquet(folder)
        return self.spark.read.schema(schema).parquet(folder)

    def last_epoch(self, schema: StructType) -> DataFrame:
        """The rows of the greatest epoch only: the current value of a replaced table."""
        return self.read(schema, self.epochs()[-1:]).select(*schema.fieldNames())


def run_until_caught_up(query_writer, checkpoint: str) -> None:
    """Starts a configured ``DataStreamWriter``, processes all available input, and waits.

    The checkpoint records offsets and state, so calling this again with the
    same checkpoint resumes after the last completed micro-batch.
    """
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
