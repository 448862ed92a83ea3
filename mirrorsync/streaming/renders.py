"""Landed renders as a stream that completes the corpus.

Micro-batches only sort responses into usable renders and rejects.  What to store is decided
from all renders so far, so neither their order nor how they were cut into batches matters.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from mirrorsync.plans.sync import SyncInputs
from mirrorsync.plans.upkeep import apply_renders
from mirrorsync.sources.renders import parse_renders, render_rejects
from mirrorsync.streaming.changes import feed_stream, new_stream_folder, read_batches, write_batch_output


def ingest_landed_renders(
    spark: SparkSession, log_path: str, folder: str, max_files_per_trigger: int | None = None
) -> None:
    """Read all responses that have landed since the last run with this ``folder``.

    Usable ones go to ``folder/renders`` and the others, with a reason, to ``folder/rejects``.
    A run that was stopped goes on from its checkpoint, and a batch that runs again writes nothing twice.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_output(spark, render_rejects(batch), f"{folder}/rejects", batch_id)
        write_batch_output(spark, parse_renders(batch, with_payload=True), f"{folder}/renders", batch_id)

    stream = feed_stream(spark, log_path, max_files_per_trigger).writeStream.foreachBatch(write_batch)
    stream = stream.option("checkpointLocation", f"{folder}/_checkpoint").trigger(availableNow=True)
    stream.start().awaitTermination()


def apply_landed_renders(
    spark: SparkSession,
    log_path: str,
    inputs: SyncInputs,
    folder: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The corpus with all renders applied that have landed (see :func:`~mirrorsync.plans.upkeep.apply_renders`)."""
    folder = folder or new_stream_folder(spark, "landed-renders")
    ingest_landed_renders(spark, log_path, folder, max_files_per_trigger)
    renders = read_batches(spark, f"{folder}/renders")
    if renders is None:  # nothing has landed yet
        renders = parse_renders(spark.read.parquet(log_path).limit(0), with_payload=True)
    return apply_renders(replace(inputs, renders=renders))
