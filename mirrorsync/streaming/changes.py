"""The change feed as a stream: pending refreshes and a self-restarting sync.

Both jobs read the feed with Structured Streaming's file source, keep their
progress in a checkpoint folder, and can be stopped and started again with
the same folders: the file source replays nothing it has committed.  Each
micro-batch writes its output to a fresh attempt folder under a folder named
by its batch id, and readers take one committed attempt per batch.  A batch
that runs again after a failure between its write and the query's commit
either finds its output committed and skips it, or writes a new attempt;
nothing is ever deleted or overwritten.

A change only nominates a title; content always comes from the page's
current state.  Late and repeated changes are therefore harmless: the newest
change per page is a max over (ts, rcid), which repeated rows do not move,
and no watermark is set, so late rows are always applied.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mirrorsync.operators import changes as ch
from mirrorsync.plans import sync as sy
from mirrorsync.session import checkpoint_dir
from mirrorsync.sources.tables import write_by_site

NEWEST_FIELDS = ["ts", "rcid", "revid", "namespace", "is_minor", "is_anon", "is_bot", "is_redirect"]


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def _is_file(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def feed_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a Parquet change feed (a folder of files, or one file) as a stream.

    The schema is taken from the files' footers once.  New files dropped into
    the folder are picked up by later triggers.
    """
    schema: T.StructType = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The file source watches folders; a single file is watched through a
    # glob that matches only its own name.
    source = f"{path[:-1]}[{path[-1]}]" if _is_file(spark, path) else path
    return reader.parquet(source)


def new_stream_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for a stream's checkpoint and output on shared storage."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _newest_per_page(changes: DataFrame) -> DataFrame:
    page_changes = changes.where(
        F.col("change_type").isin(ch.PAGE_CHANGE_TYPES) & F.col("title").isNotNull()
    )
    return page_changes.groupBy("site", "title").agg(
        F.max(F.struct(*NEWEST_FIELDS)).alias("c")
    )


def _committed(spark: SparkSession, folder: str) -> bool:
    return path_exists(spark, f"{folder}/_SUCCESS")


def _batch_dir(parent: str, batch_id: int) -> str:
    return f"{parent}/batch_id={batch_id}"


def _committed_attempt(spark: SparkSession, batch_dir: str) -> str | None:
    """The first committed attempt folder of one batch, if any."""
    p, fs = _hadoop_path(spark, batch_dir)
    if not fs.exists(p):
        return None
    names = sorted(
        str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory()
    )
    for name in names:
        if name.startswith("attempt=") and _committed(spark, f"{batch_dir}/{name}"):
            return f"{batch_dir}/{name}"
    return None


def write_batch_output(spark: SparkSession, df: DataFrame, parent: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``parent`` unless they are committed already.

    Each attempt goes to its own new folder, so a replayed batch never
    removes or overwrites what an earlier attempt wrote.  Readers know a
    committed attempt by its ``_SUCCESS`` marker, so a committer that writes none is an error.
    """
    batch_dir = _batch_dir(parent, batch_id)
    if _committed_attempt(spark, batch_dir) is not None:
        return
    attempt = f"{batch_dir}/attempt=a{uuid.uuid4().hex}"
    df.write.parquet(attempt)
    if not _committed(spark, attempt):
        raise RuntimeError(
            f"no _SUCCESS marker in {attempt}; set "
            "mapreduce.fileoutputcommitter.marksuccessfuljobs to true"
        )


def committed_batches(spark: SparkSession, parent: str) -> dict[int, str]:
    """Batch id -> folder of its committed attempt, for every batch under ``parent``.

    Only folder names are listed on the driver (one entry per batch), never
    rows.
    """
    p, fs = _hadoop_path(spark, parent)
    if not fs.exists(p):
        return {}
    found: dict[int, str] = {}
    for status in fs.listStatus(p):
        name = str(status.getPath().getName())
        if status.isDirectory() and name.startswith("batch_id="):
            batch_id = int(name.split("=", 1)[1])
            attempt = _committed_attempt(spark, _batch_dir(parent, batch_id))
            if attempt is not None:
                found[batch_id] = attempt
    return found


def read_batches(spark: SparkSession, parent: str) -> DataFrame | None:
    """The committed rows of every batch under ``parent`` with a ``batch_id`` column.

    Returns None when there is nothing committed yet.
    """
    chosen = committed_batches(spark, parent)
    if not chosen:
        return None
    paths = [path for _, path in sorted(chosen.items())]
    rows = spark.read.option("basePath", parent).parquet(*paths)
    return rows.drop("attempt").withColumn("batch_id", F.col("batch_id").cast("long"))


# Pending refreshes -----------------------------------------------------------


def run_pending_refresh(
    spark: SparkSession,
    feed_path: str,
    folder: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process all feed files available now into ``folder``; returns when done.

    State is the newest change per page, kept by Spark's streaming
    aggregation (one state row per page, not per change).  Each micro-batch
    writes the pages it moved under ``folder/updates/batch_id=N``.
    """
    stream = feed_stream(spark, feed_path, max_files_per_trigger)
    newest = _newest_per_page(stream)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_output(spark, batch, f"{folder}/updates", batch_id)

    query = (
        newest.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{folder}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def pending_from_updates(
    spark: SparkSession, folder: str, articles: DataFrame, namespace: int = 0
) -> DataFrame:
    """Pending titles: newest change qualifies and its revid is not stored yet."""
    updates = read_batches(spark, f"{folder}/updates")
    if updates is None:
        return spark.createDataFrame([], "site STRING, title STRING, rcid BIGINT, ts TIMESTAMP")
    newest = updates.groupBy("site", "title").agg(F.max("c").alias("c"))
    flat = newest.select("site", "title", *[F.col("c")[f].alias(f) for f in NEWEST_FIELDS])
    unseen = ch.unseen_changes(ch.filter_changes(flat, namespace), articles)
    return unseen.select("site", "title", "rcid", "ts")


def pending_refresh(
    spark: SparkSession,
    feed_path: str,
    articles: DataFrame,
    folder: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the pending-refresh stream to the end of the feed and return its result."""
    folder = folder or new_stream_folder(spark, "pending-refresh")
    run_pending_refresh(spark, feed_path, folder, max_files_per_trigger)
    return pending_from_updates(spark, folder, articles)


# Streaming sync --------------------------------------------------------------


def _latest(spark: SparkSession, parent: str) -> DataFrame | None:
    """The rows of the newest committed output under ``parent``, if any."""
    chosen = committed_batches(spark, parent)
    return spark.read.parquet(chosen[max(chosen)]) if chosen else None


def current_corpus(spark: SparkSession, base: DataFrame, folder: str) -> DataFrame:
    """The corpus as the feed read so far leaves it: ``base`` with the changed articles in ``folder``."""
    delta = _latest(spark, f"{folder}/deltas")
    return base if delta is None else sy.overlay_delta(base, delta)


def write_current_corpus(spark: SparkSession, base: DataFrame, folder: str, out: str) -> None:
    """Write :func:`current_corpus` to the new folder ``out``, to be the ``base`` of later runs.

    Every run syncs all pages that the feed has nominated since ``base``, so doing
    this now and then keeps runs short.
    """
    write_by_site(current_corpus(spark, base, folder), out)


def run_change_stream_sync(
    spark: SparkSession,
    feed_path: str,
    inputs: sy.SyncInputs,
    folder: str,
    namespace: int = 0,
    max_files_per_trigger: int | None = None,
) -> None:
    """Bring the corpus up to date with all of the feed that has landed.

    Micro-batches only record the newest change of each page they touch.  What to
    refresh is then decided from the newest changes of all batches so far, against
    ``inputs.articles``: a page that an earlier batch nominated is withdrawn if its
    newest change turned out to be a minor one, and results never depend on how the
    feed was cut.  Only keys and revids are read to decide.

    The changed articles are written under ``folder/deltas``, then the outcomes under
    ``folder/outcomes``, both named by the last batch they cover.  A run that failed
    in between goes on where it stopped, and one without new changes does nothing.
    """
    run_pending_refresh(spark, feed_path, folder, max_files_per_trigger)
    last = max(committed_batches(spark, f"{folder}/updates"), default=None)
    if last is None or _committed_attempt(spark, _batch_dir(f"{folder}/outcomes", last)):
        return
    requests = pending_from_updates(spark, folder, inputs.articles, namespace)
    result = sy.settled(sy.plan_sync(requests.select("site", "title"), sy.with_renders(inputs)))
    write_batch_output(spark, sy.changed_articles(result), f"{folder}/deltas", last)
    write_batch_output(spark, sy.outcomes_of(result), f"{folder}/outcomes", last)


def stream_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Outcomes of a streaming sync: one row for each page that the feed asks to refresh."""
    rows = _latest(spark, f"{folder}/outcomes")
    return spark.createDataFrame([], sy.OUTCOME_SCHEMA) if rows is None else rows


def change_stream_sync(
    spark: SparkSession,
    feed_path: str,
    inputs: sy.SyncInputs,
    folder: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the streaming sync to the end of the feed and return its outcomes."""
    folder = folder or new_stream_folder(spark, "change-stream-sync")
    run_change_stream_sync(
        spark, feed_path, inputs, folder, max_files_per_trigger=max_files_per_trigger
    )
    return stream_outcomes(spark, folder)
