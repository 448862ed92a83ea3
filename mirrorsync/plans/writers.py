"""Jobs that persist their results: corpora, reject tables, site info, HTML.

Every writer takes its output folder as an argument and writes fresh
folders below it; none writes into a folder it reads from.  Writes are whole
Spark jobs, so a failed run leaves no partial table behind a ``_SUCCESS``
marker and can simply be run again.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorsync.operators import corpus as co
from mirrorsync.operators import links as ln
from mirrorsync.operators import pages as pg
from mirrorsync.operators import sessions as ss
from mirrorsync.plans import sessions as sn
from mirrorsync.plans import sync as sy
from mirrorsync.plans import upkeep as up
from mirrorsync.sources import dump as dm
from mirrorsync.sources import renders as rn
from mirrorsync.sources import siteinfo as si
from mirrorsync.sources.tables import write_by_site


def write_delete_not_found(
    articles: DataFrame, requests: DataFrame, source_pages: DataFrame, out: str
) -> dict[str, str]:
    """Write the reduced corpus to ``out/corpus`` and the deleted keys to ``out/deleted``."""
    kept, deleted = co.delete_not_found(articles, requests, source_pages)
    paths = {"corpus": f"{out}/corpus", "deleted": f"{out}/deleted"}
    write_by_site(kept, paths["corpus"])
    deleted.write.mode("errorifexists").parquet(paths["deleted"])
    return paths


def write_render_ingest(render_log: DataFrame, out: str) -> dict[str, str]:
    """Write usable renders to ``out/renders`` and the others to ``out/rejects``."""
    paths = {"renders": f"{out}/renders", "rejects": f"{out}/rejects"}
    rn.parse_renders(render_log, with_payload=True).write.mode("errorifexists").partitionBy(
        "site"
    ).parquet(paths["renders"])
    rn.render_rejects(render_log).write.mode("errorifexists").parquet(paths["rejects"])
    return paths


def write_import_dump(doc_dump: DataFrame, out: str) -> dict[str, str]:
    """Write imported versions to ``out/versions`` and unreadable lines to ``out/rejects``.

    Design documents are skipped, not rejected.
    """
    paths = {"versions": f"{out}/versions", "rejects": f"{out}/rejects"}
    dm.import_dump(doc_dump).write.mode("errorifexists").parquet(paths["versions"])
    dm.dump_rejects(doc_dump).write.mode("errorifexists").parquet(paths["rejects"])
    return paths


def write_export_dump(articles: DataFrame, out: str) -> str:
    """Write the corpus as UTF-8 JSON lines to ``out/dump``, one folder per site."""
    path = f"{out}/dump"
    lines = dm.export_dump(articles).select("site", F.col("line").alias("value"))
    lines.write.mode("errorifexists").partitionBy("site").text(path)
    return path


def write_siteinfo(
    siteinfo_log: DataFrame, out: str, stored: DataFrame | None = None
) -> dict[str, object]:
    """Write the folded site-info table and the skipped responses.

    ``stored`` is the table that an earlier run wrote: its sections stay unless
    the log holds newer ones, so responses already applied may be archived.
    Returns the paths and the number of responses skipped because they did
    not parse or held no ``query`` object.
    """
    paths: dict[str, object] = {
        "siteinfo": f"{out}/siteinfo",
        "rejects": f"{out}/rejects",
    }
    current = si.siteinfo_refresh(siteinfo_log)
    if stored is not None:
        current = si.upsert_siteinfo(stored, current)
    current.write.mode("errorifexists").parquet(paths["siteinfo"])
    rejects = si.siteinfo_rejects(siteinfo_log)
    rejects.write.mode("errorifexists").parquet(paths["rejects"])
    spark = siteinfo_log.sparkSession
    paths["skipped"] = spark.read.parquet(str(paths["rejects"])).count()
    return paths


def write_html_export(articles: DataFrame, out: str) -> str:
    """Write the browsable HTML keyed by site and title to ``out/html``."""
    path = f"{out}/html"
    ln.write_html(ln.html_export(articles), path)
    return path


def write_repaired_corpus(
    articles: DataFrame, source_pages: DataFrame, redirect_edges: DataFrame, out: str
) -> dict[str, str]:
    """Write the repaired corpus to ``out/corpus`` and the keys of dropped articles, with the reason, to ``out/dropped``."""
    paths = {"corpus": f"{out}/corpus", "dropped": f"{out}/dropped"}
    repaired = up.repair_corpus(articles, source_pages, redirect_edges)
    write_by_site(repaired.drop("n_added", "n_removed"), paths["corpus"])
    dropped = pg.orphan_articles(articles, source_pages).withColumnRenamed("state", "reason")
    dropped.write.mode("errorifexists").parquet(paths["dropped"])
    return paths


def write_rebuilt_corpus(inputs: sy.SyncInputs, out: str) -> str:
    """Write a corpus made from the landed renders to ``out/corpus``; syncs can go on from it."""
    write_by_site(up.rebuild_corpus(inputs).drop("is_current"), f"{out}/corpus")
    return f"{out}/corpus"


def write_merged_dump(
    articles: DataFrame, doc_dump: DataFrame, out: str, stored_at: datetime | None = None
) -> dict[str, str]:
    """Write the corpus combined with a dump to ``out/corpus``.

    The versions that lost go to ``out/discarded`` and the lines that cannot be read to ``out/rejects``.
    """
    paths = {name: f"{out}/{name}" for name in ("corpus", "discarded", "rejects")}
    merged = up.merge_mirror_dump(articles, doc_dump, stored_at)
    write_by_site(merged.drop("origin", "n_versions", "line"), paths["corpus"])
    up.discarded_in_merge(merged, articles, doc_dump).write.mode("errorifexists").parquet(paths["discarded"])
    dm.dump_rejects(doc_dump).write.mode("errorifexists").parquet(paths["rejects"])
    return paths


def write_first_syncs(
    wikis: DataFrame,
    sessions: DataFrame,
    inputs: sy.SyncInputs,
    out: str,
    outcomes_path: str,
    processed_at: datetime,
    counters: DataFrame | None = None,
) -> dict[str, str]:
    """Sync the whole listing of every configured wiki, each in a new session that can be resumed.

    Outcomes are appended to the log at ``outcomes_path``, and the sessions table is written to
    ``out/sessions`` with the new sessions in it.
    """
    added = sn.new_sessions(wikis, processed_at)
    requests = sn.session_requests(added, inputs.source_pages)
    result = sy.plan_sync(requests.select("site", "title"), inputs, whole_listing=True)
    paths = sy.write_sync(result, out, requests, processed_at, outcomes_path, counters=counters)
    paths["sessions"] = f"{out}/sessions"
    sessions.unionByName(added).write.mode("errorifexists").parquet(paths["sessions"])
    return paths


def write_listing_sync(
    sessions: DataFrame,
    site: str,
    address: str,
    inputs: sy.SyncInputs,
    out: str,
    outcomes_path: str,
    processed_at: datetime,
    namespace: int = 0,
    start: str | None = None,
    descending: bool = False,
    counters: DataFrame | None = None,
) -> dict[str, str]:
    """Sync one site's listing in a new session that :func:`write_resumed_sync` can resume.

    ``start`` is the first title to sync, in the given direction.  Outcomes are
    appended to the log at ``outcomes_path`` (for ``counters``, see
    :func:`~mirrorsync.plans.sync.write_sync`), and the sessions table is written to ``out/sessions`` with the new session in it.
    """
    spark = sessions.sparkSession
    session = {
        "session_id": uuid.uuid4().hex,
        "site": site,
        "address": address,
        "descending": descending,
        "namespace": namespace,
        "mode": "listing",
        "created_at": processed_at,
        "resumed_at": None,
    }
    pages = inputs.source_pages.where(F.col("site") == site)
    requests = sy.listing_requests(pages, namespace, start, descending)
    result = sy.plan_sync(requests, inputs, whole_listing=True, descending=descending)
    paths = sy.write_sync(result, out, session["session_id"], processed_at, outcomes_path, counters=counters)
    paths["sessions"] = f"{out}/sessions"
    added = spark.createDataFrame([session], sessions.schema)
    sessions.unionByName(added).write.mode("errorifexists").parquet(paths["sessions"])
    return paths


def write_resumed_sync(
    sessions: DataFrame,
    outcomes_path: str,
    inputs: sy.SyncInputs,
    out: str,
    processed_at: datetime,
    session_id: str | None = None,
    start: str | None = None,
    descending: bool | None = None,
    counters: DataFrame | None = None,
) -> dict[str, str]:
    """Resume each site's latest listing session, or the named one, and write its results.

    ``outcomes_path`` is the outcome log that earlier runs wrote: it says where
    each session stopped, and this run's outcomes are appended to it under the
    resumed session ids, so that the next resume starts where this one ended and
    the counters cover all runs of a session.  The next corpus and
    fetch manifest are written, and the sessions table is rewritten to
    ``out/sessions`` with ``resumed_at`` set for the resumed sessions.
    ``start`` and ``descending`` override where and in which direction they go on.
    ``counters`` are those that an earlier run wrote; other sessions are then not counted again.
    """
    outcomes = sessions.sparkSession.read.parquet(outcomes_path)
    requests = ss.resume_requests(
        sessions, outcomes, inputs.source_pages, session_id, start, descending
    )
    result = sy.plan_sync(requests.select("site", "title"), inputs, whole_listing=True)
    paths = sy.write_sync(result, out, requests, processed_at, outcomes_path, counters=counters)
    resumed = ss.resumed_sessions(sessions, session_id).select(
        "session_id", F.lit(True).alias("_resumed")
    )
    updated = sessions.join(resumed, "session_id", "left").withColumn(
        "resumed_at",
        F.when(F.col("_resumed"), F.lit(processed_at)).otherwise(F.col("resumed_at")),
    )
    paths["sessions"] = f"{out}/sessions"
    updated.select(*sessions.columns).write.mode("errorifexists").parquet(paths["sessions"])
    return paths
