"""Bring a stored corpus up to date with its source.

A sync takes a set of requested titles (the whole listing, title lists, or
titles nominated by the change feed), and for each one decides an outcome.
The first rule that matches wins:

1. ``not_found``       - the title is not in the listing;
2. ``failed_redirect`` - a redirect still unresolved after 10 hops;
3. ``error``           - a redirect without an edge ('redirect without edge'),
   or one leading to a missing page ('dangling redirect');
4. ``up_to_date``      - the final page's stored revid equals the listed one;
5. ``error``           - no landed render of that page revision ('missing render');
6. ``up_to_date``      - an earlier requested title (a lower one, unless the sync goes down) reached the same page;
7. ``new``             - the page is not stored;
8. ``updated``         - otherwise.

New and updated pages take the render's revid, HTML and payload (render keys
replace stored payload keys; the others stay).  Every redirect title on a
resolved chain becomes an alias of the final page, with the fragment of its
own edge; aliases are merged only when something new comes in.

Plan shape: requests are reduced to one row per distinct final page before
any lookup, so the listing, corpus and render joins see each page once even
when many redirects lead to one hot page.  Only keys and revids of the corpus
are read for the decision; the corpus HTML is touched once, in the final
rewrite, by a join with the (usually small) set of changed pages, which
adaptive execution broadcasts when it is small.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorsync.functions.aliases import (
    empty_aliases,
    has_new_alias,
    merge_alias_lists,
    normalize_aliases,
)
from mirrorsync.operators.redirects import (
    MAX_HOPS,
    redirect_closure,
    redirect_nodes,
    requested_nodes,
)
from mirrorsync.operators.sessions import updated_counters
from mirrorsync.session import broadcast_if_small, checkpoint_dir
from mirrorsync.sources.renders import parse_renders
from mirrorsync.sources.tables import save_bucketed, write_by_site

KEY = ["site", "title"]
REVISION = [*KEY, "revid"]
OUTCOME_COLUMNS = [
    "site",
    "title",
    "target",
    "outcome",
    "reason",
    "stored_revid",
    "source_revid",
]
OUTCOME_SCHEMA = (
    "site STRING, title STRING, target STRING, outcome STRING, reason STRING, "
    "stored_revid BIGINT, source_revid BIGINT"
)


@dataclass
class SyncInputs:
    """The tables a sync reads.

    ``renders`` may hold the landed renders with their fields as columns, as
    :func:`~mirrorsync.plans.writers.write_render_ingest` stores them.  A sync then
    reads three narrow columns to learn which revisions have a render;
    without them it parses every response of ``render_log``.
    """

    source_pages: DataFrame
    redirect_edges: DataFrame
    articles: DataFrame
    render_log: DataFrame | None = None
    renders: DataFrame | None = None

    def typed_renders(self) -> DataFrame:
        """The landed renders with their fields as columns."""
        if self.renders is not None:
            return self.renders
        return parse_renders(self.render_log, with_payload=True)


def with_renders(inputs: SyncInputs) -> SyncInputs:
    """``inputs`` with its render log parsed once, into a table in the checkpoint folder."""
    if inputs.renders is not None:
        return inputs
    spark = inputs.render_log.sparkSession
    path = f"{checkpoint_dir(spark)}/renders/{uuid.uuid4().hex}"
    inputs.typed_renders().write.parquet(path)
    return replace(inputs, renders=spark.read.parquet(path))


@dataclass
class SyncResult:
    """Outputs of one sync run, lazy until :func:`settled`."""

    outcomes: DataFrame  # one row per request, OUTCOME_COLUMNS and the redirect path
    targets: DataFrame  # one row per distinct final page reached
    inputs: SyncInputs

    @property
    def manifest(self) -> DataFrame:
        """Page revisions to render: site, title, revid."""
        return self.targets.where(~F.col("current")).select(
            "site", F.col("target").alias("title"), F.col("source_revid").alias("revid")
        )

    @property
    def incoming_aliases(self) -> DataFrame:
        """Aliases that the resolved redirects bring: site, title, aliases."""
        flat = self.outcomes.where(F.col("path").isNotNull()).select(
            "site", "target", F.explode("path").alias("a")
        )
        found = flat.groupBy("site", "target").agg(F.collect_set("a").alias("aliases"))
        return found.select(
            "site",
            F.col("target").alias("title"),
            normalize_aliases(F.col("aliases")).alias("aliases"),
        )


def settled(result: SyncResult) -> SyncResult:
    """``result`` with its decisions made once, for runs that write several outputs.

    Only keys and revids are checkpointed; content is still read where it is used.
    """
    checkpoint_dir(result.outcomes.sparkSession)
    return replace(
        result, targets=result.targets.checkpoint(), outcomes=result.outcomes.checkpoint()
    )


def _routes(requests: DataFrame, nodes: DataFrame, max_hops: int) -> DataFrame:
    """Each distinct request with its final page (or why there is none)."""
    req = requests.select(*KEY).distinct()
    looked = req.join(
        nodes.select(*KEY, F.lit(True).alias("_listed"), "is_redirect"), KEY, "left"
    )
    closure = redirect_closure(nodes, max_hops).select(
        *KEY,
        F.col("status").alias("_status"),
        F.col("target").alias("_target"),
        F.col("path").alias("_path"),
    )
    routed = looked.join(closure, KEY, "left")
    listed = F.col("_listed").isNotNull()
    direct = listed & ~F.col("is_redirect")
    outcome = (
        F.when(~listed, F.lit("not_found"))
        .when(direct, F.lit(None))
        .when(F.col("_status") == "failed", F.lit("failed_redirect"))
        .when(F.col("_status").isin("no_edge", "dangling"), F.lit("error"))
    )
    reason = F.when(F.col("_status") == "no_edge", F.lit("redirect without edge")).when(
        F.col("_status") == "dangling", F.lit("dangling redirect")
    )
    target = F.when(direct, F.col("title")).when(
        F.col("_status") == "resolved", F.col("_target")
    )
    return routed.select(
        *KEY,
        target.alias("target"),
        outcome.alias("_early"),
        F.when(~direct & listed, reason).alias("_early_reason"),
        F.when(F.col("_status") == "resolved", F.col("_path")).alias("path"),
    )


#: Render ids sent to every task at once; an id takes a few dozen bytes there.
FETCH_LIMIT = 1_000_000


def renders_for(inputs: SyncInputs, wanted: DataFrame) -> DataFrame:
    """The chosen render of each wanted page revision (site, title, revid).

    Which render that is, is settled on keys alone.  Its content is then fetched by
    ``fetch_id``: each task keeps the rows that it reads and was told to keep, so the HTML of other
    renders is never shuffled.  Many ids are told in ranges of ``FETCH_LIMIT`` at most, and
    each range scans only the row groups that hold it, as renders land in the order of their ids.

    Joins with the result are merged: Spark takes fields of parsed JSON for far smaller than they are, and
    would else send the content of all renders to the driver and to every task.
    """
    checkpoint_dir(wanted.sparkSession)
    keys = inputs.typed_renders().select(*REVISION, "fetched_at", "fetch_id").hint("merge")
    newest = F.max(F.struct("fetched_at", "fetch_id"))["fetch_id"]
    ids = keys.join(wanted, REVISION, "left_semi").groupBy(*REVISION).agg(newest.alias("fetch_id"))
    ids = ids.select("fetch_id").checkpoint()
    landed = inputs.renders if inputs.renders is not None else inputs.render_log
    found = None
    for low, high in _id_ranges(ids):
        inside = F.lit(True)
        if low is not None:
            inside = inside & (F.col("fetch_id") > low)
        if high is not None:
            inside = inside & (F.col("fetch_id") <= high)
        part = _with_ids(landed.where(inside), ids.where(inside))
        found = part if found is None else found.unionByName(part)
    if inputs.renders is None:
        found = parse_renders(found, with_payload=True)
    return found.dropDuplicates(["fetch_id"]).hint("merge")  # landed rows may repeat


def _with_ids(landed: DataFrame, ids: DataFrame) -> DataFrame:
    """The landed rows with these ids, which are sent out as blocks of 64 neighbours, a bit for each."""
    bit = "CAST(fetch_id & 63 AS INT)"
    blocks = ids.groupBy(F.shiftright("fetch_id", 6).alias("_block")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, {bit})")).alias("_bits")
    )
    inside = F.expr(f"shiftright(fetch_id, 6) = _block AND getbit(_bits, {bit}) = 1")
    return landed.join(F.broadcast(blocks), inside, "left_semi")


def _id_ranges(ids: DataFrame) -> list[tuple[int | None, int | None]]:
    """Ranges (above, up to) that together hold all ``ids``, and each at most about half of ``FETCH_LIMIT``."""
    count = ids.count()
    if count <= FETCH_LIMIT:
        return [(None, None)]
    parts = -(-2 * count // FETCH_LIMIT)
    shares = [i / parts for i in range(1, parts)]
    cuts = sorted({int(c) for c in ids.approxQuantile("fetch_id", shares, 0.25 / parts)})
    return list(zip([None, *cuts], [*cuts, None], strict=True))


def plan_sync(
    requests: DataFrame,
    inputs: SyncInputs,
    max_hops: int = MAX_HOPS,
    whole_listing: bool = False,
    descending: bool = False,
) -> SyncResult:
    """Outcomes and derived tables for syncing ``requests`` (site, title).

    Redirects are followed from the requests, so the cost follows their number.
    ``whole_listing`` says that they are most of the listing: all redirects are then
    resolved at once.  The results are the same.  ``descending`` says that titles are taken from
    the highest down, so of several that reach one page the highest counts as the first.
    """
    # One de-duplicated set of pages serves the request lookup, the redirect walk
    # and the revision lookup.
    pages_and_edges = inputs.source_pages, inputs.redirect_edges
    if whole_listing:
        nodes = redirect_nodes(*pages_and_edges)
    else:
        nodes = requested_nodes(requests, *pages_and_edges, max_hops)
    routes = _routes(requests, nodes, max_hops)
    pages = nodes.select(
        "site", F.col("title").alias("target"), F.col("revid").alias("source_revid")
    )
    stored = inputs.articles.select(
        "site",
        F.col("title").alias("target"),
        F.col("revid").alias("stored_revid"),
        F.lit(True).alias("is_stored"),
    )
    # Only keys: with typed renders no JSON is parsed and no HTML is read here.
    # Merged, as Spark takes parsed keys for far smaller than they are and would broadcast them.
    have_render = inputs.typed_renders().select(
        "site",
        F.col("title").alias("target"),
        F.col("revid").alias("source_revid"),
        F.lit(True).alias("has_render"),
    ).distinct().hint("merge")
    # One row per final page: lookups happen once per page, however many
    # requests (e.g. redirects to a hot page) lead to it.
    targets = (
        routes.where(F.col("target").isNotNull())
        .groupBy("site", "target")
        .agg((F.max if descending else F.min)("title").alias("first_title"))
        .join(pages, ["site", "target"], "left")
        .join(stored, ["site", "target"], "left")
        .join(have_render, ["site", "target", "source_revid"], "left")
        .select(
            "site",
            "target",
            "first_title",
            "source_revid",
            "stored_revid",
            F.coalesce("is_stored", F.lit(False)).alias("is_stored"),
            F.coalesce("has_render", F.lit(False)).alias("has_render"),
            F.coalesce(F.col("stored_revid") == F.col("source_revid"), F.lit(False)).alias(
                "current"
            ),
        )
    )
    decided = routes.join(targets, ["site", "target"], "left")
    late = (
        F.when(F.col("current"), F.lit("up_to_date"))
        .when(~F.col("has_render"), F.lit("error"))
        .when(F.col("title") != F.col("first_title"), F.lit("up_to_date"))
        .when(~F.col("is_stored"), F.lit("new"))
        .otherwise(F.lit("updated"))
    )
    outcome = F.coalesce(F.col("_early"), late)
    reason = F.when(F.col("_early").isNotNull(), F.col("_early_reason")).when(
        ~F.col("current") & ~F.col("has_render"), F.lit("missing render")
    )
    outcomes = decided.select(
        *KEY,
        "target",
        outcome.alias("outcome"),
        reason.alias("reason"),
        "stored_revid",
        "source_revid",
        "path",
    )
    return SyncResult(outcomes=outcomes, targets=targets, inputs=inputs)


def outcomes_of(result: SyncResult) -> DataFrame:
    return result.outcomes.select(*OUTCOME_COLUMNS)


def attach_renders(result: SyncResult) -> DataFrame:
    """Manifest rows with the chosen render's HTML, or has_render false."""
    checkpoint_dir(result.targets.sparkSession)
    manifest = result.manifest.checkpoint()
    chosen = renders_for(result.inputs, manifest).select(
        *KEY, "revid", F.lit(True).alias("_found"), "html"
    )
    joined = manifest.join(chosen, REVISION, "left")
    return joined.select(
        *KEY,
        "revid",
        F.coalesce("_found", F.lit(False)).alias("has_render"),
        "html",
    )


def sync_totals(result: SyncResult) -> DataFrame:
    """Outcome counts per site."""
    return result.outcomes.groupBy("site", "outcome").agg(F.count(F.lit(1)).alias("n"))


def overlay(old: Column, new: Column) -> Column:
    """Map overlay: keys of ``new`` replace those of ``old``; others stay."""
    base = F.coalesce(old, F.create_map().cast("map<string,string>"))
    add = F.coalesce(new, F.create_map().cast("map<string,string>"))
    kept = F.map_filter(base, lambda k, _v: ~F.array_contains(F.map_keys(add), k))
    return F.map_concat(kept, add)


# A key set this small is shipped to every task instead of shuffling the
# corpus against it.  Keys are (site, title) strings of at most a few hundred
# bytes, so the broadcast stays within a few tens of megabytes.
BROADCAST_KEY_LIMIT = 100_000


def _content_changes(result: SyncResult) -> DataFrame:
    """Per touched (site, title): new content (if rendered) and incoming aliases."""
    written = result.targets.where(~F.col("current") & F.col("has_render")).select(
        "site", F.col("target").alias("title"), "source_revid", "is_stored"
    )
    wanted = broadcast_if_small(
        written.select(*KEY, F.col("source_revid").alias("revid")), BROADCAST_KEY_LIMIT
    )
    content = written.join(
        renders_for(result.inputs, wanted).select(
            *KEY,
            F.col("revid").alias("source_revid"),
            F.col("html").alias("_html"),
            F.col("payload").alias("_payload"),
        ),
        ["site", "title", "source_revid"],
        "inner",
    )
    return content.join(
        result.incoming_aliases.select(*KEY, F.col("aliases").alias("_incoming")),
        KEY,
        "full_outer",
    )


def key_side(keys: DataFrame, limit: int = BROADCAST_KEY_LIMIT) -> DataFrame:
    """Distinct (site, title) keys, marked for broadcast when they are few.

    The key count is measured first, so the broadcast is only chosen for a
    key set of known, bounded size; a larger one is joined by shuffle.
    """
    return broadcast_if_small(keys.select(*KEY).distinct(), limit)


def keyed_filter(corpus: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi or anti join of ``corpus`` with a key table from :func:`key_side`."""
    return corpus.join(keys, KEY, how)


def _merged_rows(touched: DataFrame, now: Column) -> DataFrame:
    """Stored rows joined with their changes, merged; adds ``_changed``."""
    replaced = F.col("source_revid").isNotNull()
    stored_aliases = normalize_aliases(F.col("aliases"))
    incoming = F.coalesce(F.col("_incoming"), empty_aliases())
    gets_aliases = F.col("_incoming").isNotNull() & has_new_alias(stored_aliases, incoming)
    return touched.select(
        *KEY,
        F.when(replaced, F.col("source_revid")).otherwise(F.col("revid")).alias("revid"),
        F.when(replaced, F.col("_html")).otherwise(F.col("html")).alias("html"),
        F.when(gets_aliases, merge_alias_lists(stored_aliases, incoming))
        .otherwise(F.col("aliases"))
        .alias("aliases"),
        F.when(replaced, overlay(F.col("payload"), F.col("_payload")))
        .otherwise(F.col("payload"))
        .alias("payload"),
        F.when(replaced | gets_aliases, now).otherwise(F.col("stored_at")).alias("stored_at"),
        (replaced | gets_aliases).alias("_changed"),
    )


def _corpus_parts(
    result: SyncResult, stored_at: datetime | None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(untouched stored rows, merged touched rows, inserted rows)."""
    now = F.lit(stored_at) if stored_at is not None else F.current_timestamp()
    articles = result.inputs.articles
    # The changes feed a key count and three joins; materialising them once
    # in the cluster's checkpoint folder keeps the whole sync plan (render
    # parsing, redirect routing, lookups) from running once per use.
    checkpoint_dir(articles.sparkSession)
    changes = _content_changes(result).checkpoint(eager=True)
    keys = key_side(changes)
    untouched = keyed_filter(articles, keys, "left_anti")
    touched = keyed_filter(articles, keys, "left_semi").join(
        changes.drop("is_stored"), KEY, "inner"
    )
    merged = _merged_rows(touched, now)
    inserted = changes.where(F.col("source_revid").isNotNull() & ~F.col("is_stored")).select(
        *KEY,
        F.col("source_revid").alias("revid"),
        F.col("_html").alias("html"),
        F.coalesce(F.col("_incoming"), empty_aliases()).alias("aliases"),
        F.col("_payload").alias("payload"),
        now.alias("stored_at"),
    )
    return untouched, merged, inserted


def next_corpus(result: SyncResult, stored_at: datetime | None = None) -> DataFrame:
    """The corpus after the sync: replaced content, inserted pages, merged aliases.

    Returns the full articles schema (site, title, revid, html, aliases,
    payload, stored_at).  Untouched articles pass through unchanged and,
    when the touched key set is small, without a shuffle: they are filtered
    against broadcast keys, so their HTML never leaves the task that read it.
    """
    untouched, merged, inserted = _corpus_parts(result, stored_at)
    return untouched.unionByName(merged.drop("_changed")).unionByName(inserted)


def changed_articles(result: SyncResult, stored_at: datetime | None = None) -> DataFrame:
    """Only the articles rows the sync changes or inserts (a corpus delta)."""
    _untouched, merged, inserted = _corpus_parts(result, stored_at)
    return merged.where("_changed").drop("_changed").unionByName(inserted)


def overlay_delta(base: DataFrame, delta: DataFrame) -> DataFrame:
    """Corpus ``base`` with the rows of ``delta`` (the same columns) in place of its own."""
    untouched = keyed_filter(base, key_side(delta), "left_anti")
    return untouched.unionByName(delta)


def upsert_articles(result: SyncResult) -> DataFrame:
    """The next corpus as (site, title, revid, html, aliases)."""
    return next_corpus(settled(result)).select(*KEY, "revid", "html", "aliases")


def without_missing(corpus: DataFrame, result: SyncResult) -> DataFrame:
    """``corpus`` without the articles that were requested but are gone from the listing."""
    return keyed_filter(corpus, key_side(result.outcomes.where("outcome = 'not_found'")), "left_anti")


def write_sync(
    result: SyncResult,
    out: str,
    session: str | DataFrame,
    processed_at: datetime,
    outcomes_path: str | None = None,
    delete_not_found: bool = False,
    counters: DataFrame | None = None,
    corpus_table: str | None = None,
) -> dict[str, str]:
    """Write one sync run: next corpus, fetch manifest, outcomes and counters.

    ``out`` must be a new folder: nothing already there is replaced.  The
    next corpus goes to ``out/corpus`` (one folder per site).  Outcomes are appended to
    ``outcomes_path`` (default ``out/outcomes``) under ``session``: one
    session id for the run, or a table (site, title, session_id) giving each
    request's session.  Then the per-session counters are written: with ``counters``, those of an
    earlier run, only this run's sessions are counted, else all in the log.  The corpus is written before the outcomes, so committed
    progress never runs ahead of the data.

    With ``corpus_table``, the next corpus becomes a new table of this name instead, stored so that
    later syncs need not shuffle it (see :func:`~mirrorsync.sources.tables.save_bucketed`).

    With ``delete_not_found``, stored articles that were requested but are gone
    from the listing leave the corpus, and their keys go to ``out/deleted``.
    """
    paths = {
        "corpus": f"{out}/corpus",
        "manifest": f"{out}/manifest",
        "outcomes": outcomes_path or f"{out}/outcomes",
        "counters": f"{out}/counters",
    }
    result = settled(result)
    corpus = next_corpus(result, stored_at=processed_at)
    if delete_not_found:
        paths["deleted"] = f"{out}/deleted"
        gone = key_side(result.outcomes.where("outcome = 'not_found'"))
        corpus = keyed_filter(corpus, gone, "left_anti")
        deleted = keyed_filter(result.inputs.articles.select(*KEY, "revid"), gone, "left_semi")
        deleted.write.mode("errorifexists").parquet(paths["deleted"])
    if corpus_table:
        paths["corpus"] = corpus_table
        save_bucketed(corpus, corpus_table)
    else:
        write_by_site(corpus, paths["corpus"])
    result.manifest.write.mode("errorifexists").parquet(paths["manifest"])
    outcomes = outcomes_of(result)
    if isinstance(session, str):
        outcomes = outcomes.withColumn("session_id", F.lit(session))
    else:
        outcomes = outcomes.join(session.select(*KEY, "session_id"), KEY, "left")
    outcomes.select(
        "session_id", *OUTCOME_COLUMNS, F.lit(processed_at).alias("processed_at")
    ).write.mode("append").parquet(paths["outcomes"])
    spark = result.outcomes.sparkSession
    all_outcomes = spark.read.parquet(paths["outcomes"])
    counted = updated_counters(counters, all_outcomes, session)
    counted.write.mode("errorifexists").parquet(paths["counters"])
    return paths


# Request builders -----------------------------------------------------------


def listing_requests(
    source_pages: DataFrame,
    namespace: int = 0,
    start: str | None = None,
    descending: bool = False,
) -> DataFrame:
    """Every distinct title of one namespace of the listing.

    With ``start``, only titles from there on: up to it if ``descending``.
    """
    pages = source_pages.where(F.col("namespace") == namespace)
    if start is not None:
        pages = pages.where(F.col("title") <= start if descending else F.col("title") >= start)
    return pages.select(*KEY).distinct()
