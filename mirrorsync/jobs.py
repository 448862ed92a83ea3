"""Named jobs over a folder of input tables.

Each job takes a SparkSession and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame; nothing is collected
to the driver.  Most jobs are lazy.  Jobs that walk redirects or rewrite the
corpus run their checkpointed steps (the walk's rounds, the changed rows and
their key count) while the DataFrame is built, and the stream jobs run their
stream to the end of the feed.  The jobs fix the parameters a routine run uses
(namespace 0, the standard look-back windows) and otherwise delegate to the
operators, so the same logic is available with other parameters by calling
the operators directly.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorsync.operators import changes as ch
from mirrorsync.operators import conflicts as cf
from mirrorsync.operators import corpus as co
from mirrorsync.operators import edition as ed
from mirrorsync.operators import links as ln
from mirrorsync.operators import pages as pg
from mirrorsync.operators import rank as rk
from mirrorsync.operators import redirects as rd
from mirrorsync.operators import search as se
from mirrorsync.operators import sessions as ss
from mirrorsync.operators import topics as tp
from mirrorsync.plans import renders as rr
from mirrorsync.plans import sessions as sn
from mirrorsync.plans import sync as sy
from mirrorsync.plans import upkeep as up
from mirrorsync.sources import dump as dm
from mirrorsync.sources import renders as rn
from mirrorsync.sources import siteinfo as si
from mirrorsync.sources import sites as st
from mirrorsync.sources import titles as tt
from mirrorsync.sources.tables import Tables
from mirrorsync.streaming import changes as sc
from mirrorsync.streaming import renders as sr

# Parameters of the routine runs.
SCAN_START = "M"
SCAN_SINCE = "2024030112"
LOOKBACK_NOW = datetime(2024, 3, 31, tzinfo=timezone.utc)
LOOKBACK_DAYS = 7
INCREMENTAL_CUTOFF = datetime(2024, 3, 1, tzinfo=timezone.utc)
TOP_EDITED = 20


def _t(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)


# Redirects -------------------------------------------------------------------


def broken_redirects(spark: SparkSession, base: str) -> DataFrame:
    """Listed redirects that cannot be resolved, with the cause and the missing title."""
    t = _t(spark, base)
    return rd.broken_redirects(t.source_pages, t.redirect_edges)


def redirect_chain_depths(spark: SparkSession, base: str) -> DataFrame:
    """Per site, how many resolved redirects need each number of hops."""
    t = _t(spark, base)
    return rd.redirect_chain_depths(t.source_pages, t.redirect_edges)


def redirect_groups(spark: SparkSession, base: str) -> DataFrame:
    """Each page reached by redirects: how many resolve to it and the longest chain."""
    t = _t(spark, base)
    return rd.redirect_groups(t.source_pages, t.redirect_edges)


def redirect_targets(spark: SparkSession, base: str) -> DataFrame:
    """Each listed redirect with its one-hop target and fragment."""
    t = _t(spark, base)
    return rd.redirect_targets(t.source_pages, t.redirect_edges)


def resolve_redirects(spark: SparkSession, base: str) -> DataFrame:
    """Every listed redirect followed to its final page, with hop count and status."""
    t = _t(spark, base)
    return rd.resolve_redirects(t.source_pages, t.redirect_edges)


def collect_aliases(spark: SparkSession, base: str) -> DataFrame:
    """Per final page, the redirect titles leading to it, each with its own fragment."""
    t = _t(spark, base)
    return rd.collect_aliases(t.source_pages, t.redirect_edges)


# Listing and corpus ----------------------------------------------------------


def scan_pages(spark: SparkSession, base: str) -> DataFrame:
    """Namespace-0 listing pages from the routine start title on, redirects included."""
    t = _t(spark, base)
    return pg.scan_pages(t.source_pages, namespace=0, start=SCAN_START).select(
        "site", "title", "page_id", "revid", "is_redirect"
    )


def lookup_pages(spark: SparkSession, base: str) -> DataFrame:
    """Existence, redirect flag and revision for each distinct requested title."""
    t = _t(spark, base)
    return pg.lookup_pages(tt.requested_titles(t.title_requests), t.source_pages)


def diff_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Each listed article page classified new, current or stale against the corpus."""
    t = _t(spark, base)
    return pg.diff_revisions(t.source_pages, t.articles)


def namespace_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Per site and namespace: listed pages, redirects and stored coverage."""
    t = _t(spark, base)
    return pg.namespace_inventory(t.source_pages, t.articles)


def freshness_lag(spark: SparkSession, base: str) -> DataFrame:
    """Per site, how far stored copies lag behind the listed revisions."""
    t = _t(spark, base)
    return pg.freshness_lag(t.source_pages, t.articles)


def title_case_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Listed titles that collide when case is ignored."""
    return pg.title_case_collisions(_t(spark, base).source_pages)


def orphan_articles(spark: SparkSession, base: str) -> DataFrame:
    """Stored articles whose page is gone from the listing or became a redirect."""
    t = _t(spark, base)
    return pg.orphan_articles(t.articles, t.source_pages)


def scan_articles(spark: SparkSession, base: str) -> DataFrame:
    """Stored articles whose titles appear in the title lists."""
    t = _t(spark, base)
    found = co.scan_articles(t.articles, tt.requested_titles(t.title_requests))
    return found.select("site", "title", "revid", "html", "aliases")


def delete_not_found(spark: SparkSession, base: str) -> DataFrame:
    """The corpus after deleting requested titles that no longer exist at the source."""
    t = _t(spark, base)
    kept, _deleted = co.delete_not_found(
        t.articles, tt.requested_titles(t.title_requests), t.source_pages
    )
    return kept.select("site", "title", "revid")


def merge_aliases(spark: SparkSession, base: str) -> DataFrame:
    """Stored alias lists after merging in the aliases resolved redirects bring."""
    t = _t(spark, base)
    return co.merge_aliases(t.articles, t.source_pages, t.redirect_edges)


def prune_aliases(spark: SparkSession, base: str) -> DataFrame:
    """Stored alias lists without bare aliases shadowed by a fragment alias."""
    return co.prune_aliases(_t(spark, base).articles)


def alias_index(spark: SparkSession, base: str) -> DataFrame:
    """Lookup from each alias title and fragment to the articles holding it."""
    return co.alias_index(_t(spark, base).articles)


def alias_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Alias titles claimed by more than one stored article."""
    return co.alias_collisions(_t(spark, base).articles)


def alias_drift(spark: SparkSession, base: str) -> DataFrame:
    """Stored aliases whose title no longer leads to the article holding them."""
    t = _t(spark, base)
    return co.alias_drift(t.articles, t.source_pages, t.redirect_edges)


def corpus_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per site: stored articles, HTML bytes, aliases and highest revision."""
    return co.corpus_summary(_t(spark, base).articles)


# Links -----------------------------------------------------------------------


def article_links(spark: SparkSession, base: str) -> DataFrame:
    """The wiki links of every stored article as an edge table with counts."""
    return ln.article_links(_t(spark, base).articles)


def red_links(spark: SparkSession, base: str) -> DataFrame:
    """Link targets in stored articles that are not in the listing."""
    t = _t(spark, base)
    return ln.red_links(t.articles, t.source_pages)


def inbound_link_counts(spark: SparkSession, base: str) -> DataFrame:
    """Links received per page, with links to redirects credited to their target."""
    t = _t(spark, base)
    return ln.inbound_link_counts(t.articles, t.source_pages, t.redirect_edges)


def html_export(spark: SparkSession, base: str) -> DataFrame:
    """Browsable HTML of every stored article with wiki links made bare titles."""
    return ln.html_export(_t(spark, base).articles)


def html_view(spark: SparkSession, base: str) -> DataFrame:
    """The corpus exposed by title through the default link rewrite, as a view."""
    return ln.html_view(_t(spark, base).articles, name="html", force=True)


# Change feed -----------------------------------------------------------------


def scan_changes(spark: SparkSession, base: str) -> DataFrame:
    """Distinct feed changes at or after the routine partial wiki timestamp."""
    feed = ch.scan_changes(_t(spark, base).recent_changes, since=SCAN_SINCE)
    return feed.select("rcid", "site", "ts", "title", "revid", "change_type")


def latest_changes(spark: SparkSession, base: str) -> DataFrame:
    """Each page's newest edit or creation in the change feed."""
    latest = ch.latest_changes(_t(spark, base).recent_changes)
    return latest.select("site", "title", "rcid", "ts", "revid", "change_type", "is_minor")


def filter_changes(spark: SparkSession, base: str) -> DataFrame:
    """Newest page changes that warrant a refresh."""
    kept = ch.filter_changes(ch.latest_changes(_t(spark, base).recent_changes))
    return kept.select("site", "title", "rcid", "ts", "revid")


def unseen_changes(spark: SparkSession, base: str) -> DataFrame:
    """Qualifying newest changes whose revision is not stored yet."""
    t = _t(spark, base)
    unseen = ch.nominated_titles(t.recent_changes, t.articles)
    return unseen.select("site", "title", "revid", "stored_revid")


def changed_titles_since(spark: SparkSession, base: str) -> DataFrame:
    """Titles to refresh from a seven-day look-back before the routine time."""
    t = _t(spark, base)
    window = ch.scan_changes(
        t.recent_changes, recent_days=LOOKBACK_DAYS, now=LOOKBACK_NOW
    )
    return ch.nominated_titles(window, t.articles).select("site", "title", "ts", "revid")


def change_replays(spark: SparkSession, base: str) -> DataFrame:
    """Change ids delivered more than once, and whether their copies agree."""
    return ch.change_replays(_t(spark, base).recent_changes)


def late_changes(spark: SparkSession, base: str) -> DataFrame:
    """Changes that arrived after a later-timestamped change of the same site."""
    return ch.late_changes(_t(spark, base).recent_changes)


def daily_change_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per site, day and change type: changes, pages touched and flag counts."""
    return ch.daily_change_activity(_t(spark, base).recent_changes)


def most_edited_pages(spark: SparkSession, base: str) -> DataFrame:
    """Each site's most frequently edited pages, ranked."""
    return ch.most_edited_pages(_t(spark, base).recent_changes, top=TOP_EDITED)


def approx_daily_changed_titles(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct pages changed per site and day."""
    return ch.approx_daily_changed_titles(_t(spark, base).recent_changes)


def pending_refresh_stream(
    spark: SparkSession, base: str, folder: str | None = None
) -> DataFrame:
    """Titles awaiting refresh, maintained by a stream over the change feed.

    With the ``folder`` of an earlier run, only new feed files are read.
    """
    t = _t(spark, base)
    return sc.pending_refresh(spark, t.path("recent_changes"), t.articles, folder)


# Renders, dumps, site info, sites -----------------------------------------------


def render_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Usable landed render responses as a typed render table."""
    return rn.render_ingest(_t(spark, base).render_log)


def render_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Landed render responses that cannot be used, with the reason."""
    return rn.render_rejects(_t(spark, base).render_log)


def latest_renders(spark: SparkSession, base: str) -> DataFrame:
    """One landed render per page revision: the latest fetch."""
    chosen = rn.latest_renders(rn.parse_renders(_t(spark, base).render_log))
    return chosen.select("site", "title", "revid", "fetch_id", "html")


def render_revision_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Landed renders whose revision is not the page's listed one."""
    t = _t(spark, base)
    return rr.render_revision_mismatch(t.render_log, t.source_pages)


def render_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per site, how far landed renders cover the listed article pages."""
    t = _t(spark, base)
    return rr.render_coverage(t.render_log, t.source_pages)


def approx_html_size_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quantiles of rendered page size per site."""
    return rr.approx_html_size_quantiles(_t(spark, base).render_log)


def import_dump(spark: SparkSession, base: str) -> DataFrame:
    """A JSON-lines corpus dump as typed article versions."""
    return dm.import_dump(_t(spark, base).doc_dump)


def dump_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Dump lines that cannot be imported."""
    return dm.dump_rejects(_t(spark, base).doc_dump)


def read_siteinfo(spark: SparkSession, base: str) -> DataFrame:
    """Landed site-info responses as section maps, without the user section."""
    return si.read_siteinfo(_t(spark, base).siteinfo_log)


def normalize_server_urls(spark: SparkSession, base: str) -> DataFrame:
    """An absolute server URL for each landed site-info response."""
    return si.normalize_server_urls(_t(spark, base).siteinfo_log)


def siteinfo_refresh(spark: SparkSession, base: str) -> DataFrame:
    """One current site-info record per site with a normalised server URL."""
    return si.siteinfo_refresh(_t(spark, base).siteinfo_log)


def siteinfo_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Landed site-info responses that cannot be used, with the reason."""
    return si.siteinfo_rejects(_t(spark, base).siteinfo_log)


def merge_siteinfo(spark: SparkSession, base: str) -> DataFrame:
    """Each site's merged site info, and what its newest response changed."""
    return si.merge_siteinfo(_t(spark, base).siteinfo_log)


def siteinfo_history(spark: SparkSession, base: str) -> DataFrame:
    """Per site and section: fetches holding it, value changes and last fetch."""
    return si.siteinfo_history(_t(spark, base).siteinfo_log)


def normalize_sites(spark: SparkSession, base: str) -> DataFrame:
    """Scheme, host and corpus name for each configured wiki address."""
    return st.normalize_sites(_t(spark, base).wikis)


# Title lists -------------------------------------------------------------------


def read_titles(spark: SparkSession, base: str) -> DataFrame:
    """Title list lines as clean requested titles, without blank lines."""
    return tt.read_titles(_t(spark, base).title_requests)


def dedupe_titles(spark: SparkSession, base: str) -> DataFrame:
    """One request per site and title from the title lists."""
    return tt.dedupe_titles(_t(spark, base).title_requests)


# Replicas ----------------------------------------------------------------------


def union_replicas(spark: SparkSession, base: str) -> DataFrame:
    """Replica copies combined into one row per distinct version."""
    versions = cf.union_replicas(_t(spark, base).article_versions)
    return versions.select(
        "site", "title", "version_id", "replica_rank", "revid", "html", "n_replicas"
    )


def find_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Titles held in more than one version across replicas."""
    return cf.find_conflicts(_t(spark, base).article_versions)


def rank_versions(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct version marked keep (the winner) or discard."""
    return cf.rank_versions(_t(spark, base).article_versions)


def discarded_versions(spark: SparkSession, base: str) -> DataFrame:
    """The versions a reconciliation drops, with the winner of their title."""
    return cf.discarded_versions(_t(spark, base).article_versions)


def union_conflict_aliases(spark: SparkSession, base: str) -> DataFrame:
    """The alias union of every conflicted title."""
    return cf.union_conflict_aliases(_t(spark, base).article_versions)


def conflict_report(spark: SparkSession, base: str) -> DataFrame:
    """Per conflicted title: extra versions and revisions, and aliases gained."""
    return cf.conflict_report(_t(spark, base).article_versions)


def reconcile_replicas(spark: SparkSession, base: str) -> DataFrame:
    """One clean version per title: the winner's content and all aliases."""
    return cf.reconcile_replicas(_t(spark, base).article_versions)


def reconcile_from_start(spark: SparkSession, base: str) -> DataFrame:
    """An interrupted reconciliation continued from the routine start title; earlier titles stay as they are."""
    clean = cf.reconcile_from_start(_t(spark, base).article_versions, SCAN_START)
    return clean.select("site", "title", "version_id", "revid", "html", "aliases")


# Sessions ----------------------------------------------------------------------


def session_counters(spark: SparkSession, base: str) -> DataFrame:
    """The six sync outcome counts per session, across resumes."""
    return ss.session_counters(_t(spark, base).sync_outcomes)


def session_progress(spark: SparkSession, base: str) -> DataFrame:
    """One progress record per sync session."""
    t = _t(spark, base)
    return ss.session_progress(t.sync_sessions, t.sync_outcomes)


def current_session(spark: SparkSession, base: str) -> DataFrame:
    """The most recently started sync session across all sites."""
    return ss.current_session(_t(spark, base).sync_sessions)


def resume_scan(spark: SparkSession, base: str) -> DataFrame:
    """Listing pages left for the current session from its last committed title."""
    t = _t(spark, base)
    return ss.resume_scan(t.sync_sessions, t.sync_outcomes, t.source_pages)


def sync_throughput(spark: SparkSession, base: str) -> DataFrame:
    """Per sync session: pages processed, time span, pace and error share."""
    return ss.sync_throughput(_t(spark, base).sync_outcomes)


def dedupe_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Distinct outcome rows, with how many copies replays wrote."""
    return ss.dedupe_outcomes(_t(spark, base).sync_outcomes)


# Publishing --------------------------------------------------------------------


def export_dump(spark: SparkSession, base: str) -> DataFrame:
    """The stored corpus as JSON lines that another mirror can import."""
    return dm.export_dump(_t(spark, base).articles)


def article_rank(spark: SparkSession, base: str) -> DataFrame:
    """Each stored article's rank by the links among the articles of its site."""
    t = _t(spark, base)
    return rk.article_rank(t.articles, t.source_pages, t.redirect_edges)


def offline_edition(spark: SparkSession, base: str) -> DataFrame:
    """Every article's HTML with links to stored articles, or else to the source wiki."""
    t = _t(spark, base)
    return ed.offline_edition(t.articles, si.siteinfo_refresh(t.siteinfo_log))


def search_index(spark: SparkSession, base: str) -> DataFrame:
    """Which stored articles hold each word in their text, title or aliases."""
    return se.search_index(_t(spark, base).articles)


def topic_manifest(spark: SparkSession, base: str) -> DataFrame:
    """The pages that links lead to from the listed titles, how far away, and which to fetch."""
    t = _t(spark, base)
    return tp.topic_manifest(tt.requested_titles(t.title_requests), t.articles, t.source_pages, t.redirect_edges)


# Upkeep ------------------------------------------------------------------------


def repair_corpus(spark: SparkSession, base: str) -> DataFrame:
    """The articles that the source still has, with their aliases brought up to date."""
    t = _t(spark, base)
    repaired = up.repair_corpus(t.articles, t.source_pages, t.redirect_edges)
    return repaired.select("site", "title", "revid", "aliases", "n_added", "n_removed")


def rebuild_corpus(spark: SparkSession, base: str) -> DataFrame:
    """A lost corpus, made again from the landed renders and the redirects."""
    rebuilt = up.rebuild_corpus(_inputs(_t(spark, base)))
    return rebuilt.select("site", "title", "revid", "html", "aliases", "is_current")


def merge_mirror_dump(spark: SparkSession, base: str) -> DataFrame:
    """The stored corpus combined with another mirror's dump."""
    t = _t(spark, base)
    merged = up.merge_mirror_dump(t.articles, t.doc_dump)
    return merged.select("site", "title", "revid", "html", "aliases", "origin", "n_versions")


def apply_landed_renders(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """The corpus completed by renders as they land.

    With the ``folder`` of an earlier run, only new responses are read.
    """
    t = _t(spark, base)
    corpus = sr.apply_landed_renders(spark, t.path("render_log"), _inputs(t), folder)
    return corpus.select("site", "title", "revid", "html", "applied")


# Syncs -------------------------------------------------------------------------


def _inputs(t: Tables) -> sy.SyncInputs:
    return sy.SyncInputs(
        source_pages=t.source_pages,
        redirect_edges=t.redirect_edges,
        articles=t.articles,
        render_log=t.render_log,
    )


def _full(spark: SparkSession, base: str) -> sy.SyncResult:
    t = _t(spark, base)
    return sy.plan_sync(sy.listing_requests(t.source_pages), _inputs(t), whole_listing=True)


def full_sync(spark: SparkSession, base: str) -> DataFrame:
    """One outcome per listed namespace-0 page for a sync of the whole listing."""
    return sy.outcomes_of(_full(spark, base))


def fetch_manifest(spark: SparkSession, base: str) -> DataFrame:
    """The page revisions a full sync must render."""
    return _full(spark, base).manifest


def attach_renders(spark: SparkSession, base: str) -> DataFrame:
    """Content for each fetch-manifest revision, flagging those with no render."""
    return sy.attach_renders(_full(spark, base))


def sync_totals(spark: SparkSession, base: str) -> DataFrame:
    """Full-sync outcome counts per site."""
    return sy.sync_totals(_full(spark, base))


def upsert_articles(spark: SparkSession, base: str) -> DataFrame:
    """The corpus after a full sync: replaced content, new pages, merged aliases."""
    return sy.upsert_articles(_full(spark, base))


def title_list_sync(spark: SparkSession, base: str) -> DataFrame:
    """One outcome per distinct title of the title lists."""
    t = _t(spark, base)
    requests = tt.requested_titles(t.title_requests)
    return sy.outcomes_of(sy.plan_sync(requests, _inputs(t)))


def incremental_sync(spark: SparkSession, base: str) -> DataFrame:
    """Outcomes for the pages the change feed nominates since the routine cut-off."""
    t = _t(spark, base)
    feed = t.recent_changes.where(F.col("ts") >= F.lit(INCREMENTAL_CUTOFF))
    requests = ch.nominated_titles(feed, t.articles).select("site", "title")
    return sy.outcomes_of(sy.plan_sync(requests, _inputs(t)))


def resumed_sync(spark: SparkSession, base: str) -> DataFrame:
    """Outcomes for the pages left in each site's latest listing session."""
    t = _t(spark, base)
    requests = ss.resume_requests(t.sync_sessions, t.sync_outcomes, t.source_pages)
    outcomes = sy.outcomes_of(sy.plan_sync(requests, _inputs(t)))
    session = requests.select("site", "title", "session_id")
    return outcomes.join(session, ["site", "title"], "left")


def change_stream_sync(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Outcomes of applying the change feed to the corpus as a restartable stream.

    With the ``folder`` of an earlier run, only new feed files are read.
    """
    t = _t(spark, base)
    return sc.change_stream_sync(spark, t.path("recent_changes"), _inputs(t), folder)


def delete_missing_sync(spark: SparkSession, base: str) -> DataFrame:
    """The corpus after syncing the listed titles and deleting those that the source no longer has."""
    t = _t(spark, base)
    result = sy.settled(sy.plan_sync(tt.requested_titles(t.title_requests), _inputs(t)))
    return sy.without_missing(sy.next_corpus(result), result).select("site", "title", "revid", "html", "aliases")


def descending_sync(spark: SparkSession, base: str) -> DataFrame:
    """One outcome per listed page from the routine start title downwards."""
    t = _t(spark, base)
    requests = sy.listing_requests(t.source_pages, start=SCAN_START, descending=True)
    return sy.outcomes_of(sy.plan_sync(requests, _inputs(t), whole_listing=True, descending=True))


def retry_failed_sync(spark: SparkSession, base: str) -> DataFrame:
    """Outcomes for the titles that failed last time, and for those of the title lists."""
    t = _t(spark, base)
    requests = ss.with_retries(tt.requested_titles(t.title_requests), t.sync_outcomes)
    outcomes = sy.outcomes_of(sy.plan_sync(requests, _inputs(t))).join(requests, ["site", "title"])
    return outcomes.select("site", "title", "is_retry", *sy.OUTCOME_COLUMNS[2:])


def start_sync_sessions(spark: SparkSession, base: str) -> DataFrame:
    """The records of new sessions that sync the whole listing of every configured wiki."""
    t = _t(spark, base)
    sessions = sn.new_sessions(t.wikis, datetime.now(timezone.utc))
    requests = sn.session_requests(sessions, t.source_pages)
    result = sy.plan_sync(requests.select("site", "title"), _inputs(t), whole_listing=True)
    return sn.started_sessions(sessions, requests, result.outcomes)


def resume_named_sessions(spark: SparkSession, base: str) -> DataFrame:
    """The records of each site's first session after going on from the routine start title downwards."""
    t = _t(spark, base)
    sessions = sn.first_sessions(t.sync_sessions)
    requests = ss.resume_requests(sessions, t.sync_outcomes, t.source_pages, start=SCAN_START, descending=True)
    result = sy.plan_sync(requests.select("site", "title"), _inputs(t), whole_listing=True, descending=True)
    return sn.continued_sessions(sessions, t.sync_outcomes, requests, result.outcomes)
