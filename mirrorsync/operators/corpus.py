"""Operators on the stored article corpus: lookups, deletions and aliases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorsync.functions.aliases import (
    empty_aliases,
    has_new_alias,
    merge_alias_lists,
    normalize_aliases,
    prune_shadowed,
)
from mirrorsync.operators.redirects import (
    aliases_by_target,
    listed_pages,
    redirect_closure,
    redirect_nodes,
    resolve_all,
)

KEY = ["site", "title"]


def scan_articles(
    articles: DataFrame, requests: DataFrame | None = None, start: str | None = None
) -> DataFrame:
    """Stored articles: all, those requested by (site, title), or those from ``start`` on.

    Titles compare in binary order.  In a corpus sorted by title the start is found from
    the files' statistics, without reading what comes before it.
    """
    if start is not None:
        articles = articles.where(F.col("title") >= start)
    if requests is not None:
        articles = articles.join(requests.select(*KEY), KEY, "left_semi")
    return articles


def doomed_titles(requests: DataFrame, source_pages: DataFrame) -> DataFrame:
    """Requested (site, title) pairs that no longer exist at the source."""
    pages = source_pages.select(*KEY)
    return requests.select(*KEY).distinct().join(pages, KEY, "left_anti")


def delete_not_found(
    articles: DataFrame, requests: DataFrame, source_pages: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Corpus without the requested titles missing at the source, and the deleted rows.

    Unrequested articles stay even if missing at the source, and aliases held
    by other articles are untouched.  Columns of the corpus are carried as
    they are.  Returns (kept, deleted).
    """
    doomed = doomed_titles(requests, source_pages)
    kept = articles.join(doomed, KEY, "left_anti")
    deleted = articles.select(*KEY, "revid").join(doomed, KEY, "left_semi")
    return kept, deleted


def prune_aliases(articles: DataFrame) -> DataFrame:
    """Normalised alias lists with shadowed bare aliases dropped, and how many went."""
    norm = articles.select(*KEY, normalize_aliases(F.col("aliases")).alias("_norm"))
    pruned = norm.withColumn("aliases", prune_shadowed(F.col("_norm")))
    return pruned.select(
        *KEY, "aliases", (F.size("_norm") - F.size("aliases")).cast("int").alias("n_dropped")
    )


def apply_incoming_aliases(articles: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming alias lists (site, title, aliases) into the stored ones.

    Adds ``changed``: true when an incoming alias was not stored yet, which is
    when the merged list is written back.  Articles that receive nothing keep
    their normalised list.
    """
    inc = incoming.select(*KEY, F.col("aliases").alias("_incoming"))
    joined = articles.join(inc, KEY, "left")
    stored = normalize_aliases(F.col("aliases"))
    incoming_list = F.coalesce(F.col("_incoming"), empty_aliases())
    return (
        joined.withColumn("_stored", stored)
        .withColumn("_incoming", incoming_list)
        .withColumn("changed", has_new_alias(F.col("_stored"), F.col("_incoming")))
        .withColumn("aliases", merge_alias_lists(F.col("_stored"), F.col("_incoming")))
        .drop("_stored", "_incoming")
    )


def merge_aliases(
    articles: DataFrame, source_pages: DataFrame, redirect_edges: DataFrame
) -> DataFrame:
    """Aliases every resolved redirect brings to the stored article it reaches."""
    incoming = aliases_by_target(resolve_all(source_pages, redirect_edges))
    merged = apply_incoming_aliases(articles.select(*KEY, "aliases"), incoming)
    return merged.select(*KEY, "aliases", "changed")


def exploded_aliases(articles: DataFrame) -> DataFrame:
    """(site, title, alias, fragment) for each distinct normalised alias."""
    norm = articles.select(*KEY, F.explode(normalize_aliases(F.col("aliases"))).alias("a"))
    return norm.select(
        *KEY, F.col("a.title").alias("alias"), F.col("a.fragment").alias("fragment")
    )


def alias_index(articles: DataFrame) -> DataFrame:
    """Lookup from alias title (and fragment) to the articles holding it."""
    return (
        exploded_aliases(articles)
        .select("site", "alias", "fragment", "title")
        .distinct()
    )


def alias_collisions(articles: DataFrame) -> DataFrame:
    """Alias titles claimed by two or more stored articles, fragments ignored."""
    pairs = exploded_aliases(articles).select("site", "alias", "title").distinct()
    counts = pairs.groupBy("site", "alias").agg(F.count(F.lit(1)).alias("n_articles"))
    shared = counts.where("n_articles > 1")
    claimed = pairs.join(shared.select("site", "alias"), ["site", "alias"], "left_semi")
    titles = claimed.groupBy("site", "alias").agg(
        F.array_sort(F.collect_list("title")).alias("titles")
    )
    return shared.join(titles, ["site", "alias"]).select("site", "alias", "n_articles", "titles")


def corpus_summary(articles: DataFrame) -> DataFrame:
    """Per site: articles, articles without HTML, HTML bytes, aliases, highest revid."""
    return articles.groupBy("site").agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.count_if(F.col("html").isNull()).alias("n_without_html"),
        F.coalesce(F.sum(F.octet_length("html")), F.lit(0)).cast("long").alias("html_bytes"),
        F.sum(F.size(normalize_aliases(F.col("aliases")))).cast("long").alias("n_aliases"),
        F.max("revid").alias("max_revid"),
    )


def alias_drift(
    articles: DataFrame, source_pages: DataFrame, redirect_edges: DataFrame
) -> DataFrame:
    """Stored aliases whose title no longer leads to the article holding them.

    A sync only ever adds aliases, so an alias stays on its old article when
    its redirect is repointed, broken or deleted, or when the title becomes a
    page of its own.  This lists those aliases with what the title leads to
    now (``resolves_to``, null when it leads nowhere) and a ``status``:

    * ``missing``    - the alias title is no longer listed;
    * ``now_a_page`` - it is a listed page that is not a redirect;
    * ``broken``     - it is a redirect that no longer resolves;
    * ``moved``      - it resolves to a different page.

    The aliases are exploded from the corpus (one row per alias, spread over
    all tasks) and joined on (site, alias title) with the listing and the
    redirect closure, both of which are keyed the same way.
    """
    held = exploded_aliases(articles).select("site", "alias", "fragment", "title").distinct()
    nodes = redirect_nodes(source_pages, redirect_edges)
    listed = nodes.select(
        "site", F.col("title").alias("alias"), F.lit(True).alias("_listed"), "is_redirect"
    )
    walked = redirect_closure(nodes).select(
        "site",
        F.col("title").alias("alias"),
        F.col("status").alias("_walk"),
        F.col("target").alias("_target"),
    )
    joined = held.join(listed, ["site", "alias"], "left").join(walked, ["site", "alias"], "left")
    is_listed = F.col("_listed").isNotNull()
    leads_to = F.when(is_listed & ~F.col("is_redirect"), F.col("alias")).when(
        F.col("_walk") == "resolved", F.col("_target")
    )
    status = (
        F.when(~is_listed, F.lit("missing"))
        .when(~F.col("is_redirect") & (F.col("alias") != F.col("title")), F.lit("now_a_page"))
        .when(F.col("is_redirect") & (F.col("_walk") != "resolved"), F.lit("broken"))
        .when(F.col("is_redirect") & (F.col("_target") != F.col("title")), F.lit("moved"))
    )
    return joined.select(
        "site", "alias", "fragment", "title", leads_to.alias("resolves_to"), status.alias("status")
    ).where(F.col("status").isNotNull())
