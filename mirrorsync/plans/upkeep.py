"""Corpus upkeep besides syncs: repair, rebuild from renders, another mirror's dump, late renders.

Each job returns the columns of the stored corpus, and some of its own that say what it did.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorsync.functions.aliases import empty_aliases, normalize_aliases
from mirrorsync.operators.redirects import aliases_by_target, collect_aliases, listed_pages, redirect_closure, redirect_nodes
from mirrorsync.plans.sync import KEY, REVISION, SyncInputs, key_side, keyed_filter, overlay, renders_for
from mirrorsync.session import checkpoint_dir
from mirrorsync.sources.dump import import_dump
from mirrorsync.sources.renders import render_payload

CORPUS = [*KEY, "revid", "html", "aliases", "payload", "stored_at"]


def _at(time: datetime | None) -> Column:
    return F.current_timestamp() if time is None else F.lit(time)


def repair_corpus(articles: DataFrame, source_pages: DataFrame, redirect_edges: DataFrame) -> DataFrame:
    """The articles that are still pages at the source, with the aliases that hold now.

    ``n_added`` and ``n_removed`` count the aliases that came and went; one whose fragment changed
    counts as both.  A second repair changes nothing.
    """
    nodes = redirect_nodes(source_pages, redirect_edges)
    pages = nodes.where(~F.col("is_redirect")).select(*KEY)
    current = aliases_by_target(redirect_closure(nodes)).select(*KEY, F.col("aliases").alias("_current"))
    kept = articles.join(pages, KEY, "left_semi").join(current, KEY, "left")
    now, before = F.coalesce("_current", empty_aliases()), normalize_aliases(F.col("aliases"))
    return kept.select(
        *[c for c in articles.columns if c != "aliases"],
        now.alias("aliases"),
        F.size(F.array_except(now, before)).cast("long").alias("n_added"),
        F.size(F.array_except(before, now)).cast("long").alias("n_removed"),
    )


def rebuild_corpus(inputs: SyncInputs) -> DataFrame:
    """A corpus from the landed renders alone: each listed page at its highest rendered revision.

    ``is_current`` says whether that is the listed revision.  ``inputs.articles`` is not read.  A sync can
    go on from the result.
    """
    pages = listed_pages(inputs.source_pages).where(~F.col("is_redirect"))
    pages = pages.select(*KEY, F.col("revid").alias("listed_revid"))
    highest = inputs.typed_renders().groupBy(*KEY).agg(F.max("revid").alias("revid"))
    found = renders_for(inputs, highest.join(pages, KEY, "left_semi")).join(pages, KEY)
    aliases = collect_aliases(inputs.source_pages, inputs.redirect_edges)
    return found.join(aliases, KEY, "left").select(
        *REVISION,
        "html",
        F.coalesce("aliases", empty_aliases()).alias("aliases"),
        "payload",
        F.col("fetched_at").alias("stored_at"),
        F.coalesce(F.col("revid") == F.col("listed_revid"), F.lit(False)).alias("is_current"),
    )


def _dump_versions(doc_dump: DataFrame) -> DataFrame:
    """The versions of a dump; equal lines are one."""
    return import_dump(doc_dump.select("site", "line").distinct(), with_line=True)


def merge_mirror_dump(articles: DataFrame, doc_dump: DataFrame, stored_at: datetime | None = None) -> DataFrame:
    """Stored articles and those of another mirror's dump, one for each title, with the aliases of all versions.

    The highest revision wins, and at the same revision the stored article, then the lowest
    version id, then the lowest line.  ``origin`` is 'corpus' or 'dump', ``n_versions`` the
    number of versions there were, and ``line`` the dump line that won, if one did.

    Dump lines are compared by their keys and parsed for content only if they win.  Articles that the
    dump does not have stay where they are read if its titles are few.
    """
    checkpoint_dir(articles.sparkSession)
    # Highest revid first and null last; nulls of the version id come last as well.
    rank = F.struct(
        F.col("revid").isNull().alias("unknown"),
        F.bitwise_not("revid").alias("lower"),
        F.col("version_id").isNull().alias("unnamed"),
        "version_id",
        "line",
        F.col("revid").alias("revid"),
    )
    dumped = _dump_versions(doc_dump).groupBy(*KEY).agg(
        F.min(rank).alias("_best"), F.flatten(F.collect_set("aliases")).alias("_aliases"), F.count("*").alias("_n")
    ).checkpoint()
    titles = key_side(dumped)
    untouched = keyed_filter(articles, titles, "left_anti").select(*articles.columns, F.lit(True).alias("_stored"))
    both = keyed_filter(articles, titles, "left_semi").withColumn("_stored", F.lit(True)).join(dumped, KEY, "full_outer")
    rows = both.unionByName(untouched, allowMissingColumns=True)

    stored = F.col("_stored").isNotNull()
    higher = F.col("_best.revid").isNotNull() & (F.col("revid").isNull() | (F.col("_best.revid") > F.col("revid")))
    from_dump = ~stored | F.coalesce(higher, F.lit(False))
    rows = rows.select("*", F.explode(F.array(F.when(from_dump, F.try_parse_json("_best.line")))).alias("_doc"))
    everyone = F.concat(F.coalesce("aliases", empty_aliases()), F.coalesce("_aliases", empty_aliases()))

    def won(dump: Column, column: str) -> Column:
        return F.when(from_dump, dump).otherwise(F.col(column)).alias(column)

    return rows.select(
        *KEY,
        won(F.col("_best.revid"), "revid"),
        won(F.try_variant_get("_doc", "$.parse.text['*']", "string"), "html"),
        normalize_aliases(everyone).alias("aliases"),
        won(render_payload(F.col("_doc")), "payload"),
        won(_at(stored_at), "stored_at"),
        F.when(from_dump, "dump").otherwise("corpus").alias("origin"),
        (stored.cast("long") + F.coalesce("_n", F.lit(0))).alias("n_versions"),
        F.when(from_dump, F.col("_best.line")).alias("line"),
    )


def discarded_in_merge(merged: DataFrame, articles: DataFrame, doc_dump: DataFrame) -> DataFrame:
    """The versions that :func:`merge_mirror_dump` dropped: site, title, origin, version_id, revid, html, aliases."""
    won = merged.where("origin = 'dump'")
    rows = ["origin", "version_id", "revid", "html", "aliases"]
    replaced = articles.join(won.select(*KEY), KEY, "left_semi").select(
        "*", F.lit("corpus").alias("origin"), F.lit(None).cast("string").alias("version_id")
    )
    lines = _dump_versions(doc_dump).join(won.select("site", "line"), ["site", "line"], "left_anti")
    return replaced.select(*KEY, *rows).unionByName(lines.select(*KEY, F.lit("dump").alias("origin"), *rows[1:]))


def apply_renders(inputs: SyncInputs, stored_at: datetime | None = None) -> DataFrame:
    """The corpus after storing each landed render of a page's listed revision that it does not have.

    Pages that were not stored come in.  Aliases stay, and so do payload entries that the render lacks.
    ``applied`` marks what changed; applied to its own result, this changes nothing.
    """
    articles = inputs.articles
    checkpoint_dir(articles.sparkSession)
    listed = listed_pages(inputs.source_pages).where(~F.col("is_redirect")).select(*REVISION)
    wanted = listed.join(articles.select(*REVISION), REVISION, "left_anti")
    new = renders_for(inputs, wanted).select(
        *KEY, F.col("revid").alias("_revid"), F.col("html").alias("_html"), F.col("payload").alias("_payload")
    ).checkpoint()
    titles = key_side(new)
    untouched = keyed_filter(articles, titles, "left_anti").select(*CORPUS, F.lit(False).alias("applied"))
    changed = new.join(keyed_filter(articles, titles, "left_semi"), KEY, "left").select(
        *KEY,
        F.col("_revid").alias("revid"),
        F.col("_html").alias("html"),
        F.coalesce("aliases", empty_aliases()).alias("aliases"),
        overlay(F.col("payload"), F.col("_payload")).alias("payload"),
        _at(stored_at).alias("stored_at"),
        F.lit(True).alias("applied"),
    )
    return untouched.unionByName(changed)
