"""Redirect graph: one-hop targets, chain resolution and what derives from it.

A listed redirect is a distinct ``source_pages`` row with ``is_redirect``.
Its edge is its ``redirect_edges`` row; when a page has several (stale edges),
the smallest (to_title, fragment) wins, and an empty fragment means none.
Edges of pages not flagged as redirects are ignored.

Resolution follows edges while the current title is a listed redirect:

* ``resolved`` - a listed non-redirect page is reached within ``max_hops``
  edges (``target`` and ``hops`` give it);
* ``no_edge``  - a listed redirect without an edge is reached;
* ``dangling`` - a title missing from the listing is reached;
* ``failed``   - still at a redirect after ``max_hops`` edges (cycles,
  self-loops, chains that are too long).

Chains are resolved for all redirects at once by pointer doubling (see
:func:`redirect_closure`): a fixed, logarithmic number of equi-join rounds,
each checkpointed to the cluster's checkpoint folder, which keeps the plan
short and lets a lost executor recompute one round instead of the whole walk.
A hot target (many redirects to one page) is one key on the small side of
the join, which Spark's adaptive skew-join handling splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorsync.functions.aliases import ALIASES_TYPE, alias, normalize_aliases
from mirrorsync.session import broadcast_if_small, checkpoint_dir

MAX_HOPS = 10


def listed_pages(source_pages: DataFrame) -> DataFrame:
    """Distinct listing rows, one per (site, title).

    Repeated listing pages repeat whole rows, so keeping any copy is exact.
    """
    return source_pages.dropDuplicates(["site", "title"])


def chosen_edges(redirect_edges: DataFrame) -> DataFrame:
    """One edge per (site, from_title): the smallest (to_title, fragment)."""
    best = redirect_edges.groupBy("site", "from_title").agg(
        F.min(F.struct("to_title", "fragment")).alias("e")
    )
    return best.select(
        "site",
        F.col("from_title").alias("title"),
        F.col("e.to_title").alias("to_title"),
        F.nullif(F.col("e.fragment"), F.lit("")).alias("fragment"),
    )


def redirect_nodes(source_pages: DataFrame, redirect_edges: DataFrame) -> DataFrame:
    """The page table the walk runs on: one row per listed (site, title).

    Columns: site, title, is_redirect, revid, to_title, fragment (the last two
    only for redirects that have an edge).
    """
    pages = listed_pages(source_pages).select("site", "title", "is_redirect", "revid")
    edges = chosen_edges(redirect_edges)
    joined = pages.join(edges, ["site", "title"], "left")
    return joined.select(
        "site",
        "title",
        "is_redirect",
        "revid",
        F.when(F.col("is_redirect"), F.col("to_title")).alias("to_title"),
        F.when(F.col("is_redirect"), F.col("fragment")).alias("fragment"),
    )


# Titles sent to every task instead of shuffling the listing against them: (site,
# title) strings of a few hundred bytes at most.
FRONTIER_LIMIT = 100_000


HOPS_AT_ONCE = 4


def requested_nodes(
    requests: DataFrame,
    source_pages: DataFrame,
    redirect_edges: DataFrame,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """The rows of :func:`redirect_nodes` that ``requests`` (site, title) lead to, and no others.

    Edges are followed from the requested titles, ``HOPS_AT_ONCE`` in one job, until no new
    title turns up.  The titles are sent to the tasks that read the edges and the
    listing while they are few, so neither is shuffled.
    """
    checkpoint_dir(source_pages.sparkSession)
    key = ["site", "title"]
    edges = redirect_edges.withColumnRenamed("from_title", "title")
    reached = frontier = requests.select(*key).distinct().checkpoint()
    for _ in range(0, max_hops, HOPS_AT_ONCE):
        few = frontier.count() <= FRONTIER_LIMIT
        hop, found = frontier, None
        for _ in range(HOPS_AT_ONCE):
            hop = edges.join(F.broadcast(hop) if few else hop, key)
            hop = hop.select("site", F.col("to_title").alias("title"))
            found = hop if found is None else found.unionByName(hop)
        frontier = found.distinct().join(reached, key, "left_anti").checkpoint()
        if frontier.isEmpty():
            break
        reached = reached.unionByName(frontier)
    asked = broadcast_if_small(reached, FRONTIER_LIMIT)
    return redirect_nodes(
        source_pages.join(asked, key, "left_semi"),
        edges.join(asked, key, "left_semi").withColumnRenamed("title", "from_title"),
    ).checkpoint()


def redirect_targets(source_pages: DataFrame, redirect_edges: DataFrame) -> DataFrame:
    """Each listed redirect with its one-hop target and fragment (null if no edge)."""
    nodes = redirect_nodes(source_pages, redirect_edges)
    return nodes.where("is_redirect").select("site", "title", "to_title", "fragment")


def redirect_closure(nodes: DataFrame, max_hops: int = MAX_HOPS) -> DataFrame:
    """Resolve every listed redirect of ``nodes`` (from :func:`redirect_nodes`).

    Returns one row per listed redirect: site, title, status, target, hops,
    path, missing_title.  ``path`` lists the redirect titles passed on a
    resolved chain, each with the fragment of its own edge; ``target``,
    ``hops`` and ``path`` are null unless resolved, and ``missing_title`` is
    set only for dangling chains.

    Every redirect has at most one edge, so chains are followed by pointer
    doubling: a round joins each chain still open with the walk already
    computed for the redirect it stopped at, doubling the distance covered.
    Four rounds cover 16 hops, enough to tell a chain of ``max_hops`` edges
    from a longer one; each round is one equi-join over the chains still
    open, checkpointed to the cluster's checkpoint folder.

    A chain only ever stops at a redirect that another one leads to.  No
    other redirect is looked up, and one that is neither looked up nor open
    takes no part in the rounds.
    """
    rounds = max(1, max_hops.bit_length())  # 2**rounds >= max_hops + 1
    spark = nodes.sparkSession
    checkpoint_dir(spark)
    reds = nodes.where("is_redirect").select("site", "title", "to_title", "fragment")
    nxt = nodes.select(
        "site",
        F.col("title").alias("to_title"),
        F.lit(True).alias("_listed"),
        F.col("is_redirect").alias("_redirect"),
    )
    # Only titles have edges.  Naming that filter, which the lookup of targets has too, lets Spark
    # shuffle the listing once for both.
    led_to = reds.where("title is not null").select("site", F.col("to_title").alias("title")).distinct()
    led_to = led_to.withColumn("_led_to", F.lit(True))
    first = reds.join(led_to, ["site", "title"], "left").join(nxt, ["site", "to_title"], "left")
    state = (
        F.when(F.col("to_title").isNull(), F.lit("no_edge"))
        .when(F.col("_listed").isNull(), F.lit("dangling"))
        .when(~F.col("_redirect"), F.lit("resolved"))
        .otherwise(F.lit("open"))
    )
    no_edge = F.col("to_title").isNull()
    walk = first.select(
        "site",
        "title",
        state.alias("state"),
        F.when(no_edge, F.col("title")).otherwise(F.col("to_title")).alias("node"),
        F.when(no_edge, F.lit(0)).otherwise(F.lit(1)).alias("hops"),
        F.when(no_edge, F.array().cast(ALIASES_TYPE))
        .otherwise(F.array(alias(F.col("title"), F.col("fragment"))))
        .alias("path"),
        F.col("_led_to").isNotNull().alias("led_to"),
    ).checkpoint(eager=True)
    settled = walk.where("state != 'open' and not led_to")
    walk = walk.where("state = 'open' or led_to")
    for _ in range(rounds):
        done = walk.where(F.col("state") != "open")
        ahead = walk.where("led_to").select(
            "site",
            F.col("title").alias("node"),
            F.col("state").alias("_state"),
            F.col("node").alias("_node"),
            F.col("hops").alias("_hops"),
            F.col("path").alias("_path"),
        )
        moved = walk.where(F.col("state") == "open").join(ahead, ["site", "node"], "inner")
        total = F.col("hops") + F.col("_hops")
        # A chain already longer than max_hops has failed whatever lies
        # ahead, so it leaves the frontier instead of doubling further.
        moved = moved.select(
            "site",
            "title",
            F.when(total > max_hops, F.lit("failed")).otherwise(F.col("_state")).alias("state"),
            F.col("_node").alias("node"),
            total.alias("hops"),
            F.concat("path", "_path").alias("path"),
            "led_to",
        )
        walk = done.unionByName(moved).checkpoint(eager=True)
    hops = F.col("hops")
    status = (
        F.when((F.col("state") == "resolved") & (hops <= max_hops), F.lit("resolved"))
        .when((F.col("state") == "dangling") & (hops <= max_hops), F.lit("dangling"))
        .when((F.col("state") == "no_edge") & (hops < max_hops), F.lit("no_edge"))
        .otherwise(F.lit("failed"))
    )
    out = settled.unionByName(walk).withColumn("status", status)
    resolved = F.col("status") == "resolved"
    return out.select(
        "site",
        "title",
        "status",
        F.when(resolved, F.col("node")).alias("target"),
        F.when(resolved, hops).alias("hops"),
        F.when(resolved, F.col("path")).alias("path"),
        F.when(F.col("status") == "dangling", F.col("node")).alias("missing_title"),
    )


def resolve_all(
    source_pages: DataFrame, redirect_edges: DataFrame, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Resolve every listed redirect (see :func:`redirect_closure`)."""
    return redirect_closure(redirect_nodes(source_pages, redirect_edges), max_hops)


def resolve_redirects(
    source_pages: DataFrame, redirect_edges: DataFrame, max_hops: int = MAX_HOPS
) -> DataFrame:
    """site, title, target, hops, status for every listed redirect."""
    return resolve_all(source_pages, redirect_edges, max_hops).select(
        "site", "title", "target", "hops", "status"
    )


_PROBLEMS = {"no_edge": "no_edge", "dangling": "dangling", "failed": "loop_or_too_long"}


def broken_redirects(source_pages: DataFrame, redirect_edges: DataFrame) -> DataFrame:
    """Listed redirects that do not resolve, with the problem and missing title."""
    walked = resolve_all(source_pages, redirect_edges)
    problem = F.coalesce(
        *[F.when(F.col("status") == k, F.lit(v)) for k, v in _PROBLEMS.items()]
    )
    return walked.where(F.col("status") != "resolved").select(
        "site", "title", problem.alias("problem"), "missing_title"
    )


def redirect_chain_depths(source_pages: DataFrame, redirect_edges: DataFrame) -> DataFrame:
    """Histogram of hop counts of resolved redirects per site."""
    walked = resolve_all(source_pages, redirect_edges).where("status = 'resolved'")
    return walked.groupBy("site", F.col("hops").alias("depth")).agg(
        F.count(F.lit(1)).alias("n")
    )


def redirect_groups(source_pages: DataFrame, redirect_edges: DataFrame) -> DataFrame:
    """Each page reached by redirects: how many resolve to it and the longest chain."""
    walked = resolve_all(source_pages, redirect_edges).where("status = 'resolved'")
    return walked.groupBy("site", F.col("target").alias("title")).agg(
        F.count_distinct("title").alias("n_redirects"),
        F.max("hops").alias("max_depth"),
    )


def aliases_by_target(walked: DataFrame) -> DataFrame:
    """(site, title, aliases): redirect titles of resolved chains per final page.

    Every redirect on a resolved chain is an alias with the fragment of its
    own edge.  ``walked`` is the output of :func:`redirect_closure`; paths are
    exploded and regrouped, and collect_set pre-aggregates on the map side.
    """
    resolved = walked.where("status = 'resolved'")
    flat = resolved.select("site", "target", F.explode("path").alias("a"))
    grouped = flat.groupBy("site", "target").agg(F.collect_set("a").alias("aliases"))
    return grouped.select(
        "site",
        F.col("target").alias("title"),
        normalize_aliases(F.col("aliases")).alias("aliases"),
    )


def collect_aliases(source_pages: DataFrame, redirect_edges: DataFrame) -> DataFrame:
    """For each final page, the redirect titles that lead to it with their fragments."""
    return aliases_by_target(resolve_all(source_pages, redirect_edges))


def final_pages(source_pages: DataFrame, redirect_edges: DataFrame) -> DataFrame:
    """Map every listed title to the page it stands for.

    Non-redirects map to themselves; redirects to their resolved target.
    Unresolved redirects are left out.  Columns: site, title, final.
    """
    nodes = redirect_nodes(source_pages, redirect_edges)
    direct = nodes.where(~F.col("is_redirect")).select(
        "site", "title", F.col("title").alias("final")
    )
    walked = redirect_closure(nodes).where("status = 'resolved'")
    return direct.unionByName(walked.select("site", "title", F.col("target").alias("final")))
