"""Which pages belong to a topic: those that links lead to from a few titles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorsync.operators.links import article_links
from mirrorsync.operators.redirects import FRONTIER_LIMIT, final_pages, listed_pages
from mirrorsync.session import broadcast_if_small, checkpoint_dir

KEY = ["site", "title"]
#: Steps after which the pages reached so far become one table again.
MERGED_AFTER = 20


def topic_manifest(
    requests: DataFrame, articles: DataFrame, source_pages: DataFrame, redirect_edges: DataFrame
) -> DataFrame:
    """(site, title, clicks, revid, needs_fetch) of every page within reach of ``requests`` (site, title).

    ``clicks`` is the smallest number of links to follow, with no upper limit; redirects cost
    nothing.  Pages that are not stored can be reached, but lead nowhere yet.  ``needs_fetch`` is
    false where the listed revision is stored.

    Links are followed from all pages found last at once.  Each step writes only the pages that it
    finds first, and while those are few the links are not shuffled to go on from them.
    """
    checkpoint_dir(articles.sparkSession)
    finals = final_pages(source_pages, redirect_edges).checkpoint()
    leads = finals.withColumnRenamed("title", "target")
    links = article_links(articles).select(*KEY, "target").join(leads, ["site", "target"])
    links = links.select(*KEY, "final").where("final != title").distinct().checkpoint()
    start = finals.join(requests.select(*KEY), KEY, "left_semi").select("site", F.col("final").alias("title"))
    reached = found = start.distinct().withColumn("clicks", F.lit(0)).checkpoint()
    clicks = 0
    while not found.isEmpty():
        clicks += 1
        ahead = links.join(broadcast_if_small(found.select(*KEY), FRONTIER_LIMIT), KEY)
        ahead = ahead.select("site", F.col("final").alias("title")).distinct()
        found = ahead.join(reached, KEY, "left_anti").withColumn("clicks", F.lit(clicks)).checkpoint()
        reached = reached.unionByName(found)
        if clicks % MERGED_AFTER == 0:
            reached = reached.checkpoint()
    listed = listed_pages(source_pages).select(*KEY, "revid")
    stored = articles.select(*KEY, F.col("revid").alias("stored_revid"))
    is_stored = F.coalesce(F.col("stored_revid") == F.col("revid"), F.lit(False))
    return reached.join(listed, KEY).join(stored, KEY, "left").select(*KEY, "clicks", "revid", (~is_stored).alias("needs_fetch"))
