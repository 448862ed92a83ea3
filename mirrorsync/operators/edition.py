"""An offline edition of the corpus, in which every wiki link opens something.

A link opens the stored article of that title or, failing that, the one that has the title as an
alias.  All others lead to the page at the source wiki.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorsync.functions.text import link_targets, link_title, replace_links
from mirrorsync.operators.corpus import exploded_aliases
from mirrorsync.session import broadcast_if_small

KEY = ["site", "title"]
#: Sites sent to every task with their server's address, which takes about a hundred bytes.
SITE_LIMIT = 100_000


def readable_names(articles: DataFrame) -> DataFrame:
    """(site, name, opens): the article that a title or alias opens, and the fragment to go to there.

    Articles without HTML open nothing.  A title goes before an alias; of several articles with
    one alias the lowest title is opened, at its lowest fragment.
    """
    readable = articles.where(F.col("html").isNotNull())
    titles = readable.select("site", F.col("title").alias("name"), "title", F.lit(None).cast("string").alias("fragment"), F.lit(False).alias("by_alias"))
    aliases = exploded_aliases(readable).select("site", F.col("alias").alias("name"), "title", "fragment", F.lit(True).alias("by_alias"))
    first = F.struct("by_alias", "title", F.col("fragment").isNull().alias("whole"), "fragment")
    return titles.unionByName(aliases).groupBy("site", "name").agg(F.min(first).alias("opens"))


def offline_edition(articles: DataFrame, siteinfo: DataFrame) -> DataFrame:
    """(site, title, html) of every stored article, with links that work offline where they can.

    ``siteinfo`` has each site's ``server``.  Links to pages that are not stored lead there; without a
    server they stay as they are.

    Only the links are shuffled to find what they open.  A page that very many link to is one row on
    the other side of that join, so adaptive execution can split its links.
    """
    links = articles.select(*KEY, F.posexplode(link_targets(F.col("html"))).alias("place", "raw"))
    links = links.withColumn("name", link_title(F.col("raw")))
    servers = broadcast_if_small(siteinfo.select("site", "server"), SITE_LIMIT)
    found = links.join(readable_names(articles), ["site", "name"], "left").join(servers, "site", "left")
    own = F.regexp_extract(F.translate("raw", "_", " "), "(?s)#(.*)", 1)
    anchor = F.coalesce(F.nullif(own, F.lit("")), F.col("opens.fragment"))
    stored = F.concat("opens.title", F.coalesce(F.concat(F.lit("#"), anchor), F.lit("")))
    at_source = F.when(F.col("server") != "", F.concat("server", F.lit("/wiki/"), "raw"))
    address = F.when(F.col("opens").isNotNull(), F.replace(stored, F.lit('"'), F.lit("&quot;"))).otherwise(at_source)
    in_order = F.array_sort(F.collect_list(F.struct("place", address.alias("address"))))
    addresses = found.groupBy(*KEY).agg(in_order.alias("links"))
    html = F.coalesce(replace_links(F.col("html"), F.col("links.address")), F.col("html"))
    return articles.select(*KEY, "html").join(addresses, KEY, "left").select(*KEY, html.alias("html"))
