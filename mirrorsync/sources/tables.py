"""Access to the input tables by name.

Every table is a Parquet dataset named ``<name>.parquet`` under one folder.
Reads are lazy: each job selects only the columns it needs and Spark prunes
the rest at the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "wikis",
    "source_pages",
    "redirect_edges",
    "recent_changes",
    "render_log",
    "articles",
    "article_versions",
    "doc_dump",
    "title_requests",
    "siteinfo_log",
    "sync_sessions",
    "sync_outcomes",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table from ``base``."""
    return spark.read.parquet(table_path(base, name))


@dataclass
class Tables:
    """Lazily opened input tables of one folder."""

    spark: SparkSession
    base: str
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]

    def path(self, name: str) -> str:
        return table_path(self.base, name)


def write_by_site(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a keyed table to one folder per site, title-sorted inside each file.

    By default ``path`` must not exist yet: writers never replace data they
    did not make in the same run.

    The sort is local to each task (no shuffle): the writer needs rows
    grouped by site anyway, and sorting by title as well gives every file
    tight min/max title statistics, so a later scan from a start title or
    for a title range skips the row groups outside it.
    """
    df.sortWithinPartitions("site", "title").write.mode(mode).partitionBy("site").parquet(path)


#: About 256 MB a bucket for a corpus of one terabyte.
BUCKETS = 4096


def save_bucketed(df: DataFrame, table: str, buckets: int | None = None) -> None:
    """Save a keyed table as the new catalog table ``table``, bucketed by site and title.

    Joins on these columns then read it bucket by bucket, without a shuffle, if there are at least as many
    buckets as shuffle partitions.  That pays where every sync looks up its pages in the same corpus.
    """
    key, buckets = ["site", "title"], buckets or BUCKETS
    rows = df.repartition(buckets, *key)  # one file for each bucket
    rows.write.bucketBy(buckets, *key).sortBy(*key).saveAsTable(table)
