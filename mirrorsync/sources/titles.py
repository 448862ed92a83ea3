"""Title list files: raw lines to clean requested titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorsync.functions.text import strip_white_space


def read_titles(title_requests: DataFrame) -> DataFrame:
    """One row per non-blank line: request_id, site, list_name, line_no, title.

    The title is the line without leading and trailing white space; case,
    inner spaces and Unicode are kept.  Titles given one by one (``list_name`` is
    null) are taken as they are.  Repeated titles stay separate rows.
    """
    given = F.col("list_name").isNull()
    title = F.when(given, F.col("line")).otherwise(strip_white_space(F.col("line")))
    stripped = title_requests.withColumn("title", title)
    return stripped.where(F.length("title") > 0).select(
        "request_id", "site", "list_name", "line_no", "title"
    )


def read_title_items(spark: SparkSession, site: str, items: list[str]) -> DataFrame:
    """Titles given one by one, and title list files given as ``@path``, for one site.

    A file holds one title per line; Spark's text source always decodes UTF-8,
    whatever the machine's locale.  Gives the columns of the ``title_requests``
    table so the rest of the pipeline is shared; :func:`read_titles` then
    strips the files' lines and drops blank ones.  ``request_id`` is unique but not consecutive,
    and ``line_no`` is left null: numbering lines would need one task per file.
    ``list_name`` is null for titles given one by one.
    """
    titles = [(item, None) for item in items if not item.startswith("@")]
    lines = spark.createDataFrame(titles, "line string, list_name string")
    files = [item[1:] for item in items if item.startswith("@")]
    if files:
        name = F.regexp_extract(F.input_file_name(), r"([^/]*)$", 1)
        read = spark.read.text(files).select(F.col("value").alias("line"), name.alias("list_name"))
        lines = lines.unionByName(read)
    return lines.select(
        F.monotonically_increasing_id().alias("request_id"),
        F.lit(site).alias("site"),
        "list_name",
        F.lit(None).cast("int").alias("line_no"),
        "line",
    )


def read_title_files(spark: SparkSession, site: str, paths: list[str]) -> DataFrame:
    """The lines of plain title list files; see :func:`read_title_items`."""
    return read_title_items(spark, site, [f"@{path}" for path in paths])


def requested_titles(title_requests: DataFrame) -> DataFrame:
    """Distinct (site, title) requested by the title lists."""
    return read_titles(title_requests).select("site", "title").distinct()


def dedupe_titles(title_requests: DataFrame) -> DataFrame:
    """One row per (site, title): first_request_id and how many lines gave it."""
    return (
        read_titles(title_requests)
        .groupBy("site", "title")
        .agg(
            F.min("request_id").alias("first_request_id"),
            F.count(F.lit(1)).alias("n_requests"),
        )
    )
