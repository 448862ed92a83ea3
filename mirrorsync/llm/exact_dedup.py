"""Exact de-duplication of texts that stays even when one text makes up much of the corpus.

Two texts are equal when they are identical after every run of white space is
replaced by one space.  Copies are combined in three stages, and every stage
groups by the digest *and* the whole text, so a digest collision never joins
two different texts:

1. each task combines the copies that it reads (the partial aggregation),
2. what is left meets by digest and salt, so the copies of a very common text
   are spread over ``salts`` tasks,
3. the winners of the salts, at most ``salts`` rows for each text, meet by digest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorsync.llm.common import row_key, stored, text_of, without

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text_col: str = "text") -> Column:
    """The text with each run of white space as one space; null is the empty text."""
    return F.regexp_replace(text_of(text_col), WHITE_SPACE, " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def group_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Callable[[Column], Column] = sha256,
    salts: int = 16,
) -> DataFrame:
    """One row per row of ``docs``: which row of its equal texts stays.

    Returns the id, ``keep_id`` (the smallest id among equal texts, ignoring null
    ids), ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.
    Null and empty texts equal each other.  Rows that repeat an id together with
    its text are both marked kept if that id stays.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), normalised(text_col).alias("text"))
    rows = rows.withColumn("digest", digest(F.col("text")))
    smallest, size = F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    winners = (
        rows.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("digest", "salt", "text")
        .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
        .groupBy("digest", "text")
        .agg(smallest, size)
    )
    by_digest = stored(winners.groupBy("digest").agg(smallest, size, F.count("*").alias("texts")))
    found = rows.join(by_digest.where("texts = 1").drop("texts"), "digest")
    clashes = by_digest.where("texts > 1").select("digest")
    if not clashes.isEmpty():
        found = found.unionByName(
            rows.join(winners.join(clashes, "digest", "left_semi"), ["digest", "text"])
        )
    sha = F.hex("digest") if digest is sha256 else F.sha2("text", 256)
    return found.select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(sha).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged.

    The row with the smallest ``doc_id`` stays; of rows that repeat an id
    together with its text, any one.
    """
    copies = stored(group_copies(docs).select("doc_id", "kept", "text_sha256"))
    kept = copies.where("kept")
    once = kept.select("text_sha256").distinct().count() == kept.count()
    keys = docs.select(*row_key(), F.sha2(normalised(), 256).alias("text_sha256"))
    gone = copies.where("not kept").withColumnRenamed("doc_id", "_copy")
    same = keys["_id"].eqNullSafe(gone["_copy"]) & (keys["text_sha256"] == gone["text_sha256"])
    left = without(docs, keys.join(gone, same, "left_semi").select("_id", "_hash"))
    if once:
        return left
    rows = left.select(F.struct("*").alias("row"), F.sha2(normalised(), 256).alias("text"))
    return rows.dropDuplicates(["text"]).select("row.*")
