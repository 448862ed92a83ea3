"""From raw documents to training tokens, in five stages.

Each stage is a function of (spark, docs, folder) that returns a DataFrame.  ``run`` writes
what a stage returns as Parquet and reads it again as the next one's documents, so a
lost executor never reaches back beyond the current stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from mirrorsync.llm import exact_dedup, language_id, mixing, near_dedup, queries, sentencepieces
from mirrorsync.session import checkpoint_dir
from mirrorsync.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the model knows; noise and texts without letters go."""
    return language_id.in_known_language(docs)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources at their target weights; a document may come up to three times."""
    return mixing.mix(docs, shard_col=None)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, SentencePiece ``ids`` and the byte offsets where the pieces end."""
    return sentencepieces.encode(docs, queries.tokenizer_file(queries.PIECE_TOKENIZER))


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("mix", mixed),
    ("encode", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder`` and return what the last one wrote."""
    docs = read_table(spark, folder, "documents")
    target = f"{checkpoint_dir(spark)}/corpus/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
