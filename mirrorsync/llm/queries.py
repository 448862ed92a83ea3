"""The text operators applied to the tables of a folder, with production settings.

Each function takes a session and the folder that holds ``documents.parquet``,
``labels.parquet`` and ``pages.parquet``, and reads whole tables and whole texts.
Tokenizer files are looked for in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorsync.llm import (
    exact_dedup,
    fingerprints,
    language_id,
    mixing,
    near_dedup,
    quality,
    sentencepieces,
    token_counts,
    token_files,
    url_filter,
    vectors,
)
from mirrorsync.session import checkpoint_dir
from mirrorsync.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
END_TOKEN = 1

URL_RULES = (
    url_filter.Rule("net", "/", "block"),
    url_filter.Rule("example.net", "/en/", "allow"),
    url_filter.Rule("example.com", "/de/", "block"),
    url_filter.Rule("org", "/fr/", "allow"),
)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which one of its exact copies stays."""
    return exact_dedup.group_copies(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, from a network trained on two thirds of the labels.

    ``held_out`` marks the documents that training never saw.
    """
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    network = quality.fit(docs, read_table(spark, folder, "labels"), ~held_out)
    return quality.score(docs, network).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages' addresses to keep."""
    return url_filter.judge(read_table(spark, folder, "pages"), URL_RULES)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens every document has."""
    docs = read_table(spark, folder, "documents")
    return token_counts.count_tokens(docs, tokenizer_file(WORD_TOKENIZER))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to files, and list where each document lies in them."""
    path = f"{checkpoint_dir(spark)}/tokens/{uuid.uuid4().hex}"
    docs = read_table(spark, folder, "documents")
    token_files.write_tokens(docs, tokenizer_file(WORD_TOKENIZER), path, END_TOKEN)
    return token_files.read_tokens(spark, path)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document and of every web page.

    A document is judged by its text, its declared language and its source, a page by its
    text, its ``<html lang>`` and its address.  Each row has a ``doc_id`` or a ``page_id``.
    """
    docs = language_id.identify_documents(read_table(spark, folder, "documents"))
    pages = language_id.identify_pages(read_table(spark, folder, "pages"))
    return docs.unionByName(pages, allowMissingColumns=True)


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are."""
    return fingerprints.compare_edits(read_table(spark, folder, "documents"))


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to.

    ``ends_crc32`` is the checksum of the pieces' byte offsets in the text.
    """
    path = tokenizer_file(PIECE_TOKENIZER)
    return sentencepieces.encode(read_table(spark, folder, "documents"), path, decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.crc32(F.array_join(F.col("ends").cast("array<string>"), ",")).alias("ends_crc32"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document goes into a mix of all sources at target weights."""
    return mixing.mix_report(read_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_dedup.group_near_copies(read_table(spark, folder, "documents"))


def alike_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The links and the group of near duplicates of every vector."""
    return vectors.link_alike(read_table(spark, folder, "embeddings"))
