"""Token counts without tokenising the corpus.

A tokenizer gives a pre-token (here: a word, see ``words``) the same tokens wherever
it stands.  So each distinct word is tokenised once, and a document's count is the
sum, over its words, of how often a word occurs times its pieces.  No token ids
of a document are ever made.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorsync.llm.common import map_batches, slices, stored, text_of
from mirrorsync.llm.words import split_words, with_pieces, word_counts


def _most_common(words: DataFrame, most: int) -> DataFrame:
    """The most frequent words, at most ``most``, by a least frequency.

    Only the number of words at each order of magnitude reaches Spark's driver, where a
    top-k would gather ``most`` rows from every task.
    """
    level = F.floor(8 * F.log2("n"))
    total, least = 0, None
    for found, words_there in words.groupBy(level).count().orderBy(F.desc(level)).collect():
        total += words_there
        if total > most:
            break
        least = found
    return words.where(F.lit(False) if least is None else level >= least)


def count_tokens(
    docs: DataFrame, tokenizer_file: str, limit: int = 2048, frequent: int = 200_000
) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` for every row.

    Counts are those of the ``tokenizers`` library for the whole text without
    added special tokens; null counts as empty, with no tokens.  ``limit`` is the
    number of tokens above which ``over_limit`` is true.

    Every task knows the pieces of the ``frequent`` most common words (a fixed number,
    a few MB), which settle most of each text where it is read.  A document's
    frequencies of other words are shuffled to the table of pieces.
    """
    pieces = stored(with_pieces(word_counts(docs), tokenizer_file))
    common = _most_common(pieces, frequent).select("word", "pieces").toPandas()
    known = {w.encode(): n for w, n in zip(common["word"], common["pieces"].tolist(), strict=True)}
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for ids, texts in slices(batch):
                sums, rare = [], []
                for text in texts:
                    words = split_words(text)
                    found = list(map(known.get, words))
                    sums.append(sum(filter(None, found)))
                    others = Counter(w for w, n in zip(words, found, strict=True) if n is None)
                    rare.append([(w.decode(), n) for w, n in others.items()])
                yield pa.RecordBatch.from_arrays(
                    [
                        ids,
                        pa.array([len(t) for t in texts], pa.int64()),
                        pa.array(sums, pa.int64()),
                        pa.array(rare, pa.map_(pa.string(), pa.int64())),
                    ],
                    ["doc_id", "n_bytes", "settled", "rare"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.encode(text_of(), "utf-8").alias("text"))
    each = map_batches(rows, run, f"doc_id {kind}, n_bytes long, settled long, rare map<string,long>")
    each = each.withColumn("row", F.monotonically_increasing_id())
    # What is settled travels as one more word, which no text has because of its
    # space.  It is different for each document, and only it carries the document's columns.
    settled = F.struct(F.concat(F.lit(" "), "row").alias("key"), F.col("settled").alias("value"), "doc_id", "n_bytes")
    none = (F.lit(None).cast(kind).alias("doc_id"), F.lit(None).cast("long").alias("n_bytes"))
    others = F.transform(F.map_entries("rare"), lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value"), *none))
    frequencies = each.select("row", F.inline(F.concat(F.array(settled), others)))
    joined = frequencies.join(pieces.select(F.col("word").alias("key"), "pieces"), "key", "left")
    counted = joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("n_bytes").alias("n_bytes"),
        F.sum(F.col("value") * F.coalesce("pieces", F.lit(1))).alias("n_tokens"),
    )
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
