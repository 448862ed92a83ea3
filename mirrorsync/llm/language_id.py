"""Language identification by fusing evidence in Bayes' manner.

For each language the score of a record is the sum of

* the log likelihood of its text under byte trigrams, tempered because
  neighbouring trigrams overlap and are not independent,
* the log likelihood of the language that the record declares, if any,
* the log prior of its host.  Priors come from the languages of all records of
  the host, smoothed towards those of its address suffix, which are smoothed
  towards those of the whole corpus.  They are grouped sums of probabilities, and
  a record's own share is taken out before it meets its prior.

``UNKNOWN`` competes as a language whose bytes are independent of each other: the
text of no known language, such as noise, fits it best.
"""

from __future__ import annotations

import html
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import tee

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorsync.llm.common import BROADCAST_ROWS, map_batches, ship_package, slices, stored, text_of, without
from mirrorsync.session import broadcast_if_small

#: Comments, scripts and styles, up to the end of the page if they are not closed.
HIDDEN = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*+>|\z)"
#: A tag; a quoted value may hold a ``>``.
TAG = r"""(?s)<[a-zA-Z/!?](?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+(?:>|\z)"""
HTML_LANGUAGE = r"""(?is)<html(?=\s)[^>]*?[\s"':]lang\s*+=\s*+["']?+\s*+([a-z]{2,3})(?![a-z])"""
HOST = r"^[^:/?#]*+://(?:[^/?#@]*+@)?+([^/?#:]*+)"

UNKNOWN = "und"
TEMPER = 1 / 3
BUCKETS = 1 << 16

#: Lower-case letters and non-ASCII bytes count as they are, all else as one separator.
_SYMBOL = np.zeros(256, np.uint32)
_SYMBOL[97:123] = _SYMBOL[65:91] = np.arange(1, 27)
_SYMBOL[128:] = np.arange(27, 155)


def _trigrams(symbols: np.ndarray) -> np.ndarray:
    """A bucket for the trigram that starts at each symbol but the last two."""
    mixed = (symbols[:-2] * np.uint32(155) + symbols[1:-1]) * np.uint32(155) + symbols[2:]
    return (mixed * np.uint32(2654435761)) >> np.uint32(16)


@dataclass
class TextModel:
    """Log likelihoods: of trigram buckets for each language, of single symbols for UNKNOWN."""

    languages: list[str]
    trigrams: np.ndarray
    singles: np.ndarray

    def likelihoods(self, texts: Sequence[bytes]) -> np.ndarray:
        """Tempered log likelihoods, a row for each text: every language, then UNKNOWN.

        A text without a letter says nothing: all its values are 0.
        """
        spaced = np.frombuffer(b"".join(b"  " + bytes(t) + b"  " for t in texts), np.uint8)
        symbols = _SYMBOL[spaced]
        sizes = np.array([len(t) + 4 for t in texts])
        starts = np.cumsum(sizes) - sizes
        inner = symbols[1:-1, None] != 0  # trigrams with a letter in the middle
        buckets, single = _trigrams(symbols), self.singles[symbols, None]
        found = np.empty((len(texts), len(self.languages) + 1))
        for k in range(0, len(self.languages), 8):  # memory does not grow with the number of languages
            part = self.trigrams[:, k : k + 8]
            found[:, k : k + part.shape[1]] = _sums(part[buckets] * inner, starts)
        found[:, -1:] = _sums((single[:-2] + single[1:-1] + single[2:]) * inner, starts)
        return found * TEMPER


def _sums(each: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum the rows from each start up to the next."""
    return np.add.reduceat(each, starts, axis=0, dtype=np.float64)


def train(texts: Iterable[bytes], languages: Iterable[str]) -> TextModel:
    """Count trigrams and symbols of texts in known languages.

    Counts are scaled to the same total, so a trigram that a language lacks costs it the same
    as any other.  Otherwise a language with few texts would win all that is new to every one.
    """
    seen: defaultdict[str, np.ndarray] = defaultdict(lambda: np.zeros(BUCKETS))
    singles = np.ones(155)
    for text, language in zip(texts, languages, strict=True):
        symbols = _SYMBOL[np.frombuffer(b"  " + text + b"  ", np.uint8)]
        found = _trigrams(symbols)[symbols[1:-1] != 0]
        seen[language] += np.bincount(found, minlength=BUCKETS)
        singles += np.bincount(symbols, minlength=155)
    names = sorted(seen)
    total = max((c.sum() for c in seen.values()), default=0.0)
    trigrams = np.empty((BUCKETS, len(names)), np.float32)
    for i, name in enumerate(names):
        scaled = seen[name] * (total / max(1.0, seen[name].sum()))
        trigrams[:, i] = np.log((scaled + 0.02) / (total + 0.02 * BUCKETS))
    return TextModel(names, trigrams, np.log(singles / singles.sum()).astype(np.float32))


def fit(
    docs: DataFrame, text: Column, declared: Column, texts: int = 1000, longest: int = 20_000
) -> TextModel:
    """Learn every declared language from about ``texts`` different texts, or from all if it has fewer.

    Of each text the first ``longest`` characters are read.  The same texts are taken on every
    run, and copies change nothing.  Both bounds hold for training only.
    """
    known = docs.select(F.substring(text, 1, longest).alias("text"), F.lower(declared).alias("language"))
    known = known.where((F.col("language") != UNKNOWN) & (F.length("text") > 0))
    known = known.withColumn("place", F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / (1 << 40))  # from 0 to 1
    sizes = known.groupBy("language").agg(F.approx_count_distinct("place").alias("size"))
    chosen = known.join(F.broadcast(sizes), "language").where(F.col("place") * F.col("size") < texts)
    one, other = tee(chosen.select("text", "language").distinct().toLocalIterator())
    return train((r["text"].encode() for r in one), (r["language"] for r in other))


def identify(
    records: DataFrame,
    model: TextModel,
    id_col: str = "doc_id",
    text: Column | None = None,
    declared: Column | None = None,
    suffix: Column | None = None,
    host: Column | None = None,
    trust: float = 0.9,
    weight: float = 20.0,
) -> DataFrame:
    """One row per record: id, ``language``, ``probability``, ``text_language``, ``accepted``.

    ``declared`` (a language code), ``suffix`` and ``host`` are optional evidence;
    null or an unknown code counts as none.  ``trust`` is how often a declaration is
    right, ``weight`` how many records a smoothed prior counts for.  A record is
    accepted if it has a letter and its language is not ``UNKNOWN``.  Ties go to
    the language whose code comes first.
    """
    none = F.lit(None).cast("string")
    names = [*model.languages, UNKNOWN]
    places = {n: i for i, n in enumerate(model.languages)}
    right, wrong = np.log(trust), np.log((1 - trust) / max(1, len(places)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for ids, texts in slices(batch):
                codes, suffixes, hosts = (c.slice(at, len(ids)) for c in batch.columns[2:])
                at += len(ids)
                found = model.likelihoods(texts)
                best = [names[k] if any_letter else None for k, any_letter in zip(found.argmax(1), found.any(1), strict=True)]
                for row, code in zip(found, codes.to_pylist(), strict=True):
                    if code in places:
                        row += wrong
                        row[places[code]] += right - wrong
                found -= np.logaddexp.reduce(found, axis=1, keepdims=True)
                offsets = np.arange(0, found.size + 1, len(names), dtype=np.int32)
                logs = pa.ListArray.from_arrays(offsets, found.ravel())
                yield pa.RecordBatch.from_arrays(
                    [ids, suffixes, hosts, pa.array(best, pa.string()), logs],
                    ["id", "suffix", "host", "text_language", "logs"],
                )

    kind = records.schema[id_col].dataType.simpleString()
    source = records.select(
        F.col(id_col).alias("id"),
        F.encode(text_of() if text is None else F.coalesce(text, F.lit("")), "utf-8").alias("text"),
        F.lower(none if declared is None else declared).alias("declared"),
        F.coalesce(none if suffix is None else suffix, F.lit("")).alias("suffix"),
        F.coalesce(none if host is None else host, F.lit("")).alias("host"),
    )
    # ``logs`` are the log probabilities of all names before the host is considered.
    first = stored(
        map_batches(source, run, f"id {kind}, suffix string, host string, text_language string, logs array<double>")
    )

    def summed(each: Callable[[int], Column]) -> Column:
        return F.array(*(F.sum(each(i)) for i in range(len(names))))

    of_host = summed(lambda i: F.exp(F.col("logs")[i])).alias("of_host")
    hosts = stored(first.groupBy("suffix", "host").agg(F.count("*").alias("host_size"), of_host))
    of_all = summed(lambda i: F.col("of_host")[i])
    suffixes = hosts.groupBy("suffix").agg(F.sum("host_size").alias("suffix_size"), of_all.alias("of_suffix"))
    totals = [t or 0.0 for t in hosts.agg(of_all).first()[0]]
    overall = F.array(*(F.lit((t + 1) / (sum(totals) + len(names))) for t in totals))

    def score(log: Column, i: Column) -> Column:
        own = F.exp(log)
        by_suffix = (F.col("of_suffix")[i] - own + weight * overall[i]) / (F.col("suffix_size") - 1 + weight)
        by_host = (F.col("of_host")[i] - own + weight * by_suffix) / (F.col("host_size") - 1 + weight)
        return log + F.log(F.greatest(by_host, F.lit(1e-9)))

    counts = hosts.join(broadcast_if_small(suffixes, BROADCAST_ROWS), "suffix")
    joined = first.join(broadcast_if_small(counts, BROADCAST_ROWS), ["suffix", "host"])
    final = joined.select("id", "text_language", F.transform("logs", score).alias("scores"))
    final = final.select("*", F.array_max("scores").alias("most"))
    language = F.array(*map(F.lit, names))[F.array_position("scores", F.col("most")).cast("int") - 1]
    return final.select(
        F.col("id").alias(id_col),
        language.alias("language"),
        (1 / F.aggregate("scores", F.lit(0.0), lambda s, x: s + F.exp(x - F.col("most")))).alias("probability"),
        "text_language",
        (F.col("text_language").isNotNull() & (language != UNKNOWN)).alias("accepted"),
    )


def identify_documents(docs: DataFrame) -> DataFrame:
    """``identify`` for a table of documents, with ``lang`` as declared and ``source`` as host."""
    model = fit(docs, text_of(), F.col("lang"))
    return identify(docs, model, declared=F.col("lang"), host=F.col("source"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """``page_id`` with what a web page says about its language; null where it says nothing.

    ``text`` is the HTML without tags, comments, scripts and styles, ``declared`` the main part
    of ``<html lang>`` ("pt" for "pt-BR"), ``host`` the lower-case host of the URL and
    ``suffix`` its last label, such as "de".
    """

    @F.pandas_udf("string")
    def decoded(texts: pd.Series) -> pd.Series:
        return texts.map(html.unescape, na_action="ignore")

    ship_package(pages.sparkSession)
    shown = F.regexp_replace("html", HIDDEN, " ")
    host = F.lower(F.regexp_extract("url", HOST, 1))
    return pages.select(
        "page_id",
        decoded(F.regexp_replace(shown, TAG, " ")).alias("text"),
        F.nullif(F.lower(F.regexp_extract(shown, HTML_LANGUAGE, 1)), F.lit("")).alias("declared"),
        F.nullif(host, F.lit("")).alias("host"),
        F.nullif(F.regexp_extract(host, r"\.([^.\d][^.]*)\.?$", 1), F.lit("")).alias("suffix"),
    )


def identify_pages(pages: DataFrame) -> DataFrame:
    """``identify`` for a table of web pages (``page_id``, ``url``, ``html``), by all evidence they give."""
    found = stored(page_evidence(pages))  # read three times
    declared = F.col("declared")
    model = fit(found, F.col("text"), declared)
    return identify(
        found, model, "page_id", F.col("text"), declared, suffix=F.col("suffix"), host=F.col("host")
    )


def in_known_language(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``identify_documents`` does not accept, all columns unchanged."""
    marked = docs.select("text", "lang", "source", F.struct("doc_id", F.xxhash64(text_of())).alias("_row"))
    model = fit(docs, text_of(), F.col("lang"))
    found = identify(marked, model, "_row", declared=F.col("lang"), host=F.col("source"))
    gone = found.where("not accepted").select("_row.*").toDF("_id", "_hash").distinct()
    return without(docs, stored(gone))
