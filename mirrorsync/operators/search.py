"""A full-text index of the stored corpus: which articles hold a word, and how often.

A word is a longest run of letters, marks and decimal digits, in lower case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorsync.session import broadcast_if_small

WORD = r"[\p{L}\p{M}\p{Nd}]+"
BETWEEN_WORDS = r"[^\p{L}\p{M}\p{Nd}]+"
#: One word as often as it stands in a sorted list, each time with its mark: " " in the text, "+" in a name.
SAME_WORD = r"([^ +]+)[ +](?:\1[ +])*+"
#: Repeated titles that are sent to every task instead of shuffling the articles against them.
REPEATED_LIMIT = 100_000
#: What a reader never sees: comments, scripts and styles.
HIDDEN = r"(?is)<!--.*?-->|<(script|style)(?=[\s/>])[^>]*>.*?</\1\s*>"
TAG = r"<[^>]*>"
#: References to characters that part words, as a space does.
PARTING = "&(?:amp|lt|gt|quot|nbsp);"
NUMBERED = "&#([0-9]+|[xX][0-9a-fA-F]+);"


def _character(reference: Column) -> Column:
    """The character of a reference such as "233" or "xE9"; a space if there is none."""
    digits = F.regexp_replace(reference, "^[xX]?0*(?=.)", "")
    number = F.when(reference.rlike("^[xX]"), F.conv(digits, 16, 10)).otherwise(digits).cast("int")
    code = F.when(F.length(digits) <= 7, number)
    # U+FEFF counts as a byte-order mark when decoded, so it is left to the last case.
    exists = code.between(0, 0xD7FF) | code.between(0xE000, 0xFEFE) | code.between(0xFF00, 0x10FFFF)
    return F.when(exists, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")).otherwise(F.lit(" "))


def shown_text(html: Column) -> Column:
    """The words of a page as a reader sees them; between them anything but words may stand."""
    text = F.regexp_replace(F.regexp_replace(html, HIDDEN, " "), TAG, " ")
    text = F.regexp_replace(text, PARTING, " ")
    characters = F.transform(F.regexp_extract_all(text, F.lit(NUMBERED), 1), _character)
    pieces = F.split(text, NUMBERED, -1)
    decoded = F.array_join(F.zip_with(pieces, characters, lambda p, c: F.concat(p, F.coalesce(c, F.lit("")))), "")
    return F.when(text.contains("&#"), decoded).otherwise(text)


def _words(articles: DataFrame) -> DataFrame:
    """(site, term, title, n_text, in_name): a row for each word of each row of ``articles``.

    An article's words are sorted, which puts equal ones side by side, so a task holds one article at a time.
    """
    names = F.array_join(F.concat(F.array("title"), F.coalesce("aliases.title", F.array().cast("array<string>"))), " ")
    in_names = F.concat(F.array_join(F.regexp_extract_all(names, F.lit(WORD), 0), "+ "), F.lit("+"))
    in_text = F.regexp_replace(shown_text(F.col("html")), BETWEEN_WORDS, " ")
    in_order = F.array_join(F.sort_array(F.split(F.lower(F.concat_ws(" ", in_text, in_names)), " ")), " ")
    marked = F.replace(F.concat(in_order, F.lit(" ")), F.lit("+ "), F.lit("+"))
    found = articles.select("site", "title", F.explode(F.regexp_extract_all(marked, F.lit(SAME_WORD), 0)).alias("same"))
    return found.select(
        "site",
        F.regexp_extract("same", "^[^ +]+", 0).alias("term"),
        "title",
        (F.length("same") - F.length(F.translate("same", " ", ""))).cast("long").alias("n_text"),
        F.endswith("same", F.lit("+")).alias("in_name"),
    )


def search_index(articles: DataFrame) -> DataFrame:
    """(site, term, title, n_text, in_name): a row for each word of each article.

    ``n_text`` counts the word in the article's text, ``in_name`` says whether its title or an alias
    has it.  Words are counted where their article is read.  Only those of titles that are stored more than
    once are shuffled, to add them up.
    """
    titles = articles.groupBy(F.col("site").alias("_site"), F.col("title").alias("_title"))
    repeated = titles.agg(F.count("*").alias("_rows")).where("_rows > 1")
    if repeated.isEmpty():
        return _words(articles)
    repeated = broadcast_if_small(repeated, REPEATED_LIMIT)
    same = F.col("site").eqNullSafe(F.col("_site")) & F.col("title").eqNullSafe(F.col("_title"))
    added_up = _words(articles.join(repeated, same, "left_semi")).groupBy("site", "term", "title").agg(
        F.sum("n_text").alias("n_text"), F.bool_or("in_name").alias("in_name")
    )
    return _words(articles.join(repeated, same, "left_anti")).unionByName(added_up)


def write_index(index: DataFrame, path: str) -> None:
    """Write the index in the order of its terms, so that looking one up reads only the row groups holding it."""
    key = ["site", "term", "title"]
    index.repartitionByRange(*key).sortWithinPartitions(*key).write.parquet(path)


def articles_with(index: DataFrame, site: str, terms: list[str]) -> DataFrame:
    """(title, in_names, n_text): the site's articles that hold all ``terms``, which are lower-case words.

    ``in_names`` is the number of terms in the article's names and ``n_text`` how often its text has any.
    """
    asked = sorted(set(terms))
    hits = index.where((F.col("site") == site) & F.col("term").isin(asked)).groupBy("title")
    found = hits.agg(
        F.count_if("in_name").alias("in_names"), F.sum("n_text").alias("n_text"), F.count("term").alias("held")
    )
    return found.where(F.col("held") == len(asked)).drop("held")
