"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs.

A text is cut into paragraphs, and long ones into runs of about eight words.  A run ends at a
word that ends in one of a few letters, so after an insertion the next runs are the old ones again.  Every
piece is hashed to a wide vector of +1 and -1, and a fingerprint is the sum of the
vectors, each component modulo 2^24.  So it does not depend on the order of the pieces, and a piece is
inserted or deleted by adding or subtracting its vector: ``combined`` does it
for whole fingerprints.

The vectors of different pieces are nearly at right angles.  The product of two
fingerprints therefore estimates how many pieces the texts share, which
``likeness`` turns into a number from 0 to 1.

All of it is built from Spark's own column functions, row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirrorsync.llm.common import BROADCAST_ROWS, text_of
from mirrorsync.session import broadcast_if_small

WORD = r"[^\S\n]*+\S++"
#: Four words, more up to one that ends in a letter that a sixth or so of all words end in, but 20 at most.
PIECE = rf"(?s)(?:{WORD}){{1,4}}+(?:{WORD}(?<![dltдмь])){{0,15}}+(?:{WORD})?+\s?|\s++"
WIDTH = 64
DIGITS = 6  # hexadecimal digits of a component
MODULUS = 16**DIGITS


def pieces(text: Column) -> Column:
    """The text cut into pieces, white space included; joined they give it back."""
    return F.regexp_extract_all(text, F.lit(PIECE), F.lit(0))


def fingerprint(text: Column) -> Column:
    """``WIDTH`` components of ``DIGITS`` hexadecimal digits, in one string."""
    hashes = F.transform(pieces(text), lambda p: F.xxhash64(p))
    return F.aggregate(
        F.array(hashes),
        F.lit(""),
        lambda _, each: F.array_join(
            F.transform(F.sequence(F.lit(0), F.lit(WIDTH - 1)), lambda bit: _component(each, bit)), ""
        ),
    )


def _component(hashes: Column, bit: Column) -> Column:
    """Pieces whose hash has the bit, less those without it, as a residue in hexadecimal."""
    ones = F.aggregate(
        hashes, F.lit(0).cast("long"), lambda n, h: n + F.getbit(h, bit).cast("long")
    )
    return _hexadecimal(2 * ones - F.size(hashes))


def _hexadecimal(number: Column) -> Column:
    return F.lpad(F.hex(F.pmod(number, F.lit(MODULUS))), DIGITS, "0")


def components(fingerprint: Column) -> Column:
    """The fingerprint's numbers, from -MODULUS/2 up to MODULUS/2."""

    def number(i: Column) -> Column:
        digits = F.substring(fingerprint, i * DIGITS + 1, F.lit(DIGITS))
        value = F.conv(digits, 16, 10).cast("long")
        return F.when(value >= MODULUS // 2, value - MODULUS).otherwise(value)

    return F.transform(F.sequence(F.lit(0), F.lit(WIDTH - 1)), number)


def combined(one: Column, other: Column, sign: int = 1) -> Column:
    """The fingerprint of both texts' pieces together, or of ``one`` without ``other``'s (sign -1)."""
    sums = F.zip_with(components(one), components(other), lambda a, b: _hexadecimal(a + sign * b))
    return F.array_join(sums, "")


def likeness(one: Column, other: Column) -> Column:
    """The estimated share of pieces in common, 0 to 1; equal fingerprints give 1."""
    double = F.lit(0.0)
    both = F.zip_with(
        components(one),
        components(other),
        lambda a, b: F.struct((a * b).cast("double").alias("ab"), (a * a + b * b).cast("double").alias("aabb")),
    )
    sums = F.aggregate(
        both,
        F.struct(double.alias("ab"), double.alias("aabb")),
        lambda s, x: F.struct((s["ab"] + x["ab"]).alias("ab"), (s["aabb"] + x["aabb"]).alias("aabb")),
        lambda s: F.when(s["aabb"] > 0, 2 * s["ab"] / s["aabb"]).otherwise(0.0),
    )
    return F.when(one == other, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), sums)))


def with_next(docs: DataFrame, columns: list[str], rows_per_block: int = 1024) -> DataFrame:
    """Add ``next``: ``columns`` of the row with the next smaller ``doc_id``, as a struct.

    After the smallest id comes the largest; a single row is its own next.  Rows
    that repeat an id follow each other in the order of their ``columns``, and null
    ids count as smaller than all others.  Ids are whole numbers.

    Nothing is sorted as a whole.  The range of ids is cut into blocks of equal width,
    about ``rows_per_block`` rows each if ids are spread evenly, and a row finds its next
    within its block.  Only the first row of each block is also sent to the block above.
    """
    bounds = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    low, high, count = (b or 0 for b in bounds)
    width = max(1, (high - low) * rows_per_block // max(1, count))
    block = F.coalesce(F.floor((F.col("doc_id") - low) / width), F.lit(-1)).cast("long")
    rows = docs.withColumn("_block", block)

    blocks = rows.groupBy("_block").agg(F.max("doc_id").alias("_first"))
    down = Window.orderBy(F.desc("_block"))  # a row for each block, not for each document
    last = F.last("_block").over(down.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    heads = blocks.select("_first", F.coalesce(F.lag("_block").over(down), last).alias("_above"))
    heads = broadcast_if_small(heads, BROADCAST_ROWS)
    guests = rows.join(heads, F.col("doc_id").eqNullSafe(heads["_first"]))
    guests = guests.withColumn("_block", F.col("_above")).drop("_first", "_above")

    both = rows.withColumn("_guest", F.lit(False)).unionByName(guests.withColumn("_guest", F.lit(True)))
    order = Window.partitionBy("_block").orderBy("_guest", F.desc_nulls_last("doc_id"), *columns)
    following = F.lead(F.struct(*columns)).over(order)
    return both.withColumn("next", following).where("not _guest").drop("_block", "_guest")


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited version of it, and compare them.

    The edit replaces the last third of a text's characters (rounded down) by as many
    from the start of the next document's text, or all if it has fewer; ``with_next``
    says which document that is.  Null counts as empty.  Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, both fingerprints, and the likeness of the text to its edited
    version (``near_edited``) and to the next document (``near_next``).
    """
    text = text_of()
    rows = docs.select("doc_id", text.alias("text"), fingerprint(text).alias("fingerprint"))
    found = with_next(rows, ["text", "fingerprint"])
    length = F.char_length("text")
    third = F.floor(length / 3).cast("int")
    edited = F.concat(
        F.substring(F.col("text"), F.lit(1), length - third), F.substring(F.col("next.text"), F.lit(1), third)
    )
    compared = found.select(
        "doc_id",
        length.cast("long").alias("n_chars"),
        F.sha2(edited, 256).alias("edited_sha256"),
        "fingerprint",
        fingerprint(edited).alias("edited_fingerprint"),
        F.col("next.fingerprint").alias("following"),
    )
    return compared.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("following")).alias("near_next"),
    )
