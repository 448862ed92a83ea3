"""Spelling variants: words one letter apart, and the common form that a rare one stands for.

Two words are near if one letter inserted, deleted or replaced turns one into the other.  They
are found by walking a trie of all words, as a table, for all words at once:

* A state is (word, position, node, edits).  Level by level the states at the nodes of one
  depth are joined with those nodes' edges.  A state without an edit follows its word and also
  branches, by a replaced or an added letter; one with an edit must follow its word.
* One edit leaves the first or the second half of a word as it is.  Each word is therefore in the
  trie twice, forwards and backwards, and starts at the node of its first half, deep
  enough that few edges leave it.
* An edge carries a sketch of all endings below it.  Most states whose word cannot be completed
  there are never made.
* A state that has read its whole word at the end of another has found a near word.  Deleted
  letters need no states: the shorter word finds the longer one.

A level is one round, so words of more than ``LONGEST`` letters, which text without spaces
may hold, are matched by their unchanged half instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorsync.llm.common import stored, text_of

SHORTEST = 7
LEAST_USES = 2
#: How many times more often than a word its form must occur.
MORE_COMMON = 10
LONGEST = 32
SKETCHES = 3
#: Before a word read forwards or backwards.
FORWARDS, BACKWARDS = ">", "<"


def runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for each run of Latin letters in the texts, as often as it occurs.

    Only A-Z are lower-cased.  Runs below ``SHORTEST`` letters are left out; null texts have none.
    """
    found = F.regexp_extract_all(text_of(), F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{SHORTEST},}}"), F.lit(0))
    upper = "".join(map(chr, range(65, 91)))
    return docs.select("doc_id", F.explode(found).alias("word")).withColumn(
        "word", F.translate("word", upper, upper.lower())
    )


def _spelled(word: Column) -> Column:
    """The word as the trie holds it, forwards and backwards, with the depth of the node it starts at."""
    half = F.floor(F.length(word) / 2)
    ways = [
        F.struct(F.concat(F.lit(FORWARDS), word).alias("spelled"), (1 + half).alias("start")),
        F.struct(
            F.concat(F.lit(BACKWARDS), F.reverse(word)).alias("spelled"),
            (1 + F.length(word) - half).alias("start"),
        ),
    ]
    return F.inline(F.array(*ways))


def _rest(spelled: Column, position: Column) -> Column:
    """A number for the letters after the first ``position`` ones."""
    return F.xxhash64(F.substring(spelled, position + 1, F.length(spelled)))


def _bits(rest: Column) -> dict[str, Column]:
    """The bit that stands for these letters in each of ``SKETCHES`` sets of 64."""
    one = F.lit(1).cast("long")
    return {f"s{k}": F.call_function("shiftleft", one, F.shiftright(rest, 6 * k).bitwiseAND(63).cast("int")) for k in range(SKETCHES)}


def _edges(spelled: DataFrame) -> DataFrame:
    """The trie, one row for each edge: ``depth`` and ``node`` (the letters that lead to it) and the ``letter`` it adds.

    ``s0``, ``s1``, ... hold a bit for what follows the edge in each word, and ``ends`` says whether a word ends there.
    Edges above every word's start are left out.
    """
    lowest = 2 + SHORTEST // 2
    depths = F.explode(F.sequence(F.lit(lowest), F.length("spelled"))).alias("depth")
    steps = spelled.select("spelled", depths).select(
        "depth",
        F.left("spelled", "depth").alias("node"),
        (F.col("depth") == F.length("spelled")).alias("ends"),
        _rest(F.col("spelled"), F.col("depth")).alias("rest"),
    )
    sets = (F.bit_or(bit).alias(name) for name, bit in _bits(F.col("rest")).items())
    edges = steps.groupBy("depth", "node").agg(F.max("ends").alias("ends"), *sets)
    above = F.col("depth") - 1
    edges = edges.withColumns({"letter": F.right("node", F.lit(1)), "node": F.left("node", above), "depth": above})
    return edges.repartitionByRange("depth", "node")  # a level then lies in few files


def _moved(states: DataFrame, edges: DataFrame) -> DataFrame:
    """Where the edges lead the states of one level: ``spelled``, ``position`` and ``node``, after one edit."""
    spelled, position = F.col("spelled"), F.col("position")
    states = states.withColumns(
        {
            "here": F.substring(spelled, position + 1, F.lit(1)),
            "from_here": _rest(spelled, position),
            "from_next": _rest(spelled, position + 1),
            "left": F.length(spelled) - position,
        }
    )

    def leads_to(rest: str, left: Column) -> Column:
        """Whether a word below the edge may have these letters left; surely, if none are."""
        may = F.col("ends") | (left > 0)
        for name, bit in _bits(F.col(rest)).items():
            may = may & (F.col(name).bitwiseAND(bit) != 0)
        return may

    onward = (F.col("left") > 0) & leads_to("from_next", F.col("left") - 1)
    other, fresh = F.col("letter") != F.col("here"), F.col("edits") == 0
    step = onward & (fresh == other)  # replace a letter, or follow the word after the edit
    insert = fresh & other & leads_to("from_here", F.col("left"))
    to = F.explode(F.array_compact(F.array(F.when(step, position + 1), F.when(insert, position))))
    return states.join(edges, "node").where(step | insert).select("spelled", to.alias("position"), F.concat("node", "letter").alias("node"))


def _walked(words: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of near words, found level by level in the trie of ``words``."""
    spelled = stored(words.select(_spelled(F.col("word"))))
    edges = stored(_edges(spelled.select("spelled")))
    deepest = spelled.agg(F.max(F.length("spelled"))).first()[0] or 0
    found, edited = [], None
    for depth in range(1 + SHORTEST // 2, deepest + 1):
        here = F.lit(depth)
        states = spelled.where((F.col("start") <= here) & (F.length("spelled") >= here)).select(
            "spelled", here.alias("position"), F.left("spelled", here).alias("node"), F.lit(0).alias("edits")
        )
        if edited is not None:
            states = states.unionByName(edited.where(F.col("position") < F.length("spelled")).withColumn("edits", F.lit(1)))
        edited = stored(_moved(states, edges.where(F.col("depth") == here).drop("depth")))
        found.append(edited.where(F.col("position") == F.length("spelled")).select("spelled", "node"))
    if not found:
        return words.select(F.col("word").alias("a"), F.col("word").alias("b")).limit(0)
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)

    def word(column: str) -> Column:
        letters = F.substring(F.col(column), F.lit(2), F.length(column))
        return F.when(F.startswith(F.col(column), F.lit(BACKWARDS)), F.reverse(letters)).otherwise(letters)

    return pairs.select(word("spelled").alias("a"), word("node").alias("b"))


def _matched_by_half(words: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of near words among long ones: those that share a half are compared."""
    spelled = words.select("word", _spelled(F.col("word")))
    halves = spelled.select("word", F.length("word").alias("size"), F.left("spelled", "start").alias("half"))
    sizes = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size")
    others = words.select(F.col("word").alias("other"), sizes)
    half = F.floor(F.col("size") / 2)
    ways = F.array(
        F.concat(F.lit(FORWARDS), F.left("other", half)),
        F.concat(F.lit(BACKWARDS), F.left(F.reverse("other"), F.col("size") - half)),
    )
    others = others.select("other", "size", F.explode(ways).alias("half"))
    near = F.levenshtein("word", "other", 1) == 1
    return halves.join(others, ["size", "half"]).where(near).select(F.col("word").alias("a"), F.col("other").alias("b"))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words in ``words`` (distinct ``word``), each in both orders: ``word``, ``near``."""
    pairs = _walked(words.where(F.length("word") <= LONGEST + 1)).unionByName(
        _matched_by_half(words.where(F.length("word") >= LONGEST))
    )
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    orders = (F.struct(F.col(x).alias("word"), F.col(y).alias("near")) for x, y in ("ab", "ba"))
    return pairs.select(F.inline(F.array(*orders)))


def _rooted(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last of its forms, for words that have a ``form``.

    Each form is ``MORE_COMMON`` times as frequent as the one before it, so chains are
    short; every turn doubles the distance covered.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        further = stored(reached.join(ahead, "root", "left"))
        reached = further.select("word", F.coalesce("further", "root").alias("root"))
        if further.where("further IS NOT NULL").isEmpty():
            return reached


def group_variants(words: DataFrame) -> DataFrame:
    """For each word that occurs ``LEAST_USES`` times or more, the form it is a variant of.

    ``words`` has a row for every use of a ``word``; null and shorter words than ``SHORTEST`` are
    ignored.  Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.  A word's ``form`` is its most frequent near
    word (of equals, the first in code-point order), if that is ``MORE_COMMON`` times as
    frequent, else null.  ``root`` follows forms to the last; a word without a form is its own.
    """
    uses = words.where(F.length("word") >= SHORTEST).groupBy("word").agg(F.count("*").alias("n"))
    counts = stored(uses.where(F.col("n") >= LEAST_USES))
    near = near_words(counts.select("word")).join(counts.withColumnsRenamed({"word": "near", "n": "near_n"}), "near")
    best = near.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    common = -F.col("best.less") >= MORE_COMMON * F.col("n")
    found = stored(
        counts.join(best, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(common, F.col("best.near")).alias("form"),
            F.when(common, -F.col("best.less")).alias("form_n"),
        )
    )
    roots = _rooted(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def spelling_variants(docs: DataFrame) -> DataFrame:
    """:func:`group_variants` of all words in the texts of ``docs``."""
    return group_variants(runs(docs))
