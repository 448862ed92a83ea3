"""The text operators against plain Python versions, on small rows with odd cases.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import html
import os
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from mirrorsync.llm import (
    exact_dedup,
    fingerprints,
    language_id,
    mixing,
    near_dedup,
    quality,
    queries,
    sentencepieces,
    token_counts,
    token_files,
    url_filter,
)
from mirrorsync.llm.common import Remembered
from mirrorsync.llm.components import components
from mirrorsync.llm.words import WordTokens, split_words, word_array

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, id string"
WORDS = "the a of river stone walks under bright old tree and sings to every quiet morning bird".split()


def prose(seed: int, words: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(rng.choice(WORDS, words) + np.char.mod("%d", rng.integers(0, 50, words)))


LONG = prose(1, 5000)
TEXTS = [
    "one  two\tthree",
    "one two three",
    "",
    None,
    "One two three",
    " \n ",
    "<|endoftext|> it's é. ok! x.'s … é!",
    LONG,
    LONG.replace("river1 ", "lake ", 3),
    prose(2, 60),
    prose(2, 60) + " end",
    prose(3, 4),
    "a▁b  c ",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: nulls, empty and long texts, a repeated row, and columns that operators use inside."""
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 4 else None, 0, 7, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[9]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.length(text) % 3])
def test_copies_match_brute_force_even_when_digests_collide(docs, digest):
    found = exact_dedup.group_copies(docs, digest=digest)
    assert found.count() == len(TEXTS) + 1
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in TEXTS]
    for i, row in by_id(found).items():
        same = [j for j, t in enumerate(plain) if t == plain[i]]
        assert row["keep_id"] == same[0]
        assert row["group_size"] == len(same) + (9 in same)
        assert row["kept"] == (i == same[0])
        assert row["text_sha256"] == hashlib.sha256(plain[i].encode()).hexdigest()


def test_dropping_copies_leaves_one_row_of_each_text(docs, none):
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [0, 2, 4, 5, 6, 7, 8, 9, 10, 11, 12]
    assert exact_dedup.drop_copies(none).count() == 0


def test_network_learns_from_bytes_and_reads_the_end_of_a_text():
    good = [prose(i, 80) for i in range(120)]
    bad = [g + " " + "BUY NOW!! " * 8 for g in good]
    texts = [t.encode() for t in good + bad]
    network = quality.train(texts[:100] + texts[120:220], [1] * 100 + [0] * 100)
    scores = network.score(texts)
    assert (scores[100:120] > 0.5).all() and (scores[220:] < 0.5).all()
    one_by_one = [network.score([t])[0] for t in texts[:9]]
    np.testing.assert_allclose(scores[:9], one_by_one, rtol=1e-4)


def test_every_row_gets_a_quality_score(docs, none, spark):
    network = quality.fit(docs, spark.createDataFrame([(7, 1), (9, 0), (3, 1)], "doc_id long, quality int"), F.lit(True))
    scores = [r["score"] for r in quality.score(docs, network).collect()]
    assert len(scores) == len(TEXTS) + 1 and all(0 <= s <= 1 for s in scores)
    assert quality.score(none, quality.train([], [])).count() == 0


def test_automaton_agrees_with_regular_expressions():
    rng = np.random.default_rng(5)
    part = {"**": ".*", "*": "[^/]*", "?": "[^/]"}
    globs = ["".join(rng.choice(list("ab/?*"), n)) for n in rng.integers(0, 80, 60)]
    urls = ["".join(rng.choice(list("ab/"), n)) for n in rng.integers(0, 12, 200)]
    found = url_filter.Globs(globs).match([u.encode() for u in urls])
    for j, glob in enumerate(globs):
        tokens = re.findall(r"\*+|[^*]", glob)
        pattern = "".join(part.get(t[:2], re.escape(t)) for t in tokens)
        assert [bool(re.fullmatch(pattern, u)) for u in urls] == found[:, j].tolist()


def test_longest_url_rule_wins_for_a_host_and_its_subdomains(spark):
    rules = [url_filter.Rule("net", "/", "block"), url_filter.Rule("a.net", "/en/", "allow")]
    urls = {
        "http://A.net/en/1?x#y": ("a.net", "/en/1", "a.net/en/", "allow"),
        "http://b.a.net/de": ("b.a.net", "/de", "net/", "block"),
        "http://xa.net/en/": ("xa.net", "/en/", "net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://my-casino.org/": ("my-casino.org", "/", None, "block"),
        "a.net/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: tuple(r)[1:] for r in url_filter.judge(pages, rules).collect()}
    assert [found[i] for i in range(len(urls))] == list(urls.values())


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_match_all_pairs(spark, none):
    texts = list(TEXTS)
    passage = prose(50, 60)
    for family in range(4):
        base = prose(100 + family, 150).split()
        for copy in range(12):
            edited = list(base)
            for place in np.random.default_rng(copy).integers(0, 150, copy):
                edited[place] = f"edit{copy}"
            texts.append(" ".join(edited))
    texts += [passage + " " + prose(200 + i, 30 + 5 * i) for i in range(15)]
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            old, new = max(group[i], group[j]), min(group[i], group[j])
            group = [new if g == old else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = by_id(near_dedup.group_near_copies(docs))
    assert [found[i]["component_id"] for i in range(len(texts))] == group
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert near_dedup.group_near_copies(none).count() == 0


def test_components_of_a_chain_a_star_and_a_cycle(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 120)] + [(200, 201), (201, 202), (202, 200)]
    roots = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {n: n // 100 * 100 for n in [*range(21), *range(100, 120), 200, 201, 202]}


def test_token_counts_and_files_match_the_library(docs, none, spark, tmp_path):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    for frequent in (3, 200_000):
        counts = token_counts.count_tokens(docs, path, frequent=frequent)
        assert counts.count() == len(TEXTS) + 1
        assert {i: r["n_tokens"] for i, r in by_id(counts).items()} == dict(enumerate(map(len, ids)))
    token_files.write_tokens(docs, path, f"{tmp_path}/tokens", end_token=1)
    rows = sorted(token_files.read_tokens(spark, f"{tmp_path}/tokens").collect(), key=lambda r: r["start"])
    start = 0
    for row, i in zip(rows, sorted([*range(len(TEXTS)), 9]), strict=True):
        data = np.array([*ids[i], 1], "<u4")
        assert tuple(row) == (i, start, len(data), zlib.crc32(data.tobytes()))
        start += len(data)
    assert token_counts.count_tokens(none, path).count() == 0
    token_files.write_tokens(none, path, f"{tmp_path}/empty", end_token=1)


def test_common_words_are_computed_once_within_a_bound_of_memory():
    seen = []

    def upper(words: list[str]) -> list[bytes]:
        seen.extend(words)
        return [w.upper().encode() for w in words]

    known = Remembered(upper, most=20_000)
    for i in range(300):
        assert list(known([["the", f"w{i}"], [], [f"w{i}", "the"]])) == [f"THEW{i}".encode(), b"", f"W{i}THE".encode()]
    assert seen.count("the") == 1 and len(known.now) + len(known.before) < 120


def test_a_word_is_looked_up_once_however_often_it_occurs():
    class Counted(dict):
        looked_up = 0

        def __getitem__(self, word):
            self.looked_up += 1
            return super().__getitem__(word)

    encoder = WordTokens(tokenizer("word_bpe_49k.json"))
    encoder.known.now = known = Counted()
    short, none, long = encoder.encode([b"the cat, the dog", b"", b"the cat " * 1000])
    assert (len(short), len(none), len(long)) == (5, 0, 2000)
    assert long.tolist() == short[:2].tolist() * 1000
    assert known.looked_up == len({"the", "cat", ",", "dog"})


def test_words_are_the_same_as_an_array():
    rng = np.random.default_rng(7)
    letters = [*"abZé漢9.,;#'-_ \t\n\v\f\r\x1c\x85\xa0"]  # random texts, made up for the test
    texts = ["".join(rng.choice(letters, n)).encode() for n in rng.integers(0, 30, 500)]
    split = [split_words(t) for t in texts]
    words, before = word_array(texts)
    assert words.to_pylist() == sum(split, [])
    assert before.tolist() == np.cumsum([len(s) for s in split]).tolist()


def test_packed_numbers_come_back():
    for numbers in ([], [0], [255, 256, 65535, 65536, 2**24, 2**32 - 1, 7], list(range(1000))):
        packed = token_files.pack(np.array(numbers, np.uint32))
        assert token_files.unpack(*packed, len(numbers)).tolist() == numbers


def test_languages_are_told_apart_and_noise_is_not_accepted(spark, none):
    english = "the quick brown fox jumps over the lazy dog and then it sleeps in the warm sun "
    german = "der schnelle braune fuchs springt über den faulen hund und schläft dann in der sonne "
    model = language_id.train([english.encode(), german.encode()] * 3, ["en", "de"] * 3)
    noise = "".join(np.random.default_rng(3).choice(list(english.replace(" ", "")), 600))
    rows = [(1, english, "de", "h"), (2, german, None, None), (3, None, None, "h"), (4, "12 34", None, "h"), (5, noise, None, "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = by_id(language_id.identify(docs, model, declared=F.col("lang"), host=F.col("source")))
    assert [found[i]["language"] for i in (1, 2)] == ["en", "de"]
    assert [found[i]["accepted"] for i in range(1, 6)] == [True, True, False, False, False]
    assert language_id.identify(none, model, declared=F.col("lang")).count() == 0


def test_hosts_without_a_path_are_judged_like_their_root(spark):
    urls = ["http://casino-win.example.com", "http://casino-win.example.com?ref=x", "http://casino-win.example.com/", "http://tea.example.com", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = sorted(url_filter.judge(pages, []).collect())
    assert [r["verdict"] for r in found] == ["block", "block", "block", "allow", "allow"]
    assert [r["path"] for r in found] == ["", "", "/", "", ""]


def test_near_copies_are_dropped_by_id_and_text(spark):
    a, b, c = (prose(i, 200) for i in (31, 32, 33))
    rows = [(1, a), (2, a + " end"), (2, b), (None, a + " more"), (None, c), (None, c + " end")]
    left = near_dedup.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["text"][:200]) for r in left) == sorted([(1, a[:200]), (2, b[:200]), (0, c[:200])])


def test_every_declared_language_is_learned_whatever_the_copies(spark):
    rare = [(i, prose(i, 9) + f" {chr(97 + i) * 4}" * 9, "x" + chr(97 + i), "h", 0, 0, "") for i in range(20)]
    rows = [(i, prose(i, 9), "en", "h", 0, 0, "") for i in range(20, 9000)]
    docs = spark.createDataFrame(rare + rows, SCHEMA)
    model = language_id.fit(docs, F.col("text"), F.col("lang"))
    assert model.languages == ["en", *(r[2] for r in rare)]
    found = by_id(language_id.identify(docs, model, declared=F.col("lang"), host=F.col("source")))
    assert [found[i]["language"] for i in range(20)] == model.languages[1:]
    copies = docs.where("doc_id < 300").crossJoin(spark.range(30).toDF("copy")).select(docs.columns)
    again = language_id.fit(docs.unionByName(copies), F.col("text"), F.col("lang"))
    np.testing.assert_array_equal(model.trigrams, again.trigrams)


def test_pages_are_judged_by_text_markup_and_address(spark):
    english = "the quick brown fox jumps over the lazy dog and then it sleeps in the warm sun "
    german = "der schnelle braune fuchs springt &uuml;ber den faulen hund und schl&auml;ft dann in der sonne "
    page = "<!-- <html lang='fr'> --><HTML class='a' LANG=\"{}\"><script>var t = '</p>';</script><p title='a>b'>{}</p>"
    rows = [(i, f"https://www.h{i}.example.org/", page.format("en-GB", english)) for i in range(10)]
    rows += [(10 + i, f"http://me@H{i}.example.DE:80?x=1", page.format("de", german)) for i in range(10)]
    rows += [(20, "https://new.example.de/a", "<p>in"), (21, "https://new.example.org/a", "<p>in"), (22, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    told = {r["page_id"]: r for r in language_id.page_evidence(pages).collect()}
    assert [told[0][c] for c in ("declared", "host", "suffix")] == ["en", "www.h0.example.org", "org"]
    assert [told[10][c] for c in ("declared", "host", "suffix")] == ["de", "h0.example.de", "de"]
    assert told[10]["text"].split() == html.unescape(german).split()
    found = {r["page_id"]: r for r in language_id.identify_pages(pages).collect()}
    assert [found[i]["language"] for i in range(22)] == ["en"] * 10 + ["de"] * 10 + ["de", "en"]
    assert len(found) == 23 and not found[22]["accepted"]


def test_every_document_and_every_page_gets_a_language(spark, odd):
    found = queries.document_languages(spark, odd).select("doc_id", "page_id").collect()
    docs, pages = (spark.read.parquet(f"{odd}/{t}.parquet").collect() for t in ("documents", "pages"))
    assert len(found) == len(docs) + len(pages)
    for key, rows in (("doc_id", docs), ("page_id", pages)):
        assert sorted(r[key] for r in rows if r[key] is not None) == sorted(r[key] for r in found if r[key] is not None)


def test_fingerprints_add_up_and_ignore_order(spark):
    row = spark.range(1).select(
        *(fingerprints.fingerprint(F.lit(t)).alias(n) for n, t in {"ab": "a\nb\n", "ba": "b\na\n", "a": "a\n", "b": "b\n", "none": ""}.items())
    )
    row = row.select("*", fingerprints.combined(F.col("a"), F.col("b")).alias("sum"), fingerprints.combined(F.col("ab"), F.col("b"), -1).alias("rest")).first()
    assert row["ab"] == row["ba"] == row["sum"] != row["a"]
    assert row["rest"] == row["a"] and set(row["none"]) == {"0"}


def test_edited_texts_use_the_next_document(docs, none):
    found = by_id(fingerprints.compare_edits(docs.dropDuplicates(["doc_id"])))
    for i, text in enumerate(TEXTS):
        text, after = text or "", TEXTS[i - 1] or ""
        edited = text[: len(text) - len(text) // 3] + after[: len(text) // 3]
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i]["n_chars"] == len(text) and 0 <= found[i]["near_next"] <= 1
    assert found[7]["near_edited"] > found[7]["near_next"]
    assert fingerprints.compare_edits(none).count() == 0


def test_mix_meets_targets_and_repeats_exactly(spark, none):
    rows = [(i, prose(i, 5 + i % 40), ["x", "y", "z", None][min(3, i % 11)]) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    report = mixing.mix_report(docs).toPandas().merge(docs.select("doc_id", "source").toPandas(), on="doc_id")
    sums = report.groupby("source", dropna=False).agg({"size": "sum", "target": "first", "taken": "sum"})
    goal = {s: 0.0 for s in sums.index}
    room, left = dict(zip(sums.index, 3 * sums["size"], strict=True)), float(sums["size"].sum())
    weights = dict(zip(sums.index, [1, 2, 3, 1], strict=True))
    while left > 1e-6:  # share by weight, stop at the caps, share what is over again
        still = {s: w for s, w in weights.items() if goal[s] < room[s] - 1e-9}
        shares = {s: min(left * w / sum(still.values()), room[s] - goal[s]) for s, w in still.items()}
        goal = {s: g + shares.get(s, 0) for s, g in goal.items()}
        left -= sum(shares.values())
    np.testing.assert_allclose(sums["target"], list(goal.values()), rtol=1e-6)
    np.testing.assert_allclose(sums["taken"], sums["target"], rtol=0.01)
    assert (report["taken"] <= 3 * report["size"]).all()
    mixed = mixing.mix(docs.repartition(2)).groupBy("doc_id").count().toPandas()
    copies = dict(zip(mixed["doc_id"], mixed["count"], strict=True))
    assert all(t == s * copies.get(i, 0) for i, s, t in report[["doc_id", "size", "taken"]].itertuples(index=False))
    assert mixing.mix_report(none).count() == 0 and mixing.mix(none).count() == 0


def test_pieces_match_the_library_and_tile_the_text(docs, none):
    import sentencepiece

    path = tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    found = by_id(sentencepieces.decode(sentencepieces.encode(docs, path), path))
    assert found == by_id(sentencepieces.encode(docs, path, decoded=True))
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "")
        assert found[i]["ids"] == ids and found[i]["decoded"] == (library.decode(ids) if ids else "")
        assert found[i]["ends"] == sorted(found[i]["ends"])
        assert not ids or found[i]["ends"][-1] == len(text.encode())
    assert sentencepieces.encode(none, path).count() == 0


def test_normalising_with_a_compiled_map_matches_the_library():
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(library.serialized_model_proto())
    normalise = sentencepieces.Normaliser(model.normalizer_spec)
    for text in ["", "  ", " a  b ", "ﬁne ｆｕｌｌ  ①", "é x　", "ﬃ​z\tq\n", "カﾞ"]:
        done, origin = normalise(text.encode())
        assert done.decode() == library.Normalize(text)
        assert len(origin) == len(done) + 1 and origin[-1] == len(text.encode())


def test_one_inserted_word_leaves_a_long_paragraph_alike(spark):
    rng = np.random.default_rng(4)
    text = " ".join("".join(rng.choice(list("abcdefghijklmnopqrst"), 6)) for _ in range(4000))
    row = spark.createDataFrame([(text, "new " + text, text[: len(text) // 2])], "text string, longer string, half string")
    whole, longer, half = (fingerprints.fingerprint(F.col(c)) for c in row.columns)
    joined = F.array_join(fingerprints.pieces(F.col("text")), "") == F.col("text")
    found = row.select(fingerprints.likeness(whole, longer), fingerprints.likeness(whole, half), joined).first()
    assert found[0] > 0.95 and 0.3 < found[1] < 0.95 and found[2]


CLASHING = (
    "draws _source _size _hash _block _row _id _copy _text wanted shard doc row salt digest keep_id value hub hashes "
    "n id next language host suffix limit only target size taken label score accepted"
).split()


def test_columns_may_have_any_name(docs, spark):
    """Every column that an operator makes for itself also exists in the documents."""
    named = docs.select("doc_id", "text", "lang", "source", "n_chars", *[F.lit(i).alias(c) for i, c in enumerate(CLASHING)])
    for operator in (exact_dedup.drop_copies, near_dedup.drop_near_copies, language_id.in_known_language):
        found, plain = operator(named), operator(docs)
        assert found.columns == named.columns
        assert sorted(map(repr, found.select("doc_id", "text").collect())) == sorted(map(repr, plain.select("doc_id", "text").collect()))
        assert found.select(CLASHING).distinct().count() == 1
    mixed = mixing.mix(named, shard_col=None)
    assert mixed.columns == named.columns and mixed.select(CLASHING).distinct().count() == 1
    assert mixing.mix(named).columns == [c for c in named.columns if c != "shard"] + ["shard"]
    report = [sorted(map(repr, mixing.mix_report(d).collect())) for d in (named, docs)]
    assert report[0] == report[1]
    for query in (exact_dedup.group_copies, near_dedup.group_near_copies, fingerprints.compare_edits, language_id.identify_documents):
        assert query(named).count() == docs.count()


def test_a_repeated_id_gives_one_text_to_learn_from(spark, monkeypatch):
    docs = spark.createDataFrame([(1, f"text {i}") for i in range(60)] + [(2, "other")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    monkeypatch.setattr(quality, "train", lambda texts, marks: (texts, marks))
    assert quality.fit(docs, labels, F.lit(True)) == ([b"text 0", b"other"], [1, 0])


def test_the_pipeline_keeps_one_copy_of_clean_documents_and_encodes_them(spark, tmp_path):
    import corpus_pipeline

    texts = [prose(seed, 80) for seed in range(20, 40)]
    texts += [texts[0], texts[1].replace(" ", "  "), texts[2] + " end", None, "", "12345 67890 !!"]
    rows = [(i, t, "en", f"s{i % 3}", 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        found = stage(spark, found, str(tmp_path))
        assert found.columns == docs.columns
    assert sorted(r.doc_id for r in found.collect()) == list(range(20))
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in tokens} <= set(range(20)) and len(tokens) >= 15 and all(len(r.ids) for r in tokens)


def test_sketches_are_shuffled_once_for_both_documents_of_a_pair(spark, scratch):
    spark.createDataFrame([(b"x", [1, 2]), (b"y", [2, 3]), (b"z", [4])], "digest binary, hashes array<long>").write.parquet(f"{scratch}/sets")
    spark.createDataFrame([(b"x", b"y"), (b"z", b"x"), (b"z", b"gone")], "a binary, b binary").write.parquet(f"{scratch}/pairs")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = near_dedup._with_both(spark.read.parquet(f"{scratch}/pairs"), spark.read.parquet(f"{scratch}/sets"))
        found = found.select("a", "b", "one.hashes", "other.hashes")
        assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()
        rows = {(bytes(r[0]), bytes(r[1])): (r[2], r[3]) for r in found.collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert rows == {(b"x", b"y"): ([1, 2], [2, 3]), (b"z", b"x"): ([4], [1, 2])}
