"""The text operators against brute force, library results and round trips, on small tables with odd rows."""

import os
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from helixframe.llm import web_archive as wa
from helixframe.llm.components import connected_components
from helixframe.llm.decontamination import mark_contamination
from helixframe.llm.joins import BROADCAST_ROWS, join_small
from helixframe.llm.knn_join import nearest_by_inner_product
from helixframe.llm.language_id import fit_languages, predict_languages
from helixframe.llm.line_dedup import drop_repeated_lines
from helixframe.llm.near_duplicates import near_duplicates
from helixframe.llm.piece_encoding import decode_ids, encode_texts, load_model, read_model
from helixframe.llm.quality import fit_quality, score_quality
from helixframe.llm.suffix_tree import fit_suffix_tree, score_texts
from helixframe.llm.token_files import EliasFano, load_encoder, read_token_files, read_tokenizer, write_token_files

SCHEMA = "doc_id long, text string"
# made up for these tests: gaps, odd characters, marks that the tokenisers use themselves, nothing at all
ODD = [None, "", " ", "  a", "a ", "a  b", "a   b\n\n c", "x\n \ny", "▁▁a", "漢字 テスト", "ababababab", "aaaaaaa", " " * 40 + "x",
       "<s> <0x0A>", "\t\tfoo", "don't 's <|endoftext|>", "a　 b", "thethethe the"]
WORDS = [f"word{i}" for i in range(400)]


def _text(seed: int, n: int = 60) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def test_pieces_equal_the_library(spark, tokenizers):
    import sentencepiece

    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ODD + [_text(i) for i in range(20)]
    ids, bounds = load_model(read_model(path)).encode(pa.array(texts, pa.string()))
    expected = [library.encode(t or "", add_bos=True, add_eos=True) for t in texts]
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == expected
    df = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    got = decode_ids(encode_texts(df, read_model(path), decoded="at_once"), read_model(path)).orderBy("doc_id").collect()
    assert [r["decoded"] for r in got] == [r["at_once"] for r in got] == [library.decode(e) for e in expected]


def test_token_files_round_trip(spark, tokenizers, out_dir):
    from tokenizers import Tokenizer

    tokenizer = read_tokenizer(os.path.join(tokenizers, "byte_bpe_50k.json"))
    library = Tokenizer.from_str(tokenizer)
    df = spark.createDataFrame([(3 * i, t) for i, t in enumerate(ODD)], SCHEMA).repartition(3)
    write_token_files(df, f"{out_dir}/tokens", tokenizer, shard_ids=20)
    start = 0
    for row, text in zip(read_token_files(spark, f"{out_dir}/tokens").orderBy("doc_id").collect(), ODD, strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_cut_texts_encode_as_whole_ones(tokenizers):
    from tokenizers import Tokenizer

    tokenizer = read_tokenizer(os.path.join(tokenizers, "byte_bpe_50k.json"))
    rng = np.random.default_rng(2)
    # made up for this test: letters, marks and all kinds of white space in any order
    signs = ["a", "Bc", "é", "…", "7", ".", ",", "!", ")", "'s", "'", " ", " ", "\n", "\n", "\r", "\t", "\u00a0", "<|endoftext|>", "字"]
    texts = ["".join(rng.choice(signs, rng.integers(0, 14))) for _ in range(20_000)]
    ids, sizes = load_encoder(tokenizer).encode(pa.array(texts))
    expected = [e.ids for e in Tokenizer.from_str(tokenizer).encode_batch(texts, add_special_tokens=False)]
    assert sizes.tolist() == [len(e) for e in expected]
    assert ids.tolist() == [i for e in expected for i in e]


def test_elias_fano_finds_every_number():
    for values in ([], [0], [5, 5, 5], np.sort(np.random.default_rng(1).integers(0, 10**6, 2000))):
        coded = EliasFano.from_bytes(memoryview(EliasFano.of(np.array(values, np.int64)).to_bytes()))
        assert coded.all().tolist() == list(values) == [coded[i] for i in range(len(coded))]


def test_near_duplicates_link_through_others(spark):
    words = _text(1, 100).split()
    second = words[:-3] + ["new1", "new2", "new3"]
    third = ["other1", "other2", "other3"] + second[3:]
    texts = [" ".join(words), " ".join(second), " ".join(third), _text(2), _text(2).upper(), "two words", "two words", None, ""]
    got = near_duplicates(spark.createDataFrame(list(enumerate(texts)), SCHEMA), 3, 85).orderBy("doc_id").collect()
    assert [r["component_id"] for r in got] == [0, 0, 0, 3, 3, 5, 5, 7, 8]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(30, 31), (5, 5), (None, 1)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(21)} | {30: 30, 31: 30}


def test_lines_up_to_two_edits_go(spark):
    line = "a line that many documents hold"
    texts = [f"{line}\n{_text(1)}", f"{_text(2)}\n{line[:5]}X{line[6:]}s", f"{line}!!!\n{_text(3)}\n\nshort\nshort", f"{_text(1)}", None]
    got = drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == [texts[0], _text(2), f"{line}!!!\n{_text(3)}\n\nshort", "", None]
    assert [r["dropped_lines"] for r in got] == [0, 1, 0 + 1, 1, 0]


def test_extra_columns_may_have_any_name(spark):
    line = "a line that is long enough to be compared"
    docs = spark.createDataFrame([(1, line, 5, [1], "x"), (2, f"{line}\nother", 6, [2], "y")],
                                 "doc_id long, text string, drops int, kept_lines array<int>, dropped_from string")
    rows = drop_repeated_lines(docs).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(1, line, 5, [1], "x", 0), (2, "other", 6, [2], "y", 1)]


def test_lines_of_copies_go_unless_left_whole(spark):
    lines = [_text(i, 20) for i in range(10, 20)]
    copy, half = [*lines[:9], _text(30, 20)], [*lines[:6], *[_text(i, 20) for i in range(31, 35)]]
    texts = ["\n".join(t) for t in (lines, lines, copy, half)]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    got = [r["text"] for r in drop_repeated_lines(docs).orderBy("doc_id").collect()]
    assert got == [texts[0], "", copy[9], "\n".join(half[6:])]
    left = [r["text"] for r in drop_repeated_lines(docs, leave_percent=80).orderBy("doc_id").collect()]
    assert left == [*texts[:3], "\n".join(half[6:])]


def test_long_lists_are_not_sent_to_every_task(spark):
    for n, sent in ((5, True), (BROADCAST_ROWS + 1, False)):
        lists = spark.range(1).select("id", F.sequence(F.lit(1), F.lit(n)).alias("list"))
        joined = join_small(spark.range(9), lists, "id", "left", F.size("list"))
        assert ("strategy=broadcast" in joined._jdf.queryExecution().optimizedPlan().toString()) == sent


def test_passages_of_test_items_are_cut_out(spark):
    item = _text(5, 14)
    texts = [f"Before. {item.upper()}! After", _text(6), " ".join(item.split()[:9]), "Tiny, item", None]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    items = spark.createDataFrame([(7, item), (7, item), (8, "tiny item"), (9, None), (10, "")], "item_id long, text string")
    got = mark_contamination(docs, items, clean=True).orderBy("doc_id").collect()
    assert [(r["n_hit"], r["items"]) for r in got] == [(14, [7]), (0, []), (0, []), (2, [8]), (0, [])]
    assert got[0]["clean_text"] == "Before. ! After" and got[1]["clean_text"] == texts[1]


def test_neighbours_equal_brute_force(spark):
    x = np.random.default_rng(3).integers(-50, 50, (300, 8))
    x[100:140] = x[0]  # a vector that many share
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [1, None])], "id long, vector array<long>")
    got = nearest_by_inner_product(df, df.where("id % 50 = 0"), 5, pivots=8).collect()
    expected = []
    for q in range(0, 300, 50):
        s = x @ x[q]
        order = [i for i in np.lexsort((np.arange(300), -s)) if i != q][:5]
        expected += [(q, k + 1, int(i), int(s[i])) for k, i in enumerate(order)]
    assert sorted(map(tuple, got)) == expected


def test_archives_convert_and_read_back(spark, out_dir):
    pages = spark.createDataFrame([(1, "http://a/", "x" * 1200), (2, "http://b/", "x" * 1200), (3, None, None), (4, "http://c/ d", "é")],
                                  "page_id long, url string, html string")
    records = wa.convert_arc(wa.pages_as_arc(pages)).withColumn("n", F.regexp_extract("archive", r"(\d+)", 1).cast("long"))
    wa.write_warc(wa.mark_revisits(records, "n"), f"{out_dir}/warc")
    got = {r["archive"]: r for r in wa.read_warc(spark, f"{out_dir}/warc").collect()}
    assert [got[f"page-{i}.arc"]["record_type"] for i in (1, 2, 3, 4)] == ["revisit", "response", "response", "response"]
    assert got["page-1.arc"]["refers_to"] == got["page-2.arc"]["record_id"] and got["page-4.arc"]["payload_bytes"] == 2
    with pytest.raises(ValueError):
        list(wa.read_arc(wa.arc_file("a", "1", [("u", "0", "2" * 14, "t", b"abc")])[:-3]))


def test_learnt_models(spark):
    # made up for the test: two languages of invented words, shouting as bad text
    def say(i: int, stems: list[str]) -> str:
        return " ".join(np.random.default_rng(i).choice(stems, 80))

    stems = {"aa": ["tol", "tola", "mitol", "lom"], "bb": ["krez", "zrek", "ekrez", "zik"]}
    rows = [(i, say(i, stems["ab"[i % 2] * 2]), "ab"[i % 2] * 2) for i in range(200)]
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "12 34", None)], SCHEMA + ", lang string")
    got = {r["doc_id"]: r["lang_pred"] for r in predict_languages(docs, fit_languages(docs.where("doc_id < 100"))).collect()}
    assert all(got[i] == lang for i, _, lang in rows) and got[900] == got[901] == "und"
    bad = docs.withColumn("text", F.when(F.col("doc_id") % 4 < 2, F.upper("text")).otherwise(F.col("text")))
    labels = docs.select("doc_id", (F.col("doc_id") % 4 >= 2).cast("int").alias("quality")).where("doc_id < 150")
    scores = {r["doc_id"]: r["score"] for r in score_quality(bad, fit_quality(bad, labels)).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 4 >= 2) for i in range(150, 200)]) > 0.9 and 0 <= scores[900] <= 1
    scored = score_texts(docs, fit_suffix_tree(docs.where("doc_id < 150"))).where("doc_id between 150 and 199")
    base, score = scored.agg(F.sum("base_score"), F.sum("score")).first()
    assert base < score < 0


def test_likelihood_equals_counting_by_hand(spark):
    rng = np.random.default_rng(4)
    texts = [" ".join(rng.choice(list("aabcd"), rng.integers(0, 9))).replace("a b", "a b c") for _ in range(400)]
    padded = [("", *t.split(), "") for t in texts]
    counts = Counter(t[i - k:i + 1] for t in padded for i in range(1, len(t)) for k in range(min(i, 3) + 1))
    n_tokens = sum(n for r, n in counts.items() if len(r) == 1)

    @cache
    def context(c):
        after = {r: n for r, n in counts.items() if r[:-1] == c and n >= 10}
        share = {r: (n - 0.5) / counts[c] for r, n in after.items()}
        lower = {r: chance(r[1:]) for r in after}
        rest, open_rest = 1 - sum(share.values()), max(1 - sum(lower.values()), 1e-12)
        gain = sum(s * np.log(s / lower[r]) for r, s in share.items()) + rest * np.log(rest / open_rest)
        return (share, rest) if after and gain >= 0.01 else ({}, 1)

    @cache
    def chance(run):
        if len(run) == 1:
            return (counts[run] - 0.5) / n_tokens
        share, rest = context(run[:-1])
        return share.get(run, 0) + rest * chance(run[1:])

    expected = [sum(np.log10(chance(t[max(0, i - 3):i + 1])) for i in range(1, len(t))) for t in padded]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    got = [r["score"] for r in score_texts(docs, fit_suffix_tree(docs)).orderBy("doc_id").collect()]
    assert np.allclose(got, expected)


def test_contexts_count_however_large_the_corpus(spark):
    rows = [(i, _text(i, 400)) for i in range(1000)] + [(2000 + i, "signal answer") for i in range(20)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = score_texts(docs.where("doc_id = 2000"), fit_suffix_tree(docs)).first()
    assert got["score"] > got["base_score"] + 4
