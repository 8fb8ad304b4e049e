"""Corpus operators against brute force on small tables built here."""

import os
import random
import zlib
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from shelfstats.llm import bpe, hidden_markov, jaccard_join, language, licenses, mixing, passages, sharding
from shelfstats.llm.packing import pack_texts, unpack_texts
from shelfstats.llm.tables import split_by_ids, stored

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, row int, part string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _texts():
    """Made-up texts: prose of two vocabularies, copies, near copies and odd ones."""
    pick = random.Random(4)
    words = {"en": ["river", "stone", "light", "under", "walking", "the", "of"], "de": ["über", "schön", "straße", "und", "gehen", "der", "ist"]}
    prose = lambda lang, n: " ".join(pick.choice(words[lang]) + str(pick.randrange(60)) for _ in range(n))
    texts = [(prose(lang, pick.randint(5, 150)), lang) for lang in ("en", "de") * 25]
    copy = texts[0][0] + " tail words here"
    return texts + [(copy, "en"), (copy, "en"), (copy.replace("river", "lake", 1), "en"), (None, None), ("", None), (" \n", "en"), ("42 %", None), ("x" * 9000, "en")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, lang, [None, "b", "a", "c"][i % 4], len(t or ""), 0, "") for i, (t, lang) in enumerate(_texts())]
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def _words(text):
    return [w.lower() for w in (text or "").split()]


def test_license_places(spark):
    texts = ["Under the MIT License. mit-license!", "GNU General Public License v3", None, "mit  licenses", "apache license " * 3]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    found = [(r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) for r in rows]
    assert found == [(6, 2, 2, 4, "mit"), (5, 1, 1, 1, "gpl"), (0, 0, None, None, ""), (2, 0, None, None, ""), (6, 3, 0, 4, "apache")]


def test_shards_are_even_and_slots_gapless(docs):
    rows = sharding.shard_documents(docs, shards=7, seed=3).collect()
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(7)}
    assert all(found == list(range(len(found))) for found in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    texts = dict(enumerate(t for t, _ in _texts()))
    assert all(r["text_crc32"] == zlib.crc32((texts[r["doc_id"]] or "").encode()) for r in rows)
    again = sharding.shard_documents(docs.repartition(5), shards=7, seed=3).collect()
    assert {r["doc_id"]: (r["shard"], r["slot"]) for r in rows} == {r["doc_id"]: (r["shard"], r["slot"]) for r in again}


def test_mix_meets_targets(docs):
    rows = mixing.mix_documents(docs).collect()
    assert len(rows) == docs.count() and all(r["taken"] <= 2 * r["size"] for r in rows)
    for source in (None, "a", "b", "c"):
        own = [r for r in rows if r["source"] == source]
        assert sum(r["size"] for r in own) == own[0]["source_size"]
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], rel=0.02)
    total = sum(r["size"] for r in rows)
    assert sum({r["source"]: r["target"] for r in rows}.values()) == pytest.approx(1.5 * total)


def test_base_scores_follow_word_counts(docs):
    marked = docs.withColumn("training", F.col("doc_id") % 5 != 0)
    texts = {i: [*_words(t), None] for i, (t, _) in enumerate(_texts())}
    counts = Counter(w for i, words in texts.items() if i % 5 for w in words)
    total = sum(counts.values())
    for r in hidden_markov.score_documents(marked, states=2, rounds=2).collect():
        words = texts[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert r["base_score"] == pytest.approx(sum(log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words))
        assert r["score"] < 0


@pytest.mark.parametrize("threshold", [jaccard_join.Threshold(), jaccard_join.Threshold(2, 60)])
def test_similar_documents_equal_brute_force(docs, threshold):
    sets = {}
    for i, (text, _) in enumerate(_texts()):
        words = _words(text)
        sets[i] = {tuple(words[k : k + threshold.words]) for k in range(max(1, len(words) - threshold.words + 1))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and threshold.whole * len(sets[a] & sets[b]) >= threshold.part * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    rows = jaccard_join.join_similar(docs, threshold).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {i: (len(sets[i]), component[i]) for i in sets}


def test_repeated_passages_are_cut_from_all_but_the_first(spark):
    pick = random.Random(2)
    prose = lambda n: " ".join(f"w{pick.randrange(5000)}" for _ in range(n))
    shared, short = prose(60), prose(30)
    texts = [f"{prose(40)} {shared}", f"{prose(20)} {shared} {prose(10)}", prose(90), f"{short} {prose(40)}", f"{prose(40)} {short}", None, shared]
    table = spark.createDataFrame([(i, t, "en", "s", 0, 0, "") for i, t in enumerate(texts)], COLUMNS)
    found = {(r["doc_id"], r["first_word"], r["end_word"]) for r in passages.repeated_passages(table).collect()}
    assert found == {(1, 20, 80), (6, 0, 60)}
    kept = {r["doc_id"]: r["text"] for r in passages.remove_passages(table).collect()}
    assert 6 not in kept and len(kept[1].split()) == 30
    assert all(kept[i] == texts[i] for i in (0, 2, 3, 4, 5))


def test_passages_that_the_first_holder_of_their_words_lacks(spark):
    pick = random.Random(90)
    prose = lambda n: [f"w{pick.randrange(5000)}" for _ in range(n)]
    shared = prose(55)
    texts = [prose(9) + shared[:18] + prose(30) + shared[18:36] + prose(30) + shared[36:], prose(20) + shared + prose(10), prose(40) + shared]
    table = spark.createDataFrame([(i, " ".join(t), "en", "s", 0, 0, "") for i, t in enumerate(texts)], COLUMNS)
    assert {tuple(r)[:4] for r in passages.repeated_passages(table).collect()} == {(2, 40, 95, 1)}


def test_texts_travel_compressed_and_come_back_whole(docs):
    known = docs.where("text is not null")
    rows = pack_texts(known).toArrow()
    assert dict(zip(rows["doc_id"].to_pylist(), unpack_texts(rows).to_pylist())) == {r["doc_id"]: r["text"] for r in known.collect()}
    assert sum(map(len, rows["text"].to_pylist())) < 0.6 * sum(rows["size"].to_pylist())


def test_no_task_counts_more_than_five_million_words():
    assert all(words <= 5_000_000 * hidden_markov._buckets(words) for words in (10**6, 10**8, 10**10))


def test_each_bucket_of_signatures_has_a_partition_of_its_own(spark):
    rows = spark.range(120).selectExpr("id % 40 as bucket", "120 - id as least")
    parts = passages._by_bucket(rows, 40).rdd.glom().collect()
    assert [[r["bucket"] for r in p] for p in parts] == [[k] * 3 for k in range(40)]
    assert all(p == sorted(p, key=lambda r: r["least"]) for p in parts)


def test_passages_with_edits_close_together():
    for runs, gaps in (((37, 2, 39), (5, 4)), ((38, 1, 50), (5, 5)), ((60,), ()), ((20, 20), (9,)), ((), ())):
        standing = [x for n, gap in zip(runs, (*gaps, 0)) for x in [True] * n + [False] * gap]
        text = np.arange(1, len(standing) + 1, dtype=np.uint64)
        n, size = sum(runs), len(standing)
        expected = [(0, size + 4, n / (2 * size - n))] if size >= 46 and n / (2 * size - n) >= 0.8 else []
        assert passages._spans(text, text[np.array(standing, bool)], passages.Repeats()) == expected


def test_tokens_equal_the_tokenizer(docs):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = dict(enumerate(t or "" for t, _ in _texts()))
    for r in bpe.encode_documents(docs, TOKENIZER).collect():
        ids = tokenizer.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        assert bytes(r["ids"]) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert r["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)


def test_long_words_join_exactly():
    tokenizer, pick = Tokenizer.from_file(TOKENIZER), random.Random(1)
    for letters in ("abcdefghij", "etaoin", "!!'s't", "éaß1", "éa", "漢字かな😀"):
        for _ in range(40):
            text = "".join(pick.choice(letters) for _ in range(300)) + pick.choice(["", "<|endoftext|>x"])
            assert bpe.encode_long(tokenizer, text, piece=17) == tokenizer.encode(text, add_special_tokens=False).ids


def test_held_out_languages(docs):
    model = language.fit_languages(docs.where("doc_id % 3 <> 1"))
    rows = {r["doc_id"]: r for r in language.identify_languages(docs, model).collect()}
    for i, (text, lang) in enumerate(_texts()):
        if not any(c.isalpha() for c in text or ""):
            assert (rows[i]["lang_pred"], rows[i]["score"]) == ("und", 0)
        elif i < 50 and i % 3 == 1:
            assert rows[i]["lang_pred"] == lang


def test_empty_tables_give_no_rows(empty):
    model = language.fit_languages(empty)
    results = (
        licenses.scan_licenses(empty), sharding.shard_documents(empty), mixing.mix_documents(empty),
        hidden_markov.score_documents(empty.withColumn("training", F.lit(True))), jaccard_join.join_similar(empty),
        passages.repeated_passages(empty), bpe.encode_documents(empty, TOKENIZER), language.identify_languages(empty, model),
    )
    assert [r.count() for r in results] == [0] * len(results)


def test_edited_passages_among_unrelated_texts_with_a_frequent_line(spark):
    """Made-up texts: all hold one line of 28 words, and pairs of them share an edited passage around it."""
    pick = random.Random(8)
    prose = lambda n: [f"w{pick.randrange(9000)}" for _ in range(n)]
    line, texts, expected = prose(28), [], set()
    for i in range(120):
        passage = prose(20) + line + prose(25)
        copy = list(passage)
        if i % 2:
            copy[pick.choice([5, 60])] = "edited"
        expected.add(2 * i + 1)
        texts += [prose(30) + passage + prose(9), prose(12) + copy + prose(40)]
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {(r["doc_id"], r["first_id"]) for r in passages.repeated_passages(table).collect()}
    assert found <= {(i, i - 1) for i in expected}
    assert len(found) >= 0.95 * len(expected)


def test_signatures_cover_every_stretch():
    kind = passages.Repeats(least_words=9, shingle=2, hashes=4)
    values = np.random.default_rng(3).integers(1, 30, 400).astype(np.uint64)
    values[[50, 57, 200]] = 0
    salted = [np.where(values > 0, passages.mixed(values, i + 3) | np.uint64(1), 0) for i in range(4)]
    stretches = [s for s in range(len(values) - kind.width + 1) if values[s : s + kind.width].all()]
    minima = [tuple(int(v[s : s + kind.width].min()) for v in salted) for s in stretches]
    keys, starts = passages.signatures(values, kind)
    whole = starts[np.flatnonzero(np.diff(starts.astype(np.int64)) < 0)[-1] + 1 :]
    changed = [s for k, s in enumerate(stretches) if not k or stretches[k - 1] != s - 1 or minima[k] != minima[k - 1]]
    assert set(changed) <= set(whole.tolist()) <= set(stretches)
    by_minima = {}
    for key, start in zip(keys[-len(whole) :].tolist(), whole.tolist()):
        assert by_minima.setdefault(minima[stretches.index(start)], key) == key
    assert len(set(by_minima.values())) == len(by_minima)


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes]), pa.array([batch.num_rows])], ["size", "rows"])

    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    texts = spark.range(3000, numPartitions=1).selectExpr("repeat('word ', 2000) as text")
    batches = stored(texts.mapInArrow(sizes, "size bigint, rows bigint"), "batch-sizes").collect()
    assert sum(r["rows"] for r in batches) == 3000
    assert max(r["size"] for r in batches) < 10_000_000
    assert spark.conf.get(setting) == before


def test_rows_are_split_by_ids_without_a_shuffle(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text")).unionAll(spark.createDataFrame([(None, "x")], "doc_id long, text string"))
    possible, others = split_by_ids(docs, docs.where("doc_id % 10 = 3").select("doc_id"))
    maybe, sure = ([r["doc_id"] for r in part.collect()] for part in (possible, others))
    assert sorted(maybe + sure) == list(range(20_000))
    assert set(range(3, 20_000, 10)) <= set(maybe) and len(maybe) < 4_000
    assert "SortMergeJoin" not in others._jdf.queryExecution().toString()
