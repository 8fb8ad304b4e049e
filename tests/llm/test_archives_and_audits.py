"""Vector codes, source divergence and web archives against brute force.

All texts, pages and vectors are made up for the tests.
"""

import gzip
import random
import re
from collections import Counter
from glob import glob
from hashlib import sha256

import numpy as np
import pytest

from shelfstats.llm import divergence, vector_codes, warc


def plain_codes(vectors, parts, entries, rounds, scale):
    """Every part measured against every entry, in whole numbers."""
    points = np.floor(scale * np.asarray(vectors, float)).astype(int).reshape(len(vectors), parts, -1)
    books = points[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        distances = ((points[:, :, None] - books[None]) ** 2).sum(axis=3)
        nearest = distances.argmin(axis=2)
        if turn < rounds:
            for p, e in {(p, e) for row in nearest for p, e in enumerate(row)}:
                books[p, e] = points[nearest[:, p] == e, p].sum(axis=0) // (nearest[:, p] == e).sum()
    return books, ["".join(f"{i:02x}" for i in row) for row in nearest], distances.min(axis=2).sum(axis=1)


@pytest.mark.parametrize("entries", [5, 64])
def test_codes_equal_brute_force(spark, entries):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(400, 12)).astype(np.float32)
    vectors[50:150] = vectors[50]  # a third of one kind, many ties
    vectors[200:220] = np.round(vectors[200:220])
    odd = [(900, None, 1), (901, [None] + [1.0] * 11, 1), (902, [float("inf")] * 12, None), (903, [float("nan")] * 12, 1)]
    rows = odd + [(i, v.tolist(), None if i % 7 else i % 3) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(5)
    books = vector_codes.fit_codebooks(table, parts=4, entries=entries, rounds=3, scale=64)
    codes = sorted(vector_codes.encode_vectors(table, books, scale=64, keep=("vec_id", "label")).collect())
    expected, code, error = plain_codes(vectors, 4, entries, 3, 64)
    assert np.array_equal(books, expected)
    assert [(r["vec_id"], r["code"], r["error"]) for r in codes] == list(zip(range(400), code, error))
    back = {r["vec_id"]: r["embedding"] for r in vector_codes.decode_vectors(vector_codes.encode_vectors(table, books, 64), books, 64).collect()}
    apart = np.floor(64 * vectors.astype(float)) - (np.array([back[i] for i in range(400)]) * 64 - 0.5)
    assert np.allclose((apart**2).sum(axis=1), error)


def test_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    few = spark.createDataFrame([(2, [0.5, 1.0]), (1, [0.0, -0.1])], schema)
    books = vector_codes.fit_codebooks(few, parts=2, scale=10)
    assert sorted(map(tuple, vector_codes.encode_vectors(few, books, 10).collect())) == [(1, "0000", 0), (2, "0101", 0)]
    none = spark.createDataFrame([(1, None)], schema)
    assert vector_codes.encode_vectors(none, vector_codes.fit_codebooks(none)).count() == 0


def plain_divergence(rows, least, top):
    """The divergence of every source pair, term by term."""
    words = lambda text: ["".join(c.lower() if c.isascii() else c for c in w) for w in re.findall(r"(?:[A-Za-z]|[^\x00-\x7F])+", text)]
    rows = [tuple(x or "" for x in row) for row in rows]
    out = []
    for lang in {r[1] for r in rows}:
        mine = [(words(text), source) for text, l, source in rows if l == lang]
        documents = Counter(w for found, _ in mine for w in set(found))
        kept = [w for w, n in documents.items() if n >= least]
        count = {s: Counter(w for found, source in mine for w in found if s in (source, None) and documents[w] >= least) for s in {None} | {s for _, s in mine}}
        rate = {s: {w: 1 + 10**9 * (c[w] + 1) // (c.total() + len(kept)) for w in kept} for s, c in count.items()}
        value = lambda s, t, w: (rate[s][w] - rate[t][w]) ** 2 // rate[t][w]
        for s in set(count) - {None}:
            pairs = [(-sum(value(s, t, w) for w in kept), t) for t in set(count) - {None, s}]
            terms = [(-value(s, None, w), w) for w in kept if count[s][w] and rate[s][w] > rate[None][w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:top])):
                out += [(lang, s, part, item, -v, i) for i, (v, item) in enumerate(found, 1)]
    return sorted(out)


def test_divergence_equals_brute_force(spark):
    pick = random.Random(1)
    vocabulary = ["Apple", "pear", "ÉTÉ", "été", "straße", "x1y", "of", "z\u00a0z", "\U0001F600", "rare"]
    rows = [(" ".join(pick.choices(vocabulary, k=pick.randrange(9))), pick.choice(["en", "fr"]), pick.choice("abc")) for _ in range(60)]
    rows += [("apple apple PEAR", "en", "a")] * 40 + [("apple apple PEAR", "en", "b")] * 3 + [("word " * 50_000, "en", None)] * 3
    rows += [(None, "en", "d"), ("once only", "de", "a"), ("", "de", None), ("1 2", None, "a")]
    docs = spark.createDataFrame([(*r, "", 1) for r in rows], "text string, lang string, source string, term string, size int").repartition(4)
    for top in (2, 200):
        assert sorted(map(tuple, divergence.source_divergence(docs, top=top).collect())) == plain_divergence(rows, 3, top)
    assert divergence.source_divergence(docs.limit(0)).count() == 0


PAGES = [
    (5, "http://a.test/x y", "<p>" + "same " * 40 + "</p>"),
    (2, "http://a.test/\r\nWARC-Type: evil", "<p>" + "same " * 40 + "</p>"),
    (9, None, "<p>" + "same " * 40 + "</p>"),
    (3, "u", None), (4, "u", ""), (6, "u", "short"), (7, "u", "short"),
    (8, "u", "é" * 50), (10, "u", "é" * 50),
    (11, "u", "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\n" * 3 + "\r\n\r\n"),
    (12, "u", "\r\n\r\r\n\r\n\n" * 30_000), (13, "u", "long \u2028 line \x00" * 200_000),
]


def test_archives_return_every_payload_once(spark, tmp_path):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, payload_digest string").repartition(3)
    path = str(tmp_path / "archives")
    warc.write_archives(pages, path)
    records = warc.read_archives(spark, path)
    html = {i: (text or "").encode() for i, _, text in PAGES}
    first = {5: 2, 9: 2, 10: 8}
    found = {r["page_id"]: r for r in records.collect()}
    assert {i: r["payload"] for i, r in found.items()} == {i: None if i in first else text for i, text in html.items()}
    assert {i: r["refers_to"] for i, r in found.items() if r["record_type"] == "revisit"} == first
    assert found[5]["url"] == "http://a.test/x%20y" and found[9]["url"] is None
    headers = {tuple(r) for r in warc.payload_headers(records).collect()}
    assert headers == {(i, len(b), sha256(b).hexdigest(), "revisit" if i in first else "response", first.get(i)) for i, b in html.items()}


def test_archives_are_valid_and_may_be_empty(spark, tmp_path):
    pages = spark.createDataFrame(PAGES[:1], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "one"))
    content = b"".join(gzip.open(f).read() for f in glob(str(tmp_path / "one/*.gz")))
    header, _, block = content.partition(b"\r\n\r\n")
    fields = dict(line.split(b": ", 1) for line in header.split(b"\r\n")[1:])
    assert header.startswith(b"WARC/1.1\r\n") and len(block) == int(fields[b"Content-Length"]) + 4
    assert re.fullmatch(rb"<urn:uuid:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}>", fields[b"WARC-Record-ID"])
    assert re.fullmatch(rb"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", fields[b"WARC-Date"])
    warc.write_archives(pages.limit(0), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0


def test_record_cut_off_at_the_end_of_a_file_is_dropped(spark, tmp_path):
    record = b"WARC/1.0\r\nWARC-Type: response\r\nPage-ID: %d\r\nContent-Length: %d\r\n\r\nHTTP/1.1 200 OK\r\n\r\nabc\r\n\r\n"
    for page, size in ((1, 22), (2, 500), (3, 22)):
        with gzip.open(tmp_path / f"{page}.warc.gz", "wb") as file:
            file.write(record % (page, size))
    rows = warc.read_archives(spark, str(tmp_path)).collect()
    assert sorted((r["page_id"], r["payload"]) for r in rows) == [(1, b"abc"), (3, b"abc")]
