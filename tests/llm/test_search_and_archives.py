"""Lexical search, archive conversion and token alignment, against plain versions of the same rules.

All rows and archives are made up for the tests.
"""

import base64
import gzip
import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paddock.llm import lexical_search, token_alignment, web_archives
from paddock.llm.jobs import BYTE_RANKS, read_piece_model

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
TEXTS = [
    (5, "The grid, the pits and the flag"), (3, "the grid; THE pits and the flag"), (3, "grid"), (None, "grid grid flag"),
    (9, None), (10, ""), (11, "?! \x7f -"), (12, "Ünder Straße ünder 東京 flag_pits"), (13, "flag " * 500 + "grid"),
    (14, "grid"), (15, "grid"), (16, "İ ſ K"),
]
ITEMS = [("a", "grid pits"), ("b", "the the flag"), ("a", "grid pits"), ("a", "flag"), (None, "grid"), ("c", "nowhere"),
         ("d", None), ("e", ""), ("f", "Ünder 東京 ünder straße")]


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def ranked(docs, items, best):
    terms = [TERM.findall(lower(t)) for _, t in docs]
    n, length = sum(map(bool, terms)), sum(map(len, terms))
    spread = Counter(w for t in terms for w in set(t))
    out = []
    for item, query in dict.fromkeys(items):
        scores = []
        for (doc, _), words in zip(docs, terms):
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * spread[w] + 1)))
                * (1_000_000_000 * words.count(w) // (1000 * words.count(w) + 8 * (25 + 75 * len(words) * n // length)))
                for w in TERM.findall(lower(query)) if w in words)
            scores += [(-score, doc is None, doc or 0)] if score else []
        out += [(item, i + 1, None if none else doc, -score) for i, (score, none, doc) in enumerate(sorted(scores)[:best])]
    return Counter(out)


@pytest.mark.parametrize("best,at_once", [(2, 2000), (10, 3)])
def test_search_matches_a_plain_ranking(spark, monkeypatch, best, at_once):
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", at_once)
    docs = spark.createDataFrame([(*r, "x") for r in TEXTS * 2], "doc_id long, text string, score string").repartition(5)
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    found = lexical_search.search(docs, items, best)
    assert found.dtypes == [("item_id", "string"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    assert Counter(map(tuple, found.collect())) == ranked(TEXTS * 2, ITEMS, best)


def test_search_of_nothing(spark):
    docs, items = (spark.createDataFrame([], f"{c} long, text string") for c in ("doc_id", "item_id"))
    full = spark.createDataFrame([(1, "grid")], "doc_id long, text string")
    assert lexical_search.search(docs, full.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert lexical_search.search(full, items).count() == 0


HEAD = b"HTTP/1.0 200 OK\r\nServer: made-up\r\n\r\n"


def arc(version, captures, extra=b""):
    names = web_archives.VERSION_FIELDS[b"%d" % version]
    middle = b"" if version == 1 else b" 200 - - 0 x.arc"
    block = b"%d 0 Nobody\n%s\n" % (version, names)
    lines = [b"filedesc://x.arc 0.0.0.0 19990101000000 text/plain%s %d\n%s" % (middle, len(block), block)]
    for url, date, kind, doc in captures:
        lines.append(b"\n%s 10.0.0.1 %s %s%s %d\n%s" % (url, date, kind, middle, len(doc), doc))
    return b"".join(lines) + extra


def test_archives_of_both_versions_become_warc(spark, tmp_path):
    binary = bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\n\r\n"
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "one.arc").write_bytes(arc(1, [
        (b"http://a.example/x y", b"20000102030405", b"text/html", HEAD + b"same"),
        (b"http://a.example/late", b"20010102030405", b"text/html", HEAD + b"same"),
        (b"http://a.example/empty", b"2000", b"text/html", HEAD), (b"dns:a.example", b"20000102030405", b"text/dns", b"1.2"),
    ], b"\nhttp://a.example/cut 10.0.0.1 20000102030405 text/html 999\n" + HEAD + b"half"))
    (tmp_path / "arc" / "two.arc.gz").write_bytes(gzip.compress(arc(2, [
        (b"http://b.example/", b"19990102030405", b"image/png", HEAD + binary)], b"\nno header line\n"))
        + gzip.compress(b"\nhttp://b.example/more 10.0.0.1 19980102030405 text/html 200 - - 9 x.arc 41\n" + HEAD + b"same"))
    web_archives.convert(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    records = {r.uri: r for r in web_archives.read_warc(spark, str(tmp_path / "warc")).collect()}
    assert len(records) == 7 and len({r.record_id for r in records.values()}) == 7
    more = records["http://b.example/more"]
    assert (more.type, more.date, bytes(more.payload)) == ("response", "1998-01-02T03:04:05Z", b"same")
    for uri in ("http://a.example/x y", "http://a.example/late"):
        assert (records[uri].type, records[uri].refers_to, bytes(records[uri].payload)) == ("revisit", more.record_id, b"")
        assert bytes(records[uri].head) == HEAD and records[uri].payload_digest == more.payload_digest
    assert bytes(records["http://b.example/"].payload) == binary
    assert records["http://b.example/"].payload_digest == base64.b32encode(hashlib.sha1(binary).digest()).decode()
    assert records["http://a.example/empty"].date == "2000-01-01T00:00:00Z"
    assert (records["dns:a.example"].type, bytes(records["dns:a.example"].payload)) == ("resource", b"1.2")
    assert bytes(records["http://a.example/cut"].payload) == b"half"


def test_short_payloads_and_a_given_order(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "one.arc").write_bytes(arc(1, [
        (url, b"20000102030405", b"text/html", HEAD + body)
        for body in (b"ab", b"abcd") for url in (b"http://m.example/", b"http://a.example/", b"http://z.example/")]))
    web_archives.convert(spark, str(tmp_path / "arc"), str(tmp_path / "warc"), order=F.col("uri"), least_bytes=3)
    records = web_archives.read_warc(spark, str(tmp_path / "warc"))
    assert sorted(r.uri for r in records.where("type = 'response'").collect()) == [
        "http://a.example/", "http://a.example/", "http://m.example/", "http://z.example/"]


def aligned_plainly(texts):
    """Groups and links of every text by walking over its bytes, with another library for the byte-level tokens."""
    folder = os.environ["TOKENIZER_DIR"]
    a_tool = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_tool.encode_special_tokens = True
    b_tool = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    ranks = {int(i): base64.b64decode(t) for t, i in map(bytes.split, read_piece_model(name=BYTE_RANKS).splitlines())}
    out = []
    for text in texts:
        a = [(i, ranks[i]) for i in a_tool.encode(" " + (text or ""), add_special_tokens=False).ids] if text else []
        b = [(i, b_tool.id_to_piece(i)) for i in b_tool.encode(text or "")]
        b = [(i, bytes([int(p[3:5], 16)]) if b_tool.is_byte(i) else p.replace("▁", " ").encode()) for i, p in b]
        if not text or any(b"".join(t for _, t in side) != (" " + text).encode() for side in (a, b)):
            out.append(([], [], [], []))
            continue
        at_a, at_b = ([i for i, (_, t) in enumerate(side) for _ in t] for side in (a, b))
        links = [(a[i][0], b[j][0]) for i, j in dict.fromkeys(zip(at_a, at_b))]
        groups, start = [], 0
        for at in range(1, len(at_a) + 1):
            if at == len(at_a) or at_a[at] != at_a[at - 1] and at_b[at] != at_b[at - 1]:
                groups.append("|".join(",".join(str(side[i][0]) for i in dict.fromkeys(places[start:at]))
                                       for side, places in ((a, at_a), (b, at_b))))
                start = at
        out.append((a, b, groups, links))
    return out


@pytest.mark.parametrize("range_bytes,at_once", [(65_536, 16), (7, 2), (1, 3)])
def test_alignment_matches_a_walk_over_the_bytes(spark, monkeypatch, range_bytes, at_once):
    monkeypatch.setattr(token_alignment, "JOINED_AT_ONCE", at_once)
    monkeypatch.setattr(token_alignment, "BLOCK_LINKS", 40)
    texts = ["Pole position at Spa", "pole position", None, "", " ", "two  spaces\n\nand lines ", "東京グランプリ 🏁 ok",
             "<|endoftext|> <s> plain </s>", "Pole position at Spa", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "▁odd", "x"]
    docs = spark.createDataFrame([(i // 2, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    found = token_alignment.align(docs, read_piece_model(name=BYTE_RANKS), read_piece_model(), range_bytes=range_bytes)
    plain = aligned_plainly(texts)
    counts = Counter(link for *_, links in plain for link in set(links))
    highest = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    assert Counter((r.doc_id, r.groups) for r in found.collect()) == Counter(
        (i // 2, ";".join(groups)) for i, (_, _, groups, _) in enumerate(plain))
    assert Counter(map(tuple, token_alignment.count_links(found).collect())) == Counter(
        (i // 2, len(a), len(b), len(groups), len(links), sum(counts[k] == highest[k[0]] for k in links),
         sum(counts[k] for k in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for i, (a, b, groups, links) in enumerate(plain))


def test_alignment_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    found = token_alignment.align(docs, read_piece_model(name=BYTE_RANKS), read_piece_model())
    assert token_alignment.count_links(found).count() == 0


def test_blocks_of_links_stay_small():
    """Workers sort a block in memory, so its size may not follow the number of documents."""
    links = pa.array([np.arange(i, i + 1000) for i in range(1500)], pa.list_(pa.int64()))
    times = pa.array([np.ones(1000, np.int32)] * 1500, pa.list_(pa.int32()))
    numbers = pa.array(range(1500), pa.int64())
    docs = pa.RecordBatch.from_arrays([numbers] * 4 + [pa.array(["made up"] * 1500), links, times],
                                      names=["id", "n_a", "n_b", "n_groups", "sha", "links", "times"])
    sizes = [len(block.column("places").flatten()) for block in token_alignment.pack(iter([docs]))]
    assert sum(sizes) == 1_500_000 and max(sizes) <= 500_000
