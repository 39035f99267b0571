"""Deduplication operators against brute force. All texts and vectors are made up for the tests."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from paddock.llm import simhash, substrings, vectors
from paddock.llm.components import connected_components

WORDS = [f"w{i}" for i in range(5000)]
DOC = "doc_id long, text string"


def groups(nodes, linked):
    """Smallest node reachable from each, by brute force."""
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in linked:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def test_components_of_chains_stars_and_odd_links(spark):
    linked = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (5, None), (3, 4)]
    got = connected_components(spark.createDataFrame(linked, "a long, b long")).collect()
    want = groups([*range(41), *range(100, 150)], [(a, b) for a, b in linked if b is not None])
    assert {r.node: r.component for r in got} == want and len(got) == len(want)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text).encode().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark):
    rng = random.Random(1)
    base = [" ".join(rng.choices(WORDS, k=300)) for _ in range(30)]
    texts = base + [t.replace(t.split()[k], "changed", 1) for t in base for k in (3, 50)] + ["", None, "Ä A\u00a0b", "one"] + base[:5]
    rows = list(enumerate(texts, 10))
    got = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, DOC)).collect()}
    prints = {i: plain_fingerprint(t or "") for i, t in rows}
    near = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == groups(prints, near)


def test_simhash_links_miss_no_pair(spark):
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(50)}
    for p in list(prints):
        for n in range(1, 7):
            prints.add(p ^ sum(1 << b for b in rng.sample(range(64), n)))
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    got = {(r.a, r.b) for r in simhash.links(spark.createDataFrame([(p,) for p in signed], "print long")).collect()}
    assert got == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4}


def test_empty_table_and_null_ids_of_simhash(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], DOC)).count() == 0
    got = simhash.near_duplicates(spark.createDataFrame([(None, "a b"), (3, "a b"), (None, "z")], DOC)).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in got) == [("3", "3"), ("None", "3"), ("None", "None")]


def test_chunks_resist_insertions():
    text = " ".join(random.Random(3).choices(WORDS, k=400)).encode()
    before = set(substrings.digests(text, substrings.chunk_ends(text)))
    moved = b"something new " + text
    after = set(substrings.digests(moved, substrings.chunk_ends(moved)))
    assert len(before & after) >= len(before) - 3


def test_repeated_passages_go_and_the_rest_stays(spark):
    rng = random.Random(4)
    passage, line = " ".join(rng.choices(WORDS, k=60)), "a short line that many share"
    rows = [(i, " ".join([*rng.choices(WORDS, k=80), line, passage if i < 5 else "", *rng.choices(WORDS, k=80)]))
            for i in range(10)]
    rows += [(20, None), (21, ""), (None, rows[7][1]), (22, rows[9][1]), (23, "語" * 5000), (24, "語" * 5000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], DOC + ", digest string")
    got = {(r.doc_id, r.digest): r for r in substrings.remove_repeats(docs, kept=["digest"]).collect()}
    texts = dict(rows)
    for i in (0, 5, 6, 7, 8, 9, 20, 21, 23, None):
        assert got[i, "x"].text == texts[i], i
    for i in range(1, 5):
        assert got[i, "x"].removed_words >= 35 and 0 in got[i, "x"].kept_in and passage not in got[i, "x"].text
    assert got[22, "x"].text == "" and got[24, "x"].text == ""


@pytest.mark.parametrize("spread", [0.02, 0.05])
def test_vector_links_equal_brute_force(spark, spread):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((40, 32))
    rows = np.concatenate([rng.standard_normal((500, 32)), *(c + spread * 5 * rng.standard_normal((12, 32)) for c in centres)])
    rows = np.concatenate([rows, rows[500:520]]).astype(np.float32)
    data = [(i, v.tolist()) for i, v in enumerate(rows)]
    odd = [(9000, None), (9001, [0.0] * 32), (9002, [float("nan")] + [1.0] * 31), (9003, [None] + [1.0] * 31), (9004, []), (None, data[0][1])]
    got = {r.vec_id: r for r in vectors.near_duplicates(spark.createDataFrame(data + odd, "vec_id long, embedding array<float>")).collect()}
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    pairs = list(zip(*(x.tolist() for x in np.nonzero(np.triu(near, 1)))))
    assert {i: got[i].n_links for i, _ in data} == dict(enumerate((near.sum(axis=1) - 1).tolist()))
    assert {i: got[i].component_id for i, _ in data} == groups(range(len(data)), pairs)
    assert all(got[i].n_links == 0 and got[i].component_id == i for i, _ in odd)


def test_dense_groups_are_counted_in_blocks(spark, monkeypatch):
    rng = np.random.default_rng(6)
    rows = 1 + 0.01 * rng.standard_normal((2300, 8))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    got = vectors.near_duplicates(df).agg(F.min("n_links"), F.max("n_links"), F.max("component_id")).first()
    assert tuple(got) == (2299, 2299, 0)


def test_vectors_at_the_edge_of_a_dense_group_are_linked(spark):
    rng = np.random.default_rng(5)
    centre = rng.standard_normal(32) / 32 ** 0.5
    group = centre + rng.standard_normal((3000, 32)) * 0.23 / 32 ** 0.5
    edge = centre + rng.standard_normal((1500, 32)) * 0.62 / 32 ** 0.5
    rows = np.concatenate([group, edge, rng.standard_normal((4500, 32))])
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    links = (rows @ rows.T >= 0.9).sum(axis=1) - 1
    few = set(np.flatnonzero((links > 0) & (links <= 5)).tolist())
    assert len(few) > 50
    data = spark.createDataFrame([(i, row) for i, row in enumerate(rows.tolist())], "vec_id long, embedding array<double>")
    alone = {r.vec_id for r in vectors.near_duplicates(data).where("n_links = 0").collect()}
    assert len(few & alone) <= 0.01 * len(few)
