"""Near-duplicate texts by SimHash, found with tables of distances to reference fingerprints.

A fingerprint has 64 bits, each the majority vote of the text's shingle hashes. Equal
fingerprints are grouped first, so thousands of copies count once. Every distinct
fingerprint gets its Hamming distances to fixed reference fingerprints. By the triangle
inequality, two fingerprints within ``max_bits`` differ by no more than that in any of
these distances, so pairs that differ more are discarded and the rest compared in full.

Pairs meet through equal bits rather than in a cross join: when the 64 bits are cut into
``max_bits`` + 2 blocks, two fingerprints that differ in ``max_bits`` bits or fewer agree
on two blocks at least. No pair within the distance is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from paddock.llm.components import connected_components
from paddock.llm.frames import batch
from paddock.settings import ensure_checkpoint_dir

SEED = 42
REFERENCES = 7  # distances of one byte each, side by side in the low seven bytes of a long
HIGH_BITS = 0x0080808080808080
ONES = 0x0001010101010101
LANES = np.uint64(0x0101010101010101)


def fingerprint(text: str, words: int = 4) -> int:
    """SimHash of a text over its shingles of so many words, repeats included.

    A-Z are lower-cased and ASCII white space separates words. A shorter text is one
    shingle; a text without words has fingerprint 0.
    """
    tokens = text.encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    words = min(words, len(tokens))
    hashes = np.array([xxh64_intdigest(joined[i:j], SEED) for i, j in
                       zip(starts[:len(tokens) - words + 1].tolist(), ends[words - 1:].tolist())], np.uint64)
    votes = np.zeros(64, np.int64)
    for bit in range(8):  # eight counters of one byte each add up side by side, 255 hashes at a time
        sums = np.add.reduceat(hashes >> np.uint64(bit) & LANES, np.arange(0, len(hashes), 255))
        votes[bit::8] = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * votes > len(hashes)).tolist())


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 4) -> DataFrame:
    """All columns' worth of a near-duplicate search: the id and the ``print`` of every row, as a signed long."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            prints = [fingerprint(t.as_py() or "", words) for t in rows.column(1)]
            yield batch([id_column, "print"], [rows.column(0), np.array(prints, np.uint64).view(np.int64)])

    kept = docs.select(id_column, text_column)
    return kept.mapInArrow(work, f"`{id_column}` {kept.schema[0].dataType.simpleString()}, print long")


def profile(value: Column) -> Column:
    """The distances of a fingerprint to all references, one byte each."""
    distances = [F.shiftleft(F.bit_count(value.bitwiseXOR(F.xxhash64(F.lit(i)))).cast("long"), 8 * i)
                 for i in range(REFERENCES)]
    return sum(distances[1:], distances[0])


def near_profiles(a: Column, b: Column, max_bits: int) -> Column:
    """True where no distance in one profile is further than ``max_bits`` from the other's.

    All bytes are compared at once: with its high bit set, a byte can give up the other's
    value without borrowing, and keeps the high bit if the difference is small enough.
    """
    slack, high = F.lit(max_bits * ONES), F.lit(HIGH_BITS)
    return (a.bitwiseOR(high) - b + slack).bitwiseAND(b.bitwiseOR(high) - a + slack).bitwiseAND(high) == high


def links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """All pairs of distinct fingerprints within ``max_bits``: ``a`` < ``b`` and their ``bits`` of difference.

    ``prints`` has one column of distinct fingerprints. A pair may be listed more than once.
    """
    edges = np.linspace(0, 64, max_bits + 3).astype(int).tolist()
    blocks = [(1 << j) - (1 << i) for i, j in zip(edges, edges[1:])]
    masks = [m - (1 << 64) if m >> 63 else m for m in (p | q for p, q in combinations(blocks, 2))]
    value = F.col(prints.columns[0])
    keyed = prints.select(value.alias("print"), profile(value).alias("profile")).select(
        "print", "profile",
        F.posexplode(F.array(*(F.col("print").bitwiseAND(F.lit(m)) for m in masks))).alias("block", "bits"))
    a, b = keyed.alias("a"), keyed.alias("b")
    differ = F.bit_count(F.col("a.print").bitwiseXOR(F.col("b.print")))
    return (a.join(b, (F.col("a.block") == F.col("b.block")) & (F.col("a.bits") == F.col("b.bits"))
                   & (F.col("a.print") < F.col("b.print"))
                   & near_profiles(F.col("a.profile"), F.col("b.profile"), max_bits) & (differ <= max_bits))
            .select(F.col("a.print").alias("a"), F.col("b.print").alias("b"), differ.alias("bits")))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    words: int = 4, max_bits: int = 4) -> DataFrame:
    """Groups texts whose fingerprints are linked, directly or through others.

    Returns one row per input row: the id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id of the group. Null and empty texts have fingerprint 0
    and group like any other. Rows with a null id are grouped too, but give no group its name.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = fingerprints(docs, id_column, text_column, words).checkpoint()
    groups = found.groupBy("print").agg(F.min(id_column).alias("first")).checkpoint()
    roots = connected_components(links(groups.select("print"), max_bits).select("a", "b"))
    named = groups.join(roots, groups["print"] == roots["node"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("component"))
    names = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = named.join(names, "component").select("print", "component_id")
    return found.join(named, "print").select(
        id_column, F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
