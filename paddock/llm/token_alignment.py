"""Aligns the tokens of two tokenizers over the same text, and counts which tokens stand for which.

Both token streams spell the same bytes, a space and the text. Where tokens of both end at
one byte, the streams are cut, and what lies between two cuts is a group. Two tokens are
linked if their bytes overlap.

A range of bytes can be aligned without its surroundings. It gives closed groups and two open
ends: the tokens up to its first cut and those after its last. Neighbouring ranges join by
closing the group between them, and it makes no difference which neighbours join first. Long
documents are therefore cut into ranges that different tasks align, and the fragments are
joined in a tree. Other documents are cut where a word ends, since both streams end a token
there, and the fragments of words seen before are used again.

How many documents link a pair of tokens is counted in three steps that keep the data small.
Documents are packed into blocks, each with a list of its distinct pairs. The pairs of all
blocks are added up. Every block then gets the totals of its own pairs.
"""

from __future__ import annotations

import base64
import functools
import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.frames import batch, type_of
from paddock.llm.sentence_pieces import SPACE, PieceCodec
from paddock.settings import work_dir

WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANGE_BYTES = 65_536  # a longer text is aligned in ranges of this size
JOINED_AT_ONCE = 16  # neighbouring fragments
DOCUMENTS_AT_ONCE = 50
BLOCK_LINKS = 400_000  # distinct pairs of each document, added up over a block; workers sort them in memory
REMEMBERED_CHARACTERS = 600_000  # of distinct words
BLOCK_COLUMNS = ["id", "n_a", "n_b", "n_groups", "sha", "distinct", "pairs", "docs", "places", "times"]
ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
BLOCKS_AT_ONCE = 4  # pass to Python, however many a task has
ROWS_AT_ONCE = 500  # aligned documents are several times larger than their texts, so fewer pass to Python at once
LABELS = 1 << 16  # ids are below this
WORD_END = re.compile(r"(?<=\S) (?=\S)")


class Tokenizers:
    """A byte-level tokenizer (A) and a SentencePiece one (B) with the bytes of all their tokens."""

    def __init__(self, ranks: bytes, pieces: bytes):
        table = {base64.b64decode(t): int(i) for t, i in map(bytes.split, ranks.splitlines())}
        self.a = tiktoken.Encoding("a", pat_str=WORD_PATTERN, mergeable_ranks=table, special_tokens={})
        codec = PieceCodec(pieces)
        self.b, self.by_word = codec.library, codec.by_word
        self.bytes_a = [b""] * (max(table.values()) + 1)
        for token, i in table.items():
            self.bytes_a[i] = token
        names = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode()
                        for i, p in enumerate(names)]
        if max(len(self.bytes_a), len(self.bytes_b)) > LABELS:
            raise ValueError(f"a vocabulary has more than {LABELS} ids")
        self.widths_a, self.widths_b = (np.array([*map(len, b)]) for b in (self.bytes_a, self.bytes_b))
        self.words: dict[str, tuple | None] = {}
        self.remembered = 0

    def tokens(self, text: str) -> Tokens | None:
        """The tokens of both, or None where they don't spell a space and the text."""
        a, b = self.a.encode_ordinary(" " + text), self.b.encode(text)
        spelled = (" " + text).encode()
        if (b"".join(map(self.bytes_a.__getitem__, a)) != spelled
                or b"".join(map(self.bytes_b.__getitem__, b)) != spelled):
            return None
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        return Tokens(a, np.cumsum(self.widths_a[a]), b, np.cumsum(self.widths_b[b]))

    def results(self, texts: list[str]) -> list[tuple | None]:
        """The result of every text, as ``Fragment.result`` gives it, or None where it isn't spelled exactly.

        Neither tokenizer joins anything across a single space between other characters.
        """
        split = [(WORD_END.split(t) if self.by_word else [t]) if t else [] for t in texts]
        if self.remembered > REMEMBERED_CHARACTERS:
            self.words, self.remembered = {}, 0
        self._learn([w for w in {w for words in split for w in words} if w not in self.words])
        out = []
        for words in split:
            found = [self.words[w] for w in words]
            if not found or None in found:
                out.append(None)
                continue
            a, b, groups, ids, links = zip(*found)
            out.append((sum(a), sum(b), sum(groups), "".join(ids), b"".join(links)))
        return out

    def _learn(self, words: list[str]) -> None:
        """Aligns distinct words as one text. Those with white space at an end, or not spelled exactly, stand alone."""
        plain = [w for w in words if w == w.strip()]
        tokens = self.tokens(" ".join(plain)) if len(plain) == len(words) else None
        if not words or tokens is None and len(words) == 1:
            alone = self.tokens(words[0]) if words else None
            self.words |= {w: alone and fragment(alone, True).result() for w in words}
        elif tokens is None:
            odd = [w for w in words if w != w.strip()]
            middle = len(words) // 2
            for some in ([plain, *([w] for w in odd)] if odd else [words[:middle], words[middle:]]):
                self._learn(some)
        else:
            cuts = np.intersect1d(tokens.ends_a, tokens.ends_b)
            ids, links = tokens.groups(cuts), tokens.links().tobytes()
            ends = np.cumsum([len(w.encode()) + 1 for w in words])
            counted = tokens.ends_a, tokens.ends_b, cuts, np.union1d(tokens.ends_a, tokens.ends_b)
            last = [0] * 4
            for word, *now in zip(words, *(np.searchsorted(c, ends, "right").tolist() for c in counted)):
                self.words[word] = (now[0] - last[0], now[1] - last[1], now[2] - last[2],
                                    "".join(ids[last[0] + last[1]:now[0] + now[1]]), links[8 * last[3]:8 * now[3]])
                last = now
            self.remembered += int(ends[-1])


@functools.lru_cache(maxsize=1)
def labels() -> list[str]:
    """Every id with each of the three signs that may follow it."""
    return [f"{i}{sign}" for sign in ",|;" for i in range(LABELS)]


@functools.lru_cache(maxsize=1)
def tokenizers_of(ranks: bytes, pieces: bytes) -> Tokenizers:
    """The tokenizers of a Python worker, kept from one task to the next."""
    return Tokenizers(ranks, pieces)


@dataclass(frozen=True, eq=False)
class Tokens:
    """Tokens of both tokenizers with the bytes at which they end."""

    a: np.ndarray
    ends_a: np.ndarray
    b: np.ndarray
    ends_b: np.ndarray

    def between(self, start: int | None, end: int | None) -> Tokens:
        """The tokens that end after one byte and up to another."""
        i, j = (0 if start is None else np.searchsorted(e, start, "right") for e in (self.ends_a, self.ends_b))
        k, n = (len(e) if end is None else np.searchsorted(e, end, "right") for e in (self.ends_a, self.ends_b))
        return Tokens(self.a[i:k], self.ends_a[i:k], self.b[j:n], self.ends_b[j:n])

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(*(np.concatenate([getattr(self, f), getattr(other, f)]) for f in self.__dataclass_fields__))

    def groups(self, cuts: np.ndarray) -> list[str]:
        """The ids group by group, each with the sign that follows it: ``a1,`` ``a2|`` ``b1;`` for one group.

        The last cut ends the last group.
        """
        group_a, group_b = np.searchsorted(cuts, self.ends_a), np.searchsorted(cuts, self.ends_b)
        last_a, last_b = (np.diff(g, append=len(cuts)) > 0 for g in (group_a, group_b))
        order = np.empty(len(group_a) + len(group_b), np.int64)
        order[np.arange(len(group_a)) + np.searchsorted(group_b, group_a)] = self.a + LABELS * last_a
        order[np.arange(len(group_b)) + np.searchsorted(group_a, group_b, "right")] = self.b + 2 * LABELS * last_b
        return [*map(labels().__getitem__, order.tolist())]

    def links(self) -> np.ndarray:
        """A token of A and one of B for every overlap, in one number.

        Between two neighbouring ends of any token lies the overlap of exactly one pair.
        """
        ends = np.union1d(self.ends_a, self.ends_b)
        a, b = self.a[np.searchsorted(self.ends_a, ends)], self.b[np.searchsorted(self.ends_b, ends)]
        return a << 32 | b


@dataclass(frozen=True, eq=False)
class Fragment:
    """The alignment of a range of bytes. Without a cut in it, all its tokens are in ``head``."""

    sizes: np.ndarray  # numbers of tokens
    head: Tokens
    cut: bool
    count: int  # of closed groups
    groups: str  # their ids, as a1,a2|b1;a3|b2;
    links: np.ndarray
    tail: Tokens | None

    def __add__(self, other: Fragment) -> Fragment:
        """Joins the fragments of two neighbouring ranges."""
        sizes = self.sizes + other.sizes
        if not self.cut:
            return replace(other, sizes=sizes, head=self.head + other.head)
        if not other.cut:
            return replace(self, sizes=sizes, tail=self.tail + other.head)
        between = self.tail + other.head
        joint = "".join(between.groups(between.ends_a[-1:]))
        return Fragment(sizes, self.head, True, self.count + 1 + other.count, self.groups + joint + other.groups,
                        np.concatenate([self.links, between.links(), other.links]), other.tail)

    def result(self) -> tuple[int, int, int, str, bytes]:
        """For a whole text: tokens of A and B, number of groups, their ids, and all links as 64-bit numbers."""
        return *self.sizes.tolist(), self.count, self.groups, self.links.tobytes()


def fragment(tokens: Tokens, start: bool) -> Fragment:
    """Aligns the tokens that end in one range. The start of a text is a cut too."""
    cuts, sizes = np.intersect1d(tokens.ends_a, tokens.ends_b), np.array([len(tokens.a), len(tokens.b)])
    if not start and not len(cuts):
        return Fragment(sizes, tokens, False, 0, "", np.zeros(0, np.int64), None)
    first, last = 0 if start else cuts[0], cuts[-1] if len(cuts) else 0
    closed = tokens.between(first, last)
    cuts = cuts if start else cuts[1:]
    return Fragment(sizes, tokens.between(None, first), True, len(cuts), "".join(closed.groups(cuts)), closed.links(),
                    tokens.between(last, None))


def align(docs: DataFrame, ranks: bytes, pieces: bytes, id_column: str = "doc_id", text_column: str = "text",
          range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Aligns every text, given the rank file of a byte-level tokenizer and a SentencePiece model.

    Special tokens are neither added nor recognised. Returns one row per input row: the id,
    ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``groups`` (ids in order, as ``a1,a2|b1;a3|b2``),
    ``links`` (distinct linked pairs, the id of A in the upper 32 bits) and ``times`` (how often
    the text links each). Texts that are null, empty or not spelled exactly by both tokenizers
    have no tokens: zeros, an empty string and empty lists.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    longest = docs.agg(F.max(size)).first()[0] or 0
    schema = (f"id {type_of(docs, 'id')}, n_a long, n_b long, n_groups long, groups string, links array<long>, "
              "times array<int>")
    names = ["id", "n_a", "n_b", "n_groups", "groups", "links", "times"]

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = tokenizers_of(ranks, pieces)
        for rows in _slices(batches):
            yield batch(names, [rows.column(0), *_columns(tools.results(rows.column(1).to_pylist()))])
        tools.words, tools.remembered = {}, 0  # the worker may stay idle for long

    short = docs.where(size <= range_bytes).mapInArrow(whole, schema)
    if longest <= range_bytes:
        return short.withColumnRenamed("id", id_column)

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = tokenizers_of(ranks, pieces)
        for rows in batches:
            for row, text in zip(rows.column(0).to_pylist(), rows.column(1)):
                tokens = tools.tokens(text.as_py())
                edges = range(0, int(tokens.ends_a[-1]), range_bytes) if tokens else [0]
                for at, edge in enumerate(edges):  # one at a time
                    part = tokens and tokens.between(edge, edge + range_bytes)
                    yield batch(["row", "at", "part"], [[row], [at], [pickle.dumps(part)]])

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for row, at, part in zip(*(rows.column(i).to_pylist() for i in range(3))):
                tokens = pickle.loads(part)
                yield batch(["row", "at", "part"],
                            [[row], [at], [pickle.dumps(tokens and fragment(tokens, at == 0))]])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for row, at, parts in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist(), rows.column(2)):
                parts = [pickle.loads(p["part"]) for p in parts.as_py()]
                whole = functools.reduce(Fragment.__add__, parts) if parts[0] else None
                yield batch(["row", "at", "part"], [[row], [at], [pickle.dumps(whole)]])

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for i in range(rows.num_rows):
                part = pickle.loads(rows.column(1)[i].as_py())
                yield batch(names, [rows.column(0).slice(i, 1), *_columns([part and part.result()])])

    long = docs.where(size > range_bytes).withColumn("row", F.monotonically_increasing_id())
    part_schema = "row long, at long, part binary"
    parts = long.select("row", "text").mapInArrow(ranges, part_schema)
    parts = parts.repartition("row", "at").mapInArrow(aligned, part_schema)
    count = -(-(longest + 1) // range_bytes)
    while count > 1:
        parts = (parts.groupBy("row", F.expr(f"at div {JOINED_AT_ONCE}").alias("at"))
                 .agg(F.array_sort(F.collect_list(F.struct(F.col("at"), F.col("part")))).alias("parts"))
                 .mapInArrow(joined, part_schema))
        count = -(-count // JOINED_AT_ONCE)
    whole_parts = long.select("row", "id").join(parts, "row").select("id", "part").mapInArrow(finished, schema)
    return short.unionByName(whole_parts).withColumnRenamed("id", id_column)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        for at in range(0, rows.num_rows, DOCUMENTS_AT_ONCE):
            yield rows.slice(at, DOCUMENTS_AT_ONCE)


def _columns(found: list[tuple | None]) -> list[pa.Array]:
    """Columns of results, with each link once and how often it occurs."""
    *numbers, ids, links = zip(*(one or (0, 0, 0, "", b"") for one in found)) if found else [()] * 5
    pairs = [np.unique(np.frombuffer(some, np.int64), return_counts=True) for some in links]
    return [*(pa.array(n, pa.int64()) for n in numbers), pa.array([i[:-1] for i in ids], pa.string()),
            pa.array([links for links, _ in pairs], pa.list_(pa.int64())),
            pa.array([times.astype(np.int32) for _, times in pairs], pa.list_(pa.int32()))]


def pack(batches: Iterator[pa.RecordBatch], block_links: int = BLOCK_LINKS) -> Iterator[pa.RecordBatch]:
    """Packs aligned documents into blocks, one a batch, each with its distinct pairs."""
    held, size = [], 0
    for rows in _slices(batches):  # a batch may hold far more than a block
        held.append(rows)
        size += len(rows.column(5).flatten())
        if size >= block_links:
            yield _block(held)
            held, size = [], 0
    if held:
        yield _block(held)


def _block(held: list[pa.RecordBatch]) -> pa.RecordBatch:
    rows = pa.Table.from_batches(held).combine_chunks()
    links, times = (rows.column(i).combine_chunks() for i in (5, 6))
    pairs, places, docs = np.unique(links.flatten().to_numpy(), return_inverse=True, return_counts=True)
    columns = [*(rows.column(i).to_pylist() for i in range(5)), links.value_lengths().to_pylist(), pairs,
               docs.astype(np.int32), places.astype(np.int32), times.flatten().to_numpy()]
    types = [rows.schema.field(0).type, pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.int64(),
             pa.int32(), pa.int32(), pa.int32()]
    return batch(BLOCK_COLUMNS, [pa.array([c], pa.list_(t)) for c, t in zip(columns, types)])


def count_links(aligned: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Sets the links of every aligned document against those of all documents.

    A pair's count is the number of rows that link it. Returns one row per input row: the id,
    ``n_a``, ``n_b``, ``n_groups``, ``n_links`` (overlaps), ``n_best`` (those whose pair has the
    highest count of all pairs with its token of A, ties included), ``count_sum`` (the counts of
    all overlaps added up) and ``groups_sha256`` (of ``groups``, empty without tokens).
    """
    spark = aligned.sparkSession
    id_type = type_of(aligned, id_column)
    block_links = BLOCK_LINKS
    numbers = ["n_a", "n_b", "n_groups"]

    block_schema = (f"id array<{id_type}>, n_a array<long>, n_b array<long>, n_groups array<long>, sha array<string>, "
                    "distinct array<int>, pairs array<long>, docs array<int>, places array<int>, times array<int>")
    sha = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    packed = (aligned.select(F.col(id_column).alias("id"), *numbers, sha.alias("sha"), "links", "times")
              .mapInArrow(lambda batches: pack(batches, block_links), block_schema).withColumn("block", F.monotonically_increasing_id()))
    blocks = _written(packed, "token-links", ROWS_AT_ONCE)

    listed = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "docs")).alias("place", "one"))
    listed = listed.select("block", "place", F.col("one.pairs").alias("pair"), F.col("one.docs").alias("docs"))
    counts = listed.groupBy("pair").agg(F.sum("docs").alias("count"))
    token = F.shiftright("pair", 32)
    highest = counts.groupBy(token.alias("a")).agg(F.max("count").alias("highest"))
    counts = counts.join(highest, token == F.col("a")).select(
        "pair", F.struct("count", (F.col("count") == F.col("highest")).alias("best")).alias("total"))
    totals = (listed.join(counts, "pair").groupBy("block")
              .agg(F.array_sort(F.collect_list(F.struct("place", "total"))).alias("totals"))
              .select("block", F.col("totals.total.count").alias("counts"), F.col("totals.total.best").alias("best")))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for i in range(rows.num_rows):
                ids, *known = (rows.column(c).slice(i, 1).flatten() for c in range(5))
                distinct, places, times, count, best = (
                    rows.column(c).slice(i, 1).flatten().to_numpy(zero_copy_only=False) for c in range(5, 10))
                ends, sums = np.cumsum(distinct), []
                for value in (times, times * best[places], times * count[places]):
                    total = np.concatenate([[0], np.cumsum(value, dtype=np.int64)])
                    sums.append(total[ends] - total[ends - distinct])
                yield batch(result_names, [ids, *known, *sums])

    result_names = [id_column, *numbers, "groups_sha256", "n_links", "n_best", "count_sum"]
    result_schema = (f"`{id_column}` {id_type}, n_a long, n_b long, n_groups long, groups_sha256 string, n_links long, "
                     "n_best long, count_sum long")
    sums = (blocks.join(totals, "block", "left")
            .select("id", *numbers, "sha", "distinct", "places", "times", "counts", "best")
            .mapInArrow(add_up, result_schema)
            .select(id_column, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))
    return _written(sums, "token-counts", BLOCKS_AT_ONCE)


def _written(rows: DataFrame, name: str, at_once: int) -> DataFrame:
    """Writes rows and reads them back. While they are made, so many rows at once pass to Python at most."""
    spark = rows.sparkSession
    folder, usual = work_dir(spark, name), spark.conf.get(ARROW_ROWS)
    spark.conf.set(ARROW_ROWS, at_once)
    try:
        rows.write.parquet(folder)
    finally:
        spark.conf.set(ARROW_ROWS, usual)
    return spark.read.parquet(folder)
