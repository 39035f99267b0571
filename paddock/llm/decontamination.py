"""Finding benchmark items in documents, paraphrased ones included, by latent semantic retrieval.

Every text is cut into blocks of a few words, and two neighbouring blocks are a passage.
Only words that the benchmark uses can bring a passage near an item, so these are the
terms. Their frequency over all passages gives TF-IDF weights, and a randomised singular
value decomposition over all passages gives a latent space in which each item is compared
with each passage by cosine. Near passages are then read word by word: an item counts as
found if most of its words occur there in order, or a fair part of them together with the
words of its answer, its last sentence.

The decomposition needs one pass. With random vectors R, every task adds up its share of
Y = A'(A R) for its rows of the passage matrix A, and Y (R'Y)^-1 Y' approximates A'A.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.frames import batch, texts, type_of

BLOCK = 16  # words
AT_ONCE = 200  # documents in memory as numbers at once
BENCHMARK_CHARACTERS = 50_000_000  # the benchmark is held in every task
SEPARATORS = bytes(32 if i < 128 and not chr(i).isalnum() else i for i in range(256))


@dataclass(frozen=True, eq=False)
class Benchmark:
    ids: list
    words: list[list[bytes]]
    answers: list[list[bytes]]
    terms: dict[bytes, int]
    distinct: list[frozenset[bytes]]


@dataclass(frozen=True, eq=False)
class Space:
    """Weighted terms of the latent space as columns, the items in it, and which terms many blocks have."""

    terms: np.ndarray
    items: np.ndarray
    common: np.ndarray


def words_of(text: str) -> list[bytes]:
    """Lower-case words without punctuation."""
    return text.lower().encode().translate(SEPARATORS).split()


def read_benchmark(benchmark: DataFrame, id_column: str = "item_id", text_column: str = "text") -> Benchmark:
    """The benchmark's words, in memory. Items without a word are left out."""
    size = benchmark.agg(F.sum(F.length(text_column))).first()[0] or 0
    if size > BENCHMARK_CHARACTERS:
        raise ValueError(f"the benchmark has {size} characters; pass it in parts of {BENCHMARK_CHARACTERS}")
    rows = benchmark.select(id_column, text_column).where(F.col(text_column).isNotNull()).distinct().collect()
    items = sorted((r for r in rows if words_of(r[1])), key=lambda r: (str(r[0]), r[1]))
    words = [words_of(r[1]) for r in items]
    answers = [next((w for s in reversed(re.split(r"[.!?\n]", r[1])) if (w := words_of(s))), []) for r in items]
    terms = {w: i for i, w in enumerate(sorted({w for item in words for w in item}))}
    return Benchmark([r[0] for r in items], words, answers, terms, [frozenset(w) for w in words])


def blocks_of(some: list[list[bytes]], terms: dict[bytes, int]) -> tuple:
    """Terms in reading order with their blocks, and the document of every block."""
    found = [np.fromiter(map(terms.get, words, repeat(-1)), np.int64, len(words)) for words in some]
    counts = np.array([-(-len(f) // BLOCK) for f in found])
    firsts = np.cumsum(counts) - counts
    ids = np.concatenate([*found, np.zeros(0, np.int64)])
    block = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(f)) // BLOCK + k for f, k in zip(found, firsts))])
    chosen = ids >= 0
    return ids[chosen], block[chosen], np.repeat(np.arange(len(some)), counts), firsts


def add_up(table: np.ndarray, picks: np.ndarray, keys: np.ndarray, size: int) -> np.ndarray:
    """Sums of the picked columns of a table for each key, row by row, so that a row stays in the cache."""
    out = np.empty((len(table), size), np.float32)
    for row, sums in zip(table, out):
        sums[:] = np.bincount(keys, row[picks], size)
    return out


class TermCounts:
    """How often each block has each term: one by one for most terms, as a full matrix for the common ones."""

    def __init__(self, ids: np.ndarray, block: np.ndarray, blocks: int, common: np.ndarray) -> None:
        often = common[ids]
        self.ids, self.block, self.blocks = ids[~often], block[~often], blocks
        self.columns = np.flatnonzero(common)
        cells = block[often] * len(self.columns) + (np.cumsum(common) - 1)[ids[often]]
        self.full = np.bincount(cells, minlength=blocks * len(self.columns)).reshape(blocks, -1).astype(np.float32)

    def over_terms(self, table: np.ndarray) -> np.ndarray:
        """Sums of a table's columns, one a term, for every block."""
        return add_up(table, self.ids, self.block, self.blocks) + table[:, self.columns] @ self.full.T

    def over_blocks(self, table: np.ndarray, terms: int) -> np.ndarray:
        """Sums of a table's columns, one a block, for every term."""
        sums = add_up(table, self.block, self.ids, terms)
        sums[:, self.columns] = table @ self.full
        return sums


class Occurrences:
    """Where the less common words of every item occur, to see quickly that too many are missing for a match."""

    def __init__(self, asked: Benchmark, common: np.ndarray) -> None:
        own = [[t for w in words if not common[t := asked.terms[w]]] for words in asked.distinct]
        self.needed = np.array([len(o) for o in own])
        self.lengths = np.array([len(words) for words in asked.words])
        terms = np.array([t for o in own for t in o], np.int64)
        self.items = np.repeat(np.arange(len(own)), self.needed)[np.argsort(terms, kind="stable")]
        self.ends = np.cumsum(np.bincount(terms, minlength=len(common)))
        self.counts = np.bincount(terms, minlength=len(common))

    def places(self, counts: TermCounts) -> np.ndarray:
        """A sorted number for every word of an item in a block: the item's times the number of blocks, plus the block's."""
        n = self.counts[counts.ids]
        picks = np.repeat(self.ends[counts.ids] - np.cumsum(n), n) + np.arange(n.sum())
        return np.sort(self.items[picks] * counts.blocks + np.repeat(counts.block, n))

    def missing(self, places: np.ndarray, item: np.ndarray, row: np.ndarray, first: np.ndarray, end: np.ndarray,
                blocks: int) -> np.ndarray:
        """The least number of an item's words that are missing around a passage, within its document's blocks."""
        around = -(-self.lengths[item] // BLOCK)
        low, high = np.maximum(row - around, first), np.minimum(row + 2 + around, end)
        return self.needed[item] - (np.searchsorted(places, item * blocks + high) - np.searchsorted(places, item * blocks + low))


def term_weights(docs: DataFrame, terms: dict[bytes, int], common: float) -> tuple[np.ndarray, np.ndarray]:
    """Inverse block frequency of every term over all documents, and whether over a share ``common`` of blocks has it.

    No weight is zero, so a text of common words only has a place in the latent space too.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(terms) + 1, np.int64)
        for rows in batches:
            for at in range(0, rows.num_rows, AT_ONCE):
                some = [words_of(t) for t in texts(rows.column(0).slice(at, AT_ONCE))]
                ids, block, owners, _ = blocks_of(some, terms)
                pairs = np.unique(block * len(terms) + ids)
                totals[:-1] += np.bincount(pairs % len(terms), minlength=len(terms))
                totals[-1] += len(owners)
        used = np.flatnonzero(totals)
        yield batch(["term", "n"], [used, totals[used]])

    totals = np.zeros(len(terms) + 1)
    for term, n in docs.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        totals[term] = n  # one row a term of the benchmark at most
    blocks, seen = max(totals[-1], 1), np.maximum(totals[:-1], 1)
    return np.log(1 + blocks / seen).astype(np.float32), seen > common * blocks


def latent_space(docs: DataFrame, benchmark: Benchmark, weights: np.ndarray, common: np.ndarray, rank: int) -> Space:
    """Randomised decomposition of the TF-IDF matrix of all blocks of all documents."""
    terms, size = benchmark.terms, len(weights)
    rank = min(rank, size)
    random = np.random.default_rng(7).standard_normal((size, rank)).astype(np.float32)
    columns = [f"y{i}" for i in range(rank)]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, weighted = np.zeros((rank, size)), np.ascontiguousarray((weights[:, None] * random).T)
        for rows in batches:
            for at in range(0, rows.num_rows, AT_ONCE):
                some = [words_of(t) for t in texts(rows.column(0).slice(at, AT_ONCE))]
                ids, block, owners, _ = blocks_of(some, terms)
                counts = TermCounts(ids, block, len(owners), common)
                total += counts.over_blocks(counts.over_terms(weighted), size)
        used = np.flatnonzero(total.any(axis=0))
        yield batch(["term", *columns], [used, *(total[:, used] * weights[used])])

    summed = (docs.mapInArrow(multiply, "term long, " + ", ".join(f"{c} double" for c in columns))
              .groupBy("term").agg(*(F.sum(c) for c in columns)))
    product = np.zeros((size, rank))
    for row in summed.collect():  # one row a term of the benchmark at most
        product[row[0]] = row[1:]
    values, vectors = np.linalg.eigh((core := random.T @ product) + core.T)
    large = values > values.max(initial=0) * 1e-9
    left, _, _ = np.linalg.svd(product @ (vectors[:, large] / np.sqrt(values[large])), full_matrices=False)
    term_vectors = (weights[:, None] * left).astype(np.float32)
    items = np.array([term_vectors[[terms[w] for w in words]].sum(axis=0) for words in benchmark.words])
    return Space(np.ascontiguousarray(term_vectors.T), _unit(items), common)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def common_subsequence(item: list[bytes], text: list[bytes]) -> int:
    """Length of the longest common subsequence of words, with a row of the table in one integer."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full = row = (1 << len(item)) - 1
    for word in text:
        if here := places.get(word):
            row = (row + (row & here) | row & ~here) & full
    return len(item) - row.bit_count()


def find_items(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text_column: str = "text", rank: int = 160, common: float = 0.02,
               near: float = 0.4, verbatim: float = 0.8, paraphrase: float = 0.65) -> DataFrame:
    """Which documents hold which benchmark items.

    Returns a row for each input row and item found in it: the id, the item's id,
    ``similarity`` (greatest cosine of a passage), and ``overlap`` (the share of the item's
    words that occur in order). ``near`` is the least cosine of a candidate; ``verbatim`` is
    the least overlap of a match, ``paraphrase`` that of one with all telling words of the
    answer: those that at most a share ``common`` of blocks has, or all if it has no such word. Null and empty texts hold nothing; an empty benchmark is found nowhere.
    """
    kind = f"`{id_column}` {type_of(docs, id_column)}"
    schema = f"{kind}, `{item_column}` {type_of(benchmark, item_column)}, similarity double, overlap double"
    asked = read_benchmark(benchmark, item_column, item_text_column)
    if not asked.ids:
        return docs.sparkSession.createDataFrame([], schema)
    plain = docs.select(F.col(text_column).alias("text"))
    space = latent_space(plain, asked, *term_weights(plain, asked.terms, common), rank)
    shared = docs.sparkSession.sparkContext.broadcast((asked, space, Occurrences(asked, space.common)))  # bounded by the benchmark

    def matches(some: list[list[bytes]]) -> Iterator[tuple[int, int, float, float]]:
        asked, space, occurrences = shared.value
        ids, block, owners, firsts = blocks_of(some, asked.terms)
        counts = TermCounts(ids, block, len(owners), space.common)
        passages, places = counts.over_terms(space.terms).T, occurrences.places(counts)
        ends = np.append(firsts[1:], len(owners))
        joined = passages[:-1] + passages[1:] * (owners[1:] == owners[:-1])[:, None]
        passages = _unit(np.concatenate([joined, passages[-1:]]))
        best: dict[tuple[int, int], tuple[float, float]] = {}
        for at in range(0, len(passages), 4096):
            cosines = space.items @ passages[at:at + 4096].T
            item, row = np.nonzero(cosines >= near)
            doc = owners[at + row]
            missing = occurrences.missing(places, item, at + row, firsts[doc], ends[doc], len(owners))
            likely = missing <= (1 - paraphrase) * occurrences.lengths[item]
            for item, row, doc in zip(*(x[likely].tolist() for x in (item, row, doc))):
                words = asked.words[item]
                start = (at + row - int(firsts[doc])) * BLOCK
                text = some[doc][max(0, start - len(words)):start + 2 * BLOCK + len(words)]
                if len(asked.distinct[item].difference(text)) > (1 - paraphrase) * len(words):
                    continue  # too many of the item's words are missing for any order
                overlap = common_subsequence(words, text) / len(words)
                answer = asked.answers[item]
                telling = {w for w in answer if not space.common[asked.terms[w]]} or set(answer)
                if overlap >= verbatim or overlap >= paraphrase and telling <= set(text):
                    found = best.get((doc, item), (0.0, 0.0))
                    best[doc, item] = max(found[0], float(cosines[item, row])), max(found[1], overlap)
        yield from ((doc, item, *found) for (doc, item), found in sorted(best.items()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for at in range(0, rows.num_rows, AT_ONCE):
                some = rows.slice(at, AT_ONCE)
                found = list(matches([words_of(t) for t in texts(some.column(1))]))
                owner = some.column(0).take(pa.array([f[0] for f in found], pa.int64()))
                items = pa.array([shared.value[0].ids[f[1]] for f in found], item_type)
                yield batch([id_column, item_column, "similarity", "overlap"],
                            [owner, items, *(pa.array([f[k] for f in found], pa.float64()) for k in (2, 3))])

    item_type = pa.array(asked.ids).type
    return docs.select(id_column, text_column).mapInArrow(search, schema)
