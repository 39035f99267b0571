"""Ranked lexical search the other way round: documents stream through an index of the queries.

The usual index lists the documents of every term, and grows with the corpus. Here the
queries are indexed instead. Every task holds the inverted index of one block of queries,
counts the terms of each document it reads and adds the document's weights to the queries
that have them. Each query keeps its best documents in a heap of fixed size. The heaps of
all tasks are merged at the end, so a document leaves its task only where it may be among
the best.

Terms are runs of letters, digits and characters beyond ASCII, with A-Z lower-cased. A term
that few documents have weighs more. Its repetitions count ever less, and less in a document
that is longer than the average.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from paddock.llm.frames import batch, type_of

QUERIES_AT_ONCE = 2_000  # a task holds the index of so many queries
CHARACTERS_AT_ONCE = 20_000_000  # or of so much text, whichever is less
DOCUMENTS_AT_ONCE = 100
MERGED_FIRST = 64  # groups of tasks whose heaps are merged before the last merge
TERM_BYTES = bytes(i + 32 if 65 <= i <= 90 else i if i > 127 or chr(i).isalnum() else 32 for i in range(256))


@dataclass(frozen=True, eq=False)
class QueryIndex:
    """Queries by term: those of term ``t`` are at ``starts[t]`` to ``starts[t + 1]``, with the term's repetitions."""

    ids: list
    terms: dict[bytes, int]
    starts: np.ndarray
    queries: np.ndarray
    repeats: np.ndarray


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in reading order."""
    return (text or b"").translate(TERM_BYTES).split()


def index_queries(rows: list[tuple]) -> QueryIndex:
    """Indexes (id, UTF-8 text) pairs."""
    postings: dict[bytes, list[tuple[int, int]]] = {}
    for query, (_, text) in enumerate(rows):
        for term, n in Counter(terms_of(text)).items():
            postings.setdefault(term, []).append((query, n))
    flat = np.array([p for some in postings.values() for p in some], np.int64).reshape(-1, 2)
    starts = np.cumsum([0, *map(len, postings.values())])
    return QueryIndex([r[0] for r in rows], {t: i for i, t in enumerate(postings)}, starts, flat[:, 0], flat[:, 1])


def search(docs: DataFrame, queries: DataFrame, best: int = 10, id_column: str = "doc_id", text_column: str = "text",
           query_id_column: str = "item_id", query_text_column: str = "text") -> DataFrame:
    """The ``best`` highest-scoring documents of every query.

    Returns the query's id, ``rank`` (int, from 1), the document's id and its ``score`` (long,
    above 0). Equal scores are ranked by ascending document id, null last. A query that no
    document shares a term with gives no row, nor does a null or empty one. Repeated query rows
    count once; different texts under one id are separate queries. Repeated document rows are
    separate documents.

    The queries are worked off in blocks of a fixed size, each of which reads all documents.
    """
    texts = queries.select(F.col(query_id_column).alias("id"), F.col(query_text_column).cast("binary").alias("text"))
    texts = texts.where(F.length("text") > 0).distinct()
    size = texts.agg(F.count("*").alias("rows"), F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("bytes")).first()
    blocks = max(1, -(-size["rows"] // QUERIES_AT_ONCE), -(-size["bytes"] // CHARACTERS_AT_ONCE))
    docs = docs.select(F.col(id_column).alias("doc"), F.col(text_column).cast("binary").alias("text"))
    found = []
    for block in range(blocks):
        rows = texts.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        found.append(_search_block(docs, index_queries(rows), type_of(texts, "id"), best))
    return reduce(DataFrame.unionByName, found).select(
        F.col("id").alias(query_id_column), "rank", F.col("doc").alias(id_column), "score")


def _search_block(docs: DataFrame, index: QueryIndex, id_type: str, best: int) -> DataFrame:
    counts = {r["term"]: r["n"] for r in _term_counts(docs, index).collect()}  # a row for each of the queries' terms
    documents, length = counts.pop(-1, 0), counts.pop(-2, 0)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * counts.get(t, 0) + 1)))
                        for t in range(len(index.terms))], np.int64)
    values = np.repeat(weights, np.diff(index.starts)) * index.repeats
    doc_type = to_arrow_type(docs.schema["doc"].dataType)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps = Heaps(len(index.ids), best)
        for some in _slices(batches):
            ids, terms = some.column(0).to_pylist(), [terms_of(t) for t in some.column(1).to_pylist()]
            heaps.offer(ids, _scores(terms, index, values, documents, length))
        rows = [(q, doc, score) for q, heap in enumerate(heaps.heaps) for doc, score in heap_rows(heap)]
        queries, ids, scores = zip(*rows) if rows else ((), (), ())
        yield batch(["query", "doc", "score"], [pa.array(queries, pa.int32()), pa.array(ids, doc_type),
                                                pa.array(scores, pa.int64())])

    kept = docs.mapInArrow(work, f"query int, doc {type_of(docs, 'doc')}, score long")
    kept = kept.withColumn("part", F.spark_partition_id() % MERGED_FIRST)
    order = F.col("score").desc(), F.col("doc").asc_nulls_last()
    for keys in (["query", "part"], ["query"]):
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
        kept = kept.where(F.col("rank") <= best)
    names = docs.sparkSession.createDataFrame(list(enumerate(index.ids)), f"query int, id {id_type}")
    return kept.join(F.broadcast(names), "query").select("id", "rank", "doc", "score")  # a block of queries


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        for at in range(0, rows.num_rows, DOCUMENTS_AT_ONCE):
            yield rows.slice(at, DOCUMENTS_AT_ONCE)


def _term_counts(docs: DataFrame, index: QueryIndex) -> DataFrame:
    """How many documents have each of the queries' terms; under -1 how many have any term, under -2 all terms' number."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, documents, length = np.zeros(len(index.terms), np.int64), 0, 0
        for rows in batches:
            for text in rows.column(0):
                terms = terms_of(text.as_py())
                documents, length = documents + bool(terms), length + len(terms)
                found[[i for t in set(terms) if (i := index.terms.get(t)) is not None]] += 1
        yield batch(["term", "n"], [np.arange(-2, len(found)), np.concatenate([[length, documents], found])])

    return docs.select("text").mapInArrow(work, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


def _scores(docs: list[list[bytes]], index: QueryIndex, values: np.ndarray, documents: int, length: int) -> np.ndarray:
    """The score of every document (row) for every query (column)."""
    scores = np.zeros((len(docs), len(index.ids)), np.int64)
    size = max(1, len(index.terms))
    cells = [np.fromiter(map(index.terms.get, terms, repeat(-1)), np.int64, len(terms)) for terms in docs]
    cells = [c[c >= 0] + i * size for i, c in enumerate(cells)]
    cells, times = np.unique(np.concatenate([np.zeros(0, np.int64), *cells]), return_counts=True)
    doc, term = cells // size, cells % size
    penalty = np.array([25 + 75 * len(terms) * documents // length if terms else 0 for terms in docs], np.int64)
    parts = 1_000_000_000 * times // (1000 * times + 8 * penalty[doc])
    counts = index.starts[term + 1] - index.starts[term]
    ends = np.cumsum(counts)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(index.starts[term] - ends + counts, counts)
    np.add.at(scores.reshape(-1), np.repeat(doc, counts) * len(index.ids) + index.queries[at],
              values[at] * np.repeat(parts, counts))
    return scores


class Entry(tuple):
    """A document in a heap: (minus score, id is null, id). Better documents have smaller tuples and count as greater."""

    def __lt__(self, other: tuple) -> bool:
        return tuple.__gt__(self, other)


def heap_rows(heap: list[Entry]) -> list[tuple]:
    return [(None if no_id else doc, -minus) for minus, no_id, doc in heap]


class Heaps:
    """The best documents of each query so far, the worst of them on top."""

    def __init__(self, queries: int, best: int):
        self.heaps: list[list[Entry]] = [[] for _ in range(queries)]
        self.least = np.ones(queries, np.int64)  # a lower score can't enter
        self.best = best

    def offer(self, ids: list, scores: np.ndarray) -> None:
        for row, query in np.argwhere(scores >= self.least).tolist():
            heap, doc = self.heaps[query], ids[row]
            entry = Entry((-int(scores[row, query]), doc is None, 0 if doc is None else doc))
            if len(heap) < self.best:
                heapq.heappush(heap, entry)
            else:
                heapq.heappushpop(heap, entry)
            if len(heap) == self.best:
                self.least[query] = -heap[0][0]
