"""Removing passages that repeat across documents, by content-defined chunking.

A gear rolling hash runs over the bytes of every text. Where its top bits are zero just
after white space, a chunk ends. The hash sees only the last few bytes, so a passage is
cut at the same places wherever it stands, whatever was inserted before it. Chunks are
compared by digest over the whole corpus. The document with the smallest id keeps a
repeated chunk and the others lose it, if enough repeated words stand in a row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from paddock.llm.frames import batch, type_of
from paddock.settings import ensure_checkpoint_dir

GEAR = np.random.default_rng(1).integers(0, 1 << 32, 256, np.uint32)
WINDOW = 16  # bytes that the rolling hash sees
CUT_BITS = 2  # one in 4 words ends a chunk
LONG_CUT_BITS = 8  # one in 256 bytes ends a chunk where no white space does
LONGEST = 2048  # bytes without white space after which that begins
MIN_WORDS = 20  # fewer repeated words in a row are left alone


def chunk_ends(text: bytes) -> np.ndarray:
    """Where the chunks of a text end. The last one ends with the text."""
    data = np.frombuffer(text, np.uint8)
    rolling, seen = GEAR[data], 1
    while seen < WINDOW:  # each turn doubles the bytes that a value covers
        shifted = np.zeros_like(rolling)
        shifted[seen:] = rolling[:-seen] << np.uint32(seen)
        rolling = rolling + shifted
        seen *= 2
    white = (data == 32) | ((data >= 9) & (data <= 13))
    ends = np.flatnonzero(white & (rolling >> np.uint32(32 - CUT_BITS) == 0)) + 1
    if len(text) > LONGEST and (np.diff(np.concatenate([[0], np.flatnonzero(white), [len(text)]])) > LONGEST).any():
        ends = np.union1d(ends, _unbroken_ends(data, white, rolling))
    return ends if len(ends) and ends[-1] == len(text) else np.append(ends, len(text))


def _unbroken_ends(data: np.ndarray, white: np.ndarray, rolling: np.ndarray) -> np.ndarray:
    """Further ends inside stretches of over ``LONGEST`` bytes without white space, between characters."""
    stops = np.concatenate([[-1], np.flatnonzero(white), [len(data)]])
    length = np.repeat(np.diff(stops), np.diff(stops))[:len(data)]
    next_starts = np.append(data[1:] & 0xC0 != 0x80, True)
    return np.flatnonzero((length > LONGEST) & next_starts & (rolling >> np.uint32(32 - LONG_CUT_BITS) == 0)) + 1


def digests(text: bytes, ends: np.ndarray) -> list[int]:
    """Signed 64-bit digests of the chunks."""
    stops = ends.tolist()
    values = [xxh3_64_intdigest(text[i:j]) for i, j in zip([0, *stops], stops)]
    return np.array(values, np.uint64).view(np.int64).tolist()


def without_repeats(text: str, kept_elsewhere: set[int]) -> tuple[str, int]:
    """The text without repeated passages, and how many words went.

    A chunk repeats if another document keeps it or if it came earlier in this text.
    """
    source = text.encode()
    ends = chunk_ends(source)
    seen, repeated = set(), []
    for digest in digests(source, ends):
        repeated.append(digest in kept_elsewhere or digest in seen)
        seen.add(digest)
    kept, removed, start, i = [], 0, 0, 0
    while i < len(ends):
        j = i
        while j < len(ends) and repeated[j] == repeated[i]:
            j += 1
        part = source[start:ends[j - 1]]
        words = len(part.split()) if repeated[i] else 0
        if repeated[i] and (words >= MIN_WORDS or len(part) > LONGEST or len(part) == len(source)):
            removed += words
        else:
            kept.append(part)
        start, i = ends[j - 1], j
    return b"".join(kept).decode(), removed


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   kept: Sequence[str] = ()) -> DataFrame:
    """Takes repeated passages out of every document.

    Returns one row per input row: the id, ``text`` without the passages, ``removed_words``,
    ``kept_in``, the ids of the documents that keep chunks found here too, and the columns
    named in ``kept``. A text that
    is all copies becomes empty, a null text stays null. Rows that share an id count as one
    document. Rows with a null id lose only what repeats within their own text.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    kind = type_of(docs, id_column)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for at in range(0, rows.num_rows, 500):
                some = rows.slice(at, 500)
                found = []
                for text in some.column(1):
                    source = (text.as_py() or "").encode()
                    found.append(list(set(digests(source, chunk_ends(source)))) if source else [])
                ids = some.column(0).take(pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found])))
                yield batch(["doc", "digest"], [ids, pa.array([d for f in found for d in f], pa.int64())])

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            cleaned = [(None, 0) if t is None else without_repeats(t, set(d or ()))
                       for t, d in zip(rows.column(1).to_pylist(), rows.column(2).to_pylist())]
            yield batch([id_column, "text", "removed_words", "kept_in", *kept],
                        [rows.column(0), pa.array([c[0] for c in cleaned], pa.string()),
                         pa.array([c[1] for c in cleaned], pa.int64()), *rows.columns[3:]])

    others = [f"other_{i}" for i in range(len(kept))]
    rows = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"),
                       *(F.col(c).alias(o) for c, o in zip(kept, others)))
    chunks = rows.where(F.col("doc").isNotNull()).select("doc", "text").mapInArrow(cut, f"doc {kind}, digest long")
    keepers = (chunks.groupBy("digest").agg(F.min("doc").alias("keeper"), F.max("doc").alias("last"))
               .where(F.col("keeper") != F.col("last")).select("digest", "keeper").checkpoint())
    # With the keepers checkpointed, both sides of this join are shuffled for it alone. Adaptive
    # execution can then split the documents of a chunk that very many have.
    losses = (chunks.join(keepers, "digest").where(F.col("doc") != F.col("keeper"))
              .groupBy("doc").agg(F.collect_list("digest").alias("digests"), F.collect_set("keeper").alias("kept_in")))
    return rows.join(losses, "doc", "left").select("doc", "text", "digests", "kept_in", *others).mapInArrow(
        clean, ", ".join([f"`{id_column}` {kind}, text string, removed_words long, kept_in array<{kind}>",
                          *(f"`{c}` {type_of(docs, c)}" for c in kept)]))
