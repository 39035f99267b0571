"""Near-duplicate embeddings by sorted projection passes.

In every pass, vectors are ordered by the sides of random hyperplanes they lie on, joined
into one number. In the first passes each is compared with a bounded window of neighbours
in that order, which joins most of every dense group. Then all vectors that lie on the same
sides of a pass's first hyperplanes, a cell, are compared, however many they are; only
pairs within the largest group of a crowded cell are left out, as they are joined already.
Near vectors agree on most sides, so some pass brings them together. These passes move only a
short signature of every vector. The vectors themselves follow where the signatures of two
groups come close. Within each group found so, blocks of vectors are compared with one another
in full, which counts the links of dense groups without listing their pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.components import connected_components
from paddock.llm.frames import batch
from paddock.settings import ensure_checkpoint_dir

SIDES = 62  # hyperplanes of a pass
WINDOW = 64  # neighbours in order that a vector is compared with
WINDOW_PASSES = 4  # passes that compare windows, to join dense groups
CELL = 256  # vectors of a cell, if they are spread evenly
SIGNATURE = 256  # further hyperplanes; the sides of them that a vector lies on are its signature
BLOCK = 1000  # vectors of a group or cell that are compared with one another at once


def sides_for(rows: int) -> int:
    """Hyperplanes that split evenly spread rows into cells of ``CELL`` rows at most."""
    return math.ceil(math.log2(max(rows / CELL, 1)))


def passes_for(rows: int, cosine: float, recall: float) -> int:
    """Passes after which a pair at the least cosine has shared a cell with the wanted probability."""
    agree = (1 - math.acos(cosine) / math.pi) ** sides_for(rows)
    return 1 if agree == 1 else max(1, math.ceil(math.log(1 - recall) / math.log(1 - agree)))


def sides_apart(cosine: float) -> int:
    """Bits in which signatures of vectors at the least cosine differ at most, but for one pair in 100,000."""
    share = math.acos(cosine) / math.pi
    return math.ceil(SIGNATURE * share + 4.5 * math.sqrt(SIGNATURE * share * (1 - share)))


def unit(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow list column in double precision, of length one."""
    rows = np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Stretches of sorted rows that share their first columns, each as one table."""
    waiting: list[pa.RecordBatch] = []
    last = None
    for rows in batches:
        if not rows.num_rows:
            continue
        columns = [np.asarray(rows.column(k)) for k in range(keys)]
        changes = np.any([c[1:] != c[:-1] for c in columns], axis=0)
        starts = [0, *(np.flatnonzero(changes) + 1).tolist(), rows.num_rows]
        for i, j in zip(starts, starts[1:]):
            key = tuple(c[i] for c in columns)
            if key != last and waiting:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(rows.slice(i, j - i))
            last = key
    if waiting:
        yield pa.Table.from_batches(waiting)


def projections(passes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Repeats every vector for each pass, with its place in that pass's order."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, 1):
            for rows in table.to_batches(max_chunksize=2000):
                vectors = unit(rows.column(2))
                for turn in range(passes):
                    planes = np.random.default_rng([turn, vectors.shape[1]]).standard_normal((vectors.shape[1], SIDES))
                    place = (vectors @ planes > 0) @ (1 << np.arange(SIDES - 1, -1, -1, dtype=np.int64))
                    yield batch(["dims", "turn", "place", *rows.schema.names[1:]],
                                [rows.column(0), np.full(len(place), turn, np.int32), place, *rows.columns[1:]])
    return work


def window_links(cosine: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links between neighbours in order, leaving out those between vectors already joined in the stretch."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, key = None, None
        parents: dict[int, int] = {}

        def root(x: int) -> int:
            while (above := parents.get(x, x)) != x:
                parents[x] = parents.get(above, above)
                x = above
            return x

        for table in runs((part for rows in batches for part in (rows.slice(i, 1000) for i in range(0, rows.num_rows, 1000))), 2):
            for rows in table.to_batches(max_chunksize=1000):
                now = rows.column(0)[0].as_py(), rows.column(1)[0].as_py()
                nodes, vectors = np.asarray(rows.column(3)), unit(rows.column(4))
                if now == key:
                    nodes, vectors = np.concatenate([held[0], nodes]), np.concatenate([held[1], vectors])
                else:
                    key, parents = now, {}
                found = []
                for at in range(0, len(nodes), WINDOW):
                    near = vectors[at:at + WINDOW] @ vectors[at:at + 2 * WINDOW].T >= cosine
                    for i, j in zip(*(x.tolist() for x in np.nonzero(near))):
                        if i < j <= i + WINDOW:
                            a, b = root(int(nodes[at + i])), root(int(nodes[at + j]))
                            if a != b:
                                parents[max(a, b)] = min(a, b)
                                found.append((int(nodes[at + i]), int(nodes[at + j])))
                held = nodes[-WINDOW:], vectors[-WINDOW:]
                yield batch(["a", "b"], [pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)])
    return work


def signatures(turns: int, sides: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Every vector's cell in each pass, and its signature, in place of the vector."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, 1):
            for rows in table.to_batches(max_chunksize=2000):
                vectors = unit(rows.column(3))
                shape, bits = (vectors.shape[1], SIDES), 1 << np.arange(sides - 1, -1, -1, dtype=np.int64)
                cells = [(vectors @ np.random.default_rng([turn, shape[0]]).standard_normal(shape)[:, :sides] > 0) @ bits
                         for turn in range(turns)]
                planes = np.random.default_rng([turns, shape[0], SIGNATURE]).standard_normal((shape[0], SIGNATURE))
                signature = np.packbits(vectors @ planes > 0, axis=1).view(np.int64)
                yield batch(["dims", "node", "component", "cells", "signature"], [*rows.columns[:3], *(
                    pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.int64()))
                    for x in (np.stack(cells, axis=1), signature))])
    return work


def likely_partners(apart: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The vectors of each cell whose signature is close to one of another group, without their partners."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, 5):
            rows = table.combine_chunks()
            groups, asks, answers, nodes = (np.asarray(rows.column(k)) for k in (5, 6, 7, 8))
            if (groups == groups[0]).all():
                continue
            signature = np.asarray(rows.column(9).combine_chunks().flatten()).reshape(len(nodes), -1).view(np.uint64)
            one, two = np.flatnonzero(asks), np.flatnonzero(answers)
            differ = sum(np.bitwise_count(part[one, None] ^ part[two]).astype(np.int16) for part in signature.T)
            near = (differ <= apart) & (groups[one, None] != groups[two])
            found = pa.array(np.union1d(one[near.any(axis=1)], two[near.any(axis=0)]))
            if len(found):
                chosen = table.select([0, 1, 2, 5, 8]).take(found).combine_chunks()
                yield from chosen.to_batches()
    return work


def cell_links(cosine: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links between the groups of vectors that are compared in a cell, each once."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, 5):
            rows = table.combine_chunks()
            groups, asks, answers = (np.asarray(rows.column(k)) for k in (5, 6, 7))
            if (groups == groups[0]).all():
                continue
            vectors = unit(rows.column(9).combine_chunks())
            one, two = np.nonzero(vectors[asks] @ vectors[answers].T >= cosine)
            a, b = groups[asks][one], groups[answers][two]
            found = np.unique(np.stack([a, b])[:, a != b], axis=1)
            if found.size:
                yield batch(["a", "b"], [found[0], found[1]])
    return work


CELL_KEYS = ["dims", "turn", "cell"]
BLOCK_KEYS = [*CELL_KEYS, "first", "second"]


def blocks_of_cells(placed: DataFrame) -> DataFrame:
    """Deals the vectors of every cell out to the blocks in which they are compared.

    ``placed`` has ``dims``, ``turn``, ``cell``, ``component``, ``node`` and any others. In a cell of
    over ``BLOCK`` vectors, those outside its largest group are compared with all, in blocks.
    """
    crowded = (placed.groupBy(*CELL_KEYS, "component").agg(F.count("*").alias("n"))
               .groupBy(*CELL_KEYS).agg(F.sum("n").alias("all"), F.max("n").alias("most"), F.max_by("component", F.struct("n", "component")).alias("home"))
               .where(F.col("all") > BLOCK)
               .select(*CELL_KEYS, "home", F.ceil(F.col("all") / BLOCK).cast("int").alias("blocks"),
                       F.ceil((F.col("all") - F.col("most")) / BLOCK).cast("int").alias("outside")).checkpoint())

    def own(blocks: str):
        return F.pmod(F.xxhash64("node"), F.col(blocks)).cast("int")

    def role(first, second, asks: bool, answers: bool):
        return F.struct(first.alias("first"), second.alias("second"), F.lit(asks).alias("asks"), F.lit(answers).alias("answers"))

    answering = F.transform(F.sequence(F.lit(0), F.col("outside") - 1), lambda i: role(i, own("blocks"), False, True))
    asking = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: role(own("outside"), j, True, False))
    roles = (F.when(F.col("home").isNull(), F.array(role(F.lit(0), F.lit(0), True, True)))
             .when(F.col("component") == F.col("home"), answering).otherwise(F.concat(answering, asking)))
    others = [c for c in placed.columns if c not in (*CELL_KEYS, "component", "node")]
    # Few cells are crowded, as a rule. If not, adaptive execution shuffles both sides and splits crowded cells.
    return (placed.join(crowded, CELL_KEYS, "left")
            .where(F.col("home").isNull() | (F.col("outside") > 0)).withColumn("role", F.explode(roles))
            .select(*CELL_KEYS, "role.first", "role.second", "component", "role.asks", "role.answers", "node", *others))


def links_in_cells(vectors: DataFrame, turns: int, sides: int, cosine: float) -> DataFrame:
    """Links between groups, from all pairs of vectors that share a cell in some pass.

    ``vectors`` has ``dims``, ``node``, ``embedding`` and ``component``, the group so far.
    """
    marked = vectors.select("dims", "node", "component", "embedding").mapInArrow(
        signatures(turns, sides), "dims int, node long, component long, cells array<long>, signature array<long>").checkpoint()
    placed = marked.select("dims", F.posexplode("cells").alias("turn", "cell"), "component", "node", "signature")
    likely = (blocks_of_cells(placed).repartition(*BLOCK_KEYS).sortWithinPartitions(*BLOCK_KEYS)
              .mapInArrow(likely_partners(sides_apart(cosine)), "dims int, turn int, cell long, component long, node long")
              .distinct().checkpoint())  # several blocks of a cell may name one vector
    return (blocks_of_cells(likely).join(vectors.select("node", "embedding"), "node")
            .select(*BLOCK_KEYS, "component", "asks", "answers", "node", "embedding")
            .repartition(*BLOCK_KEYS).sortWithinPartitions(*BLOCK_KEYS).mapInArrow(cell_links(cosine), "a long, b long"))


def block_links(cosine: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Copies linked to every vector of two blocks of a group."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, 3):
            rows = table.combine_chunks()
            own, first, second = (np.asarray(rows.column(k)) for k in (3, 1, 2))
            nodes, copies, vectors = np.asarray(rows.column(4)), np.asarray(rows.column(5)), unit(
                rows.column(6).combine_chunks())
            one, two = own == first, own == second
            near = vectors[one] @ vectors[two].T >= cosine
            if first[0] == second[0]:
                np.fill_diagonal(near, False)
                yield batch(["node", "linked"], [nodes, near @ copies])
            else:
                yield batch(["node", "linked"], [np.concatenate([nodes[one], nodes[two]]), np.concatenate(
                    [near @ copies[two], copies[one] @ near])])
    return work


def near_duplicates(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                    cosine: float = 0.9, recall: float = 0.999) -> DataFrame:
    """Links vectors whose cosine reaches ``cosine`` and groups them.

    Returns one row per input row: the id, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id reachable) and ``kept`` (true for the row that has that
    id). Vectors that are null or zero, or hold null or non-finite numbers, and rows with a
    null id link with nothing. Only vectors of equal length are compared. Ids are whole numbers.
    ``recall`` is the least probability with which two vectors at exactly ``cosine`` are compared.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("embedding"))
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("id").isNotNull() & ~odd & F.exists("embedding", lambda x: x != 0)
    usable = F.coalesce(usable, F.lit(False))
    distinct = (rows.where(usable).groupBy("embedding").agg(F.min("id").cast("long").alias("node"), F.count("*").alias("copies"))
                .select(F.size("embedding").alias("dims"), "node", "embedding", "copies").checkpoint())
    size = distinct.count()
    turns = passes_for(size, cosine, recall)
    kind = rows.schema["embedding"].dataType.simpleString()
    ordered = (distinct.select("dims", "node", "embedding").mapInArrow(
        projections(min(turns, WINDOW_PASSES)), f"dims int, turn int, place long, node long, embedding {kind}")
        .repartitionByRange("dims", "turn", "place", "node").sortWithinPartitions("dims", "turn", "place", "node"))
    joined = connected_components(ordered.mapInArrow(window_links(cosine), "a long, b long")).checkpoint()
    grouped = distinct.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    more = links_in_cells(grouped, turns, sides_for(size), cosine)
    components = connected_components(joined.select("node", "component").union(more)).checkpoint()

    blocks = components.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = (distinct.join(components, "node").join(blocks, "component")
               .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    keys = ["component", "first", "second"]
    pairs = members.select("component", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"),
                           "own", "node", "copies", "embedding")
    counted = (pairs.repartition(*keys).sortWithinPartitions(*keys, "node")
               .mapInArrow(block_links(cosine), "node long, linked long").groupBy("node").agg(F.sum("linked").alias("linked")))
    found = distinct.join(components, "node", "left").join(counted, "node", "left").select(
        "embedding", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    linked = rows.where(usable).join(found, "embedding").select("id", "n_links", "component_id")
    alone = rows.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").cast("long").alias("component_id"))
    return linked.unionByName(alone).select(
        F.col("id").alias(id_column), "n_links", "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))
