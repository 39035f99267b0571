"""Text quality scores by a sparse ensemble of readable rules.

Statistics of labelled texts train a small forest. Every path from a tree's root to one of
its nodes is a rule, a conjunction of limits on the statistics. A lasso logistic regression
keeps the few rules that matter and weighs them, and those become one Spark expression over
the statistics' columns.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_, eq

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.frames import batch, class_sample, type_of
from paddock.settings import ensure_checkpoint_dir

STATISTICS = ("words", "word_length", "distinct_words", "repeated_words", "upper_case", "digits", "punctuation",
              "symbols", "bars", "lines", "distinct_lines", "no_letters")
UPPER = bytes(range(65, 91))
DIGITS = b"0123456789"
PUNCTUATION = b".,;:!?'\"()-"
SYMBOLS = b"#$%&*+/<=>@[\\]^_`{}~"


@dataclass(frozen=True)
class Rule:
    """Limits on statistics: (name, greatest value) and (name, value to exceed)."""

    at_most: frozenset[tuple[str, float]]
    above: frozenset[tuple[str, float]]

    def column(self) -> Column:
        limits = [F.col(n) <= v for n, v in sorted(self.at_most)] + [F.col(n) > v for n, v in sorted(self.above)]
        return reduce(and_, limits)


@dataclass(frozen=True)
class QualityModel:
    rules: list[tuple[Rule, float]]
    bias: float

    def column(self) -> Column:
        """The score as an expression over the statistics' columns."""
        total = sum((F.when(rule.column(), F.lit(weight)).otherwise(F.lit(0.0)) for rule, weight in self.rules),
                    F.lit(self.bias))
        return 1 / (1 + F.exp(-total))


def measure(text: str) -> tuple[float, ...]:
    """The statistics of a text: counts in logarithmic steps, all else as shares."""
    words, lines, data = text.split(), text.split("\n"), text.encode()
    n, size = max(len(words), 1), max(len(data), 1)
    share = [1 - len(data.translate(None, some)) / size for some in (UPPER, DIGITS, PUNCTUATION, SYMBOLS, b"|")]
    wordless = sum(not any(map(str.isalpha, w)) for w in set(words))
    return (float(len(words).bit_length()), (len(text) - text.count(" ")) / n, len(set(words)) / n,
            sum(map(eq, words, words[1:])) / n, *share, float(len(lines).bit_length()), len(set(lines)) / len(lines),
            wordless / n)


def with_statistics(docs: DataFrame, text_column: str, *kept: str) -> DataFrame:
    """The kept columns and the statistics of every text. A null text counts as empty."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            measured = [measure(t.as_py() or "") for t in rows.column(0)]
            yield batch([*kept, *STATISTICS],
                        [*rows.columns[1:], *(pa.array([m[i] for m in measured], pa.float64())
                                              for i in range(len(STATISTICS)))])

    schema = [f"`{c}` {type_of(docs, c)}" for c in kept] + [f"{s} double" for s in STATISTICS]
    return docs.select(text_column, *kept).mapInArrow(work, ", ".join(schema))


def paths(node, names: tuple[str, ...], at_most: dict, above: dict) -> Iterator[Rule]:
    """The rules of all nodes below one of a fitted tree. Only the tightest limit of a statistic stays."""
    if at_most or above:
        yield Rule(frozenset(at_most.items()), frozenset(above.items()))
    if node.subtreeDepth():
        name, limit = names[node.split().featureIndex()], node.split().threshold()
        yield from paths(node.leftChild(), names, at_most | {name: min(limit, at_most.get(name, limit))}, above)
        yield from paths(node.rightChild(), names, at_most, above | {name: max(limit, above.get(name, limit))})


def learn(docs: DataFrame, labels: DataFrame, label: str = "quality", id_column: str = "doc_id",
          text_column: str = "text", per_class: int = 4000, trees: int = 12, depth: int = 3,
          lasso: float = 0.002) -> QualityModel:
    """Learns from up to ``per_class`` labelled texts of each class.

    Classes are weighted back to their shares among the labels, so a score is a probability.
    If only one class is labelled, every score is close to it; with no labels, it is 0.5.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    shares = {r[0]: r[1] for r in labels.where(F.col(label).isNotNull())
              .groupBy(F.col(label).cast("int")).count().collect()}
    if len(shares) < 2:
        return QualityModel([], 0.0 if not shares else 6.0 if 1 in shares else -6.0)
    sample = with_statistics(class_sample(docs, labels, label, per_class, id_column, text_column), "text", "label")
    weight = F.when(F.col("label") == 1, shares[1] / min(shares[1], per_class)).otherwise(
        shares[0] / min(shares[0], per_class))
    sample = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(
        sample.withColumn("weight", weight)).repartition(4).checkpoint()
    forest = RandomForestClassifier(labelCol="label", weightCol="weight", numTrees=trees, maxDepth=depth, seed=5,
                                    featureSubsetStrategy="0.5").fit(sample)
    rules = sorted({rule for tree in forest.trees for rule in paths(tree._java_obj.rootNode(), STATISTICS, {}, {})},
                   key=lambda r: (sorted(r.at_most), sorted(r.above)))
    if not rules:
        return QualityModel([], math.log(shares[1] / shares[0]))
    names = [f"rule_{i}" for i in range(len(rules))]
    fired = sample.select("label", "weight", *(r.column().cast("double").alias(n) for r, n in zip(rules, names)))
    fired = VectorAssembler(inputCols=names, outputCol="features").transform(fired).select("label", "weight", "features")
    fitted = LogisticRegression(labelCol="label", weightCol="weight", elasticNetParam=1.0, regParam=lasso,
                                standardization=False, maxIter=60).fit(fired)
    kept = [(rule, float(w)) for rule, w in zip(rules, fitted.coefficients.toArray()) if w]
    return QualityModel(kept, float(fitted.intercept))


def score(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and ``score`` (0 to 1, higher is better) of every whole text. A null text counts as empty."""
    measured = with_statistics(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")), "text", "id")
    return measured.select(F.col("id").alias(id_column), model.column().alias("score"))
