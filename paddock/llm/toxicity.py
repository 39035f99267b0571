"""Toxicity scores by weak supervision.

Many weak voters are mined from labelled texts: lexicon entries (whole words) and patterns
(beginnings of words), each voting "toxic" where it occurs. A generative model of the
votes estimates how often each voter fires in toxic and in other texts, without trusting
any single label, and how strongly voters repeat one another, so that ten forms of one insult
don't count ten times. A linear classifier then learns from its posterior labels and
scores every text in one pass.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paddock.llm.frames import batch, class_sample, type_of

STEMS = (4, 5, 6)  # letters of a word's beginning
WORD = re.compile(r"[^\W\d_]{3,}")
LABEL_ACCURACY = 0.98


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    voters: dict[str, int]  # whole words end in a space, word beginnings don't
    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        heard = {self.voters[s] for s in signs(text) & self.voters.keys()}
        return float(1 / (1 + np.exp(-(self.bias + self.weights[list(heard)].sum()))))


def signs(text: str) -> set[str]:
    """The distinct words of a text, each followed by a space, and their beginnings."""
    words = set(WORD.findall(text.lower()))
    return {w + " " for w in words}.union(*({w[:n] for w in words if len(w) >= n} for n in STEMS))


def learn(docs: DataFrame, labels: DataFrame, label: str = "toxic", id_column: str = "doc_id",
          text_column: str = "text", per_class: int = 3000) -> ToxicityModel:
    """Learns from up to ``per_class`` whole labelled texts of each class, of any length.

    Only a text's distinct words matter, so these are all that leaves the tasks.
    """
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            known = [" ".join(sorted(set(WORD.findall(t.as_py().lower())))) for t in rows.column(0)]
            yield batch(["text", "label"], [pa.array(known, pa.string()), rows.column(1)])

    sample = class_sample(docs, labels, label, per_class, id_column, text_column)
    rows = sample.mapInArrow(words, "text string, label int").orderBy("text", "label").collect()
    return fit([r.text for r in rows], np.array([r.label > 0 for r in rows], bool))


def fit(sample: list[str], toxic: np.ndarray, most: int = 400) -> ToxicityModel:
    """The model of labelled texts. With one class only, every score is that class's share."""
    if toxic.all() or not toxic.any():
        return ToxicityModel({}, np.zeros(0), 6.0 if len(toxic) and toxic.all() else -6.0)
    inside = Counter(s for text, t in zip(sample, toxic) if t for s in signs(text))
    inside = {s: n for s, n in inside.items() if n >= 4}
    outside = Counter(s for text, t in zip(sample, toxic) if not t for s in signs(text) & inside.keys())
    voters = mine_voters(inside, outside, (~toxic).sum() / toxic.sum(), most)
    votes = np.zeros((len(sample), len(voters)))
    for row, text in enumerate(sample):
        votes[row, [voters[s] for s in signs(text) & voters.keys()]] = 1
    posterior = label_model(votes, toxic)
    return ToxicityModel(voters, *linear_model(votes, posterior))


def mine_voters(inside: dict[str, int], outside: dict[str, int], share: float, most: int) -> dict[str, int]:
    """Signs that toxic texts have far more often than others, best first.

    ``inside`` and ``outside`` count the toxic and the other texts that have a sign;
    ``share`` is the number of other texts for each toxic one.
    """
    lift = {s: n * share / (outside.get(s, 0) + 0.5) for s, n in inside.items()}
    chosen = sorted((s for s in inside if lift[s] >= 8), key=lambda s: (-inside[s] * np.log(lift[s]), s))
    return {s: i for i, s in enumerate(chosen[:most])}


def label_model(votes: np.ndarray, given: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Posterior probability of the hidden label of every row, by expectation and maximisation.

    The given label is one more voter, right in ``LABEL_ACCURACY`` of all cases. It keeps the
    two classes from drifting towards two languages. Each other voter has a rate of firing in either class. Voters that still go together once the
    hidden label is known share one say: each counts by the inverse of its summed correlation.
    """
    prior = np.log(given.mean() / (1 - given.mean()))
    said = np.where(given, 1, -1) * np.log(LABEL_ACCURACY / (1 - LABEL_ACCURACY))
    posterior = np.where(given, LABEL_ACCURACY, 1 - LABEL_ACCURACY)
    for _ in range(rounds):
        hit = (posterior @ votes + 0.5) / (posterior.sum() + 1)
        slip = ((1 - posterior) @ votes + 0.01) / ((1 - posterior).sum() + 1)
        left = votes - np.outer(posterior, hit) - np.outer(1 - posterior, slip)
        left /= np.maximum(np.sqrt((left ** 2).sum(axis=0)), 1e-9)
        say = 1 / np.maximum(np.clip(left.T @ left, 0, 1).sum(axis=0), 1)
        odds = prior + said + votes @ (say * np.log(hit / slip)) + (1 - votes) @ (
            say * np.log((1 - hit) / (1 - slip)))
        updated = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(updated - posterior).max(initial=0) < 1e-4:
            return updated
        posterior = updated
    return posterior


def linear_model(votes: np.ndarray, target: np.ndarray, ridge: float = 0.1, rounds: int = 15) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels, by Newton's method."""
    rows = np.hstack([votes, np.ones((len(votes), 1))])
    penalty = np.append(np.full(votes.shape[1], ridge), 1e-3)
    weights = np.zeros(rows.shape[1])
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (target - guess) - penalty * weights
        curve = (rows * (guess * (1 - guess))[:, None]).T @ rows + np.diag(penalty)
        weights += np.linalg.solve(curve, slope)
    return weights[:-1], float(weights[-1])


def score(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and ``score`` (0 to 1, higher is more toxic) of every whole text. A null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the number of voters

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            scores = [shared.value.score(t.as_py() or "") for t in rows.column(1)]
            yield batch([id_column, "score"], [rows.column(0), pa.array(scores, pa.float64())])

    return docs.select(id_column, text_column).mapInArrow(work, f"`{id_column}` {type_of(docs, id_column)}, score double")
