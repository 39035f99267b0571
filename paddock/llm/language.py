"""Language identification by cross-parsing entropy.

For every language, a suffix automaton of sample text recognises all substrings of that
sample. A text is read through each automaton from left to right and cut into the longest
phrases that occur in the sample. Text in the sample's language needs few, long phrases;
text in another language needs many short ones. Phrase counts are divided by those that
unseen text of the language itself needs, and the language with the fewest wins.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.frames import batch, texts, type_of

UNKNOWN = "und"
SPACE, OTHER = 0, 1  # symbols of anything that is no letter, and of letters that no sample has
LETTERS = 100  # so many frequent letters have a symbol of their own; each other one is written as two digits
DIGITS = 64  # rarer letters than there are pairs of digits are unknown
RARE = 1 << 16  # marks those letters until they are written out
CELLS = 40_000_000  # of the table of steps. Many languages share them, so each learns from a shorter sample
PIECE = 256  # characters that are parsed in one go; each piece of a text begins a phrase of its own
AT_ONCE = 200  # texts in memory as numbers at once


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """``steps[state + symbol]`` is twice the next state, plus one if a new phrase begins there."""

    languages: list[str]
    letters: str
    steps: np.ndarray
    roots: np.ndarray
    usual: np.ndarray  # phrases a character of unseen text in the language itself

    def phrases(self, symbols: np.ndarray) -> np.ndarray:
        """Phrases begun in every row of a matrix of symbols, for each language."""
        state = np.repeat(self.roots[:, None], len(symbols), axis=1)
        counts = np.zeros(state.shape, np.int32)
        for column in np.ascontiguousarray(symbols.T):
            step = self.steps[state + column]
            counts += step & 1
            state = step >> 1
        return counts


def learn(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang",
          samples: int = 160, sample_chars: int = 400) -> LanguageModel:
    """Builds the automata from ``samples`` texts a language, ``sample_chars`` from the middle of each.

    The texts are chosen by a hash of their id, so the same rows give the same model.
    Rows with a null id, text or language teach nothing. Every fifth sample is kept back
    to measure how many phrases a language's own unseen text needs.
    """
    known = labelled.where(F.col(lang_column).isNotNull() & F.col(text_column).isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = (known.select(F.col(id_column).alias("id"), F.col(lang_column).alias("lang"))
              .where(F.col("id").isNotNull())
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= samples))
    middle = F.greatest(F.lit(1), (F.length(text_column) - sample_chars) / 2).cast("int")
    # What was chosen has ``samples`` rows a language at most, so it goes to the texts.
    excerpts = known.select(F.col(id_column).alias("id"),
                            F.substring(F.col(text_column), middle, F.lit(sample_chars)).alias("text"))
    rows = excerpts.join(F.broadcast(chosen), "id").orderBy("lang", "place", "text").select("lang", "text").collect()
    by_language: dict[str, list[str]] = {}
    for lang, text in rows:
        by_language.setdefault(lang, []).append(text.lower())
    return build({k: v for k, v in by_language.items() if any(c.isalpha() for t in v for c in t)})


def build(samples: dict[str, list[str]]) -> LanguageModel:
    """The model of given sample texts in lower case."""
    found = Counter(c for texts_ in samples.values() for t in texts_ for c in t if c.isalpha())
    ranked = sorted(found) if len(found) <= LETTERS else sorted(found, key=lambda c: (-found[c], c))
    letters = "".join(ranked[:LETTERS + DIGITS ** 2])
    width = width_of(letters)
    longest = CELLS // max(1, len(samples)) // width // 2  # an automaton has up to two states a symbol
    tables, roots, at = [], [], 0
    for texts_ in samples.values():
        taught = [t for i, t in enumerate(texts_) if i % 5 != 4]
        table = automaton(symbols_of(" ".join(taught), letters)[:longest].tolist(), width, at)
        roots.append(at)
        tables.append(table)
        at += len(table)
    model = LanguageModel(list(samples), letters, np.concatenate(tables) if tables else np.zeros(0, np.int32),
                          np.array(roots, np.int32), np.ones(len(roots)))
    for i, texts_ in enumerate(samples.values()):
        counts, lengths = parse([t for j, t in enumerate(texts_) if j % 5 == 4] or texts_, model)
        model.usual[i] = max(counts[i].sum(), 1) / max(lengths.sum(), 1)
    return model


def automaton(symbols: list[int], width: int, base: int) -> np.ndarray:
    """The steps of a suffix automaton whose states are numbered in steps of ``width`` from ``base``."""
    moves, longest, link, last = [{}], [0], [-1], 0
    for symbol in symbols:
        new, state = len(moves), last
        moves.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        while state >= 0 and symbol not in moves[state]:
            moves[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = moves[state][symbol]
            if longest[target] != longest[state] + 1:
                copy = len(moves)
                moves.append(dict(moves[target]))
                longest.append(longest[state] + 1)
                link.append(link[target])
                while state >= 0 and moves[state].get(symbol) == target:
                    moves[state][symbol] = copy
                    state = link[state]
                link[target] = target = copy
            link[new] = target
        last = new
    restart = np.array([moves[0].get(s, 0) for s in range(width)]) * width + base
    steps = np.repeat((restart * 2 + 1)[None, :], len(moves), axis=0)
    for state, known in enumerate(moves):
        steps[state, list(known)] = (np.fromiter(known.values(), np.int64, len(known)) * width + base) * 2
    steps[0, list(moves[0])] &= ~1  # a known character after the root belongs to the phrase that begins there
    steps[:, -1] = (np.arange(len(moves)) * width + base) * 2
    return steps.astype(np.int32).ravel()


@functools.lru_cache(maxsize=2)
def _table(letters: str) -> np.ndarray:
    table = np.fromiter((OTHER if chr(i).isalpha() else SPACE for i in range(0x110000)), np.uint8, 0x110000)
    table = table.astype(np.int32)
    table[[ord(c) for c in letters]] = np.arange(len(letters)) + 2
    table[[ord(c) for c in letters[LETTERS:]]] = np.arange(len(letters[LETTERS:])) + RARE
    return table


def width_of(letters: str) -> int:
    """The number of symbols. The last one pads short pieces."""
    return len(letters) + 3 if len(letters) <= LETTERS else LETTERS + DIGITS + 3


def symbols_of(text: str, letters: str) -> np.ndarray:
    """A lower-cased text as symbols; whatever stands between two words is one space."""
    symbols = _table(letters)[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
    if (rare := symbols >= RARE).any():
        number = symbols[rare] - RARE
        symbols = np.repeat(symbols, rare + 1)
        first = np.flatnonzero(rare) + np.arange(len(number))
        symbols[first], symbols[first + 1] = LETTERS + 2 + number // DIGITS, LETTERS + 2 + number % DIGITS
    return symbols[(symbols != SPACE) | (np.append(SPACE, symbols[:-1]) != SPACE)] if len(symbols) else symbols


def parse(some: list[str], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Phrases of every text by language, and the letters of every text."""
    symbols = [symbols_of(t, model.letters) for t in some]
    pieces = np.array([-(-len(s) // PIECE) for s in symbols])
    matrix = np.full((pieces.sum(), PIECE), width_of(model.letters) - 1, np.int32)
    flat, at = matrix.ravel(), 0
    for s, n in zip(symbols, pieces):
        flat[at:at + len(s)] = s
        at += n * PIECE
    owner = np.repeat(np.arange(len(some)), pieces)
    counts = np.array([np.bincount(owner, c + 1, len(some)) for c in model.phrases(matrix)])
    return counts.reshape(-1, len(some)), np.array([np.count_nonzero(s) for s in symbols])


def identify(docs: DataFrame, model: LanguageModel, text_column: str = "text",
             kept: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The language of every whole text.

    Returns one row per input row: the ``kept`` columns, ``lang_pred`` and ``score``, the share by which
    the second-best language needs more phrases (0 to 1). Text that is null or has no
    letter gets ``und`` and 0; so does everything if the model knows no language. On a tie,
    the language first in alphabetical order wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the samples

    def judge(some: list[str]) -> Iterator[tuple[str, float]]:
        known = shared.value
        counts, letters = parse(some, known)
        rates = counts / known.usual[:, None]
        for i, any_letter in enumerate(letters):
            if not any_letter or not known.languages:
                yield UNKNOWN, 0.0
                continue
            best = int(np.argmin(rates[:, i]))
            others = np.delete(rates[:, i], best)
            yield known.languages[best], float(1 - rates[best, i] / others.min()) if len(others) else 1.0

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for at in range(0, rows.num_rows, AT_ONCE):
                some = rows.slice(at, AT_ONCE)
                found = list(judge([t.lower() for t in texts(some.column(0))]))
                yield batch([*kept, "lang_pred", "score"],
                            [*some.columns[1:], pa.array([f[0] for f in found], pa.string()),
                             pa.array([f[1] for f in found], pa.float64())])

    schema = ", ".join([*(f"`{c}` {type_of(docs, c)}" for c in kept), "lang_pred string", "score double"])
    return docs.select(F.col(text_column).alias("text to judge"), *kept).mapInArrow(work, schema)
