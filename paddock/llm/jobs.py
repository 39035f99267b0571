"""The text operators as jobs over a data folder with the tables ``documents``, ``labels``,
``pages``, ``benchmark`` and ``embeddings``. Each takes the session and the folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import (
    decontamination, html_text, language, lexical_search, quality, sentence_pieces, simhash, substrings,
    token_alignment, toxicity, url_rules, vectors,
)
from paddock.llm.frames import held_out, training_rows
from paddock.sources.tables import read_table

URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/"))
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
TOXIC_FROM = 0.3
GOOD_FROM = 0.7


def read_piece_model(folder: str | None = None, name: str = PIECE_MODEL) -> bytes:
    """The SentencePiece model, or another file, in a folder of tokenizer files.

    The default is the folder that TOKENIZER_DIR names.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def run_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that a document with a smaller id has too."""
    return substrings.remove_repeats(read_table(spark, data_dir, "documents"))


def run_html_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.extract_text(read_table(spark, data_dir, "pages"))


def run_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    found = language.identify(docs, language.learn(docs.where(training_rows())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def run_url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict on the URL of every page."""
    return url_rules.judge(read_table(spark, data_dir, "pages"), URL_RULES)


def run_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return decontamination.find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labelled ones."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = toxicity.learn(docs.where(training_rows()), labels.where(training_rows()))
    return _judged(toxicity.score(docs, model), TOXIC_FROM)


def run_sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded into pieces and decoded again, as digests."""
    return sentence_pieces.round_trip(read_table(spark, data_dir, "documents"), read_piece_model())


def run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from three quarters of the labelled ones."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = quality.learn(docs.where(training_rows()), labels.where(training_rows()))
    return _judged(quality.score(docs, model), GOOD_FROM)


def run_simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), words=4, max_bits=4)


def run_embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every embedding."""
    return vectors.near_duplicates(read_table(spark, data_dir, "embeddings"))


def run_lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    return lexical_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def run_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer line up in every document."""
    ranks = read_piece_model(name=BYTE_RANKS)
    aligned = token_alignment.align(read_table(spark, data_dir, "documents"), ranks, read_piece_model())
    return token_alignment.count_links(aligned)


def _judged(scores: DataFrame, limit: float) -> DataFrame:
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= limit).cast("int").alias("predicted"))
