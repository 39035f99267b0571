"""Turns raw documents into tokens for training: filter, deduplicate, decontaminate, encode.

Each stage is a function of the session, the documents that the stage before it kept, and
the data folder. Its result is written as Parquet and read again by the next one. Documents
may have further columns of any name, which stay. Rows with equal or null ids are documents
of their own, and of copies among them one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import decontamination, language, sentence_pieces, simhash, substrings
from paddock.llm.frames import training_rows
from paddock.llm.jobs import read_piece_model
from paddock.settings import work_dir
from paddock.sources.tables import read_table


def place() -> Column:
    """Where a document stands in the stored files. It tells rows apart whose ids repeat or are null."""
    return F.concat_ws(":", "_metadata.file_name", "_metadata.row_index").alias("place")


def placed(docs: DataFrame) -> DataFrame:
    """Every document as one column, with its place."""
    return docs.select(place(), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"))


def packed(docs: DataFrame) -> DataFrame:
    """The documents with all columns but the text in one, so that no name meets one of an operator's."""
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"))
    return docs.select("doc_id", "text", others.alias("others"))


def unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again."""
    return rows.select(*("text" if c == "text" else F.col(f"others.`{c}`") for c in docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without a language: those that are null, empty or have no letter."""
    model = language.learn(docs.where(training_rows()))
    found = language.identify(packed(docs), model, kept=["text", "others"])
    return unpacked(found.where(F.col("lang_pred") != language.UNKNOWN), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one row of every group of near-duplicates, that with the smallest id."""
    rows = docs.select(place(), F.col("doc_id").alias("id"), "text")
    groups = simhash.near_duplicates(rows, "place", words=4, max_bits=4)
    first = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "place")).alias("first")
    kept = groups.join(rows.select("place", "id"), "place").groupBy("component_id").agg(first).select("first.place")
    return placed(docs).join(kept, "place", "left_semi").select("document.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes passages out of a document that one with a smaller id has too. No document is dropped."""
    cut = unpacked(substrings.remove_repeats(packed(docs), kept=["others"]), docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    found = decontamination.find_items(docs.select(place(), "text"), read_table(spark, data_dir, "benchmark"), "place")
    return placed(docs).join(found.select("place").distinct(), "place", "left_anti").select("document.*")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document, and whether decoding them gives its text back."""
    encoded = sentence_pieces.encode(docs, read_piece_model())
    return encoded.select("doc_id", "ids", F.size("ids").alias("n_tokens"), "lossless")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark", drop_benchmark_copies),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder."""
    folder = work_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
