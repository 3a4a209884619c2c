"""From raw documents to token ids: the stages that prepare a training corpus, in order.

A stage takes ``(spark, docs, data_dir)``, where ``docs`` is read from Parquet files, and returns
a DataFrame, which is written before the next one reads it.  All but the last return the columns of ``docs``, without the documents that
they reject.  Each row is judged by itself, also if its id is missing or repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm import language_id
from earshot.llm.bpe import decode, encode
from earshot.llm.decontaminate import benchmark_hits
from earshot.llm.exact_dedup import exact_duplicates
from earshot.llm.simhash import near_duplicates
from earshot.storage import new_location


ROW = "corpus_row"


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a unique number for each row: its file's, and its place there, which every reading finds again."""
    files = sorted(r["file"] for r in docs.select(F.col("_metadata.file_path").alias("file")).distinct().collect())
    numbers = spark.createDataFrame(list(enumerate(files)), f"{ROW}_first bigint, {ROW}_file string")
    placed = docs.select("*", F.col("_metadata.file_path").alias(f"{ROW}_file"), F.col("_metadata.row_index").alias(ROW))
    # One row for each file.
    numbered = placed.join(F.broadcast(numbers), f"{ROW}_file")
    return numbered.select(*docs.columns, (F.shiftleft(f"{ROW}_first", 40) + F.col(ROW)).alias(ROW))


def _by_row(docs: DataFrame) -> DataFrame:
    """Numbered documents as the operators take them, with the row's number for an id."""
    return docs.select(F.col(ROW).alias("doc_id"), "text")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Numbered documents but for the ``rejected`` (doc_id: the row's number), without the numbers."""
    return docs.join(rejected.select(F.col("doc_id").alias(ROW)), ROW, "left_anti").drop(ROW)


def _first_of_each(docs: DataFrame, groups: DataFrame, order: Column) -> DataFrame:
    """The numbered document that comes first by ``order`` in each of the ``groups`` (doc_id: the row's number, group)."""
    ids = docs.select(ROW, F.col("doc_id").cast("bigint").alias("doc_id"))
    grouped = groups.select(F.col("doc_id").alias(ROW), "group").join(ids, ROW)
    first = grouped.groupBy("group").agg(F.min_by(ROW, order).alias(ROW))
    return docs.join(first.select(ROW), ROW, "left_semi").drop(ROW)


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the languages that the collection's ``lang`` column names.

    Texts without letters go, and those that no known language makes likelier than chance.
    """
    rows = _numbered(spark, docs)
    texts = rows.select(F.col(ROW).alias("doc_id"), "text", F.col("source").alias("host"))
    found = language_id.identify(texts, language_id.learn(docs))
    return _without(rows, found.where(F.col("language") == language_id.UNKNOWN))


def exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with equal texts: the one of largest id."""
    rows = _numbered(spark, docs)
    groups = exact_duplicates(_by_row(rows)).withColumnRenamed("keep_id", "group")
    # The complement of an id falls as the id grows.
    return _first_of_each(rows, groups, F.struct(F.isnull("doc_id"), F.bitwise_not("doc_id"), ROW))


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with nearly equal texts: the one of smallest id."""
    rows = _numbered(spark, docs)
    groups = near_duplicates(_by_row(rows), shingle=3, most=2).withColumnRenamed("component_id", "group")
    return _first_of_each(rows, groups, F.struct(F.isnull("doc_id"), "doc_id", ROW))


def benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no ten words in a row with a benchmark item."""
    rows = _numbered(spark, docs)
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _without(rows, benchmark_hits(_by_row(rows), benchmark, width=10).where(F.size("hits") > 0))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document (packed 32-bit integers), and the text that they decode to."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return decode(encode(docs, vocabulary), vocabulary).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("bigint"))


STAGES = [
    ("language identification", known_languages),
    ("exact duplicates", exact_copies),
    ("near duplicates", near_copies),
    ("benchmark decontamination", benchmark_texts),
    ("token encoding", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; results are written to the session's shared folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_location(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
