"""Jobs ``job(spark, data_dir)`` that apply the operators of this package to whole tables.

Each takes its tables from ``<data_dir>/<table>.parquet`` and returns one row per document or
conversation, with digests of what the operator made, so that two runs compare cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.bpe import decode, encode
from earshot.llm.centroids import cluster_vectors
from earshot.llm.decontaminate import benchmark_hits
from earshot.llm.exact_dedup import exact_duplicates
from earshot.llm import language_id
from earshot.llm.license_scan import find_licences
from earshot.llm.line_dedup import remove_repeated_lines
from earshot.llm.secret_scan import find_secrets
from earshot.llm.simhash import near_duplicates
from earshot.llm.substring_dedup import remove_repeated_passages
from earshot.llm.toxicity import learn, score_toxicity


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the words of 20-word windows that also start earlier."""
    kept = remove_repeated_passages(_table(spark, data_dir, "documents"), width=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of 3-word shingles differ in two bits or fewer."""
    return near_duplicates(_table(spark, data_dir, "documents"), shingle=3, most=2)


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and the one that stays of each."""
    return exact_duplicates(_table(spark, data_dir, "documents"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in a 10-word window of a benchmark item, and of which."""
    hits = benchmark_hits(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), width=10)
    return hits.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def encoded_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Documents encoded with a byte-pair vocabulary (by default from ``TOKENIZER_DIR``) and decoded."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = decode(encode(_table(spark, data_dir, "documents"), vocabulary), vocabulary)
    return texts.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assigned passwords, access keys and other secrets of each document, as ``kind:start:end``."""
    found = find_secrets(_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def licences_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of each document; the ``base`` columns cover the three commonest notices."""
    base = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    found = find_licences(_table(spark, data_dir, "documents"))
    found = found.withColumn("base", F.filter("notices", lambda n: n["phrase"].isin(*base)))
    place = F.transform("base", lambda n: n["word"])
    label = F.create_map(*[F.lit(x) for pair in base.items() for x in pair])
    labels = F.array_sort(F.array_distinct(F.transform("base", lambda n: label[n["phrase"]])))
    return found.select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min(place).alias("first_word"),
        F.array_max(place).alias("last_word"),
        F.array_join(labels, ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        F.col("freedom").alias("score"),
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document; one in five is held out from the labels that it learns from."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn(docs, _table(spark, data_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence"
    )


def languages_of_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each web page and each document, with one model for both.

    Pages bring their markup's language and their host.  Documents have their source for a host;
    their own ``lang`` column teaches the model and is no evidence.
    """
    docs, pages = _table(spark, data_dir, "documents"), _table(spark, data_dir, "pages")
    profiles = language_id.learn(docs)
    markup = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;"
    pages = pages.select(
        F.col("page_id").alias("doc_id"),
        F.regexp_replace("html", markup, " ").alias("text"),
        F.regexp_extract("html", r"""(?is)<html\b[^>]*?\blang\s*=\s*["']?([a-z-]+)""", 1).alias("declared"),
        F.regexp_extract("url", r"(?i)^[a-z]+://([^/:?#]+)", 1).alias("host"),
    )
    of_pages = language_id.identify(pages, profiles).withColumnRenamed("doc_id", "page_id")
    of_documents = language_id.identify(docs.select("doc_id", "text", F.col("source").alias("host")), profiles)
    return of_documents.unionByName(of_pages, allowMissingColumns=True)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines of 20 characters or more that three or more of them share."""
    kept = remove_repeated_lines(_table(spark, data_dir, "documents"), least=20, most_documents=2)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings around 40 centroids, with a digest of each vector's centroid."""
    found = cluster_vectors(_table(spark, data_dir, "embeddings"), dimensions=64, k=40, rounds=5)
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")
