"""Corpus jobs over a folder of Parquet tables, one function of (spark, folder) each.

Every job reads the whole ``documents`` table, runs one operator of this
subpackage with its production parameters and returns one row per document
(or per piece, length or message) without the texts themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylag.llm import (clustering, decontaminate, exact_duplicates, near_duplicates, packing, pieces, quality,
                        secret_scan, token_counts, token_files, toxicity)
from skylag.llm.tokens import tokenizer_path
from skylag.session import work_folder

#: Documents whose score reaches this are predicted to be of good quality.
GOOD_QUALITY = 0.3
FOLDS = 5


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(id_col: str = "doc_id"):
    """True for the fifth of the documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labels of four fifths of them."""
    docs = _table(spark, folder, "documents")
    model = quality.fit_neighbours(docs, _table(spark, folder, "labels").where(~_held_out()))
    scored = docs.select("doc_id", _held_out().alias("held_out"),
                         quality.quality_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Chance of each severity grade, expected severity and verdict for every document."""
    docs = _table(spark, folder, "documents")
    model = toxicity.fit_severity(docs, _table(spark, folder, "labels").where(~_held_out()))
    graded = docs.select("doc_id", toxicity.severity(docs, model).alias("graded"))
    return graded.select("doc_id", F.col("graded.reach").alias("reach"),
                         F.col("graded.expected").alias("severity"),
                         F.col("graded.toxic").alias("toxic"))


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark, and the items found."""
    found = decontaminate.find_passages(_table(spark, folder, "documents").select("doc_id", "text"),
                                        _table(spark, folder, "benchmark"))
    items = F.col("passages.items")
    return found.select("doc_id", "passages.n_words", "passages.n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
                        "passages.contaminated")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates of every document, over shingles of four words."""
    return near_duplicates.find_near_duplicates(_table(spark, folder, "documents"), shingle_words=4)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of those equal but for white space."""
    return exact_duplicates.find_copies(_table(spark, folder, "documents"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, by kind and position, through a new ledger."""
    ledger = f"{work_folder(spark, 'secret-ledger')}/scans"
    found = secret_scan.find_secrets(_table(spark, folder, "documents"), ledger)

    def number(rule: str):
        return F.size(F.filter("findings", lambda f: f["rule"] == rule)).cast("long")

    spans = F.array_join(F.transform("findings", lambda f: F.concat_ws(
        ":", f["rule"], f["start"].cast("string"), f["end"].cast("string"))), ",")
    return found.select("doc_id", number("assign").alias("n_assign"), number("access").alias("n_access"),
                        number("hex").alias("n_hex"), F.sha2(spans.cast("binary"), 256).alias("base_sha256"),
                        spans.alias("spans"))


def token_files_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and list what is read back for each."""
    target = f"{work_folder(spark, 'tokens')}/words"
    token_files.write_token_files(_table(spark, folder, "documents"), target,
                                  tokenizer_path("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, target).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by encoded length, with sums for every context limit."""
    return token_counts.length_histogram(_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in training sequences of at most 1,024 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"),
                                  end_id=0).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding, with the squared distances summed by cluster and over all."""
    def shuffled(vec_id):
        return F.sha2(F.concat(F.lit("2:"), vec_id.cast("string")).cast("binary"), 256)

    labels, centroids = clustering.cluster_vectors(_table(spark, folder, "embeddings"), shuffled)
    sums = labels.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # One row for each of the few clusters.
    described = centroids.join(sums, "cluster").select(
        "cluster", "cluster_inertia", F.sum("cluster_inertia").over(Window.partitionBy()).alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256).alias("centroid_sha256"))
    return labels.join(F.broadcast(described), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded into pieces and decoded again; ``n_bytes`` of its text lie in their spans."""
    model = tokenizer_path("piece_bpe_32k.model")
    found = pieces.encode_pieces(_table(spark, folder, "documents"), model)
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(pieces.decode_pieces(F.col("ids"), model).cast("binary"), 256).alias("decoded_sha256"),
        F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(0)).cast("long").alias("n_bytes"))
