"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents the one before kept, and all but the last return
the same columns.  ``run`` writes every stage's result to the work folder and
reads it again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylag.llm import (decontaminate, exact_duplicates, near_duplicates, packing, toxicity)
from skylag.llm.columns import free_name
from skylag.llm.tokens import tokenizer_path
from skylag.session import work_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the severity model, fitted on the labelled ones, does not call toxic."""
    model = toxicity.fit_severity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(~toxicity.severity(docs, model)["toxic"])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text, white space aside."""
    return exact_duplicates.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    return near_duplicates.drop_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a notable share of benchmark passages."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    passages = free_name(docs, "_found_passages")
    found = decontaminate.find_passages(docs, benchmark, into=passages)
    return found.where(f"not {passages}.contaminated").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the remaining documents with their ids and place in a sequence."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    results = work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{results}/stage-{number}")
        docs = spark.read.parquet(f"{results}/stage-{number}")
    return docs
