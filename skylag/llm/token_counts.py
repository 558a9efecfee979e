"""Exact answers about document lengths for every context limit.

Documents are counted by encoded length.  Sums over all longer lengths then
give, for any limit, how many documents exceed it, how many tokens remain when
texts are cut there, and where each quantile lies.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylag.llm.tokens import TokenEncoder
from skylag.session import cut_lineage

#: Lengths per block of the suffix sums.
BLOCK = 4096


def count_tokens(docs: DataFrame, tokenizer: str, text_col: str = "text"):
    """Column with the number of tokens of each whole text; null texts have none."""
    def count(texts: pd.Series) -> pd.Series:
        encoder = TokenEncoder.load(tokenizer)
        return pd.Series([len(encoder.encode(text)) // 4 for text in texts], dtype="int64")

    return F.pandas_udf(count, "long")(F.col(text_col))


def length_histogram(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """One row per length that occurs.

    ``documents`` have that length; ``documents_from`` and ``tokens_from`` count
    those at least as long; ``truncated_tokens`` is the corpus size when texts
    are cut at the length; ``quantile`` is the share of documents no longer.
    An empty table gives no rows.
    """
    # Used twice below; texts are encoded once.
    counts = cut_lineage(docs.select(count_tokens(docs, tokenizer, text_col).alias("length"))
                         .groupBy("length").agg(F.count("*").alias("documents"))
                         .withColumn("block", F.floor(F.col("length") / BLOCK)))
    tokens = F.col("length") * F.col("documents")
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (counts.groupBy("block").agg(F.sum("documents").alias("d"), F.sum(tokens).alias("t"))
              .select("block", F.coalesce(F.sum("d").over(later), F.lit(0)).alias("later_documents"),
                      F.coalesce(F.sum("t").over(later), F.lit(0)).alias("later_tokens"),
                      F.sum("d").over(Window.partitionBy(F.lit(0))).alias("all_documents"),
                      F.sum("t").over(Window.partitionBy(F.lit(0))).alias("all_tokens")))
    within = Window.partitionBy("block").orderBy(F.desc("length"))
    documents_from = F.col("later_documents") + F.sum("documents").over(within)
    tokens_from = F.col("later_tokens") + F.sum(tokens).over(within)
    return (counts.join(blocks, "block")
            .select("length", "documents", documents_from.alias("documents_from"),
                    tokens_from.alias("tokens_from"), "all_documents", "all_tokens")
            .select("length", "documents", "documents_from", "tokens_from",
                    (F.col("all_tokens") - F.col("tokens_from")
                     + F.col("length") * F.col("documents_from")).alias("truncated_tokens"),
                    ((F.col("all_documents") - F.col("documents_from") + F.col("documents"))
                     / F.col("all_documents")).alias("quantile")))


def answer_limits(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """Per context limit: documents longer than it and tokens left after cutting there."""
    asked = histogram.sparkSession.createDataFrame([(n,) for n in sorted(set(limits))], "context int")
    over = F.col("length") > F.col("context")
    return (histogram.crossJoin(F.broadcast(asked)).groupBy("context")
            .agg(F.sum(F.when(over, F.col("documents")).otherwise(0)).alias("truncated_documents"),
                 F.sum(F.least("length", "context") * F.col("documents")).alias("tokens")))
