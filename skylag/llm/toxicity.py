"""Toxicity as an ordered severity grade.

A cumulative-link model gives the chance that a document reaches each grade:
``P(grade >= k) = logistic(w . x - t_k)``.  All grades share the weights ``w``
of the sparse word features; only the ordered thresholds ``t_k`` differ.  The
sum of the chances is the expected severity.

Labels only say whether a document is toxic, so severity is graded from the
text: toxic documents with more distinct marker words (words seen far more
often in toxic than in clean documents) get a higher grade.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.llm.words import plain_words, word_hashes
from skylag.session import work_folder

#: Labelled documents of either class used to fit the model.
LABELLED_SAMPLE = 5000
GRADES = 3
MAX_TERMS = 5000
#: Standard errors by which a word's rate must differ between the classes.
LEAST_DEVIATION = 5.0
#: Share of the documents of a class that must have a word; keeps the words of
#: one often-copied document from passing for markers.
LEAST_SHARE = 0.015
#: A document is toxic from this chance of reaching grade 1.
TOXIC_CHANCE = 0.5


def _distinct_words(texts: pd.Series) -> pd.Series:
    return pd.Series([np.unique(word_hashes(plain_words(t))).view(np.int64) for t in texts],
                     dtype=object)


def _places(kept: np.ndarray):
    """Function that gives the places in ``kept`` (sorted) of the words of each document."""
    def find(words: pd.Series) -> pd.Series:
        found = []
        for own in words:
            at = np.minimum(np.searchsorted(kept, own), len(kept) - 1)
            found.append(at[kept[at] == own])
        return pd.Series(found, dtype=object)
    return find


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def fit_cumulative_link(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, width: int,
                        levels: int, ridge: float = 1e-5, steps: int = 1500) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds that maximise the ordinal likelihood.

    Feature ``columns[i]`` is present in document ``rows[i]``; all others are absent.
    """
    n, each = len(grades), np.arange(len(grades))
    # The first threshold, the logarithms of the gaps to the next ones, the weights.
    params = np.concatenate(([1.0], np.zeros(levels - 1), np.zeros(width)))
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        gaps, weights = np.exp(params[1:levels]), params[levels:]
        thresholds = np.cumsum(np.concatenate((params[:1], gaps)))
        sums = np.bincount(rows, weights[columns], n)
        bounds = np.column_stack((np.ones(n), _logistic(sums[:, None] - thresholds), np.zeros(n)))
        slopes = bounds * (1 - bounds)
        chance = np.maximum(bounds[each, grades] - bounds[each, grades + 1], 1e-12)
        lower, upper = slopes[each, grades] / chance, slopes[each, grades + 1] / chance
        by_threshold = (np.bincount(grades, lower, levels + 1)[1:] - np.bincount(grades, upper, levels + 1)[:-1]) / n
        later = np.cumsum(by_threshold[::-1])[::-1]
        pull = np.bincount(columns, (lower - upper)[rows], width) / n
        gradient = np.concatenate((later[:1], later[1:] * gaps, ridge * weights - pull))
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        params -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return params[levels:], np.cumsum(np.concatenate((params[:1], np.exp(params[1:levels]))))


@dataclass
class SeverityModel:
    """Weights by word hash and the thresholds of the grades."""

    weights: dict[int, float]
    thresholds: np.ndarray

    def reach(self, texts: pd.Series) -> np.ndarray:
        """Chance of reaching each grade, one row per text."""
        known, weights = self.weights.keys(), self.weights
        sums = [sum(weights[h] for h in known & set(word_hashes(plain_words(t)).tolist()))
                for t in texts]
        return _logistic(np.array(sums, float)[:, None] - self.thresholds)


def fit_severity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic",
                 id_col: str = "doc_id", text_col: str = "text",
                 sample: int = LABELLED_SAMPLE) -> SeverityModel:
    """Fit on at most ``sample`` labelled documents of each class, chosen by id hash.

    Without documents of both classes nothing can be learnt, and every
    document later has severity 0.  Words are counted in Spark, and only those
    that tell the classes apart are collected.
    """
    chosen = None
    for label in (0, 1):
        part = (labels.where(F.col(label_col) == label)
                .select(F.col(id_col).alias("_id"), F.lit(label).alias("_label"))
                .orderBy(F.xxhash64("_id"), "_id").limit(sample))
        chosen = part if chosen is None else chosen.unionAll(part)
    distinct = F.pandas_udf(_distinct_words, "array<long>")
    words = f"{work_folder(docs.sparkSession, 'labelled-words')}/words"
    (docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("binary").alias("_text"))
     .join(F.broadcast(chosen), "_id")
     .select("_label", distinct("_text").alias("_words")).write.parquet(words))
    found = docs.sparkSession.read.schema("_label int, _words array<long>").parquet(words)
    sizes = {r["_label"]: r["n"] for r in found.groupBy("_label").agg(F.count("*").alias("n")).collect()}
    never = SeverityModel({}, np.full(GRADES, np.inf))
    if len(sizes) < 2:
        return never
    common = (found.select("_label", F.explode("_words").alias("word")).groupBy("word")
              .agg(F.count_if(F.col("_label") == 1).alias("toxic"), F.count_if(F.col("_label") == 0).alias("clean"))
              .where(F.greatest(F.col("toxic") / sizes[1], F.col("clean") / sizes[0]) >= LEAST_SHARE)
              .toPandas().sort_values("word"))
    in_toxic, in_clean = common["toxic"].to_numpy(), common["clean"].to_numpy()
    share = (in_toxic + in_clean) / (sizes[0] + sizes[1])
    error = np.sqrt(share * (1 - share) * (1 / sizes[1] + 1 / sizes[0])) + 1e-12
    deviation = (in_toxic / sizes[1] - in_clean / sizes[0]) / error
    strongest = np.argsort(-np.abs(deviation), kind="stable")[:MAX_TERMS]
    kept = np.sort(strongest[np.abs(deviation[strongest]) >= LEAST_DEVIATION])
    if not len(kept):
        return never
    terms = common["word"].to_numpy(np.int64)[kept]
    rows = (found.select("_label", F.pandas_udf(_places(terms), "array<long>")("_words").alias("_places"))
            .limit(4 * sample).toPandas())
    toxic = rows["_label"].to_numpy() == 1
    columns = np.concatenate([np.asarray(p, np.int64) for p in rows["_places"]])
    present = np.repeat(np.arange(len(rows)), [len(p) for p in rows["_places"]])
    markers = np.bincount(present, (deviation[kept] > 0)[columns], len(rows)).astype(int)
    grades = np.where(toxic, np.clip(markers, 1, GRADES), 0)
    weights, thresholds = fit_cumulative_link(present, columns, grades, len(kept), GRADES)
    return SeverityModel(dict(zip(terms.view(np.uint64).tolist(), weights.tolist())), thresholds)


def severity(docs: DataFrame, model: SeverityModel, text_col: str = "text") -> Column:
    """Struct column: ``reach`` (chance of each grade), ``expected`` grade, ``toxic``.

    Null and empty texts have no words; they get the model's lowest severity.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<reach: array<double>, expected: double, toxic: boolean>")
    def grade(texts: pd.Series) -> pd.DataFrame:
        reach = shared.value.reach(texts)
        return pd.DataFrame({"reach": list(reach), "expected": reach.sum(axis=1),
                             "toxic": reach[:, 0] >= TOXIC_CHANCE})

    return grade(F.col(text_col).cast("binary"))
