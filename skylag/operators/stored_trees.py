"""Delay probabilities from decision trees stored as a table, and their record over time.

A stored model has one row per node.  Position 1 is a tree's root and the nodes
below position k are 2k and 2k + 1; an inner node names the model input that it
compares, and a leaf carries a weight.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylag import schemas
from skylag.operators import scoring
from skylag.operators.evaluation import DEFAULT_THRESHOLD
from skylag.operators.features import exclude_cancelled
from skylag.operators.joins import collect_bounded
from skylag.session import cut_lineage

#: Largest stored model, in nodes, that is sent to every executor.
MAX_NODES = 1_000_000
LEAF = "leaf"


@dataclass
class StoredTrees:
    """All nodes of a model in one list: compared input (-1 at leaves), value, and the two nodes below."""

    roots: np.ndarray
    inputs: np.ndarray
    values: np.ndarray
    below: np.ndarray

    @classmethod
    def load(cls, nodes: DataFrame) -> StoredTrees:
        """Read a model of at most ``MAX_NODES`` nodes; fails when none is stored."""
        rows = collect_bounded(nodes.select("tree", "position", "feature", "value"), MAX_NODES, "model")
        if not rows:
            raise ValueError("no delay model is stored")
        rows = sorted(rows)
        index = {(r.tree, r.position): i for i, r in enumerate(rows)}
        below = [(i, i) if r.feature == LEAF else (index[r.tree, 2 * r.position], index[r.tree, 2 * r.position + 1])
                 for i, r in enumerate(rows)]
        return cls(np.array([i for i, r in enumerate(rows) if r.position == 1]),
                   np.array([-1 if r.feature == LEAF else schemas.MODEL_FEATURES.index(r.feature) for r in rows]),
                   np.array([r.value for r in rows]), np.array(below))

    def probability(self, encoded: pd.DataFrame) -> pd.Series:
        """Chance of a delay for each row of encoded model inputs."""
        x = encoded[schemas.MODEL_FEATURES].to_numpy(float)
        rows, total = np.arange(len(x)), np.zeros(len(x))
        for root in self.roots:
            at = np.full(len(x), root)
            while (self.inputs[at] >= 0).any():
                # A leaf leads to itself.
                at = self.below[at, (x[rows, self.inputs[at]] >= self.values[at]).astype(int)]
            total += self.values[at]
        return pd.Series(1 / (1 + np.exp(-total)))

    def score(self, encoded: DataFrame) -> DataFrame:
        """Add ``probability`` to rows that hold the model inputs."""
        shared = encoded.sparkSession.sparkContext.broadcast(self)

        def score(inputs: pd.DataFrame) -> pd.Series:
            return shared.value.probability(inputs)

        return encoded.withColumn("probability", F.pandas_udf(score, "double")(
            F.struct(*schemas.MODEL_FEATURES)))


def _with_earlier_mean(flights: DataFrame, key: str, name: str) -> DataFrame:
    """Add the mean arrival delay of the same ``key`` on earlier dates (0 when there is none).

    Sums per key and date are small, so the running totals move no flight rows.
    """
    daily = flights.where(F.col(key).isNotNull()).groupBy(key, "flight_date").agg(
        F.sum("arrival_delay").alias("delay"), F.count("arrival_delay").alias("n"))
    earlier = Window.partitionBy(key).orderBy("flight_date").rowsBetween(Window.unboundedPreceding, -1)
    means = daily.select(key, "flight_date", (F.sum("delay").over(earlier) / F.sum("n").over(earlier)).alias(name))
    return flights.join(means, [key, "flight_date"], "left").withColumn(name, F.coalesce(name, F.lit(0.0)))


def backtest(fact: DataFrame, vocabulary: DataFrame, trees: StoredTrees,
             threshold: float = DEFAULT_THRESHOLD, hour_column: str = "staged_hour") -> DataFrame:
    """Quality of the model's predictions for each flight date.

    A flight is scored with what was known before its date: the mean delays of
    its route and carrier count earlier dates only.  Cancelled flights and those
    without a status are left out.  Ratios with a zero denominator are 0, and so
    is the area under the curve of a date with one class.
    """
    flights = exclude_cancelled(fact).withColumn("departure_hour", F.coalesce(hour_column, F.lit(0)))
    flights = _with_earlier_mean(flights, "route", "avg_route_delay")
    flights = _with_earlier_mean(flights, "airline_code", "avg_carrier_delay")
    encoded = scoring.encode_with_vocabulary(flights, vocabulary, keep=["flight_date", "is_delayed"])
    # One row per date and distinct score, used twice below.
    scores = cut_lineage(trees.score(encoded).groupBy("flight_date", F.col("probability").alias("p")).agg(
        F.count_if("is_delayed").alias("pos"), F.count_if(~F.col("is_delayed")).alias("neg")))
    return _daily_quality(scores.withColumn("bucket", F.floor(F.col("p") * 1000)), threshold)


def _daily_quality(scores: DataFrame, threshold: float) -> DataFrame:
    """Metrics per date; punctual flights with lower scores are counted by score bucket, then inside it."""
    def before(*keys: str, order: str):
        return Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)

    lower = scores.groupBy("flight_date", "bucket").agg(F.sum("neg").alias("n")).select(
        "flight_date", "bucket",
        F.coalesce(F.sum("n").over(before("flight_date", order="bucket")), F.lit(0)).alias("lower"))
    inside = F.coalesce(F.sum("neg").over(before("flight_date", "bucket", order="p")), F.lit(0))
    hit = F.col("p") >= threshold
    sums = (scores.withColumn("inside", inside).join(lower, ["flight_date", "bucket"])
            .groupBy("flight_date").agg(
                F.sum(F.col("pos") + F.col("neg")).alias("flights"), F.sum("pos").alias("delayed"),
                F.sum(F.when(hit, F.col("pos") + F.col("neg")).otherwise(0)).alias("predicted"),
                F.sum(F.when(hit, F.col("pos")).otherwise(0)).alias("tp"),
                F.sum(F.col("pos") * (F.col("lower") + F.col("inside") + F.col("neg") / 2)).alias("ranked")))

    def ratio(top, bottom):
        return F.when(bottom > 0, top / bottom).otherwise(0.0)

    tp, delayed, predicted, flights = (F.col(c) for c in ("tp", "delayed", "predicted", "flights"))
    precision, recall = ratio(tp, predicted), ratio(tp, delayed)
    return sums.select(
        "flight_date", "flights", "delayed", "predicted",
        ratio(flights - delayed - predicted + 2 * tp, flights).alias("accuracy"),
        precision.alias("precision"), recall.alias("recall"),
        ratio(2 * precision * recall, precision + recall).alias("f1"),
        ratio(F.col("ranked"), delayed * (flights - delayed)).alias("auc"))
