"""Quality of a delay score against 0/1 labels.

All metrics take any DataFrame with a ``label`` column (1.0 delayed, 0.0
not) and a score column.  Counts for any number of thresholds come from one
aggregate pass; the exact ROC AUC uses a distributed running sum over the
distinct scores rather than a single-task window.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylag.operators.ranking import running_before
from skylag.session import cut_lineage

DEFAULT_THRESHOLD = 0.3
DEFAULT_SWEEP = [round(0.1 * i, 1) for i in range(1, 10)]


def _safe_div(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def _counts(scored: DataFrame, thresholds: list[float], score: str) -> DataFrame:
    """One row holding tp/fp/fn/tn for every threshold."""
    positive = F.col("label") == 1.0
    aggs = []
    for i, t in enumerate(thresholds):
        predicted = F.col(score) >= F.lit(float(t))
        aggs += [F.count_if(positive & predicted).alias(f"tp{i}"),
                 F.count_if(~positive & predicted).alias(f"fp{i}"),
                 F.count_if(positive & ~predicted).alias(f"fn{i}"),
                 F.count_if(~positive & ~predicted).alias(f"tn{i}")]
    return scored.agg(*aggs)


def _metric_struct(i: int, t: float) -> Column:
    tp, fp, fn, tn = (F.col(f"{k}{i}").cast("double") for k in ("tp", "fp", "fn", "tn"))
    precision = _safe_div(tp, tp + fp)
    recall = _safe_div(tp, tp + fn)
    return F.struct(
        F.lit(float(t)).alias("threshold"),
        _safe_div(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        precision.alias("precision"), recall.alias("recall"),
        _safe_div(F.lit(2.0) * precision * recall, precision + recall).alias("f1"))


def threshold_sweep(scored: DataFrame, thresholds: list[float] | None = None,
                    score: str = "score") -> DataFrame:
    """Accuracy, precision, recall and F1 at each threshold (one scan)."""
    ts = list(thresholds or DEFAULT_SWEEP)
    counts = _counts(scored, ts, score)
    rows = F.explode(F.array(*[_metric_struct(i, t) for i, t in enumerate(ts)]))
    return counts.select(rows.alias("m")).select("m.*")


def classification_metrics(scored: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                           score: str = "score") -> DataFrame:
    """Accuracy, precision, recall and F1 at ``p >= threshold``; zero denominators give 0."""
    return threshold_sweep(scored, [threshold], score)


def confusion_matrix(scored: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                     score: str = "score") -> DataFrame:
    """Count per (label, prediction); always four rows, empty cells 0."""
    counts = _counts(scored, [threshold], score)
    def cell(label: float, prediction: float, count: str):
        return F.struct(F.lit(label).alias("label"), F.lit(prediction).alias("prediction"),
                        F.col(count).alias("count"))

    cells = F.explode(F.array(cell(0.0, 0.0, "tn0"), cell(0.0, 1.0, "fp0"),
                              cell(1.0, 0.0, "fn0"), cell(1.0, 1.0, "tp0")))
    return counts.select(cells.alias("c")).select(
        F.col("c.label").alias("label"), F.col("c.prediction").alias("prediction"),
        F.col("c.count").cast("long").alias("count"))


def _per_score(scored: DataFrame, score: str) -> DataFrame:
    return scored.groupBy(F.col(score).alias("s")).agg(
        F.count_if(F.col("label") == 1.0).alias("pos"),
        F.count_if(F.col("label") != 1.0).alias("neg"))


def _auc_from(groups: DataFrame) -> DataFrame:
    """AUC from rows (pos, neg, neg_before) per distinct score or bin."""
    agg = groups.agg(
        F.sum("pos").cast("double").alias("P"), F.sum("neg").cast("double").alias("N"),
        F.sum(F.col("pos").cast("double")
              * (F.col("neg_before").cast("double") + 0.5 * F.col("neg").cast("double")))
        .alias("U"))
    return agg.select(F.when((F.col("P") > 0) & (F.col("N") > 0),
                             F.col("U") / (F.col("P") * F.col("N")))
                      .otherwise(F.lit(0.0)).alias("auc"))


def roc_auc(scored: DataFrame, score: str = "score") -> DataFrame:
    """Exact area under the ROC curve, ties counting half; 0.0 with one class.

    Rows are first reduced to one row per distinct score (map-side) and
    written to the checkpoint folder, so they are scored once; then each score
    learns how many negatives score lower through a bucketed running sum.
    """
    per_score = cut_lineage(_per_score(scored, score))
    with_before = running_before(per_score, "s", ["neg"])
    return _auc_from(with_before)


def roc_auc_binned(scored: DataFrame, score: str = "score", bins: int = 1000,
                   relative_error: float = 0.0001) -> DataFrame:
    """Area under the ROC curve with scores grouped into at most ``bins`` bins.

    Bin edges are approximate quantiles of the score, so each bin holds about
    1/bins of the rows; pairs inside a bin count half, which bounds the error
    by roughly 1/bins.  Only ``bins`` rows ever leave the aggregate.
    """
    probs = [i / bins for i in range(1, bins)]
    edges = sorted(set(scored.approxQuantile(score, probs, relative_error)))
    # Looked up by halving; a row without score belongs to the lowest bin.
    lowest = float("-inf")
    bounds = [lowest, *[e for e in edges if math.isfinite(e)], float("inf")]
    finder = Bucketizer(splits=bounds if len(bounds) > 2 else [lowest, 0.0, float("inf")],
                        inputCol="s", outputCol="b", handleInvalid="keep")
    binned = finder.transform(scored.select(F.coalesce(F.col(score).cast("double"), F.lit(lowest)).alias("s"), "label"))
    per_bin = binned.groupBy("b").agg(
        F.count_if(F.col("label") == 1.0).alias("pos"),
        F.count_if(F.col("label") != 1.0).alias("neg"))
    # At most ``bins`` rows: a bounded single-partition window.
    before = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    with_before = per_bin.withColumn("neg_before",
                                     F.coalesce(F.sum("neg").over(before), F.lit(0)))
    return _auc_from(with_before)


# Reference SQL (DuckDB) fragments over a relation ``scored(label, score)``.
def classification_metrics_sql(scored_sql: str, thresholds: list[float]) -> str:
    values = ", ".join(f"(CAST({float(t)} AS DOUBLE))" for t in thresholds)
    return f"""
WITH scored AS ({scored_sql}), th(threshold) AS (VALUES {values}),
c AS (
  SELECT th.threshold,
         CAST(count(*) FILTER (WHERE s.label = 1.0 AND s.score >= th.threshold) AS DOUBLE) AS tp,
         CAST(count(*) FILTER (WHERE s.label <> 1.0 AND s.score >= th.threshold) AS DOUBLE) AS fp,
         CAST(count(*) FILTER (WHERE s.label = 1.0 AND NOT s.score >= th.threshold) AS DOUBLE) AS fn,
         CAST(count(*) FILTER (WHERE s.label <> 1.0 AND NOT s.score >= th.threshold) AS DOUBLE) AS tn
  FROM th, scored s GROUP BY th.threshold),
m AS (
  SELECT threshold, tp, fp, fn, tn,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall
  FROM c)
SELECT threshold,
       CASE WHEN tp + fp + fn + tn > 0 THEN (tp + tn) / (tp + fp + fn + tn) ELSE 0.0 END
         AS accuracy,
       precision, recall,
       CASE WHEN precision + recall > 0 THEN 2.0 * precision * recall / (precision + recall)
            ELSE 0.0 END AS f1
FROM m ORDER BY threshold
"""


def confusion_matrix_sql(scored_sql: str, threshold: float = DEFAULT_THRESHOLD) -> str:
    return f"""
WITH scored AS ({scored_sql}),
cells(label, prediction) AS (VALUES (0.0, 0.0), (0.0, 1.0), (1.0, 0.0), (1.0, 1.0))
SELECT CAST(c.label AS DOUBLE) AS label, CAST(c.prediction AS DOUBLE) AS prediction,
       CAST(count(s.label) AS BIGINT) AS count
FROM cells c LEFT JOIN scored s
  ON (CASE WHEN s.label = 1.0 THEN 1.0 ELSE 0.0 END) = c.label
 AND (CASE WHEN s.score >= {float(threshold)} THEN 1.0 ELSE 0.0 END) = c.prediction
GROUP BY c.label, c.prediction
"""


def roc_auc_sql(scored_sql: str) -> str:
    return f"""
WITH scored AS ({scored_sql}),
per AS (SELECT score, count(*) FILTER (WHERE label = 1.0) AS pos,
               count(*) FILTER (WHERE label <> 1.0) AS neg FROM scored GROUP BY score),
cum AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED
               PRECEDING AND 1 PRECEDING), 0) AS neg_before FROM per),
tot AS (SELECT CAST(sum(pos) AS DOUBLE) AS p, CAST(sum(neg) AS DOUBLE) AS n,
               sum(pos * (neg_before + 0.5 * neg)) AS u FROM cum)
SELECT CASE WHEN p > 0 AND n > 0 THEN CAST(u AS DOUBLE) / (p * n) ELSE 0.0 END AS auc FROM tot
"""
