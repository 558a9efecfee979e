"""Gate, split, weight, train, evaluate, save and log the delay classifier.

Only vocabularies, trees, metrics and sums over the training rows ever reach
the driver.  A model is a table of tree nodes, saved with its threshold, feature
order and vocabularies.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylag import schemas
from skylag.operators import evaluation
from skylag.operators import features as feat
from skylag.operators import scoring
from skylag.operators.boosting import BoostingParams, grow_trees
from skylag.operators.stored_trees import StoredTrees
from skylag.plans.versions import latest_version, next_version, publish
from skylag.session import cut_lineage


@dataclass
class TrainingParams:
    """Settings of a training run; defaults follow the delay model's published configuration."""

    boosting: BoostingParams = field(default_factory=BoostingParams)
    split_seed: int = feat.SPLIT_SEED
    threshold: float = 0.3
    test_share: float = feat.TEST_SHARE

    def as_strings(self) -> dict[str, str]:
        own = {k: str(v) for k, v in self.__dict__.items() if k != "boosting"}
        return own | {k: str(v) for k, v in self.boosting.__dict__.items()}


@dataclass
class ModelBundle:
    """Tree nodes, threshold, feature order and vocabularies, kept and saved together."""

    nodes: DataFrame
    threshold: float
    feature_columns: list[str]
    vocabularies: DataFrame
    metadata: dict = field(default_factory=dict)

    def save(self, path: str) -> None:
        """Save as the newest version at ``path``."""
        spark = self.vocabularies.sparkSession
        version = next_version(spark, path)
        self.nodes.coalesce(1).write.parquet(f"{version}/nodes")
        self.vocabularies.write.parquet(f"{version}/vocabulary")
        meta = dict(self.metadata, threshold=self.threshold, feature_columns=self.feature_columns)
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1) \
            .write.text(f"{version}/metadata")
        publish(spark, version)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ModelBundle":
        """The newest bundle saved at ``path``, by this or any earlier process."""
        version = latest_version(spark, path)
        meta = json.loads(spark.read.text(f"{version}/metadata").first()[0])
        nodes = spark.read.parquet(f"{version}/nodes")
        vocab = spark.read.parquet(f"{version}/vocabulary")
        return cls(nodes, float(meta["threshold"]), list(meta["feature_columns"]), vocab, meta)

    def encode(self, requests: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """Encode typed requests with this bundle's vocabularies; unseen -> vocabulary size."""
        sizes = {r["column"]: int(r["n"]) for r in
                 self.vocabularies.groupBy("column").agg(F.count(F.lit(1)).alias("n")).collect()}
        return scoring.encode_with_vocabulary(requests, self.vocabularies, unseen=sizes,
                                              columns=BUNDLE_VOCABULARY_COLUMNS, keep=keep)

    def score(self, encoded: DataFrame) -> DataFrame:
        """Add the ``probability`` of a delay to encoded rows."""
        return StoredTrees.load(self.nodes).score(encoded)


# Model input -> training vocabulary it is coded with.
BUNDLE_VOCABULARY_COLUMNS = {
    "airline_encoded": "airline", "origin_encoded": "origin",
    "destination_encoded": "destination", "route_encoded": "route",
}


@dataclass
class TrainingRun:
    metrics: DataFrame
    bundle: ModelBundle
    bundle_path: str
    test_rows: DataFrame


RUN_METRICS = ["train_size", "test_size", "scale_pos_weight", "threshold", "accuracy",
               "precision", "recall", "f1", "auc"]


def retrain_delay_model(matrix: DataFrame, vocabularies: DataFrame, bundle_path: str,
                        run_log_path: str, params: TrainingParams | None = None,
                        minimum_rows: int = 100) -> TrainingRun | None:
    """Train and evaluate when the gate opens; save the bundle and log the run.

    ``matrix`` holds a row key ``id``, the eleven inputs and ``label``.
    Returns None (no model, no log row) when fewer than ``minimum_rows``
    feature rows exist.
    """
    params = params or TrainingParams()
    spark = matrix.sparkSession
    # Both are written once: the gate and the split read the one, weights, training and evaluation the other.
    matrix = cut_lineage(matrix)
    gate = feat.training_gate(matrix, minimum_rows).first()
    if not gate["proceed"]:
        return None
    split = cut_lineage(feat.stratified_split(matrix, "id", params.test_share, params.split_seed))
    train = split.where(F.col("side") == "train").drop("side")
    test = split.where(F.col("side") == "test").drop("side")
    weight = feat.positive_weight(train)
    weighted = train.withColumn(
        "weight", F.when(F.col("label") == 1.0, F.lit(weight)).otherwise(F.lit(1.0)))
    sizes = split.groupBy("side").count().collect()
    size = {r["side"]: int(r["count"]) for r in sizes}
    started = dt.datetime.now(dt.timezone.utc)
    nodes = grow_trees(weighted, schemas.MODEL_FEATURES, size["train"], params.boosting)
    bundle = ModelBundle(nodes, params.threshold, list(schemas.MODEL_FEATURES), vocabularies,
                         {"trained_at": started.isoformat(), "params": params.as_strings()})
    scored = cut_lineage(bundle.score(test).select("label", F.col("probability").alias("probability_1")))
    quality = evaluation.classification_metrics(scored, params.threshold, "probability_1") \
        .first()
    auc = evaluation.roc_auc(scored, "probability_1").first()["auc"]
    row = {"train_size": size.get("train", 0), "test_size": size.get("test", 0),
           "scale_pos_weight": float(weight), "threshold": float(params.threshold),
           "accuracy": float(quality["accuracy"]), "precision": float(quality["precision"]),
           "recall": float(quality["recall"]), "f1": float(quality["f1"]), "auc": float(auc)}
    bundle.save(bundle_path)
    metrics = spark.createDataFrame([tuple(row[c] for c in RUN_METRICS)], METRICS_SCHEMA)
    log_run(spark, run_log_path, params, row, started)
    return TrainingRun(metrics, bundle, bundle_path, test)


METRICS_SCHEMA = T.StructType([
    T.StructField("train_size", T.LongType()), T.StructField("test_size", T.LongType()),
    *[T.StructField(c, T.DoubleType()) for c in RUN_METRICS[2:]],
])

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("run_at", T.TimestampType()),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
])


def log_run(spark: SparkSession, path: str, params: TrainingParams, metrics: dict,
            run_at: dt.datetime) -> None:
    """Append one queryable row of parameters and metrics to the run log."""
    row = (run_at, params.as_strings(), {k: float(v) for k, v in metrics.items()})
    spark.createDataFrame([row], RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def bundle_roundtrip(bundle: ModelBundle, test_rows: DataFrame, path: str) -> DataFrame:
    """Save, reload and rescore: rows scored, largest probability difference, threshold kept."""
    spark = test_rows.sparkSession
    bundle.save(path)
    loaded = ModelBundle.load(spark, path)
    keyed = test_rows.select("id", *schemas.MODEL_FEATURES)
    before = bundle.score(keyed).select("id", F.col("probability").alias("p0"))
    after = loaded.score(keyed).select("id", F.col("probability").alias("p1"))
    diff = before.join(after, "id")
    agg = diff.agg(F.count(F.lit(1)).alias("rows_scored"),
                   F.coalesce(F.max(F.abs(F.col("p0") - F.col("p1"))), F.lit(0.0))
                   .alias("max_abs_difference"))
    return agg.select("rows_scored", "max_abs_difference",
                      F.lit(loaded.threshold == bundle.threshold).alias("same_threshold"))
