"""Vocabularies, splits, weights, score metrics and the model bundle on rows built here."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from skylag import schemas
from skylag.operators import evaluation, features
from skylag.operators.boosting import BoostingParams
from skylag.plans import training


def test_test_quotas_largest_remainder():
    assert features.test_quotas({0.0: 559, 1.0: 61}) == {0.0: 112, 1.0: 12}
    assert features.test_quotas({0.0: 10, 1.0: 1}) == 3
    quotas = features.test_quotas({0.0: 5, 1.0: 5})
    assert sum(quotas.values()) == 2 and quotas == {0.0: 1, 1.0: 1}


def _matrix(spark, n_neg, n_pos):
    rows = [(i, 0.0) for i in range(n_neg)] + [(n_neg + i, 1.0) for i in range(n_pos)]
    return spark.createDataFrame(rows, "id long, label double")


def test_stratified_split_is_exact_disjoint_and_repeatable(spark):
    m = _matrix(spark, 559, 61)
    split = features.stratified_split(m)
    counts = {(r["side"], r["label"]): r["count"] for r in features.split_counts(split).collect()}
    assert counts == {("test", 0.0): 112, ("test", 1.0): 12, ("train", 0.0): 447,
                      ("train", 1.0): 49}
    again = features.stratified_split(m)
    assert sorted(split.where("side = 'test'").select("id").collect()) == \
        sorted(again.where("side = 'test'").select("id").collect())
    assert split.select("id").distinct().count() == 620


def test_class_weights(spark):
    train = _matrix(spark, 435, 61)
    rows = {r["label"]: (r["weight"], r["count"]) for r in
            features.class_weights(train).collect()}
    assert rows[0.0] == (1.0, 435)
    assert rows[1.0][0] == pytest.approx(435 / 61)
    only_neg = features.class_weights(_matrix(spark, 3, 0)).collect()
    assert [(r["label"], r["weight"]) for r in only_neg] == [(0.0, 1.0)]


def _scored(spark, pairs):
    return spark.createDataFrame(pairs, "label double, score double")


def test_metrics_edge_cases(spark):
    none_predicted = _scored(spark, [(1.0, 0.1), (0.0, 0.2)])
    m = evaluation.classification_metrics(none_predicted).first()
    assert (m["precision"], m["recall"], m["f1"]) == (0.0, 0.0, 0.0)
    assert evaluation.roc_auc(_scored(spark, [(1.0, 0.5), (1.0, 0.2)])).first()["auc"] == 0.0
    assert evaluation.roc_auc(_scored(spark, [(1.0, 0.5), (0.0, 0.5)])).first()["auc"] == 0.5
    cells = evaluation.confusion_matrix(none_predicted).collect()
    assert len(cells) == 4 and sum(r["count"] for r in cells) == 2


def test_auc_matches_brute_force_and_binned_is_close(spark):
    rng = random.Random(7)
    pairs = []
    for _ in range(3000):
        label = 1.0 if rng.random() < 0.3 else 0.0
        score = round(rng.random() * 0.6 + (0.3 if label else 0.0), 3)
        pairs.append((label, score))
    pos = [s for l_, s in pairs if l_ == 1.0]
    neg = [s for l_, s in pairs if l_ == 0.0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    exact = wins / (len(pos) * len(neg))
    df = _scored(spark, pairs)
    assert evaluation.roc_auc(df).first()["auc"] == pytest.approx(exact, abs=1e-12)
    assert abs(evaluation.roc_auc_binned(df).first()["auc"] - exact) <= 0.01


def test_threshold_sweep_agrees_with_single_threshold(spark):
    df = _scored(spark, [(1.0, 0.35), (0.0, 0.31), (0.0, 0.05), (1.0, 0.62)])
    sweep = {r["threshold"]: r for r in evaluation.threshold_sweep(df).collect()}
    single = evaluation.classification_metrics(df, 0.3).first()
    assert sweep[0.3] == single


def _planted(spark, n=1500):
    """Invented training rows: the label follows the carrier code and the hour."""
    rng = random.Random(3)
    rows = []
    for i in range(n):
        airline = rng.randrange(6)
        hour = rng.randrange(24)
        p = 0.1 + (0.6 if airline >= 4 else 0.0) + (0.2 if 16 <= hour <= 19 else 0.0)
        label = 1.0 if rng.random() < p else 0.0
        rows.append((i, airline, rng.randrange(5), rng.randrange(5), rng.randrange(20),
                     rng.randrange(2), hour, rng.randrange(7), rng.randrange(2),
                     rng.randrange(2), rng.random() * 20, rng.random() * 20, label))
    cols = ", ".join(f"{c} {'double' if c.startswith('avg') else 'int'}"
                     for c in schemas.MODEL_FEATURES)
    return spark.createDataFrame(rows, f"id long, {cols}, label double")


def test_training_finds_planted_signal_and_bundle_roundtrips(spark, tmp_path):
    matrix = _planted(spark)
    vocab = spark.createDataFrame([("airline", "AA", 0)], "column string, value string, code int")
    params = training.TrainingParams(BoostingParams(trees=15))
    run = training.retrain_delay_model(matrix, vocab, str(tmp_path / "bundle"),
                                       str(tmp_path / "log"), params)
    m = run.metrics.first()
    assert m["train_size"] + m["test_size"] == 1500 and m["test_size"] == 300
    for k in ["accuracy", "precision", "recall", "f1", "auc"]:
        assert 0.0 <= m[k] <= 1.0
    assert m["auc"] > 0.7
    same = training.bundle_roundtrip(run.bundle, run.test_rows, str(tmp_path / "copy")).first()
    assert same["rows_scored"] == 300 and same["max_abs_difference"] == 0.0
    assert same["same_threshold"]
    log = spark.read.parquet(str(tmp_path / "log")).collect()
    assert len(log) == 1 and log[0]["params"]["trees"] == "15"


def test_gate_blocks_small_inputs(spark, tmp_path):
    matrix = _planted(spark, 99)
    vocab = spark.createDataFrame([], "column string, value string, code int")
    assert training.retrain_delay_model(matrix, vocab, str(tmp_path / "b"),
                                        str(tmp_path / "l")) is None
    gate = features.training_gate(_planted(spark, 100)).first()
    assert gate["rows"] == 100 and gate["proceed"]
    assert matrix.where(F.col("label").isNull()).count() == 0


def test_features_can_fit_on_other_rows_and_carry_the_hour(spark):
    import datetime as dt
    cols = ("flight_date date, flight_number string, airline_code string, "
            "origin_airport string, destination_airport string, flight_type string, "
            "departure_delay int, arrival_delay int, delay_category string, is_delayed boolean, "
            "time_of_day string, day_of_week int, is_weekend boolean, is_monsoon_season boolean, "
            "route string, flight_status string, staged_hour int")
    d = dt.date(2026, 6, 1)
    rows = [(d, "AB1", "AB", "X", "Y", "domestic", 0, 10, "minor", False, "morning", 1, False,
             True, "X-Y", "active", 7),
            (d, "AB2", "AB", "X", "Y", "domestic", 0, 30, "moderate", True, "morning", 1, False,
             True, "X-Y", "active", 8)]
    fact = spark.createDataFrame(rows, cols)
    fit = fact.where("flight_number = 'AB1'")
    out = features.engineer_features(fact, fit_on=fit, hour_column="staged_hour").collect()
    assert {r["avg_route_delay"] for r in out} == {10.0}
    assert sorted(r["departure_hour"] for r in out) == [7, 8]
    default = features.engineer_features(fact).collect()
    assert {r["avg_route_delay"] for r in default} == {20.0}
    assert {r["departure_hour"] for r in default} == {0}


def test_bins_are_found_without_comparing_every_edge(spark, monkeypatch):
    rows = [(i % 97 / 97, float(i % 5 == 0)) for i in range(2000)] + [(None, 1.0)]
    df = spark.createDataFrame(rows, "score double, label double")
    assert abs(evaluation.roc_auc_binned(df).first()["auc"] - evaluation.roc_auc(df).first()["auc"]) <= 0.01
    monkeypatch.delattr(F, "filter")
    assert evaluation.roc_auc_binned(df.where("label = 1")).first()["auc"] == 0.0
