"""Queries without exact SQL, checked against brute force or stated properties."""

from __future__ import annotations

from pyspark.sql import functions as F

from skylag.operators import features, reports
from skylag.operators.boosting import BoostingParams
from skylag.plans import jobs, training
from skylag.plans.scoring_plan import score_requests
from skylag.sources.tables import read_table


def test_approx_unique_flights_within_stated_error(spark, data_root):
    import os
    folder = os.path.join(data_root, "sf0.01")
    raw = read_table(spark, folder, "raw_flights")
    approx = {r["flight_date"]: r["approx_flights"]
              for r in reports.approx_unique_flights(raw).collect()}
    exact = {r["flight_date"]: r["n"] for r in raw.groupBy("flight_date").agg(
        F.count_distinct("flight_number").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        allowed = 0.05 * n if n >= 1000 else max(0.05 * n, 2)
        assert abs(approx[day] - n) <= allowed, day


def test_scores_are_probabilities_and_equal_inputs_score_equally(spark, small, tmp_path):
    matrix = jobs.keyed_matrix(spark, small)
    vocab = features.category_codes(jobs.fact(spark, small))
    run = training.retrain_delay_model(matrix, vocab, str(tmp_path / "b"), str(tmp_path / "l"),
                                       training.TrainingParams(BoostingParams(trees=5)))
    requests = read_table(spark, small, "predict_requests")
    scored = score_requests(requests, run.bundle)
    rows = scored.collect()
    assert rows and all(0.0 <= r["delay_probability"] <= 1.0 for r in rows)
    assert all(r["is_delayed"] == (r["delay_probability"] >= 0.3) or
               abs(r["delay_probability"] - 0.3) < 1e-4 for r in rows)
    # Requests whose bodies are identical must get identical answers.
    same = requests.groupBy("body").agg(F.collect_set("request_id").alias("ids")) \
        .where(F.size("ids") > 1).collect()
    by_id = {r["request_id"]: (r["delay_probability"], r["risk_level"]) for r in rows}
    for group in same:
        answers = {by_id[i] for i in group["ids"] if i in by_id}
        assert len(answers) <= 1
