"""Invariants: group totals add up and results do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from skylag.operators import features, reports
from skylag.operators import warehouse as wh
from skylag.sources.tables import read_table


def test_group_totals_add_up(spark, small):
    fact = wh.fact_from_raw(read_table(spark, small, "raw_flights"))
    n = fact.count()
    assert reports.airline_summary(fact).agg(F.sum("total_flights")).first()[0] == n
    assert reports.delay_category_counts(fact).agg(F.sum("count")).first()[0] == n
    per_role = {r["role"]: r["n"] for r in reports.airport_performance(fact)
                .groupBy("role").agg(F.sum("total_flights").alias("n")).collect()}
    assert per_role == {"origin": n, "destination": n}
    raw = read_table(spark, small, "raw_flights")
    assert reports.raw_type_counts(raw).agg(F.sum("count")).first()[0] == raw.count()


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_results_do_not_depend_on_partitioning(spark, small):
    raw = read_table(spark, small, "raw_flights")
    one = raw.coalesce(1)
    many = raw.repartition(7, "airline_code")
    for build in (lambda r: reports.airline_performance(wh.fact_from_raw(r)),
                  lambda r: reports.route_type_stats(wh.fact_from_raw(r)),
                  lambda r: features.engineer_features(wh.fact_from_raw(r))):
        assert _rows(build(one)) == _rows(build(many))
    keyed_one = features.training_matrix(features.engineer_features(
        wh.fact_flights(wh.stage_flights(one), keep=["id"]), keep=["id"],
        with_route_code=True), keep=["id"])
    keyed_many = features.training_matrix(features.engineer_features(
        wh.fact_flights(wh.stage_flights(many), keep=["id"]), keep=["id"],
        with_route_code=True), keep=["id"])
    test_one = features.stratified_split(keyed_one).where("side = 'test'").select("id")
    test_many = features.stratified_split(keyed_many).where("side = 'test'").select("id")
    assert _rows(test_one) == _rows(test_many)
