"""Model features, vocabularies, training matrix, split and class weights.

``engineer_features`` needs, per row, the mean arrival delay of its route
and carrier and the codes of its carrier, airports and route.  All of these
come from one pass: each kept row is exploded into its (dimension, value)
pairs and aggregated map-side, giving a small statistics table that is
written to the checkpoint folder, counted, and joined back (broadcast when
its size allows).  No window runs over flight rows, so a hot carrier never
lands whole in one task.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylag import schemas
from skylag.functions import flight as fl
from skylag.operators.joins import lookup_join
from skylag.operators.ranking import dense_codes, first_by_hash
from skylag.session import cut_lineage

# Vocabulary name -> feature column it codes.
VOCABULARY_COLUMNS = {
    "airline": "airline_code",
    "origin": "origin_airport",
    "destination": "destination_airport",
    "route": "route",
}

FEATURE_COLUMNS = [
    "flight_date", "flight_number", "airline_code", "origin_airport", "destination_airport",
    "flight_type", "departure_delay", "arrival_delay", "delay_category", "is_delayed",
    "time_of_day", "day_of_week", "is_weekend", "is_monsoon_season", "route", "flight_status",
    "departure_hour", "time_of_day_encoded", "is_international", "avg_route_delay",
    "avg_carrier_delay", "airline_encoded", "origin_encoded", "destination_encoded",
]

STORED_FEATURE_COLUMNS = [
    "flight_date", "flight_number", "airline_code", "origin_airport", "destination_airport",
    "flight_type", "departure_hour", "day_of_week", "is_weekend", "is_monsoon_season", "route",
    "avg_route_delay", "avg_carrier_delay", "avg_carrier_delay_intl", "is_delayed",
]

TEST_SHARE = 0.2
SPLIT_SEED = 42


def exclude_cancelled(fact: DataFrame) -> DataFrame:
    """Rows whose status is not ``cancelled`` (a NULL status is dropped too)."""
    return fact.where(F.col("flight_status") != "cancelled")


def dimension_stats(kept: DataFrame) -> DataFrame:
    """(column, value, code, mean_delay) for every vocabulary, from one pass.

    ``mean_delay`` is the unrounded mean arrival delay of the value's rows.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(name).alias("column"), F.col(col).alias("value"))
        for name, col in VOCABULARY_COLUMNS.items()]))
    exploded = kept.select(pairs.alias("p"), "arrival_delay").select(
        "p.column", "p.value", "arrival_delay").where(F.col("value").isNotNull())
    stats = cut_lineage(exploded.groupBy("column", "value").agg(
        F.avg("arrival_delay").alias("mean_delay")))
    codes = dense_codes(stats, "value", group_col="column")
    return cut_lineage(stats.join(codes, ["column", "value"]))


def category_codes(features_input: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Vocabularies (column, value, code) for airline, origin, destination and route."""
    stats = stats if stats is not None else dimension_stats(exclude_cancelled(features_input))
    return stats.select("column", "value", "code")


def _attach(df: DataFrame, stats: DataFrame, name: str, code_col: str | None,
            mean_col: str | None) -> DataFrame:
    source = VOCABULARY_COLUMNS[name]
    cols = [F.col("value").alias(source)]
    if code_col:
        cols.append(F.col("code").alias(code_col))
    if mean_col:
        cols.append(F.col("mean_delay").alias(mean_col))
    lookup = stats.where(F.col("column") == name).select(*cols)
    return lookup_join(df, lookup, source, "left")


def engineer_features(fact: DataFrame, keep: list[str] | None = None,
                      with_route_code: bool = False,
                      stats: DataFrame | None = None,
                      fit_on: DataFrame | None = None,
                      hour_column: str | None = None) -> DataFrame:
    """The 24 feature columns for every non-cancelled fact row.

    ``departure_hour`` is 0 by default, as the stored feature has always been
    (the hour of a date); ``hour_column`` names a column carrying the staged
    departure hour to use instead.  Mean delays and codes come from the rows
    themselves, each row included, unless ``fit_on`` gives other fact rows to
    compute them from (for instance the training rows only, so a test row's
    own outcome does not leak into its features).  Mean delays are 0 and
    codes -1 for a NULL or unseen key.  ``keep`` carries extra columns (such
    as a row ``id``).
    """
    kept = exclude_cancelled(fact)
    if stats is None:
        stats = dimension_stats(kept if fit_on is None else exclude_cancelled(fit_on))
    out = _attach(kept, stats, "route", "route_encoded" if with_route_code else None,
                  "avg_route_delay")
    out = _attach(out, stats, "airline", "airline_encoded", "avg_carrier_delay")
    out = _attach(out, stats, "origin", "origin_encoded", None)
    out = _attach(out, stats, "destination", "destination_encoded", None)
    codes = ["airline_encoded", "origin_encoded", "destination_encoded"] + (
        ["route_encoded"] if with_route_code else [])
    derived = {
        "departure_hour": (F.col(hour_column) if hour_column else F.lit(0)).cast("int"),
        "time_of_day_encoded": fl.time_of_day_code("time_of_day"),
        "is_international": (F.col("flight_type") == "international").cast("int"),
        "avg_route_delay": F.coalesce(F.col("avg_route_delay"), F.lit(0.0)),
        "avg_carrier_delay": F.coalesce(F.col("avg_carrier_delay"), F.lit(0.0)),
    }
    derived["is_international"] = F.coalesce(derived["is_international"], F.lit(0))
    for c in codes:
        derived[c] = F.coalesce(F.col(c), F.lit(-1)).cast("int")
    cols = [derived.get(c, F.col(c)).alias(c) for c in FEATURE_COLUMNS]
    extra = [derived[c].alias(c) for c in codes if c not in FEATURE_COLUMNS]
    return out.select(*(keep or []), *cols, *extra)


def stored_features(features: DataFrame) -> DataFrame:
    """The saved feature rows: 14 columns plus an always-NULL international mean."""
    return features.select(
        *[F.lit(None).cast("double").alias(c) if c == "avg_carrier_delay_intl" else F.col(c)
          for c in STORED_FEATURE_COLUMNS])


def length_report(rows: DataFrame) -> DataFrame:
    """Per text column of the feature table: its declared length and how many values exceed it."""
    limits = schemas.FEATURE_TEXT_LIMITS
    counts = rows.agg(*[F.count_if(F.length(c) > n).alias(c) for c, n in limits.items()])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(n).alias("max_length"), F.col(c).alias("too_long"))
        for c, n in limits.items()])))


def training_matrix(features: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The eleven numeric model inputs in model order and the 0/1 label."""
    as_int = {"is_weekend", "is_monsoon_season"}
    cols = [fl.flag(c).alias(c) if c in as_int else F.col(c) for c in schemas.MODEL_FEATURES]
    return features.select(*(keep or []), *cols, delay_label())


def delay_label() -> Column:
    """1 for a delayed flight, else 0."""
    return F.when(F.col("is_delayed"), F.lit(1.0)).otherwise(F.lit(0.0)).alias("label")


def label_distribution(matrix: DataFrame) -> DataFrame:
    return matrix.groupBy("label").agg(F.count(F.lit(1)).alias("count")).orderBy("label")


def test_quotas(counts: dict[float, int], test_share: float = TEST_SHARE) -> dict | int:
    """Test rows per class by largest remainder; an int when the split ignores class.

    ``counts`` maps label -> rows.  With at most one positive the split is not
    stratified and the total test size is returned instead.
    """
    n = sum(counts.values())
    test_n = math.ceil(Fraction(str(test_share)) * n)
    if counts.get(1.0, 0) <= 1:
        return test_n
    exact = {lab: Fraction(test_n * c, n) for lab, c in counts.items()}
    quotas = {lab: math.floor(v) for lab, v in exact.items()}
    left = test_n - sum(quotas.values())
    order = sorted(exact, key=lambda lab: (-(exact[lab] - quotas[lab]), -counts[lab], lab))
    for lab in order[:left]:
        quotas[lab] += 1
    return quotas


def stratified_split(matrix: DataFrame, row_key: str = "id", test_share: float = TEST_SHARE,
                     seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``side`` (``train``/``test``): an exact, seeded, stratified split.

    Each class contributes its largest-remainder quota of test rows.  Within
    a class rows are ordered by a seeded hash of ``row_key`` and the first
    quota go to test.  The ranking uses hash buckets with broadcast offsets,
    so only one boundary bucket per class is ever shuffled, however large or
    lopsided the classes are.
    """
    counts = {float(r["label"]): int(r["count"])
              for r in matrix.groupBy("label").count().collect()}
    quotas = test_quotas(counts, test_share)
    hashed = matrix.withColumn("_h", F.xxhash64(F.lit(seed), F.col(row_key)))
    if isinstance(quotas, dict):
        grouped = hashed.withColumn("_grp", F.col("label"))
        quota = F.lit(0)
        for lab, q in quotas.items():
            quota = F.when(F.col("_grp") == F.lit(lab), F.lit(q)).otherwise(quota)
    else:
        grouped = hashed.withColumn("_grp", F.lit(0.0))
        quota = F.lit(quotas)
    flagged = first_by_hash(grouped, "_grp", quota, "_h", row_key, "_test")
    side = F.when(F.col("_test"), "test").otherwise("train")
    return flagged.withColumn("side", side).drop("_h", "_grp", "_test")


def split_counts(split: DataFrame) -> DataFrame:
    return split.groupBy("side", "label").agg(F.count(F.lit(1)).alias("count")) \
        .orderBy("side", "label")


def class_weights(train: DataFrame) -> DataFrame:
    """Negatives weigh 1; positives weigh negatives / positives (1 without positives)."""
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("count"))
    # One row per label present: a window over it is bounded by the label count.
    everything = Window.partitionBy()
    totals = counts.select(
        "label", "count",
        F.sum(F.when(F.col("label") == 1.0, F.col("count"))).over(everything).alias("pos"),
        F.sum(F.when(F.col("label") != 1.0, F.col("count"))).over(everything).alias("neg"))
    weight = F.when(F.col("label") == 1.0,
                    F.when(F.coalesce(F.col("pos"), F.lit(0)) > 0,
                           F.coalesce(F.col("neg"), F.lit(0)).cast("double") / F.col("pos"))
                    .otherwise(F.lit(1.0))).otherwise(F.lit(1.0))
    return totals.select("label", weight.alias("weight"), "count").orderBy("label")


def positive_weight(train: DataFrame) -> float:
    rows = {float(r["label"]): float(r["weight"]) for r in class_weights(train).collect()}
    return rows.get(1.0, 1.0)


def training_gate(features: DataFrame, minimum: int = 100) -> DataFrame:
    """Whether enough feature rows exist to retrain (exactly ``minimum`` proceeds)."""
    return features.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", (F.col("rows") >= F.lit(minimum)).alias("proceed"))


# Reference SQL (DuckDB) over a relation ``fact`` defined by ``fact_cte``.
def engineer_features_sql(fact_cte: str, extra: str = "") -> str:
    """Feature rows; ``extra`` adds columns from ``k`` (the kept fact rows)."""
    return fact_cte + f"""
, k AS (SELECT * FROM fact WHERE flight_status <> 'cancelled'),
rm AS (SELECT route, avg(arrival_delay) AS m FROM k WHERE route IS NOT NULL GROUP BY route),
cm AS (SELECT airline_code, avg(arrival_delay) AS m FROM k WHERE airline_code IS NOT NULL
       GROUP BY airline_code),
ac AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS c
       FROM (SELECT DISTINCT airline_code AS v FROM k WHERE airline_code IS NOT NULL)),
oc AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS c
       FROM (SELECT DISTINCT origin_airport AS v FROM k WHERE origin_airport IS NOT NULL)),
dc AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS c
       FROM (SELECT DISTINCT destination_airport AS v FROM k
             WHERE destination_airport IS NOT NULL)),
rc AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS c
       FROM (SELECT DISTINCT route AS v FROM k WHERE route IS NOT NULL)),
features AS (
SELECT {extra}
  k.flight_date, k.flight_number, k.airline_code, k.origin_airport, k.destination_airport,
  k.flight_type, k.departure_delay, k.arrival_delay, k.delay_category, k.is_delayed,
  k.time_of_day, k.day_of_week, k.is_weekend, k.is_monsoon_season, k.route, k.flight_status,
  0 AS departure_hour,
  CASE k.time_of_day WHEN 'afternoon' THEN 1 WHEN 'evening' THEN 2 WHEN 'night' THEN 3
       ELSE 0 END AS time_of_day_encoded,
  CASE WHEN k.flight_type = 'international' THEN 1 ELSE 0 END AS is_international,
  coalesce(rm.m, 0.0) AS avg_route_delay, coalesce(cm.m, 0.0) AS avg_carrier_delay,
  coalesce(ac.c, -1) AS airline_encoded, coalesce(oc.c, -1) AS origin_encoded,
  coalesce(dc.c, -1) AS destination_encoded, coalesce(rc.c, -1) AS route_encoded
FROM k LEFT JOIN rm ON rm.route = k.route LEFT JOIN cm ON cm.airline_code = k.airline_code
  LEFT JOIN ac ON ac.v = k.airline_code LEFT JOIN oc ON oc.v = k.origin_airport
  LEFT JOIN dc ON dc.v = k.destination_airport LEFT JOIN rc ON rc.v = k.route)
"""


def length_report_sql(fact_cte: str) -> str:
    """Reference SQL (DuckDB) for ``length_report`` over the feature rows."""
    return fact_cte + "\nUNION ALL ".join(
        f"SELECT '{c}' AS \"column\", {n} AS max_length, count(*) FILTER (WHERE length({c}) > {n}) AS too_long "
        f"FROM fact WHERE flight_status <> 'cancelled'" for c, n in schemas.FEATURE_TEXT_LIMITS.items())


def category_codes_sql(fact_cte: str) -> str:
    return fact_cte + """
, k AS (SELECT * FROM fact WHERE flight_status <> 'cancelled'),
vals AS (
  SELECT 'airline' AS "column", airline_code AS value FROM k
  UNION SELECT 'origin', origin_airport FROM k
  UNION SELECT 'destination', destination_airport FROM k
  UNION SELECT 'route', route FROM k)
SELECT "column", value,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY value) - 1 AS INTEGER) AS code
FROM vals WHERE value IS NOT NULL
"""


MATRIX_SELECT_SQL = """
SELECT airline_encoded, origin_encoded, destination_encoded, route_encoded, is_international,
       departure_hour, day_of_week, CAST(is_weekend AS INTEGER) AS is_weekend,
       CAST(is_monsoon_season AS INTEGER) AS is_monsoon_season, avg_route_delay,
       avg_carrier_delay, CASE WHEN is_delayed THEN 1.0 ELSE 0.0 END AS label
FROM features
"""


def _split_sizes_sql(matrix_sql: str) -> str:
    """Test and train rows per label by largest remainder (at least two positives)."""
    return f"""
m AS ({matrix_sql}),
c AS (SELECT label, count(*) AS n FROM m GROUP BY label),
t AS (SELECT sum(n) AS total, (sum(n) + 4) // 5 AS test_n FROM c),
q AS (SELECT c.label, c.n, (t.test_n * c.n) // t.total AS base,
             (t.test_n * c.n) % t.total AS rem, t.test_n FROM c, t),
r AS (SELECT *, row_number() OVER (ORDER BY rem DESC, n DESC, label) AS pos,
             test_n - sum(base) OVER () AS extra FROM q),
sizes AS (SELECT label, n, base + CASE WHEN pos <= extra THEN 1 ELSE 0 END AS test FROM r)
"""


def split_counts_sql(features_cte: str) -> str:
    """Reference SQL (DuckDB) for the split sizes; ``features_cte`` defines ``features``."""
    return features_cte + ", " + _split_sizes_sql(MATRIX_SELECT_SQL) + """
SELECT side, label, CAST(count AS BIGINT) AS count FROM (
  SELECT 'test' AS side, label, test AS count FROM sizes
  UNION ALL SELECT 'train', label, n - test FROM sizes)
ORDER BY side, label
"""


def class_weights_sql(features_cte: str) -> str:
    """Reference SQL (DuckDB) for the class weights of the training split."""
    return features_cte + ", " + _split_sizes_sql(MATRIX_SELECT_SQL) + """
, tr AS (SELECT label, n - test AS cnt FROM sizes)
SELECT label,
       CASE WHEN label = 1.0 THEN
            CASE WHEN (SELECT sum(cnt) FROM tr WHERE label = 1.0) > 0
                 THEN CAST((SELECT sum(cnt) FROM tr WHERE label <> 1.0) AS DOUBLE)
                      / (SELECT sum(cnt) FROM tr WHERE label = 1.0) ELSE 1.0 END
            ELSE 1.0 END AS weight,
       CAST(cnt AS BIGINT) AS count
FROM tr ORDER BY label
"""
