"""Rule-based delay risk score and its risk bands.

``delay_prior`` scores each staged flight as
``min(carrier_p * route_factor * hour_factor * weekend_factor, 0.8)``,
multiplied in that order.  The carrier profile table is tiny and its size is
checked before it is broadcast, so scoring never shuffles the flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.functions import flight as fl
from skylag.functions.flight import rounded_probability
from skylag.operators.joins import lookup_join

# Chance of delay for a carrier without a profile.
DEFAULT_CARRIER_PROBABILITY = 0.25
# Route factor of an international flight (domestic is 1.0).
INTERNATIONAL_FACTOR = 0.85
# Factor of a Saturday or Sunday flight (weekdays are 1.0).
WEEKEND_FACTOR = 0.9
# Upper bound of the score.
MAX_PRIOR = 0.8


def delay_prior(stg: DataFrame, profiles: DataFrame, keep: list[str] | None = None,
                hour_col: str = "departure_hour") -> DataFrame:
    """Add ``prior_probability`` to staged rows (``id`` plus ``keep`` columns)."""
    profile = profiles.select("airline_code", F.col("delay_probability").alias("_p"))
    joined = lookup_join(stg, profile, "airline_code", "left")
    p = F.coalesce(F.col("_p"), F.lit(DEFAULT_CARRIER_PROBABILITY))
    r = F.when(F.col("flight_type") == "international", F.lit(INTERNATIONAL_FACTOR)) \
        .otherwise(F.lit(1.0))
    h = fl.hour_delay_factor(hour_col)
    w = F.when(fl.is_weekend("flight_date"), F.lit(WEEKEND_FACTOR)).otherwise(F.lit(1.0))
    score = F.least(((p * r) * h) * w, F.lit(MAX_PRIOR))
    cols = keep if keep is not None else ["id"]
    return joined.select(*cols, score.alias("prior_probability"))


def risk_bands(scored: DataFrame, score: str = "prior_probability", threshold: float = 0.3,
               keep: list[str] | None = None) -> DataFrame:
    """Delay flag at ``threshold`` and low/medium/high band of a probability.

    The flag and band compare the unrounded value; the probability shown is
    rounded to four places afterwards.
    """
    p = F.col(score)
    return scored.select(
        *(keep or ["id"]),
        rounded_probability(p).alias("delay_probability"),
        (p >= F.lit(threshold)).alias("is_delayed"),
        fl.risk_level(p).alias("risk_level"),
        fl.risk_message(p).alias("message"))


def delay_prior_sql(stage_sql: str) -> str:
    """Reference SQL (DuckDB) for ``delay_prior`` over ``stage_sql``."""
    return f"""
WITH stg AS ({stage_sql})
SELECT s.id, least(coalesce(c.delay_probability, 0.25)
         * (CASE WHEN s.flight_type = 'international' THEN 0.85 ELSE 1.0 END)
         * (CASE WHEN s.departure_hour BETWEEN 5 AND 7 THEN 0.6
                 WHEN s.departure_hour BETWEEN 8 AND 11 THEN 0.8
                 WHEN s.departure_hour BETWEEN 12 AND 15 THEN 1.2
                 WHEN s.departure_hour BETWEEN 16 AND 19 THEN 1.5 ELSE 1.1 END)
         * (CASE WHEN dayofweek(s.flight_date) IN (0, 6) THEN 0.9 ELSE 1.0 END), 0.8)
       AS prior_probability
FROM stg s LEFT JOIN carrier_profiles c ON c.airline_code = s.airline_code
"""


def prior_risk_bands_sql(stage_sql: str) -> str:
    return f"""
WITH p AS ({delay_prior_sql(stage_sql)})
SELECT id, round_even(prior_probability * 10000, 0) / 10000 AS delay_probability,
       prior_probability >= 0.3 AS is_delayed,
       CASE WHEN prior_probability < 0.3 THEN 'low' WHEN prior_probability < 0.6 THEN 'medium'
            ELSE 'high' END AS risk_level,
       CASE WHEN prior_probability < 0.3 THEN 'Flight is likely to be on time'
            WHEN prior_probability < 0.6 THEN 'Flight has moderate delay risk'
            ELSE 'Flight is likely to be delayed' END AS message
FROM p
"""


def prior_scored_sql(stage_sql: str) -> str:
    """Reference SQL (DuckDB): non-cancelled rows with label and prior score."""
    return f"""
WITH p AS ({delay_prior_sql(stage_sql)}), s AS ({stage_sql})
SELECT CASE WHEN coalesce(s.arrival_delay > 15, false) THEN 1.0 ELSE 0.0 END AS label,
       p.prior_probability AS score
FROM s JOIN p USING (id) WHERE s.flight_status <> 'cancelled'
"""
