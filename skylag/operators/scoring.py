"""Encoding of scoring requests into model inputs, and risk responses.

Vocabularies are small and fixed per model; after proving their size they are
inlined as map literals, so encoding is a projection with no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag import schemas
from skylag.functions import flight as fl
from skylag.functions.flight import rounded_probability
from skylag.functions import text as tx
from skylag.operators.joins import DEFAULT_INLINE_ROWS, bounded_count, collect_bounded, lookup_join

# Code given to a value missing from the fixed serving vocabulary.
UNSEEN_CODE = 99

# Model input -> column of the fixed serving vocabulary that codes it.
SERVING_VOCABULARY_COLUMNS = {
    "airline_encoded": "airline",
    "origin_encoded": "airport",
    "destination_encoded": "airport",
    "route_encoded": "route",
}


def vocabulary_maps(vocabulary: DataFrame,
                    max_rows: int = DEFAULT_INLINE_ROWS) -> dict[str, Column]:
    """``{column: map literal value -> code}`` after proving the vocabulary is small."""
    rows = collect_bounded(vocabulary.select("column", "value", "code"), max_rows, "vocabulary")
    by_column: dict[str, dict[str, int]] = {}
    for r in rows:
        by_column.setdefault(r["column"], {})[r["value"]] = int(r["code"])
    return {col: F.create_map(*[x for k, c in sorted(m.items()) for x in (F.lit(k), F.lit(c))])
            for col, m in by_column.items()}


def _lookup(maps: dict[str, Column], column: str, key: Column, unseen: int | Column) -> Column:
    unseen_col = unseen if isinstance(unseen, Column) else F.lit(unseen)
    m = maps.get(column)
    if m is None:
        return unseen_col.cast("int")
    return F.coalesce(F.try_element_at(m, key), unseen_col).cast("int")


def encode_requests(requests: DataFrame, maps: dict[str, Column],
                    unseen: int | dict[str, int] = UNSEEN_CODE,
                    columns: dict[str, str] | None = None,
                    keep: list[str] | None = None) -> DataFrame:
    """The eleven model inputs of typed, valid requests.

    ``columns`` names the vocabulary column coding each categorical input
    (the fixed serving vocabulary by default).  ``unseen`` is the code of a
    value missing from its vocabulary: one number, or one per vocabulary
    column.
    """
    vocab = columns or SERVING_VOCABULARY_COLUMNS

    def code(output: str, key: Column) -> Column:
        column = vocab[output]
        missing = unseen.get(column, 0) if isinstance(unseen, dict) else unseen
        return _lookup(maps, column, key, missing)

    route = tx.route_key("origin_airport", "destination_airport")
    encoded = {
        "airline_encoded": code("airline_encoded", F.col("airline_code")),
        "origin_encoded": code("origin_encoded", F.col("origin_airport")),
        "destination_encoded": code("destination_encoded", F.col("destination_airport")),
        "route_encoded": code("route_encoded", route),
        "is_international": (F.coalesce(F.col("flight_type") == "international",
                                        F.lit(False))).cast("int"),
        "departure_hour": F.col("departure_hour").cast("int"),
        "day_of_week": F.col("day_of_week").cast("int"),
        "is_weekend": fl.flag("is_weekend"),
        "is_monsoon_season": fl.flag("is_monsoon_season"),
        "avg_route_delay": F.col("avg_route_delay").cast("double"),
        "avg_carrier_delay": F.col("avg_carrier_delay").cast("double"),
    }
    cols = keep if keep is not None else ["request_id"]
    return requests.select(*cols, *[encoded[c].alias(c) for c in schemas.MODEL_FEATURES])


def encode_requests_by_join(requests: DataFrame, vocabulary: DataFrame,
                            unseen: int | dict[str, int] = UNSEEN_CODE,
                            columns: dict[str, str] | None = None,
                            keep: list[str] | None = None) -> DataFrame:
    """As ``encode_requests``, for vocabularies too large to inline: one lookup join each.

    Each join broadcasts its vocabulary slice only when the slice is provably
    small; otherwise it is a shuffle join.
    """
    vocab = columns or SERVING_VOCABULARY_COLUMNS
    cols = keep if keep is not None else ["request_id"]
    keyed = requests.withColumn("_route", tx.route_key("origin_airport", "destination_airport"))
    sources = {"airline_encoded": "airline_code", "origin_encoded": "origin_airport",
               "destination_encoded": "destination_airport", "route_encoded": "_route"}
    for output, source in sources.items():
        column = vocab[output]
        missing = unseen.get(column, 0) if isinstance(unseen, dict) else unseen
        lookup = (vocabulary.where(F.col("column") == column)
                  .groupBy(F.col("value").alias(source)).agg(F.min("code").alias(output)))
        keyed = lookup_join(keyed, lookup, source, "left").withColumn(
            output, F.coalesce(F.col(output), F.lit(missing)).cast("int"))
    return _finish_encoding(keyed, cols)


def _finish_encoding(keyed: DataFrame, keep: list[str]) -> DataFrame:
    others = {
        "is_international": (F.coalesce(F.col("flight_type") == "international",
                                        F.lit(False))).cast("int"),
        "departure_hour": F.col("departure_hour").cast("int"),
        "day_of_week": F.col("day_of_week").cast("int"),
        "is_weekend": fl.flag("is_weekend"),
        "is_monsoon_season": fl.flag("is_monsoon_season"),
        "avg_route_delay": F.col("avg_route_delay").cast("double"),
        "avg_carrier_delay": F.col("avg_carrier_delay").cast("double"),
    }
    return keyed.select(*keep, *[others.get(c, F.col(c)).alias(c)
                                 for c in schemas.MODEL_FEATURES])


def encode_with_vocabulary(requests: DataFrame, vocabulary: DataFrame,
                           unseen: int | dict[str, int] = UNSEEN_CODE,
                           columns: dict[str, str] | None = None,
                           keep: list[str] | None = None,
                           max_inline_rows: int = DEFAULT_INLINE_ROWS) -> DataFrame:
    """Encode with map literals when the vocabulary is provably small, else with joins."""
    if bounded_count(vocabulary, max_inline_rows) <= max_inline_rows:
        maps = vocabulary_maps(vocabulary, max_inline_rows)
        return encode_requests(requests, maps, unseen, columns, keep)
    return encode_requests_by_join(requests, vocabulary, unseen, columns, keep)


def responses(scored: DataFrame, probability: str = "probability",
              threshold: float = 0.3) -> DataFrame:
    """Flight label, rounded probability, delay flag and risk band per request."""
    p = F.col(probability)
    flight = F.concat(F.col("airline_code"), F.lit(" "), F.col("origin_airport"), F.lit("-"),
                      F.col("destination_airport"))
    return scored.select(
        "request_id", flight.alias("flight"), rounded_probability(p).alias("delay_probability"),
        (p >= F.lit(threshold)).alias("is_delayed"), fl.risk_level(p).alias("risk_level"),
        fl.risk_message(p).alias("message"))


def encode_requests_sql(valid_sql: str) -> str:
    """Reference SQL (DuckDB) for ``encode_requests`` with the vocabulary view."""
    def code(column: str, key: str) -> str:
        return (f"coalesce((SELECT min(v.code) FROM vocabulary v WHERE v.\"column\" = '{column}'"
                f" AND v.value = {key}), 99)")
    return f"""
WITH r AS ({valid_sql})
SELECT request_id,
       CAST({code('airline', 'r.airline_code')} AS INTEGER) AS airline_encoded,
       CAST({code('airport', 'r.origin_airport')} AS INTEGER) AS origin_encoded,
       CAST({code('airport', 'r.destination_airport')} AS INTEGER) AS destination_encoded,
       CAST({code('route', "r.origin_airport || '-' || r.destination_airport")} AS INTEGER)
         AS route_encoded,
       CASE WHEN r.flight_type = 'international' THEN 1 ELSE 0 END AS is_international,
       departure_hour, day_of_week, CAST(is_weekend AS INTEGER) AS is_weekend,
       CAST(is_monsoon_season AS INTEGER) AS is_monsoon_season, avg_route_delay,
       avg_carrier_delay
FROM r
"""
