"""Delay reports over the fact layer and the stored raw table.

Two families share their measures:

* warehouse reports (``total_flights`` counts every row, ratios rounded half
  away from zero from the exact value, NULL keys form a group);
* dashboard reports (``total_flights`` counts rows with a status, ratios
  rounded half to even on the double, NULL keys left out).

Every report is one ``groupBy().agg()``: Spark aggregates partially before
the shuffle, so a hot carrier or route costs one partial row per task, not a
skewed reducer.  Top-k reports end in ``orderBy().limit()``, which Spark plans
as a per-partition top-k (``TakeOrderedAndProject``) rather than a full sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.functions import flight as fl
from skylag.functions import ratios as rt
from skylag.operators.warehouse import FACT_CTE_SQL


# --------------------------------------------------------------------------
# Shared measures
# --------------------------------------------------------------------------

def _n() -> Column:
    return F.count(F.lit(1))


def _delayed() -> Column:
    return F.count_if(F.col("is_delayed"))


def _cancelled() -> Column:
    return F.count_if(F.col("flight_status") == "cancelled")


def _delay_sum() -> Column:
    return F.sum(F.col("arrival_delay").cast("long"))


def _warehouse_agg(df: DataFrame, keys: list[str], *, rate: str | None = "delay_rate_pct",
                   avg: str | None = "avg_delay_mins", total: str = "total_flights",
                   delayed: str = "delayed_flights",
                   extra: list[Column] | None = None) -> DataFrame:
    grouped = df.groupBy(*keys) if keys else df
    agg = grouped.agg(_n().alias(total), _delayed().alias(delayed),
                      _delay_sum().alias("_delay_sum"),
                      F.count("arrival_delay").alias("_delay_n"), *(extra or []))
    out = [F.col(k) for k in keys] + [F.col(total), F.col(delayed)]
    if avg:
        out.append(rt.exact_mean("_delay_sum", "_delay_n").alias(avg))
    if rate:
        out.append(rt.exact_percent(delayed, total).alias(rate))
    extra_names = [c for c in agg.columns if c not in set(keys) | {total, delayed,
                                                                     "_delay_sum", "_delay_n"}]
    return agg.select(*out, *[F.col(c) for c in extra_names])


def _dashboard_agg(df: DataFrame, keys: list[str], *, avg: str | None = "avg_delay",
                   round_avg: bool = True, drop_null_keys: bool = True) -> DataFrame:
    if drop_null_keys:
        df = df.where(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))
    agg = df.groupBy(*keys).agg(
        F.count("flight_status").alias("total_flights"), _delayed().alias("delayed_flights"),
        F.avg("arrival_delay").alias("_avg"))
    out = [F.col(k) for k in keys] + [F.col("total_flights"), F.col("delayed_flights")]
    if avg:
        out.append((rt.even_round("_avg") if round_avg else F.col("_avg")).alias(avg))
    out.append(rt.even_percent("delayed_flights", "total_flights").alias("delay_rate"))
    return agg.select(*out)


def _exact_sql(num: str, den: str, scale: int = 1) -> str:
    """DuckDB text of the exact half-away-from-zero two-place ratio."""
    a = f"(CAST({num} AS BIGINT) * {scale})"
    b = f"CAST({den} AS BIGINT)"
    return (f"CASE WHEN {b} > 0 THEN CAST(sign({a}) * ((200 * abs({a}) + {b}) // (2 * {b}))"
            f" / 100.0 AS DOUBLE) END")


def _even_sql(x: str) -> str:
    return f"(round_even(({x}) * 100, 0) / 100.0)"


def _even_rate_sql(part: str, whole: str) -> str:
    return f"CASE WHEN {whole} > 0 THEN {_even_sql(f'100.0 * {part} / {whole}')} END"


_N = "count(*)"
_D = "count(*) FILTER (WHERE is_delayed)"
_C = "count(*) FILTER (WHERE flight_status = 'cancelled')"
_AVG_EXACT = _exact_sql("sum(arrival_delay)", "count(arrival_delay)")
_RATE_EXACT = _exact_sql(_D, _N, 100)


# --------------------------------------------------------------------------
# Warehouse reports
# --------------------------------------------------------------------------

def flight_insights(fact: DataFrame) -> DataFrame:
    """One row: totals, delayed, cancelled, mean delay, delay percentage, date range."""
    agg = fact.agg(_n().alias("total_flights"), _delayed().alias("total_delayed"),
                   _cancelled().alias("total_cancelled"), _delay_sum().alias("s"),
                   F.count("arrival_delay").alias("c"),
                   F.min("flight_date").alias("data_from"), F.max("flight_date").alias("data_to"))
    return agg.select(
        "total_flights", "total_delayed", "total_cancelled",
        rt.exact_mean("s", "c").alias("avg_delay_mins"),
        rt.exact_percent("total_delayed", "total_flights").alias("overall_delay_percentage"),
        "data_from", "data_to")


FLIGHT_INSIGHTS_SQL = FACT_CTE_SQL + f"""
SELECT CAST({_N} AS BIGINT) AS total_flights, CAST({_D} AS BIGINT) AS total_delayed,
       CAST({_C} AS BIGINT) AS total_cancelled, {_AVG_EXACT} AS avg_delay_mins,
       {_RATE_EXACT} AS overall_delay_percentage,
       min(flight_date) AS data_from, max(flight_date) AS data_to
FROM fact
"""


def airline_summary(fact: DataFrame) -> DataFrame:
    """Delay and cancellation figures per carrier, carrier name and flight type."""
    keys = ["airline_code", "airline_name", "flight_type"]
    out = _warehouse_agg(fact, keys, rate="delay_percentage",
                         extra=[_cancelled().alias("cancelled_flights")])
    return out.select(*keys, "total_flights", "delayed_flights", "avg_delay_mins",
                      "delay_percentage", "cancelled_flights")


AIRLINE_SUMMARY_SQL = FACT_CTE_SQL + f"""
SELECT airline_code, airline_name, flight_type, CAST({_N} AS BIGINT) AS total_flights,
       CAST({_D} AS BIGINT) AS delayed_flights, {_AVG_EXACT} AS avg_delay_mins,
       {_RATE_EXACT} AS delay_percentage, CAST({_C} AS BIGINT) AS cancelled_flights
FROM fact GROUP BY airline_code, airline_name, flight_type
"""


def route_summary(fact: DataFrame) -> DataFrame:
    """Delay figures per route, origin, destination and flight type."""
    keys = ["route", "origin_airport", "destination_airport", "flight_type"]
    return _warehouse_agg(fact, keys, rate="delay_percentage")


ROUTE_SUMMARY_SQL = FACT_CTE_SQL + f"""
SELECT route, origin_airport, destination_airport, flight_type,
       CAST({_N} AS BIGINT) AS total_flights, CAST({_D} AS BIGINT) AS delayed_flights,
       {_AVG_EXACT} AS avg_delay_mins, {_RATE_EXACT} AS delay_percentage
FROM fact GROUP BY route, origin_airport, destination_airport, flight_type
"""


def time_summary(fact: DataFrame) -> DataFrame:
    """Flights, delayed flights and mean delay per time of day."""
    return _warehouse_agg(fact, ["time_of_day"], rate=None)


TIME_SUMMARY_SQL = FACT_CTE_SQL + f"""
SELECT time_of_day, CAST({_N} AS BIGINT) AS total_flights,
       CAST({_D} AS BIGINT) AS delayed_flights, {_AVG_EXACT} AS avg_delay_mins
FROM fact GROUP BY time_of_day
"""


def flight_stats(fact: DataFrame) -> DataFrame:
    """Headline statistics: flights, delayed, mean delay (0 when empty), date range."""
    agg = fact.agg(_n().alias("total_flights"), _delayed().alias("delayed_flights"),
                   _delay_sum().alias("s"), F.count("arrival_delay").alias("c"),
                   F.min("flight_date").alias("data_from"), F.max("flight_date").alias("data_to"))
    return agg.select("total_flights", "delayed_flights",
                      F.coalesce(rt.exact_mean("s", "c"), F.lit(0.0)).alias("avg_delay_mins"),
                      "data_from", "data_to")


FLIGHT_STATS_SQL = FACT_CTE_SQL + f"""
SELECT CAST({_N} AS BIGINT) AS total_flights, CAST({_D} AS BIGINT) AS delayed_flights,
       coalesce({_AVG_EXACT}, 0.0) AS avg_delay_mins,
       min(flight_date) AS data_from, max(flight_date) AS data_to
FROM fact
"""


def airline_performance(fact: DataFrame) -> DataFrame:
    """Carriers ranked by delay rate, with volume and mean delay (NULL carrier a group)."""
    out = _warehouse_agg(fact, ["airline_code"])
    return out.orderBy(F.col("delay_rate_pct").desc_nulls_last(),
                       F.col("airline_code").asc_nulls_first())


def airline_totals(fact: DataFrame, *keys: str) -> DataFrame:
    """Sums per carrier (and further keys) that add up to the carrier report."""
    return fact.groupBy(*keys, "airline_code").agg(
        F.count(F.lit(1)).alias("total_flights"),
        F.count_if(F.col("is_delayed")).alias("delayed_flights"),
        F.sum(F.col("arrival_delay").cast("long")).alias("delay_sum"),
        F.count("arrival_delay").alias("delay_n"))


def finish_airline_report(totals: DataFrame) -> DataFrame:
    """Ratios and order of the carrier report from its running sums."""
    return totals.select(
        "airline_code", "total_flights", "delayed_flights",
        rt.exact_mean("delay_sum", "delay_n").alias("avg_delay_mins"),
        rt.exact_percent("delayed_flights", "total_flights").alias("delay_rate_pct"),
    ).orderBy(F.col("delay_rate_pct").desc_nulls_last(), F.col("airline_code").asc_nulls_first())


AIRLINE_PERFORMANCE_SQL = FACT_CTE_SQL + f"""
SELECT airline_code, CAST({_N} AS BIGINT) AS total_flights,
       CAST({_D} AS BIGINT) AS delayed_flights, {_AVG_EXACT} AS avg_delay_mins,
       {_RATE_EXACT} AS delay_rate_pct
FROM fact GROUP BY airline_code
ORDER BY delay_rate_pct DESC NULLS LAST, airline_code ASC NULLS FIRST
"""


def overview_kpis(fact: DataFrame) -> DataFrame:
    """One-row dashboard figures."""
    agg = fact.agg(_n().alias("total_flights"), _delayed().alias("delayed_flights"),
                   _cancelled().alias("cancelled_flights"), _delay_sum().alias("s"),
                   F.count("arrival_delay").alias("c"),
                   F.count_if(F.col("flight_type") == "domestic").alias("domestic_flights"),
                   F.count_if(F.col("flight_type") == "international")
                   .alias("international_flights"))
    return agg.select("total_flights", "delayed_flights", "cancelled_flights",
                      rt.exact_mean("s", "c").alias("avg_delay_mins"),
                      rt.exact_percent("delayed_flights", "total_flights").alias("delay_rate"),
                      "domestic_flights", "international_flights")


OVERVIEW_KPIS_SQL = FACT_CTE_SQL + f"""
SELECT CAST({_N} AS BIGINT) AS total_flights, CAST({_D} AS BIGINT) AS delayed_flights,
       CAST({_C} AS BIGINT) AS cancelled_flights, {_AVG_EXACT} AS avg_delay_mins,
       {_RATE_EXACT} AS delay_rate,
       CAST(count(*) FILTER (WHERE flight_type = 'domestic') AS BIGINT) AS domestic_flights,
       CAST(count(*) FILTER (WHERE flight_type = 'international') AS BIGINT) AS international_flights
FROM fact
"""


def delay_category_counts(fact: DataFrame) -> DataFrame:
    """Flights per delay category, most frequent first."""
    return (fact.where(F.col("delay_category").isNotNull())
            .groupBy(F.col("delay_category").alias("category")).agg(_n().alias("count"))
            .orderBy(F.col("count").desc(), F.col("category").asc()))


DELAY_CATEGORY_COUNTS_SQL = FACT_CTE_SQL + """
SELECT delay_category AS category, CAST(count(*) AS BIGINT) AS count
FROM fact WHERE delay_category IS NOT NULL GROUP BY delay_category
ORDER BY count DESC, category ASC
"""


def status_counts(fact: DataFrame) -> DataFrame:
    """Flights per (staged) status, most frequent first, NULL status excluded."""
    return (fact.where(F.col("flight_status").isNotNull())
            .groupBy(F.col("flight_status").alias("status")).agg(_n().alias("count"))
            .orderBy(F.col("count").desc(), F.col("status").asc()))


STATUS_COUNTS_SQL = FACT_CTE_SQL + """
SELECT flight_status AS status, CAST(count(*) AS BIGINT) AS count
FROM fact WHERE flight_status IS NOT NULL GROUP BY flight_status
ORDER BY count DESC, status ASC
"""


def airport_performance(fact: DataFrame) -> DataFrame:
    """Delay figures per airport, once as origin and once as destination.

    Both roles come from one scan: each row is exploded into its two
    (role, airport) pairs before the partial aggregate, so the fact table is
    read once rather than twice.
    """
    roles = F.explode(F.array(
        F.struct(F.lit("origin").alias("role"), F.col("origin_airport").alias("airport")),
        F.struct(F.lit("destination").alias("role"),
                 F.col("destination_airport").alias("airport"))))
    pairs = fact.select(roles.alias("r"), "is_delayed", "arrival_delay").select(
        "r.role", "r.airport", "is_delayed", "arrival_delay")
    return _warehouse_agg(pairs, ["role", "airport"])


AIRPORT_PERFORMANCE_SQL = FACT_CTE_SQL + f"""
, pairs AS (
  SELECT 'origin' AS role, origin_airport AS airport, is_delayed, arrival_delay FROM fact
  UNION ALL
  SELECT 'destination', destination_airport, is_delayed, arrival_delay FROM fact)
SELECT role, airport, CAST({_N} AS BIGINT) AS total_flights,
       CAST({_D} AS BIGINT) AS delayed_flights, {_AVG_EXACT} AS avg_delay_mins,
       {_RATE_EXACT} AS delay_rate_pct
FROM pairs GROUP BY role, airport
"""


# --------------------------------------------------------------------------
# Dashboard reports
# --------------------------------------------------------------------------

_N_STATUS = "count(flight_status)"
_AVG_EVEN = _even_sql("avg(arrival_delay)")
_RATE_EVEN = _even_rate_sql(_D, _N_STATUS)


def airline_type_stats(fact: DataFrame) -> DataFrame:
    """Per carrier and flight type, highest delay rate first."""
    return (_dashboard_agg(fact, ["airline_code", "flight_type"])
            .orderBy(F.col("delay_rate").desc_nulls_last(), "airline_code", "flight_type"))


AIRLINE_TYPE_STATS_SQL = FACT_CTE_SQL + f"""
SELECT airline_code, flight_type, CAST({_N_STATUS} AS BIGINT) AS total_flights,
       CAST({_D} AS BIGINT) AS delayed_flights, {_AVG_EVEN} AS avg_delay,
       {_RATE_EVEN} AS delay_rate
FROM fact WHERE airline_code IS NOT NULL AND flight_type IS NOT NULL
GROUP BY airline_code, flight_type
ORDER BY delay_rate DESC NULLS LAST, airline_code, flight_type
"""


def route_type_stats(fact: DataFrame) -> DataFrame:
    """Per route and flight type with a marker size of at least one, highest mean first."""
    out = _dashboard_agg(fact, ["route", "flight_type"])
    return (out.withColumn("avg_delay_size", F.greatest(F.col("avg_delay"), F.lit(1.0)))
            .orderBy(F.col("avg_delay").desc_nulls_last(), "route", "flight_type"))


ROUTE_TYPE_STATS_SQL = FACT_CTE_SQL + f"""
SELECT route, flight_type, CAST({_N_STATUS} AS BIGINT) AS total_flights,
       CAST({_D} AS BIGINT) AS delayed_flights, {_AVG_EVEN} AS avg_delay,
       {_RATE_EVEN} AS delay_rate, greatest({_AVG_EVEN}, 1.0) AS avg_delay_size
FROM fact WHERE route IS NOT NULL AND flight_type IS NOT NULL
GROUP BY route, flight_type
ORDER BY avg_delay DESC NULLS LAST, route, flight_type
"""


def daily_delay_rate(fact: DataFrame) -> DataFrame:
    """Delay rate per flight date, in date order."""
    return (_dashboard_agg(fact, ["flight_date"], avg=None).orderBy("flight_date"))


DAILY_DELAY_RATE_SQL = FACT_CTE_SQL + f"""
SELECT flight_date, CAST({_N_STATUS} AS BIGINT) AS total_flights,
       CAST({_D} AS BIGINT) AS delayed_flights, {_RATE_EVEN} AS delay_rate
FROM fact WHERE flight_date IS NOT NULL GROUP BY flight_date ORDER BY flight_date
"""


def time_of_day_delay_rate(fact: DataFrame) -> DataFrame:
    """Delay rate per time of day, ordered morning, afternoon, evening, night."""
    order = F.array_position(F.array(*[F.lit(t) for t in fl.TIMES_OF_DAY]), F.col("time_of_day"))
    return (_dashboard_agg(fact, ["time_of_day"], avg=None)
            .orderBy(order.asc(), F.col("time_of_day")))


TIME_OF_DAY_DELAY_RATE_SQL = FACT_CTE_SQL + f"""
SELECT time_of_day, CAST({_N_STATUS} AS BIGINT) AS total_flights,
       CAST({_D} AS BIGINT) AS delayed_flights, {_RATE_EVEN} AS delay_rate
FROM fact WHERE time_of_day IS NOT NULL GROUP BY time_of_day
ORDER BY list_position(['morning', 'afternoon', 'evening', 'night'], time_of_day), time_of_day
"""


def weekday_delay_rate(fact: DataFrame) -> DataFrame:
    """Delay rate per day of week with day names, Sunday being day 0."""
    names = F.array(*[F.lit(n) for n in fl.DAY_NAMES])
    out = _dashboard_agg(fact, ["day_of_week"], avg=None)
    return (out.select("day_of_week", F.get(names, F.col("day_of_week")).alias("day_name"),
                       "total_flights", "delayed_flights", "delay_rate")
            .orderBy("day_of_week"))


WEEKDAY_DELAY_RATE_SQL = FACT_CTE_SQL + f"""
SELECT day_of_week,
       (['Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday'])
         [day_of_week + 1] AS day_name,
       CAST({_N_STATUS} AS BIGINT) AS total_flights,
       CAST({_D} AS BIGINT) AS delayed_flights, {_RATE_EVEN} AS delay_rate
FROM fact WHERE day_of_week IS NOT NULL GROUP BY day_of_week ORDER BY day_of_week
"""


def season_delay_rate(fact: DataFrame) -> DataFrame:
    """Delay figures for monsoon and non-monsoon months (mean delay unrounded)."""
    out = _dashboard_agg(fact, ["is_monsoon_season"], round_avg=False)
    season = F.when(F.col("is_monsoon_season"), "Monsoon").otherwise("Non-Monsoon")
    return (out.select("is_monsoon_season", season.alias("season"), "total_flights",
                       "delayed_flights", "avg_delay", "delay_rate")
            .orderBy("is_monsoon_season"))


SEASON_DELAY_RATE_SQL = FACT_CTE_SQL + f"""
SELECT is_monsoon_season,
       CASE WHEN is_monsoon_season THEN 'Monsoon' ELSE 'Non-Monsoon' END AS season,
       CAST({_N_STATUS} AS BIGINT) AS total_flights, CAST({_D} AS BIGINT) AS delayed_flights,
       avg(arrival_delay) AS avg_delay, {_RATE_EVEN} AS delay_rate
FROM fact WHERE is_monsoon_season IS NOT NULL GROUP BY is_monsoon_season
ORDER BY is_monsoon_season
"""


# --------------------------------------------------------------------------
# Reports on the stored raw table, as stored
# --------------------------------------------------------------------------

def raw_totals(raw: DataFrame) -> DataFrame:
    """Stored row count and rows that left more than 15 minutes late."""
    return raw.agg(_n().alias("total_rows"),
                   F.count_if(F.col("departure_delay") > 15).alias("delayed_departures"))


RAW_TOTALS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE departure_delay > 15) AS BIGINT) AS delayed_departures
FROM raw_flights
"""


def raw_type_counts(raw: DataFrame) -> DataFrame:
    """Stored rows per flight type exactly as stored (NULL a group)."""
    return raw.groupBy("flight_type").agg(_n().alias("count"))


RAW_TYPE_COUNTS_SQL = """
SELECT flight_type, CAST(count(*) AS BIGINT) AS count FROM raw_flights GROUP BY flight_type
"""


def raw_status_counts(raw: DataFrame) -> DataFrame:
    """Stored rows per status exactly as stored, most frequent first, NULL last on ties."""
    return (raw.groupBy("flight_status").agg(_n().alias("count"))
            .orderBy(F.col("count").desc(), F.col("flight_status").asc_nulls_last()))


RAW_STATUS_COUNTS_SQL = """
SELECT flight_status, CAST(count(*) AS BIGINT) AS count FROM raw_flights
GROUP BY flight_status ORDER BY count DESC, flight_status ASC NULLS LAST
"""


def approx_unique_flights(raw: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct flight numbers per date (HyperLogLog++, mergeable partials)."""
    return (raw.groupBy("flight_date")
            .agg(F.approx_count_distinct("flight_number", relative_error)
                 .cast("long").alias("approx_flights")))


def top_airline_names(raw: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent stored airline names."""
    return (raw.groupBy("airline_name").agg(_n().alias("count"))
            .orderBy(F.col("count").desc(), F.col("airline_name").asc_nulls_last())
            .limit(k))


def top_airline_names_sql(k: int = 5) -> str:
    return f"""
SELECT airline_name, CAST(count(*) AS BIGINT) AS count FROM raw_flights
GROUP BY airline_name ORDER BY count DESC, airline_name ASC NULLS LAST LIMIT {int(k)}
"""


TOP_AIRLINE_NAMES_SQL = top_airline_names_sql()


def sample_flights(raw: DataFrame, k: int = 5) -> DataFrame:
    """The k stored rows with the lowest id: a repeatable sample for eyeballing a load."""
    return (raw.select("id", "flight_number", "airline_name", "origin_airport",
                       "destination_airport", "flight_type", "flight_status")
            .orderBy("id").limit(k))


SAMPLE_FLIGHTS_SQL = """
SELECT id, flight_number, airline_name, origin_airport, destination_airport, flight_type,
       flight_status FROM raw_flights ORDER BY id LIMIT 5
"""


# --------------------------------------------------------------------------
# Listings and top-k over the fact layer
# --------------------------------------------------------------------------

LISTING_COLUMNS = ["flight_number", "flight_date", "airline_code", "origin_airport",
                   "destination_airport", "flight_type", "flight_status", "arrival_delay",
                   "is_delayed", "delay_category", "time_of_day"]


def filter_flights(fact: DataFrame, flight_type: str | None = None,
                   is_delayed: bool | None = None) -> DataFrame:
    """Eleven-column listing with optional equality filters.

    Filter values become literals in column expressions, never query text.
    An empty ``flight_type`` means no filter; ``is_delayed=False`` filters.
    """
    out = fact
    if flight_type:
        out = out.where(F.col("flight_type") == F.lit(flight_type))
    if is_delayed is not None:
        out = out.where(F.col("is_delayed") == F.lit(bool(is_delayed)))
    return out.select(*LISTING_COLUMNS)


FILTER_FLIGHTS_SQL = FACT_CTE_SQL + f"SELECT {', '.join(LISTING_COLUMNS)} FROM fact"


def recent_flights(fact: DataFrame, limit: int = 50, flight_type: str | None = None,
                   is_delayed: bool | None = None) -> DataFrame:
    """The newest listed flights, ties broken by number, carrier and airports.

    The remaining listed columns break any further tie, so the rows kept at
    the limit never depend on partitioning.
    """
    return (filter_flights(fact, flight_type, is_delayed)
            .orderBy(F.col("flight_date").desc_nulls_last(),
                     *[F.col(c).asc_nulls_first() for c in RECENT_TIEBREAK])
            .limit(limit))


RECENT_TIEBREAK = ["flight_number", "airline_code", "origin_airport", "destination_airport",
                   "flight_type", "flight_status", "arrival_delay", "is_delayed",
                   "delay_category", "time_of_day"]


RECENT_FLIGHTS_SQL = FACT_CTE_SQL + f"""
SELECT {', '.join(LISTING_COLUMNS)} FROM fact
ORDER BY flight_date DESC NULLS LAST, flight_number ASC NULLS FIRST,
         airline_code ASC NULLS FIRST, origin_airport ASC NULLS FIRST,
         destination_airport ASC NULLS FIRST, flight_type ASC NULLS FIRST,
         flight_status ASC NULLS FIRST, arrival_delay ASC NULLS FIRST,
         is_delayed ASC NULLS FIRST, delay_category ASC NULLS FIRST, time_of_day ASC NULLS FIRST
LIMIT 50
"""


def most_delayed_routes(fact: DataFrame, limit: int = 20) -> DataFrame:
    """Origin-destination pairs with the highest delay rate; no minimum volume."""
    out = _warehouse_agg(fact, ["origin_airport", "destination_airport"])
    return (out.select("origin_airport", "destination_airport",
                       F.concat("origin_airport", F.lit("-"), "destination_airport").alias("route"),
                       "total_flights", "delayed_flights", "avg_delay_mins", "delay_rate_pct")
            .orderBy(F.col("delay_rate_pct").desc_nulls_last(),
                     F.col("origin_airport").asc_nulls_first(),
                     F.col("destination_airport").asc_nulls_first())
            .limit(limit))


MOST_DELAYED_ROUTES_SQL = FACT_CTE_SQL + f"""
SELECT origin_airport, destination_airport, origin_airport || '-' || destination_airport AS route,
       CAST({_N} AS BIGINT) AS total_flights, CAST({_D} AS BIGINT) AS delayed_flights,
       {_AVG_EXACT} AS avg_delay_mins, {_RATE_EXACT} AS delay_rate_pct
FROM fact GROUP BY origin_airport, destination_airport
ORDER BY delay_rate_pct DESC NULLS LAST, origin_airport ASC NULLS FIRST,
         destination_airport ASC NULLS FIRST
LIMIT 20
"""


def top_airlines_by_rate(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k carrier and flight-type groups with the highest delay rate."""
    return (_dashboard_agg(fact, ["airline_code", "flight_type"])
            .orderBy(F.col("delay_rate").desc_nulls_last(), "airline_code", "flight_type")
            .limit(k))


TOP_AIRLINES_BY_RATE_SQL = AIRLINE_TYPE_STATS_SQL + "LIMIT 10\n"


def top_airlines_by_avg_delay(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k carrier and flight-type groups with the highest mean arrival delay."""
    return (_dashboard_agg(fact, ["airline_code", "flight_type"])
            .orderBy(F.col("avg_delay").desc_nulls_last(), "airline_code", "flight_type")
            .limit(k))


TOP_AIRLINES_BY_AVG_DELAY_SQL = FACT_CTE_SQL + f"""
SELECT airline_code, flight_type, CAST({_N_STATUS} AS BIGINT) AS total_flights,
       CAST({_D} AS BIGINT) AS delayed_flights, {_AVG_EVEN} AS avg_delay,
       {_RATE_EVEN} AS delay_rate
FROM fact WHERE airline_code IS NOT NULL AND flight_type IS NOT NULL
GROUP BY airline_code, flight_type
ORDER BY avg_delay DESC NULLS LAST, airline_code, flight_type
LIMIT 10
"""


def top_routes_by_avg_delay(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k route and flight-type groups with the highest mean arrival delay."""
    return route_type_stats(fact).limit(k)


TOP_ROUTES_BY_AVG_DELAY_SQL = ROUTE_TYPE_STATS_SQL + "LIMIT 10\n"


def delay_reason_summary(fact: DataFrame) -> DataFrame:
    """Flights, delayed flights, mean delay and delay rate per reported delay reason.

    Shows which causes go with the longest delays; most frequent reason first.
    """
    out = _warehouse_agg(fact, ["delay_reason"])
    return out.orderBy(F.col("total_flights").desc(), F.col("delay_reason").asc_nulls_first())


DELAY_REASON_SUMMARY_SQL = FACT_CTE_SQL + f"""
SELECT delay_reason, CAST({_N} AS BIGINT) AS total_flights,
       CAST({_D} AS BIGINT) AS delayed_flights, {_AVG_EXACT} AS avg_delay_mins,
       {_RATE_EXACT} AS delay_rate_pct
FROM fact GROUP BY delay_reason ORDER BY total_flights DESC, delay_reason ASC NULLS FIRST
"""


def airport_daily_delay_rate(fact: DataFrame) -> DataFrame:
    """Departures, delayed departures and delay rate per origin airport and flight date.

    Tracks each airport's punctuality over time; ordered by airport, then date.
    """
    out = _warehouse_agg(fact.withColumnRenamed("origin_airport", "airport"),
                         ["airport", "flight_date"], avg=None)
    return out.orderBy(F.col("airport").asc_nulls_first(), "flight_date")


AIRPORT_DAILY_DELAY_RATE_SQL = FACT_CTE_SQL + f"""
SELECT origin_airport AS airport, flight_date, CAST({_N} AS BIGINT) AS total_flights,
       CAST({_D} AS BIGINT) AS delayed_flights, {_RATE_EXACT} AS delay_rate_pct
FROM fact GROUP BY origin_airport, flight_date
ORDER BY airport ASC NULLS FIRST, flight_date
"""
