"""Compare what the feed, the stored flights and the outcome reports know of each flight."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.functions.text import trim_spaces
from skylag.operators.ingest import KEY


def reconcile_sources(sightings: DataFrame, stored: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row per flight found in at least one source, with what each source holds of it.

    Flight numbers are compared after cleaning, so case and outer spaces never
    split a flight.  Each source is first summed up per flight and the sums are
    added, so no source is joined and a flight with very many rows costs one row
    per task.  Stored rows without a number are left out.
    """
    clean = F.upper(trim_spaces("flight_number"))

    def counted(rows: DataFrame, **counts: Column) -> DataFrame:
        columns = [counts.get(c, F.lit(0)).cast("long").alias(c)
                   for c in ("sightings", "stored_rows", "unclean_rows", "reports")]
        return rows.select(clean.alias("flight_number"), "flight_date", *columns)

    one = F.lit(1)
    sources = [
        counted(sightings, sightings=one),
        counted(stored.where("flight_number IS NOT NULL"), stored_rows=one,
                unclean_rows=(F.col("flight_number") != clean).cast("int")),
        counted(outcomes.distinct(), reports=one)]
    return reduce(DataFrame.unionByName, sources).groupBy(*KEY).agg(
        (F.sum("sightings") > 0).alias("sighted"), *[F.sum(c).alias(c) for c in ("stored_rows", "unclean_rows", "reports")])


def reconcile_sources_sql(first_sql: str) -> str:
    """Reference SQL (DuckDB) over ``first_sql``, the first sightings."""
    return f"""
WITH f AS (SELECT DISTINCT upper(trim(flight_number)) AS flight_number, flight_date FROM ({first_sql})),
r AS (SELECT upper(trim(flight_number)) AS flight_number, flight_date, count(*) AS stored_rows,
             count(*) FILTER (WHERE flight_number <> upper(trim(flight_number))) AS unclean_rows
      FROM raw_flights WHERE flight_number IS NOT NULL GROUP BY ALL),
o AS (SELECT upper(trim(flight_number)) AS flight_number, flight_date, count(*) AS reports
      FROM (SELECT DISTINCT * FROM outcomes) GROUP BY ALL),
k AS (SELECT flight_number, flight_date FROM f UNION SELECT flight_number, flight_date FROM r
      UNION SELECT flight_number, flight_date FROM o)
SELECT k.flight_number, k.flight_date, f.flight_number IS NOT NULL AS sighted, coalesce(stored_rows, 0) AS stored_rows,
       coalesce(unclean_rows, 0) AS unclean_rows, coalesce(reports, 0) AS reports
FROM k LEFT JOIN f USING (flight_number, flight_date) LEFT JOIN r USING (flight_number, flight_date)
LEFT JOIN o USING (flight_number, flight_date)
"""
