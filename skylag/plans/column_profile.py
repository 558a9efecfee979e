"""What every stored column holds on each flight date, and which values are new.

How often each value occurs is stored per date.  An update counts only dates that
changed since the last one; the profile adds up these counts and never reads
the flights again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylag import schemas
from skylag.plans.dated import PARTITION_COLUMN, DerivedTable
from skylag.plans.storage import RawFlightStore

PROFILED = [c for c in schemas.RAW_FLIGHTS.fieldNames() if c not in ("id", PARTITION_COLUMN)]


def value_counts(flights: DataFrame) -> DataFrame:
    """``n`` rows per flight date, column and value; values as text, NULL being one."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                                for c in PROFILED])).alias("cell")
    return (flights.select(PARTITION_COLUMN, cells).groupBy(PARTITION_COLUMN, "cell.column", "cell.value")
            .agg(F.count("*").alias("n")))


def column_profile(counts: DataFrame) -> DataFrame:
    """Rows, NULLs, different values and values that no earlier date holds, per flight date and column."""
    known = F.col("value").isNotNull()
    by_date = counts.groupBy(PARTITION_COLUMN, "column").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(known, 0).otherwise(F.col("n"))).alias("nulls"),
        F.count("value").alias("distinct_values"))
    first_seen = (counts.where(known).groupBy("column", "value").agg(F.min(PARTITION_COLUMN).alias(PARTITION_COLUMN))
                  .groupBy(PARTITION_COLUMN, "column").agg(F.count("*").alias("new_values")))
    return by_date.join(first_seen, [PARTITION_COLUMN, "column"], "left").fillna(0, "new_values")


class ValueCounts(DerivedTable):
    """Value counts of a flight store under ``root``."""

    name = "value_counts"
    schema = T.StructType([schemas.RAW_FLIGHTS[PARTITION_COLUMN], T.StructField("column", T.StringType()),
                           T.StructField("value", T.StringType()), T.StructField("n", T.LongType())])

    def update(self, store: RawFlightStore) -> list[dt.date]:
        """Count the dates that changed since the last update; returns them."""
        return self.refresh(store.contents(), lambda days: value_counts(store.read(days)))


# Reference SQL (DuckDB): the profile of every stored column per flight date.
COLUMN_PROFILE_SQL = "WITH cells AS (" + " UNION ALL ".join(
    f"SELECT flight_date, '{c}' AS col, CAST({c} AS VARCHAR) AS value FROM raw_flights" for c in PROFILED) + """),
seen AS (SELECT col, value, min(flight_date) AS flight_date FROM cells WHERE value IS NOT NULL GROUP BY col, value)
SELECT flight_date, col AS "column", count(*) AS row_count, count(*) - count(value) AS nulls,
       count(DISTINCT value) AS distinct_values,
       (SELECT count(*) FROM seen s WHERE s.col = c.col AND s.flight_date = c.flight_date) AS new_values
FROM cells c GROUP BY flight_date, col
"""
