"""Fact table laid out so that filters on several columns leave most files unread.

The values of each column are cut into ranges that hold about equally many rows.
Rows of the same ranges in all columns form a cell, numbered along a space-filling
curve (the bits of all ranges interleaved), and every file holds one cell.  So a
file's smallest and largest values are close together in every column at once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylag.session import claim_output

#: Filter columns with many values, and those with few, which take one bit each.
WIDE, NARROW = ["airline_code", "origin_airport", "destination_airport"], ["flight_type", "is_delayed"]
#: Rows of a cell that large tables aim at.
CELL_ROWS = 1_000_000


def _long(rows: DataFrame, *keep: str) -> DataFrame:
    """One row per filter column and its value as text."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                      for c in WIDE + NARROW])
    return rows.select(*keep, F.inline(pairs))


def _range_starts(fact: DataFrame) -> dict[str, list[str]]:
    """First value of every range but the lowest, by column; their number grows with the table."""
    counts = _long(fact).groupBy("column", "value").count().persist()
    total = counts.where(F.col("column") == NARROW[0]).agg(F.sum("count")).first()[0] or 0
    cells = max(total / CELL_ROWS, 1) / 2 ** (len(WIDE) + len(NARROW))
    bits = 1 + max(0, math.ceil(math.log2(cells) / len(WIDE)))
    # One row per distinct value; a value belongs to the range that holds its middle row.
    before = Window.partitionBy("column").orderBy(F.col("value").asc_nulls_first())
    middle = F.sum("count").over(before.rowsBetween(Window.unboundedPreceding, 0)) - F.col("count") / 2
    ranges = F.when(F.col("column").isin(NARROW), 2).otherwise(1 << bits)
    starts = (counts.select("column", "value", F.floor(middle / max(total, 1) * ranges).alias("range"))
              .groupBy("column", "range").agg(F.min("value").alias("start")).where("start is not null")
              .orderBy("column", "range").collect())
    counts.unpersist()
    found: dict[str, list[str]] = {c: [] for c in WIDE + NARROW}
    for row in starts:
        found[row["column"]].append(row["start"])
    return {c: values[1:] for c, values in found.items()}


def _cell(starts: dict[str, list[str]]) -> Column:
    """Number of a row's cell: the bits of its ranges, interleaved from the highest on."""
    places = {c: sum([(F.coalesce(F.col(c).cast("string") >= F.lit(v), F.lit(False))).cast("int") for v in values],
                     F.lit(0)) for c, values in starts.items()}
    depth = {c: len(values).bit_length() for c, values in starts.items()}
    cell = F.lit(0).cast("long")
    for bit in reversed(range(max(depth.values()))):
        for c, place in places.items():
            if bit < depth[c]:
                cell = cell * 2 + F.shiftright(place, bit).bitwiseAND(F.lit(1))
    return cell


def write_indexed(fact: DataFrame, path: str) -> None:
    """Write the fact rows, one cell a file (large cells take several)."""
    claim_output(fact.sparkSession, path)
    (fact.withColumn("cell", _cell(_range_starts(fact))).hint("rebalance", "cell")
     .sortWithinPartitions("cell", *WIDE, *NARROW).write.partitionBy("cell").parquet(path))


def rows_read(spark: SparkSession, path: str) -> DataFrame:
    """``(column, value, table_rows, matching_rows, rows_read)`` for every value of the filter columns.

    A reader has to read the files whose smallest and largest value enclose the
    one it looks for.  They are counted by passing over values and file bounds
    in order.
    """
    stored = _long(spark.read.parquet(path).select("*", F.col("_metadata.file_path").alias("file")), "file")
    nothing = F.lit(0).cast("long")
    files = stored.groupBy("column", "file").agg(
        F.min("value").alias("low"), F.max("value").alias("high"), F.count("*").alias("rows")).where("low is not null")
    values = stored.where("value is not null").groupBy("column", "value").agg(F.count("*").alias("matching_rows"))
    steps = (values.select("column", "value", F.lit(1).alias("step"), nothing.alias("change"), "matching_rows")
             .unionAll(files.select("column", "low", F.lit(0), "rows", nothing))
             .unionAll(files.select("column", "high", F.lit(2), -F.col("rows"), nothing)))
    so_far = Window.partitionBy("column").orderBy("value", "step").rowsBetween(Window.unboundedPreceding, 0)
    table_rows = spark.read.parquet(path).count()
    return steps.withColumn("rows_read", F.sum("change").over(so_far)).where("step = 1").select(
        "column", "value", F.lit(table_rows).cast("long").alias("table_rows"), "matching_rows", "rows_read")
