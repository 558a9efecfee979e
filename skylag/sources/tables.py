"""Projected reads of stored tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylag import schemas


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               columns: list[str] | None = None, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """Read a stored table with its declared schema, optionally projected.

    Selecting columns right after the read lets Catalyst prune the scan to
    those columns; filters applied later are pushed into the Parquet reader.
    ``fmt`` and ``options`` select another source, such as ``jdbc`` with its
    connection options, where ``folder`` is ignored and the options name the
    table.
    """
    schema = schemas.TABLES.get(name)
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt == "jdbc":
        df = reader.load()
    else:
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.load(table_path(folder, name))
    if columns is not None:
        df = df.select(*columns)
    return df

