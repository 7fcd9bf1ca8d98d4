"""Reading the stored Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


READ_PARTITIONS = "ticklake.read.partitions"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """A pattern that matches one stored table alone.

    A stream reads it whether the table is a single file or a folder of files;
    without a pattern, a stream takes folders only.
    """
    return table_path(folder, f"{{{name}}}")


def read_table(spark: SparkSession, folder: str, name: str, partitions: int | None = None) -> DataFrame:
    """One stored table, e.g. ``bronze_raw`` or ``tracked_pairs``, by name.

    ``partitions``, or else the session setting ``ticklake.read.partitions``,
    deals the rows over that many tasks.  Set it for a table stored as one
    large row group, which a single task would read; without it the scan's own
    splits are used.
    """
    rows = spark.read.parquet(table_path(folder, name))
    wanted = partitions or spark.conf.get(READ_PARTITIONS, None)
    return rows.repartition(int(wanted)) if wanted else rows
