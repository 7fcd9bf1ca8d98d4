"""Stored tables: Parquet folders partitioned by event_date, sorted by key.

Writes range-partition the rows on (date, cluster keys, time) and sort each
task's rows, so every file holds one contiguous, ordered slice and Parquet
statistics let readers skip row groups by pair.  Upserts replace only the
date partitions that receive rows, through dynamic partition overwrite, from
rows first materialised under the shared checkpoint folder so the write
never reads the files it is replacing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.storagelevel import StorageLevel

from ticklake.session import scratch_root


def table_path(root: str, name: str) -> str:
    """Where a table of a group of stored tables lies."""
    return f"{root.rstrip('/')}/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def try_read(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table at ``path``, or None when nothing readable is stored there.

    A table written from zero rows has no data files, so it reads as absent.
    """
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None


def read_like(path: str, rows: DataFrame) -> DataFrame:
    """The stored table with the columns of ``rows``, or no rows when nothing is stored; reads no file to tell the schema."""
    if not path_exists(rows.sparkSession, path):
        return rows.limit(0)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)


def read_note(spark: SparkSession, path: str) -> str | None:
    """The text of a small file beside the tables, or None."""
    if not path_exists(spark, path):
        return None
    return "\n".join(row[0] for row in spark.read.text(path).collect())


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file in one piece, in place of the one before."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stream = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hpath, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def ordered_for_write(df: DataFrame, partition_col: str, cluster_by: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    keys = [partition_col, *cluster_by, *order_by]
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def write_table(
    df: DataFrame,
    path: str,
    partition_col: str = "event_date",
    cluster_by: Sequence[str] = ("pair",),
    order_by: Sequence[str] = ("ingested_at",),
    mode: str = "overwrite",
) -> None:
    """Write ``df`` partitioned by date, each partition's files ordered by the cluster keys."""
    ordered_for_write(df, partition_col, cluster_by, order_by).write.mode(mode).partitionBy(partition_col).parquet(path)


def write_and_read(df: DataFrame, path: str, layout: Sequence = ()) -> DataFrame:
    """Store ``df`` as a table and return its rows as stored, also when there are none.

    ``layout`` is (partition column, cluster keys, order keys); without it the
    table is not partitioned.
    """
    if layout:
        write_table(df, path, *layout)
    else:
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def append_rows(df: DataFrame, path: str, partition_col: str = "event_date") -> None:
    """Append rows to a keyless table without reading or replacing what it holds."""
    df.write.mode("append").partitionBy(partition_col).parquet(path)


def read_stored(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A stored table, or an empty one with ``schema`` when nothing is stored yet."""
    if path_exists(spark, path):
        return spark.read.parquet(path)
    if schema is None:
        raise FileNotFoundError(path)
    return spark.createDataFrame([], schema)


def materialise(df: DataFrame) -> DataFrame:
    """Cut lineage by a reliable checkpoint in the shared checkpoint folder.

    Used for rows about to be written over the partitions they were read
    from, so the write never depends on files it is replacing.
    """
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)


def reuse(df: DataFrame) -> DataFrame:
    """Keep rows that several steps read; lost blocks are recomputed from lineage."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def replace_partitions(
    spark: SparkSession,
    path: str,
    rows: DataFrame,
    dates: Sequence,
    partition_col: str = "event_date",
    cluster_by: Sequence[str] = ("pair",),
    order_by: Sequence[str] = ("ingested_at",),
) -> None:
    """Make the date partitions of ``rows`` hold exactly those rows; leave other dates untouched.

    ``rows`` must already be materialised.  Those of ``dates`` that end up with
    no rows are rewritten as empty partitions, since an overwrite of present
    partitions alone would leave their old files in place.
    """
    rows = rows.select(*[c for c in rows.columns if c != partition_col], partition_col)
    ordered_for_write(rows, partition_col, cluster_by, order_by).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(partition_col).parquet(path)
    if not dates:
        return
    present = {r[0] for r in rows.select(partition_col).distinct().collect()}
    data_schema = StructType([f for f in rows.schema.fields if f.name != partition_col])
    for d in dates:
        if d not in present and path_exists(spark, f"{path}/{partition_col}={d}"):
            spark.createDataFrame([], data_schema).write.mode("overwrite").parquet(f"{path}/{partition_col}={d}")


def upsert(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    keys: Sequence[str],
    partition_col: str = "event_date",
    cluster_by: Sequence[str] = ("pair",),
    order_by: Sequence[str] = ("ingested_at",),
) -> DataFrame:
    """Merge ``updates`` into the table at ``path`` by key: replace matches, insert the rest.

    Nothing is deleted.  Only partitions that receive rows are rewritten.
    The key must determine the partition (as a tick's time determines its
    date).  Returns the updates, kept for reuse.
    """
    updates = materialise(updates)
    current = try_read(spark, path)
    if current is None:
        write_table(updates, path, partition_col, cluster_by, order_by)
        return updates
    dates = [r[0] for r in updates.select(partition_col).distinct().collect()]
    stored = current.filter(F.col(partition_col).isin(dates))
    kept = stored.join(updates.select(*keys), list(keys), "left_anti").select(*stored.columns)
    merged = materialise(kept.unionByName(updates.select(*stored.columns)))
    replace_partitions(spark, path, merged, dates, partition_col, cluster_by, order_by)
    return updates


def replace_range(
    spark: SparkSession,
    path: str,
    rows: DataFrame,
    scope: DataFrame,
    keys: Sequence[str],
    partition_col: str = "event_date",
    cluster_by: Sequence[str] = ("pair",),
    order_by: Sequence[str] = ("ingested_at",),
) -> None:
    """Replace every stored row whose key is in ``scope`` by ``rows`` (which lie in scope too).

    Rows of ``scope`` keys that ``rows`` no longer produces are deleted; the
    rest of the table is untouched.  ``scope`` holds key columns and the
    partition column.
    """
    rows = materialise(rows)
    scope = materialise(scope.select(*keys, partition_col).distinct())
    dates = sorted({r[0] for r in scope.select(partition_col).distinct().collect()} | {r[0] for r in rows.select(partition_col).distinct().collect()})
    current = try_read(spark, path)
    if current is None:
        write_table(rows, path, partition_col, cluster_by, order_by)
        return
    stored = current.filter(F.col(partition_col).isin(dates))
    kept = (
        stored.join(scope.select(*keys), list(keys), "left_anti")
        .join(rows.select(*keys), list(keys), "left_anti")
        .select(*stored.columns)
    )
    merged = materialise(kept.unionByName(rows.select(*stored.columns)))
    replace_partitions(spark, path, merged, dates, partition_col, cluster_by, order_by)
