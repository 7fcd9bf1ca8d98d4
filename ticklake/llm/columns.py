"""Column expressions and table helpers shared by the corpus operators."""

from __future__ import annotations

import atexit
import string
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.session import scratch_path

#: The white space that separates words: space and the codes 9 to 13.
SPACES = " \t\n\x0b\f\r"
#: Stands for a missing doc_id where ids are compared.
NO_ID = -(2**63)
SPACE_RUN = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of a data folder by name."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def whole_text(text: str | Column = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other letter as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_digest(text: Column) -> Column:
    """The SHA-256 of a text after lower-casing A to Z; null counts as empty."""
    return F.unhex(F.sha2(ascii_lower(whole_text(text)), 256))


def words(text: Column) -> Column:
    """The words of a text: maximal runs without white space; none gives an empty array."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_RUN))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once a row.

    A lambda that mentions an outer expression evaluates it again for every
    element, so arrays used inside lambdas are bound to a variable first.
    """
    return F.transform(F.array(value), body)[0]


def whole_row(docs: DataFrame) -> Column:
    """All columns of a table as one struct, whatever their names."""
    return F.struct(*[F.col("`" + name.replace("`", "``") + "`") for name in docs.columns])


def by_id(docs: DataFrame) -> DataFrame:
    """One row per doc_id and text: ``id`` (null ids share one number), ``digest`` of the text and the whole document as ``row``."""
    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id")
    digest = text_digest(F.col("text")).alias("digest")
    return docs.select(ids, digest, whole_row(docs).alias("row")).dropDuplicates(["id", "digest"])


def bitmap(ids: DataFrame, bits: int) -> np.ndarray:
    """A bitmap of fixed size with the place of each ``id``, as 64-bit words.

    Its size doesn't depend on the data, so it can go to every task; the fuller
    it is, the more other ids share a place with one that is wanted.
    """
    place = F.pmod(F.col("id"), F.lit(bits))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(place, F.lit(64)).cast("int"))
    words = ids.groupBy(F.floor(place / 64).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    found = np.zeros(bits // 64, np.int64)
    found[words["word"].to_numpy()] = words["bits"].to_numpy()
    return found


def in_bitmap(found: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which ids have their place set."""
    places = ids % (len(found) * 64)
    return (found[places // 64] >> (places % 64)) & 1 == 1


def stored(df: DataFrame) -> DataFrame:
    """The rows written once to the shared checkpoint folder, compressed, and read from there.

    Later steps survive lost executors without recomputing what led here.  The
    files go when the program ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stored")
    df.write.option("compression", "zstd").parquet(path)
    atexit.register(_remove, spark, path)
    return spark.read.schema(df.schema).parquet(path)


def _remove(spark: SparkSession, path: str) -> None:
    """Deletes a folder that ``stored`` made, if the session still runs."""
    if spark.sparkContext._jsc is not None:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
