"""Shared steps: intermediate tables, and selecting wide rows by a list of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.session import scratch_path, ship_library

# Bits of the sieve. It bounds what is broadcast: a table of SIEVE_BITS / 64 rows at most.
SIEVE_BITS = 1 << 23


# Rows that Python workers get at a time. Texts are long, and Spark's default of 10,000 rows fills memory.
BATCH_ROWS = 2000


def prepare_workers(spark: SparkSession) -> None:
    """Let Python workers import this library and get texts in small batches.

    This lowers the session's ``spark.sql.execution.arrow.maxRecordsPerBatch`` where it is higher.
    """
    ship_library(spark)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, BATCH_ROWS)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    This cuts the lineage, so that a lost executor costs no recomputation of
    earlier steps, and lets several later steps use one result.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _sieved(rows: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """``rows`` with a flag ``__maybe``: false only where ``key`` is surely not in ``listed``."""
    bit = f"pmod(xxhash64(`{key}`), {SIEVE_BITS}L)"
    words = (
        listed.select(F.expr(f"{bit} div 64").alias("__word"), F.expr(f"shiftleft(1L, cast({bit} % 64 as int))").alias("__bit"))
        .groupBy("__word")
        .agg(F.bit_or("__bit").alias("__bits"))
    )
    return (
        rows.withColumn("__word", F.expr(f"{bit} div 64"))
        .join(F.broadcast(words), "__word", "left")
        .withColumn("__maybe", F.expr(f"coalesce(shiftright(__bits, cast({bit} % 64 as int)) & 1L, 0L) = 1L"))
        .drop("__word", "__bits")
    )


def keep_listed(rows: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` occurs in ``listed``; null keys never do.

    A bitmap of fixed size is broadcast first, so that few other rows, with their
    texts, reach the shuffle of the exact semi-join. A full bitmap only makes it slower.
    """
    listed = listed.select(key)
    return _sieved(rows, listed, key).filter("__maybe").drop("__maybe").join(listed, key, "left_semi").select(*rows.columns)


def drop_listed(rows: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` does not occur in ``listed``; rows without a key stay.

    Rows that the fixed-size bitmap clears are passed on without a shuffle; only the
    others go through the exact anti-join.
    """
    listed = listed.select(key)
    flagged = _sieved(rows, listed, key)
    clear = flagged.filter("not __maybe").select(*rows.columns)
    checked = flagged.filter("__maybe").join(listed, key, "left_anti").select(*rows.columns)
    return clear.unionByName(checked)
