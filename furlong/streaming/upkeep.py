"""The table of current entries, kept up to date as deliveries arrive.

Rows are stored in parts by ranges of their ids. Each delivery writes new versions of the parts
it touches and then lists them; all other parts stay as they are. New entries have ids close to
each other and corrections are few, so a delivery touches few parts, however large the table is.

A part's latest listed version counts. A delivery that failed halfway is not listed, and writes
the same folder again when the stream restarts; one that comes again changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

PART_IDS = 100_000  # ids in a part


def _with_history(entries: DataFrame) -> DataFrame:
    return entries.withColumn("_loads", F.array("loaded_at"))


def merge_versions(rows: DataFrame, key: str = "entry_id") -> DataFrame:
    """The latest loaded row of each entry, with all its load times in ``_loads``.

    A grouped aggregate collapses repeats before the shuffle, so an entry delivered over and over fills no task.
    """
    others = [c for c in rows.columns if c not in (key, "_loads")]
    times = rows.select(key, F.explode("_loads").alias("_load")).distinct().groupBy(key).agg(F.collect_list("_load").alias("_loads"))
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*others), "loaded_at").alias("_row"))
    return latest.select(key, "_row.*").join(times, key).select(*rows.columns)


def listed_parts(spark: SparkSession, root: str, before: int | None = None) -> dict[int, int]:
    """The batch that wrote each part last, of the batches below ``before``."""
    try:
        listed = spark.read.schema("part long, batch long").parquet(f"{root}/listed/*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    listed = listed if before is None else listed.filter(F.col("batch") < before)
    return dict(listed.groupBy("part").agg(F.max("batch")).collect())


def read_parts(spark: SparkSession, root: str, parts: dict[int, int], schema: T.StructType | str) -> DataFrame:
    """The rows of the listed ``parts``, each as its batch left it."""
    paths = [f"{root}/rows/{batch}/_part={part}" for part, batch in sorted(parts.items())]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merge_delivery(delivery: DataFrame, root: str, batch: int) -> list[int]:
    """Merge a delivery of entries into the table under ``root``; returns the parts it rewrote.

    Batches must come in ascending order. The last one may come again after a failure.
    """
    spark = delivery.sparkSession
    rows = _with_history(delivery)
    part = F.floor(F.col("entry_id") / PART_IDS)
    touched = [r[0] for r in delivery.select(part).distinct().collect()]
    if not touched:
        return []
    stored = {p: b for p, b in listed_parts(spark, root, batch).items() if p in set(touched)}
    merged = merge_versions(read_parts(spark, root, stored, rows.schema).unionByName(rows))
    merged.withColumn("_part", part).repartition("_part").write.mode("overwrite").partitionBy("_part").parquet(f"{root}/rows/{batch}")
    spark.createDataFrame([(p, batch) for p in touched], "part long, batch long").coalesce(1).write.mode("overwrite").parquet(f"{root}/listed/{batch}")
    return sorted(touched)


def read_current(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The table under ``root``: each entry's latest row, when it was first loaded and in how many versions.

    ``schema`` is that of the delivered entries.
    """
    with_history = T.StructType([*schema.fields, T.StructField("_loads", T.ArrayType(T.TimestampType()))])
    rows = read_parts(spark, root, listed_parts(spark, root), with_history)
    return rows.withColumn("first_loaded_at", F.array_min("_loads")).withColumn("versions", F.size("_loads").cast("long")).drop("_loads")


def start_upkeep(entries: DataFrame, root: str, checkpoint: str, available_now: bool = True, processing_time: str = "1 minute") -> StreamingQuery:
    """Merge a stream of delivered entries into the table under ``root``."""
    writer = entries.writeStream.foreachBatch(lambda delivery, batch: merge_delivery(delivery, root, batch) and None)
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
