"""Structured Streaming versions of race-card scoring and delivery-file ingestion.

Both read a folder of Parquet files as a stream with a declared schema, so a
delivery is picked up when its file lands. Progress lives in a checkpoint
folder; a restarted query resumes from it without losing or repeating rows:

* scoring writes through the Parquet file sink, whose commit log makes the
  output exactly-once;
* ingestion writes two tables per micro-batch with ``foreachBatch``; each
  batch overwrites its own ``batch_id=N`` folder, so replaying a batch after
  a failure rewrites the same rows instead of adding copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from furlong.operators.scoring import TreeModel, batch_predict
from furlong.sources.entry_files import parse_entry_files
from furlong.session import ship_library

CARD_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("card_race_id", T.LongType()),
        T.StructField("card_date", T.DateType()),
        T.StructField("horse_id", T.LongType()),
        T.StructField("horse_name", T.StringType()),
        T.StructField("race_id", T.LongType()),
        T.StructField("prev_date", T.DateType()),
        T.StructField("prev_rank", T.IntegerType()),
        T.StructField("prev_margin", T.DoubleType()),
        T.StructField("body_weight", T.DoubleType()),
        T.StructField("weight_change", T.DoubleType()),
        T.StructField("carried_weight", T.DoubleType()),
        T.StructField("carried_ratio", T.DoubleType()),
        T.StructField("career_starts", T.DoubleType()),
        T.StructField("rest_interval", T.DoubleType()),
        T.StructField("starts_since_layoff", T.DoubleType()),
        T.StructField("sex", T.StringType()),
    ]
)

ENTRY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def read_parquet_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    base_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A Parquet folder (or glob) as a stream, oldest files first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def start_card_scoring(
    cards: DataFrame,
    model: TreeModel,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Score arriving race-card rows and append them to a Parquet table."""
    ship_library(cards.sparkSession)
    scored = batch_predict(cards, model)
    writer = (
        scored.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def start_entry_ingest(
    files: DataFrame,
    entries_out: str,
    rejects_out: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Parse arriving delivery files into typed rows and quarantined lines."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        typed, rejects = parse_entry_files(batch)
        typed.write.mode("overwrite").parquet(f"{entries_out}/batch_id={batch_id}")
        rejects.write.mode("overwrite").parquet(f"{rejects_out}/batch_id={batch_id}")

    writer = files.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, folder: str) -> DataFrame:
    """Rows written by :func:`start_entry_ingest`, without the batch folder column."""
    return spark.read.parquet(folder).drop("batch_id")
