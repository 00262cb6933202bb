"""Streaming jobs: restarts lose nothing and write nothing twice."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from furlong.operators import scoring as sc
from furlong.plans import jobs
from furlong.sources import entry_files as ef
from furlong.streaming import jobs as sj
from tests.conftest import assert_rows_equal


def _land(df, folder, name):
    df.coalesce(1).write.mode("errorifexists").parquet(os.path.join(folder, name))


def test_card_scoring_survives_restart(spark, small_dir):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(work, "landing")
    cards = jobs.read_table(spark, small_dir, "upcoming_entries")
    model = jobs.model(spark, small_dir, 2)
    days = sorted(r[0] for r in cards.select("card_date").distinct().collect())
    first, second = days[: len(days) // 2], days[len(days) // 2 :]
    for i, day in enumerate(first):
        _land(cards.filter(F.col("card_date") == day), landing, f"d{i:03d}")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")

    def run():
        stream = sj.read_parquet_stream(spark, f"{landing}/*", sj.CARD_SCHEMA, max_files_per_trigger=2)
        sj.start_card_scoring(stream, model, out, ckpt).awaitTermination()

    run()
    partial = spark.read.parquet(out).count()
    for i, day in enumerate(second):
        _land(cards.filter(F.col("card_date") == day), landing, f"e{i:03d}")
    run()
    run()  # a restart with nothing new changes nothing
    got = spark.read.parquet(out)
    expected = sc.batch_predict(cards, model)
    assert 0 < partial < got.count()
    assert got.count() == got.select("entry_id").distinct().count()
    assert_rows_equal(got.select(*expected.columns).collect(), expected.collect())


def test_entry_ingest_survives_restart(spark, sf_dir, odd_dir):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(work, "landing")
    a = jobs.read_table(spark, sf_dir, "entry_files")
    b = jobs.read_table(spark, odd_dir, "entry_files").withColumn("file_id", F.col("file_id") + 1_000_000)
    _land(a, landing, "first")
    entries, rejects, ckpt = (os.path.join(work, x) for x in ("entries", "rejects", "ckpt"))

    def run():
        stream = sj.read_parquet_stream(spark, f"{landing}/*", sj.ENTRY_FILE_SCHEMA, max_files_per_trigger=1)
        sj.start_entry_ingest(stream, entries, rejects, ckpt).awaitTermination()

    run()
    _land(b, landing, "second")
    run()
    run()
    typed_exp, rejects_exp = ef.parse_entry_files(a.unionByName(b))
    got = sj.read_ingested(spark, entries).select(*ef.TYPED_COLUMNS)
    assert_rows_equal(got.collect(), typed_exp.collect())
    got_rej = sj.read_ingested(spark, rejects).select("file_id", "line_no", "field_count", "raw_line")
    assert_rows_equal(got_rej.collect(), rejects_exp.collect())
