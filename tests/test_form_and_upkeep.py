"""Runners' form against a row-by-row computation, and the kept table against a full rebuild."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from furlong.operators.entries import current_entries
from furlong.plans import jobs
from furlong.session import scratch_path
from furlong.streaming import jobs as sj
from furlong.streaming import upkeep
from tests.conftest import assert_rows_equal


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_card_form_equals_row_by_row(spark, folder, request):
    data = request.getfixturevalue(folder)
    cards = jobs.read_table(spark, data, "upcoming_entries").toPandas()
    entries = jobs.read_table(spark, data, "entries").select("entry_id", "horse_id", "loaded_at", "prev_date", "prev_rank", "prev_margin").collect()
    by_horse: dict[int, list] = {}
    for e in entries:
        by_horse.setdefault(e.horse_id, []).append(e)
    expected = []
    for c in cards.itertuples():
        latest = {}
        for e in by_horse.get(c.horse_id, []):
            if e.loaded_at.date() < c.card_date and (e.entry_id not in latest or e.loaded_at > latest[e.entry_id].loaded_at):
                latest[e.entry_id] = e
        runs = [e for e in latest.values() if e.prev_rank is not None and e.prev_rank >= 1 and e.prev_date is not None and e.prev_date < c.card_date]
        runs.sort(key=lambda e: (e.prev_date, e.entry_id), reverse=True)
        margins = [e.prev_margin for e in runs[:5] if e.prev_margin is not None and not math.isnan(e.prev_margin)]
        ranks = [e.prev_rank for e in runs[:5]]
        expected.append(
            (c.entry_id, c.card_race_id, c.horse_id, len(runs), runs[0].prev_date if runs else None,
             sum(ranks) / len(ranks) if ranks else None, sum(margins) / len(margins) if margins else None)
        )
    assert_rows_equal(jobs.card_form(spark, data).collect(), expected)


def test_kept_table_equals_rebuild_after_restarts(spark, small_dir, monkeypatch):
    monkeypatch.setattr(upkeep, "PART_IDS", 500)
    entries = jobs.read_table(spark, small_dir, "entries").select(*jobs.ENTRY_COLUMNS)
    root = scratch_path(spark, "upkeep")
    dealt = entries.withColumn("_n", F.pmod(F.xxhash64("entry_id", "loaded_at"), F.lit(3)))

    def deliver(n):
        dealt.filter(F.col("_n") == n).drop("_n").coalesce(1).write.mode("append").parquet(f"{root}/arrived")

    def run():
        stream = sj.read_parquet_stream(spark, f"{root}/arrived", entries.schema, max_files_per_trigger=1)
        upkeep.start_upkeep(stream, f"{root}/table", f"{root}/checkpoint").awaitTermination()

    for arrivals in ([2, 0], [2], [1, 0]):  # some come again
        for n in arrivals:
            deliver(n)
        run()
    kept = upkeep.read_current(spark, f"{root}/table", entries.schema)
    assert_rows_equal(kept.drop("first_loaded_at", "versions").collect(), current_entries(entries).collect())
    history = entries.groupBy("entry_id").agg(F.min("loaded_at"), F.countDistinct("loaded_at"))
    assert_rows_equal(kept.select("entry_id", "first_loaded_at", "versions").collect(), history.collect())


def test_delivery_rewrites_only_its_parts(spark, small_dir, monkeypatch):
    monkeypatch.setattr(upkeep, "PART_IDS", 500)
    entries = jobs.read_table(spark, small_dir, "entries").select(*jobs.ENTRY_COLUMNS)
    root = scratch_path(spark, "upkeep-parts")
    upkeep.merge_delivery(entries, root, 0)
    low = entries.agg(F.min("entry_id")).first()[0]
    correction = entries.filter(F.col("entry_id") == low).limit(1).withColumn("prev_rank", F.lit(9)).withColumn("loaded_at", F.expr("timestamp'2031-01-01'"))
    assert upkeep.merge_delivery(correction, root, 1) == [low // 500]
    assert upkeep.merge_delivery(correction, root, 1) == [low // 500]  # again, after a failure
    assert upkeep.merge_delivery(entries.limit(0), root, 2) == []
    kept = upkeep.read_current(spark, root, entries.schema)
    assert kept.count() == entries.select("entry_id").distinct().count()
    assert kept.filter(F.col("entry_id") == low).first().prev_rank == 9
