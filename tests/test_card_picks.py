"""Picks kept from a stream of announcements: revisions, late and repeated rows, restarts."""

from __future__ import annotations

from pyspark.sql import functions as F

from furlong.plans import jobs
from furlong.session import scratch_path
from furlong.streaming import card_picks
from furlong.streaming.jobs import read_parquet_stream


def test_picks_do_not_depend_on_order_repeats_or_restarts(spark, small_dir):
    cards = jobs.read_table(spark, small_dir, "upcoming_entries")
    model = jobs.model(spark, small_dir, jobs.CARD_MODEL_ID)
    # Made up for the test: before the weigh-in every runner is announced with a weight of 450 kg.
    first = cards.withColumn("body_weight", F.lit(450.0)).withColumn("version", F.lit(1))
    final = cards.withColumn("version", F.lit(2))
    half = F.pmod(F.xxhash64("entry_id"), F.lit(2)) == 0
    root = scratch_path(spark, "picks-test")

    def run(name, arrivals):
        for rows in arrivals:
            rows.coalesce(1).write.mode("append").parquet(f"{root}/{name}/arrived")
            stream = read_parquet_stream(spark, f"{root}/{name}/arrived", first.schema, max_files_per_trigger=1)
            card_picks.start_card_picks(stream, model, f"{root}/{name}/table", f"{root}/{name}/checkpoint").awaitTermination()
        return sorted(map(tuple, card_picks.read_picks(spark, f"{root}/{name}/table").collect()))

    at_once = run("at-once", [first.union(final)])
    assert [r[:5] for r in at_once] == sorted(map(tuple, jobs.card_top3_picks(spark, small_dir).collect()))
    assert all(r[5] >= 1 for r in at_once)
    assert run("late", [final.filter(half), first, final, first.filter(half)]) == at_once


def test_a_revision_changes_only_its_date(spark, small_dir):
    cards = jobs.read_table(spark, small_dir, "upcoming_entries").withColumn("version", F.lit(1))
    model = jobs.model(spark, small_dir, jobs.CARD_MODEL_ID)
    root = scratch_path(spark, "picks-test")
    card_picks.merge_announcements(cards, model, root, 0)
    before = {(r.card_race_id, r.pick): r for r in card_picks.read_picks(spark, root).collect()}
    best = next(r for (_, pick), r in before.items() if pick == 1 and (r.card_race_id, 2) in before)
    # The best runner turns out to have won its previous race, so it is no longer scored.
    revised = cards.filter(F.col("entry_id") == best.entry_id).withColumn("prev_rank", F.lit(1)).withColumn("version", F.lit(2))
    for _ in range(2):  # the second time as after a failure
        card_picks.merge_announcements(revised, model, root, 1)
    after = {(r.card_race_id, r.pick): r for r in card_picks.read_picks(spark, root).collect()}
    assert after[best.card_race_id, 1].entry_id == before[best.card_race_id, 2].entry_id
    assert {k: r for k, r in after.items() if k[0] != best.card_race_id} == {k: r for k, r in before.items() if k[0] != best.card_race_id}
    assert len(set(card_picks.listed_parts(spark, root).values())) == 2
    card_picks.merge_announcements(revised.limit(0), model, root, 2)
    assert card_picks.read_picks(spark, root).count() == len(after)


def test_a_batch_from_one_file_is_scored_in_several_tasks(spark, small_dir, monkeypatch):
    cards = jobs.read_table(spark, small_dir, "upcoming_entries").withColumn("version", F.lit(1)).coalesce(1)
    tasks, store = {}, card_picks.stored
    monkeypatch.setattr(card_picks, "stored", lambda df, name: tasks.update({name: df.rdd.getNumPartitions()}) or store(df, name))
    joining = "spark.sql.adaptive.coalescePartitions.enabled"  # few rows would be put together again
    spark.conf.set(joining, "false")
    try:
        card_picks.merge_announcements(cards, jobs.model(spark, small_dir, jobs.CARD_MODEL_ID), scratch_path(spark, "picks-test"), 0)
    finally:
        spark.conf.set(joining, "true")
    assert tasks["announcements"] > 1
