"""Each card's picks, kept current while its runners are announced and revised.

A runner is announced in versions, such as one before and one after the weigh-in; the highest
counts. The table of runners lies in one part for each card date. A batch of announcements
writes new versions of the dates it touches, with their picks, and then lists them. A batch that
comes again after a failure overwrites its own folders, and an announcement that comes again
changes nothing, so order, repeats and restarts leave no trace in the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from furlong.operators.scoring import TreeModel, prob_and_label, raw_score, top_picks_per_group
from furlong.session import ship_library, stored
from furlong.streaming.upkeep import listed_parts, read_parts

RUNNER = ["card_race_id", "entry_id"]
RUNNERS = "card_race_id long, entry_id long, card_date date, horse_id long, version int, pred_prob double, early_prob double, pick int, early_place int"


def scored_announcements(announced: DataFrame, model: TreeModel) -> DataFrame:
    """Announcements with ``pred_prob``, and ``early_prob`` from the first version.

    Runners whose previous race does not qualify, having won it or lacking a rank, have neither.
    """
    scored = prob_and_label(raw_score(announced, model), model.prob_threshold)
    prob = F.when(F.col("prev_rank") > 1, F.col("pred_prob"))
    early = F.when(F.col("version") == 1, prob)
    return scored.select(*RUNNER, "card_date", "horse_id", F.col("version").cast("int").alias("version"), prob.alias("pred_prob"), early.alias("early_prob"))


def latest_runners(runners: DataFrame) -> DataFrame:
    """One row per runner: its highest version, and its early score whichever came first."""
    state = F.struct("card_date", "horse_id", "pred_prob")
    return runners.groupBy(*RUNNER).agg(
        F.max_by(state, "version").alias("_state"), F.max("version").alias("version"), F.max("early_prob").alias("early_prob")
    ).select(*RUNNER, "_state.card_date", "_state.horse_id", "version", "_state.pred_prob", "early_prob")


def with_picks(runners: DataFrame, k: int = 3, decimals: int = 9) -> DataFrame:
    """Number each card's ``k`` best runners as ``pick``, with their ``early_place``.

    That is the place among the card's runners by early scores rounded to ``decimals``, then by
    id; NULL without an early score. Runners ahead of a pick are counted, not sorted, so a card
    with very many runners needs no task of its own. ``runners`` should be stored.
    """
    picks = top_picks_per_group(runners.filter("pred_prob is not null"), "card_race_id", k).select(*RUNNER, "pick", F.round("early_prob", decimals).alias("_early"))
    rivals = runners.filter("early_prob is not null").select("card_race_id", F.col("entry_id").alias("_rival"), F.round("early_prob", decimals).alias("_rival_early"))
    ahead = (F.col("_rival_early") > F.col("_early")) | ((F.col("_rival_early") == F.col("_early")) & (F.col("_rival") <= F.col("entry_id")))
    places = picks.join(rivals, "card_race_id").groupBy(*RUNNER).agg(F.count_if(ahead).cast("int").alias("_place"))
    placed = picks.join(places, RUNNER, "left").select(*RUNNER, F.col("pick").cast("int").alias("pick"), F.when(F.col("_early").isNotNull(), F.col("_place")).alias("early_place"))
    return runners.join(placed, RUNNER, "left")


def merge_announcements(announced: DataFrame, model: TreeModel, root: str, batch: int) -> None:
    """Merge announcements into the table under ``root`` and renew the picks of the dates they touch.

    ``announced`` has a ``version`` from 1 and the columns of race cards; a runner keeps its card
    and date. Batches must come in ascending order. The last one may come again after a failure.
    """
    spark = announced.sparkSession
    # A batch can come in a few large files, which would leave most cores without rows to score.
    arrived = stored(scored_announcements(announced.hint("rebalance"), model), "announcements").withColumn("_part", F.unix_date("card_date").cast("long"))
    touched = {r[0] for r in arrived.select("_part").distinct().collect()}
    if not touched:
        return
    kept = {p: b for p, b in listed_parts(spark, root, batch).items() if p in touched}
    before = read_parts(spark, root, kept, RUNNERS).drop("pick", "early_place")
    runners = stored(latest_runners(before.unionByName(arrived.drop("_part"))), "runners")
    picked = with_picks(runners).withColumn("_part", F.unix_date("card_date").cast("long"))
    picked.write.mode("overwrite").partitionBy("_part").parquet(f"{root}/rows/{batch}")
    spark.createDataFrame([(p, batch) for p in sorted(touched)], "part long, batch long").coalesce(1).write.mode("overwrite").parquet(f"{root}/listed/{batch}")


def read_picks(spark: SparkSession, root: str) -> DataFrame:
    """The current picks of all cards under ``root``."""
    rows = read_parts(spark, root, listed_parts(spark, root), RUNNERS).filter("pick is not null")
    return rows.select("card_race_id", "pick", "entry_id", "horse_id", "pred_prob", "early_place")


def start_card_picks(
    announced: DataFrame, model: TreeModel, root: str, checkpoint: str, available_now: bool = True, processing_time: str = "1 minute"
) -> StreamingQuery:
    """Keep the picks under ``root`` current from a stream of announcements."""
    ship_library(announced.sparkSession)
    writer = announced.writeStream.foreachBatch(lambda rows, batch: merge_announcements(rows, model, root, batch))
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
