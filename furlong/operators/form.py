"""A runner's form as it was known before a race card."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furlong.functions import nan_to_null
from furlong.session import stored


def card_form(cards: DataFrame, entries: DataFrame, last: int = 5) -> DataFrame:
    """How often, how lately and how well each runner of ``cards`` ran before its card.

    Counts the horse's rows of ``entries`` that were loaded before the card's day began (UTC), of
    those with one ``entry_id`` the latest loaded, if they have a rank of 1 or more and a date
    before the card's. ``mean_rank`` and ``mean_margin`` are over the ``last`` runs by date, then
    entry id; missing margins are left out. Runners without runs stay, with 0 ``runs``.

    A horse with very many rows fills no task: versions and counts are partial aggregates, and
    each task passes on only the latest few runs of a runner.
    """
    wanted = cards.select(F.col("entry_id").alias("_card"), "horse_id", "card_date")
    seen = entries.select("entry_id", "horse_id", "loaded_at", "prev_date", "prev_rank", nan_to_null("prev_margin").alias("prev_margin"))
    day = F.to_timestamp(F.concat(F.col("card_date").cast("string"), F.lit(" 00:00:00 UTC")), "yyyy-MM-dd HH:mm:ss z")
    known = wanted.join(seen, "horse_id").filter(F.col("loaded_at") < day)
    versions = known.groupBy("_card", "card_date", "entry_id").agg(F.max_by(F.struct("prev_date", "prev_rank", "prev_margin"), "loaded_at").alias("run"))
    runs = versions.filter((F.col("run.prev_rank") >= 1) & (F.col("run.prev_date") < F.col("card_date"))).select("_card", "entry_id", "run.*")
    runs = stored(runs, "runs-before-cards")
    latest_first = Window.partitionBy("_card").orderBy(F.col("prev_date").desc(), F.col("entry_id").desc())
    latest = runs.withColumn("_n", F.row_number().over(latest_first)).filter(F.col("_n") <= last)
    means = latest.groupBy("_card").agg(F.avg("prev_rank").alias("mean_rank"), F.avg("prev_margin").alias("mean_margin"))
    counts = runs.groupBy("_card").agg(F.count(F.lit(1)).alias("runs"), F.max("prev_date").alias("last_run"))
    form = counts.join(means, "_card")
    return cards.join(form, cards["entry_id"] == form["_card"], "left").select(
        "entry_id", "card_race_id", "horse_id", F.coalesce("runs", F.lit(0)).cast("long").alias("runs"), "last_run", "mean_rank", "mean_margin"
    )
