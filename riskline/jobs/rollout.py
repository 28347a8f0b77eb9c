"""Backfill stored scores with a new set of rule weights.

A row's new score depends only on its stored reasons, which the job does not modify. Every step is therefore
idempotent, and an interrupted job can simply be rerun.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode_outer, lit, struct

from riskline.functions.fields import reason_codes
from riskline.functions.rules import clamp_score, risk_band
from riskline.jobs.nightly import replace_profiles
from riskline.jobs.outputs import PAYMENT_KEY, ScoreTables
from riskline.operators.dedup import deduplicate_scores
from riskline.operators.skew import broadcast_or_salted_join
from riskline.operators.tiers import union_tiers
from riskline.schemas import SCORED_FIELDS
from riskline.sources.archive import Archive
from riskline.sources.scratch import Scratch
from riskline.sources.tables import Table


@dataclass(frozen=True)
class RolloutReport:
    """Summary of a rollout run. `applied` is False if the rule set does not exist."""

    applied: bool
    alerts_raised: int = 0
    profiles_written: int = 0


def roll_out(
    rule_weights_df: DataFrame,
    rule_set: str,
    tables: ScoreTables,
    archives: Sequence[Archive],
    profiles: Table,
    run_time: datetime,
) -> RolloutReport:
    """Rescore both tiers with `rule_set`, raise any new alerts, and rebuild the profiles for the rescored dates.

    The `archives` are replicas of one another. Existing alerts are retained regardless of their payments' new scores.
    """
    weights_df = rule_weights_df.filter(col("rule_set") == rule_set)
    if weights_df.isEmpty():
        return RolloutReport(applied=False)
    hot_table = tables.scored
    hot_table.finish_rewrite()
    with Scratch(hot_table.spark) as scratch:
        if hot_table.exists():
            hot_table.rewrite(
                rescore_payments(hot_table.read(), weights_df, scratch),
                hot_table.dates(),
            )
        for archive in archives:
            archive.finish_rewrite()
            archive.rewrite(rescore_payments(archive.read(), weights_df, scratch))

        history_df = union_tiers(hot_table.read(), archives[0].read()).drop("tier")
        alerts_df = scratch.store(deduplicate_scores(tables.alerts_among(history_df)))
        new_df = alerts_df.join(
            tables.alerts.read().select(*PAYMENT_KEY).distinct(),
            list(PAYMENT_KEY),
            "left_anti",
        )
        alerts_raised = tables.alerts.append_missing(scratch.store(new_df), PAYMENT_KEY)
        return RolloutReport(
            True,
            alerts_raised,
            replace_profiles(history_df, profiles, run_time, tables.threshold),
        )


def rescore_payments(
    scored_df: DataFrame, weights_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Recompute score and band from each row's reasons and `weights_df`, parsing each distinct reasons string once."""
    join_key = struct("risk_reasons").alias("text")
    lookup_df = scratch.store(
        scored_df.select("risk_reasons")
        .distinct()
        .select(join_key, explode_outer(reason_codes()).alias("reason_code"))
        .join(weights_df, "reason_code", "left")
        .groupBy("text")
        .agg(clamp_score(coalesce(F.sum("weight"), lit(0))).alias("risk_score"))
        .withColumn("risk_band", risk_band())
    )
    return broadcast_or_salted_join(
        scored_df.select("*", join_key).drop("risk_score", "risk_band"),
        lookup_df,
        ["text"],
    ).select(*SCORED_FIELDS)
