"""Sequences of plan moves that come before a cancellation."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subrev.functions.numeric import ratio
from subrev.operators.dedup import first_per_key
from subrev.plans.event_reports import with_tiers
from subrev.plans.intermediate import int_mrr_movements
from subrev.session import ensure_checkpoint_dir

# A pattern is reported if at least one journey in this many contains it.
ONE_JOURNEY_IN = 500
_ANY_LENGTH = 2**31 - 1


def journeys(arrived: DataFrame, subs: DataFrame, plans: DataFrame) -> DataFrame:
    """``steps`` and ``churned`` of each journey: a customer's moves up to and without a churn.

    ``arrived`` holds the staged events with ``loaded_at``; the latest delivery of each event
    counts. A step names the kind of move and the tier moved to, such as ``expansion:3``.
    Journeys without a step are left out.
    """
    events = first_per_key(arrived, ["event_id"], [("loaded_at", True)])
    moves = int_mrr_movements(events, subs, plans).filter(F.col("movement_type") != "other").distinct()
    churn = F.col("movement_type") == "churn"
    earlier = (Window.partitionBy("customer_id").orderBy("event_date", "event_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    cut = with_tiers(moves, plans).withColumn("journey", F.coalesce(F.count_if(churn).over(earlier), F.lit(0)))
    step = F.struct("event_date", "event_id", F.concat_ws(":", "movement_type", "to_tier").alias("step"))
    whole = cut.groupBy("customer_id", "journey").agg(
        F.sort_array(F.collect_list(F.when(~churn, step))).alias("moves"), F.bool_or(churn).alias("churned"))
    return whole.filter(F.size("moves") > 0).select(F.col("moves.step").alias("steps"), "churned")


def contains_in_order(steps: Column, pattern: Column) -> Column:
    """Whether ``steps`` holds all of ``pattern`` in its order, with or without others between."""
    found = F.aggregate(steps, F.lit(0), lambda n, step: F.when(F.get(pattern, n) == step, n + 1).otherwise(n))
    return found == F.size(pattern)


def churn_path_patterns(arrived: DataFrame, subs: DataFrame, plans: DataFrame,
                        one_journey_in: int = ONE_JOURNEY_IN) -> DataFrame:
    """How often customers cancel after each frequent sequence of moves, of any length.

    PrefixSpan finds the frequent sequences. How many of their journeys end in a churn is
    counted over distinct paths, of which there are far fewer than journeys; each pattern meets
    only the paths that hold its last step.
    """
    spark = arrived.sparkSession
    ensure_checkpoint_dir(spark)
    walked = journeys(arrived, subs, plans).checkpoint()
    total = walked.agg(F.count(F.lit(1)).alias("journeys"), F.count_if("churned").alias("churned")).first()
    if not total.journeys:
        return spark.createDataFrame([], "pattern string, journeys bigint, churned bigint, churn_rate double, lift double")
    least = -(-total.journeys // one_journey_in)
    # Half a journey less than the least count, so that rounding cannot raise it.
    miner = PrefixSpan(minSupport=(least - 0.5) / total.journeys, maxPatternLength=_ANY_LENGTH)
    frequent = miner.findFrequentSequentialPatterns(
        walked.select(F.transform("steps", lambda step: F.array(step)).alias("sequence")))
    patterns = frequent.select(F.flatten("sequence").alias("pattern")).withColumn("last", F.element_at("pattern", -1))
    paths = walked.groupBy("steps").agg(F.count(F.lit(1)).alias("n"), F.count_if("churned").alias("n_churned"))
    by_step = paths.withColumn("last", F.explode(F.array_distinct("steps")))
    counted = by_step.join(patterns, "last").filter(contains_in_order(F.col("steps"), F.col("pattern"))).groupBy(
        F.array_join("pattern", " > ").alias("pattern")).agg(F.sum("n").alias("journeys"), F.sum("n_churned").alias("churned"))
    rate = ratio("churned", "journeys")
    return counted.select("pattern", "journeys", "churned", rate.alias("churn_rate"),
                          ratio(rate, F.lit(total.churned / total.journeys)).alias("lift"))
