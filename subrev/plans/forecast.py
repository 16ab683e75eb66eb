"""Forward-looking reports: a twelve-month MRR forecast and a churn-risk score.

Both learn only from what the tables recorded: the forecast from observed
lifecycle rates, new-business inflow and the current plan mix; the score from
features known at a cutoff, trained on earlier cutoffs labelled the same way.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subrev.functions import month_index
from subrev.functions.numeric import money
from subrev.operators.lookup import lookup_join
from subrev.plans import lifecycle
from subrev.plans.params import CHURN_CUTOFF, CHURN_HORIZON_DAYS, LAST_MONTH
from subrev.session import work_dir


def mrr_forecast_12m(rates: DataFrame, movements: DataFrame, plans: DataFrame, tier_month: DataFrame,
                     start_month: dt.date = LAST_MONTH, steps: int = 12, inflow_months: int = 12) -> DataFrame:
    """Forecast MRR for the ``steps`` months after ``start_month``.

    Subscriptions per tier evolve with the observed monthly transition and
    churn rates; every month adds the average monthly inflow of new and
    reactivated subscriptions per tier over the last ``inflow_months`` months.
    Each tier is valued at its current MRR per subscription.
    """
    matrix = lifecycle.transition_matrix(rates, movements, plans)
    x0 = lifecycle.tier_start_vector(rates, tier_month, start_month)
    last = F.lit(start_month).cast("date")
    first = F.add_months(last, -(inflow_months - 1))
    tiers = plans.select(F.col("plan_id").cast("string").alias("_k"), F.col("tier").alias("state"))
    arrivals = lookup_join(
        movements.filter(F.col("movement_type").isin("new", "reactivation")
                         & (F.col("event_month") >= first) & (F.col("event_month") <= last)),
        tiers, F.col("new_plan_id") == F.col("_k"), "inner")
    inflow = (arrivals.groupBy("state").agg((F.count(F.lit(1)) / F.lit(float(inflow_months))).alias("x"))
              .join(rates.select(F.col("tier").alias("state")), "state", "left_semi"))
    value = (tier_month.filter(F.col("month") == last)
             .select(F.col("tier").alias("state"),
                     (F.col("mrr").cast("double") / F.col("active_subscriptions")).alias("mrr_per_subscription")))
    steps_df = lifecycle.project(matrix, x0, steps, inflow)
    valued = steps_df.join(value, "state", "left")
    active = F.col("state") != "churned"
    return valued.groupBy("step").agg(
        F.sum(F.when(active, F.col("x")).otherwise(0.0)).alias("forecast_subscriptions"),
        money(F.sum(F.when(active, F.col("x") * F.coalesce("mrr_per_subscription", F.lit(0.0))))
              ).alias("forecast_mrr")
    ).select(F.add_months(last, F.col("step")).alias("month"), "step", "forecast_subscriptions", "forecast_mrr")


# Features of the churn-risk model, all computed from rows dated on or before the cutoff.
CHURN_FEATURES = ("mrr", "is_free", "annual", "periods", "tenure_months", "months_on_plan", "movements",
                  "past_churns", "downgrades_180d", "upgrades_180d", "failed_90d", "succeeded_90d",
                  "days_since_movement")


def on_each_day(df: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Every row of ``df`` once per day, which is in the column ``cutoff``."""
    return df.withColumn("cutoff", F.explode(F.array(*[F.lit(day).cast("date") for day in days])))


def churn_features(periods: DataFrame, movements: DataFrame, payments: DataFrame, plans: DataFrame,
                   customers: DataFrame, cutoffs: Sequence[dt.date]) -> DataFrame:
    """One row per ``cutoff`` and customer holding a period in force on that day, with
    features known by then. Periods are in force when start_date <= cutoff < valid_date;
    end dates after the cutoff are not used. Each table is read once for all cutoffs."""
    c, key = F.col("cutoff"), ["customer_id", "cutoff"]
    annual = plans.select("plan_id", (F.col("billing_interval") == "annual").cast("int").alias("_annual"))
    in_force = on_each_day(periods, cutoffs).filter((F.col("start_date") <= c) & (c < F.col("valid_date")))
    held = lookup_join(in_force, annual, "plan_id", "left")
    base = held.groupBy(*key).agg(
        F.sum("mrr").cast("double").alias("mrr"), F.count(F.lit(1)).cast("double").alias("periods"),
        F.max(F.coalesce("_annual", F.lit(0))).cast("double").alias("annual"),
        F.max("start_date").alias("_latest_start"))
    m = F.col("movement_type")
    past = on_each_day(movements, cutoffs).filter(F.col("event_date") <= c)
    moves = past.groupBy(*key).agg(
        F.count(F.lit(1)).cast("double").alias("movements"),
        F.count(F.when(m == "churn", 1)).cast("double").alias("past_churns"),
        F.count(F.when((m == "contraction") & (F.col("event_date") > F.date_sub(c, 180)), 1))
        .cast("double").alias("downgrades_180d"),
        F.count(F.when((m == "expansion") & (F.col("event_date") > F.date_sub(c, 180)), 1))
        .cast("double").alias("upgrades_180d"),
        F.max("event_date").alias("_last_move"))
    recent = on_each_day(payments, cutoffs).filter(
        (F.col("payment_date") <= c) & (F.col("payment_date") > F.date_sub(c, 90)))
    per_sub = recent.groupBy("subscription_id", "cutoff").agg(
        F.count(F.when(F.col("status") == "failed", 1)).alias("_f"),
        F.count(F.when(F.col("status") == "succeeded", 1)).alias("_s"))
    owners = periods.select("subscription_id", "customer_id").distinct()
    pays = per_sub.join(owners, "subscription_id").groupBy(*key).agg(
        F.sum("_f").cast("double").alias("failed_90d"), F.sum("_s").cast("double").alias("succeeded_90d"))
    out = (base.join(moves, key, "left").join(pays, key, "left")
           .join(customers.select("customer_id", "signup_date"), "customer_id", "left"))
    return out.select(
        *key, "mrr", (F.col("mrr") == 0).cast("double").alias("is_free"), "annual", "periods",
        F.coalesce((month_index(c) - month_index("signup_date")).cast("double"), F.lit(0.0)).alias("tenure_months"),
        (month_index(c) - month_index("_latest_start")).cast("double").alias("months_on_plan"),
        *[F.coalesce(F.col(n), F.lit(0.0)).alias(n) for n in
          ("movements", "past_churns", "downgrades_180d", "upgrades_180d", "failed_90d", "succeeded_90d")],
        F.coalesce(F.datediff(c, "_last_move").cast("double"), F.lit(3650.0)).alias("days_since_movement"))


def churn_labels(movements: DataFrame, *cutoffs: dt.date, horizon_days: int = CHURN_HORIZON_DAYS) -> DataFrame:
    """Customers with a churn movement in (cutoff, cutoff + horizon], for each cutoff."""
    c, day = F.col("cutoff"), F.col("event_date")
    return (on_each_day(movements.filter(F.col("movement_type") == "churn"), cutoffs)
            .filter((day > c) & (day <= F.date_add(c, horizon_days)))
            .select("customer_id", "cutoff").distinct().withColumn("label", F.lit(1.0)))


def training_cutoffs(cutoff: dt.date, horizon_days: int = CHURN_HORIZON_DAYS, count: int = 8) -> list[dt.date]:
    """Quarter ends before ``cutoff`` whose label window closes by ``cutoff``."""
    out = []
    y, q = cutoff.year, (cutoff.month - 1) // 3
    while len(out) < count:
        q -= 1
        if q < 0:
            y, q = y - 1, 3
        end = dt.date(y, 3 * q + 3, 1)
        end = (end.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
        if end + dt.timedelta(days=horizon_days) <= cutoff:
            out.append(end)
    return sorted(out)


def churn_propensity(periods: DataFrame, movements: DataFrame, payments: DataFrame, plans: DataFrame,
                     customers: DataFrame, cutoff: dt.date = CHURN_CUTOFF,
                     horizon_days: int = CHURN_HORIZON_DAYS) -> DataFrame:
    """Score each customer holding a period on ``cutoff`` for the risk of cancelling
    within ``horizon_days``.

    A logistic regression (Spark MLlib, trained with distributed aggregation) is
    fitted on earlier quarter-end cutoffs whose outcome window closed by the
    cutoff, using only rows dated on or before each training cutoff.
    """
    spark, earlier = periods.sparkSession, training_cutoffs(cutoff, horizon_days)
    path = f"{work_dir(spark, 'churn-features')}/features"
    churn_features(periods, movements, payments, plans, customers, [*earlier, cutoff]).write.parquet(path)
    features, is_training = spark.read.parquet(path), F.col("cutoff") < F.lit(cutoff)
    labels = churn_labels(movements, *earlier, horizon_days=horizon_days)
    train = features.filter(is_training).join(labels, ["customer_id", "cutoff"], "left").fillna(0.0, ["label"]).select(
        "label", *CHURN_FEATURES).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        assembler = VectorAssembler(inputCols=list(CHURN_FEATURES), outputCol="raw_features")
        scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
        model = Pipeline(stages=[assembler, scaler, LogisticRegression(maxIter=50, regParam=0.001)]).fit(train)
    finally:
        train.unpersist()
    scored = model.transform(features.filter(~is_training))
    return scored.select("customer_id", vector_to_array("probability")[1].alias("churn_score"))
