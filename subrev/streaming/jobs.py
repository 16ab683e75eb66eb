"""Streaming versions of the MRR bridge, payment deduplication, customer state and
the late-arrival audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subrev.functions import month_start
from subrev.operators.dedup import first_per_key
from subrev.operators.ranking import max_before
from subrev.plans import intermediate, marts, staging
from subrev.sources.publish import publish, read_current
from subrev.sources.upsert import LatestVersionTable
from subrev.streaming.feeds import committed_batches, read_batches, run_id, write_batch


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def mrr_bridge_stream(events: DataFrame, subs: DataFrame, plans: DataFrame, target: str,
                      checkpoint: str) -> None:
    """Keep the monthly MRR bridge current from the event feed.

    Movements are priced with a stream-static join, summed per event month in a
    streaming aggregation (state: one row per month), and every micro-batch
    publishes the whole bridge with its running ending MRR. A late event lands
    in its own month and the next publication carries the revised balances.
    """
    movements = intermediate.int_mrr_movements(staging.stg_subscription_events(events), subs, plans)
    monthly = marts.monthly_bridge(movements)

    def publish_bridge(batch: DataFrame, batch_id: int) -> None:
        publish(marts.with_ending_mrr(batch), target)

    _run(monthly.writeStream.outputMode("complete").foreachBatch(publish_bridge)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def payments_stream_dedup(payments: DataFrame, target: str, checkpoint: str) -> None:
    """Keep one row per payment id from the charge feed, the latest version winning.

    The stream itself holds no state: each micro-batch is cleaned and merged
    into a latest-version table. The merge keeps, per id, the first version
    under the staging order, which does not depend on arrival order, so a
    replayed batch changes nothing, and a run with new progress adds its rows.
    """
    table = LatestVersionTable(payments.sparkSession, target, ["payment_id"], staging.PAYMENT_VERSION_ORDER)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(staging.clean_payments(batch))

    _run(payments.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())


def read_latest_payments(spark, target: str) -> DataFrame:
    """The deduplicated payments table kept by ``payments_stream_dedup``."""
    return LatestVersionTable(spark, target, ["payment_id"], staging.PAYMENT_VERSION_ORDER).read()


# Order of a customer's movements, latest first; the first one is the current state.
STATE_ORDER = (("event_date", True), ("event_id", True), ("new_plan_id", True), ("new_mrr", True),
               ("movement_type", True))
_STATE_COLUMNS = ("customer_id", "event_date", "event_id", "new_plan_id", "new_mrr", "movement_type")


def customer_state_stream(events: DataFrame, subs: DataFrame, plans: DataFrame, target: str,
                          checkpoint: str) -> None:
    """Each customer's current plan and MRR from the event feed.

    The current state is the movement with the latest event date (then the
    larger event id). Each micro-batch's movements are reduced to one per
    customer and merged into a latest-version table keyed by
    customer, so a late event older than the current state never replaces it,
    arrival order does not matter, and a replayed batch changes nothing. The
    stream keeps no state of its own.
    """
    table = LatestVersionTable(events.sparkSession, target, ["customer_id"], STATE_ORDER)
    movements = intermediate.int_mrr_movements(staging.stg_subscription_events(events), subs, plans)
    moves = movements.filter(F.col("movement_type") != "other").select(*_STATE_COLUMNS)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(first_per_key(batch, ["customer_id"], STATE_ORDER))

    _run(moves.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())


def read_customer_state(spark, target: str) -> DataFrame:
    """Current state per customer kept by ``customer_state_stream``."""
    latest = LatestVersionTable(spark, target, ["customer_id"], STATE_ORDER).read()
    return latest.select(
        "customer_id", F.col("new_plan_id").alias("current_plan_id"), F.col("new_mrr").alias("current_mrr"),
        (F.col("movement_type") != "churn").alias("is_active"), F.col("event_date").alias("last_event_date"),
        F.col("event_id").alias("last_event_id"))


# Event-time watermark delay of the late-arrival audit.
WATERMARK_DELAY_DAYS = 7
_COUNTS = "event_month date, events bigint, behind bigint"


def late_event_watermark_audit(events: DataFrame, target: str, checkpoint: str,
                               delay_days: int = WATERMARK_DELAY_DAYS) -> None:
    """Count, per event month, events arriving behind a watermark of the latest
    event date seen so far minus ``delay_days``.

    "Seen so far" means rows that arrived strictly earlier: earlier micro-batches
    (their maximum is kept in a committed state log) and, within a batch, rows
    with a smaller arrival time. Each batch's counts are committed once, so a
    replayed batch is not counted twice. A run with new progress adds its events to
    those of the target, so it must read a feed that the target has not seen.
    """
    def audit(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        run = run_id(spark)
        # Each batch's state already folds in all earlier ones of its run, so the latest of every run suffices.
        latest_states = {r: path for r, b, path in committed_batches(spark, f"{target}/state") if r != run or b < batch_id}
        prior = (spark.read.parquet(*latest_states.values()).agg(F.max("max_event_date")).first()[0]
                 if latest_states else None)
        rows = max_before(batch, "loaded_at", "event_date", "seen")
        latest = F.greatest(F.col("seen"), F.lit(prior).cast("date"))
        behind = F.col("event_date") < F.date_sub(latest, delay_days)
        counts = rows.groupBy(month_start("event_date").alias("event_month")).agg(
            F.count(F.lit(1)).alias("events"), F.count(F.when(behind, 1)).alias("behind"))
        write_batch(counts, f"{target}/counts", run, batch_id)
        state = batch.agg(F.max("event_date").alias("max_event_date")).select(
            F.lit(batch_id).cast("bigint").alias("batch_id"),
            F.greatest("max_event_date", F.lit(prior).cast("date")).alias("max_event_date"))
        write_batch(state, f"{target}/state", run, batch_id)

    _run(events.writeStream.foreachBatch(audit).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())


def read_watermark_audit(spark, target: str) -> DataFrame:
    """The audit result over every committed batch."""
    counts = read_batches(spark, f"{target}/counts", _COUNTS)
    return counts.groupBy("event_month").agg(F.sum("events").cast("bigint").alias("events"),
                                             F.sum("behind").cast("bigint").alias("behind"))


def read_published(spark, target: str) -> DataFrame:
    return read_current(spark, target)
