"""The model graph over one set of raw tables.

``Models`` wires the staging, intermediate and mart functions together the way
the warehouse layers depend on each other. Each property returns a lazy
DataFrame; nothing runs until a report is written or collected, and Catalyst
optimizes each report as a whole.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from subrev.plans import intermediate, marts, staging
from subrev.sources.tables import RawTables


class Models:
    def __init__(self, raw: RawTables):
        self.raw = raw
        self.spark = raw.spark

    @classmethod
    def parquet(cls, spark: SparkSession, folder: str) -> "Models":
        return cls(RawTables.parquet(spark, folder))

    # staging
    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw.customers)

    @cached_property
    def stg_plans(self) -> DataFrame:
        return staging.stg_plans(self.raw.plans)

    @cached_property
    def stg_subscriptions(self) -> DataFrame:
        return staging.stg_subscriptions(self.raw.subscriptions)

    @cached_property
    def stg_subscription_events(self) -> DataFrame:
        return staging.stg_subscription_events(self.raw.subscription_events)

    @cached_property
    def stg_payments(self) -> DataFrame:
        return staging.stg_payments(self.raw.payments)

    # intermediate
    @cached_property
    def int_subscription_periods(self) -> DataFrame:
        return intermediate.int_subscription_periods(self.stg_subscriptions, self.stg_plans)

    @cached_property
    def int_customer_cohorts(self) -> DataFrame:
        return intermediate.int_customer_cohorts(self.stg_customers, self.stg_subscriptions, self.stg_plans)

    @cached_property
    def int_mrr_movements(self) -> DataFrame:
        return intermediate.int_mrr_movements(self.stg_subscription_events, self.stg_subscriptions,
                                              self.stg_plans)

    # marts
    @cached_property
    def dim_plans(self) -> DataFrame:
        return marts.dim_plans(self.stg_plans)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return marts.dim_customers(self.int_customer_cohorts, self.stg_subscriptions, self.stg_payments)

    @cached_property
    def fct_mrr_by_month(self) -> DataFrame:
        return marts.fct_mrr_by_month(self.int_mrr_movements)

    @cached_property
    def fct_churn(self) -> DataFrame:
        return marts.fct_churn(self.int_mrr_movements, self.stg_plans)

    @cached_property
    def fct_payments(self) -> DataFrame:
        return marts.fct_payments(self.stg_payments, self.stg_subscriptions, self.raw.payments)
