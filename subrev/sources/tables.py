"""Access to the five raw billing tables.

Tables are read lazily, one DataFrame per table, so every model only scans the
columns and row groups its plan needs (Parquet column pruning and predicate
pushdown happen in the scan).
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# The raw billing tables, in load order.
RAW_TABLES = ("customers", "plans", "subscriptions", "subscription_events", "payments")


def read_raw(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One raw table stored as ``<folder>/<name>.<fmt>`` (a file or a folder)."""
    path = os.path.join(folder, f"{name}.{fmt}") if fmt == "parquet" else os.path.join(folder, name)
    return spark.read.format(fmt).load(path)


@dataclass
class RawTables:
    """Lazily opened raw tables of one dataset.

    ``frames`` may be given directly (for example tables read from a raw
    namespace, or rows built in a test); otherwise tables are read from
    ``folder`` on first use.
    """

    spark: SparkSession
    folder: str | None = None
    frames: dict = field(default_factory=dict)

    @classmethod
    def parquet(cls, spark: SparkSession, folder: str) -> "RawTables":
        return cls(spark, folder)

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "RawTables":
        return cls(spark, None, dict(frames))

    def table(self, name: str) -> DataFrame:
        if name not in self.frames:
            if self.folder is None:
                raise KeyError(f"table {name!r} was not given")
            self.frames[name] = read_raw(self.spark, self.folder, name)
        return self.frames[name]

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def plans(self) -> DataFrame:
        return self.table("plans")

    @property
    def subscriptions(self) -> DataFrame:
        return self.table("subscriptions")

    @property
    def subscription_events(self) -> DataFrame:
        return self.table("subscription_events")

    @property
    def payments(self) -> DataFrame:
        return self.table("payments")
