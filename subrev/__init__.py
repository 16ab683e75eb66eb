"""Subscription-revenue analytics on Spark.

Raw billing exports (customers, plans, subscription periods, lifecycle events and
payment attempts) are cleaned, modelled into a star schema and turned into revenue
metrics: the monthly recurring revenue (MRR) bridge, churn, cohorts, lifetime value,
billing schedules and data-quality reports. Every model is a function from
DataFrames to a DataFrame, so Catalyst plans each report as one query.
"""

__version__ = "0.1.0"
