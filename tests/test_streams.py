"""Streaming jobs on small feeds written by the tests."""

from subrev.streaming.feeds import feed
from subrev.streaming.jobs import late_event_watermark_audit, read_watermark_audit
from tests.raw_rows import EVENTS, d, ts


def arrive(spark, folder, *days):
    """Append one file of events, given as (event date, day of arrival)."""
    rows = [(n, 1, "created", d(event), None, "2", ts(f"{loaded} 00:00:00")) for n, (event, loaded) in enumerate(days)]
    spark.createDataFrame(rows, EVENTS).coalesce(1).write.mode("append").parquet(folder)


def test_late_arrivals_over_restarts_and_new_progress(spark, tmp_path):
    schema = spark.createDataFrame([], EVENTS).schema
    target = f"{tmp_path}/audit"

    def run(name):
        late_event_watermark_audit(feed(spark, f"{tmp_path}/{name}", schema), target, f"{tmp_path}/{name}-progress")
        return sorted(map(tuple, read_watermark_audit(spark, target).collect()))

    arrive(spark, f"{tmp_path}/old", ("2024-01-20", "2024-01-20"), ("2024-01-12", "2024-01-21"), ("2024-01-13", "2024-01-21"))
    assert run("old") == [(d("2024-01-01"), 3, 1)]
    assert run("old") == [(d("2024-01-01"), 3, 1)]
    arrive(spark, f"{tmp_path}/old", ("2024-02-20", "2024-02-20"), ("2024-01-10", "2024-02-20"))
    assert run("old") == [(d("2024-01-01"), 4, 2), (d("2024-02-01"), 1, 0)]
    # Another feed with progress of its own goes on from the latest event date known to the target.
    arrive(spark, f"{tmp_path}/new", ("2024-02-12", "2024-03-01"), ("2024-02-13", "2024-03-01"))
    assert run("new") == [(d("2024-01-01"), 4, 2), (d("2024-02-01"), 3, 1)]
