"""Tests that multi-stage jobs return the same rows when shuffle output and cached blocks are lost between stages."""

import pytest
from pyspark.sql import DataFrameWriter

from cartage.catalog import JOBS
from tests.support import assert_same_rows, run_reference_sql, collect_dicts

MULTI_STAGE_JOBS = [
    "sales_segment_as_of",
    "customer_abc_classes",
    "truck_trips",
    "delay_hotspots",
    "live_event_dedup",
    "live_sliding_alert_rate",
    "live_store_sales",
]


def simulate_executor_loss(spark) -> None:
    """Drop the single local executor's shuffle output and cached blocks, as Spark does when an executor is lost."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("job", MULTI_STAGE_JOBS)
def test_job_matches_reference_sql_after_executor_loss(
    spark, awkward, monkeypatch, job
):
    original_write = DataFrameWriter.parquet

    def write_after_executor_loss(writer, path):
        simulate_executor_loss(spark)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_executor_loss)
    result_df = JOBS[job](spark, awkward)
    for _ in range(2):
        assert_same_rows(collect_dicts(result_df), run_reference_sql(job, awkward))
        simulate_executor_loss(spark)
