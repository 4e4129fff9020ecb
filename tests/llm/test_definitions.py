"""The corpus queries that SQL can state give the rows of their SQL, also when executors are lost."""

import pytest
from pyspark.sql import DataFrameWriter

from cartage.llm.decontamination import benchmark_overlap
from cartage.llm.near_duplicates import near_duplicate_groups
from cartage.llm.warc import archive_round_trip
from tests.support import assert_same_rows, run_reference_sql, collect_dicts
from tests.test_lost_executors import simulate_executor_loss


@pytest.mark.parametrize(
    "query", [benchmark_overlap, archive_round_trip, near_duplicate_groups]
)
def test_query_gives_the_rows_of_its_definition(spark, sample, query):
    assert_same_rows(
        collect_dicts(query(spark, sample)), run_reference_sql(query.__name__, sample)
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("query", [archive_round_trip, near_duplicate_groups])
def test_losing_the_executor_before_every_step_changes_no_row(
    spark, samples, monkeypatch, query
):
    write = DataFrameWriter.parquet
    data_dir = str(samples / "sf0.001")

    def write_after_a_loss(*arguments, **options):
        simulate_executor_loss(spark)
        write(*arguments, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_a_loss)
    result = query(spark, data_dir)
    simulate_executor_loss(spark)
    assert_same_rows(collect_dicts(result), run_reference_sql(query.__name__, data_dir))
