"""Regression tests for the physical plan properties that keep jobs efficient at scale."""

import re

import pytest

from cartage.analytics import fleet, roads, sales, topic_health
from cartage.plans import gold, silver, star
from cartage.quality import rejects
from cartage.sources.payloads import load_events
from cartage.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("size", ["sf0.001", "sf0.1"])
def test_deduplication_uses_partial_aggregation_and_one_shuffle_at_any_size(
    spark, samples, plan_of, size
):
    post_shuffle, pre_shuffle = plan_of(
        silver.silver_sales_clean(spark, str(samples / size))
    ).split("Exchange")
    assert "partial_max" in pre_shuffle
    assert "Window" not in post_shuffle


def test_payload_is_parsed_once_when_filtering_on_its_fields(spark, awkward, plan_of):
    plan = plan_of(load_events(spark, awkward).where("lat > 0 AND zona IS NOT NULL"))
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan


def test_top_customers_avoids_global_sort(spark, awkward, plan_of):
    plan = plan_of(gold.top_customers(spark, awkward))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_top_products_applies_group_limit_before_shuffle(spark, awkward, plan_of):
    assert re.search(
        r"WindowGroupLimit .*, 5, Partial",
        plan_of(sales.top_products_per_city(spark, awkward)),
    )


def test_customer_master_is_broadcast_only_below_threshold(
    spark, awkward, plan_of, configure
):
    assert "BroadcastHashJoin" in plan_of(silver.load_enriched_sales(spark, awkward))
    configure("spark.sql.autoBroadcastJoinThreshold", "100")
    plan = plan_of(silver.load_enriched_sales(spark, awkward))
    assert "Broadcast" not in plan
    assert re.search(r"hashpartitioning\(id_cliente#\w+, _salt#", plan)


def test_mart_prunes_unused_silver_columns(spark, awkward, plan_of):
    plan = plan_of(
        gold.build_product_sales(silver.silver_sales_enriched(spark, awkward))
    )
    assert "ReadSchema: struct<id_producto:bigint,cantidad:int,monto:double>" in plan
    assert "Join" not in plan


@pytest.mark.parametrize(
    "job", [fleet.zone_transitions, roads.position_heatmap, sales.sales_rollup]
)
def test_report_scans_table_once_and_stays_in_jvm(spark, awkward, plan_of, job):
    plan = plan_of(job(spark, awkward))
    assert plan.count("FileScan") == 1
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.usefixtures("as_if_large")
def test_exact_duplicates_are_aggregated_before_shuffling_wide_rows(
    spark, awkward, plan_of
):
    plan = plan_of(rejects.find_key_conflicts(read_table(spark, awkward, "ventas")))
    *shuffles, pre_shuffle = plan[: plan.index("FileScan")].split("Exchange")
    assert len(shuffles) == 2 and "partial_count" in pre_shuffle
    assert plan.count("FileScan") == 2 and "SortMergeJoin" not in plan


@pytest.mark.usefixtures("as_if_large")
def test_lateness_report_avoids_global_sort_and_shuffles_events_once(
    spark, awkward, plan_of
):
    plan = plan_of(topic_health.event_lateness_report(spark, awkward))
    assert "rangepartitioning" not in plan
    assert len(re.findall(r"Exchange .*\n[ :+-]*Project .*zona", plan)) == 1


def test_customer_dimension_is_built_without_broadcasting_customer_master(
    spark, awkward, lake, written
):
    sales_df = silver.silver_sales_enriched(spark, awkward, lake.root)
    star.load_star_schema(lake, sales_df, star.read_current_customers(lake))
    (plan,) = written("/_dim_cliente/")
    assert re.search("SortMergeJoin .*id_cliente", plan)
    assert not re.search("BroadcastHashJoin .*id_cliente", plan)
