"""Registry of the jobs exposed by the CLI. The first line of a job's docstring is used as its description."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cartage.analytics import (
    baskets,
    customers,
    estimates,
    fleet,
    relief,
    roads,
    sales,
    topic_health,
    tracks,
)
from cartage.models import (
    anomalies,
    churn,
    clusters,
    delay_risk,
    forecast,
    recommendations,
    segments,
)
from cartage.plans import (
    bronze,
    export,
    generation,
    gold,
    history,
    lakehouse,
    landing,
    layout,
    merges,
    publishing,
    refresh,
    silver,
    star,
)
from cartage.plans.layout import (
    GOLD_MONTHLY_SALES,
    SILVER_EVENTS,
    SILVER_SALES,
    SILVER_TELEMETRY,
)
from cartage.quality import audits, profiles, rejects
from cartage.streaming import (
    delays,
    events,
    flows,
    kpi_upkeep,
    kpis,
    monitors,
    silences,
    store_sales,
)

# Jobs that take a SparkSession and a directory of raw tables, grouped by subject.
JOBS_BY_SUBJECT: dict[str, list[Callable[..., DataFrame]]] = {
    "Sources": [
        generation.generate_sales_source,
        generation.generate_customer_source,
        generation.generate_telemetry_source,
        landing.land_sales_csv,
        landing.land_customers_json,
        landing.land_telemetry_xml,
        publishing.publish_truck_events,
    ],
    "Bronze, silver and gold": [
        bronze.bronze_sales_csv,
        bronze.bronze_customers_json,
        bronze.bronze_telemetry_xml,
        silver.silver_sales_clean,
        silver.silver_customers_clean,
        silver.silver_sales_enriched,
        silver.silver_telemetry_clean,
        gold.gold_customer_value,
        gold.gold_monthly_channel_sales,
        gold.gold_product_sales,
        gold.gold_fleet_summary,
        gold.top_customers,
        export.bi_csv_export,
        lakehouse.lakehouse_run_on_deliveries,
    ],
    "Later deliveries": [
        merges.sales_upsert,
        merges.customer_upsert,
        merges.telemetry_append_new,
        history.customer_history,
        history.sales_segment_as_of,
        refresh.gold_monthly_incremental,
        refresh.gold_customer_incremental,
        refresh.gold_customer_changes,
        star.sales_star_schema,
    ],
    "Data quality": [
        rejects.sales_rejects,
        rejects.telemetry_rejects,
        rejects.cleaning_reconciliation,
        rejects.duplicate_key_conflicts,
        profiles.raw_column_profile,
        profiles.sales_csv_type_inference,
        profiles.code_spelling_variants,
        profiles.conversion_losses,
        audits.sales_amount_audit,
        audits.unmatched_customers,
        audits.sales_delivery_effects,
        topic_health.event_lateness_report,
        topic_health.topic_offset_gaps,
    ],
    "Live jobs, run over the archive": [
        events.live_events_decode,
        events.live_events_quarantine,
        events.live_event_dedup,
        kpis.live_fleet_kpis,
        kpis.live_kpi_timed_log,
        kpis.live_kpi_history_restart,
        kpis.live_kpi_board,
        kpis.live_kpis_closed_windows,
        kpi_upkeep.fleet_kpis_backfill,
        monitors.live_sliding_alert_rate,
        monitors.live_truck_status,
        monitors.live_speed_vs_history,
        delays.live_delay_episodes,
        delays.live_delay_recovery,
        silences.live_truck_silences,
        flows.live_zone_transitions,
        store_sales.live_store_sales,
    ],
    "Sales and customers": [
        sales.sales_rollup,
        sales.monthly_channel_growth,
        sales.revenue_price_volume_bridge,
        sales.store_daily_trend,
        sales.top_products_per_city,
        sales.discount_response_fit,
        customers.customer_abc_classes,
        customers.customer_rfm_scores,
        customers.customer_cohort_retention,
        customers.rolling_active_customers,
        baskets.product_affinity_pairs,
        baskets.frequent_product_sets,
        estimates.approx_distinct_buyers,
        estimates.approx_ticket_percentiles,
        estimates.sales_stratified_sample,
    ],
    "Fleet and roads": [
        fleet.daily_sales_and_fleet,
        fleet.truck_daily_scorecard,
        fleet.truck_state_spells,
        fleet.zone_transitions,
        fleet.yard_capacity_hourly,
        tracks.truck_track_legs,
        tracks.truck_trips,
        tracks.truck_crawls,
        tracks.shared_truck_ids,
        roads.position_heatmap,
        roads.delay_hotspots,
        roads.workshop_travel_times,
        relief.nearest_relief_truck,
    ],
    "Models": [
        clusters.customer_clusters,
        churn.customer_churn_model,
        segments.missing_segment_model,
        recommendations.product_recommendations,
        forecast.store_sales_forecast,
        delay_risk.delay_risk_model,
        anomalies.telemetry_anomaly_scores,
    ],
}
JOBS = {job.__name__: job for jobs in JOBS_BY_SUBJECT.values() for job in jobs}

# Input tables for each report. Reports read only stored tables, which avoids cleaning the raw data again.
REPORT_INPUTS: dict[Callable[..., DataFrame], list[str]] = {
    sales.rollup_by_store: [SILVER_SALES],
    sales.channel_growth: [GOLD_MONTHLY_SALES],
    sales.revenue_bridge: [SILVER_SALES],
    sales.daily_trend: [SILVER_SALES],
    sales.best_sellers: [SILVER_SALES],
    sales.discount_response: [SILVER_SALES],
    audits.miscalculated_sales: [SILVER_SALES],
    customers.abc_classes: [SILVER_SALES],
    customers.rfm_scores: [SILVER_SALES],
    customers.cohort_retention: [SILVER_SALES],
    customers.active_buyers: [SILVER_SALES],
    baskets.product_affinities: [SILVER_SALES],
    baskets.frequent_bundles: [SILVER_SALES],
    estimates.ticket_percentiles: [SILVER_SALES],
    estimates.dashboard_sample: [SILVER_SALES],
    fleet.sales_beside_fleet: [SILVER_SALES, SILVER_TELEMETRY],
    fleet.daily_scorecards: [SILVER_TELEMETRY],
    fleet.state_spells: [SILVER_TELEMETRY],
    fleet.zone_flows: [SILVER_TELEMETRY],
    fleet.hourly_yard_capacity: [SILVER_TELEMETRY],
    topic_health.lateness_by_hour: [SILVER_EVENTS],
    tracks.track_legs: [SILVER_EVENTS],
    tracks.trips: [SILVER_EVENTS],
    tracks.crawls: [SILVER_EVENTS],
    roads.heatmap: [SILVER_EVENTS],
    roads.times_to_workshop: [SILVER_EVENTS],
    relief.nearest_relief: [SILVER_EVENTS],
}
REPORTS = {report.__name__: report for report in REPORT_INPUTS}

# Streaming jobs that take a stream of topic records, a lake and a trigger interval.
LIVE_TABLES: dict[str, Callable[..., StreamingQuery]] = {
    "events": events.start_decoding,
    "quarantine": events.start_quarantine,
    "unique_events": events.start_deduplication,
    "closed_windows": kpis.start_closed_windows,
    "board": kpis.start_board,
    "alert_rates": monitors.start_alert_rates,
    "truck_status": monitors.start_truck_status,
    "speed_comparison": monitors.start_speed_comparison,
    "episodes": delays.start_episodes,
    "recoveries": delays.start_recoveries,
    "silences": silences.start_silences,
    "zone_flows": flows.start_zone_flows,
}

# Streaming outputs that are merged on read from stored partial results, keyed by SQL view name.
LIVE_VIEWS: dict[str, tuple[str, Callable[..., DataFrame]]] = {
    "live_episodes": (layout.SILVER_EPISODE_PIECES, delays.read_episodes),
    "live_silences": (layout.SILVER_REPORTING_PIECES, silences.read_silences),
    "live_truck_status": (layout.GOLD_TRUCK_STATUS, monitors.read_truck_status),
}


def get_description(job: Callable) -> str:
    """Return the first line of the job's docstring as plain text."""
    return job.__doc__.splitlines()[0].replace("``", "")
