"""Every query that SQL can state is compared with its DuckDB text."""

import pytest

from creditflow import jobs
from creditflow.operators import analytics, audit, derived, journeys, models

from tables import data_dir, duck, duck_rows, spark_rows

CASES = {
    "assemble_journeys": (jobs.assemble_journeys, journeys.ASSEMBLE_JOURNEYS_SQL),
    "empty_journeys": (jobs.empty_journeys, journeys.EMPTY_JOURNEYS_SQL),
    "last_touch": (jobs.last_touch_attribution, models.LAST_TOUCH_SQL),
    "first_touch": (jobs.first_touch_attribution, models.FIRST_TOUCH_SQL),
    "linear": (jobs.linear_attribution, models.LINEAR_SQL),
    "position_based": (jobs.position_based_attribution, models.POSITION_BASED_SQL),
    "time_decay": (jobs.time_decay_attribution, models.TIME_DECAY_SQL),
    "spend_by_channel": (jobs.spend_by_channel, analytics.SPEND_BY_CHANNEL_SQL),
    "channel_performance": (jobs.channel_performance, analytics.CHANNEL_PERFORMANCE_SQL),
    "campaign_performance": (jobs.campaign_performance, analytics.CAMPAIGN_PERFORMANCE_SQL),
    "model_comparison": (jobs.model_comparison, analytics.MODEL_COMPARISON_SQL),
    "comparison_totals": (jobs.comparison_totals, analytics.COMPARISON_TOTALS_SQL),
    "timeseries_revenue": (jobs.timeseries_revenue, analytics.TIMESERIES_REVENUE_SQL),
    "top_journeys": (jobs.top_journeys, analytics.TOP_JOURNEYS_SQL),
    "recent_runs": (jobs.recent_runs, analytics.RECENT_RUNS_SQL),
    "quarantine_breakdown": (jobs.quarantine_breakdown, analytics.QUARANTINE_BREAKDOWN_SQL),
    "table_row_counts": (jobs.table_row_counts, analytics.TABLE_ROW_COUNTS_SQL),
    "conversion_date_range": (jobs.conversion_date_range, analytics.CONVERSION_DATE_RANGE_SQL),
    "top_normalized_reasons": (jobs.top_normalized_reasons, derived.TOP_NORMALIZED_REASONS_SQL),
    "caught_rate": (jobs.caught_rate, derived.CAUGHT_RATE_SQL),
    "latest_runs_duration": (jobs.latest_runs_duration, derived.LATEST_RUNS_DURATION_SQL),
    "dataset_summary": (jobs.dataset_summary, audit.DATASET_SUMMARY_SQL),
    "channel_breakdown": (jobs.channel_breakdown, audit.CHANNEL_BREAKDOWN_SQL),
    "touches_before_conversion": (jobs.touches_before_conversion,
                                  audit.TOUCHES_BEFORE_CONVERSION_SQL),
    "spend_vs_observed": (jobs.spend_vs_observed, audit.SPEND_VS_OBSERVED_SQL),
    "opening_closing_channels": (jobs.opening_closing_channels,
                                 audit.OPENING_CLOSING_CHANNELS_SQL),
    "duplicate_key_audit": (jobs.duplicate_key_audit, audit.DUPLICATE_KEY_AUDIT_SQL),
    "counter_identity_audit": (jobs.counter_identity_audit, audit.COUNTER_IDENTITY_AUDIT_SQL),
    "out_of_window_rows": (jobs.out_of_window_rows, audit.OUT_OF_WINDOW_ROWS_SQL),
    "late_arrival_profile": (jobs.late_arrival_profile, audit.LATE_ARRIVAL_PROFILE_SQL),
    "source_date_range_scan": (jobs.source_date_range_scan, audit.SOURCE_DATE_RANGE_SCAN_SQL),
    "quarantine_counts": (jobs.quarantine_counts, audit.QUARANTINE_COUNTS_SQL),
    "attribution_run_stats": (jobs.attribution_run_stats, audit.ATTRIBUTION_RUN_STATS_SQL),
    "revenue_reconciliation": (jobs.revenue_reconciliation, audit.REVENUE_RECONCILIATION_SQL),
    "dashboard_summary": (jobs.dashboard_summary, analytics.DASHBOARD_SUMMARY_SQL),
    "relative_credit": (jobs.relative_credit, derived.RELATIVE_CREDIT_SQL),
    "channel_path_transitions": (jobs.channel_path_transitions,
                                 derived.CHANNEL_PATH_TRANSITIONS_SQL),
    "side_by_side_models": (jobs.side_by_side_models, derived.SIDE_BY_SIDE_MODELS_SQL),
    "headline_disagreement": (jobs.headline_disagreement, derived.HEADLINE_DISAGREEMENT_SQL),
    "comparison_matrix": (jobs.comparison_matrix, derived.COMPARISON_MATRIX_SQL),
    "journey_credit_overlay": (jobs.journey_credit_overlay, derived.JOURNEY_CREDIT_OVERLAY_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, scale, name):
    base = data_dir(scale)
    job, sql = CASES[name]
    assert spark_rows(job(spark, base)) == duck_rows(duck(base), sql)
