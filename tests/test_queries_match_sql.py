"""Test that every query with an exact result matches its independent reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.compare import assert_matches_sql
from tidemark.plans.alerts import queries as alerts
from tidemark.plans.alerts import sql as alerts_sql
from tidemark.plans.bronze import queries as bronze
from tidemark.plans.bronze import sql as bronze_sql
from tidemark.plans.daily import queries as daily
from tidemark.plans.daily import sql as daily_sql
from tidemark.plans.dashboard import queries as dashboard
from tidemark.plans.dashboard import sql as dashboard_sql
from tidemark.plans.feeds import queries as feeds
from tidemark.plans.feeds import sql as feeds_sql
from tidemark.plans.forecasts import queries as forecasts
from tidemark.plans.forecasts import sql as forecasts_sql
from tidemark.plans.gold import queries as gold
from tidemark.plans.gold import sql as gold_sql
from tidemark.plans.ingest import queries as ingest
from tidemark.plans.ingest import sql as ingest_sql
from tidemark.plans.market import queries as market
from tidemark.plans.market import sql as market_sql
from tidemark.plans.owners import queries as owners
from tidemark.plans.owners import sql as owners_sql
from tidemark.plans.quality import queries as quality
from tidemark.plans.quality import sql as quality_sql
from tidemark.plans.staging import queries as staging
from tidemark.plans.staging import sql as staging_sql

SQL_BY_QUERY = {
    ingest.api_rate_audit: ingest_sql.RATE_AUDIT,
    ingest.api_retry_audit: ingest_sql.RETRY_AUDIT,
    ingest.api_quota_usage: ingest_sql.QUOTA_USAGE,
    bronze.bronze_reconcile: bronze_sql.FILE_STATUS,
    bronze.bronze_rejected_records: bronze_sql.REJECTED_RECORDS,
    bronze.bronze_repeated_files: bronze_sql.DUPLICATE_FILES,
    bronze.bronze_field_drift: bronze_sql.SCHEMA_DRIFT,
    bronze.bronze_first_record: bronze_sql.FIRST_RECORDS,
    bronze.bronze_compaction: bronze_sql.COMPACTION_COUNTS,
    staging.stage_pool_snapshots: staging_sql.STAGED_POOLS,
    staging.stage_flow_records: staging_sql.STAGED_FLOWS,
    staging.stage_subnet_snapshots: staging_sql.STAGED_SUBNETS,
    staging.stage_dereg_standings: staging_sql.STAGED_STANDINGS,
    staging.stage_validator_yields: staging_sql.STAGED_YIELDS,
    staging.stage_transfers: staging_sql.STAGED_TRANSFERS,
    staging.staging_null_rates: staging_sql.NULL_RATES,
    gold.pool_daily_close: gold_sql.DAILY_CLOSES_WITH_COUNTS,
    gold.flow_daily_totals: gold_sql.FLOW_TOTALS,
    gold.flow_daily_deduplicated: gold_sql.DEDUPLICATED_FLOW_TOTALS,
    gold.subnet_current_attributes: gold_sql.CURRENT_ATTRIBUTES,
    gold.subnet_daily_metrics: gold_sql.DAILY_FACT,
    gold.subnet_latest_ranked: gold_sql.RANKED_LATEST,
    gold.gold_build: gold_sql.GOLD_FROM_BRONZE,
    gold.gold_build_from_archive: gold_sql.GOLD_FROM_BRONZE,
    gold.gold_data_tests: gold_sql.DATA_TESTS,
    gold.gold_incremental_merge: gold_sql.MERGED_FACT,
    gold.gold_publish: gold_sql.PUBLISHED_TOTALS,
    gold.gold_rebuild_range: gold_sql.REBUILT_RANGE,
    gold.gold_restatements: gold_sql.RESTATEMENTS,
    gold.gold_time_travel: gold_sql.LATEST_VERSIONS,
    market.pool_daily_candles: market_sql.DAILY_CANDLES,
    market.calendar_metrics: market_sql.CALENDAR_METRICS,
    market.network_daily_totals: market_sql.NETWORK_TOTALS,
    market.subnet_attribute_history: market_sql.ATTRIBUTE_VERSIONS,
    market.daily_attributes_as_of: market_sql.ATTRIBUTES_AS_OF,
    market.dereg_rank_history: market_sql.RANK_HISTORY,
    market.dereg_ema_rank: market_sql.EMA_RANK,
    market.dereg_feed_rank: market_sql.FEED_RANK,
    alerts.alert_check: alerts_sql.MESSAGES,
    alerts.alert_digest: alerts_sql.DIGEST_CHUNKS,
    alerts.alert_history: alerts_sql.HISTORICAL_ALERTS,
    alerts.alert_episodes: alerts_sql.EPISODES,
    alerts.alert_threshold_backtest: alerts_sql.THRESHOLD_BACKTEST,
    alerts.alert_repeat_effects: alerts_sql.DUPLICATE_EFFECTS,
    alerts.subnet_yield_history: alerts_sql.YIELD_HISTORY,
    alerts.alert_yield_trap: alerts_sql.YIELD_TRAPS,
    owners.emission_by_owner: owners_sql.EMISSION_BY_OWNER,
    owners.alert_owner_sell: owners_sql.OWNER_SALES,
    owners.owner_sell_price_impact: owners_sql.PRICE_IMPACT,
    owners.owner_funds_trace: owners_sql.FUNDS_TRACE,
    owners.owner_wallet_clusters: owners_sql.WALLET_CLUSTERS,
    dashboard.dashboard_export: dashboard_sql.EXPORT_MANIFEST,
    dashboard.dashboard_kpis: dashboard_sql.KPIS,
    dashboard.dashboard_screener: dashboard_sql.SCREENER,
    dashboard.dashboard_flow_anomalies: dashboard_sql.FLOW_ANOMALIES,
    dashboard.dashboard_emission_trend: dashboard_sql.EMISSION_TREND,
    dashboard.subnet_page_header: dashboard_sql.PAGE_HEADER,
    dashboard.subnet_page_history: dashboard_sql.PAGE_HISTORY,
    daily.daily_run: daily_sql.RUN_SUMMARY,
    feeds.feed_history_merge: feeds_sql.MERGED_DAYS,
    feeds.feed_alert_run: feeds_sql.FINDINGS,
    quality.snapshot_gaps: quality_sql.SNAPSHOT_GAPS,
    quality.subnet_freshness: quality_sql.FRESHNESS,
    quality.fact_join_coverage: quality_sql.JOIN_COVERAGE,
    quality.arrival_lateness: quality_sql.ARRIVAL_LATENESS,
    quality.staging_key_conflicts: quality_sql.KEY_CONFLICTS,
    quality.value_range_checks: quality_sql.RANGE_VIOLATIONS,
    quality.unit_scale_check: quality_sql.MISSCALED_AMOUNTS,
    forecasts.ml_lag_features: forecasts_sql.LAG_FEATURES,
    forecasts.flow_return_regression: forecasts_sql.FLOW_REGRESSION,
}

TABLE_SETS = ("sample", "awkward", "empty")


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""

    def compare(query, data_dir):
        assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    executor = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["query"], case["tables"]): executor.submit(
            compare, case["query"], request.getfixturevalue(f"{case['tables']}_dir")
        )
        for case in selected_cases
    }
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", TABLE_SETS)
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query, tables):
    comparisons[query, tables].result()
