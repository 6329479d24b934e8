"""Reference SQL for every query whose result can be expressed in SQL."""

from tickerlake.analytics import (
    companies,
    companies_sql,
    fundamentals,
    fundamentals_sql,
    market,
    market_sql,
    network,
    network_sql,
    portfolios,
    portfolios_sql,
    prices,
    prices_sql,
    quality,
    quality_sql,
)
from tickerlake.plans import (
    daily_run,
    histories,
    histories_sql,
    landing_audit,
    landing_audit_sql,
    poll_exports,
    poll_exports_sql,
    price_repair,
    price_repair_sql,
    producer,
    producer_sql,
    profile_history,
    refresh,
    responses,
    responses_sql,
    star,
    star_reports,
    star_reports_sql,
    star_sql,
    topic_audit,
    topic_audit_sql,
    warehouse,
)
from tickerlake.streaming import articles, consumer, live_tables, quotes, results_sql

REFERENCE_SQL = {
    articles.stream_new_articles_query: results_sql.NEW_ARTICLES,
    articles.stream_news_bursts_query: results_sql.NEWS_BURSTS,
    articles.stream_news_on_big_moves_query: results_sql.NEWS_ON_BIG_MOVES,
    companies.listing_changes_query: companies_sql.LISTING_CHANGES,
    companies.market_cap_rollup_query: companies_sql.MARKET_CAP_ROLLUP,
    consumer.land_topic_messages_query: results_sql.LANDING_ZONE,
    consumer.stream_feed_counts_query: results_sql.FEED_COUNTS,
    daily_run.responses_to_warehouse_query: star_reports_sql.SUMMARY_AFTER_DAILY_RUN,
    fundamentals.annual_quarterly_reconciliation_query: fundamentals_sql.YEAR_RECONCILIATION,
    fundamentals.eps_growth_query: fundamentals_sql.EPS_GROWTH,
    fundamentals.industry_quarter_trends_query: fundamentals_sql.INDUSTRY_TRENDS,
    fundamentals.industry_valuation_ranks_query: fundamentals_sql.VALUATION_RANKS,
    fundamentals.point_in_time_pe_query: fundamentals_sql.POINT_IN_TIME_PE,
    fundamentals.series_points_query: fundamentals_sql.SERIES_POINTS,
    histories.merge_financial_history_query: histories_sql.FINANCIAL_HISTORY,
    histories.merge_news_archive_query: histories_sql.NEWS_ARCHIVE,
    histories.merge_price_history_query: histories_sql.PRICE_HISTORY,
    landing_audit.payload_schema_drift_query: landing_audit_sql.SCHEMA_DRIFT,
    landing_audit.rejected_records_query: landing_audit_sql.LANDING_REJECTS,
    landing_audit.shadowed_records_query: landing_audit_sql.SHADOWED_RECORDS,
    landing_audit.watchlist_coverage_query: landing_audit_sql.WATCHLIST_COVERAGE,
    live_tables.stream_latest_quote_query: results_sql.QUOTE_BOARD,
    live_tables.stream_topic_to_warehouse_query: results_sql.LIVE_WAREHOUSE_SUMMARY,
    market.industry_cap_weighted_index_query: market_sql.INDUSTRY_INDEX,
    market.latest_quote_calendar_query: market_sql.LATEST_QUOTE_CALENDAR,
    market.market_beta_query: market_sql.MARKET_BETA,
    market.top_daily_movers_query: market_sql.TOP_MOVERS,
    network.co_mention_groups_query: network_sql.CO_MENTION_GROUPS,
    network.news_co_mentions_query: network_sql.CO_MENTIONS,
    poll_exports.news_export_round_trip_query: poll_exports_sql.EXPORTED_ARTICLES,
    poll_exports.snapshot_union_by_name_query: poll_exports_sql.WIDE_SNAPSHOT_PROFILE,
    portfolios.backtest_value_portfolios_query: portfolios_sql.VALUE_PORTFOLIOS,
    price_repair.repair_price_history_query: price_repair_sql.REPAIRED_PRICES,
    prices.calendar_price_bars_query: prices_sql.CALENDAR_BARS,
    prices.exponential_price_averages_query: prices_sql.EXPONENTIAL_AVERAGES,
    prices.max_drawdown_query: prices_sql.MAX_DRAWDOWN,
    prices.price_moving_statistics_query: prices_sql.MOVING_STATISTICS,
    prices.price_return_horizons_query: prices_sql.RETURN_HORIZONS,
    prices.trailing_52_week_range_query: prices_sql.TRAILING_RANGE,
    producer.chunk_by_count_query: producer_sql.CHUNKS_BY_COUNT,
    profile_history.company_profile_history_query: histories_sql.PROFILE_VERSIONS,
    quality.primary_key_violations_query: quality_sql.SYMBOL_KEY_VIOLATIONS,
    quality.quote_gaps_query: quality_sql.QUOTE_GAPS,
    quality.quote_quality_audit_query: quality_sql.QUOTE_QUALITY,
    quotes.stream_hourly_bars_query: results_sql.HOURLY_BARS,
    quotes.stream_price_alerts_query: results_sql.PRICE_ALERTS,
    refresh.refresh_exports_query: star_reports_sql.EXPORT_SUMMARY,
    responses.decode_listing_responses_query: responses_sql.LISTING_RECORDS,
    responses.failed_responses_query: responses_sql.FAILED_RESPONSES,
    responses.news_trailing_week_query: responses_sql.RECENT_ARTICLES,
    star.dim_company_info_query: star_sql.DIM_COMPANY_INFO,
    star.fact_basic_financial_query: star_sql.FACT_BASIC_FINANCIAL,
    star.fact_news_query: star_sql.FACT_NEWS,
    star.fact_price_query: star_sql.FACT_PRICE,
    star.fact_quarterly_financial_query: star_sql.FACT_QUARTERLY_FINANCIAL,
    star.fact_yearly_financial_query: star_sql.FACT_YEARLY_FINANCIAL,
    star.quarterly_financial_positional_query: star_sql.QUARTERS_BY_POSITION,
    star.stock_info_first_51_query: star_sql.LISTING_PREVIEW,
    star.stock_info_query: star_sql.STOCK_INFO,
    star.yearly_financial_positional_query: star_sql.YEARS_BY_POSITION,
    star_reports.calendar_activity_query: star_reports_sql.CALENDAR_ACTIVITY,
    star_reports.company_overview_query: star_reports_sql.COMPANY_OVERVIEW,
    star_reports.foreign_key_orphans_query: star_reports_sql.FOREIGN_KEY_ORPHANS,
    topic_audit.rejected_messages_query: topic_audit_sql.BAD_MESSAGES,
    warehouse.load_warehouse_query: star_reports_sql.LOAD_REPORT,
}
