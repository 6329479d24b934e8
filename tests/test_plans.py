"""Tests for the physical plan properties that determine whether a job scales."""

import re
from types import SimpleNamespace

import pytest

from tickerlake.analytics import market, prices
from tickerlake.plans import producer, refresh, star, star_reports
from tickerlake.session import briefly_set
from tickerlake.sources.captures import read_capture
from tickerlake.workspace import SHARED_FOLDER_SETTING, get_shared_folder, stored_copy


@pytest.fixture
def plan_of(spark, small_data, capsys):
    """Return a function that captures a query's physical plan with automatic broadcast joins and AQE disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)

    def explain_query(query) -> str:
        query(session, small_data).explain()
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize(
    "query",
    [
        star.fact_price_query,
        star.fact_news_query,
        star.dim_company_info_query,
        star.fact_basic_financial_query,
        star.fact_quarterly_financial_query,
        star.yearly_financial_positional_query,
    ],
    ids=lambda query: query.__name__,
)
def test_star_table_pushes_down_file_filter_and_parses_and_shuffles_once(
    plan_of, query
):
    plan = plan_of(query)
    assert plan.count("from_json(") == 1
    assert "StringStartsWith(file_name,message_" in plan
    assert (
        plan.count("Exchange hashpartitioning") == 2
    ), "one for the records and one for the watchlist"
    assert "Broadcast" not in plan and "Python" not in plan


def test_financial_tables_share_one_json_parse(plan_of):
    assert plan_of(star_reports.company_overview_query).count("from_json(") == 4


@pytest.mark.parametrize(
    "decode", [producer.quotes_in_messages, producer.published_records]
)
def test_message_payload_is_pruned_from_exploded_records(plan_of, decode):
    plan = plan_of(
        lambda spark, data_dir: decode(read_capture(spark, data_dir, "topic_messages"))
    )
    (passthrough_columns,) = re.findall(
        r"Generate explode\(envelope#\d+\), \[(.*?)\]", plan
    )
    assert (
        "envelope" not in passthrough_columns and "msg_value" not in passthrough_columns
    )


def test_refresh_prunes_partitions_by_feed(plan_of):
    def get_price_records(spark, data_dir):
        inputs = [
            read_capture(spark, data_dir, name)
            for name in ("landed_files", "watchlist")
        ]
        return refresh.get_feed_records(refresh.materialize_items(*inputs), "price")

    plan = plan_of(get_price_records)
    assert re.search(r"PartitionFilters: \[.*\(feed#\d+ = price\)", plan)
    assert "InMemoryRelation" not in plan and "from_json(" not in plan


def test_producer_shuffles_only_listing_records(plan_of):
    def get_detail_records(spark, data_dir):
        responses = read_capture(spark, data_dir, "api_responses").selectExpr(
            "*", "1 AS run"
        )
        symbols = read_capture(spark, data_dir, "watchlist")
        return producer.get_latest_records(
            responses, producer._get_validation_results(responses), symbols
        )

    assert plan_of(get_detail_records).count("Exchange hashpartitioning") == 1


def test_quotes_are_partially_aggregated_to_daily_closes_before_shuffle(plan_of):
    plan = plan_of(prices.max_drawdown_query)
    assert (
        "ReadSchema: struct<seq:bigint,symbol:string,c:double,t:bigint>" in plan
        and "GreaterThan(c,0.0)" in plan
    )
    assert re.search(r"HashAggregate.*partial_max_by", plan.split("Exchange")[-1])


def test_top_movers_limit_is_applied_map_side(plan_of):
    assert re.search(
        r"WindowGroupLimit.*Partial", plan_of(market.top_daily_movers_query)
    )


def test_market_returns_reuse_daily_closes(plan_of):
    assert plan_of(market.market_beta_query).count("FileScan") == 1


def test_intermediate_tables_are_written_to_configured_shared_folder(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set(SHARED_FOLDER_SETTING, str(tmp_path))
    assert all(
        str(tmp_path) in file for file in stored_copy(session.range(3)).inputFiles()
    )


def test_cluster_requires_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_temporary_config_overrides_are_reverted(spark):
    original_conf = spark.conf.getAll
    with briefly_set(
        spark, {"spark.sql.shuffle.partitions": 3, "spark.sql.caseSensitive": True}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.getAll == original_conf
