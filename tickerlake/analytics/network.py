"""Reports on the co-mention graph, which links symbols that appear in the same articles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.analytics.polls import explode_articles
from tickerlake.operators.affiliation import find_four_cycle_links, count_neighbours
from tickerlake.operators.components import connected_components
from tickerlake.operators.pagerank import page_rank
from tickerlake.operators.pairs import generate_group_pairs, get_shared_memberships
from tickerlake.operators.totals import row_count, with_group_aggregates
from tickerlake.sources.captures import read_capture
from tickerlake.workspace import run_concurrently, stored_copy


def _get_distinct_mentions(news: DataFrame) -> DataFrame:
    """Return distinct pairs of symbol (`node`) and article ID (`group`)."""
    return (
        explode_articles(news, "id")
        .filter("id IS NOT NULL")
        .selectExpr("symbol AS node", "id AS group")
        .distinct()
    )


def co_mentions(news: DataFrame) -> DataFrame:
    """Compute the shared article count and Jaccard similarity for each pair of co-mentioned symbols."""
    mentions = with_group_aggregates(
        _get_distinct_mentions(news), ["node"], ["group"], {"articles": row_count()}
    )
    pairs = (
        generate_group_pairs(stored_copy(get_shared_memberships(mentions)))
        .groupBy("a", "b")
        .agg(F.count("*").alias("shared"))
    )
    return pairs.selectExpr(
        "a.node AS symbol_a",
        "b.node AS symbol_b",
        "shared",
        "a.articles AS articles_a",
        "b.articles AS articles_b",
        "shared / (a.articles + b.articles - shared) AS jaccard",
    )


def co_mention_groups(news: DataFrame) -> DataFrame:
    """Find the connected components of the graph linking symbols that share at least two articles."""
    mentions = stored_copy(_get_distinct_mentions(news))
    components = connected_components(
        find_four_cycle_links(get_shared_memberships(mentions))
    )
    symbols = mentions.select("node").distinct().join(components, "node", "left")
    grouped = symbols.selectExpr(
        "node AS symbol", "coalesce(root, node) AS group_symbol"
    )
    with_sizes = with_group_aggregates(
        grouped, ["group_symbol"], ["symbol"], {"group_size": row_count()}
    )
    return with_sizes.select("symbol", "group_symbol", "group_size")


def co_mention_rank(news: DataFrame) -> DataFrame:
    """Compute each symbol's centrality: degree, weighted degree (strength) and weighted PageRank."""
    shared_mentions = stored_copy(get_shared_memberships(_get_distinct_mentions(news)))
    tasks = [
        lambda: page_rank(shared_mentions),
        lambda: stored_copy(count_neighbours(shared_mentions)),
    ]
    ranks, degrees = run_concurrently(news.sparkSession, tasks)
    return ranks.join(degrees, "node").selectExpr(
        "node AS symbol", "neighbors", "strength", "score"
    )


def news_co_mentions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of symbols that share articles."""
    return co_mentions(read_capture(spark, data_dir, "news_polls"))


def co_mention_groups_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into connected components based on shared articles."""
    return co_mention_groups(read_capture(spark, data_dir, "news_polls"))


def co_mention_rank_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score symbols by their centrality in the co-mention graph."""
    return co_mention_rank(read_capture(spark, data_dir, "news_polls"))
