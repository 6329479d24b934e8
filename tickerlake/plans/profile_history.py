"""Company profile history as a type 2 slowly changing dimension (SCD2) that supports late-arriving polls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.analytics.polls import filter_named_profiles
from tickerlake.functions.clock import hour_start
from tickerlake.operators.running import with_running_aggregates
from tickerlake.operators.totals import Aggregate, row_count
from tickerlake.sources.captures import read_capture
from tickerlake.sources.stored import Layout, StoredTable
from tickerlake.workspace import checkpoint_dataframe, generate_shared_path

TRACKED_COLUMNS = ("company_name", "exchange_name", "industry", "country")

_TRACKED_SCHEMA = ", ".join(f"{name} string" for name in TRACKED_COLUMNS)


def build_profile_versions(observations: DataFrame) -> DataFrame:
    """Collapse each symbol's consecutive polls with equal tracked columns into one version. Expects distinct polls."""
    tracked_sql = ", ".join(TRACKED_COLUMNS)

    def aggregate_over_time(
        df: DataFrame, before: dict[str, Aggregate], after: dict[str, Aggregate]
    ) -> DataFrame:
        hour = hour_start(F.unix_seconds("fetched_at"))
        return with_running_aggregates(
            df, ["symbol"], hour, ["fetched_at", "seq"], before, after
        )

    polls = aggregate_over_time(
        observations,
        before={
            "previous": Aggregate(
                F.max,
                F.expr(f"struct(fetched_at, seq, struct({tracked_sql}) AS profile)"),
            )
        },
        after={"later_polls": row_count()},
    )
    version_starts = polls.filter(
        f"previous.profile IS DISTINCT FROM struct({tracked_sql})"
    ).selectExpr(*observations.columns, "coalesce(later_polls, 0) + 1 AS polls_left")
    versions = aggregate_over_time(
        checkpoint_dataframe(version_starts),
        before={"earlier_versions": row_count()},
        after={"next": Aggregate(F.min, F.struct("fetched_at", "seq", "polls_left"))},
    )
    return versions.selectExpr(
        "symbol",
        "coalesce(earlier_versions, 0) + 1 AS version",
        *TRACKED_COLUMNS,
        "fetched_at AS valid_from",
        "next.fetched_at AS valid_to",
        "next IS NULL AS is_current",
        "polls_left - coalesce(next.polls_left, 0) AS polls",
    )


class ProfileHistory:
    """Persisted SCD2 history of every company. A late-arriving poll can split a version, so the tracked columns of
    each poll are also stored and used to recompute the versions of the symbols in each incremental batch.
    """

    def __init__(self, spark: SparkSession, folder: str, layout: Layout = Layout()):
        self.sightings = StoredTable(
            spark,
            f"{folder}/sightings",
            f"symbol string, fetched_at timestamp, seq bigint, {_TRACKED_SCHEMA}",
            layout,
            layout.by_symbol(),
        )
        self.versions = StoredTable(
            spark,
            f"{folder}/versions",
            f"symbol string, version bigint, {_TRACKED_SCHEMA}, valid_from timestamp, valid_to timestamp, "
            "is_current boolean, polls bigint",
            layout,
            layout.by_symbol(),
        )

    def catch_up(self, polls: DataFrame) -> None:
        """Merge a batch of polls, in any order. Idempotent, so a completed or interrupted batch is safe to rerun."""
        new_polls = filter_named_profiles(polls).select(
            "symbol", "fetched_at", "seq", *TRACKED_COLUMNS
        )
        self.sightings.upsert(new_polls, DataFrame.distinct)
        symbols = checkpoint_dataframe(new_polls.select("symbol").distinct())
        affected_polls = self.sightings.read(self.sightings.parts_of(new_polls)).join(
            symbols, "symbol", "left_semi"
        )
        self.versions.replace(symbols, build_profile_versions(affected_polls))

    def read(self) -> DataFrame:
        return self.versions.read()


def company_profile_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history from the first half of the polls by arrival order, then merge in the second half."""
    polls = read_capture(spark, data_dir, "profile_polls")
    history = ProfileHistory(
        spark,
        generate_shared_path(spark, "profiles"),
        Layout.for_capture(spark, data_dir, "profile_polls"),
    )
    median_seq = polls.select(F.percentile_approx("seq", 0.5, 100)).first()[0]
    history.catch_up(polls.filter(F.col("seq") <= median_seq))
    history.catch_up(polls.filter(F.col("seq") > median_seq))
    return history.read()
