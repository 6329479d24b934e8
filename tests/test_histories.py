"""Tests for partitioned tables and the incremental history tables built on them."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_sql, assert_same_rows
from tests.faults import Stopped, stopping_at
from tests.tables import make_dataframe, utc_datetime, seconds
from tickerlake.plans import histories_sql
from tickerlake.plans.histories import FinancialHistory, NewsArchive, PriceHistory
from tickerlake.plans.profile_history import ProfileHistory
from tickerlake.sources import stored
from tickerlake.sources.captures import read_capture
from tickerlake.sources.files import Folder
from tickerlake.sources.quarantine import read_quarantine
from tickerlake.sources.stored import Layout, StoredTable

LAYOUT = Layout("month", 3)


def quote(seq, day, **fields):
    return {
        "seq": seq,
        "symbol": "AAA",
        "fetched_at": utc_datetime(seconds(day)),
        "t": seconds(day),
    } | fields


@pytest.mark.parametrize(
    ("history_type", "name", "sql"),
    [
        (PriceHistory, "quote_polls", histories_sql.PRICE_HISTORY),
        (NewsArchive, "news_polls", histories_sql.NEWS_ARCHIVE),
        (FinancialHistory, "financial_polls", histories_sql.FINANCIAL_HISTORY),
    ],
    ids=["prices", "news", "financials"],
)
def test_apply_is_order_independent_and_idempotent(
    spark, awkward_data, tmp_path, history_type, name, sql
):
    polls = generate_edge_case_tables()[name]
    for batch_index in [2, 0, 1, 2]:
        history = history_type(spark, str(tmp_path), LAYOUT)
        history.apply(make_dataframe(spark, name, polls[batch_index::3]))
    assert_matches_sql(history.read(), sql, awkward_data)


def test_late_arriving_profiles_merge_into_version_history(
    spark, awkward_data, tmp_path
):
    polls = generate_edge_case_tables()["profile_polls"]
    for batch in (polls[1::2], polls[::2], polls[:2]):
        history = ProfileHistory(spark, str(tmp_path), LAYOUT)
        history.catch_up(make_dataframe(spark, "profile_polls", batch))
    assert_matches_sql(history.read(), histories_sql.PROFILE_VERSIONS, awkward_data)


def test_catch_up_commits_batches_atomically_and_resumes_after_failure(
    spark, small_data, tmp_path
):
    quotes_df = read_capture(spark, small_data, "quote_polls")
    with stopping_at(Folder, "create_text", call=2), pytest.raises(Stopped):
        PriceHistory(spark, str(tmp_path), LAYOUT).catch_up(quotes_df)

    history = PriceHistory(spark, str(tmp_path), LAYOUT)
    (applied_batch,) = history.table.notes
    next_quarter_start = (
        F.unix_date(F.add_months(F.lit(applied_batch[:10]), 3)).cast("bigint") * 86_400
    )
    first_quarter_df = quotes_df.filter(
        F.unix_seconds("fetched_at") < next_quarter_start
    )
    assert_same_rows(
        history.read().collect(),
        history.merge(history.changes(first_quarter_df)).collect(),
    )

    history.catch_up(quotes_df)
    assert_matches_sql(history.read(), histories_sql.PRICE_HISTORY, small_data)
    with stopping_at(StoredTable, "upsert"):
        history.catch_up(quotes_df)


def test_quarter_with_new_rows_is_reapplied_without_rewriting_other_partitions(
    spark, tmp_path
):
    history = PriceHistory(spark, str(tmp_path), LAYOUT)
    polls = [
        quote(1, "2024-01-05", c=1.0),
        quote(2, "2024-04-05", c=2.0),
        quote(3, "2024-01-06", t=0),
    ]
    history.catch_up(make_dataframe(spark, "quote_polls", polls))
    january_files = [
        file for file in history.read().inputFiles() if "2024-01-01" in file
    ]

    history.catch_up(
        make_dataframe(spark, "quote_polls", [*polls, quote(4, "2024-04-05")])
    )
    assert sorted(history.read().select("seq", "c").collect()) == [(1, 1.0), (4, None)]
    assert january_files and set(january_files) < set(history.read().inputFiles())
    assert read_quarantine(spark, history.quarantine, "polls").select(
        "seq", "reason"
    ).collect() == [(3, "no_time")]


def test_changed_batch_of_same_size_is_applied_and_rejects_are_deduplicated(
    spark, tmp_path
):
    history = PriceHistory(spark, str(tmp_path), LAYOUT)
    for seq in (1, 5):
        polls = [
            quote(seq, "2024-01-05", symbol=f"S{seq}"),
            quote(9, "2024-01-05"),
            *[quote(3, "2024-01-05", t=0)] * 2,
        ]
        history.catch_up(make_dataframe(spark, "quote_polls", polls))
    assert sorted(row.seq for row in history.read().collect()) == [1, 5, 9]
    assert read_quarantine(spark, history.quarantine, "polls").select(
        "seq"
    ).collect() == [(3,)]


def test_catch_up_reapplies_only_changed_days_in_quarter(spark, tmp_path):
    history = PriceHistory(spark, str(tmp_path), LAYOUT)
    polls = [quote(1, "2024-01-05"), quote(2, "2024-02-05")]
    history.catch_up(make_dataframe(spark, "quote_polls", polls[:1]))
    january_files = set(history.read().inputFiles())
    history.catch_up(make_dataframe(spark, "quote_polls", polls))
    assert january_files < set(history.read().inputFiles())


def test_articles_without_an_id_are_quarantined(spark, tmp_path):
    poll = {
        "seq": 1,
        "symbol": "AAA",
        "fetched_at": utc_datetime(0),
        "articles": [{"id": 1}, None, {"headline": "x"}],
    }
    archive = NewsArchive(spark, str(tmp_path), LAYOUT)
    archive.catch_up(make_dataframe(spark, "news_polls", [poll]))
    rejected_df = read_quarantine(spark, archive.quarantine, "polls").select(
        "position", "article.headline", "reason"
    )
    assert rejected_df.collect() == [(2, "x", "no_id")]


def make_id_table(spark, path, layout=LAYOUT):
    return StoredTable(spark, str(path), "id bigint", layout, F.col("id"))


def test_deleting_the_last_rows_empties_a_partition(spark, tmp_path):
    table = make_id_table(spark, tmp_path)
    table.upsert(spark.range(2), DataFrame.distinct)
    table.replace(spark.range(1), spark.range(0))
    assert make_id_table(spark, tmp_path).read().collect() == [(1,)]


def test_upsert_rejects_concurrent_writer_and_layout_mismatch(spark, tmp_path):
    first_writer = make_id_table(spark, tmp_path)
    second_writer = make_id_table(spark, tmp_path)
    first_writer.upsert(spark.range(1), DataFrame.distinct)
    with pytest.raises(FileExistsError):
        second_writer.upsert(spark.range(5), DataFrame.distinct)
    with pytest.raises(ValueError, match="layout"):
        make_id_table(spark, tmp_path, Layout()).upsert(
            spark.range(5), DataFrame.distinct
        )
    assert make_id_table(spark, tmp_path).read().collect() == [(0,)]


def test_writer_removes_only_its_own_outdated_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "KEPT_COMMITS", 1)
    make_id_table(spark, tmp_path).upsert(spark.range(1), DataFrame.distinct)
    initial_dirs = set(tmp_path.glob("data/*"))

    table = make_id_table(spark, tmp_path)
    table.upsert(spark.range(2), DataFrame.distinct)
    for _ in range(4):
        table.upsert(spark.range(1), DataFrame.distinct)
    assert sorted(make_id_table(spark, tmp_path).read().collect()) == [(0,), (1,)]
    assert (
        initial_dirs < set(tmp_path.glob("data/*"))
        and len(list(tmp_path.glob("data/*"))) == 4
    )
    outdated = table.outdated_folders()
    assert str(*initial_dirs) in outdated and not any(
        d in file for d in outdated for file in table.read().inputFiles()
    )
