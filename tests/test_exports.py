"""Tests for exports, the landing zone and warehouse loads. The edge-case strings and corrupt files are synthetic."""

import csv
from itertools import product

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.compare import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.faults import Stopped, stopping_at
from tests.tables import (
    envelope,
    make_dataframe,
    utc_datetime,
    make_landed_file,
    watchlist,
)
from tickerlake.model.tables import ALL_TABLES, FACT_NEWS, FACT_PRICE, FEED_TABLES
from tickerlake.plans import daily_run, landing_audit_sql, star, star_reports_sql
from tickerlake.plans.poll_exports import export_wide_snapshot
from tickerlake.plans.refresh import (
    export_all_fields,
    export_datasets,
    read_dataset,
    refresh_all_fields_query,
    refresh_exports,
)
from tickerlake.plans.star_reports import build_watchlist_summary
from tickerlake.plans.star_sql import WITH_LANDED_TABLES
from tickerlake.plans.warehouse import Warehouse, generate_database_name
from tickerlake.sources.captures import read_capture
from tickerlake.sources.exports import ExportError, read_export, write_export
from tickerlake.sources.landing import read_landing_folder, write_landing_folder
from tickerlake.sources.quarantine import read_quarantine
from tickerlake.sources.stored import Layout
from tickerlake.streaming.consumer import Consumer

parametrize_formats = pytest.mark.parametrize("file_format", ["csv", "json"])


@parametrize_formats
def test_special_characters_round_trip(spark, tmp_path, file_format):
    alphabet = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "N",
        "\0",
        "#",
        "\ufeff",
        "\t",
        "\u2028",
        "\U0001f600",
    ]
    texts = [
        None,
        *(
            "".join(chars)
            for length in range(4)
            for chars in product(alphabet, repeat=length)
        ),
    ]
    rows = [(text, i, text) for i, text in enumerate(texts)] + [(None, None, None)]
    schema = "first string, number bigint, last string"
    write_export(spark.createDataFrame(rows, schema), str(tmp_path), file_format)
    assert_same_rows(
        read_export(spark, str(tmp_path), file_format, schema).collect(), rows
    )


def test_single_file_csv_is_readable_by_standard_parser(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, 'a,"b"\n\\N'), (2, None)], "id int, text string"
    ).repartition(2)
    write_export(df, str(tmp_path), "csv", single_file=True)
    (csv_path,) = tmp_path.glob("*.csv")
    with csv_path.open(newline="") as csv_file:
        assert sorted(csv.reader(csv_file)) == [
            ["1", 'a,"b"\n\\N'],
            ["2", ""],
            ["id", "text"],
        ]


@parametrize_formats
def test_read_export_fails_on_schema_mismatch(spark, tmp_path, file_format):
    write_export(
        spark.createDataFrame([("x", "y")], "a string, other string"),
        str(tmp_path),
        file_format,
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="header|columns"):
        read_export(spark, str(tmp_path), file_format, "a string, b string").collect()


def test_write_export_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_export(spark.range(1), str(tmp_path), "csv")
    assert (tmp_path / "notes.txt").exists()


def test_landing_prevents_path_traversal_and_does_not_open_unrecognized_files(
    spark, tmp_path
):
    names = ["message_price_1.json", "../escape", "_hidden", "a b+c"]
    files_df = make_dataframe(
        spark, "landed_files", [{"file_name": name, "content": "é"} for name in names]
    )
    write_landing_folder(files_df, str(tmp_path / "landing zone"))
    assert [path.name for path in tmp_path.iterdir()] == ["landing zone"]
    unrecognized_names = ["%2E.%2Fescape", "%5Fhidden", "a b+c"]
    written = {
        path.name: path.read_bytes() for path in (tmp_path / "landing zone").iterdir()
    }
    assert written == dict.fromkeys([names[0], *unrecognized_names], "é".encode())

    actual = (
        read_landing_folder(spark, str(tmp_path / "landing zone"))
        .select("file_name", "content")
        .collect()
    )
    assert_same_rows(
        actual, [(names[0], "é"), *[(name, None) for name in unrecognized_names]]
    )


def test_refresh_quarantines_bad_files_and_overwrites_partial_export(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    exports_dir = tmp_path / "exports"
    quarantine_dir = str(tmp_path / "quarantine")
    landing_dir.mkdir()
    (landing_dir / "message_price_1.json").write_text("")
    (landing_dir / "message_price_2.json").write_bytes(
        b'{"AAA": {"metrics": {"c": "\xff"}}}'
    )
    (landing_dir / "message_price_3.json").write_text(
        envelope("price_3", AAA={"c": 3}, BBB=None)
    )
    (landing_dir / "message_None.json").write_text("{}")
    (exports_dir / "price" / "_temporary").mkdir(parents=True)
    (exports_dir / "price" / "part-left-over.csv").write_text("symbol\nOLD\n")

    for _ in range(2):
        refresh_exports(
            str(landing_dir),
            watchlist(spark, "AAA", "BBB"),
            str(exports_dir),
            quarantine_dir,
        )
        assert read_dataset(spark, str(exports_dir), FACT_PRICE).select(
            "symbol", "c"
        ).collect() == [("AAA", 3.0)]
        rejects = read_quarantine(spark, quarantine_dir, "landed_records").collect()
        latest_delivery = max(row.delivery for row in rejects)
        assert sorted(
            (row.file_name, row.reason)
            for row in rejects
            if row.delivery == latest_delivery
        ) == [
            ("message_None.json", "bad_name"),
            ("message_price_1.json", "bad_file"),
            ("message_price_2.json", "bad_file"),
            ("message_price_3.json", "no_metrics"),
        ]


def test_warehouse_load_matches_star_schema_tables(spark, awkward_data, tmp_path):
    files_df = read_capture(spark, awkward_data, "landed_files")
    watchlist_df = read_capture(spark, awkward_data, "watchlist")
    exports_dir = str(tmp_path / "exports")
    quarantine_dir = str(tmp_path / "quarantine")
    export_datasets(files_df, watchlist_df, exports_dir, quarantine_dir)
    rejects_df = read_quarantine(spark, quarantine_dir, "landed_records").drop(
        "payload", "delivery"
    )
    assert_same_rows(
        rejects_df.collect(),
        fetch_sql_rows(landing_audit_sql.LANDING_REJECTS, awkward_data),
    )

    warehouse = Warehouse(
        spark, str(tmp_path / "stored tables"), generate_database_name()
    )
    expected = {
        table: df.collect()
        for table, df in star.build_tables(files_df, watchlist_df).items()
    }
    for _ in range(2):
        warehouse.load(exports_dir)
        for table in ALL_TABLES:
            stored_df = spark.sql(f"SELECT * FROM {warehouse.database}.{table.name}")
            assert expected[table] and stored_df.dtypes == list(table.columns.items())
            assert_same_rows(stored_df.collect(), expected[table])

    def get_table_properties(table_name):
        return dict(
            spark.sql(f"SHOW TBLPROPERTIES {warehouse.database}.{table_name}").collect()
        )

    assert get_table_properties("dim_date")["primary_key"] == "date"
    assert (
        get_table_properties("fact_basic_financial")["foreign_key"]
        == "symbol -> dim_company_info.symbol"
    )


@pytest.mark.parametrize("table", [FACT_PRICE, FACT_NEWS], ids=lambda table: table.name)
def test_load_rejects_incomplete_or_mismatched_export_and_preserves_table(
    spark, tmp_path, table
):
    export_dir = tmp_path / "exports" / table.export_name
    df = spark.createDataFrame([{"symbol": "AAA"}], table.schema)
    warehouse = Warehouse(
        spark, str(tmp_path / "tables"), generate_database_name(), [table]
    )
    write_export(df, str(export_dir), table.export_format)
    warehouse.load(str(export_dir.parent))

    (export_dir / "_SUCCESS").unlink()
    with pytest.raises(ExportError, match="unfinished"):
        warehouse.load(str(export_dir.parent))
    write_export(
        df.withColumnRenamed("symbol", "ticker"), str(export_dir), table.export_format
    )
    with pytest.raises(ExportError, match="ticker"):
        warehouse.load(str(export_dir.parent))
    assert warehouse.tables()[table].collect() == df.collect()


@pytest.mark.parametrize(
    "broken", [FACT_PRICE, FACT_NEWS], ids=lambda table: table.name
)
def test_corrupt_part_file_leaves_all_tables_unchanged(spark, tmp_path, broken):
    tables = [FACT_PRICE, FACT_NEWS]
    exports_dir = tmp_path / "exports"
    warehouse = Warehouse(
        spark, str(tmp_path / "tables"), generate_database_name(), tables
    )
    for symbol in ("OLD", "NEW"):
        for table in tables:
            df = spark.createDataFrame([{"symbol": symbol}] * 50, table.schema)
            write_export(
                df,
                str(exports_dir / table.export_name),
                table.export_format,
                single_file=True,
            )
        if symbol == "OLD":
            warehouse.load(str(exports_dir))

    (exports_dir / broken.export_name / "part-99999").write_text(
        '{"ticker": 1}\n{"ticker": 2}\n'
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="header|columns"):
        warehouse.load(str(exports_dir))
    warehouse.attach()
    assert all(
        df.select("symbol").collect() == [("OLD",)] * 50
        for df in warehouse.tables().values()
    )
    assert len(list((tmp_path / "tables").iterdir())) == 1


def run_all_fields_export(spark, tmp_path, contents, aliases):
    files_df = make_dataframe(
        spark,
        "landed_files",
        [make_landed_file(category, content) for category, content in contents.items()],
    )
    return export_all_fields(
        files_df,
        watchlist(spark, "A", "B"),
        f"{tmp_path}/exports",
        f"{tmp_path}/rejects",
        aliases,
    )


def test_exports_every_source_field_and_applies_aliases(spark, tmp_path):
    points = [{"period": "2020-06-30", "v": 2}, {"period": "2021-06-30", "v": "4"}]
    financials = {
        "metric": {"x/y.`z": "3"},
        "series": {"annual": {"eps": points[:1], "new": points, "none": []}},
    }
    contents = {
        "stock_info_1": '{"C": {"symbol": "C", "mic": ""}}',
        "company_info_1": envelope(
            "x",
            A={"theirIndustry": "Tools", "staff": 7},
            B={"staff": "n/a"},
            C={"other": 1},
        ),
        "company_info_2": envelope("x", A={"shadowed": 1}),
        "basic_financial_1": envelope("x", A=financials),
        "news_1": envelope("x", A=[{"id": 1, "mood": None}, {}, None]),
    }
    aliases = {"company_info": {"theirIndustry": "industry", "staff": "employees"}}
    rows = run_all_fields_export(spark, tmp_path, contents, aliases).collect()
    assert {
        row[:2]: row[3:]
        for row in rows
        if not row.declared or row.column_name == "industry"
    } == {
        ("stock_info", "mic"): (1, 1, None, None),
        ("company_info", "industry"): (2, 1, None, None),
        ("company_info", "employees"): (2, 2, 7, 7),
        ("basic_financial", "x_y.`z"): (1, 1, 3, 3),
        ("yearly_financial", "new_v"): (2, 2, 2, 4),
        ("yearly_financial", "none_v"): (2, 0, None, None),
        ("news", "mood"): (2, 0, None, None),
    }
    declared_columns = {
        (table.export_name, name) for table in FEED_TABLES for name in table.columns
    }
    assert {row[:2] for row in rows if row.declared} == declared_columns


@pytest.mark.parametrize("quote", [{"C": 1}, {"last": 1, "c": 2}, {"bid": 1, "Bid": 2}])
def test_refresh_fails_on_field_name_collision(spark, tmp_path, quote):
    with pytest.raises(ValueError, match="collide"):
        run_all_fields_export(
            spark,
            tmp_path,
            {"price_1": envelope("x", A=quote)},
            {"price": {"last": "c"}},
        )


def test_all_fields_export_preserves_declared_column_values(spark, small_data):
    profile = {
        row[:2]: row for row in refresh_all_fields_query(spark, small_data).collect()
    }
    for table in FEED_TABLES:
        columns = [name for name in table.columns if name not in ("symbol", "period")]
        count_exprs = ", ".join(f'count("{name}")' for name in columns)
        (non_null_counts,) = fetch_sql_rows(
            f"{WITH_LANDED_TABLES} SELECT {count_exprs} FROM {table.name}", small_data
        )
        assert (
            tuple(profile[table.export_name, name].filled for name in columns)
            == non_null_counts
        )
    assert not all(row.declared for row in profile.values())


@pytest.mark.parametrize("names", [["a/b", "a_b"], ["beta", "Beta"], ["Symbol"]])
def test_wide_export_fails_on_metric_name_collision(spark, tmp_path, names):
    poll = {
        "seq": 1,
        "symbol": "AAA",
        "fetched_at": utc_datetime(0),
        "metric": dict.fromkeys(names, "1"),
    }
    with pytest.raises(ValueError, match="collide"):
        export_wide_snapshot(
            make_dataframe(spark, "financial_polls", [poll]), str(tmp_path)
        )


def test_daily_run_with_small_messages_recovers_from_failure_at_each_stage(
    spark, data, tmp_path
):
    responses_df = read_capture(spark, data, "api_responses")
    watchlist_df = read_capture(spark, data, "watchlist")
    settings = daily_run.RunSettings(
        str(tmp_path),
        run=7,
        database=generate_database_name(),
        max_message_bytes=150_000,
        layout=Layout(buckets=2),
    )
    stages = [
        (daily_run.FolderTopic, "publish"),
        (Consumer, "apply"),
        (Consumer, "files"),
        (Warehouse, "attach"),
    ]
    for target_class, method_name in stages:
        with stopping_at(target_class, method_name), pytest.raises(
            (Stopped, PySparkException), match="Stopped"
        ):
            daily_run.run_all(responses_df, watchlist_df, settings)
    summary_df = build_watchlist_summary(
        daily_run.run_all(responses_df, watchlist_df, settings).tables(), watchlist_df
    )
    assert_matches_sql(summary_df, star_reports_sql.SUMMARY_AFTER_DAILY_RUN, data)
