"""Warehouse of typed Parquet tables, loaded from the exports and registered in the Spark SQL catalog."""

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.model.tables import ALL_TABLES, STAR_TABLES, Table
from tickerlake.operators.keys import key_violations
from tickerlake.operators.selection import union_all
from tickerlake.plans.refresh import export_datasets, read_dataset
from tickerlake.plans.star import Tables
from tickerlake.plans.star_reports import find_fact_orphans
from tickerlake.sources.captures import read_capture
from tickerlake.sources.exports import check_export
from tickerlake.sources.files import Folder, generate_temp_name
from tickerlake.workspace import generate_shared_path, run_concurrently

_LOAD_PREFIX = "load-"


class Warehouse:
    """Tables stored under `folder` and queryable as `<database>.<table>`.

    Each load writes a versioned subfolder, and the highest is current. Older ones are retained for active readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        database: str,
        tables: Sequence[Table] = ALL_TABLES,
    ):
        if not (database.isascii() and database.isidentifier()):
            raise ValueError(f"{database!r} is not a plain database name")
        self.spark = spark
        self.folder = folder
        self.database = database
        self._tables = tables

    def load(self, exports: str) -> None:
        """Reload all tables from their exports. If any file or line fails validation, no table is changed."""
        run_concurrently(
            self.spark, [partial(self._check, exports, table) for table in self._tables]
        )
        root = Folder(self.spark, self.folder)
        temp_name = generate_temp_name()
        version = (
            max(
                (int(name.removeprefix(_LOAD_PREFIX)) for name in self._loads()),
                default=0,
            )
            + 1
        )
        try:
            run_concurrently(
                self.spark,
                [
                    partial(self._copy, exports, table, temp_name)
                    for table in self._tables
                ],
            )
            root.publish(temp_name, f"{_LOAD_PREFIX}{version:08d}")
        except Exception:
            root.remove(temp_name)
            raise
        self.attach()

    def attach(self) -> None:
        """Declare the stored tables in this session's catalog, with their keys as table properties."""
        if not (loads := self._loads()):
            raise FileNotFoundError(f"Nothing has been loaded into {self.folder}")
        root = Folder(self.spark, self.folder).create()
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION :root",
            {"root": root},
        )
        for table in self._tables:
            name = self._name(table)
            sql_args = {"place": f"{root}/{loads[-1]}/{table.name}"}
            self.spark.sql(
                f"""CREATE TABLE IF NOT EXISTS {name} ({table.schema}) USING parquet LOCATION :place
                    TBLPROPERTIES ({_format_table_properties(table)})""",
                sql_args,
            )
            # A previously registered table may point to another location and has a stale file listing cached.
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION :place", sql_args)

    def tables(self) -> Tables:
        return {table: self.spark.table(self._name(table)) for table in self._tables}

    def _loads(self) -> list[str]:
        return [
            name
            for name in Folder(self.spark, self.folder).names()
            if name.startswith(_LOAD_PREFIX)
        ]

    def _name(self, table: Table) -> str:
        return f"`{self.database}`.{table.name}"

    def _check(self, exports: str, table: Table) -> None:
        check_export(
            self.spark,
            f"{exports}/{table.export_name}",
            table.export_format,
            list(table.columns),
        )

    def _copy(self, exports: str, table: Table, temp_name: str) -> None:
        read_dataset(self.spark, exports, table).write.parquet(
            f"{self.folder}/{temp_name}/{table.name}"
        )


def _format_table_properties(table: Table) -> str:
    properties = {"export": table.export_name}
    if table.primary_key:
        properties["primary_key"] = table.primary_key
    if table.foreign_key:
        properties["foreign_key"] = (
            f"{table.foreign_key} -> {table.parent.name}.{table.parent.primary_key}"
        )
    return ", ".join(f"'{name}' = '{value}'" for name, value in properties.items())


def generate_database_name() -> str:
    """Generate a unique database name to avoid collisions with other warehouses in the session."""
    return f"market_{uuid.uuid4().hex[:12]}"


def build_load_report(tables: Tables) -> DataFrame:
    """Count columns, rows, null cells, primary key violations and orphan rows for each table.

    A key metric is null if the table does not define the corresponding key.
    """
    metric_dfs = []
    for table, df in tables.items():
        name_expr = f"'{table.name}' AS table_name"
        null_checks = ", ".join(f"`{name}` IS NULL" for name in df.columns)
        metric_dfs.append(
            df.selectExpr(
                name_expr,
                f"{len(df.columns)}L AS column_count",
                "count(*) AS row_count",
                f"coalesce(sum(size(array_remove(array({null_checks}), false))), 0) AS null_cells",
                "bigint(NULL) AS key_violations",
                "bigint(NULL) AS orphan_rows",
            )
        )
        if table.primary_key:
            violations = key_violations(df, table.primary_key)
            metric_dfs.append(
                violations.selectExpr(
                    name_expr, "coalesce(sum(row_count), 0) AS key_violations"
                )
            )
        if table.foreign_key:
            orphans = find_fact_orphans(tables, table)
            metric_dfs.append(
                orphans.selectExpr(
                    name_expr, "coalesce(sum(orphan_rows), 0) AS orphan_rows"
                )
            )
    metrics = union_all(metric_dfs)
    return metrics.groupBy("table_name").agg(
        *[F.max(name).alias(name) for name in metrics.columns[1:]]
    )


def load_warehouse_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the captured landing folder, load the seven star-schema tables and check their keys."""
    folder = generate_shared_path(spark, "warehouse")
    files = read_capture(spark, data_dir, "landed_files")
    watchlist = read_capture(spark, data_dir, "watchlist")
    export_datasets(files, watchlist, f"{folder}/exports", f"{folder}/quarantine")
    warehouse = Warehouse(
        spark, f"{folder}/tables", generate_database_name(), STAR_TABLES
    )
    warehouse.load(f"{folder}/exports")
    return build_load_report(warehouse.tables())
