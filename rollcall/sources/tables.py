"""Reading the account-export and panel tables from a folder of Parquet files (``<root>/<name>.parquet``).

Reads are lazy, so column pruning and filter pushdown reach each Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_TABLES = ("passwd_lines", "shadow_lines", "roster_lines")
PANEL_TABLES = ("inbounds", "panel_clients", "client_inbounds", "client_traffics")
HOST_TABLES = ("host_exports", "host_lines")
ALL_TABLES = ("snapshots", *LINE_TABLES, *PANEL_TABLES, *HOST_TABLES, "sync_log", "edited_inbounds", "sync_runs")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, root).shadow_lines``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in ALL_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
