"""Publishing the panel state of a run so readers see every table of one run or of the previous one.

Each run writes its tables into a new folder ``<state>/runs/<run>/<table>``. Only after every table
is written does the run append one row to ``<state>/published``; that append is the commit. A
reader resolves the latest published run from that log, so a run that fails halfway is never read
and the previous state stays current. A table that a run leaves out stays as an earlier run wrote it. Nothing is overwritten or deleted, and a run's tables can be
read back while the run is open, which cuts the lineage of later steps.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def _published_path(state_root: str) -> str:
    return f"{state_root.rstrip('/')}/published"


def _run_path(state_root: str, run: str) -> str:
    return f"{state_root.rstrip('/')}/runs/{run}"


def run_table_path(state_root: str, run: str, name: str) -> str:
    """Where run ``run`` keeps its table or text files ``name``."""
    return f"{_run_path(state_root, run)}/{name}"


def published_runs(spark: SparkSession, state_root: str) -> DataFrame | None:
    """The commit log ``seq, run, published_at_ms, tables``, or None before the first publish."""
    try:
        return spark.read.parquet(_published_path(state_root))
    except AnalysisException:
        return None


def latest_run(spark: SparkSession, state_root: str, table: str | None = None) -> dict | None:
    """The newest published run (that wrote ``table``) as ``{"run", "seq", "tables"}``, or None if there is none."""
    log = published_runs(spark, state_root)
    if log is None:
        return None
    if table is not None:
        log = log.where(F.array_contains("tables", table))
    row = log.orderBy(F.col("seq").desc(), "run").select("run", "seq", "tables").first()
    return None if row is None else row.asDict()


class OvertakenError(RuntimeError):
    """Another run was published since this one began."""


class Run:
    """One run's folder: write tables, read them back, then ``commit``."""

    def __init__(self, spark: SparkSession, state_root: str):
        self.spark = spark
        self.state_root = state_root
        prev = latest_run(spark, state_root)
        self.seq = 0 if prev is None else prev["seq"] + 1
        self.run = f"{self.seq:010d}-{uuid.uuid4().hex[:12]}"
        self.path = _run_path(state_root, self.run)
        self.tables: list[str] = []

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as table ``name`` of this run and return it read back from storage."""
        df.write.mode("errorifexists").parquet(f"{self.path}/{name}")
        self.tables.append(name)
        return self.spark.read.parquet(f"{self.path}/{name}")

    def write_text(self, name: str, lines: DataFrame, one_file_per_scope: bool = True) -> None:
        """Write ``inbound_id, ord, line`` rows as per-scope text files of this run."""
        write_text_by_scope(lines, f"{self.path}/{name}", one_file_per_scope)
        self.tables.append(name)

    def commit(self, now_ms: int) -> str:
        """Make the run the current state: one appended row in the commit log.

        A run builds on the state that was current when it began. If another run has been published since, this
        one would undo its work, so it is refused and must be started again. Of two that commit at the same
        moment, one is read and the other fails.
        """
        self._refuse_if_overtaken()
        row = self.spark.createDataFrame(
            [(self.seq, self.run, int(now_ms), sorted(self.tables))],
            "seq bigint, run string, published_at_ms bigint, tables array<string>",
        )
        row.coalesce(1).write.mode("append").parquet(_published_path(self.state_root))
        self._refuse_if_overtaken()
        return self.run

    def _refuse_if_overtaken(self) -> None:
        latest = latest_run(self.spark, self.state_root)
        if latest is not None and latest["seq"] >= self.seq and latest["run"] != self.run:
            raise OvertakenError(f"run {latest['run']} was published while {self.run} was at work; sync again")


def publish(spark: SparkSession, state_root: str, tables: dict[str, DataFrame], now_ms: int) -> str:
    """Write ``tables`` as a new run and commit it once all are written; returns the run name."""
    run = Run(spark, state_root)
    for name, df in tables.items():
        run.write(name, df)
    return run.commit(now_ms)


def read_state(spark: SparkSession, state_root: str, name: str, run: str | None = None) -> DataFrame:
    """Table ``name`` of run ``run``, or of the latest published run that wrote it."""
    if run is None:
        latest = latest_run(spark, state_root, name)
        if latest is None:
            raise FileNotFoundError(f"no published run with {name} under {state_root}")
        run = latest["run"]
    return spark.read.parquet(run_table_path(state_root, run, name))


def read_state_or_empty(spark: SparkSession, state_root: str, name: str, schema: str) -> DataFrame:
    """Table ``name`` of the latest run that wrote it, or no rows where there is none yet."""
    latest = latest_run(spark, state_root, name)
    if latest is None:
        return spark.createDataFrame([], schema)
    return read_state(spark, state_root, name, latest["run"])


def read_all_runs(spark: SparkSession, state_root: str, name: str, schema: str) -> DataFrame:
    """The rows that all published runs together have written as table ``name``, for tables that only grow."""
    log = published_runs(spark, state_root)
    runs = [] if log is None else log.where(F.array_contains("tables", name)).select("run").collect()  # a name per run
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(run_table_path(state_root, r["run"], name) for r in runs))


def write_table(df: DataFrame, path: str) -> None:
    """Write a report table (a quarantine of bad lines, a skip report) to a new folder."""
    df.write.mode("errorifexists").parquet(path)


def write_text_by_scope(
    lines: DataFrame, path: str, one_file_per_scope: bool = True, key: str = "inbound_id"
) -> None:
    """Write ``<key>, ord, line`` as text under ``path/<key>=N/``, lines in ``ord`` order.

    By default each scope becomes one file, written by one task; creating files takes longer than filling them, so
    the scopes are dealt over a given number of tasks, which adaptive execution does not merge. With ``one_file_per_scope=False``
    rows are range-partitioned on ``(inbound_id, ord)`` instead, so a very large scope is written by
    several tasks into files whose names keep the order.
    """
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = lines.repartition(parts, key) if one_file_per_scope else lines.repartitionByRange(key, "ord")
    (
        spread.sortWithinPartitions(key, "ord")
        .select(key, "line")
        .write.mode("errorifexists")
        .partitionBy(key)
        .text(path)
    )
