"""How many accounts scopes have in common, as it grows night by night.

Each host export is read once and leaves a summary: a theta sketch of its names, and the smallest hashes among them.
Sketches merge and intersect, so every later day and every pair of scopes is answered from the summaries alone. Up to
``2 ** LOG_SIZE`` names a sketch is exact; beyond that, its standard error is about 0.6 % of a pair's total.

Pairs worth comparing come from the smallest hashes. If two scopes overlap, so do these samples, and not only in their
most common names. So the most common ones, such as ``nobody``, need not be looked up, and scopes that have nothing
else in common never meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.functions.text import colon_fields, digits_to_long, field, strip_trailing_cr
from rollcall.operators import host_exports as hosts
from rollcall.operators.accounts import UID_HI, UID_LO
from rollcall.operators.spreading import join_spread
from rollcall.plans import sync
from rollcall.sources.state import Run, read_all_runs
from rollcall.sources.tables import Tables

#: Sketches hold up to two to this power of names.
LOG_SIZE = 15
#: Pairs are reported from this share of their total on.
LEAST_SHARED = 0.05
#: Hashes in a sample. Pairs that share 8 % of their names share at least half of that of their samples.
SAMPLE, SAMPLE_SHARED = 1024, 0.04
#: Merges of one export's or scope's sketches are first dealt over so many tasks.
MERGES = 64

SUMMARY_SCHEMA = "export_id bigint, inbound_id bigint, day date, lines bigint, names binary, sample array<bigint>"


def merged(sketches: str) -> Column:
    """The union of sketches: the same bytes for the same names, in whatever order they came."""
    return F.theta_union_agg(sketches, LOG_SIZE)


def utc_day(ms: str) -> Column:
    return F.date_from_unix_date(F.floor(F.col(ms) / 86_400_000).cast("int"))


def summarize(exports: DataFrame, passwd: DataFrame) -> DataFrame:
    """A summary of each export's regular accounts: ``export_id, inbound_id, day, lines, names, sample``.

    ``passwd`` are lines ``snapshot_id, line_no, line``; repeated ones change nothing. ``lines`` counts the different
    ones, ``names`` is null and ``sample`` empty for an export without regular accounts.
    """
    f = colon_fields(strip_trailing_cr(F.col("line")))
    accounts = passwd.select("snapshot_id", field(f, 1).alias("name"), digits_to_long(field(f, 3)).alias("uid"))
    hashes = accounts.where(F.col("uid").between(UID_LO, UID_HI)).select("snapshot_id", F.xxhash64("name").alias("hash"))
    parts = hashes.groupBy("snapshot_id", (F.spark_partition_id() % MERGES).alias("_part"))
    names = parts.agg(F.theta_sketch_agg("hash", LOG_SIZE).alias("names")).groupBy("snapshot_id").agg(merged("names").alias("names"))
    smallest = F.dense_rank().over(Window.partitionBy("snapshot_id").orderBy("hash"))
    sample = hashes.withColumn("_n", smallest).where(F.col("_n") <= SAMPLE).groupBy("snapshot_id").agg(F.collect_set("hash").alias("sample"))
    lines = passwd.groupBy("snapshot_id").agg(F.count_distinct("line_no").alias("lines"))
    found = exports.select(F.col("export_id").alias("snapshot_id"), "inbound_id", utc_day("now_ms").alias("day"))
    for part in (lines, names, sample):
        found = found.join(part, "snapshot_id", "left")
    return found.select(
        F.col("snapshot_id").alias("export_id"), "inbound_id", "day", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"), "names",
        F.coalesce("sample", F.array().cast("array<bigint>")).alias("sample"),
    )


def pairs_to_compare(summaries: DataFrame) -> DataFrame:
    """Pairs ``scope_a, scope_b`` that may overlap on some day.

    A name among the smallest hashes of a scope's names on any day is also among those of the export that brought it,
    so the samples of all exports serve every day.
    """
    filled = summaries.where(F.size("sample") > 0)
    least = filled.groupBy("inbound_id").agg(F.min(F.size("sample")).alias("_least"))
    held = sync.checkpointed(filled.select("inbound_id", F.explode("sample").alias("hash")).distinct())
    holders = held.groupBy("hash").agg(F.count(F.lit(1)).alias("_holders")).where("_holders > 1")
    common_first = Window.partitionBy("inbound_id").orderBy(F.desc("_holders"), "hash")
    shared = held.join(holders, "hash").withColumn("_n", F.row_number().over(common_first)).join(least, "inbound_id")
    looked_up = sync.checkpointed(shared.where(F.col("_n") >= F.ceil(F.col("_least") * SAMPLE_SHARED)).select("inbound_id", "hash"))
    a, b = (looked_up.select(F.col("inbound_id").alias(side), "hash") for side in ("scope_a", "scope_b"))
    return a.join(b, "hash").where("scope_a < scope_b").select("scope_a", "scope_b").distinct()


def names_over_time(summaries: DataFrame) -> DataFrame:
    """Each scope's names so far, from each day that added an export: ``inbound_id, names, since, until``.

    ``until`` is the next such day, null for the last.
    """
    days = summaries.where(F.col("names").isNotNull()).groupBy("inbound_id", "day").agg(merged("names").alias("names"))
    order = Window.partitionBy("inbound_id").orderBy("day")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select("inbound_id", merged("names").over(so_far).alias("names"), F.col("day").alias("since"), F.lead("day").over(order).alias("until"))


def overlaps(summaries: DataFrame) -> DataFrame:
    """``day, scope_a, scope_b, shared, total`` for every day with an export and every pair that overlaps by then.

    Two scopes are compared again only when one of them has changed.
    """
    days = summaries.select("day").distinct()
    end = F.lit(days.agg(F.date_add(F.max("day"), 1)).first()[0]).cast("date")
    states = sync.checkpointed(names_over_time(summaries).withColumn("until", F.coalesce("until", end)))
    a, b = (states.select(F.col("inbound_id").alias(f"scope_{s}"), *(F.col(c).alias(f"{c}_{s}") for c in ("names", "since", "until"))) for s in "ab")
    both = pairs_to_compare(summaries).join(a, "scope_a").join(b, "scope_b").where("since_a < until_b AND since_b < until_a")
    counted = both.select(
        "scope_a", "scope_b", F.greatest("since_a", "since_b").alias("_since"), F.least("until_a", "until_b").alias("_until"),
        F.theta_sketch_estimate(F.theta_intersection("names_a", "names_b")).alias("shared"),
        F.theta_sketch_estimate(F.theta_union("names_a", "names_b", LOG_SIZE)).alias("total"),
    ).where(F.col("shared") >= F.col("total") * LEAST_SHARED)
    daily = counted.withColumn("day", F.explode(F.sequence("_since", F.date_sub("_until", 1))))
    return daily.join(days, "day", "left_semi").select("day", "scope_a", "scope_b", "shared", "total")


def run_scope_overlap(spark: SparkSession, tables_root: str, state_root: str, now_ms: int | None = None) -> DataFrame:
    """Summarize the exports that ``state_root`` has no full summary of, and compare scopes on every day so far.

    An export whose lines had not all arrived is read again the next time; its summaries merge. Exports stay in the
    comparison when their lines, or their announcement, are no longer there.
    """
    t = Tables(spark, tables_root)
    known = read_all_runs(spark, state_root, "export_summaries", SUMMARY_SCHEMA)
    read = known.groupBy("export_id").agg(F.max("lines").alias("_read"))
    waiting = t.host_exports.join(read, "export_id", "left").where(F.col("_read").isNull() | (F.col("_read") < F.col("passwd_count")))
    waiting = sync.checkpointed(waiting.select("export_id", "inbound_id", "now_ms"))
    if not waiting.isEmpty():
        ids = hosts.as_snapshots(waiting).select("snapshot_id")
        lines = join_spread(hosts.file_lines(t.host_lines, "passwd"), ids, "snapshot_id", "line_no", "left_semi")
        run = Run(spark, state_root)
        run.write("export_summaries", summarize(waiting, lines))
        run.commit(now_ms or sync.current_ms())
    return overlaps(read_all_runs(spark, state_root, "export_summaries", SUMMARY_SCHEMA))


def scope_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How many accounts pairs of scopes have in common, day by day, from stored summaries of their exports."""
    return run_scope_overlap(spark, root, sync.sync_state_root(spark, "scope_overlap"), sync.DEFAULT_NOW_MS)
