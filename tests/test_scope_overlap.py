"""Estimated overlaps of scopes against exact counts."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations

from pyspark.sql import functions as F

from rollcall.plans import scope_overlap as so
from tests.conftest import rows_of

DAY_MS = 86_400_000


def exact_overlaps(exports: list, names: dict) -> dict:
    """``(day, scope_a, scope_b): (shared, total)`` for all pairs; ``exports`` are ``export_id, inbound_id, now_ms``."""
    found = {}
    for day in sorted({ms // DAY_MS for _, _, ms in exports}):
        held = defaultdict(set)
        for export, scope, ms in exports:
            if ms // DAY_MS <= day:
                held[scope] |= names.get(export, set())
        for a, b in combinations(sorted(s for s in held if held[s]), 2):
            found[date(1970, 1, 1) + timedelta(day), a, b] = len(held[a] & held[b]), len(held[a] | held[b])
    return found


def agree(found: list, exact: dict) -> None:
    rows = {(r.day, r.scope_a, r.scope_b): (r.shared, r.total) for r in found}
    assert len(rows) == len(found)
    for key, (shared, total) in exact.items():
        assert key in rows or shared < 0.08 * total, key
        assert key not in rows or shared >= 0.02 * total, key
    for key, estimates in rows.items():
        shared, total = exact[key]
        assert abs(estimates[0] - shared) <= 0.03 * total and abs(estimates[1] - total) <= 0.03 * total, (key, estimates, exact[key])


def write_tables(spark, folder, exports: list, lines) -> str:
    rows = [(e, s, "h", ms, 0, 0) for e, s, ms in exports]
    kinds = "export_id bigint, inbound_id bigint, host string, now_ms bigint, passwd_count int, shadow_count int"
    counts = lines.where("file = 'passwd'").groupBy("export_id").agg(F.count_distinct("line_no").cast("int").alias("n"))
    table = spark.createDataFrame(rows, kinds).join(counts, "export_id", "left")
    table.withColumn("passwd_count", F.coalesce("n", F.lit(0))).drop("n").write.parquet(f"{folder}/host_exports.parquet")
    lines.write.parquet(f"{folder}/host_lines.parquet")
    return str(folder)


def account_lines(spark, ranges: list):
    """Made-up accounts ``u<from>`` to ``u<to - 1>`` of each ``export_id, from, to``."""
    table = spark.createDataFrame(ranges, "export_id bigint, a bigint, b bigint").repartition(4)
    numbers = table.select("export_id", F.explode(F.sequence("a", F.col("b") - 1)).alias("n"))
    line = F.format_string("u%d:x:%d:1::/home:/bin/sh", "n", F.lit(1000) + F.col("n") % 60000)
    return numbers.select("export_id", F.lit("passwd").alias("file"), F.col("n").alias("line_no"), line.alias("line"), F.lit(0).cast("timestamp").alias("arrived_at"))


def test_scopes_too_large_for_an_exact_sketch(spark, tmp_path):
    ranges = [(1, 0, 150_000), (2, 130_000, 300_000), (3, 299_000, 420_000), (4, 0, 90_000), (5, 140_000, 160_000), (6, 7, 60)]
    exports = [(1, 1, 0), (2, 2, 5), (3, 3, DAY_MS), (4, 3, 3 * DAY_MS), (5, 4, 3 * DAY_MS + 1), (6, 5, DAY_MS), (7, 6, 9 * DAY_MS)]
    lines = account_lines(spark, ranges)
    root = write_tables(spark, tmp_path / "t", exports, lines.unionByName(lines.where("export_id = 5")))
    exact = exact_overlaps(exports, {e: {*range(a, b)} for e, a, b in ranges})
    agree(so.run_scope_overlap(spark, root, str(tmp_path / "state"), 1).collect(), exact)


def test_later_days_need_no_earlier_lines(spark, tmp_path):
    first, second = [(1, 0, 50), (2, 40, 90)], [(3, 0, 30)]
    exports = [(1, 1, 0), (2, 2, 0)]
    state = str(tmp_path / "state")
    so.run_scope_overlap(spark, write_tables(spark, tmp_path / "a", exports, account_lines(spark, first)), state, 1)
    later = [(3, 2, DAY_MS)]
    root = write_tables(spark, tmp_path / "b", exports + later, account_lines(spark, second))
    expected = exact_overlaps(exports + later, {e: {*range(a, b)} for e, a, b in first + second})
    found = [so.run_scope_overlap(spark, root, state, n).collect() for n in (2, 3)]
    for rows in found:
        assert {(r.day, r.scope_a, r.scope_b): (r.shared, r.total) for r in rows} == expected


def test_lines_that_arrive_later_are_added(spark, tmp_path):
    exports, ranges = [(1, 1, 0), (2, 2, 0)], [(1, 0, 50), (2, 0, 50)]
    lines, state = account_lines(spark, ranges), str(tmp_path / "state")
    root = write_tables(spark, tmp_path / "all", exports, lines)
    early = tmp_path / "early"
    spark.read.parquet(f"{root}/host_exports.parquet").write.parquet(f"{early}/host_exports.parquet")
    lines.where("export_id = 1 OR line_no < 20").write.parquet(f"{early}/host_lines.parquet")
    assert [(r.shared, r.total) for r in so.run_scope_overlap(spark, str(early), state, 1).collect()] == [(20, 50)]
    assert [(r.shared, r.total) for r in so.run_scope_overlap(spark, root, state, 2).collect()] == [(50, 50)]


def test_common_names_bring_no_scopes_together(spark):
    """Forty scopes of 60 names each that share two with all others."""
    rows = [(s, s, [-1, -2, *range(s * 100, s * 100 + 58)]) for s in range(40)]
    rows += [(90, 90, [*range(100, 130)]), (91, 91, [])]
    summaries = spark.createDataFrame(rows, "export_id bigint, inbound_id bigint, sample array<bigint>")
    assert rows_of(so.pairs_to_compare(summaries)) == {(1, 90): 1}


def test_bundled_tables(spark, data_dir):
    for folder in ("odd", "sf0.01"):
        root = f"{data_dir}/{folder}"
        names = defaultdict(set)
        for r in spark.read.parquet(f"{root}/host_lines.parquet").where("file = 'passwd'").select("export_id", "line").distinct().collect():
            f = r.line.removesuffix("\r").split(":")
            if len(f) > 2 and f[2].isascii() and f[2].isdigit() and 1000 <= int(f[2]) <= 65534:
                names[r.export_id].add(f[0])
        exports = [tuple(r) for r in spark.read.parquet(f"{root}/host_exports.parquet").select("export_id", "inbound_id", "now_ms").collect()]
        agree(so.scope_overlap(spark, root).collect(), exact_overlaps(exports, names))
