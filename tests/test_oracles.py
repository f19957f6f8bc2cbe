"""Each query with reference SQL returns the same rows as that SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

import duckdb
import pytest

from rollcall.plans import exports, manifest, panel_views, scope_reports
from rollcall.plans.oracles import ORACLE_SQL
from tests.conftest import rows_of

QUERIES = {
    "scan_passwd": exports.scan_passwd,
    "scan_shadow": exports.scan_shadow,
    "filter_uid_range": exports.filter_uid_range,
    "normalize_expiry": exports.normalize_expiry,
    "distinct_eligible_names": exports.distinct_eligible_names,
    "count_roster": exports.count_roster,
    "guessable_credentials": panel_views.guessable_credentials,
    "orphan_clients": panel_views.orphan_clients,
    "dangling_links": panel_views.dangling_links,
    "linked_client_ids": panel_views.linked_client_ids,
    "purge_expired": panel_views.purge_expired,
    "list_scopes": manifest.list_scopes,
    "snapshot_inventory": manifest.snapshot_inventory,
    "late_snapshots": manifest.late_snapshots,
    "export_at_sync": scope_reports.export_at_sync,
    "usage_report": scope_reports.usage_report,
}
FOLDERS = ["odd", "sf0.001", "sf0.01"]


def _norm(v):
    """Timestamps as UTC epoch microseconds, so naive and zoned values of one instant compare equal."""
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.astimezone()
        return int(v.timestamp() * 1_000_000)
    return v


def _duckdb_rows(root: str, sql: str, cols: list[str]) -> Counter:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    idx = [rel.columns.index(c) for c in cols]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rel.fetchall())


def test_every_oracle_has_a_query():
    assert set(ORACLE_SQL) == set(QUERIES)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    df = QUERIES[name](spark, root)
    got = Counter({tuple(_norm(v) for v in k): n for k, n in rows_of(df).items()})
    assert got == _duckdb_rows(root, ORACLE_SQL[name], df.columns)
