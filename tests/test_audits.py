"""The audits against plain Python over the same tables."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from rollcall.operators.accounts import roster_from_exports
from rollcall.plans import audits
from tests.conftest import rows_of
from tests.reference_model import Model, load

NOW = 1728000000000
DAY = 86_400_000


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def unique(pairs):
    found = dict(pairs)
    if len(found) != len(pairs):
        raise ValueError("repeated key")
    return found


def documents(spark, root) -> dict:
    """Scope -> clients array of each document that is one object without repeated keys."""
    found = {}
    for r in spark.read.parquet(f"{root}/inbounds.parquet").select("id", "settings").collect():
        try:
            doc = json.loads(r.settings or "", object_pairs_hook=unique)
        except ValueError:
            continue
        if isinstance(doc, dict) and isinstance(doc.get("clients"), list):
            found[r.id] = doc["clients"]
    return found


def last_members(clients: list) -> dict:
    return {m["email"]: m for m in clients if isinstance(m, dict) and isinstance(m.get("email"), str)}


def whole(value) -> bool:
    return isinstance(value, int) and not isinstance(value, bool)


def test_expiring_members(spark, root):
    expected = Counter()
    for scope, clients in documents(spark, root).items():
        for email, m in last_members(clients).items():
            at = m.get("expiryTime")
            if whole(at) and NOW <= at <= NOW + 7 * DAY:
                expected[scope, email, at, (at - NOW) // DAY] += 1
    assert rows_of(audits.expiring_members(spark, root), ["inbound_id", "email", "expiry_time", "days_left"]) == expected


def test_export_drift(spark, root):
    names = {"passwd": {}, "shadow": {}}
    for kind, found in names.items():
        for r in spark.read.parquet(f"{root}/{kind}_lines.parquet").collect():
            f = r.line.removesuffix("\r").split(":")
            regular = kind == "passwd" and len(f) > 2 and f[2].isascii() and f[2].isdigit() and 1000 <= int(f[2]) <= 65534
            if f[0]:
                found[r.snapshot_id, f[0]] = found.get((r.snapshot_id, f[0]), False) or regular
    expected = Counter((*k, "shadow", v) for k, v in names["passwd"].items() if k not in names["shadow"])
    expected += Counter((*k, "passwd", None) for k in names["shadow"] if k not in names["passwd"])
    assert rows_of(audits.export_drift(spark, root), ["snapshot_id", "name", "missing_from", "regular"]) == expected


def test_client_reuse(spark, root):
    model, newest, held = Model(load(root)), {}, {}
    for sid, (scope, kind, *_rest) in model.snaps.items():
        if kind == "export":
            newest[scope] = max(sid, newest.get(scope, sid))
    for scope, sid in newest.items():
        if model.plan({scope: sid})[scope][2] is None:
            for name, (ms, _first, _n) in Model.dedupe(model.rows_of(sid)).items():
                held.setdefault(name, {})[scope] = ms
    expected = Counter()
    for name, by_scope in held.items():
        if len(set(by_scope.values())) > 1:
            last = max(by_scope)
            expected.update((name, scope, ms, by_scope[last], scope == last) for scope, ms in by_scope.items())
    got = rows_of(audits.client_reuse(spark, root), ["email", "inbound_id", "expiry_time", "client_expiry", "kept"])
    assert got == expected


def test_lost_quotas(spark, root):
    synced = {s: last_members(c) for s, c in documents(spark, root).items() if c and all(isinstance(m, dict) and isinstance(m.get("email"), str) for m in c)}
    counters = {r.email: r for r in spark.read.parquet(f"{root}/client_traffics.parquet").collect()}
    expected = Counter()
    for scope, members in synced.items():
        for email, m in members.items():
            if not whole(m.get("totalGB")) or m["totalGB"] <= 0:
                continue
            r, cause = counters.get(email), "new"
            if r is not None:
                gone = 0 < (r.expiry_time or 0) < NOW or (r.inbound_id in synced and email not in synced[r.inbound_id])
                cause = "reset" if gone else "stored" if r.total == 0 else None
            if cause:
                expected[scope, email, m["totalGB"], cause] += 1
    assert rows_of(audits.lost_quotas(spark, root), ["inbound_id", "email", "quota", "cause"]) == expected


def test_day_counts_beyond_64_bits(spark):
    """Made-up lines: a day count that no time can hold makes a roster line bad, whatever its digits."""
    passwd = spark.createDataFrame([(1, i, f"u{i}:x:1000::::") for i in range(4)], "snapshot_id bigint, line_no bigint, line string")
    days = ["106751991167", "106751991168", "9" * 30, "0" * 30 + "1"]
    shadow = spark.createDataFrame([(1, i, f"u{i}:::::::{d}:") for i, d in enumerate(days)], "snapshot_id bigint, line_no bigint, line string")
    rows = {r.ord: (r.expiry_ms, r.junk) for r in roster_from_exports(shadow, passwd).collect()}
    assert rows == {0: (106751991167 * DAY, False), 1: (None, True), 2: (None, True), 3: (DAY, False)}
