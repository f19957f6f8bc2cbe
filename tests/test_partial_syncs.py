"""Partial syncs, file imports, the membership trail and the panel's changes, against plain Python."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from rollcall.operators import accounts
from rollcall.plans import history, panel_views
from tests.conftest import rows_of
from tests.reference_model import Model, load, nn

DAY = 86_400_000


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_membership_history(spark, root):
    model, applied = Model(load(root)), {}
    valid = {sid: s for sid, s in model.snaps.items() if model.plan({s[0]: sid})[s[0]][2] is None}
    for sid, (scope, _kind, now, arrived) in sorted(valid.items()):
        if not any(o > sid and s[0] == scope and s[3] < arrived for o, s in valid.items()):
            applied.setdefault(scope, []).append((sid, now, {e: v[0] for e, v in model.dedupe(model.rows_of(sid)).items()}))
    expected = Counter()
    for scope, snapshots in applied.items():
        for email in {e for _, _, roster in snapshots for e in roster}:
            run = None
            for sid, now, roster in [*snapshots, (None, None, {})]:
                if email in roster:
                    run = run or [sid, now, [], []]
                    if run[3][-1:] != [roster[email]]:
                        run[2].append(now)
                        run[3].append(roster[email])
                elif run:
                    expected[scope, email, run[0], run[1], now, tuple(run[2]), tuple(run[3])] += 1
                    run = None
    got = Counter((*r[:5], tuple(r.changed_at), tuple(r.expiries)) for r in history.membership_history(spark, root).collect())
    assert expected and got == expected


def test_regular_accounts_are_found_in_one_look_at_a_line(spark, tmp_path, capsys):
    """Made-up account lines; the filter at the scan splits each line once."""
    lines = ["a:x:1000:", "b:x:999:", "c:x:65534\r", "d:x:65535:", "e:x:+1000:", "f:x", "", "a:x:1001:", "g:x:1000\r\r", ":x:2000:", "\r"]
    rows = spark.createDataFrame([(1, i, line) for i, line in enumerate(lines)] + [(1, 99, None)], "snapshot_id bigint, line_no bigint, line string")
    rows.write.parquet(str(tmp_path / "lines"))
    names = accounts.eligible_names(spark.read.parquet(str(tmp_path / "lines")))
    assert sorted(r["name"] for r in names.collect()) == ["", "a", "c"]
    names.explain()
    condition = next(line for line in capsys.readouterr().out.splitlines() if " Filter " in line)
    assert condition.count("split(") == 1


def test_panel_changes(spark, root):
    model = Model(load(root))
    tables, expected = model.t, Counter()
    members, synced = model.stored_members()
    clients, links, traffic = model.stage3(members, synced)
    before = {c.id: c for c in tables["panel_clients"].itertuples()}
    after = {c["id"]: c for c in clients}
    last = {email: m for (_scope, email), m in sorted(members.items())}
    for i, c in after.items():
        if c["is_new"]:
            expected["panel_clients", "insert", None, None, c["email"]] += 1
        elif any(nn(getattr(before[i], k)) != c[k] for k in ("expiry_time", "enable", "updated_at")):
            assert c["email"] in last
            expected["panel_clients", "update", None, i, c["email"]] += 1
    expected.update(("panel_clients", "delete", None, i, before[i].email) for i in before.keys() - after.keys())
    stored = {(r.client_id, r.inbound_id) for r in tables["client_inbounds"].itertuples()}
    wanted = {(r["client_id"], r["inbound_id"]) for r in links}
    for op, pairs in (("insert", wanted - stored), ("delete", stored - wanted)):
        for i, scope in pairs:
            email = before[i].email if i in before else after[i]["email"] if i in after else None
            expected["client_inbounds", op, scope, None if i in after and i not in before else i, email] += 1
    for r in tables["client_traffics"].itertuples():
        gone = r.inbound_id in synced and (r.inbound_id, r.email) not in members
        if gone or 0 < (nn(r.expiry_time) or 0) < model.now:
            expected["client_traffics", "delete", r.inbound_id, None, r.email] += 1
            continue
        last.pop(r.email, None)
    for email in last:
        expected["client_traffics", "insert", min(s for s, e in members if e == email), None, email] += 1
    assert rows_of(panel_views.panel_changes(spark, root), ["table_name", "op", "inbound_id", "client_id", "email"]) == expected
