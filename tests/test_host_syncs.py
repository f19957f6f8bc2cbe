"""Guarded syncs, renamed accounts and edits made during a sync, against plain Python."""

from __future__ import annotations

import json
import random
from collections import Counter
from statistics import median

import pandas as pd
import pytest
from rollcall.plans import host_syncs
from rollcall.sources.state import read_state
from tests.conftest import rows_of
from tests.host_model import HostModel
from tests.reference_model import NOW


@pytest.fixture(scope="module", params=["odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def table(spark, state: str, name: str, run: str | None = None) -> list[dict]:
    return [r.asDict() for r in read_state(spark, state, name, run).collect()]


def test_renamed_members_stay(spark, root, tmp_path):
    model, state = HostModel(root), str(tmp_path)
    run, renamed = host_syncs.run_sync_with_renames(spark, root, state, NOW)
    pairs = []
    for scope in model.docs:
        status, document = model.doc(scope)
        exports = [e for e in model.exports.sort_values("export_id").itertuples() if e.inbound_id == scope and model.names(e.export_id)]
        if status != "ok" or not exports:
            continue
        members, now = model.old_members(document), exports[-1]
        for former in members.keys() - model.names(now.export_id):
            seen = [e.export_id for e in exports[:-1] if e.host == now.host and former in model.names(e.export_id)]
            if not seen:
                continue
            uid, home, secret = model.accounts[seen[-1]][former]
            for name in model.names(now.export_id) - members.keys() - model.names(seen[-1]):
                uid2, home2, secret2 = model.accounts[now.export_id][name]
                if uid is not None and uid == uid2 and (home is not None and home == home2 or secret is not None and secret == secret2):
                    pairs.append((scope, former, name))
    sure = [p for p in pairs if sum(p[:2] == q[:2] for q in pairs) == sum((p[0], p[2]) == (q[0], q[2]) for q in pairs) == 1]
    assert sure and rows_of(renamed, ["inbound_id", "former_email", "email"]) == Counter(sure)
    assert Counter((r["inbound_id"], r["former_email"], r["email"], r["ambiguous"]) for r in table(spark, state, "renames", run)) == Counter(
        (*p, p not in sure) for p in pairs
    )
    written = {(r["inbound_id"], r["email"]): json.loads(r["member_json"]) for r in table(spark, state, "members", run)}
    clients = {r["email"]: r for r in table(spark, state, "panel_clients", run)}
    stored = {r.email: r for r in model.t["panel_clients"].itertuples()}
    used = Counter(e for s in model.docs for e in model.old_members(model.doc(s)[1]))
    moved = 0
    for scope, former, name in sure:
        before = dict(model.old_members(model.doc(scope)[1])[former], email=name)
        after = written[scope, name]
        assert {k: v for k, v in before.items() if k not in ("expiryTime", "updated_at")} == {
            k: v for k, v in after.items() if k not in ("expiryTime", "updated_at")
        }
        if former in stored and name not in stored and used[former] == 1:
            moved += 1
            assert clients[name]["id"] == stored[former].id
            assert former not in clients or former in {email for _, email in written}  # a namesake on another host
    assert moved
