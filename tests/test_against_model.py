"""The Spark jobs against the plain-Python model of the sync rules, on bundled tables."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from rollcall.plans import exports, panel_views, sync
from rollcall.sources.state import read_state
from tests.conftest import rows_of
from tests.reference_model import NOW, Model, load

FOLDERS = ["odd", "sf0.001"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, data_dir):
    root = f"{data_dir}/{request.param}"
    return root, Model(load(root))


def test_fetch_and_sync_publishes_reconciled_state(spark, case, tmp_path):
    root, model = case
    state_root = str(tmp_path / "state")
    run, members = sync.run_fetch_and_sync(spark, root, state_root, NOW)
    merged = model.merge(model.current())
    expected = Counter((s, e, m["expiry"], m["status"]) for (s, e), m in merged.items())
    assert rows_of(sync.sync_result(members)) == expected

    synced = {s for (s, _e) in merged}
    typed = {k: model.project(m["member"]) for k, m in merged.items()}
    clients, links, traffic = model.stage3(typed, synced)
    got_clients = read_state(spark, state_root, "panel_clients")
    cols = ["email", "sub_id", "uuid", "password", "expiry_time", "enable", "updated_at", "group_name"]
    assert rows_of(got_clients, cols) == Counter(tuple(c[k] for k in cols) for c in clients)
    ids = got_clients.select("id").collect()
    assert len({r.id for r in ids}) == len(ids)

    email_of = {r.id: r.email for r in got_clients.collect()}
    stored_email = {r.id: r.email for r in spark.read.parquet(f"{root}/panel_clients.parquet").collect()}
    model_email = {c["id"]: c["email"] for c in clients}
    got_links = Counter(
        (email_of.get(r.client_id, stored_email.get(r.client_id, ("id", r.client_id))), r.inbound_id,
         r.flow_override, r.created_at)
        for r in read_state(spark, state_root, "client_inbounds").collect()
    )
    exp_links = Counter(
        (model_email.get(ln["client_id"], stored_email.get(ln["client_id"], ("id", ln["client_id"]))),
         ln["inbound_id"], ln["flow_override"], ln["created_at"])
        for ln in links
    )
    assert got_links == exp_links

    tcols = ["inbound_id", "enable", "email", "up", "down", "expiry_time", "total", "reset"]
    assert rows_of(read_state(spark, state_root, "client_traffics"), tcols) == Counter(
        tuple(r[k] for k in tcols) for r in traffic
    )

    docs = {r.id: r.settings for r in read_state(spark, state_root, "inbounds").collect()}
    for scope in synced:
        new_doc = json.loads(docs[scope])
        members_in_order = sorted(
            ((m["pos"], m["member"]) for (s, _e), m in merged.items() if s == scope), key=lambda x: x[0]
        )
        assert new_doc["clients"] == [m for _, m in members_in_order]
        old_doc = model.doc(scope)[1]
        protocol = model.docs[scope][0]
        for k, v in old_doc.items():
            if k == "clients" or (protocol == "vless" and k in ("decryption", "fallbacks")):
                continue
            assert new_doc[k] == v
        if protocol == "vless":
            assert new_doc["decryption"] == "none"
            assert new_doc["fallbacks"] == (old_doc.get("fallbacks") if old_doc.get("fallbacks") is not None else [])
    for scope, (_protocol, settings) in model.docs.items():
        if scope not in synced:
            assert docs[scope] == settings

    log = read_state(spark, state_root, "sync_log")
    before = spark.read.parquet(f"{root}/sync_log.parquet").count()
    assert log.count() == before + len(synced)


def test_replay_saved_roster(spark, case):
    root, model = case
    merged = model.merge(model.current("roster"))
    expected = Counter((s, e, m["expiry"], m["status"]) for (s, e), m in merged.items())
    assert rows_of(sync.replay_saved_roster(spark, root)) == expected


def test_stage_three_views(spark, case):
    root, model = case
    members, synced = model.stored_members()
    clients, links, traffic = model.stage3(members, synced)
    got = rows_of(panel_views.sync_clients(spark, root), ["email", "is_new", "expiry_time", "enable", "updated_at"])
    assert got == Counter((c["email"], c["is_new"], c["expiry_time"], c["enable"], c["updated_at"]) for c in clients)
    tcols = ["inbound_id", "email", "enable", "up", "down", "expiry_time", "total", "reset"]
    assert rows_of(panel_views.sync_traffic(spark, root), tcols) == Counter(tuple(r[k] for k in tcols) for r in traffic)
    model_email = {c["id"]: c["email"] for c in clients}
    got_links = Counter((r.email, r.inbound_id, r.flow_override, r.created_at)
                        for r in panel_views.sync_links(spark, root).collect())
    exp_links = Counter((model_email.get(ln["client_id"]), ln["inbound_id"], ln["flow_override"], ln["created_at"])
                        for ln in links)
    assert got_links == exp_links


def test_write_roster_matches_rows(spark, case):
    root, model = case
    expected = Counter()
    for scope, sid in model.current().items():
        for no, name, ms, junk in model.export_rows(sid):
            if not junk:
                expected[(scope, no, f"{name} {ms}")] += 1
    assert rows_of(exports.write_roster(spark, root)) == expected
