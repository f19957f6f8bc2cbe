"""The result rows of reports and single steps against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest

from rollcall.plans import exports, manifest, panel_views
from rollcall.sources.state import read_state
from tests.conftest import rows_of
from tests.reference_model import MS_PER_DAY, NOW, Model, digits, load, nn, signed_int, strip_cr


@pytest.fixture(scope="module", params=["odd"])
def case(request, data_dir):
    root = f"{data_dir}/{request.param}"
    return root, Model(load(root))


def rows_in(model: Model, name: str) -> list[dict]:
    return [{k: nn(v) for k, v in r._asdict().items()} for r in model.t[name].itertuples(index=False)]


def is_day_count(text: str) -> bool:
    return digits(text[1:] if text.startswith("-") else text)


def test_quarantined_lines(spark, case):
    root, model = case
    accounts, rosters = Counter(), Counter()
    for file, lines in (("passwd", model.passwd), ("shadow", model.shadow)):
        for (sid, no), line in lines.items():
            f = strip_cr(line).split(":")
            if strip_cr(line) == "":
                reason = "blank"
            elif file == "passwd":
                reason = "short" if len(f) < 7 else None if digits(f[2]) else "uid"
            else:
                reason = "junk_expiry" if len(f) >= 8 and f[7] and not is_day_count(f[7]) else None
            if reason:
                accounts[file, sid, no, reason, line] += 1
    for (sid, no), line in model.roster_lines.items():
        f = line.replace("\r", "").replace("\t", " ").split()
        reason = "blank" if not f else "no_expiry" if len(f) == 1 else "junk_expiry" if signed_int(f[1]) is None else None
        if reason:
            rosters[sid, no, reason, line] += 1
    assert accounts and rows_of(exports.bad_account_lines(spark, root), ["file", "snapshot_id", "line_no", "reason", "line"]) == accounts
    assert rows_of(exports.bad_roster_lines(spark, root), ["snapshot_id", "line_no", "reason", "line"]) == rosters


def test_rosters_of_all_exports(spark, case):
    root, model = case
    roster, repeated, names, changes = Counter(), Counter(), defaultdict(set), Counter()
    by_scope = defaultdict(list)
    for sid, (scope, kind, _now, _at) in sorted(model.snaps.items()):
        found = defaultdict(list)
        if kind == "export":
            for no, name, ms, _junk in model.export_rows(sid):
                f = strip_cr(model.shadow[sid, no]).split(":")
                found[name].append((no, f[7] if len(f) > 7 else None))
                roster[sid, scope, name, ms, no] += 1
                names[scope].add(name)
            by_scope[scope].append((sid, {n: v[0] for n, v in model.dedupe([r for r in model.export_rows(sid) if not r[3]]).items()}))
        else:
            for (s, no), line in model.roster_lines.items():
                f = line.replace("\r", "").replace("\t", " ").split()
                if s == sid and f:
                    found[f[0]].append((no, f[1] if len(f) > 1 else None))
        for name, values in found.items():
            if len(values) > 1:
                repeated[sid, name, len(values), len({v for _, v in values} - {None}), max(values, key=lambda v: v[0])[1]] += 1
    for scope, all_exports in by_scope.items():
        for (_, old), (sid, new) in zip(all_exports, all_exports[1:]):
            for name in old.keys() | new.keys():
                if name not in old or name not in new or old[name] != new[name]:
                    change = "added" if name not in old else "removed" if name not in new else "expiry"
                    changes[sid, scope, name, change, old.get(name), new.get(name)] += 1
    assert rows_of(exports.extract_roster(spark, root), ["snapshot_id", "inbound_id", "email", "expiry_ms", "ord"]) == roster
    assert rows_of(exports.duplicate_roster_names(spark, root), ["snapshot_id", "name", "occurrences", "distinct_values", "winner"]) == repeated
    columns = ["snapshot_id", "inbound_id", "email", "change", "old_expiry_ms", "new_expiry_ms"]
    assert rows_of(exports.roster_changes(spark, root), columns) == changes
    counted = {r[0]: r[1] for r in exports.approx_distinct_accounts(spark, root).collect()}
    assert all(abs(counted[s] - len(v)) <= 0.1 * len(v) + 1 for s, v in names.items())


def test_manifest_reports(spark, case):
    root, model = case
    latest = model.current()
    synced = defaultdict(list)
    for r in rows_in(model, "sync_log"):
        synced[r["inbound_id"]].append(r["synced_at_ms"])
    bangkok = timezone(timedelta(hours=7))
    last, status = Counter(), Counter()
    for scope in model.docs:
        ms = max(synced[scope], default=None)
        text = "never" if ms is None else datetime.fromtimestamp(ms / 1000, bangkok).strftime("%Y-%m-%d %H:%M:%S")
        last[scope, ms, text] += 1
        export = latest.get(scope)
        clock = model.snaps[export][2] if export is not None else None
        status[scope, ms, export, clock, export is not None and (ms is None or clock > ms)] += 1
    assert rows_of(manifest.last_sync(spark, root), ["inbound_id", "last_sync_ms", "last_sync"]) == last
    assert rows_of(manifest.scope_sync_status(spark, root), ["inbound_id", "last_sync_ms", "latest_export", "latest_now_ms", "pending"]) == status
    lines = Counter(s for s, _ in model.shadow) | Counter(s for s, _ in model.roster_lines)
    newest = Counter(
        (scope, kind, sid, model.snaps[sid][2], lines[sid]) for kind in ("export", "roster") for scope, sid in model.current(kind).items()
    )
    assert rows_of(manifest.latest_snapshots(spark, root), ["inbound_id", "kind", "snapshot_id", "now_ms", "lines"]) == newest
    asked = Counter(s[0] for s in model.snaps.values())
    found = Counter((s, *model.docs[s]) for s in asked if s in model.docs)
    assert rows_of(manifest.lookup_scope(spark, root), ["id", "protocol", "settings"]) == found
    valid = Counter((s, s in model.docs, model.docs.get(s, (None,))[0], n) for s, n in asked.items())
    assert rows_of(manifest.validate_scopes(spark, root), ["inbound_id", "valid", "protocol", "snapshots"]) == valid


def test_links_and_counters(spark, case):
    root, model = case
    members, synced = model.stored_members()
    clients, traffic = ({r["email"]: r for r in rows_in(model, t)} for t in ("panel_clients", "client_traffics"))
    emails = {r["id"]: e for e, r in clients.items()}
    links = [tuple(r[c] for c in ("client_id", "inbound_id", "flow_override", "created_at")) for r in rows_in(model, "client_inbounds")]
    pairs = {link[:2] for link in links}
    wanted = {(clients[e]["id"], s) for s, e in members if e in clients}
    added = Counter(dict.fromkeys(links, 1)) + Counter((*p, "", NOW) for p in wanted - pairs)
    kept = Counter(link for link in links if link[1] not in synced or link[:2] in wanted)
    assert rows_of(panel_views.insert_links(spark, root)) == added and rows_of(panel_views.prune_links(spark, root)) == kept

    drift = Counter((s, e, "no_client") for s, e in members if e not in clients)
    drift += Counter((s, emails[i], "no_link") for i, s in wanted - pairs) + Counter((s, e, "no_traffic") for s, e in members if e not in traffic)
    drift += Counter((s, emails[i], "extra_link") for i, s in pairs if s in synced and i in emails and (s, emails[i]) not in members)
    assert rows_of(panel_views.document_table_drift(spark, root), ["inbound_id", "email", "issue"]) == drift

    expired = {e for e, r in traffic.items() if r["expiry_time"] is not None and 0 < r["expiry_time"] < NOW}
    lowest = {}
    for scope, email in sorted(members, reverse=True):
        lowest[email] = scope
    resets = Counter(
        (e, traffic[e]["inbound_id"], traffic[e]["up"], traffic[e]["down"], traffic[e]["expiry_time"], lowest[e], members[lowest[e], e]["expiry_time"])
        for e in expired & lowest.keys()
    )
    stale = Counter(
        (r["inbound_id"], e, r["expiry_time"], members[r["inbound_id"], e]["expiry_time"])
        for e, r in traffic.items()
        if e not in expired and (r["inbound_id"], e) in members and members[r["inbound_id"], e]["expiry_time"] != r["expiry_time"]
    )
    columns = ["email", "inbound_id", "up", "down", "expiry_time", "new_inbound_id", "new_expiry_time"]
    assert rows_of(panel_views.traffic_resets(spark, root), columns) == resets
    assert rows_of(panel_views.stale_traffic_expiry(spark, root), ["inbound_id", "email", "traffic_expiry", "member_expiry"]) == stale

    after = dict(zip(("panel_clients", "client_inbounds", "client_traffics"), map(len, model.stage3(members, synced))))
    sizes = Counter((t, len(model.t[t]), n) for t, n in after.items())
    assert rows_of(panel_views.reconcile_tables(spark, root), ["table_name", "rows_before", "rows_after"]) == sizes
    log = panel_views.publish_state(spark, root).collect()
    assert len(log) == 1 and {*after, "inbounds", "sync_log"} == set(log[0].tables)


def test_key_checks(spark):
    """Made-up tables with a null and two repeated keys."""
    from rollcall.plans.checks import validate_state_keys

    scopes = spark.createDataFrame([(1,), (None,), (None,)], "id bigint")
    clients = spark.createDataFrame([(1, "a"), (1, "b"), (2, "b"), (3, "b"), (None, None)], "id bigint, email string")
    links = spark.createDataFrame([(1, 1), (1, 1), (1, 2)], "client_id bigint, inbound_id bigint")
    found = validate_state_keys(scopes, clients, links, clients.select("email").limit(1))
    wrong = {(r.table_name, r.key_columns, r.check): r.violations for r in found.collect() if not r.passed}
    assert found.count() == 9 and wrong == {
        ("inbounds", "id", "null"): 2, ("panel_clients", "id", "null"): 1, ("panel_clients", "id", "repeated"): 2, ("panel_clients", "email", "null"): 1,
        ("panel_clients", "email", "repeated"): 3, ("client_inbounds", "client_id,inbound_id", "repeated"): 2,
    }


def test_overlapping_runs_lose_nothing(spark, tmp_path):
    from rollcall.sources.state import OvertakenError, Run

    root, rows = str(tmp_path), spark.range(3)
    first, second = Run(spark, root), Run(spark, root)
    for run in (first, second):
        run.write("t", rows)
    second.commit(NOW)
    with pytest.raises(OvertakenError):
        first.commit(NOW)
    third = Run(spark, root)
    third.write("u", rows)
    third.commit(NOW + MS_PER_DAY)
    assert read_state(spark, root, "t").count() == read_state(spark, root, "u").count() == 3
