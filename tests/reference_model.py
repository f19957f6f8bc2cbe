"""A plain-Python model of the sync rules, written from their descriptions, to test the Spark jobs.

It loads small tables with pandas and computes results row by row with the standard ``json``
module, independently of the library's Spark expressions.
"""

from __future__ import annotations

import json
from collections import defaultdict

import pandas as pd

MS_PER_DAY = 86_400_000
LONG_MAX = (1 << 63) - 1
NOW = 1728000000000
TABLES = ("snapshots", "passwd_lines", "shadow_lines", "roster_lines", "inbounds", "panel_clients",
          "client_inbounds", "client_traffics", "sync_log")


def load(folder: str) -> dict[str, pd.DataFrame]:
    return {t: pd.read_parquet(f"{folder}/{t}.parquet") for t in TABLES}


def nn(v):
    """pandas missing values as None."""
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def strip_cr(line: str) -> str:
    return line[:-1] if line.endswith("\r") else line


def digits(s) -> bool:
    return s is not None and s != "" and all(c in "0123456789" for c in s)


def days_ms(d):
    """(expiry_ms or None, junk)"""
    if d is None or d == "":
        return 0, False
    if d.startswith("-") and digits(d[1:]):
        return 0, False
    if digits(d):
        v = int(d) * MS_PER_DAY
        return (v, False) if v <= LONG_MAX else (None, True)
    return None, True


def signed_int(s):
    if s is None:
        return None
    body = s[1:] if s[:1] in "+-" else s
    if not digits(body):
        return None
    v = int(s)
    return v if -LONG_MAX - 1 <= v <= LONG_MAX else None


def distinct_lines(df: pd.DataFrame) -> dict:
    out = {}
    for sid, no, line in zip(df.snapshot_id, df.line_no, df.line):
        out.setdefault((int(sid), int(no)), line)
    return out


class Model:
    def __init__(self, tables: dict[str, pd.DataFrame], now: int = NOW):
        self.t = tables
        self.now = now
        self.sorted_lines: dict[str, dict] = {}
        self.passwd = distinct_lines(tables["passwd_lines"])
        self.shadow = distinct_lines(tables["shadow_lines"])
        self.roster_lines = distinct_lines(tables["roster_lines"])
        self.eligible = set()
        for (sid, _no), line in self.passwd.items():
            f = strip_cr(line).split(":")
            if len(f) >= 3 and digits(f[2]) and 1000 <= int(f[2]) <= 65534:
                self.eligible.add((sid, f[0]))
        self.snaps = {}
        for r in tables["snapshots"].itertuples():
            self.snaps.setdefault(int(r.snapshot_id), (int(r.inbound_id), r.kind, int(r.now_ms), r.arrived_at))
        self.docs = {int(r.id): (r.protocol, nn(r.settings)) for r in tables["inbounds"].itertuples()}

    # ---- rosters ----
    def lines_of(self, name: str, sid: int) -> list[tuple]:
        """(line_no, line) of one snapshot, in order."""
        if name not in self.sorted_lines:
            self.sorted_lines[name] = defaultdict(list)
            for (s, no), line in sorted(getattr(self, name).items()):
                self.sorted_lines[name][s].append((no, line))
        return self.sorted_lines[name][sid]

    def export_rows(self, sid: int) -> list[tuple]:
        """(line_no, name, expiry_ms, junk) of the eligible shadow lines of one snapshot."""
        rows = []
        for no, line in self.lines_of("shadow", sid):
            f = strip_cr(line).split(":")
            if (sid, f[0]) not in self.eligible:
                continue
            ms, junk = days_ms(f[7] if len(f) >= 8 else None)
            rows.append((no, f[0], ms, junk))
        return rows

    def saved_rows(self, sid: int) -> list[tuple]:
        rows = []
        for no, line in self.lines_of("roster_lines", sid):
            f = line.replace("\r", "").replace("\t", " ").split()
            ms = signed_int(f[1]) if len(f) >= 2 else None
            rows.append((no, f[0] if f else None, ms, ms is None))
        return rows

    def rows_of(self, sid: int) -> list[tuple]:
        kind = self.snaps[sid][1]
        return self.export_rows(sid) if kind == "export" else self.saved_rows(sid)

    @staticmethod
    def dedupe(rows) -> dict:
        """name -> (last expiry, first ord, count)"""
        out = {}
        for no, name, ms, _j in sorted(rows):
            if name in out:
                _, first, n = out[name]
                out[name] = (ms, first, n + 1)
            else:
                out[name] = (ms, no, 1)
        return out

    def current(self, kind: str = "export") -> dict:
        cur = {}
        for sid, (scope, k, _now, _a) in self.snaps.items():
            if k == kind and sid > cur.get(scope, -1):
                cur[scope] = sid
        return cur

    # ---- documents ----
    @staticmethod
    def classify(settings):
        """(status, doc dict or None)"""
        if settings is None or len(settings.encode("utf-8")) <= 1:
            return "repaired", {"clients": []}
        dup = []

        def hook(pairs):
            keys = [k for k, _ in pairs]
            if len(keys) != len(set(keys)):
                dup.append(True)
            return dict(pairs)

        try:
            v = json.loads(settings, object_pairs_hook=hook)
        except ValueError:
            return "malformed", None
        if not isinstance(v, dict):
            return "malformed", None
        if dup:
            return "duplicate_key", None
        c = v.get("clients")
        if c is None or c is False:
            return "no_clients", v
        if not isinstance(c, list):
            return "clients_not_array", v
        if any(not isinstance(e, dict) or not isinstance(e.get("email"), str) for e in c):
            return "bad_member", v
        return "ok", v

    def doc(self, scope):
        return self.classify(self.docs[scope][1])

    @staticmethod
    def old_members(doc) -> dict:
        out = {}
        c = (doc or {}).get("clients")
        if isinstance(c, list):
            for e in c:
                if isinstance(e, dict) and isinstance(e.get("email"), str):
                    out[e["email"]] = e
        return out

    # ---- typed values ----
    @staticmethod
    def as_str(v):
        return v if isinstance(v, str) else None

    @staticmethod
    def as_bool(v):
        return v if isinstance(v, bool) else None

    @staticmethod
    def as_long(v, bits=64):
        if isinstance(v, bool):
            return None
        if isinstance(v, float) and v.is_integer():
            v = int(v)
        if isinstance(v, int) and -(1 << (bits - 1)) <= v < (1 << (bits - 1)):
            return v
        return None

    def project(self, m: dict) -> dict:
        return {
            "uuid": self.as_str(m.get("id")), "sub_id": self.as_str(m.get("subId")),
            "enable": self.as_bool(m.get("enable")), "expiry_time": self.as_long(m.get("expiryTime")),
            "limit_ip": self.as_long(m.get("limitIp"), 32), "total_gb": self.as_long(m.get("totalGB")),
            "reset": self.as_long(m.get("reset"), 32), "comment": self.as_str(m.get("comment")),
            "tg_id": self.as_long(m.get("tgId")), "created_at": self.as_long(m.get("created_at")),
            "updated_at": self.as_long(m.get("updated_at")),
        }

    # ---- a sync ----
    def plan(self, snapshot_of: dict) -> dict:
        """scope -> (snapshot_id, total, skip_reason)"""
        out = {}
        for scope, sid in snapshot_of.items():
            rows = self.rows_of(sid)
            if scope not in self.docs:
                reason = "unknown_scope"
            elif not rows:
                reason = "empty"
            elif any(r[3] for r in rows):
                reason = "bad_line"
            elif self.doc(scope)[0] not in ("repaired", "no_clients", "ok"):
                reason = "bad_document"
            else:
                reason = None
            out[scope] = (sid, len(rows), reason)
        return out

    def merge(self, snapshot_of: dict, now=None) -> dict:
        """(scope, email) -> dict(status, expiry, pos, member) over synced scopes."""
        now = self.now if now is None else now
        out = {}
        for scope, (sid, _n, reason) in self.plan(snapshot_of).items():
            if reason is not None:
                continue
            old = self.old_members(self.doc(scope)[1])
            roster = self.dedupe(self.rows_of(sid))
            order = sorted(roster, key=lambda name: roster[name][1])
            for pos, name in enumerate(order):
                ms = roster[name][0]
                if name in old:
                    m = dict(old[name])
                    m["expiryTime"] = ms
                    m["updated_at"] = now
                    status = "patched"
                else:
                    m = {"id": name, "email": name, "subId": name, "enable": True, "expiryTime": ms,
                         "limitIp": 0, "totalGB": 0, "reset": 0, "flow": "", "comment": "", "tgId": 0,
                         "created_at": now, "updated_at": now}
                    status = "created"
                out[(scope, name)] = {"status": status, "expiry": ms, "pos": pos, "member": m,
                                      "old": old.get(name)}
        return out

    def stage3(self, members: dict, synced: set, now=None):
        """members: (scope, email) -> typed dict. Returns clients, links, traffic as lists of dicts.

        New clients get ids above the stored maximum in email order (ids are open)."""
        now = self.now if now is None else now
        clients = [dict(r._asdict()) for r in self.t["panel_clients"].itertuples(index=False)]
        for c in clients:
            for k in c:
                c[k] = nn(c[k])
        by_email = defaultdict(list)
        for (scope, email), m in members.items():
            by_email[email].append((scope, m))
        first = {e: min(v, key=lambda x: x[0]) for e, v in by_email.items()}
        last = {e: max(v, key=lambda x: x[0]) for e, v in by_email.items()}
        known = {c["email"] for c in clients}
        linked_ids = [nn(x) for x in self.t["client_inbounds"]["client_id"]]
        next_id = max([c["id"] for c in clients] + [x for x in linked_ids if x is not None] + [0]) + 1
        for e in sorted(set(by_email) - known):
            scope, m = first[e]
            clients.append({"id": next_id, "email": e, "sub_id": m["sub_id"], "uuid": m["uuid"],
                            "password": m["uuid"], "limit_ip": m["limit_ip"], "total_gb": m["total_gb"],
                            "expiry_time": m["expiry_time"], "enable": m["enable"], "tg_id": m["tg_id"],
                            "group_name": "", "comment": m["comment"], "reset": m["reset"],
                            "created_at": m["created_at"], "updated_at": m["updated_at"], "is_new": True})
            next_id += 1
        for c in clients:
            c.setdefault("is_new", False)
            if c["email"] in last:
                m = last[c["email"]][1]
                c["expiry_time"], c["enable"], c["updated_at"] = m["expiry_time"], m["enable"], m["updated_at"]
        id_of = {c["email"]: c["id"] for c in clients}
        wanted = {(id_of[e], s) for (s, e) in members}
        stored = {}
        for r in self.t["client_inbounds"].itertuples(index=False):
            stored.setdefault((nn(r.client_id), nn(r.inbound_id)), (r.flow_override, nn(r.created_at)))
        links = []
        for (cid, sc), (flow, created) in stored.items():
            if sc not in synced or (cid, sc) in wanted:
                links.append({"client_id": cid, "inbound_id": sc, "flow_override": flow, "created_at": created})
        for cid, sc in wanted - set(stored):
            links.append({"client_id": cid, "inbound_id": sc, "flow_override": "", "created_at": now})
        linked = {ln["client_id"] for ln in links if ln["client_id"] is not None}
        clients = [c for c in clients if c["id"] in linked]
        traffic = []
        for r in self.t["client_traffics"].itertuples(index=False):
            row = {k: nn(v) for k, v in r._asdict().items()}
            if row["inbound_id"] in synced and (row["inbound_id"], row["email"]) not in members:
                continue
            exp = row["expiry_time"]
            if exp is not None and 0 < exp < now:
                continue
            traffic.append(row)
        have = {r["email"] for r in traffic}
        for e in sorted(set(by_email) - have):
            scope, m = first[e]
            traffic.append({"inbound_id": scope, "enable": True, "email": e, "up": 0, "down": 0,
                            "expiry_time": m["expiry_time"], "total": 0, "reset": 0})
        return clients, links, traffic

    def stored_members(self):
        """Typed members and synced scopes as stage 3 reads them from the stored documents."""
        members, synced = {}, set()
        for scope in self.docs:
            status, doc = self.doc(scope)
            if status == "ok" and len(doc["clients"]) > 0:
                synced.add(scope)
                for email, m in self.old_members(doc).items():
                    members[(scope, email)] = self.project(m)
        return members, synced
