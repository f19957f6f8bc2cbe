"""Groups of scopes against a search over all pairs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from rollcall.operators.groups import tied_groups
from rollcall.plans import scope_reports
from tests.conftest import rows_of
from tests.host_model import HostModel


def groups_of(scopes: set, names: dict[int, set]) -> dict[int, int]:
    """The smallest scope that each one is tied to, by spreading along shared names."""
    group = {}
    for s in sorted(scopes):
        todo = [] if s in group else [s]
        group.setdefault(s, s)
        while todo:
            here = todo.pop()
            for other in scopes - group.keys():
                if names[here] & names[other]:
                    group[other] = group[s]
                    todo.append(other)
    return group


def expected_rows(scopes: set, names: dict[int, set]) -> tuple[Counter, set]:
    holders = Counter(n for v in names.values() for n in v)
    common = {n for n, k in holders.items() if 10 * k >= 9 * sum(bool(v) for v in names.values())}
    own = defaultdict(set, {s: v - common for s, v in names.items()})
    group = groups_of(scopes, own)
    sizes = Counter(group.values())
    return Counter((s, group[s], sizes[group[s]], sum(holders[n] > 1 for n in own[s])) for s in scopes), common


def test_made_up_scopes(spark):
    """Chains of scopes that share a name with the next one only, and a name that nearly all hold."""
    draw, names = random.Random(4), defaultdict(set)
    order = list(range(1, 61))
    draw.shuffle(order)
    for a, b in zip(order, order[1:]):
        names[a].add("everyone")
        if draw.random() < 0.85:
            names[a].add(f"n{a}"), names[b].add(f"n{a}")
    rows = [(s, n) for s, v in names.items() for n in v]
    table = spark.createDataFrame(rows, "inbound_id bigint, email string").repartition(3)
    found, common = scope_reports.scope_groups(table, spark.createDataFrame([(s,) for s in [*order, 99]], "inbound_id bigint"))
    expected, known = expected_rows({*order, 99}, names)
    assert rows_of(found, ["inbound_id", "group_id", "scopes", "shared_names"]) == expected
    assert {r.email for r in common.collect()} == known == {"everyone"}
    links = spark.createDataFrame([(1, order[0]), (1, 99), (2, 99), (3, 12345)], "client_id bigint, inbound_id bigint")
    assert {r.client_id for r in scope_reports.crossing_links(links, found).collect()} == {1}


def test_no_links(spark):
    none = spark.createDataFrame([], "a bigint, b bigint")
    assert rows_of(tied_groups(spark.createDataFrame([(2,), (1,)], "node bigint"), none)) == Counter([(1, 1), (2, 2)])


def test_whole_tables(spark, data_dir):
    model, names = HostModel(f"{data_dir}/sf0.01"), defaultdict(set)
    for e in model.exports.itertuples():
        names[int(e.inbound_id)] |= model.names(e.export_id)
    expected, _ = expected_rows({int(s) for s in model.exports.inbound_id}, names)
    assert rows_of(scope_reports.sync_groups(spark, f"{data_dir}/sf0.01")) == expected
