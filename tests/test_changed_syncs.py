"""The sync of changed scopes against plain Python, at once and night by night."""

from __future__ import annotations

import os
from collections import Counter

import pandas as pd
import pytest

from rollcall.plans import changed_syncs
from tests.conftest import rows_of
from tests.host_model import HostModel

COLUMNS = ["inbound_id", "email", "expiry_time", "updated_at", "merges"]


def last_merged(model: HostModel) -> tuple[Counter, dict]:
    """What the members should be, and per scope the exports that changed its roster."""
    merged, before = {}, {}
    for e in model.exports.itertuples():
        if model.plan({int(e.inbound_id): int(e.export_id)})[e.inbound_id][2] is None:
            roster = {n: v[0] for n, v in model.dedupe(model.export_rows(e.export_id)).items()}
            if before.get(e.inbound_id) != roster:
                merged.setdefault(int(e.inbound_id), []).append((int(e.export_id), int(e.now_ms), roster))
            before[e.inbound_id] = roster
    rows = Counter((s, n, ms, v[-1][1], len(v)) for s, v in merged.items() for n, ms in v[-1][2].items())
    return rows, {s: [x[0] for x in v] for s, v in merged.items()}


@pytest.mark.parametrize("folder", ["odd"])
def test_members_of_changed_scopes(spark, data_dir, folder):
    expected, _ = last_merged(HostModel(f"{data_dir}/{folder}"))
    assert expected and rows_of(changed_syncs.sync_changed_scopes(spark, f"{data_dir}/{folder}"), COLUMNS) == expected
