"""Host exports for the plain-Python model: they take the place of the other snapshots."""

from __future__ import annotations

from collections import defaultdict

import pandas as pd

from tests.reference_model import Model, digits, distinct_lines, load, strip_cr


def host_tables(root: str) -> tuple[dict, pd.DataFrame]:
    """The panel's tables with the host exports as their snapshots, and the exports in the order they were taken."""
    tables = load(root)
    lines = pd.read_parquet(f"{root}/host_lines.parquet").rename(columns={"export_id": "snapshot_id"})
    exports = pd.read_parquet(f"{root}/host_exports.parquet").sort_values(["now_ms", "export_id"])
    for file in ("passwd", "shadow"):
        tables[f"{file}_lines"] = lines[lines.file == file]
    tables["snapshots"] = exports.rename(columns={"export_id": "snapshot_id"}).assign(kind="export", arrived_at=None)
    return tables, exports


class HostModel(Model):
    """The model over host exports, with each export's roster and accounts at hand."""

    def __init__(self, root: str):
        tables, self.exports = host_tables(root)
        super().__init__(tables)
        self.accounts = defaultdict(dict)
        for (sid, _no), line in sorted(distinct_lines(tables["passwd_lines"]).items()):
            f = strip_cr(line).split(":")
            uid = int(f[2]) if len(f) > 2 and digits(f[2]) else None
            self.accounts[sid][f[0]] = [uid, f[5] if len(f) > 5 else None, None]
        for (sid, _no), line in sorted(self.shadow.items()):
            f = strip_cr(line).split(":")
            if f[0] in self.accounts[sid]:
                self.accounts[sid][f[0]][2] = f[1] if len(f) > 1 and "$" in f[1] else None

    def names(self, sid: int) -> set[str]:
        return {r[1] for r in self.export_rows(sid)}
