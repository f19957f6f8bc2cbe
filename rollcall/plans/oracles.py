"""Reference SQL (DuckDB dialect) stating what some queries return, used to test them.

Each query reads the tables as views under their own names. The SQL lives beside each query's code;
this module only collects it under the query names.
"""

from rollcall.plans import exports, manifest, panel_views, scope_reports

ORACLE_SQL: dict[str, str] = {
    "scan_passwd": exports.PASSWD_SCAN_SQL,
    "scan_shadow": exports.SHADOW_SCAN_SQL,
    "filter_uid_range": exports.REGULAR_ACCOUNTS_SQL,
    "normalize_expiry": exports.EXPIRY_MS_SQL,
    "distinct_eligible_names": exports.ELIGIBLE_NAMES_SQL,
    "count_roster": exports.ROSTER_COUNT_SQL,
    "guessable_credentials": panel_views.GUESSABLE_CREDENTIALS_SQL,
    "orphan_clients": panel_views.UNLINKED_CLIENTS_SQL,
    "dangling_links": panel_views.DANGLING_LINKS_SQL,
    "linked_client_ids": panel_views.LINK_COUNTS_SQL,
    "purge_expired": panel_views.UNEXPIRED_TRAFFIC_SQL,
    "list_scopes": manifest.SCOPE_LABELS_SQL,
    "snapshot_inventory": manifest.SNAPSHOT_INVENTORY_SQL,
    "late_snapshots": manifest.LATE_SNAPSHOTS_SQL,
    "export_at_sync": scope_reports.EXPORT_AT_SYNC_SQL,
    "usage_report": scope_reports.USAGE_SQL,
}
