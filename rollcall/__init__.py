"""rollcall: snapshot reconciliation of account rosters into proxy-panel state, on Spark.

A sync has three stages, each a set of DataFrame operators that handle every scope of a job at once:

1. ``rollcall.operators.accounts`` derives an ordered roster of ``(name, expiry_ms)`` from exported
   passwd/shadow line tables, and ``rollcall.operators.rosters`` reads saved roster lines.
2. ``rollcall.operators.documents`` merges the roster into each scope's JSON ``settings`` document:
   matched members are patched, new names get a default member, absent members are dropped, and
   every key the merge does not know is kept.
3. ``rollcall.operators.panel`` carries the merged members into the client, link and traffic tables
   through upserts, link maintenance, orphan removal and an expiry purge.

``rollcall.plans`` strings the stages into jobs, ``rollcall.sources`` reads and publishes tables, and
``rollcall.streaming`` applies snapshots as their manifests arrive.
"""
