"""Reading and rewriting scope documents: corrupt text, repeated keys and documents of any size."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from rollcall.functions.json import as_object
from rollcall.operators import documents as doc
from rollcall.plans.sync import merge_scopes
from tests.conftest import rows_of

# Made-up settings documents and the status each must get; several are corrupt on purpose.
CASES = [
    ('{"clients": []}', "ok"),
    ('  {"clients": [{"email": "ann", "extra": {"a": [1]}}], "note": "12", "n": 12} \n', "ok"),
    ('{"clients": []} trailing', "malformed"),
    ('{"clients": []}{"x":1}', "malformed"),
    ('{"clients": []},{"x":1}', "malformed"),
    ('{"clients": []}]', "malformed"),
    ("{'clients': []}", "malformed"),
    ('{"clients": [], "note": "a\nb"}', "malformed"),
    ('{"clients": [', "malformed"),
    ("[]", "malformed"),
    ('{"clients": [], "clients": []}', "duplicate_key"),
    ('{"clients": [{"email": "ann", "email": "bob"}]}', "duplicate_key"),
    ('{"clients": false}', "no_clients"),
    ("{}", "no_clients"),
    ('{"clients": {}}', "clients_not_array"),
    ('{"clients": [1]}', "bad_member"),
    (None, "repaired"),
]


def test_document_health(spark):
    inbounds = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(CASES)], "id bigint, settings string")
    found = {r.id: r.status for r in doc.document_health(inbounds).collect()}
    assert [(s, found[i]) for i, (s, _) in enumerate(CASES)] == CASES


def test_documents_read_apart_hold_the_same(spark):
    """The way for documents too large for one variant gives small ones the same members and keys."""
    settings = {"note": "12", "n": 12, "deep": {"clients": [1]}, "clients": [{"email": "ann", "tgId": "5"}, {"email": "b", "x": [None, 1.5]}], "t": True}
    rows = spark.createDataFrame([(json.dumps(settings),), ('{"clients": [{"a": 1, "a": 2}]}',)], "s string")
    apart = doc.read_apart(F.col("s")).alias("d")
    good, repeated = rows.select(apart).select(F.to_json("d.siblings"), F.to_json("d.clients"), "d.text").collect()
    assert json.loads(good[0]) == settings | {"clients": 0}
    assert json.loads(good[1]) == settings["clients"]
    assert repeated[0] is None and repeated[1] is None and repeated[2].startswith("{")


def test_rebuilt_settings(spark):
    rows = [('{"clients": [1], "decryption": "x", "fallbacks": null}', "vless"), ('{"clients": []}', "vmess")]
    df = spark.createDataFrame(rows, "s string, protocol string").withColumn("doc", F.try_parse_json("s").cast("map<string,variant>"))
    out = [json.loads(r[0]) for r in df.select(doc.rebuild_settings(F.col("doc"), F.lit('[{"email":"a"}]'), F.col("protocol"))).collect()]
    assert out == [{"decryption": "none", "fallbacks": [], "clients": [{"email": "a"}]}, {"clients": [{"email": "a"}]}]


def test_numbering_members_reads_the_old_ones_once(spark, tmp_path):
    """Names here are made up for the test."""
    spark.createDataFrame([(1, "ann", '{"email":"ann","comment":"a"}'), (1, "bob", '{"email":"bob"}')], "inbound_id bigint, email string, text string").write.parquet(f"{tmp_path}/old")
    old = spark.read.parquet(f"{tmp_path}/old").select("inbound_id", "email", as_object(F.parse_json("text")).alias("member"))
    rows = spark.createDataFrame([(1, 9, "ann", 5), (1, 4, "cid", 6), (1, 2, "ann", 7), (2, 1, "ann", 8)], "inbound_id bigint, ord bigint, email string, expiry_ms bigint")
    merged = merge_scopes(rows, None, spark.createDataFrame([(1,)], "inbound_id bigint"), F.lit(3).cast("bigint"), old)
    assert rows_of(merged, ["email", "pos", "expiry_ms", "status"]) == {("ann", 0, 5, "patched"): 1, ("cid", 1, 6, "created"): 1}
    assert merged._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
