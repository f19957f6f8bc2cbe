"""Stage 2: scope documents (the JSON ``settings`` of an ``inbounds`` row) and their members.

A document is an object with a ``clients`` array of member objects plus sibling keys the sync does
not interpret (``decryption``, ``fallbacks``, ...). Members are keyed by ``email``, a case-sensitive
login name. Parsing happens once per document; objects are held as
``map<string, variant>`` so unknown keys and nested values survive a rewrite unchanged in value.

Documents are classified before any merge. A null, empty or one-byte document is *repaired* into an
empty ``clients`` array; a corrupt one (malformed text, repeated keys, a non-array ``clients``, a
member without a string email) is reported and its scope skipped, rather than read as empty, which
would drop every member of the scope.

Members stay rows from the explode onward; only ``nest_clients`` gathers one scope's members into the
single ``settings`` cell the panel stores, which is as large as the document it replaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.json import (
    as_array,
    as_boolean,
    as_object,
    as_string,
    getter,
    json_text_variant,
    to_variant,
)
from rollcall.session import shared_dir

REPAIRED_SETTINGS = '{"clients": []}'

REPAIRED = "repaired"
MALFORMED = "malformed"
DUPLICATE_KEY = "duplicate_key"
NO_CLIENTS = "no_clients"
CLIENTS_NOT_ARRAY = "clients_not_array"
BAD_MEMBER = "bad_member"
OK = "ok"

# Documents whose JSON can be read as an object with a clients array (or none at all).
READABLE = (REPAIRED, NO_CLIENTS, OK, BAD_MEMBER)
# Documents a merge may rewrite: readable and every member has a string email.
USABLE = (REPAIRED, NO_CLIENTS, OK)

# Member keys read into table columns: (column, member key, column type). ``flow`` is not carried.
MEMBER_COLUMNS = [
    ("uuid", "id", "string"),
    ("sub_id", "subId", "string"),
    ("enable", "enable", "boolean"),
    ("expiry_time", "expiryTime", "bigint"),
    ("limit_ip", "limitIp", "int"),
    ("total_gb", "totalGB", "bigint"),
    ("reset", "reset", "int"),
    ("comment", "comment", "string"),
    ("tg_id", "tgId", "bigint"),
    ("created_at", "created_at", "bigint"),
    ("updated_at", "updated_at", "bigint"),
]


def needs_repair(settings: Column) -> Column:
    """A missing document or one of at most one byte (a lone blank counts)."""
    return settings.isNull() | (F.octet_length(settings) <= 1)


def repair_document(inbounds: DataFrame) -> DataFrame:
    """``id, settings_out, repaired``: near-empty documents become ``{"clients": []}``.

    Every other document, ``{}`` and malformed text included, is kept byte for byte.
    """
    rep = needs_repair(F.col("settings"))
    return inbounds.select(
        "id",
        F.when(rep, F.lit(REPAIRED_SETTINGS)).otherwise(F.col("settings")).alias("settings_out"),
        rep.alias("repaired"),
    )


def single_json(text: Column) -> Column:
    """The text as a variant if it is one JSON value and nothing else.

    Spark's parser stops after the first value, so the text is read as the first of two array elements:
    anything that follows it breaks the array or adds to it.
    """
    both = as_array(F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]'))))
    return F.when(F.size(both) == 2, both[0])


def read_apart(text: Column) -> Column:
    """A document read as ``text, siblings, clients``, for documents larger than a variant can be.

    ``text`` is the document without white space, null unless it is a single JSON value; ``clients`` has a
    variant for each member, and ``siblings`` the other keys, with a 0 in place of the array. Both are null
    where a key is repeated. Members are parsed one by one, so only a single member is limited in size.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    both = F.from_json(F.concat(F.lit('{"doc":'), text, F.lit(',"end":1}')), "map<string,string>", strict)
    whole = F.when((F.size(both) == 2) & both["end"].isNotNull(), both["doc"])
    array = F.concat(F.lit('"clients":'), F.from_json(whole, "map<string,string>", strict)["clients"])
    rest = as_object(F.try_parse_json(F.replace(whole, array, F.lit('"clients":0'))))
    clients = F.from_json(whole, "struct<clients: array<variant>>", strict)["clients"]
    siblings = F.when(clients.isNotNull(), rest)
    return F.struct(whole.alias("text"), siblings.alias("siblings"), F.when(siblings.isNotNull(), clients).alias("clients"))


def parse_documents(inbounds: DataFrame) -> DataFrame:
    """Every inbounds row with its document classified and parsed.

    Adds ``status`` (first that applies: repaired, malformed, duplicate_key, no_clients,
    clients_not_array, bad_member, ok), ``members`` (length of the clients array, else 0),
    ``usable``, ``doc`` (the top-level object as ``map<string, variant>``, ``{"clients": []}`` when
    repaired) and ``clients`` (``array<variant>``, empty when absent, null or false).
    """
    s = F.col("settings")
    rep = F.col("repaired")
    top = F.col("_top")
    arr = F.col("_arr")
    raw_clients = F.col("_raw_clients")
    apart = F.col("_apart")
    clients_kind = (
        F.when(raw_clients.isNull() | F.is_variant_null(raw_clients), F.lit("absent"))
        .when(arr.isNotNull(), F.lit("array"))
        .when(as_boolean(raw_clients) == F.lit(False), F.lit("false"))
        .otherwise(F.lit("other"))
    )
    bad_element = F.exists(arr, lambda e: as_string(as_object(e).getItem("email")).isNull())
    status = (
        F.when(rep, F.lit(REPAIRED))
        .when(top.isNull() & F.coalesce(apart["text"].startswith("{"), F.lit(False)), F.lit(DUPLICATE_KEY))
        .when(top.isNull(), F.lit(MALFORMED))
        .when(clients_kind.isin("absent", "false"), F.lit(NO_CLIENTS))
        .when(clients_kind == "other", F.lit(CLIENTS_NOT_ARRAY))
        .when(bad_element, F.lit(BAD_MEMBER))
        .otherwise(F.lit(OK))
    )
    empty = F.array().cast("array<variant>")
    repaired_doc = F.create_map(F.lit("clients"), json_text_variant("[]"))
    readable = F.col("status").isin(*READABLE)
    return (
        inbounds.withColumn("repaired", needs_repair(s))
        .withColumn("_v", F.when(~F.col("repaired"), single_json(s)))
        .withColumn("_apart", F.when(~F.col("repaired") & F.col("_v").isNull(), read_apart(s)))
        .withColumn("_top", F.coalesce(as_object(F.col("_v")), apart["siblings"]))
        .withColumn("_raw_clients", top.getItem("clients"))
        .withColumn("_arr", F.coalesce(as_array(raw_clients), apart["clients"]))
        .withColumn("status", status)
        .withColumn("members", F.when(arr.isNotNull(), F.size(arr)).otherwise(F.lit(0)))
        .withColumn("usable", F.col("status").isin(*USABLE))
        .withColumn("doc", F.when(rep, repaired_doc).when(readable, top))
        .withColumn("clients", F.when(readable, F.coalesce(arr, empty)))
        .drop("_v", "_apart", "_top", "_raw_clients", "_arr")
    )


def stored_documents(inbounds: DataFrame) -> DataFrame:
    """``parse_documents`` computed once and stored in the session's shared checkpoint folder.

    Parsing is the costliest per-row step and a large document is parsed by a single task. The
    scope table is small in bytes, so it often arrives as one partition; the rows are spread over
    all cores by id first, with the count given so adaptive execution does not merge them back, and
    the stored form keeps that spread for the explode and merge that follow. Storing the parsed rows
    cuts the lineage: the classification, the explode and the rebuild all read the stored form, and
    Catalyst cannot copy the parse into filters it pushes below the projection.
    """
    spark = inbounds.sparkSession
    shared_dir(spark)
    spread = inbounds.repartition(spark.sparkContext.defaultParallelism, "id")
    return parse_documents(spread).checkpoint(eager=True)


def document_health(inbounds: DataFrame) -> DataFrame:
    """``id, status, members, usable`` per scope, so corrupt documents are reported and skipped."""
    return parse_documents(inbounds).select("id", "status", F.col("members").cast("int"), "usable")


def explode_members(docs: DataFrame) -> DataFrame:
    """One row per clients element of readable documents.

    Returns ``inbound_id, pos, element, member, email, member_id, n_keys``: ``member`` is the
    element as a map (null when not an object); ``email`` and ``member_id`` are the string values of
    ``email`` and ``id`` (null when missing or of another JSON type).
    """
    m = F.col("member")
    # ``clients`` is null for unreadable documents, so they yield no rows.
    return (
        docs.select(F.col("id").alias("inbound_id"), F.posexplode("clients").alias("pos", "element"))
        .withColumn("member", as_object(F.col("element")))
        .select(
            "inbound_id",
            F.col("pos").cast("int").alias("pos"),
            "element",
            "member",
            as_string(m.getItem("email")).alias("email"),
            as_string(m.getItem("id")).alias("member_id"),
            F.coalesce(F.size(m), F.lit(0)).cast("int").alias("n_keys"),
        )
    )


def last_member_per_email(members: DataFrame) -> DataFrame:
    """One member per ``(inbound_id, email)``: the last array element with that email wins whole.

    Returns ``inbound_id, email, pos, copies, member``. Elements without a string email are ignored.
    """
    return (
        members.where(F.col("email").isNotNull())
        .groupBy("inbound_id", "email")
        .agg(
            F.max("pos").alias("pos"),
            F.count(F.lit(1)).cast("int").alias("copies"),
            F.max_by("member", "pos").alias("member"),
        )
    )


def project_member(member: Column) -> list[Column]:
    """Typed table columns of a member map (see ``MEMBER_COLUMNS``)."""
    return [getter(typ)(member.getItem(key)).alias(col) for col, key, typ in MEMBER_COLUMNS]


def member_field(member: Column, column: str) -> Column:
    """One typed table column (a name from ``MEMBER_COLUMNS``) read from a member map."""
    key, typ = {c: (k, t) for c, k, t in MEMBER_COLUMNS}[column]
    return getter(typ)(member.getItem(key))


def project_members(deduped: DataFrame) -> DataFrame:
    """``inbound_id, email`` plus the typed member columns the client table needs."""
    return deduped.select("inbound_id", "email", *project_member(F.col("member")))


def patch_member(member: Column, expiry_ms: Column, now_ms: Column) -> Column:
    """A matched member with ``expiryTime`` and ``updated_at`` overwritten and every other key kept.

    Renewal does not touch ``enable``: a disabled member stays disabled.
    """
    kept = F.map_filter(member, lambda k, _v: ~k.isin("expiryTime", "updated_at"))
    patch = F.create_map(
        F.lit("expiryTime"), to_variant(expiry_ms), F.lit("updated_at"), to_variant(now_ms)
    )
    return F.map_concat(kept, patch)


def default_member(email: Column, expiry_ms: Column, now_ms: Column) -> Column:
    """A new member for a roster name the document does not hold.

    The panel's defaults: id, email and subId are the name; enabled; the roster expiry; no IP limit,
    quota, reset or Telegram id; empty flow and comment; both stamps now. Because id and subId equal
    the login name they can be guessed (see the credential audit).
    """
    zero = to_variant(F.lit(0))
    empty = to_variant(F.lit(""))
    now = to_variant(now_ms)
    name = to_variant(email)
    return F.create_map(
        F.lit("id"), name,
        F.lit("email"), name,
        F.lit("subId"), name,
        F.lit("enable"), to_variant(F.lit(True)),
        F.lit("expiryTime"), to_variant(expiry_ms),
        F.lit("limitIp"), zero,
        F.lit("totalGB"), zero,
        F.lit("reset"), zero,
        F.lit("flow"), empty,
        F.lit("comment"), empty,
        F.lit("tgId"), zero,
        F.lit("created_at"), now,
        F.lit("updated_at"), now,
    )


def merge_roster(roster: DataFrame, old_members: DataFrame, now_ms: Column) -> DataFrame:
    """The core merge of a de-duplicated roster into the old members of the same scope.

    ``roster``: ``inbound_id, email, expiry_ms, first_ord``; ``old_members``: ``inbound_id, email,
    member``. Names in both are patched, names only in the roster are created, and old members
    absent from the roster drop out (they have no row here). Returns the roster columns plus
    ``status`` (patched or created), ``old_member`` and the merged ``member`` map.
    """
    old = old_members.select("inbound_id", "email", F.col("member").alias("old_member"))
    matched = F.col("old_member").isNotNull()
    return roster.join(old, ["inbound_id", "email"], "left").select(
        *roster.columns,
        F.when(matched, F.lit("patched")).otherwise(F.lit("created")).alias("status"),
        "old_member",
        F.when(matched, patch_member(F.col("old_member"), F.col("expiry_ms"), now_ms))
        .otherwise(default_member(F.col("email"), F.col("expiry_ms"), now_ms))
        .alias("member"),
    )


def set_key(doc: Column, key: str, value: Column) -> Column:
    """The object with ``key`` set to ``value``, replacing any existing value."""
    return F.map_concat(F.map_filter(doc, lambda k, _v: k != key), F.create_map(F.lit(key), value))


def default_key(doc: Column, key: str, value: Column) -> Column:
    """The object with ``key`` set to ``value`` only when the key is missing or JSON null."""
    cur = doc.getItem(key)
    return F.when(cur.isNull() | F.is_variant_null(cur), set_key(doc, key, value)).otherwise(doc)


def force_decryption(doc: Column, protocol: Column) -> Column:
    """For ``vless`` scopes set ``decryption`` to ``none``, overwriting any value."""
    return F.when(protocol == "vless", set_key(doc, "decryption", json_text_variant('"none"'))).otherwise(
        doc
    )


def default_fallbacks(doc: Column, protocol: Column) -> Column:
    """For ``vless`` scopes add ``fallbacks: []`` when missing or null; ``false`` and lists stay."""
    return F.when(protocol == "vless", default_key(doc, "fallbacks", json_text_variant("[]"))).otherwise(
        doc
    )


def nest_clients(merged: DataFrame, json_col: str = "member_json") -> DataFrame:
    """Gather each scope's merged members, in ``pos`` order, into one clients array.

    ``json_col`` holds each member's JSON text (``to_json`` of the member map).

    Returns ``inbound_id, emails, member_count, clients_json``. This is the one step that puts a
    whole scope in one row: the panel keeps a scope's members in a single document cell, so the row
    is as large as the document it replaces. Callers that only need members skip it.
    """
    items = F.array_sort(
        F.collect_list(F.struct("pos", "email", F.col(json_col).alias("j")))
    )
    return (
        merged.groupBy("inbound_id")
        .agg(items.alias("_items"))
        .select(
            "inbound_id",
            F.transform("_items", lambda x: x["email"]).alias("emails"),
            F.size("_items").cast("int").alias("member_count"),
            F.concat(F.lit("["), F.array_join(F.transform("_items", lambda x: x["j"]), ","), F.lit("]"))
            .alias("clients_json"),
        )
    )


def rebuild_settings(doc: Column, clients_json: Column, protocol: Column) -> Column:
    """The new settings text: the old document with clients replaced and the vless rules applied.

    Sibling keys keep their values; the result is compact JSON. The array is joined in as text, so it may be
    of any size.
    """
    siblings = F.map_filter(doc, lambda k, _v: k != "clients")
    kept = F.to_json(default_fallbacks(force_decryption(siblings, protocol), protocol))
    opening = F.when(kept == "{}", F.lit("{")).otherwise(F.concat(F.left(kept, F.length(kept) - 1), F.lit(",")))
    return F.concat(opening, F.lit('"clients":'), clients_json, F.lit("}"))


def update_documents(inbounds: DataFrame, new_settings: DataFrame) -> DataFrame:
    """Inbounds with ``settings`` replaced for the scopes in ``new_settings`` (``id, settings_new``).

    Other rows and columns are untouched and no scope is inserted.
    """
    return (
        inbounds.join(new_settings, "id", "left")
        .withColumn(
            "settings",
            F.when(F.col("settings_new").isNotNull(), F.col("settings_new")).otherwise(F.col("settings")),
        )
        .drop("settings_new")
        .select(*inbounds.columns)
    )
