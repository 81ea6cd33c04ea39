"""Decode, route and validate a log of mixed JSON messages.

Most messages are plain: they have the declared fields only, each of its declared
type. A pattern recognises them, and they are read straight into typed columns. The
others are parsed into a variant, of which every field is examined. ``v`` is the
parsed message of either, computed only where it is used. The message kinds are:

``collection``   the top-level object has the key ``ObsCollection`` (exact
                 case, whatever its value);
``observation``  any other JSON object;
``malformed``    null, empty or invalid text, not an object, single quotes,
                 or a key repeated in some object.

The first failing rule gives the reason of an invalid message:

malformed_json, type_mismatch, invalid_collection (collections only), and for
observations invalid_spatial_extent, invalid_components, missing_parent_ref.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fieldnote import schemas
from fieldnote.functions import jsonv
from fieldnote.functions.geometry import spatial_extent_valid
from fieldnote.functions.jsonv import BLANK, PLAIN_NUMBER


def _any(conditions) -> Column:
    return reduce(lambda a, b: a | b, conditions)


COMPONENT_FIELDS = ("componentCode", "componentType", "selector", "value", "valueUoM")
_COMPONENT_VARIANTS = "array<struct<" + ",".join(f"{n}:variant" for n in COMPONENT_FIELDS) + ">>"
_ENTRY_VARIANTS = "array<struct<id:variant,contextItems:variant>>"
_ITEM_VARIANTS = "array<struct<code:variant,value:variant>>"
#: Keys whose bare numbers are kept as text.
_TEXT_KEYS = sorted({*schemas.STRING_FIELDS, *COMPONENT_FIELDS, "code"})
_TOP_FIELDS = [n for n, _ in schemas.OBSERVATION_FIELDS] + ["ObsCollection"]


#: Text as far as its end can be told; whether it is valid shows when it is read.
_TEXT = r'(?:"[^"\\]*(?:\\.[^"\\]*)*+"|null)'
_END = rf'{BLANK}(?:,{BLANK}(?=")|(?=\}}))'


def _field(name: str, value: str = _TEXT) -> str:
    return f'"{name}"{BLANK}:{BLANK}{value}'


def _list_of(element: str) -> str:
    return rf"\[{BLANK}(?:{element}{BLANK}(?:,{BLANK}(?!\])|(?=\])))*+\]"


def _pair_of(one: str, other: str) -> str:
    return rf"\{{{BLANK}(?:{one}{BLANK},{BLANK}{other}|{other}{BLANK},{BLANK}{one}){BLANK}\}}"


def _plain_observation() -> str:
    """The declared fields in any order, each at most once."""
    # The fields of a component mostly come in order. Otherwise none may stand again before
    # the closing brace, which is the next one, as texts must be without braces then.
    ordered = "".join(f"(?:{_field(n)}{_END})?+" for n in COMPONENT_FIELDS)
    name = "|".join(COMPONENT_FIELDS)
    unbraced = _TEXT.replace('[^"', '[^{}"')
    free = rf'(?:"({name})"(?![^{{}}]*"\2"{BLANK}:){BLANK}:{BLANK}{unbraced}{_END})*+'
    components = _list_of(rf"(?:null|\{{{BLANK}(?:{ordered}\}}|{free}\}}))")
    # Each other field has an empty group, which can match only the first time.
    fields = [rf'codeComponents"((?!\1)){BLANK}:{BLANK}{components}']
    for i, n in enumerate(schemas.STRING_FIELDS + schemas.BOX_FIELDS, 3):
        value = PLAIN_NUMBER if n in schemas.BOX_FIELDS else _TEXT
        fields.append(rf'{n}"((?!\{i})){BLANK}:{BLANK}{value}')
    return rf'^{BLANK}\{{{BLANK}(?:"(?:{"|".join(fields)}){_END})++\}}{BLANK}\z'


#: Plain messages, if all their texts are valid.
_PLAIN_OBSERVATION = _plain_observation()
_PLAIN_COLLECTION = rf"^{BLANK}\{{{BLANK}" + _field("ObsCollection", _list_of(_pair_of(
    _field("id"), _field("contextItems", _list_of(rf"(?:null|{_pair_of(_field('code'), _field('value'))})"))))
) + rf"{BLANK}\}}{BLANK}\z"


_OBSERVATION_OR_INVALID = StructType([*schemas.OBSERVATION, StructField("invalid", StringType())])


def _m(name: str) -> Column:
    """An internal column of the parsed message."""
    return F.col(f"_m_{name}")


def _stage_parse(log: DataFrame) -> DataFrame:
    """Decode the plain messages, and parse the others. In plain ones no number stands
    where its text counts, so only the others need :func:`jsonv.quote_numbers`."""
    value = F.col("value")
    options = {"columnNameOfCorruptRecord": "invalid"}
    observation = F.from_json(value, _OBSERVATION_OR_INVALID, options)
    collection = F.from_json(value, f"ObsCollection {schemas.OBS_COLLECTION.simpleString()}, invalid string", options)
    p = log.select("*", F.when(value.rlike(_PLAIN_OBSERVATION), observation).alias("_m_obs"))
    p = p.select("*", F.when(_m("obs").isNull() & value.rlike(_PLAIN_COLLECTION), collection).alias("_m_sent"))
    p = p.select("*", (_m("obs").isNotNull() & _m("obs")["invalid"].isNull()).alias("_m_plain_obs"),
                 (_m("sent").isNotNull() & _m("sent")["invalid"].isNull()).alias("_m_plain_coll"))
    plain = _m("plain_obs") | _m("plain_coll")
    return p.select("*", plain.alias("_m_plain"), _m("sent")["ObsCollection"].alias("_m_coll"), F.when(
        ~plain, jsonv.parse(jsonv.quote_numbers(value, _TEXT_KEYS))).alias("_m_odd"))


def _stage_fields(p: DataFrame) -> DataFrame:
    """Read every top-level field of messages that are not plain once, and the element
    structs of arrays."""
    members = [jsonv.member(_m("odd"), n).alias(f"_m_{n}") for n in _TOP_FIELDS]
    p = p.select("*", *members)
    tags = [F.schema_of_variant(_m(n)).alias(f"_m_t_{n}")
            for n in schemas.STRING_FIELDS + schemas.BOX_FIELDS]
    arrays = [
        jsonv.as_array(_m("codeComponents")).alias("_m_cc"),
        F.try_variant_get(_m("codeComponents"), "$", _COMPONENT_VARIANTS).alias("_m_ccs"),
        jsonv.as_array(_m("ObsCollection")).alias("_m_oc"),
        F.try_variant_get(_m("ObsCollection"), "$", _ENTRY_VARIANTS).alias("_m_ocs"),
    ]
    return p.select("*", *tags, *arrays)


def _container_tag(tag: Column) -> Column:
    return tag.startswith("OBJECT") | tag.startswith("ARRAY")


def _text_from_tag(x: Column, tag: Column) -> Column:
    return (F.when(tag.rlike(jsonv.FLOAT_TYPE), F.try_variant_get(x, "$", "double").cast("string"))
            .otherwise(F.try_variant_get(x, "$", "string")))


def _box_from_tag(x: Column, tag: Column) -> Column:
    return (F.when(x.isNull() | (tag == "VOID"), F.lit(0.0))
            .when(tag == "STRING", jsonv.number_from_text(F.try_variant_get(x, "$", "string")))
            .when(tag == "BOOLEAN", F.lit(None).cast("double"))
            .when(_container_tag(tag), F.lit(None).cast("double"))
            .otherwise(F.try_variant_get(x, "$", "double")))


def _stage_values(p: DataFrame) -> DataFrame:
    """Scalar values and per-field flags from the tags."""
    cols = []
    for n in schemas.STRING_FIELDS:
        cols.append(F.when(_m("plain"), _m("obs")[n]).otherwise(_text_from_tag(_m(n), _m(f"t_{n}"))).alias(f"_m_s_{n}"))
    for n in schemas.BOX_FIELDS:
        cols.append(F.when(_m("plain"), F.coalesce(_m("obs")[n], F.lit(0.0))).otherwise(
            _box_from_tag(_m(n), _m(f"t_{n}"))).alias(f"_m_s_{n}"))
    return p.select("*", *cols)


def _collection_checks():
    """(type mismatch, invalid collection) conditions of a collection message."""
    oc, entries, typed = _m("ObsCollection"), _m("oc"), _m("ocs")

    def items_mismatch(items_v):
        items = jsonv.as_array(items_v)
        fields = F.try_variant_get(items_v, "$", _ITEM_VARIANTS)
        return (F.exists(items, lambda it: jsonv.is_present(it) & ~jsonv.is_object(it))
                | F.exists(fields, lambda it: jsonv.text_mismatch(it["code"])
                           | jsonv.text_mismatch(it["value"])))

    def entry_fields_mismatch(e):
        ci = e["contextItems"]
        return (jsonv.text_mismatch(e["id"])
                | (jsonv.is_present(ci) & jsonv.as_array(ci).isNull())
                | F.coalesce(items_mismatch(ci), F.lit(False)))

    mismatch = ((jsonv.is_present(oc) & entries.isNull())
                | F.coalesce(F.exists(entries, lambda e: jsonv.is_present(e)
                                      & ~jsonv.is_object(e)), F.lit(False))
                | F.coalesce(F.exists(typed, lambda e: e.isNotNull()
                                      & entry_fields_mismatch(e)), F.lit(False)))
    invalid = (jsonv.is_null(oc)
               | F.coalesce(F.exists(entries, jsonv.is_null), F.lit(False))
               | F.coalesce(F.exists(typed, lambda e: e.isNotNull() & (
                   jsonv.is_null(e["id"]) | jsonv.is_null(e["contextItems"]))), F.lit(False)))
    plain_invalid = F.exists(_m("coll"), lambda e: e.isNull() | e["id"].isNull() | e["contextItems"].isNull())
    return ~_m("plain") & mismatch, F.when(_m("plain"), plain_invalid).otherwise(invalid)


def _observation_checks():
    """Conditions of an observation message, in the order they apply."""
    text_bad = [_container_tag(_m(f"t_{n}")) for n in schemas.STRING_FIELDS]
    box_bad = [jsonv.is_present(_m(n)) & _m(f"s_{n}").isNull() for n in schemas.BOX_FIELDS]
    cc_v, cc, ccs = _m("codeComponents"), _m("cc"), _m("ccs")
    mismatch = (_any(text_bad + box_bad) | (jsonv.is_present(cc_v) & cc.isNull())
                | F.coalesce(F.exists(cc, lambda c: jsonv.is_present(c) & ~jsonv.is_object(c)),
                             F.lit(False))
                | F.coalesce(F.exists(ccs, lambda c: c.isNotNull() & _any(
                    [jsonv.text_mismatch(c[n]) for n in COMPONENT_FIELDS])), F.lit(False)))
    spatial_bad = ~spatial_extent_valid(_m("s_spatialExtent"))
    components_bad = (jsonv.is_null(cc_v)
                      | F.coalesce(F.exists(cc, jsonv.is_null), F.lit(False))
                      | F.coalesce(F.exists(ccs, lambda c: c.isNotNull()
                                            & jsonv.is_null(c["componentType"])), F.lit(False)))
    plain_cc = _m("obs")["codeComponents"]
    plain_bad = plain_cc.isNull() | F.exists(plain_cc, lambda c: c.isNull() | c["componentType"].isNull())
    parent_bad = F.when(_m("plain"), _m("s_parentCollectionRef").isNull()).otherwise(
        jsonv.is_null(_m("parentCollectionRef")))
    return (~_m("plain") & mismatch, spatial_bad, F.when(_m("plain"), plain_bad).otherwise(components_bad), parent_bad)


def parse_messages(log: DataFrame, keep_internal: bool = False) -> DataFrame:
    """Add ``v`` (the parsed message), ``kind`` and ``reason`` to a log.

    ``reason`` is null for a message that can be processed. Other columns of
    the log are kept. Each field is read and typed once, in staged
    projections, and every rule reads those columns.
    """
    parsed = _stage_parse(log)
    malformed = ~_m("plain") & (_m("odd").isNull() | ~jsonv.is_object_text(F.col("value")))
    kind = (F.when(malformed, F.lit("malformed"))
            .when(_m("plain_coll") | _m("ObsCollection").isNotNull(), F.lit("collection"))
            .otherwise(F.lit("observation")))
    staged = _stage_values(_stage_fields(parsed)).withColumn("kind", kind)
    c_mismatch, c_invalid = _collection_checks()
    o_mismatch, o_spatial, o_components, o_parent = _observation_checks()
    k = F.col("kind")
    collection_reason = (F.when(c_mismatch, F.lit("type_mismatch"))
                         .when(c_invalid, F.lit("invalid_collection")))
    observation_reason = (F.when(o_mismatch, F.lit("type_mismatch"))
                          .when(o_spatial, F.lit("invalid_spatial_extent"))
                          .when(o_components, F.lit("invalid_components"))
                          .when(o_parent, F.lit("missing_parent_ref")))
    reason = (F.when(k == "malformed", F.lit("malformed_json"))
              .when(k == "collection", collection_reason)
              .otherwise(observation_reason))
    message = F.when(_m("plain"), jsonv.parse(F.col("value"))).otherwise(_m("odd"))
    out = staged.withColumns({"v": message, "reason": reason})
    if keep_internal:
        return out
    return out.drop(*[c for c in out.columns if c.startswith("_m_")])


def decoded_code_components() -> Column:
    """The ``codeComponents`` of a parsed observation, in order; a missing
    value or unit is null, a JSON null element stays null."""
    return F.transform(_m("ccs"), lambda c: F.when(c.isNotNull(), F.struct(*[
        jsonv.text(c[n]).alias(n) for n in COMPONENT_FIELDS])))


def decoded_observation() -> Column:
    """The typed observation struct of a parsed message (see ``schemas.OBSERVATION``)."""
    fields = []
    for name, _ in schemas.OBSERVATION_FIELDS:
        if name == "codeComponents":
            col = F.when(_m("plain"), _m("obs")[name]).when(
                jsonv.is_present(_m("codeComponents")), decoded_code_components())
        else:
            col = _m(f"s_{name}")
        fields.append(col.alias(name))
    return F.struct(*fields)


def decoded_collection() -> Column:
    """``ObsCollection`` of a parsed message as typed entries, nulls kept."""
    def entry(e):
        items = F.try_variant_get(e["contextItems"], "$", _ITEM_VARIANTS)
        typed_items = F.transform(items, lambda it: F.when(it.isNotNull(), F.struct(
            jsonv.text(it["code"]).alias("code"), jsonv.text(it["value"]).alias("value"))))
        return F.when(e.isNotNull(), F.struct(jsonv.text(e["id"]).alias("id"),
                                              typed_items.alias("contextItems")))

    return F.when(_m("plain"), _m("coll")).when(
        jsonv.is_present(_m("ObsCollection")), F.transform(_m("ocs"), entry))


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """The rows of ``df`` where ``condition`` holds, decided after ``df``'s
    columns are computed.

    A plain filter on a derived column such as ``reason`` is pushed below the
    projections that compute it, which copies the whole parse and validation
    into the filter and runs it twice. Selecting rows through a generator
    keeps the filter above the projections, so each message is parsed once.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.explode(F.when(condition, F.array(row))).alias("_row")).select("_row.*")


def route_messages(log: DataFrame) -> DataFrame:
    """``seq, kind``: each message tagged collection, observation or malformed."""
    return parse_messages(log).select("seq", "kind")


def validate_messages(log: DataFrame) -> DataFrame:
    """``seq, reason`` for every message that cannot be processed."""
    p = parse_messages(log).select("seq", "reason")
    return keep_rows(p, F.col("reason").isNotNull())


def select_observations(log: DataFrame) -> DataFrame:
    """Valid observation messages, unchanged (``seq, arrival_ts, value``)."""
    p = parse_messages(log).select("seq", "arrival_ts", "value", "kind", "reason")
    kept = keep_rows(p, (F.col("kind") == "observation") & F.col("reason").isNull())
    return kept.select("seq", "arrival_ts", "value")


def decode_observations(log: DataFrame) -> DataFrame:
    """Typed observations of every observation message that decodes.

    Messages that are malformed or have a type mismatch do not decode; other
    defects (a bad point, missing components or parent) still decode.
    """
    p = parse_messages(log, keep_internal=True)
    ok = (F.col("kind") == "observation") & (
        F.col("reason").isNull() | ~F.col("reason").isin("malformed_json", "type_mismatch"))
    decoded = p.select("seq", "kind", "reason", decoded_observation().alias("o"))
    return keep_rows(decoded, ok).select("seq", "o.*")


def _maybe_collections(log: DataFrame) -> DataFrame:
    """The messages that can be collection messages by their text: it has the key, or
    an escaped letter, as any letter of the key may be escaped. The others need no parse."""
    return log.where(F.col("value").contains("ObsCollection") | F.col("value").contains("\\u"))


def decode_collections(log: DataFrame) -> DataFrame:
    """``seq, arrival_ts, ObsCollection`` of every collection message that decodes."""
    p = parse_messages(_maybe_collections(log), keep_internal=True)
    ok = (F.col("kind") == "collection") & (
        F.col("reason").isNull() | ~F.col("reason").isin("malformed_json", "type_mismatch"))
    decoded = p.select("seq", "arrival_ts", "kind", "reason",
                       decoded_collection().alias("ObsCollection"))
    return keep_rows(decoded, ok).select("seq", "arrival_ts", "ObsCollection")


UNIT_ARRAY = ("array<struct<key:string,items:array<struct<code:string,value:string>>,"
              "is_write:boolean>>")


def keyed_messages(log: DataFrame, payload: str = "observation") -> DataFrame:
    """One row per context write and one per observation of the valid messages.

    Columns: ``key`` (the collection id written, or the parent cited),
    ``seq``, ``pos`` (position of the entry in its message; 0 for an
    observation), ``arrival_ts``, ``is_write``, ``items`` (the written
    context, null for an observation) and ``obs`` (the typed observation,
    null for a write; with ``payload="ids"`` only ``id`` and
    ``parentCollectionRef``). Invalid messages give no rows, so a rejected
    collection message writes nothing, not even its well-formed entries.
    This is the single explode of the pipeline: one scan and one parse feed
    both the writes and the observations.
    """
    return keyed_from_parsed(parse_messages(log, keep_internal=True), payload)


def keyed_from_parsed(p: DataFrame, payload: str = "observation") -> DataFrame:
    """:func:`keyed_messages` of a log already parsed with ``keep_internal``."""
    obs, units = _payload_and_units(payload)
    return _one_per_unit(p.select("seq", "arrival_ts", obs, F.posexplode(units).alias("pos", "unit")))


def _payload_and_units(payload: str) -> tuple[Column, Column]:
    """The observation of a parsed message, and an array of what it writes or reads."""
    valid = F.col("reason").isNull()
    if payload == "observation":
        obs = decoded_observation()
    else:
        obs = F.struct(_m("s_id").alias("id"),
                       _m("s_parentCollectionRef").alias("parentCollectionRef"))
    writes = F.transform(decoded_collection(), lambda e: F.struct(
        e["id"].alias("key"), e["contextItems"].alias("items"), F.lit(True).alias("is_write")))
    reading = F.array(F.struct(_m("s_parentCollectionRef").alias("key"),
                               F.lit(None).cast(schemas.CONTEXT_ITEMS).alias("items"),
                               F.lit(False).alias("is_write")))
    units = (F.when(valid & (F.col("kind") == "collection"), writes)
             .when(valid & (F.col("kind") == "observation"), reading)
             .otherwise(F.array().cast(UNIT_ARRAY)))
    return F.when(F.col("kind") == "observation", obs).alias("obs"), units


def _one_per_unit(exploded: DataFrame) -> DataFrame:
    return exploded.select(
        F.col("unit.key").alias("key"), "seq", F.col("pos").cast("int").alias("pos"),
        "arrival_ts", F.col("unit.is_write").alias("is_write"),
        F.col("unit.items").alias("items"),
        F.when(~F.col("unit.is_write"), F.col("obs")).alias("obs"))


def decoded_messages(log: DataFrame) -> DataFrame:
    """One typed row per message of a log, for jobs that keep it between steps:
    ``seq, arrival_ts, kind, reason, obs``, ``rejected`` (the text of an invalid
    message) and ``units``, of which :func:`keyed_units` makes rows."""
    obs, units = _payload_and_units("observation")
    return parse_messages(log, keep_internal=True).select(
        "seq", "arrival_ts", "kind", "reason", F.when(F.col("reason").isNotNull(), F.col("value")).alias("rejected"),
        obs, units.alias("units"))


def keyed_units(decoded: DataFrame) -> DataFrame:
    """:func:`keyed_messages` of stored or cached :func:`decoded_messages`. Without
    storing them, Spark would copy the whole parse into a filter on ``units``."""
    return _one_per_unit(decoded.select("seq", "arrival_ts", "obs", F.posexplode("units").alias("pos", "unit")))


def explode_collections(log: DataFrame) -> DataFrame:
    """``seq, pos, id, contextItems, arrival_ts``: one row per entry of each
    valid collection message, in message order."""
    k = keyed_messages(_maybe_collections(log), payload="none")
    return k.where(F.col("is_write")).select(
        "seq", "pos", F.col("key").alias("id"), F.col("items").alias("contextItems"),
        "arrival_ts")
