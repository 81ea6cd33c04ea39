"""Documents: the enriched form of an observation, typed or as JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldnote import schemas

_NULLS = {"ignoreNullFields": "false"}


def _strip(obj_json: Column) -> Column:
    return F.substring(obj_json, F.lit(2), F.length(obj_json) - 2)


def encode_document(doc: Column) -> Column:
    """Compact JSON text of a typed document (a struct with the document
    columns), with explicit nulls.

    Components become top-level keys; ``obsCode`` is written only when no
    component took that key. Key order carries no meaning.
    """
    comps = doc["components"]
    comps_body = F.when(F.size(comps) > 0, _strip(F.to_json(comps, _NULLS)))
    obs_code = F.when(~F.coalesce(F.map_contains_key(comps, F.lit("obsCode")), F.lit(False)),
                      _strip(F.to_json(F.struct(doc["obsCode"].alias("obsCode")), _NULLS)))
    fixed = F.struct(*[doc[k].alias(k) for k in schemas.FIXED_AFTER_COMPONENTS])
    fixed_body = _strip(F.to_json(fixed, _NULLS))
    return F.concat(F.lit("{"), F.concat_ws(",", comps_body, obs_code, fixed_body), F.lit("}"))


def decode_document(text: Column) -> Column:
    """A JSON document back to ``struct<obsCode, components, contextItems, ...>``.

    Fixed keys map to fields of the same name; every other key, and an
    ``obsCode`` holding an object, becomes an entry of ``components``.
    """
    v = F.try_parse_json(text)
    entries = F.try_variant_get(v, "$", "map<string,variant>")
    fixed = F.array(*[F.lit(k) for k in schemas.FIXED_AFTER_COMPONENTS])

    def is_component(k, x):
        return (~F.array_contains(fixed, k)) & ((k != "obsCode")
                                                | F.try_variant_get(x, "$", "struct<>").isNotNull())

    comps = F.transform_values(F.map_filter(entries, is_component),
                               lambda k, x: F.try_variant_get(
                                   x, "$", schemas.COMPONENT.simpleString()))
    obs_code = F.when(~F.map_contains_key(comps, F.lit("obsCode")),
                      F.try_variant_get(v, "$.obsCode", "string"))

    def field(name, dtype):
        return F.try_variant_get(v, f"$.{name}", dtype.simpleString()).alias(name)

    fields = [obs_code.alias("obsCode"), comps.alias("components")]
    for name, dtype in schemas.DOCUMENT_FIELDS:
        if name in ("seq", "arrival_ts", "obsCode", "components"):
            continue
        fields.append(field(name, dtype))
    return F.struct(*fields)
