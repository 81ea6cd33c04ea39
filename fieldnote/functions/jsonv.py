"""Lenient reading of parsed JSON values.

A message is parsed once into a Spark ``VARIANT`` with ``try_parse_json``;
every field is then read from the variant, which is a binary navigation and
not another text parse. These helpers implement the decoding rules:

* a string field accepts a JSON string, number or boolean; numbers and
  booleans become their JSON text, numbers exactly as sent (``12.70``);
* a bounding-box field accepts a number or numeric text; missing or null
  gives 0.0;
* an object or array where a scalar is declared is a type mismatch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_BLANKS = " \t\n\r"

#: Patterns of white space, and of numbers that decimals and doubles hold alike: without
#: an exponent, and no negative zero.
BLANK = r"[ \t\n\r]*"
PLAIN_NUMBER = r"(?!-0(?:\.0*+)?(?![.0-9]))-?(?:0|[1-9][0-9]{0,14})(?:\.[0-9]{1,17})?+"


def parse(text: Column) -> Column:
    """The JSON text as a variant, or null when it is not valid JSON.

    Repeated keys in any object and single-quoted strings are invalid, and so
    is anything before or after the value. ``try_parse_json`` stops reading
    after a complete value, so the text is read as the first of two elements:
    what follows it then breaks the array or adds to it.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))

    def first(read: Column) -> Column:
        alone = (F.try_variant_get(read, "$[1]", "variant").isNotNull()
                 & F.try_variant_get(read, "$[2]", "variant").isNull())
        return F.when(alone, F.try_variant_get(read, "$[0]", "variant"))

    return F.get(F.transform(F.array(pair), first), 0)


def quote_numbers(text: Column, names: list[str]) -> Column:
    """The JSON text with every bare number under one of the keys ``names`` in quotes.

    A parsed number has lost its text: ``12.70`` and ``1.270e+01`` are one value.
    Keys written with ``\\u`` escapes are not recognised; their numbers are
    rendered from the value. Inside a string every quote is escaped, so no text
    that merely looks like a field is changed.
    """
    number = r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"
    field = rf'"({"|".join(names)})"([ \t\n\r]*:[ \t\n\r]*){number}(?=[ \t\n\r,}}])'
    return F.regexp_replace(text, field, '"$1"$2"$3"')


def is_object_text(text: Column) -> Column:
    """True when the text, without surrounding JSON white space, is braced.

    Of valid JSON, only an object is.
    """
    body = F.btrim(text, F.lit(JSON_BLANKS))
    return body.startswith("{") & body.endswith("}")


def member(v: Column, name: str) -> Column:
    """The variant at top-level key ``name``: SQL null when the key is absent,
    a variant null when it holds JSON null."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def is_null(x: Column) -> Column:
    """True when the value is absent or JSON null."""
    return x.isNull() | F.is_variant_null(x)


def is_present(x: Column) -> Column:
    """True when the value exists and is not JSON null."""
    return ~is_null(x)


def is_object(x: Column) -> Column:
    return F.try_variant_get(x, "$", "struct<>").isNotNull()


def as_array(x: Column) -> Column:
    """The elements of a JSON array as variants; null for anything else."""
    return F.try_variant_get(x, "$", "array<variant>")


def _type_prefix(x: Column) -> Column:
    """The first three letters of the variant's type name (OBJ, ARR, STR, BIG,
    DEC, DOU, BOO, VOI ...): one type lookup per use inside lambdas, where
    Spark does not share repeated subexpressions."""
    return F.substring(F.schema_of_variant(x), 1, 3)


def is_container(x: Column) -> Column:
    """True for a JSON object or array, where a scalar is expected."""
    return _type_prefix(x).isin("OBJ", "ARR")


#: Type names of numbers that are rendered as doubles: all but integers, of
#: which those beyond 64 bits are decimals of 19 digits or more.
FLOAT_TYPE = r"^(DOUBLE|FLOAT|DECIMAL\((?!(19|[23]\d),0\)))"
#: Text that a bounding-box field accepts for a number.
NUMERIC_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def number_from_text(text: Column) -> Column:
    """Numeric text as a double; null for other text, ``NaN`` and ``1.5d`` included."""
    return F.when(text.rlike(NUMERIC_TEXT), text.try_cast("double"))


def _is_float(x: Column) -> Column:
    return F.schema_of_variant(x).rlike(FLOAT_TYPE)


def text(x: Column) -> Column:
    """A string field: the string, or the JSON text of a number or boolean.

    Integers keep their digits; other numbers are rendered as doubles, as the
    JSON readers of Spark do (``19.0`` stays ``19.0``). Null when absent or
    JSON null. Meaningless for objects and arrays, which fail validation.
    """
    return (F.when(_is_float(x), F.try_variant_get(x, "$", "double").cast("string"))
            .otherwise(F.try_variant_get(x, "$", "string")))


def text_mismatch(x: Column) -> Column:
    """True when a string field holds an object or array."""
    return x.isNotNull() & is_container(x)


def box_value(x: Column) -> Column:
    """A bounding-box field as a double; 0.0 when absent or JSON null."""
    s = F.schema_of_variant(x)
    number = F.try_variant_get(x, "$", "double")
    from_text = number_from_text(F.try_variant_get(x, "$", "string"))
    return (F.when(is_null(x), F.lit(0.0))
            .when(s == "STRING", from_text)
            .when(s == "BOOLEAN", F.lit(None).cast("double"))
            .otherwise(number))


def box_mismatch(x: Column) -> Column:
    """True when a bounding-box field is neither a number nor numeric text."""
    return is_present(x) & box_value(x).isNull()


def is_number(x: Column) -> Column:
    return x.isNotNull() & _type_prefix(x).isin("DEC", "DOU", "FLO", "BIG", "INT", "SMA", "TIN")
