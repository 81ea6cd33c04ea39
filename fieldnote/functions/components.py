"""Code components: the qualifiers of a reading (period, method, depth ...)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldnote import schemas
from fieldnote.functions.camel import camel_case_key


def drop_type(component: Column) -> Column:
    """A component without its type: code, selector, value and unit."""
    return F.when(component.isNotNull(), F.struct(
        component["componentCode"].alias("componentCode"),
        component["selector"].alias("selector"),
        component["value"].alias("value"),
        component["valueUoM"].alias("valueUoM")))


def project_components(code_components: Column) -> Column:
    """The components in list order, each without ``componentType``."""
    return F.transform(code_components, drop_type)


def keyed_components(code_components: Column) -> Column:
    """``array<struct<key, value>>``: each component with its camel-cased key."""
    return F.transform(code_components, lambda c: F.struct(
        camel_case_key(c["componentType"]).alias("key"), drop_type(c).alias("value")))


def last_per_key(entries: Column) -> Column:
    """Keep, for each key, only the entry that comes last in the list."""
    return F.filter(entries, lambda e, i: ~F.exists(
        F.slice(entries, i + 2, F.greatest(F.size(entries) - i - 1, F.lit(0))),
        lambda later: later["key"] == e["key"]))


def pivot_components(code_components: Column = None, keyed: Column = None) -> Column:
    """Map from each component key to the last component with that key.

    Expects no null component and no null type (validation rejects those).
    An empty list gives an empty map. ``keyed`` works as in
    :func:`document_components`.
    """
    if keyed is None:
        keyed = keyed_components(code_components)
    return F.map_from_entries(last_per_key(keyed))


def document_components(code_components: Column = None, keyed: Column = None) -> Column:
    """The components a document carries: as :func:`pivot_components`, minus
    keys that a later fixed document field overwrites.

    Pass ``keyed`` (a column holding :func:`keyed_components`) to reuse keys
    already computed: expressions inside a higher-order function are not
    shared, so a keyed list written inline is rebuilt for every element.
    """
    if keyed is None:
        keyed = keyed_components(code_components)
    fixed = F.array(*[F.lit(k) for k in schemas.FIXED_AFTER_COMPONENTS])
    kept = F.filter(last_per_key(keyed), lambda e: ~F.array_contains(fixed, e["key"]))
    return F.map_from_entries(kept)
