"""Document keys from component types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def camel_case_key(component_type: Column) -> Column:
    """Turn a component type such as ``AGGREGATION_PERIOD`` into its key.

    The whole type is lower-cased and split on ``_`` and on spaces; empty
    words are dropped. The first word stays lower case and every later word
    gets an upper-case first letter; the words are joined without separator.
    Other characters (``-``, digits) are kept. A type made only of
    delimiters is returned unchanged, and null stays null.
    """
    words = F.filter(F.split(F.translate(F.lower(component_type), " ", "_"), "_"),
                     lambda w: w != "")
    joined = F.array_join(
        F.transform(words, lambda w, i: F.when(i == 0, w).otherwise(
            F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 1 << 30)))),
        "")
    return F.when(F.size(words) == 0, component_type).otherwise(joined)
