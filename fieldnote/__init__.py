"""fieldnote: normalize and enrich sensor observations with Spark.

A message log mixes two kinds of JSON message. A collection message stores
context items for one or more collection ids; an observation message carries
one reading that cites its parent collection. The library validates and
decodes the log, attaches to every observation the context of its parent that
was in force when it arrived (an as-of join with a time-to-live), turns the
reading's coded qualifiers and embedded GeoJSON point into named fields, and
writes typed tables or JSON documents, in batch or as a Structured Stream.
"""

from fieldnote.config import Settings

__all__ = ["Settings"]
