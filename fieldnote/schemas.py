"""Spark schemas of the message envelope, the decoded records and documents."""

from pyspark.sql import types as T

S = T.StringType()

ENVELOPE = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("value", S),
])

CODE_COMPONENT = T.StructType([
    T.StructField("componentCode", S),
    T.StructField("componentType", S),
    T.StructField("selector", S),
    T.StructField("value", S),
    T.StructField("valueUoM", S),
])

COMPONENT = T.StructType([
    T.StructField("componentCode", S),
    T.StructField("selector", S),
    T.StructField("value", S),
    T.StructField("valueUoM", S),
])

CONTEXT_ITEM = T.StructType([T.StructField("code", S), T.StructField("value", S)])
CONTEXT_ITEMS = T.ArrayType(CONTEXT_ITEM)

COLLECTION_ENTRY = T.StructType([
    T.StructField("id", S),
    T.StructField("contextItems", CONTEXT_ITEMS),
])
OBS_COLLECTION = T.ArrayType(COLLECTION_ENTRY)

SPATIAL_EXTENT = T.StructType([
    T.StructField("type", S),
    T.StructField("latCoordinates", T.DoubleType()),
    T.StructField("lonCoordinates", T.DoubleType()),
])

# Observation fields in declaration order, with their decoded types.
OBSERVATION_FIELDS = [
    ("obsCode", S),
    ("codeComponents", T.ArrayType(CODE_COMPONENT)),
    ("valueUoM", S),
    ("value", S),
    ("id", S),
    ("parentCollectionRef", S),
    ("integrationAccountRef", S),
    ("assetRef", S),
    ("xMin", T.DoubleType()),
    ("xMax", T.DoubleType()),
    ("yMin", T.DoubleType()),
    ("yMax", T.DoubleType()),
    ("phenTime", S),
    ("spatialExtent", S),
]
OBSERVATION = T.StructType([T.StructField(n, t) for n, t in OBSERVATION_FIELDS])

STRING_FIELDS = [n for n, t in OBSERVATION_FIELDS if t == S]
BOX_FIELDS = ["xMin", "xMax", "yMin", "yMax"]

# The eleven scalar fields a document copies unchanged.
SCALAR_FIELDS = ["obsCode", "valueUoM", "value", "id", "integrationAccountRef",
                 "assetRef", "xMin", "xMax", "yMin", "yMax", "phenTime"]

# Document keys that follow the components; a component whose key equals one
# of them is overwritten by the fixed value and never reaches the document.
FIXED_AFTER_COMPONENTS = ["contextItems", "valueUoM", "value", "id",
                          "parentCollectionRef", "integrationAccountRef",
                          "assetRef", "xMin", "xMax", "yMin", "yMax",
                          "phenTime", "spatialExtent"]

DOCUMENT_FIELDS = [
    ("seq", T.LongType()),
    ("arrival_ts", T.TimestampType()),
    ("obsCode", S),
    ("components", T.MapType(S, COMPONENT)),
    ("contextItems", CONTEXT_ITEMS),
    ("valueUoM", S),
    ("value", S),
    ("id", S),
    ("parentCollectionRef", T.ArrayType(S)),
    ("integrationAccountRef", S),
    ("assetRef", S),
    ("xMin", T.DoubleType()),
    ("xMax", T.DoubleType()),
    ("yMin", T.DoubleType()),
    ("yMax", T.DoubleType()),
    ("phenTime", S),
    ("spatialExtent", SPATIAL_EXTENT),
]
DOCUMENT = T.StructType([T.StructField(n, t) for n, t in DOCUMENT_FIELDS])
DOCUMENT_COLUMNS = [n for n, _ in DOCUMENT_FIELDS]

CONTEXT_TABLE = T.StructType([
    T.StructField("id", S),
    T.StructField("contextItems", CONTEXT_ITEMS),
    T.StructField("written_ts", T.TimestampType()),
])

REASONS = ["malformed_json", "type_mismatch", "invalid_collection",
           "invalid_spatial_extent", "invalid_components", "missing_parent_ref"]
