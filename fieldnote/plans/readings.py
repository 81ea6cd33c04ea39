"""Readings for analysts: typed, one row each, summarized, and where they are missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldnote.functions.components import document_components, keyed_components
from fieldnote.functions.timecols import MICROS, utc_day
from fieldnote.operators import messages
from fieldnote.operators.asof import DEFAULT_BUCKET_ROWS
from fieldnote.plans import pipeline
from fieldnote.sources.tables import spread

NUMBER = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
TIME = (r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]+)?"
        r"(?:Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])?\z")


def number(text: Column) -> Column:
    """Text as a double if it is nothing but a number: a sign, digits with a decimal
    part, an exponent. Null for anything else, such as ``NaN``, ``.5`` or ``1 ``."""
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def instant_of(text: Column) -> Column:
    """The instant of a full date and time, in UTC unless the text has an offset.

    Null for days that do not exist, times without seconds, and all other text.
    Fractions are cut to microseconds."""
    # The pattern is matched once; in text that has it, all parts have fixed places
    # but the offset, which is at the end, and the end of the fraction.
    def whole(start: int) -> Column:
        return F.substring(text, start, 2).try_cast("long")

    seconds = whole(12) * 3600 + whole(15) * 60 + whole(18)
    sign = F.substring(text, -6, 1)
    offset = (F.when(sign == "-", -1).when(sign == "+", 1).otherwise(0)
              * F.when(sign.isin("+", "-"), whole(-5) * 3600 + whole(-2) * 60).otherwise(0))
    digits = F.regexp_extract(F.substring(text, 21, 6), "^[0-9]+", 0)
    fraction = F.when(F.substring(text, 20, 1) == ".", F.rpad(digits, 6, "0").try_cast("long")).otherwise(0)
    days = F.unix_date(F.substring(text, 1, 10).try_cast("date")).cast("long")
    return F.when(text.rlike(TIME), F.timestamp_micros((days * 86_400 + seconds - offset) * MICROS + fraction))


def publish_readings(log: DataFrame, ttl_seconds: int = 60, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Every observation once, with its time and number typed, and its context.

    Of the messages with one ``id`` the first by ``seq`` counts; each message without
    an id is a reading of its own. The aggregate combines before the shuffle, so an
    id that was delivered very often is no large group."""
    rows = pipeline.enriched_log(log, ttl_seconds, bucket_rows=bucket_rows)
    typed = rows.select("seq", F.struct(
        "obs.id", "obs.obsCode", "obs.parentCollectionRef", "obs.assetRef", "obs.phenTime", "obs.value", "obs.valueUoM",
        "obs.codeComponents", F.when(F.col("live"), F.col("context.items")).alias("contextItems")).alias("r"))
    first = typed.groupBy("r.id", F.when(F.col("r.id").isNull(), F.col("seq")).alias("_alone")).agg(
        F.min("seq").alias("seq"), F.min_by("r", "seq").alias("r"))
    keyed = first.select("seq", "r", keyed_components(F.col("r.codeComponents")).alias("_keyed"))
    return keyed.select(
        "seq", "r.id", "r.obsCode", "r.parentCollectionRef", "r.assetRef", instant_of(F.col("r.phenTime")).alias("phen_ts"),
        number(F.col("r.value")).alias("reading"), "r.valueUoM",
        document_components(keyed=F.col("_keyed")).alias("components"), "r.contextItems")


def daily_readings(readings: DataFrame, context_code: str) -> DataFrame:
    """Number, range and mean of the readings of each UTC day, property, unit, list of
    qualifiers and value of the context item ``context_code``.

    A reading counts once under every distinct value that it has, and under null when
    it has none; readings without a time or number are left out."""
    codes = F.sort_array(F.filter(F.transform(F.map_values("components"), lambda c: c["componentCode"]),
                                  lambda c: c.isNotNull()))
    items = F.filter("contextItems", lambda i: (i["code"] == context_code) & i["value"].isNotNull())
    values = F.array_distinct(F.transform(items, lambda i: i["value"]))
    # Kept after they are typed: a plain filter would read each time and number twice.
    typed = readings.select("phen_ts", "obsCode", "valueUoM", codes.alias("qualifiers"), "reading", values.alias("values"))
    usable = messages.keep_rows(typed, F.col("phen_ts").isNotNull() & F.col("reading").isNotNull())
    spread_out = usable.select(utc_day(F.col("phen_ts")).alias("day"), "obsCode", "valueUoM", "qualifiers",
                               "reading", F.explode_outer("values").alias("context_value"))
    return spread_out.groupBy("day", "obsCode", "valueUoM", "qualifiers", "context_value").agg(
        F.count("*").alias("readings"), F.min("reading").alias("min_reading"), F.max("reading").alias("max_reading"),
        F.avg("reading").alias("mean_reading"))


def silent_devices(log: DataFrame, gap_seconds: int) -> DataFrame:
    """Stretches of more than ``gap_seconds`` in which a device sent no valid
    observation; ``silent_until`` is null for those that last until the log's end.

    Two arrivals so far apart never lie in one slice of ``gap_seconds``, so only the
    first and last arrival of each device and slice matter. They are found before the
    shuffle, however busy a device is."""
    parsed = messages.parse_messages(spread(log), keep_internal=True).select(
        F.col("_m_s_assetRef").alias("assetRef"), F.unix_micros("arrival_ts").alias("at"),
        ((F.col("kind") == "observation") & F.col("reason").isNull()).alias("usable"))
    sent = messages.keep_rows(parsed, F.col("usable") & F.col("assetRef").isNotNull())
    gap = gap_seconds * MICROS
    slices = sent.groupBy("assetRef", F.floor(F.col("at") / gap).alias("slice")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"))
    end = log.agg(F.max(F.unix_micros("arrival_ts"))).first()[0]
    following = F.lead("first").over(Window.partitionBy("assetRef").orderBy("slice"))
    silent = slices.withColumn("until", following).where(F.coalesce("until", F.lit(end)) - F.col("last") > gap)
    return silent.select("assetRef", F.timestamp_micros("last").alias("silent_from"),
                         F.timestamp_micros("until").alias("silent_until"))
