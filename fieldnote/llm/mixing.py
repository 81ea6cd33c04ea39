"""Mix sources to target weights, repeating small sources up to a limit.

Every source is due its weight's share of the mix. A source that would have to
be repeated more often than allowed is clamped at that limit, and the excess is
shared among the others by weight, until every target is feasible. A source's
target is then met by whole repetitions of all its documents, one more
repetition of documents in a seeded order, and the leading words of a single
document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fieldnote.llm.staging import Scratch
from fieldnote.llm.text import word_count, words


def targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
            max_epochs: float = 2.0) -> DataFrame:
    """``sizes`` has one row per ``source`` with its ``source_size`` in words;
    a null source is a source. Sources by code point, null last, take the
    ``weights`` in turn. Adds ``target``: the sources share ``share`` times all
    words by weight, none above ``max_epochs`` times its size. Sources
    number far fewer than documents, so one task can order them."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    table = sizes.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int")))
    limit = F.lit(float(max_epochs)) * F.col("source_size")
    table = Scratch(sizes.sparkSession, "mixing").save(table.withColumn("limit", limit))
    budget = share * (table.agg(F.sum("source_size")).first()[0] or 0)
    level, clamped = 0.0, -1
    while True:
        over = F.col("limit") <= F.lit(level) * F.col("weight")
        fixed, count, open_weight = table.agg(
            F.sum(F.when(over, F.col("limit")).otherwise(0.0)), F.count_if(over),
            F.sum(F.when(over, 0.0).otherwise(F.col("weight")))).first()
        if count == clamped or not open_weight:
            break
        clamped, level = count, (budget - fixed) / open_weight
    return table.select("source", "source_size", F.when(over, F.col("limit")).otherwise(
        F.lit(level) * F.col("weight")).alias("target"))


def mix(docs: DataFrame, seed: int = 17, **settings) -> DataFrame:
    """``docs`` (columns ``doc_id``, ``text``, ``source``, and any others) with
    ``size`` in words, ``source_size``, the source's ``target``, and ``taken``,
    the words that the mix takes of the row, repeats counted. A document is
    taken whole ``taken / size`` times, rounded down; what remains are its
    leading words, and only one document of a source has a remainder. Runs with
    one ``seed`` agree. A null or empty text has size 0 and is taken 0 times.
    Rows that repeat a document are taken alike. Columns of the names that this adds
    are replaced. ``settings`` go to ``targets``."""
    scratch = Scratch(docs.sparkSession, "mixing")
    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = scratch.save(docs.select("source", order.alias("order"), word_count(F.col("text")).alias("size")))
    sources = targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), **settings)
    words_due = F.round("target").cast("long")
    whole = F.greatest("source_size", F.lit(1))
    sources = scratch.save(sources.withColumns(
        {"epochs": F.floor(words_due / whole), "extra": words_due % whole}))
    last = scratch.save(_last_taken(sized, sources))
    plan = scratch.save(_by_source(sources, last, "left").select(
        "source_size", "target", F.struct("of", "epochs", "last", "words").alias("_plan")))
    more = (F.when(order < F.col("_plan.last"), F.col("size"))
            .when(order == F.col("_plan.last"), F.least("_plan.words", "size")).otherwise(0))
    rows = docs.drop("source_size", "target", "taken").withColumn("size", word_count(F.col("text")))
    return (rows.join(plan, rows["source"].eqNullSafe(plan["_plan.of"]), "left")
            .withColumn("taken", F.coalesce(F.col("_plan.epochs") * F.col("size") + more, F.lit(0)).cast("long"))
            .drop("_plan"))


def expand(mixed: DataFrame) -> DataFrame:
    """One row for each time that the mix takes a document, with the columns
    that ``mix`` added dropped. A remainder is the document's leading words,
    joined by spaces."""
    rest = F.when(F.col("taken") % F.greatest("size", F.lit(1)) > 0, F.array(F.array_join(
        F.slice(words(F.col("text")), F.lit(1), (F.col("taken") % F.greatest("size", F.lit(1))).cast("int")), " ")))
    copies = F.array_repeat("text", F.floor(F.col("taken") / F.greatest("size", F.lit(1))).cast("int"))
    return (mixed.withColumn("text", F.explode(F.concat(copies, F.coalesce(rest, F.array().cast("array<string>")))))
            .drop("size", "source_size", "target", "taken"))


def _by_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``source``, null included; the right one stays as ``of``."""
    right = right.withColumnRenamed("source", "of")
    joined = left.join(right, left["source"].eqNullSafe(right["of"]), how)
    return joined.drop("of") if how == "inner" else joined.withColumn("of", F.col("source"))


def _last_taken(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """The document of each source at which its extra words run out, by its
    place ``last`` in the seeded order, and the ``words`` it still gives. The
    order is first summed by bins; only the bin where a source ends is sorted."""
    bin_of = F.shiftright("order", 50).alias("bin")
    earlier = Window.partitionBy("source").rowsBetween(Window.unboundedPreceding, -1)

    def ends(size: str) -> Column:
        return (F.col("before") <= F.col("extra")) & (F.col("extra") < F.col("before") + F.col(size))

    bins = (sized.groupBy("source", bin_of).agg(F.sum("size").alias("n"))
            .withColumn("before", F.coalesce(F.sum("n").over(earlier.orderBy("bin")), F.lit(0))))
    edge = _by_source(bins, sources.select("source", "extra")).where(ends("n")).select(
        "source", F.col("bin").alias("edge"), F.col("before").alias("start"), "extra")
    rows = _by_source(sized.select("source", "order", "size", bin_of), edge).where("bin = edge")
    return (rows.withColumn("before", F.col("start") + F.coalesce(
                F.sum("size").over(earlier.orderBy("order")), F.lit(0)))
            .where(ends("size"))
            .select("source", F.col("order").alias("last"), (F.col("extra") - F.col("before")).alias("words")))
