"""Mixing the documents of several sources to target weights, in DataFrame operations only.

A source's target number of words is met by taking each of its documents a whole number of times, and
one time more where the hash of the document's id lies below the source's threshold. The threshold is
found from histograms: words are summed by source and leading hash bits, the bucket in which the
running sum reaches the budget is split by the next bits, and so on. No rows are sorted or moved to
choose them, equal inputs always give the same mix, and a larger budget keeps all that a smaller took.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.llm.texts import documents, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
#: Hashes have 60 bits; each histogram has 2^10 buckets a source.
BITS, STEP, LEVELS = 60, 10, 3
SALTS = 64


def words(text: str = "text") -> Column:
    """Words of a text; none for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def document_hash(doc_id: str = "doc_id", text: str = "text") -> Column:
    """60 hash bits of the id, or of the text where there is no id. Rows with one id share their fate."""
    return F.shiftrightunsigned(F.when(F.col(doc_id).isNull(), F.xxhash64(text)).otherwise(F.xxhash64(doc_id)), 64 - BITS)


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """source, source_size and target of each source.

    The sources in code-point order, null last, weigh as the weights say in turn. Together the targets
    make up all words. A source stops at `most` times its own words, and the others share what it
    leaves: sources stop in the order of their words per weight, so running sums over that order tell
    which do. The windows here go over one row per source.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = totals.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn).cast("double"))
    before = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    full = most * F.col("source_size")
    stops = weighed.withColumn("stops", full * open_weight <= left * F.col("weight"))
    kept = lambda column: F.coalesce(F.sum(F.when(~F.col("stops"), F.col(column))).over(everything), F.lit(0))
    shared = F.sum("source_size").over(everything) - F.coalesce(F.sum(F.when(F.col("stops"), full)).over(everything), F.lit(0))
    target = F.when(F.col("stops"), full.cast("double")).otherwise(shared * F.col("weight") / kept("weight"))
    return stops.select("source", "source_size", target.alias("target"))


def source_thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """The targets with each source's `whole` copies of every document and the hash `threshold` below
    which a document is taken once more."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    targets = targets.withColumn("whole", whole)
    cut = targets.select(F.col("source").alias("of"), F.lit(0).cast("long").alias("prefix"), (F.col("target") - F.col("whole") * F.col("source_size")).alias("budget"))
    bits = BITS
    while bits > BITS - STEP * LEVELS:
        inside = _inside(sized, cut, bits)
        bits -= STEP
        summed = _running(inside.groupBy("source", F.shiftright("hash", bits).alias("prefix"), "budget"), "prefix")
        # The bucket that the budget ends in; the words before it are taken whole.
        cut = summed.filter((F.col("before") <= F.col("budget")) & (F.col("budget") < F.col("before") + F.col("words"))).select(
            F.col("source").alias("of"), "prefix", (F.col("budget") - F.col("before")).alias("budget"))
    # What is left is a few documents a source: each is taken if that brings the sum nearer to the target.
    last = _running(_inside(sized, cut, bits).groupBy("source", "hash", "budget", "prefix"), "hash")
    taken = F.when(F.col("before") + F.col("words") / 2 <= F.col("budget"), F.col("hash") + 1)
    found = last.groupBy(F.col("source").alias("of")).agg(F.coalesce(F.max(taken), F.shiftleft(F.max("prefix"), bits)).alias("threshold"))
    return targets.join(found, F.col("source").eqNullSafe(F.col("of")), "left").drop("of").fillna(0, ["threshold"])


def _inside(sized: DataFrame, cut: DataFrame, bits: int) -> DataFrame:
    """The documents in each source's bucket that is still to be divided."""
    here = F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("hash", bits) == F.col("prefix"))
    return sized.filter(F.col("size") > 0).join(cut, here).drop("of")


def _running(groups, order: str) -> DataFrame:
    before = Window.partitionBy("source").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return groups.agg(F.sum("size").alias("words")).withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))


def _with_thresholds(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """Each row with what was chosen for its source. A source may have most of the rows, so it is dealt
    to SALTS keys by hash, with a copy of its one row of thresholds for each."""
    salted = chosen.withColumnRenamed("source", "of").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.join(salted, F.col("source").eqNullSafe(F.col("of")) & (F.col("hash") % SALTS == F.col("salt"))).drop("of", "salt")


def copies() -> Column:
    """How often the mix takes a document, from its hash and its source's thresholds."""
    return F.col("whole") + (F.col("hash") < F.col("threshold")).cast("long")


def sizes(docs: DataFrame) -> DataFrame:
    """What the choice rests on, read from the texts once: doc_id, source, size in words and hash."""
    return stored(docs.select("doc_id", F.col("source").cast("string").alias("source"), words().alias("size"), document_hash().alias("hash")), "sizes")


def mix_sizes(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """One row per document: doc_id, size, source_size, target of its source, and the words taken.

    Texts that are null or hold no word have size 0 and give nothing; an empty table gives no rows.
    """
    sized = sizes(docs)
    rows = _with_thresholds(sized, source_thresholds(sized, source_targets(sized, weights, most)))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("size") * copies()).alias("taken"))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """The mix itself: the documents' rows, each as often as the mix takes it. Columns stay as they are."""
    sized = sizes(docs)
    chosen = source_thresholds(sized, source_targets(sized, weights, most))
    row = docs.select(F.struct("*").alias("row"), F.col("source").cast("string").alias("source"), document_hash().alias("hash"))
    taken = _with_thresholds(row, chosen).withColumn("times", copies()).filter("times > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    return mix_sizes(documents(spark, folder))
