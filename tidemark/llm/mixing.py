"""Mix sources to target weights by weighted sampling without replacement.

Sizes are counted in words. Each source gets a share of the total by its weight, up to
``max_epochs`` times its own size; what is above goes to the others. A target of, say,
2.4 times the source's size takes every document twice and a 0.4 share of the source
once more.

That share is an Efraimidis-Spirakis sample: a document's key is an exponential draw
(a hash of its id, so reruns agree) divided by its quality weight, and the smallest
keys are taken until their sizes fill what is left of the target. The order within a
source is never sorted as a whole: keys fall into ranges whose sizes are summed first,
and only the range in which the target ends is put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.text import free_name, text_of, word_count
from tidemark.session import run_dir, write_table

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
RANGES = 4096
SEED = 7


def quality_weight(text: Column) -> Column:
    """From 1 for plain prose down to 0.1, by the share of capitals and symbols."""
    odd = F.regexp_count(text, F.lit(r"[#*$%&|<>!\p{Lu}]")) / F.greatest(F.char_length(text), F.lit(1))
    return F.greatest(F.lit(0.1), 1 - odd)


def sampling_key(seed: int = SEED, weight: Column | None = None) -> Column:
    """The document's place in its source's order, as ``range, key, doc_id``."""
    weight = quality_weight(text_of()) if weight is None else weight
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 11) + 0.5) * F.lit(2.0**-53)
    key = -F.log(uniform) / weight
    return F.struct(F.floor(RANGES * (1 - F.exp(-key))).cast("int").alias("range"), key.alias("key"), F.col("doc_id").cast("long").alias("doc_id"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    ``weights`` go to the sources in code point order, null last, and repeat. With the
    sources sorted by how soon they reach their limit, the first that stays below it
    when all before it are full sets the level for the rest. One row per source, so
    the windows over all of them are small.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    rows = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(max_epochs))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    after = order.rowsBetween(0, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / F.sum("weight").over(after)).withColumn("at", F.row_number().over(order))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("at"))
    level = F.min_by("level", fits).over(everything)
    return rows.withColumn("target", F.least("limit", level * F.col("weight"))).select("source", "source_size", "target")


def source_plan(rows: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``source, source_size, target, epochs, cut``: one row per source.

    ``rows`` holds ``source, size, place``. The mix takes every document ``epochs``
    times and those up to the place ``cut`` once more; the document at which the
    target ends is taken if over half of it fits.
    """
    same = lambda a, b: a.eqNullSafe(b)
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs)
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = targets.withColumn("epochs", epochs).withColumn("left", F.col("target") - F.col("epochs") * F.col("source_size"))
    in_order = Window.partitionBy("of").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy(F.col("source").alias("of"), F.col("place.range").alias("range")).agg(F.sum("size").alias("in_range"))
    ranges = ranges.withColumn("before", F.coalesce(F.sum("in_range").over(in_order), F.lit(0)))
    last = ranges.join(targets, same(F.col("of"), F.col("source"))).where("before <= left").groupBy("of").agg(
        F.max(F.struct("range", "before", "left")).alias("last")).select("of", "last.*")
    # Repeated rows of one document are taken or left together.
    inside = rows.join(last, same(F.col("source"), F.col("of")) & (F.col("place.range") == F.col("range"))).groupBy("of", "place", "before", "left").agg(F.sum("size").alias("size"))
    running = F.col("before") + F.coalesce(F.sum("size").over(Window.partitionBy("of").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cuts = inside.withColumn("fits", running + F.col("size") / 2 <= F.col("left")).groupBy("of").agg(
        F.max(F.when(F.col("fits"), F.col("place"))).alias("cut"), F.min("place.range").alias("range"))
    start = F.struct(F.col("range"), F.lit(-1.0).alias("key"), F.lit(0).cast("long").alias("doc_id"))
    cuts = cuts.select("of", F.coalesce("cut", start).alias("cut"))
    return targets.join(cuts, same(F.col("source"), F.col("of")), "left").select("source", "source_size", "target", "epochs", "cut")


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` for every row of ``docs``.

    ``copies`` says how often the mix takes the document, at most ``max_epochs`` times
    rounded up. A null text has size 0; a null source is a source of its own. No
    documents give no rows.
    """
    folder = run_dir(docs.sparkSession, "mixing")
    rows = docs.select("doc_id", F.col("source").cast("string"), word_count(text_of()).alias("size"), sampling_key().alias("place"))
    rows = write_table(rows, folder, "sizes")
    plan = write_table(source_plan(rows, weights, max_epochs), folder, "plan").withColumnRenamed("source", "of")
    copies = F.col("epochs") + F.when(F.col("place") <= F.col("cut"), 1).otherwise(0)
    return rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).select("doc_id", "source", "size", "source_size", "target", copies.cast("long").alias("copies"))


def repeat_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``docs`` with each row as often as the mix takes it, columns unchanged.

    The plan has one row per source, so the texts are not shuffled.
    """
    folder = run_dir(docs.sparkSession, "mixing")
    rows = docs.select(F.col("source").cast("string"), word_count(text_of()).alias("size"), sampling_key().alias("place"))
    plan = write_table(source_plan(write_table(rows, folder, "sizes"), weights, max_epochs), folder, "plan")
    of, place = free_name(docs, "plan_source"), free_name(docs, "plan_place")
    plan = plan.select(F.col("source").alias(of), F.struct("epochs", "cut").alias(place))
    copies = F.col(place)["epochs"] + F.when(sampling_key() <= F.col(place)["cut"], 1).otherwise(0)
    joined = docs.join(plan, F.col("source").cast("string").eqNullSafe(F.col(of)))
    again = free_name(joined, "plan_copy")
    return joined.withColumn(again, F.explode(F.array_repeat(F.lit(0), copies.cast("int")))).select(*[docs[c] for c in docs.columns])
