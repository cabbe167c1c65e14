"""Mix sources to target weights: capped water-filling, then seeded whole and fractional repetitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.shared import stored

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_BITS = 12


def cycled_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """``source, weight`` for each row of ``sources``: the weights in turn, by code point, null last."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
                          .cast("double").alias("weight"))


def water_fill(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``source, source_size, weight``: weighted parts of ``share`` times all sizes, each at most
    ``max_epochs`` times its source's size.

    With sources in order of size per weight, the clamped ones come first. The level of the others is what is
    left over the weights that are left, and the first source whose own limit reaches that level ends the clamping.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy(F.col("_cap") / F.col("weight"), F.col("source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    filled = (sources.withColumn("_cap", cap)
              .withColumn("_total", F.sum("source_size").over(everything) * F.lit(float(share)))
              .withColumn("_level", (F.col("_total") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
                          / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("_open", F.col("_level") * F.col("weight") <= F.col("_cap"))
              .withColumn("_water", F.min(F.when(F.col("_open"), F.struct(F.col("_cap") / F.col("weight"), F.col("_level"))))
                          .over(everything)["_level"]))
    target = F.least(F.col("_cap"), F.coalesce(F.col("_water") * F.col("weight"), F.col("_cap")))
    return filled.select("source", "source_size", "weight", target.alias("target"))


def sampling_key(id_col: str, seed: int) -> Column:
    """The place of a document in its source's random order."""
    return F.xxhash64(F.col(id_col).cast("string"), F.lit(seed))


def word_count(text_col: str) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")


def mixing_plan(docs: DataFrame, weights: list[float] | DataFrame, share: float = 1.0, max_epochs: float = 2.0,
                seed: int = 17, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How a mix of ``share`` times all words takes from each source.

    ``weights`` is a table ``source, weight`` or a list dealt to the sources in turn. Returns a row for each source:
    ``source, source_size, target, epochs, last_key``. Each of its documents is taken ``epochs`` times, and those
    whose sampling key is at most ``last_key`` (null: none) once more, so that the words taken miss the target
    by about half a document at most. A null source is a source of its own; one without words has target 0.
    """
    # One narrow row per document is kept, so that texts are read once here.
    sized = stored(docs.select(F.col(source_col).alias("source"), word_count(text_col).alias("size"),
                               sampling_key(id_col, seed).alias("key"))
                   .withColumn("bucket", F.shiftright("key", 64 - BUCKET_BITS)), "mix-sizes")
    buckets = sized.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    sources = stored(buckets.groupBy("source").agg(F.sum("words").alias("source_size")), "mix-sources")
    if isinstance(weights, list):
        weights = cycled_weights(sources.select("source"), weights)
    weights = weights.select(F.col("source").alias("_source"), "weight")
    weighted = sources.join(weights, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    targets = stored(water_fill(weighted, share, max_epochs).withColumn("epochs", epochs)
                     .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")), "mix-targets")

    # Find the bucket in which a source's rest runs out, then the document within that bucket.
    goal = targets.select(F.col("source").alias("_source"), "rest")
    ordered = Window.partitionBy("source").orderBy("bucket")
    ends = (buckets.withColumn("start", F.sum("words").over(ordered) - F.col("words"))
            .join(goal, F.col("source").eqNullSafe(F.col("_source"))).where("start < rest")
            .groupBy("source").agg(F.max_by(F.struct("bucket", "start", "rest"), "bucket").alias("end"))
            .select(F.col("source").alias("_source"), "end.*").withColumnRenamed("bucket", "_bucket"))
    last = sized.join(ends, F.col("source").eqNullSafe(F.col("_source")) & (F.col("bucket") == F.col("_bucket")))
    upto = F.col("start") + F.sum("size").over(Window.partitionBy("source").orderBy("key"))
    cuts = (last.withColumn("upto", upto).groupBy("source")
            .agg(F.max(F.when(F.col("upto") - F.col("size") / 2 < F.col("rest"), F.col("key"))).alias("within"),
                 F.first("_bucket").alias("_bucket"))
            # Nothing of this bucket fits: all documents of the buckets before it are taken.
            .select(F.col("source").alias("_source"),
                    F.coalesce("within", F.shiftleft("_bucket", 64 - BUCKET_BITS) - 1).alias("last_key")))
    return stored(targets.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left")
                  .select("source", "source_size", "target", "epochs", "last_key"), "mix-plan")


def _taken(docs: DataFrame, plan: DataFrame, seed: int, id_col: str, source_col: str) -> DataFrame:
    """``row, copies``: each row of ``docs`` whole in one column, so that its columns can have any names, and how often it is taken."""
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("own_source"), sampling_key(id_col, seed).alias("key"))
    once_more = F.when(F.col("key") <= F.col("last_key"), 1).otherwise(0)
    return (rows.join(plan.select("source", "epochs", "last_key"), F.col("own_source").eqNullSafe(F.col("source")), "left")
            .select("row", F.coalesce(F.col("epochs") + once_more, F.lit(0)).alias("copies")))


def copies_taken(docs: DataFrame, plan: DataFrame, seed: int = 17, id_col: str = "doc_id", source_col: str = "source",
                 copies_col: str = "copies") -> DataFrame:
    """``docs`` with the number of times that the mix takes each row, in ``copies_col`` (replaced if it exists).

    ``plan`` has a row per source, so Spark sends it to the documents; texts don't move. Sources that the plan
    lacks are not taken. Repeated rows get the same number, and reruns agree.
    """
    return _taken(docs, plan, seed, id_col, source_col).select(F.col("row").withField(copies_col, F.col("copies")).alias("row")).select("row.*")


def mixed_documents(docs: DataFrame, plan: DataFrame, seed: int = 17, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """The mix itself: every row of ``docs`` as many times as ``plan`` takes it, with the columns of ``docs``."""
    taken = _taken(docs, plan, seed, id_col, source_col).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
