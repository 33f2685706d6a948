"""Mix sources to target weights by repeating documents at random."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerfline.llm.common import staged

FLATTENING = 0.7


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, source: str = "source", size: float = 1.0, flattening: float = FLATTENING) -> DataFrame:
    """source and rate: how often, on average, a document of each source is repeated.

    The rates give each source its share, in characters, of a mix that is ``size`` times
    as large as the corpus.  ``weights`` has ``source`` and ``weight``; sources that it
    leaves out, or gives a null or negative weight, get none.  Without it a source
    weighs its own characters to the power ``flattening``.
    """
    volumes = docs.groupBy(F.col(source).alias("source")).agg(F.sum(F.coalesce(F.length("text"), F.lit(0)).cast("double")).alias("volume"))
    volumes = staged(volumes, "volumes")
    if weights is None:
        weighed = volumes.withColumn("weight", F.pow("volume", F.lit(flattening)))
    else:
        given = weights.groupBy("source").agg(F.sum(F.greatest("weight", F.lit(0.0)).cast("double")).alias("weight"))
        weighed = volumes.alias("v").join(given.alias("w"), F.col("v.source").eqNullSafe(F.col("w.source")), "left").select("v.*", "weight")
    sums = volumes.agg(F.sum("volume").alias("all_volume")).join(weighed.agg(F.sum("weight").alias("all_weight")), F.lit(True))
    share = F.coalesce(F.col("weight") / F.col("all_weight"), F.lit(0.0))
    rate = F.when(F.col("volume") > 0, share * F.lit(size) * F.col("all_volume") / F.col("volume")).otherwise(0.0)
    return weighed.join(F.broadcast(sums), F.lit(True)).select("source", rate.alias("rate"))


def with_thresholds(rates: DataFrame) -> DataFrame:
    """Rates with the cumulative probabilities of 0, 1, 2, ... repetitions, up to where the rest vanishes."""
    most = F.ceil(F.col("rate") + 12 * F.sqrt("rate") + 20)
    counts = rates.filter("rate > 0").select("source", "rate", F.explode(F.sequence(F.lit(0), most.cast("int"))).alias("n"))
    upward = Window.partitionBy("source").orderBy("n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    log_part = F.when(F.col("n") == 0, -F.col("rate")).otherwise(F.log(F.col("rate") / F.col("n")))
    chances = counts.withColumn("log_chance", F.sum(log_part).over(upward)).withColumn("up_to", F.sum(F.exp("log_chance")).over(upward))
    return chances.groupBy("source").agg(F.sort_array(F.collect_list("up_to")).alias("thresholds"))


def mixed(
    docs: DataFrame,
    weights: DataFrame | None = None,
    source: str = "source",
    size: float = 1.0,
    flattening: float = FLATTENING,
    seed: int = 0,
) -> DataFrame:
    """The documents, each repeated a Poisson-distributed number of times, in random order.

    The mean is the rate of the document's source (see ``repetition_rates``); the number
    is read off the inverse distribution at a hash of doc_id, text and ``seed``, so a
    rerun gives the same mix.  Columns are those of ``docs``.

    Null sources are one source.  Rows with equal id and text are repeated equally often.
    A source without characters is left out, and an empty table gives no rows.
    """
    rates = staged(with_thresholds(repetition_rates(docs, weights, source, size, flattening)), "rates")
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11) / F.lit(float(1 << 53))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(source).alias("of"), draw.alias("draw"))
    drawn = rows.join(rates, F.col("of").eqNullSafe(F.col("source"))).withColumn(
        "times", F.size(F.filter("thresholds", lambda x: x <= F.col("draw")))
    )
    copies = drawn.filter("times > 0").select("doc", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy"))
    place = F.xxhash64("doc.doc_id", "copy", "doc.text", F.lit(seed + 1))
    return copies.withColumn("place", place).repartition("place").sortWithinPartitions("place").select("doc.*")


def run_mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """The corpus mixed so that small sources weigh more than their size."""
    return mixed(spark.read.parquet(f"{tables}/documents.parquet"))
