"""Mixing sources to target weights by Poisson replication. Built-in functions only.

Each source gets the repetition rate that gives it its target share of the text. A document appears
a Poisson number of times with that mean. The draw is a hash of the document, so the mix is the same
on every run, under any partitioning, and after any retry.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countwise.llm.support.documents import doc_id, text_bytes, hash_to_uniform
from countwise.llm.support.skew import get_shuffle_partitions
from countwise.operators.lookup import LookupTable
from countwise.sources.scratch import materialize
from countwise.sources.tables import create_literal_df


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Per ``source``: its ``n_docs`` and ``n_bytes``, its ``target_share``, and its ``rate``.

    Shares are of bytes of text, and the mix is ``epochs`` times as large as the input. Without
    ``weights``, a source weighs its size to the power ``1 / temperature``, which lifts small ones.
    With them, a source that is not named gets nothing. Null is a source like any other. A source
    with no text can fill no share, so its rate is 0 and the others divide the mix.
    """
    if not all(
        0 <= number < math.inf for number in [epochs, *(weights or {}).values()]
    ):
        raise ValueError("weights and epochs must be finite and not negative")
    if temperature <= 0:
        raise ValueError("the temperature must be positive")
    sizes = docs.groupBy(F.col("source").cast("string").alias("source")).agg(
        F.count("*").alias("n_docs"),
        F.sum(F.octet_length(text_bytes())).alias("n_bytes"),
    )
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("n_bytes", 1 / temperature))
    else:
        given = create_literal_df(
            docs.sparkSession, weights.items(), "named string, weight double"
        )
        weighted = sizes.join(given, F.col("source").eqNullSafe(F.col("named")), "left")
    usable = F.when(F.col("n_bytes") > 0, F.col("weight"))
    weighted = materialize(
        weighted.withColumn("weight", F.coalesce(usable, F.lit(0.0)))
    )
    all_bytes, all_weight = weighted.agg(F.sum("n_bytes"), F.sum("weight")).first()
    share = F.col("weight") / (all_weight or 1.0)
    rate = share * (epochs * (all_bytes or 0)) / F.greatest("n_bytes", F.lit(1))
    return weighted.select(
        *sizes.columns, share.alias("target_share"), rate.alias("rate")
    )


def replicate(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """The mix: rows of ``docs`` with a ``copy`` number from 0 and a ``shuffle_key`` in (0, 1).

    ``rates`` come from :func:`repetition_rates`; a source that they lack is left out. Rows ascend
    by ``shuffle_key`` within and across partitions, which is a random order of the whole mix. Rows
    equal in id and text draw the same count, null ids included. Input columns with the two new
    names are replaced, and an empty table gives an empty mix.
    """
    source_key = F.to_json(F.array(F.col("source").cast("string"))).alias("source_key")
    table = LookupTable.measure(
        rates.select(source_key, "rate", "n_docs"),
        ["source_key"],
        F.col("rate"),
        F.col("n_docs"),
    )
    draw = F.xxhash64(F.lit(seed), doc_id(), text_bytes()).alias("draw")
    rated = table.attach(
        docs.select(F.struct("*").alias("row"), source_key, draw), "rate"
    )
    counted = rated.withColumn(
        "count", poisson_quantile(hash_to_uniform(F.col("draw")), F.col("rate"))
    )
    numbers = F.when(F.col("count") > 0, F.sequence(F.lit(0), F.col("count") - 1))
    copies = counted.select("row", "draw", F.explode(numbers).alias("copy"))
    keyed = copies.select(
        "row", "copy", hash_to_uniform(F.xxhash64("draw", "copy")).alias("shuffle_key")
    )

    # Keys are uniform, so equal intervals are even partitions and no sampling pass is needed.
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    interval = (F.col("shuffle_key") * n_partitions).cast("int")
    shuffled = keyed.repartitionById(n_partitions, interval)
    row = F.col("row").withField("copy", F.col("copy"))
    row = row.withField("shuffle_key", F.col("shuffle_key"))
    return (
        shuffled.sortWithinPartitions("shuffle_key")
        .select(row.alias("row"))
        .select("row.*")
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """The least count whose cumulative Poisson probability reaches ``probability``.

    Terms are built from logarithms, so large means do not underflow. Counts are tried up to where
    less probability is left than a double can show. A mean of 0 or null gives 0.
    """
    counts = F.sequence(F.lit(1), F.ceil(mean + 9 * F.sqrt(mean) + 12).cast("int"))

    def state(count: Column, log_term: Column, cumulative: Column) -> Column:
        return F.struct(
            count.alias("count"), log_term.alias("log"), cumulative.alias("sum")
        )

    def advance(reached: Column, count: Column) -> Column:
        log_term = reached["log"] + F.log(mean / count)
        further = state(count, log_term, reached["sum"] + F.exp(log_term))
        return F.when(reached["sum"] >= probability, reached).otherwise(further)

    found = F.aggregate(counts, state(F.lit(0), -mean, F.exp(-mean)), advance)
    return F.when(mean > 0, found["count"]).otherwise(0)
