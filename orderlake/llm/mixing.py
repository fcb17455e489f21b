"""Mix sources to target weights using Poisson resampling.

Sources that need upsampling get a rate above one, and those that need downsampling a rate below
one. Each document's copy count is drawn from a Poisson distribution with that mean. Sampling
evaluates the inverse CDF at a hash of the document, so it needs no ranking within a source and is
deterministic across retries and reruns.

Only built-in expressions are used. The rates are materialized before the join so that Spark knows
their size: it broadcasts them if they fit, and otherwise splits skewed join partitions.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    create_map,
    exp,
    explode,
    floor,
    least,
    lit,
    log,
    octet_length,
    sequence,
    shiftright,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from orderlake.functions.names import unique_column_name
from orderlake.llm.expressions import index_range, evaluate_once, null_to_empty
from orderlake.llm.workspace import materialize, shuffle_partitions

COPIES_PER_TASK = 1024

# Up to this rate, exp(-rate) is far from underflow and the distribution is summed from zero.
_LARGE_RATE = 500.0
_MAX_STDDEVS = 10.0


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Return the ``size`` in UTF-8 bytes, target ``share`` and sampling ``rate`` per ``source``.

    ``weights`` need not sum to one; unlisted sources get zero weight. Without ``weights``, shares
    are proportional to ``size ** exponent``: 1 preserves the corpus distribution and 0 weights all
    sources equally. The expected size of the mix is ``epochs`` times the corpus size. A null source
    is treated like any other. Sources that are absent or contain only empty text get no share, and
    the remaining shares are renormalised.
    """
    if not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values())):
        raise ValueError("weights and epochs must be finite and not negative")
    size = col("size")
    weight = (
        F.pow(size, exponent)
        if weights is None
        else _source_weight(col("source"), weights)
    )
    sizes = docs.groupBy("source").agg(
        F.sum(octet_length(null_to_empty("text"))).alias("size")
    )
    sources = materialize(
        sizes.withColumn("weight", when(size > 0, weight).otherwise(0.0))
    )
    total_bytes, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = coalesce(try_divide(share * (epochs * (total_bytes or 0)), size), lit(0.0))
    return sources.select("source", "size", share.alias("share"), rate.alias("rate"))


def mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
    annotate: bool = True,
) -> DataFrame:
    """Resample rows at their :func:`repetition_rates`, in a global pseudo-random order.

    ``annotate`` adds ``copy``, the zero-based index of each copy of a row, and ``shuffle_key``, by
    which the result is sorted within and across partitions; existing columns with those names are
    replaced. Rows are copied unchanged, including nulls and text of any length. Rows with the same
    ID and text get the same copy count at a given rate. Input with no rows or no text returns an
    empty result.
    """
    rates = repetition_rates(docs, weights, exponent, epochs)
    target_col, hash_col, count_col, start_col, copy_col, key_col = (
        unique_column_name(docs, name)
        for name in ("target", "draw", "count", "first", "number", "key")
    )
    rate_structs = rates.select(struct("source", "rate").alias(target_col))
    sampled = (
        docs.join(rate_structs, col("source").eqNullSafe(col(target_col)["source"]))
        .withColumn(hash_col, xxhash64(lit(seed), "doc_id", null_to_empty("text")))
        .withColumn(
            count_col,
            evaluate_once(
                poisson_quantile(
                    _hash_to_unit_interval(col(hash_col)), col(target_col)["rate"]
                )
            ),
        )
        .filter(col(count_col) > 0)
    )

    chunk_starts = sequence(lit(0), col(count_col) - 1, lit(COPIES_PER_TASK))
    chunks = sampled.withColumn(start_col, explode(chunk_starts))
    if not rates.filter(col("rate") > COPIES_PER_TASK).isEmpty():
        # Avoid skew: a tiny source with a large share would otherwise be exploded in a single task.
        chunks = chunks.repartition(
            shuffle_partitions(docs.sparkSession), hash_col, start_col
        )
    offsets = index_range(least(col(count_col) - col(start_col), lit(COPIES_PER_TASK)))
    copies = (
        chunks.withColumn(copy_col, explode(offsets))
        .withColumn(copy_col, col(start_col) + col(copy_col))
        .withColumn(key_col, xxhash64(hash_col, copy_col))
    )
    shuffled = _sort_by_uniform_key(
        copies.drop(target_col, hash_col, count_col, start_col), key_col
    )
    annotations = (
        {"copy": col(copy_col), "shuffle_key": col(key_col)} if annotate else {}
    )
    return shuffled.withColumns(annotations).drop(copy_col, key_col)


def poisson_quantile(probability: Column, rate: Column) -> Column:
    """Return the smallest count whose cumulative Poisson probability exceeds ``probability``.

    The mass beyond ten standard deviations from the mean is below double precision, so the sum is
    truncated to that range and takes on the order of ``sqrt(rate)`` steps for any rate.
    """
    half_width = _MAX_STDDEVS * sqrt(rate)
    is_large = rate > _LARGE_RATE
    min_count = when(is_large, floor(rate - half_width)).otherwise(0).cast("long")
    log_mass = (
        when(is_large, min_count * log(rate) - _log_factorial(min_count)).otherwise(0.0)
        - rate
    )

    def make_state(count: Column, mass: Column, remaining: Column) -> Column:
        return struct(count.alias("count"), mass.alias("mass"), remaining.alias("left"))

    def update_state(acc: Column, count: Column) -> Column:
        next_state = make_state(
            count, acc["mass"] * rate / count, acc["left"] - acc["mass"]
        )
        return when(acc["left"] >= acc["mass"], next_state).otherwise(acc)

    counts = sequence(min_count + 1, ceil(rate + half_width + 2 * _MAX_STDDEVS))
    initial_state = make_state(min_count, exp(log_mass), probability)
    return aggregate(counts, initial_state, update_state, lambda acc: acc["count"])


def _log_factorial(count: Column) -> Column:
    """Compute log(count!) by Stirling's series, to double precision for counts in the hundreds."""
    n = count.cast("double")
    return n * log(n) - n + log(2 * math.pi * n) / 2 + 1 / (12 * n) - 1 / (360 * n**3)


def _source_weight(source: Column, weights: Mapping[str | None, float]) -> Column:
    named_weights = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    weight_map = create_map(
        *(lit(part) for entry in named_weights.items() for part in entry)
    )
    matched_weight = try_element_at(weight_map.cast("map<string,double>"), source)
    null_source_weight = float(weights.get(None, 0))
    return when(source.isNull(), null_source_weight).otherwise(
        coalesce(matched_weight, lit(0.0))
    )


def _hash_to_unit_interval(digest: Column) -> Column:
    """Map a 64-bit hash to [0, 1), preserving order."""
    return shiftright(digest, 11) / float(1 << 53) + 0.5


def _sort_by_uniform_key(df: DataFrame, key_col: str) -> DataFrame:
    """Sort globally without a sampling pass, since equal hash ranges give balanced partitions."""
    n_partitions = shuffle_partitions(df.sparkSession)
    partition_id = floor(_hash_to_unit_interval(col(key_col)) * n_partitions).cast(
        "int"
    )
    return df.repartitionById(n_partitions, partition_id).sortWithinPartitions(key_col)
