"""Source mixing to target weights by Poisson resampling, using only DataFrame functions."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    floor,
    greatest,
    isnull,
    least,
    length,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tallymart.llm.columns import columns_except
from tallymart.llm.gamma import log_gamma
from tallymart.operators.skew import Lookup, join_lookups, get_shuffle_partitions
from tallymart.sources.scratch import materialize

ADDED_COLUMNS = ("target_weight", "rate", "n_copies", "copy_no", "shuffle_key")
# Documents sampled at a higher rate than this have their copies generated across multiple tasks.
COPIES_PER_TASK = 32
# The Poisson tail mass beyond this many standard deviations is negligible at double precision.
POISSON_TAIL_STDDEVS = 9


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Replicate each document by a Poisson count at its source's rate, then shuffle all copies.

    See :func:`compute_source_rates` for the arguments. Returns one row per copy with the input
    columns plus ``target_weight``, ``rate``, ``n_copies``, ``copy_no`` (one-based) and
    ``shuffle_key``, which replace any input columns of the same name. The output is globally
    sorted by ``shuffle_key`` when partitions are read in order.

    Copy counts and shuffle keys are derived by hashing ``seed`` with the id (or the text if the id
    is null), so task retries are deterministic. Rows with the same id are not deduplicated and
    share the same random draw. Empty input produces an empty result.
    """
    rates = materialize(compute_source_rates(docs, weights, temperature, epochs, size))
    join_key = struct("source").alias("group")
    doc_hash = xxhash64(lit(seed), "doc_id", when(isnull("doc_id"), col("text")))
    row = struct(*columns_except(docs, ADDED_COLUMNS)).alias("row")
    lookup = Lookup(rates.select(join_key, "target_weight", "rate"), ["group"])
    docs_with_rates = join_lookups(
        docs.select(row, doc_hash.alias("identity"), join_key), lookup
    )

    is_high_rate = col("rate") > COPIES_PER_TASK
    copies = _plan_copy_batches(docs_with_rates.filter(~is_high_rate))
    if not rates.filter(is_high_rate).isEmpty():
        high_rate_batches = _plan_copy_batches(docs_with_rates.filter(is_high_rate))
        copies = copies.union(
            high_rate_batches.repartition(
                get_shuffle_partitions(docs), "identity", "first"
            )
        )
    last_copy = least(col("first") + COPIES_PER_TASK - 1, "n_copies")
    copies = copies.withColumn("copy_no", explode(sequence("first", last_copy)))
    copies = copies.withColumn(
        "shuffle_key", _hash_to_uniform(xxhash64("identity", "copy_no"))
    )
    # The key is uniform, so range partition bounds are known without a global sort's sampling pass.
    n_partitions = get_shuffle_partitions(docs)
    return (
        copies.select("row.*", *ADDED_COLUMNS)
        .repartitionById(
            n_partitions, floor(col("shuffle_key") * n_partitions).cast("int")
        )
        .sortWithinPartitions("shuffle_key")
    )


def compute_source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return the ``size``, ``target_weight`` and sampling ``rate`` of each ``source``.

    The expected output size is ``epochs`` times the input size, as measured by ``size`` (text
    length in characters by default, with null treated as zero). ``weights`` are normalized, and
    unlisted sources get zero weight. If omitted, weights are proportional to
    ``size ** (1 / temperature)``. Null is treated as a regular source, and zero-size sources get
    zero weight.
    """
    valid_weights = all(0 <= weight < math.inf for weight in (weights or {}).values())
    if not (valid_weights and temperature > 0 and 0 <= epochs < math.inf):
        raise ValueError(
            "weights and epochs must be finite and not negative, temperature positive"
        )
    size = greatest(length("text") if size is None else size, lit(0))
    sizes = materialize(docs.groupBy("source").agg(F.sum(size).alias("size")))
    raw_weight = F.pow("size", 1 / temperature) if weights is None else lit(0.0)
    if weights:
        weight_cases = (
            when(col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        )
        raw_weight = coalesce(*weight_cases, raw_weight)
    sizes = sizes.withColumn("wanted", when(col("size") > 0, raw_weight))
    # Sum as decimals: floating-point sums are order-dependent and could change rates or copy counts.
    scale = 2.0 ** math.frexp(sizes.agg(F.max("wanted")).first()[0] or 1)[1]
    total_weight = (
        F.sum((col("wanted") / scale).cast("decimal(25, 24)")).cast("double") * scale
    )
    target_weight = zeroifnull(try_divide("wanted", sizes.agg(total_weight).scalar()))
    rate = zeroifnull(
        try_divide(target_weight * epochs * sizes.agg(F.sum("size")).scalar(), "size")
    )
    return sizes.select(
        "source", "size", target_weight.alias("target_weight"), rate.alias("rate")
    )


def poisson_quantile(mean: Column, uniform: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``uniform``.

    To avoid underflow for large means, the sum starts near the mean and its first term is
    computed in log space.
    """
    lower_bound = greatest(floor(mean - POISSON_TAIL_STDDEVS * sqrt(mean)), lit(0))
    upper_bound = ceil(mean + POISSON_TAIL_STDDEVS * (sqrt(mean) + 1))
    initial_pmf = when(
        mean > 0, exp(lower_bound * log(mean) - mean - log_gamma(lower_bound + 1))
    ).otherwise(1.0)

    def make_state(pmf: Column, cdf: Column, count: Column) -> Column:
        return struct(pmf.alias("mass"), cdf.alias("below"), count.alias("count"))

    def update_state(acc: Column, k: Column) -> Column:
        cdf = acc["below"] + acc["mass"]
        count = acc["count"] + (cdf <= uniform).cast("long")
        return make_state(acc["mass"] * mean / (k + 1), cdf, count)

    return aggregate(
        sequence(lower_bound, upper_bound),
        make_state(initial_pmf, lit(0.0), lower_bound),
        update_state,
    )["count"]


def _plan_copy_batches(docs_with_rates: DataFrame) -> DataFrame:
    """Sample ``n_copies`` per row and emit one row per batch with its ``first`` copy number."""
    n_copies = poisson_quantile(col("rate"), _hash_to_uniform(col("identity")))
    sampled = docs_with_rates.withColumn("n_copies", explode(array(n_copies))).filter(
        "n_copies > 0"
    )
    batch_starts = sequence(lit(1), "n_copies", lit(COPIES_PER_TASK))
    return sampled.withColumn("first", explode(batch_starts))


def _hash_to_uniform(hash_value: Column) -> Column:
    return shiftrightunsigned(hash_value, 11) / float(2**53)
