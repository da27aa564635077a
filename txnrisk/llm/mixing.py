"""Mixing sources to target weights by Poisson replication, in built-in functions only.

Every document is repeated a Poisson-distributed number of times, whose mean is the rate at which
its source reaches the target weight. Documents need no ranks and no quotas for that, so a source
is never gathered in one place. The draws are hashes, and hence the same in every run and retry.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.cluster import get_task_count
from txnrisk.functions.draws import uniform_draw
from txnrisk.llm.frames import temp_column_name
from txnrisk.operators.joins import join_lookup
from txnrisk.sources.scratch import stored

# Above this rate, the copies of one document are made by many tasks, this many at a time.
_EXPLODE_CHUNK_SIZE = 256


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    size_ratio: float = 1.0,
) -> DataFrame:
    """Each ``source`` with its ``n_chars``, its ``target_share`` and the ``rate`` that meets it.

    Shares are of the characters in a mixture ``size_ratio`` times as large as the corpus. They are
    proportional to ``weights``, in which a source that is not named has 0. Without weights they are
    proportional to ``n_chars ** (1 / temperature)``, which evens the sources out.

    Null is a source like any other. A source without any text has the share and rate 0.
    """
    if (
        temperature <= 0
        or size_ratio < 0
        or min((weights or {}).values(), default=0) < 0
    ):
        raise ValueError(
            "the temperature must be positive, and no weight or ratio negative"
        )
    size = F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("n_chars")
    sources = stored(docs.groupBy(F.col("source").alias("source")).agg(size))

    weight = (
        F.pow("n_chars", F.lit(1 / temperature))
        if weights is None
        else _lookup_source_weight(weights)
    )
    weight = F.when(F.col("n_chars") > 0, weight).otherwise(0.0)
    total_weight, total_chars = sources.agg(F.sum(weight), F.sum("n_chars")).first()
    share = weight / (total_weight or 1)
    rate = share * size_ratio * (total_chars or 0) / F.greatest("n_chars", F.lit(1))
    return sources.withColumns({"target_share": share, "rate": rate})


def mix_sources(
    docs: DataFrame, rates: DataFrame | None = None, seed: int = 42
) -> DataFrame:
    """Each document as often as it is drawn, possibly never, in a globally shuffled order.

    ``rates`` has a ``rate`` per ``source``, by default from ``repetition_rates``; a source that it
    lacks is left out. Adds ``copy`` (from 0) and ``shuffle_key``, by which the rows are sorted.

    The draw depends on the seed, the id and the text, either of which may be null or empty.
    Repeated rows therefore draw the same number, and each gets that many copies.
    """
    rates = compute_sampling_rates(docs) if rates is None else rates
    key, rate, count, first = (temp_column_name() for _ in range(4))
    source = F.struct(F.col("source").cast("string").alias("source"))
    lookup = rates.filter(F.col("rate") > 0).select(
        source.alias(key), F.col("rate").alias(rate)
    )
    identity = F.xxhash64("doc_id", "text")
    drawn = join_lookup(docs.withColumn(key, source), lookup, key).withColumn(
        count, poisson_quantile(F.col(rate), uniform_draw(identity, seed))
    )
    lots = drawn.withColumn(
        first, _explode_range(F.lit(0), F.col(count), _EXPLODE_CHUNK_SIZE)
    )

    if not rates.filter(F.col("rate") > _EXPLODE_CHUNK_SIZE).isEmpty():
        is_heavy = F.col(rate) > _EXPLODE_CHUNK_SIZE
        n_tasks = get_task_count(docs.sparkSession)
        spread = lots.filter(is_heavy).repartition(n_tasks, identity, first)
        lots = lots.filter(~is_heavy).union(spread)
    copies = lots.withColumn(
        "copy",
        _explode_range(
            F.col(first), F.least(F.col(first) + _EXPLODE_CHUNK_SIZE, count)
        ),
    )
    shuffled = copies.withColumn(
        "shuffle_key", F.xxhash64(F.lit(seed), identity, "copy")
    )
    return shuffled.drop(key, rate, count, first).orderBy("shuffle_key")


def poisson_quantile(mean: Column, draw: Column) -> Column:
    """The least count whose cumulative probability under a positive mean exceeds ``draw``.

    Probabilities are carried as logarithms, because the first ones underflow for a large mean. The
    search ends where the remaining tail is too thin for a double to express.
    """
    mean = mean.cast("double")

    def state(log_chance: Column, reached: Column, count: Column) -> Column:
        reached = (reached + F.exp(log_chance)).alias("reached")
        return F.struct(
            log_chance.alias("log_chance"), reached, count.cast("long").alias("count")
        )

    def advance(before: Column, count: Column) -> Column:
        after = state(
            before["log_chance"] + F.log(mean / count), before["reached"], count
        )
        return F.when(before["reached"] > draw, before).otherwise(after)

    counts = F.sequence(F.lit(1), F.ceil(mean + 9 * F.sqrt(mean) + 12))
    return F.aggregate(counts, state(-mean, F.lit(0.0), F.lit(0)), advance)["count"]


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    named = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    table = F.map_from_arrays(
        F.lit(list(named)).cast("array<string>"),
        F.lit(list(named.values())).cast("array<double>"),
    )
    of_named = F.coalesce(F.try_element_at(table, "source"), F.lit(0.0))
    return F.when(F.col("source").isNull(), float(weights.get(None, 0))).otherwise(
        of_named
    )


def _explode_range(start: Column, stop: Column, step: int = 1) -> Column:
    """One row for each number of ``range(start, stop, step)``."""
    return F.explode(F.when(stop > start, F.sequence(start, stop - 1, F.lit(step))))
