"""Mix sources to target weights by upsampling or downsampling their documents."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm import corpus
from tallyhouse.llm.corpus import text_or_empty, word_count
from tallyhouse.llm.rows import look_up
from tallyhouse.operators.numbering import add_row_numbers
from tallyhouse.storage.scratch import materialize


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights and sampling settings for a data mixture.

    ``weights`` is either a mapping by source (unlisted sources get 0) or a sequence assigned
    round-robin to the sources in code point order, null last. The mixture is ``scale`` times the
    corpus size. Sampling rates are capped at ``max_rate``, and the excess is redistributed to the
    other sources. Each source tries ``n_seeds`` seeds and uses the one that best meets its target.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    scale: float = 1.5
    max_rate: float = 2.0
    seed: int = 0
    n_seeds: int = 16
    size_of: Callable[[Column], Column] = word_count


def plan_copies(docs: DataFrame, config: MixtureConfig = MixtureConfig()) -> DataFrame:
    """Compute each document's number of copies in the mixture, scanning the text only once.

    The columns are ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.
    Null is treated as its own source, and a null text has size 0. A source of size 0 has target 0
    and yields no copies. Rows with the same id, size and source get the same number of copies.
    """
    sizes = _compute_document_sizes(docs, config)
    with_rates, lookup_col = look_up(
        sizes, _source_key(), compute_source_rates(sizes, config), ["doc_id"]
    )
    source = col(lookup_col)
    return with_rates.select(
        *sizes.columns,
        source["source_size"].alias("source_size"),
        source["target"].alias("target"),
        _sample_copy_count(source["rate"], source["seed"], col("size")).alias("copies"),
    )


def mix_sources(docs: DataFrame, config: MixtureConfig = MixtureConfig()) -> DataFrame:
    """Return one row per document copy, as counted by ``plan_copies`` and numbered by ``copy``."""
    rates = compute_source_rates(_compute_document_sizes(docs, config), config)
    with_rates, lookup_col = look_up(docs, _source_key(), rates, ["doc_id"])
    copies = _sample_copy_count(
        col(lookup_col)["rate"], col(lookup_col)["seed"], _size(config)
    )
    copy_numbers = array_remove(sequence(lit(0), copies), 0)
    return with_rates.withColumn("copy", explode(copy_numbers)).drop(lookup_col)


def compute_source_rates(sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute ``source_size``, ``target``, sampling ``rate`` and ``seed`` per source ``key``."""
    sources = _with_source_weights(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")), config
    )
    size = col("source_size")
    max_size = config.max_rate * col("source_size").cast("double")
    target = least(
        max_size,
        col("weight") * _solve_size_per_weight(sources, max_size, config.scale),
    )
    rate = when(size > 0, least(target / size, lit(config.max_rate))).otherwise(0.0)
    targets = sources.select(
        _source_key(), size, target.alias("target"), rate.alias("rate")
    )
    with_rates, lookup_col = look_up(
        sizes, _source_key(), targets.select("key", "rate"), ["doc_id"]
    )
    seeds = [
        lit(config.seed * config.n_seeds + i).cast("long")
        for i in range(config.n_seeds)
    ]

    def evaluate_seed(seed: Column) -> Column:
        sampled_size = F.sum(
            col("size") * _sample_copy_count(col(lookup_col)["rate"], seed, col("size"))
        )
        return struct(sampled_size.alias("taken"), seed.alias("seed"))

    trials = with_rates.groupBy(_source_key()).agg(
        array(*map(evaluate_seed, seeds)).alias("trials")
    )
    size_errors = transform(
        "trials",
        lambda t: struct(F.abs(t["taken"] - col("target")), t["seed"].alias("seed")),
    )
    with_best_seed = targets.join(trials, "key").withColumn(
        "seed", array_min(size_errors)["seed"]
    )
    return materialize(with_best_seed.drop("trials"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document, along with its source's target."""
    plan = plan_copies(corpus.documents(spark, data_dir))
    sampled_size = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_size, "copies"
    )


def _source_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("key")


def _size(config: MixtureConfig) -> Column:
    return config.size_of(text_or_empty()).cast("long")


def _compute_document_sizes(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    source = col("source").cast("string")
    return materialize(docs.select("doc_id", source, _size(config).alias("size")))


def _sample_copy_count(rate: Column, seed: Column, size: Column) -> Column:
    """Round ``rate`` stochastically, using its fractional part as the probability of rounding up."""
    fallback_key = when(col("doc_id").isNull(), size)
    uniform_draw = (
        shiftrightunsigned(xxhash64(seed, "doc_id", fallback_key), 11) / 2.0**53
    )
    return floor(rate) + (uniform_draw < rate % 1).cast("long")


def _with_source_weights(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    if isinstance(config.weights, Mapping):
        weight_cases = [
            when(col("source").eqNullSafe(s), w) for s, w in config.weights.items()
        ]
        return materialize(
            sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
        )
    with_null_flag = materialize(sources).withColumn("unnamed", col("source").isNull())
    ranked = add_row_numbers(with_null_flag, ["unnamed", "source"], "rank", first=0)
    weights = lit([float(weight) for weight in config.weights])
    return ranked.withColumn(
        "weight", get(weights, (col("rank") % F.size(weights)).cast("int"))
    )


def _solve_size_per_weight(sources: DataFrame, max_size: Column, scale: float) -> float:
    """Return the target size per unit of weight after redistributing the excess of capped sources.

    Each iteration is a single aggregation, so this scales to one source per host in a web crawl.
    """
    size_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = max_size <= col("weight") * size_per_weight
        n_capped, remaining_size, uncapped_weight = sources.agg(
            count_if(is_capped),
            scale * F.sum("source_size") - zeroifnull(F.sum(when(is_capped, max_size))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return size_per_weight
        size_per_weight = remaining_size / uncapped_weight
        prev_n_capped = n_capped
