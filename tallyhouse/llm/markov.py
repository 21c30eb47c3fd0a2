"""Character-level Markov models that distinguish random strings, such as keys, from identifiers."""

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    get,
    initcap,
    left,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    right,
    sha2,
    size,
    split,
    substring,
    translate,
    unhex,
    upper,
    xxhash64,
)

from tallyhouse.llm.corpus import text_or_empty

# The four character classes used in keys and identifiers.
_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
_ALPHABET = "".join(_CHAR_CLASSES)
_BYTE_TO_CODE = bytes(max(_ALPHABET.find(chr(byte)), 0) for byte in range(256))
_CODE_TO_CLASS = np.repeat(
    np.arange(len(_CHAR_CLASSES)), [len(chars) for chars in _CHAR_CLASSES]
)
# Interpolation weight of the class-level model, regardless of how often a character was observed.
_BACKOFF = 0.15
_PRIOR_COUNT = 10

# Words commonly used in source code identifiers.
_PROGRAMMING_WORDS = """
    abstract access account adapter allow application array async attribute background base batch
    block buffer build bytes cache callback channel check child class client column command config
    connection content context controller copy count create current data debug default delete
    directory display document download element enable error event exception execute export factory
    field file filter format function get global group handler header helper http image import index
    input instance item java job json key layout length library limit list load local lock logger
    manager map max message method model module name network next node number object offset option
    output package page parse path payment pixel policy pool project property proxy query queue read
    request resource response result retry row schema script server service session set size source
    state static status stream string style system table task test text thread timeout type update
    url user util value version view width window work write zone
""".split()
_SYNTHETIC_ROWS = 2000
_EXCERPT_CHARS = 2000


@dataclass(frozen=True)
class RandomnessModel:
    """Log2 likelihood ratio of the random to the ordinary model for each character bigram."""

    log_ratios: np.ndarray

    def bits_per_character(self, token: str) -> float:
        """Return the mean log-likelihood ratio per transition; above 0, random is more likely."""
        codes = np.frombuffer(token.encode().translate(_BYTE_TO_CODE), np.uint8)
        return float(self.log_ratios[codes[:-1], codes[1:]].sum()) / max(
            len(codes) - 1, 1
        )


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Train both models on rows of ``token`` and ``is_random``; rows with a null are ignored.

    Bigrams are counted in Spark, so only two 66 x 66 tables are collected to the driver. A label
    with no samples gets a model based only on the character classes.
    """
    bigrams = regexp_extract_all("token", lit("(?=([A-Za-z0-9+/_-]{2}))"), 1)
    transitions = samples.select(
        col("is_random").cast("int"), explode(bigrams).alias("pair")
    ).dropna()
    counts = np.zeros((2, len(_ALPHABET), len(_ALPHABET)))
    for label, (first, second), count in (
        transitions.groupBy("is_random", "pair").count().collect()
    ):
        counts[label, _ALPHABET.index(first), _ALPHABET.index(second)] = count
    ordinary_probs, random_probs = map(_estimate_transition_probs, counts)
    return RandomnessModel(np.log2(random_probs / ordinary_probs))


def bootstrap_samples(docs: DataFrame, sample_rows: int = 2000) -> DataFrame:
    """Generate training samples (``token``, ``is_random``) for an unlabelled corpus.

    Ordinary tokens are identifiers in common naming styles, built from programming words and from
    excerpts of at most ``sample_rows`` documents. Random tokens are hashes in common key encodings.
    """
    texts = docs.select(text_or_empty().alias("text")).withColumn(
        "seed", xxhash64("text")
    )
    sampling_modulus = max(docs.count() // (2 * sample_rows), 1)
    sampled = texts.filter(col("seed") % sampling_modulus == 0)
    excerpts = sampled.select(
        "seed", substring("text", 1, _EXCERPT_CHARS).alias("text")
    ).distinct()
    words = regexp_extract_all(lower("text"), lit("[a-z]{3,}"), 0)
    corpus_vocab = (
        excerpts.orderBy("seed").limit(sample_rows).select("seed", words.alias("words"))
    )
    seeds = docs.sparkSession.range(_SYNTHETIC_ROWS, numPartitions=1).toDF("seed")
    programming_vocab = seeds.withColumn(
        "words", split(lit(" ".join(_PROGRAMMING_WORDS)), " ")
    )
    vocabularies = corpus_vocab.filter(size("words") > 0).union(programming_vocab)
    identifiers = vocabularies.select(
        explode(_generate_identifiers()).alias("token"), lit(False)
    )
    random_keys = seeds.select(
        explode(_generate_random_keys()).alias("token"), lit(True)
    )
    return identifiers.union(random_keys).toDF("token", "is_random")


def _generate_identifiers() -> Column:
    parts = [
        get("words", pmod(F.hash("seed", lit(n)), size("words"))) for n in range(4)
    ]
    capitalised = [initcap(part) for part in parts]
    digits = pmod(xxhash64("seed"), lit(10**12)).cast("string")
    return array(
        concat(*parts),
        concat_ws("_", *parts),
        concat_ws("-", *parts, right(digits, lit(4))),
        concat_ws("/", *parts[:2], left(digits, lit(4)), *parts[2:]),
        upper(concat_ws("_", *parts)),
        concat(parts[0], *capitalised[1:]),
        concat(*capitalised, right(digits, lit(1))),
        concat_ws("-", digits, right(digits, lit(2))),
    )


def _generate_random_keys() -> Column:
    hex_digest = sha2(col("seed").cast("string"), 256)
    base64 = F.base64(unhex(hex_digest))
    alphanumeric = translate(base64, "+/=", "")
    return array(
        hex_digest,
        upper(hex_digest),
        base64,
        translate(base64, "+/", "-_"),
        alphanumeric,
        upper(alphanumeric),
        lower(alphanumeric),
    )


def _estimate_transition_probs(counts: np.ndarray) -> np.ndarray:
    """Estimate character transition probabilities, with backoff to a class-level Markov chain."""
    membership = np.eye(len(_CHAR_CLASSES))[_CODE_TO_CLASS]
    class_transitions = membership.T @ counts @ membership + 1
    class_transitions /= class_transitions.sum(axis=1, keepdims=True)
    prior = membership @ class_transitions @ (membership / membership.sum(axis=0)).T
    smoothed = (counts + _PRIOR_COUNT * prior) / (
        counts.sum(axis=1, keepdims=True) + _PRIOR_COUNT
    )
    return (1 - _BACKOFF) * smoothed + _BACKOFF * prior
