"""Test secret detection against a regex baseline and on unseen tokens. All keys are synthetic."""

import random
import string

import pytest

from tallyhouse.llm import corpus
from tallyhouse.llm.credentials import (
    RANDOM,
    fit_corpus_randomness_model,
    find_secrets,
    redact_secrets,
    secret_findings,
)
from tallyhouse.llm.markov import fit_randomness_model
from tallyhouse.session import create_small_dataframe
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    build_baseline_report,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import read_table

BASELINE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
IDENTIFIERS = (
    """internationalization getElementsByTagName AbstractSingletonProxyFactoryBean
    DEFAULT_KEEPALIVE_SECONDS docs/getting-started/installation Donaudampfschifffahrtsgesellschaft
    convert_utf8_to_base64 2023-07-01-quarterly-report 4000123412341234 XMLHttpRequestUpload
    ---------------------- counterrevolutionaries""".split()
)


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return fit_corpus_randomness_model(corpus.documents(spark, small_dir))


def test_detects_adjacent_and_overlapping_patterns(model):
    fragments = [
        "ToKen",
        "api_key",
        "APIKEY",
        "passwd",
        "ſecret",
        "AKIA",
        "Q7" * 8,
        "3fa9" * 3,
    ]
    fragments += [*" =:'\"._-é\U0001f600"]
    rng = random.Random(3)
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 14)))
        spans = [span for span in find_secrets(text, model, 0.9) if span[0] != RANDOM]
        actual = {f"{kind}:{start}:{end}" for kind, start, end, _ in spans}
        assert actual == build_baseline_report(None, text, BASELINE_PATTERNS)[1]


@pytest.mark.parametrize(
    "alphabet",
    [
        letters + string.digits
        for letters in (string.ascii_letters, string.ascii_lowercase)
    ]
    + ["0123456789ABCDEF"],
)
def test_detects_unseen_random_keys(model, alphabet):
    rng = random.Random(1)
    keys = ["".join(rng.choices(alphabet, k=32)) for _ in range(300)]
    assert sum(bool(find_secrets(key, model, 0.9)) for key in keys) >= 0.95 * len(keys)


def test_ignores_unseen_identifiers_and_words(model, medium_dir):
    assert [name for name in IDENTIFIERS if find_secrets(name, model, 0.9)] == []
    texts = [row["text"] for row in read_table(medium_dir, "documents")]
    assert not [
        text for text in texts if "=" not in text and find_secrets(text, model, 0.9)
    ]


def test_randomness_model_learns_from_labels(spark):
    rows = [("abababab", True), ("aabbaabb", False), (None, True), ("ab", None)] * 20
    trained = fit_randomness_model(
        create_small_dataframe(spark, rows, "token string, is_random boolean")
    )
    assert (
        trained.bits_per_character("ababab") > 0 > trained.bits_per_character("aaabbb")
    )


def test_redacts_only_secret_values(spark, model):
    expected = {
        f'\U0001f600 token = "{"3fa9" * 8}" é': '\U0001f600 token = "[REDACTED]" é',
        "q7Zx2LmP9vKc4RtY8wBn3HsD, password:letmein": "[REDACTED], password:[REDACTED]",
        "\ufeffsecret=abcdef " * 600: "\ufeffsecret=[REDACTED] " * 600,
        "nothing here": "nothing here",
        "": "",
        None: None,
    }
    redacted_df = redact_secrets(
        with_conflicting_columns(create_documents_df(spark, expected)), model
    )
    assert [
        row["text"] for row in assert_conflicting_columns_preserved(redacted_df)
    ] == [*expected.values()]
