"""Test PII detection and redaction, including on unseen sentences. All PII is synthetic."""

import pytest
from tallyhouse.llm.pii import personal_data_findings, redact_personal_data
from tallyhouse.llm.pii_examples import generate_synthetic_examples
from tallyhouse.llm.pii_model import calibrate, fit_span_model
from tallyhouse.session import create_small_dataframe
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    assert_jvm_only_plan,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import physical_plan, read_table, collect_rows


def extract_digits(match):
    return [int(character) for character in match[0] if character.isdigit()]


def is_card(match):
    luhn_terms = [
        sum(divmod(d * (1 + n % 2), 10))
        for n, d in enumerate(reversed(extract_digits(match)))
    ]
    return 14 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


BASELINE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}
EXPECTED_REDACTIONS = {
    "Ask jo.doe [at] example [dot] org today": "Ask [MAILBOX] today",
    "Reach the desk on (202) 555-0143.": "Reach the desk on [TELEPHONE].",
    "Please call me on 2025550143": "Please call me on [TELEPHONE]",
    "Pay into DE00 1234 5678 9012 3456 78 soon": "Pay into [ACCOUNT] soon",
    "The form says 987-65-4320": "The form says [IDENTITY]",
    "Seen from 00:1a:2b:3c:4d:5e twice": "Seen from [DEVICE] twice",
    "Kim was born on 12.03.1984 in town": "Kim was born on [BIRTHDAY] in town",
    "Go to 221 Maple Street now": "Go to [ADDRESS] now",
    "\U0001f600 +1 (202) 555-0143 or a@b.org": "\U0001f600 [PHONE] or [EMAIL]",
    "card 4111111111111111 from 10.0.0.1": "card [CARD] from [IP]",
}
NON_PII_TEXTS = [
    "Your order 2025550143 has left",
    "It rained on 12.03.1984 at 10:30:55",
    "version 3.11.20 came in 1999-2004",
    "the count was 3950404707173035 then",
    "look at example.com for more",
    "",
    None,
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_examples(spark))


def test_scan_runs_in_jvm_without_shuffle_and_ignores_clean_text(spark, medium_dir):
    report_df = personal_data_findings(spark, medium_dir)
    assert_jvm_only_plan(report_df)
    assert "Exchange" not in physical_plan(report_df)
    assert {row[-1] for row in collect_rows(report_df) if not any(row[1:5])} == {""}


def test_redacts_unseen_sentences_by_format_and_context(spark, model):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*EXPECTED_REDACTIONS, *NON_PII_TEXTS])
    )
    rows = assert_conflicting_columns_preserved(redact_personal_data(docs_df, model))
    assert [row["text"] for row in rows] == [
        *EXPECTED_REDACTIONS.values(),
        *NON_PII_TEXTS,
    ]


def test_thresholds_meet_target_precision_without_splitting_ties(spark):
    rows = [
        ("a", 1.0, 0.9),
        ("a", 1.0, 0.8),
        ("a", 0.0, 0.8),
        ("b", 0.0, 0.9),
        ("c", 1.0, 0.6),
    ]
    scored_df = create_small_dataframe(
        spark, rows, "kind string, label double, score double"
    )
    assert calibrate(scored_df, 0.9) == pytest.approx({"a": 0.85, "c": 0.5})


def test_untrained_model_redacts_only_baseline_patterns(spark):
    untrained = fit_span_model(generate_synthetic_examples(spark).limit(0))
    redacted_df = redact_personal_data(
        create_documents_df(spark, ["a@b.org (202) 555-0143"]), untrained
    )
    assert redacted_df.first().text == "[EMAIL] (202) 555-0143"
