"""Column expressions that generate candidate PII spans and extract their features.

Every pattern is possessive or bounded to prevent catastrophic backtracking and stack overflows.
"""

import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    coalesce,
    flatten,
    forall,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
)

from tallyhouse.llm.arrays import let, prefix_scan

# High-confidence patterns. A match counts as PII if it passes ``is_valid_base``.
BASE_PATTERNS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@dataclass(frozen=True)
class CandidateGenerator:
    """A high-recall ``pattern``, a regex for the typical format (``usually``) and preceding ``cues``."""

    pattern: str
    usually: str
    cues: tuple[str, ...]


CANDIDATE_GENERATORS = {
    "mailbox": CandidateGenerator(
        r"(?i)(?<![\w.+-])[\w.+-]{1,64}+(?: ?[\[(]at[\])] ?| at | @ )[a-z0-9-]{1,63}+"
        r"(?:(?: ?[\[(]dot[\])] ?| dot |\.)[a-z0-9-]{1,63}+){1,6}",
        r"(?i)(?:[\[(]at|@| dot ).*\b(?:com|org|net|edu|gov|io|de|fr|es|uk)$",
        ("email", "e-mail", "contact", "write to", "correo", "courriel"),
    ),
    "telephone": CandidateGenerator(
        r"[(+]?(?<![0-9])[0-9][0-9 ()./-]{5,20}[0-9](?![0-9])",
        r"^(?:\([0-9]{2,4}\) ?|(?:1-)?[0-9]{3}[.-])[0-9]{3,4}[ .-][0-9]{4}$"
        r"|^0[1-9](?: [0-9]{2}){4}$",
        ("phone", "tel", "call", "mobile", "fax", "telefon", "téléphone", "teléfono"),
    ),
    "account": CandidateGenerator(
        r"(?<![A-Za-z0-9])(?:[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?"
        r"|[0-9](?:[ .-]?[0-9]){7,22})(?![A-Za-z0-9])",
        r"^[A-Z]{2}[0-9]{2}[ A-Z0-9]{11,}$",
        ("card", "visa", "iban", "account", "konto", "compte", "tarjeta"),
    ),
    "identity": CandidateGenerator(
        r"(?<![A-Za-z0-9])[A-Z]{0,2}[0-9](?:[ -]?[0-9]){5,11}[A-Z]?(?![A-Za-z0-9])",
        r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$",
        ("ssn", "social security", "passport", "tax id", "dni", "ausweis"),
    ),
    "device": CandidateGenerator(
        r"(?<![\w:-])[0-9A-Fa-f]{1,4}(?:(?:::?|-)[0-9A-Fa-f]{1,4}){2,7}(?![\w:])",
        r"^\w\w(?:[:-]\w\w){5}$|^\w{4}(?::\w+){7}$|^\w{4}(?::\w+){0,5}::",
        ("ip", "ipv6", "mac", "client"),
    ),
    "birthday": CandidateGenerator(
        r"(?<![0-9.])[0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{2,4}(?![0-9])",
        r"^(?:19|20)[0-9]{2}\D|\D(?:19|20)[0-9]{2}$",
        ("born", "birth", "dob", "geboren", "naissance", "nacimiento"),
    ),
    "address": CandidateGenerator(
        r"(?<![\w.])[0-9]{1,5}(?: [A-Z][a-z]{1,20}){2,4}\b",
        r" (?:Street|St|Road|Rd|Avenue|Ave|Lane|Drive|Boulevard|Blvd|Court|Way|Place)$",
        ("address", "lives at", "ship to", "resides"),
    ),
}
# Context words before and after a number that indicate it is not PII.
NON_PII_CUES = (
    "order",
    "invoice",
    "version",
    "isbn",
    "tracking",
    "total",
    "page",
    "item",
    "updated",
)
UNITS = ("usd", "eur", "km", "kg", "bytes", "people", "views")

_CHARS_BEFORE, _CHARS_AFTER = 32, 12
_COUNTED_CHARACTERS = ("[0-9]", "[A-Z]", " ", r"\.", "-", "[:/]", r"[(\[@+]")


def find_matches(text: Column, patterns: Mapping[str, str]) -> Column:
    """Return each pattern's leftmost matches with kind, start, end, value and surrounding text.

    Spark doesn't return match offsets, so they are computed from cumulative match and gap lengths.
    """

    def search(has_digit: Column) -> Column:
        def match_pattern(kind: str, pattern: str) -> Column:
            def with_gaps(values: Column) -> Column:
                fields = values.alias("values"), split(text, pattern).alias("gaps")
                return when(size(values) > 0, struct(lit(kind).alias("kind"), *fields))

            # Most texts contain no digit or "@", so this precheck skips most patterns.
            may_match = {"email": text.contains("@"), "mailbox": lit(True)}.get(
                kind, has_digit
            )
            return when(
                may_match, let(regexp_extract_all(text, lit(pattern), 0), with_gaps)
            )

        found = array(*[match_pattern(*entry) for entry in patterns.items()])
        return F.filter(found, lambda matches: matches.isNotNull())

    return flatten(transform(let(text.rlike("[0-9]"), search), _located))


def is_valid_base(match: Column) -> Column:
    """Check whether a ``BASE_PATTERNS`` match passes the validation for its kind."""
    kind, value = match["kind"], match["value"]
    octets_in_range = forall(
        split(value, r"\."), lambda octet: octet.cast("double") <= 255
    )
    return let(
        extract_digits(value),
        lambda digits: when(kind == "ip", octets_in_range)
        .when(kind == "card", length(digits).between(14, 19) & passes_luhn(digits))
        .when(kind == "phone", length(digits).between(10, 15))
        .otherwise(True),
    )


def generate_candidates(text: Column) -> Column:
    """Return all ``CANDIDATE_GENERATORS`` matches, overlaps included, as kind, start, end and ``features``."""

    def with_features(match: Column) -> Column:
        span_fields = [match[name].alias(name) for name in ("kind", "start", "end")]
        return struct(*span_fields, _extract_features(match).alias("features"))

    return transform(
        find_matches(text, {k: g.pattern for k, g in CANDIDATE_GENERATORS.items()}),
        with_features,
    )


def extract_digits(value: Column) -> Column:
    """Remove all non-digit characters from the value."""
    return regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Check whether a string of digits ends in a valid Luhn check digit."""

    def compute_term(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return F.ascii(when(index % 2 == 1, doubled).otherwise(digit)) - ord("0")

    terms = transform(split(reverse(digits), ""), compute_term)
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0


def _located(found: Column) -> Column:
    values, gaps = found["values"], found["gaps"]
    offset_deltas = transform(values, lambda value, i: length(gaps[i]) + length(value))

    def with_offsets(ends: Column) -> Column:
        return transform(
            values,
            lambda value, i: struct(
                found["kind"].alias("kind"),
                (ends[i + 1] - length(value)).alias("start"),
                ends[i + 1].alias("end"),
                value.alias("value"),
                substring(gaps[i], -_CHARS_BEFORE, _CHARS_BEFORE).alias("before"),
                substring(gaps[i + 1], 1, _CHARS_AFTER).alias("after"),
            ),
        )

    return let(prefix_scan(offset_deltas, operator.add), with_offsets)


def _extract_features(match: Column) -> Column:
    value = match["value"]
    before = match["before"]
    after = match["after"]

    def check_by_kind(predicate: Callable[[CandidateGenerator], Column]) -> Column:
        return coalesce(
            *[
                when(match["kind"] == k, predicate(g))
                for k, g in CANDIDATE_GENERATORS.items()
            ]
        )

    def is_preceded_by(words: tuple[str, ...]) -> Column:
        return before.rlike(rf"(?iu)\b(?:{'|'.join(words)})\b[^0-9\n]{{0,16}}$")

    format_features = [
        array_position(lit(list(CANDIDATE_GENERATORS)), match["kind"]),
        check_by_kind(lambda generator: value.rlike(generator.usually)),
        let(
            extract_digits(value),
            lambda digits: (length(digits) >= 13) & passes_luhn(digits),
        ),
        length(value),
        *[
            length(regexp_replace(value, f"(?!{char_class}).", ""))
            for char_class in _COUNTED_CHARACTERS
        ],
    ]
    context_features = [
        check_by_kind(lambda generator: is_preceded_by(generator.cues)),
        is_preceded_by(NON_PII_CUES),
        before.rlike(r"[\w$€#/-]$"),
        after.rlike(rf"(?i)^(?:[\w%]|[./-][0-9]| (?:{'|'.join(UNITS)})\b)"),
    ]
    return array(
        *[feature.cast("double") for feature in (*format_features, *context_features)]
    )
