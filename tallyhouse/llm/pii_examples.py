"""Generate synthetic sentences with labeled PII for training when no annotated text is available."""

import json
import string
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    from_json,
    inline,
    length,
    lit,
    map_from_arrays,
    pmod,
    replace,
    split,
    struct,
    substring,
    transform,
    when,
)

from tallyhouse.llm.pii_candidates import (
    CANDIDATE_GENERATORS,
    NON_PII_CUES,
    UNITS,
    extract_digits,
    passes_luhn,
)

# Template placeholders and the character sets they sample from. "=" marks a Luhn check digit.
_PLACEHOLDERS = {
    "#": string.digits,
    "%": "123456789",
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "~": "0123456789abcdef",
}
# Values that are PII by default, unless a context word indicates otherwise.
_UNAMBIGUOUS_TEMPLATES = {
    "mailbox": (
        "????? [at] ?????? [dot] com",
        "???.?????(at)?????.org",
        "???? at ???? dot net",
        "??????## @ ?????.de",
    ),
    "telephone": ("(%##) ###-####", "%##-###-####", "%##.###.####", "0% ## ## ## ##"),
    "account": (
        "^^## #### #### #### #### ##",
        "^^##^^^^##############",
        "4###.####.####.###=",
    ),
    "identity": ("%##-##-####",),
    "device": (
        "#~:~~:~~:~~:~~:~~",
        "2~~~:~~~:~~~~:~:~~~~:~~:~~~:~~~~",
        "fe80::~~~:~~~~:~~~~",
    ),
    "address": ("%## ^???? Street", "% ^??? ^????? Road", "%### ^?????? Ave"),
}
# Values that are PII only when preceded by a cue word.
_AMBIGUOUS_TEMPLATES = {
    "mailbox": ("????? at ???????.com",),
    "telephone": (
        "%##-####",
        "%#########",
        "0%# #######",
        "0%## ### ####",
        "%## ### ###",
    ),
    "account": ("%###############", "%### #### #### ####", "%#########", "%#######"),
    "identity": ("%########", "^########", "%#######^", "%## ## ####"),
    "birthday": ("19##-0%-1#", "1#.0%.19##", "%/2#/200#"),
    "address": ("%# ^????? ^????",),
}
# Values that are never PII.
_NEGATIVE_TEMPLATES = (
    "%.#.##",
    "1###-20##",
    "1#:3#:5#",
    "978-#-###-#####-#",
    "%# ###.##",
    "#.########",
    "%#####",
    "% % % % % % % %",
    "????? at ?????.^????",
)
_NEUTRAL_PREFIXES = ("", "and then ", "It was ", "see: ")
_SUFFIXES = ("", ".", ", and so on", " is all")


def generate_synthetic_examples(spark: SparkSession, variants: int = 6) -> DataFrame:
    """Generate ``variants`` rows of ``text`` and ground-truth ``spans`` per template and context."""
    cases_json = json.dumps(
        [dict(zip(("lead", "template", "tail", "kind"), c)) for c in _cases()]
    )
    schema = "array<struct<lead string, template string, tail string, kind string>>"
    cases = spark.range(variants, numPartitions=1).select(
        "id", inline(from_json(lit(cases_json), schema))
    )
    filled = cases.withColumn("draft", _fill_template()).withColumn(
        "value", _with_check_digit()
    )
    start = length("lead")
    span = struct(
        "kind", start.alias("start"), (start + length("template")).alias("end")
    )
    return filled.select(
        concat("lead", "value", "tail").alias("text"),
        F.filter(array(span), lambda s: s["kind"].isNotNull()).alias("spans"),
    )


def _cases() -> Iterator[tuple[str, str, str, str | None]]:
    """Yield each sentence's prefix, template, suffix and PII kind (None for negative examples)."""
    non_pii_prefixes = [f"{cue} " for cue in NON_PII_CUES]
    for is_unambiguous, templates_by_kind in (
        (True, _UNAMBIGUOUS_TEMPLATES),
        (False, _AMBIGUOUS_TEMPLATES),
        (False, {None: _NEGATIVE_TEMPLATES}),
    ):
        for kind, templates in templates_by_kind.items():
            cues = CANDIDATE_GENERATORS[kind].cues if kind else ()
            for i, template in enumerate(templates):
                yield from (
                    (f"my {cue}: ", template, _SUFFIXES[i % 4], kind) for cue in cues
                )
                for prefix in _NEUTRAL_PREFIXES:
                    yield from (
                        (prefix, template, suffix, kind if is_unambiguous else None)
                        for suffix in _SUFFIXES[::3]
                    )
                if template[0] in "%#0123456789":
                    yield from (
                        (prefix, template, "", None)
                        for prefix in non_pii_prefixes[i % 3 :: 3]
                    )
                    yield "about ", template, f" {UNITS[i % len(UNITS)]}", None


def _fill_template() -> Column:
    charsets = map_from_arrays(
        lit(list(_PLACEHOLDERS)), lit(list(_PLACEHOLDERS.values()))
    )

    def sample_character(character: Column, position: Column) -> Column:
        choices = coalesce(charsets[character], character)
        index = pmod(
            F.hash("id", "lead", "template", "tail", position), length(choices)
        )
        return substring(choices, index + 1, 1)

    return array_join(transform(split("template", ""), sample_character), "")


def _with_check_digit() -> Column:
    candidates = transform(
        lit(list(string.digits)), lambda d: replace("draft", lit("="), d)
    )
    valid = F.filter(candidates, lambda value: passes_luhn(extract_digits(value)))
    return when(col("draft").contains("="), valid[0]).otherwise(col("draft"))
