"""Shrink JSON to fit the limits of Spark's parser while preserving its top-level content.

The parser rejects over 1,000 levels of nesting, numbers of over 1,000 digits and very long keys.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    length,
    lit,
    map_from_arrays,
    regexp_extract_all,
    replace,
    sha2,
    struct,
    substring,
    when,
)

# Keys and numbers up to this length are always within the parser's limits.
_SAFE_LENGTH = 900

_TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"?|[\[\]{}:,]|[^ \t\n\r"\[\]{}:,]++'
_STRING_PATTERN = r'\A"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"\z'
_SCALAR_PATTERN = r"\A(?:true|false|null|-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)\z"

# JSON grammar as a pushdown automaton: top-of-stack state + token type -> replacement states.
# Token types: s is a string and v is any other scalar.
# States: T expects the top-level value and t has read it; likewise A and a in an array, and O and o
# in an object, where k has read a key and : expects its value.
_STATE_TRANSITIONS = {
    "[]": "",
    "a]": "",
    "a,": "A",
    "{}": "",
    "o}": "",
    "o,": "O",
    "{s": "k",
    "Os": "k",
    "k:": ":",
} | {
    state + token: next_state + pushed_state
    for state, next_state in ("Tt", "[a", "Aa", ":o")
    for token, pushed_state in (("s", ""), ("v", ""), ("[", "["), ("{", "{"))
}


def shrink_to_parser_limits(text: Column) -> Column:
    """Empty nested arrays and objects, and shorten long keys and numbers.

    Returns an empty string unless the entire text is exactly one strictly valid JSON value.
    """
    transitions = map_from_arrays(
        lit(list(_STATE_TRANSITIONS)), lit(list(_STATE_TRANSITIONS.values()))
    )

    def make_accumulator(stack: Column, output: Column) -> Column:
        return struct(stack.alias("states"), output.alias("kept"))

    def consume_token(acc: Column, token: Column) -> Column:
        stack = acc["states"]
        top_state = substring(acc["states"], -1, 1)
        token_type = when(token.isin(*"[]{}:,"), token).when(
            token.rlike(_STRING_PATTERN), "s"
        )
        next_states = transitions[
            concat(top_state, token_type.when(token.rlike(_SCALAR_PATTERN), "v"))
        ]
        depth = length(stack) - token.isin("]", "}").cast("int")
        output_token = when(
            depth <= 2, _shorten_token(token, top_state.isin("{", "O"))
        ).otherwise("")
        popped_stack = substring(stack, 1, length(stack) - 1)
        return make_accumulator(
            concat(popped_stack, next_states), concat(acc["kept"], output_token)
        )

    return aggregate(
        regexp_extract_all(text, lit(_TOKEN_PATTERN), 0),
        make_accumulator(lit("T"), lit("")),
        consume_token,
        lambda acc: when(acc["states"] == "t", acc["kept"]).otherwise(""),
    )


def _shorten_token(token: Column, is_key: Column) -> Column:
    number = replace(
        token.try_cast("double").cast("string"), lit("Infinity"), lit("1e999")
    )
    return (
        when(length(token) <= _SAFE_LENGTH, token)
        .when(is_key, concat(lit('"'), sha2(token, 256), lit('"')))
        .otherwise(coalesce(number, token))
    )
