"""Strict JSON parsing on top of Spark's lenient `from_json`.

`from_json` ignores anything after the first value, returns the same text for the string "1" and the number 1,
and can't return values that are very deeply nested or overflow a double. These functions work around
those limitations.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from stillwell.functions.binding import bind_once

_UNLIMITED = str(2**31 - 1)
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
}
STRING_MARKER = " "
# `from_json` re-serializes nested values, and its writer is limited to roughly this nesting depth.
MAX_WRITE_DEPTH = 990

_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_LEAF_PATTERN = rf"{_STRING_PATTERN}|-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|true|false|null|\[\]|\{{\}}"
# The JSON grammar as shift-reduce rules, where k is an object key and v is a complete value.
_REDUCTIONS = {"[v,": "[", "{kv,": "{", "[v]": "v", "{kv}": "v"}


def parse_json_array(text: Column) -> Column:
    """Parse `text` into `array<string>`, or return null unless it is exactly one JSON array."""
    return _parse_with_sentinel(text, "array<string>", '["%d"]', 0)


def split_json_array_verbatim(text: Column) -> Column:
    """Split a whitespace-free JSON array into verbatim elements. Slower than `parse_json_array`, but has no limits."""

    def parse_tokens(tokens: Column) -> Column:
        def shift_reduce(state: Column, token: Column) -> Column:
            token_type = F.when(token.endswith('":'), "k").when(
                token.rlike(rf"\A(?:{_LEAF_PATTERN})\z"), "v"
            )
            stack = F.concat(
                state["stack"],
                token_type.when(token.isin(*"[]{},"), token).otherwise("?"),
            )
            for pattern, replacement in _REDUCTIONS.items():
                stack = F.replace(stack, F.lit(pattern), F.lit(replacement))
            ends = F.coalesce(
                F.when(state["stack"] == "[v", F.array_append(state.ends, state.place)),
                state.ends,
            )
            return F.struct(
                stack.alias("stack"),
                (state["place"] + 1).alias("place"),
                ends.alias("ends"),
            )

        def extract_elements(state: Column) -> Column:
            ends = state["ends"]
            elements = F.transform(
                F.slice(ends, 2, F.size(ends)),
                lambda end, i: F.array_join(
                    F.slice(tokens, ends[i] + 1, end - ends[i] - 1), ""
                ),
            )
            return F.when((state["stack"] == "v") & text.startswith("["), elements)

        return F.aggregate(
            tokens,
            F.expr("named_struct('stack', '', 'place', 1, 'ends', array(1))"),
            shift_reduce,
            extract_elements,
        )

    return bind_once(
        F.regexp_extract_all(
            text, F.lit(rf"(?s){_STRING_PATTERN}:|{_LEAF_PATTERN}|."), 0
        ),
        parse_tokens,
    )


def parse_json_object(text: Column, field_names: Iterable[str]) -> Column:
    """Parse the given fields into a struct of strings, or return null unless `text` is exactly one JSON object."""
    fields = ", ".join(f"`{name}`: string" for name in (*field_names, "seal"))
    return _parse_with_sentinel(text, f"struct<{fields}>", '{"seal":"%d"}', "seal")


def mark_strings(text: Column) -> Column:
    """Prefix every JSON string, including object keys, with `STRING_MARKER`, without affecting validity."""
    return F.replace(text, F.lit('"'), F.lit('"' + STRING_MARKER))


def quote_json_string(text: Column) -> Column:
    """Encode `text` as a JSON string literal."""
    array_json = F.to_json(F.array(text))
    return array_json.substr(F.lit(2), F.length(array_json) - 2)


def _parse_with_sentinel(
    text: Column, schema: str, sentinel_format: str, sentinel_key: int | str
) -> Column:
    """Parse `[text, sentinel]`. The sentinel, a hash of `text`, comes second only if `text` is a single value."""
    sentinel = F.xxhash64(text)
    wrapped_json = F.concat(
        F.lit("["), text, F.format_string(f",{sentinel_format}]", sentinel)
    )

    def unwrap_if_valid(values: Column) -> Column:
        second = F.get(values, 1)
        parsed_sentinel = (
            F.get(second, sentinel_key)
            if isinstance(sentinel_key, int)
            else second[sentinel_key]
        )
        return F.when(
            (F.size(values) == 2) & (parsed_sentinel == sentinel.cast("string")),
            F.get(values, 0),
        )

    return bind_once(
        F.from_json(wrapped_json, f"array<{schema}>", STRICT_JSON_OPTIONS),
        unwrap_if_valid,
    )
