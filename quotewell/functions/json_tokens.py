"""Token-based fallback parser for the rare JSON objects that Spark's parser mishandles.

Spark's parser rejects deep nesting and very long keys and numbers, accepts `+INF`, and renders numbers that
overflow a double as `Infinity`. This parser has no limits and preserves each value's raw text, but is slow.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotewell.functions.arrays import bind_once

NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_TOKEN = rf"{_STRING}|{NUMBER}|true|false|null|NaN|-?Infinity|[^ \t\n\r]"

# JSON parse table. Each key is the symbol on top of the stack plus the next token's type; the value
# replaces that symbol. V is a value, K an object key, O and A the contents of an object and an array,
# and M and E what follows an object member and an array element.
_GRAMMAR = {
    **{"Vstring": "", "Vscalar": "", "V{": "O", "V[": "A"},
    **{"O}": "", "Ostring": ":VM", "::": "", "M,": "K", "M}": "", "Kstring": ":VM"},
    **{
        "A]": "",
        "Astring": "E",
        "Ascalar": "E",
        "A{": "OE",
        "A[": "AE",
        "E,": "VE",
        "E]": "",
    },
}
_AFTER_TOP_LEVEL_KEY = b":VM"


def parse_object_entries(text: Column, whole_text: bool) -> Column:
    """Return the `key` and raw JSON `value` of each member of the leading object in `text`; null if there is none."""

    def parse_entries(tokens: Column) -> Column:
        return bind_once(
            _parse_tokens(tokens),
            lambda state: F.when(
                is_object(tokens, state), _extract_members(tokens, state)
            ),
        )

    def is_object(tokens: Column, state: Column) -> Column:
        is_closed = F.length(state["expected"]) == 0
        return (
            is_closed & (state["n_read"] == F.size(tokens)) if whole_text else is_closed
        )

    may_be_object = text.rlike(r"\A[ \t\n\r]*+\{") & text.contains("}")
    return F.when(
        may_be_object,
        bind_once(F.regexp_extract_all(text, F.lit(_TOKEN), 0), parse_entries),
    )


def _parse_tokens(tokens: Column) -> Column:
    """Run the parser over `tokens` and return its final state.

    `expected` is the stack after `n_read` tokens, or null after a syntax error. `names` holds the
    positions of the top-level keys.
    """
    grammar = F.expr(
        "map("
        + ", ".join(f"'{key}', binary('{value}')" for key, value in _GRAMMAR.items())
        + ")"
    )

    def consume_token(state: Column, token: Column) -> Column:
        token_type = (
            F.when(token.rlike(r'(?s)\A".'), "string")
            .when(token.rlike(r"\A(..|[0-9])"), "scalar")
            .otherwise(token)
        )
        rule_key = F.concat(
            F.substring(state["expected"], 1, 1).cast("string"), token_type
        )
        n_read = state["n_read"] + 1
        key_positions = state["names"]

        def build_next_state(stack: Column) -> Column:
            next_positions = F.when(
                stack == _AFTER_TOP_LEVEL_KEY, F.array_append(key_positions, n_read)
            ).otherwise(key_positions)
            return F.struct(
                stack.alias("expected"),
                n_read.alias("n_read"),
                next_positions.alias("names"),
            )

        next_stack = F.concat(grammar[rule_key], F.substr(state["expected"], F.lit(2)))
        return F.when(
            F.length(state["expected"]) > 0, bind_once(next_stack, build_next_state)
        ).otherwise(state)

    initial_state = F.expr(
        "cast(struct(binary('V'), 0, array()) AS struct<expected: binary, n_read: int, names: array<int>>)"
    )
    return F.aggregate(tokens, initial_state, consume_token)


def _extract_members(tokens: Column, state: Column) -> Column:
    def extract_member(key_pos: Column, index: Column) -> Column:
        end = F.coalesce(F.get(state["names"], index + 1) - 1, state["n_read"])
        key = F.from_json(
            F.concat(F.lit("["), F.element_at(tokens, key_pos), F.lit("]")),
            "array<string>",
        )[0]
        return F.struct(
            key.alias("key"),
            F.array_join(F.slice(tokens, key_pos + 2, end - key_pos - 2), "").alias(
                "value"
            ),
        )

    return F.transform(state["names"], extract_member)
