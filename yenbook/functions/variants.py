"""Parse JSON with duplicate object keys into variants, keeping the last value for each key.

Spark rejects duplicate keys unless a session-wide setting allows them. To avoid relying on that setting, each key
is made unique with a numeric prefix, which is removed after parsing.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a string (with its trailing colon if it is an object key) or a run of text outside strings.
_JSON_TOKEN = r'(?s)"(?:[^"\\]++|\\.)*+"?(?:\s*+:)?|[^"]++'
_DIGITS = 10
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_array_with_duplicate_keys(text: Column, depth: int) -> Column:
    """Parse a JSON array into a variant, returning null if the text is not a well-formed array.

    Each element's keys are restored in up to ``depth`` levels of directly nested objects. Other keys keep their prefix.
    """
    elements = F.try_variant_get(
        F.from_json(_number_keys(text), "variant", _STRICT_JSON_OPTIONS),
        "$",
        "array<variant>",
    )
    return F.to_variant_object(
        F.transform(elements, lambda element: _deduplicate_keys(element, depth))
    )


def _number_keys(text: Column) -> Column:
    def prefix_key(token: Column, index: Column) -> Column:
        prefix = F.lpad(index.cast("string"), _DIGITS, "0")
        return F.when(
            token.startswith('"') & token.endswith(":"), F.overlay(token, prefix, 2, 0)
        ).otherwise(token)

    return F.array_join(
        F.transform(F.regexp_extract_all(text, F.lit(_JSON_TOKEN), 0), prefix_key), ""
    )


def _deduplicate_keys(value: Column, depth: int) -> Column:
    """Strip an object's key prefixes and keep the last value for each key. Non-object values are unchanged."""
    if not depth:
        return value

    def rebuild_object(members: Column) -> Column:
        def build_sort_key(member: Column, index: Column) -> Column:
            name = F.substr(member["key"], F.lit(_DIGITS + 1))
            prefix = F.left(member["key"], F.lit(_DIGITS))
            return F.struct(
                name.alias("name"), prefix.alias("number"), index.alias("at")
            )

        def keep_last_occurrences(sorted_keys: Column) -> Column:
            return F.filter(
                sorted_keys,
                lambda key, index: ~key["name"].eqNullSafe(
                    F.get(sorted_keys, index + 1)["name"]
                ),
            )

        def build_map_entry(key: Column) -> Column:
            return F.struct(
                key["name"],
                _deduplicate_keys(F.get(members, key["at"])["value"], depth - 1),
            )

        unique_keys = _let(
            F.sort_array(F.transform(members, build_sort_key)), keep_last_occurrences
        )
        return F.to_variant_object(
            F.map_from_entries(F.transform(unique_keys, build_map_entry))
        )

    return F.coalesce(
        _let(
            F.map_entries(F.try_variant_get(value, "$", "map<string,variant>")),
            rebuild_object,
        ),
        value,
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once no matter how often it is referenced."""
    return F.get(F.transform(F.array(value), func), 0)
