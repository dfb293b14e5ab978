"""A keyed permutation of mixed-radix numbers, implemented as a column expression.

A value is an array of fields, each a number with its own range. The even-indexed and odd-indexed fields form the
two halves of an alternating Feistel network: each round shifts one half, modulo its range sizes, by a keyed
SHA-256 of the other. Every round is invertible, so distinct inputs never collide, and every field stays within
its range. See Bellare, Ristenpart, Rogaway and Stegers, "Format-Preserving Encryption" (2009).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from yenbook.llm.columns import let

_PASSES = 12


def field(number: Column, low: Column | int, size: Column | int) -> Column:
    """Build a field whose ``number`` is permuted within the range ``[low, low + size)``."""
    parts = {"number": number, "low": F.lit(low), "size": F.lit(size)}
    return F.struct(*(part.cast("bigint").alias(name) for name, part in parts.items()))


def fixed_field(number: Column) -> Column:
    """Build a field that the permutation leaves unchanged."""
    return field(number, number, 1)


def permute_fields(fields: Column, key: Column, *, inverse: bool = False) -> Column:
    """Return the field values after applying the permutation defined by ``key`` and their ranges, or its inverse.

    ``fields`` is evaluated many times, so it should be a column reference or a lambda variable.
    """
    sizes = F.transform(fields, lambda x: x["size"])
    lower_bounds = F.transform(fields, lambda x: x["low"])
    rounds = (
        F.sequence(F.lit(_PASSES), F.lit(1))
        if inverse
        else F.sequence(F.lit(1), F.lit(_PASSES))
    )

    def apply_round(subkey: Column, digits: Column, round_number: Column) -> Column:
        unchanged_half = F.filter(
            digits, lambda _, index: index % 2 != round_number % 2
        )

        def shift_digit(seed: Column, digit: Column, index: Column) -> Column:
            shift = F.conv(F.substring(_digest(seed, index), 1, 15), 16, 10).cast(
                "bigint"
            )
            shifted = F.pmod(
                digit - shift if inverse else digit + shift,
                F.get(fields, index)["size"],
            )
            return F.when(index % 2 == round_number % 2, shifted).otherwise(digit)

        return let(
            _digest(subkey, round_number, F.to_json(unchanged_half)),
            lambda seed: F.transform(
                digits, lambda digit, index: shift_digit(seed, digit, index)
            ),
        )

    initial_digits = F.transform(fields, lambda x: x["number"] - x["low"])
    permuted_digits = let(
        _digest(key, F.to_json(lower_bounds), F.to_json(sizes)),
        lambda subkey: F.aggregate(
            rounds,
            initial_digits,
            lambda digits, round_number: apply_round(subkey, digits, round_number),
        ),
    )
    return F.zip_with(permuted_digits, lower_bounds, lambda digit, low: digit + low)


def _digest(*parts: Column) -> Column:
    return F.sha2(F.concat_ws(":", *parts), 256)
