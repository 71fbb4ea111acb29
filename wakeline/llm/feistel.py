"""A keyed permutation of bounded integer tuples, implemented as a Feistel network of built-in column expressions.

The construction is FE1 from Bellare, Ristenpart, Rogaway and Stegers (2009), with SHA-256 as the round function. It
permutes a domain of exactly ``left * right`` values, so the format is always preserved.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    call_function,
    concat_ws,
    conv,
    expr,
    lit,
    sha2,
    shiftright,
    struct,
    substring,
    transform,
)

from wakeline.llm.frames import let

NUM_ROUNDS = 10


def field(value: Column, low: Column | int, size: Column | int) -> Column:
    """Build a struct for one tuple component with the domain ``[low, low + size)``."""
    columns = {"value": value, "low": lit(low), "size": lit(size)}
    return struct(
        *[column.cast("bigint").alias(name) for name, column in columns.items()]
    )


def _quotient(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _domain_size(fields: Column, start: Column) -> Column:
    """Return the product of the field sizes from the one-based index ``start`` onwards."""
    return aggregate(
        F.slice(fields, start, F.size(fields)),
        expr("1L"),
        lambda acc, x: acc * x["size"],
    )


def _to_number(fields: Column) -> Column:
    return aggregate(
        fields, expr("0L"), lambda acc, x: acc * x["size"] + x["value"] - x["low"]
    )


def _from_number(number: Column, fields: Column) -> Column:
    return transform(
        fields,
        lambda x, i: _quotient(number, _domain_size(fields, i + 2)) % x["size"]
        + x["low"],
    )


def _encrypt(plaintext: Column, left: Column, right: Column, secret: Column) -> Column:
    def apply_round(value: Column, round_number: Column) -> Column:
        digest = sha2(
            concat_ws(":", secret, left, right, round_number, value % right), 256
        )
        round_hash = conv(substring(digest, 1, 15), 16, 10).cast("bigint")
        return left * (value % right) + (_quotient(value, right) + round_hash) % left

    return aggregate(lit(list(range(NUM_ROUNDS))), plaintext, apply_round)


def permute(fields: Column, key: str, tweak: Column) -> Column:
    """Return the encrypted values of an array of ``field`` structs. The combined domain size must be below 2^63.

    The mapping is bijective for a given key, tweak and list of ranges. A different tweak gives an unrelated mapping.
    """

    def encrypt_fields(parts: Column, sizes: Column) -> Column:
        secret = concat_ws(":", sha2(lit(key), 256), tweak)
        ciphertext = _encrypt(
            _to_number(parts), array_max(sizes), array_min(sizes), secret
        )
        return let(ciphertext, lambda number: _from_number(number, parts))

    def split_and_encrypt(parts: Column) -> Column:
        tail_size = _domain_size(parts, shiftright(F.size(parts), 1) + 1)
        return let(
            array(_quotient(_domain_size(parts, lit(1)), tail_size), tail_size),
            lambda sizes: encrypt_fields(parts, sizes),
        )

    return let(fields, split_and_encrypt)
