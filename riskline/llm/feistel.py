"""A keyed permutation of mixed-radix numbers, as a column expression.

Implements an alternating Feistel network with digit-wise addition, modelled on FFX (Bellare, Rogaway and Spies,
2010). Each round shifts every second digit, modulo its radix, by a value derived from the SHA-256 digest of the key,
a tweak, the round index and the remaining digits. The result is a bijection on digit sequences with the given
radices. This is not a certified cipher such as FF1.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from riskline.llm.expressions import let

ROUNDS = 10


def digit(value: Column, radix: Column | int) -> Column:
    """Build the struct for one digit of a mixed-radix number, where `0 <= value < radix`."""
    return struct(
        value.cast("long").alias("value"), lit(radix).cast("long").alias("radix")
    )


def permute(digits: Column, tweak: Column, key: str, inverse: bool = False) -> Column:
    """Apply the permutation for `key` and `tweak`, or its inverse, to an array of `digit`s and return the values."""
    if not key:
        raise ValueError("the key must not be empty")
    key_hash = lit(sha256(key.encode()).hexdigest())
    first_round, last_round, sign = (
        (ROUNDS - 1, 0, -1) if inverse else (0, ROUNDS - 1, 1)
    )

    def apply_round(state: Column, round_index: Column) -> Column:
        fixed_values = F.filter(state["value"], lambda _, i: (i + round_index) % 2 == 1)
        seed = concat_ws(
            "|",
            key_hash,
            round_index,
            to_json(state["radix"]),
            to_json(fixed_values),
            tweak,
            key_hash,
        )

        def shift_digit(digest: Column, current: Column, i: Column) -> Column:
            shift = when(
                (i + round_index) % 2 == 0, pmod(xxhash64(i, digest), current["radix"])
            ).otherwise(0)
            return digit(
                pmod(current["value"] + sign * shift, current["radix"]),
                current["radix"],
            )

        return let(
            sha2(seed, 256),
            lambda digest: transform(
                state, lambda current, i: shift_digit(digest, current, i)
            ),
        )

    initial_state = digits.cast("array<struct<value: long, radix: long>>")
    return aggregate(
        sequence(lit(first_round), lit(last_round)), initial_state, apply_round
    )["value"]
