"""Exact summation of amounts, so that scores do not depend on the order in which rows are added.

Each amount is interpreted as the shortest decimal that round-trips to its double: 0.1 is exactly one tenth. Its value
in cents is split into seven-digit limbs, and each limb is summed as an integer. An initial scan finds which limbs
are in use, so typical monetary values need only two sums while the full range of doubles remains exact.
Supports up to 10 ** 11 rows per group.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from riskline.functions.rules import SPIKE_FACTOR

_LIMB_DIGITS = 7
_BASE = 10**_LIMB_DIGITS
_MANTISSA_DIGITS = 17
# Above this magnitude, lower limbs can no longer flip the sign of a partial sum.
_ROUNDING_THRESHOLD = 45 * 10**10
_POWERS_OF_TEN = (
    "array(" + ", ".join(f"{10**power}L" for power in range(_MANTISSA_DIGITS + 1)) + ")"
)

_IS_WHOLE_CENTS = "abs(amount) < 1e13 AND rint(amount * 100) / 100 = amount"
_IS_FINITE = "abs(amount) < double('Infinity')"
_IS_INFINITE = "abs(amount) = double('Infinity')"
_IS_IRREGULAR = f"{_IS_FINITE} AND NOT ({_IS_WHOLE_CENTS})"
_AMOUNT_STATS = {
    "rows": "count(1)",
    "huge": f"any(abs(amount) >= {_BASE**2 // 100} AND {_IS_WHOLE_CENTS})",
    "infinite": f"any({_IS_INFINITE})",
    "irregular": f"any({_IS_IRREGULAR})",
}
# Decompose a finite `amount` into integers `mantissa` and `exponent` so that it equals mantissa * 10 ** exponent cents.
# Whole-cent amounts of up to 15 digits take an equivalent fast path that skips string formatting.
_FORMATTED_CASE_TEMPLATE = """WHEN try_cast(format_string('%.{places}e', amount) AS double) = amount THEN named_struct(
    'mantissa', bigint(replace(substring_index(format_string('%.{places}e', amount), 'e', 1), '.')),
    'exponent', int(substring_index(format_string('%.{places}e', amount), 'e', -1)) + 2 - {places}
)"""
_DECIMAL_PARTS_SQL = f"""CASE
    WHEN {_IS_WHOLE_CENTS} THEN named_struct('mantissa', bigint(rint(amount * 100)), 'exponent', 0)
    WHEN ({_IS_FINITE}) IS NOT TRUE THEN NULL
    {" ".join(_FORMATTED_CASE_TEMPLATE.format(places=places) for places in range(14, _MANTISSA_DIGITS))}
END"""

# Maps a term's column name to the SQL expression for its value or its sum.
Term = Callable[[str], str]


@dataclass(frozen=True)
class ExactAmounts:
    """Amount profile of `count` rows: the required `limbs`, descending, and flags for infinite or irregular values.

    An amount is irregular if extracting its digits requires string formatting.
    """

    count: int
    limbs: tuple[int, ...]
    has_infinite: bool
    has_irregular: bool

    @staticmethod
    def observed(df: DataFrame, observation: Observation) -> DataFrame:
        """Attach `observation` to collect the statistics that `of` needs while `df` is being written."""
        return df.observe(
            observation,
            *[F.expr(agg_sql).alias(name) for name, agg_sql in _AMOUNT_STATS.items()],
        )

    @classmethod
    def of(cls, df: DataFrame, observation: Observation | None = None) -> ExactAmounts:
        """Profile the `amount` column. The data collected to the driver is bounded by the range of doubles.

        Given an `observation` populated via `observed`, `df` is scanned only if it contains irregular amounts.
        """
        stats = (
            [observation.get[name] for name in _AMOUNT_STATS]
            if observation
            else df.selectExpr(*_AMOUNT_STATS.values()).collect()[0]
        )
        count, has_huge, has_infinite, has_irregular = stats
        limbs = {0, 1, 2} if has_huge else {0, 1}
        if has_irregular:
            digits = "string(abs(decimal.mantissa))"
            lowest_position = f"decimal.exponent + length({digits}) - length(trim(TRAILING '0' FROM {digits}))"
            highest_position = f"decimal.exponent + length({digits}) - 1"
            decimals_df = df.filter(_IS_IRREGULAR).selectExpr(
                f"{_DECIMAL_PARTS_SQL} AS decimal"
            )
            limb_ranges_df = decimals_df.selectExpr(
                *[
                    f"floor(({position}) / {_LIMB_DIGITS})"
                    for position in (lowest_position, highest_position)
                ]
            )
            limbs.update(
                *(
                    range(low, high + 1)
                    for low, high in limb_ranges_df.distinct().collect()
                )
            )
        return cls(
            count,
            tuple(sorted(limbs, reverse=True)),
            bool(has_infinite),
            bool(has_irregular),
        )

    @property
    def terms(self) -> list[str]:
        """Names of the columns added by `with_terms`. Their sums are the only aggregates the other methods need."""
        return [
            *map(_limb_column_name, self.limbs),
            "_known",
            *["_infinite"] * self.has_infinite,
        ]

    def with_terms(self, df: DataFrame) -> DataFrame:
        """Add the `terms` columns for each row's amount. All are 0 if the amount is null or NaN."""
        if self.has_irregular:
            decimal_sql, value_exprs = _DECIMAL_PARTS_SQL, list(
                map(_limb_expr, self.limbs)
            )
        else:
            decimal_sql = f"IF({_IS_FINITE}, bigint(rint(amount * 100)), 0)"
            value_exprs = [
                f"_decimal div {_BASE**limb} % {_BASE}" for limb in self.limbs
            ]
        value_exprs += [
            "bigint(nanvl(amount, NULL) IS NOT NULL)",
            f"IF({_IS_INFINITE}, amount, 0)",
        ]
        term_exprs = [
            f"{expr} AS {name}" for expr, name in zip(value_exprs, self.terms)
        ]
        return df.selectExpr("*", f"{decimal_sql} AS _decimal").selectExpr(
            "* EXCEPT (_decimal)", *term_exprs
        )

    def is_spike(self, row_value: Term, group_sum: Term) -> str:
        """Build a SQL predicate: the group mean is positive and finite, and amount > `SPIKE_FACTOR` * mean."""
        excess_sign = self._sign(
            lambda term: f"{row_value(term)} * {group_sum('_known')} - {SPIKE_FACTOR} * {group_sum(term)}"
        )
        is_finite = f"{group_sum('_infinite')} = 0" if self.has_infinite else "true"
        return f"({is_finite} AND {self._sign(group_sum)} > 0 AND {excess_sign} > 0)"

    def features(self, group_sum: Term) -> dict[str, Column]:
        """Build the `avg_amount_30m` and `is_amount_spike` expressions. Requires the `terms` columns."""
        cent_exprs = [
            f"{group_sum(_limb_column_name(limb))} * double('1e{limb * _LIMB_DIGITS}')"
            for limb in self.limbs
            if limb <= 2
        ]
        addends = [
            f"{group_sum(_limb_column_name(limb))} * 1e{limb * _LIMB_DIGITS - 2}"
            for limb in self.limbs
            if limb > 2
        ]
        addends += [
            f"({' + '.join(cent_exprs)}) / 100",
            *[group_sum("_infinite")] * self.has_infinite,
        ]
        return {
            "avg_amount_30m": F.expr(
                f"try_divide({' + '.join(addends)}, {group_sum('_known')})"
            ),
            "is_amount_spike": F.expr(self.is_spike(lambda term: term, group_sum)),
        }

    def _sign(self, limb_value: Term) -> str:
        """Build SQL for an integer with the same sign as the multi-limb number, even if limbs exceed the base."""
        limb_exprs = []
        for limb, higher_limb in zip(self.limbs, [self.limbs[0] + 1, *self.limbs]):
            # Two zero limbs are enough to fix the sign of any nonzero partial sum.
            limb_exprs += [
                *["0L"] * min(higher_limb - limb - 1, 2),
                f"({limb_value(_limb_column_name(limb))})",
            ]
        carry_template = f"greatest(least({{}}, {_ROUNDING_THRESHOLD}L), -{_ROUNDING_THRESHOLD}L) * {_BASE} + {{}}"
        if len(limb_exprs) > 4:
            return f"aggregate(array({', '.join(limb_exprs)}), 0L, (so_far, limb) -> {carry_template.format('so_far', 'limb')})"
        return f"({reduce(carry_template.format, limb_exprs)})"


def _limb_column_name(limb: int) -> str:
    return f"_limb_{limb}".replace("-", "minus_")


def _limb_expr(limb: int) -> str:
    shift = f"(_decimal.exponent - {limb * _LIMB_DIGITS})"
    return f"""CASE
        WHEN {shift} BETWEEN 0 AND {_LIMB_DIGITS - 1}
            THEN _decimal.mantissa % get({_POWERS_OF_TEN}, {_LIMB_DIGITS} - {shift}) * get({_POWERS_OF_TEN}, {shift})
        WHEN {shift} BETWEEN -{_MANTISSA_DIGITS} AND -1 THEN _decimal.mantissa div get({_POWERS_OF_TEN}, -{shift}) % {_BASE}
        ELSE 0L
    END"""
