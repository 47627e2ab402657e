"""Fixed-point arithmetic for summing decimal numbers without rounding error.

A double is interpreted as its decimal string representation, so ``0.1 + 0.2 - 0.3`` is 0. All
numbers in a computation are scaled to integers by the same power of ten and stored in the
narrowest type that can hold their sums. For each type, Spark's sort order matches numeric order.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from weftline.functions.numbers import integer_divide

_LIMB_DIGITS = 17
_LIMB = 10**_LIMB_DIGITS


def _parse_digits_and_exponent(col_name: str) -> tuple[Column, Column]:
    """Split a column of doubles or decimal strings into signed digits and a base-10 exponent."""
    text = f"string({col_name})"
    integer_part = f"split_part(split_part({text}, 'E', 1), '.', 1)"
    fraction = f"trim(TRAILING '0' FROM split_part(split_part({text}, 'E', 1), '.', 2))"
    exponent = f"int(coalesce(nullif(split_part({text}, 'E', 2), ''), '0'))"
    return F.expr(f"{integer_part} || {fraction}"), F.expr(
        f"{exponent} - length({fraction})"
    )


def digit_counts(col_name: str) -> dict[str, Column]:
    """Return aggregates for the maximum digit counts ``before`` and ``after`` the decimal point."""
    digits, exponent = _parse_digits_and_exponent(col_name)
    return {
        "before": F.greatest(F.max(F.length(digits) + exponent), F.lit(0)),
        "after": F.greatest(F.max(-exponent), F.lit(0)),
    }


@dataclass(frozen=True)
class FixedPoint:
    """Arithmetic on multiples of ``10 ** -scale``, stored as integers of Spark type ``kind``."""

    scale: int
    kind: str

    @staticmethod
    def fitting(before: int, after: int, n_terms: int) -> FixedPoint:
        """Choose a type that can sum up to ``n_terms`` numbers with the given ``digit_counts``."""
        n_digits = before + after + len(str(n_terms))
        if n_digits <= 38:
            return FixedPoint(after, "long" if n_digits <= 18 else "decimal(38,0)")
        return _LimbArithmetic(after, "array<long>", math.ceil(n_digits / _LIMB_DIGITS))

    def zero(self) -> Column:
        return F.lit(0).cast(self.kind)

    def of(self, col_name: str) -> Column:
        """Convert a column of finite doubles, or of strings from ``text``, to fixed point."""
        digits, exponent = _parse_digits_and_exponent(col_name)
        return self._from_digits(
            F.concat(digits, F.repeat(F.lit("0"), exponent + self.scale))
        )

    def add(self, left: Column, right: Column) -> Column:
        return left + right

    def text(self, value: Column) -> Column:
        """Serialize to a string that can be read back at the same or a larger scale."""
        return F.concat(self._to_digits(value), F.lit(f"E-{self.scale}"))

    def rounded(self, value: Column) -> Column:
        """Round to the nearest double."""
        return self.text(value).cast("double")

    def _from_digits(self, digits: Column) -> Column:
        return digits.cast(self.kind)

    def _to_digits(self, value: Column) -> Column:
        return value.cast("string")


@dataclass(frozen=True)
class _LimbArithmetic(FixedPoint):
    """Arbitrary-precision integers stored as ``length`` limbs. Only the first may be negative."""

    length: int

    def zero(self) -> Column:
        return F.array_repeat(F.lit(0).cast("long"), self.length)

    def add(self, left: Column, right: Column) -> Column:
        return self._carried(F.zip_with(left, right, lambda x, y: x + y))

    def _from_digits(self, digits: Column) -> Column:
        sign = F.when(digits.startswith("-"), -1).otherwise(1)
        padded = F.lpad(F.ltrim(digits, F.lit("-0")), self.length * _LIMB_DIGITS, "0")
        limbs = F.regexp_extract_all(padded, F.lit(f".{{{_LIMB_DIGITS}}}"), 0)
        return self._carried(F.transform(limbs, lambda limb: sign * limb.cast("long")))

    def _to_digits(self, value: Column) -> Column:
        is_negative = value[0] < 0
        limbs = F.transform(
            value, lambda limb: F.when(is_negative, -limb).otherwise(limb)
        )
        padded = F.transform(
            self._carried(limbs), lambda limb: F.lpad(limb, _LIMB_DIGITS, "0")
        )
        digits = F.regexp_replace(F.array_join(padded, ""), "^0+(?=.)", "")
        return F.concat(F.when(is_negative, "-").otherwise(""), digits)

    def _carried(self, limbs: Column) -> Column:
        def propagate_carry(acc: Column, limb: Column) -> Column:
            remainder = F.pmod(acc[0], F.lit(_LIMB))
            head = F.array(
                limb + integer_divide(acc[0] - remainder, F.lit(_LIMB)), remainder
            )
            return F.concat(head, F.slice(acc, 2, self.length))

        initial = F.array(F.lit(0)).cast(self.kind)
        return F.slice(
            F.aggregate(F.reverse(limbs), initial, propagate_carry), 1, self.length
        )
