"""Strict integer parsing and exact integer arithmetic, independent of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    format_string,
    lit,
    pmod,
    raise_error,
    when,
)


def _bounded_digits_regex(max_value: int) -> str:
    """Build a regex that matches digit strings whose value is at most ``max_value``."""
    digits = str(max_value)
    shorter_pattern = f"[0-9]{{1,{len(digits) - 1}}}"
    same_length_patterns = [
        f"{digits[:index]}[0-{int(digit) - 1}][0-9]{{{len(digits) - index - 1}}}"
        for index, digit in enumerate(digits)
        if digit != "0"
    ]
    return f"0*(?:{'|'.join([shorter_pattern, *same_length_patterns, digits])})"


# Optionally signed ASCII digits within BIGINT range. Encoding the range in the pattern lets a
# single match validate a whole line without casting each number.
BIGINT_PATTERN = f"(?:[+-]?{_bounded_digits_regex(2**63 - 1)}|-0*{2**63})"


def parse_strict_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits; return null otherwise, including for padded input."""
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("long"))


def parse_canonical_integer(text: Column) -> Column:
    """Parse a BIGINT in canonical form; return null for other forms such as ``07`` or ``+7``."""
    value = text.try_cast("long")
    return when(value.cast("string") == text, value)


def trunc_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity. The divisor must be positive."""
    return trunc_div(dividend - pmod(dividend, lit(divisor)), divisor)


def checked_bigint(value: Column) -> Column:
    """Cast an integral decimal to BIGINT, failing the job on overflow instead of wrapping."""
    overflow_error = raise_error(
        format_string("%s does not fit BIGINT", value.cast("string"))
    )
    return when(value.isNotNull(), coalesce(value.try_cast("long"), overflow_error))


def overflow_safe_sum(value: Column) -> Column:
    """Sum BIGINT values without intermediate overflow, regardless of row order."""
    return checked_bigint(F.sum(value.cast("decimal(19,0)")))


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over a group's rows that match ``condition``; return 0 if none match."""
    value = col(value) if isinstance(value, str) else value
    return F.sum(when(condition, value).otherwise(0))
