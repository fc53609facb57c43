"""Column expression helpers for row-level operations on arrays and digit strings."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` uses it, even inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of non-negative numbers in O(log n) passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(F.lit(2), level).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(numbers: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.size(numbers) + 1).cast("int"))
        return F.aggregate(levels, numbers, scan_step)

    return let(values, scan)


def extract_digits(value: Column) -> Column:
    """Remove all non-digit characters from a string."""
    return F.regexp_replace(value, "[^0-9]+", "")


def luhn_remainder(value: Column) -> Column:
    """Return the Luhn sum of a string's digits modulo 10, which is 0 for a valid card number."""
    digits = F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0))
    doubled = F.transform(
        digits,
        lambda digit, i: F.when(i % 2 == 0, digit).otherwise(
            F.translate(digit, "0123456789", "0246813579")
        ),
    )
    return F.aggregate(
        doubled, F.lit(0), lambda total, digit: (total + digit.cast("int")) % 10
    )


def iban_remainder(value: Column) -> Column:
    """Return the ISO 7064 mod-97 remainder of a string, which is 1 for a valid IBAN."""
    rotated = F.upper(F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4))))
    chars = F.regexp_extract_all(rotated, F.lit("[0-9A-Z]"), 0)
    numbers = F.transform(chars, lambda char: F.conv(char, 36, 10).cast("int"))
    return F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
    )
