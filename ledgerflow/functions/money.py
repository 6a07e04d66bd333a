"""Amounts: parsing from text and exact money arithmetic.

Summing doubles makes rounded totals depend on the order of addition (and so
on partitioning), and rounding each amount first adds up errors.  So an amount is
split into a whole number and a fraction, each is summed as a decimal, and the
total or mean is rounded once, half away from zero to cents, when it is read.
Fractions have twenty places, more than a double holds of any amount that matters.
Amounts of 1e28 or more are summed as doubles beside the others, so one absurd
amount neither fails a job nor disappears.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.text import WHITE_SPACE

# A decimal numeral, white space around it aside: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent.  nan, infinity,
# thousands separators, currency signs and decimal commas are not numerals.
DECIMAL_NUMERAL = (rf"^{WHITE_SPACE}*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
                   rf"{WHITE_SPACE}*\z")


def parse_amount(text: Column) -> Column:
    """Text to double: the trimmed text if it is a decimal numeral with a
    finite value, else NULL.  Never fails, whatever the ANSI setting."""
    # One match finds and trims the numeral; without one, the empty text gives NULL.
    value = F.regexp_extract(text, DECIMAL_NUMERAL, 1).try_cast("double")
    return F.when(F.abs(value) != F.lit(float("inf")), value)


#: Doubles from 1e15 on are read as whole numbers; their fractions are noise.
WHOLE_FROM, LARGE_FROM = 1e15, 1e28
PARTS = ["whole", "fraction", "large"]


def amount_parts(amount: Column) -> dict[str, Column]:
    """The amount as three numbers that can be summed, in any order, each NULL
    where it does not apply; to be read by :func:`money_sum` and :func:`money_mean`."""
    size = F.abs(amount)
    exact = F.when(size < F.lit(WHOLE_FROM), amount).cast("decimal(35,20)")
    return {"whole": F.coalesce(F.floor(exact).cast("decimal(28,0)"),
                                F.when(size < F.lit(LARGE_FROM), amount).cast("decimal(28,0)")),
            "fraction": (exact - F.floor(exact)).cast("decimal(20,20)"),
            "large": F.when(size >= F.lit(LARGE_FROM), amount)}


def total(amount: Column) -> Column:
    """Aggregate: the sum of amounts, to be read by :func:`money_sum` and
    :func:`money_mean`."""
    return F.struct(*[F.sum(part).alias(name) for name, part in amount_parts(amount).items()])


def merged(totals: Column) -> Column:
    """Aggregate: the total of several totals."""
    return F.struct(*[F.sum(totals[part]).alias(part) for part in PARTS])


def _magnitude(summed: Column) -> tuple[Column, Column, Column]:
    """Whether a total is negative, and its absolute value as a whole number and
    a fraction from 0 to 1."""
    fraction = F.coalesce(summed["fraction"], F.lit(0).cast("decimal(1,0)"))
    whole = summed["whole"] + F.floor(fraction)
    rest = fraction - F.floor(fraction)
    negative = whole < 0
    return negative, F.when(negative, -whole - 1).otherwise(whole), F.when(negative, 1 - rest).otherwise(rest)


def _signed(negative: Column, value: Column) -> Column:
    return F.when(negative, -value).otherwise(value).cast("double")


def money_sum(summed: Column) -> Column:
    """A total rounded to cents; NULL when there were no amounts."""
    negative, whole, rest = _magnitude(summed)
    exact = _signed(negative, whole + F.round(rest, 2))
    return F.when(summed["large"].isNull(), exact).otherwise(summed["large"] + F.coalesce(exact, F.lit(0.0)))


def money_mean(summed: Column, n: Column) -> Column:
    """The mean of ``n`` amounts from their total, rounded to cents; NULL when
    there are none."""
    negative, whole, rest = _magnitude(summed)
    rough = money_sum(summed) / n
    # floor(cents / n + 1/2) in whole numbers; beyond 1e15 a double has no cents.
    cents = F.call_function("div", 200 * whole + F.floor(200 * rest) + n, 2 * n)
    return F.when(n > 0, F.when(F.abs(rough) < F.lit(WHOLE_FROM), _signed(negative, cents) / F.lit(100.0))
                  .otherwise(rough))


def round_money(amount: Column) -> Column:
    """Round a double amount half away from zero to 2 decimals (on its
    shortest decimal form, as Spark's round does)."""
    return F.round(amount, 2)
