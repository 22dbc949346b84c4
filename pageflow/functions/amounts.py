"""Order amounts: which texts are numbers, their exact values, report formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number: optional spaces, optional sign, digits with an optional point and
# fraction or a point and digits, an optional exponent, optional spaces.
# NaN, Infinity, hex, commas and empty text do not match.
NUMERIC_PATTERN = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"

# Sums keep this many decimal places, counted in whole units of the last one.
PLACES = 24
# Longest amount that is written out in full.
MAX_DIGITS = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_numeric(amount: Column | str) -> Column:
    """True when the text is a number by :data:`NUMERIC_PATTERN`; NULL stays NULL."""
    return _col(amount).rlike(NUMERIC_PATTERN)


def is_positive(amount: Column | str) -> Column:
    """True when the text is a number above zero, by its sign and digits, so that numbers
    too small for a double count too."""
    return is_numeric(amount) & _col(amount).rlike(r"^ *\+?[0-9.]*[1-9]")


def numeric_amount(amount: Column | str) -> Column:
    """The amount as a double, or NULL when the text is not numeric."""
    c = _col(amount)
    return F.when(is_numeric(c), F.trim(c).cast("double"))


def _one() -> Column:
    """One, in units of the last place that sums keep."""
    return F.lit("1" + "0" * PLACES).cast("decimal(25,0)")


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def exact_amount(amount: Column | str) -> Column:
    """The amount's exact digits, or NULL when not numeric: a struct of ``negative``,
    ``whole`` (digits without leading zeros) and ``fraction`` (without trailing zeros).

    Working on text keeps every digit whatever the size. An amount of more than
    :data:`MAX_DIGITS` digits before the point fails the job.
    """
    c = _col(amount)
    text = F.trim(c)
    decimals = F.regexp_extract(text, r"\.([0-9]*)", 1)
    exponent = F.coalesce(F.regexp_extract(text, r"[eE]([+-]?[0-9]+)$", 1).try_cast("double"),
                          F.lit(0.0))
    exponent = F.greatest(F.least(exponent, F.lit(2e9)), F.lit(-2e9)).cast("long")
    read = F.struct(
        text.startswith("-").alias("negative"),
        F.regexp_replace(F.concat(F.regexp_extract(text, "^[+-]?([0-9]*)", 1), decimals),
                         "^0+", "").alias("digits"),
        (F.length(decimals) - exponent).alias("scale"))

    def split(v: Column) -> Column:
        digits, scale, n = v["digits"], v["scale"], F.length(v["digits"])
        whole = (F.when(n == 0, "")
                 .when(scale < -MAX_DIGITS, F.raise_error(F.lit("amount too long to write out")))
                 .when(scale <= 0, F.concat(digits, F.repeat(F.lit("0"), (-scale).cast("int"))))
                 .when(n > scale, F.left(digits, (n - scale).cast("int"))).otherwise(""))
        # Zeros beyond the places that sums keep change neither a sum nor a rounding.
        zeros = F.least(scale - n, F.lit(PLACES + 1)).cast("int")
        fraction = (F.when((n == 0) | (scale <= 0), "")
                    .when(n >= scale, F.right(digits, scale.cast("int")))
                    .otherwise(F.concat(F.repeat(F.lit("0"), zeros), digits)))
        return F.struct(v["negative"].alias("negative"), whole.alias("whole"),
                        F.regexp_replace(fraction, "0+$", "").alias("fraction"))

    return F.when(is_numeric(c), _let(read, split))


def format_amount(value: Column | str) -> Column:
    """Report text for the digits of :func:`exact_amount`: whole values as an integer
    with no point, others with exactly two decimals rounded half away from zero; no
    grouping."""
    def cents(v: Column) -> Column:
        """All digits down to the cents, rounded, with at least one zero in front."""
        cut = F.rpad(v["fraction"], 3, "0")
        digits = F.concat(F.lit("0"), v["whole"], F.left(cut, F.lit(2)))
        kept = F.regexp_replace(digits, "9*$", "")  # adding one turns the nines into zeros
        more = F.concat(F.regexp_replace(kept, ".$", ""),
                        (F.right(kept, F.lit(1)).cast("int") + 1).cast("string"),
                        F.repeat(F.lit("0"), F.length(digits) - F.length(kept)))
        return F.when(F.right(cut, F.lit(1)) >= "5", more).otherwise(digits)

    def render(v: Column) -> Column:
        plain = F.when(v["whole"] == "", "0").otherwise(v["whole"])
        rounded = F.regexp_replace(F.regexp_replace(cents(v), "^0+(?=[0-9]{3})", ""),
                                   "([0-9]{2})$", ".$1")
        text = F.when(v["fraction"] == "", plain).otherwise(rounded)
        return F.concat(F.when(v["negative"] & text.rlike("[1-9]"), "-").otherwise(""), text)

    return _let(_col(value), render)


def amount_sums(amount: Column | str, counted: Column) -> list[Column]:
    """Aggregates over the ``counted`` amounts, for :func:`whole_and_part`.

    A text of at most 12 characters without an exponent fits a decimal exactly and is
    summed as one, which is fast. All others are summed digit by digit: their whole
    parts and their fractions in units of 10^-24. Sums from 1e38 on fail the job.
    """
    text = F.trim(_col(amount))
    short = (F.length(text) <= 12) & ~F.contains(F.lower(text), F.lit("e"))
    numeric = counted & is_numeric(amount)

    def signed(v: Column, digits: Column) -> Column:
        number = F.concat(F.when(v["negative"], "-").otherwise(""), F.lit("0"), digits)
        return number.cast("decimal(38,0)")

    def units(v: Column) -> Column:
        return F.rpad(F.left(v["fraction"], F.lit(PLACES)), PLACES, "0")

    def total(value: Column, scale: int, name: str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast(f"decimal(38,{scale})").alias(name)

    exact = exact_amount(amount)
    whole = _let(exact, lambda v: signed(v, v["whole"]))
    part = _let(exact, lambda v: signed(v, units(v)))
    return [total(F.when(numeric & short, text.cast("decimal(28,12)")), 12, "short_sum"),
            total(F.when(numeric & ~short, whole), 0, "whole_sum"),
            total(F.when(numeric & ~short, part), 0, "part_sum")]


def whole_and_part() -> tuple[Column, Column]:
    """The sums of :func:`amount_sums` as one whole number and units of 10^-24."""
    short = F.col("short_sum")
    rest = (short % 1).cast("decimal(13,12)")
    trillion = F.lit(10 ** 12).cast("decimal(13,0)")
    units = (rest * trillion).cast("decimal(13,0)") * trillion
    return ((F.col("whole_sum") + (short - rest).cast("decimal(38,0)")).cast("decimal(38,0)"),
            (F.col("part_sum") + units).cast("decimal(38,0)"))


def total_of(whole: Column, part: Column) -> Column:
    """The digits (as by :func:`exact_amount`) of ``whole`` + ``part`` * 10^-24."""
    def same_sign(v: Column) -> Column:
        w, p = v["w"], v["p"]
        step = F.when((w > 0) & (p < 0), 1).when((w < 0) & (p > 0), -1).otherwise(0)
        return F.struct((w - step).cast("decimal(38,0)").alias("w"),
                        (p + step * _one()).cast("decimal(38,0)").alias("p"))

    def digits(v: Column) -> Column:
        return F.struct(
            ((v["w"] < 0) | (v["p"] < 0)).alias("negative"),
            F.regexp_replace(F.abs(v["w"]).cast("string"), "^0$", "").alias("whole"),
            F.regexp_replace(F.lpad(F.abs(v["p"]).cast("string"), PLACES, "0"), "0+$", "")
            .alias("fraction"))

    rest = part % _one()
    carried = F.struct((whole + ((part - rest) / _one()).cast("decimal(38,0)"))
                       .cast("decimal(38,0)").alias("w"), rest.cast("decimal(38,0)").alias("p"))
    return _let(_let(carried, same_sign), digits)


def average_of(whole: Column, part: Column, count: Column) -> Column:
    """The digits of (``whole`` + ``part`` * 10^-24) / ``count`` for sums of at least 0
    and averages below 1e32; 0 when ``count`` is 0."""
    n = F.greatest(count, F.lit(1)).cast("decimal(14,0)")
    left = (whole % n).cast("decimal(13,0)")
    units = (left * _one()).cast("decimal(38,0)") / n + part / n
    return total_of(((whole - left).cast("decimal(38,0)") / n).cast("decimal(38,0)"),
                    units.cast("decimal(38,0)"))


def digits_text(value: Column) -> Column:
    """Plain number text of the digits of :func:`exact_amount`, for casts."""
    return F.concat(F.when(value["negative"], "-").otherwise(""), F.lit("0"), value["whole"],
                    F.lit("."), value["fraction"], F.lit("0"))


def plain_decimal_text(value: Column | str) -> Column:
    """Plain decimal text without exponent, grouping or trailing fractional zeros,
    and without a point when whole (350.5, 350, -20)."""
    text = _col(value).cast("string")
    trimmed = F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1")
    return F.regexp_replace(trimmed, r"\.$", "")
