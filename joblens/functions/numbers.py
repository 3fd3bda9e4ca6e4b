"""Strict number parsing and IEEE arithmetic as Spark column expressions.

Raw dumps spell numbers many ways (``3``, ``3.0``, `` 96``, ``1.2e3``, ``nan``,
``inf``, ``n/a``). A value parses only when its whole text, without surrounding
spaces, is a plain decimal (optional sign, fraction and exponent) or a signed
``inf``/``infinity``/``nan`` in any case. Spark's own cast is more lenient
(it trims spaces and accepts ``1d`` or ``0x1p3``), so every cast is guarded by an
anchored pattern. Everything here stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal: optional sign, digits with optional fraction (or a bare
# fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A plain decimal, or a signed inf/infinity/nan in any case.
NUMBER_PATTERN = (
    r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    r"|[iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])\z"
)

_TWO_63 = 9223372036854775808.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(c: Column | str) -> Column:
    """True when the text parses as a number; false for null and anything else."""
    return F.coalesce(_col(c).rlike(NUMBER_PATTERN), F.lit(False))


def parse_double(c: Column | str) -> Column:
    """Nearest double of a strictly parsed number; null when it does not parse.

    One anchored pattern decides; Spark's cast then reads every accepted
    spelling (including the infinity and NaN words) except ``-nan``, which is
    the only accepted text it leaves null, so null after a match means NaN.
    """
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), F.coalesce(c.try_cast("double"), F.lit(float("nan"))))


def parse_long(c: Column | str) -> Column:
    """Integer of a strictly parsed number truncated toward zero.

    Null when the text does not parse, is infinite or NaN, or its truncation
    does not fit 64 signed bits. The digits before the point are cast directly.
    With an exponent, a short text is exact as a decimal of 18 places; in a longer
    one the point is moved within the text, so that no digit is rounded.
    """
    c = _col(c)
    whole = F.substring_index(c, ".", 1)
    whole = F.when((whole == "") | (whole == "+") | (whole == "-"), F.lit("0")).otherwise(whole)
    has_exponent = (F.instr(c, "e") > 0) | (F.instr(c, "E") > 0)
    return F.when(
        c.rlike(DECIMAL_PATTERN),
        F.when(~has_exponent, whole.try_cast("bigint"))
        .otherwise(F.coalesce(F.when(F.length(c) <= 18, c.try_cast("decimal(38,18)").try_cast("bigint")),
                              _shifted(c).try_cast("bigint"))),
    )


def _shifted(c: Column) -> Column:
    """The whole part of a decimal with an exponent, as text.

    Digits are cut or filled with zeros to the place of the moved point. Twenty
    more than the text is long are too many for 64 bits unless all are zeros.
    """
    digits = F.regexp_replace(c, r"^[+-]|\.|[eE].*$", "")
    before = F.length(F.regexp_replace(c, "^[+-]|[.eE].*$", ""))
    exponent = F.substring_index(F.lower(c), "e", -1).try_cast("double")
    places = F.greatest(F.least(before + exponent, F.length(c) + 20), F.lit(0)).cast("int")
    return F.concat(F.when(c.startswith("-"), "-0").otherwise("0"), F.rpad(digits, places, "0"))


def ieee_divide(a: Column | str, b: Column | str) -> Column:
    """``a / b`` with IEEE semantics: x/0 is a signed infinity, 0/0 is NaN.

    Spark's division raises (ANSI) or returns null on a zero divisor; the
    published features keep the infinities and NaNs, so a zero divisor is
    replaced by multiplication with ``pow(b, -1)``, which is +-inf by the sign
    of the zero.
    """
    a, b = _col(a), _col(b)
    return F.when(b == 0, a * F.pow(b.cast("double"), F.lit(-1.0))).otherwise(a / b)


def truncate_to_long(x: Column | str) -> Column:
    """Truncate a double toward zero; null when not finite or out of 64-bit range."""
    x = _col(x)
    return F.when(
        ~F.isnan(x) & (x >= -_TWO_63) & (x < _TWO_63), x.cast("bigint")
    )
