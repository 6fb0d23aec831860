"""Scalar column expressions used across the jobs.

All are built-in Spark expressions, so they run inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
QUANTITY = "decimal(18,4)"
WIDE_MONEY = "decimal(38,2)"

# A plain decimal number: optional sign, digits with an optional fraction, or a
# bare fraction. No exponent, grouping separator or inner blanks.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# One token of a delimited code: a maximal run of characters other than the
# two delimiters used in code lists, underscore and vertical bar.
CODE_TOKEN = r"[^_|]+"


def zero_money() -> Column:
    """0.00 as decimal(18,2)."""
    return F.lit(Decimal("0.00")).cast(MONEY)


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_token(c: str | Column, n: int = 1) -> Column:
    """The n-th non-empty token of a code split on '_' or '|'; NULL if absent.

    Empty tokens are skipped, so 'A||B' has token 2 'B'.
    """
    tokens = F.regexp_extract_all(col_(c), F.lit(CODE_TOKEN), 0)
    return F.try_element_at(tokens, F.lit(n))


def week_ending(c: str | Column) -> Column:
    """The Sunday on or after a timestamp, keeping its time of day."""
    ts = col_(c)
    return F.timestamp_add("DAY", F.lit(6) - F.weekday(ts), ts)


def period_label(c: str | Column) -> Column:
    """Accounting period label of a date, e.g. 'MAR-25'."""
    return F.upper(F.date_format(col_(c), "MMM-yy"))


def report_date_label(c: str | Column) -> Column:
    """Report date label of a date, e.g. '06-MAR-2025'."""
    return F.upper(F.date_format(col_(c), "dd-MMM-yyyy"))


def number_text(c: str | Column) -> Column:
    """A decimal as shortest text: no trailing zeros, no leading zero before the point.

    500.00 -> '500', 0.50 -> '.5', -0.50 -> '-.5', -12.30 -> '-12.3'. NULL stays NULL.
    """
    s = col_(c).cast("string")
    s = F.regexp_replace(s, r"(\.[0-9]*?)0+$", "$1")
    s = F.regexp_replace(s, r"\.$", "")
    s = F.regexp_replace(s, r"^(-?)0\.", "$1.")
    return F.when(s == F.lit("-0"), F.lit("0")).otherwise(s)


def text_or_empty(c: str | Column) -> Column:
    """Text with NULL as the empty string, as text concatenation treats NULL."""
    return F.coalesce(col_(c).cast("string"), F.lit(""))


def blank_as_null(c: str | Column) -> Column:
    """Trimmed text, with empty or blank text as NULL."""
    t = F.trim(col_(c))
    return F.when(t == F.lit(""), F.lit(None).cast("string")).otherwise(t)


def is_plain_number(c: str | Column) -> Column:
    """True when the text, blanks trimmed, is a plain decimal number; NULL for NULL."""
    return F.trim(col_(c)).rlike(PLAIN_NUMBER)


def parse_amount(c: str | Column) -> Column:
    """Amount text as decimal(18,2): NULL reads as 0, malformed text as NULL.

    The text is read exactly and rounded once to cents, halves away from zero.
    """
    return F.round(exact_amount(c), 2).try_cast(MONEY)


def exact_amount(c: str | Column) -> Column:
    """Amount text with all its decimals, for sums that are rounded afterwards: NULL reads as 0, malformed text as NULL."""
    t = F.trim(col_(c))
    parsed = F.when(t.rlike(PLAIN_NUMBER), t.try_cast("decimal(28,10)"))
    fits = F.round(parsed, 2).try_cast(MONEY).isNotNull()
    return F.when(t.isNull(), F.lit(0).cast("decimal(28,10)")).when(fits, parsed)


def amount_malformed(c: str | Column) -> Column:
    """True when amount text is present but is not a plain decimal number, as empty text, or too large for money."""
    return exact_amount(c).isNull()


def normalise_code(c: str | Column, default: str = "X") -> Column:
    """Upper-cased code with NULL as ``default``, for case-free comparisons."""
    return F.upper(F.coalesce(col_(c), F.lit(default)))


def to_cents(c: str | Column) -> Column:
    """Money as a whole number of cents, decimal(38,0)."""
    return (col_(c).cast(WIDE_MONEY) * F.lit(100)).cast("decimal(38,0)")


def reserve_amount(cost_budget: str | Column, revenue_budget: str | Column,
                   revenue: str | Column, booked: str | Column) -> Column:
    """round(c / b * r - a, 2), computed exactly, halves away from zero.

    In cents C, B, R, A the reserve is (C*R - A*B) / B cents. With n = C*R - A*B
    and d = B the rounded quotient is (2|n| + |d|) div (2|d|), negated when n
    and d differ in sign. Integer arithmetic avoids the quotient truncation of
    decimal division. NULL when b is 0 or any input is NULL.
    """
    C, B, R, A = (to_cents(x) for x in (cost_budget, revenue_budget, revenue, booked))
    n = (C * R - A * B).cast("decimal(38,0)")
    d = B
    zero = F.lit(0).cast("decimal(38,0)")
    q = (F.abs(n) * 2 + F.abs(d)).cast("decimal(38,0)")
    den = F.nullif((F.abs(d) * 2).cast("decimal(38,0)"), zero)
    # Exact integer division: (q - q mod den) / den has no fractional part, so
    # the decimal quotient is exact and casting it back loses nothing.
    quotient = ((q - q % den) / den).cast("decimal(38,0)")
    negative = (F.signum(n) * F.signum(d)) < 0
    cents = F.when(negative, -quotient).otherwise(quotient)
    return (cents * F.lit(Decimal("0.01"))).cast(MONEY)


def provision_comment(cost_budget: str | Column, revenue_budget: str | Column,
                      revenue: str | Column, booked: str | Column, reserve: str | Column) -> Column:
    """Audit comment of a provision posting: '[((c/b)*r)-a] = x'."""
    parts = [F.lit("[(("), number_text(cost_budget), F.lit("/"), number_text(revenue_budget),
             F.lit(")*"), number_text(revenue), F.lit(")-"), number_text(booked),
             F.lit("] = "), number_text(reserve)]
    return F.concat(*[text_or_empty(p) if i % 2 else p for i, p in enumerate(parts)])


MONTHS = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")


def parse_date(c: str | Column) -> Column:
    """Day, month name and year text as a date: '06-MAR-25', ' 6-mar-2025 '.

    A two-digit year falls in this century (97 is 2097). Text of any other form
    and days that do not exist give NULL.
    """
    text = F.upper(F.trim(col_(c)))
    form = r"^([0-9]{1,2})-([A-Z]{3})-([0-9]{4}|[0-9]{2})$"
    day, name, year = (F.regexp_extract(text, form, i) for i in (1, 2, 3))
    month = F.array_position(F.array(*map(F.lit, MONTHS)), name).cast("string")
    full_year = F.when(F.length(year) == 2, F.concat(F.lit("20"), year)).otherwise(year)
    iso = F.concat_ws("-", full_year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(text.rlike(form), iso.try_cast("date"))


def parse_day_month_year(value) -> "dt.date | None":
    """A report date parameter as a date.

    Accepts a date or datetime, ISO text (2025-03-06), or day, month name and
    year text as the report's callers pass it (06-MAR-25, 6-Mar-2025), any
    case. A two-digit year falls in the current century (25 is 2025). None
    stays None, which selects no rows.
    """
    import datetime as dt
    import re

    if value is None or isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.datetime):
        return value.date()
    text = str(value).strip()
    iso = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})", text)
    if iso:
        return dt.date(int(iso[1]), int(iso[2]), int(iso[3]))
    named = re.fullmatch(r"(\d{1,2})-([A-Za-z]{3})-(\d{2}|\d{4})", text)
    if not named or named[2].upper() not in MONTHS:
        raise ValueError(f"not a day-month-year date: {value!r}")
    year = int(named[3])
    if len(named[3]) == 2:
        year += 2000
    return dt.date(year, MONTHS.index(named[2].upper()) + 1, int(named[1]))
