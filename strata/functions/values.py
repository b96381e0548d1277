"""Column expressions that clean and type individual values.

Every function takes and returns a :class:`~pyspark.sql.Column`, so the
expressions stay inside Catalyst and whole-stage code generation: no Python
runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text a flag normaliser reads as true or false, after trimming and lower-casing.
TRUE_FLAG_TEXTS = ("true", "1", "yes", "y", "active")
FALSE_FLAG_TEXTS = ("false", "0", "no", "n", "inactive")

# Money is stored with two decimal places; sixteen integer digits fit in it.
MONEY_TYPE = "decimal(18,2)"

# ISO-8601 instants accepted from the landing feeds: date, 'T', time, an
# optional fraction and an optional 'Z' or +-HH:MM offset (UTC when absent).
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing spaces (U+0020 only; tabs survive)."""
    return F.trim(_col(c))


def is_blank(c: Column | str) -> Column:
    """True when the text is NULL or empty; never NULL itself."""
    c = _col(c)
    return c.isNull() | (F.length(c) == 0)


def title_case(c: Column | str) -> Column:
    """Trim, lower-case everything, then upper-case the first character and
    each one after a space ('uSB-c cable' gives 'Usb-c Cable')."""
    return F.initcap(trim_spaces(c))


def normalize_flag(c: Column | str) -> Column:
    """Read a yes/no flag given as any type: its text, trimmed and lower-cased,
    maps to true or false; anything else, and NULL, gives NULL."""
    text = F.lower(trim_spaces(_col(c).cast("string")))
    return (
        F.when(text.isin(*TRUE_FLAG_TEXTS), F.lit(True))
        .when(text.isin(*FALSE_FLAG_TEXTS), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )


def money(c: Column | str) -> Column:
    """A number as two-place money: its shortest decimal form rounded half up.

    Values with more than sixteen integer digits, NaN and infinities give NULL
    instead of failing the job.
    """
    return _col(c).try_cast(MONEY_TYPE)


def money_rounded(c: Column | str) -> Column:
    """``money`` passed through ``round(…, 2)``, which widens it to decimal(19,2)."""
    return F.round(money(c), 2)


def iso_instant(text: Column | str) -> Column:
    """Parse an ISO-8601 instant; other shapes and impossible dates give NULL.

    Text without a zone is read as UTC whatever the session time zone is.
    """
    t = _col(text)
    has_zone = t.endswith("Z") | F.substring(t, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_INSTANT_PATTERN), zoned.try_cast("timestamp"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, independent of the session zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def full_name(first: Column | str, last: Column | str) -> Column:
    """Join first and last name with one space, skipping NULLs only."""
    return F.concat_ws(" ", _col(first), _col(last))


def line_amount(quantity: Column | str, unit_price: Column | str) -> Column:
    """Quantity times unit price in its shortest decimal form, rounded half up once.

    NULL when either is missing, the quantity is not above zero, the price is
    negative, or the amount has more than sixteen integer digits.
    """
    q, price = _col(quantity), _col(unit_price)
    exact = q.cast("decimal(10,0)") * price.try_cast("decimal(27,10)")
    return F.when((q > 0) & (price >= 0), exact.try_cast(MONEY_TYPE))
