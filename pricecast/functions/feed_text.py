"""Parse the feed's text fields. Invalid values become null instead of raising an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Spark's trim strips only spaces by default.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?"
_OFFSET = r"Z|[+-]\d\d(?::?\d\d)?"
_DATE = rf"\A(?!0000)\d\d\d\d-\d\d-\d\d(?:[T ]{_TIME}(?:{_OFFSET})?)?\z"
_DECIMAL = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_PLAIN_INTEGER = r"\A *+[+-]?+\d++(?:\.0*+)?+ *+\z"


def normalize_symbol(raw: Column | str) -> Column:
    """Trim and uppercase a symbol, returning null if it is blank."""
    text = F.col(raw) if isinstance(raw, str) else raw
    # Trimming by a character set is slow, so skip it when both ends are visible ASCII characters.
    is_trimmed = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    trimmed = F.nullif(F.btrim(text, F.lit(WHITE_SPACE)), F.lit(""))
    return F.upper(F.when(is_trimmed, text).otherwise(trimmed))


def parse_trade_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, optionally followed by a time and a UTC offset.

    No time zone conversion is applied. A bar timestamped 23:30 in New York belongs to that
    trading day, even though it is already the next day in UTC.
    """
    return F.when(text.rlike(_DATE), F.substring(text, 1, 10).try_cast("date"))


def normalize_date_text(text: Column, date_format: str | None) -> Column:
    """Convert a date in the Spark pattern ``date_format`` to ISO text for :func:`parse_trade_date`.

    As with ISO dates, a time and offset may follow. Returns ``text`` as is if no format is given.
    """
    if date_format is None:
        return text
    date_text = F.regexp_replace(text, rf"[T ]{_TIME}(?:{_OFFSET})?\z", "")
    return F.coalesce(
        *(F.try_to_date(candidate, date_format) for candidate in (date_text, text))
    ).cast("string")


def parse_price(text: Column) -> Column:
    """Parse a decimal, with optional sign, exponent and surrounding spaces, as a finite double.

    A plain cast is too lenient: it also accepts ``NaN``, ``Infinity``, ``12f`` and hex floats.
    """
    number = F.when(text.rlike(_DECIMAL), text.try_cast("double"))
    return F.nullif(F.nullif(number, F.lit(math.inf)), F.lit(-math.inf))


def parse_volume(text: Column) -> Column:
    """Parse a decimal as a bigint, returning null if it is fractional or overflows 64 bits.

    ``200.0`` and ``1.5e6`` count as integers. The value is never converted via a double, which
    would lose precision above 2**53.
    """
    integer_part = F.substring_index(text, ".", 1).try_cast("bigint")
    return F.when(text.rlike(_PLAIN_INTEGER), integer_part).when(
        text.rlike(_DECIMAL), _parse_decimal_as_integer(text)
    )


def _parse_decimal_as_integer(text: Column) -> Column:
    """Cast decimal text to a bigint, returning null if any significant digit would be lost."""
    input_digits = _significant_digits(text)
    in_range = F.abs(text.try_cast("double")).between(1, 1e19)
    converted = F.when(in_range, text.try_cast("decimal(20,0)").try_cast("bigint"))
    is_exact = _significant_digits(converted.cast("string")) == input_digits
    return F.when(input_digits == "", 0).when(is_exact, converted)


def _significant_digits(text: Column) -> Column:
    return F.btrim(F.regexp_replace(text, r"[eE].*|\D", ""), F.lit("0"))
