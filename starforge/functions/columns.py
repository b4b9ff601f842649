"""Column expressions that turn CSV-style text into typed values.

Every function here returns a ``Column`` built from Spark's own functions, so
the work stays inside whole-stage code generation: no Python runs per row.
Bad input that a typed column cannot hold raises an error in the task instead
of silently becoming NULL, because a wrong number in a star schema is worse
than a failed load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text values that CSV exports use for "no value". A field equal to one of them
# (exactly, case-sensitive) is read as NULL. They are the pandas CSV reader's
# default missing-value markers.
MISSING_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Characters removed from both ends of a name by strip_whitespace: every
# character that Python's str.isspace() accepts, i.e. ASCII space, tab, the line
# breaks \n \v \f \r, the separators U+001C..U+001F, NEL U+0085, no-break space
# U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
UNICODE_WHITESPACE: str = (
    " \t\n\x0b\x0c\r"
    "\x1c\x1d\x1e\x1f"
    "\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A whole number as text, optionally written with a ".0" fraction as float
# exports do ("2", "2.0").
WHOLE_TEXT = r"^[0-9]+(\.0)?\z"
SIGNED_WHOLE_TEXT = r"^-?[0-9]+(\.0+)?\z"
# An ISO calendar date, optionally followed by a time of day with seconds, their fraction and an offset.
ISO_DATE_TEXT = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
                 r"([T ]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?\z")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c: str | Column) -> Column:
    """The text, or NULL when it equals one of ``MISSING_TOKENS``."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def is_missing_token(c: str | Column) -> Column:
    """True when the text is one of the missing-value tokens (NULL stays NULL)."""
    return _col(c).isin(*MISSING_TOKENS)


def strip_whitespace(c: str | Column) -> Column:
    """Remove leading and trailing Unicode whitespace; inner spacing is kept."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def _fail(what: str, t: Column) -> Column:
    return F.raise_error(F.concat(F.lit(f"invalid {what} text: "), t))


def goals_int(c: str | Column, what: str = "goals", *, cleaned: bool = False) -> Column:
    """Goals text to int.

    NULL or a missing token gives NULL, a whole number (also ``2.0``) gives the
    int, anything else fails the job, and so does a number beyond the int range
    (``try_cast`` gives NULL there, whatever the session's ANSI setting).
    ``cleaned`` says the missing tokens were already turned into NULL.
    """
    t = _col(c) if cleaned else null_if_missing(c)
    value = F.when(t.rlike(WHOLE_TEXT), F.regexp_replace(t, r"\.0$", "").try_cast(T.IntegerType()))
    return F.when(t.isNotNull(), F.coalesce(value, _fail(what, t).cast(T.IntegerType())))


def whole_number(c: str | Column, dtype: T.DataType, what: str = "value", *, cleaned: bool = False) -> Column:
    """Signed whole-number text to ``dtype`` (int or bigint), every digit kept.

    The text goes straight to the integer type, never through double, so ids
    above 2^53 survive. A ``.0`` fraction is accepted; any other text, or a
    number beyond the type's range, fails the job.
    """
    t = _col(c) if cleaned else null_if_missing(c)
    value = F.when(t.rlike(SIGNED_WHOLE_TEXT), F.regexp_replace(t, r"\.0+$", "").try_cast(dtype))
    return F.when(t.isNotNull(), F.coalesce(value, _fail(what, t).cast(dtype)))


def whole_from_double(c: str | Column, dtype: T.DataType, what: str = "value") -> Column:
    """A floating value to ``dtype``: NaN gives NULL, a fraction fails the job."""
    c = _col(c)
    return (
        F.when(c.isNull() | F.isnan(c), F.lit(None).cast(dtype))
        .when(c == F.floor(c), c.cast(T.LongType()).cast(dtype))
        .otherwise(F.raise_error(F.concat(F.lit(f"non-integer {what}: "), c.cast("string"))))
    )


def to_whole(df_type: T.DataType, c: str | Column, dtype: T.DataType, what: str = "value", *,
             cleaned: bool = False) -> Column:
    """Convert a column of any source type to a whole-number type, strictly."""
    if isinstance(df_type, T.StringType):
        return whole_number(c, dtype, what, cleaned=cleaned)
    if isinstance(df_type, (T.FloatType, T.DoubleType, T.DecimalType)):
        return whole_from_double(c, dtype, what)
    return _col(c).cast(dtype)


def goals_from(df_type: T.DataType, c: str | Column, what: str = "goals", *, cleaned: bool = False) -> Column:
    """Goals of any source type to int: text as in ``goals_int``, doubles strictly."""
    if isinstance(df_type, T.StringType):
        return goals_int(c, what, cleaned=cleaned)
    return to_whole(df_type, c, T.IntegerType(), what)


def iso_date(c: str | Column, what: str = "date", *, cleaned: bool = False) -> Column:
    """ISO date text to DATE, dropping a time of day; invalid text fails the job.

    A missing token is NULL. ``2020-02-30``, ``01/02/2020`` or ``2020-02-03 25:00``
    raise an error rather than becoming NULL or a guessed date.
    """
    t = _col(c) if cleaned else null_if_missing(c)
    value = F.when(t.rlike(ISO_DATE_TEXT), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))
    return F.when(t.isNotNull(), F.coalesce(value, _fail(what, t).cast(T.DateType())))


def date_from(df_type: T.DataType, c: str | Column, what: str = "date", *, cleaned: bool = False) -> Column:
    """A date column of any source type: text is parsed strictly, timestamps truncated."""
    if isinstance(df_type, T.StringType):
        return iso_date(c, what, cleaned=cleaned)
    return _col(c).cast(T.DateType())


def weekday_name(c: str | Column) -> Column:
    """Full English weekday name with a capital initial ('Monday'..'Sunday')."""
    return F.date_format(_col(c), "EEEE")


def id_text(c: str | Column) -> Column:
    """Decimal text of an integer id, every digit kept; NULL stays NULL."""
    return _col(c).cast(T.StringType())


def match_result(home: str | Column, away: str | Column) -> Column:
    """'Home Win', 'Away Win' or 'Draw'; a missing score on either side is a 'Draw'."""
    h, a = _col(home), _col(away)
    return F.when(h > a, F.lit("Home Win")).when(h < a, F.lit("Away Win")).otherwise(F.lit("Draw"))


def scored(home: str | Column, away: str | Column) -> Column:
    """True when both goal values are known."""
    return _col(home).isNotNull() & _col(away).isNotNull()
