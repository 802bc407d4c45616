"""Strict text-to-value conversions.

Landed data keeps its text; these expressions decide what counts as a number
or a date.  Spark's own casts accept ``NaN``, ``Infinity`` and ``1d``; the
series must never carry those forward, so numbers are matched against a
numeral pattern first.  Dates either parse exactly or stop the job: a value
that is neither blank nor a real date means the file is not what we expect.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with an optional fraction, optional exponent.
NUMERAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Optional sign, digits with an optional fraction; no exponent.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
US_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space as a regular expression's \s: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line ends)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def is_blank(c) -> Column:
    """NULL, empty, or only white space."""
    c = _col(c)
    return c.isNull() | (strip_ws(c) == "")


def _finite(x: Column) -> Column:
    return F.when(F.abs(x) < F.lit(float("inf")), x)


def parse_numeral(c) -> Column:
    """Trimmed text read as a decimal or exponent numeral, else NULL.

    ``' 1.5 '`` gives 1.5 and ``'1e3'`` gives 1000; ``'.'``, ``''``,
    ``'NaN'``, ``'Infinity'``, ``'1,000'`` and ``'1d'`` give NULL, and so
    does a numeral too large for a double.
    """
    s = strip_ws(c)
    return _finite(F.when(s.rlike(NUMERAL), s.try_cast("double")))


def parse_plain_decimal(c) -> Column:
    """Space-trimmed text read as a signed decimal without exponent, else NULL."""
    s = F.trim(_col(c))
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast("double"))


def is_iso_date_text(c) -> Column:
    """True when the text is exactly a real calendar date written yyyy-MM-dd."""
    c = _col(c)
    return F.coalesce(
        c.rlike(ISO_DATE) & F.try_to_date(c, "yyyy-MM-dd").isNotNull(), F.lit(False)
    )


def parse_iso_date(c, what: str = "date", trim: bool = False) -> Column:
    """Text ``yyyy-MM-dd`` to DATE; NULL or empty gives NULL, anything else fails.

    With ``trim`` the value is first stripped of spaces, and blank text is
    treated as empty.  The text is parsed once; the error branch runs only
    for values that did not parse.
    """
    c = _col(c)
    s = F.trim(c) if trim else c
    parsed = F.when(s.rlike(ISO_DATE), F.try_to_date(s, "yyyy-MM-dd"))
    fail = F.raise_error(F.concat(F.lit(f"malformed {what}: '"), c, F.lit("'"))).cast("date")
    return F.when(c.isNull() | (s == ""), F.lit(None).cast("date")).otherwise(F.coalesce(parsed, fail))


def parse_series_date(series_id, c) -> Column:
    """Date text of a static series file: gold as MM/dd/yyyy, others yyyy-MM-dd.

    Blank dates give NULL (the caller drops them); a non-blank date that does
    not parse in its series' format fails the job.  A row with no series id
    has no declared format, so either format is accepted for it.
    """
    sid = _col(series_id)
    s = F.trim(_col(c))
    us = F.when(s.rlike(US_DATE), F.try_to_date(s, "MM/dd/yyyy"))
    iso = F.when(s.rlike(ISO_DATE), F.try_to_date(s, "yyyy-MM-dd"))
    parsed = F.when(sid.isNull(), F.coalesce(iso, us)).when(sid == "gold", us).otherwise(iso)
    return (
        F.when(is_blank(c), F.lit(None).cast("date"))
        .when(parsed.isNotNull(), parsed)
        .otherwise(
            F.raise_error(
                F.concat(
                    F.lit("malformed date in static series "),
                    F.coalesce(sid, F.lit("(none)")),
                    F.lit(": '"),
                    _col(c),
                    F.lit("'"),
                )
            )
        )
    )
