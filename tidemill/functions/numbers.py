"""Numbers stored as text: grouped integers such as ``1,234`` and exact scaling of totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that is an optional minus followed by digits, once commas are removed
# and surrounding white space is ignored.
_INTEGER_TEXT = r"^-?[0-9]+$"
_SURROUNDING_SPACE = r"(?U)^\s+|\s+$"

NUMBER, MARKER, NULL, MALFORMED = "number", "marker", "null", "malformed"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), _SURROUNDING_SPACE, "")


def grouped_digits(c: Column | str) -> Column:
    """The text with every comma removed and surrounding white space dropped."""
    return strip_space(F.replace(_col(c), F.lit(","), F.lit("")))


def grouped_number(c: Column | str) -> Column:
    """Parse ``1,234`` or ``-1,200`` to a 64-bit integer; NULL when the text is not such a number.

    Numbers too large for 64 bits are NULL too.
    """
    digits = grouped_digits(c)
    return F.when(digits.rlike(_INTEGER_TEXT), digits.try_cast("bigint"))


def value_status(c: Column | str, markers: Sequence[str] = ("C",)) -> Column:
    """Classify a text value as ``null``, ``marker``, ``number`` or ``malformed``."""
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit(NULL))
        .when(c.isin(*markers), F.lit(MARKER))
        .when(grouped_number(c).isNotNull(), F.lit(NUMBER))
        .otherwise(F.lit(MALFORMED))
    )


def parse_grouped_number(
    c: Column | str,
    strict: bool = True,
    allowed: Sequence[str] = (),
    label: str = "value",
) -> Column:
    """Parse a grouped integer; a value that does not parse fails the job when ``strict``.

    NULL stays NULL. Texts listed in ``allowed`` (for example markers that a
    filter already removes) give NULL without failing. In lenient mode every
    value that does not parse is NULL.
    """
    c = _col(c)
    parsed = grouped_number(c)
    if not strict:
        return parsed
    bad = c.isNotNull() & parsed.isNull()
    if allowed:
        bad = bad & ~c.isin(*allowed)
    message = F.concat(F.lit(f"{label} is not a grouped integer: '"), c, F.lit("'"))
    return F.when(bad, F.raise_error(message)).otherwise(parsed).cast("bigint")


def only_grouped_numbers(c: Column | str, rows: Column, label: str = "value") -> Column:
    """A filter for ``rows`` that fails the job on one whose text is neither NULL nor a grouped integer.

    A filter always runs, whereas a check inside a column is gone when a query does not use that column.
    """
    c = _col(c)
    message = F.concat(F.lit(f"{label} is not a grouped integer: '"), c, F.lit("'"))
    return F.when(rows & c.isNotNull() & grouped_number(c).isNull(), F.raise_error(message).cast("boolean")).otherwise(rows)


def scale_exact(c: Column | str, factor: int) -> Column:
    """Multiply a total by a unit factor as ``decimal(38,0)``, so 64-bit overflow cannot occur."""
    return (_col(c).cast("decimal(38,0)") * F.lit(factor).cast("decimal(20,0)")).cast("decimal(38,0)")
