"""Listing field parsing: rupiah price texts, average ratings and sales texts.

All built-in expressions, evaluated inside whole-stage code generation.

Price rules, for a text ``t`` such as ``Rp1.299.000``, ``Rp2,5jt`` or ``Rp1,5jt - Rp2jt``:

* every ``Rp`` and ``.`` is dropped (dots group thousands), surrounding space ignored;
* ``a`` is the part before the first `` - `` (the low end of a range), or all of it;
* ``a`` holding ``jt`` (million) is the number before it, with a decimal comma, times 1,000,000,
  computed exactly and cut to whole rupiah (``Rp4,1jt`` is 4100000, ``Rp2,5jt/pcs`` is 2500000);
* otherwise, when ``t`` holds ``jt`` and ``a`` read with a decimal comma is below
  1000, the suffix is shared: ``Rp1,5 - 2jt`` is 1500000;
* otherwise ``a`` must be plain digits;
* anything else is malformed and gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemill.functions.numbers import strip_space

MILLION = 1_000_000
_JT_NUMBER = r"(?U)^[0-9]+(,[0-9]+)?\s*jt"
_COMMA_NUMBER = r"^[0-9]+(,[0-9]+)?$"
_DIGITS = r"^[0-9]+$"
_RATING_NUMBER = r"^\s*[0-9]+(\.[0-9]+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _comma_decimal(c: Column) -> Column:
    """The number, cut after six decimals: a cast alone would round the last one."""
    return F.replace(F.regexp_replace(c, "(,[0-9]{6})[0-9]+$", "$1"), F.lit(","), F.lit(".")).try_cast("decimal(24,6)")


def _millions(dec: Column) -> Column:
    return F.floor(dec * F.lit(MILLION)).try_cast("bigint")


def price_rupiah(t: Column | str) -> Column:
    """Whole rupiah of a price text, by the rules above; NULL when malformed or absent."""
    t = _col(t)
    s = strip_space(F.replace(F.replace(t, F.lit("Rp"), F.lit("")), F.lit("."), F.lit("")))
    a = strip_space(F.substring_index(s, " - ", 1))
    jt_part = strip_space(F.substring_index(a, "jt", 1))
    return (
        F.when(a.rlike(_JT_NUMBER), _millions(_comma_decimal(jt_part)))
        .when(a.contains("jt"), F.lit(None).cast("bigint"))
        .when(
            s.contains("jt") & a.rlike(_COMMA_NUMBER) & (_comma_decimal(a) < 1000),
            _millions(_comma_decimal(a)),
        )
        .when(a.rlike(_DIGITS), a.try_cast("bigint"))
    )


def price_fields(shown: Column | str, struck: Column | str) -> tuple[Column, Column, Column]:
    """Full price, reduced price and discount.

    With a struck price the full price is the struck one, the reduced price
    the shown one, and the discount their difference (unclamped, NULL if
    either is NULL). Without one the full price is the shown one and both the
    reduced price and the discount are 0.
    """
    shown, struck = _col(shown), _col(struck)
    shown_p, struck_p = price_rupiah(shown), price_rupiah(struck)
    has_struck = struck.isNotNull()
    full = F.when(has_struck, struck_p).otherwise(shown_p)
    off = F.when(has_struck, shown_p).otherwise(F.lit(0).cast("bigint"))
    discount = F.when(has_struck, struck_p - shown_p).otherwise(F.lit(0).cast("bigint"))
    return full, off, discount


def price_is_bad(t: Column | str) -> Column:
    """True when a price text is present but malformed."""
    t = _col(t)
    return t.isNotNull() & price_rupiah(t).isNull()


def rating_number(text: Column | str) -> Column:
    """A rating text such as ``4.5`` as a double; NULL when it is not a plain decimal number."""
    text = _col(text)
    return F.when(text.rlike(_RATING_NUMBER), strip_space(text).try_cast("double"))


def last_item(items: Column | str) -> Column:
    """The last element of an array, NULL when it is empty."""
    return F.try_element_at(_col(items), F.lit(-1))


def average_rating(ratings: Column | str) -> Column:
    """The last rating block's number, 0 when there is none, NULL when it is not a number."""
    ratings = _col(ratings)
    return F.when(F.size(ratings) == 0, F.lit(0.0)).otherwise(rating_number(last_item(ratings)))


def rating_is_bad(ratings: Column | str) -> Column:
    """True when the last rating text is present but not a number."""
    ratings = _col(ratings)
    return (F.size(ratings) > 0) & rating_number(last_item(ratings)).isNull()


def sold_text(sales: Column | str) -> Column:
    """The last sales text without its ``terjual`` (sold) suffix, untrimmed; ``'0'`` when absent.

    ``250+ terjual`` gives ``250``; ``5 terjual`` gives ``5 `` with its space.
    """
    sales = _col(sales)
    last = last_item(sales)
    return (
        F.when(F.size(sales) == 0, F.lit("0"))
        .when(last.contains("+ "), F.replace(last, F.lit("+ terjual"), F.lit("")))
        .otherwise(F.replace(last, F.lit("terjual"), F.lit("")))
    )


def sold_is_more(sales: Column | str) -> Column:
    """1 when any sales text is a lower bound (``250+ terjual``), else 0."""
    return F.exists(_col(sales), lambda x: x.contains("+ ")).cast("int")


def category_label(category: Column | str, labels: dict | None = None, default: str = "Handphone") -> Column:
    """Category number to label: 1 ``Wearable Device``, 2 ``Tablet``, anything else ``Handphone``."""
    labels = labels or {1: "Wearable Device", 2: "Tablet"}
    category = _col(category)
    expr = None
    for key, label in labels.items():
        expr = (F.when if expr is None else expr.when)(category == key, F.lit(label))
    return expr.otherwise(F.lit(default))
