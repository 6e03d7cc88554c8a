"""Text clean-up used by the load jobs and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def matches(c: Column | str, pattern: str, fold_case: bool = True) -> Column:
    """SQL ``LIKE`` on the value, lower-cased first when ``fold_case``; ``_`` matches one character."""
    v = F.lower(_c(c)) if fold_case else _c(c)
    return v.like(pattern)


def correct_values(c: Column | str, replacements: dict[str, str]) -> Column:
    """Literal substring replacements applied in the given order."""
    out = _c(c)
    for old, new in replacements.items():
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def digits_only(c: Column | str) -> Column:
    """Keep only the digits of a value (phone numbers)."""
    return F.regexp_replace(_c(c), r"[^0-9]", "")


def full_name(first: Column | str, last: Column | str) -> Column:
    """``first + ' ' + last`` where a missing part reads as ''; the space is always kept."""
    return F.concat(F.coalesce(_c(first), F.lit("")), F.lit(" "), F.coalesce(_c(last), F.lit("")))


def first_token(c: Column | str, sep: str = ",", strip: bool = False) -> Column:
    """The text before the first ``sep`` (the whole value when there is none)."""
    tok = F.substring_index(_c(c), sep, 1)
    return F.trim(tok) if strip else tok


def last_chars_clean(c: Column | str, n: int, strip_chars: str = "_.") -> Column:
    """Last ``n`` characters after deleting every character of ``strip_chars``."""
    return F.right(F.translate(_c(c), strip_chars, ""), F.lit(n))


def digit_suffix(c: Column | str, n: int, exact: bool = True) -> Column:
    """True when the value ends in ``n`` ASCII digits; with ``exact`` the character before them must exist
    and not be a digit."""
    pattern = f"[^0-9][0-9]{{{n}}}$" if exact else f"[0-9]{{{n}}}$"
    return _c(c).rlike(pattern)


def or_default(c: Column | str, default: str = "unknown", blank: bool = True) -> Column:
    """Map null, and '' when ``blank``, to ``default``."""
    v = _c(c)
    if blank:
        v = F.nullif(v, F.lit(""))
    return F.coalesce(v, F.lit(default))
