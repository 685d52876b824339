"""Column rules and value conversions used by the segment tables.

Every function takes and returns a ``Column`` built from Spark's built-in
string, regex and date functions, so rules run inside whole-stage codegen and
never leave the JVM.

Conventions shared by all rules:

* ``t`` is the value with surrounding white space removed (Unicode white space
  plus the ASCII separator controls, as a Python ``str.strip`` would);
  *blank* means ``t == ''``.
* Digits are ASCII ``[0-9]``; letters are any Unicode letter (``\\p{L}``).
* Patterns must match the whole value, so they end in ``\\z`` rather than
  ``$`` (which would also match before a final newline).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed by ``strip``: Unicode white space and the four ASCII
# separator controls U+001C..U+001F that Python also treats as space. They are listed, as
# ``\s`` with Unicode's meaning looks up the type of every character.
_WS = r"[\x09-\x0D\x1C-\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
_STRIP_PATTERN = rf"^{_WS}+|{_WS}+\z"
_LSTRIP_PATTERN = rf"^{_WS}+"


def _lit(pattern: str) -> Column:
    return F.lit(pattern)


def strip(c: Column) -> Column:
    """Remove leading and trailing white space. Plain spaces, by far the most, go first, as
    that takes no regex."""
    return F.regexp_replace(F.trim(c), _lit(_STRIP_PATTERN), F.lit(""))


def lstrip(c: Column) -> Column:
    """Remove leading white space."""
    return F.regexp_replace(c, _lit(_LSTRIP_PATTERN), F.lit(""))


def is_blank(c: Column) -> Column:
    """True when the value is empty or only white space."""
    return _only_spaces(c) | c.rlike(_whole(""))


def _only_spaces(c: Column) -> Column:
    """True for most blank values, without the cost of a regex."""
    return F.trim(c) == ""


def stripped_length(c: Column) -> Column:
    """Length in characters of the stripped value (rule ``len``)."""
    return F.length(strip(c))


def _whole(core: str) -> str:
    """A pattern matching ``core`` (or nothing, when ``core`` is empty) with
    optional surrounding white space: a rule on the stripped value written as
    one regex, without materialising the stripped string. White space once passed is
    never given back, or blank fields would take time with the square of their length."""
    return rf"^{_WS}*+{core}{_WS}*+\z"


def _blank_or(c: Column, core: str) -> Column:
    return _only_spaces(c) | c.rlike(_whole(f"(?:{core})?"))


def _full(c: Column, pattern: str) -> Column:
    return c.rlike(pattern)


def member_number_ok(c: Column) -> Column:
    """Blank, or three digits, two letters and one or more digits."""
    return _blank_or(c, r"[0-9]{3}\p{L}{2}[0-9]+")


def six_digit_month_ok(c: Column) -> Column:
    """Blank, or exactly six digits (a ``YYYYMM`` month; month 13 passes)."""
    return _blank_or(c, r"[0-9]{6}")


def name_ok(c: Column) -> Column:
    """Blank, or no leading space and none of ``/``, ``*`` or a digit."""
    return is_blank(c) | (~c.startswith(" ") & ~c.rlike(r"[/*0-9]"))


def flush_left_ok(c: Column) -> Column:
    """Blank, or the first character is not a space."""
    return is_blank(c) | ~c.startswith(" ")


def two_letter_code_ok(c: Column) -> Column:
    """Blank, or exactly two letters once stripped."""
    return _blank_or(c, r"\p{L}{2}")


def month_year_ok(c: Column) -> Column:
    """Unstripped ``MM?YYYY``: two digits, any character, one or more digits."""
    return _full(c, r"(?s)^[0-9]{2}.[0-9]+\z")


def month_year_or_blank_ok(c: Column) -> Column:
    """Blank, or :func:`month_year_ok`."""
    return is_blank(c) | month_year_ok(c)


def month_day_year_ok(c: Column) -> Column:
    """Unstripped ``MM?DD?YYYY``: two digits, any, two digits, any, digits."""
    return _full(c, r"(?s)^[0-9]{2}.[0-9]{2}.[0-9]+\z")


def letters_or_blank_ok(c: Column) -> Column:
    """Blank, or only letters once stripped (so ``ST JOHN`` fails)."""
    return _blank_or(c, r"\p{L}+")


def digits_or_blank_ok(c: Column) -> Column:
    """Blank, or only digits once stripped."""
    return _blank_or(c, r"[0-9]+")


def score_ok(c: Column) -> Column:
    """Digits once stripped, or a sign in column one directly followed by
    digits and optional trailing padding.  An empty value fails."""
    return c.rlike(_whole(r"[0-9]+")) | c.rlike(rf"^[+-][0-9]+{_WS}*\z")


def one_of(c: Column, values: Iterable[str]) -> Column:
    """Exact match against a list; ``''`` fails unless listed."""
    return c.isin(list(values))


def within(c: Column, alphabet: str) -> Column:
    """Substring test against an alphabet, so ``''`` passes."""
    return F.instr(F.lit(alphabet), c) > 0


def not_space_led(c: Column) -> Column:
    """The first character exists and is not a space."""
    return (F.length(c) > 0) & ~c.startswith(" ")


def no_backslash(c: Column) -> Column:
    return ~c.contains("\\")


def blank_or_digit_led(c: Column) -> Column:
    """Blank, or the first character is a digit."""
    return (F.length(c) == 0) | c.rlike(r"^[0-9]")


# --------------------------------------------------------------------------
# Conversions
# --------------------------------------------------------------------------

_AMOUNT_PATTERN = _whole(r"\$?" + _WS + r"*+([+-]?[0-9]+)" + _WS + r"*+[KM]?")
_INT_PATTERN = _whole(r"([+-]?[0-9]+)")
_FLOAT_PATTERN = _whole(r"([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)")


def _number(c: Column, pattern: str) -> Column:
    """Group 1 of a number's pattern, null without a digit. Most fields are blank, and a
    cast that fails takes far longer than one of null."""
    return F.when(~_only_spaces(c) & c.rlike("[0-9]"), F.regexp_extract(c, pattern, 1))


def amount(c: Column) -> Column:
    """Money text to a whole number: strip, drop one leading ``$``, read an
    integer, times 1,000 for a ``K`` suffix or 1,000,000 for ``M``; anything
    else (``1,000``, ``12k``, ``1.5K``, ``-$5``, blank) is null."""
    # An amount has these letters nowhere but at its end.
    scale = F.when(c.contains("K"), F.lit(1000)).when(c.contains("M"), F.lit(1000000)).otherwise(F.lit(1))
    return F.try_multiply(_number(c, _AMOUNT_PATTERN).try_cast("long"), scale.cast("long"))


def salary_indicator(c: Column) -> Column:
    """``NV`` when the unstripped salary field ends in ``NV``, else ``''``."""
    return F.when(c.endswith("NV"), F.lit("NV")).otherwise(F.lit(""))


def salary_amount(c: Column) -> Column:
    """The salary field without its ``NV`` suffix, read as an amount."""
    rest = F.when(c.endswith("NV"), c.substr(F.lit(1), F.length(c) - 2)).otherwise(c)
    return amount(rest)


def integer(c: Column) -> Column:
    """Stripped integer, else null."""
    return _number(c, _INT_PATTERN).try_cast("long")


def decimal_number(c: Column) -> Column:
    """Stripped number as a double, else null."""
    return _number(c, _FLOAT_PATTERN).try_cast("double")


def _int_part(c: Column) -> Column:
    return _number(c, _INT_PATTERN).try_cast("int")


def month_day_year_date(c: Column) -> Column:
    """``MM/DD/YYYY`` to a date: month from characters 1-2, day from 4-5 and
    year from 7 onward of the stripped value, each read as an integer.
    Separators are ignored; a non-number, a zero part or an impossible date
    gives null, and ``01/02/24`` is the year 24."""
    t = strip(c)
    m = _int_part(t.substr(1, 2))
    d = _int_part(t.substr(4, 2))
    y = _int_part(t.substr(F.lit(7), F.length(t)))
    month_ok = y.between(1, 9999) & m.between(1, 12)
    first = F.make_date(y, m, F.lit(1))
    return F.when(
        month_ok,
        F.when(d.between(F.lit(1), F.dayofmonth(F.last_day(first))), F.make_date(y, m, d)),
    )


def month_year_to_yyyymm(c: Column) -> Column:
    """Reorder a seven-character ``MM/YYYY`` slice to ``YYYYMM`` by position;
    a blank slice gives six spaces."""
    return F.concat(c.substr(4, 4), c.substr(1, 2))
