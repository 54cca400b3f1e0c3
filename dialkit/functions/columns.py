"""Column expressions shared by the jobs.

All are built from Spark's own functions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MAX = 2_147_483_647


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_active(archive: Column | str = "archive") -> Column:
    """True only for ``archive = false``; a NULL flag counts as archived."""
    return F.coalesce(~_c(archive), F.lit(False))


def question_number(name: Column | str = "name") -> Column:
    """All decimal digits of a question name read as one integer.

    ``q1_2`` gives 12 and `` q7 `` gives 7.  NULL names, names without a
    digit and numbers above 2^31-1 give -1.
    """
    digits = F.regexp_replace(_c(name), r"[^0-9]", "")
    significant = F.regexp_replace(digits, r"^0+", "")
    as_long = F.when(F.length(significant) <= 10, significant.try_cast("bigint"))
    return (
        F.when(digits.isNull() | (digits == ""), F.lit(-1))
        .when(significant == "", F.lit(0))
        .when(as_long <= F.lit(INT_MAX), as_long.cast("int"))
        .otherwise(F.lit(-1))
    )


def contains_test(shortname: Column | str) -> Column:
    """Project names containing ``test`` in any ASCII letter case."""
    return F.lower(_c(shortname)).contains("test")


def tokens(answer: Column | str = "answer") -> Column:
    """Split a multi-select answer on ';' without trimming; '' tokens stay."""
    return F.split(_c(answer), ";", -1)


def month_label(ts: Column | str) -> Column:
    """Zero-padded ``yyyy_MM`` label of a timestamp or date."""
    return F.date_format(_c(ts), "yyyy_MM")


def year_label(ts: Column | str) -> Column:
    return F.date_format(_c(ts), "yyyy")


def load_month_label(ts: Column | str) -> Column:
    """``M_YYYY`` with an unpadded month, as load-month tables are named."""
    t = _c(ts)
    return F.concat_ws("_", F.month(t).cast("string"), F.year(t).cast("string"))


def parse_load_month(label: Column | str) -> Column:
    """First day of the month named by an ``M_YYYY`` label, NULL if invalid."""
    m = F.regexp_extract(_c(label), r"^([0-9]{1,2})_([0-9]{4})$", 1)
    y = F.regexp_extract(_c(label), r"^([0-9]{1,2})_([0-9]{4})$", 2)
    mi = m.try_cast("int")
    yi = y.try_cast("int")
    return F.when(
        (m != "") & mi.between(1, 12),
        F.make_date(yi, mi, F.lit(1)),
    )


def shift_by_interval(ts: Column | str, months: Column | str, days: Column | str,
                      forward: Column | str) -> Column:
    """Move a timestamp by months then days, forward or backward.

    Months clamp to the month's end (Jan 31 + 1 month is Feb 29 in a leap
    year); days follow; the time of day is kept.  A NULL direction moves
    backward and a NULL interval part gives NULL.
    """
    iv = F.make_interval(F.lit(0), _c(months).cast("int"), F.lit(0), _c(days).cast("int"))
    t = _c(ts)
    return F.when(F.coalesce(_c(forward), F.lit(False)), t + iv).otherwise(t - iv)


# Escapes a JSON string literal uses for these control characters; every
# other character below U+0020 is written as \u00xx in lower-case hex.
_JSON_SHORT_ESCAPES = {"\b": "\\b", "\f": "\\f", "\n": "\\n", "\r": "\\r", "\t": "\\t"}


def json_quote(s: Column | str) -> Column:
    """Encode text as a JSON string literal, quotes included.

    Backslash and double quote are escaped, ``\\b \\f \\n \\r \\t`` use their
    short forms, other control characters ``\\u00xx``; everything else,
    Cyrillic and emoji included, is unchanged.  NULL stays NULL.
    """
    out = F.replace(_c(s), F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit('"'), F.lit('\\"'))
    for code in range(0x20):
        ch = chr(code)
        esc = _JSON_SHORT_ESCAPES.get(ch, f"\\u{code:04x}")
        out = F.replace(out, F.lit(ch), F.lit(esc))
    return F.concat(F.lit('"'), out, F.lit('"'))
