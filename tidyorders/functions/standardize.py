"""Column standardizers for export fields.

Every function takes and returns a ``Column`` built only from Spark's native
expressions, so Catalyst fuses them into one whole-stage-codegen projection and
no row ever passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tokens that mean "no value" in a text field once outer spaces are removed
# (compared case-insensitively).
MISSING_TOKENS = ("", "n/a")

# The four order statuses of the target vocabulary, keyed by their
# lower-case spelling.
STATUS_VOCABULARY = {
    "pending": "Pending",
    "shipped": "Shipped",
    "delivered": "Delivered",
    "cancelled": "Cancelled",
}
DEFAULT_STATUS = "Pending"

# Date formats accepted in order, as (name, regex over the stripped text,
# group index of year, month, day, two-digit year?). The names use Java
# pattern letters; slashes are month first, dashes with a trailing year day
# first.
DATE_FORMATS = (
    ("yyyy-M-d", r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$", 1, 2, 3, False),
    ("M/d/yyyy", r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", 3, 1, 2, False),
    ("d-M-yyyy", r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$", 3, 2, 1, False),
    ("M/d/yy", r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$", 3, 1, 2, True),
)
NO_DATE_FORMAT = "none"

# Two-digit years from this value upward belong to the 1900s, the rest to
# the 2000s (the POSIX strptime pivot).
TWO_DIGIT_YEAR_PIVOT = 69

_ASCII_WS = r"[ \t\n\r\f\u000B]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove outer ASCII spaces (0x20) only; tabs and no-break spaces stay."""
    return F.trim(_col(c))


ASCII_WHITESPACE = " \t\n\r\f\u000b"


def strip_whitespace(c: Column | str) -> Column:
    """Remove outer ASCII white space (space, tab, CR, LF, FF, VT)."""
    return F.trim(_col(c), F.lit(ASCII_WHITESPACE))


def is_missing(c: Column | str) -> Column:
    """True when the text is null, blank after trimming, or N/A in any case."""
    t = F.lower(trim_spaces(c))
    return _col(c).isNull() | t.isin(*MISSING_TOKENS)


def clean_email(c: Column | str) -> Column:
    """Trim and lower-case; blank or N/A (any case) becomes null. No syntax check."""
    t = trim_spaces(c)
    return F.when(~F.lower(t).isin(*MISSING_TOKENS), F.lower(t))


def phone_digits(c: Column | str) -> Column:
    """The ASCII digits 0-9 of a phone text, in order."""
    return F.regexp_replace(_col(c), "[^0-9]", "")


def clean_phone(c: Column | str) -> Column:
    """Ten digits, dropping the leading 1 of an eleven-digit number; else null."""
    ten = F.regexp_extract(phone_digits(c), r"^1?([0-9]{10})$", 1)
    return F.when(ten != "", ten)


def phone_pattern(c: Column | str) -> Column:
    """The phone text with every ASCII digit replaced by ``d``."""
    return F.regexp_replace(_col(c), "[0-9]", "d")


def upper_code(c: Column | str) -> Column:
    """Trim and upper-case a short code such as a state."""
    return F.upper(trim_spaces(c))


def halve_space_pairs(c: Column | str) -> Column:
    """Trim, then turn each pair of spaces into one in one left-to-right pass.

    Three spaces become two; this is a plain ``replace``, not a regex.
    """
    return F.replace(trim_spaces(c), F.lit("  "), F.lit(" "))


def match_key(c: Column | str) -> Column:
    """Lower-cased, space-halved product name used as the join key."""
    return F.lower(halve_space_pairs(c))


def sentence_case(c: Column | str, trim: bool = True) -> Column:
    """First character upper-case, every other character lower-case."""
    t = trim_spaces(c) if trim else _col(c)
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))


def coerce_price(c: Column | str) -> Column:
    """Plain decimal text rounded half up to cents; ``$``, commas, blanks give null."""
    t = trim_spaces(c)
    plain = t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z")
    # The third decimal alone decides how a price is rounded; a longer cast would round twice.
    thousandths = F.regexp_replace(t, r"(\.[0-9]{3})[0-9]+\z", "$1")
    return F.when(plain, thousandths.try_cast("decimal(38,3)").try_cast("decimal(18,2)"))


def impute_quantity(c: Column | str, default: int = 1) -> Column:
    """Blank or null gives ``default``; a signed ASCII integer is kept; else null."""
    t = trim_spaces(c)
    return (
        F.when(_col(c).isNull() | (t == ""), F.lit(default).cast("bigint"))
        .when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("bigint"))
    )


def parse_order_id(c: Column | str) -> Column:
    """Trimmed, optionally signed decimal text as BIGINT, else null."""
    t = trim_spaces(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("bigint"))


def _digits_only(part: Column) -> Column:
    return (F.length(part) > 0) & (F.translate(part, "0123456789", "") == "")


def _format_of(text: Column, parts: Column) -> Column:
    """Index 1..4 of the date format whose shape ``text`` has, else 0.

    The shapes of the four formats are mutually exclusive (separator and
    digit counts), so the first format whose shape matches is the only
    candidate. The shape is read from the three parts around one kind of
    separator, with plain string functions rather than regular expressions.
    """
    slash, dash = F.instr(text, "/") > 0, F.instr(text, "-") > 0
    p = [F.get(parts, i) for i in range(3)]
    n = [F.length(x) for x in p]
    three_numbers = (F.size(parts) == 3) & _digits_only(p[0]) & _digits_only(p[1]) & _digits_only(p[2])
    short = [x.between(1, 2) for x in n]
    shape = (
        F.when(dash & (n[0] == 4) & short[1] & short[2], F.lit(1))
        .when(slash & short[0] & short[1] & (n[2] == 4), F.lit(2))
        .when(dash & short[0] & short[1] & (n[2] == 4), F.lit(3))
        .when(slash & short[0] & short[1] & (n[2] == 2), F.lit(4))
        .otherwise(F.lit(0))
    )
    return F.when(three_numbers & ~(slash & dash), shape).otherwise(F.lit(0))


# Part index used when no format matched: beyond the end of any split text.
_NO_PART = 1 << 30


def _by_format(values: list, fmt: Column) -> Column:
    """``values[fmt]`` for a format index 0..4 (slot 0 stands for no format)."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), fmt + 1)


def _pick_field(fmt: Column, parts: Column, field: str) -> Column:
    """Year, month or day of the parts, by format, as an int (null if no format).

    The part index per format comes from a constant array (slot 0, for no
    format, points past any part), so no branch runs per format;
    two-digit years get their century from the pivot.
    """
    index = [_NO_PART] + [{"y": yi, "m": mi, "d": di}[field] for _n, _rx, yi, mi, di, _two in DATE_FORMATS]
    value = F.try_element_at(parts, _by_format(index, fmt)).try_cast("int")
    if field != "y":
        return value
    two_digit = _by_format([False] + [two for *_r, two in DATE_FORMATS], fmt)
    century = F.when(value >= TWO_DIGIT_YEAR_PIVOT, 1900).otherwise(2000)
    return value + F.when(two_digit, century).otherwise(0)


def _date_parts(c: Column | str) -> tuple[Column, Column, Column, Column]:
    """(format index 1..4, or 0 for none; year; month; day) of the stripped text."""
    text = strip_whitespace(c)
    parts = F.split(F.translate(text, "/", "-"), "-")
    fmt = _format_of(text, parts)
    return fmt, _pick_field(fmt, parts, "y"), _pick_field(fmt, parts, "m"), _pick_field(fmt, parts, "d")


# Days per month of a common year, January first.
DAYS_IN_MONTH = (31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)


def _date_from_parts(y: Column, m: Column, d: Column) -> Column:
    """The date, or null unless (y, m, d) is a real calendar date with year > 0."""
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    month_ok = m.between(1, 12)
    days = F.element_at(F.array(*[F.lit(n) for n in DAYS_IN_MONTH]), F.when(month_ok, m).otherwise(1)) + F.when(
        (m == 2) & leap, 1
    ).otherwise(0)
    valid = y.between(1, 9999) & month_ok & d.between(1, days)
    return F.when(valid, F.make_date(y, m, d))


def standardize_date(c: Column | str) -> Column:
    """Parse the first matching known format to a real calendar date, else null."""
    _fmt, y, m, d = _date_parts(c)
    return _date_from_parts(y, m, d)


def date_format_name(c: Column | str) -> Column:
    """Name of the first known format that yields a date, or ``none``."""
    fmt, y, m, d = _date_parts(c)
    return _format_name(fmt, _date_from_parts(y, m, d))


def _format_name(fmt: Column, date: Column) -> Column:
    names = [NO_DATE_FORMAT] + [name for name, *_rest in DATE_FORMATS]
    return F.when(date.isNull(), F.lit(NO_DATE_FORMAT)).otherwise(_by_format(names, fmt))


def with_standard_date(df: DataFrame, col: str, out: str, format_out: str | None = None) -> DataFrame:
    """Add the parsed date of text column ``col`` as ``out`` (and its format name).

    The same computation as ``standardize_date``, in four small projections
    (strip, split and classify, pick the parts, validate) so that every
    intermediate value is computed once per row and referenced by name. Spark
    keeps the projections apart because merging them would repeat non-trivial
    expressions; the plan stays small and every row does each step once.
    """
    cols = df.columns
    step = df.select("*", strip_whitespace(col).alias("_dt"))
    step = step.select("*", F.split(F.translate("_dt", "/", "-"), "-").alias("_dp"))
    step = step.select("*", _format_of(F.col("_dt"), F.col("_dp")).alias("_df"))
    fmt, parts = F.col("_df"), F.col("_dp")
    step = step.select("*", *[_pick_field(fmt, parts, f).alias(f"_p{f}") for f in ("y", "m", "d")])
    step = step.select("*", _date_from_parts(F.col("_py"), F.col("_pm"), F.col("_pd")).alias(out))
    extra = [out]
    if format_out:
        extra.append(_format_name(fmt, F.col(out)).alias(format_out))
    return step.select(*cols, *extra)


def is_padded(c: Column | str) -> Column:
    """True when the text has outer ASCII white space."""
    return F.coalesce(_col(c).rlike(rf"^{_ASCII_WS}|{_ASCII_WS}$"), F.lit(False))


def map_status(c: Column | str, vocabulary: dict[str, str] | None = None,
               default: str = DEFAULT_STATUS) -> Column:
    """Fold trimmed, lower-cased status text to the vocabulary, else ``default``."""
    vocab = vocabulary or STATUS_VOCABULARY
    key = F.lower(trim_spaces(c))
    out = None
    for spelling, value in vocab.items():
        out = (F.when(key == spelling, value) if out is None else out.when(key == spelling, value))
    return out.otherwise(default)


def status_in_vocabulary(c: Column | str, vocabulary: dict[str, str] | None = None) -> Column:
    """True when trimmed, lower-cased status text is a known spelling."""
    vocab = vocabulary or STATUS_VOCABULARY
    return F.coalesce(F.lower(trim_spaces(c)).isin(*vocab.keys()), F.lit(False))
