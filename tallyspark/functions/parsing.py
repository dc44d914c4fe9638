"""Lenient, row-order-independent parsing of statement fields.

Bad input becomes null instead of failing the job, so one damaged line never stops a load.
All expressions are built-in Spark functions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.functions.tokens import MISSING_VALUE_TOKENS

DEFAULT_DATE_FORMAT = "yyyy-M-d"

# A decimal number with optional sign, fraction and exponent, padded by optional white space.
AMOUNT_PATTERN = r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$"

# Outer white space in the Unicode sense (no-break and ideographic spaces included).
OUTER_SPACE_PATTERN = r"(?U)^\s+|\s+$"

def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c: Column | str) -> Column:
    """Null out a field that equals a missing-value token (checked before trimming)."""
    c = _as_col(c)
    return F.when(~c.isin(*MISSING_VALUE_TOKENS), c)


def date_pattern(fmt: Column | str | None) -> Column:
    """The effective date pattern: the declared one, else ``yyyy-M-d``."""
    if fmt is None:
        return F.lit(DEFAULT_DATE_FORMAT)
    return F.coalesce(_as_col(fmt), F.lit(DEFAULT_DATE_FORMAT))


def pattern_skeleton(fmt: Column | str) -> Column:
    """The pattern with each letter run replaced by ``#``: ``yyyy-M-d`` gives ``#-#-#``.

    Null for a pattern that uses any letter other than y, M, d, H, m and s, or quotes, so
    such a pattern matches no date instead of failing the parser.
    """
    c = _as_col(fmt)
    usable = c.rlike("^([yMdHms]|[^A-Za-z'])*$")
    return F.when(usable, F.regexp_replace(c, "[A-Za-z]+", "#"))


def _letter_runs(fmt: Column) -> Column:
    return F.regexp_extract_all(fmt, F.lit("[A-Za-z]+"), 0)


def pattern_widths(fmt: Column | str) -> Column:
    """Digits allowed per letter run: 0 for a single letter (one or two digits), else the
    run's length (``yyyy`` four, ``MM`` two)."""
    runs = _letter_runs(_as_col(fmt))
    return F.transform(runs, lambda r: F.when(F.length(r) == 1, F.lit(0)).otherwise(F.length(r)))


def date_pattern_info(fmt: Column | str | None) -> Column:
    """Everything a line's date check needs from its pattern, as one struct.

    Computed once per upload: the skeleton, the allowed widths and the 1-based position of
    the year, month, day, hour, minute and second runs (0 when absent). ``canonical`` says
    the pattern has a four-digit year, a month and a day, so a date can be rebuilt as
    ``yyyy-M-d`` and parsed with one constant formatter.
    """
    pattern = date_pattern(fmt)
    runs = _letter_runs(pattern)
    firsts = F.transform(runs, lambda r: F.substring(r, 1, 1))

    def pos(letter: str) -> Column:
        return F.array_position(firsts, letter).cast("int")

    widths = pattern_widths(pattern)
    canonical = (pos("y") > 0) & (pos("M") > 0) & (pos("d") > 0)
    canonical = canonical & (F.get(widths, pos("y") - 1) == 4) & (F.size(runs) == F.size(F.array_distinct(firsts)))
    return F.struct(
        pattern.alias("pattern"),
        pattern_skeleton(pattern).alias("skeleton"),
        widths.alias("widths"),
        pos("y").alias("year"),
        pos("M").alias("month"),
        pos("d").alias("day"),
        pos("H").alias("hour"),
        pos("m").alias("minute"),
        pos("s").alias("second"),
        canonical.alias("canonical"),
    )


def date_digits(text: Column | str) -> Column:
    """The runs of digits in a date's text."""
    return F.regexp_extract_all(_as_col(text), F.lit("[0-9]+"), 0)


def parse_date(
    text: Column | str,
    fmt: Column | str | None = None,
    info: Column | str | None = None,
    digits: Column | str | None = None,
) -> Column:
    """Parse ``text`` with a per-row pattern; null unless it is a whole, real calendar day.

    The text must have the pattern's shape: the same separators with digit runs where the
    pattern has letter runs (``#-#-#``), and each run as wide as its letters allow. The day
    must exist (no 30 February) and a time must be valid (no 25:00); time of day is then
    dropped. Pass ``info`` (``date_pattern_info``, computed once per upload) to avoid
    deriving it per line, and ``digits`` (``date_digits``, as a column of its own) to extract the
    runs once and not at each use. Only constant regexes are used, so nothing is compiled per row.
    """
    text = _as_col(text)
    meta = date_pattern_info(fmt) if info is None else _as_col(info)
    digits = date_digits(text) if digits is None else _as_col(digits)
    fits = F.forall(
        F.zip_with(digits, meta["widths"], lambda d, w: ((w == 0) & F.length(d).between(1, 2)) | (F.length(d) == w)),
        lambda ok: F.coalesce(ok, F.lit(False)),
    )
    shaped = (
        (F.regexp_replace(text, "[0-9]+", "#") == meta["skeleton"])
        & (F.size(digits) == F.size(meta["widths"]))
        & fits
    )

    def run(field: str) -> Column:
        return F.get(digits, meta[field] - 1)

    def within(field: str, top: int) -> Column:
        return (meta[field] == 0) | (run(field).cast("int") <= top)

    clock_ok = within("hour", 23) & within("minute", 59) & within("second", 59)
    # A cast reads a date much faster than a pattern does, but knows a year 0.
    rebuilt = F.concat_ws("-", run("year"), run("month").try_cast("int"), run("day").try_cast("int"))
    fast = F.when(clock_ok & (run("year") != "0000"), rebuilt.try_cast("date"))
    general = F.to_date(F.try_to_timestamp(text, meta["pattern"]))
    return F.when(shaped, F.when(meta["canonical"], fast).otherwise(general))


def parse_amount(text: Column | str) -> Column:
    """Parse a decimal amount; null for anything but a plain finite number.

    Currency signs, thousands separators, parentheses, hexadecimal, type suffixes such as
    ``12d`` and the words NaN or Infinity are all rejected. The regex runs once: a line that
    does not match extracts the empty string, which does not cast. Only an overflowing
    exponent such as ``1e400`` can still cast to infinity, and the range check drops it.
    """
    value = F.regexp_extract(_as_col(text), AMOUNT_PATTERN, 1).try_cast("double")
    return F.when(F.abs(value) <= F.lit(1.7976931348623157e308), value)


def clean_label(text: Column | str, default: str) -> Column:
    """Default a missing label, then strip outer Unicode white space; case is kept.

    The default is applied first, so a label of only spaces becomes the empty string.
    """
    return F.regexp_replace(F.coalesce(_as_col(text), F.lit(default)), OUTER_SPACE_PATTERN, "")
