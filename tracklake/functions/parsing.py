"""Column expressions that read the loosely typed text of raw track rows.

Every function takes and returns a ``Column``, so the work stays inside Spark's
generated code; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the cleaning understands it: ASCII blanks and line breaks, every Unicode
# space separator (U+00A0, U+2000..U+200A, U+3000, ...), line/paragraph separators and the
# byte-order mark U+FEFF. The zero-width space U+200B is a format character, not white space.
WHITESPACE_CLASS = r"[\s\p{Z}\x{FEFF}]"

# A plain decimal number with an optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

# An id list after quote replacement: one JSON array with no brackets inside.
ID_LIST_PATTERN = r"^[ \t\n\r]*\[[^\[\]]*\][ \t\n\r]*\z"

# Release dates: YYYY, YYYY-MM or YYYY-MM-DD.
RELEASE_DATE_PATTERN = r"^\d{4}(-\d{2}(-\d{2})?)?\z"

# Danceability band edges: below LOW_EDGE is Low, up to MEDIUM_EDGE Medium, up to HIGH_EDGE High.
LOW_EDGE, MEDIUM_EDGE, HIGH_EDGE = 0.5, 0.6, 1.0

# Shortest duration a kept track may have, in milliseconds.
MIN_DURATION_MS = 60000


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing white space (in the sense of ``WHITESPACE_CLASS``)."""
    return F.regexp_replace(c, rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z", "")


def has_visible_char(c: Column) -> Column:
    """True when the text holds a character that is not white space; false for NULL."""
    return F.coalesce(c.rlike(rf"[^\s\p{{Z}}\x{{FEFF}}]"), F.lit(False))


def loose_number(c: Column) -> Column:
    """Read text the way a lenient number conversion does.

    NULL, empty or white-space-only text reads as 0; a decimal or exponent number (after
    trimming white space) reads as its value; anything else is not a number and reads as
    NaN.
    """
    s = strip_whitespace(c)
    return (
        F.when(c.isNull() | (s == ""), F.lit(0.0))
        .when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))
        .otherwise(F.lit(float("nan")))
    )


def keeps_duration(c: Column, min_ms: int = MIN_DURATION_MS) -> Column:
    """False only when the duration reads as a number below ``min_ms``; junk text is kept.

    Spark orders NaN above every number, so a non-number never counts as short.
    """
    return F.coalesce(~(loose_number(c) < F.lit(float(min_ms))), F.lit(True))


def parse_id_list(c: Column) -> Column:
    """Parse a credited-id list such as ``['a', 'b']`` into ``array<string>``.

    Single quotes are read as double quotes and the text must be exactly one JSON array
    without brackets inside, surrounding blanks allowed. Anything else, NULL included,
    gives NULL. Elements keep their order and repeats.
    """
    s = F.translate(c, "'", '"')
    strict = {"allowNonNumericNumbers": "false"}
    return F.when(s.rlike(ID_LIST_PATTERN), F.from_json(s, "array<string>", strict))


def danceability_band(
    c: Column, low: float = LOW_EDGE, medium: float = MEDIUM_EDGE, high: float = HIGH_EDGE
) -> Column:
    """Band a danceability score: Low, Medium, High, or Unknown for non-numbers and > high.

    Comparisons are written so that NaN falls through every test to Unknown.
    """
    return band_of(loose_number(c), low, medium, high)


def band_of(
    n: Column, low: float = LOW_EDGE, medium: float = MEDIUM_EDGE, high: float = HIGH_EDGE
) -> Column:
    """Band a score already read as a number (NaN for non-numbers)."""
    return (
        F.when(n < F.lit(low), "Low")
        .when(n <= F.lit(medium), "Medium")
        .when(n <= F.lit(high), "High")
        .otherwise("Unknown")
    )


def release_date(c: Column) -> Column:
    """The calendar date a release date names, or NULL.

    The trimmed text must be YYYY, YYYY-MM or YYYY-MM-DD naming a real day in years
    1 to 9999; missing month and day count as 1. The date is the one written, whatever
    the session time zone.
    """
    s = strip_whitespace(c)
    # Year 0000 matches the pattern and casts, but names no real date.
    return F.when(s.rlike(RELEASE_DATE_PATTERN) & ~s.startswith("0000"), s.try_cast("date"))


def lower_hex_escapes(json: Column) -> Column:
    """Write ``\\u00XX`` escapes of control characters with lower-case hex digits.

    Spark's JSON writer prints them in upper case; standard JSON encoders use lower case.
    Only real escapes change: a backslash that is itself escaped (``\\\\``) is skipped.
    """
    fixed = json
    for letter in "ABCDEF":
        fixed = F.regexp_replace(
            fixed, r"(?<!\\)((?:\\\\)*)\\u00([01])" + letter, r"$1\\u00$2" + letter.lower()
        )
    # Escapes are rare; a substring test keeps the regular expressions off other rows.
    return F.when(json.contains("\\u00"), fixed).otherwise(json)


def json_text(c: Column) -> Column:
    """Encode text as one JSON string literal, outer quotes included; NULL encodes as ``""``."""
    arr = lower_hex_escapes(F.to_json(F.array(F.coalesce(c, F.lit("")))))
    # The one-element JSON array without its brackets (DOTALL: U+2028 and U+0085 stay raw).
    return F.regexp_extract(arr, r"(?s)^\[(.*)\]\z", 1)


def id_text_pieces(c: Column) -> Column:
    """Pieces of a published id list: brackets deleted, split at commas (quotes kept)."""
    return F.split(F.regexp_replace(c, r"[\[\]]", ""), ",")


def trim_quotes(piece: Column) -> Column:
    """A credit from one piece: double quotes trimmed from both ends."""
    return F.btrim(piece, F.lit('"'))


def split_id_text(c: Column) -> Column:
    """Credits of a published id list: delete brackets, split at commas, trim double quotes.

    This is a text split, not a JSON parse: ``[]`` gives one empty piece and NULL gives NULL.
    """
    return F.transform(id_text_pieces(c), trim_quotes)
