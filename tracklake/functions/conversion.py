"""Typed conversion of published catalog text, as the key-checked load applies it.

Each converter returns ``(value, ok)``: the converted value (NULL when it cannot be
converted) and whether the text converts. NULL text always converts, to NULL. The rules:

* integers: optional sign and digits, within 32 bits;
* doubles: decimal or exponent numbers, NaN, or a signed Infinity;
* booleans: true/false, t/f, yes/no, y/n or 1/0, in any case;
* ``varchar(n)``: at most ``n`` characters;

surrounding white space is ignored by the number and boolean rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_PATTERN = r"^\s*([+-]?\d+)\s*\z"
DOUBLE_PATTERN = r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*\z"
NAN_PATTERN = r"^\s*(?i:nan)\s*\z"
INFINITY_PATTERN = r"^\s*[+-]?(?i:infinity)\s*\z"

# Boolean spellings the load accepts, compared in lower case.
TRUE_WORDS = ["true", "t", "yes", "y", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "0"]


def _ok(c: Column, value: Column) -> Column:
    return c.isNull() | value.isNotNull()


def to_int(c: Column) -> tuple[Column, Column]:
    # Through a long, so that digit strings beyond 32 bits give NULL rather than wrapping.
    value = F.when(c.rlike(INT_PATTERN), c.try_cast("bigint").try_cast("int"))
    return value, _ok(c, value)


def to_double(c: Column) -> tuple[Column, Column]:
    x = c.try_cast("double")
    value = (
        F.when(c.rlike(NAN_PATTERN), F.lit(float("nan")))
        .when(c.rlike(INFINITY_PATTERN), x)
        # Decimal text too large for a double is out of range rather than infinite.
        .when(c.rlike(DOUBLE_PATTERN) & (F.abs(x) < F.lit(float("inf"))), x)
    )
    return value, _ok(c, value)


def to_boolean(c: Column) -> tuple[Column, Column]:
    word = F.lower(F.regexp_replace(c, r"^\s+|\s+\z", ""))
    value = F.when(word.isin(TRUE_WORDS), F.lit(True)).when(word.isin(FALSE_WORDS), F.lit(False))
    return value, _ok(c, value)


def to_varchar(c: Column, limit: int) -> tuple[Column, Column]:
    return c, c.isNull() | (F.length(c) <= F.lit(limit))


def convert(c: Column, sql_type: str) -> tuple[Column, Column]:
    """Convert text to ``sql_type`` (``string``, ``int``, ``double``, ``boolean``, ``varchar(n)``)."""
    if sql_type == "string":
        return c, F.lit(True)
    if sql_type == "int":
        return to_int(c)
    if sql_type == "double":
        return to_double(c)
    if sql_type == "boolean":
        return to_boolean(c)
    if sql_type.startswith("varchar("):
        return to_varchar(c, int(sql_type[len("varchar("):-1]))
    raise ValueError(f"unsupported catalog type {sql_type!r}")
