"""Column expressions that turn delimited transaction lines into typed columns.

A line is valid when, after removing one trailing carriage return, it splits at
every delimiter into exactly 32 fields, and each field, after trimming ASCII
spaces and one pair of enclosing double quotes, is a non-empty ASCII number of
its column's kind:

* ``id``: an integer within 64 bits;
* ``time``: a decimal number equal to a whole number within 64 bits
  (``1.87e+02`` is 187, ``187.5`` is invalid);
* ``v1``..``v28`` and ``amount``: finite decimal numbers, exponent allowed;
* ``class``: an integer within 32 bits.

Everything here is a native Spark expression, so parsing runs on the JVM with
no Python on the row path.  Callers split and clean a line once into an array
column and type the fields from that column (see
``farpoint.operators.parsing.parse_lines``), so the regular expressions run
once per line rather than once per field.  Regular
expressions end in ``\\z`` (end of input) rather than ``$``, which in Java also
matches before a final line terminator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farpoint.schema import TX_COLUMNS

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PARTS = r"^[+-]?([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
N_FIELDS = len(TX_COLUMNS)
LONG_MIN = -9223372036854775808
LONG_MAX = 9223372036854775807


def _literal_split_pattern(sep: str) -> str:
    return r"\Q" + sep + r"\E"


def strip_one_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(line: Column, sep: str = ",") -> Column:
    """All fields of a line, keeping empty ones (trailing included)."""
    return F.split(strip_one_cr(line), _literal_split_pattern(sep), -1)


def clean_field(field: Column) -> Column:
    """Trim ASCII spaces, then drop one pair of enclosing double quotes."""
    t = F.trim(field)
    quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
    return F.when(quoted, t.substr(F.lit(2), F.length(t) - 2)).otherwise(t)


def integer_value(text: Column, bits: int = 64) -> Column:
    """An ASCII integer within ``bits`` bits, else null."""
    kind = "bigint" if bits == 64 else "int"
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(kind))


def whole_number_value(text: Column) -> Column:
    """A decimal number (exponent allowed) equal to a whole number within 64 bits, else null.

    ``1.00000e+05`` is 100000.  A fraction, however small, or a value outside
    the 64-bit range gives null: the digits decide, before any cast could round.
    """
    d = text.try_cast("decimal(38,0)")
    part = [F.regexp_extract(text, DECIMAL_PARTS, i) for i in (1, 2, 3)]
    digits = F.concat(part[0], part[1])
    significant = F.rtrim(digits, F.lit("0"))
    exponent = F.when(part[2] == "", F.lit(0)).otherwise(part[2].try_cast("int"))
    # digits after the point once the exponent has moved it and trailing zeros are gone
    fraction = F.length(part[1]) - exponent - (F.length(digits) - F.length(significant))
    ok = text.rlike(DECIMAL_PATTERN) & ((significant == "") | (fraction <= 0)) & d.between(LONG_MIN, LONG_MAX)
    return F.when(ok, d.cast("bigint"))


def finite_double_value(text: Column) -> Column:
    """A finite ASCII decimal number (exponent allowed), else null."""
    # each mention of the cast is one more cast; the pattern leaves no text that is not a number
    x = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(x) < F.lit(float("inf"))), x)


def typed_field(name: str, text: Column) -> Column:
    """The typed value of the transaction column ``name``, or null when the text is not valid for it."""
    if name == "id":
        return integer_value(text, 64)
    if name == "time":
        return whole_number_value(text)
    if name == "class":
        return integer_value(text, 32)
    return finite_double_value(text)


def clean_fields(line: Column, sep: str = ",") -> Column:
    """The line's fields, each trimmed and unquoted, as one array (computed once per line)."""
    return F.transform(split_fields(line, sep), clean_field)


def typed_values(fields: Column) -> list[Column]:
    """The 32 typed values read from a cleaned field array; null where a field is invalid or missing."""
    return [typed_field(name, F.try_element_at(fields, F.lit(i + 1))).alias(name)
            for i, name in enumerate(TX_COLUMNS)]


def failure_reason(line: Column, fields: Column, values: list[Column]) -> Column:
    """The first reason a line is invalid, or null.

    ``field_count`` when the line does not have exactly 32 fields, otherwise
    ``empty_field`` when a cleaned field is empty, otherwise ``bad_value`` when
    a field is not a number of its column's kind.
    """
    any_bad = F.lit(False)
    for v in values:
        any_bad = any_bad | v.isNull()
    return (F.when(line.isNull() | (F.size(fields) != N_FIELDS), F.lit("field_count"))
            .when(F.exists(fields, lambda f: f == ""), F.lit("empty_field"))
            .when(any_bad, F.lit("bad_value")))


def message_concat(key: Column, value: Column, sep: str = ",") -> Column:
    """Key, delimiter, value as one line; a null key counts as empty, a null value gives null."""
    return F.when(value.isNotNull(), F.concat(F.coalesce(key, F.lit("")), F.lit(sep), value))


def nth_field_text(line: Column, n: int, sep: str = ",") -> Column:
    """The n-th (1-based) field of a line exactly as written, or null when the line is shorter."""
    parts = F.split(line, _literal_split_pattern(sep), -1)
    return F.when(F.size(parts) >= n, F.try_element_at(parts, F.lit(n)))


def cast_time_int(text: Column) -> Column:
    """The time field as a 64-bit integer: trimmed and unquoted, whole and in range, else null."""
    return whole_number_value(clean_field(text))

