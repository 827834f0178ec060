"""Text expressions: CSV fields, white-space stripping, tag normalisation and number formats.

Everything here compiles to JVM-side expressions, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field preceded by its comma: a double-quoted field (with "" as an escaped quote), which
# goes on to the end of the line if its quote is never closed and may have more text after it, or a
# run of characters up to the next comma.  A comma is put in front of every line, so each field,
# the first included, has one.
_QUOTED = r'"([^"]*(?:""[^"]*)*)"?([^,]*)'
_CSV_FIELD = r',("[^"]*(?:""[^"]*)*"?[^,]*|[^,]*)'

# Outer white space as Python's str.strip() sees it in these files.
_OUTER_WS = r"^[ \t\r\n]+|[ \t\r\n]+$"

# A decimal number with optional sign, fraction and exponent.  Patterns end in \z: Java's $
# would also match before a trailing line break.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def csv_fields(line: Column) -> Column:
    """Split a CSV line on commas outside double quotes and unquote each field."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)

    def unquote(field: Column) -> Column:
        inner = F.replace(F.regexp_extract(field, _QUOTED, 1), F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), F.concat(inner, F.regexp_extract(field, _QUOTED, 2))).otherwise(field)

    return F.transform(raw, unquote)


def strip_ws(text: Column) -> Column:
    """Remove leading and trailing spaces, tabs, carriage returns and line feeds."""
    return F.regexp_replace(text, _OUTER_WS, "")


def is_blank(text: Column) -> Column:
    """True when the text is null or holds only white space."""
    return text.isNull() | (F.length(strip_ws(text)) == 0)


def normalize_tag(tag: Column) -> Column:
    """The matching form of a tag: hyphens become spaces, then lower case; no trimming.

    Each character maps to one character: two letters whose lower case depends on their
    surroundings or takes two characters are replaced first.
    """
    return F.lower(F.translate(tag, "-\u0130\u03a3", " i\u03c3"))


def remove_quotes(text: Column) -> Column:
    return F.regexp_replace(text, '"', "")


def is_unsigned_digits(text: Column) -> Column:
    """True when the text without its dots is non-empty and only ASCII digits."""
    return F.regexp_replace(text, r"\.", "").rlike(r"^[0-9]+\z")


def parse_decimal(text: Column) -> Column:
    """The finite double written as a decimal number, else null."""
    value = F.when(text.rlike(_DECIMAL), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != float("inf")), value)


def _strip_fraction_zeros(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")


def plain_decimal(value: Column) -> Column:
    """Shortest round-tripping decimal text of a double, never in exponent notation.

    Spark prints doubles outside [1e-3, 1e7) with an exponent; there the decimal point moves
    within the printed digits, so none is lost.  Integral values keep one fractional zero.
    """
    text = value.cast("string")
    sign = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    mantissa = F.regexp_replace(F.regexp_extract(text, r"([0-9.]+)E", 1), r"\.0$", "")
    digits = F.replace(mantissa, F.lit("."), F.lit(""))
    exponent = F.regexp_extract(text, r"E(-?[0-9]+)$", 1).try_cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    whole = F.greatest(exponent + 1, F.lit(0))
    fraction = F.substring(digits, whole + 1, F.length(digits))
    large = F.concat(F.rpad(F.substring(digits, F.lit(1), whole), whole, "0"), F.lit("."),
                     F.when(fraction == "", F.lit("0")).otherwise(fraction))
    shifted = F.concat(sign, F.when(exponent < 0, small).otherwise(large))
    return F.when(text.contains("E"), shifted).otherwise(text)


def rounded_label(value: Column, places: int = 3) -> Column:
    """Round half away from zero on the shortest decimal form; print without padding."""
    exact = value.try_cast("decimal(38,18)")
    return _strip_fraction_zeros(F.round(exact, places).cast("string"))
