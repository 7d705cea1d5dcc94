"""Parse numbers and boolean flags from strings, and format money amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelhouse.functions.binding import let, let_sql
from funnelhouse.functions.text import WHITESPACE_PATTERN, strip

_INTEGER_PATTERN = r"[+-]?[0-9]++"
_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
# Strings that are parsed as true.
_TRUE_VALUES = ("1", "true", "yes", "y")


def extract_full_match(
    text: Column | str, pattern: str, ignored_suffix: str = ""
) -> Column:
    """Return the trimmed text, minus an optional suffix, if it fully matches; otherwise null."""
    anchored_pattern = rf"\A{WHITESPACE_PATTERN}*+({pattern})(?:{ignored_suffix})?{WHITESPACE_PATTERN}*+\z"
    return F.get(F.regexp_extract_all(text, F.lit(anchored_pattern)), 0)


def strict_integer(text: Column | str, data_type: str = "bigint") -> Column:
    """Parse optionally signed digits as an integer. Anything else, including '12.0', is null."""
    return extract_full_match(text, _INTEGER_PATTERN).try_cast(data_type)


def whole_number(text: Column) -> Column:
    """Parse a number with an integer value, such as '12.0' or '1.7e9'. Anything else is null."""
    integer_text = _integer_part(
        extract_full_match(text, _NUMBER_PATTERN), must_be_whole=True
    )
    return F.coalesce(text.try_cast("bigint"), integer_text.try_cast("bigint"))


def parse_truncated_integer(text: Column | str) -> Column:
    """Parse an integer, dropping any fraction after a decimal point or comma; null if invalid."""
    return extract_full_match(text, _INTEGER_PATTERN, "[.,][0-9]*+").try_cast("bigint")


def coerce_number(text: Column | str, data_type: str) -> Column:
    """Cast a decimal string to the given type, returning null on invalid input or overflow.

    Integer types truncate the fraction and decimal types round half up.
    """
    number_text = extract_full_match(text, _NUMBER_PATTERN)
    if data_type in ("int", "bigint"):
        return F.coalesce(
            number_text.try_cast(data_type),
            _integer_part(number_text).try_cast(data_type),
        )
    as_double = number_text.try_cast("double")
    if data_type == "double":
        return F.when(F.abs(as_double) < float("inf"), as_double)
    # Even `try_cast` raises an error on an extreme exponent, so check the magnitude first.
    bounded_text = F.when(F.abs(as_double) < 1e-40, "0").when(
        F.abs(as_double) < 1e40, number_text
    )
    return bounded_text.try_cast(data_type)


def coerce_flag(text: Column | str) -> Column:
    """Return 1 if the trimmed text is in `_TRUE_VALUES` (case-insensitive), else 0."""
    return F.when(F.lower(strip(text)).isin(*_TRUE_VALUES), 1).otherwise(0)


def format_money(amount: Column | str) -> Column:
    """Format as whole roubles, rounded half to even, e.g. '1 234 568 ₽'. Null counts as 0."""
    formatted = F.format_number(F.bround(F.coalesce(amount, F.lit(0))), 0)
    return F.concat(F.translate(formatted, ",", " "), F.lit(" ₽"))


def _integer_part(number_text: Column, must_be_whole: bool = False) -> Column:
    """Return a numeric string's signed integer part without rounding; null beyond 19 digits."""
    digits_sql = "trim(LEADING '0' FROM regexp_replace(numeral, '[eE].*|[^0-9]', ''))"
    exponent_sql = (
        "coalesce(try_cast(regexp_extract(numeral, '[eE](.*)') AS double), 0)"
    )
    point_sql = f"length(digits) + {exponent_sql} - length(regexp_extract(numeral, '[.]([0-9]*)'))"
    truncate_sql = f"""CASE
        WHEN digits = '' THEN '0'
        WHEN {must_be_whole} AND length(trim(TRAILING '0' FROM digits)) > point THEN NULL
        WHEN point <= 0 THEN '0'
        WHEN point <= 19 THEN if(numeral LIKE '-%', '-', '') || rpad(digits, int(point), '0')
    END"""
    return let(
        "numeral",
        number_text,
        let_sql("digits", digits_sql, let_sql("point", point_sql, truncate_sql)),
    )
