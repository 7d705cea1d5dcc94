"""Clean free text entered in the CRM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelhouse.functions.binding import let, let_sql
from funnelhouse.functions.entities import decode_entities_sql

BOM = "\N{BYTE ORDER MARK}"

# Unicode whitespace plus the four ASCII separator control characters.
WHITESPACE_CLASS = r"\p{IsWhite_Space}\x1c-\x1f"
WHITESPACE_PATTERN = f"[{WHITESPACE_CLASS}]"
_WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Matches up to and including the next HTML tag. Anchoring to the previous match keeps the search
# linear on input with many unclosed '<' characters.
_NEXT_TAG_PATTERN = r"\G((?:[^<]++|<>)*+)<[^>]++>"
# Cyrillic letters start with byte D0 or D1 in UTF-8, which Latin-1 decodes as these two letters.
_MOJIBAKE_CHARS = "ÐÑ"
_MOJIBAKE_PATTERN = rf"\A(?=[\x00-\xff]*+\z)[^{_MOJIBAKE_CHARS}]*+[{_MOJIBAKE_CHARS}]"
_PLAIN_WORD_PATTERN = f"(?>[^&<{_MOJIBAKE_CHARS}{WHITESPACE_CLASS}]+)"
_CLEAN_TEXT_PATTERN = rf"\A{_PLAIN_WORD_PATTERN}(?: {_PLAIN_WORD_PATTERN})*+\z"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def empty_to_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def strip(text: Column | str) -> Column:
    """Remove all leading and trailing whitespace; Spark's `trim` removes only spaces."""
    return F.btrim(text, F.lit(_WHITESPACE_CHARS))


def strip_bom(text: Column) -> Column:
    """Remove a leading byte order mark."""
    return F.when(text.startswith(BOM), F.substr(text, F.lit(2))).otherwise(text)


def normalise_for_comparison(text: Column | str) -> Column:
    """Trim and lowercase text for comparison, returning null if it is blank."""
    return empty_to_null(F.lower(strip(text)))


def collapse_spaces(text: Column | str) -> Column:
    """Replace each run of whitespace with a single space, and trim."""
    return let("text", text, _collapse_spaces_sql("text"))


def repair_mojibake(text: Column | str) -> Column:
    """Repair Cyrillic UTF-8 text that was decoded entirely as Latin-1; other text is unchanged.

    One pass is enough: repaired text contains Cyrillic letters, so it is no longer Latin-1.
    """
    return let("text", text, _fix_mojibake_sql("text"))


def clean_text(text: Column | str) -> Column:
    """Decode HTML entities, replace tags with a space, collapse whitespace and repair mojibake.

    Null becomes ''. Cleaning is not idempotent ('&amp;lt;' becomes '&lt;', then '<'), so the
    number of passes is part of a column's definition. Most text is already clean and takes a fast
    path that costs one regex match.
    """
    plain_sql = _collapse_spaces_sql(
        f"regexp_replace({decode_entities_sql('raw')}, r'{_NEXT_TAG_PATTERN}', '$1 ')"
    )
    cleaned_sql = let_sql("plain", plain_sql, _fix_mojibake_sql("plain"))
    body_sql = f"if(raw = '' OR raw RLIKE r'{_CLEAN_TEXT_PATTERN}', raw, {cleaned_sql})"
    return let("raw", null_to_empty(text), body_sql)


def is_clean(text: Column) -> Column:
    """Return whether the text is empty or single-spaced plain words, which `clean_text` skips."""
    return (text == "") | text.rlike(_CLEAN_TEXT_PATTERN)


def _collapse_spaces_sql(text: str) -> str:
    return f"trim(regexp_replace({text}, r'{WHITESPACE_PATTERN}++', ' '))"


def _fix_mojibake_sql(text: str) -> str:
    repaired_sql = f"try_validate_utf8(string(encode({text}, 'ISO-8859-1')))"
    return f"coalesce(if({text} RLIKE r'{_MOJIBAKE_PATTERN}', {repaired_sql}, NULL), {text})"
