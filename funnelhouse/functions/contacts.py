"""Extract and normalize phone numbers, contact channels and account URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelhouse.functions.text import (
    WHITESPACE_CLASS,
    collapse_spaces,
    empty_to_null,
    null_to_empty,
    strip,
)

# Matches anything that looks like a phone number, including ISO dates.
_PHONE_PATTERN = rf"\+?\p{{Nd}}[\p{{Nd}}{WHITESPACE_CLASS}\-()]{{8,}}\p{{Nd}}"
# Maps keywords in a lead name to channels, in priority order.
_CHANNEL_KEYWORDS = {"whatsapp": "WhatsApp", "telegram": "Telegram", "звон": "Call"}


def normalize_phone(text: Column) -> Column:
    """Extract the digits from cleaned text, converting Russian numbers to +7 format."""
    digits = F.regexp_replace(text, r"\P{Nd}++", "")
    return F.regexp_replace(digits, r"\A[78](?=\p{Nd}{10}\z)", "+7")


def channel_from_name(lowercase_name: Column) -> Column:
    """Return the contact channel mentioned in a lowercased lead name, or '' if there is none."""
    matches = (
        F.when(lowercase_name.contains(keyword), label)
        for keyword, label in _CHANNEL_KEYWORDS.items()
    )
    return F.coalesce(*matches, F.lit(""))


def phone_from_name(name: Column) -> Column:
    """Return the first phone number in a lead name, normalized, or '' if there is none."""
    return normalize_phone(_first_phone_match(name))


def short_name(name: Column, prefixes: Column) -> Column:
    """Remove the first matching prefix and any phone numbers from a lead name."""
    matched_prefix = F.get(
        F.filter(prefixes, lambda prefix: (prefix != "") & name.startswith(prefix)), 0
    )
    without_prefix = strip(F.substr(name, F.length(null_to_empty(matched_prefix)) + 1))
    without_phones = collapse_spaces(
        F.regexp_replace(without_prefix, _PHONE_PATTERN, "")
    )
    return F.when(_first_phone_match(name) != "", without_phones).otherwise(
        without_prefix
    )


def normalize_domain(domain: Column | str) -> Column:
    """Return a CRM account's URL with a scheme and no trailing slash, or null if it is blank."""
    url = empty_to_null(F.regexp_replace(strip(domain), r"/+\z", ""))
    return F.regexp_replace(url, r"(?i)\A(?!https?://)", "https://")


def _first_phone_match(name: Column) -> Column:
    """Extract the first phone match. Spark evaluates this once for all columns that share it."""
    return F.regexp_extract(name, _PHONE_PATTERN, 0)
