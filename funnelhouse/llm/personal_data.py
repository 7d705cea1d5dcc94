"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Detectors scan both the original text and a deobfuscated copy in which homoglyphs, spelled-out
digits and "at"/"dot" substitutions are normalized. Each character in the copy maps back to its
source range, so all span offsets refer to the original text.
"""

import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.llm.rows import row_struct
from funnelhouse.llm.secret_scan import SecretRule
from funnelhouse.llm.texts import annotate


class Span(NamedTuple):
    """A detected identifier's location in code points, with an exclusive end."""

    kind: str
    start: int
    end: int
    disguised: bool


def detect_pii(docs: DataFrame) -> DataFrame:
    """Add a `personal_data` column of `Span`s, sorted in `KINDS` order and then by position.

    Plain spans are each kind's leftmost non-overlapping matches that pass validation. An obfuscated
    span is added unless plain spans of the same kind cover it. Texts are scanned in full, in linear
    time; null and empty texts have no spans. An existing `personal_data` column is overwritten and
    other columns are preserved. Rows are processed independently, regardless of IDs or duplicates.
    Empty input produces empty output.
    """
    span_fields = {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "disguised": pa.bool_(),
    }
    schema = pa.schema({"personal_data": pa.list_(pa.struct(span_fields))})
    return annotate(
        docs, lambda texts: [_map_candidates(texts, find_spans, [])], schema
    )


def redact_pii(docs: DataFrame, secret_rules: Sequence[SecretRule] = ()) -> DataFrame:
    """Replace PII in `text` with placeholders such as `[EMAIL]`, preserving all rows and columns.

    Matches of `secret_rules` are replaced with `[SECRET]` in the same pass. Overlapping spans are
    merged under the first span's placeholder. Null texts and texts without matches are unchanged.
    """

    def redact_batch(texts: pa.Array) -> list[list[str | None]]:
        spans = _map_candidates(texts, find_spans, [])
        for rule in secret_rules:
            for index in _matching_indices(texts, rule.pattern):
                secrets = (
                    Span("secret", *bounds, False)
                    for bounds in rule.spans(texts[index].as_py())
                )
                spans[index] = [*spans[index], *secrets]
        return [
            [
                _redact_spans(text.as_py(), matches) if matches else None
                for text, matches in zip(texts, spans)
            ]
        ]

    annotated = annotate(
        docs.select("text", row_struct()),
        redact_batch,
        pa.schema({"redacted": pa.string()}),
    )
    row = F.col("row").withField("text", F.coalesce("redacted", "text"))
    return annotated.select(row.alias("row")).select("row.*")


def find_spans(text: str) -> list[Span]:
    """Return the plain and obfuscated PII spans in a single text."""
    spans = [Span(*match, disguised=False) for match in _detect_spans(text)]
    normalized = _deobfuscate(text)
    if normalized.text == text:
        return spans
    covered = {kind: np.zeros(len(text), bool) for kind in KINDS}
    for span in spans:
        covered[span.kind][span.start : span.end] = True
    for kind, match_start, match_end in _detect_spans(normalized.text):
        start, end = normalized.source_of(match_start, match_end)
        if not covered[kind][start:end].all():
            spans.append(Span(kind, start, end, disguised=True))
    return sorted(
        spans, key=lambda span: (KINDS.index(span.kind), span.start, span.end)
    )


def _map_candidates(
    texts: pa.Array, func: Callable[[str], object], default: object
) -> list:
    results = [default] * len(texts)
    for index in _matching_indices(texts, _CANDIDATE_PATTERN):
        results[index] = func(texts[index].as_py())
    return results


def _matching_indices(texts: pa.Array, pattern: str) -> list[int]:
    return pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist()


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


# Detectors


def _extract_digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0").zfill(3) for octet in match.split(".")]
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


# If a match fails at the start of a character run, it fails throughout; (*SKIP) avoids the retries.
_DETECTORS = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]+(*SKIP)(?:\.[0-9]+){3}"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
KINDS = tuple(_DETECTORS)


def _detect_spans(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, is_valid) in _DETECTORS.items():
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


# Deobfuscation

# The digits from zero to nine in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGIT_BY_NAME = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
# Map Cyrillic letters, Greek letters and punctuation to their ASCII look-alikes.
_HOMOGLYPHS = {
    **dict(zip("аеорсухіјѕАВЕКМНОРСТХІЈЅ", "aeopcyxijsABEKMHOPCTXIJS", strict=True)),
    **dict(zip("αινορΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aivopABEZHIKMNOPTYX", strict=True)),
    **dict(zip("。｡−", "..-", strict=True)),
}

_UNUSUAL_CHAR_PATTERN = r"[^\x00-\x7f\xc0-\xff]"
_DIGIT_NAME_PATTERN = f"(?:{'|'.join(_DIGIT_BY_NAME)})"
# Match separator runs only from their start, to avoid rescanning a long run from every position.
_BRACKETED_TEMPLATE = (
    r"(?:(?<![ \t])[ \t]++)?[\[({{<][ \t]*+(?:{})[ \t]*+[\])}}>][ \t]*+"
)
_SPACED_TEMPLATE = r"[ \t](?<![ \t]{{2}})[ \t]*+(?:{})[ \t]++"
_DELIMITED_TEMPLATE = r"[ \t_](?<![ \t_]{{2}})[ \t_]*+{}[ \t_]++"
_OBFUSCATED_DOT = (
    _BRACKETED_TEMPLATE.format(r"\.|dot|punkt|point|punto")
    + "|"
    + _DELIMITED_TEMPLATE.format("dot")
)
_DOMAIN_LABEL = "[a-z0-9-]++"
# The bare word "at" is common, so match it only in uppercase or when an obfuscated dot follows.
_OBFUSCATED_AT = (
    _BRACKETED_TEMPLATE.format("@|at|arobase|arroba")
    + f"|{_SPACED_TEMPLATE.format('@|(?-i:AT)')}"
    + rf"|{_DELIMITED_TEMPLATE.format('at')}(?={_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})*+(?:{_OBFUSCATED_DOT}))"
)
# Treat a single "un" or "one" as a digit only inside a number; next to one it is an ordinary word.
_SPELLED_DIGITS = (
    rf"\b(?={_DIGIT_NAME_PATTERN}\b)(?:\w+(?:(?:, |[ -]){_DIGIT_NAME_PATTERN}\b)+"
    r"|(?<=[.+-])\w+|\w++(?=[.-]\w)|(?<=[0-9] )\w++(?= [0-9]))"
)


def _spelled_to_digits(spelled: re.Match) -> str:
    return "".join(
        _DIGIT_BY_NAME.get(name, name)
        for name in re.findall(r"\w+", spelled[0].lower())
    )


_DEOBFUSCATION_RULES = [
    (re.compile(pattern, re.IGNORECASE), replace)
    for pattern, replace in (
        (_OBFUSCATED_AT, lambda _: "@"),
        (_OBFUSCATED_DOT, lambda _: "."),
        (rf"\bplus ?(?=[0-9]|{_DIGIT_NAME_PATTERN}\b)", lambda _: "+"),
        (_SPELLED_DIGITS, _spelled_to_digits),
    )
]
_INVISIBLE_CHARS = regex.compile(r"[\p{Cf}\p{Mn}\p{Me}]+")
# Prefilter: every identifier, plain or obfuscated, contains a match, so other texts are skipped.
_CANDIDATE_PATTERN = rf"[0-9@\[({{<]|{_UNUSUAL_CHAR_PATTERN}|\sAT\s|(?i:[\s_]dot[\s_]|(?:{_DIGIT_NAME_PATTERN}[ ,().-]+){{3}})"


class _Tape(NamedTuple):
    """Rewritten text with an offset mapping from each character to its source range."""

    text: str
    starts: np.ndarray
    ends: np.ndarray

    def source_of(self, start: int, end: int) -> tuple[int, int]:
        return int(self.starts[start]), int(self.ends[end - 1])

    def rewrite(
        self, pattern: re.Pattern, replace: Callable[[re.Match], str]
    ) -> "_Tape":
        parts, cursor = [], 0
        for match in pattern.finditer(self.text):
            new_text = replace(match)
            parts.append([field[cursor : match.start()] for field in self])
            parts.append(
                [
                    new_text,
                    *(
                        np.full(len(new_text), offset)
                        for offset in self.source_of(*match.span())
                    ),
                ]
            )
            cursor = match.end()
        if not parts:
            return self
        texts, starts, ends = zip(*parts, [field[cursor:] for field in self])
        return _Tape("".join(texts), np.concatenate(starts), np.concatenate(ends))


def _normalize_char(char: str) -> str:
    """Return the single-character ASCII equivalent of `char`, or `char` if there is none."""
    if unicodedata.category(char) == "Pd":
        return "-"
    if (digit := unicodedata.digit(char, None)) is not None:
        return str(digit)
    normalized = unicodedata.normalize("NFKC", char)
    is_ascii_char = len(normalized) == 1 and normalized.isascii()
    return normalized if is_ascii_char else _HOMOGLYPHS.get(char, char)


def _deobfuscate(text: str) -> _Tape:
    offsets = np.arange(len(text) + 1)
    normalized = _Tape(text, offsets[:-1], offsets[1:])
    if re.search(_UNUSUAL_CHAR_PATTERN, text):
        translated = text.translate(
            {ord(char): _normalize_char(char) for char in set(text)}
        )
        normalized = normalized._replace(text=translated).rewrite(
            _INVISIBLE_CHARS, lambda _: ""
        )
    for pattern, replace in _DEOBFUSCATION_RULES:
        normalized = normalized.rewrite(pattern, replace)
    return normalized
