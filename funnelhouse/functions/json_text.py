"""Scan a JSON document for values of any length or depth, preserving their source text.

Spark's parsers reject numbers of over 1,000 digits, 1,000 levels of nesting, and very long keys
and strings, and they reformat numbers. Tasks fall back to this scanner when any of that matters.
"""

import json
import re
from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

JSON_WHITESPACE = " \t\n\r"
# Maps a value's first character to its JSON type; anything else is a number.
JSON_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}

_CLOSING_BRACKETS = {"{": "}", "[": "]"}
_WHITESPACE_RE = re.compile(f"[{JSON_WHITESPACE}]*")
_SEPARATORS_RE = re.compile(f"[{JSON_WHITESPACE},:]*")


class Value(NamedTuple):
    """The span of one value in a validated JSON document."""

    decoder: json.JSONDecoder
    document: str
    start: int
    end: int

    @classmethod
    def root_of(cls, text: str | None) -> "Value | None":
        """Return the root value, or None unless the text is exactly one complete JSON value."""
        decoder = _make_validating_decoder()
        document = (text or "").strip(JSON_WHITESPACE)
        try:
            end = _find_value_end(decoder, document, 0)
        except ValueError:
            return None
        return cls(decoder, document, 0, end) if end == len(document) else None

    def kind(self) -> str:
        """Return the JSON type: 'object', 'array', 'string', 'number', 'boolean' or 'null'."""
        return JSON_TYPE_BY_FIRST_CHAR.get(self.document[self.start], "number")

    def written(self) -> str:
        """Return the raw JSON text."""
        return self.document[self.start : self.end]

    def content(self) -> str | None:
        """Return a decoded string (lone surrogates become '?'), None for null, or else raw JSON."""
        if self.kind() == "string":
            decoded, _ = self.decoder.raw_decode(self.document, self.start)
            return decoded.encode(errors="replace").decode()
        return None if self.kind() == "null" else self.written()

    def next_start(self) -> int:
        """Return the offset of the next value, or of the closing bracket if there is none."""
        return _SEPARATORS_RE.match(self.document, self.end).end()

    def children(self) -> Iterator["Value"]:
        """Yield an array's elements, or an object's alternating keys and values."""
        end = self.start + 1
        while (start := _SEPARATORS_RE.match(self.document, end).end()) < self.end - 1:
            end = _find_value_end(self.decoder, self.document, start)
            yield Value(self.decoder, self.document, start, end)

    def members(self) -> Iterator[tuple["Value", "Value"]]:
        """Return an object's key-value pairs, including duplicate keys."""
        return batched(self.children(), 2)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _make_validating_decoder() -> json.JSONDecoder:
    """Create a decoder that validates a value and finds its end, building no numbers or objects."""
    return json.JSONDecoder(
        parse_int=len,
        parse_float=len,
        object_pairs_hook=len,
        parse_constant=_reject_constant,
    )


def _find_value_end(decoder: json.JSONDecoder, text: str, start: int) -> int:
    try:
        return decoder.raw_decode(text, start)[1]
    except RecursionError:
        return _find_value_end_iterative(decoder, text, start)


def _find_value_end_iterative(decoder: json.JSONDecoder, text: str, pos: int) -> int:
    bracket_stack = []
    while True:
        if closing_bracket := _CLOSING_BRACKETS.get(text[pos : pos + 1]):
            bracket_stack.append(closing_bracket)
            pos, separator = pos + 1, ""
        else:
            pos = decoder.raw_decode(text, pos)[1]
            separator = ","
        while bracket_stack and text.startswith(
            bracket_stack[-1], next_pos := _consume_token("", text, pos)
        ):
            pos = next_pos + len(bracket_stack.pop())
            separator = ","
        if not bracket_stack:
            return pos
        pos = _consume_token(separator, text, pos)
        if bracket_stack[-1] == "}":
            if not text.startswith('"', pos):
                raise ValueError(f"expected a key at {pos}")
            pos = _consume_token(":", text, decoder.raw_decode(text, pos)[1])


def _consume_token(token: str, text: str, pos: int) -> int:
    """Consume a required token and its surrounding whitespace, and return the next offset."""
    pos = _WHITESPACE_RE.match(text, pos).end()
    if not text.startswith(token, pos):
        raise ValueError(f"expected {token!r} at {pos}")
    return _WHITESPACE_RE.match(text, pos + len(token)).end()
