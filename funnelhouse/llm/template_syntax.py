"""Parse the chat template language into an abstract syntax tree (AST).

    {{ expression }}                    {# comment #}
    {% if a %} {% elif b %} {% else %} {% endif %}
    {% for message in messages %} {% endfor %}
    {% set name = expression %}
    {% generation %} text that the model is trained to generate {% endgeneration %}

A `-` just inside a tag delimiter strips whitespace on that side. Expressions support strings,
integers, `true`, `false`, `none`, lists, `a.key`, `a[key]`, `+ - % ~`, comparisons, `in`, `and`,
`or`, `not`, `a if test else b`, and `a | filter` for any filter in `FILTERS`.

The language is sandboxed: it allows lookups in plain data but no calls, imports or attribute
access, and the AST can only reference the functions listed in this module.
"""

import operator
import re
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported feature."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    function: Callable
    arguments: tuple["Expression", ...]


@dataclass(frozen=True)
class Conditional:
    test: "Expression"
    then: "Expression"
    otherwise: "Expression"


@dataclass(frozen=True)
class Output:
    value: "Expression"


@dataclass(frozen=True)
class Assign:
    name: str
    value: "Expression"


@dataclass(frozen=True)
class Branch:
    test: "Expression"
    then: "Body"
    otherwise: "Body"


@dataclass(frozen=True)
class Generation:
    body: "Body"


@dataclass(frozen=True)
class MessageLoop:
    name: str
    body: "Body"


Expression = Constant | Name | Apply | Conditional
Statement = Output | Assign | Branch | Generation | MessageLoop
Body = tuple[Statement, ...]


def to_text(value: object) -> str:
    """Convert a value to output text, rendering `None` as an empty string."""
    return "" if value is None else str(value)


def _get_item(data: object, key: object) -> object:
    if isinstance(data, dict):
        return data.get(key)
    if (
        isinstance(data, tuple)
        and isinstance(key, int)
        and -len(data) <= key < len(data)
    ):
        return data[key]
    return None


# Case filters are ASCII-only, so they cannot turn non-ASCII letters into a control string.
FILTERS = {
    "trim": lambda value: to_text(value).strip(),
    "lower": lambda value: to_text(value).encode().lower().decode(),
    "upper": lambda value: to_text(value).encode().upper().decode(),
    "capitalize": lambda value: to_text(value).encode().capitalize().decode(),
    "length": len,
}
# Ordered from lowest to highest precedence.
_OPERATORS = (
    {
        "==": operator.eq,
        "!=": operator.ne,
        "<": operator.lt,
        "<=": operator.le,
        ">": operator.gt,
        ">=": operator.ge,
        "in": lambda item, items: item in items,
        "not in": lambda item, items: item not in items,
    },
    {"+": operator.add, "-": operator.sub},
    {"~": lambda left, right: to_text(left) + to_text(right)},
    {"%": lambda left, right: operator.index(left) % operator.index(right)},
)
_KEYWORD_LITERALS = {"true": True, "false": False, "none": None}
_STRING_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}

_STRING_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_TOKEN_PATTERN = re.compile(rf"{_STRING_PATTERN}|not\s+in\b|\w+|[=!<>]=|\S", re.DOTALL)
_TAG_PATTERN = re.compile(
    rf"\{{#.*?#\}}|\{{\{{(?:{_STRING_PATTERN}|[^'\"])*?\}}\}}|\{{%(?:{_STRING_PATTERN}|[^'\"])*?%\}}",
    re.DOTALL,
)


def parse(source: str) -> Body:
    """Parse template source into a tuple of statements."""
    body, _ = _parse_body(deque(_split_template(source)))
    return body


class _TagParser:
    """Recursive descent parser for the tokens of a single tag."""

    def __init__(self, source: str) -> None:
        self.source = source
        content = source[2:-2].removeprefix("-").removesuffix("-")
        raw_tokens = _TOKEN_PATTERN.findall(content)
        self.tokens = deque(
            "not in" if re.match(r"not\s", token) else token for token in raw_tokens
        )

    def fail(self, expected: str) -> TemplateError:
        found = repr(self.tokens[0]) if self.tokens else "the end"
        return TemplateError(f"expected {expected} but found {found} in {self.source}")

    def accept(self, *options: str) -> str | None:
        return (
            self.tokens.popleft() if self.tokens and self.tokens[0] in options else None
        )

    def expect(self, *options: str) -> str:
        if not (token := self.accept(*options)):
            raise self.fail(" or ".join(map(repr, options)))
        return token

    def name(self) -> str:
        if not (self.tokens and self.tokens[0].isidentifier()):
            raise self.fail("a name")
        return self.tokens.popleft()

    def end(self) -> None:
        if self.tokens:
            raise self.fail("the end")

    def last_expression(self) -> Expression:
        value = self._expression()
        self.end()
        return value

    def _expression(self) -> Expression:
        value = self._either()
        if not self.accept("if"):
            return value
        test = self._either()
        return Conditional(
            test, value, self._expression() if self.accept("else") else Constant(None)
        )

    def _either(self) -> Expression:
        left = self._both()
        return Conditional(left, left, self._either()) if self.accept("or") else left

    def _both(self) -> Expression:
        left = self._negation()
        return Conditional(left, self._both(), left) if self.accept("and") else left

    def _negation(self) -> Expression:
        return (
            Apply(operator.not_, (self._negation(),))
            if self.accept("not")
            else self._binary(0)
        )

    def _binary(self, precedence: int) -> Expression:
        if precedence == len(_OPERATORS):
            return self._suffixed()
        value = self._binary(precedence + 1)
        while symbol := self.accept(*_OPERATORS[precedence]):
            value = Apply(
                _OPERATORS[precedence][symbol], (value, self._binary(precedence + 1))
            )
        return value

    def _suffixed(self) -> Expression:
        value = self._atom()
        while symbol := self.accept(".", "[", "|"):
            if symbol == "|":
                value = Apply(FILTERS[self.expect(*FILTERS)], (value,))
            elif symbol == ".":
                value = Apply(_get_item, (value, Constant(self.name())))
            else:
                value = Apply(_get_item, (value, self._enclosed("]")))
        return value

    def _enclosed(self, closing_bracket: str) -> Expression:
        value = self._expression()
        self.expect(closing_bracket)
        return value

    def _atom(self) -> Expression:
        if self.accept("("):
            return self._enclosed(")")
        if self.accept("-"):
            return Apply(operator.neg, (self._suffixed(),))
        if self.accept("["):
            items = []
            while not self.accept("]"):
                if items:
                    self.expect(",")
                items.append(self._expression())
            return Apply(lambda *values: values, tuple(items))
        if self.tokens and self.tokens[0].isdecimal():
            return Constant(int(self.tokens.popleft()))
        if self.tokens and self.tokens[0][0] in "'\"":
            literal = self.tokens.popleft()[1:-1]
            return Constant(
                re.sub(r"(?s)\\(.)", lambda m: _STRING_ESCAPES.get(m[1], m[1]), literal)
            )
        name = self.name()
        return (
            Constant(_KEYWORD_LITERALS[name])
            if name in _KEYWORD_LITERALS
            else Name(name)
        )


def _split_template(source: str) -> list[Output | _TagParser]:
    """Split source into `Output` nodes for plain text and `{{ }}`, and parsers for `{% %}` tags."""
    tags, fragments = _TAG_PATTERN.findall(source), []
    for previous_tag, text, next_tag in zip(
        ["", *tags], _TAG_PATTERN.split(source), [*tags, ""]
    ):
        if unclosed := re.search(r"\{[{%#].{0,20}", text):
            raise TemplateError(f"the tag {unclosed[0]!r} is not closed")
        text = text.lstrip() if previous_tag[-3:-2] == "-" else text
        text = text.rstrip() if next_tag[2:3] == "-" else text
        if text:
            fragments.append(Output(Constant(text)))
        if next_tag.startswith("{{"):
            fragments.append(Output(_TagParser(next_tag).last_expression()))
        elif next_tag.startswith("{%"):
            fragments.append(_TagParser(next_tag))
    return fragments


def _parse_body(fragments: deque, *end_keywords: str) -> tuple[Body, _TagParser | None]:
    """Parse up to a tag starting with one of `end_keywords`; return the statements and that tag."""
    body = []
    while fragments:
        fragment = fragments.popleft()
        if isinstance(fragment, Output):
            body.append(fragment)
        elif fragment.tokens and fragment.tokens[0] in end_keywords:
            return tuple(body), fragment
        else:
            body.append(_parse_statement(fragment, fragments))
    if end_keywords:
        raise TemplateError(f"{{% {end_keywords[-1]} %}} is missing")
    return tuple(body), None


def _parse_block(opening_tag: _TagParser, fragments: deque, end_keyword: str) -> Body:
    opening_tag.end()
    body, closing_tag = _parse_body(fragments, end_keyword)
    closing_tag.expect(end_keyword)
    closing_tag.end()
    return body


def _parse_statement(tag: _TagParser, fragments: deque) -> Statement:
    keyword = tag.expect("if", "for", "set", "generation")
    if keyword == "if":
        return _parse_branch(tag, fragments)
    if keyword == "generation":
        return Generation(_parse_block(tag, fragments, "endgeneration"))
    name = tag.name()
    if keyword == "set":
        tag.expect("=")
        return Assign(name, tag.last_expression())
    tag.expect("in")
    tag.expect("messages")
    return MessageLoop(name, _parse_block(tag, fragments, "endfor"))


def _parse_branch(tag: _TagParser, fragments: deque) -> Branch:
    test = tag.last_expression()
    then, closing_tag = _parse_body(fragments, "elif", "else", "endif")
    keyword = closing_tag.name()
    if keyword == "elif":
        return Branch(test, then, (_parse_branch(closing_tag, fragments),))
    if keyword == "else":
        return Branch(test, then, _parse_block(closing_tag, fragments, "endif"))
    closing_tag.end()
    return Branch(test, then, ())
