"""Tests for plain and obfuscated PII detection. All addresses and numbers are synthetic."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelhouse.llm.personal_data import detect_pii, find_spans, redact_pii
from funnelhouse.llm.secret_scan import RULES
from tests.llm.samples import (
    make_documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

OBFUSCATED_PII = {
    "ann [at] mail (dot) example": "email",
    "ann dot lee at mail dot example": "email",
    "ann  [at]  mail \t[ dot ]  example": "email",
    "ann_at_mail_dot_example": "email",
    "ann AT mail.example": "email",
    "ａｎｎ＠ｍａｉｌ．ｅｘａｍｐｌｅ": "email",
    "\N{CYRILLIC SMALL LETTER A}nn@m\N{ZERO WIDTH SPACE}ail.example": "email",
    "192[.]0[.]2[.]1": "ip",
    "one nine two dot zero dot two dot one": "ip",
    "Four" + " one" * 15: "card",
    "4111 1111 one 111 ١١١١": "card",
    "plus one two zero two five five five zero one four three": "phone",
    "+49 drei null 555 ① 234": "phone",
}
NON_PII_TEXTS = [
    "look at example.com",
    "one of two",
    "v. 1.2.3",
    "4111 1111 1111 1112",
    "[at] home",
]
NON_PII_TEXTS += ["row.CREATED_AT_UTC.year", "look_at_me.py"]
TEXT_FRAGMENTS = [
    *"a_@.+- (é🔥",
    "b@c.d",
    "1.2.",
    "255",
    "0256",
    "4" + "1" * 15,
    "+12025",
    " one",
    "[at]",
]


def is_luhn_valid(digits):
    doubled = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0


def reference_pii_spans(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda *_: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda address, _: max(map(int, address.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, digits: 13 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 9 <= len(digits) <= 15),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    ]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_plain_spans_match_reference_regexes(text):
    assert [
        span[:3] for span in find_spans(text) if not span.disguised
    ] == reference_pii_spans(text)


def test_obfuscated_spans_have_exact_source_offsets(spark):
    texts = [
        f"é said {obfuscated}; bye" for obfuscated in OBFUSCATED_PII
    ] + NON_PII_TEXTS
    results = detect_pii(make_documents(spark, texts)).collect()
    spans = [
        (row.text[s.start : s.end], s.kind)
        for row in results
        for s in row.personal_data
    ]
    assert sorted(spans) == sorted(OBFUSCATED_PII.items())


def test_phone_span_excludes_adjacent_number_words():
    assert find_spans("un +1 202 555 0143 un ami") == [("phone", 3, 18, False)]


@pytest.mark.parametrize(
    "piece", ["a", "1", "1.", "a@", " at a", "one ", "+1 ", " ", "_"]
)
def test_long_runs_take_linear_time(piece):
    start_time = time.process_time()
    find_spans("@" + piece * 100_000)
    # A quadratic search would take many minutes.
    assert time.process_time() - start_time < 20


def get_char_variants(char):
    """Return a strategy that generates plain and obfuscated forms of a character."""
    fullwidth = chr(ord(char) + 0xFEE0)
    substitutions = {
        "@": [" [at] ", "(at)", "  <AT>  "],
        ".": [" dot ", "[.]", "  (dot)  ", "_dot_"],
    }
    return st.sampled_from([char, fullwidth, *substitutions.get(char, [])])


@settings(deadline=None)
@given(
    st.sampled_from([("ann.lee@mail.example", "email"), ("192.0.2.17", "ip")]),
    st.data(),
)
def test_mixed_obfuscations_map_to_source_offsets(identifier, data):
    plain, kind = identifier
    obfuscated = "".join(data.draw(get_char_variants(char)) for char in plain)
    spans = [span[:3] for span in find_spans(f"🔥 ask; {obfuscated}; bye")]
    assert (kind, 7, 7 + len(obfuscated)) in spans
    assert all(7 <= start and end <= 7 + len(obfuscated) for _, start, end in spans)


def test_redacts_secrets_and_pii_in_one_pass(spark):
    docs = make_documents(
        spark, ["ann@mail.example has token = abcdef123, ok", "no secret", None]
    )
    texts = [row.text for row in sorted(redact_pii(docs, RULES).collect())]
    assert texts == ["[EMAIL] has [SECRET], ok", "no secret", None]


def test_redaction_changes_only_pii_spans(spark):
    pii_text = f"{prose(1, 20_000)} 🔥 192.0.2.1@mail.example, ann (at) mail.example"
    expected_text = pii_text.partition("🔥")[0] + "🔥 [EMAIL], [EMAIL]"
    docs = with_conflicting_columns(
        make_documents(spark, [pii_text, *make_edge_case_rows()]),
        "redacted",
        "personal_data",
    )
    redacted_df = redact_pii(docs)
    assert redacted_df.dtypes == docs.dtypes
    expected = [
        (0, expected_text),
        *((row["doc_id"], row["text"]) for row in make_edge_case_rows()),
    ]
    assert sort_rows(row[:2] for row in redacted_df.collect()) == sort_rows(expected)
    assert all(row.personal_data == [] for row in detect_pii(redacted_df).collect())


def test_empty_input(spark):
    assert detect_pii(make_documents(spark, [])).collect() == []
