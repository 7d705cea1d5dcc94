"""Tests for chat template rendering and conversation round trips. All turns are synthetic."""

import hashlib

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from funnelhouse.distributed.ordered import MAX_GROUP_ROWS_CONF
from funnelhouse.llm.chat import (
    CHATML,
    INSTRUCT,
    format_conversations,
    digest_formatted_conversations,
    unescape,
)
from funnelhouse.llm.template_compiler import compile_template, fold_constants
from funnelhouse.llm.template_syntax import Constant, Name, Output, TemplateError, parse
from tests.llm.samples import EDGE_CASE_TEXTS, from_tuples, with_conflicting_columns

TURN_TYPES = {
    "conv_id": pa.int64(),
    "turn": pa.int64(),
    "role": pa.string(),
    "text": pa.string(),
}
MESSAGES = [{"role": "user", "content": " hi "}, {"role": "assistant", "content": "yo"}]
EDGE_CASE_FRAGMENTS = [
    *INSTRUCT.controls.values(),
    "\\",
    "<",
    "/s>",
    "[inst]",
    "[",
    " ",
    "\n",
    "é",
]


def make_turns(spark, rows):
    return from_tuples(spark, rows, **TURN_TYPES)


def wrap_in_message_loop(body):
    return "{% for m in messages %}" + body + "{% endfor %}"


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        (
            "{{ mark }}"
            + wrap_in_message_loop("{{ m['content'] | trim | upper }}")
            + ".",
            "#HIYO.",
        ),
        (
            wrap_in_message_loop(
                "{{ loop.index ~ '/' ~ loop.length }}{{ ', ' if not loop.last }}"
            ),
            "1/2, 2/2",
        ),
        (
            wrap_in_message_loop(
                "{% if m.role in ['a', 1] %}1{% elif loop.first %}2{% else %}3{% endif %}"
            ),
            "23",
        ),
        (
            wrap_in_message_loop(
                "{{ 1 + 7 % 4 - -1 == 5 and m.role not  in ['user'] or 'no' }}"
            ),
            "noTrue",
        ),
        (
            "{% set a = 1 %}"
            + wrap_in_message_loop(
                "{% if loop.first %}{% set a = 2 %}{% endif %}{{ a }}"
            ),
            "21",
        ),
        (wrap_in_message_loop(" {#- gone -#} a {{- '}}\\n\\'' -}} b"), "a}}\n'b" * 2),
        (
            wrap_in_message_loop("{{ m.__class__ }}{{ m.content.upper }}{{ [1][4] }}"),
            "",
        ),
    ],
)
def test_renders_template(source, expected):
    rendered = compile_template(source, {"mark": "#"}).render(MESSAGES, 0, 2)
    assert "".join(rendered.pieces) == expected


def test_folds_constants_and_eliminates_dead_branches():
    tree = parse(
        "a{{ bos | upper ~ (1 + 1) }}{% if debug %}{{ y }}{% else %}b{% endif %}{{ x }}"
    )
    bindings = {"bos": Constant("<s>"), "debug": Constant(False), "x": Name("x")}
    assert fold_constants(tree, bindings) == (
        Output(Constant("a<S>2b")),
        Output(Name("x")),
    )


@pytest.mark.parametrize(
    "body",
    [
        *[
            "{{ open('file') }}",
            "{{ m | eval }}",
            "{{ __builtins__ }}",
            "{% import os %}",
        ],
        *["{{ 1 % 0 }}", "{{ '%9d' % 1 }}"],
        *[
            "{% if m %}",
            "{{ 'open }}",
            "{{ }}",
            "{% endif %}",
            wrap_in_message_loop(""),
        ],
    ],
)
def test_rejects_unsafe_or_invalid_templates_at_compile_time(body):
    with pytest.raises(TemplateError):
        compile_template(wrap_in_message_loop(body), {})


@given(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join))
def test_escapes_all_control_tokens_reversibly(text):
    escaped = INSTRUCT.escape(text)
    assert not any(
        control.lower() in escaped.lower() for control in INSTRUCT.controls.values()
    )
    assert unescape(escaped) == text


def test_formats_text_and_loss_spans(spark):
    rows = [(1, 1, "assistant", "🔥<|im_end|>"), (1, 0, "user", "hi")]
    [(_, _, text, [(start, end)], _)] = format_conversations(
        make_turns(spark, rows), CHATML
    ).collect()
    answer = "🔥<\\|im_end|><|im_end|>"
    assert text == f"<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\n{answer}\n"
    assert text[start:end] == answer


def test_each_part_includes_total_part_count(spark):
    rows = [(length, n, "user", "hi") for length in (1, 3, 4) for n in range(length)]
    parts_df = format_conversations(make_turns(spark, rows), part_turns=3)
    actual = parts_df.select("conv_id", "part", "n_parts").collect()
    assert sorted(actual) == [(1, 0, 1), (3, 0, 1), (4, 0, 2), (4, 1, 2)]


@pytest.mark.parametrize(("part_turns", "group_rows"), [(256, "50000"), (3, "5")])
def test_edge_case_conversations_round_trip(spark, configure, part_turns, group_rows):
    configure({MAX_GROUP_ROWS_CONF: group_rows})
    roles = ["user", "assistant", "system", None, "[/ROLE] \n\\", "assistant", "User"]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_FRAGMENTS, "".join(EDGE_CASE_FRAGMENTS)]
    ordered_turns = {
        1: [(n, roles[n % 7], text) for n, text in enumerate(texts)],
        2: [*[(0, "assistant", "a")] * 2, (0, "user", "a"), (None, "assistant", "z")],
        None: [(5, "user", "no id")],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in ordered_turns.items()
        for turn in reversed(turns)
    ]
    turns_df = with_conflicting_columns(
        make_turns(spark, rows), "place", "content", "part"
    )
    digest_rows = digest_formatted_conversations(
        format_conversations(turns_df, INSTRUCT, part_turns)
    ).collect()
    assert len(digest_rows) == len(ordered_turns)
    for conv_id, *actual, formatted_chars in digest_rows:
        turns = ordered_turns[conv_id]
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        assert actual == [len(turns), digests[0], len(loss_text), digests[1]]
        assert conv_id or formatted_chars == len("<s>[INST] no id [/INST]")


def test_empty_input(spark):
    assert (
        digest_formatted_conversations(
            format_conversations(make_turns(spark, []))
        ).collect()
        == []
    )
