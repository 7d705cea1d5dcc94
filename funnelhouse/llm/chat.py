"""Render conversations as training text with a loss mask, using a compiled chat template."""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property, partial
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from funnelhouse.distributed.ordered import OrderedGroups, group_sum, group_row_number
from funnelhouse.llm.template_compiler import Template, compile_template
from funnelhouse.llm.texts import text_or_empty

_BATCH_ROWS = 512
_PART_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "n_parts": pa.int64(),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_PART_OR_DIGEST_SCHEMA = _PART_SCHEMA.append(
    pa.field("receipt", pa.struct(_DIGEST_SCHEMA))
)


@dataclass(frozen=True)
class ChatFormat:
    """A chat template (see `template_syntax`) and the variables it can reference."""

    template: str
    # Control tokens that only the template may emit. They are escaped in roles and message content.
    controls: Mapping[str, str]
    options: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if any(len(token) < 2 or "\\" in token for token in self.controls.values()):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )

    def compile(self) -> Template:
        """Compile the template with the control tokens and options as constants."""
        return compile_template(self.template, {**self.options, **self.controls})

    def escape(self, text: str) -> str:
        r"""Escape backslashes and control tokens (case-insensitive): `</s>` becomes `<\/s>`."""
        return self._escaped.sub(r"\g<0>\\", text)

    @cached_property
    def _escaped(self) -> re.Pattern:
        token_patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.controls.values()
        )
        return re.compile("|".join([r"\\", *token_patterns]), re.ASCII | re.IGNORECASE)


def unescape(text: str) -> str:
    """Undo `ChatFormat.escape`."""
    return re.sub(r"(?s)\\(.)", r"\1", text)


INSTRUCT = ChatFormat(
    """
    {{- bos -}}
    {%- for message in messages -%}
        {%- if message.role == 'user' -%}
            {{ inst }} {{ message.content }} {{ end_inst }}
        {%- elif message.role == 'assistant' -%}
            {{ reply }} {% generation %}{{ message.content }}{% endgeneration %}{{ eos }}
        {%- else -%}
            {{ role ~ message.role ~ end_role }} {{ message.content ~ eos }}
        {%- endif -%}
    {%- endfor -%}
    {{- reply ~ ' ' if add_generation_prompt -}}
    """,
    {
        "bos": "<s>",
        "eos": "</s>",
        "inst": "[INST]",
        "end_inst": "[/INST]",
        "reply": "[REPLY]",
        "role": "[ROLE]",
        "end_role": "[/ROLE]",
    },
    {"add_generation_prompt": False},
)
_INSTRUCT_TURN_RE = re.compile(
    r"\[INST\] (?P<user>.*?) \[/INST\]"
    r"|\[REPLY\] (?P<assistant>.*?)</s>"
    r"|\[ROLE\](?P<role>.*?)\[/ROLE\] (?P<other>.*?)</s>",
    re.DOTALL,
)

CHATML = ChatFormat(
    r"""
    {%- for message in messages -%}
        {{ start ~ message.role ~ '\n' }}
        {%- if message.role == 'assistant' -%}
            {% generation %}{{ message.content ~ end }}{% endgeneration %}
        {%- else -%}
            {{ message.content ~ end }}
        {%- endif -%}
        {{ '\n' }}
    {%- endfor -%}
    {{- start ~ 'assistant\n' if add_generation_prompt -}}
    """,
    {"start": "<|im_start|>", "end": "<|im_end|>"},
    {"add_generation_prompt": False},
)


def format_conversations(
    turns_df: DataFrame, chat_format: ChatFormat = INSTRUCT, part_turns: int = 256
) -> DataFrame:
    """Render `(conv_id, turn, role, text)` rows as `(conv_id, part, text, loss_spans, n_parts)`.

    To support any length, conversations are split into parts of up to `part_turns` turns, numbered
    from 0. Concatenating the parts in order gives the full text. Loss spans are code point offsets
    within a part, end exclusive.

    Turns are ordered by `turn` (nulls last), then by role and text; duplicate rows are kept. A null
    role or text is treated as empty, rows with a null `conv_id` form one conversation, and other
    columns are ignored. Empty input produces no rows.
    """
    template = chat_format.compile()
    render = partial(
        _render_part, template=template, chat_format=chat_format, part_turns=part_turns
    )
    normalized_df = turns_df.select(
        F.col("conv_id").cast("bigint"),
        F.isnull("turn").alias("is_unplaced"),
        "turn",
        F.make_valid_utf8(F.coalesce("role", F.lit(""))).alias("role"),
        text_or_empty().alias("content"),
    )
    ordered_groups = OrderedGroups.of(
        normalized_df, ["conv_id"], ["is_unplaced", "turn", "role", "content"]
    )
    numbered_df = ordered_groups.annotate(
        place=group_row_number(), length=group_sum(F.lit(1))
    ).rows()
    part_index = F.expr(f"(place - 1) DIV {part_turns} AS part")
    parts_df = numbered_df.groupBy("conv_id", part_index, "length").agg(
        F.sort_array(F.collect_list(F.struct("place", "role", "content"))).alias(
            "messages"
        )
    )
    return _map_rows(parts_df, partial(map, render), _PART_SCHEMA)


def digest_formatted_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse `INSTRUCT` parts into one digest per conversation, for validation against the source.

    `turns_sha256` hashes the role and text, each followed by a newline, of all `n_turns` turns.
    `loss_chars` and `loss_sha256` are the length and hash of the unescaped text in the loss spans,
    and `formatted_chars` counts the rendered code points. Single-part conversations are hashed
    map-side, so their text is not shuffled. Hashing is sequential, so the parts of a longer
    conversation stream through one task in constant memory.
    """
    pre_aggregated_df = _map_rows(
        formatted_df, partial(map, _digest_if_single_part), _PART_OR_DIGEST_SCHEMA
    )
    sorted_df = pre_aggregated_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return _map_rows(sorted_df, _iter_digests, _DIGEST_SCHEMA)


def _render_part(
    part: dict, template: Template, chat_format: ChatFormat, part_turns: int
) -> tuple:
    messages = (
        {key: chat_format.escape(message[key]) for key in ("role", "content")}
        for message in part["messages"]
    )
    rendered = template.render(
        messages, part["messages"][0]["place"] - 1, part["length"]
    )
    part_count = -(-part["length"] // part_turns)
    return (
        part["conv_id"],
        part["part"],
        "".join(rendered.pieces),
        rendered.generated,
        part_count,
    )


def _digest_if_single_part(part: dict) -> tuple:
    if part["n_parts"] == 1:
        part |= {
            "receipt": _digest_conversation(part["conv_id"], [part]),
            "text": None,
            "loss_spans": None,
        }
    return tuple(map(part.get, _PART_OR_DIGEST_SCHEMA.names))


def _iter_digests(rows: Iterator[dict]) -> Iterator[tuple]:
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        first_part = next(parts)
        digest = first_part["receipt"]
        yield (
            tuple(digest.values())
            if digest
            else _digest_conversation(conv_id, chain([first_part], parts))
        )


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    turn_count = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for turn in _INSTRUCT_TURN_RE.finditer(part["text"]):
            role = turn["role"] if turn.lastgroup == "other" else turn.lastgroup
            turns_hash.update(unescape(f"{role}\n{turn[turn.lastgroup]}\n").encode())
            turn_count += 1
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        conv_id,
        turn_count,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _map_rows(
    rows: DataFrame,
    partition_func: Callable[[Iterator[dict]], Iterable[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    """Stream each partition's rows through `partition_func`, in small batches to limit memory."""
    return rows.mapInArrow(
        lambda batches: _to_batches(partition_func(_to_rows(batches)), schema),
        from_arrow_schema(schema),
    )


def _to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield from batch.slice(start, _BATCH_ROWS).to_pylist()


def _to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch_rows in batched(rows, _BATCH_ROWS):
        yield pa.record_batch(list(zip(*batch_rows)), schema=schema)
