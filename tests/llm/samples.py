"""Small test corpora. All texts, numbers and credentials in this directory are synthetic."""

import random
import re

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "north": "ka ki ko ta ti to ma mi mo ra ri ro sa si so".split(),
    "south": "ble dre fen gul hén jus lle nup quo vel wé zed ka ta".split(),
    "east": "ба ве го ду жи зо ли му не по ры ся".split(),
}
# Null and empty text, all ASCII whitespace, one word, multibyte characters, and a very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "Ka",
    "É b \x1c\x00 🔥\r\n\r\nİ ß",
    "x" * 300_000,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def prose(seed, word_count=120, lang="north"):
    """Generate seeded random sentences in a synthetic language."""
    rng = random.Random(seed)
    words = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(word_count)
    )
    return "".join(
        "".join(word) + rng.choice([*"       ", ", ", ".\n"]) for word in words
    ).strip()


def make_documents(spark, rows):
    """Create a documents DataFrame from dicts or plain texts, which use their index as `doc_id`."""
    rows = [
        row if isinstance(row, dict) else {"doc_id": i, "text": row}
        for i, row in enumerate(rows)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENT_SCHEMA))


def from_tuples(spark, rows, **column_types):
    """Create a DataFrame from tuples with the given column names and Arrow types."""
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(column_types)))


def make_edge_case_rows():
    """Build rows with edge-case and long texts, nulls in every column, and a duplicate id and row."""
    rows = [
        {"doc_id": 9000 + i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    base_row = {"doc_id": 9100, "text": prose(9100), "lang": "north", "source": "web"}
    return [
        dict.fromkeys(DOCUMENT_SCHEMA.names) | row
        for row in (
            *rows,
            *(base_row, base_row, base_row | {"text": prose(9101)}),
            base_row | {"doc_id": None, "text": prose(9102)},
            base_row | {"doc_id": 9200, "text": prose(9103, 30_000)},
        )
    ]


def with_conflicting_columns(docs, *names):
    """Add columns of an unhashable type whose names collide with those used by operators."""
    return docs.selectExpr(
        "*", *(f"map(1, 2) AS `{name}`" for name in ("a.b", "row", *names))
    )


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)
