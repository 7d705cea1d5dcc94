"""Check that reading a file in blocks across tasks gives the same result as reading it whole.

All documents are synthetic, and some are deliberately corrupted.
"""

import csv
import gzip
import io
import json
import random
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from funnelhouse.distributed.ordered import MAX_GROUP_ROWS_CONF
from funnelhouse.sources import csv_files, json_documents
from funnelhouse.sources.csv_files import read_csv_location, read_staged_csv
from funnelhouse.sources.json_documents import explode_list_elements
from funnelhouse.sources.json_files import profile_json
from funnelhouse.sources.text_files import BLOCK_SETTING, WHOLE_FILE_SETTING, TextFiles
from tests.support.load_model import INVALID, parse_json
from tests.support.tables import assert_same_rows, at, create_dataframe, collect_rows

TINY_BLOCK_CONFIG = {WHOLE_FILE_SETTING: "0", BLOCK_SETTING: "9"}
JSON_EDGE_CASE_STRINGS = [
    "},{",
    '"},{"',
    "\\",
    '\\\\"',
    "]}",
    "[{",
    ", {",
    "ёж 🔥",
    "\n",
]


def generate_json_value(rng, depth):
    """Generate random JSON text with structural characters in strings and duplicate root keys."""
    kind = rng.choice(["[{", "[[{s", "[{{{s", "[{{{s", "s"][depth])
    if kind == "s":
        return json.dumps(
            rng.choice([*JSON_EDGE_CASE_STRINGS, 1.5, None]), ensure_ascii=False
        )
    values = [
        generate_json_value(rng, depth + 1) for _ in range(rng.randint(0, 6 - depth))
    ]
    separator = rng.choice([",", ", ", "\r\n,\t"])
    if kind == "[":
        return f"[{separator.join(values)}]"
    keys = (json.dumps(rng.choice(["", "a", "leads", "data", "},{"])) for _ in values)
    return (
        "{"
        + separator.join(f"{key}: {value}" for key, value in zip(keys, values))
        + "}"
    )


def generate_json_documents():
    rng = random.Random(3)
    valid = [generate_json_value(rng, 0) for _ in range(90)]
    mutation_points = ((text, rng.randrange(len(text))) for text in valid)
    corrupted = [
        text[:n] + rng.choice(["", *',"{}[]\\']) + text[n + 1 :]
        for text, n in mutation_points
    ]
    record = '{"id": 1, "name": "padding"}'
    return [
        *valid,
        *corrupted,
        *(
            "",
            " ",
            "5",
            '"},{"',
            f"\ufeff [{record},{record}]",
            "[" + "7, " * 40 + "7]",
        ),
        *(f"[{record}]{{", f"[,{record}]", f"[{record},", f"[{record}],[1,{record}]"),
        f'{{"a": {{"b": {record},{record}}}}}',
    ]


def on_disk(directory, bodies):
    for n, body in enumerate(bodies):
        (directory / str(n)).write_bytes(body.encode())
    return str(directory)


def numbered_by_name(rows):
    return rows.withColumn("n", F.regexp_extract("path", r"(\d+)$", 1).cast("bigint"))


def in_table(spark, bodies):
    rows = [{"file_id": n, "n": n, "body": body} for n, body in enumerate(bodies)]
    return create_dataframe(
        spark, rows, {"file_id": "bigint", "n": "bigint", "body": "string"}
    )


@pytest.mark.parametrize("place", ["table", "disk"])
def test_json_read_in_blocks_matches_reference_parser(
    spark, configure, tmp_path, place
):
    bodies = generate_json_documents()
    configure(TINY_BLOCK_CONFIG)
    if place == "table":
        files = TextFiles.in_table(in_table(spark, bodies))
    else:
        files = TextFiles.on_disk(spark, on_disk(tmp_path, bodies)).describe(
            numbered_by_name
        )
    actual = explode_list_elements(files).orderBy("element_no").collect()
    for n, body in enumerate(bodies):
        root, file_rows = parse_json(body.removeprefix("\ufeff")), [
            row for row in actual if row.n == n
        ]
        assert {row.root_type == "invalid" for row in file_rows} == {
            root is INVALID
        }, body
        members = root.items() if isinstance(root, dict) else [(None, root)]
        expected = [
            (key, element)
            for key, value in members
            if isinstance(value, list)
            for element in value
        ]
        file_rows = [row for row in file_rows if row.element is not None]
        assert [
            (row.list_key, json.loads(row.element)) for row in file_rows
        ] == expected, body
        assert [row.element_no for row in file_rows] == list(
            range(1, len(file_rows) + 1)
        )
        ordinals = [row.ordinal for row in file_rows if row.element.startswith("{")]
        assert ordinals == list(range(1, len(ordinals) + 1))


def test_json_profiles_are_independent_of_block_size(spark, configure):
    files_df = in_table(spark, generate_json_documents())
    expected = collect_rows(profile_json(TextFiles.in_table(files_df)))
    configure(TINY_BLOCK_CONFIG | {WHOLE_FILE_SETTING: "50", BLOCK_SETTING: "64"})
    assert_same_rows(profile_json(TextFiles.in_table(files_df)), expected)


def spy_on_file_splits(monkeypatch, module):
    """Spy on `cut_into_parts`; return a function that reports the max part size and task count."""
    original_split = module.cut_into_parts
    monkeypatch.setattr(module, "cut_into_parts", Mock(wraps=original_split))
    aggregations = F.max(F.octet_length("text")), F.count_distinct("task")

    def get_split_stats():
        parts_df = original_split(*module.cut_into_parts.call_args.args)
        return (
            parts_df.withColumn("task", F.spark_partition_id())
            .agg(*aggregations)
            .first()
        )

    return get_split_stats


def test_large_json_is_read_and_split_across_tasks(
    spark, configure, tmp_path, monkeypatch
):
    leads = [
        {"id": n, "name": JSON_EDGE_CASE_STRINGS[n % 9], "tags": [{}, {}]}
        for n in range(1, 30_001)
    ]
    (tmp_path / "leads.json").write_text(
        json.dumps({"total": 1, "leads": leads}, indent=1)
    )
    configure(
        {WHOLE_FILE_SETTING: "100000", "spark.sql.files.maxPartitionBytes": "200000"}
    )
    configure({MAX_GROUP_ROWS_CONF: "20"})
    get_split_stats = spy_on_file_splits(monkeypatch, json_documents)
    files = TextFiles.on_disk(spark, str(tmp_path))
    matches_expected = (
        "ordinal = int(get_json_object(element, '$.id')) AND list_key = 'leads'"
    )
    assert explode_list_elements(files).groupBy(
        F.expr(matches_expected)
    ).count().collect() == [(True, 30_000)]
    blocks_df = json_documents.cut_into_parts.call_args.args[0]
    max_part_bytes, num_tasks = get_split_stats()
    assert (
        blocks_df.select("split").distinct().count() > 10
        and num_tasks == 8
        and max_part_bytes < 100_000
    )


def test_compressed_json_is_split_into_blocks(spark, configure, tmp_path):
    (tmp_path / "leads.json.gz").write_bytes(
        gzip.compress(json.dumps([{"id": 1}] * 500).encode())
    )
    configure(TINY_BLOCK_CONFIG)
    profile_df = profile_json(TextFiles.on_disk(spark, str(tmp_path))).drop("file_id")
    assert profile_df.collect() == [("array", 500, 500, "object", "id")]


def generate_csv_files():
    rng = random.Random(4)
    cells = [
        "",
        "ёж",
        '5" disk',
        '"a;b"',
        '"two\nlines"',
        '"""\r\n"""',
        '"\n\n;"x"',
        '";"',
    ]

    def generate_lines():
        for _ in range(rng.randint(0, 12)):
            yield ";".join(rng.choices(cells, k=rng.randint(0, 4))) + rng.choice(
                ["\n", "\r\n"]
            )

    headers = ["a;b\n", "\ufeffb;x;a\r\n", '\n\n"x\ny";"a"\n', ""]
    endings = ["", "1;2", '1;"never\nclosed\n']
    return [
        rng.choice(headers) + "".join(generate_lines()) + rng.choice(endings)
        for _ in range(120)
    ]


def parse_expected_csv_rows(file_id, body):
    buffer = io.StringIO(body.removeprefix("\ufeff"), newline="")
    header, *rows = list(filter(None, csv.reader(buffer, delimiter=";"))) or [[]]
    defaults = {"n": file_id, "a": "", "b": "", "header": None}
    data_rows = (
        defaults | dict(zip(header, row)) | {"row_no": k}
        for k, row in enumerate(rows, 1)
    )
    return [defaults | {"row_no": 0, "header": header}, *data_rows]


def read_folder(spark, directory, columns):
    return read_csv_location(
        spark, directory, columns, kind="", slug="", staged_at=at("2024-01-01")
    )


@pytest.mark.parametrize("place", ["table", "disk"])
def test_csv_read_in_blocks_matches_reference_parser(spark, configure, tmp_path, place):
    bodies = [*generate_csv_files(), "", "\n" * 30]
    configure(TINY_BLOCK_CONFIG)
    if place == "table":
        metadata = dict.fromkeys(
            ["client_slug", "kind", "staged_at", "is_incremental"], F.lit("")
        )
        lines_df = read_staged_csv(in_table(spark, bodies).withColumns(metadata), "ab")
        lines_df = lines_df.withColumnRenamed("file_id", "n")
    else:
        lines_df = numbered_by_name(read_folder(spark, on_disk(tmp_path, bodies), "ab"))
    expected = [
        line
        for n, body in enumerate(bodies)
        for line in parse_expected_csv_rows(n, body)
    ]
    assert_same_rows(lines_df["n", "row_no", "header", "a", "b"], expected)


def test_large_csv_is_read_and_split_across_tasks(
    spark, configure, tmp_path, monkeypatch
):
    rows = "".join(
        f'{n};"it says:\n{n + 1};""no row""\n"\r\n' for n in range(1, 60_001)
    )
    (tmp_path / "leads.csv").write_text(
        f"id;name\r\n{rows}", encoding="utf-8-sig", newline=""
    )
    configure(
        {WHOLE_FILE_SETTING: "100000", "spark.sql.files.maxPartitionBytes": "200000"}
    )
    get_split_stats = spy_on_file_splits(monkeypatch, csv_files)
    lines_df = read_folder(spark, str(tmp_path), ["id", "name"]).where("row_no > 0")
    matches_expected = F.expr(
        """row_no = id AND name = printf('it says:\n%d;"no row"\n', row_no + 1)"""
    )
    assert lines_df.groupBy(matches_expected).count().collect() == [(True, 60_000)]
    max_part_bytes, num_tasks = get_split_stats()
    assert num_tasks == 8 and max_part_bytes < 100_000


def test_finds_column_after_many_blank_columns(spark, tmp_path):
    for num_blanks in (47, 30_000):
        (tmp_path / f"{num_blanks}.csv").write_text(
            f"id;{';' * num_blanks}price\n1;{';' * num_blanks}77\n"
        )
    lines_df = read_folder(spark, str(tmp_path), ["id", "price"]).where("row_no > 0")
    assert lines_df["id", "price"].collect() == [("1", "77")] * 2
