"""Tests that histogram-based sequence packing matches best-fit decreasing and is lossless."""

import os
import pickle
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from funnelhouse.distributed.ordered import MAX_GROUP_ROWS_CONF
from funnelhouse.llm import queries
from funnelhouse.llm.packing import (
    TOKEN_ID_DTYPE,
    split_into_pieces,
    pack_documents,
    assign_pieces_to_sequences,
    plan_slots,
)
from funnelhouse.llm.tokens import Encoder, Vocabulary, create_encoder_cache
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

WORDS = queries.VOCABULARY


@pytest.fixture(scope="module")
def plain_ids():
    """Return a reference encoder that tokenizes the full text and appends the EOS token ID."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    names = (WORDS.path, "byte_bpe_50k.json")
    tokenizers = {
        name: Tokenizer.from_file(f"{tokenizer_dir}/{name}") for name in names
    }

    def encode(text, vocabulary=WORDS):
        encoded = tokenizers[vocabulary.path].encode(
            text or "", add_special_tokens=False
        )
        return [*encoded.ids, vocabulary.end_id]

    return encode


def best_fit_decreasing(lengths, capacity):
    """Pack pieces one at a time with best-fit decreasing and return sorted sequence lengths."""
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        if candidates := [
            used for used in sequence_lengths if used + length <= capacity
        ]:
            sequence_lengths[sequence_lengths.index(max(candidates))] += length
        else:
            sequence_lengths.append(length)
    return sorted(sequence_lengths)


def validate_sequence_fills(placements):
    """Assert (sequence, offset, length) tuples are contiguous; return sorted sequence lengths."""
    sequence_lengths = Counter()
    for sequence, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 25)))
@settings(deadline=None)
def test_plan_matches_best_fit_decreasing(histogram):
    placements, ranks = [], defaultdict(list)
    for length, first_rank, count, per_sequence, sequence, offset in plan_slots(
        histogram, 40
    ):
        ranks[length] += range(first_rank, first_rank + count)
        for n in range(count):
            placements.append(
                (
                    sequence + n // per_sequence,
                    offset + n % per_sequence * length,
                    length,
                )
            )
    assert ranks == {length: list(range(count)) for length, count in histogram.items()}
    assert validate_sequence_fills(placements) == best_fit_decreasing(
        Counter(histogram).elements(), 40
    )


def test_plan_size_is_bounded_for_a_trillion_pieces():
    histogram = {length: 10**12 // (length + 10) for length in range(1, 4097)}
    plan = plan_slots(histogram, 4096)
    sequence_count = max(
        slots.first_sequence + slots.count // slots.abreast for slots in plan
    )
    assert len(plan) <= 2 * 4096 * 12
    assert (
        sum(length * count for length, count in histogram.items())
        > 0.999 * 4096 * sequence_count
    )


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        plan_slots({9: 1}, 8)


@pytest.mark.parametrize("remembered_bytes", [0, 200, 2**20])
def test_per_word_encoding_matches_full_text_encoding(plain_ids, remembered_bytes):
    vocabulary = Vocabulary(
        WORDS.path, 1, by_word=True, remembered_bytes=remembered_bytes
    )
    encoder = Encoder(vocabulary, create_encoder_cache(vocabulary))
    fragments = [*" \n\v\xa0\x1c\u0301eİ7!", "ΑΣ", "'s", "<|endoftext|>"]

    @given(
        st.lists(
            st.text() | st.lists(st.sampled_from(fragments)).map("".join), min_size=1
        )
    )
    @settings(deadline=None)
    def assert_matches_reference(texts):
        ids, sizes = encoder.encode(pa.array(texts))
        ids_per_text = np.split(ids, np.cumsum(sizes)[:-1])
        assert [text_ids.tolist() for text_ids in ids_per_text] == list(
            map(plain_ids, texts)
        )

    assert_matches_reference()


@pytest.mark.parametrize(
    "vocabulary", [WORDS, Vocabulary("byte_bpe_50k.json", end_id=50256)]
)
def test_packed_documents_round_trip(spark, plain_ids, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 255,
        "a " * 256,
        *(prose(n, 3 * n) for n in range(60)),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts), "length", "ids", "size", "piece"
    )
    pieces, placements = defaultdict(dict), []
    for sequence in pack_documents(docs, vocabulary, 256).collect():
        ids = np.frombuffer(sequence.ids, TOKEN_ID_DTYPE).tolist()
        assert len(ids) == sequence.length
        for offset, doc_id, piece, length in sequence.pieces:
            pieces[doc_id][piece] = ids[offset : offset + length]
            placements.append((sequence.sequence_id, offset, length))
    for doc_id, text in enumerate(texts):
        ids = plain_ids(text, vocabulary)
        assert pieces[doc_id] == {
            n // 256: ids[n : n + 256] for n in range(0, len(ids), 256)
        }
    assert validate_sequence_fills(placements) == best_fit_decreasing(
        [placement[2] for placement in placements], 256
    )


def test_null_and_duplicate_doc_ids_get_separate_slots(spark, plain_ids):
    placements = assign_pieces_to_sequences(
        split_into_pieces(make_documents(spark, make_edge_case_rows()), WORDS, 4096),
        4096,
    ).collect()
    expected = [
        (row["doc_id"], token)
        for row in make_edge_case_rows()
        for token in plain_ids(row["text"])
    ]
    actual = (
        (row.doc_id, token)
        for row in placements
        for token in np.frombuffer(row.ids, TOKEN_ID_DTYPE)
    )
    assert Counter(actual) == Counter(expected)
    assert (
        max(
            validate_sequence_fills(
                (row.sequence_id, row.offset, row.length) for row in placements
            )
        )
        == 4096
    )


def test_splitting_skewed_length_group_preserves_placements(spark, configure):
    columns = "id AS doc_id", "0 AS piece", "if(id % 2 = 0, 7, 1 + id % 49) AS length"
    pieces_df = with_conflicting_columns(
        spark.range(3000).selectExpr(*columns), "offset", "rank", "serial"
    )

    def collect_placements(df):
        return sorted(
            assign_pieces_to_sequences(df, 50)[
                "sequence_id", "offset", "length", "doc_id"
            ].collect()
        )

    baseline = collect_placements(pieces_df)
    configure({MAX_GROUP_ROWS_CONF: "100"})
    assert collect_placements(pieces_df.repartition(3)) == baseline
    assert validate_sequence_fills(row[:3] for row in baseline) == best_fit_decreasing(
        [row.length for row in baseline], 50
    )


def test_broadcast_cache_does_not_require_package_on_executors(plain_ids):
    assert b"funnelhouse" not in pickle.dumps(create_encoder_cache(WORDS))


def test_empty_input(spark, plain_ids):
    assert pack_documents(make_documents(spark, []), WORDS, 4096).collect() == []


def test_packed_pieces_query_on_sample_data(spark, data_root, plain_ids):
    expected = []
    for row in pq.read_table(data_root / "sf0.01/documents.parquet").to_pylist():
        ids = np.array(plain_ids(row["text"]), "<u4")
        for piece, token_ids in enumerate(np.split(ids, range(4096, len(ids), 4096))):
            expected.append(
                (
                    row["doc_id"],
                    piece,
                    4096 * piece,
                    len(token_ids),
                    zlib.crc32(token_ids),
                )
            )
    result_df = queries.packed_pieces(spark, str(data_root / "sf0.01"))
    assert ", ".join(map(" ".join, result_df.dtypes)) == (
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint,"
        " sequence_id bigint, offset bigint"
    )
    rows = result_df.collect()
    assert sort_rows(row[:5] for row in rows) == sort_rows(expected)
    sequence_lengths = validate_sequence_fills(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert sequence_lengths == best_fit_decreasing([row.length for row in rows], 4096)
