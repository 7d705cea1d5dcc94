"""Tests for language identification: cross-parsing correctness and held-out accuracy."""

import math
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelhouse.llm.language import (
    SuffixAutomaton,
    identify_languages,
    filter_identified,
    train_language_models,
)
from tests.llm.samples import (
    SYLLABLES,
    make_documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)


def make_labeled_documents(seeds, size):
    return [
        {"text": prose(seed, size, lang), "lang": lang}
        for seed in seeds
        for lang in SYLLABLES
    ]


@pytest.fixture(scope="module")
def languages(spark):
    unusable_rows = [
        {"text": "12 + 3", "lang": "digits"},
        {"text": None, "lang": "silence"},
    ]
    docs = make_documents(
        spark,
        [
            *make_labeled_documents(range(40), 80),
            *unusable_rows,
            *make_edge_case_rows(),
        ],
    )
    return train_language_models(docs, sample_bytes=20_000)


def longest_match_phrases(text, sample):
    phrase_count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        phrase_count, start = phrase_count + 1, end
    return phrase_count


@settings(deadline=None)
@given(
    st.text("ab c", max_size=40),
    st.text("ab cd", min_size=1, max_size=30),
    st.integers(1, 9),
)
def test_phrase_count_matches_greedy_parse_across_chunks(sample, text, chunk_bytes):
    text *= chunk_bytes
    columns = np.frombuffer(text.encode(), np.uint8).reshape(-1, chunk_bytes).T
    is_continuation = np.arange(columns.shape[1]) > 0
    phrase_counts = SuffixAutomaton.of(sample.encode()).count_phrases(
        columns, is_continuation
    )
    assert phrase_counts.sum() == longest_match_phrases(text, sample)


def test_predictions_match_reference_and_break_ties_alphabetically(spark):
    def normalize_to_bytes(text):
        return "".join(f"{word} " for word in re.findall(r"\w+", text)).encode()

    samples = {
        lang: normalize_to_bytes(prose(1, 900, lang))[:3000] for lang in SYLLABLES
    }
    samples["twin"] = samples["south"]
    texts = [f"{prose(n, 150 * n)} {prose(n, 700, 'south')}" for n in range(2, 16, 3)]
    automata = {lang: SuffixAutomaton.of(sample) for lang, sample in samples.items()}
    predictions = identify_languages(make_documents(spark, texts), automata).collect()
    assert {row.lang_pred for row in predictions} == {"north", "south"}
    for row in predictions:
        text = normalize_to_bytes(row.text)
        counts = sorted(
            (longest_match_phrases(text, sample), lang)
            for lang, sample in samples.items()
        )
        min_count, expected_lang = counts[0]
        probability = 1 / sum(math.exp(min_count - count) for count, _ in counts)
        assert row.lang_pred == expected_lang
        assert row.score == pytest.approx(probability * (1 - min_count / len(text)))


def test_training_sample_size_is_bounded(languages):
    assert set(languages) == set(SYLLABLES)
    assert all(
        2000 < automaton.sample_bytes <= 4000 for automaton in languages.values()
    )


def test_held_out_accuracy(spark, languages):
    rows = [
        row | {"text": row["text"].upper()}
        for row in make_labeled_documents(range(100, 200), 5)
    ]
    predictions = identify_languages(make_documents(spark, rows), languages).collect()
    assert (
        np.mean([row.lang_pred == row.lang and row.score > 0.5 for row in predictions])
        >= 0.98
    )


def test_handles_edge_case_rows_and_scores_long_text_in_full(spark, languages):
    mostly_south = {"doc_id": 1, "text": f"{prose(1, 3000)} {prose(2, 9000, 'south')}"}
    docs = make_documents(
        spark,
        [mostly_south, {"doc_id": 2, "text": "12 + 3 🔥"}, *make_edge_case_rows()],
    )
    predictions = identify_languages(
        with_conflicting_columns(docs, "score", "LANG_PRED"), languages
    ).collect()
    assert len(predictions) == 2 + len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in predictions
    )
    lang_by_id = {row.doc_id: row.lang_pred for row in predictions}
    assert {doc_id for doc_id, lang in lang_by_id.items() if lang == "und"} == {
        2,
        9000,
        9001,
        9002,
    }
    assert (lang_by_id[1], lang_by_id[None], lang_by_id[9200]) == (
        "south",
        "north",
        "north",
    )


def test_filter_drops_unknown_scripts_and_fills_labels(spark, languages):
    rows = [{"doc_id": 5, "text": prose(500)}, "これは作り話です", None]
    docs = with_conflicting_columns(make_documents(spark, rows), "score")
    identified_df = filter_identified(docs, languages)
    assert identified_df.dtypes == docs.dtypes and identified_df[
        "doc_id", "lang"
    ].collect() == [(5, "north")]


def test_empty_training_set(spark):
    empty_models = train_language_models(make_documents(spark, []))
    assert identify_languages(make_documents(spark, []), empty_models).collect() == []
    assert identify_languages(make_documents(spark, ["ka"]), empty_models).first()[
        -2:
    ] == ("und", 0.0)
