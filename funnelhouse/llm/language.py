"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's sample, which the
sample's suffix automaton finds in one step per byte. The phrase count, scaled by the bits needed
to encode a phrase reference, estimates the cross entropy; the language with the lowest is predicted.
"""

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.llm.rows import row_struct
from funnelhouse.llm.texts import (
    annotate,
    concat_bytes,
    to_padded_rows,
    normalize_separators,
    start_offsets,
    text_or_empty,
)

UNDETERMINED = "und"
MIN_SCORE = 0.25
_EXCERPT_CHARS = 256
# Texts are split into segments of this size only so that parsing can be vectorised.
PIECE_BYTES = 256
_VECTORIZED_REPAIR_STEPS = 2
_PHRASE_LENGTH_BITS = 4
_NON_LETTER_BYTES = bytes(code for code in range(128) if not chr(code).isalpha())
_OUTPUT_SCHEMA = pa.schema({"lang_pred": pa.string(), "score": pa.float64()})


@dataclass(frozen=True)
class SuffixAutomaton:
    """Automaton that accepts the substrings of a sample. State 0 is the initial state."""

    sample_bytes: int
    # Transitions as three rows: state, byte, next state. There are fewer than three per sample byte.
    moves: np.ndarray

    @classmethod
    def of(cls, sample: bytes) -> "SuffixAutomaton":
        """Build the automaton incrementally, one byte at a time (Blumer et al., 1985)."""
        transitions = [{}]
        suffix_link = [-1]
        depth = [0]
        last = 0
        for byte in sample:
            state, last = last, len(transitions)
            transitions.append({})
            suffix_link.append(0)
            depth.append(depth[state] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte] = last
                state = suffix_link[state]
            if state < 0:
                continue
            suffix_link[last] = target = transitions[state][byte]
            if depth[target] > depth[state] + 1:
                clone = len(transitions)
                transitions.append(dict(transitions[target]))
                suffix_link.append(suffix_link[target])
                depth.append(depth[state] + 1)
                suffix_link[target] = suffix_link[last] = clone
                while state >= 0 and transitions[state][byte] == target:
                    transitions[state][byte] = clone
                    state = suffix_link[state]
        edges = [
            (state, *edge)
            for state, outgoing in enumerate(transitions)
            for edge in outgoing.items()
        ]
        return cls(len(sample), np.array(edges, np.int32).reshape(-1, 3).T)

    def count_phrases(
        self, segments: np.ndarray, is_continuation: np.ndarray
    ) -> np.ndarray:
        """Count the phrases that start in each segment, given one column of bytes per segment.

        `is_continuation` marks segments that continue the previous one. A byte missing from the
        sample is its own phrase. Segments are parsed from the initial state, then reparsed from the
        previous segment's end state. The two parses almost always converge within a segment;
        otherwise the remainder is parsed sequentially.
        """
        start_states = np.zeros(segments.shape[1], np.int32)
        phrase_counts, end_states = self._parse(segments, start_states)
        for _ in range(_VECTORIZED_REPAIR_STEPS):
            stale = np.flatnonzero(
                is_continuation & (start_states != np.roll(end_states, 1))
            )
            start_states[stale] = end_states[stale - 1]
            phrase_counts[stale], end_states[stale] = self._parse(
                segments.take(stale, axis=1), start_states[stale]
            )
        for idx in np.flatnonzero(
            is_continuation & (start_states != np.roll(end_states, 1))
        ):
            while (
                idx < len(end_states)
                and is_continuation[idx]
                and start_states[idx] != end_states[idx - 1]
            ):
                start_states[idx] = end_states[idx - 1]
                phrase_counts[idx], end_states[idx] = self._parse(
                    segments[:, idx], start_states[idx]
                )
                idx += 1
        return phrase_counts

    def _parse(
        self, segments: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of phrases started and the end state for one or more segments."""
        symbols, width, table = self._parser
        phrase_counts = state * 0
        for symbol in symbols.take(segments):
            state = table.take(state + symbol)
            phrase_counts += state < width * width
        return phrase_counts, state

    @cached_property
    def _parser(self) -> tuple[np.ndarray, int, np.ndarray]:
        """Build a dense transition table in which a missing transition starts a new phrase.

        Its first `width` rows mean "a phrase has just begun with this symbol"; the states follow.
        """
        states, input_bytes, targets = self.moves
        alphabet = np.unique(input_bytes)
        width = len(alphabet) + 1
        symbols = np.zeros(256, np.int32)
        symbols[alphabet] = np.arange(1, width)
        table = np.tile(
            np.arange(width, dtype=np.int32), (width + targets.max(initial=0) + 1, 1)
        )
        table[width + states, symbols[input_bytes]] = width + targets
        table[1:width] = table[table[width, 1:]]
        table *= width
        return symbols, width, table.ravel()


def train_language_models(
    labelled_df: DataFrame, sample_bytes: int = 2**18
) -> dict[str, SuffixAutomaton]:
    """Train one automaton per `lang`, splitting a budget of `sample_bytes` evenly between them.

    Excerpts are sampled by text hash, so the sample is independent of ids and row order, and
    duplicates count once. Rows with no label or no letters are ignored.
    """
    labelled_df = labelled_df.select("lang", text_or_empty().alias("text")).where(
        "lang IS NOT NULL"
    )
    bytes_per_lang = sample_bytes // max(
        1, labelled_df.select("lang").distinct().count()
    )
    if bytes_per_lang < 2:
        raise ValueError(
            f"a sample of {sample_bytes} bytes is too small for so many languages"
        )
    text_hash = F.xxhash64("text")
    max_offset = F.greatest(F.length("text") - _EXCERPT_CHARS, F.lit(0))
    first_letter_pos = F.regexp_instr("text", F.lit(r"\p{L}"))
    candidate_excerpt = F.substring(
        "text", F.pmod(F.hash(text_hash), max_offset + 1) + 1, _EXCERPT_CHARS
    )
    excerpt = F.when(candidate_excerpt.rlike(r"\p{L}"), candidate_excerpt).otherwise(
        F.substring("text", first_letter_pos, _EXCERPT_CHARS)
    )
    sample_df = (
        labelled_df.where(first_letter_pos > 0)
        .select("lang", text_hash.alias("draw"), excerpt.alias("excerpt"))
        .groupBy(
            "lang",
            F.pmod("draw", F.lit(-(-bytes_per_lang // _EXCERPT_CHARS))).alias("slot"),
        )
        .agg(F.min_by("excerpt", "draw").alias("excerpt"))
    )
    excerpts: dict[str, list[str]] = {}
    for lang, _, text in sorted(sample_df.collect()):
        excerpts.setdefault(lang, []).append(text)
    return {
        lang: SuffixAutomaton.of(
            _extract_letters(pa.array(texts))[0][:bytes_per_lang].tobytes()
        )
        for lang, texts in excerpts.items()
    }


def identify_languages(
    docs: DataFrame, languages: dict[str, SuffixAutomaton]
) -> DataFrame:
    """Add `lang_pred` and `score` to every row, based only on its full text.

    The score, from 0 to 1, is the predicted language's softmax probability times the fraction of
    bytes that continue one of its phrases, so it is low for ambiguous texts and unknown scripts.
    Ties are broken by language name. A text that is null or has no letters gets `und` with score 0,
    as does every text if `languages` is empty. Existing columns with either name are replaced;
    others are preserved. Null and duplicate ids are allowed, and empty input returns no rows.
    """
    return annotate(
        docs,
        partial(_predict_languages, languages=dict(sorted(languages.items()))),
        _OUTPUT_SCHEMA,
    )


def filter_identified(
    docs: DataFrame, languages: dict[str, SuffixAutomaton], min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows whose language is identified, filling null `lang` with the prediction."""
    predictions_df = identify_languages(docs.select("text", row_struct()), languages)
    identified_df = predictions_df.where(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    )
    labelled_row = F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))
    return identified_df.select(labelled_row.alias("row")).select("row.*")


def _extract_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return concat_bytes(normalize_separators(pc.utf8_lower(texts), _NON_LETTER_BYTES))


def _predict_languages(
    texts: pa.Array, languages: dict[str, SuffixAutomaton]
) -> list[np.ndarray]:
    if not languages:
        return [np.full(len(texts), UNDETERMINED), np.zeros(len(texts))]
    data, sizes = _extract_letters(texts)
    segments, segment_counts = to_padded_rows(data, sizes, PIECE_BYTES)
    segment_columns = np.ascontiguousarray(segments.T)
    is_continuation = np.ones(len(segments), bool)
    is_continuation[start_offsets(segment_counts)] = False
    phrases_per_segment = np.array(
        [
            model.count_phrases(segment_columns, is_continuation)
            for model in languages.values()
        ]
    )
    padding = segment_counts * PIECE_BYTES - sizes
    phrase_counts = (
        np.add.reduceat(phrases_per_segment, start_offsets(segment_counts), axis=1)
        - padding
    )

    bits_per_phrase = (
        np.log2([1 + model.sample_bytes for model in languages.values()])
        + _PHRASE_LENGTH_BITS
    )
    costs = phrase_counts * (bits_per_phrase / bits_per_phrase.max())[:, None]
    best_idx = costs.argmin(axis=0)
    best_prob = 1 / np.exp(costs.min(axis=0) - costs).sum(axis=0)
    continuation_ratio = 1 - phrase_counts[
        best_idx, np.arange(len(texts))
    ] / np.maximum(sizes, 1)
    has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
        zero_copy_only=False
    )
    labels = np.array(list(languages), object)
    return [
        np.where(has_letter, labels[best_idx], UNDETERMINED),
        has_letter * best_prob * continuation_ratio,
    ]
