"""Encode texts as token ids using a `tokenizers` vocabulary file."""

import os
from dataclasses import dataclass
from itertools import chain
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from funnelhouse.llm.texts import dictionary_encode_words, text_chunks

# Keep calls small: the tokenizer uses on the order of a hundred bytes of memory per input byte.
_BYTES_PER_CALL = 2**13
# Cap the file size because the vocabulary is sent to every task.
_MAX_FILE_BYTES = 2**26


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer configuration, including the end-of-document token id."""

    # Path to a file on the driver. A bare filename is resolved against `$TOKENIZER_DIR`.
    path: str
    end_id: int
    # Enable if the tokenizer discards whitespace, so a text's ids are the concatenation of its
    # words' ids. Each worker then tokenizes each distinct word only once.
    by_word: bool = False
    # Maximum bytes of words cached per worker. Uncached words are tokenized again when they recur.
    remembered_bytes: int = 2**24


def create_encoder_cache(vocabulary: Vocabulary) -> SimpleNamespace:
    """Create a cache for the loaded `tokenizer`, previously seen `words` and their token `ids`.

    It uses no classes from this package, so it can be broadcast to executors without the package.
    """
    words = pa.array([], pa.large_string())
    ids = pa.array([], pa.large_list(pa.uint32()))
    return SimpleNamespace(tokenizer=_load(vocabulary.path), words=words, ids=ids)


class Encoder:
    """Tokenizes texts. Caching affects performance only, not results."""

    def __init__(self, vocabulary: Vocabulary, cache: SimpleNamespace):
        self._vocabulary, self._memory = vocabulary, cache

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with `end_id` after each text, and per-text token counts."""
        ids, end_offsets = (
            self._by_word(texts) if self._vocabulary.by_word else self._whole(texts)
        )
        return (
            np.insert(ids, end_offsets, self._vocabulary.end_id),
            np.diff(end_offsets, prepend=0) + 1,
        )

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize whole texts and return the concatenated ids and each text's end offset."""
        # Spark allocates one core per task, so disable tokenizer parallelism by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = self._memory.tokenizer
        ids = [np.empty(0, np.uint32)]
        token_counts = []
        for chunk in text_chunks(texts, _BYTES_PER_CALL):
            encodings = tokenizer.encode_batch_fast(
                chunk.to_pylist(), add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
            token_counts += map(len, id_lists)
        return np.concatenate(ids), np.cumsum(token_counts, dtype=np.int64)

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, word_counts = dictionary_encode_words(texts)
        # Dictionary indices are assigned in order of first appearance, so cached words keep theirs.
        num_cached = len(self._memory.words)
        merged = pa.concat_arrays(
            [self._memory.words, words.dictionary]
        ).dictionary_encode()
        ids, end_offsets = self._whole(merged.dictionary[num_cached:])
        new_ids = pa.LargeListArray.from_arrays(np.r_[0, end_offsets], ids)
        id_lookup = pa.concat_arrays([self._memory.ids, new_ids])
        if merged.dictionary.nbytes <= self._vocabulary.remembered_bytes:
            self._memory.words, self._memory.ids = merged.dictionary, id_lookup
        ids_per_word = id_lookup.take(merged.indices[num_cached:].take(words.indices))
        return (
            ids_per_word.flatten().to_numpy(),
            ids_per_word.offsets.to_numpy()[np.cumsum(word_counts)],
        )


def _load(path: str) -> Tokenizer:
    if not os.path.dirname(path):
        path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), path)
    if os.path.getsize(path) > _MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
