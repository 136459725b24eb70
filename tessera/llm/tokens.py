"""Token ids of whole texts, one Arrow batch at a time.

Most words of a batch occur many times, and the word-level vocabularies used
here never join characters across white space.  So each distinct word of a
batch is encoded once and the ids of every text are put together from those.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tessera.llm.frames import offsets_of, ragged_take

#: Plain words: Latin letters, then punctuation.  The two parts never share a token, so they are encoded apart.
_PLAIN = r"^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[.,!?;:*%&#$|]*)$"
_WORDS_PER_CALL = 500


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def _load(path: str) -> tuple[Tokenizer, np.ndarray]:
    """The tokenizer, and for each id whether its token ends a word."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    vocabulary = tokenizer.get_vocab()
    ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
    for token, i in vocabulary.items():
        ends_word[i] = token.endswith("</w>")
    return tokenizer, ends_word


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    rows = []
    for i in range(0, len(texts), _WORDS_PER_CALL):
        part = texts.slice(i, _WORDS_PER_CALL).to_pylist()
        rows += [e.ids for e in tokenizer.encode_batch_fast(part, add_special_tokens=False)]
    flat = np.fromiter((i for row in rows for i in row), dtype=np.uint32)
    return flat, offsets_of([len(row) for row in rows])


def _encode_letters(tokenizer: Tokenizer, ends_word: np.ndarray, stems: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of words made of letters alone, many words to a call: each has one word-final token, its last."""
    words = stems.to_pylist()
    calls = [" ".join(words[i : i + _WORDS_PER_CALL]) for i in range(0, len(words), _WORDS_PER_CALL)]
    rows = [tokenizer.encode_batch_fast([c], add_special_tokens=False)[0].ids for c in calls]
    flat = np.concatenate([np.zeros(0, np.uint32), *(np.asarray(r, dtype=np.uint32) for r in rows)])
    ends = np.flatnonzero(ends_word[flat]) + 1
    if len(ends) != len(words):
        raise ValueError("a word of letters was not encoded as one word")
    return flat, np.concatenate([[0], ends])


def _encode_words(tokenizer: Tokenizer, ends_word: np.ndarray, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of distinct words that hold no white space."""
    parts = pc.extract_regex(words, _PLAIN)
    plain = parts.is_valid().to_numpy(zero_copy_only=False)
    stems = pc.utf8_lower(parts.drop_null().field("stem")).dictionary_encode()
    marks = parts.drop_null().field("marks").dictionary_encode()
    tables = [
        _encode_letters(tokenizer, ends_word, stems.dictionary),
        _encode_each(tokenizer, marks.dictionary),
        _encode_each(tokenizer, words.filter(parts.is_null())),
    ]
    flat = np.concatenate([t[0] for t in tables])
    shifts = np.cumsum([0, *(len(t[0]) for t in tables)])
    starts = np.concatenate([t[1][:-1] + s for t, s in zip(tables, shifts)])
    lengths = np.concatenate([np.diff(t[1]) for t in tables])
    first = np.empty(len(words), dtype=np.int64)
    second = np.full(len(words), -1, dtype=np.int64)
    first[plain] = stems.indices.to_numpy()
    second[plain] = marks.indices.to_numpy() + len(stems.dictionary)
    first[~plain] = np.arange(np.count_nonzero(~plain)) + len(stems.dictionary) + len(marks.dictionary)
    order = np.stack([first, second], axis=1).ravel()
    used = order >= 0
    order = order[used]
    taken = lengths[order]
    ends = offsets_of(taken)
    ids = flat[np.repeat(starts[order] - ends[:-1], taken) + np.arange(ends[-1])]
    per_word = np.ones(len(words), dtype=np.int64) + plain
    return ids, ends[offsets_of(per_word)]


def encode_texts(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of whole texts (null counts as empty) as one flat array and each text's start in it.

    The ids equal those of ``Tokenizer.encode(text, add_special_tokens=False)``.
    """
    tokenizer, ends_word = _load(path)
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not ends_word.any():
        return _encode_each(tokenizer, texts)
    split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
    words = split.flatten().dictionary_encode()
    ids, offsets = _encode_words(tokenizer, ends_word, words.dictionary)
    flat, ends = ragged_take(ids, offsets, words.indices.to_numpy())
    rows = split.offsets.to_numpy()
    return flat, ends[rows - rows[0]]
