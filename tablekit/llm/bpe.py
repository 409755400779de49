"""Encode batches of texts with a tokenizers-library file, each distinct word once.

A byte-level BPE never merges across the border between a non-space character
and a following space.  A text is therefore cut at those borders, the distinct
pieces of a batch are encoded once, and their ids are put together again.  The
ids equal those of encoding each text whole; only the repeated work is saved.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablekit.llm.corpus import ragged

_SPACE = r"[\x09-\x0d\x1c-\x20\x{85}\pZ]"
_SPACE_RUN = f"{_SPACE} "  # runs of white space are encoded as one
_BLOCK = 100  # distinct pieces that are encoded as one text
_PIECES = 100_000  # whose ids are put together at once


@functools.lru_cache(maxsize=2)
def load(path: str):
    """The tokenizer stored at ``path``, loaded once per process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@functools.lru_cache(maxsize=2)
def _starts_with_space(path: str) -> np.ndarray:
    """For every token id, whether its text begins with a space."""
    vocabulary = load(path).get_vocab(with_added_tokens=True)
    flags = np.zeros(max(vocabulary.values()) + 1, bool)
    flags[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
    return flags


def id_bytes(path: str) -> int:
    """Bytes that hold any id of the tokenizer."""
    return 2 if load(path).get_vocab_size(with_added_tokens=True) <= 1 << 16 else 4


def _encode(path: str, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the texts, one after the other, and how many belong to each."""
    # One at a time: what the tokenizer returns takes many times the memory of the ids.
    found = [np.array(load(path).encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32) for text in texts]
    return np.concatenate([np.zeros(0, np.uint32), *found]), np.array([len(ids) for ids in found], np.int64)


def _encode_running(path: str, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """As ``_encode``, for pieces without spaces that each have one before them, as running text."""
    borders = pa.array([*range(0, len(pieces), _BLOCK), len(pieces)], pa.int32())
    blocks = pc.binary_join(pa.ListArray.from_arrays(borders, pieces), " ")
    ids, _ = _encode(path, [f" {block}" for block in blocks.to_pylist() if block])
    starts = np.flatnonzero(_starts_with_space(path)[ids])
    return ids, np.diff(starts, append=len(ids))


def encode(path: str, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in one array, and the offsets of each text in it; NULL is empty."""
    texts = pc.fill_null(texts, "")
    whole = pc.match_substring_regex(texts, _SPACE_RUN)
    split = pc.split_pattern(pc.if_else(whole, "", texts), " ")
    offsets = split.offsets.to_numpy() - split.offsets[0].as_py()
    encoded = split.flatten().dictionary_encode()
    strings = encoded.dictionary
    code = encoded.indices.to_numpy().astype(np.int64)

    # Distinct pieces in three groups: those with a space before them, those without (a
    # text's first piece, or white space at the end), and texts encoded as they are.
    spaced = np.ones(len(code), bool)
    spaced[offsets[:-1]] = False
    seen = np.zeros(len(strings), bool)
    seen[code[spaced]] = True
    running = seen & ~pc.match_substring_regex(strings, rf"^\z|{_SPACE}\z").to_numpy(zero_copy_only=False)
    first = np.flatnonzero(running)
    place = np.zeros(len(strings), np.int64)
    place[first] = np.arange(len(first))
    rest = np.flatnonzero(~(spaced & running[code]))
    alone = [f" {piece}" if s else piece for piece, s in zip(strings.take(pa.array(code[rest])).to_pylist(), spaced[rest].tolist())]
    code = place[code]
    code[rest] = len(first) + np.arange(len(rest))
    rows = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
    code[offsets[rows]] = len(first) + len(rest) + np.arange(len(rows))

    groups = [
        _encode_running(path, strings.take(pa.array(first))),
        _encode(path, alone + texts.take(pa.array(rows)).to_pylist()),
    ]
    ids, length = (np.concatenate(parts) for parts in zip(*groups))
    start = np.cumsum(length) - length
    ends = np.concatenate([[0], np.cumsum(length[code])])
    # In parts, as the indices take several times the memory of the ids.
    parts = np.array_split(code, len(code) // _PIECES + 1)
    return np.concatenate([ids[ragged(start[part], length[part])] for part in parts]), ends[offsets]
