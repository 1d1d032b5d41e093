"""Byte-level BPE tokenisation that applies merges to a batch of documents at once.

Typical encoders repeatedly scan each word for its best pair. Here each task collects the distinct
words in a shard of the corpus, indexes the positions of every mergeable token pair, and applies
the merges in a single pass in rank order. Each merge visits only its own positions and re-indexes
only the adjacent pairs. Documents are then reassembled from their words' tokens.
Shards are independent, so no text is shuffled.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basingrid.llm.pretokenize import SPLIT_PATTERN, split_texts
from basingrid.llm.texts import (
    SLICE_BYTES,
    map_slices,
    iter_slices_by_size,
    text_or_empty,
    to_utf8_buffer,
)

# Marks a word separator, a token merged into its left neighbour, or a pair with no merge.
SENTINEL = -1


@dataclass(frozen=True)
class Vocabulary:
    """BPE vocabulary and merge table. A token's id is also its merge rank."""

    tokens: pa.BinaryArray
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged_ids: np.ndarray
    pattern: str

    @classmethod
    def from_ranks(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Build a vocabulary from trained token ranks, which must include all 256 single bytes."""
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        # Append a sentinel greater than every pair so searchsorted always returns a valid index.
        pairs, merged_ids = np.array(
            [*sorted(merges.items()), (np.iinfo(np.int64).max, SENTINEL)]
        ).T
        token_by_id = {rank: token for token, rank in ranks.items()}
        return cls(
            tokens=pa.array(
                map(token_by_id.get, range(max(token_by_id) + 1)), pa.binary()
            ),
            byte_ids=np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            pairs=pairs.copy(),
            merged_ids=merged_ids.astype(np.int32),
            pattern=pattern,
        )

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a vocabulary from a file with one Base64-encoded token and its rank per line."""
        lines = (
            line.rpartition(" ") for line in Path(path).read_text().splitlines() if line
        )
        return cls.from_ranks(
            {base64.b64decode(t): int(rank) for t, _, rank in lines}, pattern
        )

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or ``SENTINEL`` if the pair has no merge."""
        pair_keys = left.astype(np.int64) << 32 | right
        indices = self.pairs.searchsorted(pair_keys)
        return np.where(
            self.pairs[indices] == pair_keys, self.merged_ids[indices], SENTINEL
        )


class _MergeState:
    """Linked list of all words' tokens, with an inverted index from merge rank to positions."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, offsets = to_utf8_buffer(words)
        self.vocabulary = vocabulary
        self.separators = offsets + np.arange(len(offsets))
        self.tokens = np.insert(vocabulary.byte_ids[data], offsets, SENTINEL)
        positions = np.arange(len(self.tokens), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        self.merge_at = np.full_like(self.tokens, SENTINEL)
        self.postings: dict[int, list[np.ndarray]] = {}
        self.queue: list[int] = []
        # Initially every pair is two bytes or spans a separator, so a small lookup table suffices.
        symbols = np.append(vocabulary.byte_ids, SENTINEL)
        initial_merges = vocabulary.merge(symbols[:, None], symbols)
        byte_codes = np.insert(data.astype(np.int16), offsets, 256)
        for chunk in np.array_split(positions[:-1], len(positions) // 250_000 + 1):
            self._index(chunk, initial_merges[byte_codes[chunk], byte_codes[chunk + 1]])

    def _index(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Index the merges that start at ``positions``. Stale entries are skipped in ``_apply``."""
        self.merge_at[positions] = ranks
        entries = np.sort((ranks.astype(np.int64) << 32 | positions)[ranks != SENTINEL])
        if not len(entries):
            return
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self.postings:
                heapq.heappush(self.queue, rank)
            self.postings.setdefault(rank, []).append(positions[start:end])

    def _apply(self, rank: int) -> None:
        left_pos = np.concatenate(self.postings.pop(rank))
        left_pos = np.sort(left_pos[self.merge_at[left_pos] == rank])
        if not len(left_pos):
            return
        overlaps = self.after[left_pos[:-1]] == left_pos[1:]
        if overlaps.any():
            # In an overlapping run such as "aaaa", merge every other pair, starting from the left.
            indices = np.arange(len(left_pos))
            run_starts = np.maximum.accumulate(indices * ~np.append(False, overlaps))
            left_pos = left_pos[(indices - run_starts) % 2 == 0]
        right_pos = self.after[left_pos]
        next_pos = self.after[right_pos]
        self.tokens[left_pos] = rank
        self.tokens[right_pos] = self.merge_at[right_pos] = SENTINEL
        self.after[left_pos], self.before[next_pos] = next_pos, left_pos
        prev_pos = self.before[left_pos]
        # A merge's predecessor may itself be the previous merge; avoid indexing it twice.
        unmerged_prev = prev_pos[1:][prev_pos[1:] != left_pos[:-1]]
        affected = np.concatenate([left_pos, prev_pos[:1], unmerged_prev])
        pairs = self.tokens.take(affected), self.tokens.take(self.after.take(affected))
        self._index(affected, self.vocabulary.merge(*pairs))

    def run(self) -> pa.ListArray:
        """Apply all merges, lowest rank first, and return the token ids of each word."""
        while self.queue:
            self._apply(heapq.heappop(self.queue))
        (token_positions,) = np.nonzero(self.tokens != SENTINEL)
        offsets = token_positions.searchsorted(self.separators).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, self.tokens[token_positions])


def encode_words(words: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Return the token ids of each word, encoding all words in a single merge pass."""
    return _MergeState(words, vocabulary).run()


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Return the token ids of each text in a shard, splitting and reassembling slice by slice."""
    slices = iter_slices_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
    splits = (
        split_texts(texts[text_slice], vocabulary.pattern) for text_slice in slices
    )
    dict_encoded = [
        (split.offsets, split.values.dictionary_encode()) for split in splits
    ]
    vocab_words = pa.concat_arrays(
        [words.dictionary for _, words in dict_encoded]
    ).dictionary_encode()
    word_tokens = encode_words(vocab_words.dictionary, vocabulary)
    encoded, dict_offset = [], 0
    for offsets, words in dict_encoded:
        tokens = word_tokens.take(vocab_words.indices[dict_offset:].take(words.indices))
        encoded.append(
            pa.ListArray.from_arrays(tokens.offsets.take(offsets), tokens.values)
        )
        dict_offset += len(words.dictionary)
    return pa.concat_arrays(encoded)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] | None = None,
    *,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Return the ``keep`` columns and the ``token_ids`` of each full text, without special tokens.

    Null and empty texts have no tokens, and duplicate rows are preserved. Each merge pass handles
    ``shard_bytes`` of text and uses proportional memory; the setting does not affect the ids.
    """
    return map_slices(
        docs,
        lambda texts: {"token_ids": encode_texts(texts, vocabulary)},
        [text_or_empty()],
        "token_ids array<int>",
        keep=keep,
        slice_bytes=shard_bytes,
    )


def decode(
    rows: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] | None = None
) -> DataFrame:
    """Return the ``keep`` columns and a binary ``decoded`` column decoded from ``token_ids``.

    A null list decodes to empty bytes. A list containing a null or unknown id decodes to null.
    """
    tokens = vocabulary.tokens

    def decode_batch(id_lists: pa.ListArray) -> dict[str, pa.Array]:
        ids = id_lists.flatten().fill_null(SENTINEL).to_numpy()
        token_bytes = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
        offsets = np.append(0, np.cumsum(id_lists.value_lengths())).astype(np.int32)
        return {
            "decoded": pc.binary_join(
                pa.ListArray.from_arrays(offsets, token_bytes), b""
            )
        }

    ids = F.coalesce("token_ids", F.array().cast("array<int>"))
    return map_slices(rows, decode_batch, [ids], "decoded binary", keep=keep)
