"""Byte-pair encoding (BPE) merges using a hierarchical-bitmap priority queue.

Pre-tokens are stored contiguously as doubly linked lists of byte positions. Each mergeable
adjacent pair is queued in the bucket for its rank. Find-first-set on a tree of bitmaps gives the
lowest non-empty rank, and that bucket is merged as one batch. The queue uses lazy deletion: stale
entries are skipped when popped, rather than searched for and removed. Runtime is therefore nearly
linear in the number of bytes, whether the input is one very long pre-token or many short ones.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from basketcast.llm.batches import changes, get_run_start_indices

NO_RANK = 2**31 - 1


class RankQueue:
    """Bucket queue of positions by rank, indexed by a hierarchy of 64-bit occupancy bitmaps."""

    def __init__(self, num_ranks: int) -> None:
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels = [[0] * -(-num_ranks // 64)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * -(-len(self._levels[-1]) // 64))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, rank: int, positions: np.ndarray) -> None:
        if rank not in self._buckets:
            self._buckets[rank] = []
            word_index = rank
            for level in self._levels:
                word_index, bit = divmod(word_index, 64)
                level[word_index] |= 1 << bit
        self._buckets[rank].append(positions)

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and all of its positions."""
        rank = 0
        for level in reversed(self._levels):
            lowest_set_bit = level[rank] & -level[rank]
            rank = rank * 64 + lowest_set_bit.bit_length() - 1
        word_index = rank
        for level in self._levels:
            word_index, bit = divmod(word_index, 64)
            level[word_index] &= ~(1 << bit)
            if level[word_index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))


class MergeRanks:
    """Lookup table from token pairs to merge ranks, built from a vocabulary in rank order."""

    def __init__(self, tokens: Sequence[bytes]) -> None:
        self.of_token = {token: rank for rank, token in enumerate(tokens) if token}
        if any(bytes([byte]) not in self.of_token for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.of_byte = np.array([self.of_token[bytes([byte])] for byte in range(256)])
        merges = [
            (self.of_token[token[:split]], self.of_token[token[split:]], rank)
            for token, rank in self.of_token.items()
            for split in range(1, len(token))
            if token[:split] in self.of_token and token[split:] in self.of_token
        ]
        left, right, merged = np.array([*sorted(merges), (NO_RANK,) * 3]).T
        self._pairs = left << 32 | right
        self._merged = merged.copy()
        # Flag tokens that can merge into a lower-ranked token, since that merge takes priority.
        self.can_be_overtaken = np.zeros(len(tokens), bool)
        self.can_be_overtaken[np.r_[left[merged < left], right[merged < right]]] = True

    def of_pairs(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pair_keys = left << 32 | right
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._merged[indices], NO_RANK
        )


def merge_pieces(
    pieces: Sequence[bytes], ranks: MergeRanks
) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-empty pre-tokens and return the flattened token ids and pre-token offsets.

    A pre-token that is already in the vocabulary maps to a single token. The others are encoded by
    repeatedly merging the lowest-ranked pair, with ties going to the leftmost.
    """
    piece_ids = np.array(
        [ranks.of_token.get(piece, NO_RANK) for piece in pieces], np.int64
    )
    piece_bytes = [piece[:1] if piece in ranks.of_token else piece for piece in pieces]
    offsets = np.cumsum([0, *map(len, piece_bytes)])
    tokens = ranks.of_byte[np.frombuffer(b"".join(piece_bytes), np.uint8)]
    tokens[offsets[:-1][piece_ids != NO_RANK]] = piece_ids[piece_ids != NO_RANK]
    tokens = _LinkedTokens(tokens, offsets, ranks).merged()
    token_positions = np.flatnonzero(tokens != NO_RANK)
    return tokens[token_positions], token_positions.searchsorted(offsets)


class _LinkedTokens:
    """Doubly linked token lists, terminated at both ends by a shared sentinel in the last slot."""

    def __init__(
        self, tokens: np.ndarray, offsets: np.ndarray, ranks: MergeRanks
    ) -> None:
        sentinel = len(tokens)
        self._ranks = ranks
        self._token = np.append(tokens, NO_RANK)
        self._next = np.append(np.arange(1, sentinel + 1), sentinel)
        self._next[offsets[1:] - 1] = sentinel
        self._previous = np.arange(-1, sentinel)
        self._previous[offsets] = sentinel
        self._waiting_for = np.full(sentinel + 1, NO_RANK)
        self._queue = RankQueue(len(ranks.can_be_overtaken))
        self._offer(np.arange(sentinel))

    def merged(self) -> np.ndarray:
        while self._queue:
            rank, positions = self._queue.pop()
            valid_positions = positions[self._waiting_for[positions] == rank]
            if len(valid_positions):
                valid_positions.sort()
                self._merge(
                    rank, self._due(rank, valid_positions[changes(valid_positions)])
                )
        return self._token

    def _offer(self, positions: np.ndarray) -> None:
        """Enqueue the pairs starting at ``positions``, invalidating their earlier entries."""
        ranks = self._ranks.of_pairs(
            self._token[positions], self._token[self._next[positions]]
        )
        self._waiting_for[positions] = ranks
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(changes(ranks)).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank != NO_RANK:
                self._queue.push(rank, positions[start:end])

    def _due(self, rank: int, candidates: np.ndarray) -> np.ndarray:
        """Select the pairs of this rank that left-to-right BPE would merge consecutively."""
        overlaps = np.append(False, self._next[candidates[:-1]] == candidates[1:])
        batch = candidates[
            (np.arange(len(candidates)) - get_run_start_indices(~overlaps)) % 2 == 0
        ]
        if not self._ranks.can_be_overtaken[rank]:
            return batch
        successors = self._next[self._next[batch]]
        left = self._token[self._previous[batch]]
        left[1:][successors[:-1] == batch[1:]] = rank
        min_new_ranks = np.minimum(
            self._ranks.of_pairs(left, rank),
            self._ranks.of_pairs(rank, self._token[successors]),
        )
        if (lower_rank_indices := np.flatnonzero(min_new_ranks < rank)).size:
            batch = batch[: lower_rank_indices[0] + 1]
            self._queue.push(rank, candidates[candidates > batch[-1]])
        return batch

    def _merge(self, rank: int, left: np.ndarray) -> None:
        right = self._next[left]
        successors = self._next[right]
        self._token[left] = rank
        self._token[right] = self._waiting_for[right] = NO_RANK
        self._next[left] = successors
        self._previous[successors] = left
        self._offer(np.concatenate([self._previous[left], left]))
