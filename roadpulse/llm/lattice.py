"""Segmentation lattice for words under a unigram subword vocabulary.

Pieces are byte strings, every single byte is a piece, and each word is prefixed with a space.
No piece spans two words, so a text's marginal probability is the product of its word probabilities.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
from sentencepiece import SentencePieceProcessor

from roadpulse.llm.batches import offsets, find_run_starts

# The end-of-text piece. It is the empty string, so it never matches inside a word.
END_OF_TEXT = b""


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary pieces, with :data:`END_OF_TEXT` first, and their natural log probabilities."""

    pieces: tuple[bytes, ...]
    log_probs: np.ndarray

    @classmethod
    def from_scores(cls, scores: Mapping[bytes, float]) -> PieceModel:
        """Normalize log scores. Missing single-byte and end-of-text pieces get the lowest score."""
        min_score = min(scores.values())
        all_scores = {
            END_OF_TEXT: min_score,
            **{bytes([byte]): min_score for byte in range(256)},
            **scores,
        }
        values = np.array([*all_scores.values()], dtype=float)
        return cls(tuple(all_scores), values - np.logaddexp.reduce(values))

    @classmethod
    def from_sentencepiece(cls, path: str) -> PieceModel:
        """Load pieces and scores from a SentencePiece model file local to the driver.

        A unigram model stores log probabilities, which are used as is. A BPE model stores negated
        merge ranks, all integers, which are converted to probabilities using Zipf's law.
        """
        processor = SentencePieceProcessor(model_file=str(path))
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        ids = [
            i
            for i in range(processor.get_piece_size())
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array([processor.get_score(i) for i in ids])
        if np.array_equal(scores, np.floor(scores)):
            scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
        pieces = (processor.id_to_piece(i).replace("▁", " ").encode() for i in ids)
        return cls.from_scores(dict(zip(pieces, scores)))

    def updated(self, counts: np.ndarray) -> PieceModel:
        """Re-estimate the model from expected ``counts`` (the M-step).

        The current model acts as a prior with an average of one pseudo-count per piece.
        """
        weights = counts + np.exp(self.log_probs) * len(self.pieces)
        return replace(self, log_probs=np.log(weights / weights.sum()))


class PieceMatcher:
    """Finds all piece matches with a trie traversal vectorized over start positions."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        prefixes = {
            piece[:length] for piece in pieces for length in range(len(piece) + 1)
        }
        sorted_prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: node_id for node_id, prefix in enumerate(sorted_prefixes)}
        # Nodes are numbered breadth first, so a node's id is the sorted index of its incoming edge.
        self._edges = np.array(
            [-1, *(node_ids[p[:-1]] << 8 | p[-1] for p in sorted_prefixes[1:]), 1 << 62]
        )
        self._piece_at = np.full(len(self._edges), -1, dtype=np.int32)
        self._piece_at[[node_ids[piece] for piece in pieces]] = np.arange(len(pieces))

    def arcs(self, text: np.ndarray, max_lengths: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, stop and piece id of each match of up to ``max_lengths[start]`` bytes."""
        matches = []
        starts = np.flatnonzero(max_lengths > 0)
        nodes = np.zeros(len(starts), dtype=np.int64)
        length = 0
        while not matches or len(starts):
            edge_keys = nodes << 8 | text[starts + length]
            nodes = np.searchsorted(self._edges, edge_keys)
            length = length + 1
            has_edge = self._edges[nodes] == edge_keys
            piece_ids = self._piece_at[nodes]
            is_piece = has_edge & (piece_ids >= 0)
            matches.append(
                (starts[is_piece], starts[is_piece] + length, piece_ids[is_piece])
            )
            can_extend = has_edge & (max_lengths[starts] > length)
            starts = starts[can_extend]
            nodes = nodes[can_extend]
        return tuple(map(np.concatenate, zip(*matches)))


class Lattice:
    """All segmentations of a batch of words. The empty word represents end of text."""

    def __init__(
        self, words: Sequence[bytes], matcher: PieceMatcher, model: PieceModel
    ) -> None:
        # Each word has one state before each byte and one after its last byte.
        text = np.frombuffer(b"".join([b" " + word + b" " for word in words]), np.uint8)
        state_counts = np.array([len(word) + 2 for word in words])
        bounds = offsets(state_counts)
        self._first = bounds[:-1]
        self._last = bounds[1:] - 1
        self._word = np.repeat(np.arange(len(words)), state_counts)
        self._depth = np.arange(len(text)) - self._first[self._word]
        self._room = self._last[self._word] - np.arange(len(text))

        is_end = state_counts == 2
        end_arcs = (
            self._first[is_end],
            self._last[is_end],
            np.zeros(is_end.sum(), np.int32),
        )
        piece_arcs = matcher.arcs(text, np.where(is_end[self._word], 0, self._room))
        self._start, self._stop, self._piece = map(
            np.concatenate, zip(piece_arcs, end_arcs)
        )
        self._weight = model.log_probs[self._piece]
        self._pieces = len(model.pieces)

    def log_likelihoods(self) -> np.ndarray:
        """Return each word's natural log probability, marginalized over all segmentations."""
        return self._forward()[self._last]

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Compute each piece's expected count by forward-backward, weighted by ``word_counts``."""
        forward = self._forward()
        backward = self._sweep(self._stop, self._start, self._room)
        word_ids = self._word[self._start]
        arc_log_probs = forward[self._start] + self._weight + backward[self._stop]
        posteriors = np.exp(arc_log_probs - forward[self._last][word_ids])
        return np.bincount(
            self._piece, posteriors * word_counts[word_ids], self._pieces
        )

    def _forward(self) -> np.ndarray:
        return self._sweep(self._start, self._stop, self._depth)

    def _sweep(
        self, sources: np.ndarray, targets: np.ndarray, state_steps: np.ndarray
    ) -> np.ndarray:
        """Run a forward or backward pass in log space, advancing all words one byte per step."""
        steps = state_steps[targets]
        order = np.argsort(steps << 32 | targets)
        sources = sources[order]
        targets = targets[order]
        weights = self._weight[order]
        target_starts = find_run_starts(targets)
        bounds = np.append(target_starts, len(targets))
        state_log_probs = np.zeros(len(state_steps))
        for low, high in pairwise(
            [*find_run_starts(state_steps[targets[target_starts]]), len(target_starts)]
        ):
            arcs = slice(bounds[low], bounds[high])
            run_starts = target_starts[low:high]
            path_log_probs = state_log_probs[sources[arcs]] + weights[arcs]
            state_log_probs[targets[run_starts]] = np.logaddexp.reduceat(
                path_log_probs, run_starts - arcs.start
            )
        return state_log_probs
