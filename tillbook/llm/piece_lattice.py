"""Lattice of all segmentations of a word under a SentencePiece vocabulary."""

import heapq
import math
from collections.abc import Iterator
from itertools import count

import ahocorasick
from sentencepiece import SentencePieceProcessor

# Scores are fixed-point log-probabilities (integer millionths), so sums and ties are exact.
SCORE_UNIT = 1e-6
UNREACHABLE_SCORE = -(1 << 60)
# SentencePiece scores an out-of-vocabulary character as the minimum piece score minus this penalty.
UNKNOWN_PENALTY = 10.0

# (length in characters, score, ids), where ids is a single piece id or the byte-fallback ids.
Edge = tuple[int, int, tuple[int, ...]]


def get_piece_scores(processor: SentencePieceProcessor) -> dict[int, float]:
    """Return the log-probability of each non-special piece, keyed by id.

    Unigram models store these directly. BPE models store only the merge order, which follows
    descending frequency, so their probabilities are estimated from rank using Zipf's law.
    """
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    ids = [
        id_
        for id_ in range(len(processor))
        if not any(check(id_) for check in special_checks)
    ]
    try:
        processor.nbest_encode("a", nbest_size=1)
    except RuntimeError:
        harmonic_sum = sum(1 / rank for rank in range(1, len(ids) + 1))
        return {id_: -math.log(rank * harmonic_sum) for rank, id_ in enumerate(ids, 1)}
    return {id_: processor.get_score(id_) for id_ in ids}


class PieceLattice:
    """Searches the segmentations of normalized text. A path's score is the sum of its piece scores."""

    def __init__(self, processor: SentencePieceProcessor):
        scores = get_piece_scores(processor)
        self.pieces = processor.id_to_piece(list(scores))
        self._characters = frozenset(piece for piece in self.pieces if len(piece) == 1)
        self._matcher = ahocorasick.Automaton()
        for piece, (id_, score) in zip(self.pieces, scores.items()):
            self._matcher.add_word(
                piece, (len(piece), round(score / SCORE_UNIT), (id_,))
            )
        self._matcher.make_automaton()
        self._unknown_score = round(
            (min(scores.values()) - UNKNOWN_PENALTY) / SCORE_UNIT
        )
        self._unknown_id = processor.unk_id()
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self._byte_ids = None if self._unknown_id in byte_ids else byte_ids

    def best(self, word: str) -> tuple[int, int, list[int]]:
        """Return the best path's score, its margin over the second-best path, and its ids."""
        best_scores, second_scores, backpointers = self._viterbi(
            len(word), self._edges(word)
        )
        ids, end = [], len(word)
        while end:
            length, _, piece_ids = backpointers[end]
            ids += piece_ids[::-1]
            end -= length
        return best_scores[-1], best_scores[-1] - second_scores[-1], ids[::-1]

    def paths(self, word: str) -> Iterator[tuple[int, list[int]]]:
        """Yield the score and ids of every path, best first, using backward A* search.

        The forward Viterbi scores are an exact heuristic for a partial path's best remaining
        score, so the search only expands paths that it will yield.
        """
        edges = list(self._edges(word))
        best_scores, _, _ = self._viterbi(len(word), edges)
        edges_by_end = [[] for _ in best_scores]
        for last_index, edge in edges:
            edges_by_end[last_index + 1].append(edge)
        # Break ties by longest partial path to avoid expanding every tied path.
        counter = count()
        frontier = [(-best_scores[-1], len(word), next(counter), 0, None)]
        while frontier:
            _, position, _, score, tail = heapq.heappop(frontier)
            for length, edge_score, ids in edges_by_end[position]:
                start = position - length
                suffix_score = score + edge_score
                entry = (
                    -best_scores[start] - suffix_score,
                    start,
                    next(counter),
                    suffix_score,
                    (ids, tail),
                )
                heapq.heappush(frontier, entry)
            if position == 0:
                path = []
                while tail:
                    ids, tail = tail
                    path += ids
                yield score, path

    def _edges(self, word: str) -> Iterator[tuple[int, Edge]]:
        """Return (last character index, edge) for every piece in the word, ordered by index."""
        vocab_edges = self._matcher.iter(word)
        if self._characters.issuperset(word):
            return vocab_edges
        fallback_edges = [
            (index, (1, self._unknown_score, self._stand_in(character)))
            for index, character in enumerate(word)
            if character not in self._characters
        ]
        return heapq.merge(vocab_edges, fallback_edges, key=lambda edge: edge[0])

    def _stand_in(self, character: str) -> tuple[int, ...]:
        if self._byte_ids is None:
            return (self._unknown_id,)
        return tuple(self._byte_ids[byte] for byte in character.encode())

    @staticmethod
    def _viterbi(num_chars: int, edges) -> tuple[list[int], list[int], list[Edge]]:
        """Return the best score, second-best score and best incoming edge for each position."""
        best_scores = [0] + [UNREACHABLE_SCORE] * num_chars
        second_scores = [UNREACHABLE_SCORE] * (num_chars + 1)
        backpointers = [None] * (num_chars + 1)
        for last_index, edge in edges:
            end, edge_score = last_index + 1, edge[1]
            start = end - edge[0]
            score = best_scores[start] + edge_score
            if score > best_scores[end]:
                second_scores[end] = max(
                    best_scores[end], second_scores[start] + edge_score
                )
                best_scores[end], backpointers[end] = score, edge
            elif score > second_scores[end]:
                second_scores[end] = score
        return best_scores, second_scores, backpointers
