"""Batched Viterbi segmentation of words that reuses computation across common prefixes."""

import math
from collections.abc import Iterable, Iterator

UNKNOWN = -1
WORD_START = -2
# SentencePiece scores an out-of-vocabulary character as the lowest score minus this penalty.
UNKNOWN_PENALTY = 10.0


class Lattice:
    """Finds the best segmentation of words into pieces.

    In a unigram model, the best path has the highest total score. In a BPE model the scores are
    only merge priorities, so their sum is meaningless. Instead, a piece may follow another only if
    running BPE on their concatenation gives the same two pieces. That leaves a single path, the
    BPE segmentation, so both model types produce the same ids as the SentencePiece library.
    """

    def __init__(
        self, pieces: dict[int, str], scores: list[float], is_bpe: bool
    ) -> None:
        self._pieces = pieces
        self._scores = scores
        self._merges_pairs = is_bpe
        self._ids = {piece: piece_id for piece_id, piece in pieces.items()}
        self._priorities = {
            piece: scores[piece_id] for piece_id, piece in pieces.items()
        }
        self._unknown_score = (
            min(self._priorities.values(), default=0.0) - UNKNOWN_PENALTY
        )
        self._prefixes = {
            piece[:end] for piece in self._ids for end in range(1, len(piece) + 1)
        }
        self._steps: dict[str, tuple[str, list[tuple[int, int]]]] = {}
        self._allowed: dict[tuple[int, int], bool] = {}

    def segment(self, words: Iterable[str]) -> Iterator[list[int | str]]:
        """Yield the piece ids of each word, leaving out-of-vocabulary characters as strings.

        Iterating over sorted words is a depth-first traversal of their trie. The stack holds the
        forward state of every node from the root to the current one, so each word resumes from the
        prefix that it shares with the previous word.
        """
        extend = (
            self._extend_by_merging if self._merges_pairs else self._extend_by_score
        )
        # Per node: the longest suffix that can start a piece, the last piece id, score and path.
        stack = [("", WORD_START, 0.0, ())]
        prev_word = ""
        for word in words:
            prefix_length = 0
            for current_char, prev_char in zip(word, prev_word):
                if current_char != prev_char:
                    break
                prefix_length += 1
            del stack[prefix_length + 1 :]
            for character in word[prefix_length:]:
                text = stack[-1][0] + character
                stack.append(
                    extend(
                        stack, character, *(self._steps.get(text) or self._step(text))
                    )
                )
            prev_word = word
            yield _flatten_path(stack[-1][3])

    def _step(self, text: str) -> tuple[str, list[tuple[int, int]]]:
        """Compute and cache the longest suffix of ``text`` that can start a piece, and the arcs.

        Arcs are ``(length, id)`` pairs for the pieces that are suffixes of ``text``, longest first.
        """
        suffixes = [
            text[start:] for start in range(len(text)) if text[start:] in self._prefixes
        ]
        arcs = [
            (len(suffix), self._ids[suffix])
            for suffix in suffixes
            if suffix in self._ids
        ]
        step = self._steps[text] = (suffixes[0] if suffixes else "", arcs)
        return step

    def _extend_by_score(
        self, stack: list, character: str, suffix: str, arcs: list
    ) -> tuple:
        best = (suffix, UNKNOWN, -math.inf, ())
        for length, piece_id in arcs:
            _, _, score, path = stack[-length]
            if score + self._scores[piece_id] > best[2]:
                best = (
                    suffix,
                    piece_id,
                    score + self._scores[piece_id],
                    (path, piece_id),
                )
        _, _, score, path = stack[-1]
        if character not in self._ids and score + self._unknown_score > best[2]:
            best = (suffix, UNKNOWN, score + self._unknown_score, (path, character))
        return best

    def _extend_by_merging(
        self, stack: list, character: str, suffix: str, arcs: list
    ) -> tuple:
        for length, piece_id in arcs:
            _, prev_id, _, path = stack[-length]
            allowed = self._allowed.get((prev_id, piece_id))
            if allowed or (allowed is None and self._may_follow(prev_id, piece_id)):
                return suffix, piece_id, 0.0, (path, piece_id)
        return suffix, UNKNOWN, 0.0, (stack[-1][3], character)

    def _may_follow(self, before: int, piece_id: int) -> bool:
        expected = [self._pieces[i] for i in (before, piece_id) if i >= 0]
        symbols = list("".join(expected))
        get_priority = self._priorities.get
        priorities = [
            get_priority(a + b, -math.inf) for a, b in zip(symbols, symbols[1:])
        ]
        while priorities and (best := max(priorities)) > -math.inf:
            pos = priorities.index(best)
            symbols[pos] += symbols.pop(pos + 1)
            del priorities[pos]
            if pos:
                priorities[pos - 1] = get_priority(
                    symbols[pos - 1] + symbols[pos], -math.inf
                )
            if pos < len(priorities):
                priorities[pos] = get_priority(
                    symbols[pos] + symbols[pos + 1], -math.inf
                )
        allowed = self._allowed[before, piece_id] = symbols == expected
        return allowed

    def forget(self, max_entries: int) -> None:
        """Clear each of the step and pair caches if it exceeds ``max_entries``."""
        for cache in (self._steps, self._allowed):
            if len(cache) > max_entries:
                cache.clear()


def _flatten_path(path: tuple) -> list[int | str]:
    """Flatten a linked list of ``(parent, piece)`` pairs, which lets nodes share path prefixes."""
    pieces = []
    while path:
        path, piece = path
        pieces.append(piece)
    pieces.reverse()
    return pieces
