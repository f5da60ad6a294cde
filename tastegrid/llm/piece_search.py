"""Segment text into pieces with a Viterbi search driven by an Aho-Corasick automaton."""

import re
from collections import deque
from collections.abc import Iterable, Mapping
from functools import lru_cache, partial
from itertools import pairwise

from tastegrid.llm.piece_model import BYTE, NORMAL, UNKNOWN, USER_DEFINED, PieceModel

# Subtracted from the lowest piece score to score an out-of-vocabulary character.
UNKNOWN_PENALTY = 10.0
MAX_CACHED_PAIRS = 1 << 16
NO_MERGE = float("-inf")


class AhoCorasickAutomaton:
    """A trie of pieces with failure and output links (Aho and Corasick, 1975). The root is 0.

    ``longest[state]`` is the state of the longest piece ending at ``state``. ``output_link`` points
    from that state to the state of the next shorter matching piece, or to the root.
    """

    def __init__(self, pieces: Iterable[str]):
        self.moves: list[dict[str, int]] = [{}]
        self.piece: dict[int, str] = {}
        for piece in pieces:
            state = 0
            for character in piece:
                state = self.moves[state].setdefault(character, len(self.moves))
                if state == len(self.moves):
                    self.moves.append({})
            self.piece[state] = piece

        self.failure, self.longest, self.output_link = (
            [0] * len(self.moves) for _ in range(3)
        )
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for character, state in self.moves[parent].items():
                self.failure[state] = parent and self.step(
                    self.failure[parent], character
                )
                self.output_link[state] = self.longest[self.failure[state]]
                self.longest[state] = (
                    state if state in self.piece else self.output_link[state]
                )
                queue.append(state)

    def step(self, state: int, character: str) -> int:
        """Return the next state after consuming a character."""
        while state and character not in self.moves[state]:
            state = self.failure[state]
        return self.moves[state].get(character, 0)


class PieceSearch:
    """Encodes normalized text in a single pass, producing the same ids as SentencePiece.

    For a unigram model, the best path maximizes the sum of piece scores. For a BPE model, scores
    only define merge priority. A segmentation is then correct if and only if BPE reproduces each
    adjacent pair in isolation, so the search allows only those transitions, all at zero cost.

    User-defined pieces, such as chat markers, are matched leftmost-longest and never split.
    """

    def __init__(self, model: PieceModel):
        normal_pieces = model.ids_of(NORMAL)
        user_pieces = model.ids_of(USER_DEFINED)
        self.ids = normal_pieces | user_pieces
        self.scores = {
            piece: model.pieces[piece_id].score
            for piece, piece_id in normal_pieces.items()
        }
        user_pattern = "|".join(
            map(re.escape, sorted(user_pieces, key=len, reverse=True))
        )
        self.any_marker = re.compile(f"({user_pattern})") if user_pieces else None
        self.by_merges = model.by_merges
        self.unknown_score = min(self.scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.byte_ids = {
            int(text[3:5], 16): piece_id
            for text, piece_id in model.ids_of(BYTE).items()
        }
        (self.unknown_id,) = model.ids_of(UNKNOWN).values()
        self.automaton = AhoCorasickAutomaton(normal_pieces)
        self.stay_apart = lru_cache(MAX_CACHED_PAIRS)(
            partial(_is_valid_bpe_pair, self.scores)
        )

    def encode(self, text: str) -> list[int]:
        """Encode text as ids. Unknown characters use byte fallback if the model supports it."""
        ids = []
        for piece in self._pieces(text):
            if piece in self.ids:
                ids.append(self.ids[piece])
            elif self.byte_ids:
                ids.extend(self.byte_ids[byte] for byte in piece.encode())
            elif ids[-1:] != [self.unknown_id]:
                ids.append(self.unknown_id)
        return ids

    def _pieces(self, text: str) -> list[str]:
        if not self.any_marker:
            return self._best_path(text)
        pieces = []
        for i, part in enumerate(self.any_marker.split(text)):
            pieces += [part] if i % 2 else self._best_path(part)
        return pieces

    def _best_path(self, text: str) -> list[str]:
        automaton, state = self.automaton, 0
        path_scores, last_pieces = [0.0], [""]
        for character in text:
            state = automaton.step(state, character)
            best_score = path_scores[-1] + self.unknown_score
            best_piece = character
            match = automaton.longest[state]
            while match:
                piece = automaton.piece[match]
                start = -len(piece)
                if not self.by_merges:
                    if (score := path_scores[start] + self.scores[piece]) > best_score:
                        best_score, best_piece = score, piece
                elif self.stay_apart(last_pieces[start], piece):
                    best_score, best_piece = path_scores[start], piece
                    break
                match = automaton.output_link[match]
            path_scores.append(best_score)
            last_pieces.append(best_piece)

        path, end = [], len(text)
        while end:
            path.append(last_pieces[end])
            end -= len(path[-1])
        return path[::-1]


def _is_valid_bpe_pair(scores: Mapping[str, float], left: str, right: str) -> bool:
    """Return whether applying BPE merges to ``left + right`` yields exactly these pieces."""
    parts = list(left + right)
    merge_scores = [
        scores.get(first + second, NO_MERGE) for first, second in pairwise(parts)
    ]
    while (best_score := max(merge_scores, default=NO_MERGE)) > NO_MERGE:
        i = merge_scores.index(best_score)
        parts[i] += parts.pop(i + 1)
        del merge_scores[i]
        if i:
            merge_scores[i - 1] = scores.get(parts[i - 1] + parts[i], NO_MERGE)
        if i < len(merge_scores):
            merge_scores[i] = scores.get(parts[i] + parts[i + 1], NO_MERGE)
    return parts == ([left, right] if left else [right])
