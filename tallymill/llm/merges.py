"""Linear-time byte-pair encoding (BPE) of a single word by backtracking.

A token sequence is the BPE encoding of a word if and only if every adjacent pair is compatible, meaning that
encoding their concatenation returns the same two tokens. This avoids replaying merges: take the longest token at
the current position, shorten it until it is compatible with the previous token, and backtrack if none is. Failed
positions are never retried.
"""

from collections.abc import Sequence

import ahocorasick

_NO_TOKEN = -1
_PAIRS_REMEMBERED = 1 << 18


class TokenCompatibilityCache(dict):
    """Maps `(left, right)` to the longest prefix token of `right`, including itself, that can follow `left`.

    Entries are computed lazily. `shorter` maps each token to its longest proper prefix that is also a token.
    """

    def __init__(self, symbol_count: int, merges: Sequence[tuple[int, int]]):
        super().__init__()
        self._parts = [None] * symbol_count + list(merges)
        self._merged = {
            pair: token for token, pair in enumerate(merges, start=symbol_count)
        }
        self.shorter = [_NO_TOKEN] * len(self._parts)

    def __missing__(self, pair: tuple[int, int]) -> int:
        if len(self) >= _PAIRS_REMEMBERED:
            self.clear()
        left, right = pair
        is_resolved = right == _NO_TOKEN or self.stay_apart(
            left, right, until=len(self._parts)
        )
        return self.setdefault(
            pair, right if is_resolved else self[left, self.shorter[right]]
        )

    def stay_apart(self, left: int, right: int, until: int) -> bool:
        """Return True if no merge with a token id below `until` crosses the boundary between two tokens.

        Merges at the boundary are undone in reverse order. Among merges of equal rank, the leftmost takes priority.
        """
        while self._merged.get((left, right), until) >= until:
            if self._parts[max(left, right)] is None:
                return True
            if left > right:
                until, left = left, self._parts[left][1]
            else:
                until, right = right + 1, self._parts[right][0]
        return False


class BacktrackingEncoder:
    """A BPE encoder with token ids in creation order: the base symbols first, then one token per merge."""

    def __init__(self, symbols: str, merges: Sequence[tuple[int, int]]):
        self._compatible = TokenCompatibilityCache(len(symbols), merges)
        vocab = dict(enumerate(symbols))
        for token, (left, right) in enumerate(merges, start=len(symbols)):
            # A token is unreachable if an earlier merge crosses the boundary between its two halves.
            if (
                left in vocab
                and right in vocab
                and self._compatible.stay_apart(left, right, until=token)
            ):
                vocab[token] = vocab[left] + vocab[right]
        self._lengths = [
            len(vocab.get(token, "")) for token in range(len(symbols) + len(merges))
        ]
        token_ids = {text: token for token, text in vocab.items()}
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for text, token in token_ids.items():
            self._matcher.add_word(text[::-1], token)
            prefixes = (
                token_ids[text[:end]]
                for end in range(len(text) - 1, 0, -1)
                if text[:end] in token_ids
            )
            self._compatible.shorter[token] = next(prefixes, _NO_TOKEN)
        self._matcher.make_automaton()

    def encode(self, word: str) -> list[int]:
        """Return the token ids for a non-empty word containing only the encoder's base symbols.

        The Aho-Corasick automaton scans the reversed word, so it reports the tokens that start at each symbol,
        longest first. Positions therefore count down to 0 at the last symbol.
        """
        longest_matches = dict(reversed([*self._matcher.iter(word[::-1])]))
        lengths = self._lengths
        compatible = self._compatible
        tokens, position = [], len(word) - 1
        token = longest_matches[position]
        while True:
            if tokens:
                token = compatible[tokens[-1], token]
            if token == _NO_TOKEN:
                longest_matches[position] = _NO_TOKEN
                position += lengths[tokens[-1]]
                token = compatible.shorter[tokens.pop()]
                continue
            tokens.append(token)
            position -= lengths[token]
            if position < 0:
                return tokens
            token = longest_matches[position]
