"""A word-level suffix automaton for finding repeated substrings."""

from __future__ import annotations

import pickle
from array import array
from collections.abc import Iterator, Sequence

import zstandard

_SEPARATOR = 0


def build_automaton(passages: Sequence[Sequence[bytes]]) -> bytes:
    """Build a serialized automaton of the concatenated passages, each followed by a separator that matches no word.

    For ``n`` symbols it has fewer than ``2n`` states and ``3n`` edges, and builds in linear time (Blumer et al., 1985).
    """
    vocabulary: dict[bytes, int] = {b"": _SEPARATOR}
    symbols = [
        vocabulary.setdefault(word, len(vocabulary))
        for words in passages
        for word in (*words, b"")
    ]
    edges: list[dict[int, int]] = [{}]
    suffix_links = [-1]
    lengths = [0]
    first_ends = [-1]
    last = 0
    for position, symbol in enumerate(symbols):
        state, last = last, len(edges)
        edges.append({})
        suffix_links.append(0)
        lengths.append(position + 1)
        first_ends.append(position)
        while state >= 0 and (target := edges[state].setdefault(symbol, last)) == last:
            state = suffix_links[state]
        if state < 0:
            continue
        if lengths[target] == lengths[state] + 1:
            suffix_links[last] = target
            continue
        clone = len(edges)
        edges.append(edges[target].copy())
        suffix_links.append(suffix_links[target])
        lengths.append(lengths[state] + 1)
        first_ends.append(first_ends[target])
        suffix_links[target] = suffix_links[last] = clone
        while state >= 0 and edges[state][symbol] == target:
            edges[state][symbol] = clone
            state = suffix_links[state]

    edge_keys = array(
        "q",
        [
            state << 32 | symbol
            for state, out_edges in enumerate(edges)
            for symbol in out_edges
        ],
    )
    edge_targets = [target for out_edges in edges for target in out_edges.values()]
    columns = (
        array("i", column)
        for column in (edge_targets, suffix_links, lengths, first_ends)
    )
    return zstandard.compress(pickle.dumps((list(vocabulary), edge_keys, *columns)), 1)


class SuffixAutomaton:
    def __init__(self, packed: bytes) -> None:
        words, keys, targets, self._links, self._lengths, self._first_ends = (
            pickle.loads(zstandard.decompress(packed))
        )
        self._symbols = dict(zip(words, range(len(words))))
        self._edges = dict(zip(keys, targets))

    def matching_statistics(
        self, words: Sequence[bytes], limits: Iterator[int]
    ) -> list[int]:
        """Return the length of the longest match ending at each word.

        A match only counts if it ends in the indexed text before that word's position in ``limits``.
        """
        get_target = self._edges.get
        suffix_links = self._links
        lengths = self._lengths
        first_ends = self._first_ends
        match_lengths, state, length = [], 0, 0
        for symbol, limit in zip(map(self._symbols.get, words), limits):
            while symbol is not None and state >= 0:
                target = get_target(state << 32 | symbol)
                if target is not None and first_ends[target] < limit:
                    state, length = target, length + 1
                    break
                state = suffix_links[state]
                length = lengths[state]
            else:
                state = length = 0
            match_lengths.append(length)
        return match_lengths
