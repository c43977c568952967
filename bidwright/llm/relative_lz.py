"""Word-level relative Lempel-Ziv parsing of passages against a reference block."""

from collections.abc import Iterator, Sequence

Span = tuple[int, int]


class ReferenceBlock:
    """Reference passages indexed by a suffix automaton for longest-match lookups. Matches never cross passages."""

    def __init__(self) -> None:
        self._passages: set[bytes] = set()
        self._unindexed: list[bytes] = []
        self._next: list[dict[bytes | None, int]] = [{}]
        self._link, self._depth, self._last = [-1], [0], 0

    def add(self, passage: bytes) -> None:
        """Add a passage to the reference. Indexing is deferred until a parse needs it."""
        if passage not in self._passages:
            self._passages.add(passage)
            self._unindexed.append(passage)

    def duplicate_spans(
        self, passage: bytes, n_words: int, min_words: int
    ) -> list[Span]:
        """Return word spans covering every window of `min_words` words that also occurs in the reference.

        Factors of at least `min_words` words qualify directly. A greedy parse can split a window that matches
        elsewhere in the reference, so windows crossing each factor's end are also checked.
        """
        if passage in self._passages:
            return [(0, n_words)]
        if not self._passages:
            return []
        words, spans = passage.split(), []
        for start, end in self.factors(words):
            if end - start >= min_words:
                spans.append((start, end))
            for window_start in range(
                max(start + 1, end - min_words + 1), min(end, n_words - min_words + 1)
            ):
                if (
                    match_end := self._match_end(words, window_start)
                ) - window_start >= min_words:
                    spans.append((window_start, match_end))
        return spans

    def factors(self, words: Sequence[bytes]) -> Iterator[Span]:
        """Yield greedy factors, each the longest reference match from its start. Unmatched words are skipped."""
        for passage in self._unindexed:
            for word in (*passage.split(), None):
                self._extend(word)
        self._unindexed.clear()
        start = 0
        while start < len(words):
            end = self._match_end(words, start)
            if end > start:
                yield start, end
            start = max(end, start + 1)

    def _match_end(self, words: Sequence[bytes], start: int) -> int:
        state, transitions = 0, self._next
        for position in range(start, len(words)):
            state = transitions[state].get(words[position])
            if state is None:
                return position
        return len(words)

    def _extend(self, word: bytes | None) -> None:
        """Extend the automaton using the online construction of Blumer et al. (1985). None separates passages."""
        transitions = self._next
        suffix_link = self._link
        depth = self._depth
        state, new_state = self._last, len(transitions)
        self._last = new_state
        transitions.append({})
        suffix_link.append(0)
        depth.append(depth[state] + 1)
        while state >= 0 and word not in transitions[state]:
            transitions[state][word] = new_state
            state = suffix_link[state]
        if state < 0:
            return
        target = suffix_link[new_state] = transitions[state][word]
        if depth[target] > depth[state] + 1:
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            suffix_link.append(suffix_link[target])
            depth.append(depth[state] + 1)
            suffix_link[target] = suffix_link[new_state] = clone
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word] = clone
                state = suffix_link[state]
