"""Patience diff alignment of two word sequences.

Words that occur exactly once in both sequences are reliable anchors. The algorithm keeps the longest subsequence of
anchors with the same order in both, then aligns the gaps between them in the same way: a word that is common in the
whole sequence is often unique within a gap.
"""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(text: Sequence[str], template: Sequence[str]) -> list[Pair]:
    """Return the index pairs of matched words in ``text`` and ``template``, increasing in both indices."""
    pairs = []
    gaps = [((-1, -1), (len(text), len(template)))]
    while gaps:
        before, after = gaps.pop()
        text_range = range(before[0] + 1, after[0])
        template_range = range(before[1] + 1, after[1])
        if not text_range or not template_range:
            continue
        # Extend a match to adjacent equal words, even if they are not unique. Sequence boundaries are not matches.
        adjacent = [(text_range[0], template_range[0])] * (before[0] >= 0) + [
            (text_range[-1], template_range[-1])
        ] * (after[0] < len(text))
        matches = [pair for pair in adjacent if text[pair[0]] == template[pair[1]]][:1]
        if not matches:
            text_positions, template_positions = _unique_word_positions(
                text, text_range
            ), _unique_word_positions(template, template_range)
            matches = longest_increasing_subsequence(
                [
                    (position, template_positions[word])
                    for word, position in text_positions.items()
                    if word in template_positions
                ]
            )
        if matches:
            pairs += matches
            gaps += pairwise([before, *matches, after])
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence of ``pairs`` with increasing second elements, using patience sorting."""
    pile_tops, predecessors = [], []
    for index, (_, value) in enumerate(pairs):
        pile = bisect_left(pile_tops, value, key=lambda top: pairs[top][1])
        predecessors.append(pile_tops[pile - 1] if pile else None)
        pile_tops[pile : pile + 1] = [index]

    subsequence = []
    index = pile_tops[-1] if pile_tops else None
    while index is not None:
        subsequence.append(pairs[index])
        index = predecessors[index]
    return subsequence[::-1]


def _unique_word_positions(words: Sequence[str], positions: range) -> dict[str, int]:
    """Map each word that occurs exactly once within ``positions`` to its position, in order of occurrence."""
    seen = {}
    for position in positions:
        seen[words[position]] = None if words[position] in seen else position
    return {word: position for word, position in seen.items() if position is not None}
