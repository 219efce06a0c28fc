"""Align two sequences of line hashes with patience diff."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

Match = tuple[int, int]


class Block(NamedTuple):
    """A run of consecutive lines that appears in both the later and the earlier text."""

    start: int
    earlier_start: int
    length: int

    @property
    def lines(self) -> range:
        """The block's line numbers in the later text."""
        return range(self.start, self.start + self.length)


def find_common_blocks(later: Sequence[int], earlier: Sequence[int]) -> list[Block]:
    """Return the blocks of the patience alignment, followed by any moved or repeated blocks."""
    matches = align(later, earlier)
    return [
        *_group_into_blocks(matches),
        *_find_moved_blocks(later, earlier, {pos for pos, _ in matches}),
    ]


def expand_seed_blocks(
    later: Sequence[int],
    earlier: Sequence[int],
    seeds: Sequence[Block],
    known_blocks: Sequence[Block],
) -> Iterator[Block]:
    """Expand each seed into a maximal block, skipping seeds that are already fully covered."""
    covered = {pos for block in known_blocks for pos in block.lines}
    for seed in sorted(seeds):
        if not covered.issuperset(seed.lines):
            block = _expand_block(later, earlier, seed.start, seed.earlier_start)
            covered.update(block.lines)
            yield block


def align(later: Sequence[int], earlier: Sequence[int]) -> list[Match]:
    """Return the position pairs of matching lines, in increasing order in both texts.

    Lines that are unique on both sides are matched first, keeping the longest subsequence that
    preserves their order. The ranges between these anchors are stripped of their common prefix and
    suffix and then aligned in the same way.
    """
    matches: list[Match] = []
    pending_ranges = [(0, len(later), 0, len(earlier))]
    while pending_ranges:
        start, stop, earlier_start, earlier_stop = pending_ranges.pop()
        while (
            start < stop
            and earlier_start < earlier_stop
            and later[start] == earlier[earlier_start]
        ):
            matches.append((start, earlier_start))
            start = start + 1
            earlier_start = earlier_start + 1
        while (
            start < stop
            and earlier_start < earlier_stop
            and later[stop - 1] == earlier[earlier_stop - 1]
        ):
            stop, earlier_stop = stop - 1, earlier_stop - 1
            matches.append((stop, earlier_stop))
        if start == stop or earlier_start == earlier_stop:
            continue
        anchors = _find_anchors(
            _index_line_positions(later, start, stop),
            _index_line_positions(earlier, earlier_start, earlier_stop),
        )
        for pos, earlier_pos in anchors:
            pending_ranges.append((start, pos, earlier_start, earlier_pos))
            start, earlier_start = pos + 1, earlier_pos + 1
        if anchors:
            matches += anchors
            pending_ranges.append((start, stop, earlier_start, earlier_stop))
    return sorted(matches)


def _index_line_positions(
    lines: Sequence[int], start: int, stop: int
) -> dict[int, list[int]]:
    positions = defaultdict(list)
    for pos in range(start, stop):
        positions[lines[pos]].append(pos)
    return positions


def _find_anchors(
    later_index: dict[int, list[int]], earlier_index: dict[int, list[int]]
) -> list[Match]:
    """Match unique common lines in order, or pair up n-th occurrences if none are unique."""
    common = [
        (positions, earlier_index[line])
        for line, positions in later_index.items()
        if line in earlier_index
    ]
    unique = [(left, right) for left, right in common if len(left) == len(right) == 1]
    pairs = (pair for left, right in unique or common for pair in zip(left, right))
    return _longest_increasing_subsequence(sorted(pairs))


def _longest_increasing_subsequence(pairs: list[Match]) -> list[Match]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    predecessors: list[int] = []
    for index, (_, earlier_pos) in enumerate(pairs):
        pile = bisect_left(pile_tops, earlier_pos, key=lambda top: pairs[top][1])
        predecessors.append(pile_tops[pile - 1] if pile else -1)
        pile_tops[pile : pile + 1] = [index]
    subsequence = []
    index = pile_tops[-1] if pile_tops else -1
    while index >= 0:
        subsequence.append(pairs[index])
        index = predecessors[index]
    return subsequence[::-1]


def _group_into_blocks(matches: list[Match]) -> Iterator[Block]:
    shifts = (
        (pos - i, earlier_pos - i, pos) for i, (pos, earlier_pos) in enumerate(matches)
    )
    for (shift, earlier_shift), run in groupby(shifts, key=lambda entry: entry[:2]):
        positions = [pos for *_, pos in run]
        yield Block(positions[0], positions[0] - shift + earlier_shift, len(positions))


def _find_moved_blocks(
    later: Sequence[int], earlier: Sequence[int], aligned_positions: set[int]
) -> Iterator[Block]:
    """Expand a block around each common line that the alignment left unmatched, rarest first."""
    earlier_index = _index_line_positions(earlier, 0, len(earlier))
    covered = set(aligned_positions)
    seeds = [
        pos
        for pos, line in enumerate(later)
        if line in earlier_index and pos not in covered
    ]
    for seed in sorted(seeds, key=lambda pos: len(earlier_index[later[pos]])):
        if seed in covered:
            continue
        block = _expand_block(later, earlier, seed, earlier_index[later[seed]][0])
        covered.update(block.lines)
        yield block


def _expand_block(
    later: Sequence[int], earlier: Sequence[int], pos: int, earlier_pos: int
) -> Block:
    """Expand a pair of matching lines in both directions into the longest common block."""
    shift = earlier_pos - pos
    start = pos
    stop = pos + 1
    while (
        min(start, start + shift) > 0 and later[start - 1] == earlier[start - 1 + shift]
    ):
        start -= 1
    while (
        stop < min(len(later), len(earlier) - shift)
        and later[stop] == earlier[stop + shift]
    ):
        stop += 1
    return Block(start, start + shift, stop - start)
