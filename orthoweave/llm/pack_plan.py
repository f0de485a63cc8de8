"""Bin-pack a bounded pool of pieces into sequences of several sizes, using only their lengths."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple


class Piece(NamedTuple):
    """A span of ``length`` tokens at offset ``start`` in the pool item with index ``item``."""

    length: int
    item: int
    start: int


@dataclass
class PackedSequence:
    """A training sequence with a capacity of ``size`` tokens and its assigned step and rank."""

    size: int
    pieces: list[Piece] = field(default_factory=list)
    used: int = 0
    step: int = 0
    rank: int = 0

    @property
    def gap(self) -> int:
        return self.size - self.used

    @property
    def cost(self) -> int:
        """Attention cost: the sum of squared piece lengths, as attention never crosses pieces."""
        return sum(piece.length**2 for piece in self.pieces)

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.used += piece.length


def pack_tiers(
    lengths: Iterable[int], tiers: Sequence[int], close_gaps: bool
) -> list[PackedSequence]:
    """Pack tiers from longest to shortest, filling gaps with pieces from shorter tiers.

    ``tiers`` must be ascending. Each item is assigned to the shortest tier that fits it. With
    ``close_gaps``, every sequence but the last is full: once shorter pieces run out, the tier's
    least-filled sequences are unpacked and their pieces redistributed.
    """
    remaining = sorted(Piece(length, item, 0) for item, length in enumerate(lengths))
    sequences = []
    while remaining:
        tier = bisect_left(tiers, remaining[-1].length)
        tier_start = bisect_left(remaining, (tiers[tier - 1] + 1,)) if tier else 0
        pending = deque(
            sorted(
                _pack_best_fit_decreasing(remaining[tier_start:], tiers[tier]),
                key=lambda s: s.gap,
            )
        )
        del remaining[tier_start:]
        while pending:
            seq = pending.popleft()
            _fill_sequence(seq, remaining, close_gaps)
            while close_gaps and seq.gap and pending:
                remaining += sorted(pending.pop().pieces)
                _fill_sequence(seq, remaining, close_gaps)
            sequences.append(seq)
    return sequences


def balance_steps(
    sequences: list[PackedSequence], ranks: int, rank_tokens: int
) -> None:
    """Assign sequences to steps in place, with ``rank_tokens`` tokens on each of ``ranks`` devices.

    Sequences of similar size and cost share a step. Within a step, each goes to the least-loaded
    rank with free capacity to avoid stragglers.
    """
    sequences.sort(key=lambda seq: (seq.size, seq.cost), reverse=True)
    step, capacity, load = 0, [rank_tokens] * ranks, [0] * ranks
    for seq in sequences:
        if not any(capacity):
            step, capacity, load = step + 1, [rank_tokens] * ranks, [0] * ranks
        rank = min(
            (rank for rank in range(ranks) if capacity[rank]), key=load.__getitem__
        )
        seq.step, seq.rank = step, rank
        capacity[rank] -= seq.size
        load[rank] += seq.cost


def _pack_best_fit_decreasing(
    sorted_pieces: Sequence[Piece], size: int
) -> list[PackedSequence]:
    """Place pieces, longest first, in the tightest-fitting sequence. Input must be ascending."""
    sequences, gaps = [], []
    for piece in reversed(sorted_pieces):
        best_fit = bisect_left(gaps, (piece.length,))
        if best_fit < len(gaps):
            _, index = gaps.pop(best_fit)
        else:
            index = len(sequences)
            sequences.append(PackedSequence(size))
        sequences[index].add(piece)
        insort(gaps, (sequences[index].gap, index))
    return sequences


def _fill_sequence(
    seq: PackedSequence, remaining: list[Piece], close_gaps: bool
) -> None:
    """Move the longest pieces that fit from the sorted ``remaining`` list into ``seq``.

    With ``close_gaps``, split one more piece and use its prefix to fill any leftover space.
    """
    while seq.gap and remaining:
        if num_fitting := bisect_left(remaining, (seq.gap + 1,)):
            seq.add(remaining.pop(num_fitting - 1))
        elif close_gaps:
            (length, item, start), gap = remaining[0], seq.gap
            seq.add(Piece(gap, item, start))
            remaining[0] = Piece(length - gap, item, start + gap)
        else:
            return
