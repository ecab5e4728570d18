"""Determine which pieces can be adjacent in a BPE segmentation.

BPE merges the highest-priority adjacent pair, leftmost first, until no pair forms a piece. The result is the
only segmentation in which every adjacent pair, encoded on its own, yields those same two pieces (Berglund
and van der Merwe, 2023). A left-to-right search restricted to such pairs therefore reproduces BPE's ids.
"""

import math
from collections.abc import Mapping
from functools import cache, lru_cache
from itertools import pairwise
from typing import NamedTuple

_NO_MERGE_PRIORITY = -math.inf
_PAIR_CACHE_SIZE = 2**17


class _MergeState(NamedTuple):
    """One state in a piece's merge sequence: its first and last symbols, and the priority of the next merge."""

    first: str
    last: str
    priority: float


class MergeOrder:
    """Checks piece adjacency using merge priorities, where higher merges first. Recent results are cached."""

    def __init__(self, priorities: Mapping[str, float]):
        self._priorities = priorities
        self._states = cache(self._states)
        self.may_follow = lru_cache(_PAIR_CACHE_SIZE)(self.may_follow)

    def _states(self, piece: str) -> list[_MergeState]:
        symbols, states = list(piece), []
        while True:
            pair_priorities = [
                self._priorities.get(left + right, _NO_MERGE_PRIORITY)
                for left, right in pairwise(symbols)
            ]
            states.append(
                _MergeState(
                    symbols[0],
                    symbols[-1],
                    max_priority := max(pair_priorities, default=_NO_MERGE_PRIORITY),
                )
            )
            if max_priority == _NO_MERGE_PRIORITY:
                return states
            merge_pos = pair_priorities.index(max_priority)
            symbols[merge_pos : merge_pos + 2] = [
                symbols[merge_pos] + symbols[merge_pos + 1]
            ]

    def may_follow(self, previous: str, piece: str) -> bool:
        """Return whether BPE builds `piece` after `previous` without merging across their boundary.

        An empty `previous` denotes the start of the text.
        """
        if self._states(piece)[-1].first != piece:
            return False
        if not previous:
            return True
        left_states = iter(self._states(previous))
        right_states = iter(self._states(piece))
        left = next(left_states)
        right = next(right_states)
        while True:
            boundary_priority = self._priorities.get(
                left.last + right.first, _NO_MERGE_PRIORITY
            )
            if (
                boundary_priority > left.priority
                and boundary_priority >= right.priority
            ):
                return False
            if left.priority < right.priority:
                right = next(right_states)
            elif left.priority > _NO_MERGE_PRIORITY:
                left = next(left_states)
            else:
                return True
