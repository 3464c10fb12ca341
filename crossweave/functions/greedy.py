"""Greedy one-to-one matching, smallest gap first, within the connected components assigned to one Spark task."""

import heapq
import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa

from crossweave.functions.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# Values of the `kind` column. LEFT and RIGHT records describe a row of `group` at `pos` with value `number`.
# An ALLOWED record says that the left `group` may be matched with the right group whose id is in `pos`.
LEFT, RIGHT, ALLOWED = 0, 1, 2

PAIR_SCHEMA = "left_pos long, right_pos long, gap double"


def match_greedily(facts: pa.Table) -> pa.Table:
    """Accept pairs in order of gap (nulls last), left position and right position, using each row at most once."""
    rows_by_kind = {LEFT: [], RIGHT: [], ALLOWED: []}
    sorted_facts = facts.sort_by([("pos", "descending")])
    for kind, *row in zip(
        *(sorted_facts[name].to_pylist() for name in ("kind", "group", "pos", "number"))
    ):
        rows_by_kind[kind].append(row)
    allowed_groups = defaultdict(list)
    for left_group, right_group, _ in rows_by_kind[ALLOWED]:
        allowed_groups[left_group].append(right_group)

    pairs = _match_greedily_by_gap(
        _build_position_queues(rows_by_kind[LEFT]),
        _build_position_queues(rows_by_kind[RIGHT]),
        allowed_groups,
    )
    # Any remaining pair has a null gap, so match by position alone by treating all numbers as equal.
    unmatched_queues = []
    for side in (LEFT, RIGHT):
        matched = {pair[side] for pair in pairs}
        unmatched_queues.append(
            _build_position_queues(
                (group, pos, 0.0)
                for group, pos, _ in rows_by_kind[side]
                if pos not in matched
            )
        )
    pairs += [
        (left, right, None)
        for left, right, _ in _match_greedily_by_gap(*unmatched_queues, allowed_groups)
    ]
    schema = pa.schema(
        {"left_pos": pa.int64(), "right_pos": pa.int64(), "gap": pa.float64()}
    )
    return pa.table(
        [[pair[index] for pair in pairs] for index in range(3)], schema=schema
    )


def match_in_stretch(facts: pa.Table) -> pa.Table:
    """Given all rows in a range of numbers, return the matches that no row outside the range can affect."""
    numbers = {LEFT: {}, RIGHT: {}, ALLOWED: {}}
    for kind, pos, number in zip(
        *(facts[name].to_pylist() for name in ("kind", "pos", "number"))
    ):
        numbers[kind][pos] = number
    matches = match_greedily(facts)
    numbers_by_side = [numbers[LEFT], numbers[RIGHT]]
    pairs = list(zip(*(column.to_pylist() for column in matches.columns)))
    negated = [
        {pos: -number for pos, number in side.items()} for side in numbers_by_side
    ]
    is_safe = map(
        all,
        zip(
            _flag_boundary_safe_pairs(numbers_by_side, pairs),
            _flag_boundary_safe_pairs(negated, pairs),
        ),
    )
    return matches.filter(pa.array(list(is_safe), pa.bool_()))


def _flag_boundary_safe_pairs(
    numbers_by_side: list[dict[int, float]], pairs: list[tuple[int, int, float]]
) -> Iterator[bool]:
    """For each of `pairs`, which are sorted by gap, yield whether it is unaffected by any rows below the range.

    Uncertainty propagates upwards as the gap grows: a row that is still unmatched becomes uncertain once an
    uncertain row on the other side is within that gap. Each side's frontier is its highest uncertain number.
    """
    pending = []
    for side, numbers in enumerate(numbers_by_side):
        gaps = {pair[side]: pair[2] for pair in pairs}
        pending.append(
            sorted(
                ((number, gaps.get(pos, math.inf)) for pos, number in numbers.items()),
                reverse=True,
            )
        )
    frontiers = [
        math.nextafter(min(rows[-1][0] for rows in pending if rows), -math.inf)
    ] * 2
    for left, right, gap in pairs:
        previous_frontiers = None
        while frontiers != previous_frontiers:
            previous_frontiers = frontiers.copy()
            for side, rows in enumerate(pending):
                while rows and (
                    rows[-1][1] < gap or rows[-1][0] - frontiers[1 - side] <= gap
                ):
                    number, match_gap = rows.pop()
                    if match_gap >= gap:
                        frontiers[side] = number
        yield numbers_by_side[LEFT][left] > frontiers[LEFT] and numbers_by_side[RIGHT][
            right
        ] > frontiers[RIGHT]


def _build_position_queues(rows) -> dict[int, dict[float, list[int]]]:
    """Queue descending positions by group and number. Only a queue's last (lowest) position can be matched next."""
    queues = defaultdict(lambda: defaultdict(list))
    for group, pos, number in rows:
        if number is not None:
            queues[group][number].append(pos)
    return queues


def _match_greedily_by_gap(left, right, allowed_groups) -> list[tuple[int, int, float]]:
    """Match rows using a heap of each left queue's closest right row.

    A queue's best candidate can only get worse, so stale heap entries are recomputed lazily.
    """
    right_numbers = {group: sorted(queues) for group, queues in right.items()}

    def find_best_candidate(group: int, number: float):
        candidates = [
            (
                abs(number - nearest),
                left[group][number][-1],
                right[right_group][nearest][-1],
                group,
                number,
                right_group,
                nearest,
            )
            for right_group in allowed_groups[group]
            for nearest in _find_nearest_numbers(
                right_numbers.get(right_group, ()), number
            )
        ]
        return min(candidates, default=None)

    heap = [
        candidate
        for group, queues in left.items()
        for number in queues
        if (candidate := find_best_candidate(group, number))
    ]
    heapq.heapify(heap)
    pairs = []
    while heap:
        gap, _, right_pos, group, number, right_group, nearest = heapq.heappop(heap)
        queue = right[right_group][nearest]
        if queue and queue[-1] == right_pos:
            pairs.append((left[group][number].pop(), queue.pop(), gap))
            if not queue:
                del right_numbers[right_group][
                    bisect_left(right_numbers[right_group], nearest)
                ]
        if left[group][number] and (candidate := find_best_candidate(group, number)):
            heapq.heappush(heap, candidate)
    return pairs


def _find_nearest_numbers(sorted_numbers, number: float):
    """Yield the neighbours of `number` in a sorted list, plus any further values whose gap rounds to the same float."""
    insertion_point = bisect_left(sorted_numbers, number)
    for indices in (
        range(insertion_point - 1, -1, -1),
        range(insertion_point, len(sorted_numbers)),
    ):
        for index in indices:
            if abs(number - sorted_numbers[index]) != abs(
                number - sorted_numbers[indices[0]]
            ):
                break
            yield sorted_numbers[index]
