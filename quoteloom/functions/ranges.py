"""Convert a batch's value ranges into a filter that can be pushed down to the Parquet scan."""

from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import lit

# Above this limit, planning costs more than the filter saves, so the closest ranges are merged.
MAX_RANGES = 32

Range = tuple[int, int]


def covering_ranges(ranges: Iterable[Range], merge_distance: int = 1) -> list[Range]:
    """Merge the input into at most ``MAX_RANGES`` inclusive ranges, preserving the widest gaps."""
    merged: list[Range] = []
    for low, high in sorted(ranges):
        if merged and low - merged[-1][1] <= merge_distance:
            merged[-1] = merged[-1][0], max(merged[-1][1], high)
        else:
            merged.append((low, high))
    widest_gap_indices = sorted(
        range(1, len(merged)), key=lambda i: merged[i - 1][1] - merged[i][0]
    )
    boundaries = sorted({0, *widest_gap_indices[: MAX_RANGES - 1], len(merged)})
    return [
        (merged[start][0], merged[end - 1][1]) for start, end in pairwise(boundaries)
    ]


def in_any_range(
    ranges: Sequence[Range], predicate: Callable[[int, int], Column]
) -> Column:
    """Return whether ``predicate(low, high)`` is true for any of the ranges."""
    if len(ranges) < 2:
        return predicate(*ranges[0]) if ranges else lit(False)
    return in_any_range(ranges[: len(ranges) // 2], predicate) | in_any_range(
        ranges[len(ranges) // 2 :], predicate
    )
