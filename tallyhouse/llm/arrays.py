"""Column expressions that scale to very large arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    transform,
)

_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is referenced repeatedly."""
    return transform(F.array(value), lambda bound_value: body(bound_value))[0]


def prefix_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Return the n + 1 cumulative aggregates of an array of n integers, starting with 0.

    Appending copies the array, so results are accumulated in blocks and flattened at the end.
    """

    def get_last(array: Column) -> Column:
        return element_at(array, -1)

    def scan_value(acc: Column, value: Column) -> Column:
        return concat(acc, F.array(merge(get_last(acc), value)))

    def scan(array: Column) -> Column:
        def scan_block(blocks: Column, offset: Column) -> Column:
            block = F.slice(array, offset + 1, _BLOCK_SIZE)
            scanned = aggregate(block, F.array(get_last(get_last(blocks))), scan_value)
            return concat(blocks, F.array(F.slice(scanned, 2, _BLOCK_SIZE)))

        offsets = sequence(lit(0), size(array), lit(_BLOCK_SIZE))
        return flatten(
            aggregate(offsets, lit([[0]]).cast("array<array<int>>"), scan_block)
        )

    return let(values, scan)
