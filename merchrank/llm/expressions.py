"""Column expressions over arrays that take time in proportion to their length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

PART = 128      # items gathered before they join the others


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def scan(items: Column, start: Column, step: Callable[[Column, Column], tuple[Column, Column]],
         out_type: str) -> Column:
    """What ``step`` gives out along the array ``items``: from a state and an item
    it makes the next state and an array of ``out_type``.

    Each step copies what has been given out, so items are taken in short parts,
    whose results are put together one part at a time.
    """
    none = F.array().cast(f"array<{out_type}>")
    parts = F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / PART).cast("int")),
                        lambda i: F.slice(items, i * PART + 1, PART))

    def item_taken(done: Column, item: Column) -> Column:
        state, more = step(done["state"], item)
        return F.struct(state.alias("state"), F.concat(done["out"], more).alias("out"))

    def part_taken(done: Column, part: Column) -> Column:
        own = F.aggregate(part, F.struct(done["state"].alias("state"), none.alias("out")), item_taken)
        return let(own, lambda own: F.struct(
            own["state"].alias("state"), F.concat(done["out"], own["out"]).alias("out")))

    return F.aggregate(parts, F.struct(start.alias("state"), none.alias("out")), part_taken,
                       lambda done: done["out"])
