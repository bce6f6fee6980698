"""Where patterns match in a text, with DataFrame functions only.

Positions count characters from 0, ends excluded. Patterns are Java regular
expressions; written with possessive repeats they read even a text of one
endless word in time proportional to its length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start: int, end: int, kind: string, value: string>"


# Spans are gathered in blocks of this many, since adding to a list copies it.
BLOCK = 256


def _walk(items: Column, out: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """Go through an array with a running position; ``step`` gives the next position and what to add to the result.

    ``step`` takes the position and an item, and returns the new position and an
    array of ``out``.
    """
    none = F.array().cast(f"array<{out}>")

    def inner(state: Column, item: Column) -> Column:
        at, more = step(state["at"], item)
        return F.struct(at.alias("at"), F.when(F.size(more) > 0, F.concat(state["found"], more)).otherwise(state["found"]).alias("found"))

    def walk(every: Column) -> Column:
        def outer(state: Column, number: Column) -> Column:
            block = F.aggregate(F.slice(every, number * BLOCK + 1, F.lit(BLOCK)), F.struct(state["at"].alias("at"), none.alias("found")), inner)
            add = lambda b: F.struct(b["at"].alias("at"), F.concat(state["found"], F.array(b["found"])).alias("found"))
            return F.transform(F.array(block), add)[0]

        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{out}>>").alias("found"))
        blocks = F.sequence(F.lit(0), F.floor((F.greatest(F.size(every), F.lit(1)) - 1) / BLOCK).cast("int"))
        return F.aggregate(blocks, start, outer, lambda state: F.flatten(state["found"]))

    return F.transform(F.array(items), walk)[0]


def matches(text: Column, pattern: str, kind: str, accept: Callable[[Column], Column], present: Column) -> Column:
    """An array of ``SPAN`` for the accepted matches, leftmost first and without overlaps.

    A rejected match is dropped, not tried again at another place. ``present``
    is a quick test that is true wherever the pattern may match.
    """
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value")
    )

    def step(at: Column, piece: Column) -> tuple[Column, Column]:
        start = at + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["value"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), piece["value"].alias("value"))
        none = F.array().cast(f"array<{SPAN}>")
        return end, F.when(piece["value"].isNotNull() & accept(piece["value"]), F.array(span)).otherwise(none)

    return F.when(present, _walk(pieces, SPAN, step)).otherwise(F.array().cast(f"array<{SPAN}>"))


def write(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def replace(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; of overlapping spans the first one stands."""

    def step(at: Column, span: Column) -> tuple[Column, Column]:
        none = F.array().cast(f"array<{SPAN}>")
        return F.greatest(at, span["end"]), F.when(span["start"] >= at, F.array(span)).otherwise(none)

    def rewritten(kept: Column) -> Column:
        end_before = lambda number: F.coalesce(F.get(kept, number - 1)["end"], F.lit(0))

        def block(number: Column) -> Column:
            # Cutting a piece out of a text reads all that comes before it, so each block has a text of its own.
            own, first = F.slice(kept, number * BLOCK + 1, F.lit(BLOCK)), end_before(number * BLOCK)
            part = F.substring(text, first + 1, F.element_at(own, -1)["end"] - first)

            def written(whole: Column) -> Column:
                def piece(span: Column, i: Column) -> Column:
                    start = end_before(number * BLOCK + i)
                    gap = F.substring(whole, start - first + 1, span["start"] - start)
                    return F.concat(gap, F.lit("["), span["kind"], F.lit("]"))

                return F.array_join(F.transform(own, piece), "")

            return F.transform(F.array(part), written)[0]

        blocks = F.sequence(F.lit(0), F.floor((F.size(kept) - 1) / BLOCK).cast("int"))
        rest = F.substring(text, F.element_at(kept, -1)["end"] + 1, F.length(text))
        return F.concat(F.array_join(F.transform(blocks, block), ""), rest)

    return F.when(F.size(spans) > 0, F.transform(F.array(_walk(F.array_sort(spans), SPAN, step)), rewritten)[0]).otherwise(text)
