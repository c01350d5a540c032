"""Regex matches with their positions, and redaction, in built-in functions only.

A span is a struct of `start`, `end` (code points from 0, end exclusive) and `kind`. The spans of a
text stay in one array beside it, so nothing is shuffled. All work is near linear in the text, also
for a long text that is full of matches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 48
_CHUNK_CHARS = 1024


@dataclass(frozen=True)
class Pattern:
    """The leftmost non-overlapping matches of `regex` whose text passes `check`.

    `trigger` is a cheap test of a whole text that every text with a match passes.
    """

    kind: str
    regex: str
    trigger: Callable[[Column], Column] | None = None
    check: Callable[[Column], Column] | None = None


def find_matches(text: Column, patterns: Sequence[Pattern]) -> Column:
    """The spans of each pattern in turn, with the matched `value` and what stands `before` and `after` it.

    That context ends at the pattern's neighbouring match.
    """

    def split(number: int, pattern: Pattern) -> Column:
        def with_gaps(values: Column) -> Column:
            gaps = F.split(text, pattern.regex).alias("gaps")
            return F.when(
                F.size(values) > 0,
                F.struct(F.lit(number).alias("pattern"), values.alias("values"), gaps),
            )

        parts = let(F.regexp_extract_all(text, F.lit(pattern.regex), 0), with_gaps)
        return (
            parts if pattern.trigger is None else F.when(pattern.trigger(text), parts)
        )

    def locate(parts: Column) -> Column:
        number = parts["pattern"]
        values = parts["values"]
        gaps = parts["gaps"]

        def match(end: Column, place: Column) -> Column:
            return F.struct(
                (end - F.length(values[place])).alias("start"),
                end.alias("end"),
                F.lit([pattern.kind for pattern in patterns])[number].alias("kind"),
                values[place].alias("value"),
                F.right(gaps[place], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[place + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            )

        def passes(found: Column) -> Column:
            checks = (
                F.when(number == at, one.check(found["value"]))
                for at, one in enumerate(patterns)
                if one.check
            )
            return F.coalesce(*checks, F.lit(True))

        steps = F.transform(
            values, lambda value, place: F.length(gaps[place]) + F.length(value)
        )
        return F.filter(F.transform(prefix_scan(steps, F.try_add), match), passes)

    every_split = F.array(*(split(*numbered) for numbered in enumerate(patterns)))
    return F.flatten(F.transform(F.array_compact(every_split), locate))


def find_spans(text: Column, patterns: Sequence[Pattern]) -> Column:
    return F.transform(find_matches(text, patterns), bare_span)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with the value computed once however often the body and its lambdas use it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running sum, maximum or the like of an array, in steps that double their reach."""

    def double(totals: Column, step: Column) -> Column:
        reach = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            totals,
            lambda total, place: F.when(place < reach, total).otherwise(
                combine(totals[place - reach], total)
            ),
        )

    return let(
        values,
        lambda own: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(own) + 1).cast("int")), own, double
        ),
    )


def bare_span(span: Column) -> Column:
    return F.struct(*(span[name].alias(name) for name in ("start", "end", "kind")))


def contains_any(*needles: str) -> Callable[[Column], Column]:
    return lambda text: F.array_max(
        F.array(*(text.contains(needle) for needle in needles))
    )


def count_spans(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def sort_spans(spans: Column, kinds: Sequence[str], by_kind: bool) -> Column:
    """Sorted by start and then by the place of their kind in `kinds`, or the other way round."""

    def keyed(span: Column) -> Column:
        keys = [span["start"], F.array_position(F.lit(list(kinds)), span["kind"])]
        first, second = reversed(keys) if by_kind else keys
        return F.struct(
            first.alias("first"), second.alias("second"), span.alias("span")
        )

    return F.sort_array(F.transform(spans, keyed))["span"]


def format_spans(spans: Column) -> Column:
    """`kind:start:end` for each span, joined by commas."""
    described = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(described, ",")


def outermost_spans(spans: Column, beside: Column | None = None) -> Column:
    """The spans that neither another one nor one of those `beside` them covers, by start.

    Of spans with the same extent, the first stays.
    """

    def keyed(some: Column, own: bool) -> Column:
        return F.transform(
            some,
            lambda span, place: F.struct(
                span["start"].alias("start"),
                (-span["end"]).alias("longest_first"),
                F.lit(own).alias("own"),
                place.alias("place"),
                span.alias("span"),
            ),
        )

    def uncovered(ordered: Column, reach: Column) -> Column:
        return F.filter(
            ordered,
            lambda one, at: one["own"]
            & (one["span"]["end"] > _or_zero(F.get(reach, at - 1))),
        )

    every = (
        keyed(spans, True)
        if beside is None
        else F.concat(keyed(spans, True), keyed(beside, False))
    )
    return let(
        F.sort_array(every),
        lambda ordered: let(
            prefix_scan(ordered["span"]["end"], F.greatest),
            lambda reach: uncovered(ordered, reach)["span"],
        ),
    )


def redact(text: Column, spans: Column, marker: Callable[[Column], Column]) -> Column:
    """The text with `marker(kind)` in place of each outermost span. No character of any span is left."""

    def rebuild(hidden: Column, chunks: Column) -> Column:
        # `substr` walks a text from its first byte, so it gets only the chunks that a gap touches.
        def between(start: Column, end: Column) -> Column:
            size = F.greatest(end - start, F.lit(0))
            touched = F.slice(
                chunks,
                (start / _CHUNK_CHARS).cast("int") + 1,
                (size / _CHUNK_CHARS).cast("int") + 2,
            )
            return F.substr(F.array_join(touched, ""), start % _CHUNK_CHARS + 1, size)

        def up_to(span: Column, place: Column) -> Column:
            return F.concat(
                between(_or_zero(F.get(hidden, place - 1)["end"]), span["start"]),
                marker(span["kind"]),
            )

        rest = F.substr(text, F.element_at(hidden, -1)["end"] + 1)
        return F.concat(F.array_join(F.transform(hidden, up_to), ""), rest)

    chunked = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0)
    redacted = let(
        outermost_spans(spans),
        lambda hidden: let(chunked, lambda chunks: rebuild(hidden, chunks)),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def _or_zero(number: Column) -> Column:
    return F.coalesce(number, F.lit(0))
