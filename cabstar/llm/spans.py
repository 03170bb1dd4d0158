"""Find, report and redact text spans using column expressions that require no shuffle.

A span is a struct of ``start``, ``end`` and ``kind``. Offsets are zero-based and count code points,
and the end is exclusive. No operation is quadratic in the text length or the number of spans.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 40


@dataclass(frozen=True)
class Pattern:
    """A Java regex whose leftmost non-overlapping matches are filtered by an optional `check`."""

    kind: str
    expression: str
    check: Callable[[Column], Column] | None = None

    def spans(self, text: Column) -> Column:
        matches = find_matches(text, self.expression)
        if self.check:
            matches = F.filter(matches, lambda match: self.check(match["text"]))
        return F.transform(matches, lambda match: span(match, F.lit(self.kind)))


def span(match: Column, kind: Column) -> Column:
    return F.struct(
        *(match[name].alias(name) for name in ("start", "end")), kind.alias("kind")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, however often `body` references it, even inside a lambda."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, doubling the stride at each step."""

    def scan_step(acc: Column, stride: Column) -> Column:
        def combine_at(value: Column, i: Column) -> Column:
            return F.when(i >= stride, combine(acc[i - stride], value)).otherwise(value)

        return F.transform(acc, combine_at)

    def scan(array: Column) -> Column:
        steps = F.sequence(F.lit(0), F.floor(F.log2(F.size(array) + 1)))
        strides = F.transform(steps, lambda step: (2**step).cast("int"))
        return F.aggregate(strides, array, scan_step)

    return let(values, scan)


def find_matches(text: Column, regex: str) -> Column:
    """Return each match's ``start``, ``end`` and ``text``, with ``before`` and ``after`` context.

    Spark does not expose match offsets, so they are derived by splitting on the same regex and
    summing the lengths of the gaps and matches. The regex must not match the empty string.
    """

    def add_offsets(matches: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            before = F.concat_ws("", F.get(gaps, i - 1), F.get(matches, i - 1), gaps[i])
            return F.struct(
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("text"),
                F.substring(before, -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                F.substring(gaps[i + 1], 1, CONTEXT_CHARS).alias("after"),
            )

        lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(prefix_scan(lengths, operator.add), build_match)

    def locate_if_any(matches: Column) -> Column:
        with_offsets = let(
            F.split(text, regex), lambda gaps: add_offsets(matches, gaps)
        )
        return F.when(F.size(matches) > 0, with_offsets).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(regex), 0), locate_if_any)


def drop_nested_spans(spans: Column) -> Column:
    """Sort spans by start and drop any contained in another, keeping the first of equal ranges."""

    def sort_key(s: Column, i: Column) -> Column:
        return F.struct(s["start"], (-s["end"]).alias("reach"), i, s.alias("span"))

    def keep_outermost(ordered: Column) -> Column:
        def drop_covered(max_ends: Column) -> Column:
            return F.filter(
                ordered, lambda s, i: (i == 0) | (s["end"] > F.get(max_ends, i - 1))
            )

        return let(prefix_scan(ordered["end"], F.greatest), drop_covered)

    return let(F.sort_array(F.transform(spans, sort_key))["span"], keep_outermost)


def redacted(
    text: Column, spans: Column, placeholder: Callable[[Column], Column]
) -> Column:
    """Replace each span in the text with ``placeholder(kind)``. Spans may overlap."""

    def replace_spans(chars: Column, outer_spans: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.concat_ws(
                "", F.slice(chars, start + 1, F.greatest(end - start, F.lit(0)))
            )

        def build_segment(current: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(outer_spans, i - 1)["end"], F.lit(0))
            return F.concat(
                slice_text(prev_end, current["start"]), placeholder(current["kind"])
            )

        suffix = slice_text(F.element_at(outer_spans, -1)["end"], F.size(chars))
        return F.concat_ws("", F.transform(outer_spans, build_segment), suffix)

    def redact_if_any(outer_spans: Column) -> Column:
        redacted_text = let(
            F.split(text, ""), lambda chars: replace_spans(chars, outer_spans)
        )
        return F.when(F.size(outer_spans) > 0, redacted_text).otherwise(text)

    return let(drop_nested_spans(spans), redact_if_any)


def span_report(
    base_spans: Column, spans: Column, kinds: Sequence[str]
) -> list[Column]:
    """Return ``n_<kind>`` counts and a ``base_sha256`` digest of `base_spans`, plus all ``spans``."""

    def count_kind(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda s: s["kind"] == kind)).cast("long")

    return [
        *(count_kind(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(listing(base_spans, kinds), 256).alias("base_sha256"),
        listing(spans, kinds).alias("spans"),
    ]


def listing(spans: Column, kinds: Sequence[str]) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries.

    Entries are sorted by start, then by the order of `kinds`, with unlisted kinds last.
    """

    def build_entry(s: Column) -> Column:
        rank = -F.array_position(F.lit(list(reversed(kinds))), s["kind"])
        text = F.concat_ws(":", s["kind"], s["start"], s["end"])
        return F.struct(s["start"], rank.alias("rank"), s["end"], text.alias("entry"))

    return F.concat_ws(",", F.sort_array(F.transform(spans, build_entry))["entry"])
