"""Spark SQL expressions that find and replace text spans within a single row.

A span is a struct with `start` (inclusive) and `end` (exclusive) offsets in code points. The
expressions run in roughly linear time in both the text length and the number of spans.
"""

from __future__ import annotations

from outreach.functions.sql import let, literal, struct_expr

_CHUNK_SIZE = 64
_PAGE_SIZE = 1024


def prefix_scan(values: str, combine: str) -> str:
    """Return SQL for the running totals of an integer array, with a leading zero.

    `combine` is a format string for the binary operator, such as "{} + {}". Appending copies the
    array, so the scan runs in two levels: within small chunks and across the chunk totals.
    """

    def scan(items: str, initial: str) -> str:
        step = combine.format("element_at(seen, -1)", "item")
        return f"aggregate({items}, array({initial}), (seen, item) -> array_append(seen, {step}))"

    chunks = f"transform(sequence(1, size(items) + 1, {_CHUNK_SIZE}), k -> slice(items, k, {_CHUNK_SIZE}))"
    chunk_total = f"aggregate(chunk, 0, (a, b) -> {combine.format('a', 'b')})"
    chunk_totals = f"transform(chunks, chunk -> {chunk_total})"
    chunk_scans = f"transform(chunks, (chunk, k) -> slice({scan('chunk', 'bases[k]')}, 2, {_CHUNK_SIZE}))"
    body = let(
        "bases", scan(chunk_totals, "0"), f"concat(array(0), flatten({chunk_scans}))"
    )
    return let("items", values, let("chunks", chunks, body))


def find_spans(text: str, pattern: str) -> str:
    """Return SQL for a Java regex's leftmost non-overlapping matches, as spans with a `value`."""
    gaps = f"slice(split({text}, {literal(pattern)}), 1, size(found))"
    segment_lengths = (
        f"zip_with({gaps}, found, (gap, hit) -> length(gap) + length(hit))"
    )
    span = struct_expr(
        start="ends[k + 1] - length(hit)", end="ends[k + 1]", value="hit"
    )
    spans = let(
        "ends",
        prefix_scan(segment_lengths, "{} + {}"),
        f"transform(found, (hit, k) -> {span})",
    )
    matches = f"regexp_extract_all({text}, {literal(pattern)}, 0)"
    return let("found", matches, f"if(size(found) = 0, array(), {spans})")


def with_excerpts(text: str, body: str) -> str:
    """Wrap `body` in a scope that splits `text` into the pages that `excerpt` reads from."""
    return let(
        "pages", f"regexp_extract_all({text}, '(?s).{{1,{_PAGE_SIZE}}}', 0)", body
    )


def excerpt(start: str, end: str) -> str:
    """Return SQL for the text between two offsets, avoiding `substring`'s scan from the start."""
    length = f"greatest(({end}) - ({start}), 0)"
    page_slice = f"slice(pages, int(({start}) / {_PAGE_SIZE}) + 1, int({length} / {_PAGE_SIZE}) + 2)"
    return f"substring(array_join({page_slice}, ''), ({start}) % {_PAGE_SIZE} + 1, {length})"


def replace_spans(text: str, spans: str, replacement: str) -> str:
    """Return SQL that replaces each of `spans` in `text`. The spans must be sorted by `start`.

    `replacement` is an expression that may reference `span`. A span nested inside an earlier one
    is removed with it and gets no replacement of its own.
    """
    segment = f"concat({excerpt('reach[k]', 'span.start')}, {replacement})"
    segment_or_empty = f"if(span.end > reach[k], {segment}, '')"
    head = f"array_join(transform({spans}, (span, k) -> {segment_or_empty}), '')"
    replaced_text = with_excerpts(
        text, f"concat({head}, substring({text}, element_at(reach, -1) + 1))"
    )
    running_max_end = prefix_scan(
        f"transform({spans}, span -> span.end)", "greatest({}, {})"
    )
    return (
        f"if(size({spans}) = 0, {text}, {let('reach', running_max_end, replaced_text)})"
    )
