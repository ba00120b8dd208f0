"""Text span replacement. Offsets are zero-based code point positions, and end offsets are exclusive."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    get,
    length,
    lit,
    size,
    sort_array,
    substring,
    transform,
    when,
    zeroifnull,
)

from crossfoot.functions.evaluation import let

# Every code point takes four bytes in this encoding, so a span can be sliced without scanning the preceding text.
_FIXED_WIDTH_ENCODING = "UTF-32"
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span from ``start`` to ``end`` with its ``replacement``, in a single pass over the text.

    Spans must be non-empty and sorted by start. Overlapping spans are merged and use the first one's replacement.
    A span overlaps no earlier span if and only if the number of spans that have ended by its start equals its index.
    """

    def splice(encoded: Column, ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips a leading BOM, so prepend one to preserve any that belongs to the text.
            slice_bytes = substring(
                encoded, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            return decode(
                concat(lit(_BYTE_ORDER_MARK), slice_bytes), _FIXED_WIDTH_ENCODING
            )

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = zeroifnull(get(ends, i - 1))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), span["replacement"]),
            )

        return concat_ws(
            "",
            transform(spans, build_segment),
            slice_text(element_at(ends, -1), length(text)),
        )

    sorted_ends = sort_array(spans["end"])
    result = let(
        encode(text, _FIXED_WIDTH_ENCODING),
        lambda encoded: let(sorted_ends, lambda ends: splice(encoded, ends)),
    )
    return when(size(spans) > 0, result).otherwise(text)
