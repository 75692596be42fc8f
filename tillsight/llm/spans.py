"""Text span helpers: batch regex matching and serialisation of span lists."""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN_SCHEMA = "struct<kind: string, start: long, end: long, base: boolean>"


def iter_matching_texts(
    texts: pa.Array, pattern: re.Pattern | str
) -> Iterator[tuple[int, str]]:
    """Yield the row index and value of each matching text, filtering in Arrow for speed."""
    regex = pattern if isinstance(pattern, str) else pattern.pattern
    for row_index in np.flatnonzero(pc.match_substring_regex(texts, regex)):
        yield row_index, texts[row_index].as_py()


def span_summary_columns(spans: Column, kinds: Sequence[str]) -> list[Column]:
    """Build ``n_<kind>`` and ``base_sha256`` from the base spans, and serialise all ``spans``."""

    def serialise_spans(span_array: Column) -> Column:
        formatted = F.transform(
            span_array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda s: s["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter(spans, lambda s: s["base"])
    digest = F.sha2(serialise_spans(base_spans), 256).alias("base_sha256")
    return [
        *map(count_base_spans, kinds),
        digest,
        serialise_spans(spans).alias("spans"),
    ]
