"""Detect and mask personal data in documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillsight.llm.arrays import to_python_list
from tillsight.llm.batches import computed, text_or_empty
from tillsight.llm.personal_data.network import Network
from tillsight.llm.personal_data.patterns import KINDS, is_plausible, find_pattern_spans
from tillsight.llm.personal_data.tagger import predict_spans
from tillsight.llm.spans import SPAN_SCHEMA


def find_personal_data(docs: DataFrame, network: Network | None) -> DataFrame:
    """Add ``spans``: the emails, IP addresses, card numbers and phone numbers anywhere in ``text``.

    Each span has ``kind``, ``start``, ``end`` (code point offsets, end-exclusive) and ``base``,
    which is true for regex matches. The network adds spans that the regexes miss fully or partly,
    if they pass validation for their kind, such as the Luhn check. Spans are sorted by kind and
    start.

    Null or empty text has no spans. All rows, including duplicates, and all other columns are
    preserved; an existing ``spans`` column is replaced. Empty input returns an empty DataFrame.
    """
    spans_type = to_arrow_type(DataType.fromDDL(f"array<{SPAN_SCHEMA}>"))

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(_detect_spans(texts, network), spans_type)

    return docs.withColumn(
        "spans",
        computed(text_or_empty(), lambda: detect_batch, f"array<{SPAN_SCHEMA}>"),
    )


def mask_personal_data(docs: DataFrame, network: Network | None) -> DataFrame:
    """Replace each ``find_personal_data`` span in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Null text stays null, and
    all rows and other columns are preserved.
    """

    def mask_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_mask_spans, to_python_list(texts), _detect_spans(texts, network)),
            pa.string(),
        )

    masked_text = computed(text_or_empty(), lambda: mask_batch, "string")
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), masked_text))


def _detect_spans(texts: pa.Array, network: Network | None) -> list[list[tuple]]:
    strings = to_python_list(texts)
    predictions = predict_spans(network, strings) if network else [[]] * len(strings)
    result = []
    for text, pattern_spans, predicted_spans in zip(
        strings, find_pattern_spans(texts), predictions
    ):
        spans = [(*span, True) for span in pattern_spans]
        if predicted_spans:
            covered = np.zeros(len(text), bool)
            for _, start, end in pattern_spans:
                covered[start:end] = True
            for kind, start, end in predicted_spans:
                if not covered[start:end].all() and is_plausible(
                    kind, text, start, end
                ):
                    spans.append((kind, start, end, False))
        result.append(sorted(spans, key=lambda span: (KINDS.index(span[0]), *span[1:])))
    return result


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
