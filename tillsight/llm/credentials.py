"""Detect secrets in documents and link related parts into credentials.

Strong detectors match strings that are distinctive on their own. Weak matches, such as a user name,
an address or a short password, are too common to report unless a complementary part is nearby in
the same scope.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillsight.llm.batches import computed, text_or_empty
from tillsight.llm.spans import SPAN_SCHEMA, iter_matching_texts
from tillsight.runtime import materialize_parquet

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """Detects one kind of part as leftmost, non-overlapping regex matches that pass ``accepts``."""

    kind: str
    role: str
    pattern: str
    accepts: Callable[[re.Match], bool] = bool


def _looks_random(match: re.Match) -> bool:
    return all(
        re.search(char_class, match[0]) for char_class in ("[a-z]", "[A-Z]", "[0-9]")
    )


ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
STRONG_DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        lambda match: len(match[2]) >= 6,
    ),
    Detector("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", SECRET, r"[0-9a-f]{24,}"),
)
WEAK_DETECTORS = (
    Detector(
        "user",
        IDENTIFIER,
        rf"(?i)(user(_?name|[_\x20]?id)?|login|(client|account|app)_?id){ASSIGNMENT_PATTERN}[\w.@-]{{2,}}",
    ),
    Detector(
        "passphrase",
        SECRET,
        rf"""(?i)(\b|_)(pass(word|wd|phrase)?|pwd|secret|token|key|auth){ASSIGNMENT_PATTERN}[^\s"',;]{{3,}}""",
    ),
    Detector("opaque", SECRET, r"[A-Za-z0-9+/]{32,}={0,2}", _looks_random),
    Detector("url_login", SECRET, r"://[^\s/:@]*:[^\s/@]+@"),
    Detector("url", ENDPOINT, r"""\b[a-z][a-z0-9+]{1,15}://[^\s"'<>]+"""),
    Detector(
        "host",
        ENDPOINT,
        rf"(?i)(host(name)?|server|endpoint){ASSIGNMENT_PATTERN}[\w-]+(\.[\w-]+)+(:\d+)?",
    ),
)
DETECTORS = STRONG_DETECTORS + WEAK_DETECTORS
# A new scope begins at an empty line, a section header or a code fence.
SCOPE_BOUNDARY_PATTERN = r"\n[ \t\r]*(?=\n|\[[\w .-]+\][ \t\r]*\n|```)"
PARTS_SCHEMA = (
    "array<struct<start: long, rank: int, end: long, kind: string, base: boolean, "
    "role: string, scope: long>>"
)


def find_credentials(docs: DataFrame, max_gap: int = 300) -> DataFrame:
    """Scan each row's ``text`` and return its ``doc_id``, ``spans`` and ``credentials``.

    A span has ``kind``, ``start``, ``end`` (code points, exclusive) and ``base``, which is true for
    strong matches. These are always reported. A weak secret is reported only if an identifier or
    endpoint is within ``max_gap`` characters in the same scope, and weak identifiers and endpoints
    only if they are that close to a secret. Spans are sorted by start, then by kind in
    ``DETECTORS`` order. A credential is a ``secret`` with its nearest ``identifier`` and
    ``endpoint``, one of which may be null; ties go to the earlier match.

    Null or empty text yields empty lists. Each row is scanned in full and independently, even if it
    is a duplicate or its id is null. Other columns are ignored, and empty input gives empty output.
    """
    if max_gap < 1:
        raise ValueError("reach must be at least 1")
    parts_type = to_arrow_type(DataType.fromDDL(PARTS_SCHEMA))
    parts = computed(
        text_or_empty(),
        lambda: lambda texts: pa.array(_scan(texts), parts_type),
        PARTS_SCHEMA,
    )
    scanned = docs.select("doc_id", parts.alias("parts"))
    scanned = materialize_parquet(
        scanned.withColumn("row", F.monotonically_increasing_id()), "secret-parts"
    )

    strong_parts = F.filter("parts", lambda part: part["base"])
    reported_parts = F.sort_array(
        F.concat(strong_parts, F.coalesce("confirmed", F.array()))
    )
    return scanned.join(_link_parts(scanned, max_gap), "row", "left").select(
        "doc_id",
        F.transform(reported_parts, _as_span).alias("spans"),
        F.coalesce("credentials", F.array()).alias("credentials"),
    )


def _scan(texts: pa.Array) -> list[list[tuple]]:
    matches_by_row = {}
    parts = [[] for _ in range(len(texts))]
    for rank, detector in enumerate(DETECTORS):
        for row, text in iter_matching_texts(texts, detector.pattern):
            matches = filter(
                detector.accepts, re.finditer(detector.pattern, text, re.ASCII)
            )
            matches_by_row.setdefault(row, []).extend(
                (m.start(), rank, m.end()) for m in matches
            )
    for row, matches in matches_by_row.items():
        text = texts[row].as_py()
        boundaries = np.array(
            [m.end() for m in re.finditer(SCOPE_BOUNDARY_PATTERN, text)]
        )
        secret_mask = np.zeros(len(text), bool)
        for start, rank, end in matches:
            detector = DETECTORS[rank]
            is_strong = rank < len(STRONG_DETECTORS)
            if detector.role == SECRET:
                if not is_strong and secret_mask[end - 1]:
                    continue
                secret_mask[start:end] = True
            scope = np.searchsorted(boundaries, start, side="right")
            parts[row].append(
                (start, rank, end, detector.kind, is_strong, detector.role, scope)
            )
    return parts


def _link_parts(scanned: DataFrame, max_gap: int) -> DataFrame:
    """Return the ``credentials`` and the ``confirmed`` weak parts for each ``row``.

    The range join is implemented as an equi-join on bins of ``max_gap`` characters, so each part is
    compared only with nearby parts, no matter how many the document contains.
    """

    def build_binned_columns(name: str, *positions: Column) -> list[Column]:
        bins = F.array_distinct(
            F.array(*(F.floor(position / max_gap) for position in positions))
        )
        return ["row", "part.scope", part.alias(name), F.explode(bins).alias("stretch")]

    part = F.col("part")
    secret = F.col("secret")
    other = F.col("other")
    start = part["start"]
    end = part["end"]
    is_secret = part["role"] == SECRET
    parts = scanned.select("row", F.explode("parts").alias("part"))
    secrets = parts.where(is_secret).select(
        build_binned_columns("secret", start - max_gap, start, end, end + max_gap)
    )
    non_secrets = parts.where(~is_secret).select(
        build_binned_columns("other", start, end)
    )
    gap = F.greatest(other["start"] - secret["end"], secret["start"] - other["end"])
    # A URL login is nested in its URL. Any other overlap is two detectors matching the same string.
    is_nearby = (gap <= max_gap) & ((gap >= 0) | (secret["kind"] == "url_login"))
    pairs = secrets.join(non_secrets, ["row", "scope", "stretch"]).where(is_nearby)

    def find_nearest(role: str) -> Column:
        sort_key = F.when(other["role"] == role, F.struct(gap, other))
        return F.min_by(_as_span(other), sort_key).alias(role)

    credential = F.struct(_as_span(secret).alias(SECRET), IDENTIFIER, ENDPOINT).alias(
        "credential"
    )
    sorted_credentials = F.sort_array(F.collect_list(F.struct(secret, credential)))[
        "credential"
    ]
    credentials = pairs.groupBy("row", "secret").agg(
        find_nearest(IDENTIFIER), find_nearest(ENDPOINT)
    )
    confirmed = pairs.select("row", F.explode(F.array(secret, other)).alias("part"))
    confirmed = confirmed.where(~part["base"]).groupBy("row")
    return (
        credentials.groupBy("row")
        .agg(sorted_credentials.alias("credentials"))
        .join(confirmed.agg(F.collect_set(part).alias("confirmed")), "row", "left")
    )


def _as_span(part: Column) -> Column:
    return F.struct(part["kind"], part["start"], part["end"], part["base"]).cast(
        SPAN_SCHEMA
    )
