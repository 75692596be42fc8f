"""Generate weak span labels for an unlabelled corpus.

Corpus excerpts are labelled with the regex patterns. To help the tagger generalise beyond those,
synthetic values in additional formats are inserted between words, along with hard negatives.
"""

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillsight.llm.arrays import to_python_list
from tillsight.llm.batches import computed, text_or_empty, with_struct_fields
from tillsight.llm.personal_data.patterns import (
    KINDS,
    Span,
    luhn_sum,
    find_pattern_spans,
)
from tillsight.llm.sampling import hash_sample

EXCERPT_CHARACTERS = 200
LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)

# (prefix, suffix) pairs for a synthetic value, weighted towards a single leading space.
VALUE_DELIMITERS = [(" ", "")] * 6 + [("\n", ""), (": ", "."), (" ", ","), (" <", ">")]
# Placeholders: # is a digit, ~ a number up to 255, ^ up to four hex digits and * a word.
VALUE_TEMPLATES = {
    "email": (
        "*@*.com",
        "*.*@*.*.org",
        "*.##@*#.*.com",
        "*_*#@*-*.net",
        "* [at] * [dot] com",
        "*.*[at]*.org",
        "*(at)*(dot)net",
        "* (at) * dot com",
        "* @ *.*",
    ),
    "ip": (
        "~.~.~.~",
        "10.~.~.~",
        "~[.]~[.]~[.]~",
        "2###:^:^:^:^:^:^:^",
        "2###:^:^::^",
        "fe80::^:^:^",
    ),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
        "0# ## ## ## ##",
        "0###/#######",
    ),
    None: (
        "20##-##-##",
        "##.##.20## ##:##",
        "##:##:##",
        "#,###,###.##",
        "###,### ###",
        "v#.##.#",
        "~.~.~",
        "~ ~ ~ ~ ~",
        "##########",
        "####",
        "#.######",
        "978-#-###-#####-#",
        '* = "^^^^^^^^^^^^"',
        "@*",
        "www.*.com",
        "* at *.",
        "(*) [*]",
    ),
}


def generate_weak_labels(docs: DataFrame, max_documents: int = 4000) -> DataFrame:
    """Generate rows of ``text`` and ``spans`` from a sample of at most ``max_documents`` texts.

    A smaller corpus is oversampled to produce at least ``max_documents`` rows.
    An empty corpus produces no rows.
    """
    texts = docs.select("doc_id", text_or_empty())
    # Centre half of the excerpts on the first digit or "@", if the text contains one.
    match_pos = F.regexp_instr("text", F.lit("[0-9@]"))
    max_start = F.greatest(F.length("text") - EXCERPT_CHARACTERS, F.lit(1))
    hashed_start = F.pmod(F.xxhash64("text"), max_start)
    start = F.when(
        (match_pos > 0) & (hashed_start % 2 == 0), match_pos - EXCERPT_CHARACTERS // 2
    )
    start = F.greatest(start.otherwise(hashed_start), F.lit(1)).cast("int")
    n_repeats = -(-max_documents // max(texts.count(), 1))
    excerpts = hash_sample(texts, max_documents, "doc_id", "text").select(
        F.substring("text", start, EXCERPT_CHARACTERS).alias("text"),
        F.xxhash64("doc_id").alias("draw"),
        F.explode(F.sequence(F.lit(1), F.lit(n_repeats))).alias("round"),
    )
    seeded_text = F.concat_ws(" ", F.xxhash64("draw", "round", "text"), "text")
    labelled_type = to_arrow_type(DataType.fromDDL(LABELLED_SCHEMA))

    def label_batch(seeded_texts: pa.Array) -> pa.StructArray:
        seeds, texts = zip(
            *(text.split(" ", 1) for text in to_python_list(seeded_texts))
        )
        pattern_spans = find_pattern_spans(pa.array(texts))
        return pa.array(
            map(_augment_text, texts, pattern_spans, map(random.Random, seeds)),
            labelled_type,
        )

    labelled = with_struct_fields(
        excerpts, computed(seeded_text, lambda: label_batch, LABELLED_SCHEMA)
    )
    return labelled.select("text", "spans")


def _augment_text(
    text: str, spans: list[Span], draw: random.Random
) -> tuple[str, list[Span]]:
    """Insert three synthetic values and return the updated text and spans.

    Each value is inserted at a space outside the existing spans, or at the end of the text.
    """
    words = [word.lower() for word in text.split() if word.isalpha() and len(word) < 16]
    for kind in draw.choices([*KINDS, None, None], k=3):
        space_positions = [
            pos for pos, character in enumerate(text) if character == " "
        ]
        candidates = [
            pos
            for pos in space_positions
            if not any(start <= pos < end for _, start, end in spans)
        ]
        pos = draw.choice([len(text), *candidates])
        prefix, suffix = draw.choice(VALUE_DELIMITERS)
        value = generate_synthetic_value(kind, words, draw)
        shift, start = len(prefix + value + suffix), pos + len(prefix)
        text = text[:pos] + prefix + value + suffix + text[pos:]
        spans = [
            (k, s + shift, e + shift) if s >= pos else (k, s, e) for k, s, e in spans
        ]
        spans += [(kind, start, start + len(value))] if kind else []
    return text, spans


def generate_synthetic_value(
    kind: str | None, words: list[str], draw: random.Random
) -> str:
    """Generate a random value of the given kind, or a hard negative if ``kind`` is None."""

    def sample_word() -> str:
        letters = "".join(draw.choices(string.ascii_lowercase, k=draw.randint(2, 9)))
        return draw.choice(words) if words and draw.random() < 0.6 else letters

    generators = {
        "#": lambda: draw.choice(string.digits),
        "~": lambda: str(draw.randrange(256)),
        "^": lambda: f"{draw.randrange(16 ** draw.randint(2, 4)):x}",
        "*": sample_word,
    }
    value = "".join(
        generators[x]() if x in generators else x
        for x in draw.choice(VALUE_TEMPLATES[kind])
    )
    if kind == "card":
        digits = "".join(filter(str.isdigit, value))
        value = value[:-1] + str(-luhn_sum(digits[:-1] + "0") % 10)
    return value
