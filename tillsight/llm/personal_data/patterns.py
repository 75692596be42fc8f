"""Regex detection of personal data in standard formats, and validation of tagger predictions."""

import ipaddress
import re
import string
from collections.abc import Iterator

import pyarrow as pa

from tillsight.llm.spans import iter_matching_texts

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
DOMAIN_PATTERN = r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
IP_PATTERN = r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"
CARD_PATTERN = r"[0-9](?:[\x20-]?[0-9]){12,}"
PHONE_PATTERN = r"\+[0-9][\x20().0-9-]+[0-9]"
LOOSE_EMAIL_PATTERN = (
    r"(?i)[\w.%+-]+ ?(@|[\[({]at[\])}]) ?[\w-]+((\.| ?[\[({]dot[\])}] ?| dot )[\w-]+)+"
)
LOOSE_CARD_PATTERN = r"[0-9]{4,}([ .-][0-9]{3,})*"
LOOSE_PHONE_PATTERN = r"(\+ ?)?\(?[0-9]{1,5}\)?([ ./-]\(?[0-9]{1,8}\)?)+"
DATE_PATTERN = (
    r"[12][0-9]{3}([./-])[01][0-9]\1|[0-3]?[0-9]([./-])[0-3]?[0-9]\2[12][0-9]{3}"
)
MAX_TAGGED_CHARACTERS = 320


def find_pattern_spans(texts: pa.Array) -> list[list[Span]]:
    """Find each text's valid leftmost matches in linear time, ordered by kind and then start."""
    spans = [[] for _ in range(len(texts))]
    for row, text in iter_matching_texts(texts, DOMAIN_PATTERN):
        spans[row] += _find_emails(text)
    for kind, pattern, is_valid in (
        ("ip", IP_PATTERN, _is_ipv4),
        ("card", CARD_PATTERN, _is_card),
        ("phone", PHONE_PATTERN, _is_phone),
    ):
        # Matches never start inside a run of digits, and trying every offset there is quadratic.
        regex = re.compile(pattern if kind == "phone" else f"(?<![0-9]){pattern}")
        for row, text in iter_matching_texts(texts, pattern):
            spans[row] += [
                (kind, *m.span()) for m in regex.finditer(text) if is_valid(m[0])
            ]
    return spans


def is_plausible(kind: str, text: str, start: int, end: int) -> bool:
    """Check whether a predicted span is a complete value of its kind, in any supported format."""
    value = text[start:end]
    splits_word = (
        text[max(start - 1, 0) : start].isalnum() or text[end : end + 1].isalnum()
    )
    if splits_word or len(value) > MAX_TAGGED_CHARACTERS:
        return False
    if kind == "email":
        return bool(re.fullmatch(LOOSE_EMAIL_PATTERN, value))
    if kind == "ip":
        return len(value) >= 7 and _is_ip_address(re.sub(r"[\[(]\.[\])]", ".", value))
    if kind == "card":
        return bool(re.fullmatch(LOOSE_CARD_PATTERN, value)) and _is_card(value)
    return (
        bool(re.fullmatch(LOOSE_PHONE_PATTERN, value))
        and not re.match(DATE_PATTERN, value)
        and _is_phone(value)
    )


def luhn_sum(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card number."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain, then scan left for the local part, stopping at the previous address."""
    lower_bound = 0
    for match in re.finditer(DOMAIN_PATTERN, text):
        start = lower_bound + len(
            text[lower_bound : match.start()].rstrip(LOCAL_PART_CHARACTERS)
        )
        lower_bound = match.start() + 1
        if start < match.start():
            lower_bound = match.end()
            yield "email", start, lower_bound


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    return 13 <= len(digits) <= 19 and luhn_sum(digits) == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(re.sub("[^0-9]", "", value)) <= 15


def _is_ip_address(value: str) -> bool:
    try:
        ipaddress.ip_address(value)
    except ValueError:
        return False
    return True
