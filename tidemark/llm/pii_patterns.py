"""Pattern-based PII detection: email addresses, IP addresses, card numbers and phone numbers.

Each PII type uses the leftmost non-overlapping matches. Matches that fail validation are dropped
without retrying their substrings. Every search is linear in the length of the text.
"""

import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")


class Spans(NamedTuple):
    """Parallel arrays of text index, PII type index and code point offsets (end exclusive)."""

    owners: np.ndarray
    kinds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[int, int, int, int]]) -> "Spans":
        """Build spans from ``(text index, type index, start, end)`` tuples."""
        return cls(*np.array(rows, np.int64).reshape(-1, 4).T)


class Pattern(NamedTuple):
    """A PII detector. Arrow prefilters texts with the ``sign`` regex and ``find`` yields spans."""

    kind: str
    sign: str
    find: Callable[[str], Iterator[tuple[int, int]]]


def luhn_checksum(digits: str) -> int:
    """Return the Luhn checksum, which is a multiple of ten for a valid card number."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return sum(map(int, digits[::-2])) + sum(doubled)


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Match each domain, then scan back over the local part, stopping at the previous match."""
    prev_end = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        at_pos = domain.start()
        min_start = max(prev_end, text.rfind("@", prev_end, at_pos) + 1)
        start = min_start + len(text[min_start:at_pos].rstrip(_LOCAL_PART_CHARACTERS))
        if start < at_pos:
            prev_end = domain.end()
            yield start, prev_end


def _find_ip_addresses(text: str) -> Iterator[tuple[int, int]]:
    for match in re.finditer(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", text):
        if all(float(octet) <= 255 for octet in match[0].split(".")):
            yield match.span()


def _find_card_numbers(text: str) -> Iterator[tuple[int, int]]:
    for match in re.finditer(r"[0-9](?:[ -]?[0-9])++", text):
        if (
            16 <= len(digits := _extract_digits(match[0])) <= 19
            and luhn_checksum(digits) % 10 == 0
        ):
            yield match.span()


def _find_phone_numbers(text: str) -> Iterator[tuple[int, int]]:
    for match in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text):
        if 8 <= len(_extract_digits(match[0])) <= 15:
            yield match.span()


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


PATTERNS = (
    Pattern("email", r"@[A-Za-z0-9-]+\.", _find_emails),
    Pattern("ip", r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]", _find_ip_addresses),
    Pattern("card", r"[0-9]([ -]?[0-9]){15}", _find_card_numbers),
    Pattern("phone", r"\+[0-9][ ().0-9-]{7}", _find_phone_numbers),
)
PATTERN_KINDS = tuple(pattern.kind for pattern in PATTERNS)


def match_patterns(texts: pa.Array) -> Spans:
    """Return the validated matches in ``texts``. Matches of different PII types may overlap."""
    return Spans.of(
        [
            (text_idx, kind_idx, *span)
            for kind_idx, pattern in enumerate(PATTERNS)
            for text_idx in pc.indices_nonzero(
                pc.match_substring_regex(texts, pattern.sign)
            ).tolist()
            for span in pattern.find(texts[text_idx].as_py())
        ]
    )
