"""Generate labelled examples for the PII tagger by inserting synthetic mentions into texts.

All names and numbers are randomly generated. Each entity (a person or an account) has one primary
mention that a pattern or a cue identifies, and repeat mentions that cannot be identified on their
own. Unrelated values in the same formats are inserted as negative examples. Only the skip edges
distinguish repeats from negatives, so the model learns to rely on them.
"""

import math
import re
import string
from collections.abc import Callable
from random import Random
from typing import NamedTuple

from tidemark.llm.pii_patterns import luhn_checksum

NAME = "name"

# Cues that precede a name or a phone number in English, German, French and Spanish.
NAME_CUES = (
    *("Mr.", "Mrs.", "Ms.", "Mr", "Mrs", "Dr.", "Prof.", "Dear", "my name is"),
    *("Herr", "Herrn", "Frau", "mein Name ist"),
    *("Mme", "Monsieur", "Madame", "je m'appelle"),
    *("Sr.", "Sra.", "Señor", "Señora", "me llamo"),
)
PHONE_CUES = (
    "Tel.",
    "Tel:",
    "Phone:",
    "Mobile:",
    "Fax:",
    "Telefon:",
    "Tél.",
    "Teléfono:",
)

_WORDS_PER_SUBJECT = 30


class Span(NamedTuple):
    """A labelled code point range. ``echo`` marks a repeat identifiable only by another mention."""

    kind: str
    start: int
    end: int
    echo: bool = False

    def moved(self, by: int) -> "Span":
        """Return the span shifted right by the given number of characters."""
        return self._replace(start=self.start + by, end=self.end + by)


class Mention(NamedTuple):
    """A ``value`` with its PII ``kind`` (``None`` for a negative) and its preceding ``cue``."""

    value: str
    kind: str | None
    cue: str = ""
    echo: bool = False


# The primary mention of a person or an account, and the variants used for repeat mentions.
Subject = tuple[Mention, list[Mention]]


def insert_mentions(
    text: str, spans: list[Span], chance: Random
) -> tuple[str, list[Span]]:
    """Insert synthetic mentions between words; return the text with its existing and new spans."""
    positions = [
        position
        for position in (
            0,
            *(whitespace.end() for whitespace in re.finditer(r"\s", text)),
        )
        if not any(span.start < position < span.end for span in spans)
    ]
    mentions = []
    for generate in chance.choices(
        _SUBJECT_GENERATORS, k=1 + len(positions) // _WORDS_PER_SUBJECT
    ):
        (primary, repeats), (_, unrelated) = generate(chance), generate(chance)
        repeats = chance.choices(repeats, k=chance.randint(0, 3))
        mentions += [primary, *(repeat._replace(echo=True) for repeat in repeats)]
        negatives = chance.choices(unrelated, k=chance.randint(1, 3))
        mentions += [Mention(negative.value, None) for negative in negatives]
        mentions += [Mention(_generate_hard_negative(chance), None)] * chance.randint(
            1, 2
        )
    chance.shuffle(mentions)
    positions = chance.sample(
        positions * math.ceil(len(mentions) / len(positions)), len(mentions)
    )
    for position, mention in zip(sorted(positions, reverse=True), mentions):
        prefix = f"{mention.cue} ".lstrip()
        insertion = (
            prefix + mention.value + chance.choice([" ", " ", " ", ", ", ". ", "\n"])
        )
        text = text[:position] + insertion + text[position:]
        spans = [
            span.moved(len(insertion)) if span.start >= position else span
            for span in spans
        ]
        if mention.kind:
            new_span = Span(mention.kind, 0, len(mention.value), mention.echo)
            spans.append(new_span.moved(position + len(prefix)))
    return text, spans


def generate_filler_text(chance: Random) -> str:
    """Generate sentences of random words to insert mentions into when a corpus is too small."""
    sentences = (
        " ".join(_random_word(chance) for _ in range(chance.randint(4, 12)))
        for _ in range(10)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def _random_word(chance: Random) -> str:
    letter_groups = ["aeiou", "bcdfghjklmnprstvwz"]
    chance.shuffle(letter_groups)
    return "".join(
        chance.choice(letter_groups[i % 2]) for i in range(chance.randint(3, 10))
    )


def _random_digits(chance: Random, template: str) -> str:
    return re.sub("#", lambda _: chance.choice(string.digits), template)


def _name_variants(first: str, last: str) -> list[Mention]:
    variants = [
        f"{first} {last}",
        f"{first} {last}",
        first,
        last,
        last + "s" * (len(last) >= 5),
    ]
    return [Mention(variant.title(), NAME) for variant in variants]


def _generate_person(chance: Random) -> Subject:
    first = _random_word(chance)
    last = _random_word(chance)
    cue = chance.choice(NAME_CUES)
    if chance.random() < 0.5:
        return Mention(last.title(), NAME, cue), _name_variants(first, last)[3:]
    return Mention(f"{first} {last}".title(), NAME, cue), _name_variants(first, last)


def _generate_email(chance: Random) -> Subject:
    first = _random_word(chance)
    last = _random_word(chance)
    local_part = (
        first
        + chance.choice("._-")
        + last
        + _random_digits(chance, chance.choice(["", "", "##"]))
    )
    return Mention(
        f"{local_part}@{_random_word(chance)}.example", "email"
    ), _name_variants(first, last)


def _generate_phone(chance: Random) -> Subject:
    area, exchange, line = _random_digits(
        chance, chance.choice(["### ### ####", "## #### ####"])
    ).split()
    variants = [
        f"({area}) {exchange}-{line}",
        *(sep.join([area, exchange, line]) for sep in " -."),
    ]
    repeats = [
        Mention(variant, "phone")
        for variant in [*variants, f"{exchange}-{line}", area + exchange + line]
    ]
    if chance.random() < 0.5:
        return (
            Mention(chance.choice(variants), "phone", chance.choice(PHONE_CUES)),
            repeats,
        )
    return (
        Mention(f"+{chance.randint(1, 99)} {chance.choice(variants)}", "phone"),
        repeats,
    )


def _generate_card(chance: Random) -> Subject:
    number = _random_digits(chance, "#" * 15)
    number += str(-luhn_checksum(number + "0") % 10)
    typo_index = chance.randrange(16)
    sep = chance.choice(["", "", " ", "-"])
    mistyped = (
        number[:typo_index]
        + str((int(number[typo_index]) + 1) % 10)
        + number[typo_index + 1 :]
    )
    valid, mistyped = (
        sep.join(re.findall("....", digits)) for digits in (number, mistyped)
    )
    return Mention(valid, "card"), [
        Mention(mistyped, "card"),
        Mention(number[-4:], "card"),
    ]


def _generate_ip_address(chance: Random) -> Subject:
    octets = [str(chance.randrange(256)) for _ in range(4)]
    return Mention(".".join(octets), "ip"), [
        Mention(sep.join(octets), "ip") for sep in ("[.]", "-", "_")
    ]


def _generate_hard_negative(chance: Random) -> str:
    """Generate a non-PII value that resembles PII, such as a date, an amount or a title."""
    templates = "# ## ### ##### 19## 20##-0#-1# ##:## #.# #.##.# #,###.##".split()
    title = " ".join(_random_word(chance).title() for _ in range(chance.randint(1, 3)))
    return chance.choice([_random_digits(chance, chance.choice(templates)), title])


_SUBJECT_GENERATORS: tuple[Callable[[Random], Subject], ...] = (
    *[_generate_person] * 3,
    *[_generate_phone, _generate_card] * 2,
    _generate_email,
    _generate_ip_address,
)
