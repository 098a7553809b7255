"""Regular expressions for fixed-format identifiers. Matching takes linear time on any input."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from typing import NamedTuple


class IdentifierPattern(NamedTuple):
    """Group 1 of ``expression`` is an identifier if it passes ``is_valid``. ``sign`` is a required substring used as a prefilter."""

    sign: str
    expression: str
    is_valid: Callable[[str], bool] = bool


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_valid_ipv4(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_valid_card_number(text: str) -> bool:
    digits = _extract_digits(text)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


# A trailing alternative consumes runs that do not start a match. Retrying inside them would take quadratic time.
VALIDATED_PATTERNS = {
    "email": IdentifierPattern(
        "@",
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)|[A-Za-z0-9._%+-]+",
    ),
    "ip": IdentifierPattern(
        ".", r"(?=[0-9])(?:([0-9]++(?:\.[0-9]++){3})|[0-9]+)", _is_valid_ipv4
    ),
    "card": IdentifierPattern("", r"([0-9](?:[ -]?[0-9])+)", _is_valid_card_number),
    "phone": IdentifierPattern(
        "+",
        r"(\+[0-9][ ().0-9-]+[0-9])",
        lambda text: 10 <= len(_extract_digits(text)) <= 15,
    ),
}
# Looser patterns, used only to label training examples.
LABELING_PATTERNS = VALIDATED_PATTERNS | {
    "card": IdentifierPattern("", r"\b([0-9]{14,19}|[0-9]{4}(?:[ -][0-9]{4}){3})\b"),
    "phone": IdentifierPattern(
        "",
        r"((?:\+[0-9]{1,3} ?)?\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}|\+[0-9]{1,3}(?:[ -][0-9]{2,4}){3,4})\b",
    ),
    "national_id": IdentifierPattern("-", r"\b([0-9]{3}-[0-9]{2}-[0-9]{4})\b"),
    "secret": IdentifierPattern(
        "",
        r"\b(AKIA[0-9A-Z]{16}|[0-9a-f]{32,64}|(?i:password|passwd|secret|api_key|token)=\w{8,})\b",
    ),
}


def pattern_spans(
    text: str, patterns: Mapping[str, IdentifierPattern] = VALIDATED_PATTERNS
) -> list[tuple[str, int, int]]:
    """Return each pattern's leftmost non-overlapping matches that pass validation, sorted by start, then pattern order."""
    spans = [
        (entity_type, *match.span(1))
        for entity_type, pattern in patterns.items()
        if pattern.sign in text
        for match in re.finditer(pattern.expression, text)
        if match[1] and pattern.is_valid(match[1])
    ]
    return sorted(spans, key=lambda span: span[1])
