"""Regex-based PII detection: email and IP addresses, payment cards and international phone numbers."""

from __future__ import annotations

import re
from collections.abc import Iterator

Span = tuple[str, int, int]

PATTERN_KINDS = ("email", "ip", "card", "phone")

_MAILBOX = "[A-Za-z0-9._%+-]"
_DOMAIN = r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_DIGIT = re.compile("[0-9]")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def pattern_spans(text: str) -> list[Span]:
    """Return the kind, start and end of each match in code points, ordered by kind and start.

    Matches of each kind are leftmost and non-overlapping. A match that fails validation is dropped without
    retrying: IP address octets must be at most 255, cards must have 13 to 19 digits and pass the Luhn
    check, and phone numbers must have 9 to 15 digits.
    """
    by_kind = dict.fromkeys(PATTERN_KINDS, ())
    if "@" in text:
        by_kind["email"] = _find_run_prefixed_matches(_MAILBOX, _DOMAIN, text)
    if _DIGIT.search(text):
        by_kind["ip"] = (
            match
            for match in _find_run_prefixed_matches("[0-9]", r"(?:\.[0-9]++){3}", text)
            if _is_ip_address(match[0])
        )
        by_kind["card"] = (
            match
            for match in _CARD.finditer(text)
            if _is_card(_DIGIT.findall(match[0]))
        )
        by_kind["phone"] = (
            match
            for match in _PHONE.finditer(text)
            if 9 <= len(_DIGIT.findall(match[0])) <= 15
        )
    return [
        (kind, *match.span()) for kind, matches in by_kind.items() for match in matches
    ]


def _find_run_prefixed_matches(
    char_class: str, suffix: str, text: str
) -> Iterator[re.Match]:
    """Yield matches for a run of ``char_class`` followed by ``suffix``, in linear time.

    A naive search would try every position in a long run, but a match can only begin at the start
    of a run or immediately after the previous match.
    """
    pattern = re.compile(f"{char_class}++{suffix}")
    run_start_pattern = re.compile(
        f"{char_class}(?<!{char_class}{char_class}){char_class}*+{suffix}"
    )
    pos = 0
    while match := pattern.match(text, pos) or run_start_pattern.search(text, pos):
        yield match
        pos = match.end()


def _is_ip_address(candidate: str) -> bool:
    octets = [octet.lstrip("0") for octet in candidate.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(digits: list[str]) -> bool:
    if not 13 <= len(digits) <= 19:
        return False
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )
