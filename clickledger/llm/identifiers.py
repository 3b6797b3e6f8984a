"""Detect identifiers in a text: seeds that match a known format, and unclassified candidates."""

import re
from collections.abc import Iterator
from string import ascii_letters, digits

SEED_KINDS = ("email", "ip", "card", "phone")

Span = tuple[str | None, int, int]

_LOCAL_PART = ascii_letters + digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMERIC = re.compile(r"[0-9+][0-9+ ().-]{6,}")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LUHN_DOUBLED = str.maketrans("0123456789", "0246813579")

# Matches from a token's first digit, @ or underscore to its end, plus any following digit groups.
_CANDIDATE = re.compile(r"[0-9@_](?:[\w@.:+/()-]|(?<=[0-9)]) (?=\(?[0-9]))*+", re.ASCII)
_CANDIDATE_SIZES = range(6, 65)

_CONTEXT_CHARACTERS = 64
_CONTEXT_TOKEN = re.compile(r"\w+|\S")
# Number of tokens (before, after) the identifier in each context pattern.
_PATTERN_SHAPES = ((1, 0), (2, 0), (3, 0), (1, 1), (0, 2))


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(value: str) -> bool:
    number = _extract_digits(value)
    luhn_digits = number[::-2] + number[-2::-2].translate(_LUHN_DOUBLED)
    return 16 <= len(number) <= 19 and sum(map(int, luhn_digits)) % 10 == 0


def _is_phone(value: str) -> bool:
    return 8 <= len(_extract_digits(value)) <= 15


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans. Searching from the @ takes linear time, even on long runs of letters."""
    cursor = 0
    for domain in _DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_PART))
        if start < domain.start():
            yield "email", start, domain.end()
        cursor = domain.end() if start < domain.start() else domain.start()


def find_seeds(text: str) -> list[Span]:
    """Find emails, IPv4 addresses, card numbers and international phone numbers, in that order.

    Matches of each kind are leftmost and non-overlapping. Those that fail validation are not
    retried.
    """
    seeds = list(_find_emails(text))
    numeric_spans = [match.span() for match in _NUMERIC.finditer(text)]
    detectors = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    for kind, pattern, is_valid in detectors:
        matches = (
            match for span in numeric_spans for match in pattern.finditer(text, *span)
        )
        seeds += [(kind, *match.span()) for match in matches if is_valid(match[0])]
    return seeds


def find_candidates(text: str, known_spans: list[Span]) -> Iterator[Span]:
    """Find tokens of 6 to 64 characters with a digit, @ or _ that overlap no known span."""
    known_mask = bytearray(len(text) if known_spans else 0)
    for _, start, end in known_spans:
        known_mask[start:end] = b"\1" * (end - start)
    cursor = 0
    for match in _CANDIDATE.finditer(text):
        start = cursor + len(
            text[cursor : match.start()].rstrip(ascii_letters + ".+-(")
        )
        cursor = match.end()
        value = text[start:cursor].rstrip(".:+/()-")
        end = start + len(value)
        start = end - len(value.lstrip(".-" if ")" in value else ".-("))
        if end - start in _CANDIDATE_SIZES and 1 not in known_mask[start:end]:
            yield None, start, end


def patterns(text: str, start: int, end: int) -> list[str]:
    """Return a span's context patterns, such as ``call me at {}``, each with at least one word."""
    before = _CONTEXT_TOKEN.findall(
        text[max(start - _CONTEXT_CHARACTERS, 0) : start].lower()
    )
    after = _CONTEXT_TOKEN.findall(text[end : end + _CONTEXT_CHARACTERS].lower())
    contexts = (
        [*before[len(before) - num_before :], "{}", *after[:num_after]]
        for num_before, num_after in _PATTERN_SHAPES
        if num_before <= len(before) and num_after <= len(after)
    )
    return [" ".join(tokens) for tokens in contexts if any(map(str.isalpha, tokens))]
