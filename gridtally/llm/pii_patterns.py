"""Regex detection of fixed-format PII: email and IP addresses, card and phone numbers."""

import re

PATTERN_KINDS = ("email", "ip", "card", "phone")

# (kind, start, end), with offsets in code points and an exclusive end.
Span = tuple[str, int, int]

# The domain is optional so that non-addresses are consumed whole. Otherwise a long word would be
# rescanned from every character.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation.

    An invalid match is discarded entirely. Spans of different kinds may overlap.
    """
    spans = []
    if "@" in text:
        spans += [
            ("email", *match.span()) for match in _EMAIL.finditer(text) if match[1]
        ]
    if _DIGIT.search(text):
        detectors = (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        )
        for kind, pattern, is_valid in detectors:
            spans += [
                (kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    """Check for 14 to 19 digits with a valid Luhn checksum."""
    digits = _DIGIT.findall(match)[::-1]
    if not 14 <= len(digits) <= 19:
        return False
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    return (sum(map(int, digits[::2])) + doubled_sum) % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= len(_DIGIT.findall(match)) <= 15
