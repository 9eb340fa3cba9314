"""Linear-time pattern matching and format validation for fixed-format PII."""

import ipaddress
import re
import string
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
# Prefilter: every match of the patterns above falls within one of these runs.
_NUMERIC_RUN = re.compile(r"[+0-9][ ().0-9-]{6,}")
_NAME_WORD = r"[^\W\d_](?:[-']?[^\W\d_])++"
_FULL_NAME = re.compile(rf"{_NAME_WORD}(?: (?:\w\. )*+{_NAME_WORD}){{1,3}}")


class Span(NamedTuple):
    """A PII span of one ``kind``, from ``start`` to the exclusive ``end`` in code points."""

    kind: str
    start: int
    end: int


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdecimal()]


def passes_luhn(text: str) -> bool:
    """Return whether the digits in ``text`` pass the Luhn checksum used by payment cards."""
    digits = _extract_digits(text)[::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _is_dotted_quad(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return len(octets) == 4 and all(
        len(o) <= 3 and o.isdecimal() and int(o) <= 255 for o in octets
    )


_MATCH_VALIDATORS = {
    "ip": _is_dotted_quad,
    "card": lambda text: 16 <= len(_extract_digits(text)) <= 19 and passes_luhn(text),
    "phone": lambda text: 8 <= len(_extract_digits(text)) <= 15,
}


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails from the ``@``, since trying a local part at every position is quadratic."""
    cursor = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_MAILBOX_CHARACTERS))
        has_local_part = start < domain.start()
        if has_local_part:
            yield Span("email", start, domain.end())
        cursor = domain.end() if has_local_part else domain.start()


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches, dropping those that fail validation."""
    spans = list(_find_emails(text))
    for numeric_run in _NUMERIC_RUN.finditer(text):
        for kind, pattern in _PATTERNS.items():
            matches = pattern.finditer(text, *numeric_run.span())
            spans += [
                Span(kind, *match.span())
                for match in matches
                if _MATCH_VALIDATORS[kind](match[0])
            ]
    return spans


def _is_ip_address(text: str) -> bool:
    try:
        ipaddress.ip_address(text)
    except ValueError:
        return False
    return True


def _is_account_number(text: str) -> bool:
    chars = re.sub("[^A-Za-z0-9]", "", text)
    digits = (str(int(char, 36)) for char in chars[4:] + chars[:4])
    return 15 <= len(chars) <= 34 and int("".join(digits)) % 97 == 1


def _is_full_name(text: str) -> bool:
    """Return whether ``text`` is 2-4 distinct words on one line, with optional middle initials."""
    return bool(_FULL_NAME.fullmatch(text)) and len(set(text.split())) == len(
        text.split()
    )


_PLAUSIBILITY_CHECKS = {
    "email": re.compile(r"@|\bat\b.*\bdot\b|[\[(]at[\])]", re.IGNORECASE).search,
    "ip": _is_ip_address,
    "card": lambda text: 13 <= len(_extract_digits(text)) <= 19 and passes_luhn(text),
    "phone": lambda text: 7 <= len(_extract_digits(text)) <= 15,
    "iban": _is_account_number,
    "national_id": lambda text: 6 <= len(_extract_digits(text)) <= 18,
    "name": _is_full_name,
    "address": lambda text: bool(_extract_digits(text)) and any(map(str.isalpha, text)),
}


def is_plausible(kind: str, text: str) -> bool:
    """Return whether ``text`` passes the checksum, range or length check for ``kind``, if any."""
    return kind not in _PLAUSIBILITY_CHECKS or bool(_PLAUSIBILITY_CHECKS[kind](text))
