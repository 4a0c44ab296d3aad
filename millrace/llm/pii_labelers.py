"""PII candidate extraction and the weak-supervision labeling functions that vote on candidates.

The regexes favor recall. Each labeling function checks one signal and votes for the span, votes
against it, or abstains. Their weights are learned in :mod:`millrace.llm.pii`, not hand-tuned.
"""

import ipaddress
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

FOR, AGAINST, ABSTAIN = 1, -1, 0
PII_KINDS = (
    "email",
    "ip",
    "card",
    "phone",
    "account",
    "national_id",
    "secret",
    "address",
    "name",
)
_CONTEXT_CHARACTERS, _CONTEXT_WORDS = 48, 4

# Common top-level domains, payment card prefixes and country calling codes.
TOP_LEVEL_DOMAINS = set(
    "biz ca cn co com de edu es eu fr gov in info io it jp net nl org ru uk us".split()
)
CARD_PREFIXES = (
    "34",
    "35",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)
CALLING_CODES = (
    "1",
    "7",
    "31",
    "33",
    "34",
    "39",
    "44",
    "49",
    "52",
    "55",
    "61",
    "81",
    "86",
    "91",
)
# IBAN country codes and well-known access key prefixes.
ACCOUNT_COUNTRIES = (
    "AT",
    "BE",
    "CH",
    "DE",
    "DK",
    "ES",
    "FR",
    "GB",
    "IE",
    "IT",
    "NL",
    "PL",
    "SE",
)
KEY_PREFIXES = ("AKIA", "ASIA", "ghp_", "sk_live_", "xoxb-")
# Common given names in English, French, German and Spanish.
GIVEN_NAMES = set(
    """alice ana andreas anna barbara carlos carmen charles claire daniel david elizabeth emma
    françois hans james jane javier jean jennifer jessica john josé joseph juan julia jürgen karen
    klaus laura linda lucía luis maria marie maría mary michael miguel nathalie patricia paul peter
    pierre richard robert sabine sarah sophie stefan susan thomas ursula william""".split()
)
TITLES = {
    "dr",
    "frau",
    "herr",
    "madame",
    "monsieur",
    "mr",
    "mrs",
    "ms",
    "prof",
    "señor",
    "señora",
}
STREET_TYPES = tuple("Ave Avenue Boulevard Court Drive Lane Rd Road St Street".split())
# Context keywords that indicate each PII kind, and keywords that indicate a false positive.
CONTEXT_KEYWORDS = {
    "email": {"contact", "correo", "courriel", "email", "mail", "write"},
    "ip": {"address", "client", "host", "ip", "login", "server"},
    "card": {"amex", "card", "carte", "karte", "mastercard", "tarjeta", "visa"},
    "phone": {
        "call",
        "cell",
        "fax",
        "mobile",
        "phone",
        "tel",
        "telefon",
        "teléfono",
        "téléphone",
    },
    "account": {"account", "bank", "compte", "cuenta", "iban", "konto"},
    "national_id": {"security", "social", "ssn", "taxpayer"},
    "secret": {"apikey", "key", "passwd", "password", "secret", "token"},
    "address": {"address", "deliver", "live", "lives", "ship"},
    "name": {"contact", "dear", "name", "patient", "regards", "signed", "sincerely"}
    | TITLES,
}
NEGATIVE_CONTEXT_KEYWORDS = {
    "build",
    "invoice",
    "isbn",
    "order",
    "part",
    "release",
    "serial",
    "sku",
    "version",
}
# Words that follow a person's name, articles that precede non-person nouns, and organization suffixes.
PERSON_CONTEXT_WORDS = {
    "added",
    "asked",
    "born",
    "died",
    "replied",
    "said",
    "says",
    "told",
    "who",
    "wrote",
}
ARTICLES = {"a", "an", "das", "der", "die", "el", "la", "le", "les", "los", "the"}
ORGANIZATION_WORDS = {
    "Company",
    "Corporation",
    "Foundation",
    "Inc",
    "Institute",
    "License",
    "University",
}

# A capitalized word in any cased script, including names like O'Neil, McCoy or Al-Sayed.
_NAME_WORD = r"(?:\p{Lu}\p{Ll}{0,20}['’-]?)?\p{Lu}[\p{Ll}\p{M}]{1,20}"
_LETTERS = regex.compile(r"\p{L}+")
_NOT_DIGITS = regex.compile(r"[^0-9]+")


class Candidate(NamedTuple):
    """A span matching one of ``PII_FORMATS``; ``certain`` if it passes a standard format's check."""

    text: str
    kind: str
    start: int
    end: int
    check: int
    certain: bool
    form: int

    @property
    def value(self) -> str:
        """The matched substring."""
        return self.text[self.start : self.end]

    @property
    def before(self) -> list[str]:
        """The lowercased context words preceding the span."""
        context = self.text[max(self.start - _CONTEXT_CHARACTERS, 0) : self.start]
        return _LETTERS.findall(context.lower())[-_CONTEXT_WORDS:]

    @property
    def after(self) -> list[str]:
        """The lowercased context words following the span."""
        context = self.text[self.end : self.end + _CONTEXT_CHARACTERS]
        return _LETTERS.findall(context.lower())[:_CONTEXT_WORDS]


class PiiFormat(NamedTuple):
    """The pattern and validator for one format of a PII kind.

    ``trigger`` is a fast Arrow prefilter: only texts that match it are searched for ``pattern``.
    ``check`` validates a match and returns a vote, or None to discard it. ``announced`` means the
    pattern already requires a context keyword, so that keyword is not counted as evidence.
    """

    kind: str
    trigger: str
    pattern: str
    check: Callable[[str], int | None] = lambda value: ABSTAIN
    standard: bool = False
    announced: bool = False


def extract_digits(value: str) -> str:
    """Return only the ASCII digits of a string."""
    return _NOT_DIGITS.sub("", value)


def _vote(condition: bool) -> int:
    return FOR if condition else AGAINST


def _check_ipv4(value: str) -> int:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return _vote(all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets))


def _check_ipv6(value: str) -> int | None:
    try:
        return _vote(not ipaddress.IPv6Address(value).is_loopback)
    except ValueError:
        return None


def _check_card(value: str) -> int | None:
    digits = extract_digits(value)
    if not 12 <= len(digits) <= 19:
        return None
    luhn_products = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return _vote(sum(sum(divmod(product, 10)) for product in luhn_products) % 10 == 0)


def _check_phone(value: str) -> int | None:
    return FOR if 9 <= len(extract_digits(value)) <= 15 else None


def _check_local_phone(value: str) -> int:
    digits = extract_digits(value)
    return _vote(digits[0] not in "01" and digits[3] not in "01")


def _check_account(value: str) -> int:
    iban = value.replace(" ", "")
    return _vote(
        int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    )


def _check_national_id(value: str) -> int:
    area, group, serial = map(int, value.split("-"))
    return _vote(0 < area < 900 and area != 666 and group > 0 and serial > 0)


def _check_secret(value: str) -> int:
    return _vote(bool(extract_digits(value)) and bool(_LETTERS.search(value)))


def _check_person_name(value: str) -> int | None:
    return (
        ABSTAIN if CONTEXT_KEYWORDS["name"].isdisjoint(value.lower().split()) else None
    )


# (*SKIP) and the lookbehinds only prevent quadratic runtime: they stop a failed match from being
# retried within the same run of characters, where it would fail again.
PII_FORMATS = (
    PiiFormat(
        "email",
        "@",
        r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        lambda value: FOR,
        standard=True,
    ),
    PiiFormat(
        "ip",
        r"\.[0-9]+\.[0-9]",
        r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}",
        _check_ipv4,
        standard=True,
    ),
    PiiFormat(
        "card",
        r"(?:[0-9][ -]?){12}",
        r"[0-9]++(?:[ -][0-9]++)*+",
        _check_card,
        standard=True,
    ),
    PiiFormat(
        "phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _check_phone, standard=True
    ),
    PiiFormat(
        "email",
        r"[\[(]at[\])]",
        r"[\w.+-]+(*SKIP) ?[\[(]at[\])] ?[\w-]+(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]+)+",
    ),
    PiiFormat(
        "ip",
        r":[0-9A-Fa-f]*:[0-9A-Fa-f]",
        r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){1,6}:[0-9A-Fa-f]{1,4}(?![\w:])",
        _check_ipv6,
    ),
    PiiFormat(
        "phone",
        r"[0-9]{3}[ .-][0-9]{4}",
        r"(?:\([0-9]{3}\) ?|\b[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}\b",
        _check_local_phone,
    ),
    PiiFormat(
        "account",
        r"[A-Z]{2}[0-9]{2}",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
        _check_account,
    ),
    PiiFormat(
        "national_id",
        r"-[0-9]{2}-",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        _check_national_id,
    ),
    PiiFormat(
        "secret",
        "|".join(KEY_PREFIXES),
        rf"\b(?:{'|'.join(KEY_PREFIXES)})[A-Za-z0-9-]{{16,}}",
    ),
    PiiFormat(
        "secret",
        r"[=:] ?[^ ]{8}",
        r"""(?i)(?:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?\K[^\s"',;]{8,}""",
        _check_secret,
        announced=True,
    ),
    PiiFormat(
        "address",
        r"[0-9] [A-Z][a-z]",
        rf"\b[0-9]{{1,5}}(?: [A-Z][a-z]{{1,20}}){{1,3}} (?:{'|'.join(STREET_TYPES)})\b",
    ),
    # Match overlapping pairs of capitalized words so that "Dear John Smith" also yields "John Smith".
    PiiFormat(
        "name",
        r"[\p{Ll}\p{M}] \p{Lu}",
        rf"(?<![\w'’-])(?=(?P<span>{_NAME_WORD} {_NAME_WORD})\b)",
        _check_person_name,
    ),
)


def find_candidates(texts: pa.Array) -> Iterator[tuple[int, Candidate]]:
    """Scan each text in full and yield ``(text_index, candidate)`` pairs."""
    for format_index, pii_format in enumerate(PII_FORMATS):
        pattern = regex.compile(pii_format.pattern)
        span_group = pattern.groupindex.get("span", 0)
        for text_index in np.flatnonzero(
            pc.match_substring_regex(texts, pii_format.trigger)
        ).tolist():
            text = texts[text_index].as_py()
            for match in pattern.finditer(text):
                if (vote := pii_format.check(match[span_group])) is not None:
                    is_certain = pii_format.standard and vote == FOR
                    start, end = match.span(span_group)
                    yield text_index, Candidate(
                        text,
                        pii_format.kind,
                        start,
                        end,
                        vote,
                        is_certain,
                        format_index,
                    )


def valid_form(span: Candidate) -> int:
    """Pattern labeler: return the vote from the format's checksum, range or character check."""
    return span.check


def whole_token(span: Candidate) -> int:
    """Pattern labeler: vote against spans inside a longer token, which are usually false positives."""
    adjacent_chars = (
        span.text[max(span.start - 1, 0) : span.start],
        span.text[span.end : span.end + 1],
    )
    return AGAINST if any(char.isalnum() for char in adjacent_chars) else ABSTAIN


def placeholder(span: Candidate) -> int:
    """Pattern labeler: vote against placeholder values made of repeated characters or words."""
    distinct_chars = {char for char in span.value if char.isalnum()}
    words = span.value.split()
    return (
        AGAINST
        if len(distinct_chars) <= 2 or len(set(words)) == 1 < len(words)
        else ABSTAIN
    )


def gazetteer(span: Candidate) -> int:
    """Gazetteer labeler: vote on whether the domain, issuer, country or prefix is known.

    Abstains on unlisted given names, since no name list is exhaustive.
    """
    value = span.value
    match span.kind:
        case "email":
            return _vote(
                not TOP_LEVEL_DOMAINS.isdisjoint(_LETTERS.findall(value.lower())[-1:])
            )
        case "card":
            is_known_issuer = extract_digits(value).startswith(CARD_PREFIXES)
            return (
                ABSTAIN
                if is_known_issuer and span.check == AGAINST
                else _vote(is_known_issuer)
            )
        case "phone" if value.startswith("+"):
            return _vote(extract_digits(value).startswith(CALLING_CODES))
        case "account" if span.check == FOR:
            return _vote(value.startswith(ACCOUNT_COUNTRIES))
        case "secret" if value.startswith(KEY_PREFIXES):
            return FOR
        case "address":
            return _vote(value.endswith(STREET_TYPES))
        case "name" if value.split()[-1] in (*ORGANIZATION_WORDS, *STREET_TYPES):
            return AGAINST
        case "name" if value.split()[0].lower() in GIVEN_NAMES:
            return FOR
    return ABSTAIN


def common_word(span: Candidate) -> int:
    """Pattern labeler: vote against a name if any of its words also appears lowercased in the text."""
    if span.kind != "name":
        return ABSTAIN
    return (
        ABSTAIN
        if _extract_words(span.text).isdisjoint(span.value.lower().split())
        else AGAINST
    )


def cue(span: Candidate) -> int:
    """Context labeler: vote for a span shortly after a keyword for its kind (directly after, for names)."""
    preceding_words = span.before
    if span.kind == "name":
        preceding_words = [word for word in preceding_words[-2:] if word != "is"][-1:]
    return (
        ABSTAIN
        if PII_FORMATS[span.form].announced
        or CONTEXT_KEYWORDS[span.kind].isdisjoint(preceding_words)
        else FOR
    )


def deed(span: Candidate) -> int:
    """Context labeler: vote for a name followed by a word that implies a person, such as "said"."""
    return (
        FOR
        if span.kind == "name" and not PERSON_CONTEXT_WORDS.isdisjoint(span.after[:1])
        else ABSTAIN
    )


def counter_cue(span: Candidate) -> int:
    """Context labeler: vote against a span up to two words after a negative keyword, or a name after an article."""
    preceding_words = span.before[-2:]
    is_name_after_article = span.kind == "name" and not ARTICLES.isdisjoint(
        preceding_words[-1:]
    )
    return (
        AGAINST
        if is_name_after_article
        or not NEGATIVE_CONTEXT_KEYWORDS.isdisjoint(preceding_words)
        else ABSTAIN
    )


@lru_cache(maxsize=1)
def _extract_words(text: str) -> frozenset[str]:
    return frozenset(_LETTERS.findall(text))


LABELERS = (
    valid_form,
    whole_token,
    placeholder,
    common_word,
    gazetteer,
    cue,
    deed,
    counter_cue,
)
