"""Format-preserving pseudonymisation of personally identifiable information (PII).

A value that passes validation for its PII type is ranked among all values of its format, and the
rank is encrypted with a keyed Feistel permutation (Black and Rogaway, 2002). As a result,
pseudonyms also pass validation, equal values get equal pseudonyms without a lookup table or a
shuffle, distinct values never collide, and the mapping is reversible with the key.
"""

from __future__ import annotations

import hashlib
import math
import re
import string
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.llm.batches import Columns, with_computed_columns, sanitize_text

_FEISTEL_ROUNDS = 10
_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_MAILBOX_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя",
)
# Valid area, group and serial numbers for US social security numbers.
_SSN_FIELDS = ([*range(1, 666), *range(667, 900)], range(1, 100), range(1, 10_000))
_MONTHS = (
    "January February March April May June July August September October November December"
).split()
# Country calling codes have three digits, except for the one- and two-digit codes listed here.
_CALLING_CODE = re.compile(
    r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"
)
_MONTH_PATTERN = f"(?i:{'|'.join(_MONTHS)})"
_SCHEMA = "text string, pseudonyms array<struct<kind: string, start: long, end: long>>"


@dataclass(frozen=True)
class FeistelCipher:
    """A keyed permutation of ``range(size)`` for every size and tweak, or its inverse."""

    key: bytes
    inverse: bool = False

    def permute(self, rank: int, size: int, tweak: str) -> int:
        modulus = math.isqrt(size - 1) + 1
        while True:
            left, right = divmod(rank, modulus)
            if self.inverse:
                for round_idx in reversed(range(_FEISTEL_ROUNDS)):
                    left, right = (
                        right - self._noise(left, size, tweak, round_idx)
                    ) % modulus, left
            else:
                for round_idx in range(_FEISTEL_ROUNDS):
                    left, right = (
                        right,
                        (left + self._noise(right, size, tweak, round_idx)) % modulus,
                    )
            rank = left * modulus + right
            # Cycle walking: modulus ** 2 can exceed size, so repeat until the rank is in range.
            if rank < size:
                return rank

    def permute_fields(
        self, values: Sequence, domains: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute several values jointly, keeping each within its own domain."""
        rank = 0
        for value, domain in zip(values, domains):
            rank = rank * len(domain) + domain.index(value)
        rank = self.permute(rank, math.prod(map(len, domains)), tweak)
        fields = []
        for domain in reversed(domains):
            rank, index = divmod(rank, len(domain))
            fields.append(domain[index])
        return fields[::-1]

    def permute_characters(
        self, text: str, alphabets: Sequence[str], tweak: str
    ) -> str:
        """Permute characters within their lowercase alphabets, preserving case and other characters."""
        to_lower = {char.upper(): char for alphabet in alphabets for char in alphabet}
        lowered = [to_lower.get(char, char) for char in text]
        domains = [
            next((alphabet for alphabet in alphabets if char in alphabet), char)
            for char in lowered
        ]
        permuted = zip(text, lowered, self.permute_fields(lowered, domains, tweak))
        return "".join(
            new if old == lower else new.upper() for old, lower, new in permuted
        )

    def _noise(self, half: int, size: int, tweak: str, round_idx: int) -> int:
        message = self.key + f"{tweak}|{size}|{round_idx}|{half}".encode()
        return int.from_bytes(
            hashlib.shake_256(message).digest(size.bit_length() // 16 + 16)
        )


def pseudonymize(docs: DataFrame, key: str | bytes, inverse: bool = False) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms, or restore the original values if ``inverse`` is set.

    Supports email addresses, hexadecimal secrets, IBANs, phone numbers, card numbers, US social
    security numbers, IPv4 addresses and dates from 1900 to 2099. Values that fail validation, such
    as a card number with a wrong check digit or 30 February, are left unchanged. The same value in
    different formats maps to the same pseudonym, with each format preserved. The round trip is
    exact, except that a date without leading zeros may be restored with them.

    Adds ``pseudonyms``: the ``kind`` of each replacement and its ``start`` and ``end`` in the output
    text, as zero-based code point offsets. Rows are processed independently, so duplicates are kept
    and empty input gives empty output. A null text stays null and has no pseudonyms. Texts are
    scanned in full regardless of length. An existing ``pseudonyms`` column is overwritten.
    """
    if not key:
        raise ValueError("The key must not be empty.")
    key_bytes = key.encode() if isinstance(key, str) else key
    cipher = FeistelCipher(hashlib.sha256(key_bytes).digest(), inverse)

    def pseudonymize_chunk(chunk: pa.RecordBatch) -> Columns:
        texts = pc.if_else(chunk["missing"], None, chunk["text"])
        may_contain_pii = pc.match_substring_regex(chunk["text"], "[0-9@]|[a-fA-F]{32}")
        results = [
            _replace_all(text, cipher)
            for text in texts.filter(may_contain_pii).to_pylist()
        ]
        spans: list[list] = [[] for _ in range(len(chunk))]
        for row, (_, row_spans) in zip(np.flatnonzero(may_contain_pii), results):
            spans[row] = row_spans
        replacements = pa.array([text for text, _ in results], texts.type)
        return pc.replace_with_mask(texts, may_contain_pii, replacements), spans

    return with_computed_columns(
        docs,
        _SCHEMA,
        pseudonymize_chunk,
        [sanitize_text(), F.isnull("text").alias("missing")],
    )


def _replace_all(
    text: str, cipher: FeistelCipher
) -> tuple[str, list[tuple[str, int, int]]]:
    parts = []
    spans = []
    input_pos = 0
    output_pos = 0
    search_pos = 0
    while match := _next_candidate(text, search_pos):
        kind = match.lastgroup
        value, pseudonym = _pseudonymize_longest_valid(kind, match[kind], cipher)
        if pseudonym is None:
            search_pos = match.end("skipped") + 1
            continue
        parts += [text[input_pos : match.start(kind)], pseudonym]
        start = output_pos + match.start(kind) - input_pos
        output_pos = start + len(pseudonym)
        spans.append((kind, start, output_pos))
        search_pos = input_pos = match.start(kind) + len(value)
    return "".join([*parts, text[input_pos:]]), spans


def _next_candidate(text: str, position: int) -> re.Match | None:
    """Find the next PII candidate. The patterns are slow on prose, so only run near prefilter hits."""
    while prefilter_hit := _PREFILTER_PATTERN.search(text, position):
        position = max(position, prefilter_hit.start() - _LOOKBACK_CHARS)
        if match := _CANDIDATE.match(text, position):
            return match
        position += _LOOKBACK_CHARS + 1
    return None


def _pseudonymize_longest_valid(
    kind: str, value: str, cipher: FeistelCipher
) -> tuple[str, str | None]:
    """Pseudonymise the longest valid prefix, as a grouped number's match may include the next word."""
    pattern, pseudonymize_fn = _PII_RULES[kind]
    while (pseudonym := pseudonymize_fn(value, cipher)) is None:
        value = value.rpartition(" ")[0]
        if not re.fullmatch(pattern, value, re.ASCII):
            break
    return value, pseudonym


def _digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def _replace_fields(value: str, field_pattern: str, replacements: Iterable[str]) -> str:
    """Replace each match of ``field_pattern`` with the next replacement, preserving separators."""
    remaining = iter(replacements)
    return re.sub(field_pattern, lambda _: next(remaining), value)


def _pseudonymize_email(value: str, cipher: FeistelCipher) -> str:
    local_part, _, domain = value.partition("@")
    permuted = cipher.permute_characters(
        local_part, _MAILBOX_ALPHABETS, f"email {domain.lower()}"
    )
    return f"{permuted}@{domain}"


def _pseudonymize_secret(value: str, cipher: FeistelCipher) -> str:
    return cipher.permute_characters(value, (string.digits, "abcdef"), "secret")


def _pseudonymize_iban(value: str, cipher: FeistelCipher) -> str | None:
    def compute_check_digits(account: str) -> str:
        number = "".join(str(int(char, 36)) for char in f"{account}{country}00")
        return f"{98 - int(number) % 97:02}"

    compact = value.replace(" ", "")
    country, account = compact[:2], compact[4:]
    if len(compact) < 15 or compact[2:4] != compute_check_digits(account):
        return None
    account = cipher.permute_characters(account, [string.digits], f"iban {country}")
    return _replace_fields(
        value, r"\w", country + compute_check_digits(account) + account
    )


def _pseudonymize_phone(value: str, cipher: FeistelCipher) -> str | None:
    digits = _digits(value)
    if not 8 <= len(digits) <= 15:
        return None
    calling_code = (
        _CALLING_CODE.match(digits)[0] if value.startswith("+") else digits[:-10]
    )
    number = cipher.permute_characters(
        digits[len(calling_code) :], [string.digits], f"phone {calling_code or 1}"
    )
    return _replace_fields(value, r"\d", calling_code + number)


def _pseudonymize_card(value: str, cipher: FeistelCipher) -> str | None:
    def compute_luhn_digit(payload: str) -> str:
        products = (
            int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(payload))
        )
        return str(-sum(sum(divmod(product, 10)) for product in products) % 10)

    digits = _digits(value)
    if digits[-1] != compute_luhn_digit(digits[:-1]):
        return None
    payload = digits[0] + cipher.permute_characters(
        digits[1:-1], [string.digits], f"card {digits[0]}"
    )
    return _replace_fields(value, r"\d", payload + compute_luhn_digit(payload))


def _pseudonymize_ssn(value: str, cipher: FeistelCipher) -> str | None:
    fields = [int(field) for field in value.split("-")]
    if not all(
        field in valid_values for field, valid_values in zip(fields, _SSN_FIELDS)
    ):
        return None
    return "{:03}-{:02}-{:04}".format(
        *cipher.permute_fields(fields, _SSN_FIELDS, "ssn")
    )


def _pseudonymize_ipv4(value: str, cipher: FeistelCipher) -> str | None:
    octets = [int(octet) for octet in value.split(".")]
    domains = [_OCTETS_BY_WIDTH[len(octet)] for octet in value.split(".")]
    if not all(octet in domain for octet, domain in zip(octets, domains)):
        return None
    return ".".join(map(str, cipher.permute_fields(octets, domains, "ipv4")))


def _pseudonymize_date(value: str, cipher: FeistelCipher) -> str | None:
    fields = re.findall(r"\w+", value)
    month_first = fields[0].isalpha() or "/" in value
    order = "ymd" if value[:4].isdigit() else "mdy" if month_first else "dmy"
    old = dict(zip(order, fields))
    has_month_name = old["m"].isalpha()
    month = _MONTHS.index(old["m"].title()) + 1 if has_month_name else int(old["m"])
    try:
        dt = date(int(old["y"]), month, int(old["d"]))
    except ValueError:
        return None
    dt = date.fromordinal(
        cipher.permute_fields([dt.toordinal()], [_DATE_ORDINALS], "date")[0]
    )
    zero_padded = (
        old["d"].startswith("0") if has_month_name else min(map(len, fields)) == 2
    )
    new = {
        "y": f"{dt.year}",
        "m": f"{dt.month:0{1 + zero_padded}}",
        "d": f"{dt.day:0{1 + zero_padded}}",
    }
    if has_month_name:
        apply_case = (
            str.upper
            if old["m"].isupper()
            else str.lower if old["m"].islower() else str
        )
        new["m"] = apply_case(_MONTHS[dt.month - 1])
    return _replace_fields(value, r"\w+", (new[part] for part in order))


# Maps each PII type to its regex and the function that validates and pseudonymises a match.
_PII_RULES: dict[str, tuple[str, Callable[[str, FeistelCipher], str | None]]] = {
    "email": (
        r"(?u:[\w.%+-]{1,64}+@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24})",
        _pseudonymize_email,
    ),
    "secret": (r"[0-9a-fA-F]{32,128}", _pseudonymize_secret),
    "iban": (
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)",
        _pseudonymize_iban,
    ),
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
        r"|\+[1-9](?:(?:[ .-]| ?\(|\) ?)?\d){7,14}",
        _pseudonymize_phone,
    ),
    "card": (
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}(?:[ -]\d{3})?|[ -]\d{6}[ -]\d{4,5})",
        _pseudonymize_card,
    ),
    "ssn": (r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    "ipv4": (r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ipv4),
    "date": (
        r"(?:19|20)\d\d(?:-\d\d-|/\d\d/)\d\d"
        rf"|(?:\d\d?\.\d\d?\.|\d\d?/\d\d?/|\d\d? {_MONTH_PATTERN} |{_MONTH_PATTERN} \d\d?, )(?:19|20)\d\d",
        _pseudonymize_date,
    ),
}
# A hex string only counts as a secret when assigned to a token, secret, key or password field.
_PREFIX_PATTERNS = {
    "secret": r"""(?i:\w{0,32}?(?:token|secret|key|password))["']? ?[:=] ?["']?"""
}
# Every candidate contains an at sign, a calling code, two digits or a secret assignment.
_PREFILTER_PATTERN = re.compile(
    r"""[0-9@+:=](?:(?<=@)|(?<=\+)[1-9]|(?<=[0-9])\.?[0-9]|(?<=[:=]) ?["']?[0-9a-fA-F]{32})"""
)
# How far a candidate can start before its first prefilter hit; an email local part is the longest.
_LOOKBACK_CHARS = 64
_CANDIDATE = re.compile(
    rf"(?P<skipped>(?s:.{{0,{_LOOKBACK_CHARS}}}?))"
    r"(?<![^\W_])(?<!\d\.)(?:"
    + "|".join(
        f"{_PREFIX_PATTERNS.get(kind, '')}(?P<{kind}>{pattern})"
        for kind, (pattern, _) in _PII_RULES.items()
    )
    + r")(?:(?=T\d\d:)|(?![^\W_]|\.\d))",
    re.ASCII,
)
