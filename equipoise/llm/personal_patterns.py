"""What personal data looks like: the certain patterns, the generators of candidates, and their features.

Repeats are possessive or bounded, and matches begin only where a run of their characters does. So no
text can make a search quadratic or overflow the stack of the regex engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from equipoise.llm.spans import CONTEXT_CHARS, Pattern, contains_any, let

# Context keywords that typically precede each kind of PII.
CUES = {
    "email": "e-?mail|mail|contact|write|reach|reply|correo|courriel",
    "ip": "ip|ipv6|address|client|logged|connect(?:ed|ion)|host",
    "card": "card|visa|mastercard|amex|credit|debit|karte|kreditkarte|carte|tarjeta",
    "phone": "(?:tele)?phone|tel|call|mobile|cell|fax|dial|text|ring|whatsapp|telefon|téléphone|teléfono",
    "national_id": "ssn|social security|national id|tax id|taxpayer",
    "iban": "iban|account|bank|transfer|wire|konto|compte|cuenta",
    "birth_date": "born|birth(?:day|date)?|dob|geboren|née?|nacid[oa]",
    "address": "lives?|living|address|resides?|home|deliver|ship|moved|send",
}
KINDS = tuple(CUES)
# Context keywords that typically precede a number or name that is not PII.
_NEGATIVE_CUES = (
    "order|invoice|version|release[ds]?|build|isbn|sku|serial|part|model|item|tracking|ticket|ref(?:erence)?|code|"
    "total|price|sum|revenue|population|scores?|pages?|table|figure|section|published|updated|posted|due|held|"
    "checksum|hash|timestamp|package|install|icon|visit|website|docs|coordinates|batch|years|film|novel"
)

_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_UNICODE_LOCAL_PART_CHAR = r"[\p{L}0-9._%+-]"
_AT = r"(?: ?@ ?| ?[\[({](?i:at)[\])}] ?| (?i:at) )"
_DOT = r"(?:\.| ?[\[({](?i:dot)[\])}] ?| (?i:dot) )"
_MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"
_STREET = (
    "(?:Street|St|Road|Rd|Avenue|Ave|Lane|Ln|Drive|Boulevard|Blvd|Way|Court|Place)"
)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    reversed_digits = F.regexp_extract_all(F.reverse(digits), F.lit("."), 0)
    return (
        F.aggregate(
            F.transform(reversed_digits, weight_digit), F.lit(0), lambda acc, x: acc + x
        )
        % 10
        == 0
    )


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    rotated = F.regexp_replace(value, "^(.{4})(.*)", "$2$1")
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[A-Z0-9]"), 0),
            F.lit(0),
            update_remainder,
        )
        == 1
    )


def _is_card(value: Column) -> Column:
    return let(
        _extract_digits(value),
        lambda digits: F.length(digits).between(13, 19) & _passes_luhn(digits),
    )


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike("^0*+(?:1?[0-9]{0,2}|2[0-4][0-9]|25[0-5])$"),
    )


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


CERTAIN = (
    Pattern(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART_CHAR})){_LOCAL_PART_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        contains_any("@"),
    ),
    Pattern("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", check=_is_ip),
    Pattern("card", r"[0-9](?:[ -]?[0-9])++", check=_is_card),
    Pattern("phone", r"\+[0-9][ ().0-9-]+[0-9]", contains_any("+"), _is_phone),
)

CANDIDATE_PATTERNS = (
    Pattern(
        "email",
        rf"(?<!{_UNICODE_LOCAL_PART_CHAR}){_UNICODE_LOCAL_PART_CHAR}{{1,64}}+{_AT}[\p{{L}}0-9-]{{1,63}}+(?:{_DOT}[\p{{L}}0-9-]{{1,63}}+){{1,4}}",
        lambda text: text.rlike(r"@|[\[({](?i:at)[\])}]| (?i:dot) "),
    ),
    Pattern(
        "ip",
        r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}::?){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        contains_any(":"),
    ),
    Pattern("card", r"\d(?<!\d\d)\d{3}(?:[ .-]?\d{4}){2}[ .-]?\d{1,7}(?!\d)"),
    Pattern("card", r"\d(?<!\d\d)(?:\d{12,18}|\d{3}[ .-]\d{6}[ .-]\d{4,5})(?!\d)"),
    Pattern("phone", r"[+(\d](?<!\d.)[\d ()./-]{5,18}\d(?!\d)"),
    Pattern("phone", r"(?:\(\d{3}\) ?|\d(?<!\d\d)\d\d[ .-])\d{3}[ .-]\d{4}(?!\d)"),
    Pattern(
        "phone",
        r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)",
        contains_any("+"),
    ),
    Pattern("national_id", r"\d(?<!\d\d)\d\d[ -]?\d\d[ -]?\d{4}(?!\d)"),
    Pattern(
        "iban", r"[A-Z](?<!\w.)[A-Z]\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?!\w)"
    ),
    Pattern(
        "birth_date",
        rf"\d(?<!\d\d)(?:\d?[./-]\d\d?[./-]\d{{4}}|\d{{3}}-\d\d-\d\d|\d? {_MONTH} \d{{4}})(?!\d)",
    ),
    Pattern("birth_date", rf"(?=[A-S]){_MONTH} \d\d?, \d{{4}}(?!\d)"),
    Pattern(
        "address", rf"\d(?<!\w.)\d{{0,4}}(?: [A-Z][a-z]{{1,20}}){{1,3}} {_STREET}\b"
    ),
)


def may_contain_personal_data(text: Column) -> Column:
    """Apply a cheap prefilter so that most prose can skip the remaining regex scans."""
    return text.rlike(r"[0-9@\[({]") | contains_any(" dot ", " DOT ")(text)


def features(candidate: Column) -> dict[str, Column]:
    """Return the format, checksum and context features for a candidate span."""
    kind, value, before, after = (
        candidate[name] for name in ("kind", "value", "before", "after")
    )

    def count_matches(regex: str) -> Column:
        return F.regexp_count(value, F.lit(regex))

    def get_cue_distance(cues: str) -> Column:
        last_cue_end = F.length(
            F.regexp_extract(before, rf"(?isU)^.*\b(?:{cues})\b", 0)
        )
        return let(
            last_cue_end,
            lambda end: F.when(end > 0, F.length(before) - end).otherwise(
                2 * CONTEXT_CHARS
            ),
        )

    positive_cue_distance = F.coalesce(
        *(F.when(kind == name, get_cue_distance(cues)) for name, cues in CUES.items())
    )
    negative_cue_distance = get_cue_distance(_NEGATIVE_CUES)
    return {
        **{f"is_{name}": kind == name for name in KINDS},
        "digits": count_matches("[0-9]"),
        "digit_groups": count_matches("[0-9]+"),
        "last_group_digits": F.length(F.regexp_extract(value, "[0-9]*$", 0)),
        "dots": count_matches(r"\."),
        "spaces": count_matches(" "),
        "colons": count_matches(":"),
        "has_dialling_prefix": value.rlike(r"^(?:\+|0|\()"),
        "has_phone_groups": value.rlike(
            r"^(?:\+?\d{1,3}[ .-])?\(?\d{3}[ .)-]{1,2}\d{3}[ .-]\d{4}$"
        ),
        "has_id_groups": value.rlike(r"^\d{3}-\d\d-\d{4}$"),
        "has_date_groups": value.rlike(
            r"^(?:\d\d?[./-]\d\d?[./-]\d{4}|(?:19|20)\d\d ?-)"
        ),
        "has_long_hex_group": value.rlike("[0-9A-Fa-f]{4}:"),
        "has_marked_at": value.rlike(r"@|[\[({](?i:at)"),
        "has_mail_domain": value.rlike(
            r"(?i)\b(?:com|org|net|edu|gov|info|io|[a-z]{2})$"
        ),
        "passes_checksum": F.when(kind == "iban", _passes_mod_97(value)).otherwise(
            _is_card(value)
        ),
        "own_cue_distance": positive_cue_distance,
        "harmless_cue_distance": negative_cue_distance,
        "own_cue_is_nearer": positive_cue_distance < negative_cue_distance,
        "is_attached": before.rlike(r"[\p{L}0-9_/#$€£=-]\z")
        | after.rlike(r"^(?:[\p{L}_/]|[.,-]\d)"),
        "unit_follows": after.rlike(
            r"^ ?(?:[%€]|(?i:km|kg|ms|mb|usd|eur|euros|dollars|units|people|bytes|times)\b)"
        ),
    }
