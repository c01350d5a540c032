"""Naive reference implementations of the operators."""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterable, Sequence


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None) -> set[tuple[bytes, ...]]:
    words = [word.encode().lower() for word in split(text)]
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def roots(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    components: dict[int, set[int]] = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_groups(rows: Sequence[tuple]) -> list[tuple]:
    sets = [shingles(text) for _, text in rows]
    pairs = itertools.combinations_with_replacement(range(len(rows)), 2)
    root = roots(
        (a, b)
        for a, b in pairs
        if a == b or 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]) > 0
    )
    result = []
    for i, (doc_id, _) in enumerate(rows):
        ids = [
            other_id
            for j, (other_id, _) in enumerate(rows)
            if root[j] == root[i] and other_id is not None
        ]
        result.append(
            (
                doc_id,
                len(sets[i]),
                min(ids, default=None),
                doc_id == min(ids, default=None),
            )
        )
    return result


def quality_counts(text: str | None) -> tuple[int, ...]:
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def _find_pattern_spans(
    text: str | None, patterns: dict[str, tuple]
) -> list[tuple[int, int, str]]:
    return [
        (*match.span(), kind)
        for kind, (regex, is_valid) in patterns.items()
        for match in re.finditer(regex, text or "")
        if is_valid(match)
    ]


def certain_personal_data(text: str | None) -> list[tuple[int, int, str]]:
    def reversed_digits(match: re.Match) -> list[int]:
        return [int(digit) for digit in reversed(re.findall("[0-9]", match[0]))]

    def is_card_number(match: re.Match) -> bool:
        doubled = [sum(divmod(2 * digit, 10)) for digit in reversed_digits(match)[1::2]]
        return (
            13 <= len(reversed_digits(match)) <= 19
            and sum(reversed_digits(match)[::2] + doubled) % 10 == 0
        )

    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match[0].split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(reversed_digits(match)) <= 15,
        ),
    }
    return _find_pattern_spans(text, patterns)


def certain_credentials(text: str | None) -> list[tuple[int, int, str]]:
    assignment_regex = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    patterns = {
        "assign": (assignment_regex, lambda match: len(match[2]) >= 6),
        "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
        "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
    }
    return sorted(_find_pattern_spans(text, patterns), key=lambda span: span[0])


def find_overlap(text: str | None, item: str | None) -> tuple[int, int, int] | None:
    """Return the start word, end word and minimum substitution count of the windows matching the item, or None."""
    text_words, item_words = (
        re.findall(r"[^\W_]+", (value or "").lower()) for value in (text, item)
    )
    width = min(len(item_words), 13)
    windows = [
        (text_start, distance)
        for text_start in range(len(text_words) - width + 1)
        for item_start in range(len(item_words) - width + 1)
        if (
            distance := sum(
                text_words[text_start + i] != item_words[item_start + i]
                for i in range(width)
            )
        )
        <= 2 * width // 13
    ]
    if width < 8 or not windows:
        return None
    return (
        windows[0][0],
        windows[-1][0] + width,
        min(distance for _, distance in windows),
    )


def classify_url(
    url: str | None, rules: Sequence[tuple[str, str, str]]
) -> tuple[str, str, str | None, str]:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    _, _, verdict, rule = max(matching_rules, default=(0, 0, "allow", None))
    return host, path, rule, verdict
