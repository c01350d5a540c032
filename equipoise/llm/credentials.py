"""Finds and redacts credentials, linking the parts that only together give access.

Three certain patterns always count. A user name, a short password or a random-looking string means
little alone, so such a weak part is reported only if a complementary one stands near it in the same
scope, which is a paragraph or a section of a configuration file. That is an interval join of the
parts. Only texts that hold both sides take part in it; all others are scanned without a shuffle.
Everything is a built-in function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equipoise.llm.frames import with_row_struct, select_id_and_text
from equipoise.llm.spans import (
    Pattern,
    bare_span,
    find_spans,
    contains_any,
    sort_spans,
    let,
    outermost_spans,
    redact,
    prefix_scan,
)
from equipoise.plans.joins import Lookup
from equipoise.plans.staging import materialize

REDACTION_MARKER = "[REDACTED]"

_ASSIGNMENT_OPERATOR = r"""["']? *+[:=] *+["']?"""
_VALUE_CHAR = r"""[^\s"',;<>\[\]{}()]"""
_NAME_START = "(?<![A-Za-z])"
_TOKEN_CHAR = "[A-Za-z0-9+/_-]"
# Names that settings give to each part of a credential.
_IDENTIFIER_NAMES = "(?:client|key|app|account|tenant|user)[_ -]?(?:id|name|sid)|access[_-]?key[_-]?id|user|login|uid"
_SECRET_NAMES = "pass(?:word|wd|phrase|code)?|pwd?|pin|(?:client)?secret|token|auth|sig|(?:api|account|access|secret)?key"
_ENDPOINT_NAMES = "host(?:name)?|server|endpoint|data source"
# Values that stand where a secret would.
_PLACEHOLDERS = (
    r"(?i)[:=] *[\"']?(?:[$%].*|[*x.]+|none|null|true|false|required|changeme|your.*)$"
)

_has_assignment = contains_any("=", ":")


def _looks_random(value: Column) -> Column:
    return value.rlike("[A-Z]") & value.rlike("[a-z]") & value.rlike("[0-9]")


HIGH_CONFIDENCE_PATTERNS = (
    Pattern(
        "assign",
        f"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}[A-Za-z0-9+/_.=-]+",
        _has_assignment,
        lambda value: F.length(
            F.regexp_replace(value, f"^[A-Za-z_]+{_ASSIGNMENT_OPERATOR}", "")
        )
        >= 6,
    ),
    Pattern("access", "AKIA[A-Z0-9]{16,}", contains_any("AKIA")),
    Pattern("hex", "[0-9a-f]{24,}"),
)
LOW_CONFIDENCE_PATTERNS = (
    Pattern("identifier", r"ASIA[A-Z0-9]{16,}", contains_any("ASIA")),
    Pattern(
        "identifier",
        rf"{_NAME_START}(?i:{_IDENTIFIER_NAMES}){_ASSIGNMENT_OPERATOR}{_VALUE_CHAR}{{2,}}",
        _has_assignment,
    ),
    Pattern(
        "password",
        rf"{_NAME_START}(?i:{_SECRET_NAMES}){_ASSIGNMENT_OPERATOR}{_VALUE_CHAR}{{4,}}",
        _has_assignment,
        lambda value: ~value.rlike(_PLACEHOLDERS),
    ),
    Pattern("password", r"(?<=://)[^\s/:@]++:[^\s/@$]++(?=@)", contains_any("://")),
    Pattern(
        "opaque",
        rf"(?<!{_TOKEN_CHAR}){_TOKEN_CHAR}{{20,}}+={{0,2}}",
        check=_looks_random,
    ),
    Pattern(
        "endpoint",
        rf"{_NAME_START}[a-z][a-z0-9+]{{1,15}}://{_VALUE_CHAR}+",
        contains_any("://"),
    ),
    Pattern(
        "endpoint",
        rf"{_NAME_START}(?i:{_ENDPOINT_NAMES}){_ASSIGNMENT_OPERATOR}{_VALUE_CHAR}{{3,}}",
        _has_assignment,
    ),
)
KINDS = tuple(
    dict.fromkeys(
        pattern.kind for pattern in HIGH_CONFIDENCE_PATTERNS + LOW_CONFIDENCE_PATTERNS
    )
)

# What completes each kind of secret. Links are full of random strings, so an endpoint vouches only
# for a secret that has a name.
COMPLEMENTARY_KINDS = {
    "assign": ("access", "identifier", "endpoint"),
    "password": ("access", "identifier", "endpoint"),
    "hex": ("access", "identifier"),
    "opaque": ("access", "identifier"),
}

_SCOPE_BREAK = Pattern(
    "break", r"\n[ \t\r]*+(?=\n|\[[^\]\n]{1,80}\][ \t\r]*+\n|---[ \t\r]*+\n)"
)


def find_credentials(docs: DataFrame, reach: int = 256) -> DataFrame:
    """Per row: `doc_id`, the `certain` spans, and all `spans`; both by start and then by kind.

    Certain are assignments to names such as `password`, access key ids and long hex strings. A weak
    part is added if at most `reach` characters lie between it and a complement, unless a certain
    span or an added secret covers it. A null or empty text has no spans.
    """
    found = _with_spans(select_id_and_text(docs), reach)
    ordered = (
        sort_spans(F.col(name), KINDS, by_kind=False).alias(name)
        for name in ("certain", "spans")
    )
    return found.select("doc_id", *ordered)


def redact_credentials(docs: DataFrame, reach: int = 256) -> DataFrame:
    """All rows, with `MARKER` in place of every span but the endpoints. A null text stays null."""
    text = redact(
        F.col("row.text"),
        _without_endpoints(F.col("spans")),
        lambda _: F.lit(REDACTION_MARKER),
    )
    return (
        _with_spans(with_row_struct(docs), reach)
        .select(F.col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def _with_spans(docs: DataFrame, reach: int) -> DataFrame:
    text, certain = F.col("text"), F.col("certain")
    certain_spans = find_spans(text, HIGH_CONFIDENCE_PATTERNS)
    plain = (
        docs.where(~_may_have_linked_spans(text))
        .withColumn("certain", certain_spans)
        .withColumn("spans", certain)
    )

    suspects = docs.where(_may_have_linked_spans(text)).withColumn(
        "certain", certain_spans
    )
    suspects = materialize(
        suspects.withColumns(
            {
                "digest": F.unhex(F.sha2(text, 256)),
                "parts": _scoped_spans(text, certain),
            }
        )
    )
    parts = suspects.select("digest", F.inline("parts")).distinct()
    linked = (
        _link(parts, reach).groupBy("digest").agg(F.collect_set("part").alias("linked"))
    )
    joined = Lookup(linked).attach(suspects.drop("parts"), ["digest"], "left")

    added = sort_spans(F.coalesce("linked", F.array()), KINDS, by_kind=False)
    endpoints = outermost_spans(
        F.filter(added, lambda span: span["kind"] == "endpoint")
    )
    spans = F.concat(
        certain, outermost_spans(_without_endpoints(added), beside=certain), endpoints
    )
    return plain.union(joined.select(*docs.columns, certain, spans))


def _may_have_linked_spans(text: Column) -> Column:
    """True for every text with a secret and a complement of it."""

    def holds(*kinds: str) -> Column:
        return text.rlike(
            "|".join(
                pattern.regex
                for pattern in HIGH_CONFIDENCE_PATTERNS + LOW_CONFIDENCE_PATTERNS
                if pattern.kind in kinds
            )
        )

    by_complements: dict[tuple[str, ...], list[str]] = {}
    for secret, complements in COMPLEMENTARY_KINDS.items():
        by_complements.setdefault(complements, []).append(secret)
    pairings = (
        F.when(holds(*secrets) & holds(*complements), True)
        for complements, secrets in by_complements.items()
    )
    return contains_any("=", ":", "AKIA", "ASIA")(text) & F.coalesce(
        *pairings, F.lit(False)
    )


def _scoped_spans(text: Column, certain: Column) -> Column:
    """All certain and weak spans as `part`, each with the number of scope breaks before it."""

    def number(marks: Column) -> Column:
        scopes = prefix_scan(
            F.transform(
                marks, lambda mark: (mark["kind"] == _SCOPE_BREAK.kind).cast("int")
            ),
            F.try_add,
        )
        scoped = F.zip_with(
            marks,
            scopes,
            lambda mark, scope: F.struct(mark.alias("part"), scope.alias("scope")),
        )
        return F.filter(scoped, lambda one: one["part"]["kind"] != _SCOPE_BREAK.kind)

    return let(
        F.sort_array(
            F.concat(
                certain, find_spans(text, (*LOW_CONFIDENCE_PATTERNS, _SCOPE_BREAK))
            )
        ),
        number,
    )


def _link(parts: DataFrame, reach: int) -> DataFrame:
    """Each `part` that has a complement within reach.

    Intervals meet in stretches of the text. A stretch has room for only so many parts, so the join
    stays linear in a text of any length.
    """

    def in_stretches(kinds: list[str], name: str, margin: int) -> DataFrame:
        first = F.col("part.start") - margin
        last = F.col("part.end") + margin
        stretches = F.sequence(
            F.floor(first / (reach + 64)), F.floor(last / (reach + 64))
        )
        own = parts.where(F.col("part.kind").isin(kinds))
        return own.select(
            "digest",
            "scope",
            F.explode(stretches).alias("stretch"),
            F.col("part").alias(name),
        )

    secret, other = F.col("secret"), F.col("other")
    pairings = [
        f"{kind}+{complement}"
        for kind, complements in COMPLEMENTARY_KINDS.items()
        for complement in complements
    ]
    others = in_stretches(
        [kind for kind in KINDS if kind not in COMPLEMENTARY_KINDS], "other", 0
    )
    return (
        in_stretches(list(COMPLEMENTARY_KINDS), "secret", reach)
        .join(others, ["digest", "scope", "stretch"])
        .where(
            (other["start"] <= secret["end"] + reach)
            & (secret["start"] <= other["end"] + reach)
        )
        .where(F.concat_ws("+", secret["kind"], other["kind"]).isin(pairings))
        .select(
            "digest",
            F.explode(F.array(bare_span(secret), bare_span(other))).alias("part"),
        )
    )


def _without_endpoints(spans: Column) -> Column:
    return F.filter(spans, lambda span: span["kind"] != "endpoint")
