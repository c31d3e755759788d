"""Detect and redact credentials using only Spark SQL.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong patterns are
specific enough to be reported on their own. Weak candidates, such as a username, a short password
or a host, are reported only when a complementary part appears in the same scope.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larderlake.llm.support import (
    IDENTITY_COLUMNS,
    join_on_identity,
    sanitized_text,
    identity_columns,
    store,
)

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
REDACTION_MARKER = "[REDACTED]"


@dataclass(frozen=True)
class CredentialRule:
    """A pattern for one part of a credential. Matches that fail ``check`` are dropped."""

    name: str
    role: str | None
    pattern: str
    strong: bool = False
    check: str = ""


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_PASSWORD_KEY_PATTERN = r"(?:p(?:ass(?:word|wd|phrase)?|wd)|secret)"
_HOST_PATTERN = r"[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?(?::[0-9]{1,5})?"

# Spans with the same start offset are reported in this order.
CREDENTIAL_RULES = (
    CredentialRule(
        "assign",
        SECRET,
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]+",
        strong=True,
        check=rf"^[A-Za-z_]+{_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]{{8}}",
    ),
    CredentialRule("access", IDENTIFIER, r"AKIA[A-Z0-9]{12,}", strong=True),
    CredentialRule("hex", SECRET, r"[0-9a-f]{32,}", strong=True),
    CredentialRule(
        "user",
        IDENTIFIER,
        rf"(?i)(?:user(?:_?name)?|login|client_?id){_ASSIGNMENT_PATTERN}[\w.@+-]{{2,}}",
    ),
    CredentialRule(
        "phrase",
        SECRET,
        rf"""(?i){_PASSWORD_KEY_PATTERN}{_ASSIGNMENT_PATTERN}[^\s"',;]{{4,}}""",
    ),
    CredentialRule("userinfo", SECRET, r"://[^\s:/@]{1,64}:[^\s/@]{1,128}@"),
    CredentialRule(
        "blob",
        SECRET,
        r"(?<![A-Za-z0-9+/._-])[A-Za-z0-9+/]{32,}+={0,2}",
        check=r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
    ),
    CredentialRule("url", ENDPOINT, rf"://(?:[^\s/@]{{1,193}}@)?{_HOST_PATTERN}"),
    CredentialRule(
        "host",
        ENDPOINT,
        rf"(?i)(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}(?>{_HOST_PATTERN})(?!://)",
    ),
)

# A blank line or a section header such as [default] ends a scope.
_SCOPE_END = CredentialRule(
    "scope_end", None, r"\n[\x20\t\r]*(?=\n|\[[^\]\n]{1,80}\][\x20\t\r]*\n)"
)

_SPANS_SCHEMA = (
    "array<struct<start: long, kind: string, end: long, linked_roles: array<string>>>"
)
_STRETCH = 1024


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add a ``secrets`` array with each finding's ``start``, ``kind`` and ``end``, in that order.

    Offsets are zero-based code points, and ends are exclusive. Each of the :data:`CREDENTIAL_RULES`
    yields leftmost, non-overlapping matches, but matches of different rules may overlap.
    ``linked_roles`` lists the complementary roles anywhere in the same scope: identifier or
    endpoint for a secret, and secret for the other two. Weak candidates inside a strong span are
    dropped.

    Null and empty texts have no findings. Only offsets are shuffled, never secret values.
    """
    candidates = store(_find_candidates(docs))
    span = F.struct("start", "rank", "kind", "end", "linked_roles")
    sorted_spans = F.transform(
        F.array_sort(F.collect_list(span)), lambda s: s.dropFields("rank")
    )
    findings = (
        _link_candidates(candidates)
        .groupBy(*IDENTITY_COLUMNS)
        .agg(sorted_spans.alias("secrets"))
    )
    empty_spans = F.array().cast(_SPANS_SCHEMA)
    return join_on_identity(docs, store(findings)).withColumn(
        "secrets", F.coalesce("secrets", empty_spans)
    )


def redact_secrets(docs: DataFrame, *, marker: str = REDACTION_MARKER) -> DataFrame:
    """Replace each run of overlapping :func:`find_secrets` spans in ``text`` with ``marker``.

    All rows are returned. Texts without findings, including nulls, are unchanged.
    """
    scanned = find_secrets(docs.select(_without_text().alias("row"), "doc_id", "text"))
    has_secrets = F.size("secrets") > 0
    # Take substrings from short chunks to keep the cost linear for long texts with many secrets.
    chunks = F.regexp_extract_all(sanitized_text(), F.lit(f"(?s).{{1,{_STRETCH}}}"), 0)
    chunked = scanned.withColumn("stretches", F.when(has_secrets, chunks))
    redacted = F.when(has_secrets, _redact_spans(F.col("secrets"), marker)).otherwise(
        F.col("text")
    )
    return chunked.select(F.col("row").withField("text", redacted).alias("row")).select(
        "row.*"
    )


def _without_text() -> Column:
    return F.struct("*").withField("text", F.lit(""))


def _redact_spans(spans: Column, marker: str) -> Column:
    """Join the text segments outside ``spans`` with ``marker``.

    With starts and ends sorted separately, there is a gap wherever a start exceeds the prior end.
    """
    gap_starts = F.array_prepend(F.array_sort(spans["end"]), 0)
    gap_ends = F.array_append(spans["start"], F.length(sanitized_text()).cast("long"))
    gaps = F.zip_with(
        gap_starts, gap_ends, lambda a, b: F.struct(a.alias("a"), b.alias("b"))
    )
    valid_gaps = F.filter(
        gaps, lambda gap, i: (gap.a < gap.b) | (i == 0) | (i == F.size(spans))
    )

    def extract_text(gap: Column) -> Column:
        first, last = ((offset / _STRETCH).cast("int") for offset in (gap.a, gap.b))
        chunk_text = F.array_join(F.slice("stretches", first + 1, last - first + 1), "")
        return F.substring(
            chunk_text, (gap.a % _STRETCH + 1).cast("int"), (gap.b - gap.a).cast("int")
        )

    return F.array_join(F.transform(valid_gaps, extract_text), marker)


def _find_candidates(docs: DataFrame) -> DataFrame:
    """Return one row per candidate match, with its offsets and scope index.

    Spark SQL has no function that returns every match offset, so offsets are computed as running
    sums of the lengths of the matches and the gaps between them.
    """

    def match_rule(rank: int, rule: CredentialRule) -> Column:
        def measure_match(match: Column, gap: Column) -> Column:
            return F.struct(
                F.length(gap).alias("gap"),
                F.length(match).alias("length"),
                match.rlike(rule.check).alias("valid"),
            )

        matches = F.regexp_extract_all("text", F.lit(rule.pattern), 0)
        return F.struct(
            F.lit(rank).alias("rank"),
            F.lit(rule.name).alias("kind"),
            F.lit(rule.role).cast("string").alias("role"),
            F.lit(rule.strong).alias("strong"),
            F.zip_with(matches, F.split("text", rule.pattern), measure_match).alias(
                "steps"
            ),
        )

    has_match = reduce(
        operator.or_, (F.col("text").rlike(rule.pattern) for rule in CREDENTIAL_RULES)
    )
    matches_by_rule = F.array(
        *(
            match_rule(rank, rule)
            for rank, rule in enumerate((*CREDENTIAL_RULES, _SCOPE_END))
        )
    )
    running_window = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rule_window = running_window.partitionBy(*IDENTITY_COLUMNS, "rank").orderBy(
        "number"
    )
    doc_window = running_window.partitionBy(*IDENTITY_COLUMNS).orderBy("start", "rank")
    return (
        docs.filter(has_match)
        .select(*identity_columns(), sanitized_text().alias("text"))
        .select(*IDENTITY_COLUMNS, F.inline(matches_by_rule))
        .select("*", F.posexplode("steps").alias("number", "step"))
        .select(*IDENTITY_COLUMNS, "rank", "kind", "role", "strong", "number", "step.*")
        .dropna(subset="length")
        .distinct()
        .repartition(*IDENTITY_COLUMNS)
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(rule_window))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("scope", F.count_if(F.isnull("role")).over(doc_window))
        .filter("valid AND role IS NOT NULL")
        .select(
            *IDENTITY_COLUMNS, "scope", "rank", "kind", "role", "strong", "start", "end"
        )
    )


def _link_candidates(candidates: DataFrame) -> DataFrame:
    """Return the candidates to report, each with the complementary roles in its scope.

    Candidates are never compared pairwise: roles are collected once per scope, and a running
    maximum tracks where strong spans end. This keeps the cost linear in credential-heavy texts.
    """
    scope_window = Window.partitionBy(*IDENTITY_COLUMNS, "scope")
    role, end = F.col("role"), F.col("end")
    linked_roles = F.filter(
        "roles", lambda other: (role == SECRET) != (other == SECRET)
    )
    max_strong_end = F.max(F.when(F.col("strong"), end).otherwise(0)).over(
        scope_window.orderBy("start")
    )
    return (
        candidates.withColumn("roles", F.collect_set(role).over(scope_window))
        .withColumn("linked_roles", F.array_sort(linked_roles))
        .withColumn("covered", end <= max_strong_end)
        .filter("strong OR (size(linked_roles) > 0 AND NOT covered)")
    )
