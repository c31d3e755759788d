"""Test secret detection and redaction. All keys, passwords and hosts here are fake."""

from __future__ import annotations

import random
import re

from larderlake.llm.secrets import REDACTION_MARKER, find_secrets, redact_secrets
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows

ACCESS = "AKIA" + "EXAMPLE0" * 2
HEX = "0123456789abcdef" * 2
BLOB = "madeUP0/" * 5
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def strong_spans(text: str) -> list[tuple[int, str, int]]:
    matches = [
        ("assign", m) for m in re.finditer(ASSIGNMENT_PATTERN, text) if len(m[2]) >= 8
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(
        ((m.start(), kind, m.end()) for kind, m in matches), key=lambda span: span[0]
    )


def test_strong_spans_match_reference_regexes(spark):
    rng = random.Random(3)
    fragments = [
        "token",
        "API_key",
        "PassWd",
        "secret",
        "to\u212aen",
        " ",
        " = ",
        ":",
        "'",
        '"',
    ]
    fragments += [
        "\n",
        "😀",
        "token=",
        "secret: ",
        "1234567",
        "x",
        ACCESS,
        ACCESS[:15],
        HEX,
        HEX[:31],
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(400)]
    texts.append(f"é token={HEX}\n" * 3000)
    for row in find_secrets(documents(spark, enumerate(texts))).collect():
        actual = [
            span[:3] for span in row.secrets if span.kind in ("assign", "access", "hex")
        ]
        assert actual == strong_spans(row.text)


def test_weak_candidate_requires_complementary_match_in_same_scope(spark):
    cases = {
        "user=ann": [],
        "pwd=hunter2": [],
        BLOB: [],
        "user=ann host=db.example.org": [],
        f"pwd=hunter2 {BLOB}": [],
        "user=ann\npwd=hunter2": ["user", "phrase"],
        "user=ann\n \npwd=hunter2": [],
        "user=ann\n[other]\npwd=hunter2": [],
        f"user=ann{' ' * 200}pwd=hunter2": ["user", "phrase"],
        f"user=ann{' ' * 201}pwd=hunter2": ["user", "phrase"],
        f"user=ann{' ' * 50_000}pwd=hunter2": ["user", "phrase"],
        f"user=ann{' ' * 201}\n\npwd=hunter2": [],
        BLOB * 30: [],
        f"{ACCESS} {BLOB * 30}": ["access", "blob"],
        f"{ACCESS} {BLOB}": ["access", "blob"],
        f"{ACCESS} user=ann": ["access"],
        "see https://example.org/a": [],
        "postgres://ann:pw@db.example.org:5432/shop": ["userinfo", "url"],
        "host: db.example.org\npassword: long-enough": ["host", "assign"],
    }
    scanned_df = find_secrets(documents(spark, enumerate(cases)))
    spans_by_text = dict(scanned_df.select("text", "secrets").collect())
    assert {
        text: [span.kind for span in spans] for text, spans in spans_by_text.items()
    } == cases
    assert [span.linked_roles for span in spans_by_text[f"{ACCESS} {BLOB}"]] == [
        ["secret"],
        ["identifier"],
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    filler = random_text("long", 5000)
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, HEX, REDACTION_MARKER),
        *[
            (
                4,
                f'😀 token = "{HEX}" and\n{ACCESS}.',
                f'😀 {REDACTION_MARKER}" and\n{REDACTION_MARKER}.',
            )
        ]
        * 2,
        (4, "user=ann", "user=ann"),
        (
            None,
            f"{filler} {HEX} {filler} {HEX}",
            f"{filler} {REDACTION_MARKER} {filler} {REDACTION_MARKER}",
        ),
        (None, f"secret={HEX}-{HEX}-x y", f"{REDACTION_MARKER} y"),
    ]
    docs_df = with_clashing_columns(documents(spark, [row[:2] for row in rows]))
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    actual = redacted_df.collect()
    assert_same_rows([row[:2] for row in actual], [row[::2] for row in rows])
    assert_passed_through(actual)


def test_redacts_key_regardless_of_length_or_distance_from_identifier(spark):
    profile = "[default]\naws_access_key_id = {}\naws_session_{}\naws_secret_access_key = {}\n"
    profile += f"[other]\nchecksum = {BLOB}"
    texts = [
        profile.format(ACCESS, f"token = {BLOB * 20}", key) for key in (BLOB, BLOB * 3)
    ]
    redacted = redact_secrets(documents(spark, enumerate(texts))).collect()
    assert [row.text for row in redacted] == [
        profile.format(REDACTION_MARKER, REDACTION_MARKER, REDACTION_MARKER)
    ] * 2
