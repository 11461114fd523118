"""All keys and passwords in this module are random strings created for testing."""

from __future__ import annotations

import hashlib
import random
import string
from collections import Counter

import numpy as np
from pyspark.sql.functions import struct

from cartlake.llm.secret_scan import (
    DICTIONARY,
    SecretFilter,
    candidate_features,
    scan_secrets,
    find_secret_candidates,
)
from tests.helpers import create_df, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    documents,
    generate_text,
)

FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)


def leak(n):
    """Generate a (doc_id, text, path, is_secret) row whose text contains one secret candidate."""
    rng = random.Random(n)
    digest = rng.randbytes(20).hex()
    key = "".join(rng.choices(string.ascii_letters + string.digits, k=24))
    identifier = "".join(word.title() for word in rng.sample(DICTIONARY, 8))
    line, path, is_secret = rng.choice(
        [
            (f'token = "{digest}"', "src/app.py", True),
            (f"password={key}", "deploy/.env", True),
            (f'commit = "{digest}"', "src/app.py", False),
            (f"password={identifier}", "deploy/.env", False),
            (f"password={key}", "tests/test_login.py", False),
        ]
    )
    return (
        n,
        f"{generate_text(n, 12)} {line} {generate_text(n + 5000, 12)}",
        path,
        is_secret,
    )


def test_forest_classifies_held_out_secrets_by_value_context_and_path(spark):
    docs = create_df(
        spark,
        "doc_id long, text string, file string, is_secret boolean",
        *map(leak, range(900)),
    )
    train_df = find_secret_candidates(docs.filter("doc_id < 600"), "file").join(
        docs.select("doc_id", "is_secret"), "doc_id"
    )
    findings_df = scan_secrets(
        docs.filter("doc_id >= 600"), SecretFilter.fit(train_df), path="file"
    )
    assert_native_plan(findings_df)
    predictions = values(findings_df, "doc_id", "is_secret")
    assert (
        len(predictions) == 300
        and np.mean([predicted == leak(doc_id)[3] for doc_id, predicted in predictions])
        > 0.97
    )


def test_findings_in_edge_case_rows_have_exact_offsets_and_masked_values(spark):
    secrets = [
        "hunter2!x",
        "q8Zt4Lm0Pw7Xc2Rb",
        "Zm9vYmFyMTIzNDU2Nzg5MA==",
        "q8Zt4Lm0Pw7Xc2Rb",
    ]
    text = "😀é pwd: '{}' {}\n({}) see https://example.com/a and key={}".format(
        *secrets
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, text),
        (20, f"{generate_text(1, 100_000)} {text}"),
        (21, text),
        (21, text),
    ]
    passthrough_filter = SecretFilter.fit(
        create_df(spark, FINDINGS_SCHEMA, ("x", None, None, None, None))
    )
    findings = scan_secrets(
        documents(spark, rows, "value start score path"), passthrough_filter
    ).collect()
    matched_values = [
        (row.doc_id, dict(rows)[row.doc_id][row.start : row.end]) for row in findings
    ]
    assert Counter(matched_values) == Counter(
        (doc_id, secret) for doc_id in (None, 20, 21) for secret in secrets
    )
    for row, (_, value) in zip(findings, matched_values):
        assert (
            row.is_secret
            and len(row.hint) <= 4
            and row.sha256 == hashlib.sha256(value.encode()).hexdigest()
        )
    assert scan_secrets(documents(spark, []), passthrough_filter).isEmpty()


def test_candidate_features_match_known_values_and_handle_nulls(spark):
    findings_df = create_df(
        spark,
        FINDINGS_SCHEMA,
        ("myUser42Zq", "api_key = ", "", "docs/a.md", True),
        (None,) * 4 + (False,),
    )
    features = candidate_features(["user"])
    example_row, null_input_row = findings_df.select(
        struct(*[column.alias(name) for name, column in features.items()])
    ).collect()
    expected = {
        "length": 10,
        "case_changes": 0.3,
        "digit_changes": 0.2,
        "dictionary_coverage": 0.4,
    }
    expected |= {
        "sample_path": 1,
        "assigned": 1,
        "secret_word_next": 1,
        "harmless_word_next": 0,
    }
    assert (
        example_row[0].asDict().items() >= expected.items()
        and None not in null_input_row[0]
    )
