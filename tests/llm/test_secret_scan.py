"""Tests for secret detection and redaction. All credentials in this file are fake."""

import random
from base64 import encodebytes
from string import ascii_letters, ascii_uppercase, digits

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from loanflow.llm.portable_forest import PortableForest
from loanflow.llm.secret_examples import generate_synthetic_findings
from loanflow.llm.secret_scan import (
    FINDINGS_SCHEMA,
    SecretScanner,
    find_candidate_spans,
)
from loanflow.session import create_small_dataframe
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, make_documents, generate_text
from tests.support import collect_by_key

DIGEST = "9f2c41d07ab35e68c1d4f0b7a29e83c5d6410fbe"
SECRETS = {
    'é😀 token = "{}" and so on': DIGEST,
    "export SERVICE_API_KEY={}": "Zq81LmXv0TbR7yHcK2pWd9Ns",
    "password: '{}'": "t7$Kq!9zPw",
    "password={}": "7301958264401739a5",
    "Authorization: Bearer {} was sent": "aV93kQz7LpX0mB4nTr8YwE2sHd6JfC1u",
    "postgres://app:{}@db.example.com/main": "Rk4vP0qZx7Lm",
}
NON_SECRETS = [
    f"fixed in commit {DIGEST} yesterday",
    'api_key = "your_api_key_here"',
    'password = "xxxxxxxxxxxx"',
    "call DefaultConnectionFactoryProvider2 first",
    "request_id: 7c1e4b52-90af-4d36-b8e2-51f0a3c69d74",
]


@pytest.fixture(scope="module")
def scanner(spark):
    return SecretScanner.fit(generate_synthetic_findings(spark))


def test_redacts_secrets_and_preserves_non_secrets(spark, scanner):
    texts = [
        template.format(value) for template, value in SECRETS.items()
    ] + NON_SECRETS
    expected = [template.format("[SECRET]") for template in SECRETS] + NON_SECRETS
    redacted = scanner.redact(make_documents(spark, enumerate(texts)), path="source")
    assert collect_by_key(redacted, "doc_id", "text", "n_candidates") == {
        n: (text, 1) for n, text in enumerate(expected)
    }


def test_redacts_short_passwords_and_passphrases(spark, scanner):
    # These are fake test credentials.
    secrets = {
        "password={}": "hunter2",
        'password = "{}"': "correct horse battery",
        '{{"db_password": "{}"}}': "k9#Tz",
        "passwd: '{}' and so on": "Purple monkey dishwasher 7",
        "pwd={}": "4831",
    }
    non_secrets = [
        "password = None",
        'password = "enter your password"',
        "the key: be kind",
        "pwd=***",
    ]
    texts = [
        template.format(value) for template, value in secrets.items()
    ] + non_secrets
    expected = [template.format("[SECRET]") for template in secrets] + non_secrets
    redacted = scanner.redact(make_documents(spark, enumerate(texts)))
    assert collect_by_key(redacted, "doc_id", "text") == dict(enumerate(expected))


def test_key_nested_in_phrase_is_separate_candidate_and_redacted_once(spark, scanner):
    text = f'token = "use {DIGEST} here"'
    assert [text[start:end] for start, end in find_candidate_spans(text)] == [
        f"use {DIGEST} here",
        DIGEST,
    ]
    redacted = (
        SecretScanner(scanner.features, None)
        .redact(make_documents(spark, [(1, text)]))
        .first()
    )
    assert (redacted.text, redacted.n_secrets) == ('token = "[SECRET]"', 1)


def test_portable_forest_matches_mllib_probabilities(spark):
    rng = np.random.default_rng(0)
    rows = [
        (x.tolist(), int(x.sum() + rng.normal() > 0)) for x in rng.normal(size=(300, 3))
    ]
    df = create_small_dataframe(spark, rows, "x array<double>, label int")
    df = df.withColumn("features", array_to_vector("x"))
    forest = RandomForestClassifier(numTrees=5, maxDepth=6).fit(df)
    scored = forest.transform(df).collect()
    probs = PortableForest.of(spark, forest).probabilities(
        np.array([row.x for row in scored])
    )
    assert probs == pytest.approx([row.probability[1] for row in scored])


def test_scanner_learns_path_features_from_reviewed_findings(spark):
    findings = [
        (DIGEST, "key=", None, "deploy/.env", True),
        (DIGEST, "key=", "", "tests/a", False),
    ]
    findings = findings * 20 + [(None, None, None, None, None)]
    scanner = SecretScanner.fit(
        create_small_dataframe(spark, findings, FINDINGS_SCHEMA)
    )
    docs = make_documents(spark, [(0, f"key={DIGEST}"), (1, f"key={DIGEST}")])
    docs = docs.withColumn(
        "file", F.expr("if(doc_id = 0, 'config/prod', 'examples/demo')")
    )
    probs = collect_by_key(scanner.scan(docs, path="file"), "doc_id", "probability")
    assert probs[0] > 0.5 > probs[1]


def test_redact_handles_edge_case_rows_and_empty_input(spark, scanner):
    secret_text = f"{LONG_TEXT} secret={DIGEST} token={DIGEST}"
    docs = make_documents(
        spark,
        [*EDGE_CASE_ROWS, (4, secret_text), (None, secret_text), (None, secret_text)],
    )
    redacted = scanner.redact(docs.withColumn("n_secrets", F.lit("stale")))
    assert redacted.columns == [*docs.columns, "n_secrets", "secrets", "n_candidates"]
    rows = redacted.select("doc_id", "text", "n_secrets").collect()
    assert sorted((r[:2] for r in rows if not r.n_secrets), key=str) == sorted(
        EDGE_CASE_ROWS, key=str
    )
    assert [r.text for r in rows if r.n_secrets] == [
        secret_text.replace(DIGEST, "[SECRET]")
    ] * 3
    assert scanner.redact(docs.limit(0)).isEmpty()


def test_reports_all_candidates_without_training_data(spark):
    scanner = SecretScanner.fit(create_small_dataframe(spark, [], FINDINGS_SCHEMA))
    assert scanner.scan(make_documents(spark, [(1, NON_SECRETS[0])])).collect() == [
        (1, 16, 56, 1.0)
    ]


def test_redacts_keys_without_context_keywords_and_preserves_placeholders(
    spark, scanner
):
    rng = random.Random(12)

    def random_string(alphabet: str, length: int) -> str:
        return "".join(rng.choices(alphabet, k=length))

    keys = [
        f"AKIA{random_string(ascii_uppercase + extra_chars, 16)}"
        for extra_chars in ("", digits) * 100
    ]
    keys += [
        prefix + random_string(ascii_letters + digits, 36)
        for prefix in ("ghp_", "sk_live_") * 20
    ]
    non_secrets = [
        "AKIA" + "X" * 16,
        "ghp_" + "x" * 36,
        "npm_config_cache_path_name",
        "ASIA_PACIFIC",
    ]
    values = keys + non_secrets
    templates = [
        f"{generate_text(rng, 10)}{{}} {generate_text(rng, 10)}" for _ in values
    ]
    docs = make_documents(spark, enumerate(map(str.format, templates, values)))
    expected = map(str.format, templates, ["[SECRET]"] * len(keys) + non_secrets)
    assert collect_by_key(scanner.redact(docs), "doc_id", "text") == dict(
        enumerate(expected)
    )


def test_redacts_private_key_including_short_last_line(spark, scanner):
    # The key is fake: its body is just random bytes.
    body = encodebytes(random.Random(13).randbytes(57 * 4 + 5)).decode().strip()
    pem_template = "-----BEGIN RSA PRIVATE KEY-----\n{}\n-----END RSA PRIVATE KEY-----"
    redacted = scanner.redact(
        make_documents(spark, [(1, pem_template.format(body))])
    ).first()
    assert redacted.text == pem_template.format("[SECRET]")


@pytest.mark.parametrize("trained", [True, False])
def test_scanner_save_load_round_trip(spark, scanner, tmp_path, trained):
    saved = scanner if trained else SecretScanner(scanner.features, None)
    saved.save(spark, str(tmp_path))
    texts = [
        template.format(value) for template, value in SECRETS.items()
    ] + NON_SECRETS
    docs = make_documents(spark, enumerate(texts))
    loaded = SecretScanner.load(spark, str(tmp_path))
    assert loaded.scan(docs).collect() == saved.scan(docs).collect()
