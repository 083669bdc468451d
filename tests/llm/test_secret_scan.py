"""Tests for secret scanning. All credentials are synthetic and come from a seeded generator."""

import re
import string
from random import Random

import pytest

from ledgersift.llm.queries import read_table, redacted_secrets
from ledgersift.llm.secret_candidates import FEATURES, Candidate, FeatureContext
from ledgersift.llm.secret_scan import (
    LABELLED_FINDINGS_SCHEMA,
    REDACTION,
    ScanSettings,
    fit_secret_scanner,
)
from ledgersift.llm.secret_starter import generate_synthetic_findings
from ledgersift.sources.tabular import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_prose, words
from tests.samples import collect_by_key


def random_string(
    seed: int, length: int, alphabet: str = string.ascii_letters + string.digits
) -> str:
    return "".join(Random(seed).choices(alphabet, k=length))


@pytest.fixture(scope="module")
def scanner(spark):
    return fit_secret_scanner(
        documents(spark, [make_prose(seed % 10, 500) for seed in range(20)])
    )


def test_redacts_secrets_and_preserves_non_secrets(spark, scanner):
    digest = random_string(1, 40, "0123456789abcdef")
    pem_label = "RSA PRIVATE KEY"
    secrets = {
        '😀 api_key = "{}" follows': digest,
        make_prose(1, 50_000) + " {} end": "ghp_" + random_string(2, 36),
        "DB_PASSWORD={}": random_string(3, 14),
        "see postgres://admin:{}@db.invalid/shop": random_string(4, 12),
        "key:\n{}\ndone": f"-----BEGIN {pem_label}-----\n{random_string(5, 64)}\n{random_string(6, 64)}\n-----END {pem_label}-----",
    }
    non_secrets = [
        f"commit {digest}",
        'api_key = "your_api_key"',
        f"token: {'x' * 32}",
        "card 4000123412341234",
    ]
    texts = [
        *(template.format(value) for template, value in secrets.items()),
        *non_secrets,
        *EDGE_CASE_TEXTS,
    ]
    rows = sorted(scanner.scan(documents(spark, texts)).collect())
    assert [row.text for row in rows] == [
        *(template.format(REDACTION) for template in secrets),
        *non_secrets,
        *EDGE_CASE_TEXTS,
    ]
    detected = [
        text[finding.start_char : finding.end_char]
        for text, row in zip(texts, rows)
        for finding in row.findings
    ]
    assert detected == list(secrets.values())
    assert all(row.n_candidates for row in rows[: len(secrets) + len(non_secrets)])


def test_forest_accuracy_on_held_out_findings(scanner):
    held_out = generate_synthetic_findings(words(1, 500), 2_000, seed=7)
    probabilities = scanner.forest.probabilities(
        [scanner.knowledge.features(Candidate(*row[:4])) for row in held_out]
    )
    assert ((probabilities >= 0.5) == [row[4] for row in held_out]).mean() > 0.97


def test_forest_learns_safe_paths_from_labelled_findings(spark):
    is_secret_by_path = {"deploy/live.env": True, "spec/mocks.env": False}
    labelled_rows = [
        (random_string(n, 32), "key=", None, path, is_secret_by_path[path])
        for n in range(60)
        for path in is_secret_by_path
    ]
    findings_df = create_local_df(
        spark,
        [*labelled_rows, (None, "", "", "", True), ("x", "", "", "", None)],
        LABELLED_FINDINGS_SCHEMA,
    )
    docs_df = create_local_df(
        spark,
        [(path, f"key={random_string(-1, 32)}") for path in is_secret_by_path],
        "file string, text string",
    )
    scanned = collect_by_key(
        fit_secret_scanner(docs_df, findings_df, ScanSettings(trees=15)).scan(
            docs_df, path="file"
        )
    )
    assert {
        path: bool(row.findings) for path, row in scanned.items()
    } == is_secret_by_path
    with pytest.raises(ValueError, match="both"):
        fit_secret_scanner(docs_df, findings_df.filter("is_secret"))


def test_computes_candidate_features():
    context = FeatureContext(
        frozenset({"open", "sesame"}), {"before pass": 2.0, "path test": -1.0}
    )
    feature_values = context.features(
        Candidate("Opensesame12", "db_pass = ", "", "test/a")
    )
    features = dict(zip(FEATURES, feature_values, strict=True))
    assert features["dictionary_coverage"] == 10 / 12
    assert (
        features["length"],
        features["class_changes"],
        features["neighbouring_codes"],
    ) == (12, 2 / 12, 1 / 12)
    assert (features["previous_word"], features["path"]) == (2, -1)


def test_redacts_exactly_the_tokens_in_sample_documents(spark, data_root):
    token_pattern = re.compile(r'(?<=token = ")\w+', re.IGNORECASE)
    docs = read_table(spark, data_root / "sf0.01", "documents").collect()
    redacted = (
        redacted_secrets(spark, data_root / "sf0.01").select("doc_id", "text").collect()
    )
    assert dict(redacted) == {
        row.doc_id: token_pattern.sub(REDACTION, row.text) for row in docs
    }
