"""All credentials in these tests are synthetic, derived from hashes of small integers."""

import base64
import hashlib
import re

import pytest
import regex
from pyspark.ml.linalg import Vectors

from clickloom.llm.secret_examples import (
    SYNTHETIC_FINDING_COUNT,
    generate_synthetic_findings,
)
from clickloom.llm.secret_patterns import CANDIDATE_PATTERN, VALUE_PREFIX_PATTERN
from clickloom.llm.secret_scan import (
    DENSITY_PATTERNS,
    MASK,
    INDICATOR_PATTERNS,
    redact_secrets,
    scan_secrets,
    train_secret_model,
)
from tests.llm.reviewed_lines import NON_SECRET_LINES, SECRET_LINES
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    get_executed_plan,
    prose,
)
from tests.support import index_by_key, frame, to_sorted_rows


def make_hex_digest(seed: int) -> str:
    return hashlib.sha1(bytes([seed])).hexdigest()


def random_letters(seed: int) -> str:
    return re.sub(
        r"\W", "", base64.b64encode(hashlib.sha512(bytes([seed])).digest()).decode()
    )


def scan_by_brute_force(text: str, path: str, model) -> list[tuple]:
    """Return each candidate's start, length and score, calling the fitted random forest directly."""
    findings = []
    dictionary_pattern = "|".join(sorted(model.dictionary, key=len, reverse=True))
    for match in regex.finditer(CANDIDATE_PATTERN, text, regex.ASCII):
        value = regex.sub(VALUE_PREFIX_PATTERN, "", match[0])
        start = match.end() - len(value)
        fields = {
            "value": value,
            "before": text[:start][-64:],
            "after": text[match.end() :],
            "path": path,
        }
        features = [
            len(value),
            1 - len(re.sub(dictionary_pattern, "", value.lower())) / len(value),
        ]
        features += [
            len(re.findall(pattern, value)) / len(value)
            for pattern in DENSITY_PATTERNS.values()
        ]
        features += [
            bool(regex.search(pattern, fields[field], regex.ASCII))
            for field, pattern in INDICATOR_PATTERNS.values()
        ]
        findings.append(
            (
                start + 1,
                len(value),
                pytest.approx(model.forest.predict(Vectors.dense(features))),
            )
        )
    return findings


@pytest.fixture(scope="module")
def model(spark):
    return train_secret_model(generate_synthetic_findings(spark))


def test_locates_credentials_and_ignores_non_secret_candidates(spark, model):
    key_body = "\n".join(map(random_letters, range(9)))
    key_block = (
        f"-----BEGIN RSA PRIVATE KEY-----\n{key_body}\n-----END RSA PRIVATE KEY-----"
    )
    secret_cases = [
        ('é 🙂 token = "{}" and on', make_hex_digest(1)),
        ('LOUD!! TOKEN = "{}"!! TEXT!!', make_hex_digest(2).upper()),
        ("export SERVICE_API_KEY={}\nnext", random_letters(3)[:32]),
        ("pasted {} by mistake", "AKIA" + random_letters(4).upper()[:16]),
        ("Authorization: Bearer {}", random_letters(8)[:48]),
        ("use {}.", "ghp_" + random_letters(5)[:36]),
        ("mysql://root:{}@db.example.com/shop", "Vikalu8351"),
        ("{}\n", key_block),
        (
            "{} was encrypted",
            key_block.replace(
                "\n", "\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n", 1
            ),
        ),
        ('"private_key": "{}\\n",', key_block.replace("\n", "\\n")),
        ("{}", key_block.replace("RSA PRIVATE KEY", "PGP PRIVATE KEY BLOCK")),
        ("{}\nand here the paste broke off", key_block.split("\n-----END")[0]),
        ('api_key   =   "{}"', random_letters(9)[:14]),
        ("'password' => '{}',", "Vikalu8351"),
        ("SECRET_KEY_BASE={}", make_hex_digest(10)),
        ("log in with {} today", "hf_" + random_letters(11)[:34]),
    ]
    non_secret_texts = [
        f"fixed in commit {make_hex_digest(6)}.",
        f'sha256 = "{make_hex_digest(7)}"',
        "card 4886270619807597 and Donaudampfschifffahrtsgesellschaft",
        'api_key = "your_api_key_here"',
        "class AbstractRequestHandlerFactory, see https://www.example.com/docs/getting-started/index",
        "Note: something ordinary follows",
        "sk-learn-compatible-estimators and npm_config_cache_folder",
        "Note: anything after -----BEGIN PRIVATE KEY----- should never be shared",
    ]
    texts = [
        template.format(value) for template, value in secret_cases
    ] + non_secret_texts
    scan_df = scan_secrets(documents(spark, enumerate(texts)), model)
    results = index_by_key(scan_df)

    for doc_id, (template, value) in enumerate(secret_cases):
        [secret] = results[doc_id].secrets
        assert texts[doc_id][secret.start - 1 :][: secret.length] == value
        assert results[doc_id].redacted == template.format(MASK)
    for doc_id, text in enumerate(non_secret_texts, start=len(secret_cases)):
        assert results[doc_id].n_candidates > 0 and (
            results[doc_id].secrets,
            results[doc_id].redacted,
        ) == ([], text)
    assert not re.search("Python|Arrow|UDF|Exchange", get_executed_plan(scan_df))


def test_fully_masks_hand_labelled_secrets_and_preserves_non_secret_lines(spark, model):
    texts = [line.format(value) for line, value in SECRET_LINES] + NON_SECRET_LINES
    redacted = [
        row[-1]
        for row in to_sorted_rows(
            scan_secrets(documents(spark, enumerate(texts)), model)
        )
    ]
    assert (
        redacted == [line.format(MASK) for line, _ in SECRET_LINES] + NON_SECRET_LINES
    )


def test_scan_matches_forest_predictions_on_brute_force_features(spark, model):
    texts = [line.format(value) for line, value in SECRET_LINES] + NON_SECRET_LINES
    paths = ["src/main.py", "tests/login.py", "deploy/.env"]
    rows = [
        (doc_id, text, paths[doc_id % 3])
        for doc_id, text in enumerate([*texts, "\n".join(texts)])
    ]
    scan_df = scan_secrets(
        frame(spark, "doc_id int, text string, file string", rows),
        model,
        "file",
        threshold=0,
    )
    assert [list(map(tuple, row[2])) for row in to_sorted_rows(scan_df)] == [
        scan_by_brute_force(*row[1:], model) for row in rows
    ]


def test_held_out_findings_have_high_recall_and_low_false_positive_rate(spark, model):
    held_out_df = generate_synthetic_findings(
        spark, SYNTHETIC_FINDING_COUNT + 1500
    ).offset(SYNTHETIC_FINDING_COUNT)
    docs_df = held_out_df.selectExpr(
        "int(is_secret) AS doc_id", "concat(before, value, ' ', after) AS text", "path"
    )
    predictions_df = scan_secrets(docs_df, model, path_column="path").selectExpr(
        "doc_id", "int(size(secrets) > 0) AS found"
    )
    detection_rates = dict(predictions_df.groupBy("doc_id").avg("found").collect())
    assert detection_rates[1] > 0.95 and detection_rates[0] < 0.02


def test_model_learns_path_features_from_custom_findings(spark):
    label_by_path = {"deploy/.env": True, "tests/sample.py": False}
    findings = [
        (make_hex_digest(seed), "key=", None, *path_and_label)
        for seed in range(60)
        for path_and_label in label_by_path.items()
    ]
    findings += [(None, "", "", "", True), ("unreviewed", "", "", None, None)]
    schema = "value string, before string, after string, path string, is_secret boolean"
    model = train_secret_model(frame(spark, schema, findings))
    rows = [
        (doc_id, f"key={make_hex_digest(99)}", path)
        for doc_id, path in enumerate(label_by_path)
    ]
    files_df = frame(spark, "doc_id int, text string, file string", rows)
    assert [
        len(row[2])
        for row in to_sorted_rows(scan_secrets(files_df, model, path_column="file"))
    ] == [1, 0]
    with pytest.raises(ValueError, match="no labelled findings"):
        train_secret_model(frame(spark, schema, []))


def test_positions_are_correct_in_long_text_with_many_candidates(spark, model):
    text = "".join(
        f'{prose(i, 30)} token = "{make_hex_digest(i % 200)}"\n' for i in range(700)
    )
    [row] = scan_secrets(documents(spark, [(1, text)]), model).collect()
    expected = [match.start() + 1 for match in re.finditer("[0-9a-f]{40}", text)]
    assert [secret.start for secret in row.secrets] == expected


def test_key_headers_without_a_key_take_linear_time(spark, model):
    header = "-----BEGIN PRIVATE KEY-----"
    rows = list(
        enumerate(
            [
                f"{header} a-b " * 20_000,
                header + " a-b" * 200_000,
                header + "\\n" * 200_000,
            ]
        )
    )
    assert (
        to_sorted_rows(
            scan_secrets(documents(spark, rows), model).select("doc_id", "redacted")
        )
        == rows
    )


def test_edge_case_rows_pass_through_with_all_columns_unchanged(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), *[(20, prose(0, 5000))] * 2]
    docs_df = documents(spark, rows)
    assert to_sorted_rows(
        redact_secrets(docs_df, model, path_column="path")
    ) == to_sorted_rows(docs_df)
    assert to_sorted_rows(
        scan_secrets(docs_df, model).select("doc_id", "redacted")
    ) == sort_rows(rows)
    assert scan_secrets(documents(spark, []), model).count() == 0
