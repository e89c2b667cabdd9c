"""All credentials in this module are fake, randomly generated test data."""

import random
import re
import string
from itertools import pairwise

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector

from outreach.functions.trees import sum_leaf_values, parse_trees
from outreach.llm import jobs
from outreach.llm.secret_examples import generate_synthetic_findings
from outreach.llm.secret_features import features
from outreach.llm.secret_scan import (
    SecretModel,
    extract_candidate_findings,
    redact_secrets,
    scan_secrets,
    train_secret_model,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, read_table_rows
from tests.support import data_dir, physical_plan

RNG = random.Random(0)
HEX = "0123456789abcdef"
MIXED = string.ascii_letters + string.digits


def make_random_string(alphabet, size):
    return "".join(RNG.choices(alphabet, k=size))


@pytest.fixture(scope="module")
def model(spark):
    return train_secret_model(generate_synthetic_findings(spark))


def test_model_is_accurate_on_held_out_findings(spark, model):
    held_out_df = generate_synthetic_findings(spark, per_kind=40, seed=1000)
    score = model.score("finding", "path")
    df = held_out_df.selectExpr(
        "struct(value, before, after) AS finding", "path", "is_secret"
    )
    assert df.selectExpr(f"avg(int(({score} >= 0.5) = is_secret))").first()[0] > 0.97


def test_sql_forest_matches_mllib_tree_predictions(spark):
    df = spark.range(300).selectExpr("array(rand(1), rand(2) * 1e-5, rand(3)) AS x")
    df = df.selectExpr("x", "double(x[0] + x[1] * 1e5 > x[2] + 0.5) AS label")
    df = df.withColumn("features", array_to_vector(df.x))
    forest = RandomForestClassifier(numTrees=5, maxDepth=4, seed=1).fit(df)
    votes_expr = sum_leaf_values(parse_trees(forest.toDebugString), "x", "array(0D)")
    trees = forest.trees
    for vector, actual in df.selectExpr("features", votes_expr).take(40):
        assert actual == [sum(tree.predict(vector) for tree in trees)]


def test_redacts_secrets_and_preserves_benign_candidates(spark, model):
    key = f"-----BEGIN RSA PRIVATE KEY-----\n{make_random_string(MIXED, 300)}\n-----END RSA PRIVATE KEY-----"
    secrets = [
        ('é😀 token = "{}" rest', make_random_string(HEX, 40)),
        ("db password={} and", make_random_string(HEX, 18)),
        ('{{"api_key": "{}"}}', make_random_string(MIXED, 32)),
        ("use {} here", "AKIA" + make_random_string(string.ascii_uppercase, 16)),
        ("{}", "ghp_" + make_random_string(MIXED, 36)),
        ("postgres://app:{}@db.example.com/main", make_random_string(MIXED, 14)),
        ("Authorization: Bearer {}", make_random_string(MIXED, 44)),
        ("before\n{}\nafter", key),
        (prose(1, 50_000) + " secret: {}\n", make_random_string(MIXED, 24)),
    ]
    benign = [
        f"fixed in commit {make_random_string(HEX, 40)} today",
        f"sha256: {make_random_string(HEX, 64)}",
        "request 123e4567-e89b-12d3-a456-426614174000 failed",
        'api_key = "your_api_key_here"',
        "password: ${DB_PASSWORD}",
        "token=xxxxxxxxxxxxxxxxxxxxxxxx",
        "new DefaultHttpClientConnectionManager()",
        "see src/main/service/handler_v2_test",
        "a" * 200_000,
        *EDGE_CASE_TEXTS,
    ]
    texts = [template.format(value) for template, value in secrets] + benign
    scanned_df = scan_secrets(documents(spark, enumerate(texts)), model)
    rows = sorted(scanned_df.collect())
    assert [row.text for row in rows] == [
        t.format("[SECRET]") for t, _ in secrets
    ] + benign
    for row, text, (_, value) in zip(rows, texts, secrets):
        assert [text[f.start : f.end] for f in row.findings if f.is_secret] == [value]
    assert all(row.findings for row in rows[len(secrets) :][:8])
    assert not re.search("Python|Arrow|hashpartitioning", physical_plan(scanned_df))


def test_fully_redacts_handwritten_secrets_and_preserves_benign_settings(spark, model):
    secrets = [
        *(
            ('password = "{}"', v)
            for v in ("Xk9fj2Lq,88Zt7w", "Xk9fj2Lq 88Zt7wPq", "k9Zt7")
        ),
        *(
            ("pwd: '{}'  # rotate", v)
            for v in ("Xk9;fj2Lq88Zt7w", "a7\\'Bq2\"z9X", "Tr0ub4dor&3")
        ),
        *((t, "Xk9fj2Lq88Zt") for t in ("DB_PASS={}", "export PASSWORD_PROD={}\n")),
        *(
            (t, "Xk9fj2Lq88Zt")
            for t in ("mysql --password {} -v", "<password>{}</password>")
        ),
        *(
            (f"redis://{'u' * n}:{{}}@cache:6379/0", "Xk9fj2Lq88Zt")
            for n in (0, 64, 65, 900)
        ),
        ("amqp://bus:{}@broker/", "p@5sW0rd9"),
        ("Server=db;Pwd={};Timeout=30", "q7Lm,2xV9a"),
        ("https://api.host/v1?access_token={}&page=2", "9fK2mQ7xL0pZ"),
        ("os.environ['SIGNING_KEY'] = '{}'", "f7G2k9Qx1Lm4"),
        (f"secret_{'very_' * 20}long: {{}}", "Xk9fj2Lq88Zt"),
        ('{{"clientSecret":"{}","retries":3}}', "Zq8~v1Lk.P3x_Wm9"),
    ]
    benign = [
        f'<img src="data:image/png;base64,iVBORw0KGgo{make_random_string(MIXED + "+/", 500)}==">',
        "Author: Maria Silva\nKeywords: parsing, tokens",
        "max_tokens=4096, use_auth=True, sort_key=None",
        "def login(password: str, key=len):",
        'password = os.getenv("DB_PASSWORD")',
        "token = self.next_token()",
        "private_key_path: /etc/ssl/server2.pem",
        '"password": "Please enter your password"',
        "run --token-file creds.json",
        "The key: patience.",
    ]
    texts = [template.format(value) for template, value in secrets] + benign
    rows = sorted(scan_secrets(documents(spark, enumerate(texts)), model).collect())
    expected = [template.format("[SECRET]") for template, _ in secrets] + benign
    assert [
        row.text for row, text in zip(rows, expected, strict=True) if row.text != text
    ] == []


def test_assignment_candidates_match_reference_parser(spark):
    def parse_assigned_value(line):
        name, _, rest = line.partition("=")
        value = rest.lstrip(" ")
        if not any(word in name.lower() for word in ("pass", "key")):
            return ""
        if value.startswith('"') and '"' in value[1:]:
            return value.split('"')[1]
        return value.removeprefix('"').split(" ")[0].split('"')[0]

    names = ["pass", "KEY", "user", "a.Key-2", "x" * 70 + "Password", "colour"]
    lines = [
        RNG.choice(names) + " " * (n % 3) + "=" + make_random_string('aZ7é!" ', n % 10)
        for n in range(900)
    ]
    text = "\n".join(lines)
    findings = (
        extract_candidate_findings(documents(spark, [(1, text)]))
        .orderBy("start")
        .collect()
    )
    values = [f.value for f in findings if not f.value.startswith("xxx")]
    assert values == list(filter(None, map(parse_assigned_value, lines)))
    assert all(text[f.start : f.end + 40] == f.value + f.after for f in findings)


def test_features_match_reference_bigram_counts(spark):
    def reference_features(value):
        predicates = [
            lambda a, b: a.islower() and b.isupper() or a.isupper() and b.islower(),
            lambda a, b: a.isalpha() and b.isdigit() or a.isdigit() and b.isalpha(),
            lambda a, b: a.isalnum() and not b.isalnum(),
            lambda a, b: a.isdigit() and b.isdigit(),
            lambda a, b: a.lower() in "aeiou"
            and b.isalpha()
            and b.lower() not in "aeiou",
            lambda a, b: (a + b).isalpha() and not set((a + b).lower()) & set("aeiou"),
            lambda a, b: a == b,
        ]
        ratios = [
            sum(pred(*pair) for pair in pairwise(value)) / len(value)
            for pred in predicates
        ]
        return [
            len(value),
            len(set(value)),
            *ratios,
            3 * value.lower().count("key") / len(value),
        ]

    values = [make_random_string([*"aeEtT07_ ", "Key"], 1 + n % 12) for n in range(200)]
    features_expr = features("finding", "'tests/.env'", ["key"])
    finding_expr = "struct(text AS value, 'dummy  apiKeyFile = ' AS before, '' AS after) AS finding"
    df = documents(spark, enumerate(values)).selectExpr(finding_expr)
    for value, actual in df.selectExpr("finding.value", features_expr).collect():
        assert actual == pytest.approx(
            [*reference_features(value), 0, 0, 0, 1, 1, 0, 1, 1, 0, 1, 0, 1]
        )


def test_score_threshold_is_inclusive(spark):
    tied_model = SecretModel([[1.0], [0.0]], ["key"])
    docs = documents(spark, [(1, "key=" * 50_000)])
    assert redact_secrets(docs, tied_model).first().text == "key=[SECRET]"
    assert (
        redact_secrets(docs, tied_model, threshold=0.51).first().text == "key=" * 50_000
    )


def test_whitespace_padding_does_not_affect_classification(spark, model):
    templates = [
        'password{0}= "{1}"',
        "password:{0}{1}",
        '"api_key"{0}:{0}"{1}",',
        "theMainDatabasePassword={0}{1}",
    ]
    paddings = [" ", " " * 4, "\t" * 5, " " * 60, " " * 100_000]
    cases = [(template, padding) for template in templates for padding in paddings]
    benign = [template.format(padding, "${DB_PASSWORD}") for template, padding in cases]
    benign += [
        f"sha256:{' ' * 12}{make_random_string(HEX, 64)}",
        "password" + " " * 300_000 + "reset",
    ]
    # Fake password, used only for testing.
    texts = [
        template.format(padding, "Xk9fj2Lq88") for template, padding in cases
    ] + benign
    rows = sorted(scan_secrets(documents(spark, enumerate(texts)), model).collect())
    expected = [
        template.format(padding, "[SECRET]") for template, padding in cases
    ] + benign
    assert [
        row.doc_id for row, text in zip(rows, expected, strict=True) if row.text != text
    ] == []


def test_redaction_preserves_rows_and_columns(spark, model):
    text = "".join(f"é password={make_random_string(MIXED, 20)}\n" for _ in range(300))
    docs = documents(spark, [(None, text), (None, text)]).selectExpr(
        "*", "string(NULL) AS source"
    )
    redacted_df = redact_secrets(docs, model)
    assert redacted_df.columns == docs.columns
    assert [row.text for row in redacted_df.collect()] == [
        "é password=[SECRET]\n" * 300
    ] * 2
    assert redact_secrets(documents(spark, []), model).count() == 0


def test_model_learns_to_ignore_test_paths_from_custom_labels(spark):
    rows = [(doc_id, f"token={make_random_string(HEX, 32)}") for doc_id in range(80)]
    docs = documents(spark, rows).selectExpr(
        "*", "if(doc_id % 2 = 0, 'tests/a.py', 'a.py') AS source"
    )
    findings_df = extract_candidate_findings(docs.filter("doc_id < 60")).selectExpr(
        "*", "doc_id % 2 = 1 AS is_secret"
    )
    scanned_df = scan_secrets(
        docs.filter("doc_id >= 60"), train_secret_model(findings_df)
    )
    assert all(
        row.findings[0].is_secret == (row.doc_id % 2 == 1)
        for row in scanned_df.collect()
    )
    with pytest.raises(ValueError, match="both"):
        train_secret_model(findings_df.filter("is_secret"))


def test_job_modifies_only_documents_with_credentials(spark):
    texts = {row["doc_id"]: row["text"] for row in read_table_rows("documents")}
    credential_pattern = re.compile(
        r'(?i:token = "|password=)[0-9a-fA-F]{12}|AKIA\w{16}'
    )
    redacted_texts = dict(
        jobs.document_secrets(spark, data_dir("sf0.01"))
        .select("doc_id", "text")
        .collect()
    )
    changed_ids = {
        doc_id for doc_id, text in texts.items() if redacted_texts[doc_id] != text
    }
    assert changed_ids and changed_ids == {
        doc_id for doc_id, text in texts.items() if credential_pattern.search(text)
    }
    assert not any(map(credential_pattern.search, redacted_texts.values()))
