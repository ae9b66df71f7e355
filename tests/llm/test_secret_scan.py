"""Tests for secret detection and masking. All credentials are synthetic test data and are not valid anywhere."""

import random
import re
import statistics
import string
import sysconfig
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    prose,
    read_table_rows,
    create_texts_df,
)
from trailmill.llm import jobs
from trailmill.llm.secret_candidates import CANDIDATE_PREFILTER, find_candidates
from trailmill.llm.secret_examples import FINDINGS_SCHEMA, generate_synthetic_findings
from trailmill.llm.secret_scan import extract_forest, scan_secrets, train_secret_forest
from trailmill.schemas import literal_table

HEX = "0123456789abcdef"
BASE62 = string.ascii_letters + string.digits


def made_up(length, alphabet=BASE62, seed=0):
    return "".join(random.Random(f"{length} {seed}").choices(alphabet, k=length))


def scan_texts(spark, texts, forest):
    result = index_by_id(
        scan_secrets(create_texts_df(spark, texts), forest, path="doc_id")
    )
    return [result[doc_id] for doc_id in sorted(result)]


def assert_masked(spark, forest, cases):
    """Assert that exactly the value substituted into each template is detected and masked."""
    rows = scan_texts(
        spark, [template.format(value) for template, value in cases.items()], forest
    )
    assert [row.redacted for row in rows] == [
        template.format("[SECRET]") for template in cases
    ]
    assert [
        row.text[span.start : span.end] for row in rows for span in row.secrets
    ] == list(cases.values())


def test_detects_and_masks_credentials(spark, forest):
    cases = {
        'é 😀 token = "{}" and on': made_up(40, HEX),
        "so password={}. Then": made_up(18, HEX),
        "only digits in password={} here": made_up(18, string.digits),
        "of {} to": "AKIA" + made_up(16, string.ascii_uppercase + "234567"),
        "all letters {}, too": "AKIA" + made_up(16, string.ascii_uppercase),
        "push with {}": "ghp_" + made_up(36),
        "Authorization: Bearer {}": made_up(48),
        '{{"clientSecret": "{}"}}': made_up(32),
        "mysql://root:{}@db.example.com/shop": made_up(14),
        "-----BEGIN RSA PRIVATE KEY-----\n{}\n-----END RSA PRIVATE KEY-----": f"{made_up(64)}\n{made_up(40)}==",
    }
    assert_masked(spark, forest, cases)


def test_masks_credentials_in_nested_values_and_alternative_syntaxes(spark, forest):
    cases = {
        "DATABASE_URL=postgres://app:{}@db.example.com/shop": made_up(12),
        "https://example.com/list?user=someone&page=2&access_token={}&lang=en": made_up(
            32
        ),
        '<a href="/list?sort=newest&amp;api_key={}">': made_up(30),
        "url: https://example.com/?k={}": "AKIA" + made_up(16, string.ascii_uppercase),
        'connection = "Server=warehouse;Password={};Pooling=true"': made_up(13),
        "Cookie: token={}; theme=dark": made_up(15),
        "S3_BACKUP_PASSWORD={}": made_up(11),
        'password = "{}"': f"{made_up(7)};{made_up(6)},x",
        "'password' => '{}'": made_up(12, seed=1),
        "<password>{}</password>": made_up(12, seed=2),
        "mysql --password {} shop": made_up(12, seed=3),
        "deploy --DB_PASSWORD {}": made_up(12, seed=4),
    }
    assert_masked(spark, forest, cases)


def test_masks_short_and_human_chosen_passwords(spark, forest):
    cases = {
        "the password is {}": "xK9#mQ2vLp",
        "pwd={}": "a8F3k",
        "PGPASSWORD={} psql": "s9Dk2hx7",
        "password={}": "Xk3;9fjQ2mZp81",
        'password = "{}"': "Summer2019!",
        "password = '{}'": "iloveyou123",
        "secret: {}": "dragonmonkey77",
        "postgres://app:{}@db/x": "Tiger2020",
        'passphrase = "{}"': "correct horse battery staple",
        "mysql://root:{}@db.example.com/shop": "p@ssW0rd9",
    }
    assert_masked(spark, forest, cases)


def test_masks_pins_and_passwords_in_commands_and_calls(spark, forest):
    cases = {
        "mysqldump -h db1 -u backup -p{} shop > shop.sql": "Harbour77!",
        "sshpass -p '{}' ssh deploy@host": "r4Tk9wQz",
        "docker login -u builder -p {} registry": "Winter2021",
        "curl -s -u admin:{} localhost": "Gr33nTea5",
        "CREATE USER app IDENTIFIED BY '{}';": "lantern482",
        "alter role app with password '{}';": "Zx81#kLm",
        'account.setPassword("{}");': "Falcon2018",
        "define('DB_PASSWORD', '{}');": "Kx7pQ2vR9m",
        "pin={}": "4829",
        "your passcode is {}": "730164",
    }
    assert_masked(spark, forest, cases)


def test_masks_passwords_in_configs_logins_and_prose(spark, forest):
    cases = {
        "machine api.example.com login deploy password {}": "Tr0ub4dor3",
        "requirepass {}": "R3disPw2021x",
        '#define WIFI_PASSWORD "{}"': "HomeNet2019",
        '<property name="password" value="{}"/>': "Orchard2016",
        'String pw = "{}";': "Blue42sky!",
        'server.login("me@example.com", "{}")': "Sunny2020!",
        "get(url, auth=('admin', '{}'))": "Qw3rty99x",
        "my password for the router is {}": "Zebra1988!",
        "password: `{}`": "Olive2291",
        "https://hooks.slack.com/services/{}": f"T0{made_up(7, string.ascii_uppercase)}/B0EXAMPLE/{made_up(24)}",
    }
    assert_masked(spark, forest, cases)


def test_masks_dictionary_words_only_as_password_literals(spark, forest):
    literals = {
        'password = "{}"': "swordfish",
        "db_password: '{}'": "butterfly",
        "ROOT_PASSWORD: {}": "sunflower",
    }
    assert_masked(spark, forest, literals)
    non_secrets = [
        "password = swordfish",
        "the secret is patience",
        'password: "Invalid"',
        "key = 'butterfly'",
    ]
    assert [
        row.redacted for row in scan_texts(spark, non_secrets, forest)
    ] == non_secrets


def test_ignores_standards_constants_and_paths_after_secret_keyword(spark, forest):
    lines = [
        "pin = board.D18",
        "the key is F5",
        "key: AES256",
        "ssh_key = ~/.ssh/id_ed25519",
        "token = 0x7fffffff",
    ]
    lines += ["secretName: tls-cert-2024", "password must contain 8 characters"]
    assert [row.redacted for row in scan_texts(spark, lines, forest)] == lines


def test_ignores_non_secret_options_and_pins(spark, forest):
    lines = [
        "mkdir -p build2/cache",
        "docker run -p 8080:80 web",
        "mysql -u root -p inventory",
        "mysql -u root -p$DB_PASSWORD",
        "mysql --version; ssh -p 2222 host",
        "LED_PIN = 13",
        "spin=1024",
        "max_token=4096",
        "columns = ['key', 'value']",
    ]
    assert [row.redacted for row in scan_texts(spark, lines, forest)] == lines


def test_prefilter_has_no_false_negatives():
    parts = [
        "pin",
        "PASSWORD",
        "mysql",
        "identified by",
        " ",
        " is ",
        " -p",
        "(",
        "'",
        '"',
        ", '",
        "a1'",
        'a1"',
        "=",
    ]
    parts += ["\t", "login(a", "Auth(a", " for it"]
    texts = ["".join(combination) for combination in product(parts, repeat=4)]
    assert [
        text
        for text in texts
        if any(find_candidates(text)) and not re.search(CANDIDATE_PREFILTER, text)
    ] == []


def test_false_positive_rate_is_low_on_unseen_stdlib_code(spark, forest):
    modules = [
        path.read_text("utf-8")
        for path in sorted(Path(sysconfig.get_path("stdlib")).glob("*.py"))
    ]
    rows = scan_texts(spark, modules, forest)
    false_positives = [
        row.text[max(span.start - 20, 0) : span.end]
        for row in rows
        for span in row.secrets
    ]
    assert (
        sum(row.n_candidates for row in rows) > 5_000 and len(false_positives) <= 10
    ), false_positives


def test_extracted_forest_matches_spark_model_probabilities(spark):
    features = np.random.default_rng(0).integers(0, 9, (400, 5)).astype(float)
    rows = [
        (vector.tolist(), float((vector[0] + vector[1] * vector[2]) % 7 > 3))
        for vector in features
    ]
    train_df = literal_table(spark, rows, "own array<double>, label double").withColumn(
        "features", array_to_vector("own")
    )
    model = RandomForestClassifier(numTrees=5, maxDepth=4, seed=1).fit(train_df)
    expected = [row.probability[1] for row in model.transform(train_df).collect()]
    assert extract_forest(spark, model, frozenset()).probabilities(
        features
    ) == pytest.approx(expected)


def test_masks_aws_access_keys_without_digits(spark, forest):
    keys = ["AKIA" + made_up(16, string.ascii_uppercase, seed) for seed in range(100)]
    assert {row.redacted for row in scan_texts(spark, keys, forest)} == {"[SECRET]"}


def test_fully_masks_tokens_in_prose_regardless_of_digit_and_slash_positions(
    spark, forest
):
    # All values are fake test credentials.
    cases = {
        "the token is {}": made_up(20, string.ascii_letters),
        "Your API key is now {}. Keep it safe": made_up(40, string.ascii_letters),
        "the secret is {} for now": f"{made_up(6, string.ascii_letters)}/{made_up(33)}",
        "my key is {}": f"{made_up(30, string.ascii_letters)}/7{made_up(8)}",
        "with password {} we log in": f"/{made_up(39)}",
        "use token {}": f"+{made_up(41)}==",
        "see https://example.com/v2/keys/{}": "AKIA"
        + made_up(16, string.ascii_uppercase),
        "secret DATABASE_PASSWORD= {}": made_up(14),
    }
    assert_masked(spark, forest, cases)


def test_ignores_long_words_identifiers_and_paths_near_secret_keyword(spark, forest):
    lines = [
        "the key is internationalization",
        "the token comes from AbstractSessionFactoryBuilder",
        "a password is case-insensitively compared",
        "the key is in /usr/local/share/certificates",
        "for a token see https://example.com/docs/v2/getting-started",
    ]
    assert [
        (row.n_candidates, row.redacted) for row in scan_texts(spark, lines, forest)
    ] == [(1, line) for line in lines]


def test_masks_every_line_of_private_key_body(spark, forest):
    body = [made_up(64, seed=1), made_up(64, seed=2), made_up(10) + "=="]
    begin = "-----BEGIN PRIVATE KEY-----"
    end = "-----END PRIVATE KEY-----"
    headers = f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{made_up(32, HEX)}"
    cases = {
        f'"private_key": "{begin}\\n{{}}\\n{end}\\n"': "\\n".join(body),
        f"{begin}\n{headers}\n\n{{}}\n{end}": "\n".join(body),
        "-----BEGIN PGP PRIVATE KEY BLOCK-----\n\n{}\n-----END PGP": "\n".join(
            [*body, "=" + made_up(4)]
        ),
        f"{begin}\n{{}}\nand the prose after a key that was cut off": "\n".join(
            body[:2]
        ),
    }
    assert_masked(spark, forest, cases)


def test_forest_rejects_false_positive_candidates(spark, forest):
    lines = [
        f"see commit {made_up(40, HEX)}",
        f"sha256: {made_up(64, HEX)}",
        "request 3f2b8c1e-9a4d-4e7b-8c21-5d6f7a8b9c0d failed",
        'api_key = "YOUR_API_KEY_HERE"',
        "password=changeme",
        "token: xxxxxxxxxxxxxxxxxxxx",
        "secret = ${DATABASE_PASSWORD}",
        "password = settings.database_password",
        "order 4000123412341234 was sent",
        "Note: wonderful",
    ]
    assert [
        (row.n_candidates, row.redacted) for row in scan_texts(spark, lines, forest)
    ] == [(1, line) for line in lines]


def test_high_recall_and_low_false_positive_rate_on_held_out_findings(spark, forest):
    rows = scan_secrets(
        generate_synthetic_findings(spark, count=1_500, seed=1), forest, path="path"
    ).collect()
    assert statistics.mean(bool(row.secrets) for row in rows if row.is_secret) >= 0.97
    assert (
        statistics.mean(
            bool(row.secrets) for row in rows if not row.is_secret and row.n_candidates
        )
        <= 0.03
    )


def test_custom_forest_learns_to_suppress_false_positives_by_path(spark):
    values = [made_up(30, seed=seed) for seed in range(200)]
    rows = [
        (path, f"key={value}", value, path is None)
        for value in values
        for path in (None, "tests/fixtures/a.py")
    ]
    invalid_rows = [
        ("x", None, "v", True),
        ("x", "key=abcdefgh", None, True),
        ("x", "no candidate", "no", None),
    ]
    custom_forest = train_secret_forest(
        literal_table(spark, rows * 2 + invalid_rows, FINDINGS_SCHEMA), trees=15
    )
    docs = [
        (path, f"key={made_up(30, seed=-1)}") for path in ("app/main.py", "tests/b.py")
    ]
    result = scan_secrets(
        literal_table(spark, docs, "path string, text string"),
        custom_forest,
        path="path",
    ).collect()
    assert {row.path: len(row.secrets) for row in result} == {
        "app/main.py": 1,
        "tests/b.py": 0,
    }


@pytest.mark.parametrize("rows", [[], [("a", "key=abcdefgh", "abcdefgh", True)]])
def test_training_requires_both_classes(spark, rows):
    with pytest.raises(ValueError, match="both kinds"):
        train_secret_forest(literal_table(spark, rows, FINDINGS_SCHEMA))


def test_preserves_edge_case_texts_and_fully_scans_long_texts(spark, forest):
    non_secrets = [
        *EDGE_CASE_TEXTS,
        "1 " + "a" * 500_000,
        "1 " + "a/" * 200_000,
        "=" * 500_000,
        "://a" * 100_000,
    ]
    non_secrets += [
        ">" * 500_000,
        "-" * 500_000,
        "a=" * 200_000,
        "=a" + "." * 500_000,
        "PRIVATE KEY-----\na: " * 20_000,
    ]
    non_secrets += [
        "mysql -" * 50_000,
        "curl -u " * 50_000,
        "password for " * 30_000,
        "login(" * 50_000,
    ]
    assert [
        row.redacted for row in scan_texts(spark, non_secrets, forest)
    ] == non_secrets
    long_text = prose(0, 500_000) + " password={} {}"
    (row,) = scan_texts(
        spark, [long_text.format(made_up(20), "ghp_" + made_up(36))], forest
    )
    assert row.redacted == long_text.format("[SECRET]", "[SECRET]")


def test_masks_exactly_the_secrets_in_sample_data(spark, sample_dir):
    secret_pattern = re.compile(
        r'(?<=token = ")[0-9a-f]{40}|(?<=password=)[0-9a-f]+|AKIA[0-9A-Z]{16}',
        re.IGNORECASE,
    )
    expected = {
        doc["doc_id"]: secret_pattern.subn("[SECRET]", doc["text"])
        for doc in read_table_rows(sample_dir, "documents")
    }
    result = index_by_id(jobs.secret_findings(spark, sample_dir))
    assert {
        doc_id: (row.text, row.n_secrets) for doc_id, row in result.items()
    } == expected
    assert any(row.n_secrets for row in result.values())
