"""Tests for secret scanning. All keys and passwords are fake, and most are randomly generated."""

import base64
import hashlib
import random
import re
import string
import textwrap
import time
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from routeledger.llm.jobs import secret_report
from routeledger.llm.secret_scan import (
    Sensitivity,
    learn_identifiers,
    redact_secrets,
    scan_secrets,
    make_secret_finder,
)
from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_documents,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

BASE62 = string.ascii_letters + string.digits
CODE_TEMPLATE = """def connect(host):
    client = Client(host, timeout=30)
    client.auth = "{}"
    return client
"""
SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
TEXT_FRAGMENTS = [
    "Token",
    "api_key",
    "ſecret",
    "=",
    ": '",
    " ",
    "AKIA",
    "0" * 12,
    "ab",
    "é",
]

find = make_secret_finder()


def make_fake_key(seed, length=32, alphabet=BASE62):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def reference_spans(text):
    spans = [
        ("assign", *m.span())
        for m in re.finditer(SECRET_ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def find_novel_strings(text, finder=find):
    return [
        text[span.start : span.end] for span in finder(text) if span.kind == "novel"
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS)))
def test_pattern_spans_match_reference_regexes(fragments):
    text = "".join(fragments)
    assert [span[:3] for span in find(text) if span.kind != "novel"] == reference_spans(
        text
    )


@pytest.mark.parametrize("alphabet", [BASE62, BASE62 + "+/", "0123456789ABCDEF"])
@pytest.mark.parametrize("length", [20, 40, 200])
def test_detects_random_strings_in_sensitive_context(alphabet, length):
    keys = [make_fake_key(seed, length, alphabet) for seed in range(40)]
    assert [find_novel_strings(CODE_TEMPLATE.format(key)) for key in keys] == [
        [key] for key in keys
    ]


@pytest.mark.parametrize(
    "harmless",
    [
        "DefaultCredentialProviderFactory",
        "YOUR_ACCESS_TOKEN_HERE_123",
        "Ab1" * 12,
        "plain_lower_case_name",
    ],
)
def test_ignores_identifiers_and_placeholders(harmless):
    assert find_novel_strings(CODE_TEMPLATE.format(harmless)) == []


@pytest.mark.parametrize(
    "place, is_reported",
    [
        ("passphrase = '{}'", True),
        ("settings['db_pwd'] = '{}'", True),
        ("the password is {}", True),
        ("if key is None: raise {}()", False),
        ("def sign(token) -> '{}':", False),
    ],
)
def test_detects_passphrases_only_when_assigned_to_sensitive_name(place, is_reported):
    passphrase = "QuokkaWranglerZephyrVortex"
    key = make_fake_key(5)
    assert find_novel_strings(place.format(passphrase)) == [passphrase] * is_reported
    assert find_novel_strings(place.format(key)) == [key]


def test_detection_requires_context_and_reports_repeated_keys():
    key = make_fake_key(1, 64)
    second_key = make_fake_key(2, 64)
    assert find_novel_strings(f"the video is called {key}") == []
    assert find_novel_strings(f"Bearer {key} and again Bearer {key}") == [key, key]
    assert find_novel_strings(f"BEGIN MADE-UP KEY\n{key}\n{second_key}\nEND") == [
        f"{key}\n{second_key}"
    ]


@pytest.mark.parametrize(
    "place",
    [
        "Authorization: Bearer {}",
        "auth_key = {}",
        "SECRETKEY={}",
        "accesskey={}",
        "privatekey: {}",
        "export DB_PASS={}",
        "api_keys = ['{}']",
        "tokens:\n  - {}",
        "postgres://admin:{}@host/db",
        "login --password {}",
        "<password>{}</password>",
        "signing_key: str =" + " " * 45 + "'{}'",
        "Authorization: Basic {}",
        "- name: API_KEY\n  value: {}",
        '<add key="ApiKey" value="{}"/>',
        "curl -u admin:{} https://host.example",
        "mysql -u root -p{} shop",
        "CREATE USER app IDENTIFIED BY '{}';",
        "run --vaulttoken {}",
    ],
)
def test_detects_keys_across_alphabets_lengths_and_formats(place):
    alphabets = [string.ascii_lowercase, string.ascii_uppercase, string.digits, BASE62]
    for alphabet, length in product(alphabets, [12, 20, 40]):
        keys = [make_fake_key(seed, length, alphabet) for seed in range(100)]
        texts = [
            CODE_TEMPLATE * (seed % 2) + place.format(key)
            for seed, key in enumerate(keys)
        ]
        detected = [
            any(k in t[s.start : s.end] for s in find(t)) for k, t in zip(keys, texts)
        ]
        assert sum(detected) >= 95


@pytest.mark.parametrize(
    "place",
    [
        "DB_PASS={}",
        "PGPASSWORD={} psql",
        "postgres://admin:{}@host/db",
        "a=1;Pwd={};b=2",
    ],
)
def test_detects_entire_password_with_special_characters(place):
    keys = [make_fake_key(seed, 22, BASE62 + "!?@#$%^&*") + "*x" for seed in range(100)]
    assert sum(find_novel_strings(place.format(key)) == [key] for key in keys) >= 95


@pytest.mark.parametrize(
    "place",
    [
        "https://{}@host.example/code.git",
        "https://host.example/file?sig={}&page=2",
        "Cookie: sessionid={}; theme=dark",
        "mailerkey = '{}'",
    ],
)
def test_detects_keys_but_not_words_in_low_risk_context(place):
    keys = [make_fake_key(seed) for seed in range(100)]
    assert sum(find_novel_strings(place.format(key)) == [key] for key in keys) >= 95
    assert find_novel_strings(place.format("QuokkaWranglerZephyrVortex")) == []


@pytest.mark.parametrize("line_break", ["\n", "\r\n", "\n    ", "\\n"])
def test_detects_entire_pem_body_as_one_span(line_break):
    for seed in range(200):
        rng = random.Random(seed)
        content = b"fixed fields" * 3 + rng.randbytes(rng.randint(48, 2400))
        body = line_break.join(textwrap.wrap(base64.b64encode(content).decode(), 64))
        delimiters = (
            f"-----{marker} MADE-UP PRIVATE KEY-----" for marker in ("BEGIN", "END")
        )
        assert find_novel_strings(
            CODE_TEMPLATE + f"{line_break}{body}{line_break}".join(delimiters)
        ) == [body]


def test_detects_keys_in_list_and_far_from_keyword():
    keys = [make_fake_key(seed, 16, string.ascii_lowercase) for seed in range(3)]
    assert (
        find_novel_strings("api_keys = [\n  '" + "',\n  '".join(keys) + "',\n]") == keys
    )
    distant_key = make_fake_key(1)
    assert find_novel_strings(
        f"The key, {'as we said, ' * 50}is now {distant_key}."
    ) == [distant_key]


@pytest.mark.parametrize(
    "harmless",
    [
        f"the monkey and the author saw {make_fake_key(1)}",
        f"sort by key\nthe video is called {make_fake_key(1)}",
        "key = check_array_indexer(obj)  # a key prerequisite since 202504010000",
        "https://host.example:8080/people/somebody@example",
        "-----BEGIN PRIVATE KEY-----\n"
        + ("X" * 64 + "\n") * 9
        + "-----END PRIVATE KEY-----",
    ],
    ids=lambda text: text[:20],
)
def test_ignores_harmless_text_near_sensitive_keywords(harmless):
    assert find_novel_strings(harmless) == []


def test_minimum_secret_length_is_configurable():
    text = f"pwd: {make_fake_key(1, 9)}"
    assert find_novel_strings(text) == []
    assert find_novel_strings(
        text, make_secret_finder((), Sensitivity(least_length=8))
    ) == [text[5:]]


@pytest.mark.parametrize(
    "piece",
    [
        "key ",
        "key=",
        "key_",
        "://a:",
        "key: aaaaaaaaaaaa, ",
        "-----BEGIN KEY-----",
        " ",
        "'",
    ]
    + ["sig=", "key=a&", "mysql", " -u a:", "://a:@", "key ,"],
)
def test_scans_pathological_input_within_time_limit(piece):
    start_time = time.process_time()
    find(f"token {make_fake_key(1)}" + piece * (200_000 // len(piece)))
    assert time.process_time() - start_time < 10


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*TEXT_FRAGMENTS, "\n", "\\n", "-" * 12, "x://u:", "@", make_fake_key(1)]
        )
    )
)
def test_novel_spans_never_overlap(fragments):
    offsets = [
        offset
        for span in find("".join(fragments))
        if span.kind == "novel"
        for offset in span[1:3]
    ]
    assert offsets == sorted(offsets)


def test_learned_identifiers_are_ignored_but_keys_are_still_detected(spark):
    key = make_fake_key(3)
    corpus_text = f"quokka wrangler zephyr vortex auth: {key}"
    trained_finder = make_secret_finder(
        learn_identifiers(documents(spark, [(i, corpus_text) for i in range(3)]))
    )
    identifier_text = "auth: QuokkaWranglerZephyrVortex"
    assert find_novel_strings(identifier_text) and not find_novel_strings(
        identifier_text, trained_finder
    )
    assert find_novel_strings(corpus_text, trained_finder) == [key]


def test_redaction_removes_secrets_and_preserves_other_content(spark):
    raw_text = (
        f"é token = \"{'ab' * 15}\", AKIA{'X' * 16} and Bearer {make_fake_key(4)}."
    )
    expected_text = 'é token = "[REDACTED]", [REDACTED] and Bearer [REDACTED].'
    docs = with_conflicting_columns(
        documents(spark, [*make_edge_case_documents(), (7, raw_text)])
    )
    redacted = redact_secrets(docs.selectExpr("*", "0L AS n_chars"))
    assert redacted.columns == [*docs.columns, "n_chars"]
    assert collect_sorted_rows(redacted, "doc_id", "text", "n_chars") == sort_rows(
        (i, text, None if text is None else len(text))
        for i, text in [*make_edge_case_documents(), (7, expected_text)]
    )
    rescanned = scan_secrets(redacted, learn_identifiers(docs))
    assert collect_sorted_rows(rescanned, "spans") == [([],)] * docs.count()


def test_empty_table_has_no_secrets(spark):
    docs = documents(spark, [])
    assert (
        learn_identifiers(docs)
        == scan_secrets(docs).collect()
        == redact_secrets(docs).collect()
    )


def test_sample_corpus_report_matches_reference(spark, sample_dir):
    def build_report_row(doc_id, text):
        spans = reference_spans(text)
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        return (
            doc_id,
            *counts,
            hashlib.sha256(formatted_spans.encode()).hexdigest(),
            formatted_spans,
        )

    expected = [
        build_report_row(*row)
        for row in read_stored_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert collect_sorted_rows(secret_report(spark, sample_dir)) == sorted(expected)
