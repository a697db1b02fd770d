"""Test secret scanning. All credentials here are synthetic, derived from a counter or a seeded generator."""

import hashlib
import random
from string import ascii_letters, ascii_lowercase, digits

import pytest

from ordermill.llm.secret_scan import (
    find_candidate_spans,
    dictionary_coverage,
    fit_secret_filter,
    scan_secrets,
    extract_shape_features,
)
from ordermill.model.tables import TableSpec
from tests.compare import assert_rows_equal, collect_records
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    create_df,
    with_conflicting_columns,
)

DICTIONARY = frozenset("your example secret insert value here change account".split())
FINDINGS = TableSpec(
    "findings",
    {
        **dict.fromkeys(("value", "before", "after", "path"), "string"),
        "is_secret": "boolean",
    },
)


def make_labeled_findings(seed):
    """Build secret and false-positive pairs that differ in one feature: context, path, coverage, transitions or length."""
    rng = random.Random(seed)
    digest = hashlib.sha1(b"%d" % seed).hexdigest()
    words = "".join(rng.choices(sorted(DICTIONARY), k=4))
    alphanumeric = "".join(rng.choices(ascii_letters + digits, k=30))
    pairs = [
        ((digest, 'token = "', "app/config"), (digest, "commit ", "app/config")),
        (
            (alphanumeric, "secret: ", "app/config"),
            (alphanumeric, "secret: ", "tests/fixtures"),
        ),
        (
            ("".join(rng.choices(ascii_lowercase, k=len(words))), "password=", None),
            (words, "password=", None),
        ),
        ((alphanumeric, "auth=", None), ("".join(sorted(alphanumeric)), "auth=", None)),
        ((digest, "key=", None), (digest[:7], "key=", None)),
    ]
    return [
        (
            value,
            f"{generate_text(seed, 5)} {prefix}",
            f" {generate_text(-seed, 5)}",
            path,
            is_secret,
        )
        for pair in pairs
        for is_secret, (value, prefix, path) in zip((True, False), pair)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [finding for seed in range(100) for finding in make_labeled_findings(seed)]
    edge_cases = [
        (None, None, None, None, True),
        ("unlabelled", "", "", "", None),
        ("", None, None, None, False),
        rows[0],
    ]
    return fit_secret_filter(
        create_df(spark, FINDINGS, rows + edge_cases), DICTIONARY, trees=15
    )


def test_each_feature_type_filters_false_positives_on_held_out_texts(spark, model):
    held_out = [
        finding for seed in range(100, 140) for finding in make_labeled_findings(seed)
    ]
    docs_df = create_documents_df(
        spark,
        (
            (n, before + value + after, None, path)
            for n, (value, before, after, path, _) in enumerate(held_out)
        ),
    )
    findings_by_id = {
        row["doc_id"]: row for row in collect_records(scan_secrets(docs_df, model))
    }
    is_correct = [
        (findings_by_id[n]["value"], findings_by_id[n]["is_secret"])
        == (row[0], row[-1])
        for n, row in enumerate(held_out)
    ]
    assert all(sum(is_correct[case::10]) >= 36 for case in range(10))


def test_edge_case_rows_are_fully_scanned_with_code_point_offsets(spark, model):
    value, before, after, path, _ = make_labeled_findings(200)[0]
    start = len(prefix := f"🙂 {generate_text(1, 100_000)} {before}")
    docs_df = create_documents_df(
        spark, [*EDGE_CASE_DOCUMENTS, *[(None, prefix + value + after, None, path)] * 2]
    )
    findings_df = scan_secrets(with_conflicting_columns(docs_df), model).filter(
        "is_secret OR doc_id IS NULL"
    )
    assert_rows_equal(
        findings_df.select("doc_id", "start", "end", "kind", "is_secret"),
        [(None, start, start + 40, "assignment", True)] * 2,
    )
    assert_rows_equal(scan_secrets(create_documents_df(spark, []), model), [])


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ('{"API_KEY": "made-up-1"}', [("made-up-1", "assignment")]),
        ("db://user:made-up-0123456789@host", [("made-up-0123456789", "url_password")]),
        (
            "-----BEGIN PRIVATE KEY-----\nMadeUpMadeUpMadeUp\nAAAA==\n-----END",
            [("MadeUpMadeUpMadeUp\nAAAA==", "private_key")],
        ),
        ("see MADEUP0123456789.", [("MADEUP0123456789", "token")]),
        ("Counterrevolutionaries lost the key: it fell", []),
    ],
)
def test_candidate_spans_do_not_overlap_and_exclude_plain_words(text, found):
    assert [
        (text[start:end], kind) for start, end, kind in find_candidate_spans(text)
    ] == found


def test_dictionary_coverage_and_shape_features():
    assert dictionary_coverage("YOUR_x_examplehere_1", DICTIONARY) == 15 / 20
    assert extract_shape_features("aB1a", DICTIONARY) == [
        4,
        1.5,
        0,
        *(1 / 3 if transition in (1, 6, 8) else 0 for transition in range(16)),
    ]


@pytest.mark.parametrize("rows", [[], make_labeled_findings(0)[::2]])
def test_fit_requires_positive_and_negative_labels(spark, rows):
    with pytest.raises(ValueError, match="both"):
        fit_secret_filter(create_df(spark, FINDINGS, rows), DICTIONARY)
