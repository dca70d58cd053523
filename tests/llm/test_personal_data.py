"""Test anchor-based PII detection against a regex reference. All personal data here is synthetic."""

import hashlib
import random
import re

import pytest

from dumpstage.llm import jobs
from dumpstage.llm.personal_data import find_personal_data, mask_personal_data
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    read_stored_rows,
    write_corpus,
)
from tests.support import assert_rows_equal, get_executed_plan


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_card(text):
    doubled_sum = sum(
        sum(divmod(2 * digit, 10)) for digit in extract_digits(text)[-2::-2]
    )
    return (
        12 <= len(extract_digits(text)) <= 19
        and (sum(extract_digits(text)[::-2]) + doubled_sum) % 10 == 0
    )


BASE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text: max(map(float, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}
FRAGMENTS = [
    *"@@..+- ()0179aZ_é😀٣\n",
    "255",
    "256",
    "1.2.3",
    "a@b",
    ".org",
    "+1 555",
    "0000",
]
FRAGMENTS += ["4111 1111 1111 1111", "4012-8888-8888-1881", "010-0199"]


def expected_base_results(rows):
    for doc_id, text in rows:
        spans = sorted(
            (match.start(), kind_idx, f"{kind}:{match.start()}:{match.end()}")
            for kind_idx, (kind, (pattern, is_valid)) in enumerate(
                BASE_DETECTORS.items()
            )
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        )
        counts = (
            sum(span[1] == kind_idx for span in spans)
            for kind_idx in range(len(BASE_DETECTORS))
        )
        yield doc_id, *counts, hashlib.sha256(
            ",".join(s[2] for s in spans).encode()
        ).hexdigest()


def test_span_boundaries_match_regex_on_dense_random_text(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (i, "".join(rng.choices(FRAGMENTS, k=rng.randrange(40)))) for i in range(8_000)
    ]
    rows += [row for row in edge_case_documents() if "zzz" not in (row[1] or "")]
    rows += [
        (-1, "0" * 5_000 + "1.2.3.4"),
        (-2, "1 " * 50_000),
        (-3, "x@y.z " * 20_000),
    ]
    expected = list(expected_base_results(rows))
    assert all(sum(row[kind] > 0 for row in expected) > 100 for kind in (1, 2, 3, 4))
    spans_df = jobs.personal_data_spans(spark, write_corpus(tmp_path, documents=rows))
    assert_rows_equal(spans_df.drop("spans"), expected)


MASKING_CASES = {
    "😀 mailto:jo.doe@mail.example, 10.0.0.255.": "😀 mailto:<EMAIL>, <IP>.",
    "Pay 4111-1111-1111-1111 or call +1 (555) 010-0199.": "Pay <CARD> or call <PHONE>.",
    "jo [AT] mail.example": "<MAILBOX>",
    "ftp://jo:secret@files.example/x and ssh://jo@host": "ftp://<LOGIN>/x and ssh://<LOGIN>@host",
    "From 2001:db8::8a2e:370:7334 today": "From <IPV6> today",
    "IBAN: GB82 WEST 1234 5698 7654 32.": "IBAN: <IBAN>.",
    "Account no. 00-123456; SSN 078-05-1120": "Account no. <ACCOUNT>; SSN <SSN>",
    "Tel: (030) 555 0199, 12b Old Example Road.": "Tel: <TEL>, <STREET>.",
}
PII_FREE_TEXTS = [
    "Version 1.2.3 costs 4111 1111 1111 1112 @ 300.1.1.1, +1 more, at 12:30:45 in std::cafe",
    "https://a.example/@b, hotel 5550199, an account of 1848, IBAN GB83 WEST 1234 5698 7654 32",
    "They walked 3 miles down the road",
    "",
    None,
]


def test_masks_each_pii_type_and_preserves_other_text(spark):
    docs_df = make_documents_df(
        spark, list(enumerate([*MASKING_CASES, *PII_FREE_TEXTS]))
    )
    masked_df = mask_personal_data(docs_df)
    assert masked_df.columns == docs_df.columns and "Exchange" not in get_executed_plan(
        masked_df
    )
    assert_rows_equal(
        masked_df.select("doc_id", "text"),
        enumerate([*MASKING_CASES.values(), *PII_FREE_TEXTS]),
    )


ADJACENT_MATCH_CASES = {
    "Card 4111 1111 1111 1111 12/29": "Card <BANKCARD> 12/29",
    "Order 77 3782-822463-10005.": "Order 77 <BANKCARD>.",
    "4111111111111111 4012888888881881": "<BANKCARD> <BANKCARD>",
    "4111 1111 1111 1111 4012 8888 8888 1881": "<BANKCARD> <BANKCARD>",
    "+1 (555) 010-0199 192.0.2.44 called": "<TELEPHONE> <IP> called",
    "+1 555 010-0199 4111 1111 1111 1111": "<TELEPHONE> <BANKCARD>",
    "Row 7000 4111 1111 1111 1111 7000": "Row 7000 4111 1111 1111 1111 7000",
    "Sum +1 23456789012345678901": "Sum +1 23456789012345678901",
}


def test_masks_numbers_adjacent_to_other_digits(spark):
    masked_df = mask_personal_data(
        make_documents_df(spark, list(enumerate(ADJACENT_MATCH_CASES)))
    )
    assert_rows_equal(
        masked_df.select("doc_id", "text"), enumerate(ADJACENT_MATCH_CASES.values())
    )


def test_standalone_number_is_reported_once(spark):
    docs_df = make_documents_df(
        spark, [(1, "account 4111 1111 1111 1111, +1 555 010-0199")]
    )
    assert [span.kind for span in find_personal_data(docs_df).first().spans] == [
        "card",
        "phone",
    ]


@pytest.mark.parametrize("unit", ["a@", "1.", ":1", "://", "tel ", "+1", "4111 "])
def test_scans_anchor_dense_text_in_linear_time(spark, unit):
    assert (
        find_personal_data(make_documents_df(spark, [(1, unit * 200_000)]))
        .first()
        .doc_id
        == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(make_documents_df(spark, [])).collect() == []


def test_personal_data_spans_job_matches_reference(spark, data_dir):
    spans_df = jobs.personal_data_spans(spark, data_dir)
    assert_rows_equal(
        spans_df.drop("spans"),
        expected_base_results(
            read_stored_rows(data_dir, "documents", "doc_id", "text")
        ),
    )
    assert spans_df.filter("sha2(spans, 256) <> base_sha256").count() < 10
