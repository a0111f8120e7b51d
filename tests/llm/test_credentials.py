"""All credentials, logins and hosts in these tests are fake."""

import hashlib
import random
import re

import pyarrow.parquet as pq

from natalens.llm import credentials, queries
from tests.llm.corpora import documents
from tests.support import make_arrow_table, sort_rows, plan_of, collect_sorted_rows

FAKE_ACCESS_KEY = "AKIA" + "TEST" * 4
FAKE_SECRET = "madeUp0" * 5
FAKE_HEX_SECRET = "0123abcd" * 4


def collect_findings(spark, texts: list[str], **options) -> list[list[tuple[str, str]]]:
    spans_by_doc = dict(
        credentials.find_secrets(
            documents(spark, enumerate(texts)), **options
        ).collect()
    )
    return [
        [(span.kind, text[span.start : span.end]) for span in spans_by_doc[n]]
        for n, text in enumerate(texts)
    ]


def test_weak_candidates_require_nearby_complementary_match(spark):
    cases = {
        f"😀 {FAKE_ACCESS_KEY} goes with {FAKE_SECRET}": [
            ("access", FAKE_ACCESS_KEY),
            ("random", FAKE_SECRET),
        ],
        FAKE_SECRET: [],
        f"{FAKE_SECRET} {FAKE_SECRET}": [],
        "user=tester host=db.invalid": [],
        f"{FAKE_ACCESS_KEY}\n\n{FAKE_SECRET}": [("access", FAKE_ACCESS_KEY)],
        f"{FAKE_ACCESS_KEY}{' ' * 200}{FAKE_SECRET}": [
            ("access", FAKE_ACCESS_KEY),
            ("random", FAKE_SECRET),
        ],
        f"{FAKE_SECRET}{' ' * 201}{FAKE_ACCESS_KEY}": [("access", FAKE_ACCESS_KEY)],
        "login: tester\npwd: abc!": [("login", "tester"), ("password", "abc!")],
        "host=db.invalid password=longenough": [
            ("host", "db.invalid"),
            ("assign", "longenough"),
        ],
        "see https://docs.invalid/page": [],
        "mysql://me:pw@db.invalid:33": [
            ("url_login", "me"),
            ("url_password", "pw"),
            ("url_host", "db.invalid:33"),
        ],
    }
    assert collect_findings(spark, list(cases)) == list(cases.values())


def test_links_many_credentials_without_nested_loop_join(spark):
    docs = documents(spark, [(1, "user=tester pwd=abcd " * 20_000)])
    findings_df = credentials.find_secrets(docs)
    assert findings_df.selectExpr("size(spans)").first()[0] == 40_000
    assert "NestedLoop" not in plan_of(findings_df)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, FAKE_HEX_SECRET),
        (3, FAKE_HEX_SECRET),
        (3, FAKE_HEX_SECRET),
        (3, f"x {FAKE_ACCESS_KEY}"),
        (4, "é " * 500_000 + FAKE_HEX_SECRET),
    ]
    findings_df = credentials.find_secrets(documents(spark, rows)).selectExpr(
        "doc_id", "spans.start"
    )
    assert collect_sorted_rows(findings_df) == [
        (1, []),
        (2, []),
        (3, [0]),
        (3, [0]),
        (3, [2]),
        (4, [1_000_000]),
        (None, [0]),
    ]
    assert credentials.find_secrets(documents(spark, [])).isEmpty()


def test_counts_and_digests_match_regex_reference(spark, tmp_path):
    def scan_with_regex(doc_id: int, text: str) -> tuple:
        assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        rules = [
            ("assign", assign_pattern, 2, 8),
            ("access", "AKIA[A-Z0-9]+", 0, 16),
            ("hex", "[0-9a-f]+", 0, 32),
        ]
        spans = [
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        ]
        counts = (
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        )
        return (
            doc_id,
            *counts,
            hashlib.sha256(
                ",".join(span[2] for span in sorted(spans)).encode()
            ).hexdigest(),
        )

    rng = random.Random(0)
    fragments = [
        "token=",
        "Api_Key: ",
        "PASSWD'= \"",
        "ſecret=",
        "user=",
        "AKIA",
        "TEST12",
        "0123abcd",
        FAKE_HEX_SECRET,
        *" é😀\n=x",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=12))) for n in range(2_000)]
    pq.write_table(
        make_arrow_table("doc_id bigint, text string", rows),
        tmp_path / "documents.parquet",
    )

    result_df = queries.secret_findings(spark, str(tmp_path))

    assert collect_sorted_rows(result_df.drop("spans")) == sort_rows(
        scan_with_regex(*row) for row in rows
    )


def test_assignment_span_covers_key_and_value(spark, tmp_path):
    # Each case is (text with fake credentials, standalone spans, all spans).
    cases = [
        ("😀 Api_Key' : 'abcdefgh'", "assign:2:22", "assign:2:22"),
        ("password = abcdefg", "", ""),
        (f"token={FAKE_HEX_SECRET}", "assign:0:38,hex:6:38", "assign:0:38,hex:6:38"),
        (
            f"{FAKE_ACCESS_KEY}TOKEN=abcdefgh",
            "access:0:25,assign:20:34",
            "access:0:25,assign:20:34",
        ),
        (
            "host=db.invalid password=longenough",
            "assign:16:35",
            "host:5:15,assign:16:35",
        ),
        ("user=token=abcdefgh", "assign:5:19", "assign:5:19,login:5:10"),
        (None, "", ""),
    ]
    rows = [(n, text) for n, (text, _, _) in enumerate(cases)]
    pq.write_table(
        make_arrow_table("doc_id bigint, text string", rows),
        tmp_path / "documents.parquet",
    )

    result_df = queries.secret_findings(spark, str(tmp_path)).select(
        "doc_id", "base_sha256", "spans"
    )

    assert collect_sorted_rows(result_df) == [
        (n, hashlib.sha256(standalone.encode()).hexdigest(), spans)
        for n, (_, standalone, spans) in enumerate(cases)
    ]


def test_linked_spans_match_brute_force(spark):
    def find_linked_spans(text: str) -> list[tuple]:
        candidates = sorted(
            (match.start(match.re.groups), rule_index, match.end(match.re.groups), rule)
            for rule_index, rule in enumerate(credentials.RULES)
            for match in re.finditer(rule.pattern, text, re.ASCII)
            if re.match(rule.required, match[match.re.groups])
        )
        strong_spans = {
            (start, end) for start, _, end, rule in candidates if not rule.weak
        }

        def has_complementary_match(start: int, end: int, part: str) -> bool:
            return any(
                (part == credentials.SECRET) != (other_rule.part == credentials.SECRET)
                and 0 <= max(other_start - end, start - other_end) <= 30
                and "\n\n"
                not in text[min(start, other_start) : max(start, other_start)]
                for other_start, _, other_end, other_rule in candidates
            )

        return [
            (rule.kind, text[start:end])
            for start, _, end, rule in candidates
            if not rule.weak
            or (start, end) not in strong_spans
            and has_complementary_match(start, end, rule.part)
        ]

    rng = random.Random(0)
    fragments = [
        FAKE_ACCESS_KEY,
        FAKE_SECRET,
        FAKE_HEX_SECRET,
        "user=me",
        "pwd=abcd",
        "password=longenough",
        "host=a.invalid",
        "ssh://a:b@c.invalid",
    ]
    texts = [
        " ".join(
            rng.choices(
                [*fragments, "\n\n", "é" * 14, "." * 28], [1] * 9 + [5, 3], k=14
            )
        )
        for _ in range(600)
    ]
    assert collect_findings(spark, texts, reach=30) == list(
        map(find_linked_spans, texts)
    )
