"""Secret scanning with multipart credential detection.

Some strings are secrets on their own. Others, such as a host, a login name or a random-looking token, are harmless
alone but form a working credential together. These weak candidates are reported only when an interval join finds
a complementary part nearby in the same paragraph.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalens.llm.rows import content_hash, row_join_condition
from natalens.sources.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Rule:
    """A detection rule. The reported span is the pattern's last capture group, or the whole match if it has none.

    Matches are leftmost and non-overlapping. A match is dropped unless ``required`` matches at the start of its span.
    """

    kind: str
    part: str
    pattern: str
    required: str = ""
    weak: bool = True


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_URL_SCHEME = (
    r"\b(?i:https?|s?ftp|ssh|s3|postgres(?:ql)?|mysql|mongodb|redis|amqps?)://"
)
_MIXED_CHARACTERS = r"(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])"
_SECRET_ASSIGNMENT = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)"

RULES = (
    Rule("assign", SECRET, _SECRET_ASSIGNMENT, required=".{8}", weak=False),
    Rule("access", IDENTIFIER, r"AKIA[A-Z0-9]{12,}", weak=False),
    Rule("hex", SECRET, r"[0-9a-f]{32,}", weak=False),
    Rule(
        "login",
        IDENTIFIER,
        rf"(?i)(?:user(?:_?name)?|login|account|(?:client|key|app)_?id){_ASSIGNMENT_OPERATOR}([\w.@-]+)",
    ),
    Rule("url_login", IDENTIFIER, rf"{_URL_SCHEME}([\w.%-]+):[^\s/@]+@"),
    Rule(
        "password",
        SECRET,
        rf"""(?i)(?:pass(?:word|wd|phrase)?|pwd|secret){_ASSIGNMENT_OPERATOR}([^\s"',;]{{4,}})""",
    ),
    Rule("url_password", SECRET, rf"{_URL_SCHEME}[\w.%-]*:([^\s/@]+)@"),
    Rule("random", SECRET, r"[A-Za-z0-9+/_-]{20,}={0,2}", required=_MIXED_CHARACTERS),
    Rule(
        "url_host",
        ENDPOINT,
        rf"{_URL_SCHEME}(?:[^\s/@]+@)?([\w-]+(?:\.[\w-]+)*(?::[0-9]+)?)",
    ),
    Rule(
        "host",
        ENDPOINT,
        rf"(?i)(?:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR}([\w-]+(?:\.[\w-]+)+(?::[0-9]+)?)",
    ),
)

_PARAGRAPH_BREAK = re.compile(r"\n[ \t\r]*\n")
_CANDIDATE = pa.struct(
    [(name, pa.int64()) for name in ("start", "rule", "end", "scope", "match_start")]
)


def find_secrets(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, reach: int = 200
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` per row, with the ``kind``, ``start``, ``end`` and ``weak`` flag of each finding.

    Offsets are in code points and ends are exclusive; spans are sorted by start, then by position in ``rules``.
    A span covers only the value. ``match_start`` is the start of the full match, such as an assignment's key.
    A weak secret requires an identifier or endpoint, and vice versa. The two must be in the same paragraph,
    non-overlapping and at most ``reach`` characters apart. A weak span that duplicates a strong one is dropped.

    Null and empty texts have no spans. Rows with null or duplicate ids each get the spans of their own text. Other
    columns are ignored, and empty input returns no rows.
    """

    @F.arrow_udf(
        "array<struct<start: long, rule: long, end: long, scope: long, match_start: long>>"
    )
    def scan(texts: pa.Array) -> pa.Array:
        return _find_candidates(texts, rules)

    scanned = materialize(
        docs.select("doc_id", content_hash(), scan("text").alias("candidates"))
    )
    rule_cols = {
        key: F.lit([getattr(rule, key) for rule in rules])[F.col("rule")]
        for key in ("kind", "part", "weak")
    }
    candidates = (
        scanned.select("doc_id", "content_hash", F.inline("candidates"))
        .distinct()
        .withColumns(rule_cols)
    )
    findings = candidates.filter("NOT weak").unionByName(
        _link_weak_candidates(candidates, reach)
    )
    spans_by_doc = findings.groupBy("doc_id", "content_hash").agg(
        F.sort_array(
            F.collect_set(
                F.struct("start", "rule", "end", "kind", "weak", "match_start")
            )
        ).alias("spans")
    )
    doc_keys = scanned.select("doc_id", "content_hash").toDF("doc_id", "content_hash")
    fields = ("kind", "start", "end", "weak", "match_start")
    spans = F.transform(
        "spans", lambda span: F.struct(*(span[name].alias(name) for name in fields))
    )
    return doc_keys.join(
        spans_by_doc, row_join_condition(doc_keys, spans_by_doc), "left"
    ).select(doc_keys["doc_id"], F.coalesce(spans, F.array()).alias("spans"))


def _link_weak_candidates(candidates: DataFrame, reach: int) -> DataFrame:
    """Return the weak candidates that have a complementary part within ``reach`` characters.

    The interval join is binned by text offset, so each candidate is compared with only a few neighbours in any text.
    """

    def explode_bins(df: DataFrame, margin: int) -> DataFrame:
        first, last = (
            F.floor(bound / (reach + 1))
            for bound in (F.col("start") - margin, F.col("end") + margin)
        )
        return df.withColumn("cell", F.explode(F.sequence(first, last)))

    same_text = "one.doc_id <=> other.doc_id AND one.content_hash = other.content_hash"
    same_span = F.expr(
        f"{same_text} AND one.start = other.start AND one.end = other.end"
    )
    is_complement = F.expr(
        f"""{same_text} AND one.scope = other.scope AND one.cell = other.cell
        AND (one.part = '{SECRET}') != (other.part = '{SECRET}')
        AND greatest(other.start - one.end, one.start - other.end) BETWEEN 0 AND {reach}"""
    )
    weak = (
        candidates.filter("weak")
        .alias("one")
        .join(candidates.filter("NOT weak").alias("other"), same_span, "left_anti")
    )
    binned_candidates = explode_bins(candidates, 0).alias("other")
    return (
        explode_bins(weak, reach)
        .alias("one")
        .join(binned_candidates, is_complement, "left_semi")
        .drop("cell")
    )


def _find_candidates(texts: pa.Array, rules: tuple[Rule, ...]) -> pa.Array:
    """Prefilter texts for each rule with Arrow's linear-time regex engine, then locate the spans in Python."""
    candidates = [[] for _ in range(len(texts))]
    for rule_index, rule in enumerate(rules):
        has_match = pc.match_substring_regex(texts, rule.pattern).fill_null(False)
        for row in np.flatnonzero(has_match.to_numpy(zero_copy_only=False)):
            text = texts[row].as_py()
            paragraph_breaks = [
                match.start() for match in _PARAGRAPH_BREAK.finditer(text)
            ]
            for match_start, start, end in _find_spans(rule, text):
                candidates[row].append(
                    (
                        start,
                        rule_index,
                        end,
                        bisect_right(paragraph_breaks, start),
                        match_start,
                    )
                )
    return pa.array(candidates, pa.list_(_CANDIDATE))


def _find_spans(rule: Rule, text: str) -> Iterator[tuple[int, int, int]]:
    pattern = re.compile(rule.pattern, re.ASCII)
    required = re.compile(rule.required)
    matches = (
        match
        for match in pattern.finditer(text)
        if required.match(match[pattern.groups])
    )
    return ((match.start(), *match.span(pattern.groups)) for match in matches)
