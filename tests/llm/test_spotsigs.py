import re
from functools import cache
from itertools import combinations

import pyarrow as pa

from natalens.llm import queries, spotsigs
from natalens.llm.texts import Texts
from tests.llm.corpora import documents, edited, generate_words, with_clashing_columns
from tests.support import make_df, plan_of, collect_sorted_rows


def signatures(text: str) -> set:
    return set(spotsigs.SpotSigs().signatures(Texts.of(pa.array([text]))).keys.tolist())


@cache
def plain_signatures(text: str | None) -> set:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    skip_words = {*spotsigs.ANCHORS, *spotsigs.STOP_WORDS}
    anchors = [
        i
        for i, word in enumerate(words)
        if word in spotsigs.ANCHORS and set(words[i:]) - skip_words
    ]
    chain_starts = anchors + [
        i for i in range(len(words)) if all(abs(i - anchor) > 8 for anchor in anchors)
    ]
    chains = {
        (words[i], *[word for word in words[i + 1 :] if word not in skip_words][:2])
        for i in chain_starts
    }
    return chains or ({text} if text else set())


def reference_jaccard(left: str | None, right: str | None) -> float:
    left = plain_signatures(left)
    right = plain_signatures(right)
    return len(left & right) / len(left | right) if left or right else 1.0


def test_similarity_matches_reference_jaccard(spark):
    texts = [
        None,
        "",
        "?!",
        "...",
        "the",
        "of the",
        "no anchor here",
        "No anchor there",
    ]
    texts += ["L'ÉTÉ est là", "l'été est là", "«L’été» est là…", "Это витамин A", "“…”"]
    texts += [
        " ".join(edited(generate_words(1, 150), seed, 8 * seed))[: 900 - 60 * seed]
        for seed in range(8)
    ]
    pairs = list(combinations(texts, 2))
    fingerprints = [spotsigs.SpotSigs().fingerprint(name) for name in ("one", "other")]

    df = make_df(spark, "one string, other string", pairs).coalesce(1)
    df = df.select(
        spotsigs.jaccard_similarity(*fingerprints),
        spotsigs.jaccard_similarity(*fingerprints, floor=0.6),
    )

    expected = [reference_jaccard(*pair) for pair in pairs]
    assert df.collect() == [(value, value if value >= 0.6 else 0) for value in expected]


def test_fingerprint_ignores_boilerplate_and_formatting(spark):
    article = "The mayor opened a new bridge, and the crowd in town cheered."
    long_text = " ".join(generate_words(2, 500_000))
    rows = [
        (
            1,
            article,
            f"Home | News | Log in\n{article.upper()} Share | Print",
            "A different story entirely.",
        )
    ]
    rows += [
        (None, None, None, article),
        (2, long_text, long_text + " the very end", long_text),
    ]
    versions_df = make_df(
        spark,
        "doc_id bigint, text string, edited string, next_text string",
        [*rows, rows[0]],
    )

    result_df = queries.edit_similarity(with_clashing_columns(versions_df.coalesce(1)))

    actual_df = result_df.selectExpr(
        "doc_id", "fingerprint = edited_fingerprint", "near_edited > 0.99", "near_next"
    )
    assert collect_sorted_rows(actual_df) == [
        (1, True, True, 0.0),
        (1, True, True, 0.0),
        (2, False, True, 1.0),
        (None, True, True, 0.0),
    ]
    assert queries.edit_similarity(versions_df.limit(0)).isEmpty()


def test_single_pass_compare_matches_column_functions(spark):
    words = generate_words(3, 200)
    fingerprinter = spotsigs.SpotSigs()
    pairs = [
        (" ".join(words), " ".join(edited(words, 1, 20))),
        (None, ""),
        ("the end", None),
    ]
    schema = "near_draft int, text string, n int, draft string"
    df = make_df(
        spark, schema, [(7, text, 1, draft) for text, draft in pairs]
    ).coalesce(1)
    fingerprints = [fingerprinter.fingerprint(name) for name in ("text", "draft")]

    result_df = fingerprinter.compare(df, ["draft"])

    assert plan_of(result_df).count("Arrow") == 1
    assert result_df.columns == ["n", "fingerprint", "draft_fingerprint", "near_draft"]
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        df.select("n", *fingerprints, spotsigs.jaccard_similarity(*fingerprints))
    )


def test_link_counts_match_brute_force(spark):
    texts = [
        " ".join(edited(generate_words(seed % 5, 120), seed, seed // 3))
        for seed in range(60)
    ]
    link_counts = [
        sum(reference_jaccard(text, other) >= 0.8 for other in texts) - 1
        for text in texts
    ]
    components_df = spotsigs.matching_classes(
        documents(spark, enumerate([*texts, None]))
    )
    assert collect_sorted_rows(components_df.select("doc_id", "n_links")) == list(
        enumerate([*link_counts, 0])
    )
    assert sum(link_counts) > 50


def test_inserting_anchor_preserves_distant_signatures():
    words = [f"w{n}" for n in range(100)]
    before, after = (
        signatures(" ".join(text))
        for text in (words, [*words[:75], "the", *words[75:]])
    )
    assert len(before & after) == 100 - 2 * 8
    assert before & signatures(" ".join(words[:50])) <= after


def test_incidental_anchor_does_not_make_non_english_texts_similar():
    left = signatures("Морковь содержит витамин A")
    right = signatures("Автомобиль получил класс A")
    assert (len(left), len(right), left & right) == (4, 4, signatures("A"))


def test_fingerprint_ignores_typographic_punctuation():
    assert signatures("The “new bridge”—a mayor’s pride…") == signatures(
        'The "new bridge" - a mayor\'s pride...'
    )


def test_low_similarity_is_reported_exactly(spark):
    text, other = (
        " ".join([*generate_words(seed, 2_000), "the very end"]) for seed in (1, 2)
    )
    versions_df = make_df(
        spark,
        "doc_id bigint, text string, edited string, next_text string",
        [(1, text, text, other)],
    )
    assert (
        0
        < queries.edit_similarity(versions_df).first().near_next
        == reference_jaccard(text, other)
        < 0.01
    )


def test_sample_document_link_counts_match_brute_force(spark, data_dir):
    docs = collect_sorted_rows(
        queries.read_table(spark, data_dir).select("doc_id", "text")
    )
    signature_sets = [signatures(text) for _, text in docs]
    link_counts = [
        sum(
            9 * len(left & right) >= 4 * (len(left) + len(right))
            for right in signature_sets
        )
        - 1
        for left in signature_sets
    ]
    matches_df = queries.fingerprint_matches(spark, data_dir).drop("component_id")
    assert collect_sorted_rows(matches_df) == [
        (doc[0], len(sigs), n if sigs else 0)
        for doc, sigs, n in zip(docs, signature_sets, link_counts)
    ]
