from collections import Counter

import pytest

import corpus_pipeline
from natalens.llm import queries
from natalens.sources.scratch import materialize
from tests.llm.corpora import documents, edited, generate_words
from tests.support import collect_sorted_rows


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    labelled_df = queries.read_table(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    toxic_text = " ".join(
        text
        for (text,) in collect_sorted_rows(
            labelled_df.where("toxic = 1").select("text")
        )
    )
    base_text, near_duplicate, long_text = map(
        " ".join,
        (
            generate_words(1, 300),
            edited(generate_words(1, 300), 1, 3),
            generate_words(2, 100_000),
        ),
    )
    rows = [
        (1, toxic_text, "a"),
        (2, base_text, "a"),
        (3, base_text.upper(), "a"),
        (4, near_duplicate, "a"),
        (5, None, None),
    ]
    rows += [
        (6, "", "a"),
        (7, "w1 w2", None),
        (7, "w1 w2", None),
        (None, "w3", "a"),
        (None, "w4", "a"),
    ]
    rows.append((8, long_text, "b"))
    docs = input_df = documents(spark, rows, ", source string")

    id_counts_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_df.columns
        docs = materialize(stage(spark, docs, data_dir))
        id_counts_by_stage.append(
            Counter(doc_id for (doc_id,) in docs.select("doc_id").collect())
        )

    assert id_counts_by_stage[0] == Counter([2, 3, 4, 5, 6, 7, 7, 8, None, None])
    assert id_counts_by_stage[1] == Counter([3, 4, 6, 7, 8, None, None])
    assert id_counts_by_stage[2] == Counter([3, 6, 7, 8, None, None])
    assert id_counts_by_stage[3] == id_counts_by_stage[4] == {3: 3, 7: 3, 8: 1, None: 6}
    assert docs.where("n_tokens = 0 OR n_tokens != size(token_ids)").isEmpty()


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_returns_no_rows(spark, data_dir, stage):
    assert stage(spark, documents(spark, [], ", source string"), data_dir).count() == 0


def test_pipeline_keeps_most_sample_documents_and_removes_duplicates(spark, data_dir):
    encoded = (
        corpus_pipeline.run(spark, data_dir)
        .select("doc_id", "ids_sha256")
        .toArrow()
        .to_pandas()
    )
    assert encoded.doc_id.value_counts().max() <= 3
    assert (
        encoded.doc_id.nunique()
        == encoded.ids_sha256.nunique()
        > queries.read_table(spark, data_dir).count() / 2
    )
