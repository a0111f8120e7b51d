"""Text dominates corpus size, so steps that repartition it should shuffle it only once."""

import re

import numpy as np

from natalens.llm import census, rows
from natalens.llm.set_join import Tokens
from natalens.sources.scratch import materialize
from tests.llm.corpora import documents
from tests.support import configured, plan_of


def test_document_join_shuffles_each_side_once(spark, nothing_is_small):
    docs = materialize(documents(spark, [(1, "one"), (2, "two")]))
    decisions_df = materialize(docs.select("doc_id", rows.content_hash()))
    assert plan_of(rows.with_documents(decisions_df, docs)).count("Exchange") == 2


def test_map_with_key_counts_reuses_exchange_across_passes(spark, monkeypatch):
    docs = materialize(documents(spark, [(1, "one"), (2, "two")])).select(
        "doc_id", rows.content_hash(), "text"
    )
    monkeypatch.setattr(census, "materialize", plan_of)
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = census.map_with_key_counts(
            docs,
            lambda _: Tokens(np.empty(0), np.empty(0)),
            lambda *_: None,
            "doc_id long",
        )
    assert re.findall("FileScan|ReusedExchange", plan) == ["FileScan", "ReusedExchange"]
