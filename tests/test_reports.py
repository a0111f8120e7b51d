import re
from dataclasses import replace

import pytest

from natalens import Selection
from natalens.operators import shares, trees
from natalens.operators.facts import FACT_KEYS
from natalens.operators.slices import ICD_LEVELS, NoRecordsError
from natalens.plans.preparation import mortality_facts
from natalens.plans.releases import monthly_refresh
from natalens.plans.reports import report
from natalens.plans.shares import share_comparison
from tests.support import configured, make_df, plan_of, collect_sorted_rows

FACT_SCHEMA = (
    ", ".join(f"{key} {'int' if key == 'ano' else 'string'}" for key in FACT_KEYS)
    + ", obitos bigint"
)


def make_fact_row(death_count: int, **overrides) -> dict:
    defaults = {
        "ano": 2020,
        "regiao": "Sul",
        "tipo_do_obito": "Fetais",
        "faixa_de_peso": "< 1500 g",
        "racacor": "Parda",
    }
    return defaults | overrides | {"obitos": death_count}


def total(spark, facts: list[dict], selection: Selection, **options) -> list[tuple]:
    tree_df = trees.drill_down(
        make_df(spark, FACT_SCHEMA, facts), selection, ICD_LEVELS, **options
    )
    return collect_sorted_rows(tree_df.filter("depth = 0").select("obitos"))


@pytest.fixture(scope="module")
def facts_dir(spark, odd_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("mart")
    mortality_facts(spark, odd_dir, str(output_dir))
    return str(output_dir / "mortality_facts")


@pytest.mark.parametrize(
    ("choices", "complaint"),
    [
        ({"level": "Municipal", "municipality": "Vila"}, "needs a state"),
        ({"level": "Municipal", "state": "Sul"}, "needs a municipality"),
        ({"level": "Estadual"}, "needs a state"),
        ({"state": "Sul"}, "takes no state"),
        ({"death_type": "Maternos"}, "unknown death type"),
        ({"races": ["branca"]}, "unknown race"),
    ],
)
def test_selection_rejects_missing_or_invalid_values(choices, complaint):
    with pytest.raises(ValueError, match=complaint):
        Selection(**choices)


def test_drill_down_creates_separate_node_for_null_label(spark):
    facts = [
        make_fact_row(3, capitulo_cid10="I", grupo_cid10="g", causabas_categoria="c"),
        make_fact_row(2),
    ]
    tree_df = trees.drill_down(
        make_df(spark, FACT_SCHEMA, facts), Selection(), ICD_LEVELS
    )
    assert tree_df.count() == 11
    assert collect_sorted_rows(tree_df.filter("depth <= 1")) == [
        (0, "Total", "Todos", "Todas", "Todas", "Todas", 5),
        (1, "I", "Todos", "Todas", "Todas", "Todas", 3),
        (1, None, "Todos", "Todas", "Todas", "Todas", 2),
    ]


def test_default_selection_excludes_null_regions_and_races(spark):
    assert total(
        spark,
        [
            make_fact_row(1),
            make_fact_row(10, regiao=None),
            make_fact_row(100, racacor=None),
        ],
        Selection(),
    ) == [(1,)]


@pytest.mark.parametrize("emptied", ["regions", "weight_bands", "races"])
def test_empty_filter_list_matches_no_rows(spark, emptied):
    assert total(spark, [make_fact_row(1)], Selection(**{emptied: []})) == []


def test_year_defaults_to_latest_across_all_death_types(spark):
    facts = [
        make_fact_row(1),
        make_fact_row(2, ano=2021, tipo_do_obito="Neonatais tardios"),
    ]
    assert total(spark, facts, Selection("Fetais")) == []
    assert total(spark, facts, Selection("Neonatais")) == [(2,)]


def test_search_is_literal_case_insensitive_and_accent_sensitive(spark):
    facts = [
        make_fact_row(1, grupo_cid10="(P00) Infecção"),
        make_fact_row(10, grupo_cid10="Infeccao"),
        make_fact_row(200),
    ]
    assert total(spark, facts, Selection(), terms={"grupo_cid10": "ÇÃO"}) == [(1,)]
    assert total(spark, facts, Selection(), terms={"grupo_cid10": "%"}) == []
    assert total(spark, facts, Selection(), terms={"obitos": "1"}) == [(11,)]


@pytest.mark.parametrize(
    ("order", "expected"),
    [
        (
            "label",
            ["É", "É/a", "É/b", "Total", "Total/Todos", "None", "None/None", "footer"],
        ),
        (
            "-label",
            ["Total", "Total/Todos", "É", "É/b", "É/a", "None", "None/None", "footer"],
        ),
        (
            "count",
            ["None", "None/None", "É", "É/a", "É/b", "Total", "Total/Todos", "footer"],
        ),
        (
            "-count",
            ["É", "É/b", "É/a", "Total", "Total/Todos", "None", "None/None", "footer"],
        ),
    ],
)
def test_display_order_keeps_subtrees_contiguous_with_ties_and_placeholder_like_labels(
    spark, order, expected
):
    leaves = [("É", "a", 1), ("É", "b", 4), ("Total", "Todos", 5), (None, None, 2)]
    tree_df = trees.compute_subtotals(
        make_df(spark, "chapter string, block string, obitos bigint", leaves),
        ["chapter", "block"],
    )
    rows = (
        trees.with_display_order(tree_df, ["chapter", "block"], order)
        .orderBy("row_no")
        .collect()
    )
    assert [
        "/".join(map(str, [row.chapter, row.block][: row.depth])) or "footer"
        for row in rows
    ] == expected
    assert [row.row_no for row in rows] == list(range(1, 9))


def test_empty_report_raises_only_when_rows_are_required(spark, odd_dir):
    selection = Selection("Pós-neonatais", 1999)
    assert report(spark, odd_dir, selection).isEmpty()
    with pytest.raises(
        NoRecordsError,
        match="Não existem registros de óbitos pós-neonatais para os filtros",
    ):
        report(spark, odd_dir, selection, require_rows=True)


def test_report_prunes_stored_facts_to_selected_year(spark, odd_dir, facts_dir):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = plan_of(
            report(spark, odd_dir, Selection(year=2023), facts_dir=facts_dir)
        )
    assert re.search(r"PartitionFilters: \[[^\]]*ano#\d+ = 2023", plan)
    assert "EqualTo(tipo_do_obito,Fetais)" in plan
    assert "codigo:string" not in plan


def test_report_from_certificates_reads_only_required_tables_and_columns(
    spark, odd_dir
):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = plan_of(report(spark, odd_dir, Selection(year=2023)))
    assert "infant_deaths" not in plan
    assert "atestado" not in plan
    assert "SortMergeJoin" not in plan


class TestShares:
    P, Q, J, OTHER = (
        "principais_p00_p04",
        "principais_q00_q99",
        "principais_j00_j99",
        "principais_outros",
    )
    DEATHS = (
        ("AA", 2020, P, 1),
        ("AA", 2020, Q, 2),
        ("AA", 2020, OTHER, 13),
        ("AA", 2021, P, 3),
        ("BB", 2020, P, 4),
        ("BB", 2021, J, 1),
        (None, 2022, Q, 5),
    )

    def compare(self, spark, **filters) -> dict:
        facts = [
            make_fact_row(n, uf=uf, ano=year, grupo_principais=cause)
            for uf, year, cause, n in self.DEATHS
        ]
        states_df = make_df(spark, "estado string, uf string", [("Alfa", "AA")])
        selection = Selection(level="Estadual", state="Alfa", **filters)
        rows = shares.compare_with_country(
            make_df(spark, FACT_SCHEMA, facts), selection, states_df
        ).collect()
        return {
            (year, label.lstrip("(")[0]): (local, national)
            for year, label, local, national in rows
        }

    def test_missing_cell_is_zero_but_missing_year_or_cause_is_null(self, spark):
        assert self.compare(spark) == {
            (2020, "P"): (6.2, 25.0),
            (2020, "Q"): (12.5, 10.0),
            (2020, "J"): (None, 0.0),
            (2020, "D"): (81.2, 65.0),
            (2021, "P"): (100.0, 75.0),
            (2021, "Q"): (0.0, 0.0),
            (2021, "J"): (None, 25.0),
            (2021, "D"): (0.0, 0.0),
            (2022, "P"): (None, 0.0),
            (2022, "Q"): (None, 100.0),
            (2022, "J"): (None, 0.0),
            (2022, "D"): (None, 0.0),
        }

    def test_unselected_causes_are_aggregated_before_rounding(self, spark):
        assert self.compare(spark, causes=[self.P])[2020, "D"] == (93.8, 75.0)

    def test_empty_cause_selection_groups_all_deaths_as_other(self, spark):
        assert self.compare(spark, causes=[])[2020, "D"] == (100.0, 100.0)
