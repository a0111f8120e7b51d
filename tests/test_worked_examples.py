"""Test jobs on small synthetic datasets against manually calculated results."""

from datetime import UTC, date, datetime

import pytest

from natalens.plans import (
    choices,
    indicators,
    links,
    modelling,
    preparation,
    quality,
    releases,
    shares,
)
from tests.support import collect_sorted_rows, write_registry

FETAL, INFANT = "SIM-DOFET", "SIM-DOINF"
INFECTIOUS = "principais_a00_b99"
CONGENITAL = "principais_q00_q99"
OTHER = "principais_outros"
LIGHT = "< 1500 g"
HEAVY = "≥ 2500 g"
UNWEIGHED = "Sem informação"


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given tables, apply an optional ``where`` and ``select``, and return sorted, rounded rows."""

    def run_job(job, where="true", select="*", **tables) -> list[tuple]:
        result_df = (
            job(spark, write_registry(tmp_path / job.__name__, **tables))
            .filter(where)
            .select(*select.split())
        )
        return [
            tuple(
                round(value, 3) if isinstance(value, float) else value for value in row
            )
            for row in collect_sorted_rows(result_df)
        ]

    return run_job


def birth(code="110001", name="Vila", uf="ST", region="Sul", **fields) -> dict:
    residence = {
        "res_codigo_adotado": code,
        "res_munnome": name,
        "res_sigla_uf": uf,
        "res_regiao": region,
    }
    return {"numerodn": 0, "dtnasc": "01012020", **residence, **fields}


def death(year=2020, cause=None, **fields) -> dict:
    defaults = {
        "numerodo": 0,
        "codmunres": "110001",
        "peso": "900",
        "received_at": at(2020, 2, 1),
    }
    return {**defaults, "dtobito": f"0101{year}", "causabas": cause, **fields}


def at(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def change(
    update_id: int,
    certificate_id: int,
    action: str,
    change_day: int,
    release_month: int,
    **fields,
) -> dict:
    dates = {
        "changed_at": at(2026, 1, change_day),
        "released_on": date(2026, release_month, 1),
    }
    return {
        "update_id": update_id,
        "sistema": INFANT,
        "numerodo": certificate_id,
        "acao": action,
        **dates,
        **fields,
    }


def test_rates_use_their_own_denominators_and_are_null_for_zero_denominator(run):
    tables = {
        "births": [birth(peso="900")] * 4 + [birth(None)],
        "fetal_deaths": [death()],
        "infant_deaths": [death(idade="203"), death(), death(2021, idade="210")],
    }
    assert run(indicators.mortality_rates, **tables) == [
        ("110001", 2020, 4, 1, 1, 2, 200, 250, 500),
        ("110001", 2021, 0, 0, 1, 1, None, None, None),
    ]
    assert run(indicators.perinatal_mortality, **tables) == [
        ("11", 2020, LIGHT, 4, 1, 1, 400)
    ]


def test_rate_ratios_require_positive_baseline(run):
    births = [birth(peso="900", racacor=race) for race in "111122"]
    births += [birth(peso="3000", racacor=race) for race in "12"]
    deaths = [death(idade="201", racacor=race) for race in "1247"] + [
        death(idade="201", racacor="2", peso="3000")
    ]
    columns = "faixa_de_peso racacor rate rate_ratio"
    assert run(
        indicators.weight_race_mortality,
        select=columns,
        births=births,
        infant_deaths=deaths,
    ) == [
        (LIGHT, "Branca", 250, 1),
        (LIGHT, "Parda", None, None),
        (LIGHT, "Preta", 500, 2),
        (HEAVY, "Branca", 0, None),
        (HEAVY, "Preta", 1000, None),
    ]


def test_smoothing_shrinks_municipal_rates_towards_state_rate(run):
    # State 11 has rate 0.3 and variance (2 * 10 * 0.09 - 2 * 0.3) / 20 = 0.06, giving a weight of 0.06 / 0.09.
    births = [birth(code) for code in ("110001", "110002") for _ in range(10)] + [
        birth("220001")
    ] * 4
    deaths = [death()] * 6 + [death(codmunres="220001"), death(codmunres="no births")]
    assert run(
        indicators.smoothed_municipal_rates, births=births, infant_deaths=deaths
    ) == [
        ("110001", 10, 6, 600, 0.667, 500),
        ("110002", 10, 0, 0, 0.667, 100),
        ("220001", 4, 1, 250, 0, 250),
    ]


def test_leading_causes_break_ties_by_code_and_include_null_causes_in_total(run):
    deaths = [death(cause=cause) for cause in ("Q00", "Q00", "B00", "A00", *[None] * 4)]
    columns = "rank_no causabas porc_obitos"
    ranked_rows = run(
        indicators.leading_causes, select=columns, births=[birth()], fetal_deaths=deaths
    )
    assert ranked_rows == [(1, "Q00", 25), (2, "A00", 12.5), (3, "B00", 12.5)]


def test_yearly_change_fills_missing_years_with_zero(run):
    deaths = [death(year) for year in (2012, 2012, 2013, 2024, 2026)]
    query_args = (
        "ano IN (2012, 2013, 2014, 2024, 2026)",
        "ano obitos change change_percent preliminary",
    )
    assert run(
        indicators.yearly_change, *query_args, births=[birth()], fetal_deaths=deaths
    ) == [
        (2012, 2, None, None, False),
        (2013, 1, -1, -50, False),
        (2014, 0, -1, -100, False),
        (2024, 1, 1, None, True),
    ]


def test_share_trends_treat_absent_cause_as_zero_and_require_two_years(run):
    fetal_deaths = [
        death(2021, "A00"),
        death(2023, "A00"),
        death(2023, "Q00"),
        death(2024, "Q00"),
    ]
    tables = {
        "births": [birth()],
        "fetal_deaths": fetal_deaths,
        "infant_deaths": [death(idade="301")],
    }
    assert run(
        indicators.cause_share_trends,
        select="grupo_principais n_years slope share_2025",
        **tables,
    ) == [
        (INFECTIOUS, 2, -25, 0),
        (OTHER, 1, None, None),
        (CONGENITAL, 2, 25, 100),
    ]


def test_survival_censors_infants_with_incomplete_follow_up(run):
    birth_dates = {
        1: "29122025",
        2: "29122025",
        3: "29122025",
        4: "30122025",
        5: "01012026",
    }
    births = [
        birth(numerodn=birth_id, dtnasc=date_str)
        for birth_id, date_str in [*birth_dates.items(), (1, "30122025")]
    ]
    death_dates = [
        (1, "28122025"),
        (1, "29122025"),
        (1, "30122025"),
        (2, "31122025"),
        (2, "31122025"),
        (3, "01012026"),
    ]
    deaths = [
        death(numerodn=birth_id, dtobito=date_str) for birth_id, date_str in death_dates
    ]
    assert run(
        indicators.birth_cohort_survival, births=births, infant_deaths=deaths
    ) == [
        (2025, UNWEIGHED, 0, 4, 1, 0.75),
        (2025, UNWEIGHED, 1, 3, 0, 0.75),
        (2025, UNWEIGHED, 2, 2, 1, 0.375),
    ]


def test_reporting_delay_uses_discrete_percentiles_in_utc_days(run):
    received_times = [
        at(2019, 12, 31, 23),
        at(2020, 1, 3, 1),
        at(2020, 1, 11),
        at(2020, 1, 31),
    ]
    deaths = [death(received_at=timestamp) for timestamp in received_times] + [
        death(dtobito="31022020")
    ]
    assert run(quality.reporting_delay, fetal_deaths=deaths) == [
        (FETAL, 2020, "11", 4, 2, 30, 1)
    ]


def test_nowcast_divides_by_historical_completeness_at_same_lag(run):
    # Finalized years have reporting lags of 1, 2, 2 and 9 months. The as-of month is March 2025.
    finalized = [death(received_at=at(2020, month, 1)) for month in (2, 3, 3, 10)] + [
        death(received_at=at(2019, 1, 1))
    ]
    recent = [
        death(dtobito=f"15{month}2025", received_at=at(2025, 3, 20))
        for month in ("01", "01", "01", "02", "03")
    ]
    assert run(
        quality.nowcast_preliminary_years,
        fetal_deaths=finalized + recent,
        infant_deaths=recent[-1:],
    ) == [
        (FETAL, 2025, 1, 3, 0.75, 4),
        (FETAL, 2025, 2, 1, 0.25, 4),
        (FETAL, 2025, 3, 1, 0, None),
        (INFANT, 2025, 3, 1, None, None),
    ]


def test_completeness_distinguishes_missing_from_unknown(run):
    deaths = [death(peso=grams, racacor="9") for grams in (None, "  ", "9999", "XXXX")]
    columns = "field n_missing n_unknown complete_percent"
    assert run(quality.field_completeness, select=columns, fetal_deaths=deaths) == [
        ("causabas", 4, 0, 0),
        ("peso", 2, 1, 25),
        ("racacor", 0, 4, 0),
        ("semagestac", 4, 0, 0),
    ]


def test_audits_report_where_deaths_are_dropped_or_duplicated(run):
    unmatched = death(codmunres="119999")
    miscarriage = death(peso="499", semagestac="99")
    tables = {
        "births": [birth(), birth(name="VILA", region=None)],
        "fetal_deaths": [death(), death(racacor="7"), unmatched, miscarriage],
    }
    assert run(quality.count_reconciliation, **tables) == [(FETAL, 2020, 4, 3, 5, 1)]
    assert run(quality.municipality_match_audit, **tables) == [
        ("110001", 2, 2, "multiplied", 2),
        ("119999", 0, 1, "unmatched", 0),
    ]
    assert run(quality.fetal_inclusion_audit, **tables) == [
        (2020, "11", False, False, False, False, 1),
        (2020, "11", False, None, True, True, 3),
    ]


def test_resent_certificate_counts_once_in_year_of_latest_version(run):
    deaths = [death(numerodo=death_id) for death_id in (1, 1, 2)] + [
        death(2019, numerodo=2, received_at=at(2019, 5, 1))
    ]
    assert run(quality.resend_overcount, fetal_deaths=deaths) == [
        ("Fetais", 2019, 1, 0, None),
        ("Fetais", 2020, 3, 2, 50),
    ]


def test_nested_icd_groups_count_all_matches_but_assign_to_first_group(run):
    ranges = [
        (1, "C00", "C97"),
        (2, "C00", "C14"),
        (3, "C10", "C10"),
        (4, "D00", "D09"),
    ]
    tables = {
        "icd_groups": [(*bounds, "title") for bounds in ranges],
        "icd_categories": [("C50", "title")],
        "fetal_deaths": [
            death(cause=cause) for cause in ("C101", "C109", "C50", "Z00", None)
        ],
    }
    assert run(links.icd_group_tree, **tables) == [
        (1, None, 1, 0, 3, 3),
        (2, 1, 1, 1, 2, 0),
        (3, 2, 1, 2, 2, 0),
        (4, None, 4, 0, 0, 0),
    ]
    assert run(quality.unlisted_cause_ranges, **tables) == [
        ("C10", 2, None, 1),
        ("Z00", 1, None, None),
    ]


def test_repair_uses_latest_valid_value_per_field(spark, tmp_path):
    original = death(
        cause="p02.1", dtobito="1022020", codmunres=" 1100017", peso="1e3", racacor="4"
    )
    resent = death(
        cause="P02X",
        dtobito="31/02/2020",
        codmunres="999999",
        peso="9999",
        received_at=at(2020, 3, 1),
    )
    deaths = [
        original,
        resent | {"racacor": "2"},
        resent | {"racacor": "1"},
        death(numerodo=1, dtobito="2020-12-31"),
    ]
    lookups = {
        "births": [birth()],
        "icd_categories": [("P02", "title")],
        "icd_subcategories": [("P021", "title")],
    }
    raw_dir = write_registry(tmp_path / "raw", fetal_deaths=deaths, **lookups)

    assert collect_sorted_rows(
        quality.repair_certificates(spark, raw_dir, str(tmp_path))
    ) == [
        (FETAL, 0, 3, date(2020, 2, 1), "110001", "P02", 1000, "1", None, None, None),
        (FETAL, 1, 1, date(2020, 12, 31), "110001", None, 900, None, None, None, None),
    ]
    log_df = spark.read.parquet(str(tmp_path / "repair_log")).filter("numerodo = 0")
    assert collect_sorted_rows(
        log_df.select("field", "raw_text", "new_text", "action").distinct()
    ) == [
        ("causabas", "P02X", "P02", "repaired"),
        ("causabas", "p02.1", "P021", "repaired"),
        ("codmunres", " 1100017", "110001", "repaired"),
        ("codmunres", "999999", None, "discarded"),
        ("dtobito", "1022020", "01022020", "repaired"),
        ("dtobito", "31/02/2020", None, "discarded"),
        ("peso", "9999", None, "discarded"),
    ]


def test_reverted_municipality_name_starts_new_validity_period(run):
    yearly_names = [
        (2015, "Velha"),
        (2016, "Velha"),
        (2016, None),
        (2018, "Nova"),
        (2018, "Velha"),
        (2020, "Velha"),
    ]
    births = [birth(name=name, dtnasc=f"0101{year}") for year, name in yearly_names]
    deaths = [
        death(2010),
        death(2017),
        death(2020),
        death(dtobito="00002019"),
        death(codmunres="119999"),
    ]
    assert run(
        preparation.municipality_name_history, births=births, infant_deaths=deaths
    ) == [
        ("110001", date(2015, 1, 1), date(2018, 1, 1), "Velha", "ST", "Sul", 2),
        ("110001", date(2018, 1, 1), date(2020, 1, 1), "Nova", "ST", "Sul", 0),
        ("110001", date(2020, 1, 1), None, "Velha", "ST", "Sul", 1),
    ]


def test_ill_defined_deaths_are_redistributed_by_naive_bayes(run):
    # Only the weight band varies. Under 1500 g, infections score 2 * 3/4 and anomalies 1 * 1/3, a 9:2 ratio.
    deaths = [
        death(cause="A00"),
        death(cause="A00"),
        death(cause="Q00", peso="3000"),
        death(2021, "R99"),
        death(2021),
    ]
    assert run(modelling.reassign_ill_defined_causes, infant_deaths=deaths) == [
        (2020, INFECTIOUS, 2, 0),
        (2020, CONGENITAL, 1, 0),
        (2021, INFECTIOUS, 0, 1.636),
        (2021, CONGENITAL, 0, 0.364),
    ]


def test_unknown_race_is_redistributed_within_weight_band_with_uniform_fallback(run):
    deaths = [death(racacor=race) for race in "11149997"] + [death(peso="3000")]
    query_args = "obitos > 0.001", "faixa_de_peso racacor obitos"
    assert run(
        modelling.redistribute_unknown_weight_race, *query_args, fetal_deaths=deaths
    ) == [
        (LIGHT, "Branca", 6),
        (LIGHT, "Parda", 2),
        *(
            (HEAVY, race, 0.2)
            for race in ("Amarela", "Branca", "Indígena", "Parda", "Preta")
        ),
    ]


def test_releases_apply_updates_and_deletes_but_ignore_stale_changes(run):
    updated_fields = {"dtobito": "01012025", "codmunres": "110001", "peso": "900"}
    tables = {
        "infant_deaths": [death(2024, numerodo=death_id) for death_id in (1, 1, 2, 3)],
        "death_updates": [
            change(1, 1, "A", 20, 2, **updated_fields),
            change(2, 1, "E", 10, 3),
            change(3, 2, "E", 10, 3),
            change(4, 9, "I", 10, 3),
        ],
    }
    february = date(2026, 2, 1)
    march = date(2026, 3, 1)
    assert run(releases.counts_as_of_release, **tables) == [
        (february, INFANT, 2024, 2, -2),
        (february, INFANT, 2025, 1, 1),
        (march, INFANT, 2024, 1, -3),
        (march, INFANT, 2025, 1, 1),
        (march, INFANT, None, 1, 1),
    ]
    assert run(
        releases.compare_fact_releases, select="ano obitos in_old in_new", **tables
    ) == [
        (2024, 1, False, True),
        (2024, 4, True, False),
        (2025, 1, False, True),
    ]


def test_choices_use_portuguese_collation_and_flag_selections_without_records(run):
    tables = {
        "state_lookup": [
            (" Óbidos\t", "ST"),
            ("Óbidos", "ST"),
            ("Pará", None),
            (" ", "XX"),
        ],
        "births": [birth("1", "Zeta"), birth("2", "Água"), birth("3", "Sem Óbitos")],
        "infant_deaths": [
            death(2025, codmunres="1", idade=age) for age in ("201", "210")
        ]
        + [death(codmunres="2")],
    }
    assert run(choices.state_choices, **tables) == [("Pará", 2), ("Óbidos", 1)]
    assert run(choices.municipality_choices, **tables) == [
        ("Óbidos", "Zeta", 2),
        ("Óbidos", "Água", 1),
    ]
    assert run(choices.year_bounds, **tables) == [(2020, 2025)]
    assert run(
        choices.selection_availability, "tipo_do_obito = 'Neonatais'", **tables
    ) == [
        ("ST", "Zeta", "Neonatais", 2, None),
        (
            "ST",
            "Água",
            "Neonatais",
            0,
            "Não existem registros de óbitos neonatais para os filtros selecionados.",
        ),
    ]


def test_municipality_with_null_region_counts_in_state_but_not_national_total(run):
    births = [birth(), birth("2", "Ilha", region=None)]
    deaths = [death(), death(peso="3000"), death(codmunres="2"), death(racacor="7")]
    query_args = (
        "faixa_de_peso = 'Todas' AND racacor = 'Todas'",
        "nivel municipio obitos",
    )
    assert run(
        choices.selection_totals, *query_args, births=births, fetal_deaths=deaths
    ) == [
        ("Estadual", None, 3),
        ("Municipal", "Ilha", 1),
        ("Municipal", "Vila", 2),
        ("Nacional", None, 2),
    ]


def test_national_baseline_for_local_shares_includes_unmatched_deaths(run):
    local_deaths = [death(cause=cause) for cause in ("A00", "Q00", None)]
    unmatched_deaths = [
        death(year, "A00", codmunres="?") for year in (2020, 2021, 2021)
    ]
    tables = {
        "births": [birth()],
        "fetal_deaths": local_deaths + unmatched_deaths,
        "state_lookup": [("São Tervino", "ST")],
    }
    cause_filter = "grupo_principais LIKE '(A00%'"
    comparison_rows = run(
        shares.share_comparison_all_municipalities,
        cause_filter,
        "ano porc_obitos br_porc_obitos",
        **tables,
    )
    stacked_rows = run(
        shares.stacked_chart_series,
        cause_filter,
        "ano stacked_percent n_causes n_years",
        **tables,
    )
    assert comparison_rows == [(2020, 33.3, 50), (2021, None, 100)]
    assert stacked_rows == [(2020, 33.333, 3, 2), (2021, None, 3, 2)]
    assert run(shares.municipal_cause_divergence, **tables) == [
        ("ST", "Vila", "Fetais", 3, 33.333, OTHER, 16.667)
    ]


def test_record_linkage_prefers_birth_id_over_attributes(run):
    attrs = {"dtnasc": "01012020", "sexo": "1", "idademae": "30"}
    births = [
        birth(numerodn=birth_id, peso=grams, **attrs)
        for birth_id, grams in [(1, "900"), (1, "900"), (2, "800"), (3, "800")]
    ]
    join_keys = [(2, "900"), (99, "900"), (None, "800"), (None, None)]
    deaths = [
        death(numerodo=i, numerodn=birth_id, peso=grams, **attrs)
        for i, (birth_id, grams) in enumerate(join_keys)
    ]
    assert run(
        links.link_deaths_to_births,
        births=[*births, birth(**attrs)],
        infant_deaths=deaths,
    ) == [
        (0, 2, "number"),
        (1, 1, "attributes"),
        (2, None, "ambiguous"),
        (3, None, "none"),
    ]


def test_duplicates_cluster_transitively_on_non_null_birth_ids_and_attributes(run):
    attrs = {"dtnasc": "01012020", "sexo": "1", "idademae": "30"}
    deaths = [
        death(numerodo=3, numerodn=7),
        death(numerodo=2, numerodn=7, **attrs),
        death(numerodo=1, **attrs),
    ]
    deaths += [
        death(numerodo=4),
        death(numerodo=5),
        *[death(numerodo=6, numerodn=8)] * 2,
    ]
    assert run(links.duplicate_death_clusters, infant_deaths=deaths) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
    ]


def test_lift_excludes_certificates_without_cause_mentions(run):
    mentions = (
        ["P021/Q00*P029"] * 5
        + ["P02"] * 5
        + ["A00//Q00"] * 4
        + ["A00"] * 14
        + ["/", None]
    )
    deaths = [death(atestado=text) for text in mentions]
    assert run(links.cause_co_mentions, fetal_deaths=deaths) == [
        ("P02", "Q00", 5, 10, 9, 1.556)
    ]


def test_referral_cycles_resolve_to_lowest_municipality_code(run):
    flows = ["ac", "ad", "cb", "bc", "xy"]
    deaths = [
        death(codmunres=origin, codmunocor=destination) for origin, destination in flows
    ] + [death()]
    assert run(links.referral_catchments, fetal_deaths=deaths) == [
        ("a", 2, "c", "b", 1, 4),
        ("b", 1, "c", "b", 0, 4),
        ("c", 1, "b", "b", 0, 4),
        ("d", 0, "d", "d", 0, 0),
        ("x", 1, "y", "y", 1, 1),
        ("y", 0, "y", "y", 0, 1),
    ]


def test_repair_ranks_null_received_at_last(run):
    deaths = [
        death(racacor="1", received_at=None),
        death(racacor="2", received_at=at(2020, 3, 1)),
    ]
    assert run(quality.repair_certificates, select="racacor", fetal_deaths=deaths) == [
        ("2",)
    ]


def test_alert_stays_active_while_cusum_is_at_least_five(run):
    def make_birth(code: str, date_str: str, grams: str = "900") -> dict:
        return {"res_codigo_adotado": code, "dtnasc": date_str, "peso": grams}

    def make_death(code: str | None, date_str: str, grams: str = "900") -> dict:
        return {"codmunres": code, "dtobito": date_str, "peso": grams}

    # In finalized years, mortality under 1500 g is 50%. No births are >= 2500 g, so that band has zero expected deaths.
    births = (
        [make_birth("A", "01012012")] * 2
        + [make_birth("A", "01042024")] * 2
        + [make_birth("A", "01052024", "3000")]
    )
    births += [make_birth("A", "01062024")] * 20 + [
        make_birth("B", "31022020"),
        make_birth("B", "01012011"),
    ]
    deaths = [
        make_death("C", "01012013"),
        make_death(None, "01012013"),
        make_death("A", "1012024"),
        make_death("C", "01012013", "3000"),
    ]
    deaths += [make_death("A", "15022024")] * 8 + [make_death("A", "31052024")]
    tables = {"births": births, "infant_deaths": deaths}

    rows = run(indicators.excess_mortality_alerts, **tables)

    assert len(rows) == 168
    assert [row for row in rows if any(row[3:])] == [
        ("A", 2012, 1, 0, 1, 0, 0),
        ("A", 2024, 2, 8, 0, 5.545, 1),
        ("A", 2024, 3, 0, 0, 5.545, 2),
        ("A", 2024, 4, 0, 1, 4.545, 0),
        ("A", 2024, 5, 1, 0, 5.238, 1),
        ("A", 2024, 6, 0, 10, 0, 0),
    ]
