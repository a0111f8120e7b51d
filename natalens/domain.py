"""Reference codes and labels for the death registry.

Labels are in Portuguese to match the stored tables and downloads.
"""

# The registry's two information systems.
FETAL_SYSTEM = "SIM-DOFET"
INFANT_SYSTEM = "SIM-DOINF"
SYSTEMS = (FETAL_SYSTEM, INFANT_SYSTEM)

# Death types. Four are stored; NEONATAL is only a filter option that covers both early and late neonatal deaths.
FETAL = "Fetais"
EARLY_NEONATAL = "Neonatais precoces"
LATE_NEONATAL = "Neonatais tardios"
NEONATAL = "Neonatais"
POST_NEONATAL = "Pós-neonatais"
STORED_TYPES_BY_CHOICE = {
    FETAL: (FETAL,),
    EARLY_NEONATAL: (EARLY_NEONATAL,),
    LATE_NEONATAL: (LATE_NEONATAL,),
    NEONATAL: (EARLY_NEONATAL, LATE_NEONATAL),
    POST_NEONATAL: (POST_NEONATAL,),
}

# Birth-weight bands in display order.
KNOWN_WEIGHT_BANDS = ("< 1500 g", "1500 a 1999 g", "2000 a 2499 g", "≥ 2500 g")
UNKNOWN_WEIGHT_BAND = "Sem informação"
WEIGHT_BANDS = (*KNOWN_WEIGHT_BANDS, UNKNOWN_WEIGHT_BAND)

# Race codes and their labels in display order.
RACE_BY_CODE = {
    "1": "Branca",
    "2": "Preta",
    "3": "Amarela",
    "4": "Parda",
    "5": "Indígena",
    "9": "Ignorado",
}
RACES = tuple(RACE_BY_CODE.values())
KNOWN_RACES, UNKNOWN_RACE = RACES[:-1], RACES[-1]

# Sentinel codes that mark a death certificate field as unknown.
UNKNOWN_CODES = {"peso": "9999", "racacor": "9", "semagestac": "99"}

# Geographic levels, the key columns for each level, and the country's regions.
NATIONAL = "Nacional"
STATE = "Estadual"
MUNICIPAL = "Municipal"
PLACE_KEYS = {
    NATIONAL: ("regiao",),
    STATE: ("uf", "regiao"),
    MUNICIPAL: ("municipio", "uf", "regiao"),
}
REGIONS = ("Norte", "Nordeste", "Centro-Oeste", "Sudeste", "Sul")

# Finalized years no longer change; preliminary years are still revised by monthly releases.
FINALIZED_YEARS = range(2012, 2024)
PRELIMINARY_YEARS = range(2024, 2026)

# Main causes as (first ICD-10 category, last category, title). Published titles are kept verbatim,
# including the trailing space in P80-P83.
MAIN_CAUSES = (
    ("A00", "B99", "Infecciosas"),
    ("J00", "J99", "Respiratórias"),
    (
        "P00",
        "P04",
        "Fatores maternos e condições da gravidez, parto e trabalho de parto",
    ),
    ("P05", "P08", "Duração da gestação e crescimento fetal"),
    ("P10", "P15", "Traumatismo de parto"),
    ("P20", "P29", "Transtornos respiratórios e cardiovasculares do período fetal"),
    ("P35", "P39", "Infecções do período fetal"),
    ("P50", "P61", "Transtornos hemorrágicos e hematológicos"),
    ("P70", "P74", "Transtornos endócrinos e metabólicos transitórios"),
    ("P75", "P78", "Transtornos do aparelho digestivo"),
    ("P80", "P83", "Afecções comprometendo tegumento e regulação térmica "),
    ("P90", "P96", "Outros transtornos no período fetal"),
    ("Q00", "Q99", "Anomalias congênitas"),
)
OTHER_CAUSES = "principais_outros"


def cause_key(first: str, last: str) -> str:
    """Return the fact table key for the main cause covering this ICD-10 category range."""
    return f"principais_{first}_{last}".lower()


CAUSE_LABELS = {
    **{
        cause_key(first, last): f"({first}-{last}) {title}"
        for first, last, title in MAIN_CAUSES
    },
    OTHER_CAUSES: "Demais causas",
}
CAUSE_KEYS = tuple(CAUSE_LABELS)

# Shown in place of an empty report; format with the lowercase death type.
NO_RECORDS_MESSAGE = "Não existem registros de óbitos %s para os filtros selecionados."
