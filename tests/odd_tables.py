"""Small registry tables made up mostly of edge cases. All records and malformed values are synthetic."""

import json
import random
from datetime import UTC, date, datetime, timedelta

PLACES = [
    ("602376", "Vila Brandélia", "ST", "Sudeste"),
    ("602376", "VILA BRANDÉLIA", "ST", "Sudeste"),
    ("602376", "Vila Brandélia", "ST", None),
    ("601111", "Água d'Oeste - Sul", "ST", "Sudeste"),
    ("602222", 'Agua "Nova"; 2 ', "S2", "Sudeste"),
    ("711111", "Vila Brandélia", "GV", "Norte"),
    ("712222", "NA", "GV", "Nordeste"),
    ("811111", "", "NA", "sul"),
    ("812222", "Linha\nDupla", "", "Sul"),
    ("911111", None, "GV", "Norte"),
    ("", "100% #1", "GV", "Centro-Oeste"),
    (None, "Ignorado", None, None),
]
CODES = [place[0] for place in PLACES] + ["999999", "6023761", "NA", "6"]
DAYS = [
    f"{day:02d}{month:02d}{year}"
    for day, month in [(1, 1), (31, 12)]
    for year in (2012, 2021, 2024, 2025)
]
DAYS += ["15062022", "15062023"] * 4
DAYS += [
    "29022024",
    "29022023",
    "1012023",
    "00002019",
    "0101XXXX",
    "01/02/2022",
    "01011899",
    "01012023\n",
    "",
    None,
]
CAUSES = [
    "P021",
    "P04",
    "P209",
    "P83",
    "Q249",
    "A09",
    "B99",
    "J18",
    "R95",
    "R99",
    "C101",
] * 2
CAUSES += ["P02.1", "p021", " P02", "P0", "AX1", "B", "NA", "Z99", "É00", "", None]
WEIGHTS = [
    "499",
    "500",
    "1499.5",
    "1500",
    "1999",
    "2000",
    "2500",
    "3300",
    "0500",
    " 2500 ",
    "1e3",
    ".5e4",
    "+800.",
]
WEIGHTS += [
    "9999",
    "0",
    "-1",
    "NaN",
    "Infinity",
    "12D",
    "1,5",
    "\t900",
    "900\n",
    "٩٠٠",
    "",
    None,
]
RACES = ["1", "2", "3", "4", "4", "4", "5", "9", "7", " 4", "", None]
WEEKS = ["21", "21.5", "22", "38", "99", "99.0", "XX", " ", None]
GESTATION_BANDS = ["1", "2", "5", "9", "01", "", None]
AGES = ["005", "206", "206.9", "207", "227.5", "228", "311", "999", "2XX", None]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    return {
        "births": _with_duplicates([_make_birth(rng) for _ in range(400)]),
        "fetal_deaths": _with_duplicates([_make_certificate(rng) for _ in range(900)]),
        "infant_deaths": _with_duplicates([_make_certificate(rng) for _ in range(900)]),
        "death_updates": _with_duplicates(
            [_make_update(rng, update_id) for update_id in range(300)]
        ),
        "landed_extracts": _make_extracts(rng),
        "place_responses": _make_responses(),
        **_make_code_lists(),
        "state_lookup": [
            {"uf": name, "sigla_uf": abbreviation}
            for name, abbreviation in [
                ("São Tervino", "ST"),
                ("São Tervino", "ST"),
                ("\tSão Tervino ", " S2"),
                ("SAO TERVINO", "ST"),
                ("Galvínia", "GV\t"),
                ("Galvínia", None),
                ("Águas Velmas", "NA"),
                ("Águas-Velmas", ""),
                ("NA", "GV"),
                (" ", "GV"),
                (None, None),
            ]
        ],
    }


def _with_duplicates(rows: list[dict]) -> list[dict]:
    """Append duplicates of the first row so that they make up a third of the table."""
    return rows + rows[:1] * (len(rows) // 2)


def _make_birth_attributes(rng: random.Random) -> dict:
    return {
        "dtnasc": rng.choice(["01012021", "01012021", "01012023", "0101XXXX", None]),
        "sexo": rng.choice(["1", "1", "2", None]),
        "idademae": rng.choice(["25", "25", "99", None]),
    }


def _make_birth(rng: random.Random) -> dict:
    columns = ("res_codigo_adotado", "res_munnome", "res_sigla_uf", "res_regiao")
    place = dict(zip(columns, rng.choice(PLACES), strict=True))
    apgar = rng.choice(["0", "9", "99", None])
    return {
        **_make_content_fields(rng),
        **_make_birth_attributes(rng),
        **place,
        "numerodn": rng.randrange(600),
        "apgar5": apgar,
    }


def _make_content_fields(rng: random.Random) -> dict:
    choices = {
        "dtobito": DAYS,
        "codmunres": CODES,
        "causabas": CAUSES,
        "peso": WEIGHTS,
        "racacor": RACES,
        "gestacao": GESTATION_BANDS,
        "semagestac": WEEKS,
        "idade": AGES,
    }
    return {field: rng.choice(values) for field, values in choices.items()}


def _make_certificate(rng: random.Random) -> dict:
    cause_codes = [
        code
        for code in rng.choices(CAUSES, k=rng.choice([0, 1, 2, 3, 40]))
        if code is not None
    ]
    return {
        **_make_content_fields(rng),
        **_make_birth_attributes(rng),
        "numerodo": rng.randrange(700),
        "numerodn": rng.choice([rng.randrange(600), rng.randrange(600), None]),
        "codmunocor": rng.choice([*CODES, "500000"]),
        "atestado": rng.choice(
            ["/".join(cause_codes), "*".join(cause_codes) + "/", None]
        ),
        "received_at": datetime(
            rng.randrange(2022, 2027),
            rng.choice([1, 7]),
            1,
            rng.choice([0, 23]),
            tzinfo=UTC,
        ),
    }


def _make_update(rng: random.Random, update_id: int) -> dict:
    action = rng.choice("IAAE")
    return {
        **({} if action == "E" else _make_content_fields(rng)),
        "update_id": update_id,
        "sistema": rng.choice(["SIM-DOFET", "SIM-DOINF"] * 5 + ["SIM-DO"]),
        "numerodo": rng.randrange(640, 720),
        "acao": action,
        "changed_at": datetime(2026, 1, 1, tzinfo=UTC)
        + timedelta(days=rng.randrange(3)),
        "released_on": rng.choice(
            [date(2026, 2, 27), date(2026, 3, 27), date(2026, 4, 24)]
        ),
    }


def _make_extracts(rng: random.Random) -> list[dict]:
    headers = [
        '\ufeff"NUMERODO"; Peso ;GESTAÇÃO',
        "peso;PESO;idadeMae",
        '"a;b";;2 via',
        'idade;"% ""ok""";causabas',
    ]
    lines = [
        "1;2;3",
        '"1";"";" x "',
        '"a""b";"c;d";NA',
        "1;2",
        "1;2;3;4",
        '1;2;"3',
        "",
        " ",
        ";;",
        '"""";x;y',
    ]
    contents = [
        None,
        "",
        "\ufeff",
        "\n1",
        headers[0],
        headers[1] + "\r\n",
        'a;"b;c\n1;2',
    ]
    contents += [
        rng.choice(["\n", "\r\n"]).join([rng.choice(headers), *rng.choices(lines, k=8)])
        for _ in range(30)
    ]
    return [
        {
            "file_id": file_id,
            "sistema": rng.choice(["SIM-DOFET", "SIM-DOINF"]),
            "ano": rng.choice([2011, 2012, 2023, 2024]),
            "landed_at": datetime(2025, 1, 1, tzinfo=UTC),
            "content": content,
        }
        for file_id, content in enumerate(contents)
    ]


def _make_responses() -> list[dict]:
    columns = [
        {"name": name, "type": "text"}
        for name in ("code", "name", "uf", "region", "COUNT(1)")
    ]
    rows = [
        [602376, "Vila Brandélia", "ST", "Sudeste", 3],
        ["602376"],
        [],
        [1, None, "x", None, 5, 6],
    ]
    valid_body = json.dumps(
        {"columns": columns, "rows": rows + [[*place, 1] for place in PLACES]}
    )
    edge_case_payloads = [
        {"columns": columns[:3], "rows": rows},
        {"columns": [{}], "rows": [["unnamed"]]},
        {"columns": columns, "rows": []},
        {"columns": columns, "rows": [rows[0], None]},
        {"columns": columns, "rows": [rows[0], 7]},
        {"columns": ["code"], "rows": rows},
        {"columns": columns},
        {"error": {"reason": "timeout"}},
        [{"columns": columns, "rows": rows}],
        None,
    ]
    bodies = [
        valid_body,
        f" {valid_body}\n",
        valid_body[:-1],
        valid_body + "}",
        valid_body + "x",
        valid_body.replace('"', "'"),
        "",
        None,
    ]
    return [
        {
            "response_id": response_id,
            "fetched_at": datetime(2025, 1, 1, tzinfo=UTC),
            "body": body,
        }
        for response_id, body in enumerate(
            [*bodies, *map(json.dumps, edge_case_payloads)]
        )
    ]


def _make_code_lists() -> dict[str, list[dict]]:
    def make_range_rows(title_template: str, code_ranges: str) -> list[dict]:
        return [
            {
                "ord": ordinal,
                "catinic": code_range[:3],
                "catfim": code_range[4:],
                "descricao": title_template.format(code_range),
            }
            for ordinal, code_range in enumerate(code_ranges.split(), start=1)
        ]

    categories = {
        "A09": "Seqüela [x]",
        "B99": None,
        "C10": "NA",
        "J18": ' "a";b ',
        "R95": "é\r\nb",
        "Z00": "",
    }
    categories |= dict.fromkeys(["P02", "P04", "P20", "P83", "Q24"], "Afecção")
    return {
        "icd_chapters": make_range_rows(
            "Capítulo {} - [ü]", "P00-P96 A00-B99 C00-D48 Q00-Q99 J00-J99 A00-A09"
        ),
        "icd_groups": make_range_rows(
            '"{}";',
            "P20-P20 P00-P96 P00-P29 P00-P04 P02-P02 P02-P02 A00-C14 C00-C97 Q99-J00",
        ),
        "icd_categories": [
            {"cat": code, "descricao": title} for code, title in categories.items()
        ],
        "icd_subcategories": [
            {"subcat": code, "descricao": title}
            for code, title in {
                "P021": "[ü]",
                "P04": None,
                "Q249": "x",
                "Z99": "Órfã",
                "NA": "NA",
            }.items()
        ],
    }
