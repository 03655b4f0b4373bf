"""Builders for small raw test tables. All names and values are synthetic, including the malformed ones."""

import math
import random
import unicodedata
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from yieldloom.plans.run_logs import SUMMARY_HEADER
from yieldloom.sources.schemas import RAW_SCHEMAS

EARLY_ARRIVAL = datetime(2023, 12, 31, 23, 59, tzinfo=UTC)
LATE_ARRIVAL = datetime(2024, 1, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_NBSP = "\N{NO-BREAK SPACE}"

# The last two names sort in opposite orders by code point and by UTF-16 code unit.
SAMPLE_MUNICIPALITIES = [
    "Alto",
    "Água Boa",
    'Vale "Velho", Sul',
    "baixo",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "\N{EAR OF RICE}",
]


def make_raw_table(name: str, rows: list[dict]) -> pa.Table:
    """Build a table with the named raw schema, defaulting to sequential IDs and ``EARLY_ARRIVAL`` timestamps."""
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type])
        for column, data_type in map(str.split, RAW_SCHEMAS[name].split(","))
    )
    id_columns = [column for column in schema.names if column.endswith("_id")]
    records = [
        {"received_at": EARLY_ARRIVAL, **dict.fromkeys(id_columns, row_id), **row}
        for row_id, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(records, schema)


def write_sources(source_dir: Path, **tables: list[dict]) -> str:
    """Write every raw table as Parquet and return the directory path. Omitted tables are written empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for name in RAW_SCHEMAS:
        pq.write_table(
            make_raw_table(name, tables.get(name, [])), source_dir / f"{name}.parquet"
        )
    return str(source_dir)


def label(start_year: int) -> str:
    return f"{start_year % 100:02d}/{(start_year + 1) % 100:02d}"


def make_layer_name(town: str) -> str:
    return f"map_unida_{town.replace(' ', '_')}_1_2"


def make_dirty_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate tables with data quality issues, seasons spanning a century boundary and readings skewed to one town."""
    rng = random.Random(seed)
    seasons = [
        (town, start_year)
        for town in [*SAMPLE_MUNICIPALITIES, "Outside"]
        for start_year in (1998, 1999, 2000, 2021, 2023)
    ]
    seasons = [
        season for season in seasons if season[0] == "Alto" or rng.random() < 0.8
    ]
    return {
        "climate_readings": _make_dirty_climate(rng, seasons),
        "ndvi_readings": _make_dirty_ndvi(rng, seasons),
        "harvest_reports": _make_dirty_harvests(rng, seasons),
        "harvest_files": [
            {"file_name": f"bulletin_{n}.csv", "body": body}
            for n, body in enumerate(_BULLETINS)
        ],
        "climate_year_lines": _make_dirty_year_lines(rng),
        "run_log": _make_dirty_logs(rng),
        "study_municipalities": [
            {"municipality": town}
            for town in [*SAMPLE_MUNICIPALITIES, "Alto", "ALTO", "Nowhere"]
        ],
    }


def _maybe_corrupt(
    rng: random.Random, value, replacements: list, probability: float = 0.1
):
    return rng.choice(replacements) if rng.random() < probability else value


def _make_dirty_name(rng: random.Random, town: str) -> str | None:
    dirty_names = [
        f"\t{town}{_NBSP}",
        town.upper(),
        unicodedata.normalize("NFD", town),
        "",
        None,
    ]
    return _maybe_corrupt(rng, town, dirty_names)


def _make_dirty_date(rng: random.Random, day: date) -> str | None:
    dirty_dates = [
        "2023-02-29",
        "0000-10-01",
        f"{day}\n",
        f" {day}",
        f"{day}T00",
        "2023-9-1",
        "01/10/2023",
        "",
        None,
    ]
    return _maybe_corrupt(rng, str(day), dirty_dates, 0.03)


def _make_dirty_climate(
    rng: random.Random, seasons: list[tuple[str, int]]
) -> list[dict]:
    rows = []
    for town, start_year in seasons:
        first_offset = rng.randrange(-10, 90)
        n_days = rng.randrange(20, 110)
        offsets = (
            [*range(-5, 220), *range(0, 220, 3), *[40] * 100]
            if town == "Alto"
            else range(first_offset, first_offset + n_days)
        )
        for offset in offsets:
            measures = {
                "latitude": -23.0 - rng.randrange(3),
                "longitude": -51.0,
                "altitude": 500.0,
                "tmax": rng.choice([34.0, 34.1, 33.9, round(rng.uniform(8, 40), 1)]),
                "tmin": round(rng.uniform(-3, 22), 1),
                "tmed": round(rng.uniform(10, 36), 1),
                "rh": float(rng.randrange(40, 104)),
                "wind": None if town == "baixo" else round(rng.uniform(0, 8), 1),
                "rs": round(rng.uniform(2, 30), 1),
                "rain": (
                    None
                    if start_year == 2000 and town != "Alto"
                    else rng.choice([0.0, 0.0, 0.9, 1.0, 1.1, 14.2])
                ),
            }
            rows.append(
                {
                    "obs_date": _make_dirty_date(
                        rng, date(start_year, 9, 1) + timedelta(offset)
                    ),
                    "municipality": _make_dirty_name(rng, town),
                    "soil": _maybe_corrupt(
                        rng, "Clay", ["sand", "Ácido", "", None, None]
                    ),
                    "remark": _maybe_corrupt(rng, None, ["two\nlines"], 0.001),
                    "received_at": _maybe_corrupt(
                        rng,
                        EARLY_ARRIVAL,
                        [LATE_ARRIVAL],
                        {1999: 0.05, 2023: 0.5}.get(start_year, 0),
                    ),
                    **{
                        name: _maybe_corrupt(rng, value, [None, math.nan, -math.inf])
                        for name, value in measures.items()
                    },
                }
            )
    # Temperatures that cause division by zero or overflow in the vapour-pressure formula, dated a century out of range.
    for day, temperature in (("1899-10-10", -237.3), ("2099-10-10", -237.4)):
        invalid_measures = {"tmax": temperature, "tmed": temperature, "rh": 50.0}
        rows.append(
            {
                "obs_date": day,
                "municipality": "Alto",
                "soil": "Clay",
                **invalid_measures,
            }
        )
    rng.shuffle(rows)
    return rows


def _make_dirty_ndvi(rng: random.Random, seasons: list[tuple[str, int]]) -> list[dict]:
    rows = [
        {
            "obs_date": _make_dirty_date(
                rng, date(start_year, 8, 20) + timedelta(offset)
            ),
            "ndvi": _maybe_corrupt(
                rng, rng.uniform(-0.1, 0.9), [None, math.nan, -0.00001], 0.2
            ),
            "layer": _maybe_corrupt(
                rng,
                make_layer_name(town),
                [town, f" {town}_", "map_unida_", make_layer_name(town).upper(), None],
            ),
            "received_at": _maybe_corrupt(
                rng, EARLY_ARRIVAL, [LATE_ARRIVAL], 0.4 if start_year > 2020 else 0
            ),
        }
        for town, start_year in seasons
        for offset in range(0, 240, 4 if town == "Alto" else 16)
    ]
    date_outliers = [
        {"obs_date": f"{year}-10-01", "ndvi": 0.3, "layer": "Alto"}
        for year in (1899, 2099)
    ]
    return rows + rows[:50] + date_outliers


def _make_dirty_harvests(
    rng: random.Random, seasons: list[tuple[str, int]]
) -> list[dict]:
    bad_numbers = ["0", "-20", "12.480,5", "1d", "NaN", "Infinity", "0x10", "", None]
    rows = [
        {
            "season": _maybe_corrupt(
                rng,
                label(start_year),
                [f"{label(start_year)} ", f" +0{start_year + 1}", "", None],
            ),
            "municipality": _make_dirty_name(rng, town),
            "region": _maybe_corrupt(rng, "North", ["south", None], 0.3),
            "area": _maybe_corrupt(
                rng, f"{_NBSP}{rng.randrange(901, 1100, 2)} ", bad_numbers
            ),
            "production": _maybe_corrupt(
                rng, f"{rng.randrange(300, 4000)},{rng.randrange(10)}", bad_numbers
            ),
        }
        for town, start_year in seasons * 3
    ]
    min_yield_row = {
        "season": "21/22",
        "municipality": "Alto",
        "region": "North",
        "area": "1000",
        "production": "600",
    }
    return [*rows, *rows[:5], min_yield_row]


_BULLETINS = [
    'SAFRA,Município,REGIAO,AREA TOTAL,PRODUCAO\n23/24,Alto,,1000,"2900,5"\n\n24/25, baixo ,North,700,2000\n',
    "\N{BYTE ORDER MARK}SAFRA,Município,REGIAO,AREA TOTAL,PRODUCAO\r\n24/25,baixo,West,700,2100\r\n \r\n,baixo,W,7,21",
    'NOTE,"PRODUCAO",AREA TOTAL,Município,SAFRA,REGIAO,SAFRA\n"a, ""b""",90,30,"Vale ""Velho"", Sul",99/00,"",x',
    "SAFRA,Município,REGIAO,AREA TOTAL,PRODUCAO\n1,2,3\n98/99,Alto,N,1,2,3\n98/99,Alto,N,0,2\n98/99,Alto,N,9,31",
    "SAFRA;Município;REGIAO;AREA TOTAL;PRODUCAO\n23/24;Alto;North;1;2",
    "SAFRA,Municipio,REGIAO, AREA TOTAL,PRODUCAO\n23/24,Alto,North,1,2",
    "\nSAFRA,Município,REGIAO,AREA TOTAL,PRODUCAO\n23/24,Alto,North,1,2",
    "SAFRA,Município,REGIAO,AREA TOTAL,PRODUCAO",
    f'SAFRA,Município,REGIAO,AREA TOTAL,PRODUCAO\n22/23,"{"long, " * 9000}",North,3,10',
    "",
    None,
]


def _make_dirty_year_lines(rng: random.Random) -> list[dict]:
    lines = [
        "Data;Municipio;Chuva (mm);ETo (mm/d)",
        None,
        "",
        "2020-01-01;Alto",
        "2020-01-01;Alto;1;2;3",
    ]
    lines += [f"2020-01-01; {_NBSP};1;2", "2020-01-01;Alto;;"]
    for town in SAMPLE_MUNICIPALITIES[:4]:
        for year in (1997, 1999, 2000, 2020, 2023):
            for offset in rng.choices(range(365), k=90):
                rain = _maybe_corrupt(
                    rng, rng.choice(["0,0", "0,0", "0,0", " 3,5 ", "41.5"]), ["--", ""]
                )
                eto = [] if year == 1999 else [f"{rng.randrange(30)},4"]
                name = _make_dirty_name(rng, town) or ""
                lines.append(
                    ";".join(
                        [
                            _make_dirty_date(rng, date(year, 1, 1) + timedelta(offset))
                            or "",
                            name,
                            rain,
                            *eto,
                        ]
                    )
                )
    return [{"file_name": "year.csv", "line_text": line} for line in lines]


def _make_dirty_logs(rng: random.Random) -> list[dict]:
    scores = [
        "R²: 0.7100 | RMSE: 5.2 sc/ha",
        "R²: nan | RMSE: 1e1: x",
        "R²:-.5:x|RMSE:\t3",
    ]
    malformed_scores = [
        "R²: 0,7 | RMSE: 5 sc/ha",
        "R²: inf | RMSE: 5",
        "R² 1 | RMSE 2",
        "R²: 1",
        "R²: 1 | RMSE: 2 | more",
    ]
    models = [
        "rede_3camadas",
        "MÉDIA_móvel",
        "média_móvel",
        "two words",
        "d'ouro-x",
        "",
    ]
    other_lines = [
        SUMMARY_HEADER,
        f"t - INFO - {SUMMARY_HEADER} |",
        SUMMARY_HEADER,
        "t - info - a | b: 1 | c: 2",
        "",
        None,
    ]
    rows = [{"log_name": "silent.log", "line_text": f"t - INFO - early | {scores[0]}"}]
    for _ in range(600):
        result_line = f"t - INFO - {rng.choice(models)} | {rng.choice(scores * 3 + malformed_scores)}"
        log_name = _maybe_corrupt(
            rng, "busy.log", [f"run_{i}.log" for i in range(25)], 0.65
        )
        rows.append(
            {
                "log_name": log_name,
                "line_text": _maybe_corrupt(rng, result_line, other_lines, 0.2),
            }
        )
    return rows


def make_learnable_tables(
    n_towns: int = 30, held_out_factor: float = 1.0
) -> dict[str, list[dict]]:
    """Generate tables in which yield increases with NDVI and decreases with temperature.

    ``held_out_factor`` scales only the last season's production.
    """
    rng = random.Random(11)
    towns = [f"Town N{i}" for i in range(n_towns)]
    climate, ndvi, harvests = [], [], []
    for town in towns:
        for start_year in range(2019, 2024):
            base_ndvi = rng.uniform(0.3, 0.9)
            base_tmax = rng.uniform(26, 36)
            for day in (
                date(start_year, month, day_of_month)
                for month in (10, 11, 12)
                for day_of_month in (5, 15, 25)
            ):
                weather = {
                    "tmax": base_tmax + rng.gauss(0, 1),
                    "tmin": 17.0,
                    "tmed": base_tmax - 6,
                    "rh": 70.0,
                    "wind": 2.0,
                }
                noise = {
                    "rs": _maybe_corrupt(rng, rng.uniform(10, 25), [None, math.nan]),
                    "rain": rng.uniform(0, 9),
                }
                climate.append(
                    {
                        "obs_date": str(day),
                        "municipality": town,
                        "soil": "Clay",
                        **weather,
                        **noise,
                    }
                )
                ndvi.append(
                    {
                        "obs_date": str(day),
                        "layer": make_layer_name(town),
                        "ndvi": base_ndvi + rng.gauss(0, 0.02),
                    }
                )
            yield_sc_ha = (50 + 50 * base_ndvi - base_tmax + rng.gauss(0, 1)) * (
                held_out_factor if start_year == 2023 else 1
            )
            area = rng.randrange(500, 5000)
            harvest_measures = {
                "area": str(area),
                "production": f"{yield_sc_ha * area * 0.06:.1f}",
            }
            harvests.append(
                {
                    "season": label(start_year),
                    "municipality": town,
                    "region": "North",
                    **harvest_measures,
                }
            )
    return {
        "climate_readings": climate,
        "ndvi_readings": ndvi,
        "harvest_reports": harvests,
        "study_municipalities": [{"municipality": town} for town in towns],
    }
