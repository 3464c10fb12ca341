"""Small edge-case tables for tests. All rows are synthetic, with deliberately malformed text."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crossweave.sources import tables

LAYOUTS = {
    layout.name: layout
    for layout in vars(tables).values()
    if isinstance(layout, tables.Layout)
}
_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}

_LONG_NOTE = " ".join(f"remark{number * 37 % 101}" for number in range(26))
NAMES = [
    *(None, "", " ", "%", "_", "---", "NA", "o", "Ox"),
    *(
        "Aldmoor",
        "ALDMOOR",
        "Aldmoor ",
        "Aldmor",
        "Aldmoor West",
        "West Aldmoor",
        "Aldmoor Quay",
        "ALDMOOR_WEST",
    ),
    *(
        "Ald%West",
        "Aldmoor\nWest",
        "Aldmoor\r\nQuay",
        'Aldmoor, "Old"',
        "Aldmoor\\",
        "\\_ldmoor",
        "Aldmoor (50%)",
    ),
    *(
        "Żarnówek",
        "ŻARNÓWEK",
        "Zarnowek",
        "Żarnówek",
        "Łęg",
        "LEG",
        "Хыдсвем",
        "ХЫДСВЕМ 2",
        "Tarn 𝔸",
    ),
    *(
        "Tarn",
        "TARN",
        "Tarn _",
        "Tarn Tarn",
        "Tarn Power",
        "\tTarn Power Station",
        "Tarn.*",
        "[Tarn]",
    ),
    *(
        _LONG_NOTE,
        _LONG_NOTE.replace("k3", "c3"),
        f"{_LONG_NOTE[:-1]}x and {_LONG_NOTE[::-1][:130]}",
    ),
]
COUNTRIES = [
    None,
    "",
    "%",
    "RO",
    "Oman",
    "Ardéshia",
    "ARDÉSHIA",
    "r_mania",
    *["Romania (RO)", "ROMANIA"] * 4,
]
FUELS = [None, "", "coal", "Coal ", "Gas", "Gas", *["Coal"] * 7]
CAPACITIES = [None, None, 0.0, -5.0, 9.0, 10.0, 10.0, 11.0, 0.1 + 0.2, 0.3, 500.0, 1e17]
KEYS = [None, "", "7", "007", "7.0", "7;8", *(f"K{number}" for number in range(9))]
LINES = [
    *(
        None,
        "",
        " ",
        ",,,,,,",
        "NA,N/A,NULL,null,NaN,nan,",
        '"cut off,1',
        'a"b,1,2,3,4,5,6',
        '"a"b,1,2,3,4,5,6',
    ),
    *('"","NA",Coal,"Romania, ""RO""", x ,Tarn,+.5', "007,1e3,Coal,RO,u,Tarn,5."),
    *("7,-2.5,Coal,Oman", "7,1,2,3,4,5,6,7,8"),
]


def _edge_case_ids(prefix):
    return [
        None,
        "",
        "NA",
        " ",
        "007",
        "7",
        *(f"{prefix}{suffix}" for suffix in [',"x"', "\nx", "\r", *range(45)]),
    ]


def create_arrow_table(table_name, rows) -> pa.Table:
    """Build an Arrow table from dict rows, filling missing columns with nulls."""
    schema = pa.schema(
        {
            column: _TYPES[data_type]
            for column, data_type in LAYOUTS[table_name].columns.items()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_tables(output_dir, **rows_by_table) -> str:
    """Write every table as Parquet and return the directory. Unspecified tables are written empty."""
    Path(output_dir).mkdir(exist_ok=True)
    for table_name in LAYOUTS:
        pq.write_table(
            create_arrow_table(table_name, rows_by_table.get(table_name, [])),
            f"{output_dir}/{table_name}.parquet",
        )
    return str(output_dir)


def create_df(spark, ddl, rows):
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def _make_edge_case_row(table_name, key, rng):
    start = datetime(2024, 3, 1, tzinfo=UTC)
    timestamps = [
        start + timedelta(days=days, microseconds=offset_us)
        for days in (0, 1, 14, 15, 40)
        for offset_us in (0, 1, -1)
    ]
    values_by_suffix = {
        "entso_unit_id": _edge_case_ids("E"),
        "platts_unit_id": _edge_case_ids("P"),
        "gppd_plant_id": _edge_case_ids("G"),
        "platts_plant_id": KEYS,
        "name": NAMES,
        "country": COUNTRIES,
        "country_long": COUNTRIES,
        "fuel": FUELS,
        "capacity": CAPACITIES,
        "_at": timestamps,
        "is_delete": [True, False, False, False],
        "is_veto": [True, True, True, False],
        "is_match": [True, False, None],
        "topic": ["country", "fuel"],
        "spelling": COUNTRIES[:8] + FUELS[:5],
        "preferred": [None, "", "Oman", "Gas", "Coal"],
    }
    key_column, *columns = LAYOUTS[table_name].columns
    values_by_column = {
        column: next(
            values
            for suffix, values in values_by_suffix.items()
            if column.endswith(suffix)
        )
        for column in columns
    }
    return {
        key_column: key,
        **{column: rng.choice(values) for column, values in values_by_column.items()},
    }


def _make_edge_case_lines():
    header = "entso_unit_id,unit_capacity,unit_fuel,country,unit_name,plant_name,plant_capacity"
    files = {
        ("entso", "odd.csv"): ["", f"\ufeff{header}", *LINES],
        ("entso", "named twice.csv"): [
            f"{header},country",
            "E1,1,Coal,RO,u,Tarn,1,Oman",
            ",1,Coal,RO,u,Tarn,1,Oman",
        ],
        ("entso", "broken header.csv"): [f'{header},"x', "E1,1,Coal,RO,u,Tarn,1"],
        ("entso", "only a mark.csv"): ["\ufeff", header],
        ("gppd", "odd.csv"): [
            "plant_name,gppd_plant_id,country_long,plant_primary_fuel,platts_plant_id,unit_capacity,country",
            "TARN,007,Romania,Coal,7,120 MW,Oman",
        ],
        ("platts", "odd.csv"): [
            "platts_unit_id,platts_plant_id,plant_name,country,unit_fuel",
            '"P,1",7',
            "P2,7.0",
        ],
        ("platts", "blank.csv"): ["", None],
        ("weather", "odd.csv"): [header, "E1,1,Coal,RO,u,Tarn,1"],
    }
    lines = [(*file, line) for file, content in files.items() for line in content]
    return [
        dict(zip(LAYOUTS["registry_lines"].columns, (2**62 + 3 * n, *line)))
        for n, line in enumerate(lines)
    ]


def write_with_edge_case_rows(source_dir: Path, output_dir: Path) -> None:
    """Copy each table to two Parquet files in random order, adding edge-case rows with extreme int64 keys."""
    rng = random.Random(5)
    for table_name in LAYOUTS:
        count = {"manual_links": 300, "spellings": 8, "name_aliases": 40}.get(
            table_name, 90
        )
        keys = [rng.choice([-1, 1]) * (2**63 - 1 - 7 * index) for index in range(count)]
        edge_case_rows = (
            _make_edge_case_lines()
            if table_name == "registry_lines"
            else [_make_edge_case_row(table_name, key, rng) for key in keys]
        )
        if table_name.endswith("_changes"):
            edge_case_rows += rng.sample(edge_case_rows, 15)
        rows = (
            pq.read_table(source_dir / f"{table_name}.parquet").to_pylist()
            + edge_case_rows
        )
        rng.shuffle(rows)
        (output_dir / f"{table_name}.parquet").mkdir()
        for part in range(2):
            pq.write_table(
                create_arrow_table(table_name, rows[part::2]),
                output_dir / f"{table_name}.parquet" / f"part-{part}.parquet",
            )


def generate_name_variants(seed: int, count: int, words: int = 3) -> list[str]:
    """Generate noisy variants of a few base names so that similarity scores fall near every cutoff."""
    base_rng = random.Random(words)

    def generate_word():
        return "".join(base_rng.choices("aeinorstlkż", k=base_rng.randint(1, 9)))

    base_names = [
        [generate_word() for _ in range(base_rng.randint(words // 2, words + 1))]
        for _ in range(4)
    ]
    rng, names = random.Random(seed), []
    for _ in range(count):
        tokens = [
            token for token in rng.choice(base_names) if rng.random() > 0.3 / words
        ]
        if rng.random() < 0.3:
            rng.shuffle(tokens)
        tokens += rng.choice(
            [
                [],
                [],
                [],
                tokens[:1],
                tokens,
                ["-"],
                ["2"],
                ["power", "station"],
                rng.choice(base_names),
            ]
        )
        chars = list(" ".join(tokens))
        for _ in range(rng.choice([0, 0, 1, 1, 2, words // 2])):
            position = rng.randrange(len(chars) + 1)
            chars[position : position + rng.randint(0, 1)] = rng.choice(
                ["", " ", "x", "a"]
            )
        names.append("".join(chars))
    return names
