"""End-to-end tests for the linkage job on synthetic registries with a known crosswalk."""

import pytest
from pyspark.sql.functions import col

from crossweave import MatchRule, Registry, link
from crossweave.__main__ import main
from crossweave.plans import linking_sql
from crossweave.plans.plants import Plants, plant_linker
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.odd_tables import create_df

FILES = {
    "entso": """entso_unit_id,unit_fuel,country,plant_name,unit_name,unit_capacity,plant_capacity
A01,Coal,Germany (DE),Nordhafen,,,
A02,Gas,Spain (ES),RIOSECO 4,,,
A03,Coal,Poland (PL),Żarnówek,,,
A04,Coal,Bulgaria (BG),TEC_DOLNA,,,
A05,Gas,Romania (RO),Sohana,,,
A06,Oil,France (FR),Belrive,,,
A07,Gas,Italy (IT),Monte Chiaro,,,
A08,Coal,Germany (DE),,,,
A09,Coal,Ireland (IE),Kilbrack,,,
A10,Coal,Germany (DE),Nordhafen,,,
A06,Gas,Spain (ES),RIOSECO 4,,,
""",
    "platts": """platts_unit_id,platts_plant_id,plant_name,country,unit_fuel
P01,L01,NORDHAFEN,GERMANY,Coal
P02,L01,NORDHAFEN,GERMANY,Coal
P03,L02,VALLE ALTO,SPAIN,Oil
P04,L02,VALLE ALTO,SPAIN,Gas
P05,,ŻARNÓWEK,POLAND,Coal
P06,L04,TEC DOLNA,BULGARIA,Coal
P07,L07,KILBRACK,IRELAND,Coal
""",
    "gppd": """gppd_plant_id,plant_name,country_long,plant_primary_fuel,platts_plant_id
G01,Kraftwerk Nordhafen,Germany,Coal,L01
G02,Rioseco,Spain,Gas,L02
G03,Żarnówek,Poland,Coal,
G04,Lower Valley,Bulgaria,Coal,L04
G05,Sohana,Oman,Gas,
G06,Belrive,France,oil,
G07,Chiaro Monte,Italy,Gas,
G08,Kilbrack,Ireland,Coal,L01
""",
}
CROSSWALK = {
    "A01": (
        "P01",
        "G01",
    ),  # ASCII case is ignored, and the first of two matching units is selected
    "A02": (
        "P03",
        "G02",
    ),  # The target name is a substring of the anchor name; the bridge join ignores fuel
    "A03": (
        None,
        "G03",
    ),  # Non-ASCII letters are case-sensitive, and a null bridge key never joins
    "A04": (
        "P06",
        "G04",
    ),  # An underscore is a wildcard; the bridge backfills from platts to gppd
    "A05": (None, "G05"),  # "Oman" matches as a substring of "Romania"
    "A06": (
        None,
        None,
    ),  # Fuel is case-sensitive, and only the first row of a duplicate ID is kept
    "A07": (None, None),  # Reordered words require fuzzy matching
    "A08": (None, None),  # A null name matches nothing
    "A09": ("P07", "G08"),  # An incorrect bridge key never overrides a direct match
    "A10": ("P01", "G01"),  # Multiple units can link to the same target
}
FUZZY_CROSSWALK = {**CROSSWALK, "A03": ("P05", "G03"), "A07": (None, "G07")}


def crosswalk_to_rows(crosswalk):
    return [(unit_id, *target_ids) for unit_id, target_ids in crosswalk.items()]


@pytest.fixture
def inputs(tmp_path):
    for name, content in FILES.items():
        (tmp_path / f"{name}.csv").write_text(content, encoding="utf-8")
    return {name: str(tmp_path / f"{name}.csv") for name in FILES}


def test_command_line(spark, inputs, tmp_path, capsys):
    output = tmp_path / "mapping.csv"
    output.write_text("an earlier file")
    args = [f"--{name}={path}" for name, path in inputs.items()] + [
        f"--output={output}",
        "--single-file",
    ]
    assert main(args) == 0
    assert output.read_text().splitlines()[1:] == [
        ",".join(cell or "" for cell in row) for row in crosswalk_to_rows(CROSSWALK)
    ]

    assert main([*args, "--entso=absent.csv"]) == 1
    assert "entso: nothing to read" in capsys.readouterr().err


def test_linking_needs_no_broadcast_python_udf_or_nested_loop_join(
    spark, configure, odd_dir
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    links = (
        Plants.load(spark, odd_dir)
        .link()
        .select("entso_unit_id", "platts_unit_id", "gppd_plant_id")
    )
    assert_matches_sql(links.toArrow(), linking_sql.CROSSWALK, odd_dir)
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("Cartesian", "NestedLoop", "Python")
    )


def test_small_batch_links_match_full_run(spark, odd_dir):
    registries = Plants.load(spark, odd_dir)
    linker = plant_linker(registries.targets)
    all_links = linker.link(registries.units).toArrow().to_pylist()
    bridged_links = [
        [
            row
            for row in all_links
            if row[target.id] and not row[f"{target.name}_direct"]
        ]
        for target in registries.targets
    ]
    expected = [*bridged_links[0][:2], *bridged_links[1][:2]]
    assert len(expected) == 4
    batch = registries.units.where(col("pos").isin([row["pos"] for row in expected]))
    assert_rows_equal(linker.link(batch), [[*row.values()] for row in expected])


def test_linking_supports_arbitrary_schemas(spark):
    shops = create_df(
        spark,
        "no int, `shop id` int, title string, zip int",
        [(1, 10, "Corner Deli", 5), (2, 20, "Ink", 6)],
    )
    permits = create_df(
        spark,
        "n long, permit string, holder string, zip int",
        [(9, "x", "DELI", 5), (8, "y", "deli", 5)],
    )
    anchor = Registry("shops", shops, "shop id", "no")
    target = Registry("permits", permits, "permit", "n", columns={"title": "holder"})
    links = link(anchor, [target], MatchRule(overlap=["title"], equal=["zip"]))
    assert_rows_equal(
        links.select("shop id", "permit", "permits_matches"),
        [(10, "y", 2), (20, None, 0)],
    )
