"""Tests for splitting names into distinctive and common words. All names are synthetic."""

from crossweave.operators.words import split_names
from tests.odd_tables import create_df


def test_split_names_per_row_adds_words_and_preserves_row_order(spark):
    names = [
        "Tarn Power",
        "Power",
        None,
        "Upper_Brenna power",
        "--",
        "Tarn Power",
        "Mill",
    ]
    df = create_df(spark, "name string", zip(names)).coalesce(1)
    split_rows = split_names(df, "name", least=3, per_row=True).collect()
    assert [row.name for row in split_rows] == names
    assert [row.signature for row in split_rows] == [
        "tarn",
        None,
        None,
        "brenna upper",
        None,
        "tarn",
        "mill",
    ]
    assert [row.common_words for row in split_rows] == [
        ["power"],
        ["power"],
        None,
        ["power"],
        None,
        ["power"],
        [],
    ]
    distinct_rows = split_names(df, "name", least=3).collect()
    assert sorted(distinct_rows) == sorted(split_rows[i] for i in (0, 1, 3, 6))
