import pytest

from gridtally import layouts
from gridtally.operators.filings import union_filings
from gridtally.sources.delimited import (
    MissingColumnError,
    read_delimited,
    split_patterns,
)
from gridtally.sources.feeds import read_customers, read_filings, read_holidays
from tests.support import to_multiset, make_df, write_lines


def test_patterns_split_at_commas_outside_braces():
    assert split_patterns(["a/*.csv, {b,c}/*.csv", r"d\,e"]) == [
        "a/*.csv",
        "{b,c}/*.csv",
        r"d\,e",
    ]


def test_read_delimited_preserves_raw_field_values(spark, tmp_path):
    path = write_lines(
        tmp_path / "a.csv", "x|y", '007| "a, b" ', "#1|\\N", "short", "1|2|3", "|"
    )
    expected = [("007", ' "a, b" '), ("#1", "\\N"), ("short", None), ("1", "2")]
    assert to_multiset(read_delimited(spark, path)) == to_multiset(expected)
    assert to_multiset(
        read_delimited(spark, path, keep_blank_rows=True)
    ) == to_multiset([*expected, (None, None)])


def test_header_mismatch_raises_instead_of_misaligning_columns(spark, tmp_path):
    write_lines(tmp_path / "a.csv", "x|y", "1|2")
    write_lines(tmp_path / "b.csv", "y|x", "2|1")
    with pytest.raises(Exception, match="header does not conform"):
        read_delimited(spark, f"{tmp_path}/*.csv").collect()


def test_read_customers_allows_different_column_order_per_pattern(spark, tmp_path):
    first_path = write_lines(
        tmp_path / "a.csv", "account_id|service_address|naics", "1|here|111"
    )
    second_path = write_lines(
        tmp_path / "b.csv", "NAICS|rate|Service_Address|Account_ID", "2|r|there|3"
    )
    expected = [("1", "here", "111"), ("3", "there", "2")]
    assert to_multiset(
        read_customers(spark, f"{first_path},{second_path}")
    ) == to_multiset(expected)


def test_missing_column_error_includes_column_name(spark, tmp_path):
    with pytest.raises(MissingColumnError, match="naics"):
        read_customers(
            spark, write_lines(tmp_path / "a.csv", "account_id|service_address")
        )


def test_read_filings_unions_by_position_using_first_header(spark, tmp_path):
    feeds = {
        "a": write_lines(
            tmp_path / "a.csv", "kwh|id|NAICS|countyCode|month|year", "5|x|1|2|3|4"
        ),
        "b": write_lines(
            tmp_path / "b.csv", "sales|no|code|county|mo|yr", "6|y|1|2|3|4"
        ),
    }
    filings = read_filings(spark, feeds)
    assert filings.columns == ["utility", *layouts.FILINGS]
    assert to_multiset(filings) == to_multiset(
        [("a", "4", "3", "2", "1", "5"), ("b", "4", "3", "2", "1", "6")]
    )
    with pytest.raises(ValueError, match="do not match"):
        read_filings(spark, feeds | {"c": write_lines(tmp_path / "c.csv", "too|few")})


def test_union_filings_by_name(spark):
    df = make_df(spark, "x int, y int", [(1, 2)])
    feeds = {"a": df, "b": df.select("y", "x")}
    assert to_multiset(union_filings(feeds, by_name=True)) == to_multiset(
        [("a", 1, 2), ("b", 1, 2)]
    )


def test_read_holidays_parses_both_date_formats(spark, tmp_path):
    lines = (
        "day_name,date",
        '"Day, first",01/02/12',
        "Second,2012-01-16",
        "Third,soon",
        "Fourth,",
    )
    holidays = read_holidays(spark, write_lines(tmp_path / "holidays.txt", *lines))
    assert sorted(str(day) for (day,) in holidays.collect()) == [
        "2012-01-02",
        "2012-01-16",
    ]
