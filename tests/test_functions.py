"""Edge-case tests for the date and catalogue column functions."""

from datetime import date

from pyspark.sql import functions as F
from tastegrid.functions.catalogue import genre_list, is_classic, release_year
from tastegrid.functions.dates import rating_week, utc_year
from tastegrid.session import create_local_dataframe
from tests.site import WEDNESDAY_NOON


def apply(spark, column_fn, data_type, values):
    df = create_local_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return dict(df.select("value", column_fn(F.col("value"))).collect())


def test_rating_week_starts_at_wednesday_noon(spark):
    expected = {
        WEDNESDAY_NOON - 1: date(2008, 12, 28),
        WEDNESDAY_NOON: date(2009, 1, 4),
        0: date(1970, 1, 4),
        -43_201: date(1969, 12, 28),
        4_102_444_799: date(2100, 1, 3),
        10**18 - 1: None,
        None: None,
    }
    assert apply(spark, rating_week, "BIGINT", expected) == expected


def test_year_is_extracted_in_utc(spark):
    expected = {
        WEDNESDAY_NOON: 2008,
        1_230_767_999: 2008,
        1_230_768_000: 2009,
        -1: 1969,
    }
    assert apply(spark, utc_year, "BIGINT", expected) == expected


def test_release_year_extracts_first_four_digit_year_in_parentheses(spark):
    expected = {"2010: X (1984)": 1984, "A (1975) B (1999)": 1975, "(0007)": 7}
    expected |= dict.fromkeys(
        ["x", "", "(1998-2000)", "( 1987 )", "(12345)", "(１９８７)", None]
    )
    assert apply(spark, release_year, "STRING", expected) == expected


def test_is_classic_includes_cutoff_year(spark):
    expected = {1980: 1, 1981: 0, None: None}
    assert apply(spark, is_classic, "INT", expected) == expected


def test_genre_list_keeps_first_eight_tokens_verbatim(spark):
    expected = {
        "|".join("ABCDEFGHI"): list("ABCDEFGH"),
        "A| a |A|": ["A", " a ", "A", ""],
        "": [""],
        None: None,
    }
    assert apply(spark, genre_list, "STRING", expected) == expected
