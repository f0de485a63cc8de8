import math
from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, timestamp_micros

from orthoweave.functions.numbers import finite, hypergeometric_tail, utc_date
from orthoweave.functions.text import comma_items, fold_name, keywords, raw_words
from orthoweave.operators.columns import prefix_columns, select_columns
from orthoweave.runtime.session import session_settings


def apply_column_function(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(function("value")).collect()]


def test_fold_name_only_trims_spaces_and_lowercases(spark):
    texts = ["  Pax6 ", "\tA b", "ΟΔΟΣ", "İ", "   ", "", None]
    assert apply_column_function(spark, fold_name, texts) == [
        (text or "").strip(" ").lower() or None for text in texts
    ]


def test_tokenizes_on_non_alphanumeric_characters(spark):
    assert apply_column_function(spark, raw_words, ["TNF-α_2, ½x", "--"]) == [
        ["TNF", "α", "2", "½x"],
        [],
    ]
    assert apply_column_function(spark, keywords, ["Kinase 1, KINASE"]) == [
        ["kinase", "1"]
    ]


def test_comma_items_drops_blanks_and_duplicates(spark):
    assert apply_column_function(
        spark, comma_items, [" Elm,,ELM , fir", ",", None]
    ) == [["elm", "fir"], [], []]


def test_finite_replaces_nan_and_infinity_with_null(spark):
    numbers = [-1.5, math.nan, math.inf, -math.inf, None]
    assert apply_column_function(spark, finite, numbers, "double") == [
        -1.5,
        None,
        None,
        None,
        None,
    ]


def test_utc_date_ignores_session_time_zone(spark):
    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        dates = apply_column_function(
            spark, lambda column: utc_date(timestamp_micros(column)), [-1, 0], "long"
        )
    assert dates == [date(1969, 12, 31), date(1970, 1, 1)]


def test_hypergeometric_tails_match_exact_fractions(spark):
    cases = [
        (1, 1, 1, 1),
        (1, 5, 3, 10),
        (3, 5, 3, 10),
        (7, 9, 8, 10),
        (90, 100, 200, 1000),
        (400, 2000, 3000, 15000),
        (700, 2000, 3000, 15000),
        (5, 10, 10**9, 10**11),
    ]
    cases_df = spark.createDataFrame(
        cases, "hits long, draws long, marked long, population long"
    )
    tails = cases_df.select(hypergeometric_tail(*map(col, cases_df.columns))).collect()
    for (hits, draws, successes, population), (tail,) in zip(cases, tails, strict=True):
        num_combinations = sum(
            math.comb(successes, k) * math.comb(population - successes, draws - k)
            for k in range(hits, draws + 1)
        )
        expected = float(Fraction(num_combinations, math.comb(population, draws)))
        assert tail == pytest.approx(expected, rel=1e-10, abs=0)


@pytest.mark.parametrize("prefix", ["mg", "mg_"])
def test_prefix_columns_uses_single_underscore(spark, prefix):
    assert prefix_columns(spark.range(1), prefix).columns == ["mg_id"]


def test_select_columns_allows_dots_and_rejects_missing_or_duplicate_names(spark):
    df = spark.range(1).selectExpr("id", "id AS `a.b`")
    assert select_columns(df, ["a.b", "id"]).columns == ["a.b", "id"]
    with pytest.raises(ValueError, match="no column c"):
        select_columns(df, ["c"])
    with pytest.raises(ValueError, match="collide"):
        select_columns(df, ["id", "id"])
