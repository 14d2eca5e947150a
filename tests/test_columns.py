import pytest
from pyspark.sql import functions as F

from shoplens.functions import item_total, normalized_label, param_value, rounded_ratio, shard_date
from shoplens.functions.columns import exact_money_sum
from tests.fixtures import EXPECTED_TOTAL_ITEMS, HAND, event_row, events_df


def test_item_total_falls_back_to_item_count_for_the_whole_array(spark):
    df = events_df(spark).select("event_timestamp", item_total("items").alias("t"))
    got = {r.event_timestamp: r.t for r in df.collect()}
    for n, expected in EXPECTED_TOTAL_ITEMS.items():
        assert got[n] == expected
    assert all(v is not None for v in got.values())


def test_session_lookup_missing_empty_and_null_values(spark):
    rows = [
        event_row(1, "20240101", "purchase", "a", None, 42, None, None),
        event_row(2, "20240101", "purchase", "a", None, None, None, None),  # key absent
        event_row(3, "20240101", "purchase", "a", None, None, None, None, params=[]),
        event_row(4, "20240101", "purchase", "a", None, None, None, None, params=None),
        event_row(5, "20240101", "purchase", "a", None, None, None, None, params=[
            {"key": "ga_session_id", "value": {"string_value": "x", "int_value": None,
                                               "float_value": None, "double_value": None}}]),
    ]
    rows[3]["event_params"] = None
    from shoplens import schemas

    df = spark.createDataFrame(rows, schemas.RAW_EVENT)
    got = dict(df.select("event_timestamp", param_value().alias("s")).collect())
    assert got == {1: 42, 2: None, 3: None, 4: None, 5: None}


def test_repeated_session_key_fails_the_job(spark):
    from shoplens import schemas

    twice = [{"key": "ga_session_id", "value": {"string_value": None, "int_value": v,
                                                "float_value": None, "double_value": None}} for v in (1, 2)]
    df = spark.createDataFrame([event_row(1, "20240101", "purchase", "a", None, None, None, None,
                                          params=twice)], schemas.RAW_EVENT)
    with pytest.raises(Exception, match="more than once"):
        df.select(param_value()).collect()


@pytest.mark.parametrize("text", ["20210230", "2021013", "2021-01-30", "abcdefgh"])
def test_malformed_shard_date_fails(spark, text):
    df = spark.createDataFrame([(text,)], "d string")
    with pytest.raises(Exception, match="invalid shard date"):
        df.select(shard_date("d")).collect()


def test_shard_date_parses_and_keeps_null(spark):
    df = spark.createDataFrame([("20240229",), (None,)], "d string")
    got = [r[0] for r in df.select(shard_date("d")).collect()]
    assert str(got[0]) == "2024-02-29" and got[1] is None


@pytest.mark.parametrize("s,n,expected", [(41, 40, 1.03), (201, 200, 1.01), (5, 3, 1.67), (7, 2, 3.5),
                                          (0, 1, 0.0), (1, 8, 0.13), (-41, 40, -1.03)])
def test_rounded_ratio_rounds_halves_away_from_zero_exactly(spark, s, n, expected):
    df = spark.createDataFrame([(s, n)], "s long, n long")
    assert df.select(rounded_ratio("s", "n")).first()[0] == expected


def test_rounded_ratio_null_on_zero_divisor(spark):
    df = spark.createDataFrame([(3, 0)], "s long, n long")
    assert df.select(rounded_ratio("s", "n")).first()[0] is None


def test_exact_money_sum_is_decimal_exact_and_null_when_all_null(spark):
    df = spark.createDataFrame([(1, 0.1), (1, 0.2), (1, 0.005), (2, None)], "g int, v double")
    got = dict(df.groupBy("g").agg(exact_money_sum("v")).collect())
    assert got[1] == 0.31 and got[2] is None


def test_exact_money_sum_follows_double_arithmetic_for_nan(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),)], "v double")
    v = df.agg(exact_money_sum("v")).first()[0]
    assert v != v


def test_normalized_label(spark):
    # made-up labels: composed and decomposed accents, no-break space, case and padding
    labels = ["réferral", "réferral", " CPC ", "(Data Deleted)", None]
    df = spark.createDataFrame([(x,) for x in labels], "m string")
    got = [r[0] for r in df.select(normalized_label("m")).collect()]
    assert got == ["réferral", "réferral", "cpc", "(data deleted)", None]


def test_hand_fixture_rows_are_what_the_tests_assume():
    assert len(HAND) == 10
