"""Column helpers: safe integer casts, stripping and splitting, JSON first element, dates."""

import datetime as dt

from pyspark.sql import functions as F

from filmlake.functions import assemble_date, first_json_string, first_token, month_number, safe_int, split_list


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_safe_int(spark):
    rows = [("1999",), ("\\N",), ("1.5",), (" 12 ",), ("+7",), ("\t-3\n",), ("19xx",), (None,), ("",), ("99999999999999999999",)]
    got = [r["r"] for r in spark.createDataFrame(rows, "v string").select(safe_int("v").alias("r")).collect()]
    assert got == [1999, None, None, 12, 7, -3, None, None, None, None]


def test_split_list_keeps_empty_repeated_and_padded_tokens(spark):
    assert _one(spark, split_list("v"), "a,,56") == ["a", "", "56"]
    assert _one(spark, split_list("v"), " A, B\t") == ["A", " B"]
    assert _one(spark, split_list("v"), "tt1,tt2,tt1") == ["tt1", "tt2", "tt1"]
    assert _one(spark, split_list("v"), "") == [""]
    assert _one(spark, split_list("v"), None) is None


def test_first_token_cuts_in_turn(spark):
    assert _one(spark, first_token("v", ",", "/"), "action,romance") == "action"
    assert _one(spark, first_token("v", ",", "/"), "drama/comedy,war") == "drama"
    assert _one(spark, first_token("v", ",", "/"), " unknown") == "unknown"


def test_first_json_string(spark):
    cases = {
        '["Ann"]': "Ann",
        '["Ann","Bo"]': "Ann",
        '["Lomax, Ilka"]': "Lomax, Ilka",
        '["He said \\"hi\\""]': 'He said "hi"',
        '["Zoë"]': "Zoë",
        "[]": None,
        "Himself": None,
        "[null]": None,
    }
    for text, want in cases.items():
        assert _one(spark, first_json_string("v"), text) == want, text


def test_month_number(spark):
    assert _one(spark, month_number("v"), "aug") == 8
    assert _one(spark, month_number("v"), "MM") is None
    assert _one(spark, month_number("v", include_unknown=True), "MM") == 1
    assert _one(spark, month_number("v"), "SEPT") is None
    assert _one(spark, month_number("v"), " AUG") is None


def test_assemble_date(spark):
    rows = [
        (2012, "aug", 5),
        (1950, None, None),
        (1950, "MM", None),
        (2001, "XYZ", 3),
        (2001, "FEB", 30),
        (2000, "FEB", 29),
        (2001, "APR", 31),
        (None, "JAN", 1),
        (2001, "JAN", 0),
    ]
    df = spark.createDataFrame(rows, "y long, m string, d long")
    got = [r["r"] for r in df.select(assemble_date("y", "m", "d").alias("r")).collect()]
    assert got == [
        dt.date(2012, 8, 5), dt.date(1950, 1, 1), dt.date(1950, 1, 1), None, None, dt.date(2000, 2, 29), None, None, None,
    ]


def test_helpers_are_native_expressions(spark):
    from helpers import plan_text

    df = spark.createDataFrame([("x",)], "v string")
    text = plan_text(df.select(safe_int("v"), split_list("v"), first_json_string("v"), F.lit(1)))
    assert "PythonUDF" not in text and "EvalPython" not in text


def test_identifier_safe_headers():
    from filmlake.schemas import ident

    assert ident("Height(in cm)") == "Height_in_cm_"
    assert ident("Highest_Grosser_By_Year(in crores)") == "Highest_Grosser_By_Year_in_crores_"
    assert ident("Debut as lead role") == "Debut_as_lead_role"
    assert ident("Year") == "Year"
