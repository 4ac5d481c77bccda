"""Reading numbers and keys: the cleaning rules row by row, on small invented rows."""

import math

import pytest
from pyspark.sql import functions as F

from furrow.functions import commodity_key, flag_code, is_unreadable_number, to_float32, to_int32
from furrow.operators.cleaning import clean_staged, fate
from furrow.schema import STAGED_SCHEMA


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "t string").select(expr(F.col("t")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("12.5", 12.5), (" 7 ", 7.0), ("1e3", 1000.0), ("+42", 42.0), ("-3", -3.0), ("3.", 3.0),
        (".5", 0.5), ("16777217", 16777216.0), ("Infinity", math.inf), ("-inf", -math.inf),
        ("NaN", None), ("", None), ("1,234", None), ("1_000", None), ("１２３", None),
        ("5)", None), ("1d", None), ("12.5.1", None), ("1 234", None), ("—", None), (None, None),
    ],
)
def test_measure_reading(spark, text, expected):
    assert one(spark, to_float32, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [("1,234,567", 1234567.0), ("1,234.5", 1234.5), ("2,1", None), ("12,34", None), ("12.5", 12.5)],
)
def test_measure_reading_with_thousands(spark, text, expected):
    assert one(spark, lambda c: to_float32(c, thousands=True), text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2020", 2020), ("2020.0", 2020), (" 2019 ", 2019), ("2020.7", 2020), ("00501", 501),
        (" 61820", 61820), ("501.7", 501), ("12345-6789", None), ("", None), ("n/a", None),
        ("99999999999", None), (".5", None), ("+7", 7), (None, None),
    ],
)
def test_integer_reading(spark, text, expected):
    assert one(spark, to_int32, text) == expected


@pytest.mark.parametrize(
    "name, key",
    [
        ("SWEET CORN", "SWEETCORN"), ("HAY & HAYLAGE", "HAYHAYLAGE"), ("PEAS, DRY", "PEASDRY"),
        ("PEAS (DRY)", "PEASDRY"), ("NON-CITRUS, OTHER", "NON-CITRUSOTHER"), ("Crop Totals", "CropTotals"),
        ("CORN ", "CORN"),
    ],
)
def test_commodity_key(spark, name, key):
    assert one(spark, commodity_key, name) == key


@pytest.mark.parametrize("text, code", [("   (D)", "D"), ("5 (est)", "est"), ("(D", "D"), (" (H)", "H"), ("12", None)])
def test_flag_code(spark, text, code):
    assert one(spark, flag_code, text) == code


@pytest.mark.parametrize("text, unreadable", [("1,234", True), (" 7 ", False), ("nan", False), ("  ", False), ("１２３", True)])
def test_unreadable(spark, text, unreadable):
    assert one(spark, is_unreadable_number, text) is unreadable


def staged_row(doc_id, value, cv, year="2020", zip5="", key="RICE", state="US"):
    row = {f.name: None for f in STAGED_SCHEMA.fields}
    row.update(doc_id=doc_id, value_text=value, cv_percent_text=cv, year=year, zip_5=zip5,
               commodity_key=key, commodity_desc=key, state_alpha=state)
    return tuple(row[f.name] for f in STAGED_SCHEMA.fields)


def test_cleaning_cases(spark):
    # Invented rows covering each cleaning rule.
    rows = [
        staged_row("a", "12.5", "3.5", "2020", "50309"),
        staged_row("b", "   (D)", "3.5"),
        staged_row("c", "5 (est)", "3.5"),
        staged_row("d", "12.5", "(H)"),
        staged_row("e", "5)", "3.5"),
        staged_row("f", None, "3.5"),
        staged_row("g", "12.5", None),
        staged_row("h", "", "", "2020", ""),
        staged_row("i", "1,234", "", "2020", None),
        staged_row("j", "-3", "", "2020.7", "00501"),
        staged_row("k", "16777217", "NaN", "2020.0", "99999999999"),
        staged_row("l", "1", "1", key="CROPTOTALS"),
        staged_row("m", "1", "1", key=None),
    ]
    # A placeholder: every observation field NULL, only doc_id and the key set.
    rows.append(tuple({"doc_id": "n", "commodity_key": "RICE"}.get(f) for f in STAGED_SCHEMA.fieldNames()))
    df = spark.createDataFrame(rows, STAGED_SCHEMA)
    out = {r["id"]: (r["value"], r["cv_percentage"], r["year"], r["zip_5"]) for r in clean_staged(df, ["CROPTOTALS"]).collect()}
    assert out == {
        "a": (12.5, 3.5, 2020, 50309),
        "e": (None, 3.5, 2020, None),
        "h": (None, None, 2020, None),
        "i": (None, None, 2020, None),
        "j": (-3.0, None, 2020, 501),
        "k": (16777216.0, None, 2020, None),
    }
    fates = {r["doc_id"]: r["fate"] for r in df.select("doc_id", fate(F.coalesce(F.col("commodity_key") == "CROPTOTALS", F.lit(False))).alias("fate")).collect()}
    assert fates["n"] == "placeholder" and fates["l"] == "excluded" and fates["m"] == "excluded"
    assert fates["b"] == "flagged_value" and fates["d"] == "flagged_cv" and fates["f"] == "null_value"
    assert fates["a"] == "kept"
