import pytest
from pyspark.sql import functions as F

from parcelkit.functions import text as T


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "x string").select(expr(F.col("x")).alias("y")).collect()[0]["y"]


@pytest.mark.parametrize(
    "raw,clean",
    [("01-23.0-x4X", "012304X"), ("abc", ""), (None, None), ("０６-1", "０６1"), (" 02 00 0 123 456 ", "02000123456")],
)
def test_clean_parcel_id(spark, raw, clean):
    assert one(spark, T.clean_parcel_id, raw) == clean
    if clean is not None:
        assert one(spark, T.clean_parcel_id, clean) == clean


@pytest.mark.parametrize(
    "raw,year", [("2022", 2022), (" 2022\t", 2022), ("20x2", None), ("FY2022", None), (None, None), ("", None)]
)
def test_parse_year(spark, raw, year):
    assert one(spark, T.parse_year, raw) == year


@pytest.mark.parametrize(
    "text,label,value",
    [
        ("Township A Township B", "Township", "A"),
        ("Sale Status", "Sale Status", ""),
        ("Status", "Sale Status", None),
        ("Total Tax $1,234.50", "$", "1,234.50"),
        (None, "Acres", None),
    ],
)
def test_value_after_label(spark, text, label, value):
    assert one(spark, lambda c: T.value_after_label(c, label), text) == value


def test_code_before_dash(spark):
    assert one(spark, lambda c: T.code_before_dash(c, "Property Class"), "Property Class 0040 - A-B") == "0040"
    assert one(spark, lambda c: T.code_before_dash(c, "Property Class"), "x - Property Class 1") is None


def test_strip_currency(spark):
    assert one(spark, T.strip_currency, "$1,234.50") == "1,234.50"
    assert one(spark, T.strip_currency, "-$5.00") == "-$5.00"


def test_to_decimal(spark):
    from decimal import Decimal

    from pyspark.sql.types import DecimalType

    dec = lambda c: T.to_decimal(c, DecimalType(18, 2))
    assert one(spark, dec, " $9,904.98 ") == Decimal("9904.98")
    assert one(spark, dec, "12345.0") == Decimal("12345.00")
    assert one(spark, dec, "1.005") == Decimal("1.01")
    assert one(spark, dec, "") is None
    assert one(spark, dec, "N/A") is None


def test_owner_key(spark):
    assert one(spark, T.owner_key, "  Doe,   jane  ß ") == "DOE, JANE SS"


def test_page_url(spark):
    df = spark.createDataFrame([("01X", "2022"), (None, "2022")], "p string, y string")
    got = [r[0] for r in df.select(T.page_url("https://site.example/", F.col("p"), F.col("y"))).collect()]
    assert got == ["https://site.example/parcel/view/01X/2022", None]
