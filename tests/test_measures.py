from decimal import Decimal

from pyspark.sql import functions as F

from lotlens.functions.measures import completeness_score, percent, status_rank


def test_percent_rounds_exactly_half_away_from_zero(spark):
    rows = [(23, 80), (201, 400), (5, 0), (-23, 80), (1, 3), (2, 3), (None, 4), (0, 7), (1, 8)]
    df = spark.createDataFrame(rows, "n long, d long").select(percent("n", "d").alias("p"))
    got = [r.p for r in df.collect()]
    assert got == [Decimal("28.8"), Decimal("50.3"), None, Decimal("-28.8"), Decimal("33.3"), Decimal("66.7"),
                   None, Decimal("0.0"), Decimal("12.5")]
    assert str(df.schema["p"].dataType) == "DecimalType(26,1)"


def test_completeness_score_values(spark):
    rows = [(a, b, c) for a in (False, True) for b in (False, True) for c in (False, True)]
    df = spark.createDataFrame(rows, "a boolean, b boolean, c boolean")
    got = {(r.a, r.b, r.c): r.s for r in df.select("*", completeness_score("a", "b", "c").alias("s")).collect()}
    assert got[(False, False, False)] == 0
    assert got[(True, False, False)] == 33
    assert got[(True, True, False)] == 67
    assert got[(True, True, True)] == 100


def test_status_rank_follows_declaration_order(spark):
    df = spark.createDataFrame([("Shipped",), ("Partial",), ("On Hold",), ("Backordered",), ("Cancelled",)], "s string")
    assert [r.r for r in df.select(status_rank(F.col("s")).alias("r")).collect()] == [1, 2, 3, 4, 0]
