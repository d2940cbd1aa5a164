"""Tests for sorting tables with many duplicate rows."""

from tests.building import values
from wattyard.operators import sorting


def test_sort_preserves_and_orders_large_duplicate_group(spark, monkeypatch):
    monkeypatch.setattr(sorting, "COPIES_PER_BUNDLE", 10)
    df = spark.range(300).selectExpr(
        "if(id % 3 = 0, 150, id div 2) as seq", "if(id < 20, 1d, null) as soc"
    )
    actual = values(sorting.sort_with_duplicates(df, "seq"), "seq soc", by=None)
    assert actual == values(df, "seq soc")
