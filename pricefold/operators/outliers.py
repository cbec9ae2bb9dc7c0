"""Prices that are far from what the same product costs elsewhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

SUSPECT_FACTOR = 3
# A usual price needs so many priced lines.
MIN_LINES = 3


def suspect_prices(lines: DataFrame, published: DataFrame, factor: int = SUSPECT_FACTOR) -> DataFrame:
    """Lines that cost less than a `factor`th of the usual price of their
    bundle and barcode, or more than `factor` times as much, and whether their
    price is the one published for their banner.

    The usual price is the median of all lines priced above 0, the lower of two
    middle ones.  Barcodes with fewer than MIN_LINES such lines are not judged.
    Each median counts lines per distinct price, before the shuffle as well, so
    a product sold everywhere does not gather its lines in one task.
    """
    product = ["bundle", "barcode"]
    usual = (lines.where("list_price > 0").groupBy(*product)
             .agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY list_price)").cast("decimal(10,2)").alias("usual_price"),
                  F.count(F.lit(1)).alias("n_lines"))
             .where(F.col("n_lines") >= MIN_LINES).drop("n_lines"))
    price, middle = F.col("list_price"), F.col("usual_price")
    suspects = lines.join(usual, product).where((price * factor < middle) | (price > middle * factor))
    kept = published.select(*product, "retailer_id", "banner_id", F.col("list_price").alias("kept_price"))
    return suspects.join(kept, [*product, "retailer_id", "banner_id"], "left").select(
        "bundle", "source_file", "line_no", "retailer_id", "banner_id", "barcode", "list_price", "usual_price",
        F.coalesce(price == F.col("kept_price"), F.lit(False)).alias("published"))
