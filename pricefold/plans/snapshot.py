"""The current snapshot: the load of the last landed bundle."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, functions as F

from pricefold.config import DEFAULT_ALLOWED_RETAILERS
from pricefold.functions.labels import display_name
from pricefold.plans.ingest import RETAILER_COLUMNS, SNAPSHOT_COLUMNS, BundleLoad
from pricefold.sources.tables import FeedTables, latest_bundle

OFFER_COLUMNS = ("barcode", "description", "brand", "list_price", "retailer_id", "banner_id",
                 "store_name", "banner_url")


def attach_retailers(prices: DataFrame, retailers: DataFrame) -> DataFrame:
    """Offers: prices inner-joined to the retailer dimension on (retailer_id,
    banner_id); prices without a retailer row drop out.  store_name is the
    banner name, or the legal name when that is null or ''.

    The dimension has one row per banner; adaptive execution measures it and
    broadcasts it when it is under the broadcast threshold, so the price side
    is not shuffled and a retailer holding a large share of the prices does
    not skew the join.
    """
    dim = retailers.select(*RETAILER_COLUMNS)
    return (prices.join(dim, ["retailer_id", "banner_id"], "inner")
            .select("barcode", "description", "brand",
                    F.col("list_price").cast("double").alias("list_price"),
                    "retailer_id", "banner_id",
                    display_name("banner_name", "legal_name").alias("store_name"),
                    "banner_url"))


def orphans(prices: DataFrame, retailers: DataFrame) -> DataFrame:
    """Prices whose (retailer_id, banner_id) has no retailer row."""
    keys = retailers.select("retailer_id", "banner_id")
    return prices.join(keys, ["retailer_id", "banner_id"], "left_anti")


class CurrentSnapshot:
    """Prices, retailers and offers of the last landed bundle.

    The bundle is found with one small aggregation over the listing; all
    scans then filter on it as a literal, so only that bundle's lines are
    read.
    """

    def __init__(self, tables: FeedTables, allowed: Sequence[int] = DEFAULT_ALLOWED_RETAILERS):
        self.bundle = latest_bundle(tables.entries)
        scoped = tables.only_bundle(self.bundle if self.bundle is not None else "")
        self.load = BundleLoad(scoped, allowed)

    def served_from(self, prices: DataFrame, retailers: DataFrame) -> "CurrentSnapshot":
        """Read prices and retailers from stored tables instead of the load."""
        self.prices, self.retailers = prices, retailers
        return self

    @cached_property
    def prices(self) -> DataFrame:
        return self.load.prices.select(*SNAPSHOT_COLUMNS)

    @cached_property
    def retailers(self) -> DataFrame:
        return self.load.retailers.select(*RETAILER_COLUMNS)

    @cached_property
    def offers(self) -> DataFrame:
        return attach_retailers(self.prices, self.retailers)

    @cached_property
    def orphans(self) -> DataFrame:
        return orphans(self.prices, self.retailers)
