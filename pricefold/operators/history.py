"""Following prices and retailers through successive snapshot versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

PRICE_KEY = ("retailer_id", "banner_id", "barcode")
BANNER_KEY = ("retailer_id", "banner_id")
BANNER_VALUES = ("legal_name", "banner_name", "banner_url")
HISTORY_SCHEMA = ("retailer_id int, banner_id int, from_bundle string, to_bundle string, "
                  "legal_name string, banner_name string, banner_url string")


def numbered_versions(arrivals: DataFrame) -> DataFrame:
    """(bundle, version) with versions counted from 1 in arrival order.  There
    is one row per bundle, so one window over all of them is small."""
    order = Window.orderBy("landed_at", "bundle")
    return arrivals.select("bundle", F.row_number().over(order).alias("version"))


def price_changes(history: DataFrame, versions: DataFrame) -> DataFrame:
    """Every price next to the one in the version just before.

    history has bundle, PRICE_KEY and list_price.  Each price is written down
    twice, as the price of its own version and as the previous price of the
    next one, and both meet in one aggregation: no join of the history with
    itself, and a product that is gone keeps its row.
    """
    nothing = F.lit(None).cast("decimal(10,2)")
    price = F.col("list_price")
    uses = F.array(F.struct(F.col("version"), price.alias("list_price"), nothing.alias("previous_price")),
                   F.struct((F.col("version") + 1).alias("version"), nothing.alias("list_price"),
                            price.alias("previous_price")))
    rows = history.join(versions, "bundle").select(*PRICE_KEY, F.explode(uses).alias("use")).select(*PRICE_KEY, "use.*")
    return (rows.groupBy("version", *PRICE_KEY)
            .agg(F.max("list_price").alias("list_price"), F.max("previous_price").alias("previous_price"))
            .join(versions, "version")
            .select("bundle", *PRICE_KEY, "list_price", "previous_price",
                    (F.col("list_price") - F.col("previous_price")).alias("difference")))


def price_index(history: DataFrame, versions: DataFrame, widest_jump: int = 3) -> DataFrame:
    """How prices of the same products moved at each banner, as a chained index.

    Each version of a banner is compared with the last earlier one in which the
    banner has prices.  A barcode counts if it is priced above zero in both and
    neither price is more than `widest_jump` times the other, which is taken for
    an error in the feed.  price_change is the geometric mean of the ratios, null
    without any; price_index starts at 100 and multiplies them.
    """
    rows = history.join(versions, "bundle")
    order = Window.partitionBy(*BANNER_KEY).orderBy("version")  # one row per banner and version
    steps = (rows.select("bundle", "version", *BANNER_KEY).distinct()
             .withColumn("following", F.lead("version").over(order)))
    price = F.col("list_price")
    nothing = F.lit(None).cast("decimal(10,2)")
    uses = F.array(F.struct(F.col("version"), price.alias("new"), nothing.alias("old")),
                   F.struct(F.col("following").alias("version"), nothing.alias("new"), price.alias("old")))
    pairs = (rows.where(price > 0).join(steps.drop("bundle"), ["version", *BANNER_KEY])
             .select(*BANNER_KEY, "barcode", F.explode(uses).alias("use")).select(*BANNER_KEY, "barcode", "use.*")
             .groupBy("version", *BANNER_KEY, "barcode").agg(F.max("new").alias("new"), F.max("old").alias("old"))
             .where((F.col("new") <= F.col("old") * widest_jump) & (F.col("old") <= F.col("new") * widest_jump)))
    growth = F.log(F.col("new").cast("double") / F.col("old").cast("double"))
    moves = pairs.groupBy("version", *BANNER_KEY).agg(F.count(F.lit(1)).alias("n_matched"), F.avg(growth).alias("growth"))
    total = F.sum(F.coalesce("growth", F.lit(0.0))).over(order)
    return (steps.join(moves, ["version", *BANNER_KEY], "left")
            .select("bundle", *BANNER_KEY, F.coalesce("n_matched", F.lit(0)).cast("bigint").alias("n_matched"),
                    F.exp("growth").alias("price_change"), (F.exp(total) * 100).alias("price_index")))


def merge_retailers(history: DataFrame, retailers: DataFrame, bundle: str) -> DataFrame:
    """The retailer history after one more bundle.

    history has one row per banner and unbroken period (HISTORY_SCHEMA); an
    open row has no to_bundle.  A banner that is new, or whose values differ
    from its open row, gets a new open row and the old one is closed.  Banners
    that the bundle does not name stay as they are, so merging the same bundle
    again changes nothing.
    """
    old, new = F.struct(*BANNER_VALUES), F.col("incoming")
    incoming = retailers.select(*BANNER_KEY, old.alias("incoming"))
    is_open = F.col("from_bundle").isNotNull() & F.col("to_bundle").isNull()
    merged = history.where(is_open).join(incoming, list(BANNER_KEY), "full")
    opens = new.isNotNull() & (F.col("from_bundle").isNull() | ~old.eqNullSafe(new))
    kept = merged.where("from_bundle is not null").withColumn("to_bundle", F.when(opens, F.lit(bundle)))
    opened = merged.where(opens).select(*BANNER_KEY, F.lit(bundle).alias("from_bundle"),
                                        F.lit(None).cast("string").alias("to_bundle"), "incoming.*")
    return history.where(~is_open).unionByName(kept.drop("incoming")).unionByName(opened)


def in_force(requests: DataFrame, arrivals: DataFrame, time_column: str) -> DataFrame:
    """Add `bundle`, the last one landed at or before each request's time, or
    null; of bundles landed at the same moment the greatest name counts.

    Each bundle is listed under every day that it was in force, so requests
    find it by an equality on the day and not by comparing with every bundle.
    """
    order = Window.orderBy("landed_at")
    periods = (arrivals.groupBy("landed_at").agg(F.max("bundle").alias("bundle"))
               .withColumn("until", F.lead("landed_at").over(order)))
    last_day = requests.agg(F.max(F.to_date(time_column)).alias("last_day"))
    first = F.to_date("landed_at")
    end = F.coalesce(F.to_date("until"), F.greatest(first, F.col("last_day")))
    days = (periods.join(F.broadcast(last_day))  # one row
            .select("bundle", "landed_at", "until", F.explode(F.sequence(first, end)).alias("day")))
    asked = F.col(time_column)
    matches = ((F.to_date(asked) == F.col("day")) & (F.col("landed_at") <= asked)
               & (F.col("until").isNull() | (asked < F.col("until"))))
    return requests.join(days, matches, "left").drop("landed_at", "until", "day")
