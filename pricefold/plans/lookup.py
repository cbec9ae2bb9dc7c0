"""Barcode lookups: offers per barcode, product documents and responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pricefold.config import DEFAULT_STORE_ALIASES, NOT_FOUND_MESSAGE
from pricefold.functions.labels import display_name, price_label, store_name
from pricefold.operators.joins import frequent_keys, join_splitting_hot_keys
from pricefold.operators.ranking import positions_in_small_groups

DOCUMENT_OFFER_FIELDS = ("retailer_id", "banner_id", "store_name", "price_label")


def presented_offers(offers: DataFrame, aliases=None) -> DataFrame:
    """Offers as the service shows them, numbered per barcode.

    position orders a barcode's offers by retailer_id then banner_id as
    integers (before the ids become text); store_name gets the alias rule;
    price_label is '$' and the price rounded half to even.  A barcode has at
    most one offer per banner, so each numbering window is small.
    """
    rules = DEFAULT_STORE_ALIASES if aliases is None else aliases
    numbered = positions_in_small_groups(offers, ["barcode"], [F.col("retailer_id"), F.col("banner_id")])
    return numbered.select(
        "barcode", F.col("position").cast("int").alias("position"),
        F.col("retailer_id").cast("string").alias("retailer_id"),
        F.col("banner_id").cast("string").alias("banner_id"),
        store_name("retailer_id", "store_name", rules).alias("store_name"),
        price_label(F.col("list_price")).alias("price_label"),
        "list_price", "description", "brand")


def unique_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id: logged copies are identical rows, so a plain
    distinct collapses them (a hash aggregate, partial before the shuffle)."""
    return requests.select("request_id", "barcode").distinct()


def lookup_requests(requests: DataFrame, offers: DataFrame, aliases=None) -> DataFrame:
    """Every request's offers in document order: one row per (request_id,
    offer).  The request's barcode must equal the offer's exactly.

    A few barcodes can draw a large share of all requests, so their offers, at
    most one per banner, go to where the requests are.
    """
    shown = presented_offers(offers, aliases).select(
        "barcode", "position", "retailer_id", "banner_id", "store_name", "price_label", "list_price")
    hot = frequent_keys(requests, "barcode")
    return join_splitting_hot_keys(unique_requests(requests), shown, "barcode", hot).select(
        "request_id", "barcode", "position", "retailer_id", "banner_id", "store_name",
        "price_label", "list_price")


def lookup_barcode(offers: DataFrame, barcode: str, aliases=None) -> DataFrame:
    """One barcode's offers in document order.  Over stored prices the
    equality reaches the Parquet scan, which skips files by their statistics."""
    return (presented_offers(offers.where(F.col("barcode") == F.lit(barcode)), aliases)
            .select("barcode", "position", "retailer_id", "banner_id", "store_name", "price_label"))


def most_requested_barcode(requests: DataFrame) -> str | None:
    """The barcode text asked by the most distinct request ids (ties to the
    smallest text); one aggregate, one value back."""
    row = (unique_requests(requests).groupBy("barcode").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("barcode").asc()).limit(1).first())
    return None if row is None else row["barcode"]


def missing_barcodes(requests: DataFrame, offers: DataFrame) -> DataFrame:
    """Requests whose barcode matches no offer exactly."""
    found = offers.select("barcode").distinct()
    return unique_requests(requests).join(found, "barcode", "left_anti").select("request_id", "barcode")


def product_documents(offers: DataFrame, aliases=None) -> DataFrame:
    """One document per barcode with offers: the header (description and
    brand of the lowest (retailer_id, banner_id) offer, a null brand as '')
    and the offers ordered by retailer_id then banner_id.

    The offers of one barcode are bounded by the number of banners, so
    collecting them is safe; the aggregate runs partially before the shuffle.
    """
    rules = DEFAULT_STORE_ALIASES if aliases is None else aliases
    item = F.struct(
        F.col("retailer_id").alias("rid"), F.col("banner_id").alias("bid"),
        F.col("retailer_id").cast("string").alias("retailer_id"),
        F.col("banner_id").cast("string").alias("banner_id"),
        store_name("retailer_id", "store_name", rules).alias("store_name"),
        price_label(F.col("list_price")).alias("price_label"),
        F.col("description").alias("description"), F.col("brand").alias("brand"))
    grouped = offers.groupBy("barcode").agg(F.array_sort(F.collect_list(item)).alias("items"))
    first = F.col("items").getItem(0)
    return grouped.select(
        "barcode",
        first.getField("description").alias("description"),
        F.coalesce(first.getField("brand"), F.lit("")).alias("brand"),
        F.transform("items", lambda o: F.struct(*[o.getField(f).alias(f) for f in DOCUMENT_OFFER_FIELDS]))
        .alias("offers"))


def document_json(documents: DataFrame) -> DataFrame:
    """Each document as the service's JSON body: id_producto, nombre_producto,
    marca_producto and comercios (id_comercio, id_bandera, nombre_comercio,
    precio_producto).  A null store name is written as JSON null."""
    body = F.struct(
        F.col("barcode").alias("id_producto"),
        F.col("description").alias("nombre_producto"),
        F.col("brand").alias("marca_producto"),
        F.transform("offers", lambda o: F.struct(
            o.getField("retailer_id").alias("id_comercio"),
            o.getField("banner_id").alias("id_bandera"),
            o.getField("store_name").alias("nombre_comercio"),
            o.getField("price_label").alias("precio_producto"))).alias("comercios"))
    return documents.select("barcode", F.to_json(body, {"ignoreNullFields": "false"}).alias("json"))


def lookup_responses(requests: DataFrame, documents_json: DataFrame) -> DataFrame:
    """Every distinct request's full response: 200 with the document, or 404
    with the not-found body echoing the requested text."""
    answered = unique_requests(requests).join(documents_json, "barcode", "left")
    not_found = F.to_json(F.struct(F.lit(NOT_FOUND_MESSAGE).alias("error"),
                                   F.col("barcode").alias("id_producto")))
    return answered.select(
        "request_id",
        F.when(F.col("json").isNotNull(), F.lit(200)).otherwise(F.lit(404)).cast("int").alias("status"),
        F.coalesce(F.col("json"), not_found).alias("body"))


def best_offers(offers: DataFrame, aliases=None) -> DataFrame:
    """Per barcode: the cheapest offer (ties to the smallest retailer_id then
    banner_id) with the alias rule, the greatest price and the offer count."""
    rules = DEFAULT_STORE_ALIASES if aliases is None else aliases
    best = F.min(F.struct("list_price", "retailer_id", "banner_id",
                          store_name("retailer_id", "store_name", rules).alias("store_name")))
    return (offers.groupBy("barcode")
            .agg(best.alias("b"), F.max("list_price").alias("max_price"),
                 F.count(F.lit(1)).alias("n_offers"))
            .select("barcode", "b.retailer_id", "b.banner_id", "b.store_name",
                    F.col("b.list_price").alias("list_price"), "max_price", "n_offers"))


def store_names(retailers: DataFrame, aliases=None) -> DataFrame:
    """Display name and aliased store name of every banner."""
    rules = DEFAULT_STORE_ALIASES if aliases is None else aliases
    shown = display_name("banner_name", "legal_name")
    return retailers.select("retailer_id", "banner_id", shown.alias("display_name"),
                            store_name("retailer_id", shown, rules).alias("store_name"))
