"""Writing valid price lines back as clean pipe-delimited files."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pricefold.config import PRICE_COLUMNS
from pricefold.functions.numbers import python_float_text


def clean_rows(classified: DataFrame) -> DataFrame:
    """Valid lines in the normalised form the clean files hold: ids as
    canonical integers, barcode and description stripped, the price as the
    parsed float's shortest decimal text ('1200.5', '1000.0'), the brand
    stripped ('' when blank)."""
    valid = classified.where(F.col("reject_reason").isNull())
    return valid.select(
        "bundle", "source_file", "line_no",
        F.col("retailer_id").cast("string").alias("id_comercio"),
        F.col("banner_id").cast("string").alias("id_bandera"),
        F.col("barcode").alias("id_producto"),
        python_float_text(F.col("price_value")).alias("productos_precio_lista"),
        F.col("description").alias("productos_descripcion"),
        F.coalesce(F.col("brand"), F.lit("")).alias("productos_marca"))


def write_clean_feed(rows: DataFrame, folder: str) -> None:
    """Write one clean file per source file, in a folder named after it, lines
    in file order, with the six-column header.  Fields holding '|', '"' or line breaks are
    quoted with inner quotes doubled; nothing else is quoted or trimmed.

    One task writes each file, as one task reads it when it is loaded.
    """
    keyed = rows.withColumnRenamed("source_file", "source")
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (keyed.repartition(n, "source").sortWithinPartitions("source", "line_no")
     .select("source", *PRICE_COLUMNS)
     .write.partitionBy("source")
     .option("sep", "|").option("header", "true").option("quote", '"').option("escape", '"')
     .option("escapeQuotes", "true").option("quoteAll", "false").option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("encoding", "UTF-8").option("lineSep", "\n")
     .csv(folder))
