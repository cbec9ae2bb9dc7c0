"""Publishing documents and responses as folders of JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def write_documents(documents: DataFrame, folder: str) -> DataFrame:
    """Write the `json` text of each document as one line, and return the
    written lines as (barcode, json)."""
    documents.select("json").write.text(folder)
    written = documents.sparkSession.read.text(folder, lineSep="\n")
    return written.select(F.from_json("value", "id_producto string")["id_producto"].alias("barcode"), F.col("value").alias("json"))


def write_responses(responses: DataFrame, folder: str) -> DataFrame:
    """Write each response as one line with its request_id, status and body,
    and return the written rows."""
    responses.write.option("ignoreNullFields", "false").json(folder)
    return responses.sparkSession.read.schema(responses.schema).json(folder).select(*responses.columns)
