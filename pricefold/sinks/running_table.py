"""A stored table that takes in landed bundles one after another.

Every state of the table is kept under the digest of the bundles merged so far:

    <store>/states/<digest>/<attempt>/     the table after those bundles
    <store>/states/<digest>/_manifest/     written last, names the attempt

A run goes on from the longest beginning of the arrival order that has a
complete state, so it reads only bundles that are new.  A bundle that arrives
late, before others already merged, is merged in its place, and those after it
again.  Merging nothing new changes nothing, and a run that stops midway loses
one bundle's work at most.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pricefold.sinks.snapshot_store import MANIFEST, is_missing_path

_MANIFEST_SCHEMA = "state string, attempt string"


def state_names(bundles: Sequence[str]) -> list[str]:
    """Names of the states after no bundle, the first, the first two, ..."""
    digest = hashlib.sha256()
    names = [digest.hexdigest()[:24]]
    for bundle in bundles:
        digest.update(len(bundle).to_bytes(8, "big") + bundle.encode())
        names.append(digest.hexdigest()[:24])
    return names


def complete_states(spark: SparkSession, store: str) -> dict[str, str]:
    """Folder of every complete state by its name: one small row per bundle."""
    states = f"{store.rstrip('/')}/states"
    try:
        found = spark.read.schema(_MANIFEST_SCHEMA).json(f"{states}/*/{MANIFEST}").collect()
    except Exception as exc:
        if is_missing_path(exc):  # nothing merged yet
            return {}
        raise
    return {row["state"]: f"{states}/{row['state']}/{row['attempt']}" for row in found}


def follow_bundles(spark: SparkSession, store: str, bundles: Sequence[str], schema: str,
                   merge: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The table with `schema` after merging `bundles` in this order.

    `merge` gets the table and the name of the next bundle and returns the new
    table; it is called for bundles only whose state is not stored yet.
    """
    names, complete = state_names(bundles), complete_states(spark, store)
    done = max((k for k in range(1, len(names)) if names[k] in complete), default=0)
    table = spark.read.schema(schema).parquet(complete[names[done]]) if done else spark.createDataFrame([], schema)
    for name, bundle in zip(names[done + 1:], bundles[done:]):
        home, attempt = f"{store.rstrip('/')}/states/{name}", uuid.uuid4().hex[:12]
        merge(table, bundle).write.parquet(f"{home}/{attempt}")
        spark.createDataFrame([(name, attempt)], _MANIFEST_SCHEMA).coalesce(1).write.mode("overwrite").json(f"{home}/{MANIFEST}")
        table = spark.read.schema(schema).parquet(f"{home}/{attempt}")
    return table
