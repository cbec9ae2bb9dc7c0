"""Near-duplicate documents by MinHash and sequential Bayesian verification.

Two documents are linked when the sets of their five-word shingles have a
Jaccard similarity of at least `threshold`.  Documents with equal sets count as
one from the start.  The others are found in three steps:

1. Documents that agree in a band of their MinHash signature are candidates.
   The smallest document of each such bucket leads a cluster of all it meets.
2. Each leader is compared with its cluster; links join documents to
   components.  Then only the members that ended up outside their leader's
   component are compared with the whole cluster.  No candidate pair of
   different components is left out, and no group emits all of its pairs.
3. A comparison reads the signatures batch by batch and stops once the
   posterior probability that the similarity reaches the threshold is below
   `miss`.  Survivors are verified on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pricefold.llm.components import connected_components
from pricefold.llm.textkernel import NOT_SPACE, chunks, hash_runs, hash_words, mix, text_buffer
from pricefold.session import ship_package, stage_table

SHINGLE_WORDS = 5
BANDS, BAND_ROWS, BATCH = 24, 4, 16
SIGNATURE = BANDS * BAND_ROWS
# Shingles of the documents that one task compares at once with a part of the rest.
PART_SHINGLES = 2_000_000

_MULTIPLIERS = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, SIGNATURE, dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text.  Fewer than five words are
    one shingle together; no words, none."""
    words, rows = hash_words(*text_buffer(texts), NOT_SPACE)
    runs, rows = hash_runs(words, SHINGLE_WORDS), rows.tolist()
    return [np.unique(runs[a:b - SHINGLE_WORDS + 1]) if b - a >= SHINGLE_WORDS else hash_runs(words[a:b], b - a) if b > a
            else words[:0] for a, b in zip(rows[:-1], rows[1:])]


def minhash(shingles: np.ndarray) -> np.ndarray:
    """Low 16 bits of the smallest value of the set under each of the hash
    functions: different minima agree in them once in 65,536 times."""
    least = np.full(SIGNATURE, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(shingles), 4096):
        part = shingles[start:start + 4096]
        least = np.minimum(least, ((_MULTIPLIERS[:, None] * part) >> np.uint64(32)).min(axis=1).astype(np.uint32))
    return least.astype(np.uint16)


def least_matches(threshold: float, miss: float) -> np.ndarray:
    """For each batch end n, the fewest agreeing values out of n that leave the
    similarity a posterior chance of at least `miss` to reach the threshold.

    With a uniform prior, m agreements out of n give a Beta(m+1, n-m+1)
    posterior, whose upper tail at t is P(Binomial(n+1, t) <= m)."""
    def chance(m: int, n: int) -> float:
        return sum(comb(n + 1, k) * threshold**k * (1 - threshold)**(n + 1 - k) for k in range(m + 1))
    return np.array([next(m for m in range(n + 1) if chance(m, n) >= miss) for n in range(BATCH, SIGNATURE + 1, BATCH)])


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, "text"):
            sets = shingle_sets(part.column("text"))
            digests = [np.array([s.sum(), mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(), len(s)], np.uint64).tobytes() if len(s)
                       else None for s in sets]
            signatures = [minhash(s).tobytes() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(signatures, pa.binary())], names=["doc_id", "n_shingles", "digest", "signature"])


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    salt = np.arange(BANDS, dtype=np.uint64)
    for batch in batches:
        if batch.num_rows:
            values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).astype(np.uint64)
            keys = salt + np.uint64(1)
            for k in range(BAND_ROWS):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + values.reshape(-1, BANDS, BAND_ROWS)[:, :, k])
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64).ravel()),
                                              batch.column("doc_id").take(pa.array(np.repeat(np.arange(batch.num_rows), BANDS)))],
                                             names=["band", "doc_id"])


def _links(rows: DataFrame, threshold: float, miss: float) -> DataFrame:
    """Links found by comparing, in each (leader, part), the rows marked as
    probes with all rows of other components."""
    enough, percent = least_matches(threshold, miss), round(threshold * 100)

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids = table["doc_id"].to_numpy()
        probe = table["probe"].to_numpy(zero_copy_only=False)
        component = table["component"].to_numpy().copy()
        signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(-1, SIGNATURE)
        sets: dict[int, np.ndarray] = {}

        def shingles(row: int) -> np.ndarray:
            if row not in sets:
                sets[row] = shingle_sets(pa.array([table["text"][row].as_py()], pa.string()))[0]
            return sets[row]

        found = []
        for row in np.flatnonzero(probe).tolist():
            others = np.flatnonzero(component != component[row])
            matches = np.zeros(len(others), np.int64)
            for step, least in enumerate(enough):
                part = slice(step * BATCH, (step + 1) * BATCH)
                matches += (signatures[others, part] == signatures[row, part]).sum(axis=1)
                others, matches = others[matches >= least], matches[matches >= least]
            for other in others[np.argsort(-matches, kind="stable")].tolist():
                if component[other] != component[row]:
                    common = len(np.intersect1d(shingles(row), shingles(other), assume_unique=True))
                    if 100 * common >= percent * (len(shingles(row)) + len(shingles(other)) - common):
                        found.append((ids[row], ids[other]))
                        component[component == component[other]] = component[row]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return rows.groupBy("leader", "part", "probe_part").applyInArrow(compare, "a bigint, b bigint")


def _comparisons(clusters: DataFrame, documents: DataFrame) -> DataFrame:
    """Deal each cluster (leader, doc_id, component, probe) out in parts of
    bounded size, every probe meeting every member in one of them."""
    weight = F.col("n_shingles") + 100
    sizes = (clusters.groupBy("leader")
             .agg(F.ceil(F.sum(weight) / PART_SHINGLES).alias("parts"),
                  F.ceil(F.sum(F.when(F.col("probe"), weight)) / PART_SHINGLES).alias("probe_parts"))
             .where("probe_parts > 0"))
    own = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    dealt = clusters.join(sizes, "leader")
    members = dealt.select("leader", "doc_id", "component", F.lit(False).alias("probe"), own("parts").alias("part"), "probe_parts").select(
        "leader", "doc_id", "component", "probe", "part", every("probe_parts").alias("probe_part"))
    probes = dealt.where("probe").select("leader", "doc_id", "component", "probe", "parts", own("probe_parts").alias("probe_part")).select(
        "leader", "doc_id", "component", "probe", every("parts").alias("part"), "probe_part")
    return members.unionByName(probes).join(documents, "doc_id")


def near_duplicates(docs: DataFrame, threshold: float = 0.75, miss: float = 1e-4) -> DataFrame:
    """One row per row of `docs` (doc_id bigint, text): doc_id, `n_shingles`
    (size of its shingle set), `component_id` (smallest doc_id reachable over
    links, itself included) and `kept` (doc_id = component_id).

    Words are runs of anything but ASCII white space, A-Z taken as a-z.  A null
    or wordless text has no shingles and is linked with nothing.  Rows may
    repeat; rows without a doc_id are linked with nothing and kept.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stage_table(texts.mapInArrow(_sketch, "doc_id bigint, n_shingles bigint, digest binary, signature binary"), "sketches")

    copies = sketches.where("digest is not null and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    distinct = sketches.join(copies.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").where("digest is not null")
    bands = distinct.select("doc_id", "signature").mapInArrow(_bands, "band bigint, doc_id bigint")
    buckets = bands.groupBy("band").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")).where("leader < last")
    clusters = stage_table(bands.join(buckets, "band").select("leader", "doc_id").distinct()
                           .join(sketches.select("doc_id", "n_shingles").dropDuplicates(["doc_id"]), "doc_id"), "clusters")
    # Candidates grow with the documents, so they are always met by a shuffle.
    met = clusters.select("doc_id").distinct().hint("merge")
    documents = stage_table(sketches.select("doc_id", "signature").join(met, "doc_id", "left_semi").dropDuplicates(["doc_id"])
                            .join(texts.join(met, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "doc_id"), "candidates")

    by_leader = clusters.select("*", F.col("doc_id").alias("component"), (F.col("doc_id") == F.col("leader")).alias("probe"))
    links = stage_table(_links(_comparisons(by_leader, documents), threshold, miss), "links")
    components = connected_components(links)

    # Members outside their leader's component against the whole cluster.
    labelled = (clusters.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                .join(components.toDF("leader", "leading"), "leader", "left")
                .withColumn("component", F.coalesce("component", "doc_id"))
                .withColumn("probe", F.col("component") != F.coalesce("leading", "leader")).drop("leading"))
    more = _links(_comparisons(labelled, documents), threshold, miss)
    components = connected_components(links.union(more))

    firsts = copies.join(components, copies["first_id"] == components["node"], "left").select(
        "digest", F.coalesce("component", "first_id").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return sketches.join(firsts, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.75, miss: float = 1e-4) -> DataFrame:
    """`docs` with the first document of each component, all columns kept;
    rows without a doc_id stay."""
    dropped = near_duplicates(docs, threshold, miss).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
