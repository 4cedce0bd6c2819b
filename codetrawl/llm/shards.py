"""Deal documents into shards of bounded size by extendible hashing.

A directory maps the leading bits of a document's hash to its shard.  Only a
shard over the byte limit is split, on one more bit, so shard sizes stay even
without any global sort and a document's shard follows from its hash alone.

The hash has 128 bits: the first 64 come from the document's id, the rest
from its text and its place in the input.  Splitting therefore goes on when
one id, or one repeated row, holds a large share of the corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codetrawl.llm.tables import keep

SHARD_BYTES = 64 * 1024 * 1024
_BITS = 128


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes``, ``shard`` and ``shard_bytes``.

    ``shard`` is the bit string that the shard's documents have in common
    (empty when everything fits one shard).  A shard goes over the limit only
    when it holds a single document that is larger by itself.  Null and empty
    texts count 0 bytes, null ids are ordinary keys, repeated rows are counted
    and placed each on its own, and no rows give no shards.
    """
    bits = F.concat(*[F.lpad(F.bin(h), 64, "0") for h in (
        F.xxhash64(F.col(id_col)), F.xxhash64(F.col(text_col), F.monotonically_increasing_id()))])
    rows = keep(docs.select(F.col(id_col), bits.alias("bits"),
                            F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes")))

    open_rows, found, depth = rows, [], 0
    while True:
        top = open_rows.agg(F.sum("n_bytes").alias("b"), F.count("*").alias("n")).first() if depth == 0 \
            else open_cells.agg(F.max("b").alias("b"), F.count("*").alias("n")).first()
        if not top["n"]:
            break
        # Bits enough to bring the largest open bucket well under the limit in one step.
        low, depth = depth, min(_BITS, depth + 3 + max(0, math.ceil(math.log2(max(top["b"], 1) / limit))))
        cells = keep(open_rows.groupBy(F.left("bits", F.lit(depth)).alias("cell"))
                     .agg(F.sum("n_bytes").alias("b"), F.count("*").alias("n")))
        buckets = (
            cells.select("*", F.explode(F.sequence(F.lit(low), F.lit(depth))).alias("d"))
            .groupBy(F.left("cell", F.col("d")).alias("bucket")).agg(F.sum("b").alias("b"), F.sum("n").alias("n"))
            .where((F.col("b") <= limit) | (F.col("n") == 1) | (F.length("bucket") == _BITS))
        )
        # The shortest prefix that fits is the bucket at which splitting stops.
        directory = keep(
            cells.select("cell", F.explode(F.sequence(F.lit(low), F.lit(depth))).alias("d"))
            .select("cell", F.left("cell", F.col("d")).alias("bucket"))
            .join(buckets, "bucket")
            .groupBy("cell").agg(F.min_by(F.struct(F.col("bucket").alias("shard"), F.col("b").alias("shard_bytes")),
                                          F.length("bucket")).alias("entry")))
        found.append((depth, directory))
        open_cells = cells.join(directory, "cell", "left_anti")
        open_rows = open_rows.join(
            open_cells.select(F.col("cell").alias("_cell")), F.left("bits", F.lit(depth)) == F.col("_cell"), "left_semi")

    placed, entry = rows, []
    for depth, directory in found:
        name = f"_entry_{depth}"
        level = directory.select(F.col("cell").alias(f"_cell_{depth}"), F.col("entry").alias(name))
        placed = placed.join(level, F.left("bits", F.lit(depth)) == F.col(f"_cell_{depth}"), "left")
        entry.append(F.col(name))
    if not entry:
        return rows.select(id_col, "n_bytes", F.lit("").alias("shard"), F.lit(0).cast("long").alias("shard_bytes"))
    return placed.select(id_col, "n_bytes", F.coalesce(*entry).alias("e")).select(
        id_col, "n_bytes", "e.shard", "e.shard_bytes")


def write_shards(docs: DataFrame, path: str, limit: int = SHARD_BYTES, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Write documents with distinct ids as Parquet, one folder ``shard=<bits>`` per shard."""
    shards = assign_shards(docs, limit, id_col, text_col).select(id_col, F.concat(F.lit("b"), "shard").alias("shard"))
    docs.drop("shard").join(shards, id_col).repartition("shard").write.partitionBy("shard").parquet(path)
