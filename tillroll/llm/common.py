"""Steps that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import new_run_folder, reliable_checkpoint

# Rows of a key list that may be sent to every executor (tens of MB); longer lists are joined by shuffle.
BROADCAST_ROWS = 500_000
MASK = (1 << 64) - 1


def stored(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` under the shared folder and reads it back: later steps start
    from files that outlive any executor, and nothing is computed twice.  The stronger
    compression halves hashes and digests written as text."""
    folder = new_run_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def sized_for_join(keys: DataFrame) -> DataFrame:
    """Marks a stored table for broadcast if it is short, else leaves it to a shuffle join."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Cuts Arrow batches into short ones, so that few texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the undirected links (a, b); root is the least node of its group.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to its least one, then its smaller neighbours.  Groups of any
    shape collapse into stars in a logarithmic number of rounds, and a round
    moves one row per link."""
    edges = reliable_checkpoint(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                                .filter("a <> b").distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        seen = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = reliable_checkpoint(small.select("a", F.col("m").alias("b"))
                                    .union(small.filter("b <> m").select("b", "m")).distinct())
