"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tipsight.llm.batches import map_slices
from tipsight.llm.columns import make_struct, row_hash, unused_column_name, utf8_bytes
from tipsight.llm.components import find_component_roots
from tipsight.llm.vantage_tree import find_spanning_links
from tipsight.operators.joins import (
    broadcast_if_small,
    sort_merge_join,
    join_many_to_one,
)
from tipsight.sources.storage import Workspace, materialize

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bits set in over half of its word shingles' XXH64 hashes.

    ASCII letters are lowercased, and a shingle's words are joined by a space. Duplicate shingles
    count each time. A text with too few words forms one shingle; one with no words returns 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(shingle_size)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)))


def fingerprint_column(text_col: str, shingle_words: int) -> Column:
    """Return the `fingerprint` of each full text, reinterpreted as a signed long."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        values = [fingerprint(text, shingle_words) for text in texts.to_pylist()]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return map_slices(utf8_bytes(text_col), compute_fingerprints, pa.int64())


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id` (its connected component's min id).

    Fingerprints within Hamming distance `max_distance` are connected, with no false negatives.
    Texts that are null or have no words share fingerprint 0, which is matched like any other. Rows
    are matched on text only, so duplicate and null ids keep their rows; `component_id` is null only
    if every id in the component is null. Empty input gives empty output. Other columns are ignored.
    """
    simhash = fingerprint_column(text_col, shingle_words)
    fingerprints = materialize(
        docs.select(id_col, simhash).toDF("member", "fingerprint")
    )
    with Workspace(docs.sparkSession) as workspace:
        components = workspace.materialize(
            group_fingerprints(fingerprints, max_distance, workspace)
        )
        canonical_ids = workspace.materialize(
            components.groupBy("root").agg(F.min("member").alias("leader"))
        )
        joined_df = join_many_to_one(components.drop("member"), canonical_ids, "root")
        component_lookup = materialize(joined_df.drop("root"))
    return join_many_to_one(fingerprints, component_lookup, "fingerprint").select(
        F.col("member").alias(id_col),
        "fingerprint",
        F.col("leader").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, preserving all columns.

    The row with the smallest id is kept, with null ids sorting last. Text is not shuffled as long
    as the keys of the rows to drop can be broadcast.
    """
    key_col = unused_column_name(docs, "key")
    rank_col = unused_column_name(docs, "place")
    doc_id = F.col(id_col)
    # Ids may be null or duplicated, so the join key combines the text hash and the id.
    keyed_df = docs.withColumn(
        key_col, F.concat_ws(" ", F.hex(F.xxhash64(utf8_bytes(text_col))), doc_id)
    )
    member = make_struct(last=doc_id.isNull(), id=doc_id, key=F.col(key_col))
    simhash = fingerprint_column(text_col, shingle_words)
    with Workspace(docs.sparkSession) as workspace:
        fingerprints = workspace.materialize(
            keyed_df.select(member, simhash).toDF("member", "fingerprint")
        )
        by_component = group_fingerprints(
            fingerprints, max_distance, workspace
        ).groupBy("root")
        canonical_keys = by_component.agg(
            F.min("member")["key"].alias("key"), F.lit(True).alias("stays")
        )
        key_stats = (
            fingerprints.select("member.key", F.lit(False).alias("stays"))
            .unionByName(canonical_keys.drop("root"))
            .groupBy("key")
            .agg(
                F.max("stays").alias("stays"), F.count_if(~F.col("stays")).alias("rows")
            )
        )
        duplicate_keys = materialize(
            key_stats.filter("NOT stays OR rows > 1").withColumnRenamed("key", key_col)
        )

    deduped_df = keyed_df.join(
        broadcast_if_small(duplicate_keys.select(key_col)), key_col, "left_anti"
    )
    tied_canonical_keys = duplicate_keys.filter("stays").select(key_col)
    if not tied_canonical_keys.isEmpty():
        tied_df = keyed_df.join(
            broadcast_if_small(tied_canonical_keys), key_col, "left_semi"
        )
        row_number = F.row_number().over(
            Window.partitionBy(key_col).orderBy(row_hash(docs))
        )
        deduped_df = deduped_df.union(
            tied_df.withColumn(rank_col, row_number)
            .filter(F.col(rank_col) == 1)
            .drop(rank_col)
        )
    return deduped_df.drop(key_col)


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    workspace: Workspace,
    shard_rows: int | None = None,
) -> DataFrame:
    """Return one row per `fingerprint`, with its minimum `member` and its component's `root`.

    Identical fingerprints are deduplicated before the search, regardless of how many there are.
    """
    if not 0 <= max_distance <= 64:
        raise ValueError("max_distance must lie between 0 and 64")
    distinct_df = workspace.materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("member").alias("member"))
    )
    roots = find_component_roots(
        find_spanning_links(distinct_df, max_distance, workspace, shard_rows), workspace
    )
    joined_df = sort_merge_join(
        distinct_df, roots.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    return joined_df.withColumn("root", F.coalesce("root", "fingerprint"))
