"""Near-duplicate detection using SimHash fingerprints and ball hashing.

Two fingerprints are within Hamming distance r if and only if their Hamming balls of half that
radius intersect. Each distinct fingerprint is exploded into the variants in its ball, and
fingerprints that share a variant are linked after a shuffle. Bucket size is bounded by the number
of variants in a ball, regardless of how many documents are similar. For SimHash, see Charikar,
"Similarity estimation techniques from rounding algorithms", STOC 2002.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import combinations, islice

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, posexplode, split

from parcelflow.llm.rows import (
    deduplicate_documents,
    document_key,
    join_by_id,
    apply_text_udf,
    unique_column_name,
)
from parcelflow.operators.components import connected_components
from parcelflow.operators.lookup import Lookup
from parcelflow.operators.staging import spread, stage
from parcelflow.sources.storage import materialise

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**15


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash as a long: the bitwise majority of the word shingles' XXH64 hashes.

    Tied bits are zero. Only ASCII letters are lowercased. A text shorter than `shingle_words` is
    treated as a single shingle, and null or blank text has a fingerprint of zero.
    """
    return apply_text_udf(
        partial(_fingerprint, shingle_words=shingle_words), "long", text
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    digest, join = xxhash.xxh64_intdigest, b" ".join
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while hashes := [
        digest(join(shingle), _HASH_SEED)
        for shingle in islice(shingles, _SHINGLES_PER_BATCH)
    ]:
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def link_similar_fingerprints(distinct_df: DataFrame, max_distance: int) -> DataFrame:
    """Return edges that connect all distinct `fingerprint` values within `max_distance` bits.

    Each bucket emits a star graph instead of all pairs. The centre is the fingerprint closest to
    the bucket's variant, so it is within `max_distance` of both members of any pair matched
    through that bucket.
    """
    masks = [
        sum(1 << bit for bit in flipped_bits)
        for num_flips in range(math.ceil(max_distance / 2) + 1)
        for flipped_bits in combinations(range(64), num_flips)
    ]
    signed_masks = ",".join(str(mask - 2**64 * (mask >> 63)) for mask in masks)
    mask_array = split(lit(signed_masks), ",").cast("array<long>")
    variants_df = spread(distinct_df, "fingerprint").select(
        "fingerprint", posexplode(mask_array).alias("mask_no", "mask")
    )
    # The mask index is enough to recover the fingerprint and is much cheaper to shuffle.
    buckets_df = variants_df.select(
        expr("fingerprint ^ mask").alias("variant"), "mask_no"
    ).withColumn("centre_no", F.min("mask_no").over(Window.partitionBy("variant")))
    endpoints = (
        col("variant").bitwiseXOR(mask_array[col(name)])
        for name in ("mask_no", "centre_no")
    )
    edges_df = (
        buckets_df.where("mask_no != centre_no")
        .select(*endpoints)
        .toDF("fingerprint", "other")
    )
    return edges_df.distinct().where(
        expr("bit_count(fingerprint ^ other)") <= max_distance
    )


def near_duplicate_groups(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Cluster near-duplicates and return each row's `doc_id`, `fingerprint` and `component_id`.

    Fingerprints are linked if their Hamming distance is at most `max_distance`, and `component_id`
    is the minimum id in the connected component. Each fingerprint expands to 65 variants for
    distances up to 2, and 2,081 for distances up to 4.

    Null and blank texts form one group, and texts are never truncated. Duplicate rows each produce
    an output row, and empty input gives empty output. `component_id` is null only if every id in
    the group is null. Other columns are ignored.
    """
    fingerprints = stage(
        docs.select(
            col(id_column).alias("doc_id"),
            fingerprint(text_column, shingle_words).alias("fingerprint"),
        )
    )
    distinct_df = materialise(
        fingerprints.rows.groupBy("fingerprint").agg(
            F.min("doc_id").alias("least_id"), count("*").alias("copies")
        )
    )
    components = connected_components(
        link_similar_fingerprints(distinct_df, max_distance)
    )
    labels = Lookup.of(components.rows.toDF("fingerprint", "label"))
    duplicates = stage(
        labels.join_unskewed(distinct_df, ["fingerprint"], "left")
        .where("copies > 1 OR label IS NOT NULL")
        .select(
            "fingerprint", "least_id", coalesce("label", "fingerprint").alias("label")
        )
    )
    component_ids = Lookup.of(
        duplicates.rows.groupBy("label").agg(F.min("least_id").alias("component_id"))
    )
    groups = Lookup.of(
        component_ids.join(duplicates, ["label"]).select("fingerprint", "component_id")
    )
    return groups.join(fingerprints, ["fingerprint"]).withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Keep the document with the lowest id in each `near_duplicate_groups` group, unchanged.

    Rows with the same id and text count as one document. Different texts with a null or duplicate
    id count as separate documents. Exactly one document is kept per group, even if several tie for
    the lowest id.
    """
    variant_column = unique_column_name(docs, "variant")
    docs = deduplicate_documents(docs, id_column, variant_column, text_column)
    key = document_key(id_column, variant_column)
    groups_df = near_duplicate_groups(
        docs.select(key.alias("doc_id"), col(text_column).alias("text")),
        shingle_words=shingle_words,
        max_distance=max_distance,
    )
    keys_to_drop = Lookup.of(
        groups_df.where("NOT doc_id <=> component_id").select("doc_id")
    )
    return join_by_id(docs, keys_to_drop, key, "left_anti").drop(variant_column)
