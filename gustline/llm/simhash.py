"""Near-duplicate document detection with SimHash (Charikar, 2002; Manku et al., "Detecting
Near-Duplicates for Web Crawling", 2007).

Fingerprints are split into blocks. Two fingerprints within Hamming distance ``d`` differ in at most
``d`` blocks, so they share a bucket keyed by some combination of all but ``d`` blocks, where their
distance is verified. Oversized buckets are split recursively on the bits in which their members
still differ. No matching pair is missed, and the number of fingerprints a task sees is bounded.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gustline.llm.batches import Columns, map_rows, map_stream, select_doc_texts
from gustline.llm.words import sizes_to_bounds, flatten, concat_ranges, find_word_spans
from gustline.operators.components import connected_components
from gustline.operators.merge import last_versions
from gustline.operators.spreading import salt, salted_join
from gustline.sources.scratch import stored

SHINGLE_SEED = 42

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_MAX_BROADCAST_BUCKETS = 200_000
_BUCKET_KEY = ["mask", "value"]


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash of every lowercased shingle and the shingle count per text."""
    data, text_bounds = flatten(texts)
    starts, ends = find_word_spans(data, text_bounds)
    # Normalize to one space after every word so that each shingle is a contiguous slice.
    offsets = sizes_to_bounds(ends - starts + 1)
    buffer = np.frombuffer(data.lower() + b" ", np.uint8)[
        concat_ranges(starts, ends - starts + 1)
    ]
    buffer[offsets[1:] - 1] = ord(" ")
    normalized = buffer.tobytes()

    word_bounds = np.searchsorted(starts, text_bounds)
    n_words = np.diff(word_bounds)
    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    shingle_starts = concat_ranges(word_bounds[:-1], n_shingles)
    shingle_ends = shingle_starts + np.repeat(np.minimum(n_words, width), n_shingles)
    spans = zip(offsets[shingle_starts].tolist(), (offsets[shingle_ends] - 1).tolist())
    hashes = [
        xxh64_intdigest(normalized[start:end], SHINGLE_SEED) for start, end in spans
    ]
    return np.array(hashes, "<u8"), n_shingles


def compute_simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Return each text's 64-bit SimHash: the bits set in more than half of its shingle hashes."""
    hashes, n_shingles = _hash_shingles(texts, shingle_words)
    offsets = np.repeat(256 * np.arange(len(texts)), n_shingles)
    bit_counts = [
        np.bincount(offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return np.packbits(majority, bitorder="little").view("<i8")


def _pigeonhole_masks(
    fixed: int, free: int, n_blocks: int, max_distance: int
) -> list[int]:
    """Combine ``fixed`` with each choice of all but ``max_distance`` blocks of ``free`` bits."""
    bits = [1 << position for position in range(64) if free >> position & 1]
    blocks = [sum(bits[i::n_blocks]) for i in range(n_blocks)]
    masks = (
        fixed | sum(subset) for subset in combinations(blocks, n_blocks - max_distance)
    )
    return [(mask + 2**63) % 2**64 - 2**63 for mask in masks]


def _build_candidate_buckets(
    fingerprints: DataFrame, max_distance: int, n_blocks: int, max_bucket: int
) -> DataFrame:
    """Build buckets of at most ``max_bucket`` ``members`` so every matching pair shares one."""

    def compute_split_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            masks = [
                _pigeonhole_masks(~varying, varying, max_distance + 1, max_distance)
                for varying in batch["varying"].to_pylist()
            ]
            yield {"mask": batch["mask"], "value": batch["value"], "masks": masks}

    def assign_buckets(df: DataFrame) -> DataFrame:
        masked = df.select("fingerprint", F.explode("masks").alias("mask"))
        return masked.withColumn(
            "value", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )

    initial_masks = _pigeonhole_masks(0, -1, n_blocks, max_distance)
    members = assign_buckets(
        fingerprints.withColumn("masks", F.lit(initial_masks).cast("array<long>"))
    )
    varying = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    levels = []
    while True:
        sizes = members.groupBy(*_BUCKET_KEY).agg(
            F.count("*").alias("size"), varying.alias("varying")
        )
        schema = "mask long, value long, masks array<long>"
        oversized = map_stream(
            sizes.filter(F.col("size") > max_bucket),
            compute_split_masks,
            schema,
            sized_by=None,
        )
        oversized = stored(oversized, "crowded-buckets")
        n_oversized = oversized.count()
        if not n_oversized:
            break
        if n_oversized <= _MAX_BROADCAST_BUCKETS:
            joined = members.join(F.broadcast(oversized), _BUCKET_KEY, "left")
        else:
            joined = salted_join(
                members, oversized, salt("fingerprint"), "left", _BUCKET_KEY
            )
        levels.append(joined.filter(F.col("masks").isNull()).drop("masks"))
        members = stored(assign_buckets(joined).distinct(), "bucket-members")
    return (
        reduce(DataFrame.unionByName, levels, members)
        .groupBy(*_BUCKET_KEY)
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
    )


def _union_sets(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union the endpoints of each edge in place. Each node points to its set's smallest node."""
    while (disjoint := roots[src] != roots[dst]).any():
        src = roots[src[disjoint]]
        dst = roots[dst[disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _find_spanning_edges(buckets: DataFrame, max_distance: int) -> DataFrame:
    """Return edges that preserve the connectivity of matching pairs, at most one per member."""

    def verify_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            members = batch["members"].flatten().to_numpy()
            sizes = batch["members"].value_lengths().to_numpy()
            nodes, node_indices = np.unique(members, return_inverse=True)
            roots = np.arange(len(nodes))
            bucket_ends = np.repeat(np.cumsum(sizes), sizes)
            left = np.arange(len(members))
            for offset in range(1, sizes.max()):
                left = left[left + offset < bucket_ends[left]]
                distances = np.bitwise_count(
                    (members[left] ^ members[left + offset]).view(np.uint64)
                )
                matches = left[distances <= max_distance]
                _union_sets(
                    roots, node_indices[matches], node_indices[matches + offset]
                )
            has_parent = roots != np.arange(len(nodes))
            yield {"one": nodes[has_parent], "other": nodes[roots[has_parent]]}

    return map_stream(
        buckets, verify_candidates, "one long, other long", "members", max_bytes=2**16
    )


def _find_connected_components(
    fingerprints: DataFrame, max_distance: int, n_blocks: int | None, max_bucket: int
) -> DataFrame:
    """Add each row's connected component ``root``. Input fingerprints must be distinct."""
    n_blocks = n_blocks or max_distance + 3
    if not 0 <= max_distance < n_blocks <= 64 or max_bucket < 2**max_distance:
        raise ValueError(
            "needs max_distance < n_blocks <= 64 and max_bucket >= 2 ** max_distance"
        )
    fingerprints = stored(fingerprints, "distinct-fingerprints")
    buckets = _build_candidate_buckets(fingerprints, max_distance, n_blocks, max_bucket)
    roots = connected_components(
        _find_spanning_edges(buckets, max_distance), "one", "other"
    )
    with_roots = fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return with_roots.withColumn("root", F.coalesce("root", "fingerprint"))


def _compute_fingerprints(texts: DataFrame, shingle_words: int) -> DataFrame:
    return map_rows(
        texts,
        lambda batch: {"fingerprint": compute_simhashes(batch, shingle_words)},
        "fingerprint long",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    n_blocks: int | None = None,
    max_bucket: int = 2048,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the component's smallest id).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``n_blocks``
    (default ``max_distance + 3``) and ``max_bucket`` affect performance only, not the result.

    Each input row produces one output row, and other columns are ignored. A text shorter than a
    shingle counts as one shingle. Null or blank texts get fingerprint 0, which is matched like any
    other. Rows with a null id are matched too; a group of only such rows has a null
    ``component_id``.
    """
    fingerprints = stored(
        _compute_fingerprints(select_doc_texts(docs), shingle_words), "fingerprints"
    )
    distinct = fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    components = stored(
        _find_connected_components(distinct, max_distance, n_blocks, max_bucket),
        "fingerprint-classes",
    )
    component_ids = components.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    labeled = salted_join(
        components.drop("doc_id"), component_ids, salt("fingerprint"), keys=["root"]
    )
    grouped = salted_join(
        fingerprints, labeled.drop("root"), salt("doc_id"), keys=["fingerprint"]
    )
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    n_blocks: int | None = None,
    max_bucket: int = 2048,
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_near_duplicate_groups`.

    Retained rows are unchanged, and exact duplicates collapse to one row. A row with a null id is
    kept only if every id in its group is null.
    """
    doc_id = F.col("doc_id").cast("long")
    doc_key = F.struct(
        doc_id.isNull().alias("nameless"),
        F.coalesce(doc_id, F.lit(0)).alias("id"),
        F.xxhash64(F.col("text").cast("string")).alias("variant"),
    )
    fingerprints = _compute_fingerprints(
        select_doc_texts(docs, doc_key.alias("identity")), shingle_words
    )
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min("identity").alias("identity")
    )
    components = _find_connected_components(
        distinct, max_distance, n_blocks, max_bucket
    )
    representatives = components.groupBy("root").agg(
        F.min("identity").alias("identity")
    )
    # Use top-level key columns so the window and the join share one shuffle of the documents.
    join_keys = ["nameless", "id", "variant"]
    keyed = docs.select(
        *(doc_key[name].alias(name) for name in join_keys), F.struct("*").alias("row")
    )
    return (
        last_versions(keyed, join_keys)
        .join(representatives.select("identity.*"), join_keys)
        .select("row.*")
    )
