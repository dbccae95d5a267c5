"""Exact deduplication using a tree merge of sorted digest runs.

Each node starts with a sorted run of its documents' digests. In each round it partitions the run
by the next digit of the digest and exchanges partitions with the peers whose node id differs in
that digit. Each node merges the runs it receives and keeps one entry per text. Every digest
partition is therefore reduced through its own binomial tree: no node holds more than its own
partition, and a text with millions of duplicates reaches a node as one entry per peer.

Runs are sorted by a 64-bit digest, so collisions are expected in a large corpus. At every level,
entries with equal digests are merged only if their SHA-256 and length also match. The merge
never shuffles the texts themselves.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Callable, Sequence
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.llm.batches import changes, apply_text_udf
from basketcast.llm.corpus import (
    join_selected_documents,
    document_key,
    id_sort_key,
    read_table,
    text_or_empty,
)
from basketcast.operators.lookup import skew_safe_left_join
from basketcast.sources.scratch import materialize

KeepPolicy = Literal["smallest", "largest"]

FAN_IN = 8
RUN_ENTRIES = 500_000

# Deduplication key: a text's 64-bit digest, then its SHA-256 and length (the ``proof`` field).
_IDENTITY_DTYPE = np.dtype([("digest", ">u8"), ("proof", "S40")])
# The id with the lowest ``rank`` is kept; ``named`` counts the rows with a non-null id.
ENTRY_DTYPE = np.dtype(
    [("identity", "S48"), ("rank", "<i8"), ("named", "<i8"), ("group_size", "<i8")]
)


def group_exact_duplicates(
    documents: DataFrame,
    keep: KeepPolicy = "smallest",
    fold_case: bool = True,
    fan_in: int = FAN_IN,
    run_entries: int = RUN_ENTRIES,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per input row.

    Texts are compared byte for byte, after lowercasing A-Z if ``fold_case`` is set. Null text is
    treated as empty, and texts are hashed in full regardless of length. ``keep`` selects the id
    to retain in each duplicate group; a null id is retained only if the group has no other. Rows
    that share that id are all marked ``kept``, and all count towards ``group_size``. Other
    columns are ignored. Empty input returns no rows.

    Each merge combines ``fan_in`` runs, and the node count is sized for ``run_entries`` per run.
    """
    return _assign_duplicate_groups(
        documents, keep, fold_case, fan_in, run_entries
    ).select(
        "doc.doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex(F.substring("identity", 9, 32))).alias("text_sha256"),
    )


def drop_exact_duplicates(
    documents: DataFrame, keep: KeepPolicy = "smallest", fold_case: bool = True
) -> DataFrame:
    """Keep exactly one row, with all columns, per group from ``group_exact_duplicates``."""
    retained_rows = _assign_duplicate_groups(
        documents, keep, fold_case, FAN_IN, RUN_ENTRIES
    ).filter("kept")
    retained_keys = retained_rows.groupBy("identity").agg(F.min("doc").alias("doc"))
    return join_selected_documents(documents, retained_keys.select("doc")).select(
        "row.*"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case and retaining the largest id in each group."""
    return group_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    )


def merge_runs(runs: Sequence[np.ndarray]) -> np.ndarray:
    """Merge sorted ``ENTRY_DTYPE`` runs into a single run with one entry per identity key."""
    entries = np.concatenate(runs)
    # NumPy's stable sort on strings is a natural merge sort, so it exploits the presorted runs.
    entries = entries[np.argsort(entries["identity"], kind="stable")]
    key_fields = entries["identity"].view(_IDENTITY_DTYPE)
    group_starts = np.flatnonzero(
        changes(key_fields["digest"]) | changes(key_fields["proof"])
    )
    merged = entries[group_starts]
    merged["rank"] = np.minimum.reduceat(entries["rank"], group_starts)
    for count_field in ("named", "group_size"):
        merged[count_field] = np.add.reduceat(entries[count_field], group_starts)
    return merged


def _assign_duplicate_groups(
    documents: DataFrame,
    keep: KeepPolicy,
    fold_case: bool,
    fan_in: int,
    run_entries: int,
) -> DataFrame:
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    if fan_in < 2 or run_entries < 1:
        raise ValueError("fan_in must be at least 2, and run_entries at least 1")
    # Inverting all bits reverses the order of ids, and inverting them again restores the id.
    xor_mask = F.lit(-1 if keep == "largest" else 0)
    identity = apply_text_udf(
        partial(_compute_identity_key, fold_case), text_or_empty(), "binary"
    )
    hashed_docs = materialize(
        documents.select(document_key(), identity.alias("identity"))
    )
    ranked_docs = hashed_docs.withColumn(
        "rank", id_sort_key(F.col("doc.doc_id").bitwiseXOR(xor_mask))
    )
    groups = _tree_merge(ranked_docs, fan_in, run_entries).select(
        "identity",
        F.when(F.col("named") > 0, F.col("rank").bitwiseXOR(xor_mask)).alias("keep_id"),
        "group_size",
    )
    joined = skew_safe_left_join(
        hashed_docs,
        materialize(groups),
        ["identity"],
        weight="group_size",
        spread="doc",
    )
    return joined.withColumn("kept", F.col("doc.doc_id").eqNullSafe(F.col("keep_id")))


def _tree_merge(ranked_docs: DataFrame, fan_in: int, run_entries: int) -> DataFrame:
    num_partitions = int(
        ranked_docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    min_nodes = max(num_partitions, ranked_docs.count() / run_entries)
    num_rounds = 1
    while fan_in**num_rounds < min_nodes:
        num_rounds += 1
    node_data = ranked_docs.select(
        F.pmod(F.xxhash64("doc"), F.lit(fan_in**num_rounds)).alias("node"),
        "identity",
        "rank",
        F.col("doc.doc_id").isNotNull().cast("long").alias("named"),
    )
    for level in range(num_rounds):
        node_data = node_data.groupBy("node").applyInArrow(
            _make_exchange_step(fan_in, level), "node long, run binary"
        )
    return node_data.groupBy("node").applyInArrow(
        _build_root_entries, "identity binary, rank long, named long, group_size long"
    )


def _make_exchange_step(fan_in: int, level: int) -> Callable[[pa.Table], pa.Table]:
    """Build one round's function, which merges a node's runs and partitions them among peers."""
    stride = fan_in**level

    def merge_and_partition(held: pa.Table) -> pa.Table:
        run = merge_runs(
            _deserialize_runs(held) if level else [_build_leaf_entries(held)]
        )
        digits = run["identity"].view(_IDENTITY_DTYPE)["digest"] // stride % fan_in
        node = held["node"][0].as_py()
        first_peer = node - node // stride % fan_in * stride
        peers = [first_peer + digit * stride for digit in range(fan_in)]
        partitions = [run[digits == digit].tobytes() for digit in range(fan_in)]
        return pa.table({"node": peers, "run": partitions}).filter(
            [bool(partition) for partition in partitions]
        )

    return merge_and_partition


def _compute_identity_key(fold_case: bool, text: bytes) -> bytes:
    text = text.lower() if fold_case else text
    return (
        xxhash.xxh64_digest(text)
        + hashlib.sha256(text).digest()
        + struct.pack(">Q", len(text))
    )


def _build_leaf_entries(held: pa.Table) -> np.ndarray:
    entries = np.ones(len(held), ENTRY_DTYPE)
    for name in ("identity", "rank", "named"):
        entries[name] = held[name].to_numpy()
    return entries


def _deserialize_runs(held: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(run, ENTRY_DTYPE) for run in held["run"].to_pylist()]


def _build_root_entries(held: pa.Table) -> pa.Table:
    run = merge_runs(_deserialize_runs(held))
    columns = {name: run[name].copy() for name in ENTRY_DTYPE.names}
    buffers = [None, pa.py_buffer(columns["identity"])]
    identities = pa.Array.from_buffers(
        pa.binary(_IDENTITY_DTYPE.itemsize), len(run), buffers
    )
    return pa.table({**columns, "identity": identities.cast(pa.binary())})
