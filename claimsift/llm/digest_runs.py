"""Find duplicate texts with a tree merge of sorted digest runs.

A single merge tree would send all digests to its root task. Instead, each digest range has its own binomial tree over
the same nodes, and all trees advance together. A node id is treated as a sequence of digits. In each step, nodes whose
ids differ only in one digit exchange runs, and each receives the slice whose digests match its id in that digit. Each
step gives a node more input partitions but a narrower digest range, so its load stays constant. After the last step,
it holds all entries in the corpus whose digests are prefixed by its id.

Each merge aggregates duplicate entries, so even a text with billions of duplicates is only ever one entry per run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from claimsift.llm.chunks import python_values

# A fingerprint is a 32-byte digest followed by an independent 16-byte checksum that guards against collisions.
FINGERPRINT_BYTES = 48
FAN_IN = 16
ENTRIES_PER_NODE = 500_000

_ENTRY_DTYPE = np.dtype(
    [
        ("fingerprint", f"S{FINGERPRINT_BYTES}"),
        ("keep_id", "<i8"),
        ("group_size", "<i8"),
    ]
)
_RUNS_SCHEMA = "node bigint, run binary"
_GROUPS_SCHEMA = "fingerprint binary, keep_id bigint, group_size bigint"


def find_duplicate_fingerprints(
    df: DataFrame, fan_in: int = FAN_IN, entries_per_node: int = ENTRIES_PER_NODE
) -> DataFrame:
    """Return ``fingerprint``, ``keep_id`` (the smallest id) and ``group_size`` for each duplicated fingerprint.

    ``df`` is a materialized table of non-null ``fingerprint`` and ``doc_id`` values. Each node holds about
    ``entries_per_node`` entries and merges runs from ``fan_in`` nodes per step. ``fan_in`` must be a power of two.
    """
    if fan_in < 2 or fan_in.bit_count() != 1:
        raise ValueError(f"the fan-in must be a power of two from 2 on, not {fan_in}")
    n_nodes = max(1 + df.count() // entries_per_node, len(df.inputFiles()), 2)
    node_bits = (n_nodes - 1).bit_length()
    digit_bounds = [*range(node_bits, 0, 1 - fan_in.bit_length()), 0]
    first_mask, *remaining_masks = [
        2**high_bit - 2**low_bit for high_bit, low_bit in pairwise(digit_bounds)
    ]

    def build_initial_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_no, batch in enumerate(batches):
            entries = np.ones(len(batch), _ENTRY_DTYPE)
            entries["fingerprint"], entries["keep_id"] = (
                python_values(batch["fingerprint"]),
                batch["doc_id"],
            )
            node_id = hash((TaskContext.get().partitionId(), batch_no)) % 2**node_bits
            yield _partition_run(_merge_runs([entries]), node_id, first_mask, node_bits)

    def make_merge_step(digit_mask: int):
        def merge_and_partition(
            key: tuple[pa.Scalar, ...], received: pa.Table
        ) -> pa.Table:
            return pa.table(
                _partition_run(
                    _merge_runs(_deserialize_runs(received)),
                    key[0].as_py(),
                    digit_mask,
                    node_bits,
                )
            )

        return merge_and_partition

    runs = df.select("fingerprint", "doc_id").mapInArrow(
        build_initial_runs, _RUNS_SCHEMA
    )
    for digit_mask in remaining_masks:
        runs = runs.groupBy("node").applyInArrow(
            make_merge_step(digit_mask), _RUNS_SCHEMA
        )
    return runs.groupBy("node").applyInArrow(_finalize_duplicate_groups, _GROUPS_SCHEMA)


def _merge_runs(runs: Iterable[np.ndarray]) -> np.ndarray:
    """Merge runs into one sorted run with the smallest id and total count for each fingerprint.

    NumPy's stable sort detects and merges presorted runs. Entries are combined only if both the digest and the
    checksum match.
    """
    entries = np.concatenate(list(runs))
    entries = entries[np.argsort(entries["fingerprint"], kind="stable")]
    starts = np.flatnonzero(
        np.append(True, entries["fingerprint"][1:] != entries["fingerprint"][:-1])
    )
    merged = entries[starts]
    merged["keep_id"] = np.minimum.reduceat(entries["keep_id"], starts)
    merged["group_size"] = np.add.reduceat(entries["group_size"], starts)
    return merged


def _partition_run(
    run: np.ndarray, node_id: int, digit_mask: int, node_bits: int
) -> pa.RecordBatch:
    """Partition a node's run by target node. ``digit_mask`` selects the bits in which the target ids differ."""
    leading_bits = _fingerprint_bytes(run)[:, :4].copy().view(">u4").ravel().astype(
        np.int64
    ) >> (32 - node_bits)
    target_nodes, starts = np.unique(
        node_id & ~digit_mask | leading_bits & digit_mask, return_index=True
    )
    slices = pa.array(
        [part.tobytes() for part in np.split(run, starts[1:])], pa.binary()
    )
    return pa.record_batch({"node": target_nodes, "run": slices})


def _finalize_duplicate_groups(received: pa.Table) -> pa.Table:
    merged = _merge_runs(_deserialize_runs(received))
    groups = merged[merged["group_size"] > 1]
    fingerprints = pa.array(
        [row.tobytes() for row in _fingerprint_bytes(groups)], pa.binary()
    )
    return pa.table(
        {"fingerprint": fingerprints}
        | {name: groups[name].copy() for name in ("keep_id", "group_size")}
    )


def _deserialize_runs(received: pa.Table) -> Iterator[np.ndarray]:
    return (np.frombuffer(run, _ENTRY_DTYPE) for run in received["run"].to_pylist())


def _fingerprint_bytes(entries: np.ndarray) -> np.ndarray:
    return entries.view(np.uint8).reshape(-1, _ENTRY_DTYPE.itemsize)[
        :, :FINGERPRINT_BYTES
    ]
