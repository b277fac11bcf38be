"""Store a tokenized corpus as block-compressed binary files with random access to any range of tokens.

The token ids of all documents form one stream, in ascending document id order. Each file holds one range of
documents, encoded as little-endian numbers in four sections:

    token stream: blocks of 128 token ids (see ``block_codec``)
    block index: the start offset of each block and the end offset of the last (8 bytes each)
    document index: document id (8), null flag (1), token count (8)
    footer: token count (8), document count (8) and format magic (8)
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length

from claimsift.llm.block_codec import (
    BLOCK_LENGTH,
    PERCENTILE,
    pack_blocks,
    unpack_blocks,
)
from claimsift.llm.byte_pairs import TextTokenizer
from claimsift.llm.chunks import chunk_slices, lengths_to_offsets, cache_per_worker
from claimsift.llm.columns import column, sanitize_text
from claimsift.llm.file_sets import (
    SHARD,
    SHARD_BYTES,
    StagedFile,
    ShardPlan,
    read_file_set,
    read_manifest,
    write_file_set,
)
from claimsift.runtime.locations import PathLike

FORMAT_MAGIC = b"PFORTOK1"

_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<i8")])
_FOOTER_DTYPE = np.dtype(
    [("n_tokens", "<i8"), ("n_documents", "<i8"), ("format_name", "S8")]
)
# Small enough to fit in the CPU cache.
_TOKENS_PER_BATCH = 2**17


def write_token_files(
    docs: DataFrame,
    path: PathLike,
    tokenizer_path: str | os.PathLike[str],
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    percentile: float = PERCENTILE,
    n_shards: int | None = None,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize each text in full, append ``end_id`` and write the token ids ordered by the integer ``key``.

    Returns the manifest. Texts are shuffled once and tokenized in the write task. A null or empty text produces only
    ``end_id``. Every row is written: null keys sort first, and ties are ordered by text. Empty input produces an
    empty file set. Other columns are ignored. Each block is packed at the bit width that fits ``percentile`` percent
    of its token ids. Each file covers about ``shard_bytes`` of text, unless ``n_shards`` is set.
    """
    if not 0 < percentile <= 100 or not 0 <= end_id < 2**32:
        raise ValueError(
            "the percentile must be above 0 and at most 100, and the end id must fit 32 bits"
        )
    tokenizer_definition = Path(tokenizer_path).read_text(encoding="utf-8")
    get_tokenizer = cache_per_worker(lambda: TextTokenizer(tokenizer_definition))

    def write_shard(
        batches: Iterator[pa.RecordBatch], open_file: Callable[[int], StagedFile]
    ) -> Iterator[dict]:
        writer = _TokenWriter(open_file(0), percentile)
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in chunk_slices(batch["text"])
        ):
            token_lists = get_tokenizer()(chunk["text"])
            offsets = token_lists.offsets.to_numpy()
            token_ids = np.insert(
                token_lists.values.to_numpy().view(np.uint32), offsets[1:], end_id
            )
            writer.add(chunk["doc_id"], np.diff(offsets) + 1, token_ids)
        yield writer.finish()

    rows = docs.select(
        column(key).cast("bigint").alias("doc_id"), sanitize_text(text).alias("text")
    )
    sizes = docs.select(
        column(key).cast("bigint").alias("doc_id"),
        octet_length(column(text)).alias("size"),
    )
    plan = ShardPlan.for_rows(
        sizes, ["doc_id"], coalesce("size", lit(0)), shard_bytes, n_shards
    )
    sorted_rows = plan.deal(rows).sortWithinPartitions("doc_id", "text")
    return write_file_set(
        sorted_rows, path, write_shard, ".tokens", "n_documents bigint, n_tokens bigint"
    )


def read_token_files(
    spark: SparkSession, path: PathLike, as_bytes: bool = False
) -> DataFrame:
    """Return one row per document: ``doc_id``, its global ``start`` offset, ``n_tokens`` and ``token_ids``.

    ``token_ids`` is an array or, with ``as_bytes``, a binary value of little-endian unsigned 32-bit integers.
    """

    def read_file(file: pa.NativeFile, entry: dict) -> Iterator[pa.RecordBatch]:
        token_file = TokenFile(file)
        documents = token_file.documents()
        offsets = lengths_to_offsets(documents["n_tokens"])
        batch_starts = np.flatnonzero(
            np.diff(offsets[:-1] // _TOKENS_PER_BATCH, prepend=-1)
        )
        for start, stop in pairwise([*batch_starts, len(documents)]):
            batch_docs = documents[start:stop]
            bounds = offsets[start : stop + 1]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        batch_docs["doc_id"].copy(), mask=batch_docs["is_null"].copy()
                    ),
                    "start": bounds[:-1] + entry["first_token"],
                    "n_tokens": np.diff(bounds),
                    "token_ids": _split_by_document(
                        token_file.read(bounds[0], bounds[-1]),
                        bounds - bounds[0],
                        as_bytes,
                    ),
                }
            )

    # An unpartitioned window is safe here: the manifest has one row per shard, so at most 65,536 rows.
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy(SHARD))
    manifest = read_manifest(spark, path).withColumn(
        "first_token", cumulative_tokens - col("n_tokens")
    )
    schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {'binary' if as_bytes else 'array<bigint>'}"
    return read_file_set(manifest, path, read_file, schema)


class TokenFile:
    """Random-access reader for an open token file, e.g. for use in training."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        footer_offset = file.size() - _FOOTER_DTYPE.itemsize
        self.n_tokens, self.n_documents, magic = self._array(
            _FOOTER_DTYPE, footer_offset, 1
        ).item()
        if magic != FORMAT_MAGIC:
            raise ValueError("this is not a token file")
        self._documents_at = footer_offset - self.n_documents * _DOCUMENT_DTYPE.itemsize
        self._index_at = self._documents_at - 8 * (_n_blocks(self.n_tokens) + 1)

    def documents(self) -> np.ndarray:
        """Return ``doc_id``, ``is_null`` and ``n_tokens`` for each document, in file order."""
        return self._array(_DOCUMENT_DTYPE, self._documents_at, self.n_documents)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the file's token ids in ``[start, stop)``, reading only the required blocks and index entries."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(
                f"the file has {self.n_tokens} ids, so not {start} to {stop}"
            )
        first_block = start // BLOCK_LENGTH
        bounds = self._array(
            np.dtype("<i8"),
            self._index_at + 8 * first_block,
            _n_blocks(stop) - first_block + 1,
        )
        token_ids = unpack_blocks(
            self._file.read_at(bounds[-1] - bounds[0], bounds[0]),
            bounds[:-1] - bounds[0],
        )
        return token_ids[
            start - first_block * BLOCK_LENGTH : stop - first_block * BLOCK_LENGTH
        ]

    def _array(self, dtype: np.dtype, offset: int, length: int) -> np.ndarray:
        return np.frombuffer(self._file.read_at(length * dtype.itemsize, offset), dtype)


class _TokenWriter:
    """Streaming token writer. Buffers only a partial block and the block and document indexes until ``finish``."""

    def __init__(self, draft: StagedFile, percentile: float) -> None:
        self._draft, self._percentile = draft, percentile
        self._unpacked = np.zeros(0, np.uint32)
        self._block_sizes: list[np.ndarray] = []
        self._documents: list[np.ndarray] = []

    def add(
        self, doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
    ) -> None:
        fields = [
            doc_ids.fill_null(0).to_numpy(),
            doc_ids.is_null().to_numpy(zero_copy_only=False),
            lengths,
        ]
        self._documents.append(np.rec.fromarrays(fields, _DOCUMENT_DTYPE))
        token_ids = np.concatenate([self._unpacked, token_ids])
        full_blocks, self._unpacked = np.split(
            token_ids, [len(token_ids) - len(token_ids) % BLOCK_LENGTH]
        )
        for start in range(0, len(full_blocks), _TOKENS_PER_BATCH):
            self._pack(full_blocks[start : start + _TOKENS_PER_BATCH])

    def finish(self) -> dict[str, object]:
        self._pack(self._unpacked)
        documents = np.concatenate(self._documents)
        n_tokens = int(documents["n_tokens"].sum())
        self._draft.write(
            lengths_to_offsets(np.concatenate(self._block_sizes))
            .astype("<i8")
            .tobytes()
        )
        self._draft.write(documents.tobytes())
        self._draft.write(
            np.array(
                [(n_tokens, len(documents), FORMAT_MAGIC)], _FOOTER_DTYPE
            ).tobytes()
        )
        return self._draft.finish(n_documents=len(documents), n_tokens=n_tokens)

    def _pack(self, token_ids: np.ndarray) -> None:
        data, sizes = pack_blocks(token_ids, self._percentile)
        self._draft.write(data)
        self._block_sizes.append(sizes)


def _split_by_document(
    token_ids: np.ndarray, offsets: np.ndarray, as_bytes: bool
) -> pa.Array:
    if not as_bytes:
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), token_ids.astype(np.int64)
        )
    return pa.array(
        [
            token_ids[start:stop].astype("<u4").tobytes()
            for start, stop in pairwise(offsets)
        ],
        pa.binary(),
    )


def _n_blocks(n_tokens: int) -> int:
    return -(-n_tokens // BLOCK_LENGTH)
