import random
import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from claimsift.llm.block_codec import pack_blocks, unpack_blocks
from claimsift.llm.byte_pairs import TextTokenizer
from claimsift.llm.chunks import lengths_to_offsets
from claimsift.llm.queries import BYTE_PAIR_TOKENIZER, token_file_round_trip
from claimsift.llm.segments import resolve_tokenizer_path
from claimsift.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.helpers import collect_sorted, sql_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def definition():
    return resolve_tokenizer_path(BYTE_PAIR_TOKENIZER)


def reference_token_ids(tokenizer_path, texts, end=(2,)):
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, *end] for encoding in encodings]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    stretches=st.lists(
        st.tuples(st.integers(0, 2**32 - 1) | st.integers(0, 9), st.integers(1, 40)),
        max_size=30,
    ),
    percentile=st.sampled_from([0.1, 50, 90, 100]),
)
def test_block_packing_round_trips_any_uint32_values(stretches, percentile):
    values = np.array(
        [value for value, run_length in stretches for _ in range(run_length)], np.uint32
    )
    packed, block_sizes = pack_blocks(values, percentile)
    assert (
        unpack_blocks(packed, lengths_to_offsets(block_sizes)[:-1])[
            : len(values)
        ].tolist()
        == values.tolist()
    )


def test_outliers_are_stored_as_exceptions_without_increasing_bit_width():
    values = np.uint32([40_000 + n % 8 for n in range(128)])
    values[[5, 77]] = 40_000 + 2**18
    packed, _ = pack_blocks(values)
    assert packed[:7] == (40_000).to_bytes(4, "little") + bytes([3, 2, 2])
    assert packed[7 + 3 * 16 :] == bytes([5, 0, 128, 77, 0, 128])
    assert len(pack_blocks(values, percentile=100)[0]) == 7 + 19 * 16
    assert len(pack_blocks(np.uint32([9] * 128))[0]) == 7


@pytest.mark.parametrize("name", [BYTE_PAIR_TOKENIZER, "word_bpe_49k.json"])
def test_word_cache_does_not_change_token_ids(name):
    rng = random.Random(6)
    alphabet = [
        *" \n\t'srem.,1é×÷я\xa0\x85\u2003\0_",
        "  ",
        "the",
        " of",
        "'ll",
        "<|endoftext|>",
        "\N{SEEDLING}",
    ]
    texts = EDGE_CASE_TEXTS[1:] + [
        "".join(rng.choices(alphabet, k=n % 25)) for n in range(5_000)
    ]
    tokenizer = TextTokenizer(resolve_tokenizer_path(name).read_text())
    token_ids = [
        doc_tokens
        for batch in (texts[:100], [""], texts[100:])
        for doc_tokens in tokenizer(pa.array(batch)).to_pylist()
    ]
    assert token_ids == reference_token_ids(
        resolve_tokenizer_path(name), [*texts[:100], "", *texts[100:]], end=()
    )


def test_edge_case_rows_are_written_in_order_across_shards(spark, definition, tmp_path):
    rows = [
        (None, "no id"),
        (-(2**63), "lowest"),
        (-1, "same"),
        (-1, "same"),
        (-1, "tie"),
    ]
    rows += enumerate(
        EDGE_CASE_TEXTS + [generate_text(seed, seed) for seed in range(100)]
    )
    doc_ids, texts = zip(*random.Random(1).sample(rows, len(rows)), strict=True)
    docs_df = with_clashing_columns(
        documents(spark, texts, doc_ids), "shard", "start", "_slice"
    )
    assert (
        write_token_files(docs_df, tmp_path, definition, end_id=2, n_shards=5).count()
        == 5
    )

    expected = reference_token_ids(definition, [text for _, text in rows])
    offsets = accumulate(map(len, expected), initial=0)
    actual = sorted(
        read_token_files(spark, tmp_path).collect(), key=lambda row: row.start
    )
    assert actual == [
        (doc_id, start, len(doc_tokens), doc_tokens)
        for (doc_id, _), start, doc_tokens in zip(rows, offsets, expected)
    ]


def test_token_file_supports_random_access_reads(spark, definition, tmp_path):
    texts = [generate_text(seed, 300) for seed in range(5)]
    write_token_files(
        documents(spark, texts), tmp_path, definition, end_id=2**32 - 1, n_shards=1
    )
    tokens = [
        token
        for doc_tokens in reference_token_ids(definition, texts, end=[2**32 - 1])
        for token in doc_tokens
    ]
    [path] = tmp_path.glob("*.tokens")
    with pa.OSFile(str(path)) as file:
        token_file = TokenFile(file)
        for start, stop in [
            (0, 0),
            (0, 1),
            (127, 129),
            (128, 256),
            (1_000, len(tokens)),
            (len(tokens), len(tokens)),
        ]:
            assert token_file.read(start, stop).tolist() == tokens[start:stop]
        with pytest.raises(IndexError):
            token_file.read(0, len(tokens) + 1)


def test_empty_table_writes_no_shards(spark, definition, tmp_path):
    assert (
        write_token_files(documents(spark, []), tmp_path, definition, end_id=2).count()
        == 0
    )
    assert read_token_files(spark, tmp_path).collect() == []


def test_token_file_round_trip(spark, sample_tables, definition):
    doc_ids, texts = zip(
        *sql_rows(sample_tables, "SELECT doc_id, text FROM documents ORDER BY doc_id"),
        strict=True,
    )
    token_ids = reference_token_ids(definition, texts)
    checksums = [zlib.crc32(np.array(doc_tokens, "<u4")) for doc_tokens in token_ids]
    expected = zip(
        doc_ids,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        checksums,
    )
    assert collect_sorted(token_file_round_trip(spark, sample_tables)) == list(expected)


def test_shards_are_split_by_byte_size_regardless_of_partitioning(
    spark, definition, tmp_path
):
    texts = [generate_text(n, 4_000 if 500 <= n < 510 else 5) for n in range(1_000)]
    docs_df = documents(spark, texts)
    first_manifest, second_manifest = (
        sorted(
            write_token_files(
                docs_df.repartition(n),
                tmp_path / str(n),
                definition,
                2,
                shard_bytes=30_000,
            ).collect()
        )
        for n in (1, 7)
    )
    shard_bounds = accumulate(
        (entry.n_documents for entry in first_manifest), initial=0
    )
    shard_sizes = [
        sum(map(len, texts[start:stop])) for start, stop in pairwise(shard_bounds)
    ]
    assert first_manifest == second_manifest and sum(shard_sizes) == sum(
        map(len, texts)
    )
    assert len(shard_sizes) > 6 and max(shard_sizes) <= 2 * 30_000


def test_read_fails_on_corrupted_file(spark, definition, tmp_path):
    write_token_files(
        documents(spark, [generate_text(0, 500)]),
        tmp_path,
        definition,
        end_id=2,
        n_shards=1,
    )
    [path] = tmp_path.glob("*.tokens")
    data = bytearray(path.read_bytes())
    data[20] ^= 1
    path.write_bytes(data)
    with pytest.raises(PySparkException, match="is damaged"):
        read_token_files(spark, tmp_path).collect()
