"""Tests for the array helpers and packed counts, checked against pure-Python equivalents."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from coursemart.llm import tally
from coursemart.llm.arrays import TokenizedTexts, stable_argsort, window_hashes
from coursemart.llm.tally import CountTable, SortedKeys
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    lowercase_ascii,
    generate_text,
    split_words,
)
from tests.support import collect_sorted_tuples

fast_settings = settings(
    max_examples=60, deadline=None, database=None, derandomize=True
)
texts = st.lists(
    st.none() | st.text("aAbZé \n\t\x1c\x00", max_size=40), min_size=1, max_size=6
)
keys = st.lists(
    st.integers(0, 5) | st.integers(2**64 - 5, 2**64 - 1) | st.integers(0, 2**64 - 1),
    max_size=40,
)


@fast_settings
@given(texts)
def test_tokenizer_splits_on_ascii_whitespace_and_hashes_token_bytes(values):
    tokenized = TokenizedTexts.of(pa.array(["skipped", *values])[1:], lower=True)
    expected = [split_words(lowercase_ascii(text)) for text in values]
    assert tokenized.joined(
        np.arange(len(tokenized.starts)), tokenized.bounds
    ).to_pylist() == list(map(" ".join, expected))
    tokens = sum(expected, [])
    hashes = tokenized.hashes().tolist()
    assert (
        len(set(tokens))
        == len(set(hashes))
        == len(set(zip(tokens, hashes, strict=True)))
    )


def test_window_hashes_do_not_collide_on_two_word_vocabulary():
    sequence = np.random.default_rng(0).integers(2, size=200_000)
    hashes = window_hashes(TokenizedTexts.of(pa.array(["a b"])).hashes()[sequence], 35)
    windows = np.lib.stride_tricks.sliding_window_view(sequence, 35) @ 2 ** np.arange(
        35
    )
    assert len(set(hashes.tolist())) == len(set(windows.tolist()))


@fast_settings
@given(keys)
def test_argsort_is_stable_including_keys_differing_only_in_low_bits(values):
    indices, sorted_values = stable_argsort(np.array(values, np.uint64))
    assert indices.tolist() == sorted(range(len(values)), key=values.__getitem__)
    assert sorted_values.tolist() == sorted(values)


@fast_settings
@given(st.lists(keys, min_size=1, max_size=3), st.integers(0, 3))
def test_count_table_returns_global_key_count_for_each_occurrence(blocks, shard_bits):
    table = CountTable(64, shard_bits)
    blocks = [[(key, i % 2) for i, key in enumerate(block)] for block in blocks]
    keys_by_block = [
        SortedKeys.of(*np.array(block, np.uint64).reshape(-1, 2).T) for block in blocks
    ]
    requests = pa.concat_tables(
        table.requests(pa.table({"block": [n]}), keys)
        for n, keys in enumerate(keys_by_block)
    )
    shards = requests["shard"].to_numpy()
    responses = [
        table.answer(requests.filter(shards == shard)) for shard in set(shards)
    ]
    responses = pa.concat_tables([requests.drop_columns("keys")[:0], *responses])
    expected_counts = Counter(sum(blocks, []))
    for block_id, (block, keys) in enumerate(zip(blocks, keys_by_block, strict=True)):
        totals = tally.unpack_totals(
            responses.filter(responses["block"].to_numpy() == block_id)
        )
        assert keys.per_occurrence(totals).tolist() == [
            expected_counts[key] for key in block
        ]


def test_duplicate_rows_are_distributed_across_blocks(spark, in_many_parts):
    rows = (
        [(1, generate_text("hot", 20))] * 1001
        + [(None, None)] * 1002
        + [(n, generate_text(n, 20)) for n in range(1000)]
    )
    blocks_df, _ = tally.partition_documents(
        create_documents_df(spark, rows).select("doc_id", "text")
    )
    partitioned_rows = collect_sorted_tuples(blocks_df, "doc_id", "text", "block")
    assert [row[:2] for row in partitioned_rows] == sort_rows(rows)
    assert max(Counter(block for *_, block in partitioned_rows).values()) < 300
