"""Tests for exact deduplication and its extendible hash index."""

from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from coursemart.llm.exact_dedup import (
    TextIndex,
    find_exact_duplicates,
    build_hash_directory,
)
from coursemart.sources.files import Location
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    lowercase_ascii,
    generate_text,
)
from tests.support import collect_sorted_tuples

# A third of the rows are duplicates of a single text.
ROWS = [
    (
        n,
        (
            generate_text(n % 150, 20)
            if n % 3
            else ("The Hot text", "the hot TEXT")[n % 2]
        ),
    )
    for n in range(450)
]


@pytest.mark.parametrize(
    "options", [{}, {"bucket_bytes": 2000}, {"bucket_bytes": 20_000, "hash_bits": 2}]
)
def test_keeps_max_id_per_duplicate_group_regardless_of_bucket_layout(spark, options):
    rows = ROWS + EDGE_CASE_ROWS
    ids_by_text = {
        lowercase_ascii(text): [
            other_id
            for other_id, other_text in rows
            if lowercase_ascii(other_text) == lowercase_ascii(text)
        ]
        for _, text in rows
    }
    keep_ids = {
        text: max((doc_id for doc_id in group if doc_id is not None), default=None)
        for text, group in ids_by_text.items()
    }
    normalized_rows = [(doc_id, lowercase_ascii(text)) for doc_id, text in rows]
    expected = [
        (doc_id, keep_ids[key], len(ids_by_text[key]), sha256(key.encode()).hexdigest())
        for doc_id, key in normalized_rows
    ]
    result_df = find_exact_duplicates(create_documents_df(spark, rows), **options)
    assert collect_sorted_tuples(
        result_df, "doc_id", "keep_id", "group_size", "text_sha256"
    ) == sort_rows(expected)
    assert collect_sorted_tuples(result_df.filter("kept"), "doc_id") == sort_rows(
        zip(keep_ids.values())
    )


def test_empty_input_returns_no_duplicates(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).count() == 0


def test_directory_doubles_and_splits_only_overflowing_buckets():
    assert build_hash_directory(set()) == [0b1]
    assert build_hash_directory({0b1, 0b10}) == [0b100, 0b101, 0b11, 0b11]


def test_buckets_stay_within_size_limit_and_hot_key_spans_multiple_pages(
    spark, tmp_path
):
    index = TextIndex.build(
        create_documents_df(spark, ROWS),
        Location(spark, tmp_path / "index"),
        bucket_bytes=2000,
    )
    keys_df = index.entries.select("bucket", "key").distinct()
    bucket_sizes = dict(
        collect_sorted_tuples(keys_df.groupBy("bucket").agg(F.sum(F.length("key"))))
    )
    assert len(bucket_sizes) > 8 and max(bucket_sizes.values()) <= 2000
    assert set(bucket_sizes) <= {
        bucket for _, bucket in collect_sorted_tuples(index.directory)
    }
    rows_per_page = Counter(
        dict(
            collect_sorted_tuples(
                index.entries.filter(F.col("key") == b"the hot text"),
                "page",
                F.size("rows"),
            )
        )
    )
    assert rows_per_page.total() == 150 and max(rows_per_page.values()) < 15
