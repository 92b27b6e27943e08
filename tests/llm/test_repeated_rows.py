"""Tests for data skew, where one row (including its ID) has too many duplicates to send to a single task."""

from pyspark.sql import functions as F

from coursemart.llm import jobs, selection
from coursemart.llm.exact_dedup import TextIndex
from coursemart.llm.groups import source_partition_id, with_salt
from coursemart.llm.jaccard_join import JaccardJoin
from coursemart.llm.line_dedup import remove_duplicate_lines
from coursemart.llm.url_filter import RULES_SCHEMA, apply_url_rules
from coursemart.session import create_small_df
from coursemart.sources.files import Location
from tests.llm.corpus import create_documents_df, sort_rows, generate_text
from tests.support import get_physical_plan, collect_sorted_tuples

HOT_ROW = (None, "page not found\npage not found")
OTHER_ROWS = [(n, generate_text(n, 12)) for n in range(40)]


def create_skewed_df(spark):
    return create_documents_df(spark, [HOT_ROW] * 240 + OTHER_ROWS).repartition(8)


def test_duplicates_are_salted_by_partition(spark):
    salt_counts_df = (
        with_salt(create_skewed_df(spark), "doc_id", source_partition_id())
        .filter("doc_id IS NULL")
        .groupBy("salt")
        .count()
    )
    assert max(count for _, count in collect_sorted_tuples(salt_counts_df)) < 80


def test_duplicates_span_multiple_index_entries_and_one_is_kept(spark, tmp_path):
    index = TextIndex.build(
        create_skewed_df(spark), Location(spark, tmp_path / "index"), bucket_bytes=2000
    )
    assert max(collect_sorted_tuples(index.entries, F.size("rows")))[0] < 80
    groups = collect_sorted_tuples(
        index.groups().filter("doc_id IS NULL"), "keep_id", "group_size", "kept"
    )
    assert groups == [(None, 240, False)] * 239 + [(None, 240, True)]


def test_filter_drops_duplicates_before_shuffle(spark, in_many_parts):
    deduplicated_df = selection.drop_exact_duplicates(create_skewed_df(spark))
    plan = get_physical_plan(deduplicated_df)
    assert (
        plan.index("LeftSemi")
        < plan.index("Exchange")
        < plan.index("row_number(), 1, Partial")
    )
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == sort_rows(
        [HOT_ROW, *OTHER_ROWS]
    )


def test_duplicates_share_one_connected_component(spark, in_many_parts):
    components_df = JaccardJoin().components(create_skewed_df(spark))
    expected = [(None, None, 240)] * 240 + [(n, n, 1) for n, _ in OTHER_ROWS]
    assert (
        collect_sorted_tuples(components_df, "doc_id", "component_id", "component_size")
        == expected
    )


def test_line_dedup_removes_same_lines_from_every_duplicate(spark, in_many_parts):
    expected = [(None, 2, 1, "page not found")] * 240 + [
        (n, 1, 0, text) for n, text in OTHER_ROWS
    ]
    assert (
        collect_sorted_tuples(remove_duplicate_lines(create_skewed_df(spark)))
        == expected
    )


def test_url_rules_apply_to_every_duplicate_page(spark, in_many_parts):
    pages_df = create_small_df(
        spark, [(None, "http://example.org/es/")] * 240, "page_id long, url string"
    ).repartition(8)
    verdicts_df = apply_url_rules(
        pages_df, create_small_df(spark, jobs.URL_RULES, RULES_SCHEMA)
    )
    assert (
        collect_sorted_tuples(verdicts_df)
        == [(None, "example.org", "/es/", "example.org/es/", "block")] * 240
    )


def test_repartitioning_pages_does_not_read_html_column(spark, corpus_dir):
    assert "html" not in get_physical_plan(jobs.url_verdicts(spark, corpus_dir))
