import hashlib
import os
from collections import Counter
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem
from pyspark.sql.functions import lit

from sponsorlens.llm import arrays, jobs, suffix_array_dedup
from sponsorlens.llm.column_bwt import build_suffix_array
from sponsorlens.llm.suffix_array_dedup import remove_duplicate_bytes
from tests.llm.support import create_df, generate_repetitive_corpus


def brute_force_deduplicate(rows, window):
    texts = sorted(
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    )
    first_doc_by_ngram = {}
    for doc_id, text in texts:
        starts = range(len(text) - window + 1)
        duplicate_starts = [
            i
            for i in starts
            if first_doc_by_ngram.setdefault(text[i : i + window], doc_id) < doc_id
        ]
        is_removed = np.zeros(len(text), bool)
        for i in duplicate_starts:
            is_removed[i : i + window] = True
        n_spans = int(np.sum(np.diff(is_removed.astype(int), prepend=0) == 1))
        yield doc_id, len(text), int(is_removed.sum()), n_spans, np.frombuffer(
            text, np.uint8
        )[~is_removed].tobytes()


def summarise_result(result_df):
    return [
        (row.doc_id, row.n_bytes, row.n_removed, len(row.removed_spans), row.kept)
        for row in result_df.collect()
    ]


def assert_sorts_suffixes(strings, folder, block_rows):
    data = np.frombuffer(b"".join(strings), np.uint8)
    bounds = arrays.sizes_to_bounds([len(text) for text in strings])
    suffix_array = build_suffix_array(
        data, bounds, LocalFileSystem(), folder, block_rows
    )
    suffix_by_start = {
        offset + i: text[i:]
        for offset, text in zip(bounds, strings)
        for i in range(len(text))
    }
    suffixes = [suffix_by_start[start] for start in suffix_array.starts]
    assert sorted(suffix_array.starts) == sorted(
        suffix_by_start
    ) and suffixes == sorted(suffixes)
    assert list(suffix_array.lcp) == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert os.listdir(folder) == []


@settings(deadline=None, max_examples=80, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 97, 255]), min_size=1, max_size=14).map(bytes),
        max_size=7,
    ),
    st.sampled_from([3, 8, 1000]),
)
def test_column_bwt_builds_correct_suffix_array_and_removes_temp_files(
    tmp_path_factory, strings, block_rows
):
    assert_sorts_suffixes(strings, str(tmp_path_factory.mktemp("work")), block_rows)


def test_lcp_values_above_uint8_range(tmp_path):
    assert_sorts_suffixes([b"ab" * 150, b"ab" * 140 + b"c", b"b"], str(tmp_path), 256)


@pytest.mark.parametrize("size", [255, 256])
def test_lcp_values_at_uint8_boundary(tmp_path, size):
    assert_sorts_suffixes(
        [bytes(size), bytes(size), bytes(size - 1)], str(tmp_path), 256
    )


def test_supports_all_byte_pairs(tmp_path):
    pairs = [bytes([first, second]) for first in range(256) for second in range(256)]
    assert_sorts_suffixes([*pairs, b"\xff" * 9, b"\xff" * 6], str(tmp_path), 2**16)


def test_each_file_pass_processes_two_bytes_per_string(tmp_path):
    filesystem = mock.Mock(wraps=LocalFileSystem())
    data = np.random.default_rng(0).integers(97, 101, 3000, np.uint8)
    suffix_array = build_suffix_array(
        data, arrays.sizes_to_bounds([100] * 30), filesystem, str(tmp_path)
    )
    assert sorted(suffix_array.starts) == list(range(3000))
    assert (
        filesystem.open_input_stream.call_count <= 51
        and filesystem.open_output_stream.call_count <= 52
    )


@pytest.mark.parametrize(
    "window, shard_bytes", [(50, 2**22), (50, 2**14), (7, 2**22), (200, 2**22)]
)
def test_deduplication_matches_brute_force(spark, window, shard_bytes):
    rows = generate_repetitive_corpus(window)
    result_df = remove_duplicate_bytes(
        create_df(spark, rows), window, shard_bytes=shard_bytes
    )
    assert Counter(summarise_result(result_df)) == Counter(
        brute_force_deduplicate(rows, window)
    )


def test_shared_line_is_retained_only_in_first_document(spark):
    line = "This line stands at the foot of every single page of the site."
    rows = [(i, f"{i * 7919} {line} {i * 104729}") for i in range(1500)]
    assert Counter(
        summarise_result(remove_duplicate_bytes(create_df(spark, rows)))
    ) == Counter(brute_force_deduplicate(rows, 50))


def test_exact_duplicate_text_is_indexed_once(spark, monkeypatch):
    indexed_bytes = spark.sparkContext.accumulator(0)

    def find_and_count_bytes(collection, **options):
        with mock.patch.object(
            suffix_array_dedup, "build_suffix_array", wraps=build_suffix_array
        ) as build_spy:
            spans = suffix_array_dedup._find(collection, **options)
        indexed_bytes.add(sum(len(call.args[0]) for call in build_spy.call_args_list))
        return spans

    # Workers re-import the module, so `_find` still resolves to the unpatched function there.
    monkeypatch.setattr(suffix_array_dedup, "_find", find_and_count_bytes)
    result_df = remove_duplicate_bytes(
        create_df(spark, [(1, "abcdefg"), (2, "abcdefg")]), window=7
    )
    assert sorted(row.n_removed for row in result_df.collect()) == [0, 7]
    assert indexed_bytes.value == 7


def test_long_periodic_text_is_retained_only_in_first_document(spark):
    rows = [(doc_id, "ab cd " * 20_000) for doc_id in (3, 1, 2)]
    assert Counter(
        summarise_result(remove_duplicate_bytes(create_df(spark, rows)))
    ) == Counter(brute_force_deduplicate(rows, 50))


def test_preserves_extra_columns_and_overwrites_conflicting_columns(spark):
    docs_df = create_df(spark, [(2, "xabcy"), (1, "abc")]).withColumns(
        {"kept": lit(0), "sender": lit(None).cast("int")}
    )
    result_df = remove_duplicate_bytes(docs_df, window=3).select(
        "doc_id", "sender", "kept"
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (1, None, b"abc"),
        (2, None, b"xy"),
    ]


def test_custom_work_folder_is_left_unchanged(spark, tmp_path):
    (tmp_path / "other").touch()
    result_df = remove_duplicate_bytes(
        create_df(spark, [(1, "abc"), (2, "abc")]),
        window=3,
        work_folder=tmp_path.as_uri(),
    )
    assert sorted(row.n_removed for row in result_df.collect()) == [
        0,
        3,
    ] and os.listdir(tmp_path) == ["other"]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_bytes(create_df(spark, [])).collect() == []


def test_job_stats_and_hashes_match_brute_force(spark, sample):
    rows = (
        jobs.read_table(spark, sample, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (*stats, hashlib.sha256(retained).hexdigest())
        for *stats, retained in brute_force_deduplicate(rows, 50)
    ]
    assert (
        sorted(map(tuple, jobs.deduplicate_bytes(spark, sample).collect())) == expected
    )
