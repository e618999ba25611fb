import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from sponsorlens.llm import bins, jobs, packing, token_files
from sponsorlens.llm.tokens import TOKENIZER_FILE, Encoding
from tests.llm.support import create_df, words

EDGE_CASE_STRINGS = [
    *"aZΣς'sİé1.!<| \t\n\x0b\x1c\x85\u00a0\u2003\u0301\u200d\x00語😀",
    "'ll",
    "'LL",
    "J\u030c",
]
EDGE_CASE_STRINGS += ["<|endoftext|>", "<|EndOfText|>"]


def tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def encoding(spark):
    return Encoding.load(spark)


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    texts = [" ".join(words(rng, rng.randrange(40))) for _ in range(200)]
    texts += [None, "", "a " * 63, "a " * 64, "b " * 9000]
    return [
        *zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts),
        (7, "twice"),
        (7, "twice"),
    ]


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def assert_gapless(pieces, capacity):
    lengths_by_sequence = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset
            == sum(lengths_by_sequence[piece.sequence_id])
            <= capacity - piece.length
        )
        lengths_by_sequence[piece.sequence_id].append(piece.length)
    return len(lengths_by_sequence)


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoding, plain_ids, texts):
    ids, bounds = encoding.encode(pa.array(texts, pa.string()).cast(pa.binary()))
    assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == [
        plain_ids(text) for text in texts
    ]


def test_whitespace_preserving_tokenizer_encodes_full_text(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    ids, _ = Encoding.load(spark, path, end_id=50256).encode(
        pa.array([b"two  words\n"])
    )
    assert ids.tolist() == [
        *Tokenizer.from_file(path).encode("two  words\n").ids,
        50256,
    ]


def test_token_files_round_trip_in_id_order(spark, encoding, plain_ids, rows, tmp_path):
    folder = str(tmp_path / "with space")
    docs_df = create_df(spark, [*rows, (None, "left out")]).withColumn(
        "start", lit("x")
    )
    manifest = token_files.write_token_files(docs_df, folder, encoding)
    expected = [
        (doc_id, plain_ids(text))
        for doc_id, text in sorted(rows, key=lambda row: row[0])
    ]
    shard_tokens = [
        np.memmap(f"{folder}/{shard['name']}.tokens", manifest["dtype"])
        for shard in manifest["shards"]
    ]
    assert np.concatenate(shard_tokens).tolist() == [
        token_id for _, ids in expected for token_id in ids
    ]

    # Orphaned files from a lost executor are not in the manifest, so they are never read.
    (tmp_path / "with space" / "from-0-abandoned.tokens").write_bytes(b"half")
    starts = accumulate((len(ids) for _, ids in expected), initial=0)
    actual = token_files.read_token_files(spark, folder).orderBy("start").collect()
    assert actual == [
        (doc_id, start, len(ids), as_bytes(ids))
        for (doc_id, ids), start in zip(expected, starts)
    ]
    with pytest.raises(FileExistsError):
        token_files.write_token_files(docs_df, folder, encoding)


def test_large_token_ids_use_four_bytes_and_truncated_file_raises(spark, output):
    manifest = token_files.write_token_files(
        create_df(spark, [(1, None)]), output, Encoding.load(spark, end_id=70_000)
    )
    shard_name = manifest["shards"][0]["name"]
    assert token_files.open_shard(
        output, shard_name, manifest["dtype"]
    ).tokens.tolist() == [70_000]
    os.truncate(f"{output}/{shard_name}.docs", 0)
    with pytest.raises(OSError):
        token_files.open_shard(output, shard_name, manifest["dtype"])


def test_export_job_assigns_global_token_offsets_across_shards(
    spark, plain_ids, sample
):
    docs = jobs.read_table(spark, sample, "documents").orderBy("doc_id").collect()
    encoded = [plain_ids(doc.text) for doc in docs]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (doc.doc_id, start, len(ids), zlib.crc32(as_bytes(ids)))
        for doc, ids, start in zip(docs, encoded, starts)
    ]
    assert sorted(jobs.export_token_files(spark, sample).collect()) == expected


@pytest.mark.parametrize(
    "packed, capacity, fewest",
    [
        ([[6], [3], [1]], 10, 1),
        ([[5, 4], [3, 3, 3], [2]], 10, 2),
        ([[11, 4, 4], [9, 9], [3]], 20, 2),
    ],
    ids=["moves", "one for one", "two for one"],
)
def test_local_search_reduces_bin_count(packed, capacity, fewest):
    assert len(bins.improve_packing(packed, capacity)) == fewest


@pytest.mark.parametrize(
    "sizes, by_best_fit, at_most",
    [(range(900, 2000), 350, 340), (range(600, 2600), 363, 358)],
)
def test_local_search_beats_best_fit_on_hard_to_pack_sizes(sizes, by_best_fit, at_most):
    greedy = bins.best_fit_decreasing(random.Random(1).choices(sizes, k=900), 4096)
    assert (
        len(greedy) == by_best_fit
        and len(bins.improve_packing(greedy, 4096)) <= at_most
    )


def test_local_search_continues_when_least_filled_bins_cannot_improve():
    unimprovable_bins = [[70]] * 400
    improvable_bins = [[40, 45], [42, 55]]
    assert (
        max(map(sum, bins.improve_packing(unimprovable_bins + improvable_bins, 100)))
        == 100
    )


def test_local_search_terminates_at_local_optimum():
    greedy = bins.best_fit_decreasing(
        random.Random(2).choices(range(900, 2000), k=2500), 4096
    )
    improved = sorted(
        map(bins.Bin, bins.improve_packing(greedy, 4096)), key=lambda bin_: bin_.fill
    )
    for i, donor in enumerate(improved):
        assert not any(
            bins._apply_best_swap(receiver, donor, 4096)
            for receiver in improved[i + 1 :]
        )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_local_search_preserves_items_and_never_decreases_squared_fill(sizes):
    greedy = bins.best_fit_decreasing(sizes, 30)
    improved = bins.improve_packing(greedy, 30)
    assert sorted(sum(improved, [])) == sorted(sizes) and all(
        0 < sum(bin_) <= 30 for bin_ in improved
    )
    assert sum(sum(bin_) ** 2 for bin_ in improved) >= sum(
        sum(bin_) ** 2 for bin_ in greedy
    )


@pytest.mark.parametrize("group_pieces", [10_000, 150])
def test_packed_sequences_contain_each_token_exactly_once(
    spark, encoding, plain_ids, rows, group_pieces
):
    pieces_df = packing.tokenize_and_split(
        create_df(spark, [*rows, (None, "left out")]).withColumn("length", lit(0)),
        encoding,
        64,
    )
    packed_df = packing.pack_pieces(
        pieces_df.withColumns({"offset": lit("x"), "key": lit("y")}), 64, group_pieces
    )
    packed_pieces = packed_df.collect()
    expected = [
        (
            doc_id,
            start // 64,
            start,
            len(ids[start : start + 64]),
            as_bytes(ids[start : start + 64]),
        )
        for doc_id, ids in ((doc_id, plain_ids(text)) for doc_id, text in rows)
        for start in range(0, len(ids), 64)
    ]
    assert sorted(piece[:5] for piece in packed_pieces) == sorted(expected)
    assert (
        assert_gapless(packed_pieces, 64)
        < 1.05 * sum(piece.length for piece in packed_pieces) / 64
    )
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)
        for piece in packed_pieces
    )


def test_underfilled_sequences_are_merged_across_groups(spark):
    pieces_df = spark.range(2000).selectExpr(
        "id AS doc_id", "0 AS piece", "1 + id * id % 61 AS length"
    )
    packed_pieces = packing.pack_pieces(pieces_df, 1000, group_pieces=200).collect()
    assert sorted(piece.doc_id for piece in packed_pieces) == list(range(2000))
    assert (
        assert_gapless(packed_pieces, 1000)
        <= -(-sum(piece.length for piece in packed_pieces) // 1000) + 1
    )


def test_packing_job_uses_minimum_number_of_sequences(spark, sample):
    pieces = jobs.pack_documents(spark, sample).collect()
    assert assert_gapless(pieces, 4096) == -(
        -sum(piece.length for piece in pieces) // 4096
    )


def test_empty_input_returns_no_rows(spark, encoding, output):
    assert (
        packing.pack_pieces(
            packing.tokenize_and_split(create_df(spark, []), encoding)
        ).collect()
        == []
    )
    assert (
        token_files.write_token_files(create_df(spark, []), output, encoding)["shards"]
        == []
    )
    assert token_files.read_token_files(spark, output).collect() == []
