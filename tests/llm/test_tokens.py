"""Tests for the BPE codec and token store, checked against the tokenizers library."""

import hashlib
import os
import zlib
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spanloom.llm import queries, token_store
from spanloom.llm.bpe import codec
from spanloom.llm.bpe.library import LibraryEncoder, token_lengths
from spanloom.llm.bpe.pieces import expand_sequences, factorize_pieces, split_pieces
from spanloom.llm.bpe.transducer import Transducer, compile_transducer
from spanloom.llm.bpe.vocabulary import Vocabulary, read_tokenizer
from spanloom.llm.common.hashing import find_keys, build_hash_table
from spanloom.llm.common.ragged import Ragged
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    make_edge_case_corpus,
    prose,
    collect_rows,
)
from tests.support.plans import scan_details

FRAGMENTS = [
    *" \n\t\r.,'!1é日🙂\x85\xa0 \x1c࢏",
    "  ",
    "'s",
    "'ll",
    "the",
    "a",
    "ing",
    "Q",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
        "".join
    ),
    min_size=1,
    max_size=5,
)


def to_ragged(texts: list) -> Ragged:
    return Ragged.from_arrow(pa.array(texts))


def reference_token_ids(tokenizer: Tokenizer, texts) -> list[list[int]]:
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.parse(read_tokenizer())


@pytest.fixture(scope="module")
def forgetful_encoder() -> LibraryEncoder:
    return LibraryEncoder(
        read_tokenizer(), token_lengths(read_tokenizer()), slot_bits=4
    )


@pytest.fixture(scope="module")
def sample_ids(tokenizer, sample_texts) -> dict[int, list[int]]:
    return dict(
        zip(sample_texts, reference_token_ids(tokenizer, sample_texts.values()))
    )


@settings(deadline=None, database=None, max_examples=200)
@given(TEXTS)
def test_piecewise_encoding_matches_reference(
    tokenizer, vocabulary, forgetful_encoder, texts
):
    expected = reference_token_ids(tokenizer, texts)
    sequences, pieces = factorize_pieces(to_ragged(texts))
    piece_words, words = split_pieces(pieces, [])
    ids = expand_sequences(
        sequences, expand_sequences(piece_words, vocabulary.merge(words))
    )
    assert ids.to_lists().to_pylist() == expected
    assert vocabulary.decode(ids) == texts
    assert forgetful_encoder.encode(to_ragged(texts)).to_lists().to_pylist() == expected


def test_pre_tokenization_matches_reference_on_short_strings(tokenizer):
    texts = ["".join(chars) for chars in product(" \n\x0baé7.'s", repeat=5)]
    sequences, pieces = factorize_pieces(to_ragged(texts))
    piece_words, words = split_pieces(pieces, [])
    decoded_words = [word.decode() for word in words.to_binary().to_pylist()]
    for text, word_ids in zip(
        texts, expand_sequences(sequences, piece_words).to_lists().to_pylist()
    ):
        offsets = [span for _, span in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        assert [decoded_words[word_id] for word_id in word_ids] == [
            text[start:end] for start, end in offsets
        ]


@pytest.mark.parametrize("n_keys", [1, 3, 5000])
def test_hash_table_finds_only_inserted_keys(n_keys):
    lookup_keys = np.random.default_rng(n_keys).integers(-(2**63), 2**63, 20_000)
    keys = lookup_keys[:n_keys]
    expected = [*range(n_keys), *[-1] * (len(lookup_keys) - n_keys)]
    assert find_keys(keys, build_hash_table(keys), lookup_keys).tolist() == expected


def test_bpe_merge_matches_reference_on_long_words(tokenizer, vocabulary):
    words = [prose(seed, 40 * seed).replace(" ", "") for seed in range(6)] + [
        "=" * 999,
        "語" * 99,
    ]
    assert vocabulary.merge(
        to_ragged(words)
    ).to_lists().to_pylist() == reference_token_ids(tokenizer, words)


def test_non_byte_level_tokenizer_requires_library_encoder():
    tokenizer_json = read_tokenizer(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.parse(tokenizer_json)
    texts = ["Some  Words, here.", ""]
    ids = LibraryEncoder(tokenizer_json, token_lengths(tokenizer_json)).encode(
        to_ragged(texts)
    )
    assert ids.to_lists().to_pylist() == reference_token_ids(
        Tokenizer.from_str(tokenizer_json), texts
    )


def test_transducer_shares_suffixes_and_rejects_unknown_words(tmp_path):
    stems = {b"walk": 1, b"talk": 2, b"mark": 3}
    suffixes = {b"": [], b"ed": [7], b"ing": [8, 9]}
    lexicon = {
        stem + suffix: [stem_id, *suffix_ids]
        for stem, stem_id in stems.items()
        for suffix, suffix_ids in suffixes.items()
    }
    (tmp_path / "lexicon").write_bytes(compile_transducer(lexicon))
    transducer = Transducer(str(tmp_path / "lexicon"))
    # Expected arcs: w, t and m; al; ar; k; ed; ing; and two end-of-word arcs.
    assert transducer.n_arcs == 3 + 2 + 2 + 1 + 2 + 3 + 2
    words = [b"wal", *lexicon, b"wark", b"walkeds", b"", b"\xff"]
    is_known, ids = transducer.look_up(to_ragged(words))
    assert is_known.tolist() == [False] + [True] * 9 + [False] * 4
    assert ids.to_lists().to_pylist() == list(lexicon.values())


@pytest.mark.in_parallel
def test_encode_decode_round_trip_on_sample_documents(
    spark, data_dir, sample_texts, sample_ids
):
    def hash_text(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    result = queries.encode_and_decode(spark, data_dir)
    assert collect_by_id(result, *result.columns[1:]) == {
        doc_id: (
            len(ids),
            hash_text(",".join(map(str, ids))),
            hash_text(sample_texts[doc_id]),
        )
        for doc_id, ids in sample_ids.items()
    }


@pytest.mark.parametrize("n_words", [0, 500])
@pytest.mark.in_parallel
def test_edge_case_encoding_is_independent_of_lexicon_size(spark, tokenizer, n_words):
    documents = make_edge_case_corpus(spark)
    actual = collect_rows(
        codec.encode(documents, codec.compile_lexicon(documents, n_words=n_words))
    )
    assert len(actual) == len(EDGE_CASE_TEXTS) + 3
    for doc_id, ids in zip(
        EDGE_CASE_TEXTS, reference_token_ids(tokenizer, EDGE_CASE_TEXTS.values())
    ):
        assert {"doc_id": doc_id, "ids": ids} in actual


@pytest.mark.in_parallel
def test_decode_handles_malformed_token_lists(spark, tokenizer, vocabulary):
    # Synthetic token IDs, including partial UTF-8 characters and out-of-vocabulary IDs.
    token_rows = [
        (1, [172, 253, 15496, 50256, 127]),
        (2, None),
        (3, [None, 15496, 99999, -4]),
    ]
    decoded_df = codec.decode(
        spark.createDataFrame(token_rows, "doc_id long, ids array<int>"), vocabulary
    )
    expected = tokenizer.decode(token_rows[0][1], skip_special_tokens=False)
    assert collect_by_id(decoded_df, "text") == {1: expected, 2: "", 3: "Hello"}


@pytest.mark.in_parallel
def test_sample_documents_are_stored_in_doc_id_order(
    spark, configure, data_dir, sample_ids
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    expected, start = {}, 0
    for doc_id, ids in sorted(sample_ids.items()):
        expected[doc_id] = start, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4"))
        start += len(ids) + 1
    stored_df = queries.store_tokens(spark, data_dir)
    assert collect_by_id(stored_df, "start", "n_tokens", "ids_crc32") == expected


@pytest.mark.in_parallel
def test_token_store_round_trip_and_range_reads_on_edge_cases(
    spark, configure, tokenizer, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    token_store.write_tokens(make_edge_case_corpus(spark), str(tmp_path), end_id=2)
    expected_ids = [
        [*ids, 2] for ids in reference_token_ids(tokenizer, EDGE_CASE_TEXTS.values())
    ]
    stored_df = token_store.read_tokens(spark, str(tmp_path))
    assert collect_by_id(stored_df, "ids") == dict(zip(EDGE_CASE_TEXTS, expected_ids))

    token_stream = [token_id for ids in expected_ids for token_id in ids]
    for start, end in (
        (100, 1500),
        (len(token_stream) - 5, len(token_stream) + 5),
        (10**9, 10**9 + 1),
    ):
        range_df = token_store.read_token_range(
            spark, str(tmp_path), start, end
        ).orderBy("start")
        assert [
            token_id for row in collect_rows(range_df) for token_id in row["ids"]
        ] == token_stream[start:end]


# Run serially because concurrent Parquet writers share their encoding setting.
@pytest.mark.parametrize(
    "encoding, name",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_layout_supports_predicate_pushdown_and_column_pruning(
    spark, tmp_path, encoding, name
):
    layout = token_store.StorageLayout(
        encoding, row_group_bytes=2**15, page_bytes=2**11, page_rows=8
    )
    documents = make_corpus(
        spark, {doc_id: prose(doc_id, 100) for doc_id in range(600)}
    )
    token_store.write_tokens(documents, str(tmp_path), end_id=2, layout=layout)

    footer = pq.read_metadata(min(Path(tmp_path, "tokens").glob("*.parquet")))
    doc_id_chunk, ids_chunk = (footer.row_group(0).column(idx) for idx in (1, 4))
    assert footer.num_row_groups > 2 and name in ids_chunk.encodings
    assert doc_id_chunk.has_column_index and ids_chunk.has_offset_index

    filtered_df = (
        token_store.read_tokens(spark, str(tmp_path))
        .filter("doc_id = 7")
        .select("start")
    )
    assert "EqualTo(doc_id,7)" in scan_details(filtered_df, "PushedFilters")
    assert "ids" not in scan_details(filtered_df, "ReadSchema")
