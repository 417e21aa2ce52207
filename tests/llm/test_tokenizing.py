"""Test BPE, token counts and token records against the tokenizers library."""

import hashlib
import json
import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PythonException

from tests.llm.corpora import (
    ODD_TEXTS,
    collect_by_id,
    documents,
    load_reference_tokenizer,
    generate_words,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    read_files_recursively,
    get_physical_plan,
    collect_rows,
    read_table_rows,
)
from tidewheel.llm import queries, token_counts
from tidewheel.llm.bpe import BpeMerger, decode_documents, encode_documents
from tidewheel.llm.checksums import crc32c
from tidewheel.llm.library_encoder import build_library_encoder
from tidewheel.llm.pieces import ALPHABETS, PieceCache, PieceSplitter, read_tokenizer
from tidewheel.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tidewheel.llm.token_counts import build_length_table, count_tokens
from tidewheel.llm.token_records import read_token_records, write_token_records
from tidewheel.session import create_literal_table
from tidewheel.storage import Folder

TEXTS = [*ODD_TEXTS, " ".join(generate_words(0, 100_000)), "z" * 100_000]
FRAGMENTS = [
    *" \n\t,.'!s1aAé\u00a0\u2003\u0085\u0301\x1c…Ж日",
    "  ",
    "'ll",
    "<|endoftext|>",
    "the",
]
texts_strategy = st.lists(
    st.lists(
        st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=12
    ).map("".join)
)


def encode_with_reference(tokenizer, texts):
    return [
        encoded.ids
        for encoded in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def byte_library():
    return load_reference_tokenizer(BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def merger():
    return BpeMerger(json.loads(read_tokenizer(BYTE_TOKENIZER)))


@pytest.fixture(scope="module")
def sample_texts(sample_dir):
    return [
        row["text"]
        for row in sorted(
            read_table_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_splitting_into_pieces_preserves_token_ids(name):
    reference_tokenizer = load_reference_tokenizer(name)
    encoder = build_library_encoder(read_tokenizer(name))

    @settings(max_examples=300, deadline=None, derandomize=True)
    @given(texts_strategy)
    @example(
        [" {0} a{0}{0}b A{0}.".format(chr(code_point)) for code_point in ALPHABETS]
    )
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == encode_with_reference(reference_tokenizer, texts)

    assert_matches_reference()


def test_texts_are_not_split_when_tokenizer_may_merge_across_words():
    spec = {
        "added_tokens": [],
        "normalizer": None,
        "pre_tokenizer": {"type": "Metaspace"},
    }
    assert PieceSplitter(spec).cut(
        pa.array(["one, two", "three"])
    ).distinct.to_pylist() == ["one, two", "three"]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(texts=texts_strategy, word=st.text("aehnrst", min_size=1, max_size=60))
def test_scan_and_heap_merges_match_reference(merger, byte_library, texts, word):
    assert list(map(merger.encode, texts)) == encode_with_reference(byte_library, texts)
    assert merger.merge_by_scanning(word) == merger.merge_by_heap(word)


def test_cache_is_bounded_and_retains_oldest_pieces():
    computed = []
    cache = PieceCache(
        lambda pieces: computed.extend(pieces) or map(len, pieces), capacity=8
    )
    assert cache.look_up(pa.array(["x" * n for n in range(100)])) == list(range(100))
    assert cache.look_up(pa.array(["x", ""])) == [1, 0]
    assert len(cache) <= 8 and len(computed) == 100


def test_edge_case_texts_match_reference_encoding_and_round_trip(spark, byte_library):
    encoded = encode_documents(
        with_conflicting_columns(documents(spark, TEXTS)), BYTE_TOKENIZER
    )
    rows = sorted(
        collect_rows(decode_documents(encoded, BYTE_TOKENIZER)),
        key=lambda row: row["doc_id"],
    )
    assert [row["token_ids"] for row in rows] == encode_with_reference(
        byte_library, TEXTS
    )
    assert [row["decoded_text"] for row in rows] == [text or "" for text in TEXTS]
    assert {row["a.b"] for row in rows} == {"mine"}


def test_decode_handles_nulls_invalid_ids_and_truncated_sequences(spark, byte_library):
    truncated_emoji_ids = encode_with_reference(byte_library, ["a😀"])[0][:-1]
    sequences = [None, [], [64, None, -3, 10**6, 50256], truncated_emoji_ids]
    encoded = create_literal_table(
        spark, list(enumerate(sequences)), "doc_id int, token_ids array<int>"
    )
    expected = ["", "", "a<|endoftext|>", byte_library.decode(truncated_emoji_ids)]
    assert (
        collect_by_id(decode_documents(encoded, BYTE_TOKENIZER), "decoded_text")
        == expected
    )


def test_invalid_utf8_bytes_are_replaced(spark):
    encoded = encode_documents(
        spark.sql("SELECT 0 AS doc_id, string(X'61FF62') AS text"), BYTE_TOKENIZER
    )
    assert (
        decode_documents(encoded, BYTE_TOKENIZER).select("decoded_text").first()[0]
        == "a\ufffdb"
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        encode_documents(documents(spark, []), WORD_TOKENIZER)


def test_round_trip_digests(spark, sample_dir, sample_texts, byte_library):
    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(pack_token_ids(ids)).hexdigest(),
            "decoded_sha256": hashlib.sha256(
                byte_library.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        }
        for doc_id, ids in enumerate(encode_with_reference(byte_library, sample_texts))
    ]
    assert_same_rows(queries.bpe_round_trip(spark, sample_dir), expected)


@pytest.mark.parametrize("entries", [0, 20])
def test_token_counts_match_reference_with_empty_or_populated_length_table(
    spark, byte_library, entries
):
    docs = with_conflicting_columns(documents(spark, TEXTS))
    length_table = build_length_table(docs, BYTE_TOKENIZER, entries)
    assert len(length_table.lengths) == entries
    assert collect_by_id(count_tokens(docs, length_table), "n_tokens") == list(
        map(len, encode_with_reference(byte_library, TEXTS))
    )


def test_summaries_are_merged_by_tree_reduction(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "SUMMARIES_PER_MERGE", 2)
    docs = spark.range(0, 7, 1, 7).selectExpr("concat(' zqxj zqxj u', id) AS text")
    assert build_length_table(docs, BYTE_TOKENIZER, entries=1).lengths.tolist() == [4]


def test_sample_token_counts_match_reference_without_shuffle(
    spark, sample_dir, sample_texts, byte_library
):
    counts = queries.document_token_counts(spark, sample_dir)
    expected = [
        {
            "doc_id": doc_id,
            "n_bytes": len(text.encode()),
            "n_tokens": len(ids),
            "over_limit": len(ids) > 1024,
        }
        for doc_id, (text, ids) in enumerate(
            zip(sample_texts, encode_with_reference(byte_library, sample_texts))
        )
    ]
    assert "Exchange" not in get_physical_plan(counts)
    assert_same_rows(counts, expected)


def bitwise_crc32c(data):
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (crc & 1) * 0x82F63B78
    return crc ^ 0xFFFFFFFF


def test_crc32c_matches_published_test_vectors():
    messages = [b"", b"123456789", bytes(32), b"\xff" * 32, bytes(range(32))]
    assert crc32c(messages).tolist() == [
        0,
        0xE3069283,
        0x8A9136AA,
        0x62A8AB43,
        0x46DD794E,
    ]


@settings(deadline=None)
@given(st.lists(st.binary(max_size=300)))
def test_batched_crc32c_matches_bitwise_reference(messages):
    assert crc32c(messages).tolist() == list(map(bitwise_crc32c, messages))


def masked_crc(data):
    crc = bitwise_crc32c(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def parse_records(content):
    """Yield the token IDs of each record in a shard, using only its framing and verifying the checksums."""
    while content:
        length, checksum = struct.unpack_from("<QI", content)
        payload = content[12 : 12 + length]
        assert checksum == masked_crc(content[:8])
        assert struct.unpack_from("<I", content, 12 + length) == (masked_crc(payload),)
        yield list(struct.unpack(f"<{length // 2}H", payload))
        content = content[16 + length :]


@pytest.fixture(scope="module")
def record_set(spark, tmp_path_factory):
    """Write records from input in descending ID order, failing each task once after it publishes its shard."""
    folder = tmp_path_factory.mktemp("records") / "set"
    original_publish = Folder.publish

    def publish_and_fail(*args):
        original_publish(*args)
        if (task := TaskContext.get()) and task.attemptNumber() == 0:
            raise OSError("the executor is lost")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "publish", publish_and_fail)
        docs = with_conflicting_columns(
            documents(spark, TEXTS[::-1]).selectExpr("-doc_id AS doc_id", "text")
        )
        write_token_records(docs, str(folder), WORD_TOKENIZER, end_id=1, n_shards=3)
    return folder, [
        [*ids, 1]
        for ids in encode_with_reference(
            load_reference_tokenizer(WORD_TOKENIZER), TEXTS
        )
    ]


def test_shards_contain_framed_records_in_doc_id_order(spark, record_set):
    folder, expected = record_set
    shards = sorted(read_files_recursively(folder / "records").items())
    assert len(shards) == 3
    assert [ids for _, content in shards for ids in parse_records(content)] == expected
    rows = collect_rows(read_token_records(spark, str(folder)))
    assert [row["token_ids"] for row in rows] == expected
    assert [row["start"] for row in rows] == list(
        accumulate(map(len, expected[:-1]), initial=0)
    )
    with pytest.raises(FileExistsError):
        write_token_records(documents(spark, []), str(folder), WORD_TOKENIZER, end_id=1)


def test_shuffled_read_is_deterministic_for_same_seed(spark, record_set):
    unshuffled, first_read, second_read = (
        collect_rows(read_token_records(spark, str(record_set[0]), seed))
        for seed in (None, 1, 1)
    )
    assert (
        first_read
        == second_read
        != unshuffled
        == sorted(first_read, key=lambda row: row["start"])
    )


def test_preserves_null_and_duplicate_doc_ids_and_detects_corruption(spark, tmp_path):
    docs = create_literal_table(
        spark, [(5, "b"), (None, "a"), (5, "a"), (5, "a")], "doc_id int, text string"
    )
    assert (
        write_token_records(docs, str(tmp_path), BYTE_TOKENIZER, end_id=70_000).id_bytes
        == 4
    )
    rows = [
        tuple(row.values())
        for row in collect_rows(read_token_records(spark, str(tmp_path)))
    ]
    assert rows == [
        (None, 0, [64, 70_000]),
        (5, 2, [64, 70_000]),
        (5, 4, [64, 70_000]),
        (5, 6, [65, 70_000]),
    ]
    [shard] = (tmp_path / "records").iterdir()
    shard.write_bytes(
        shard.read_bytes().replace(pack_token_ids([65]), pack_token_ids([67]))
    )
    with pytest.raises(PythonException, match="Damaged record"):
        read_token_records(spark, str(tmp_path)).collect()


def test_record_digests(spark, sample_dir, sample_texts):
    sequences = [
        [*ids, 1]
        for ids in encode_with_reference(
            load_reference_tokenizer(WORD_TOKENIZER), sample_texts
        )
    ]
    expected = [
        {
            "doc_id": doc_id,
            "start": start,
            "n_tokens": len(ids),
            "ids_crc32": zlib.crc32(pack_token_ids(ids)),
        }
        for doc_id, (ids, start) in enumerate(
            zip(sequences, accumulate(map(len, sequences), initial=0))
        )
    ]
    assert_same_rows(queries.token_record_digests(spark, sample_dir), expected)
