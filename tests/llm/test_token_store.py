import zlib
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from presstally.llm import queries
from presstally.llm.bit_packing import bits_needed, pack_bits, unpack_bits
from presstally.llm.pretokens import resolve_tokenizer_path
from presstally.llm.token_store import TokenReader, read_token_store, write_token_store
from tests.helpers import read_stored_rows, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_conflicting_columns,
)


def test_bits_needed_returns_minimum_width_for_vocabulary():
    assert [bits_needed(size) for size in (1, 2, 3, 32_768, 32_769, 49_408)] == [
        1,
        1,
        2,
        15,
        16,
        16,
    ]


def test_ids_are_packed_least_significant_bit_first():
    assert pack_bits(np.array([1, 2, 7]), 3) == bytes([0b11_010_001, 0b1])


@pytest.mark.parametrize("bits", range(1, 33))
def test_unpacks_any_bit_width_from_any_offset(bits):
    ids = np.append(
        np.random.default_rng(bits).integers(2**bits, size=100), 2**bits - 1
    )
    packed = pack_bits(ids, bits)
    assert len(packed) == -(-101 * bits // 8)
    for offset in (0, 1, 37, 100, 101):
        assert (
            unpack_bits(packed, bits, 101 - offset, offset * bits).tolist()
            == ids[offset:].tolist()
        )


@pytest.mark.parametrize("stray", [-1, 8])
def test_pack_bits_rejects_out_of_range_id(stray):
    with pytest.raises(ValueError, match="3 bits"):
        pack_bits(np.array([1, stray]), 3)


@pytest.mark.parametrize(
    ("name", "end_id", "bits"),
    [(queries.WORD_TOKENIZER, 2, 16), (queries.BYTE_TOKENIZER, 2**16, 17)],
)
def test_token_store_round_trips_documents_in_order(
    spark, tmp_path, name, end_id, bits
):
    tokenizer_path = resolve_tokenizer_path(name)
    store_dir = tmp_path / "Ann's 100% store"
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(random_words(seed, seed)) for seed in range(80)),
    ]
    rows = [(None, "no id"), (-9, "twice"), (-9, "twice"), *enumerate(texts)]
    docs = with_conflicting_columns(documents(spark, reversed(rows)), "tie", "start")
    write_token_store(
        docs, str(store_dir), tokenizer_path, end_id, tokens_per_block=300
    )
    # Simulate an orphaned file from a failed task.
    (store_dir / "ids" / "part-000000-lost.bin").write_bytes(b"")

    reference_tokenizer = Tokenizer.from_file(tokenizer_path)
    ids = [
        [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for _, text in rows
    ]
    offsets = accumulate(map(len, ids), initial=0)
    assert collect_tuples(read_token_store(spark, str(store_dir)).orderBy("start")) == [
        (doc_id, start, len(tokens), tokens)
        for (doc_id, _), start, tokens in zip(rows, offsets, ids)
    ]

    stream = np.concatenate(ids)
    reader = TokenReader(str(store_dir))
    files = list(store_dir.glob("ids/*.bin"))
    assert len(files) > 2
    assert sum(file.stat().st_size for file in files) == pytest.approx(
        len(stream) * bits / 8, abs=80
    )
    for start, count in [
        (0, 1),
        (5, 0),
        (3, 4_001),
        (len(stream) - 700, 9_999),
        (len(stream), 5),
    ]:
        assert (
            reader.tokens(start, count).tolist()
            == stream[start : start + count].tolist()
        )
    assert reader.document(60).tolist() == ids[63]
    with pytest.raises(KeyError):
        reader.document(-5)


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(queries.WORD_TOKENIZER),
        2,
    )
    write_token_store(*args)
    assert read_token_store(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_store(*args)


def test_sample_documents_round_trip_through_token_store(spark, sample):
    reference_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(queries.WORD_TOKENIZER)
    )
    expected, start = [], 0
    for row in sorted(
        read_stored_rows(sample, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array(
            [*reference_tokenizer.encode(row["text"], add_special_tokens=False).ids, 2],
            "<u4",
        )
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(collect_tuples(queries.packed_token_files(spark, sample))) == expected
