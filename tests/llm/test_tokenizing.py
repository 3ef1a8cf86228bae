import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from presstally.llm import byte_bpe, queries
from presstally.llm.array_tokenizer import ArrayTokenizer
from presstally.llm.merging import MergeTable
from presstally.llm.pretokens import resolve_tokenizer_path
from presstally.llm.ragged import Ragged
from presstally.llm.token_counts import count_tokens
from presstally.operators.reshape import literal_rows
from tests.helpers import configured, read_stored_rows, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    FORCE_SHUFFLE_CONFIG,
    collect_after_shuffle_loss,
    documents,
    random_words,
    with_conflicting_columns,
)
from tests.plan_checks import get_final_plan

TEXT_FRAGMENTS = [*" \n\t\r'sdtaAeéÉİ1!.,  ́Σ日😀", "'re", "  ", "<|endoftext|>"]


def random_texts(count: int) -> list[str]:
    rng = random.Random(1)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(count)
    ]


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def counter_and_library(request):
    path = resolve_tokenizer_path(request.param)
    return ArrayTokenizer.from_file(path), Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.Vocabulary.from_file(resolve_tokenizer_path(queries.BYTE_RANKS))


@pytest.fixture(scope="module")
def library_ids(vocabulary):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


def reference_bpe_merge(symbols: list[int], merges: dict) -> list[int]:
    while candidates := [
        (merges[pair], i)
        for i, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in merges
    ]:
        (_, merged_symbol), position = min(candidates)
        symbols = [*symbols[:position], merged_symbol, *symbols[position + 2 :]]
    return symbols


@pytest.mark.parametrize("seed", range(20))
def test_vectorized_merge_matches_sequential_merge_for_random_ranks(seed):
    rng = random.Random(seed)
    pairs = rng.sample([(a, b) for a in range(5) for b in range(5)], 12)
    merges = {pair: (rank, rng.randrange(5)) for rank, pair in enumerate(pairs)}
    rows = [rng.choices(range(3), k=rng.randint(1, 25)) for _ in range(150)]
    table = MergeTable.of(
        (*pair, *rank_and_symbol) for pair, rank_and_symbol in merges.items()
    )
    merged = table.merge(Ragged.from_rows(rows, np.int64))
    assert [row.tolist() for row in merged] == [
        reference_bpe_merge(row, merges) for row in rows
    ]


def assert_token_counts_match(tokenizer_pair, texts):
    array_tokenizer, reference_tokenizer = tokenizer_pair
    expected = [
        len(reference_tokenizer.encode(text, add_special_tokens=False))
        for text in texts
    ]
    assert array_tokenizer.count(pa.array(texts, pa.string())).tolist() == expected


def test_token_counts_match_reference_for_edge_cases(counter_and_library):
    assert_token_counts_match(
        counter_and_library, [*EDGE_CASE_TEXTS[1:], *random_texts(3_000)]
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(), min_size=1))
def test_token_counts_match_reference_for_arbitrary_text(counter_and_library, texts):
    assert_token_counts_match(counter_and_library, texts)


def test_count_tokens_preserves_rows_and_columns(spark):
    path = resolve_tokenizer_path(queries.WORD_TOKENIZER)
    docs = with_conflicting_columns(
        documents(spark, [(1, "é a"), (1, "é a"), (None, None)]), "n_tokens"
    )
    result = count_tokens(docs, path)
    assert set(result.columns) == {*docs.columns, "n_bytes"}
    assert collect_tuples(result, "doc_id", "n_bytes", "n_tokens") == [
        (1, 4, 2),
        (1, 4, 2),
        (None, 0, 0),
    ]
    assert count_tokens(docs.limit(0), path).collect() == []
    # Deliberately invalid UTF-8.
    assert (
        count_tokens(spark.sql("SELECT string(X'61FF') AS text"), path).first().n_bytes
        == 4
    )


def test_rejects_unsupported_tokenizer_type(tmp_path):
    Tokenizer(models.WordLevel({"a": 0}, "a")).save(str(tmp_path / "words.json"))
    with pytest.raises(ValueError, match="byte-level BPE"):
        ArrayTokenizer.from_file(str(tmp_path / "words.json"))


def test_sample_token_counts_match_reference(spark, sample):
    reference_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(queries.WORD_TOKENIZER)
    )
    expected = []
    for row in read_stored_rows(sample, "documents"):
        count = len(reference_tokenizer.encode(row["text"], add_special_tokens=False))
        expected.append((row["doc_id"], len(row["text"].encode()), count, count > 2048))
    assert sorted(
        collect_tuples(queries.document_token_counts(spark, sample))
    ) == sorted(expected)


def test_edge_case_encoding_matches_tiktoken_and_round_trips(
    spark, vocabulary, library_ids
):
    texts = [*EDGE_CASE_TEXTS, *random_texts(1_500), " ".join(random_words(0, 20_000))]
    rows = [*enumerate(texts), (None, "no id"), (4, "an id again"), (4, "an id again")]
    docs = with_conflicting_columns(documents(spark, rows), "ids", "route", "block")
    with configured(
        spark,
        FORCE_SHUFFLE_CONFIG | {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"},
    ):
        tokens = byte_bpe.encode(docs, vocabulary, block_bytes=2_000)
        actual = byte_bpe.decode(tokens, vocabulary).collect()
    assert Counter(
        (r.doc_id, tuple(r.ids), bytes(r.decoded)) for r in actual
    ) == Counter(
        (doc_id, tuple(library_ids(text)), (text or "").encode())
        for doc_id, text in rows
    )


def test_encoding_matches_tiktoken_for_every_text_token(spark, vocabulary, library_ids):
    texts = [token.decode(errors="ignore") for token in vocabulary.ranks]
    actual = byte_bpe.encode(documents(spark, enumerate(texts)), vocabulary).toArrow()
    assert actual.sort_by("doc_id")["ids"].to_pylist() == [
        library_ids(text) for text in texts
    ]


def test_encoding_reuses_exchange_and_gives_same_result_without_reuse(
    spark, vocabulary
):
    docs = documents(spark, enumerate(["a b", "b c", None]))
    tokens = byte_bpe.encode(docs, vocabulary)
    assert "ReusedExchange" in get_final_plan(tokens)
    with configured(spark, {"spark.sql.exchange.reuse": "false"}):
        assert sorted(byte_bpe.encode(docs, vocabulary).collect()) == sorted(
            tokens.collect()
        )


def test_encoding_is_stable_when_blocks_are_recomputed_after_shuffle_loss(
    spark, vocabulary
):
    docs = documents(
        spark, [(n, " ".join(random_words(n, 30))) for n in range(300)]
    ).repartition(3)
    original, *recomputed = collect_after_shuffle_loss(
        byte_bpe.encode(docs, vocabulary, block_bytes=2_000)
    )
    assert recomputed == [original] * 3


def test_rejects_pattern_that_crosses_word_boundaries(vocabulary):
    with pytest.raises(ValueError, match="independently"):
        byte_bpe.Vocabulary(vocabulary.ranks, r" ?\S+\n*|\s").pre_tokenizer()


def test_empty_input_returns_no_tokens(spark, vocabulary):
    assert queries.encode_and_verify(documents(spark, [])).collect() == []


def test_decode_returns_null_for_invalid_ids_and_empty_bytes_for_no_ids(
    spark, vocabulary, monkeypatch
):
    monkeypatch.setattr(byte_bpe, "TOKENS_PER_DECODING_STEP", 3)
    a_id = vocabulary.ranks[b"a"]
    rows = [
        (1, [a_id, 10**6]),
        (2, [None]),
        (3, None),
        (4, []),
        (5, [a_id] * 120),
        (6, [a_id]),
    ]
    tokens = literal_rows(spark, rows, "doc_id bigint, ids array<int>")
    with configured(spark, FORCE_SHUFFLE_CONFIG):
        decoded = dict(
            collect_tuples(byte_bpe.decode(tokens, vocabulary), "doc_id", "decoded")
        )
    assert decoded == {1: None, 2: None, 3: b"", 4: b"", 5: b"a" * 120, 6: b"a"}


def test_sample_documents_round_trip_through_byte_bpe(spark, sample, library_ids):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for row in read_stored_rows(sample, "documents"):
        ids = library_ids(row["text"])
        digests = sha256_hex(",".join(map(str, ids))), sha256_hex(row["text"])
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted(collect_tuples(queries.byte_bpe_round_trip(spark, sample))) == sorted(
        expected
    )
