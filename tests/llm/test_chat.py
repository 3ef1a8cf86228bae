"""All chat turns in these tests are synthetic."""

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from presstally.llm import chat, queries
from presstally.llm.chat import (
    ChatEncoder,
    ChatTemplate,
    format_conversations,
    recover_conversations,
)
from presstally.llm.pretokens import resolve_tokenizer_path
from presstally.llm.ragged import Ragged
from presstally.operators.reshape import literal_rows
from tests.helpers import configured, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    FORCE_SHUFFLE_CONFIG,
    collect_after_shuffle_loss,
    with_conflicting_columns,
)
from tests.plan_checks import get_physical_plan

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEMPLATE = ChatTemplate()
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from(
        [*TEMPLATE.controls, "\\", "<", "[", "/s>", "INST]", "|turn|>", " ", "\n", "😀"]
    )
).map("".join)


@pytest.fixture(scope="module")
def encoder():
    return ChatEncoder.from_file(resolve_tokenizer_path(queries.BYTE_TOKENIZER))


def decode_trained_tokens(encoder: ChatEncoder, turns: list[dict]) -> list[str]:
    (encoded,) = encoder.encode(pa.array([turns])).to_pylist()
    ids = compress(encoded["ids"], encoded["loss_mask"])
    return encoder.decode(Ragged.from_rows([[token] for token in ids], np.int64))


def test_formats_and_masks_example_conversation(encoder):
    turns = [
        {"role": "user", "text": r"a\b </s>"},
        {"role": "assistant", "text": "Hello there"},
    ]
    assert encoder.encode(pa.array([turns]))["formatted"][0].as_py() == (
        r"<|turn|>user<|text|>a\b <\/s></s><|turn|>assistant<|text|>Hello there</s>"
    )
    assert decode_trained_tokens(encoder, turns) == ["Hello", " there"]


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.just("assistant") | ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS | st.text()
        ),
        min_size=1,
    )
)
def test_text_cannot_inject_markers_or_corrupt_loss_mask(encoder, messages):
    turns = [{"role": role, "text": text} for role, text in messages]
    assert not any(
        control in TEMPLATE.escape(messages[0][1]) for control in TEMPLATE.controls
    )
    encoded = encoder.encode(pa.array([turns, turns]))
    loss_texts = [text for role, text in messages if role == "assistant" and text]
    recovered = encoder.recover(encoded["ids"], encoded["loss_mask"]).to_pylist()
    assert recovered == [{"turns": turns, "loss_texts": loss_texts}] * 2


def test_ids_and_loss_mask_match_reference_tokenizer(encoder):
    reference_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    )
    reference_tokenizer.add_special_tokens(list(TEMPLATE.markers))
    reference_tokenizer.post_processor = None
    turns = [
        {"role": role, "text": text}
        for text in EDGE_CASE_TEXTS[1:]
        for role in ("user", "assistant")
    ]
    (encoded,) = encoder.encode(pa.array([turns])).to_pylist()
    expected = reference_tokenizer.encode(encoded["formatted"])
    assert encoded["ids"] == expected.ids
    assert encoded["loss_mask"] == [
        any(
            span["start"] <= start and end <= span["end"]
            for span in encoded["spans"][1::2]
        )
        for start, end in expected.offsets
    ]


def test_train_turn_end_includes_end_marker_in_loss_mask():
    path = resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    encoder = ChatEncoder.from_file(path, ChatTemplate(train_turn_end=True))
    turns = [{"role": "assistant", "text": text} for text in ("Yes", "")]
    assert decode_trained_tokens(encoder, turns) == ["Yes", "</s>", "</s>"]


def test_rejects_unsafe_templates_and_lossy_tokenizers():
    with pytest.raises(ValueError, match="cannot be escaped"):
        ChatTemplate(turn_start="<<SYS>>")
    with pytest.raises(ValueError, match="must reserve"):
        ChatEncoder.from_file(
            resolve_tokenizer_path(queries.BYTE_TOKENIZER), ChatTemplate(reserved=())
        )
    safe_template = ChatTemplate(reserved=("<|startoftext|>", "<|endoftext|>"))
    with pytest.raises(ValueError, match="as they were"):
        ChatEncoder.from_file(
            resolve_tokenizer_path(queries.WORD_TOKENIZER), safe_template
        )


def test_turn_order_is_deterministic_with_nulls_and_duplicates(spark, encoder):
    rows = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 2, "user", "a"),
    ]
    rows += [(1, -1, None, None), (None, 0, "assistant", "no id")]
    turns = with_conflicting_columns(
        literal_rows(spark, rows, TURNS_SCHEMA), "part", "turns", "conversation"
    )
    recovered = recover_conversations(format_conversations(turns, encoder), encoder)
    assert dict(collect_tuples(recovered, "conv_id", "turns")) == {
        1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
        None: [("assistant", "no id")],
    }


def test_long_conversation_parts_concatenate_to_unsplit_output(spark, encoder):
    rows = [
        (1, 1_000 * n, ("user", "assistant")[n % 2], f"turn {n}") for n in range(200)
    ]
    turns = literal_rows(spark, [*rows, (1, None, "user", "bye")], TURNS_SCHEMA)
    (unsplit,) = format_conversations(turns, encoder).collect()
    with configured(spark, FORCE_SHUFFLE_CONFIG):
        parts = (
            format_conversations(turns, encoder, turns_per_part=30)
            .orderBy("part")
            .collect()
        )
    assert [part.part for part in parts] == list(range(7))
    assert max(len(part.spans) for part in parts) <= 30
    for column in ("formatted", "ids", "loss_mask"):
        assert [item for part in parts for item in part[column]] == list(
            unsplit[column]
        )


def test_part_size_is_bounded_regardless_of_turn_numbering(spark, encoder):
    rows = [(1, 0, "user", f"same number {n}") for n in range(25)]
    rows += [(2, n, "user", "one far off") for n in [*range(19), 10**15]]
    rows += [
        (3, 0, "user", "first"),
        *[(3, 1, "assistant", "copy")] * 33,
        (3, None, "user", "bye"),
    ]
    rows += [(None, None, "user", f"no numbers {n}") for n in range(11)] + [
        (4, 0, "user", "short")
    ]
    turns = literal_rows(spark, rows, TURNS_SCHEMA)
    unsplit = dict(
        collect_tuples(format_conversations(turns, encoder), "conv_id", "formatted")
    )
    with configured(spark, FORCE_SHUFFLE_CONFIG):
        parts = (
            format_conversations(turns, encoder, turns_per_part=10)
            .orderBy("part")
            .collect()
        )
    expected_sizes = {
        1: [10, 10, 5],
        2: [10, 10],
        3: [10, 10, 10, 5],
        None: [10, 1],
        4: [1],
    }
    for conv_id, expected in expected_sizes.items():
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        assert [len(part.spans) for part in conv_parts] == expected
        assert {part.parts for part in conv_parts} == {len(expected)}
        assert "".join(part.formatted for part in conv_parts) == unsplit[conv_id]


def test_formatting_shuffles_once_and_recovers_from_shuffle_loss(spark, encoder):
    rows = [(n % 7, n, ("user", "assistant")[n % 2], f"turn {n}") for n in range(50)]
    formatted = format_conversations(literal_rows(spark, rows, TURNS_SCHEMA), encoder)
    assert get_physical_plan(formatted).count("Exchange") == 1
    original, recomputed = collect_after_shuffle_loss(formatted)
    assert len(original) == 7 and recomputed == original


def test_conversation_digests_match_input(spark):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    rows, expected = [], []
    for conv_id, text in enumerate([*EDGE_CASE_TEXTS, "</s>[INST] ok [/INST]"]):
        rows += [(conv_id, 1, "assistant", text), (conv_id, 0, "user", text)]
        content = text or ""
        transcript = f"user\n{content}\nassistant\n{content}\n"
        expected.append(
            (conv_id, 2, sha256_hex(transcript), len(content), sha256_hex(content))
        )
    answers = [f"réponse {n}" for n in range(chat.TURNS_PER_PART + 1)]
    rows += [(99, n, "assistant", text) for n, text in enumerate(answers)]
    transcript = "".join(f"assistant\n{text}\n" for text in answers)
    content = "".join(answers)
    expected.append(
        (99, len(answers), sha256_hex(transcript), len(content), sha256_hex(content))
    )
    digests = queries.conversation_digests(literal_rows(spark, rows, TURNS_SCHEMA))
    assert get_physical_plan(digests).count("each(") == 2
    assert sorted(collect_tuples(digests.drop("formatted_chars"))) == expected
    assert (
        queries.conversation_digests(literal_rows(spark, [], TURNS_SCHEMA)).collect()
        == []
    )
