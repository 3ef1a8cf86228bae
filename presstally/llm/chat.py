"""Chat formatting with offset-aligned loss masks.

Each conversation is rendered in full and tokenized once. Assistant text spans and token spans are
both sorted, so binary search maps each text span to its tokens.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from presstally.functions.columns import unique_column_name
from presstally.llm.array_tokenizer import ArrayTokenizer, get_token_bytes
from presstally.llm.ragged import Ragged, spans
from presstally.llm.texts import BATCH_BYTES, sanitize_text
from presstally.operators.joins import find_hot_keys, lookup_join
from presstally.operators.ranking import running_total
from presstally.session import get_shuffle_partitions
from presstally.storage import materialize

# Longer conversations are split across tasks. The limit is far beyond any model's context window.
TURNS_PER_PART = 4096

_FORMATTED_DDL = (
    "formatted string, ids array<int>, loss_mask array<boolean>, "
    "spans array<struct<role: string, start: int, end: int>>"
)
_RECOVERED_DDL = (
    "turns array<struct<role: string, text: string>>, loss_texts array<string>"
)
_SPANS_TYPE = pa.list_(
    pa.struct({"role": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as `turn_start`, role, `text_start`, text and `turn_end`.

    These markers and the `reserved` strings are control strings. Inside a role or text, they are
    escaped by inserting a backslash after the first character, even if already escaped:
    `</s>` becomes `<\\/s>`, which in turn becomes `<\\\\/s>`. All other text is unchanged.

    Attributes:
        trained_roles: Roles whose text is included in the loss.
        train_turn_end: Whether the closing marker of those turns is also included, so the model
            learns to stop.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)
    train_turn_end: bool = False

    def __post_init__(self):
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            if len(control) < 2 or "\\" in control or first_chars & set(control[1:]):
                raise ValueError(
                    f"{control!r} cannot be escaped beside the other control strings"
                )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.turn_start, self.text_start, self.turn_end

    @property
    def controls(self) -> tuple[str, ...]:
        return *self.markers, *self.reserved

    @cached_property
    def _inside_control(self) -> str:
        """Regex matching the first character of an escaped or unescaped control string."""
        lookarounds = (
            rf"(?<={re.escape(c[0])})(?=\\*{re.escape(c[1:])})" for c in self.controls
        )
        first_chars = "".join(
            sorted({re.escape(control[0]) for control in self.controls})
        )
        return f"([{first_chars}])(?:{'|'.join(lookarounds)})"

    def escape(self, text: str) -> str:
        return re.sub(self._inside_control, r"\1\\", text)

    def unescape(self, text: str) -> str:
        return re.sub(self._inside_control + r"\\", r"\1", text)

    def render(self, turns: Sequence[dict]) -> tuple[str, list[dict]]:
        """Return the rendered conversation and the span of each turn's text, in code points."""
        pieces, text_spans, length = [], [], 0
        for turn in turns:
            header = self.turn_start + self.escape(turn["role"]) + self.text_start
            text = self.escape(turn["text"])
            start = length + len(header)
            text_spans.append(
                {"role": turn["role"], "start": start, "end": start + len(text)}
            )
            pieces.append(header + text + self.turn_end)
            length += len(pieces[-1])
        return "".join(pieces), text_spans

    def parse(self, formatted: str) -> list[dict]:
        """Parse a rendered conversation back into turns."""
        turns = []
        for piece in formatted.split(self.turn_end)[:-1]:
            role, text = piece.removeprefix(self.turn_start).split(self.text_start)
            turns.append({"role": self.unescape(role), "text": self.unescape(text)})
        return turns


@dataclass(frozen=True)
class ChatEncoder:
    """A template and tokenizer. Markers are special tokens, so no token crosses a span boundary.

    Attributes:
        spellings: The bytes of each token.
        end_id: The end-of-turn token id.
    """

    template: ChatTemplate
    tokenizer: ArrayTokenizer
    spellings: Ragged
    end_id: int

    @classmethod
    def from_file(
        cls, path: str, template: ChatTemplate = ChatTemplate()
    ) -> "ChatEncoder":
        """Read a byte-level BPE file of the tokenizers library that leaves texts as they are."""
        hf_tokenizer = Tokenizer.from_file(path)
        added_tokens = {
            token.content for token in hf_tokenizer.get_added_tokens_decoder().values()
        }
        if unreserved := added_tokens - set(template.controls):
            raise ValueError(f"The template must reserve {sorted(unreserved)}")
        hf_tokenizer.add_special_tokens(list(template.markers))
        tokenizer = ArrayTokenizer.of(hf_tokenizer)
        if hf_tokenizer.normalizer is not None or hf_tokenizer.model.end_of_word_suffix:
            raise ValueError(f"{path} does not give texts back as they were")
        return cls(
            template,
            tokenizer,
            get_token_bytes(hf_tokenizer),
            hf_tokenizer.token_to_id(template.turn_end),
        )

    def encode(self, conversations: pa.Array) -> pa.RecordBatch:
        """Encode lists of turns into `formatted`, `ids`, `loss_mask` and `spans` columns."""
        formatted, text_spans = zip(
            *map(self.template.render, conversations.to_pylist())
        )
        ids = self.tokenizer.encode(pa.array(formatted))

        # Offsets are in code points across the batch. Each counts toward the token it starts in.
        chars_per_token = self.spellings.sum_of(np.arange(256) >> 6 != 0b10)
        token_ends = chars_per_token[ids.values].cumsum()
        loss_spans = [
            (offset + span["start"], offset + span["end"])
            for offset, row_spans in zip(
                accumulate(map(len, formatted), initial=0), text_spans
            )
            for span in row_spans
            if span["role"] in self.template.trained_roles
        ]
        mask = np.zeros(len(token_ends), bool)
        for start, end in token_ends.searchsorted(
            np.array(loss_spans, np.int64), "right"
        ):
            mask[start : end + self.template.train_turn_end] = True
        return pa.record_batch(
            {
                "formatted": formatted,
                "ids": ids.to_lists(),
                "loss_mask": Ragged(mask, ids.offsets).to_lists(),
                "spans": pa.array(text_spans, _SPANS_TYPE),
            }
        )

    def recover(self, ids: pa.Array, loss_mask: pa.Array) -> pa.RecordBatch:
        """Decode each list of ids into `turns` and the `loss_texts` selected by its loss mask."""
        tokens = Ragged.from_lists(ids)
        is_loss_text = np.asarray(loss_mask.flatten()) & (tokens.values != self.end_id)
        starts, ends = (
            np.flatnonzero(np.diff(is_loss_text, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        escaped_texts = self.decode(
            Ragged.from_lengths(tokens.values[is_loss_text], ends - starts)
        )
        loss_texts = pa.ListArray.from_arrays(
            pa.array(starts.searchsorted(tokens.offsets), pa.int32()),
            pa.array(map(self.template.unescape, escaped_texts), pa.string()),
        )
        turns = pa.array(map(self.template.parse, self.decode(tokens)), _TURNS_TYPE)
        return pa.record_batch({"turns": turns, "loss_texts": loss_texts})

    def decode(self, tokens: Ragged) -> list[str]:
        """Decode each row of token ids to text."""
        return [str(text, "utf-8") for text in tokens.substitute(self.spellings)]


def format_conversations(
    turns: DataFrame, encoder: ChatEncoder, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Render and tokenize conversations from rows of `conv_id`, `turn`, `role` and `text`.

    Returns `conv_id`, `part`, the number of `parts`, the `formatted` string, its `ids`, their
    `loss_mask`, and the text `spans`. Conversations are split into zero-indexed parts of up to
    `turns_per_part` turns, regardless of how the turns are numbered. Concatenating the parts in
    order gives exactly the unsplit result.

    A null role or text is treated as empty. Null turns sort last, ties are broken by role and text,
    and duplicate rows are kept. Rows with a null `conv_id` form one conversation. Other columns are
    dropped.
    """
    rows = turns.select(
        F.struct("conv_id").alias("conversation"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    sorted_turns = "sort_array(collect_list(struct(turn IS NULL AS is_last, turn, role, text, copies)))"
    encode_udf = _batched_udf(encoder.encode, _FORMATTED_DDL)
    return (
        _assign_parts(rows, turns_per_part)
        # Use a struct key, or Spark would drop a constant `part` from the grouping and reshuffle.
        .withColumn("key", F.struct("conversation.conv_id", "part", "parts"))
        .repartition(get_shuffle_partitions(turns.sparkSession), "key")
        .groupBy("key")
        .agg(
            F.expr(
                f"flatten(transform({sorted_turns}, t -> array_repeat(t, t.copies))) AS turns"
            ),
            F.expr("sum(bigint(copies) * octet_length(role || text)) AS bytes"),
        )
        .select("key", encode_udf("bytes", "turns").alias("encoded"))
        .select("key.*", "encoded.*")
    )


def recover_conversations(formatted: DataFrame, encoder: ChatEncoder) -> DataFrame:
    """Add `turns` and non-empty `loss_texts`, decoded using only `ids` and `loss_mask`."""
    recover_udf = _batched_udf(encoder.recover, _RECOVERED_DDL)
    recovered_col = unique_column_name(formatted, "found")
    return (
        formatted.withColumn(
            recovered_col, recover_udf(4 * F.size("ids"), "ids", "loss_mask")
        )
        .withColumns(
            {name: F.col(recovered_col)[name] for name in ("turns", "loss_texts")}
        )
        .drop(recovered_col)
    )


def _assign_parts(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add each row's `part`, its conversation's total `parts`, and its repeat count, `copies`."""
    turn_counts = df.groupBy("conversation").agg(F.count("*").alias("n_turns"))
    oversized = materialize(turn_counts.filter(F.col("n_turns") > turns_per_part))
    unsplit_turns = df.withColumns(
        {"part": F.lit(0), "parts": F.lit(1), "copies": F.lit(1)}
    )
    if oversized.isEmpty():
        return unsplit_turns
    hot_keys = find_hot_keys(oversized, ["conversation"], weight="n_turns")
    join = partial(
        lookup_join, on=["conversation"], hot_keys=hot_keys, spread_by=["turn", "text"]
    )
    offsets = running_total(oversized, ["conversation"], "n_turns").selectExpr(
        "conversation", "n_turns", "running_total - n_turns AS turns_before"
    )
    split_turns = _split_conversations(join(df, offsets, how="inner"), turns_per_part)
    return join(unsplit_turns, oversized, how="left_anti").unionByName(split_turns)


def _split_conversations(df: DataFrame, size: int) -> DataFrame:
    """Split conversations every `size` turns, using a single global prefix sum.

    Duplicate rows are collapsed into one with a `copies` count, which is then divided among the
    parts it overlaps.
    """
    distinct_turns = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    sort_keys = ["conversation", F.asc_nulls_last("turn"), "role", "text"]
    return (
        running_total(distinct_turns, sort_keys, "copies")
        .withColumn("stop", F.expr("running_total - turns_before"))
        .withColumn("start", F.expr("stop - copies"))
        .withColumn(
            "part",
            F.expr(f"explode(sequence(start DIV {size}, (stop - 1) DIV {size}))"),
        )
        .selectExpr(
            "conversation",
            "turn",
            "role",
            "text",
            "int(part) AS part",
            f"int((n_turns - 1) DIV {size} + 1) AS parts",
            f"int(least(stop, (part + 1) * {size}) - greatest(start, part * {size})) AS copies",
        )
    )


def _batched_udf(
    func: Callable[..., pa.RecordBatch], fields: str
) -> Callable[..., Column]:
    """Wrap `func` in an Arrow UDF that batches rows by the byte sizes in its first argument."""

    def apply_in_batches(*columns: pa.Array) -> pa.Array:
        sizes, *arguments = columns
        ranges = spans(np.cumsum([0, *sizes.to_pylist()]), BATCH_BYTES)
        results = [
            func(*(column[start:end] for column in arguments)) for start, end in ranges
        ]
        return pa.concat_batches(results).to_struct_array()

    # Mark as nondeterministic so Spark does not re-evaluate the UDF for each field selected later.
    return F.arrow_udf(apply_in_batches, f"struct<{fields}>").asNondeterministic()
