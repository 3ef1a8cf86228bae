"""Vectorized batch tokenization using a tokenizer file."""

import json
import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from presstally.llm.merging import MergeTable
from presstally.llm.pretokens import PreTokenizer, code_points
from presstally.llm.ragged import Ragged

# The byte-level alphabet lies below this code point; placeholders for added tokens start here.
_FIRST_PLACEHOLDER = 0x200


@dataclass(frozen=True)
class ArrayTokenizer:
    """Gives the ids of the tokenizers library for one of its byte-level BPE files, much faster.

    The library reads the file, normalizes and splits; the distinct pre-tokens are merged in arrays.

    Attributes:
        alphabet: The symbol of each character, by code point: inside a word, and at its end.
    """

    pre_tokenize: PreTokenizer
    alphabet: np.ndarray
    merges: MergeTable
    vocabulary_size: int

    @classmethod
    def from_file(cls, path: str) -> "ArrayTokenizer":
        return cls.of(Tokenizer.from_file(path))

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> "ArrayTokenizer":
        config = json.loads(tokenizer.to_str())
        _require_byte_level_bpe(config)
        vocabulary = config["model"]["vocab"]
        suffix = config["model"]["end_of_word_suffix"] or ""
        added_tokens = sorted(
            config["added_tokens"], key=lambda token: -len(token["content"])
        )

        alphabet = np.zeros((_FIRST_PLACEHOLDER + len(added_tokens), 2), np.int32)
        for character in pre_tokenizers.ByteLevel.alphabet():
            alphabet[ord(character)] = (
                vocabulary[character],
                vocabulary[character + suffix],
            )
        placeholders = {}
        for code_point, token in enumerate(added_tokens, _FIRST_PLACEHOLDER):
            placeholders[token["content"]] = chr(code_point)
            alphabet[code_point] = token["id"]
        merges = MergeTable.of(
            (vocabulary[left], vocabulary[right], rank, vocabulary[left + right])
            for rank, (left, right) in enumerate(config["model"]["merges"])
        )
        pre_tokenize = PreTokenizer.around(_build_pretokenizer(tokenizer, placeholders))
        return cls(
            pre_tokenize, alphabet, merges, max(tokenizer.get_vocab().values()) + 1
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count for each text."""
        words = self.pre_tokenize(texts)
        return words.codes.sum_of(
            self.merges.merge(self._spell(words.distinct)).lengths
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token IDs for each text, without adding BOS or EOS tokens."""
        words = self.pre_tokenize(texts)
        return words.codes.substitute(self.merges.merge(self._spell(words.distinct)))

    def _spell(self, words: pa.Array) -> Ragged:
        characters = code_points(words)
        symbols = self.alphabet[characters.values, 0]
        word_ends = characters.offsets[1:] - 1
        symbols[word_ends] = self.alphabet[characters.values[word_ends], 1]
        return Ragged(symbols, characters.offsets)


def get_token_bytes(tokenizer: Tokenizer) -> Ragged:
    """Return the bytes of each token in a byte-level tokenizer, indexed by token ID."""
    # Printable bytes map to their own code points. The remaining bytes map, in order, to code
    # points starting at 256.
    printable = {
        code for code in map(ord, pre_tokenizers.ByteLevel.alphabet()) if code < 256
    }
    byte_decoder = dict(enumerate(sorted(set(range(256)) - printable), 256))
    added_tokens = tokenizer.get_added_tokens_decoder()
    vocabulary = tokenizer.get_vocab()
    token_bytes = [b""] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        is_added = token_id in added_tokens
        token_bytes[token_id] = (
            token.encode()
            if is_added
            else token.translate(byte_decoder).encode("latin1")
        )
    return Ragged.from_bytes(pa.array(token_bytes))


def _build_pretokenizer(
    tokenizer: Tokenizer, placeholders: dict[str, str]
) -> Callable[[str], list[str]]:
    """Build a splitter matching `tokenizer`, with one placeholder character per added token."""
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    added_token_pattern = re.compile(
        f"({'|'.join(map(re.escape, placeholders)) or '(?!)'})"
    )

    def split(text: str) -> list[str]:
        pieces = []
        for part in added_token_pattern.split(text):
            if part in placeholders:
                pieces.append(placeholders[part])
            else:
                normalized = (
                    part if normalizer is None else normalizer.normalize_str(part)
                )
                pieces += [
                    piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return pieces

    return split


def _require_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    unsupported = [
        model["type"] != "BPE",
        last_step.get("type") != "ByteLevel" or last_step["add_prefix_space"],
        *map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")),
        *(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in config["added_tokens"]
        ),
        *(
            token["normalized"] and config["normalizer"]
            for token in config["added_tokens"]
        ),
    ]
    if any(unsupported):
        raise ValueError("The tokenizer is not a plain byte-level BPE")
