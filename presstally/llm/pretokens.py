"""Pre-tokenization: split texts into the pre-tokens that a tokenizer encodes independently."""

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from presstally.llm.ragged import Ragged
from presstally.llm.texts import Words

# Larger batches have more repeated words, and each distinct word is split and encoded only once.
TOKENIZER_BATCH_BYTES = 12 * 2**20

# Non-ASCII characters with the Unicode White_Space property.
_UNICODE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
# Exclusive upper bound of the Latin code point range.
_LATIN_END = 0x250


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def split_at_safe_boundaries(texts: pa.Array) -> Words:
    """Split `texts` before ASCII whitespace that follows a word, and between a-z and `.` or `,`.

    If a tokenizer's pre-tokens never span these boundaries, as with GPT-2 and CLIP, encoding the
    segments separately gives the same tokens as encoding the whole text.
    """
    text_bytes = Ragged.from_bytes(texts)
    data = text_bytes.values
    is_space = (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_letter = data - np.uint8(ord("a")) < 26
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_boundary[1:-1] |= is_letter[:-1] & is_punctuation[1:]
    # Detect multibyte whitespace by its last two bytes; a false positive harmlessly skips a split.
    space_suffixes = [
        int.from_bytes(chr(space).encode()[-2:]) for space in _UNICODE_SPACES
    ]
    multibyte_ends = np.flatnonzero(is_boundary[1:] & (data >= 0x80))
    is_unicode_space = np.isin(
        data[multibyte_ends - 1].astype(int) << 8 | data[multibyte_ends], space_suffixes
    )
    is_boundary[multibyte_ends[is_unicode_space] + 1] = False
    is_boundary[text_bytes.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = Ragged(data, boundaries).to_bytes().view(pa.large_string())
    return Words.encode(segments, np.searchsorted(boundaries, text_bytes.offsets))


def code_points(strings: pa.Array) -> Ragged:
    """Return the code points of each string."""
    utf32 = str(Ragged.from_bytes(strings).values, "utf-8").encode("utf-32-le")
    return Ragged.from_lengths(
        np.frombuffer(utf32, "<u4"), pc.utf8_length(strings).to_numpy()
    )


@dataclass(frozen=True)
class PreTokenizer:
    """Pre-tokenizes batches of texts with as few calls to `split` as possible.

    `split` is called at most once per distinct segment. Most segments are a space followed by Latin
    letters and form a single pre-token; these take a fast path through a lookup table of `split`'s
    output for each character.
    """

    split: Callable[[str], Sequence[str]]
    plain_word: str
    rewritten: Ragged

    @classmethod
    def around(cls, split: Callable[[str], Sequence[str]]) -> "PreTokenizer":
        """Wrap `split`, raising `ValueError` if the wrapper's output differs on a sample text."""
        space = split(" a")[0].removesuffix("a")
        char_map = {}
        for letter in filter(str.isalpha, map(chr, range(_LATIN_END))):
            word, *rest = split(f" a{letter}a")
            if not rest:
                char_map[letter] = word[len(space) + 1 : -1]
        letters, char_map[" "] = "".join(char_map), space
        lookup_table = pa.array(
            [char_map.get(chr(code), "") for code in range(_LATIN_END)]
        )
        pretokenizer = cls(split, f"^ [{letters}]+$", Ragged.from_bytes(lookup_table))

        sample_text = f"One,  two.\n\nIt's 345!\n\tsix.Seven camelCase {letters} \r\n"
        actual = pretokenizer(pa.array([sample_text]))
        if actual.distinct.take(actual.codes.values).to_pylist() != list(
            split(sample_text)
        ):
            raise ValueError(
                "The tokenizer does not split the words of a text independently"
            )
        return pretokenizer

    def __call__(self, texts: pa.Array) -> Words:
        segments = split_at_safe_boundaries(texts)
        is_plain = np.asarray(
            pc.match_substring_regex(segments.distinct, self.plain_word)
        )
        plain_pretokens = code_points(segments.distinct.filter(is_plain)).substitute(
            self.rewritten
        )
        fallback_pretokens = []
        counts = [1] * len(plain_pretokens)
        for pretokens in map(
            self.split, np.asarray(segments.distinct.filter(~is_plain))
        ):
            fallback_pretokens += pretokens
            counts.append(len(pretokens))
        arrays = [
            plain_pretokens.to_bytes().view(pa.large_string()),
            pa.array(fallback_pretokens, pa.large_string()),
        ]
        encoded = Words.encode(pa.concat_arrays(arrays), np.cumsum([0, *counts]))
        positions = (
            np.where(
                is_plain, is_plain.cumsum(), len(plain_pretokens) + (~is_plain).cumsum()
            )
            - 1
        )
        return Words(
            segments.codes.substitute(encoded.codes.take(positions)), encoded.distinct
        )
