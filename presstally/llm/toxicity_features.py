"""Dense features for toxicity classification, computed from the text alone."""

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from presstally.llm.ragged import Ragged
from presstally.llm.texts import Words

# Common English insults. All others, in any language, are learned from the labels.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "dumbass",
    "fuck",
    "fucking",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "scum",
    "shit",
    "stupid",
)
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    "you",
    "your",
    "yours",
    "yourself",
    "you're",
    "u",
    "ur",
    "du",
    "dich",
    "dir",
    "dein",
    "deine",
    "euch",
    "tu",
    "toi",
    "ton",
    "vous",
    "votre",
    "tú",
    "usted",
    "ustedes",
    "vosotros",
)
# Map leetspeak digits and symbols to letters, and remove separators.
_DEOBFUSCATION_TABLE = str.maketrans("013457@$!", "oieastasi", "*._-")
_PUNCTUATION = string.punctuation + "¡¿«»„“”‘’…–—"

# A term is a full word with a trailing space, or a prefix of that string with one of these lengths.
STEM_LENGTHS = (4, 5, 6)
# Minimum evidence score (log-likelihood ratio) for a term to be included in each lexicon tier.
EVIDENCE_TIERS = {"weak": 6.0, "firm": 12.0, "sure": 48.0}
PROXIMITY_WINDOW = 4

FEATURES = (
    *(
        f"{lexicon}_{stat}"
        for lexicon in ("insult", *EVIDENCE_TIERS)
        for stat in ("count", "density")
    ),
    "evidence_density",
    "strongest_evidence",
    "further_evidence",
    "second_person_density",
    "second_person_proximity",
    "capitals_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "obfuscated_hits",
)


@dataclass(frozen=True)
class Lexicon:
    """Terms that indicate toxicity, with their evidence scores."""

    terms: np.ndarray
    evidence: np.ndarray

    def weigh(self, words: pa.Array) -> np.ndarray:
        """Return the maximum evidence score among each normalized word's terms."""
        vocab = pa.array(self.terms, words.type)
        evidence = np.append(self.evidence, 0.0)
        indices = [
            pc.index_in(terms, vocab).fill_null(-1).to_numpy()
            for terms in extract_terms(words)
        ]
        return evidence[np.stack(indices)].max(axis=0)


def extract_terms(words: pa.Array) -> list[pa.Array]:
    """Return the space-terminated words, followed by one array of stems per stem length."""
    terminated = pc.binary_join_element_wise(
        words, pa.scalar("", words.type), pa.scalar(" ", words.type)
    )
    return [
        terminated,
        *(pc.utf8_slice_codeunits(terminated, 0, length) for length in STEM_LENGTHS),
    ]


def normalize_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase words, trim punctuation and undo obfuscation.

    Returns the normalized words and a mask of those that were obfuscated, such as `1d10t`,
    `i.d.i.o.t` and `idiooot`.
    """
    trimmed = pc.utf8_trim(pc.utf8_lower(words), _PUNCTUATION)
    word_bytes = Ragged.from_bytes(trimmed)
    chars = word_bytes.values
    repeat_starts = np.flatnonzero(
        (chars[2:] == chars[1:-1]) & (chars[2:] == chars[:-2])
    )
    is_candidate = ~np.asarray(pc.utf8_is_alpha(trimmed))
    is_candidate[word_bytes.offsets.searchsorted(repeat_starts, "right") - 1] = True
    decoded = pa.array(
        map(_deobfuscate, np.asarray(trimmed.filter(is_candidate))), trimmed.type
    )
    normalized = pc.replace_with_mask(trimmed, pa.array(is_candidate), decoded)
    return normalized, np.asarray(pc.not_equal(normalized, trimmed))


def features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Compute one row of `FEATURES` per text. Texts with no words get all zeros."""
    words = Words.of(texts)
    codes = words.codes
    word_bytes = Ragged.from_bytes(words.distinct)
    normalized, is_obfuscated = normalize_words(words.distinct)
    evidence = lexicon.weigh(normalized)
    is_insult, is_second_person = (
        np.asarray(pc.is_in(normalized, pa.array(word_list, normalized.type)))
        for word_list in (INSULTS, SECOND_PERSON)
    )
    is_hit = is_insult | (evidence >= EVIDENCE_TIERS["weak"])

    def average(per_word: np.ndarray) -> np.ndarray:
        return codes.sum_of(per_word) / np.maximum(1, codes.lengths)

    def count_chars(characters: str) -> np.ndarray:
        return word_bytes.sum_of(np.isin(np.arange(256), list(characters.encode())))

    max_evidence = codes.reduce(np.maximum, evidence[codes.values])
    columns = {
        "evidence_density": average(np.log1p(evidence)),
        "strongest_evidence": max_evidence,
        "further_evidence": codes.sum_of(evidence) - max_evidence,
        "second_person_density": average(is_second_person),
        "second_person_proximity": _proximity_score(codes, is_hit, is_second_person),
        "capitals_rate": average(
            np.asarray(pc.utf8_is_upper(words.distinct)) & (word_bytes.lengths > 2)
        ),
        "punctuation_rate": average(count_chars(string.punctuation)),
        "exclamation_rate": average(count_chars("!?")),
        "obfuscation_rate": average(is_obfuscated),
        "obfuscated_hits": codes.sum_of(is_obfuscated & is_hit),
    }
    tier_masks = {
        name: is_insult | (evidence >= cutoff)
        for name, cutoff in EVIDENCE_TIERS.items()
    }
    for name, mask in {"insult": is_insult, **tier_masks}.items():
        columns[f"{name}_count"], columns[f"{name}_density"] = codes.sum_of(
            mask
        ), average(mask)
    return np.column_stack([columns[name] for name in FEATURES])


def _deobfuscate(word: str) -> str:
    decoded = re.sub(r"(.)\1{2,}", r"\1", word.translate(_DEOBFUSCATION_TABLE))
    is_word = decoded.isalpha() and 3 * sum(map(str.isalpha, word)) > len(word)
    return decoded if is_word else word


def _proximity_score(
    codes: Ragged, is_hit: np.ndarray, is_second_person: np.ndarray
) -> np.ndarray:
    """Sum 1 / distance over each text's pairs of lexicon hits and nearby second-person pronouns."""
    hits = np.flatnonzero(is_hit[codes.values])
    rows = codes.offsets.searchsorted(hits, "right") - 1
    scores = np.zeros(len(hits))
    for shift in (*range(-PROXIMITY_WINDOW, 0), *range(1, PROXIMITY_WINDOW + 1)):
        in_bounds = (hits + shift >= codes.offsets[rows]) & (
            hits + shift < codes.offsets[rows + 1]
        )
        scores[in_bounds] += is_second_person[
            codes.values[hits[in_bounds] + shift]
        ] / abs(shift)
    return np.bincount(rows, scores, len(codes))
