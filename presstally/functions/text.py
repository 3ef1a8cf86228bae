"""Display labels and normalized match keys for titles and names."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def title_suffix(title: Column | str, length: int = 25) -> Column:
    """Return a title's suffix, which distinguishes volumes in a series better than its prefix."""
    return F.right(title, F.lit(length))


def normalize_title(title: Column | str) -> Column:
    """Lowercase a title, keeping only ASCII letters and digits."""
    return F.lower(F.regexp_replace(title, "[^A-Za-z0-9]+", ""))


def name_key(name: Column | str) -> Column:
    """Build a match key from a name: lowercase, given name first, no accents or punctuation.

    `O'Hara, Zoë` and `ZOE OHARA` both become `zoeohara`. Returns null if the key is empty.
    """
    given_name_first = F.regexp_replace(F.lower(name), r"(?s)^([^,]*),(.*)$", "$2 $1")
    unaccented = F.translate(given_name_first, *_build_accent_translation())
    return F.nullif(F.regexp_replace(unaccented, r"[^\p{L}\p{N}]+", ""), F.lit(""))


def _build_accent_translation() -> tuple[str, str]:
    latin_chars = map(chr, range(0xC0, 0x250))
    base_chars = {char: unicodedata.normalize("NFD", char)[0] for char in latin_chars}
    accent_map = {
        char: base
        for char, base in base_chars.items()
        if base != char and base.islower()
    }
    accent_map.update(
        {"ø": "o", "đ": "d", "ł": "l"}
    )  # Stroked letters have no decomposition.
    return "".join(accent_map), "".join(accent_map.values())
