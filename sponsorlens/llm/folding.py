"""Normalise obfuscated text for lexicon matching: homoglyphs, leetspeak and invisible characters."""

import unicodedata
from collections.abc import Sequence
from functools import lru_cache

import numpy as np

from sponsorlens.llm import arrays

# Maps Cyrillic, Greek and rare Latin letters to the ASCII letters they resemble in lower or upper case.
HOMOGLYPHS = {
    **dict(zip("авекмнорстухіјѕԁһԛԝ", "abekmhopctyxijsdhqw")),
    **dict(zip("αβεζηικμνορτυχ", "abezhikmnoptyx")),
    **dict(zip("ıɑɡøłđ", "iagold")),
}

# Maps leetspeak digits and symbols to the letters they represent within a word.
SUBSTITUTES = dict(zip("01345789@!$", "oieastbgais"))

_SPACE, _DROPPED = ord(" "), 0
_CODE_POINT_LIMIT = 0x20000


def _fold_character(character: str) -> int:
    category = unicodedata.category(character)
    if category in ("Cf", "Me") or "\u0300" <= character <= "\u036f":
        return _DROPPED
    normalised = unicodedata.normalize("NFKC", character)
    normalised = (normalised if len(normalised) == 1 else character).lower()[0]
    if normalised in SUBSTITUTES or unicodedata.category(normalised)[0] in "LMN":
        return ord(HOMOGLYPHS.get(normalised, normalised))
    return _SPACE


@lru_cache(maxsize=1)
def _build_folding_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build the code point lookup tables for character folding and leetspeak substitution."""
    folding_table = np.arange(0x110000, dtype=np.uint32)
    folding_table[:_CODE_POINT_LIMIT] = [
        _fold_character(chr(code)) for code in range(_CODE_POINT_LIMIT)
    ]
    substitution_table = np.arange(128, dtype=np.uint32)
    substitution_table[[ord(symbol) for symbol in SUBSTITUTES]] = [
        ord(letter) for letter in SUBSTITUTES.values()
    ]
    return folding_table, substitution_table


def fold(texts: Sequence[str]) -> list[str]:
    """Normalise each text to lowercase words, with a single space before and after each word.

    Accented letters are preserved because they distinguish words. Digits map to letters only in words that
    contain letters, `$` only before the end of a word, and `@` and `!` only between two word characters.
    """
    folding_table, substitution_table = _build_folding_tables()
    nfc_texts = [unicodedata.normalize("NFC", text) for text in texts]
    joined = "".join(f" {text} \n" for text in nfc_texts)
    codes = folding_table.take(
        np.frombuffer(joined.encode("utf-32-le", errors="replace"), np.uint32)
    )
    codes[np.cumsum([len(text) + 3 for text in nfc_texts], dtype=np.int64) - 1] = ord(
        "\n"
    )
    codes = codes[codes != _DROPPED]

    positions = np.flatnonzero((codes > _SPACE) & (codes <= ord("@")))
    symbol_positions = positions[np.isin(codes[positions], list(b"@!$"))]
    prev_is_word_char, next_is_word_char = (
        ~np.isin(codes[symbol_positions + offset], list(b" @!$")) for offset in (-1, 1)
    )
    codes[
        symbol_positions[
            ~(
                next_is_word_char
                & (prev_is_word_char | (codes[symbol_positions] == ord("$")))
            )
        ]
    ] = _SPACE

    positions = positions[codes[positions] != _SPACE]
    run_starts, run_lengths = arrays.find_runs(positions - np.arange(len(positions)))
    has_letter = (codes[positions[run_starts] - 1] != _SPACE) | (
        codes[positions[run_starts] + run_lengths] != _SPACE
    )
    positions = positions[np.repeat(has_letter, run_lengths)]
    codes[positions] = substitution_table[codes[positions]]

    is_space = codes == _SPACE
    single_spaced = codes[~(is_space & np.roll(is_space, 1))]
    return single_spaced.tobytes().decode("utf-32-le").split("\n")[:-1]
