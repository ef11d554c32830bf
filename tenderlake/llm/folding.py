"""Normalize text obfuscated to evade word filters: homoglyphs, leetspeak and invisible characters."""

import re
import string
import unicodedata

# Cyrillic, Greek and small-capital homoglyphs, keyed by the Latin letter they resemble.
HOMOGLYPHS = {
    "a": "аАαΑɑᴀ",
    "b": "вВьЬβΒʙ",
    "c": "сСϲϹᴄ",
    "d": "ԁԀᴅ",
    "e": "еЕεΕᴇ",
    "g": "ɡɢ",
    "h": "нНһΗʜ",
    "i": "іІιΙıİɪӀ",
    "j": "јЈϳᴊ",
    "k": "кКκΚᴋ",
    "l": "ӏʟ",
    "m": "мМΜᴍ",
    "n": "пηΝɴ",
    "o": "оОοΟᴏ",
    "p": "рРρΡᴘ",
    "q": "ԛԚ",
    "r": "гʀ",
    "s": "ѕЅꜱ",
    "t": "тТτΤᴛ",
    "u": "υᴜ",
    "v": "ѵνᴠ",
    "w": "ԝωᴡ",
    "x": "хХχΧ",
    "y": "уУγΥʏ",
    "z": "Ζᴢ",
}
# Leetspeak characters, keyed by the letter they replace. A 1 can mean i or l, so both letters normalize to i.
LEET_SUBSTITUTIONS = {
    "a": "4@",
    "b": "8",
    "e": "3",
    "g": "9",
    "i": "1l",
    "o": "0",
    "s": "5$",
    "t": "7",
}

_TO_LATIN = {
    ord(glyph): letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_ASCII = {letter: letter for letter in string.ascii_lowercase + string.digits}
_ASCII |= {
    char: letter for letter, chars in LEET_SUBSTITUTIONS.items() for char in chars
}
_FOLD_ASCII = bytes(
    ord(_ASCII.get(chr(byte).lower(), " ")) if byte < 128 else byte
    for byte in range(256)
)

_SPECIAL_CHARS = re.compile(r"[^\x00-\x7f\xdf-\xf6\xf8-\xff]+")
_NUMBER = re.compile(r"[0-9@$](?<![\w@$].)[0-9@$]*+(?!\w)")


def tokenize_folded(text: str | None) -> list[str]:
    """Split text into deobfuscated lowercase words, dropping punctuation and standalone numbers.

    Accents are preserved because in many languages they alone distinguish a harmless word from an offensive one.
    """
    normalized = _SPECIAL_CHARS.sub(
        _normalize_special_chars, unicodedata.normalize("NFC", text or "")
    )
    return _NUMBER.sub(" ", normalized).encode().translate(_FOLD_ASCII).decode().split()


def _normalize_special_chars(unusual: re.Match[str]) -> str:
    normalized = unicodedata.normalize("NFKC", unusual[0].translate(_TO_LATIN))
    char_categories = (
        (char, unicodedata.category(char))
        for char in normalized.lower().translate(_TO_LATIN)
    )
    return "".join(
        char if category[0] in "LMN" else "" if category == "Cf" else " "
        for char, category in char_categories
    )
