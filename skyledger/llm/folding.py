"""Normalize obfuscated spellings, such as leetspeak ("1d10t") and Cyrillic homoglyphs.

Folded text consists of lowercase words, separated and padded by single spaces. Accents are
preserved because they distinguish words. "l" maps to "i" because "1" and "!" can represent either.
"""

import re
import string
import unicodedata

# Lowercase Cyrillic, Greek and Latin-variant homoglyphs of each ASCII letter.
_HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вβь",
    "c": "сϲς",
    "d": "ԁ",
    "e": "еε",
    "g": "ɡ",
    "h": "һн",
    "i": "іιıӏ",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "пη",
    "o": "оοσ",
    "p": "рρ",
    "q": "ԛ",
    "r": "г",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
    "z": "ζ",
}
# Greek capitals that resemble a different Latin letter than their lowercase forms do.
_CAPITAL_HOMOGLYPHS = str.maketrans("ΗΝΥ", "HNY")
# Digits and symbols that replace each letter in leetspeak.
_LEET_SUBSTITUTIONS = {
    "a": "4@",
    "b": "8",
    "e": "3",
    "g": "9",
    "i": "1!",
    "o": "0",
    "s": "5$",
    "t": "7",
}

_VARIANT_TO_ASCII = {
    variant: letter
    for table in (_HOMOGLYPHS, _LEET_SUBSTITUTIONS)
    for letter, variants in table.items()
    for variant in variants
}
_LEET_TO_ASCII = str.maketrans(
    {
        symbol: _VARIANT_TO_ASCII[symbol]
        for symbol in "".join(_LEET_SUBSTITUTIONS.values())
    }
)
# Unicode name patterns for styled letters that NFKC leaves unchanged, and for decorative marks.
_STYLED_LETTER = re.compile(
    r"(?:LETTER SMALL CAPITAL|NEGATIVE \w+ LATIN CAPITAL LETTER) ([A-Z])$"
)
_DECORATIVE_MARK = re.compile(
    r"VARIATION|COMBINING .*(?:OVERLAY|OVERLINE|LOW LINE|ENCLOSING|JOINER)"
)
_GREEK_CAPITALS = re.compile(r"[Α-Ω][Α-Ω]*")
_LATIN_LETTER = re.compile(r"[A-Za-z]")
_NON_LATIN_RUN = re.compile(r"[^\x00-\x7fß-öø-ÿ]+")
_DIGITS_AND_SIGNS = re.compile(r"[0-9@!$][0-9@!$]*")
_PUNCTUATION = bytes(
    set(range(128)) - set((string.ascii_lowercase + string.digits).encode())
)
_ASCII_FOLD_TABLE = bytes.maketrans(
    _PUNCTUATION + b"l", b" " * len(_PUNCTUATION) + b"i"
)


class _LazyFoldTable(dict):
    """A ``str.translate`` table that computes and caches each mapping on first lookup.

    Styled letters and homoglyphs map to ASCII, and invisible or decorative characters are removed.
    Other letters, marks and numbers are preserved. Everything else becomes a space.
    """

    def __missing__(self, code_point: int) -> str:
        character = chr(code_point)
        category = unicodedata.category(character)
        name = unicodedata.name(character, "")
        if category == "Cf" or _DECORATIVE_MARK.match(name):
            folded = ""
        elif styled_match := _STYLED_LETTER.search(name):
            folded = styled_match[1].lower()
        else:
            folded = (
                _VARIANT_TO_ASCII.get(character, character)
                if category[0] in "LMN"
                else " "
            )
        return self.setdefault(code_point, folded)


_CHARACTER_FOLD_TABLE = _LazyFoldTable()


def fold(text: str | None) -> str:
    """Return the folded form of ``text``, or a single space if it contains no words."""
    text = _GREEK_CAPITALS.sub(
        _fold_greek_capitals, unicodedata.normalize("NFKC", text or "")
    ).lower()
    text = _NON_LATIN_RUN.sub(
        lambda match: match[0].translate(_CHARACTER_FOLD_TABLE), text
    )
    text = _DIGITS_AND_SIGNS.sub(_fold_leetspeak, text)
    words = text.encode().translate(_ASCII_FOLD_TABLE).split()
    return b" ".join([b"", *words, b""]).decode()


def _fold_greek_capitals(match: re.Match) -> str:
    """Map capital homoglyphs only next to a Latin letter, so Greek words stay case-insensitive."""
    adjacent_latin = _LATIN_LETTER.search(
        match.string, match.start() - 1, match.end() + 1
    )
    return match[0].translate(_CAPITAL_HOMOGLYPHS) if adjacent_latin else match[0]


def _fold_leetspeak(match: re.Match) -> str:
    """Decode digits only next to a letter and symbols only before one, so not in "505" or "no!"."""
    chars, text = match[0], match.string
    follows_letter = text[match.start() - 1 : match.start()].isalpha()
    if text[match.end() : match.end() + 1].isalpha():
        return (chars if follows_letter else chars.lstrip("!@")).translate(
            _LEET_TO_ASCII
        )
    return chars.rstrip("@!$").translate(_LEET_TO_ASCII) if follows_letter else chars
