"""Text normalization to plain lowercase words, so obfuscated spellings match the original word."""

import re
import unicodedata
from collections.abc import Callable

# Maps Cyrillic, Greek and Armenian letters, Latin variants and small capitals to the ASCII letters
# that they, or their uppercase forms, resemble.
_HOMOGLYPHS = {
    **str.maketrans("авекмнорстухіјѕԁһԛԝ", "abekmhopctyxijsdhqw"),
    **str.maketrans("αβεζηικμνορτυχω", "abezhikmvoptuxw"),
    **str.maketrans("հոսցօ", "hnugo"),
    **str.maketrans("ɑƀđɡħıȷłøŧ", "abdghijlot"),
    **str.maketrans("ᴀʙᴄᴅᴇꜰɢʜɪᴊᴋʟᴍɴᴏᴘʀꜱᴛᴜᴠᴡʏᴢ", "abcdefghijklmnoprstuvwyz"),
}
# Greek letters whose uppercase and lowercase forms resemble different Latin letters.
_GREEK_VISUAL_HOMOGLYPHS = str.maketrans("ΝΥημ", "NYnu")
# Leetspeak digits and symbols. 1 is ambiguous (i or l), so it is left unmapped.
_LEET_SUBSTITUTIONS = str.maketrans("023456789@$!", "ozeasgtbgasi")

# Normalization sorts a run of combining marks in quadratic time. As in Unicode's stream-safe
# format, a grapheme joiner is inserted after every 30; folding then drops it with the other marks.
_COMBINING_MARK_RUN = re.compile(r"(?:[^\w\x00-\x7f]|[\uff9e\uff9f]){30}")
_GRAPHEME_JOINER = "\u034f"

_WORD = re.compile(r"\w+")
_LATIN_LETTER = re.compile("[A-Za-z]")
_LEET_RUN = re.compile(r"[0-9@$!][0-9@$!]*")
_SYMBOL_BEFORE_WORD = re.compile(r"[@!](?<![\w@$!].)(?=[\w$])")
_SYMBOLS_AT_WORD_BOUNDARY = re.compile(r"[@!]|\${3,}")


class _LazyTranslationTable(dict):
    """A `str.translate` table that computes and caches each character's mapping on first use."""

    def __init__(self, rule: Callable[[str], str]):
        super().__init__()
        self._rule = rule

    def __missing__(self, codepoint: int) -> str:
        self[codepoint] = self._rule(chr(codepoint))
        return self[codepoint]


def _fold_char(character: str) -> str:
    category = unicodedata.category(character)
    if category in ("Mn", "Cf"):
        return ""
    if category[0] in "LMN" or character in "@$!":
        return character.casefold().translate(_HOMOGLYPHS)
    return " "


def _skeleton_char(character: str) -> str:
    base = unicodedata.normalize("NFD", character)[0].translate(_HOMOGLYPHS)
    return "i" if base in "il1" else base if base.isascii() else character


_FOLD_TABLE = _LazyTranslationTable(_fold_char)
_SKELETON_TABLE = _LazyTranslationTable(_skeleton_char)


def _decode_leet(run: re.Match) -> str:
    """Decode digits and symbols adjacent to a letter. Numbers and punctuation are not decoded."""
    text, (start, end) = run.string, run.span()
    n_adjacent_letters = (
        text[start - 1 : start].isalpha() + text[end : end + 1].isalpha()
    )
    symbols = (
        run[0]
        if n_adjacent_letters == 2
        else _SYMBOLS_AT_WORD_BOUNDARY.sub(" ", run[0])
    )
    return symbols.translate(_LEET_SUBSTITUTIONS) if n_adjacent_letters else symbols


def _fold_mixed_script(word: re.Match) -> str:
    """Map Greek by shape only in words with Latin letters, so Greek words stay case-insensitive."""
    return (
        word[0].translate(_GREEK_VISUAL_HOMOGLYPHS)
        if _LATIN_LETTER.search(word[0])
        else word[0]
    )


def folded_words(text: str) -> list[str]:
    """Tokenize, folding case, homoglyphs and leetspeak and removing stray or invisible marks."""
    if not text.isascii():
        text = unicodedata.normalize(
            "NFKC", _COMBINING_MARK_RUN.sub(rf"\g<0>{_GRAPHEME_JOINER}", text)
        )
    if any(chr(codepoint) in text for codepoint in _GREEK_VISUAL_HOMOGLYPHS):
        text = _WORD.sub(_fold_mixed_script, text)
    return _LEET_RUN.sub(_decode_leet, text.translate(_FOLD_TABLE)).split()


def folded_variants(text: str) -> list[list[str]]:
    """Return `folded_words`, plus a variant decoding word-initial symbols if there are any."""
    decoded, n_symbols = _SYMBOL_BEFORE_WORD.subn(
        lambda match: match[0].translate(_LEET_SUBSTITUTIONS), text
    )
    return (
        [folded_words(text), folded_words(decoded)]
        if n_symbols
        else [folded_words(text)]
    )


def skeleton(folded: str) -> str:
    """Map each character to its canonical form, stripping accents and mapping i, l and 1 to i."""
    return folded.translate(_SKELETON_TABLE)


def is_spelling_variant(candidate: str, target: str) -> bool:
    """Given equal skeletons, check that `candidate` differs only by 1s and added accents."""
    return all(
        actual in (expected, "1") or (expected.isascii() and not actual.isascii())
        for actual, expected in zip(candidate, target)
    )
