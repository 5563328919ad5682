"""Normalisation and matching of manually entered Portuguese text."""

import re
from collections.abc import Collection

from ledgerloom.functions.sql import literal
from ledgerloom.rules import REGEX_PREFIX

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Maps each unaccented uppercase letter to its accented variants.
ACCENTS = {
    "A": "ÁÀÂÃÄ",
    "E": "ÉÈÊË",
    "I": "ÍÌÎÏ",
    "O": "ÓÒÔÕÖ",
    "U": "ÚÙÛÜ",
    "C": "Ç",
    "N": "Ñ",
}

_ACCENTED_CHARS = "".join(ACCENTS.values())
_UNACCENTED_CHARS = "".join(
    unaccented * len(accented) for unaccented, accented in ACCENTS.items()
)
_STRIP_ACCENTS_TABLE = str.maketrans(
    _ACCENTED_CHARS + _ACCENTED_CHARS.lower(),
    _UNACCENTED_CHARS + _UNACCENTED_CHARS.lower(),
)


def _trim_expr(text: str) -> str:
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def _starts_with_visible_ascii(text: str) -> str:
    return f"{text} >= '!' AND {text} < '~'"


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing whitespace from ``text``, including tabs and non-breaking spaces.

    Trimming a character set is slow, so strings that start and end with visible ASCII skip the trim.
    """
    last_byte = f"substring(binary({text}), -1)"
    return f"IF({_starts_with_visible_ascii(text)} AND {last_byte} > X'20' AND {last_byte} < X'7F', {text}, {_trim_expr(text)})"


def is_blank(text: str) -> str:
    """Check whether ``text`` is null, empty or only whitespace."""
    return f"coalesce(NOT ({_starts_with_visible_ascii(text)}) AND {_trim_expr(text)} = '', true)"


def normalise_text(text: str) -> str:
    """Trim and uppercase ``text`` and remove its accents. Null becomes the empty string."""
    return f"coalesce(translate(upper({strip_whitespace(text)}), '{_ACCENTED_CHARS}', '{_UNACCENTED_CHARS}'), '')"


def contains_any_phrase(upper_text: str, phrases: Collection[str]) -> str:
    """Check whether uppercase text contains any of the phrases, ignoring accents. The result is never null.

    Literal phrases are matched with an accent-insensitive pattern, which is several times cheaper than
    removing accents from every value. Regular expressions are matched against the output of ``normalise_text``.
    """
    regexes = [
        phrase.removeprefix(REGEX_PREFIX)
        for phrase in phrases
        if phrase.startswith(REGEX_PREFIX)
    ]
    patterns_by_text = {
        upper_text: [
            _accent_insensitive_pattern(phrase)
            for phrase in phrases
            if not phrase.startswith(REGEX_PREFIX)
        ],
        normalise_text(upper_text): [
            f"(?iu:{regex.translate(_STRIP_ACCENTS_TABLE)})" for regex in regexes
        ],
    }
    predicates = [
        f"coalesce({text} RLIKE {literal('|'.join(patterns))}, false)"
        for text, patterns in patterns_by_text.items()
        if patterns
    ]
    return f"({' OR '.join(predicates)})" if predicates else "false"


def _accent_insensitive_pattern(phrase: str) -> str:
    normalised_phrase = (
        phrase.strip(WHITE_SPACE).upper().translate(_STRIP_ACCENTS_TABLE)
    )
    return "".join(
        f"[{char}{ACCENTS[char]}]" if char in ACCENTS else re.escape(char)
        for char in normalised_phrase
    )
