"""Porter stemmer, as published in M. F. Porter, "An algorithm for suffix stripping", Program 14(3), 1980.

The rules use a word's *consonant-vowel pattern*: ``v`` for each vowel and ``c`` for each consonant. A stem's
*measure* is the number of vowel-to-consonant transitions in it.
"""

# Suffix-to-replacement mappings for steps 1a, 2, 3 and 4 of the paper.
PLURALS = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
DERIVATIONS = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
ENDINGS = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)

_LONGEST_SUFFIX = max(map(len, DOUBLE_SUFFIXES))


def stem(word: str) -> str:
    """Return the stem of a lowercase word. Characters other than a, e, i, o, u and y count as consonants."""
    if len(word) <= 2 or not "a" <= word[-1] <= "z":
        return word
    word = _replace_suffix(word, PLURALS, least_measure=0)
    word = _strip_participle(word)
    if word.endswith("y") and "v" in _consonant_vowel_pattern(word[:-1]):
        word = word[:-1] + "i"
    word = _replace_suffix(word, DOUBLE_SUFFIXES, least_measure=1)
    word = _replace_suffix(word, DERIVATIONS, least_measure=1)
    if not word.endswith("ion") or word.endswith(("sion", "tion")):
        word = _replace_suffix(word, ENDINGS, least_measure=2)
    return _normalize_ending(word)


def _consonant_vowel_pattern(word: str) -> str:
    pattern = []
    letter_type = "v"
    for letter in word:
        letter_type = (
            "v" if letter in "aeiou" or (letter == "y" and letter_type == "c") else "c"
        )
        pattern.append(letter_type)
    return "".join(pattern)


def _measure(word: str) -> int:
    return _consonant_vowel_pattern(word).count("vc")


def _is_short(word: str) -> bool:
    """Check for a stem that needs a final e, like "hop" or "fil": measure 1 and a CVC ending whose last letter is not w, x or y."""
    return (
        _measure(word) == 1
        and _consonant_vowel_pattern(word).endswith("cvc")
        and word[-1] not in "wxy"
    )


def _replace_suffix(word: str, table: dict[str, str], least_measure: int) -> str:
    """Replace the longest matching suffix if the stem's measure is at least ``least_measure``. No other rule is tried."""
    for stem_len in range(max(len(word) - _LONGEST_SUFFIX, 0), len(word)):
        if word[stem_len:] in table:
            return (
                word[:stem_len] + table[word[stem_len:]]
                if _measure(word[:stem_len]) >= least_measure
                else word
            )
    return word


def _strip_participle(word: str) -> str:
    if word.endswith("eed"):
        return word[:-1] if _measure(word[:-3]) else word
    base = word[:-2] if word.endswith("ed") else word.removesuffix("ing")
    if base == word or "v" not in _consonant_vowel_pattern(base):
        return word
    if base.endswith(("at", "bl", "iz")) or _is_short(base):
        return base + "e"
    if (
        base.endswith(base[-1] * 2)
        and _consonant_vowel_pattern(base).endswith("c")
        and base[-1] not in "lsz"
    ):
        return base[:-1]
    return base


def _normalize_ending(word: str) -> str:
    if word.endswith("e") and _measure(word[:-1]) and not _is_short(word[:-1]):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word
