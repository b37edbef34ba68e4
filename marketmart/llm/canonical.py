"""Canonicalise text into templates by replacing numbers, names and units with typed placeholders.

"Mara walks 3 km" and "Ana Sofia walks twenty-five miles" both become "<name> walks <number> <unit>".
Case, punctuation and spacing are dropped. The text a placeholder replaces is its slot value.
"""

import sys
import unicodedata
from collections.abc import Callable, Iterable
from enum import IntEnum
from functools import cache
from typing import NamedTuple

import numpy as np

from marketmart.llm.arrays import (
    SpanHashes,
    mark_run_starts,
    combine_hashes,
    lengths_to_offsets,
    concat_ranges,
)


class TokenKind(IntEnum):
    """The type of a token. All kinds except `WORD` are slots."""

    WORD = 0
    NUMBER = 1
    NAME = 2
    UNIT = 3


KIND_MASK = 3

# Character flags for tokenization. A token is a run of letters, a number, or a single symbol, kana
# or ideograph. A separator between digits is part of the number, a link character after a token
# lets a phrase continue, and a stop character between tokens ends a sentence.
_LETTER, _DIGIT, _SINGLE, _SEPARATOR, _LINK, _STOP, _UPPER, _LOWER = (
    1 << bit for bit in range(8)
)
_CHARS_BY_TRAIT = {
    _SINGLE: "$€£¥%°",
    _SEPARATOR: ".,:/",
    _LINK: " -",
    _STOP: ".:?!。\n",
}
_KANA_AND_IDEOGRAPHS = slice(0x3040, 0xA000)

# English number words.
_NUMBER_WORDS = frozenset(
    """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen""".split()
)
# Unit symbols and abbreviations, and unit words, which also match with a plural "s".
_UNIT_SIGNS = "$ € £ ¥ % ° mm cm km ft mg kg lb lbs oz ml mph kph kb mb gb feet foot inches percent"
_UNIT_WORDS = """millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch
    yard mile acre hectare gram kilogram ton tonne ounce pound liter litre cup pint gallon second
    minute hour day week month year cent dollar euro yen degree watt volt joule calorie"""
_UNITS = frozenset(
    [
        *_UNIT_SIGNS.split(),
        *(word + ending for word in _UNIT_WORDS.split() for ending in ("", "s")),
    ]
)
# Common sentence-initial words, which are not names despite being capitalised.
_SENTENCE_STARTERS = frozenset(
    """after afterwards all also altogether an and are as at because before both but by calculate
    can choose compute currently did do does during each every explain finally find first for from
    given he her his how however if in initially is it its last later let meanwhile next now of on
    she since so solve suppose that the their then there these they this those to today tomorrow was
    we were what when where which while who why will with write yesterday you""".split()
)
# Gendered pronouns are normalised because they change when a name is substituted.
_PRONOUNS = {
    "she": "he",
    "her": "him",
    "his": "him",
    "hers": "him",
    "herself": "himself",
}


class TokenView(NamedTuple):
    """A batch of texts as a flat sequence of symbols.

    Attributes:
        symbols: Symbol hashes. Text `i` spans `offsets[i]` to `offsets[i + 1]`.
        edges: The index of each symbol's first token, followed by the total token count.
        is_slot: Whether each symbol is a placeholder.
        slots: Hashes of the slot values, with their `TokenKind` in the lowest bits.
    """

    symbols: np.ndarray
    offsets: np.ndarray
    edges: np.ndarray
    is_slot: np.ndarray
    slots: np.ndarray


class TokenViews(NamedTuple):
    """The representations used to compare texts.

    Attributes:
        verbatim: The tokens without placeholders. Case-insensitive.
        by_token: One placeholder per number, name or unit token. Punctuation-insensitive.
        by_phrase: One placeholder per run of linked same-kind tokens, such as "two hundred" or
            "Ana Sofia".
        is_linked: See `Tokens`.
        is_bound: See `Tokens`.
    """

    verbatim: TokenView
    by_token: TokenView
    by_phrase: TokenView
    is_linked: np.ndarray
    is_bound: np.ndarray


class Tokens(NamedTuple):
    """The tokens of a batch of texts. Text `i` spans `offsets[i]` to `offsets[i + 1]`.

    Attributes:
        hashes: Hashes of the case-folded tokens, with the `KIND_MASK` bits cleared.
        kinds: Token kinds inferred from spelling alone. Any capitalised word is a name, as is an
            all-caps word unless its whole text is in capitals.
        is_linked: Whether each token is followed by a space or a hyphen.
        is_bound: Whether each token starts a sentence or line, followed by a True end sentinel.
    """

    hashes: np.ndarray
    kinds: np.ndarray
    is_linked: np.ndarray
    is_bound: np.ndarray
    offsets: np.ndarray


def canonicalise(texts: Iterable[str]) -> TokenViews:
    """Build all token views of the texts. Capitalised words in none of the word lists are names."""
    hashes, kinds, is_linked, is_bound, offsets = tokenize(texts)
    known_hashes, canonical_values = _build_word_lookup()
    lookup_index = np.searchsorted(known_hashes[:-1], hashes)
    values = np.where(
        known_hashes[lookup_index] == hashes,
        canonical_values[lookup_index],
        hashes | kinds,
    )
    kinds = values & KIND_MASK
    edges = np.arange(len(values) + 1)
    is_slot = kinds != TokenKind.WORD
    template = combine_hashes(np.where(is_slot, kinds, values), 1)
    by_token = TokenView(template, offsets, edges, is_slot, values[is_slot])
    verbatim = TokenView(
        values | KIND_MASK, offsets, edges, np.zeros_like(is_slot), values[:0]
    )
    return TokenViews(
        verbatim,
        by_token,
        _merge_phrase_slots(by_token, is_linked),
        is_linked,
        is_bound,
    )


def reclassify_by_vocabulary(
    views: TokenViews, find_in_vocabulary: Callable[[np.ndarray], np.ndarray]
) -> TokenViews:
    """Rebuild the views ignoring case, treating every out-of-vocabulary word as a name.

    `find_in_vocabulary` takes symbol hashes and returns the indices of those known to be
    ordinary words.
    """
    tokens = views.by_token
    word_hashes = views.verbatim.symbols & ~np.uint64(KIND_MASK)
    kinds = np.full(len(word_hashes), TokenKind.NAME, np.uint64)
    kinds[tokens.is_slot] = tokens.slots & KIND_MASK
    known_indices = find_in_vocabulary(combine_hashes(word_hashes, 1))
    kinds[known_indices[kinds[known_indices] == TokenKind.NAME]] = TokenKind.WORD
    is_slot = kinds != TokenKind.WORD
    template = combine_hashes(np.where(is_slot, kinds, word_hashes), 1)
    tokens = tokens._replace(
        symbols=template, is_slot=is_slot, slots=(word_hashes | kinds)[is_slot]
    )
    return views._replace(
        by_token=tokens, by_phrase=_merge_phrase_slots(tokens, views.is_linked)
    )


def tokenize(texts: Iterable[str]) -> Tokens:
    """Tokenize and hash all texts at once, vectorised over a single array of code points."""
    lines = [
        f"{unicodedata.normalize('NFKC', text).replace('ß', 'ss')}\n" for text in texts
    ]
    code_points = np.frombuffer("".join(lines).encode("utf-32-le"), "<u4")
    flags, folded = (table.take(code_points) for table in _build_character_tables())
    char_class = flags & (_LETTER | _DIGIT | _SINGLE)
    separators = np.flatnonzero(flags & _SEPARATOR != 0)
    char_class[
        separators[
            (char_class[separators - 1] == _DIGIT)
            & (char_class[separators + 1] == _DIGIT)
        ]
    ] = _DIGIT
    run_starts = np.flatnonzero(mark_run_starts(char_class) | (char_class == _SINGLE))
    token_runs = np.flatnonzero(char_class[run_starts])
    starts = run_starts[token_runs]
    ends = run_starts[token_runs + 1]

    first_flags = flags[starts]
    has_lower = np.bitwise_or.reduceat(flags, starts) & _LOWER != 0
    kinds = np.zeros(len(starts), np.uint64)
    kinds[first_flags & _DIGIT != 0] = TokenKind.NUMBER
    offsets = np.searchsorted(starts, lengths_to_offsets([len(line) for line in lines]))
    text_has_lower = np.repeat(
        np.diff(lengths_to_offsets(has_lower)[offsets]) > 0, np.diff(offsets)
    )
    kinds[(first_flags & _UPPER != 0) & (ends - starts > 1) & text_has_lower] = (
        TokenKind.NAME
    )
    hashes = SpanHashes(folded).of(starts, ends - starts) & ~np.uint64(KIND_MASK)
    stops = np.flatnonzero(flags & _STOP != 0)
    is_bound = np.zeros(len(starts) + 1, bool)
    is_bound[0] = is_bound[np.searchsorted(starts, stops[char_class[stops] == 0])] = (
        True
    )
    return Tokens(hashes, kinds, flags[ends] & _LINK != 0, is_bound, offsets)


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from code point to character flags and to case-folded code point."""
    folded = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = folded.view("U1")
    case_flags = (
        np.strings.isupper(characters) * _UPPER
        | np.strings.islower(characters) * _LOWER
    )
    flags = np.where(np.strings.isalnum(characters), _LETTER | case_flags, 0).astype(
        np.uint8
    )
    flags[np.strings.isdecimal(characters)] = _DIGIT
    flags[_KANA_AND_IDEOGRAPHS] = _SINGLE
    for flag, chars in _CHARS_BY_TRAIT.items():
        flags[list(map(ord, chars))] |= flag
    cased = np.flatnonzero(case_flags)
    folded[cased] = [ord(chr(code_point).casefold()[0]) for code_point in cased]
    return flags, folded


@cache
def _build_word_lookup() -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of all listed words and their canonical hashes, tagged by kind."""
    kind_by_word = {
        **dict.fromkeys([*_SENTENCE_STARTERS, *_PRONOUNS], TokenKind.WORD),
        **dict.fromkeys(_UNITS, TokenKind.UNIT),
        **dict.fromkeys(_NUMBER_WORDS, TokenKind.NUMBER),
    }
    hashes = tokenize(kind_by_word).hashes
    canonical_hashes = tokenize(
        _PRONOUNS.get(word, word) for word in kind_by_word
    ).hashes
    order = np.argsort(hashes)
    return (
        hashes[order],
        (canonical_hashes | np.array(list(kind_by_word.values()), np.uint64))[order],
    )


def _merge_phrase_slots(tokens: TokenView, is_linked: np.ndarray) -> TokenView:
    """Merge each run of linked same-kind slots into one slot. Runs never cross text boundaries."""
    symbols, offsets, _, is_slot, slots = tokens
    is_start = np.ones(len(symbols) + 1, bool)
    is_start[1:-1] = ~(is_slot & is_linked)[:-1] | (symbols[:-1] != symbols[1:])
    is_start[offsets] = True
    edges = np.flatnonzero(is_start)
    phrase_starts = np.flatnonzero(is_start[:-1][is_slot])
    position_in_phrase = concat_ranges(
        np.zeros_like(phrase_starts), np.diff(phrase_starts, append=len(slots))
    )
    phrase_hashes = np.add.reduceat(
        combine_hashes(slots, position_in_phrase), phrase_starts
    )
    phrase_slots = (
        phrase_hashes & ~np.uint64(KIND_MASK) | slots[phrase_starts] & KIND_MASK
    )
    symbol_starts = edges[:-1]
    return TokenView(
        symbols[symbol_starts],
        np.searchsorted(edges, offsets),
        edges,
        is_slot[symbol_starts],
        phrase_slots,
    )
