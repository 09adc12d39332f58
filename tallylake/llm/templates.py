"""Normalise texts to templates with typed slots for numbers, units and names, ignoring case and punctuation."""

import unicodedata

import numpy as np
import pyarrow as pa

from tallylake.llm.text import DIGIT, Lexicon, SpanHashes, Tokens, to_list_array

LITERAL, NUMBER, UNIT, NAME = range(4)

# English number words.
_NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
    "eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen"
).split()
# Units of length, mass, volume, time and money: those with regular plurals, then other forms and symbols.
_REGULAR_UNITS = (
    "millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile milligram gram kilogram "
    "ounce pound ton tonne milliliter millilitre liter litre cup pint quart gallon second minute hour day week month "
    "year cent dollar euro peso rupee degree"
).split()
_OTHER_UNITS = "inch inches foot feet mm cm m km ft mg g kg oz lb lbs ml mph kph percent yen % ° $ € £ ¥".split()
# Common English sentence openers, which should not be treated as names when capitalised.
_COMMON_WORDS = (
    "a after all an and answer are as at before but by calculate compute do does each every find for from given how "
    "if in is it of on or question so solve suppose that the then there these they this to we what when where which "
    "while who why with you"
).split()
_COMMON_WORD_CLASS = 3
# Gendered English pronouns, which may change when a name is substituted.
_PRONOUNS = "he she him his her hers himself herself".split()
_PRONOUN_CLASS = 4


def _is_single_char_token(character: str) -> bool:
    """Return whether the character is a unit symbol or a letter from a script written without spaces."""
    return character in "%°$€£¥" or (
        character.isalpha() and unicodedata.east_asian_width(character) == "W"
    )


def slot_lexicon() -> Lexicon:
    units = [*_REGULAR_UNITS, *(unit + "s" for unit in _REGULAR_UNITS), *_OTHER_UNITS]
    return Lexicon(
        [_NUMBER_WORDS, units, _COMMON_WORDS, _PRONOUNS], _is_single_char_token
    )


def _number_continuation_mask(tokens: Tokens, classes: np.ndarray) -> np.ndarray:
    """Return indices of tokens that continue a number, e.g. the last in "twenty-five", "2 million", "3/4" or "10:30"."""
    candidates = np.flatnonzero((classes[:-1] == NUMBER) & (classes[1:] == NUMBER)) + 1
    candidates = candidates[
        tokens.starts[candidates] == tokens.ends[candidates - 1] + 1
    ]
    separators = tokens.characters.codes[tokens.starts[candidates] - 1]
    is_digit_separator, is_word_separator = (
        np.isin(separators, [*map(ord, chars)]) for chars in ("/:", " -")
    )
    return candidates[
        np.where(
            tokens.kinds[candidates] == DIGIT, is_digit_separator, is_word_separator
        )
    ]


class Templates:
    """Tokens and slot types for a batch of texts.

    A name is a capitalised word that belongs to no other token class. Token types are context-independent, so a
    passage has the same template wherever it appears. A multi-word number is merged into one slot, and all
    gendered pronouns are normalised to the same symbol.
    """

    def __init__(self, texts: pa.Array, lexicon: Lexicon):
        self.tokens = tokens = Tokens(texts, _is_single_char_token)
        classes = np.where(
            tokens.kinds == DIGIT, np.int8(NUMBER), lexicon.classes(tokens)
        )
        if len(continuations := _number_continuation_mask(tokens, classes)):
            tokens.join(continuations)
            classes = np.delete(classes, continuations)
        is_capitalised = tokens.characters.mapped(str.isupper, bool, tokens.starts)
        is_capitalised &= tokens.characters.mapped(str.islower, bool, tokens.starts + 1)
        self.types = np.where(
            classes == 0,
            is_capitalised * np.int8(NAME),
            classes * (classes < _COMMON_WORD_CLASS),
        )
        word_hashes = np.where(
            classes == _PRONOUN_CLASS, np.uint64(_PRONOUN_CLASS), tokens.hashes
        )
        self.symbols = np.where(
            self.types == LITERAL, word_hashes, self.types.astype(np.uint64)
        )
        self.verbatim = SpanHashes(tokens.hashes)
        self._canonical = SpanHashes(self.symbols)
        self._slots_before = np.append(0, np.cumsum(self.types != LITERAL))

    def window_keys(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of window starts and hash keys, with one entry per key.

        Every window gets a template key. Windows that are mostly slots also get a verbatim key, so copies are
        still detected in plain lists of values, or when title case makes ordinary words look like names.
        """
        slot_heavy = np.flatnonzero(
            2 * (self._slots_before[ends] - self._slots_before[starts]) > ends - starts
        )
        keys = np.append(
            self._canonical.between(starts, ends),
            self.verbatim.between(starts[slot_heavy], ends[slot_heavy]),
        )
        return np.append(starts, starts[slot_heavy]), keys.view(np.int64)

    def slots(
        self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray
    ) -> pa.ListArray:
        """Return the ``values`` of each window's slot tokens, or an empty list if its key is verbatim."""
        ends = np.where(
            keys == self.verbatim.between(starts, ends).view(np.int64), starts, ends
        )
        return _gather_ranges(
            values[self.types != LITERAL],
            self._slots_before[starts],
            self._slots_before[ends],
        )

    def literals(
        self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.ListArray:
        """Return the ``values`` of each window's literal (non-slot) tokens."""
        literal_starts = starts - self._slots_before[starts]
        literal_ends = ends - self._slots_before[ends]
        return _gather_ranges(
            values[self.types == LITERAL], literal_starts, literal_ends
        )


def _gather_ranges(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    counts = ends - starts
    window_ids = np.repeat(np.arange(len(starts)), counts)
    indices = np.arange(len(window_ids)) + (ends - np.cumsum(counts))[window_ids]
    return to_list_array(pa.array(values[indices]), window_ids, len(starts))
