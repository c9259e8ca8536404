"""Normalize texts into templates: token sequences in which numbers, names and units are replaced by typed slots.

"Ana walks 3 km" and "Bo walks 12.5 miles" both become ``<name> walks <number> <unit>``. Case, punctuation and
whitespace are otherwise ignored. Tokens are represented as 64-bit hashes.

A value spanning several *words*, such as "Ann Lee" or "twenty-five", is a single token. Names are detected by
capitalization. In a sentence with no capitalized words, words outside the search vocabulary are treated as names.
"""

import unicodedata
from collections.abc import Callable

import numpy as np

from starweave.llm.text import (
    CodePointBuffer,
    SpanHasher,
    is_letter_or_mark,
    runs,
    mix64,
)

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
"""
# Units of length, mass, volume, time, speed, currency and temperature. Unit names also match with a plural "s".
UNIT_SYMBOLS = "mm cm m km ft yd mi mg g kg lb lbs oz ml l ms sec min hr mph kph usd eur gbp feet inches $ € £ ¥ ₹ % °"
UNIT_NAMES = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch foot yard mile
    gram kilogram ounce pound ton tonne milliliter liter millilitre litre cup pint gallon
    second minute hour day week month year cent dollar euro rupee yen percent degree celsius fahrenheit
"""
# Words that commonly start sentences and questions, so capitalization does not mark them as names.
SENTENCE_STARTERS = """
    a after all an and are as at before but by calculate can did do does each every find for from given he her his
    how i if in is it its of on she so suppose that the their then there these they this to was we what when where
    which who why will with you
"""

# Characters that terminate a line, a sentence or a label such as "Question:".
SENTENCE_ENDS = "\n.!?:。！？："
# Longer sequences of names are assumed to be headings or lists.
MAX_WORDS_PER_SLOT = 4

_LETTER, _DIGIT, _SINGLE = 1, 2, 3
_NUMBER, _UNIT, _NAME = mix64(np.arange(1, 4, dtype=np.uint64))


def _classify_character(character: str) -> int:
    """Return the character class. Unit symbols and letters of scripts written without spaces are standalone tokens."""
    if is_letter_or_mark(character):
        return _SINGLE if unicodedata.east_asian_width(character) == "W" else _LETTER
    if character.isdigit():
        return _DIGIT
    return _SINGLE if character in UNIT_SYMBOLS.split() else 0


class _Lexicon:
    """A word set with lookup by hash. A prefilter on the top 16 bits rejects most non-members before the exact lookup."""

    def __init__(self, words: list[str]):
        code_points = CodePointBuffer([" ".join(words).encode()])
        self._hashes = code_points.caseless_hashes()(
            *runs(~code_points.map(str.isspace))
        )

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        prefilter = np.zeros(1 << 16, bool)
        prefilter[self._hashes >> np.uint64(48)] = True
        is_member = prefilter[(hashes >> np.uint64(48)).view(np.int64)]
        is_member[is_member] = np.isin(hashes[is_member], self._hashes)
        return is_member


_NUMBER_WORDS = _Lexicon(NUMBER_WORDS.split())
_UNITS = _Lexicon(
    UNIT_SYMBOLS.split()
    + [name + suffix for name in UNIT_NAMES.split() for suffix in ("", "s")]
)
_SENTENCE_STARTERS = _Lexicon(SENTENCE_STARTERS.split())


class Templates:
    """Template tokens for a batch of texts, flattened into one sequence.

    ``text`` is the index of each token's text and ``place`` is its position in that text. ``start`` and ``end`` are
    code point offsets. ``slot`` is the hash of a slot's value, or 0 for other tokens, whose hash is in ``literal``.
    ``is_sought`` tests whether literal hashes are in the search vocabulary; if omitted, names must be capitalized.
    """

    def __init__(
        self,
        texts: list[bytes],
        is_sought: Callable[[np.ndarray], np.ndarray] | None = None,
    ):
        code_points = CodePointBuffer(texts)
        char_classes = code_points.map(_classify_character, np.uint8)
        between_digits = (
            np.flatnonzero((char_classes[:-2] == _DIGIT) & (char_classes[2:] == _DIGIT))
            + 1
        )
        char_classes[
            between_digits[np.isin(code_points.codes[between_digits], list(b".,/:"))]
        ] = _DIGIT
        boundaries = np.flatnonzero(
            (char_classes != np.roll(char_classes, 1)) | (char_classes == _SINGLE)
        )
        start_indices = np.flatnonzero(char_classes[boundaries])
        starts = boundaries[start_indices]
        ends = boundaries[start_indices + 1]

        word_hashes = code_points.caseless_hashes()(starts, ends)
        is_upper = code_points.map(str.isupper)
        is_title_case = is_upper[starts] & (~is_upper[ends - 1] | (ends - starts == 1))
        canonical = word_hashes.copy()
        canonical[is_title_case & ~_SENTENCE_STARTERS.holds(word_hashes)] = _NAME
        canonical[_UNITS.holds(word_hashes)] = _UNIT
        canonical[
            (char_classes[starts] == _DIGIT) | _NUMBER_WORDS.holds(word_hashes)
        ] = _NUMBER

        sentence_breaks = np.flatnonzero(
            code_points.map(SENTENCE_ENDS.__contains__) & (char_classes == 0)
        )
        self._opens_sentence = np.zeros(len(starts) + 1, bool)
        self._opens_sentence[np.append(0, np.searchsorted(starts, sentence_breaks))] = (
            True
        )
        if is_sought:
            sentence_bounds = np.flatnonzero(self._opens_sentence)
            is_uncased = np.repeat(
                ~np.logical_or.reduceat(is_upper[starts], sentence_bounds[:-1]),
                np.diff(sentence_bounds),
            )
            name_candidates = np.flatnonzero(
                is_uncased
                & (canonical == word_hashes)
                & (char_classes[starts] == _LETTER)
            )
            canonical[
                name_candidates[~is_sought(word_hashes[name_candidates].view(np.int64))]
            ] = _NAME

        is_continuation = _is_slot_continuation(
            code_points.codes, starts, ends, canonical
        ) & (char_classes[starts] == _LETTER)
        first_words = np.flatnonzero(
            ~_short_run_mask(is_continuation, MAX_WORDS_PER_SLOT - 1)
        )
        n_words = np.diff(first_words, append=len(starts))
        self._token_of_word = np.repeat(np.arange(len(first_words)), n_words)
        self._text_of_word = code_points.text_at(starts)
        self._verbatim = SpanHasher(word_hashes)
        self.words = np.bincount(self._text_of_word, minlength=len(texts))

        self.text = self._text_of_word[first_words]
        self.sizes = np.bincount(self.text, minlength=len(texts))
        self.place = np.arange(len(first_words)) - np.repeat(
            np.cumsum(self.sizes) - self.sizes, self.sizes
        )
        text_offsets = np.repeat(code_points.bounds[:-1], self.sizes)
        self.start = starts[first_words] - text_offsets
        self.end = ends[first_words + n_words - 1] - text_offsets
        self._is_literal = (canonical == word_hashes)[first_words]
        self.literal = word_hashes[first_words] * self._is_literal
        self.slot = np.zeros(len(first_words), np.uint64)
        slot_indices = np.flatnonzero(~self._is_literal)
        self.slot[slot_indices] = self._verbatim(
            first_words[slot_indices], first_words[slot_indices] + n_words[slot_indices]
        )
        self._literals_before = np.append(0, np.cumsum(self._is_literal))
        self._canonical = SpanHasher(canonical[first_words])

    def windows(
        self, size: int, min_literals: int, extend: bool
    ) -> tuple[np.ndarray, ...]:
        """Return (first token, token count, hash, is_template) for the sliding windows within each text.

        Each window of ``size`` words is hashed verbatim, and each window of ``size`` tokens containing a slot is hashed
        as a template. A template needs ``min_literals`` literals, or it would match any list of names or numbers. With
        ``extend``, windows with fewer literals expand into neighboring tokens. Without it, a window too short for a
        template must span a whole line or sentence.
        """
        word_starts = _find_window_starts(self._text_of_word, size)
        if size < min_literals and not extend:
            word_starts = word_starts[
                self._opens_sentence[word_starts]
                & self._opens_sentence[word_starts + size]
            ]
        first_tokens = self._token_of_word[word_starts]
        last_tokens = self._token_of_word[word_starts + size - 1]
        token_starts = _find_window_starts(self.text, size)
        n_literals = (
            self._literals_before[token_starts + size]
            - self._literals_before[token_starts]
        )
        template_starts = token_starts[
            (n_literals < size) & (n_literals >= min_literals)
        ]
        parts = [
            (
                first_tokens,
                last_tokens - first_tokens + 1,
                self._verbatim(word_starts, word_starts + size),
            ),
            (
                template_starts,
                np.full(len(template_starts), size),
                self._canonical(template_starts, template_starts + size),
            ),
        ]
        if extend:
            starts_to_extend = token_starts[n_literals < min(size, min_literals)]
            parts += [
                self._forwards(starts_to_extend, size, min_literals),
                self._backwards(starts_to_extend, size, min_literals),
            ]
        window_starts, lengths, hashes = map(np.concatenate, zip(*parts))
        return (
            window_starts,
            lengths,
            hashes.view(np.int64),
            np.arange(len(window_starts)) >= len(word_starts),
        )

    def _forwards(
        self, window_starts: np.ndarray, size: int, min_literals: int
    ) -> tuple[np.ndarray, ...]:
        """Extend windows forward until they contain ``min_literals`` literals, and return (first token, token count, hash).

        A window that starts with a slot reports only its original tokens: wherever it matches, the next window matches
        the rest. This keeps the cost of a long list of numbers linear rather than quadratic.
        """
        literal_indices = np.flatnonzero(self._is_literal)
        window_starts = window_starts[
            self._literals_before[window_starts] + min_literals <= len(literal_indices)
        ]
        last_tokens = literal_indices[
            self._literals_before[window_starts] + min_literals - 1
        ]
        in_same_text = self.text[last_tokens] == self.text[window_starts]
        window_starts = window_starts[in_same_text]
        extended_ends = last_tokens[in_same_text] + 1
        return (
            window_starts,
            np.where(
                self._is_literal[window_starts], extended_ends - window_starts, size
            ),
            self._canonical(window_starts, extended_ends),
        )

    def _backwards(
        self, window_starts: np.ndarray, size: int, min_literals: int
    ) -> tuple[np.ndarray, ...]:
        """Like ``_forwards``, but extend backward, which also covers the slots after a text's last literals.

        Windows that end with a literal are skipped because ``_forwards`` already produces their templates.
        """
        window_starts = window_starts[
            ~self._is_literal[window_starts + size - 1]
            & (self._literals_before[window_starts + size] >= min_literals)
        ]
        extended_starts = np.flatnonzero(self._is_literal)[
            self._literals_before[window_starts + size] - min_literals
        ]
        in_same_text = self.text[extended_starts] == self.text[window_starts]
        window_starts = window_starts[in_same_text]
        extended_starts = extended_starts[in_same_text]
        return (
            window_starts,
            np.full(len(window_starts), size),
            self._canonical(extended_starts, window_starts + size),
        )


def _is_slot_continuation(
    code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray, canonical: np.ndarray
) -> np.ndarray:
    """Return a mask of the names and numbers that follow a word of the same type after a single space or hyphen."""
    candidates = np.flatnonzero(canonical[1:] == canonical[:-1]) + 1
    candidates = candidates[
        np.isin(canonical[candidates], [_NAME, _NUMBER])
        & (starts[candidates] == ends[candidates - 1] + 1)
    ]
    is_continuation = np.zeros(len(starts), bool)
    is_continuation[candidates] = np.isin(
        code_points[ends[candidates - 1]], list(b" -")
    )
    return is_continuation


def _short_run_mask(mask: np.ndarray, max_length: int) -> np.ndarray:
    starts, ends = runs(mask)
    filtered_mask = mask.copy()
    filtered_mask[mask] = np.repeat(ends - starts <= max_length, ends - starts)
    return filtered_mask


def _find_window_starts(group_ids: np.ndarray, size: int) -> np.ndarray:
    """Return the start of every window of ``size`` entries within a single group. ``group_ids`` must be sorted ascending."""
    end_group_ids = group_ids[size - 1 :]
    return np.flatnonzero(group_ids[: len(end_group_ids)] == end_group_ids)
