"""Vectorized extraction of dense features for toxicity classification."""

import string
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa

from shopmart.llm.arrays import flatten_bytes, parent_indices
from shopmart.llm.words import Words, hash_spans, hash_windows, mix64

# Common English abusive words by category. Terms in other languages are learned from labelled texts.
LEXICONS = {
    "insult": """
        clown creep disgusting dumb fool freak garbage idiot idiots imbecile jerk loser losers
        moron morons pathetic scum stupid trash ugly useless worthless""",
    "profanity": "ass asshole bastard bitch bullshit crap damn dick fuck fucking piss prick shit",
    "threat": "beat choke destroy die hang hate hurt kill murder punch shoot stab strangle",
}
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = """
    you your yours yourself yourselves u ur du dich dir dein deine euch
    tu toi vous votre tú usted ustedes vosotros"""
# Digits and symbols substituted for letters to evade filters.
LEETSPEAK_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

# Prefix lengths in bytes. Words are matched in full and by these stems, to cover inflected forms.
STEM_BYTES = (5, 7)
# Minimum number of distinct toxic texts for a learned term to count as high-confidence.
_MIN_CONFIDENT_COUNT = 10
_CONTEXT_WINDOW_WORDS = 5
_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + "".join(LEETSPEAK_SUBSTITUTIONS)).encode(),
    (string.ascii_lowercase + "".join(LEETSPEAK_SUBSTITUTIONS.values())).encode(),
)
_BLANK, _MARK, _LETTER, _CAPITAL, _SIGN = range(5)


@cache
def _build_byte_class_table() -> bytes:
    byte_classes = np.full(256, _LETTER, np.uint8)
    byte_classes[: ord(" ") + 1] = _BLANK
    byte_classes[list(string.punctuation.encode())] = _MARK
    byte_classes[list(string.ascii_uppercase.encode())] = _CAPITAL
    byte_classes[list(f"{string.digits}@$".encode())] = _SIGN
    return byte_classes.tobytes()


class TokenizedTexts:
    """Texts tokenized on whitespace and punctuation, with case and leetspeak normalized."""

    def __init__(self, texts: pa.Array):
        self._data, self._offsets = flatten_bytes(texts)
        raw = bytearray(self._data)
        self._kinds = np.frombuffer(raw.translate(_build_byte_class_table()), np.uint8)
        normalized = np.frombuffer(raw.translate(_NORMALIZATION_TABLE), np.uint8)
        lead_positions = np.flatnonzero(self._data[:-1] >= 0xC2)
        lead_byte = self._data[lead_positions]
        next_byte = self._data[lead_positions + 1]
        # Handle multi-byte UTF-8: Latin-1 uppercase and symbols, and dashes and quotes from U+2000.
        upper_positions = lead_positions[(lead_byte == 0xC3) & (next_byte < 0x9F)]
        normalized[upper_positions + 1] |= 0x20
        self._kinds[upper_positions] = _CAPITAL
        for mask, size in (
            (lead_byte == 0xC2, 2),
            ((lead_byte == 0xE2) & (next_byte == 0x80), 3),
        ):
            self._kinds.put(
                lead_positions[mask, None] + np.arange(size), _MARK, mode="clip"
            )
        self._words = Words.where(self._kinds >= _LETTER, normalized, self._offsets)
        self.counts, self.hashes = self._words.counts, self._words.hashes()
        self.rows = parent_indices(self.counts)

    def terms(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word positions and hashes for full words, then for each stem length."""
        yield np.arange(len(self.hashes)), self.hashes
        data = self._words.data
        starts = self._words.starts
        ends = self._words.ends
        for size in STEM_BYTES:
            positions = np.flatnonzero(ends - starts > size)
            yield positions, mix64(
                hash_spans(data, starts[positions], starts[positions] + size)
            )

    def families(self) -> np.ndarray:
        """Return a MinHash of each text's word trigrams, which near-duplicates usually share."""
        trigram_starts = np.flatnonzero(self.rows[:-2] == self.rows[2:])
        min_hashes = np.full(len(self.counts), np.iinfo(np.uint64).max, np.uint64)
        np.minimum.at(
            min_hashes,
            self.rows[trigram_starts],
            hash_windows(self.hashes, trigram_starts, 3),
        )
        return mix64(min_hashes)

    def features(self, term_counts: pd.Series) -> pd.DataFrame:
        """Return one feature row per text. ``term_counts`` maps term hashes to toxic text counts."""
        lexicon, columns = _build_lexicon_lookup(), {}
        indices = lexicon.index.get_indexer(self.hashes)
        lexicon_hits = np.flatnonzero(indices >= 0)
        categories = lexicon.to_numpy()[indices[lexicon_hits]]
        abuse_by_category = {
            name: lexicon_hits[categories == name] for name in LEXICONS
        }
        for size, (positions, term_hashes) in zip(("all", *STEM_BYTES), self.terms()):
            indices = term_counts.index.get_indexer(term_hashes)
            hits = positions[indices >= 0]
            toxic_counts = term_counts.to_numpy()[indices[indices >= 0]]
            abuse_by_category[f"sure by {size} bytes"] = hits[
                toxic_counts >= _MIN_CONFIDENT_COUNT
            ]
            columns[f"evidence by {size} bytes"] = self._per_word(
                hits, np.log2(toxic_counts)
            )
        abuse_positions = np.unique(np.concatenate(list(abuse_by_category.values())))
        pronoun_positions = lexicon_hits[categories == "second person"]
        columns |= {
            name: self._per_word(positions)
            for name, positions in abuse_by_category.items()
        }
        columns |= {
            "abuse": self._per_word(abuse_positions),
            "abusive words": np.bincount(
                self.rows[abuse_positions], minlength=len(self.counts)
            ),
            "second person": self._per_word(pronoun_positions),
            "abuse near second person": self._closeness(
                abuse_positions, pronoun_positions
            ),
            "words": self.counts,
        }
        return pd.DataFrame(columns | self._style(), dtype=float)

    def _per_word(
        self, positions: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(
            self.rows[positions], weights, len(self.counts)
        ) / self.counts.clip(1)

    def _per_byte(self, mask: np.ndarray, span: int = 1) -> np.ndarray:
        """Return matches per byte, counting only those whose ``span`` bytes fit within one text."""
        positions = np.flatnonzero(mask)
        starts = self._offsets[:-1]
        ends = self._offsets[1:]
        match_counts = positions.searchsorted(ends - span + 1) - positions.searchsorted(
            starts
        )
        return match_counts.clip(0) / (ends - starts).clip(1)

    def _closeness(
        self, abuse_positions: np.ndarray, pronoun_positions: np.ndarray
    ) -> np.ndarray:
        """Sum the inverse distances between abusive words and pronouns in the context window."""
        scores = np.zeros(len(self.counts))
        for distance in range(1, _CONTEXT_WINDOW_WORDS + 1):
            for offset in (-distance, distance):
                hits = abuse_positions[
                    np.isin(abuse_positions + offset, pronoun_positions)
                ]
                rows = self.rows[hits][self.rows[hits] == self.rows[hits + offset]]
                scores += np.bincount(rows, minlength=len(scores)) / distance
        return scores

    def _style(self) -> dict[str, np.ndarray]:
        """Compute rates of uppercase, punctuation and three types of word obfuscation."""
        data, byte_classes = self._data, self._kinds
        is_upper = byte_classes == _CAPITAL
        is_letter = (byte_classes == _LETTER) | (byte_classes == _CAPITAL)
        is_emphasis = (data == ord("!")) | (data == ord("?"))
        is_symbol = (byte_classes == _SIGN) | (data == ord("*")) | (data == ord("!"))
        is_repeat = data[1:] == data[:-1]
        is_single = self._words.ends - self._words.starts == 1
        is_spaced = (
            is_single[:-2]
            & is_single[1:-1]
            & is_single[2:]
            & (self.rows[:-2] == self.rows[2:])
        )
        return {
            "capitals": self._per_byte(is_upper),
            "shouting": self._per_byte(
                is_upper[:-2] & is_upper[1:-1] & is_upper[2:], 3
            ),
            "punctuation": self._per_byte(byte_classes == _MARK),
            "emphasis": self._per_byte(is_emphasis),
            "signs in words": self._per_byte(
                is_letter[:-2] & is_symbol[1:-1] & (is_letter | is_symbol)[2:], 3
            ),
            "stretched letters": self._per_byte(
                is_letter[:-2] & is_repeat[:-1] & is_repeat[1:], 3
            ),
            "spaced letters": self._per_word(np.flatnonzero(is_spaced)),
        }


@cache
def _build_lexicon_lookup() -> pd.Series:
    """Build a lookup from word hash to lexicon category."""
    lexicons = {**LEXICONS, "second person": SECOND_PERSON_PRONOUNS}
    tokenized = TokenizedTexts(pa.array(lexicons.values()))
    return pd.Series(np.array(list(lexicons), object)[tokenized.rows], tokenized.hashes)
