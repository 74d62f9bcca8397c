"""Per-task n-gram counting for each pass of the phrase miner.

A phrase is identified by a ``key``: its word count in the high bits, and a hash of its language and
words in the low bits. Each scan reads a few megabytes of text and yields partial counts in
``COUNTS_SCHEMA``, which Spark then sums. Phrases that may appear in the result also carry their
text and are distinguished by it, so a key collision can cause an unnecessary recount but never an
incorrect count.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hourbook.llm.arrays import to_utf8_bytes, factorize, hash_strings, splitmix64
from hourbook.llm.hash_filter import HashFilter
from hourbook.llm.words import split_words

COUNTS_SCHEMA = "key bigint, lang string, phrase string, count bigint"
SIZE_SHIFT = 60

# Characters that end a text segment. Phrases never span segments.
PHRASE_DELIMITERS = ".,;:!?\n\v\f\r"

_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + PHRASE_DELIMITERS).encode(),
    (string.ascii_lowercase + "\n" * len(PHRASE_DELIMITERS)).encode(),
)
# Multiplier that makes keys depend on word order. Any large odd number works.
_HASH_BASE = 0xA24BAED4963EE407


class TokenizedBatch:
    """The words in a batch of ``lang`` and ``text`` rows, with positional access to phrases."""

    def __init__(self, batch: pa.RecordBatch):
        normalized = [
            text.translate(_NORMALIZATION_TABLE)
            for text in to_utf8_bytes(batch["text"])
        ]
        segments = pc.split_pattern(pa.array(normalized, pa.large_string()), "\n")
        self.words, segment_ids = split_words(segments.flatten())
        rows = pc.list_parent_indices(segments).to_numpy()[segment_ids]
        self.langs = batch["lang"].dictionary_encode().take(rows)
        self.word_ids = self.words.indices.to_numpy()
        self.lang_ids = self.langs.indices.to_numpy()
        self._has_next = np.append(segment_ids[1:] == segment_ids[:-1], False)
        self._hashes = hash_strings(self.words.dictionary)

    def single_words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and key of every unigram."""
        starts = np.arange(len(self.words))
        return starts, self._chained(
            hash_strings(self.langs.dictionary)[self.lang_ids], starts, 1
        )

    def can_grow(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Check whether each phrase of ``size`` words is followed by a word in the same segment."""
        return self._has_next[starts + size - 1]

    def grown_keys(self, starts: np.ndarray, keys: np.ndarray, size: int) -> np.ndarray:
        """Return the keys obtained by extending each phrase of ``size`` words with the next word."""
        return self._chained(keys, starts + size, size + 1)

    def spelled_counts(
        self, starts: np.ndarray, keys: np.ndarray, size: int
    ) -> pa.RecordBatch:
        """Return the counts of the given phrases, including their language and text."""
        ids = self._phrase_ids(starts, size)
        counts = np.bincount(ids)
        representatives = np.empty(len(counts), np.int64)
        representatives[ids] = np.arange(len(ids))
        representatives = representatives[counts > 0]
        counts = counts[counts > 0]
        positions = starts[representatives]
        words = [
            self.words.take(positions + offset).cast(pa.string())
            for offset in range(size)
        ]
        phrases = pc.binary_join_element_wise(*words, " ")
        return _counts(
            keys[representatives],
            counts,
            self.langs.take(positions).cast(pa.string()),
            phrases,
        )

    def _phrase_ids(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Encode phrases as compact, collision-free ids by treating their word ids as digits."""
        base = len(self._hashes)
        ids = self.lang_ids[starts].astype(np.int64)
        id_bound = len(self.langs.dictionary)
        for offset in range(size):
            if id_bound * base >= 2**63:
                ids, id_bound = factorize(ids), len(ids)
            ids = ids * base + self.word_ids[starts + offset]
            id_bound = id_bound * base
        return ids if id_bound <= 2 * len(ids) else factorize(ids)

    def _chained(
        self, keys: np.ndarray, positions: np.ndarray, size: int
    ) -> np.ndarray:
        hashes = splitmix64(keys * _HASH_BASE + self._hashes[self.word_ids[positions]])
        return hashes >> 64 - SIZE_SHIFT | size << SIZE_SHIFT


def scan_sample(tokens: TokenizedBatch, max_words: int) -> Iterator[pa.RecordBatch]:
    """Count all phrases of up to ``max_words`` words by key."""
    starts, keys = tokens.single_words()
    for size in range(1, max_words + 1):
        yield _counts(*np.unique_counts(keys))
        can_extend = tokens.can_grow(starts, size) & (size < max_words)
        starts, keys = starts[can_extend], tokens.grown_keys(
            starts[can_extend], keys[can_extend], size
        )


def scan_with_border(
    tokens: TokenizedBatch, max_words: int, proposed: HashFilter
) -> Iterator[pa.RecordBatch]:
    """Count the candidate phrases in ``proposed`` by text, and their negative border by key.

    The negative border consists of non-candidate phrases whose subphrases are all candidates. It is
    too large to enumerate, so its members are detected during the scan. The empty phrase carries
    the total word count per language.
    """
    starts, keys = tokens.single_words()
    lang_counts = pc.value_counts(tokens.langs)
    langs = lang_counts.field("values").cast(pa.string())
    totals = lang_counts.field("counts")
    yield _counts(
        np.zeros(len(langs), np.uint64), totals, langs, pa.repeat("", len(langs))
    )
    for size in range(1, max_words + 1):
        is_candidate = proposed.holds(keys)
        yield _counts(*np.unique_counts(keys[~is_candidate]))
        starts = starts[is_candidate]
        keys = keys[is_candidate]
        yield tokens.spelled_counts(starts, keys, size)
        next_is_candidate = np.diff(starts, append=-1) == 1
        can_extend = (
            tokens.can_grow(starts, size) & next_is_candidate & (size < max_words)
        )
        starts, keys = starts[can_extend], tokens.grown_keys(
            starts[can_extend], keys[can_extend], size
        )


def scan_around(
    tokens: TokenizedBatch, sizes: range, failed: HashFilter, known: HashFilter
) -> Iterator[pa.RecordBatch]:
    """Count, by text, phrases of the given sizes that equal or contain a phrase in ``failed``.

    ``failed`` holds the misses: negative border phrases that turned out to be frequent. ``known``
    holds all phrases found frequent so far, including misses. A phrase outside ``known`` that
    contains no miss is infrequent, so every phrase containing it is pruned.
    """
    starts, keys = tokens.single_words()
    contains_miss = np.zeros(len(starts), bool)
    for size in range(1, sizes.stop):
        candidate_indices = np.flatnonzero(contains_miss | known.holds(keys))
        starts = starts[candidate_indices]
        keys = keys[candidate_indices]
        contains_miss = contains_miss[candidate_indices] | failed.holds(keys)
        if size in sizes:
            yield tokens.spelled_counts(
                starts[contains_miss], keys[contains_miss], size
            )
        next_is_candidate = np.diff(starts, append=-1) == 1
        can_extend = (
            tokens.can_grow(starts, size) & next_is_candidate & (size + 1 < sizes.stop)
        )
        contains_miss = (contains_miss | np.roll(contains_miss, -1))[can_extend]
        starts, keys = starts[can_extend], tokens.grown_keys(
            starts[can_extend], keys[can_extend], size
        )


def _counts(
    keys: np.ndarray,
    counts: np.ndarray | pa.Array,
    langs: pa.Array | None = None,
    phrases: pa.Array | None = None,
) -> pa.RecordBatch:
    if phrases is None:
        langs = phrases = pa.nulls(len(keys), pa.string())
    columns = {
        "key": keys.view(np.int64),
        "lang": langs,
        "phrase": phrases,
        "count": counts,
    }
    return pa.record_batch(columns)
