"""Train the two zstandard dictionaries for :mod:`toxicity` on bounded samples of each class.

Most of the text in a toxic document is non-toxic. zstandard's built-in trainer selects frequent
strings, so it would fill both dictionaries with different samples of that text, and the noise would
outweigh the few words that matter. This trainer also uses greedy coverage (Liao, Petri, Moffat and
Wirth, "Effective Construction of Relative Lempel-Ziv Dictionaries", WWW 2016), but selects strings
that discriminate between the classes.
"""

import heapq
from array import array
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import accumulate

# Minimum length in bytes of a dictionary match used by the compressor.
MIN_MATCH = 6
MAX_DICTIONARY_BYTES = 1 << 16
# Word separator, sized so that a whole-word match saves more than a longer word's suffix does.
GAP = b"  "
# A stem is discriminative if it is this many times as likely in toxic text as in non-toxic text.
MIN_ODDS = 30

_MAX_WORD_BYTES = 28
_UNSEEN_COUNT = 0.25
_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)


def tokenize(text: str) -> list[bytes]:
    """Split text into lowercase UTF-8 words, treating ASCII punctuation as whitespace."""
    return text.lower().encode().translate(_PUNCTUATION_TO_SPACE).split()


def train_dictionaries(
    toxic: Sequence[str], nontoxic: Sequence[str]
) -> tuple[bytes, bytes]:
    """Return the raw contents of the toxic and non-toxic dictionaries.

    The toxic dictionary holds words from toxic texts that have a discriminative stem. The
    non-toxic one holds substrings of non-toxic texts that also match those words, which prevents
    false positives on similar words. These substrings occur in toxic texts too, so they are
    appended to the toxic dictionary, giving them the same offsets and encoding cost in both.
    """
    nontoxic_vocab = _Vocabulary(nontoxic)
    toxic_content = _pack_dictionary(
        _select_discriminative_words(toxic, nontoxic_vocab)
    )
    toxic_words = set(toxic_content.split(b"\0"))
    toxic_substrings = {
        substring for word in toxic_words for substring in _substrings(word)
    }
    overlaps = Counter()
    for word, count in zip(nontoxic_vocab.words, nontoxic_vocab.counts, strict=True):
        # Labels are noisy, so a word stays toxic even if a few non-toxic texts contain it.
        if word in toxic_words:
            continue
        last_stop = 0
        for start in range(len(word) - MIN_MATCH + 1):
            stop = start + MIN_MATCH - 1
            while stop < len(word) and word[start : stop + 1] in toxic_substrings:
                stop += 1
            if stop - start >= MIN_MATCH and stop > last_stop:
                overlaps[word[start:stop]] += count
                last_stop = stop
    shared_content = _pack_dictionary(sorted(overlaps, key=lambda s: (-overlaps[s], s)))
    return toxic_content + shared_content, shared_content


class _Vocabulary:
    """Words and their document frequencies, sorted so stem lookups need no separate index."""

    def __init__(self, texts: Sequence[str]) -> None:
        counts = Counter(word for text in texts for word in _padded_words(text))
        self.n_texts = len(texts)
        self.words = sorted(counts)
        self.counts = [counts[word] for word in self.words]
        self._before = array("q", accumulate(self.counts, initial=0))

    def with_stem(self, stem: bytes) -> slice:
        return slice(
            bisect_left(self.words, stem), bisect_left(self.words, stem + b"\xff")
        )

    def count(self, stem: bytes) -> int:
        word_range = self.with_stem(stem)
        return self._before[word_range.stop] - self._before[word_range.start]


def _find_discriminative_stems(
    toxic: _Vocabulary, nontoxic: _Vocabulary
) -> dict[bytes, list[bytes]]:
    """Map each stem that recurs in toxic texts and meets :data:`MIN_ODDS` to its words."""
    scale = max(nontoxic.n_texts, MIN_ODDS) / max(toxic.n_texts, 1)
    stems = {}
    prev_word = b""
    for word in toxic.words:
        for stem in _stems(word):
            if prev_word.startswith(stem):
                continue
            if (count := toxic.count(stem)) < 2:
                break
            if count * scale >= MIN_ODDS * (nontoxic.count(stem) + _UNSEEN_COUNT):
                stems[stem] = toxic.words[toxic.with_stem(stem)]
        prev_word = word
    return stems


def _select_discriminative_words(
    texts: Sequence[str], nontoxic: _Vocabulary
) -> Iterable[bytes]:
    """Greedily select stems by marginal coverage of the toxic texts and return their words.

    A text's weight is halved for each selected stem it contains, so rare words that merely
    co-occur with toxic words are skipped. Rare variants of toxic words are added afterwards: words
    that appear in no non-toxic text and share a prefix with at least two selected words.
    """
    toxic = _Vocabulary(texts)
    words_by_stem = _find_discriminative_stems(toxic, nontoxic)
    inverted_index = {word: [] for words in words_by_stem.values() for word in words}
    for text_id, text in enumerate(texts):
        for word in inverted_index.keys() & _padded_words(text):
            inverted_index[word].append(text_id)

    heap = [(-len(texts), len(stem), stem) for stem in words_by_stem]
    heapq.heapify(heap)
    weights, selected = [1.0] * len(texts), {}
    while heap:
        _, size, stem = heapq.heappop(heap)
        new_words = [word for word in words_by_stem[stem] if word not in selected]
        text_ids = {text_id for word in new_words for text_id in inverted_index[word]}
        gain = sum(weights[text_id] for text_id in text_ids)
        if gain < 2:
            continue
        if heap and gain < -heap[0][0]:
            heapq.heappush(heap, (-gain, size, stem))
            continue
        selected.update(dict.fromkeys(new_words))
        for text_id in text_ids:
            weights[text_id] /= 2
    for prefix, size in Counter(
        word[: len(GAP) + MIN_MATCH] for word in selected
    ).items():
        if size >= 2:
            variants = toxic.words[toxic.with_stem(prefix)]
            selected.update(dict.fromkeys(v for v in variants if not nontoxic.count(v)))
    return selected


def _padded_words(text: str) -> set[bytes]:
    return {(GAP + word + GAP)[:_MAX_WORD_BYTES] for word in set(tokenize(text))}


def _stems(word: bytes) -> Iterable[bytes]:
    return (word[:stop] for stop in range(MIN_MATCH, len(word) + 1))


def _substrings(word: bytes) -> Iterable[bytes]:
    return (stem for start in range(len(word)) for stem in _stems(word[start:]))


def _pack_dictionary(entries: Iterable[bytes]) -> bytes:
    """Join entries, given in priority order, with a NUL byte, which never occurs in a window."""
    return bytes(8) + b"\0".join(entries)[:MAX_DICTIONARY_BYTES] + bytes(8)
