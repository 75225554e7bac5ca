"""A byte-level BPE tokenizer loaded from a ``tokenizer.json`` definition.

See Sennrich, Haddow and Birch, "Neural Machine Translation of Rare Words with Subword Units", ACL
2016, and Radford et al., "Language Models are Unsupervised Multitask Learners", 2019.
"""

import json
import re
import unicodedata
from array import array
from collections.abc import Callable
from functools import partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

MAX_CACHED_WORDS = 1_000_000
MAX_CACHED_WORD_LENGTH = 32

# Split pattern of the ByteLevel pre-tokenizer, unless use_regex is disabled.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
_DELETED = -1


def merge_symbols(
    symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]
) -> list[int]:
    """Apply ``merges``, a map of pair to (rank, merged id), lowest rank first and then leftmost.

    Symbols are stored in a doubly linked list and candidate merges in a heap. Stale entries are
    skipped when popped rather than removed when a neighbour changes (lazy deletion), so a word of
    ``n`` symbols takes ``O(n log n)`` time.
    """
    # Append a sentinel, which also serves as the first symbol's predecessor at index -1.
    symbols = [*symbols, _DELETED]
    prev_idx = list(range(-1, len(symbols)))
    next_idx = list(range(1, len(symbols) + 1))
    get_rule = merges.get
    pair_rules = map(get_rule, zip(symbols, symbols[1:]))
    heap = [(rule[0], i, rule) for i, rule in enumerate(pair_rules) if rule]
    heapify(heap)
    while heap:
        _, i, rule = heappop(heap)
        right = next_idx[i]
        if get_rule((symbols[i], symbols[right])) is not rule:
            continue
        merged = symbols[i] = rule[1]
        symbols[right] = _DELETED
        left, right = prev_idx[i], next_idx[right]
        next_idx[i], prev_idx[right] = right, i
        if rule := get_rule((symbols[left], merged)):
            heappush(heap, (rule[0], left, rule))
        if rule := get_rule((merged, symbols[right])):
            heappush(heap, (rule[0], i, rule))
    return [symbol for symbol in symbols if symbol != _DELETED]


class BpeModel:
    """BPE tokenizer that never pads, truncates or adds special tokens, and decodes all tokens."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        unsupported = [option for option in _MODEL_OPTIONS if model.get(option)]
        unsupported += [
            option
            for token in added_tokens
            for option in _TOKEN_OPTIONS
            if token[option]
        ]
        if model["type"] != "BPE" or unsupported:
            raise ValueError(
                f"only plain BPE is supported, not {unsupported or model['type']}"
            )
        self._splitter = _PreTokenizer(spec)

        vocabulary = model["vocab"]
        alphabet = _build_byte_alphabet()
        suffix = model.get("end_of_word_suffix") or ""
        self._inner = [vocabulary[character] for character in alphabet]
        self._final = [vocabulary[character + suffix] for character in alphabet]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = {
            (vocabulary[left], vocabulary[right]): (rank, vocabulary[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        self._words = _WordCache(self._encode_word)

        self._added = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        id_to_bytes = {
            token_id: token.encode()
            for token, token_id in (vocabulary | self._added).items()
        }
        self._glue = b" "
        if _parse_steps(spec["decoder"], "decoders", "ByteLevel"):
            char_to_byte = {character: byte for byte, character in enumerate(alphabet)}
            for token, token_id in vocabulary.items():
                id_to_bytes[token_id] = bytes(map(char_to_byte.get, token))
            self._glue = b""
        self._strings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids, treating null as an empty string."""
        packed_ids = [self._encode_text(text.as_py() or "") for text in texts]
        offsets = np.cumsum([0, *map(len, packed_ids)]) // 4
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed_ids), np.int32)
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text, skipping unknown ids.

        With a ByteLevel decoder, tokens are mapped back to bytes and concatenated. Without a
        decoder, the raw token strings are joined with spaces.
        """
        flat_ids = ids.flatten().fill_null(_DELETED).to_numpy()
        tokens = self._strings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._strings)))
        )
        valid_cumsum = np.append(
            0, np.cumsum(tokens.is_valid().to_numpy(zero_copy_only=False))
        )
        offsets = np.append(0, np.cumsum(ids.value_lengths().fill_null(0)))
        token_lists = pa.ListArray.from_arrays(
            valid_cumsum[offsets], tokens.drop_null()
        )
        joined = pc.binary_join(token_lists, self._glue).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _encode_text(self, text: str) -> bytes:
        packed_ids = []
        for position, part in enumerate(self._around_added.split(text)):
            if position % 2:
                packed_ids.append(array("i", [self._added[part]]).tobytes())
            else:
                packed_ids += map(self._words.__getitem__, self._splitter.words(part))
        return b"".join(packed_ids)

    def _encode_word(self, word: str) -> bytes:
        word_bytes = word.encode()
        symbols = [
            *map(self._inner.__getitem__, word_bytes[:-1]),
            self._final[word_bytes[-1]],
        ]
        return array("i", merge_symbols(symbols, self._merges)).tobytes()


class _WordCache(dict):
    """Memoization cache for short words that is cleared when full."""

    def __init__(self, compute: Callable[[str], bytes]) -> None:
        self._compute = compute

    def __missing__(self, word: str) -> bytes:
        result = self._compute(word)
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = result
        return result


class _PreTokenizer:
    """Normalizes text and splits it into words, to which BPE merges are applied independently.

    Python and the tokenizers library use different Unicode versions. They agree on Unicode 3.2
    characters; text with newer characters falls back to the library, which is slower.
    """

    def __init__(self, spec: dict) -> None:
        steps = _parse_steps(
            spec["normalizer"], "normalizers", "NFC", "Replace", "Lowercase"
        )
        self._normalizers = [_build_normalizer(step) for step in steps]
        match _parse_steps(
            spec["pre_tokenizer"], "pretokenizers", "Split", "ByteLevel"
        ):
            case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
                self._word = regex.compile(_BYTE_LEVEL_PATTERN)
            case [
                {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ] if not regex.compile(pattern).groups:
                self._word = regex.compile(pattern)
            case other:
                raise ValueError(f"this pre-tokenizer is not supported: {other}")
        minimal_spec = spec | {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._library = Tokenizer.from_str(json.dumps(minimal_spec))
        unicode_3_2_chars = (
            c
            for c in map(chr, range(0x10000))
            if unicodedata.ucd_3_2_0.category(c) != "Cn"
        )
        self._newer = re.compile(f"[^{re.escape(''.join(unicode_3_2_chars))}]")

    def words(self, text: str) -> list[str]:
        if not text.isascii() and self._newer.search(text):
            if self._normalizers:
                text = self._library.normalizer.normalize_str(text)
            pre_tokens = self._library.pre_tokenizer.pre_tokenize_str(text)
            return [text[start:stop] for _, (start, stop) in pre_tokens]
        for normalize in self._normalizers:
            text = normalize(text)
        return self._word.findall(text, concurrent=False)


def _parse_steps(
    component: dict | None, steps_key: str, *supported_types: str
) -> list[dict]:
    steps = component.get(steps_key, [component]) if component else []
    for step in steps:
        if step["type"] not in supported_types:
            raise ValueError(
                f"{step['type']} is not among the supported {steps_key}: {supported_types}"
            )
    return steps


def _build_normalizer(step: dict) -> Callable[[str], str]:
    if step["type"] == "Lowercase":
        # Lowercasing is per character, so the Greek final sigma rule must not apply.
        return lambda text: text.replace("Σ", "σ").lower()
    if step["type"] == "Replace":
        pattern = step["pattern"].get("Regex") or regex.escape(
            step["pattern"]["String"]
        )
        replacement = step["content"].replace("\\", r"\\")
        return partial(regex.compile(pattern).sub, replacement, concurrent=False)
    return partial(unicodedata.normalize, step["type"])


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its Latin-1 character if visible, or to the next code point from U+0100."""
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        chr(b if chr(b).isprintable() and b != 0x20 else next(fallback_code_points))
        for b in range(256)
    ]
