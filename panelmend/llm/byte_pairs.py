"""A byte-level BPE tokenizer, compiled into a deterministic transducer over bytes."""

import json
import re
import sys
from array import array
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from panelmend.llm.arrays import lengths_to_offsets, ranges
from panelmend.llm.texts import Texts
from panelmend.llm.transducer import CHUNK_SYMBOLS, Transducer

# The input alphabet is the 256 byte values, then this end-of-word marker, then the tokenizer's added tokens.
_END_OF_WORD = 256
_NO_MERGE_RANK = 2**31 - 1
# Break-even point: one vectorized step costs about as much as a scalar step over this many words.
_FEW_WORDS = 8
_UNKNOWN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
# Contraction suffixes that byte-level tokenizers split off after an apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class BytePairTokenizer:
    """Produces the same ids as the `tokenizers` library for a given `tokenizer.json`, without adding special tokens.

    Added tokens that appear in the text are encoded as those tokens, matching the library's default behavior.
    """

    def __init__(self, tokenizer_json: str | bytes, table_bits: int = 21):
        config = json.loads(tokenizer_json)
        _require_plain_bpe(config)
        added_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        self._rules = _MergeRules(
            config["model"]["vocab"], merges, list(added_tokens.values())
        )
        self._splitter = _PreTokenizer(list(added_tokens))
        self._transducer = Transducer(self._rules.follow, _MergeRules.START, table_bits)

    def count(self, texts: Texts) -> np.ndarray:
        symbols = self._splitter.symbols(texts)
        return np.diff(
            self._transducer.scan(symbols.data).emitted[
                symbols.offsets // CHUNK_SYMBOLS
            ]
        )

    def encode(self, texts: Texts) -> Texts:
        """Encode texts as token ids. Each transition outputs the last token so far, so words are read backwards."""
        symbols = self._splitter.symbols(texts)
        emitted, last_tokens = self._transducer.scan(symbols.data)
        in_word = symbols.data != _END_OF_WORD
        is_token_end = np.zeros(len(in_word), bool)
        token_lengths = np.asarray(self._rules.span)
        positions = np.flatnonzero(in_word[:-1] & ~in_word[1:])
        while len(positions) > _FEW_WORDS:
            is_token_end[positions] = True
            positions = positions - token_lengths[last_tokens[positions]]
            positions = positions[in_word[positions]]
        for position in positions.tolist():
            while in_word.item(position):
                is_token_end[position] = True
                position -= self._rules.span[last_tokens.item(position)]
        return Texts(
            last_tokens.compress(is_token_end).astype("<u4"),
            emitted[symbols.offsets // CHUNK_SYMBOLS],
        )


class _MergeRules:
    """Applies BPE merges to a word one byte at a time, keeping only the state that later bytes can still affect.

    Each token is the root of a trie of the right-hand tokens it can merge with. A state is a flat tuple: the number
    of pending tokens, then three integers per candidate merge. These are the trie node reached by the right token,
    the rank at which another merge would consume the left token, and the number of pending tokens before it.
    """

    START = (0,)

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        added_ids: Sequence[int],
    ):
        self._symbol_tokens = [vocabulary[char] for char in _byte_level_alphabet()] + [
            0,
            *added_ids,
        ]
        char_to_byte = {char: byte for byte, char in enumerate(_byte_level_alphabet())}
        n_tokens = max([*vocabulary.values(), *added_ids]) + 1
        n_nodes = n_tokens + sum(len(right) for _, right in merges)

        def make_node_array(value: int) -> array:
            return array("i", [value]) * n_nodes

        # Per node: bytes since the left token's start and end; the merge completed here; its descendants' rank range.
        self.span = make_node_array(1)
        self._depth = make_node_array(0)
        self._rank = make_node_array(_NO_MERGE_RANK)
        self._right = make_node_array(-1)
        self._merged = make_node_array(-1)
        self._lowest = make_node_array(_NO_MERGE_RANK)
        self._highest = make_node_array(-1)
        self._children: dict[int, int] = {}
        known_tokens = set(char_to_byte)
        for rank, (left, right) in enumerate(merges):
            if (
                left not in known_tokens
                or right not in known_tokens
                or left + right in known_tokens
            ):
                raise ValueError(
                    f"Merge {rank} must join two earlier tokens into a new one"
                )
            known_tokens.add(left + right)
            node = vocabulary[left]
            merged = vocabulary[left + right]
            for depth, char in enumerate(right, start=1):
                self._lowest[node], self._highest[node] = (
                    min(self._lowest[node], rank),
                    rank,
                )
                node = self._children.setdefault(
                    node << 8 | char_to_byte[char], n_tokens + len(self._children)
                )
                self.span[node], self._depth[node] = len(left) + depth, depth
            self._rank[node], self._right[node], self._merged[node] = (
                rank,
                vocabulary[right],
                merged,
            )
            self.span[merged] = self.span[node]

    def follow(
        self, state: tuple[int, ...], symbol: int
    ) -> tuple[tuple[int, ...], int, int]:
        """Return the next state, the number of newly finalized tokens, and the last token if the word ended here."""
        token = self._symbol_tokens[symbol]
        n_pending = state[0]
        if symbol >= _END_OF_WORD:
            return self.START, n_pending + (symbol > _END_OF_WORD), token

        new_candidates, advanced_candidates = [], []
        for parent, rank_limit, n_before in zip(state[1::3], state[2::3], state[3::3]):
            if node := self._children.get(parent << 8 | symbol):
                advanced_candidates.append((node, rank_limit, n_before))
                if self._right[node] == token and self._rank[node] < rank_limit:
                    new_candidates.append((token, self._rank[node], n_pending))
                    token, n_pending = self._merged[node], n_before
        new_candidates.append((token, _NO_MERGE_RANK, n_pending))

        open_merges, valid_depths, n_finalized = [], {0}, n_pending + 1
        for node, rank_limit, n_before in new_candidates + advanced_candidates:
            if self._lowest[node] < rank_limit and self._depth[node] in valid_depths:
                valid_depths.add(self.span[node])
                open_merges += (
                    node,
                    rank_limit if rank_limit <= self._highest[node] else _NO_MERGE_RANK,
                    n_before,
                )
                n_finalized = min(n_finalized, n_before)
        open_merges[2::3] = [n_before - n_finalized for n_before in open_merges[2::3]]
        return (n_pending + 1 - n_finalized, *open_merges), n_finalized, token


class _PreTokenizer:
    """Byte-level pre-tokenizer. Word boundaries depend only on the neighbouring characters."""

    def __init__(self, added: Sequence[bytes]):
        self._added = {
            content: _END_OF_WORD + 1 + index for index, content in enumerate(added)
        }
        self._added_pattern = re.compile(
            b"|".join(map(re.escape, sorted(added, key=len, reverse=True))) or b"(?!)"
        )
        self._classes = np.full(sys.maxunicode + 1, _UNKNOWN, np.uint8)

    def symbols(self, texts: Texts) -> Texts:
        """Insert an end-of-word marker after each word and pad each text with markers to a whole number of chunks."""
        added_starts, added_ends, added_symbols = self._find_added(texts)
        fragments = Texts(
            texts.data,
            np.sort(np.concatenate([texts.offsets, added_starts, added_ends])),
        )
        is_word_start = np.ones(len(texts.data) + 1, bool)
        is_word_start[:-1] = is_char_start = texts.starts_character()
        is_word_start[:-1][is_char_start] = self._word_starts(fragments.code_points())

        interleaved = np.full((len(texts.data), 2), _END_OF_WORD, np.uint16)
        keep_mask = np.ones(interleaved.shape, bool)
        interleaved[:, 0], keep_mask[:, 1] = texts.data, is_word_start[1:]
        keep_mask[ranges(added_starts, added_ends - added_starts)] = False
        interleaved[added_starts, 0], keep_mask[added_starts] = added_symbols, True

        positions = np.flatnonzero(keep_mask)
        lengths = np.diff(np.searchsorted(positions, 2 * texts.offsets))
        offsets = lengths_to_offsets(lengths + -lengths % CHUNK_SYMBOLS)
        symbols = np.full(offsets[-1], _END_OF_WORD, np.uint16)
        symbols[ranges(offsets[:-1], lengths)] = interleaved.take(positions)
        return Texts(symbols, offsets)

    def _find_added(self, texts: Texts) -> np.ndarray:
        data = texts.data.tobytes()
        matches = [
            (*match.span(), self._added[match[0]])
            for start, end in pairwise(texts.offsets.tolist())
            for match in self._added_pattern.finditer(data, start, end)
        ]
        return np.array(matches, np.int64).reshape(-1, 3).T

    def _word_starts(self, fragments: Texts) -> np.ndarray:
        code_points = fragments.data
        is_boundary = fragments.edges()
        classes = self._classify(code_points)
        is_space = classes == _SPACE
        starts = is_boundary.copy()
        # A space attaches to the following word, and a whitespace run before a word is split before its last character.
        starts[1:-1] |= (classes[1:] != classes[:-1]) & (code_points[:-1] != ord(" "))
        starts[:-2] |= is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]
        apostrophes = np.flatnonzero((code_points == ord("'")) & starts[:-1])
        for contraction in _CONTRACTIONS:
            positions = apostrophes
            for offset, char in enumerate(contraction, start=1):
                positions = positions[~is_boundary[positions + offset]]
                positions = positions[code_points[positions + offset] == ord(char)]
            starts[positions + 1], starts[positions + 1 + len(contraction)] = (
                False,
                True,
            )
        return starts[:-1]

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Classify uncached characters with the library's pre-tokenizer, as its Unicode version may not be Python's."""
        classes = self._classes.take(code_points)
        if classes.all():
            return classes
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code in np.unique(code_points[classes == _UNKNOWN]).tolist():
            probes = ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!"))
            self._classes[code] = next(
                (kind for kind, probe in probes if len(split(probe + chr(code))) == 1),
                _SPACE,
            )
        return self._classes.take(code_points)


def _byte_level_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise the next unused one from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 0x20 else next(substitutes)
        for byte in range(256)
    ]


def _require_plain_bpe(config: dict) -> None:
    model = config["model"]
    splitter = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_unsupported = (
        (
            model.get("type", "BPE"),
            splitter.get("type"),
            splitter.get("use_regex", True),
        )
        != ("BPE", "ByteLevel", True)
        or splitter.get("add_prefix_space")
        or config["normalizer"]
        or any(map(model.get, model_options))
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
    )
    if is_unsupported:
        raise ValueError(
            "Only plain byte-level BPE tokenizers, without normalizer or prefix space, can be compiled"
        )
