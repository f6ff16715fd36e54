"""A segment tree of character and token counts over the pre-tokens of one text.

Byte-level BPE first splits a text into pre-tokens and never merges across them. Under
``PRETOKENIZER_PATTERN`` a pre-token always ends where whitespace follows non-whitespace, where
punctuation follows a letter or digit, and between a letter and a digit. Such a *split boundary*
depends only on its two adjacent characters, so the text between two boundaries is tokenized the
same way in any context. Each leaf starts and ends at a split boundary.
"""

import re
from collections.abc import Callable
from operator import add

import tiktoken

# The GPT-2 pre-tokenizer pattern, without the rule that attaches the last character of a whitespace
# run to the next token. SPACED_WORD_PATTERN applies that rule instead, because as a lookahead it
# overflows tiktoken's stack on a million spaces. Unlike Python, tiktoken does not treat 0x1C-0x1F
# as whitespace.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
)
SPACED_WORD_PATTERN = re.compile(r"\s?[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+(?![\S\x1c-\x1f])")
SPLIT_BOUNDARY_PATTERN = re.compile(
    r"(?<=\S)[ \t\r\n]|(?<=[^\W_])[!-/:-@\[-`{-~、。，]|(?<=[A-Za-z])[0-9]|(?<=[0-9])[A-Za-z]"
)
LEAF_CHARS = 256
WORD_CACHE_SIZE = 1 << 18
MAX_CACHED_WORD_CHARS = 32


class TokenCounter(dict):
    """Counts the tokens in a text word by word, using a bounded cache of per-word counts."""

    def __init__(self, ranks: dict[bytes, int]):
        encoding = tiktoken.Encoding(
            "", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.encode = encoding.encode_ordinary

    def __missing__(self, word: str) -> int:
        count = len(self.encode(word))
        if len(self) < WORD_CACHE_SIZE and len(word) <= MAX_CACHED_WORD_CHARS:
            self[word] = count
        return count

    def __call__(self, text: str) -> int:
        return sum(map(self.__getitem__, SPACED_WORD_PATTERN.findall(text)))


def split_leaves(text: str, chars: int = LEAF_CHARS) -> list[str]:
    """Split ``text`` at boundaries into leaves of at least ``chars`` characters, plus a remainder."""
    leaves, start = [], 0
    while boundary := SPLIT_BOUNDARY_PATTERN.search(text, start + chars):
        leaves.append(text[start : boundary.start()])
        start = boundary.start()
    return [*leaves, text[start:]]


def _build_sum_tree(leaves: list[int]) -> list[int]:
    """Build an array-backed sum tree: the root is node 1, and node n has children 2n and 2n + 1."""
    level = leaves + [0] * ((1 << (len(leaves) - 1).bit_length()) - len(leaves))
    nodes = level
    while len(level) > 1:
        level = list(map(add, level[::2], level[1::2]))
        nodes = level + nodes
    return [0, *nodes]


class TokenTree:
    """A text split into leaves, with subtree totals per node in ``chars`` and ``tokens``."""

    def __init__(self, leaves: list[str], chars: list[int], tokens: list[int]):
        self.leaves = leaves
        self.chars = chars
        self.tokens = tokens

    @classmethod
    def over(cls, leaves: list[str], token_counts: list[int]) -> "TokenTree":
        """Build a tree from leaves and their precomputed token counts."""
        chars = _build_sum_tree(list(map(len, leaves)))
        return cls(
            leaves + [""] * (len(chars) // 2 - len(leaves)),
            chars,
            _build_sum_tree(token_counts),
        )

    @classmethod
    def build(cls, text: str, count_tokens: Callable[[str], int]) -> "TokenTree":
        """Build a tree by tokenizing all of ``text``."""
        leaves = split_leaves(text)
        return cls.over(leaves, list(map(count_tokens, leaves)))

    @classmethod
    def restore(cls, text: str, chars: list[int], tokens: list[int]) -> "TokenTree":
        """Rebuild a tree from its text and stored sums without tokenizing again."""
        leaves, start = [], 0
        for size in chars[len(chars) // 2 :]:
            leaves.append(text[start : start + size])
            start += size
        return cls(leaves, chars, tokens)

    def _find(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf at ``position``, clamped to the text."""
        position = min(max(position, 0), self.chars[1] - 1)
        node, start = 1, 0
        while node < len(self.leaves):
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node - len(self.leaves), start

    def _set(self, leaf_index: int, text: str, tokens: int) -> None:
        self.leaves[leaf_index] = text
        node = leaf_index + len(self.leaves)
        char_delta = len(text) - self.chars[node]
        token_delta = tokens - self.tokens[node]
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2

    def replace(
        self, start: int, end: int, text: str, count_tokens: Callable[[str], int]
    ) -> int:
        """Replace ``[start, end)`` with ``text`` and return the number of characters re-encoded.

        The re-encoded leaves include one unchanged character on either side of the edit, so their
        outer split boundaries remain valid.
        """
        (first, offset), (last, _) = self._find(start - 1), self._find(end)
        old_text = "".join(self.leaves[first : last + 1])
        region = old_text[: start - offset] + text + old_text[end - offset :]
        num_slots = last - first + 1
        if len(region) <= 4 * LEAF_CHARS * num_slots:
            new_leaves = split_leaves(
                region, max(-(-len(region) // num_slots), LEAF_CHARS)
            )
            for leaf_index, leaf in enumerate(
                new_leaves + [""] * (num_slots - len(new_leaves)), first
            ):
                self._set(leaf_index, leaf, count_tokens(leaf))
        else:
            # A long insertion needs more leaves. Rebuild, reusing the counts of unchanged leaves.
            leaf_counts = list(zip(self.leaves, self.tokens[len(self.leaves) :]))
            leaf_counts[first : last + 1] = [
                (leaf, count_tokens(leaf)) for leaf in split_leaves(region)
            ]
            rebuilt = self.over(
                *map(list, zip(*(pair for pair in leaf_counts if pair[0])))
            )
            self.leaves, self.chars, self.tokens = (
                rebuilt.leaves,
                rebuilt.chars,
                rebuilt.tokens,
            )
        return len(region)
