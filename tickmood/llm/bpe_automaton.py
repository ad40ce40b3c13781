"""Compile a byte-level BPE vocabulary into a deterministic finite automaton (DFA) over tokens.

The DFA accepts exactly the token sequences that BPE can produce (Berglund, Martens and van der Merwe,
"Constructing a BPE Tokenization DFA", 2024). It starts as a single state that accepts any bytes. Each merge (u, v) then
adds a transition on uv alongside every path u v, and a copy of the state after u without the transition on v. A word's
encoding is the unique accepted path whose labels concatenate to that word.

A transition's target depends only on its token, and tokens are ordered so that each merge removes one contiguous range
of transitions. A row of the transition table therefore stores only the sorted boundaries of its excluded ranges.
"""

import json
from array import array
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

Merge = tuple[int, int, int]


@dataclass(frozen=True)
class TokenAutomaton:
    """Lookup tables for the tokenization DFA. Lists are indexed by token id."""

    labels: list[bytes]
    """The byte sequence of each token."""
    column: list[int]
    """Each token's column index in the transition table."""
    target: list[array]
    """The transition table row of each token's target state."""
    longest: dict[bytes, int]
    """Maps each label prefix to the longest token that it starts with."""
    shorter: list[int]
    """The longest token that is a proper prefix of each label, or -1 if there is none."""
    added: dict[str, int]
    """Added tokens that are never split, such as the end-of-text token."""

    def encode(self, word: bytes) -> list[int]:
        """Return the token ids on the accepted path for ``word``.

        Uses greedy longest match with backtracking. Only one accepted path reaches any position, so no dead end is
        visited twice and the running time is linear in the word length.
        """
        labels = self.labels
        column = self.column
        target = self.target
        longest = self.longest
        shorter = self.shorter
        path: list[int] = []
        state: Sequence[int] = ()
        position, size = 0, len(word)
        while position < size:
            end = position + 1
            while end < size and word[position : end + 1] in longest:
                end += 1
            token = longest[word[position:end]]
            while bisect_right(state, column[token]) & 1:
                token = shorter[token]
                while token < 0:
                    rejected_token = path.pop()
                    position -= len(labels[rejected_token])
                    state = target[path[-1]] if path else ()
                    token = shorter[rejected_token]
            path.append(token)
            position += len(labels[token])
            state = target[token]
        return path


def compile_merges(
    labels: list[bytes], merges: Sequence[Merge], added_ids: dict[str, int]
) -> TokenAutomaton:
    """Build the automaton from each token's bytes and the (left, right, merged) ids in priority order."""
    alphabet = [
        token
        for token, label in enumerate(labels)
        if len(label) == 1 and token not in added_ids.values()
    ]
    defined = set(alphabet)
    for left, right, merged in merges:
        if left not in defined or right not in defined or merged in defined:
            raise ValueError("every merge must join two earlier tokens into a new one")
        defined.add(merged)
    if len(alphabet) != 256:
        raise ValueError("the vocabulary must have one token for each of the 256 bytes")

    column, subtree_end = _assign_column_indices(len(labels), alphabet, merges)
    target = [array("i")] * len(labels)
    reachable = set(alphabet)
    for left, right, merged in merges:
        if (
            left in reachable
            and right in reachable
            and bisect_right(target[left], column[right]) % 2 == 0
        ):
            reachable.add(merged)
            target[merged] = target[right]
            # Tokens that extend the right token in later merges inherit its transitions, so exclude them too.
            target[left] = _without_transitions(
                target[left], column[right], subtree_end[right]
            )
        subtree_end[left] = column[merged]

    token_by_label = {labels[token]: token for token in reachable}
    longest: dict[bytes, int] = {}
    for label in token_by_label:
        token = -1
        for end in range(1, len(label) + 1):
            token = longest[label[:end]] = token_by_label.get(label[:end], token)
    return TokenAutomaton(
        labels,
        column,
        target,
        longest,
        [longest.get(label[:-1], -1) for label in labels],
        added_ids,
    )


def _assign_column_indices(
    vocab_size: int, alphabet: list[int], merges: Sequence[Merge]
) -> tuple[list[int], list[int]]:
    """Return each token's preorder column index and the exclusive end of its subtree.

    A token's children are the merged tokens that extend it to the right, latest merge first.
    """
    children = defaultdict(list)
    subtree_size = [1] * vocab_size
    for left, _, merged in reversed(merges):
        children[left].append(merged)
        subtree_size[left] += subtree_size[merged]
    column, stack = [0] * vocab_size, list(alphabet)
    for index in range(len(alphabet) + len(merges)):
        token = stack.pop()
        column[token] = index
        stack.extend(reversed(children[token]))
    return column, [start + size for start, size in zip(column, subtree_size)]


def _without_transitions(state: array, start: int, end: int) -> array:
    """Return a copy of a transition table row that also excludes the columns in ``[start, end)``."""
    lo = bisect_left(state, start)
    hi = bisect_right(state, end)
    boundaries = [
        boundary for boundary, index in ((start, lo), (end, hi)) if index % 2 == 0
    ]
    return state[:lo] + array("i", boundaries) + state[hi:]


def load_automaton(path: str) -> TokenAutomaton:
    """Load and compile a ``tokenizers`` JSON file. Raises ``ValueError`` unless it is plain byte-level BPE."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    # The file stores visible Latin-1 bytes unchanged and maps the rest, in order, to code points starting at 256.
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    byte_decoder = {256 + index: byte for index, byte in enumerate(remapped_bytes)}
    vocab = model["vocab"]
    added_ids = {token["content"]: token["id"] for token in added_tokens}
    labels = [b""] * (max([*vocab.values(), *added_ids.values()]) + 1)
    for text, token in (vocab | added_ids).items():
        labels[token] = (
            text.encode()
            if text in added_ids
            else text.translate(byte_decoder).encode("latin-1")
        )
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return compile_merges(
        labels,
        [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
        added_ids,
    )
