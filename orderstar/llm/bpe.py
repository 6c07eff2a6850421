"""Byte-pair encoding and decoding of whole texts.

Words repeat, so each slice of texts is encoded through its distinct words. The
symbols of all these words lie in one flat array, and every round merges the
lowest-ranked pair of each word at once; ranks come from a binary search over
the sorted keys of the model's pairs. After a round only the pairs beside a
merge are looked up again, and finished words leave the arrays.
"""

from __future__ import annotations

import json
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from orderstar.llm.words import split_words, with_results

#: How the vocabulary writes bytes as characters: printable ones as themselves, the others from U+0100 on.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
NO_PAIR = np.int64(2**62)


class Model(NamedTuple):
    """A vocabulary whose words end in a suffix, as its JSON file gives it."""

    first: np.ndarray  # the symbol of each byte inside a word
    last: np.ndarray  # and at its end
    keys: np.ndarray  # the mergeable pairs, sorted
    ranks: np.ndarray  # their ranks, in the order of keys
    merged: np.ndarray  # by rank, the symbol a pair becomes
    names: list[str]  # by symbol
    special: dict[str, int]
    split: str  # the pattern of a word


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def load(path: str) -> Model:
    """Reads a tokenizer file that splits lower-cased words by a pattern, ends them
    in a suffix and has no decoder of its own."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, vocabulary = spec["model"], spec["model"]["vocab"]
    end, others = model["end_of_word_suffix"], iter(range(256, 512))
    letters = [chr(b) if b in PRINTABLE else chr(next(others)) for b in range(256)]
    pairs = np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in model["merges"]], np.int64)
    made = np.full(max(vocabulary.values()) + 1, -1)
    made[pairs[:, 2]] = np.arange(len(pairs))
    if (np.maximum(made[pairs[:, 0]], made[pairs[:, 1]]) >= np.arange(len(pairs))).any():
        raise ValueError(f"{path}: a merge comes before the merge that makes one of its parts")
    keys = pair_keys(pairs[:, 0], pairs[:, 1])
    order = np.argsort(keys)
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    names = {number: name for name, number in [*vocabulary.items(), *special.items()]}
    return Model(
        np.array([vocabulary[c] for c in letters]), np.array([vocabulary[c + end] for c in letters]), keys[order], order, pairs[:, 2],
        [names.get(i, "") for i in range(max(names) + 1)], special, spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"],
    )


def pair_ranks(model: Model, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    wanted = pair_keys(left, right)
    at = np.minimum(np.searchsorted(model.keys, wanted), len(model.keys) - 1)
    return np.where(model.keys[at] == wanted, model.ranks[at], NO_PAIR)


def merge(model: Model, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all words after every merge, and the number of each one's word.
    ``word`` holds the number of the word of each symbol, in ascending order."""
    rank = np.full(len(symbols), NO_PAIR)
    inside = np.flatnonzero(word[:-1] == word[1:])
    rank[inside] = pair_ranks(model, symbols[inside], symbols[inside + 1])
    done: list[tuple[np.ndarray, np.ndarray]] = []
    while len(symbols):
        starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
        lengths = np.diff(np.append(starts, len(word)))
        best = np.repeat(np.minimum.reduceat(rank, starts), lengths)
        over = best == NO_PAIR
        if over.any():
            done.append((symbols[over], word[over]))
            symbols, word, rank, best = symbols[~over], word[~over], rank[~over], best[~over]
            if not len(symbols):
                break
        at = np.flatnonzero(rank == best)
        joined = np.flatnonzero(np.diff(at, prepend=-2) > 1)  # in a run such as "aaaa", every second pair merges
        at = at[(np.arange(len(at)) - np.repeat(joined, np.diff(np.append(joined, len(at))))) % 2 == 0]
        symbols[at] = model.merged[rank[at]]
        stays = np.ones(len(symbols), bool)
        stays[at + 1] = False
        symbols, word, rank = symbols[stays], word[stays], rank[stays]
        at = at - np.arange(len(at))
        near = np.unique(np.concatenate((at, at[at > 0] - 1)))
        inner = np.zeros(len(near), bool)
        follows = near + 1 < len(word)
        inner[follows] = word[near[follows]] == word[near[follows] + 1]
        rank[near] = NO_PAIR
        near = near[inner]
        rank[near] = pair_ranks(model, symbols[near], symbols[near + 1])
    if not done:
        return symbols, word
    symbols, word = (np.concatenate(x) for x in zip(*done))
    order = np.argsort(word, kind="stable")
    return symbols[order], word[order]


def tokens_of(model: Model, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of chunks without white space, one after the other, and each one's chunk."""
    text = "\n".join(chunks)
    pattern = regex.compile(f"{model.split}|\n")
    prepare = lambda part: unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
    if any(token in text for token in model.special):
        cut = regex.compile("(" + "|".join(map(regex.escape, model.special)) + ")")
        words = [w for i, part in enumerate(cut.split(text)) for w in ([(part,)] if i % 2 else pattern.findall(prepare(part)))]
        fixed = {i: model.special[w[0]] for i, w in enumerate(words) if isinstance(w, tuple)}
        words = ["x" if isinstance(w, tuple) else w for w in words]
    else:
        words, fixed = pattern.findall(prepare(text)), {}
    found = pa.array(words, pa.large_string())
    breaks = pc.equal(found, "\n").to_numpy(zero_copy_only=False)
    chunk = np.cumsum(breaks)
    lengths = pc.binary_length(found).to_numpy()
    word = np.repeat(np.arange(len(words)), lengths)
    octets = np.frombuffer(found.buffers()[2] or b"", np.uint8, count=int(lengths.sum()))
    symbols = model.first[octets]
    ends = np.cumsum(lengths) - 1
    symbols[ends] = model.last[octets[ends]]
    symbols[ends[list(fixed)]] = list(fixed.values())
    within = ~breaks[word]
    symbols, word = merge(model, symbols[within], word[within])
    return symbols, chunk[word]


def encode(model: Model, texts: pa.Array) -> pa.ListArray:
    """The token numbers of each text."""
    text = split_words(texts)
    coded = text.words.dictionary_encode()
    chunks = coded.dictionary.to_pylist()
    if not chunks:
        return pa.ListArray.from_arrays(pa.array(np.zeros(len(texts) + 1), pa.int32()), pa.array([], pa.int32()))
    symbols, chunk = tokens_of(model, chunks)
    first = np.searchsorted(chunk, np.arange(len(chunks) + 1))
    codes = coded.indices.to_numpy()
    lengths = np.diff(first)[codes]
    ends = np.concatenate(([0], np.cumsum(lengths)))
    source = np.repeat(first[codes] - ends[:-1], lengths) + np.arange(ends[-1])
    return pa.ListArray.from_arrays(pa.array(ends[text.starts], pa.int32()), pa.array(symbols[source], pa.int32()))


def decode(model: Model, tokens: pa.ListArray) -> pa.Array:
    """The names of each text's tokens with a blank between: what a vocabulary
    without a decoder of its own gives back."""
    names = pa.array(model.names).take(tokens.flatten())
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(tokens.offsets.to_numpy() - tokens.offsets[0].as_py(), pa.int32()), names), " ")


def encode_documents(docs: DataFrame, model: Model, text: str = "text", carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``tokens`` (numbers) and ``decoded`` (the text they decode to) for each row.

    A null text counts as empty and has no tokens. Strings of special tokens in
    a text become those tokens."""

    def both(texts: pa.Array) -> list[pa.Array]:
        tokens = encode(model, texts)
        return [tokens, decode(model, tokens)]

    return with_results(docs, both, "tokens array<int>, decoded string", text, carry)
