"""Byte-level byte-pair encoding and decoding in numpy.

A text is cut at single spaces into chunks, and each distinct chunk is encoded
once per worker.  All new chunks of an Arrow batch are merged together: their
symbols lie in one flat array, every round looks up the merge rank of all
neighbouring pairs by binary search over the sorted pair keys, and each word
merges its lowest-ranked pair.  Ids and decoded texts equal those of the
``tokenizers`` library for the same vocabulary file, which must be byte-level
BPE without a normalizer.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from .memory import Cache, remembered

# Encoded chunks that a worker remembers.
CACHED_BYTES = 64 << 20
# A space between two visible characters: no split pattern reaches across it.
_CUT = re.compile(r"(?<=\S) (?=\S)")
# Texts of other characters, or with white space in a row, are cut the careful way:
# libraries disagree on the classes of characters that are new in Unicode.
_RARE = regex.compile(r"[^\n -~\xa1-\u052f]")
_ROWS = ("  ", " \n", "\n ", "\n\n")
# How byte-level vocabularies of this kind split text into words.
_SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_NO_RANK = np.iinfo(np.int64).max


def byte_symbols() -> dict[str, int]:
    """The visible character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairCoder:
    """Encodes and decodes with the vocabulary of one tokenizer file (its JSON text)."""

    def __init__(self, definition: str):
        from tokenizers import pre_tokenizers

        spec = json.loads(definition)
        if spec.get("normalizer") or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
            raise ValueError("only byte-level vocabularies without a normalizer are supported")
        self.split = pre_tokenizers.ByteLevel(
            add_prefix_space=spec["pre_tokenizer"]["add_prefix_space"]
        ).pre_tokenize_str
        vocab: dict[str, int] = spec["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        left, right, made = (
            np.array([vocab[t] for t in part], np.int64)
            for part in ([m[0] for m in merges], [m[1] for m in merges], [a + b for a, b in merges])
        )
        if len(np.unique(made)) != len(made):
            # Merging every occurrence of a pair in one round relies on this.
            raise ValueError("two merges make the same token")
        keys = left << 32 | right
        order = np.argsort(keys)
        self.pair_keys, self.pair_rank, self.pair_made = keys[order], order, made[order]

        self.symbols = symbols = byte_symbols()
        self.first_id = np.zeros(256, np.int64)
        self.first_id[list(symbols.values())] = [vocab[c] for c in symbols]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_cut = (
            re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        )
        self.unsafe = [*_ROWS, *self.special]
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.token_bytes = [b""] * size
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(symbols[c] for c in token)
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self.known = Cache(CACHED_BYTES)

    def merge(self, words: list[bytes]) -> list[np.ndarray]:
        """Apply the merges to the bytes of many words at once."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.first_id[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), lengths)
        done_symbols, done_words = [], []
        while len(symbols) > 1:
            keys = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            found = (self.pair_keys[at] == keys) & (word[:-1] == word[1:])
            rank = np.append(np.where(found, self.pair_rank[at], _NO_RANK), _NO_RANK)
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.minimum.reduceat(rank, starts)
            sizes = np.diff(np.append(starts, len(word)))
            chosen = (rank == np.repeat(best, sizes)) & (rank != _NO_RANK)
            # In a run such as "aaaa" every second pair overlaps the one before it.
            spots = np.flatnonzero(chosen)
            run = np.cumsum(np.append(True, np.diff(spots) > 1)) if len(spots) else spots
            first = spots[np.searchsorted(run, run)] if len(spots) else spots
            spots = spots[(spots - first) % 2 == 0]
            symbols[spots] = self.pair_made[at[spots]]
            keep = np.ones(len(symbols), bool)
            keep[spots + 1] = False
            # Words without a pair left are finished and leave the array.
            finished = np.repeat(best == _NO_RANK, sizes)
            done_symbols.append(symbols[finished])
            done_words.append(word[finished])
            keep &= ~finished
            symbols, word = symbols[keep], word[keep]
        symbols, word = (np.concatenate([*d, x]) for d, x in ((done_symbols, symbols), (done_words, word)))
        order = np.argsort(word, kind="stable")
        ends = np.cumsum(np.bincount(word, minlength=len(words)))
        symbols = symbols[order].astype("<i4")
        return [symbols[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)] if words else []

    def learn(self, plain: list[str], odd: list[str]) -> None:
        """Encode new chunks and remember their ids as packed 32-bit integers.

        One search splits all ``plain`` chunks, a line each; ``odd`` ones go
        through the library's own splitter one by one.
        """
        words: dict[str, int] = {}
        parts: list[int] = []
        ends = []
        for word in _SPLIT.findall("\n".join(plain)) if plain else ():
            if word == "\n":
                ends.append(len(parts))
            else:
                parts.append(words.setdefault(word, len(words)))
        spelled = [w.encode() for w in words]
        if plain:
            ends.append(len(parts))
        for chunk in odd:
            for piece in self.special_cut.split(chunk) if self.special_cut else [chunk]:
                if piece in self.special:
                    parts.append(-1 - self.special[piece])
                elif piece:
                    for word, _ in self.split(piece):
                        parts.append(len(spelled))
                        spelled.append(bytes(map(self.symbols.__getitem__, word)))
            ends.append(len(parts))
        ids = [x.tobytes() for x in self.merge(spelled)]
        coded = [ids[p] if p >= 0 else np.array([-1 - p], "<i4").tobytes() for p in parts]
        at = 0
        for chunk, end in zip([*plain, *odd], ends, strict=True):
            self.known.put(chunk, coded[at] if end == at + 1 else b"".join(coded[at:end]))
            at = end

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as packed little-endian 32-bit integers; null is empty."""
        cut, plain, odd = [], set(), set()
        for text in texts:
            if not text:
                cut.append([])
            elif _RARE.search(text) or text[0] in " \n" or text[-1] in " \n" or any(x in text for x in self.unsafe):
                chunks = _CUT.split(text)
                cut.append([chunks[0], *[" " + c for c in chunks[1:]]])
                odd.update(cut[-1])
            else:
                cut.append(text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0"))
                plain.update(cut[-1])
        seen = plain | odd
        self.known.trim(seen)
        plain, odd = plain.difference(self.known), odd.difference(self.known)
        if "\n" in plain:  # the mark between plain chunks
            plain.remove("\n")
            odd.add("\n")
        self.learn(list(plain), list(odd))
        known = self.known.__getitem__
        return [b"".join(map(known, chunks)) for chunks in cut]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


def coder_of(definition: str) -> BytePairCoder:
    """One per worker and vocabulary, shared by its tasks in a row."""
    return remembered(("byte pairs", definition), lambda: BytePairCoder(definition))


def _groups(texts: pa.Array, most: int = 1 << 23) -> Iterator[list[str | None]]:
    """Slices of about ``most`` bytes, so that long texts don't pile up in memory."""
    size = max(1, len(texts) * most // max(most, texts.nbytes))
    for at in range(0, len(texts), size):
        yield texts[at : at + size].to_pylist()


def encode(spark: SparkSession, text: Column, definition: str) -> Column:
    """Token ids (array<int>) of a text column; null and empty texts give no ids.

    ``definition`` is the tokenizer file's content: a vocabulary of fixed size,
    which is broadcast to the workers.
    """
    shared = spark.sparkContext.broadcast(definition)

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = coder_of(shared.value)
        for texts in batches:
            packed = [x for group in _groups(texts) for x in coder.encode(group)]
            ends = np.cumsum([0, *map(len, packed)]) // 4
            values = pa.array(np.frombuffer(b"".join(packed), "<i4"))
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    return ids(text)


def decode(spark: SparkSession, ids: Column, definition: str) -> Column:
    """The text of an array of token ids; special tokens are written out."""
    shared = spark.sparkContext.broadcast(definition)

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = coder_of(shared.value)
        for lists in batches:
            values, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
            yield pa.array(
                [coder.decode(values[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.string()
            )

    return text(ids)


def round_trip(spark: SparkSession, text: Column, definition: str) -> Column:
    """Encode and decode each text in one step, and give only what tells results apart.

    The struct has n_tokens, ids_sha256 (of the decimal ids, joined by commas) and
    decoded_sha256 (of the decoded text in UTF-8), both in hex.  Neither ids nor
    decoded texts leave the task, which needs one coder instead of two.
    """
    shared = spark.sparkContext.broadcast(definition)

    @F.arrow_udf("struct<n_tokens long, ids_sha256 string, decoded_sha256 string>")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = coder_of(shared.value)
        for texts in batches:
            rows = []
            for group in _groups(texts):
                for packed in coder.encode(group):
                    ids = np.frombuffer(packed, "<i4")
                    listed = ",".join(map(str, ids.tolist()))
                    rows.append((len(ids), sha256(listed.encode()).hexdigest(), sha256(coder.decode(ids).encode()).hexdigest()))
            sizes, coded, decoded = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(coded, pa.string()), pa.array(decoded, pa.string())],
                ["n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return digests.asNondeterministic()(text)  # so that it runs once a row
