"""Token ids of many texts, encoding each distinct word of a block once.

The tokenizer drops white space, so a text's ids are the ids of its words in order.
Distinct words are encoded with the same vocabulary by a faster byte-pair library;
words outside Latin script, and ones that hold special tokens or control characters,
go through the tokenizer itself.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
WORD_END, SEPARATOR = "\0", "\1"
UNUSUAL = r"[^ -~\n\x{a1}-\x{12f}\x{131}-\x{24f}]|<\|"


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the concatenated runs [start, start + length)."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def release_memory() -> None:
    """Hand Arrow's unused memory back, which a reused worker would otherwise keep from batch to batch."""
    pa.default_memory_pool().release_unused()


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, the others from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordEncoder:
    """Encodes texts with a byte-level tokenizer file that has word ends and no white space."""

    def __init__(self, tokenizer_file: str):
        import regex
        import tiktoken

        self._file = tokenizer_file
        with open(tokenizer_file, encoding="utf-8") as f:
            described = json.load(f)
        special = {t["content"] for t in described["added_tokens"]}
        suffix, symbols, ranks = described["model"]["end_of_word_suffix"], _byte_of_symbol(), {}
        for token, rank in described["model"]["vocab"].items():
            if token not in special:
                ends = token.endswith(suffix) and token != suffix
                body = bytes(symbols[c] for c in (token.removesuffix(suffix) if ends else token))
                ranks[body + (WORD_END.encode() if ends else b"")] = rank
        split = described["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._parts = regex.compile(split)
        self._separator = ranks[SEPARATOR.encode()]
        self._pairs = tiktoken.Encoding(
            "words", pat_str=r"[^\x00\x01\s]+\x00|\x01", mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def _tokenizer(self):
        """The full tokenizer, loaded when a first unusual word needs it."""
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_file(self._file)

    def _encode_marked(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids and their number per word of a text whose parts and words end in marks."""
        text = unicodedata.normalize("NFC", text).lower()
        ids = self._pairs.encode_to_numpy(text, disallowed_special=()).astype(np.uint32)
        ends = np.flatnonzero(ids == self._separator)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    def _encode_letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        mark = WORD_END + SEPARATOR
        return self._encode_marked(mark.join(words) + mark)

    def _encode_mixed(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        text = self._parts.sub(rf"\g<0>{WORD_END}", "\n".join(unicodedata.normalize("NFC", w).lower() for w in words))
        return self._encode_marked(text.replace("\n", SEPARATOR) + SEPARATOR)

    def _encode_unusual(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        coded = [e.ids for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([i for c in coded for i in c], np.uint32), np.array([len(c) for c in coded])

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words, and where each word's ids start and how many it has."""
        words = pc.utf8_rtrim(words, " \n")
        unusual = pc.match_substring_regex(words, UNUSUAL).to_numpy(zero_copy_only=False)
        letters = pc.match_substring_regex(words, r"^\pL+$").to_numpy(zero_copy_only=False) & ~unusual
        kinds = (
            (letters, self._encode_letters),
            (~letters & ~unusual, self._encode_mixed),
            (unusual, self._encode_unusual),
        )
        found, starts, sizes, total = [], np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), 0
        for mask, encode in kinds:
            if mask.any():
                ids, counts = encode(words.filter(pa.array(mask)).to_pylist())
                sizes[mask] = counts
                starts[mask] = total + np.cumsum(counts) - counts
                total += len(ids)
                found.append(ids)
        return np.concatenate(found), starts, sizes

    def _encode_chunk(self, texts: list[bytes]) -> list[np.ndarray]:
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
        data = np.frombuffer(b"".join(texts), np.uint8)
        # A word keeps the blank that ends it, so that words fill the text without gaps.
        cut = np.zeros(len(data) + 1, bool)
        cut[1:] = (data == 32) | (data == 10)
        cut[0] = True
        cut[ends] = True
        cuts = np.flatnonzero(cut)
        words = pa.Array.from_buffers(
            pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)]
        ).dictionary_encode()
        ids, starts, sizes = self._encode_words(words.dictionary)
        word = words.indices.to_numpy(zero_copy_only=False)
        counts = sizes[word]
        flat = ids[gather(starts[word], counts)]
        so_far = np.concatenate([[0], np.cumsum(counts)])
        bounds = so_far[np.searchsorted(cuts, np.concatenate([[0], ends]))]
        return [flat[a:b] for a, b in zip(bounds[:-1], bounds[1:])]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text as unsigned 32-bit numbers; none for null or blank texts."""
        result, chunk, size = [], [], 0
        for text in texts:
            chunk.append((text or "").encode())
            size += len(chunk[-1])
            if size >= CHUNK_BYTES:
                result += self._encode_chunk(chunk)
                chunk, size = [], 0
        return result + (self._encode_chunk(chunk) if size else [np.empty(0, np.uint32) for _ in chunk])


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The worker's encoder, kept from task to task."""
    return WordEncoder(tokenizer_file)
