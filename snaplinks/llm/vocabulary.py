"""Tokenizer files on executors, with bounded caches of what each word encodes to."""

from __future__ import annotations

import functools
import json
import os
import re

import numpy as np
import pyarrow as pa
import regex

from snaplinks.llm.batches import distinct_words, text_slices

# Words a worker remembers; at the limit it starts afresh, so memory stays bounded.
KNOWN_WORDS = 700_000


def read_tokenizer(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's definition, read on the driver; tasks receive the text, not the path."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def load(definition: str):
    """The tokenizer, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def ignores_space(tokenizer) -> bool:
    """Whether white space only separates words, so that each word encodes on its own."""
    sample = "a b\n c"
    if tokenizer.pre_tokenizer is None:
        return False
    text = tokenizer.normalizer.normalize_str(sample) if tokenizer.normalizer else sample
    return [p for p, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)] == ["a", "b", "c"]


# Printable characters that every normalizer step below leaves alone, but for case.
PLAIN = re.compile("[!-~\u00a1-\u00ac\u00ae-\u012f\u0131-\u024f]+")


# Latin letters, then marks: two pieces at most.
SIMPLE = re.compile("([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([!-&(-/:-@\\[-`{-~]*)")


def byte_characters() -> dict[int, str]:
    """The character that byte-level tokenizers write for each byte.

    Printable characters stand for themselves, the other bytes for those from 256 on.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: chr(b) if b in shown else chr(next(others)) for b in range(256)}


class PieceSplitter:
    """Splits plain words as the tokenizer's own normalizer and pre-tokenizer would.

    Only for definitions that lower the case, drop white space and split by one pattern;
    ``pattern`` is None for others, whose words must go through the tokenizer itself.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self.added = [t["content"] for t in spec["added_tokens"]]
        self.characters = byte_characters() | {32: " "}
        self.pattern = None
        steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        rules = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        if rules == ["NFC", "Replace", "Lowercase"] and [s["type"] for s in steps] == ["Split", "ByteLevel"]:
            whole = steps[0]["behavior"] == "Removed" and steps[0]["invert"]
            if whole and not steps[1]["add_prefix_space"] and not steps[1]["use_regex"]:
                self.pattern = regex.compile(steps[0]["pattern"]["Regex"])
        self.simple = self.pattern is not None and self.pattern.findall("ab.,!") == ["ab", ".,!"]

    def pieces(self, word: bytes) -> list[bytes] | tuple[bytes, ...] | None:
        """The word's pieces in lower case; None if the tokenizer itself must split it."""
        text = word.decode("utf-8", "replace")
        if self.simple and (match := SIMPLE.fullmatch(text)):
            letters, marks = match.groups()
            return (letters.lower().encode(), marks.encode()) if marks else (letters.lower().encode(),)
        if self.pattern is None or not PLAIN.fullmatch(text) or any(a in text for a in self.added):
            return None
        return [piece.encode() for piece in self.pattern.findall(text.lower())]

    def shown(self, pieces: bytes) -> str:
        """Pieces, with blanks between them, in the characters that the vocabulary has for their bytes."""
        return pieces.decode("latin-1").translate(self.characters)


class Encoder:
    """Texts to token ids, as the tokenizers library gives them without added tokens.

    Where white space only separates words, a text is the concatenation of its words, and
    each distinct piece of a word is encoded once.  Ids are little-endian
    unsigned 32-bit integers.
    """

    def __init__(self, definition: str):
        self.tokenizer = load(definition)
        self.by_word = ignores_space(self.tokenizer)
        self.splitter = PieceSplitter(definition)
        spec = json.loads(definition)
        suffix = spec["model"].get("end_of_word_suffix")
        vocabulary = spec["model"]["vocab"]
        if not self.by_word or not suffix:
            self.splitter.pattern, self.splitter.simple = None, False
        else:
            self.last = np.zeros(max(vocabulary.values()) + 1, bool)
            self.last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
            self.merger = load(json.dumps(spec | {"normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}, "added_tokens": []}))
        self.known: dict[bytes, bytes] = {}

    def _encode(self, texts: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([t.decode("utf-8", "replace") for t in texts], add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _merge(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of pieces, which are encoded together; a piece ends at a marked token."""
        text = self.splitter.shown(b" ".join(pieces))
        found = self.merger.encode_batch_fast([text], add_special_tokens=False)[0]
        ids = np.array(found.ids, "<u4")
        ends = (4 * (np.flatnonzero(self.last[ids]) + 1)).tolist()
        data = ids.tobytes()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def _learn(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Encode new words; a piece of a word is remembered like a word."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        known, split = self.known, self.splitter.pieces
        pieces, whole, several = set(), [], []
        for word in words:
            found = split(word)
            if found is None:
                whole.append(word)
            else:
                pieces.update(found)
                if len(found) > 1 or found[0] != word:
                    several.append((word, found))
        new = [piece for piece in pieces if piece not in known]
        if new:
            known.update(zip(new, self._merge(new), strict=True))
        known.update(zip(whole, self._encode(whole)))
        for word, found in several:
            known[word] = known[found[0]] if len(found) == 1 else b"".join([known[piece] for piece in found])
        return known

    def encode(self, texts: pa.Array, end_id: int) -> list[np.ndarray]:
        """The token ids of each text of a binary array, followed by ``end_id``."""
        if not self.by_word:
            return [np.append(np.frombuffer(ids, "<u4"), np.uint32(end_id)) for ids in self._encode(texts.to_pylist())]
        encoded = []
        for part in text_slices(texts):
            words, places, offsets = distinct_words(part)
            found = list(map(self.known.get, words))
            if None in found:
                known = self._learn([word for word, ids in zip(words, found) if ids is None])
                found = [known[word] if ids is None else ids for word, ids in zip(words, found)]
            sizes = np.fromiter(map(len, found), np.int32, len(found)) // 4
            # The texts' ids: each word's run is copied from the distinct words' ids.
            source, each = np.cumsum(sizes, dtype=np.int32) - sizes, sizes[places]
            ends = np.cumsum(each, dtype=np.int32)
            source = np.repeat(source[places] - (ends - each), each) + np.arange(each.sum(), dtype=np.int32)
            bounds = np.concatenate([[0], ends])[offsets]
            ids = np.insert(np.frombuffer(b"".join(found), "<u4")[source], bounds[1:], end_id)
            bounds = (bounds + np.arange(len(bounds))).tolist()
            encoded += [ids[a:b] for a, b in zip(bounds, bounds[1:])]
        return encoded


@functools.lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """The worker's encoder; it stays for later tasks."""
    return Encoder(definition)
