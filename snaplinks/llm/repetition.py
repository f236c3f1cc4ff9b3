"""Quality rules on repetition: how much of a text lies inside repeated n-grams and lines.

Every text's words are hashed once; rolling hashes then give its windows of several
lengths, and the characters covered by windows or lines that occur more than once are
measured against all characters in words.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from snaplinks.llm.batches import id_and_text, map_documents, window_hashes, word_hashes

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True


@dataclass(frozen=True)
class RepetitionRules:
    """Limits of the repetition rules.

    gram_shares: largest share of characters inside repeated windows, by window length;
    the first occurrence counts too.
    line_share: largest share of characters inside lines that repeat an earlier one.
    symbol_share: largest number of symbols per word.
    min_words, window, repeat_percent: the base rule, on the number of words and on the
    percentage of words inside repeated windows.
    """

    gram_shares: dict[int, float] = field(
        default_factory=lambda: {5: 0.30, 6: 0.28, 7: 0.26, 8: 0.24, 9: 0.22, 10: 0.20}
    )
    line_share: float = 0.30
    symbol_share: float = 0.1
    min_words: int = 10
    window: int = 5
    repeat_percent: int = 20


def covered(hashes: np.ndarray, n: int) -> np.ndarray:
    """Which words lie in a window of n words that occurs at least twice."""
    windows = window_hashes(hashes, n)
    edges = np.zeros(len(hashes) + 1, np.int64)
    if len(windows):
        order = np.argsort(windows)
        same = windows[order[1:]] == windows[order[:-1]]
        repeated = np.zeros(len(windows), bool)
        repeated[order[1:][same]] = True
        repeated[order[:-1][same]] = True
        starts = np.flatnonzero(repeated)
        edges[starts] += 1
        edges[starts + n] -= 1
    return np.cumsum(edges[:-1]) > 0


def measure(text: bytes, rules: RepetitionRules) -> tuple:
    """Counts and shares of one text, in the order of the columns of quality_rules."""
    words = text.split()
    raw = np.frombuffer(text, np.uint8)
    chars = ((raw & 0xC0) != 0x80) & ~SPACE[raw]
    n_chars = int(chars.sum())
    symbols = int(SYMBOL[raw].sum())
    seen: set[bytes] = set()
    repeated_lines = line_chars = 0
    for line in text.split(b"\n"):
        if line in seen:
            repeated_lines += 1
            line_chars += len(b"".join(line.split()).decode("utf-8", "replace"))
        elif line and not line.isspace():
            seen.add(line)
    hashes = word_hashes(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    if len(text) != int(((raw & 0xC0) != 0x80).sum()):  # characters of more than one byte
        ends = np.cumsum(sizes)
        inside = np.concatenate([[0], np.cumsum(((raw & 0xC0) != 0x80)[~SPACE[raw]])])
        sizes = inside[ends] - inside[ends - sizes]
    base = covered(hashes, rules.window)
    repeat_words = int(base.sum())
    shares = [
        float(sizes[base if n == rules.window else covered(hashes, n)].sum()) / max(n_chars, 1) for n in rules.gram_shares
    ]
    failed = len(words) < rules.min_words or 100 * repeat_words > rules.repeat_percent * len(words)
    line_share = line_chars / max(n_chars, 1)
    kept = not failed and line_share <= rules.line_share and symbols <= rules.symbol_share * len(words)
    kept = kept and all(s <= most for s, most in zip(shares, rules.gram_shares.values()))
    return len(words), n_chars, symbols, repeated_lines, repeat_words, failed, kept, max(shares), line_share


def quality_rules(docs: DataFrame, rules: RepetitionRules = RepetitionRules()) -> DataFrame:
    """Repetition measures of every document and whether it passes the rules.

    docs: doc_id and text; other columns are ignored.  Words are runs of characters other
    than blanks and control white space.  Returns one row per row of docs: doc_id, n_words,
    word_chars (characters in words), n_symbols, n_dup_lines (lines with a word that equal
    an earlier line), n_repeat_words (words inside repeated windows), base_failed, kept,
    gram_share (largest share over the window lengths) and line_share.  A null or empty
    text has no words and is not kept.
    """
    fields = [pa.field(n, pa.int64()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    fields += [pa.field(n, pa.bool_()) for n in ("base_failed", "kept")]
    fields += [pa.field(n, pa.float64()) for n in ("gram_share", "line_share")]
    schema = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, gram_share double, line_share double"
    )
    return map_documents(id_and_text(docs), lambda: lambda text: measure(text, rules), schema, fields)
