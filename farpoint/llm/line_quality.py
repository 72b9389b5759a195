"""Clean texts line by line, then reject those that lose too much."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from farpoint.llm import texts as tx

WINDOW = 8
SYMBOLS = "#*$%&|<>"
#: What may end a line of prose: sentence marks of several scripts, and closing quotes and brackets.
ENDS = tuple(".!?…:;,\"'”’»)]。！？；：，」』）؟।")
SENTENCE = re.compile("[.!?…。！？؟।]")
SEPARATOR = re.compile(r"\s[|›»·•>/]+(?=\s)")
#: Phrases of notices that surround the text of web pages.
NOTICES = (
    "all rights reserved", "click here", "cookie policy", "enable javascript", "lorem ipsum", "privacy policy",
    "sign in", "sign up", "skip to content", "subscribe to", "terms of service", "terms of use", "use cookies", "uses cookies",
)
FAULTS = ("navigation", "boilerplate", "punctuation", "symbols", "capitals")


def line_fault(line: str) -> str | None:
    """The first rule that a line breaks, or None; blank lines break none.

    * ``navigation``: at least three items between separators, of four words at most on average;
    * ``boilerplate``: a phrase of a web page's notices in a line of at most 30 words;
    * ``symbols``: at least three symbols, and as many as words;
    * ``capitals``: at least eight words, all in capitals;
    * ``punctuation``: a fragment of under five words and 25 characters without an end
      mark, or 60 words or more without a sentence mark.
    """
    line = line.strip()
    if not line:
        return None
    n_words = len(line.split())
    separators = len(SEPARATOR.findall(line))
    if separators >= 2 and n_words - separators <= 4 * (separators + 1):
        return "navigation"
    if n_words <= 30 and any(notice in line.lower() for notice in NOTICES):
        return "boilerplate"
    if sum(map(line.count, SYMBOLS)) >= max(3, n_words):
        return "symbols"
    if n_words >= 8 and line.isupper():
        return "capitals"
    if n_words < 5 and len(line) < 25 and not line.endswith(ENDS) or n_words >= 60 and not SENTENCE.search(line):
        return "punctuation"
    return None


def clean_lines(docs: DataFrame, keep: list[str], text: str = "text", most_lost: float = 0.3) -> DataFrame:
    """Remove the lines that break a rule of :func:`line_fault`, and reject texts that lose too much.

    Returns the ``keep`` columns and

    * ``n_words`` (cut at ASCII white space), ``word_chars`` (characters in words),
      ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier line) and
      ``n_repeat_words`` (words in windows of eight that the text has twice or more);
    * ``base_failed``: under 20 words, or over 30% of them in such windows;
    * ``cleaned``, the text without the removed lines, ``faults``, how many each rule
      removed, and ``lost``, the share of ``word_chars`` that went with them;
    * ``kept``: not ``base_failed`` and at most ``most_lost`` lost.

    A null text counts as empty: it has no words, so it fails.
    """
    fields = [T.StructField(n, T.LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    fields += [T.StructField("base_failed", T.BooleanType()), T.StructField("cleaned", T.StringType())]
    fields += [T.StructField("faults", T.MapType(T.StringType(), T.LongType())), T.StructField("lost", T.DoubleType()), T.StructField("kept", T.BooleanType())]
    return tx.annotate(docs, text, keep, lambda: lambda texts: _judge(texts, most_lost), fields)


def _judge(texts: pa.LargeStringArray, most_lost: float) -> list[pa.Array]:
    words = tx.Words(texts, tx.marks("space"))
    offsets = tx.raw(texts)[1]
    n_words = words.counts()
    characters = (words.data & 0xC0) != 0x80
    in_words = tx.marks("space")[words.data] & characters
    symbols = np.isin(words.data, np.frombuffer(SYMBOLS.encode(), np.uint8))
    word_chars = tx.per_text(in_words, offsets)
    repeated = tx.per_text(_repeated_words(words), words.first)
    failed = (n_words < 20) | (100 * repeated > 30 * n_words)
    cleaned, faults, gone = [], [], np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts.to_pylist()):
        left, found = [], {}
        for line in text.split("\n"):
            fault = line_fault(line)
            if fault:
                found[fault] = found.get(fault, 0) + 1
                gone[i] += sum(map(len, re.findall(r"[^\x20\x09-\x0D]+", line)))
            else:
                left.append(line)
        cleaned.append("\n".join(left))
        faults.append(list(found.items()))
    lost = gone / np.maximum(word_chars, 1)
    columns = [n_words, word_chars, tx.per_text(symbols, offsets), _repeated_lines(words, offsets), repeated]
    return [pa.array(c, pa.int64()) for c in columns] + [
        pa.array(failed), pa.array(cleaned, pa.string()), pa.array(faults, pa.map_(pa.string(), pa.int64())), pa.array(lost), pa.array(~failed & (lost <= most_lost))]


def _within(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The hashes made different for different texts."""
    return tx.mix(hashes ^ tx.mix(owner.astype(np.uint64) + np.uint64(1)))


def _repeated_words(words: tx.Words) -> np.ndarray:
    """Which words lie in a window that their text has at least twice."""
    left = words.left()
    at = np.flatnonzero(left >= WINDOW)
    owner = np.repeat(np.arange(len(words.first) - 1), words.counts())
    _, which, counts = np.unique(_within(tx.grams(words.hashes, left, WINDOW)[at], owner[at]), return_inverse=True, return_counts=True)
    again = at[counts[which] > 1]
    return tx.cover(len(left), again, again + WINDOW)


def _repeated_lines(words: tx.Words, offsets: np.ndarray) -> np.ndarray:
    """How many lines with a word equal an earlier line of their text."""
    breaks = np.flatnonzero(words.data == 10)
    full = np.flatnonzero(np.diff(offsets))
    starts = np.union1d(breaks + 1, offsets[full])
    starts = starts[starts < len(words.data)]
    # a line ends at the next break, or where its text does
    ends = np.minimum(np.append(breaks, len(words.data))[np.searchsorted(breaks, starts)], offsets[np.searchsorted(offsets, starts, "right")])
    written = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[written], ends[written]
    owner = np.searchsorted(offsets, starts, "right") - 1
    hashes = tx.span_hashes(tx.byte_values(words.data), starts, ends)
    first = np.unique(_within(hashes, owner), return_index=True)[1]
    return np.bincount(owner, minlength=len(offsets) - 1) - np.bincount(owner[first], minlength=len(offsets) - 1)
