"""Remove passages that an earlier document has, located by Aho-Corasick automata."""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farpoint.llm import recurrence as rc
from farpoint.llm import texts as tx

GRAM = 5


def remove_recurring_phrases(docs: DataFrame, keep: list[str], doc_id: str = "doc_id", text: str = "text", span: int = 13) -> DataFrame:
    """Remove every word in a window of ``span`` words that a document with a smaller id also has.

    Words are cut at ASCII white space and compared unchanged; windows are judged
    on the input.  Recurring phrases are confirmed from the stretches of text
    around their anchors, and each partition compiles an automaton of its phrases
    and streams its stretches through it.  Returns the ``keep`` columns,
    ``n_words``, ``n_removed`` and ``kept`` (the other words joined by one space).
    A null text has no words; a row without an id neither loses words nor is an
    earlier document; rows that share an id are one document.
    """
    table = tx.marks("space")

    def units(texts: pa.LargeStringArray) -> rc.Units:
        words = tx.Words(texts, table)
        data = words.data.tobytes()

        def body(a: int, b: int) -> bytes:
            return b" ".join(data[words.starts[a] : words.ends[b - 1]].split())

        return rc.Units(words.hashes, words.left(), words.first, body)

    def start():
        def work(texts: pa.LargeStringArray, starts: pa.Array, ends: pa.Array) -> list[pa.Array]:
            words = tx.Words(texts, table)
            gone = tx.covered(words.first, starts, ends)
            data = words.data.tobytes()
            spans = list(zip(words.starts.tolist(), words.ends.tolist(), gone.tolist(), strict=True))
            kept = [b" ".join([data[i:j] for i, j, out in spans[a:b] if not out]).decode() for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)]
            return [pa.array(words.counts(), pa.int64()), pa.array(tx.per_text(gone, words.first), pa.int64()), pa.array(kept, pa.string())]

        return work

    key = F.struct(F.coalesce(docs[doc_id].cast("long"), F.lit(0)).alias("id"), tx.text_key(docs[text])["u"].alias("u"))
    rows = docs.select(docs[doc_id].cast("long").alias("id"), docs[text].cast("string").alias("text"), key.alias("key")).where("id is not null")
    spans = rc.recurring_spans(rows, units, GRAM, span, lambda found: locate(found, span), elsewhere=False)
    fields = [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept", T.StringType())]
    known = F.when(docs[doc_id].isNotNull(), key)
    return tx.annotate(tx.with_spans(docs, keep, text, known, spans), "text", ["row"], start, fields, ["starts", "ends"]).select("row.*", *[f.name for f in fields])


def locate(found: rc.Found, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Find every occurrence of the phrases of ``span`` words that more than one place in the stretches has."""
    least: dict[str, int] = {}
    confirmed: set[str] = set()
    stretches = [b.decode() for b in found.body]
    for stretch, first in zip(stretches, found.least.tolist(), strict=True):
        words = stretch.split(" ")
        for i in range(len(words) - span + 1):
            phrase = f" {' '.join(words[i : i + span])} "
            if phrase in least:
                confirmed.add(phrase)
            least[phrase] = min(first, least.get(phrase, first))
    automaton = ahocorasick.Automaton()
    for phrase in confirmed:
        automaton.add_word(phrase, (len(phrase), least[phrase]))
    if not confirmed:
        return (np.zeros(0, np.int64),) * 4
    automaton.make_automaton()
    rows, windows, firsts = [], [], []
    for row, stretch in enumerate(stretches):
        padded, seen, window = f" {stretch} ", 0, 0
        for end, (length, first) in automaton.iter(padded):
            begin = end + 1 - length
            window += padded.count(" ", seen, begin)
            seen = begin
            rows.append(row)
            windows.append(window)
            firsts.append(first)
    row, window, first = np.array(rows, np.int64), np.array(windows, np.int64), np.array(firsts, np.int64)
    # neighbouring windows with the same first document make one run
    new = np.ones(len(row), bool)
    new[1:] = (np.diff(row) != 0) | (np.diff(window) != 1) | (np.diff(first) != 0)
    at = np.flatnonzero(new)
    return row[at], window[at], window[np.append(at[1:], len(row)) - 1], first[at]
