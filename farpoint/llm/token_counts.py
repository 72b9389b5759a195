"""Token counts kept in a cache keyed by content and tokenizer."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farpoint.llm import texts as tx
from farpoint.sources import files

MEMO_WORDS = 1_000_000


def collapse_spaces(text: Column) -> Column:
    """Runs of ASCII white space as one space, none at the ends."""
    return F.trim(F.regexp_replace(text, r"[ \t\r\n]+", " "))


def count_tokens(docs: DataFrame, keep: list[str], tokenizer_file: str, cache: str, text: str = "text", drops_spaces: bool = False) -> DataFrame:
    """Count each text's tokens, encoding only content that ``cache`` has no count for.

    ``tokenizer_file`` is a ``tokenizers`` .json or a ``sentencepiece`` .model
    that driver and executors can open.  Counts are those of the library without
    begin, end or added special tokens.  ``cache`` is a Parquet folder of
    (content digest, tokenizer digest, count); new counts are appended to it, so
    a later call over old and new documents encodes the new ones only.

    Set ``drops_spaces`` for a tokenizer that discards white space and never
    joins what it separates: then texts that differ in ASCII white space share
    one entry, and words are encoded once and summed.

    Returns the ``keep`` columns, ``n_bytes`` (UTF-8) and ``n_tokens``.  A null
    text counts as empty; repeated rows each get their count.
    """
    spark = docs.sparkSession
    version = tokenizer_digest(tokenizer_file)
    body = F.coalesce(docs[text].cast("string"), F.lit(""))
    content = collapse_spaces(body) if drops_spaces else body
    keyed = docs.select(F.struct(*[docs[c] for c in keep]).alias("row"), F.octet_length(body).cast("long").alias("n_bytes"), F.sha2(content, 256).alias("content"))
    wanted = docs.select(F.sha2(content, 256).alias("content"), content.alias("body"))
    if files.exists(spark, cache):
        wanted = wanted.join(stored_counts(spark, cache, version), "content", "left_anti")
    # grouping by both columns removes copies before anything is shuffled
    misses = wanted.groupBy("content", "body").agg(F.lit(version).alias("tokenizer"))

    def start():
        count = TokenCounter(tokenizer_file, drops_spaces)
        return lambda texts: [pa.array(count(texts), pa.int64())]

    tx.annotate(misses, "body", ["content", "tokenizer"], start, [T.StructField("n_tokens", T.LongType())]).write.mode("append").parquet(cache)
    return keyed.join(stored_counts(spark, cache, version), "content").select("row.*", "n_bytes", "n_tokens")


def stored_counts(spark, cache: str, version: str) -> DataFrame:
    """One count for each content; two writers may have stored the same one."""
    return spark.read.parquet(cache).where(F.col("tokenizer") == version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def tokenizer_digest(path: str) -> str:
    """Identifies a tokenizer by its file's content and its library's version."""
    import sentencepiece
    import tokenizers

    library = sentencepiece.__version__ if path.endswith(".model") else tokenizers.__version__
    with open(path, "rb") as f:
        return hashlib.sha256(f.read() + library.encode()).hexdigest()


class TokenCounter:
    """Counts tokens, remembering a bounded number of words if texts can be split into them."""

    def __init__(self, path: str, by_word: bool) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.memo: dict[bytes, int] = {}
        self.mark = None
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.ids = lambda texts: model.encode(texts, num_threads=1)
        else:
            import tokenizers

            model = tokenizers.Tokenizer.from_file(path)
            model.no_truncation()
            model.no_padding()
            self.ids = lambda texts: [e.ids for e in model.encode_batch_fast(texts, add_special_tokens=False)]
            special = [(i, t.content) for i, t in model.get_added_tokens_decoder().items() if t.special]
            self.mark = special[0] if special else None
        self.by_word = by_word

    def __call__(self, texts: pa.LargeStringArray) -> np.ndarray:
        if not self.by_word:
            return np.array([len(ids) for ids in self.ids(texts.to_pylist())], np.int64)
        # bytes split at ASCII white space only, which every such tokenizer drops
        words = [text.split() for text in texts.cast(pa.large_binary()).to_pylist()]
        new = set().union(*words).difference(self.memo)
        if len(self.memo) + len(new) > MEMO_WORDS:
            self.memo = {}
            new = set().union(*words)
        self._learn([w.decode() for w in new])
        return np.array([sum(map(self.memo.__getitem__, w)) for w in words], np.int64)

    def _learn(self, words: list[str]) -> None:
        """Encode many words as one text, with a special token after each to tell them apart."""
        own = [w for w in words if self.mark is None or self.mark[1] in w]
        self.memo.update((w.encode(), len(ids)) for w, ids in zip(own, self.ids(own), strict=True))
        if self.mark is None:
            return
        joined = [w for w in words if self.mark[1] not in w]
        ids = np.array(self.ids(["".join(f"{w} {self.mark[1]} " for w in joined)])[0], np.int64)
        stops = np.flatnonzero(ids == self.mark[0])
        self.memo.update(zip((w.encode() for w in joined), (np.diff(stops, prepend=-1) - 1).tolist(), strict=True))
