"""Merge-type sentencepiece vocabularies: encoding by an agenda of symbol pairs, and decoding."""

from __future__ import annotations

import heapq
import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from farpoint.llm import texts as tx

SPACE = "▁"
MEMO_CHUNKS = 800_000
SHORT = 24
ROWS = 4096
NONE = np.iinfo(np.int64).max


class PieceCodec:
    """Encodes and decodes texts with a sentencepiece BPE model that has byte pieces.

    The text's characters start as symbols.  An agenda holds every adjacent pair
    that forms a piece, best score first and leftmost first among equals; the
    best pair is merged and its new neighbours join the agenda until none is
    left.  Symbols without a piece become their bytes.

    No piece goes on past a space mark that follows another character, so a text
    is encoded in chunks of a word with the spaces before it, and a bounded
    number of chunks is remembered.  Short new chunks share one agenda, a row
    each; long ones have their own.  All new chunks are checked against the
    library, and a difference raises an error.
    """

    def __init__(self, path: str) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        size = self.library.get_piece_size()
        pieces = [self.library.id_to_piece(i) for i in range(size)]
        plain = [not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)) for i in range(size)]
        self.ids = {p: i for i, p in enumerate(pieces) if plain[i]}
        self.scores = {p: self.library.get_score(i) for p, i in self.ids.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.raw = [p.replace(SPACE, " ").encode() if plain[i] else bytes([int(p[3:5], 16)]) if self.library.is_byte(i) else b"" for i, p in enumerate(pieces)]
        if not self.library.is_byte(self.bytes[0]) or self.library.normalize(" ﬁ  a") != f"{SPACE * 2}ﬁ{SPACE * 2}a":
            raise ValueError("the model must have byte pieces and leave texts as they are but for a space in front")
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.ids):
            raise ValueError("the model must not join words or lines")
        self.chunks = re.compile(r" +[^ \n]*|[^ \n]+|\n")
        self.ends = [np.array([i], "<u4").tobytes() for i in (self.library.bos_id(), self.library.eos_id())]
        self.memo: dict[str, bytes] = {}
        self._tables()

    def _tables(self) -> None:
        """Single characters by code point, and for each pair of pieces that forms a piece that one and its rank."""
        self.letters = np.full(0x110000, -1, np.int32)
        for p, i in self.ids.items():
            if len(p) == 1:
                self.letters[ord(p)] = i
        order = np.argsort([-self.scores.get(p, -np.inf) for p in map(self.library.id_to_piece, range(len(self.raw)))], kind="stable")
        self.ranks = np.empty(len(order), np.int32)
        self.ranks[order] = np.arange(len(order))
        pairs = sorted((self.ids[p[:c]] << 32 | self.ids[p[c:]], i) for p, i in self.ids.items() for c in range(1, len(p)) if p[:c] in self.ids and p[c:] in self.ids)
        self.pairs, self.merged = (np.array(x, np.int64) for x in zip(*pairs, strict=True))
        # a character that is no piece itself but occurs in one needs the strings
        self.whole = all(c in self.ids for p in self.ids for c in p)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids with begin and end, as little-endian unsigned 32-bit integers."""
        # the space mark itself, where a text has one, reads as a space
        chunks = [self.chunks.findall(" " + text.replace(SPACE, " ")) if text else [] for text in texts]
        new = set().union(*chunks).difference(self.memo)
        if len(self.memo) + len(new) > MEMO_CHUNKS:
            self.memo = {}
            new = set().union(*chunks)
        if new:
            self._learn(sorted(new, key=len))
        begin, end = self.ends
        return [b"".join([begin, *map(self.memo.__getitem__, c), end]) for c in chunks]

    def _learn(self, chunks: list[str]) -> None:
        short = sum(len(c) <= SHORT for c in chunks) if self.whole else 0
        made = []
        for lo in range(0, short, ROWS):
            made += self.merge_rows([c.replace(" ", SPACE) for c in chunks[lo : min(short, lo + ROWS)]])
        made += [np.array(self.merge(c.replace(" ", SPACE)), "<u4").tobytes() for c in chunks[short:]]
        line = np.array([self.bytes[10]], "<u4").tobytes()
        ours = np.frombuffer(b"".join(line + ids for ids in made), "<u4")
        # line breaks keep the chunks apart; the library puts a space in front
        theirs = np.array(self.library.encode("".join("\n" + c for c in chunks))[1:], "<u4")
        if not np.array_equal(ours, theirs):
            raise ValueError("ids differ from the library's")
        self.memo.update(zip(chunks, made, strict=True))

    def merge_rows(self, chunks: list[str]) -> list[bytes]:
        """Packed ids of short chunks: in each step every row merges the best pair of its agenda."""
        n, width = len(chunks), max(map(len, chunks)) + 1
        codes = np.frombuffer("".join(c.ljust(width, "\0") for c in chunks).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(n, width)
        lengths = np.array([len(c) for c in chunks])
        inside = np.arange(width) < lengths[:, None]
        symbols = np.where(inside, self.letters[codes], -1).astype(np.int64)
        after = np.tile(np.arange(1, width + 1), (n, 1))
        before = np.tile(np.arange(-1, width - 1), (n, 1))
        agenda = np.full((n, width), NONE, np.int64)
        agenda[:, :-1] = self._rank(symbols[:, :-1], symbols[:, 1:])
        alive = inside.copy()
        rows = np.arange(n)
        while len(rows):
            i = agenda[rows].argmin(1)
            best = agenda[rows, i]
            rows, i, best = (x[best < NONE] for x in (rows, i, best))
            j = after[rows, i]
            k = after[rows, j]
            symbols[rows, i] = best & 0xFFFFFFFF
            alive[rows, j] = False
            agenda[rows, j] = NONE
            after[rows, i] = k
            before[rows, k] = i
            agenda[rows, i] = self._rank(symbols[rows, i], symbols[rows, k])
            h = before[rows, i]
            has = h >= 0
            agenda[rows[has], h[has]] = self._rank(symbols[rows[has], h[has]], symbols[rows[has], i[has]])
        made, stops = symbols[alive], np.cumsum(alive.sum(1)) * 4
        packed = made.astype("<u4").tobytes()
        out = [packed[a:b] for a, b in zip([0, *stops[:-1].tolist()], stops.tolist(), strict=True)]
        for r in np.flatnonzero((alive & (symbols < 0)).any(1)).tolist():
            out[r] = np.array(self.merge(chunks[r]), "<u4").tobytes()
        return out

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank and id of the piece that each pair forms, as one number, or NONE."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        piece = self.merged[at]
        return np.where((self.pairs[at] == keys) & (left >= 0) & (right >= 0), self.ranks[piece].astype(np.int64) << 32 | piece, NONE)

    def merge(self, text: str) -> list[int]:
        """Ids of one chunk, by an agenda of its own."""
        symbols, scores = list(text), self.scores
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        agenda = [(-scores[pair], i, pair) for i, pair in enumerate(map(str.__add__, symbols, symbols[1:])) if pair in scores]
        heapq.heapify(agenda)
        while agenda:
            _, i, pair = heapq.heappop(agenda)
            j = after[i]
            if not symbols[i] or j >= len(symbols) or symbols[i] + symbols[j] != pair:
                continue  # a merge since then has taken one of the two
            symbols[i], symbols[j] = pair, ""
            after[i] = k = after[j]
            if k < len(symbols):
                before[k] = i
                if (new := pair + symbols[k]) in scores:
                    heapq.heappush(agenda, (-scores[new], i, new))
            if (h := before[i]) >= 0 and (new := symbols[h] + pair) in scores:
                heapq.heappush(agenda, (-scores[new], h, new))
        return [i for s in symbols if s for i in ([self.ids[s]] if s in self.ids else [self.bytes[b] for b in s.encode()])]

    def decode(self, packed: bytes) -> str:
        """The text of packed ids; the space in front goes, and broken bytes become U+FFFD."""
        text = b"".join(map(self.raw.__getitem__, np.frombuffer(packed, "<u4").tolist()))
        return text.removeprefix(b" ").decode("utf-8", "replace")


def encode_and_decode(docs: DataFrame, keep: list[str], model_file: str, text: str = "text") -> DataFrame:
    """Encode each whole text with begin and end ids and decode the ids again.

    ``model_file`` must be readable on every executor.  Returns the ``keep``
    columns, ``n_tokens`` (all ids), ``token_ids`` (binary: little-endian
    unsigned 32-bit integers) and ``decoded``.  A null or empty text has only the
    begin and end ids and decodes to an empty text.
    """

    def start():
        codec = PieceCodec(model_file)

        def work(texts: pa.LargeStringArray) -> list[pa.Array]:
            packed = codec.encode(texts.to_pylist())
            return [pa.array([len(p) // 4 for p in packed], pa.int64()), pa.array(packed, pa.binary()), pa.array(map(codec.decode, packed), pa.string())]

        return work

    return tx.annotate(docs, text, keep, start, [T.StructField("n_tokens", T.LongType()), T.StructField("token_ids", T.BinaryType()), T.StructField("decoded", T.StringType())])
