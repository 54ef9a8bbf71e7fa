"""Byte-level BPE as a streaming transducer with bounded lookahead, and its decoder.

Encoding reads bytes and emits a token once no later byte can change it:

* Text is first cut into pieces (a word with the space before it, digits, other signs,
  white space). Merges never cross a piece's end, so all tokens of a finished piece are stable.
  Pieces up to `SHORT` bytes are therefore merged whole, each distinct piece of a slice of
  texts once, all of them side by side in numpy.
* A longer piece, such as a page of letters without a space, goes through `Transducer`.
  It keeps, for every position, the last token of the text up to there. A token that crosses
  the end of what was read starts less than the longest token's length before it, so that length,
  computed from the merge list, is a sufficient lookahead: where the token chains of all those
  positions agree, the tokens are final. They are emitted, and only the rest is kept.

Decoding looks up each token's bytes and turns bytes into text by a state machine that
holds back an unfinished character until its last byte arrives.

Defined results: a null text is empty and has no tokens; the text of a special token, such as
`<|endoftext|>`, becomes that token; bytes that are no valid UTF-8 decode to U+FFFD.
"""

from __future__ import annotations

import codecs
import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import words as w

SHORT = 256
LETTER, NUMBER, OTHER, SPACE = 1, 2, 3, 4
_SINGLE, _DOUBLE = b"stmd", (b"re", b"ve", b"ll")
_NONE = np.iinfo(np.int32).max


def _byte_letters() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    kinds = np.full(0x110000, OTHER, dtype=np.uint8)
    points = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    everything = "".join(map(chr, points))
    places = np.array(points)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for found in regex.finditer(pattern, everything):
            kinds[places[found.start():found.end()]] = kind
    return kinds


class Vocabulary:
    """Tokens and merges of a byte-level BPE file (`tokenizers` JSON)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        letters = _byte_letters()
        ids = {bytes(letters[c] for c in token): number for token, number in data["model"]["vocab"].items() if all(c in letters for c in token)}
        self.special = {x["content"].encode(): x["id"] for x in data["added_tokens"]}
        for content in self.special:
            ids.pop(content, None)
        self.tokens = {number: token for token, number in (ids | self.special).items()}
        self.single = np.array([ids[bytes([b])] for b in range(256)], dtype=np.int32)
        pairs = [tuple(bytes(letters[c] for c in side) for side in (m if isinstance(m, list) else m.split(" "))) for m in data["model"]["merges"]]
        keys = np.array([(ids[a] << 32) + ids[b] for a, b in pairs], dtype=np.int64)
        merged = np.array([ids[a + b] for a, b in pairs], dtype=np.int32)
        self.merged = merged
        self._fill(keys)
        self.ids = ids

    def _fill(self, keys: np.ndarray) -> None:
        """An open-addressed table from pairs to ranks."""
        self.bits = int(len(keys)).bit_length() + 3
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.ranks = np.full(1 << self.bits, _NONE, dtype=np.int32)
        slots = self._slot(keys)
        waiting = np.arange(len(keys))
        self.probes = 0
        while len(waiting):
            free = waiting[self.keys[slots[waiting]] < 0]
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.ranks[slots[placed]] = np.flatnonzero(placed)
            waiting = np.flatnonzero(~placed)
            slots[waiting] = (slots[waiting] + 1) & ((1 << self.bits) - 1)
            self.probes += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair in the merge list, or a very large number."""
        keys = (left.astype(np.int64) << 32) + right
        slots = self._slot(keys)
        found = np.where(self.keys[slots] == keys, self.ranks[slots], _NONE)
        open_ = np.flatnonzero((found == _NONE) & (self.keys[slots] >= 0))
        for _ in range(self.probes):
            if not len(open_):
                break
            slots[open_] = (slots[open_] + 1) & ((1 << self.bits) - 1)
            there = self.keys[slots[open_]]
            hit = there == keys[open_]
            found[open_[hit]] = self.ranks[slots[open_[hit]]]
            open_ = open_[~hit & (there >= 0)]
        return found

    @cached_property
    def lookahead(self) -> int:
        """The longest token's length in bytes."""
        return max(map(len, self.ids))

    @cached_property
    def endings(self) -> dict:
        """The tokens as a tree of their bytes from the last to the first; -1 holds a token that starts there."""
        root: dict = {}
        for token, number in self.ids.items():
            node = root
            for byte in reversed(token):
                node = node.setdefault(byte, {})
            node[-1] = number
        return root

    def merge(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of whole pieces that lie one after the other, and where each piece's tokens end."""
        symbols = self.single[data]
        piece = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        done_symbols, done_pieces = [], []
        while len(symbols):
            rank = np.full(len(symbols), _NONE, dtype=np.int32)
            inner = np.flatnonzero(piece[1:] == piece[:-1])
            rank[inner] = self.rank(symbols[inner], symbols[inner + 1])
            starts = np.flatnonzero(np.r_[True, piece[1:] != piece[:-1]])
            lengths = np.diff(np.r_[starts, len(symbols)])
            best = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            finished = best == _NONE
            if finished.any():
                done_symbols.append(symbols[finished])
                done_pieces.append(piece[finished])
            join = (rank == best) & ~finished
            overlap = np.flatnonzero(join[1:] & join[:-1])
            if len(overlap):  # of a a a, the first two merge
                places = np.flatnonzero(join)
                fresh = np.r_[True, np.diff(places) > 1]
                offset = np.arange(len(places)) - np.maximum.accumulate(np.where(fresh, np.arange(len(places)), 0))
                join[places[offset % 2 == 1]] = False
            symbols = np.where(join, self.merged[np.where(join, rank, 0)], symbols)
            keep = ~finished
            keep[1:] &= ~join[:-1]
            symbols, piece = symbols[keep], piece[keep]
        if not done_symbols:
            return np.empty(0, np.int32), np.zeros(len(ends), np.int64)
        symbols, piece = np.concatenate(done_symbols), np.concatenate(done_pieces)
        order = np.argsort(piece, kind="stable")
        return symbols[order], np.cumsum(np.bincount(piece, minlength=len(ends)))


class Transducer:
    """Encodes one piece that arrives in parts; memory does not grow with the piece."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.data = bytearray()
        self.last: list[int] = []
        self.follows = lru_cache(maxsize=1 << 16)(self._follows)

    def _follows(self, left: int, right: int) -> bool:
        """Whether the two tokens stay as they are when their bytes are encoded together."""
        both = self.vocabulary.tokens[left] + self.vocabulary.tokens[right]
        tokens, _ = self.vocabulary.merge(np.frombuffer(both, dtype=np.uint8), np.array([len(both)]))
        return tokens.tolist() == [left, right]

    def feed(self, part: bytes) -> list[int]:
        """Reads more of the piece; returns the tokens that are final now."""
        for byte in part:
            self.data.append(byte)
            self.last.append(self._last_token())
        end, reach = len(self.data), self.vocabulary.lookahead
        if end <= 2 * reach:
            return []
        common = None
        for position in range(end - reach + 1, end + 1):
            chain = set(self._ends(position))
            common = chain if common is None else common & chain
        stable = max(common, default=0)
        return self._emit(stable)

    def finish(self) -> list[int]:
        """The tokens of the rest of the piece, which ends here."""
        return self._emit(len(self.data))

    def _last_token(self) -> int:
        node, end = self.vocabulary.endings, len(self.data)
        for start in range(end - 1, -1, -1):
            node = node.get(self.data[start])
            if node is None:
                break
            if -1 in node and (start == 0 or self.follows(self.last[start - 1], node[-1])):
                return node[-1]
        raise AssertionError("every byte is a token")

    def _ends(self, position: int) -> Iterator[int]:
        while position:
            yield position
            position -= len(self.vocabulary.tokens[self.last[position - 1]])

    def _emit(self, end: int) -> list[int]:
        tokens = [self.last[position - 1] for position in self._ends(end)][::-1]
        del self.data[:end], self.last[:end]
        return tokens


def pieces(data: np.ndarray, offsets: np.ndarray, special: Iterable[bytes] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Where the pieces of the texts start, and which of them are special tokens."""
    size = len(data)
    kind = _classes()[:128][np.minimum(data, 127)]
    for first in np.flatnonzero(data >= 0xC0)[None, :]:
        lead = data[first].astype(np.int64)
        length = np.where(lead >= 0xF0, 4, np.where(lead >= 0xE0, 3, 2))
        point = lead & (0x7F >> length)
        for step in (1, 2, 3):
            more = length > step
            point = np.where(more, (point << 6) | (data[np.minimum(first + step, size - 1)] & 0x3F), point)
        kinds = _classes()[point]
        for step in (0, 1, 2, 3):
            more = length > step
            kind[first[more] + step] = kinds[more]
    edge = np.zeros(size + 3, dtype=bool)
    edge[offsets] = True
    marked = []
    raw = data.tobytes()
    for token in special:
        at = raw.find(token)
        while at >= 0:
            inside = np.searchsorted(offsets, at, side="right") == np.searchsorted(offsets, at + len(token), side="left")
            if inside:
                marked.append((at, at + len(token)))
            at = raw.find(token, at + (len(token) if inside else 1))
    for start, end in marked:
        edge[[start, end]] = True
    begins = edge.copy()
    begins[1:size] |= kind[1:] != kind[:-1]
    # White space before other text: its last character stands alone or, if a space, joins what follows.
    after = np.flatnonzero(begins[1:size] & ~edge[1:size] & (kind[:-1] == SPACE)) + 1
    before = after - 1
    for _ in range(3):
        before = np.where((data[before] & 0xC0) == 0x80, before - 1, before)
    begins[before] = True
    begins[after[data[before] == 0x20]] = False
    # An apostrophe that starts a piece takes s, t, m, d, re, ve or ll with it.
    quote = np.flatnonzero((data[:-1] == 0x27) & begins[: size - 1] & (kind[1:] == LETTER) & ~edge[1:size]) if size > 1 else np.empty(0, np.int64)
    next_, then = data[quote + 1] if len(quote) else data[:0], data[np.minimum(quote + 2, size - 1)] if len(quote) else data[:0]
    one = np.isin(next_, np.frombuffer(_SINGLE, dtype=np.uint8))
    two = (quote + 2 < size) & ~edge[quote + 2]
    two &= np.any([(next_ == a) & (then == b) for a, b in _DOUBLE], axis=0) if len(quote) else two
    begins[quote[one | two] + 1] = False
    begins[quote[one] + 2] = True
    begins[quote[two] + 3] = True
    for start, end in marked:
        begins[start + 1:end] = False
    starts = np.flatnonzero(begins[:size])
    flagged = np.isin(starts, [start for start, _ in marked]) if marked else np.zeros(len(starts), dtype=bool)
    return starts, flagged


def encode(vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of the texts `data[offsets[i]:offsets[i + 1]]`, and where each text's tokens start and end."""
    if not len(data):
        return np.empty(0, np.int32), np.zeros(len(offsets), np.int64)
    starts, flagged = pieces(data, offsets, vocabulary.special)
    ends = np.r_[starts[1:], len(data)]
    hashes = w.Words(data, starts, ends, offsets, offsets).hashes()
    _, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
    lengths = ends[sample] - starts[sample]
    odd = flagged[sample] | (lengths > SHORT)
    plain = np.flatnonzero(~odd)
    tokens, bounds = vocabulary.merge(data[spans(starts[sample[plain]], lengths[plain])], np.cumsum(lengths[plain]))
    first, count = np.zeros(len(sample), np.int64), np.zeros(len(sample), np.int64)
    first[plain], count[plain] = np.r_[0, bounds[:-1]][: len(plain)], np.diff(bounds, prepend=0)
    extra = [tokens]
    total = len(tokens)
    for number in np.flatnonzero(odd).tolist():
        piece = data[starts[sample[number]]:ends[sample[number]]].tobytes()
        found = [vocabulary.special[piece]] if flagged[sample[number]] else encode_long(vocabulary, piece)
        first[number], count[number] = total, len(found)
        extra.append(np.array(found, dtype=np.int32))
        total += len(found)
    tokens = np.concatenate(extra)
    counts = count[which]
    out = tokens[spans(first[which], counts)]
    return out, np.r_[0, np.cumsum(counts)][np.searchsorted(starts, offsets)]


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several spans, one after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def encode_long(vocabulary: Vocabulary, piece: bytes, part: int = 4096) -> list[int]:
    transducer = Transducer(vocabulary)
    tokens = []
    for start in range(0, len(piece), part):
        tokens += transducer.feed(piece[start:start + part])
    return tokens + transducer.finish()


def decode_parts(tokens: dict[int, bytes], parts: Iterable[Iterable[int]]) -> Iterator[str]:
    """Text of tokens that arrive in parts; a character is held back until it is whole."""
    state = codecs.getincrementaldecoder("utf-8")("replace")
    for part in parts:
        yield state.decode(b"".join(map(tokens.__getitem__, part)))
    yield state.decode(b"", final=True)


class Decoder:
    """Decodes many token lists at once."""

    def __init__(self, tokens: dict[int, bytes]):
        size = max(tokens) + 1
        self.lengths = np.array([len(tokens.get(i, b"")) for i in range(size)])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(tokens.get(i, b"") for i in range(size)), dtype=np.uint8)

    def texts(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        lengths = self.lengths[ids]
        data = self.data[spans(self.starts[ids], lengths)].tobytes()
        ends = np.r_[0, np.cumsum(lengths)][bounds].tolist()
        state = codecs.getincrementaldecoder("utf-8")("replace")
        return [state.decode(data[a:b], final=True) for a, b in zip(ends, ends[1:])]


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Token lists as little-endian unsigned 32-bit integers."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [
        None, pa.py_buffer((bounds * 4).astype(np.int32).tobytes()), pa.py_buffer(ids.astype("<u4").tobytes())])


def round_trip(docs: DataFrame, vocabulary: str | None = None, text_col: str = "text") -> DataFrame:
    """For every row: `row`, its tokens `ids` (little-endian unsigned 32-bit integers) and `decoded`, their text."""
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(vocabulary or default_vocabulary()))

    def both_ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        decoder = Decoder(words.tokens)
        for batch, data, offsets in w.slices(batches, "body"):
            ids, bounds = encode(words, data, offsets)
            yield pa.RecordBatch.from_arrays([batch.column("rest"), packed(ids, bounds), pa.array(decoder.texts(ids, bounds), pa.string())], ["rest", "ids", "decoded"])

    rest = docs.select(F.struct(*(c for c in docs.columns if c != text_col)).alias("rest"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    return rest.mapInArrow(both_ways, f"rest {rest.schema['rest'].dataType.simpleString()}, ids binary, decoded string")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's tokens and of the text that they decode to."""
    coded = round_trip(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return coded.select("rest.doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
