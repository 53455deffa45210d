"""Token counts from a byte-level BPE vocabulary compiled into two transducers.

The first reads characters and tells where the pieces start within which byte
pairs merge. It has few states, so a text is cut into chunks, each chunk is
turned into a map from its first to its last state, and a parallel prefix scan
composes the maps. The second reads a piece's bytes and counts the tokens that
they have given so far.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklens.llm.hashing import LARGE_SLICE, running, slices, spans
from sparklens.llm.tokenizer import default_vocabulary, read_vocabulary
from sparklens.session import small_batches
from sparklens.sources.tables import load

# Classes of characters. Those from LETTER on are letters; some end a contraction.
END, SPACE, WHITE, NUMBER, OTHER, QUOTE, LETTER, STMD, R, V, L, E = range(12)

# States: nothing open; one space; one other white space; more white space, by
# its last character; a run of letters, numbers, others; a quote that may begin
# a contraction; the same with one letter of 're, 've or 'll.
FREE, ONE_SPACE, ONE_WHITE, TO_SPACE, TO_WHITE, LETTERS, NUMBERS, OTHERS, QUOTED, QUOTED_R, QUOTED_V, QUOTED_L = range(12)

#: Outputs: a piece starts at this character, at the one before it.
HERE, BEFORE = 1, 2

CHUNK = 1024


def _rule(state: int, kind: int) -> tuple[int, int]:
    """Next state and output."""
    if kind == END:
        return FREE, HERE | (BEFORE if state in (QUOTED_R, QUOTED_V, QUOTED_L) else 0)
    run = LETTERS if kind >= LETTER else {SPACE: ONE_SPACE, WHITE: ONE_WHITE, NUMBER: NUMBERS, OTHER: OTHERS, QUOTE: QUOTED}[kind]
    white = kind in (SPACE, WHITE)
    joined = OTHERS if run == QUOTED else run
    if state in (ONE_SPACE, ONE_WHITE, TO_SPACE, TO_WHITE):
        if white:
            return (TO_SPACE if kind == SPACE else TO_WHITE), 0
        if state in (ONE_SPACE, TO_SPACE):  # the last space belongs to what follows
            return joined, BEFORE if state == TO_SPACE else 0
        return run, HERE | (BEFORE if state == TO_WHITE else 0)
    if state == QUOTED:
        if kind in (STMD, R, V, L):
            return {STMD: FREE, R: QUOTED_R, V: QUOTED_V, L: QUOTED_L}[kind], 0
        return (OTHERS, 0) if joined == OTHERS else (run, HERE)
    if state in (QUOTED_R, QUOTED_V, QUOTED_L):
        if kind == (L if state == QUOTED_L else E):
            return FREE, 0
        return run, BEFORE | (0 if run == LETTERS else HERE)
    if state != FREE and state == joined:
        return state, 0
    return run, HERE


_TABLE = np.array([[_rule(s, k) for k in range(12)] for s in range(12)], np.uint8)
_NEXT, _OUT = _TABLE[:, :, 0].ravel().copy(), _TABLE[:, :, 1].ravel().copy()


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Class of every code point."""
    first = {"L": LETTER, "N": NUMBER}
    kinds = np.array([first.get(unicodedata.category(chr(i))[0], OTHER) for i in range(0x110000)], np.uint8)
    kinds[[*range(0x09, 0x0E), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = WHITE
    for text, kind in ((" ", SPACE), ("'", QUOTE), ("stmd", STMD), ("r", R), ("v", V), ("l", L), ("e", E)):
        kinds[[ord(c) for c in text]] = kind
    return kinds


def piece_starts(kinds: np.ndarray) -> np.ndarray:
    """Positions at which a piece starts, among characters of the given classes."""
    count = -(-len(kinds) // CHUNK)
    chunks = np.full(count * CHUNK, END, np.uint8)
    chunks[: len(kinds)] = kinds
    steps = np.ascontiguousarray(chunks.reshape(count, CHUNK).T)
    maps = np.repeat(np.arange(12, dtype=np.uint8)[:, None], count, 1)
    for kind in steps:
        maps = _NEXT[maps * np.uint8(12) + kind]
    span = 1
    while span < count:  # map i comes to stand for all chunks up to i
        maps[:, span:] = np.take_along_axis(maps[:, span:], maps[:, :-span], 0)
        span *= 2
    state = np.append(np.uint8(FREE), maps[FREE, :-1])
    out = np.empty_like(steps)
    for i, kind in enumerate(steps):
        at = state * np.uint8(12) + kind
        out[i], state = _OUT[at], _NEXT[at]
    out = out.T.ravel()[: len(kinds)]
    starts = (out & HERE) > 0
    starts[:-1] |= (out[1:] & BEFORE) > 0
    return np.flatnonzero(starts)


class PieceCounter:
    """Counts the tokens of pieces; compiled from a vocabulary file.

    After each byte, an automaton tells the longest token that ends there, and
    ``shorter`` the next ones. Exactly one of them follows on the tokens
    before it in the way merging would leave them, and it emits one more token
    than the bytes before it had.
    """

    def __init__(self, path: str) -> None:
        ranks, self.special = read_vocabulary(path)
        size = max(ranks.values()) + 1
        self.size = np.zeros(size, np.int64)
        for token, i in ranks.items():
            self.size[i] = len(token)
        self._read_merges(path, ranks, size)
        self._compile(ranks, size)
        self.known = np.zeros(1 << 22, np.uint64)
        self.counts = np.zeros(1 << 22, np.int32)

    def _read_merges(self, path: str, ranks: dict[bytes, int], size: int) -> None:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)["model"]
        ids = content["vocab"]
        self.left, self.right = np.arange(size), np.arange(size)
        for merge in content["merges"]:
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            self.left[ids[a + b]], self.right[ids[a + b]] = ids[a], ids[b]
        merged = np.flatnonzero(self.left != np.arange(size))
        keys = self.left[merged] << 32 | self.right[merged]
        order = np.argsort(keys)
        self.pairs, self.merged = np.append(keys[order], -1), np.append(merged[order], 0)

    def _compile(self, ranks: dict[bytes, int], size: int) -> None:
        nodes: list[dict[int, int]] = [{}]
        token = [-1]
        for word, i in ranks.items():
            at = 0
            for byte in word:
                if byte not in nodes[at]:
                    nodes[at][byte] = len(nodes)
                    nodes.append({})
                    token.append(-1)
                at = nodes[at][byte]
            token[at] = i
        self.step = np.zeros((len(nodes), 256), np.int32)
        self.longest, self.shorter = np.full(len(nodes), -1), np.full(size, -1)
        fallback, queue = [0] * len(nodes), [0]
        for at in queue:
            if at:
                self.step[at] = self.step[fallback[at]]
                self.longest[at] = token[at] if token[at] >= 0 else self.longest[fallback[at]]
                if token[at] >= 0:
                    self.shorter[token[at]] = self.longest[fallback[at]]
            for byte, child in nodes[at].items():
                fallback[child] = int(self.step[at, byte]) if at else 0
                self.step[at, byte] = child
                queue.append(child)

    def _apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves tokens a and b side by side as they are.

        Undoes their merges from the last to the first. They would have
        joined if the parts that met at the border had a merge of their own
        that comes before the ones undone.
        """
        out = np.ones(len(a), bool)
        todo, limit = np.arange(len(a)), np.full(len(a), np.iinfo(np.int64).max)
        a, b = a.copy(), b.copy()
        while len(todo):
            key = a << 32 | b
            at = np.searchsorted(self.pairs[:-1], key)
            joins = (self.pairs[at] == key) & (self.merged[at] < limit)
            out[todo[joins]] = False
            in_a, in_b = self.left[a] != a, self.left[b] != b
            go = ~joins & (in_a | in_b)
            todo, a, b, in_a, in_b = todo[go], a[go], b[go], in_a[go], in_b[go]
            first = in_a & (~in_b | (a > b))
            # of equal ranks the left one merges first, so a merge of b is undone before that of a
            limit = np.where(first, a, b + 1)
            a, b = np.where(first, self.right[a], a), np.where(first, b, self.left[b])
        return out

    def _count(self, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Tokens of pieces, longest piece first."""
        n, longest = len(start), int(size[0])
        state = np.zeros(n, np.int32)
        last, count = np.zeros((longest + 1, n), np.int32), np.zeros((longest + 1, n), np.int32)
        for j in range(1, longest + 1):
            m = int(np.searchsorted(-size, -j, "right"))
            state[:m] = self.step[state[:m], data[start[:m] + j - 1]]
            token, todo = self.longest[state[:m]], np.arange(m)
            while len(todo):
                t = token[todo]
                before = j - self.size[t]
                fits = before == 0
                later = np.flatnonzero(~fits)
                fits[later] = self._apart(last[before[later], todo[later]].astype(np.int64), t[later])
                done = todo[fits]
                last[j, done], count[j, done] = t[fits], count[before[fits], done] + 1
                todo = todo[~fits]
                token[todo] = self.shorter[token[todo]]
        return count[size, np.arange(n)]

    def count(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Tokens of each piece; those of the pieces seen last are remembered."""
        value = spans(running(data.astype(np.uint64) * np.uint64(0xD1342543DE82EF95) + np.uint64(0x632BE59BD9B4E019)), start, end)
        slot = (value & np.uint64(len(self.known) - 1)).astype(np.int64)
        out = self.counts[slot].astype(np.int64)
        new = np.flatnonzero(self.known[slot] != value)
        if len(new):
            _, first, which = np.unique(value[new], return_index=True, return_inverse=True)
            first = new[first]
            size = end[first] - start[first]
            order = np.argsort(-size, kind="stable")
            counts, lo = np.zeros(len(first), np.int64), 0
            while lo < len(order):
                hi = lo + max(1, min(len(order) - lo, (1 << 21) // int(size[order[lo]] + 1)))
                part = order[lo:hi]
                counts[part] = self._count(data, start[first[part]], size[part])
                lo = hi
            self.known[slot[first]], self.counts[slot[first]] = value[first], counts
            # two new pieces can share a slot; then the last stays for both arrays alike
            out[new] = counts[which]
        return out


@lru_cache(maxsize=1)
def _counter(path: str) -> PieceCounter:
    return PieceCounter(path)


def _count_slice(texts: list[str], counter: PieceCounter) -> np.ndarray:
    total = np.zeros(len(texts), np.int64)
    parts, row = texts, np.arange(len(texts))
    for special in counter.special:  # written out in a text, it is one token and ends a piece
        if any(special in t for t in parts):
            cut = [t.split(special) for t in parts]
            np.add.at(total, row, [len(c) - 1 for c in cut])
            row = np.repeat(row, [len(c) for c in cut])
            parts = [p for c in cut for p in c]
    joined = "\n".join([*parts, ""])
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    kinds = _kinds()[points]
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    kinds[ends] = END
    start = piece_starts(kinds)
    byte = np.zeros(len(points) + 1, np.int64)
    np.cumsum(1 + (points > 0x7F).astype(np.int8) + (points > 0x7FF) + (points > 0xFFFF), out=byte[1:])
    real = kinds[start] != END
    stop = np.append(start[1:], len(points))[real]
    start = start[real]
    counts = counter.count(np.frombuffer(joined.encode(), np.uint8), byte[start], byte[stop])
    np.add.at(total, row[np.searchsorted(ends, start)], counts)
    return total


def token_count(text: Column | str, vocabulary: str | None = None) -> Column:
    """Number of tokens of a text, without added ones; null and empty texts have none."""
    path = vocabulary or default_vocabulary()

    @F.arrow_udf("long")
    def count(column: pa.Array) -> pa.Array:
        rows = [_count_slice([t or "" for t in column[p.first : p.first + p.rows].to_pylist()], _counter(path)) for p in slices(column, LARGE_SLICE)]
        return pa.array(np.concatenate([*rows, np.zeros(0, np.int64)]), pa.int64())

    return count(text)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 512 tokens."""
    small_batches(spark)
    docs = load(spark, root, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), token_count("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)
