"""Groups of documents whose sets of word shingles are nearly the same.

The join finds every pair of sets whose Jaccard similarity reaches a threshold,
as far as it decides which documents belong together. Two such sets share a
token among the first few of each, whatever order all tokens are put in. Here
frequent tokens come last, so that passages which many documents share don't
bring them together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklens.llm.components import connected_components
from sparklens.llm.hashing import Slice, mix, ngrams, running, slices, spans, unique_by_row, words
from sparklens.session import broadcast_up_to, small_batches, stored
from sparklens.sources.tables import load

#: Frequent tokens that the orders know at most; any number gives the same result.
FREQUENT = 1 << 17

#: Tokens that a task counts at once; it forgets those it then has no more than twice.
HELD = 500_000

#: Rows of one shared token that are compared in one piece, and ids that are broadcast at most.
TILE, BROADCAST = 2048, 2_000_000

#: Pairs held before they are reduced, and 64-bit words of bitmaps compared at once.
PAIRS, COMPARED = 200_000, 1 << 19

#: Rows of several tiles that a task holds at once, if no tile is larger.
TOGETHER = 8192

#: Sets of one component that are brought together.
BLOCK = 1024

#: Bits of a set's bitmap: at least this many, and this many for each token in which a linked set of its size may differ.
LEAST_BITS, BITS = 128, 8

#: Nodes of a token, next in size, among which a node's partner is looked for.
NEIGHBOURS = 16


@dataclass(frozen=True)
class Similarity:
    """Shingles of ``words`` words; sets are linked from ``percent`` on."""

    words: int = 5
    percent: int = 80

    def prefix(self, size: np.ndarray) -> np.ndarray:
        """Tokens of which one must be shared."""
        return size + (-self.percent * size) // 100 + 1

    def apart(self, size: np.ndarray) -> np.ndarray:
        """Tokens in which two linked sets of this size may differ."""
        return (100 - self.percent) * 2 * size // (100 + self.percent)

    def meet(self, size: np.ndarray, place: np.ndarray, other_size: np.ndarray, other_place: np.ndarray) -> np.ndarray:
        """Whether linked sets of these sizes can have their first common token at these places.

        All they share comes from there on, so enough tokens must follow in both.
        """
        least = -(-self.percent * (size + other_size) // (100 + self.percent))
        return np.minimum(size - place, other_size - other_place) >= least


@dataclass(frozen=True)
class Order:
    """Frequent tokens, ascending, with a class that grows with their number."""

    token: np.ndarray
    rank: np.ndarray

    def first(self, row: np.ndarray, token: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first ``most[row]`` tokens of each row; the input is sorted by row and token."""
        if len(self.token):
            at = np.minimum(np.searchsorted(self.token, token), len(self.token) - 1)
            rank = np.where(self.token[at] == token, self.rank[at], 0)
        else:
            rank = np.zeros(len(token), np.int64)
        order = np.argsort(row * 64 + rank, kind="stable")
        row, token = row[order], token[order]
        new = np.flatnonzero(np.append(True, row[1:] != row[:-1])[: len(row)])
        place = np.arange(len(row)) - np.repeat(new, np.diff(np.append(new, len(row))))
        keep = place < most[row]
        return row[keep], token[keep]


def shingle_sets(part: Slice, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of the distinct n-word shingles, without regard to the case of A-Z.

    A text of fewer words has one shingle, all of them; one without words has none.
    """
    found = words(part, lower=True)
    at, value = ngrams(found, n)
    count = np.diff(found.bounds)
    short = np.flatnonzero((count > 0) & (count < n))
    whole = spans(running(found.hash), found.bounds[short], found.bounds[short + 1])
    return unique_by_row(np.append(found.row[at], short), np.append(value, whole))


def _frequent(n: int) -> Callable:
    def frequent(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, counts, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
        held: list[np.ndarray] = []

        def count_held() -> None:
            token, count = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
            tokens.append(token[count > 2])
            counts.append(count[count > 2])
            held.clear()

        for batch in batches:
            rows += len(batch)
            for part in slices(batch.column(0)):
                held.append(ngrams(words(part, lower=True), n)[1])
                if sum(map(len, held)) > HELD:
                    count_held()
        count_held()
        token, which = np.unique(np.concatenate(tokens), return_inverse=True)
        count = np.bincount(which, np.concatenate(counts), minlength=len(token)).astype(np.int64)
        often = count > max(8, rows // 1000)
        yield pa.record_batch([pa.array(token[often].view(np.int64)), pa.array(count[often])], ["token", "count"])

    return frequent


def token_order(docs: DataFrame, n: int) -> Order:
    """Find the most frequent tokens of the corpus; partitions report those frequent in them."""
    found = docs.select("text").mapInArrow(_frequent(n), "token long, count long").groupBy("token").agg(F.sum("count").alias("count"))
    top = found.orderBy(F.desc("count"), "token").limit(FREQUENT).toPandas()
    token = top["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(token)
    return Order(token[order], np.log2(top["count"].to_numpy(np.int64)[order]).astype(np.int64) + 1 if len(top) else np.zeros(0, np.int64))


def _cut(rows: int, row: np.ndarray, value: np.ndarray) -> list[bytes]:
    at = np.searchsorted(row, np.arange(rows + 1))
    return [value[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)]


def _identity(size: np.ndarray, mixed: np.ndarray) -> np.ndarray:
    """One number for each set, from the sum of its mixed tokens."""
    total, ends = np.append(np.uint64(0), np.cumsum(mixed)), np.cumsum(size)
    return mix(total[ends] - total[ends - size] + size.astype(np.uint64)).view(np.int64)


def _bitmaps(apart: np.ndarray, row: np.ndarray, mixed: np.ndarray) -> list[bytes]:
    """A bitmap for each set: those bits are set that an odd number of tokens falls on.

    Bitmaps of unrelated sets differ in half their bits. So a set needs few bits
    if linked sets are ``apart`` in few tokens, however many it has.
    """
    bits = np.int64(1) << np.ceil(np.log2(np.maximum(BITS * apart, LEAST_BITS))).astype(np.int64)
    ends = np.cumsum(bits)
    at = (ends - bits)[row] + (mixed & (bits[row] - 1).astype(np.uint64)).astype(np.int64)
    odd = np.packbits((np.bincount(at, minlength=bits.sum()) & 1).astype(np.uint8), bitorder="little")
    return [odd[a:b].tobytes() for a, b in zip((ends - bits) // 8, ends // 8, strict=True)]


def _describe(similar: Similarity, order: Order) -> Callable:
    """Size, identity, first tokens and a bitmap of each document's set."""

    @F.arrow_udf("struct<size: long, node: long, first: binary, bits: binary>")
    def describe(text: pa.Array) -> pa.Array:
        sizes, nodes, first, bits = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [], []
        for part in slices(text):
            row, token = shingle_sets(part, similar.words)
            size = np.bincount(row, minlength=part.rows)
            mixed = mix(token)
            nodes.append(_identity(size, mixed))
            sizes.append(size)
            bits += _bitmaps(similar.apart(size), row, mixed)
            first += _cut(part.rows, *order.first(row, token, similar.prefix(size)))
        columns = [pa.array(np.concatenate(sizes), pa.int64()), pa.array(np.concatenate(nodes), pa.int64()), *(pa.array(x, pa.binary()) for x in (first, bits))]
        return pa.StructArray.from_arrays(columns, ["size", "node", "first", "bits"])

    return describe


_TOKENS = pa.schema([("token", pa.int64()), ("node", pa.int64()), ("size", pa.int64()), ("place", pa.int64())])


def _tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each (node, token) with the token's place, once for the copies in a batch."""
    for batch in batches:
        _, once = np.unique(batch.column(0).to_numpy(), return_index=True)
        batch = batch.take(pa.array(once))
        lists = batch.column(2).to_pylist()
        count = np.array([len(x) // 8 for x in lists], np.int64)
        node, size = (np.repeat(batch.column(i).to_numpy(), count) for i in range(2))
        place = np.arange(len(node)) - np.repeat(np.cumsum(count) - count, count)
        yield pa.record_batch([pa.array(np.frombuffer(b"".join(lists), np.int64)), pa.array(node), pa.array(size), pa.array(place)], schema=_TOKENS)


def _with_partner(similar: Similarity, token: np.ndarray, size: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Rows that may have a linked partner under their token; rows are sorted by token and size.

    Rows with more than ``NEIGHBOURS`` others of like size stay in any case.
    """
    found = np.zeros(len(token), bool)
    for shift in range(1, NEIGHBOURS + 2):
        a = np.flatnonzero((token[shift:] == token[:-shift]) & (100 * size[:-shift] >= similar.percent * size[shift:]))
        if shift <= NEIGHBOURS:
            a = a[similar.meet(size[a], place[a], size[a + shift], place[a + shift])]
        found[a] = found[a + shift] = True
    return found


def _shared(similar: Similarity) -> Callable:
    def shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of a partition that has all rows of its tokens: those that may link nodes."""
        token, node, size, place = (x.to_numpy() for x in pa.Table.from_batches(batches, _TOKENS).columns)
        order = np.lexsort((node, size, token))
        token, node, size, place = token[order], node[order], size[order], place[order]
        new = np.append(True, (token[1:] != token[:-1]) | (node[1:] != node[:-1]))[: len(token)]
        token, node, size, place = token[new], node[new], size[new], place[new]
        found = _with_partner(similar, token, size, place)
        yield pa.record_batch([pa.array(x[found]) for x in (token, node, size)], ["token", "node", "size"])

    return shared


def shared_tokens(rows: DataFrame, similar: Similarity) -> DataFrame:
    """(token, node, size) of the first tokens under which nodes may be linked with others."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tokens = rows.select("node", "size", "first").mapInArrow(_tokens, "token long, node long, size long, place long")
    return tokens.repartition(parts, "token").mapInArrow(_shared(similar), "token long, node long, size long")


def _sets(similar: Similarity) -> Callable:
    """Each document's whole set, and its identity."""

    @F.arrow_udf("struct<node: long, tokens: binary>")
    def sets(text: pa.Array) -> pa.Array:
        nodes, tokens = [np.zeros(0, np.int64)], []
        for part in slices(text):
            row, token = shingle_sets(part, similar.words)
            nodes.append(_identity(np.bincount(row, minlength=part.rows), mix(token)))
            tokens += _cut(part.rows, row, token)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(nodes)), pa.array(tokens, pa.binary())], ["node", "tokens"])

    return sets


def _root(parent: dict[int, int], x: int) -> int:
    while (up := parent.get(x, x)) != x:
        parent[x] = parent.get(up, up)
        x = up
    return x


def _reduced(found: list[np.ndarray], most: int | None = 0) -> tuple[np.ndarray, bool]:
    """Distinct (distance, a, b, group of a, group of b), closest first, and whether these are all.

    Of more than ``most`` pairs for each node, only those are kept that tie new groups together.
    """
    pairs = np.concatenate([np.zeros((0, 5), np.int64), *found])
    pairs = pairs[np.lexsort((pairs[:, 2], pairs[:, 1], pairs[:, 0]))]
    pairs = pairs[np.append(True, (pairs[1:] != pairs[:-1]).any(1))[: len(pairs)]]
    if most is None or len(pairs) <= most * len(np.unique(pairs[:, 1:3])):
        return pairs, True
    parent: dict[int, int] = {}
    chosen = np.zeros(len(pairs), bool)
    for i, (a, b) in enumerate(zip(pairs[:, 3].tolist(), pairs[:, 4].tolist(), strict=True)):
        a, b = _root(parent, a), _root(parent, b)
        if a != b:
            parent[b] = a
            chosen[i] = True
    return pairs[chosen], bool(chosen.all())


class _Compared:
    """Bitmaps of several lengths; the longer of two is folded to the other's length."""

    def __init__(self, bits: list[bytes]):
        self.words = np.array([len(x) // 8 for x in bits], np.int64)
        self.place = np.zeros(len(bits), np.int64)
        self.tables = {}
        for n in np.unique(self.words).tolist():
            at = np.flatnonzero(self.words == n)
            self.place[at] = np.arange(len(at))
            self.tables[n] = np.frombuffer(b"".join([bits[i] for i in at]), np.uint64).reshape(-1, n)

    def apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Bits in which the bitmaps of rows a and b differ."""
        out = np.zeros(len(a), np.int64)
        kinds = self.words[a] << 32 | self.words[b]
        for kind in np.unique(kinds).tolist():
            n, m = kind >> 32, kind & 0xFFFFFFFF
            same, least = np.flatnonzero(kinds == kind), min(n, m)
            for at in np.array_split(same, len(same) * max(n, m) // COMPARED + 1):
                x, y = self.tables[n][self.place[a[at]]], self.tables[m][self.place[b[at]]]
                x, y = (np.bitwise_xor.reduce(z.reshape(len(at), -1, least), axis=1) if z.shape[1] > least else z for z in (x, y))
                out[at] = np.bitwise_count(x ^ y).sum(1, dtype=np.int64)
        return out


def _close_pairs(percent: int, most: int | None) -> Callable:
    """Pairs of nodes within a tile that may be linked; rows come sorted by tile.

    Bits in which two bitmaps differ are at most the tokens in which the sets
    differ, so a pair with too many can't be linked. Pairs of one group are
    left out. If a partition has more than ``most`` pairs for each node, the
    closest that tie its groups together are enough, and ``whole`` is false.
    """

    def compare(rows: pa.Table, found: list[np.ndarray]) -> bool:
        whole = True
        tile, node, size, component = (rows.column(i).to_numpy() for i in (0, 1, 2, 4))
        order = np.lexsort((node, size, tile))
        tile, node, size, component = tile[order], node[order], size[order], component[order]
        bits = _Compared(rows.column(3).take(pa.array(order)).to_pylist())
        shift = 1
        at = np.flatnonzero(tile[1:] == tile[:-1])
        while len(at):
            near = at[(100 * size[at] >= percent * size[at + shift]) & (component[at] != component[at + shift])]
            for part in np.array_split(near, len(near) // 100_000 + 1):
                apart = bits.apart(part, part + shift)
                fits = apart * (100 + percent) <= (100 - percent) * (size[part] + size[part + shift])
                part, apart = part[fits], apart[fits]
                turn = node[part] > node[part + shift]
                a, b = np.where(turn, part + shift, part), np.where(turn, part, part + shift)
                found.append(np.column_stack([apart, node[a], node[b], component[a], component[b]]))
                if len(found) > 1 and sum(map(len, found)) > PAIRS + 2 * len(found[0]):
                    pairs, kept = _reduced(found, most)
                    found[:], whole = [pairs], whole and kept
            shift += 1
            at = at[at + shift < len(tile)]
            at = at[tile[at] == tile[at + shift]]
        return whole

    def close(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[np.ndarray] = []
        held: list[pa.RecordBatch] = []
        whole = True
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) < TOGETHER:
                continue
            rows = pa.Table.from_batches(held)
            tile = rows.column(0).to_numpy()
            ended = int(np.searchsorted(tile, tile[-1]))  # the last tile may go on
            if ended:
                whole &= compare(rows.slice(0, ended), found)
                held = rows.slice(ended).to_batches()
        if held:
            whole &= compare(pa.Table.from_batches(held), found)
        pairs, kept = _reduced(found, most)
        yield pa.record_batch([*(pa.array(pairs[:, i]) for i in range(3)), pa.array(np.full(len(pairs), whole and kept))], ["apart", "a", "b", "whole"])

    return close


def _whole_forest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The closest pairs that tie together the nodes of a partition's pairs."""
    found: list[np.ndarray] = []
    for batch in batches:
        found.append(np.column_stack([batch.column(i).to_numpy() for i in (0, 1, 2, 1, 2)]))
        if len(found) > 1 and sum(map(len, found)) > PAIRS + 2 * len(found[0]):
            found = [_reduced(found)[0]]
    pairs, _ = _reduced(found)
    yield pa.record_batch([pa.array(pairs[:, 1]), pa.array(pairs[:, 2])], ["a", "b"])


def _links(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    both = np.concatenate([x, y])
    both.sort(kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


def _tested(percent: int) -> Callable:
    """Test a partition's pairs; their sets are among its rows."""

    def linked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets: dict[int, np.ndarray] = {}
        pairs: list[np.ndarray] = []
        for batch in batches:
            node, tokens, other = batch.columns
            whole = tokens.is_valid()
            for x, y in zip(node.filter(whole).to_pylist(), tokens.filter(whole).to_pylist(), strict=True):
                sets[x] = np.frombuffer(y, np.uint64)
            pair = other.is_valid()
            pairs.append(np.column_stack([node.filter(pair).to_numpy(), other.filter(pair).to_numpy()]))
        found = np.concatenate([np.zeros((0, 2), np.int64), *pairs])
        out = [_links(sets[a], sets[b], percent) for a, b in found.tolist()]
        yield pa.record_batch([pa.array(found[:, 0]), pa.array(found[:, 1]), pa.array(out, pa.bool_())], ["a", "b", "linked"])

    return linked


def _first_tiles(shared: DataFrame) -> DataFrame:
    """Each node twice: with others that have its smallest shared token, and with others that have its largest.

    A frequent token's nodes are dealt into tiles of bounded size, differently
    for both tokens, so two tiles of one group meet through their nodes.
    """
    tokens = shared.groupBy("node", "size").agg(F.array_distinct(F.array(F.min("token"), F.max("token"))).alias("tokens"))
    tokens = tokens.select("node", "size", F.posexplode("tokens").alias("turn", "token"))
    many = tokens.groupBy("token").agg(F.ceil(F.count("*") / TILE).alias("parts")).where("parts > 1")
    part = F.coalesce(F.pmod(F.xxhash64("node", "turn"), F.col("parts")), F.lit(0))
    return tokens.join(many, "token", "left").select(F.xxhash64("token", part).alias("tile"), "node", "size", F.col("node").alias("component"))


def _tiles(placed: DataFrame) -> DataFrame:
    """Tiles in which all nodes meet that share a token and are in different components.

    ``placed`` has token, node, size and component. Tokens of one component
    need no tile. Most nodes of a frequent token are in one component, which
    needn't be compared within itself: its nodes meet only the others.
    """
    tokens = placed.groupBy("token").agg(F.count("*").alias("nodes"), F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    open_ = placed.join(tokens.select("token", "nodes"), "token")
    few = open_.where(F.col("nodes") <= TILE).select(F.xxhash64("token").alias("tile"), "node", "size", "component")

    many = open_.where(F.col("nodes") > TILE)
    counts = many.groupBy("token", "component").agg(F.count("*").alias("n"))
    counts = counts.groupBy("token").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n"))
    parts = lambda n: F.ceil(n / TILE).cast("int")
    many = many.join(counts.select("token", F.col("main.component").alias("main"), parts(F.col("main.n")).alias("mains"), parts(F.col("n") - F.col("main.n")).alias("others")), "token")
    every = lambda n, tile: F.transform(F.sequence(F.lit(0), F.col(n) - 1), tile)
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    among = F.concat(
        every("mains", lambda i: F.xxhash64("token", i, own("others"))),
        every("others", lambda i: F.xxhash64("token", F.lit(-1), F.least(i, own("others")), F.greatest(i, own("others")))),
    )
    tiles = F.when(F.col("component") == F.col("main"), every("others", lambda i: F.xxhash64("token", own("mains"), i))).otherwise(among)
    return few.unionAll(many.select(F.explode(tiles).alias("tile"), "node", "size", "component"))


def _checked(docs: DataFrame, members: DataFrame, pairs: DataFrame, similar: Similarity) -> DataFrame:
    """Whether each pair (a, b) of nodes is linked, by their whole sets."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    ends = stored(members.join(ends, "node").groupBy("node").agg(F.min("doc_id").alias("doc_id")), "candidates")
    whole = docs.select("doc_id", "text").join(broadcast_up_to(ends, BROADCAST), "doc_id").select("node", _sets(similar)("text").alias("set"))
    own = F.when(F.col("node") == F.col("set.node"), F.col("set.tokens"))  # ids can repeat; as a filter, this would compute the sets twice
    whole = whole.groupBy("node").agg(F.first(own, ignorenulls=True).alias("tokens"))
    whole = stored(whole, "candidate-sets")

    # large components are split into blocks; a task gets the sets of two blocks and the pairs between them
    tied = connected_components(pairs)
    size = tied.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    places = broadcast_up_to(stored(tied.join(size, "component"), "places"), BROADCAST)
    block = lambda node: F.pmod(F.xxhash64(node), F.col("blocks")).cast("int")
    cell = lambda i, j: F.xxhash64("component", F.least(i, j), F.greatest(i, j)).alias("cell")
    asked = pairs.join(places, F.col("a") == F.col("node")).select(cell(block("a"), block("b")), "a", "b")
    needed = asked.select("cell", F.explode(F.array("a", "b")).alias("node")).distinct()
    each = needed.join(whole, "node").select("cell", "node", "tokens", F.lit(None).cast("long").alias("other"))
    rows = each.unionAll(asked.select("cell", "a", F.lit(None).cast("binary"), "b")).repartition("cell").select("node", "tokens", "other")
    return stored(rows.mapInArrow(_tested(similar.percent), "a long, b long, linked boolean"), "tested-pairs")


def similar_groups(docs: DataFrame, similar: Similarity = Similarity()) -> DataFrame:
    """Groups of similar documents: doc_id, n_shingles and component_id.

    Documents are linked if their shingle sets' intersection makes up
    ``percent`` of the union or more. A component's id is its smallest doc_id.
    Texts without words are linked with nothing. Repeated rows stay, each with
    the same component.

    Equal sets are one node from the start. The closest candidates are checked
    exactly first, then all between components that these leave apart. Where
    those are many, the closest come first, at last all candidates that are
    still in different components.
    So no link between components is missed, while the many pairs inside a
    large group need no check.
    """
    small_batches(docs.sparkSession)
    described = docs.select("doc_id", _describe(similar, token_order(docs, similar.words))("text").alias("set"))
    described = stored(described.select("doc_id", "set.*"), "shingle-sets")
    members = described.select("doc_id", "size", "node")

    # nodes that may have a linked partner, by the tokens that come first in both
    shared = stored(shared_tokens(described.where("size > 0"), similar), "shared-tokens")
    alive = broadcast_up_to(stored(shared.select("node").distinct(), "candidates"), BROADCAST)
    info = stored(described.select("node", "bits").join(alive, "node", "left_semi").groupBy("node").agg(F.max("bits").alias("bits")), "bitmaps")

    def close(tiles: DataFrame, most: int | None) -> DataFrame:
        """Pairs that may be linked, among the nodes of each tile."""
        rows = tiles.join(info, "node").select("tile", "node", "size", "bits", "component")
        return rows.repartition("tile").sortWithinPartitions("tile").mapInArrow(_close_pairs(similar.percent, most), "apart long, a long, b long, whole boolean").groupBy("apart", "a", "b").agg(F.min("whole").alias("whole"))

    def check(pairs: DataFrame) -> DataFrame:
        return _checked(docs, members, pairs, similar)

    # most of a group meets under its nodes' smallest or largest shared token, so their closest pairs come first
    forest = stored(close(_first_tiles(shared), most=0).drop("whole"), "pairs")
    tied = connected_components(forest)
    deals = forest.join(tied, F.col("a") == F.col("node"))
    count = deals.groupBy("component").agg(F.ceil(F.count("*") / (10 * PAIRS)).alias("deals"))
    deals = deals.join(count, "component").withColumn("deal", F.xxhash64("component", F.pmod(F.xxhash64("a"), "deals")))
    forest = stored(deals.select("apart", "a", "b", "deal").repartition("deal").select("apart", "a", "b").mapInArrow(_whole_forest, "a long, b long"), "forest")
    tested = check(forest)
    groups = connected_components(tested.where("linked"))

    # then every token whose nodes are still in different components: all pairs, but where they are many, first one to tie two components
    tiles = None
    for most in (1, None):
        if tiles is None:
            tiles = stored(_tiles(shared.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))), "tiles")
        pairs = stored(close(tiles, most), "pairs")
        more = check(stored(pairs.select("a", "b").join(tested, ["a", "b"], "left_anti"), "pairs"))
        tested = tested.unionAll(more)
        if more.where("linked").head(1):
            groups, tiles = connected_components(tested.where("linked")), None
        if not pairs.where("not whole").head(1):
            break

    grouped = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = grouped.where("size > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = grouped.where("size > 0").join(smallest, "component").select("doc_id", F.col("size").alias("n_shingles"), "component_id")
    return found.unionAll(members.where("size = 0").select("doc_id", "size", "doc_id"))


def document_similarity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_groups(load(spark, root, "documents"), Similarity(words=3, percent=90))
