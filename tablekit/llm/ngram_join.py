"""Find documents whose sets of word n-grams overlap, with a prefix-tree join.

N-grams have one global order, frequent ones last.  Two sets with a Jaccard similarity
of 3/4 or more share an n-gram among the first quarter of each, so only documents that
share one of those are compared.  A passage found in many documents brings none together.
How frequent n-grams are is known from counters that they are hashed to.  Some share one, so
the order is only nearly that of the true counts, but it is the same for all sets, and that is
what finding every link takes.

The first n-gram that two sets have in common tells how much they can share at most: what
follows it in both.  Where few documents share an n-gram, those that can share enough form
pairs.  Each document is first compared with one leader only, which unites a group of near
copies at the cost of one comparison each, and then the pairs that are still apart.  Where
many share an n-gram, no pairs are formed: the documents outside the largest component are
compared with all others there that they can link with, in blocks.

Before any text is moved, pairs are compared by outlines of their sets, a few bits for each
n-gram.  Two outlines never differ in more places than the sets do, so no link is lost, and
texts that only share a passage stay where they are.

Every comparison stores sets in a prefix tree.  A walk counts the overlap of a shared
beginning once for all sets below, and leaves out a branch as soon as what remains can't
reach the needed overlap, or when all its sets are in the same component already.  Tasks
return the links they find and never pairs.  Equal sets count as one throughout.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablekit.llm.corpus import hashed_words, mixed, slices, stored

N = 5
_CELL_BITS, _PART_BITS = 24, 16  # counters in all, and in each part that tasks add up
_HASH_BITS = 55  # of an n-gram's number; those above tell how frequent it is
_LARGE = 50  # documents with an n-gram in common; more than these are first compared with one leader
_BLOCK = 500  # sets that are compared with others in one tree, about
_SENT = 1_000_000  # ids that are sent to every executor, at most
_SLICE = 4 << 20  # bytes of text whose n-grams a task holds at once; they take about 15 times as much
_MET = ["gram", "a", "b", "n", "rest", "other_n", "near"]


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes, below 2^62, of all word n-grams, and the offsets of each text in them.

    A text with fewer words has one n-gram, the whole; one without words has none.
    """
    word, offsets = hashed_words(texts)
    n_words = np.diff(offsets)
    has_words = n_words > 0
    counts = np.where(has_words, np.maximum(n_words - N + 1, 1), 0)

    value = np.zeros(len(word), np.uint64)
    for k in range(N):  # words beyond the end of a short text count as none
        ahead = np.zeros(len(word), np.uint64)
        ahead[: len(word) - k] = word[k:] if k else word
        short = np.flatnonzero(has_words & (n_words <= k))
        ahead[offsets[short]] = 0
        value = mixed(value * np.uint64(0x9E3779B97F4A7C15) + ahead + np.uint64(1))
    ends = np.concatenate([[0], np.cumsum(counts)])
    index = np.arange(ends[-1]) + np.repeat(offsets[:-1] - ends[:-1], counts)
    return (value[index] >> np.uint64(2)).astype(np.int64), ends


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many n-grams of the texts fall on each counter, in compressed parts."""
    # Above 255 in one task, all are frequent enough to come last.
    counts = np.zeros(1 << _CELL_BITS, np.uint8)
    for batch in batches:
        for piece in slices(batch, "text", _SLICE):
            cell, n = np.unique(_cell(ngrams(piece.column("text"))[0]), return_counts=True)
            counts[cell] = np.minimum(counts[cell] + n, 255)
    parts = counts.reshape(-1, 1 << _PART_BITS)
    filled = np.flatnonzero(parts.any(axis=1))
    packed = [pa.compress(parts[k].tobytes(), "zstd", asbytes=True) for k in filled]
    yield pa.record_batch([pa.array(filled, pa.int64()), pa.array(packed, pa.binary())], ["part", "counts"])


def _summed(part: pa.Table) -> pa.Table:
    """The levels of one part of the counters, compressed, as all parts meet in Spark's driver."""
    total = np.zeros(1 << _PART_BITS, np.int64)
    for packed in part.column("counts"):
        total += _unpacked(packed.as_py())
    level = pa.compress((4 * np.log2(total + 1)).astype(np.uint8).tobytes(), "zstd", asbytes=True)
    return pa.table({"part": part.column("part")[:1], "level": pa.array([level], pa.binary())})


def _unpacked(part: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(part, 1 << _PART_BITS, "zstd", asbytes=True), np.uint8)


def _levels(docs: DataFrame) -> np.ndarray:
    """How frequent the n-grams of each counter are: four times the binary logarithm of their number."""
    levels = np.zeros((1 << _CELL_BITS - _PART_BITS, 1 << _PART_BITS), np.uint8)
    counts = docs.select("text").mapInArrow(_counted, "part long, counts binary")
    for part, level in counts.groupBy("part").applyInArrow(_summed, "part long, level binary").collect():
        levels[part] = _unpacked(level)
    return levels.ravel()


def _cell(grams: np.ndarray) -> np.ndarray:
    """The counter of each n-gram."""
    return grams >> 62 - _CELL_BITS


def _in_order(grams: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Renumber n-grams so that ascending numbers are the global order."""
    return levels[_cell(grams)].astype(np.int64) << _HASH_BITS | grams & (1 << _HASH_BITS) - 1


class Tree:
    """A prefix tree of ascending sets.

    A node is a range of the sorted sets that go on with the same run of numbers.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.order = np.array(sorted(range(len(sets)), key=lambda i: sets[i].astype(">i8").tobytes()), np.int64)
        self.rows = [sets[i] for i in self.order]
        self.top = [self._node(0, len(sets), 0)] if sets else []

    def _node(self, low: int, high: int, start: int) -> tuple:
        """(low, high, start, [end, ends, least, most, below]).

        The node has the sets from low to high.  Its run goes from start to end; the sets
        before ``ends`` are no longer than that.  least and most are lengths of whole sets.
        """
        rows = self.rows
        root = here = (low, high, start, [])
        waiting = [here]
        while waiting:
            here = waiting.pop()
            low, high, start, filled = here
            first, last = rows[low], rows[high - 1]
            size = min(len(first), len(last))
            differ = np.flatnonzero(first[start:size] != last[start:size]) if high - low > 1 else ()
            end = start + int(differ[0]) if len(differ) else size
            lengths = [len(row) for row in rows[low:high]]
            below = []
            at = low
            while at < high and len(rows[at]) == end:
                at += 1
            ends = at  # the sets before it end with this run
            while at < high:
                begin, step = at, rows[at][end]
                while at < high and rows[at][end] == step:
                    at += 1
                below.append((begin, at, end, []))
            waiting += below
            filled += [end, ends, min(lengths), max(lengths), below]
        return root

    def search(self, probe: np.ndarray, wanted: np.ndarray | None = None) -> list[int]:
        """Indices of the sets with a Jaccard similarity of 3/4 or more to ``probe``, of those ``wanted``."""
        n = len(self.rows)
        wanted = np.ones(n, bool) if wanted is None else wanted[self.order]
        before = np.append(0, np.cumsum(wanted)).tolist()
        found, branches, size = [], [(node, 0, 0) for node in self.top], len(probe)
        while branches:
            (low, high, start, (end, ends, least, most, below)), shared, passed = branches.pop()
            if before[low] == before[high]:
                continue
            if end > start:  # what all sets of this branch go on with
                run = self.rows[low][start:end]
                at = np.searchsorted(probe[passed:], run) + passed
                shared += int(np.count_nonzero(probe[np.minimum(at, size - 1)] == run))
                passed = int(at[-1])
            if 7 * (shared + min(size - passed, most - end)) < 3 * (size + least):
                continue
            if 7 * shared >= 3 * (size + end):
                found += [int(self.order[i]) for i in range(low, ends) if before[i] < before[i + 1]]
            branches += [(node, shared, passed) for node in below]
        return found


def outline(grams: np.ndarray) -> bytes:
    """Which of about as many places as there are n-grams an odd number of them falls on."""
    places = 1 << max(6, int(len(grams) - 1).bit_length())
    odd = np.bincount(grams & (places - 1), minlength=places) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def least_difference(outlines: list[bytes], others: list[bytes]) -> np.ndarray:
    """How many n-grams are in one set only, at least, for each pair of outlines."""
    found = np.zeros(len(outlines), np.int64)
    widths = np.array([[*map(len, outlines)], [*map(len, others)]], np.int64).reshape(2, -1)
    kinds = widths[0] << 32 | widths[1]
    for kind in set(kinds.tolist()):
        at = np.flatnonzero(kinds == kind)
        x, y = (np.frombuffer(b"".join([o[i] for i in at]), np.uint64).reshape(len(at), -1) for o in (outlines, others))
        while x.shape[1] != y.shape[1]:  # both halves of the longer one fall on the same places of the shorter
            x, y = sorted((x, y), key=lambda o: o.shape[1])
            half = y.shape[1] // 2
            y = y[:, :half] ^ y[:, half:]
        found[at] = np.bitwise_count(x ^ y).sum(axis=1)
    return found


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Those of the pairs (a, b) whose outlines (n_a, outline_a, n_b, outline_b) allow a link."""
    for batch in batches:
        difference = least_difference(batch.column("outline_a").to_pylist(), batch.column("outline_b").to_pylist())
        sizes = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
        yield batch.select(["a", "b"]).filter(pa.array(7 * difference <= sizes))


def _can_link(n: np.ndarray, rest: np.ndarray, other_n: np.ndarray, other_rest: np.ndarray) -> np.ndarray:
    """Whether sets of ``n`` n-grams can link if they have nothing in common before their last ``rest``."""
    return 7 * np.minimum(rest, other_rest) >= 3 * (n + other_n)


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by (gram, id): pairs (a, b) of similar size, or where many share a gram, (a, none) for each.

    ``near`` marks pairs that may link if this is the first gram they share.  Grams with one
    id are left out, and repeated rows count once.
    """
    rows, large, last = np.zeros((4, 0), np.int64), None, False
    while not last:
        batch = next(batches, None)
        last = batch is None
        if not last:
            rows = np.hstack([rows, [batch.column(c).to_numpy() for c in ("gram", "id", "n", "rest")]])
        if not rows.shape[1]:
            continue
        rows = rows[:, np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0))]
        gram, ident, n, rest = rows
        starts = np.flatnonzero(np.append(True, gram[1:] != gram[:-1]))
        sizes = np.diff(np.append(starts, len(gram)))
        whole = len(starts) if last else len(starts) - 1  # the last gram may go on
        many = (sizes > _LARGE) | (gram[starts] == large)
        single = np.repeat(many, sizes)
        single[-1] &= last  # its next row may repeat it
        members = [pa.array(c[single]) for c in (gram, ident, n, rest)]
        none = pa.nulls(len(members[0]), pa.int64())
        yield pa.record_batch([*members[:2], none, *members[2:], none, none.cast(pa.bool_())], _MET)
        few, few_sizes = starts[:whole][~many[:whole]], sizes[:whole][~many[:whole]]
        for size in np.unique(few_sizes[few_sizes > 1]):
            i, j = np.triu_indices(size, 1)
            a, b = ((few[few_sizes == size][:, None] + k).ravel() for k in (i, j))
            similar = 4 * np.minimum(n[a], n[b]) >= 3 * np.maximum(n[a], n[b])
            a, b = a[similar], b[similar]
            none, near = pa.nulls(len(a), pa.int64()), _can_link(n[a], rest[a], n[b], rest[b])
            yield pa.record_batch([none, *map(pa.array, (ident[a], ident[b], n[a])), none, pa.array(n[b]), pa.array(near)], _MET)
        large = gram[-1] if many[-1] else None
        rows = rows[:, len(gram) - 1 if many[-1] else starts[-1] :]


def components(links: DataFrame) -> DataFrame:
    """(id, component) of all ids in ``links`` (a, b): the smallest id that can be reached."""
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.min(F.least("a", "b")).alias("component")), "components")
    while True:
        near = both.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("component").alias("near"))
        nearest = labels.join(near, F.col("id") == F.col("a")).select("id", F.least("component", "near").alias("component"), (F.col("near") < F.col("component")).alias("moved"))
        # Follow the label's own label, which halves the remaining way.
        heads = nearest.select(F.col("id").alias("_head"), F.col("component").alias("_next"))
        step = nearest.join(heads, F.col("component") == F.col("_head"), "left")
        step = stored(step.select("id", F.least("component", F.coalesce("_next", "component")).alias("component"), "moved"), "components")
        labels = step.drop("moved")
        if step.filter("moved").isEmpty():
            return labels


def _blocks(crowd: DataFrame) -> DataFrame:
    """Deal the members (gram, id, component) of large groups into pieces of work (i, j).

    Those outside a group's largest component, the rest, are compared with all others.  The
    rest has the first blocks, the largest component those after.  Piece (i, j) compares
    block i of the rest, whose rows are marked ``probe``, with block j.
    """
    counts = crowd.groupBy("gram", "component").count()
    main = counts.groupBy("gram").agg(F.max(F.struct("count", "component")).alias("main"), F.sum("count").alias("size"))
    main = main.filter("size > main.count").select(
        "gram",
        F.col("main.component").alias("main"),
        F.ceil((F.col("size") - F.col("main.count")) / _BLOCK).alias("rests"),
        F.ceil(F.col("main.count") / _BLOCK).alias("mains"),
    )
    # The last large group that a member was in: two that were there together have met.
    before = F.lag("gram").over(Window.partitionBy("id").orderBy("gram"))
    members = crowd.withColumn("before", before).join(main, "gram")
    is_rest = F.col("component") != F.col("main")
    block = F.when(is_rest, F.pmod(F.xxhash64("id"), "rests")).otherwise(F.col("rests") + F.pmod(F.xxhash64("id"), "mains"))
    every = F.transform(F.sequence(F.lit(0).cast("long"), F.col("rests") + F.col("mains") - 1), lambda k: F.struct(
        F.when(k < F.col("block"), k).otherwise(F.col("block")).alias("i"),
        F.when(k < F.col("block"), F.col("block")).otherwise(k).alias("j"),
        (k >= F.col("block")).alias("probe"),
    ))
    work = members.withColumn("block", block).withColumn("piece", F.explode(F.filter(every, lambda p: p["i"] < F.col("rests"))))
    return work.select("gram", "piece.*", "id", "component", F.coalesce("before", F.lit(-1)).alias("before"), "n", "rest")


def _partners(piece: pa.Table):
    """For each row of a piece of work that is to be compared: its number, and marks of those it may link with."""
    ids, component, before, n, rest, probes = (piece.column(c).to_numpy() for c in ("id", "component", "before", "n", "rest", "probe"))
    component = component.copy()
    outlines = piece.column("outline").to_pylist()
    same_block = piece.column("i")[0] == piece.column("j")[0]
    for i in np.flatnonzero(probes):
        wanted = (component != component[i]) & ((before != before[i]) | (before < 0)) & _can_link(n, rest, n[i], rest[i])
        wanted &= ids > ids[i] if same_block else ~probes
        at = np.flatnonzero(wanted)
        wanted[at] = 7 * least_difference([outlines[i]] * len(at), [outlines[k] for k in at]) <= n[i] + n[at]
        if wanted.any():
            yield i, wanted, component


def _promising(piece: pa.Table) -> pa.Table:
    """The rows of a piece of work that may link with another one of it."""
    kept = np.zeros(len(piece), bool)
    for i, wanted, _ in _partners(piece):
        kept |= wanted
        kept[i] = True
    return piece.filter(pa.array(kept))


def link(docs: DataFrame) -> DataFrame:
    """Return doc_id, n_shingles and component_id of each of ``docs`` (doc_id, text).

    Two documents link when their sets of lower-case (A-Z) 5-word shingles have a
    Jaccard similarity of 3/4 or more.  Shorter texts have one shingle, the whole.
    Texts without words, or NULL, have none and link with nothing.  component_id is
    the smallest doc_id that links lead to.  Rows that repeat a doc_id are returned
    each and must hold the same text.  An empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    levels = docs.sparkSession.sparkContext.broadcast(_levels(docs))

    def sets(texts: pa.Array) -> Iterator[np.ndarray]:
        grams, ends = ngrams(texts)
        grams = _in_order(grams, levels.value)
        for start, end in zip(ends[:-1], ends[1:]):
            yield np.unique(grams[start:end])

    def identity(grams: np.ndarray) -> int:
        return int.from_bytes(hashlib.blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True)

    def sized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Size and identity of each set, and with the first of equal sets its outline and first quarter."""
        for batch in batches:
            seen = set()
            for part in slices(batch, "text", _SLICE):
                sizes, ids, outlines, first = [], [], [], []
                for grams in sets(part.column("text")):
                    sizes.append(len(grams))
                    ids.append(identity(grams))
                    known = ids[-1] in seen or not len(grams)
                    outlines.append(None if known else outline(grams))
                    first.append(None if known else grams[: len(grams) - (3 * len(grams) + 3) // 4 + 1].copy())
                    seen.add(ids[-1])
                columns = [pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(outlines, pa.binary()), pa.array(first, pa.list_(pa.int64()))]
                yield pa.record_batch([part.column("doc_id"), *columns], ["doc_id", "n_shingles", "id", "outline", "first"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links among rows sorted by leader and block, the leader's own row first in each."""
        leader, probe = None, None
        for batch in batches:
            for part in slices(batch, "text", _SLICE):
                a, block, b = (part.column(c).to_pylist() for c in ("a", "block", "b"))
                rows = list(sets(part.column("text")))
                starts = [i for i in range(len(a)) if not i or (a[i], block[i]) != (a[i - 1], block[i - 1])]
                for start, end in zip(starts, [*starts[1:], len(a)]):
                    if a[start] == b[start]:
                        leader, probe, start = a[start], rows[start], start + 1
                    hits = Tree(rows[start:end]).search(probe)
                    yield pa.record_batch([pa.array([leader] * len(hits), pa.int64()), pa.array([b[start + h] for h in hits], pa.int64())], ["a", "b"])

    def united(piece: pa.Table) -> pa.Table:
        """Links between components among the rows of one piece of work of a large group."""
        ids, links = piece.column("id").to_numpy(), []
        rows = [grams for chunk in piece.column("text").chunks for grams in sets(chunk)]
        tree = Tree(rows)
        for i, wanted, component in _partners(piece):
            for other in tree.search(rows[i], wanted):
                if component[other] != component[i]:
                    links.append((ids[i], ids[other]))
                    component[component == component[other]] = component[i]
        return pa.table([pa.array(c, pa.int64()) for c in zip(*links)] or [pa.array([], pa.int64())] * 2, ["a", "b"])

    known = stored(docs.mapInArrow(sized, "doc_id long, n_shingles long, id long, outline binary, first array<long>"), "sizes")
    # Each distinct set once.  Many steps look these up, and to plan the grouping anew in each fills the driver's memory.
    one = [F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("outline", ignorenulls=True).alias("outline")]
    distinct = stored(known.groupBy("id").agg(*one), "distinct-sets")
    outlines, sizes = distinct.filter("outline IS NOT NULL").select("id", "n", "outline"), distinct.drop("outline")

    def likely(pairs: DataFrame) -> DataFrame:
        """Those of the ``pairs`` (a, b) that may link by their outlines."""
        for end in ("a", "b"):
            pairs = pairs.join(outlines.toDF(end, f"n_{end}", f"outline_{end}"), end)
        return pairs.mapInArrow(_likely, "a long, b long")

    postings = known.select("id", F.col("n_shingles").cast("int").alias("n"), F.posexplode("first").alias("at", "gram"))
    postings = postings.select("gram", "id", "n", (F.col("n") - F.col("at")).alias("rest"))
    postings = postings.repartition("gram").sortWithinPartitions("gram", "id")
    met = stored(postings.mapInArrow(_meetings, "gram long, a long, b long, n long, rest long, other_n long, near boolean"), "shared-ngrams")
    crowd = met.filter("b IS NULL").select("gram", F.col("a").alias("id"), "n", "rest")

    # A pair links only if the first quarters have enough in common.  How much of that lies in
    # large groups isn't counted, but it is no more than either of the two has there.
    pairs = met.filter("b IS NOT NULL").groupBy("a", "b", "n", "other_n").agg(F.count("*").alias("common"), F.max("near").alias("near"))
    for end in ("a", "b"):
        pairs = pairs.join(crowd.groupBy(F.col("id").alias(end)).agg(F.count("*").alias(f"large_{end}")), end, "left")
    large = F.least(F.coalesce("large_a", F.lit(0)), F.coalesce("large_b", F.lit(0)))
    beyond = F.floor((3 * F.greatest("n", "other_n") + 3) / 4) - 1  # n-grams after the first quarter
    enough = 7 * (F.col("common") + large + beyond) >= 3 * (F.col("n") + F.col("other_n"))
    pairs = stored(likely(pairs.filter(F.col("near") & enough).select("a", "b")), "pairs")

    def texts(ids: DataFrame) -> DataFrame:
        """The texts (id, text) of the sets to compare, one for equal sets."""
        chosen = stored(sizes.join(ids.distinct(), "id").select("doc_id", "id"), "ids-to-compare")
        if chosen.count() <= _SENT:  # then the other texts need not be moved
            chosen = F.broadcast(chosen)
        return docs.join(chosen, "doc_id").dropDuplicates(["id"]).select("id", "text")

    def verified(pairs: DataFrame) -> DataFrame:
        """Those of the distinct ``pairs`` (a, b) that link.  The partners of one a form a tree."""
        # One with many partners has them in blocks, so a large group has many tasks.
        blocks = pairs.groupBy("a").agg(F.ceil(F.count("*") / _BLOCK).alias("blocks"))
        dealt = pairs.join(blocks, "a").select("a", "b", F.pmod(F.hash("b"), "blocks").alias("block"))
        own = dealt.select("a", F.col("a").alias("b"), "block").distinct()
        rows = dealt.union(own)
        rows = rows.join(texts(rows.select(F.col("b").alias("id"))), F.col("b") == F.col("id")).select("a", "block", "b", "text")
        rows = rows.repartition("a", "block").sortWithinPartitions("a", "block", F.col("a") != F.col("b"))
        return stored(rows.mapInArrow(compared, "a long, b long"), "links")

    # First each document with one leader: of its partners, the one with most partners, and in
    # a large group the member that is in most of them for its size.
    both = pairs.union(pairs.select("b", "a"))
    degrees = both.groupBy("a").agg(F.count("*").alias("partners"))
    hubs = both.join(degrees, "a").groupBy("b").agg(F.max(F.struct("partners", "a"))["a"].alias("a")).select("a", "b")
    share = (F.count("*") / F.first("n")).alias("share")
    leader = F.max(F.struct("share", "id", "n", "rest")).alias("leader")
    leaders = crowd.join(crowd.groupBy("id").agg(share), "id").groupBy("gram").agg(leader)
    near = 7 * F.least("rest", "leader.rest") >= 3 * (F.col("n") + F.col("leader.n"))
    led = crowd.join(leaders, "gram").filter(near & (F.col("id") != F.col("leader.id"))).select("leader.id", F.col("id").alias("b"))
    links = verified(stored(hubs.union(likely(led.toDF("a", "b").distinct())).distinct(), "pairs"))

    # Then the pairs that are still apart.
    labels = components(links)
    apart = pairs
    for end in ("a", "b"):
        apart = apart.join(labels.toDF(end, f"c{end}"), end, "left")
    apart = apart.filter(F.coalesce("ca", "a") != F.coalesce("cb", "b")).select("a", "b")
    links = links.union(verified(stored(apart, "pairs")))

    # And what is still apart in the large groups.
    crowd = crowd.join(labels, "id", "left").select("gram", "id", F.coalesce("component", "id").alias("component"), "n", "rest")
    work = _blocks(stored(crowd, "large-groups")).join(outlines.select("id", "outline"), "id")
    work = stored(work.groupBy("gram", "i", "j").applyInArrow(_promising, work.schema), "large-groups")
    more = work.join(texts(work.select("id")), "id").groupBy("gram", "i", "j").applyInArrow(united, "a long, b long")
    labels = components(links.union(stored(more, "links")))

    classes = sizes.join(labels, "id", "left").select("id", "doc_id", "n", F.coalesce("component", "id").alias("component"))
    smallest = classes.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    named = classes.join(smallest, "component").select("id", F.when(F.col("n") > 0, F.col("smallest")).alias("smallest"))
    return known.join(named, "id").select("doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))
