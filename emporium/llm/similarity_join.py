"""Group documents whose sets of word phrases have a high Jaccard similarity.

Two sets that similar must share phrases even among their rarest ones, so only
a prefix of each set, in an order from rare to frequent, is compared.  The
prefix adapts to its estimated cost: where its phrases are frequent it is made
longer, and correspondingly more of them have to occur elsewhere before a
document is considered at all.

Documents that meet at a phrase are screened by size and by parity sketches,
whose distance never exceeds the true one, so no similar pair is lost.  What
passes is verified on the whole sets.  The first round follows one link per
document, the second one only pairs that are still in different groups, so a
large group of near copies does not emit all of its pairs.

Documents that meet at a very common phrase are spread over many tasks.  The
first round compares them within random blocks; the second one compares every
block with those that hold other groups, and never a group with itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.components import connected_components
from emporium.llm.stored import settle, shuffle_width, small_batches
from emporium.llm.words import SLICE_BYTES, mix, run_hashes, slices, words_of

SLOT_BITS = 20
SLOT_PARTS = 64
SHORT_BITS = 128
SHORT_SET = 192
SKETCH_BITS = 512
MOST_MATCHES = 8
MARKS = 1 << 23
BLOCK = 1024
FIRST_PHRASES = 4
TEXT_BYTES = SLICE_BYTES // 16  # whose phrases are worked out at once; every byte needs about 90 bytes of memory


def _list(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def _slot(phrases: np.ndarray) -> np.ndarray:
    return (phrases >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def phrase_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every distinct phrase per text; a shorter text is one phrase as a whole."""
    found = words_of(texts, lower=True)
    hashes = found.hashes()
    at, phrases = found.windows(hashes, words)
    short = np.flatnonzero((found.counts > 0) & (found.counts < words))
    row = np.concatenate([found.doc[at], short])
    phrases = np.concatenate([phrases, run_hashes(hashes, found.first[short], found.first[short + 1])])
    order = np.argsort(phrases)
    order = order[np.argsort(row[order].astype(np.uint32), kind="stable")]
    row, phrases = row[order], phrases[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (phrases[1:] != phrases[:-1])
    return row[new], phrases[new]


def sets_in_batches(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Small slices of ``batches``, each with the ``phrase_sets`` of its texts."""
    for batch in slices(batches, most=TEXT_BYTES):
        yield batch, *phrase_sets(batch["text"], words)


def parity_sketch(phrases: np.ndarray) -> bytes:
    """For each of some hash values, whether an odd number of phrases has it.

    Two sketches differ in at most as many bits as their sets have phrases that
    only one of them holds.  Larger sets get more bits, so that this says enough.
    """
    bits = SKETCH_BITS if len(phrases) > SHORT_SET else SHORT_BITS
    while bits < len(phrases) // 2:
        bits *= 2
    odd = np.bincount((phrases % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def folded(sketch: bytes, bits: int) -> np.ndarray:
    """The sketch that so many ``bits`` would have given, as 64-bit words."""
    return np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint64).reshape(-1, bits // 64), axis=0)


def sketch_distance(a: bytes, b: bytes) -> int:
    bits = 8 * min(len(a), len(b))
    return int(np.bitwise_count(folded(a, bits) ^ folded(b, bits)).sum())


def phrase_frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """How often the phrases of each hash slot occur in all texts: a table of fixed size."""
    size = (1 << SLOT_BITS) // SLOT_PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in slices(batches, most=TEXT_BYTES):
            found = words_of(batch["text"], lower=True)
            np.add.at(total, _slot(found.windows(found.hashes(), words)[1]), 1)
        yield pa.record_batch([pa.array(np.arange(SLOT_PARTS, dtype=np.int32)),
                               pa.array([p.tobytes() for p in np.split(total, SLOT_PARTS)], pa.binary())], ["part", "counts"])

    def add(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in groups:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"].to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int64)
        if sums:
            yield pa.record_batch([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
                                  ["part", "counts"])

    schema = "part int, counts binary"
    parts = docs.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect()
    table = np.zeros((SLOT_PARTS, size), np.int64)
    for row in parts:
        table[row["part"]] = np.frombuffer(row["counts"], np.int64)
    return table.ravel()


def _profiles(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: set size, set digest, prefix phrases, matches needed and parity sketch.

    Prefix phrases that may be frequent enough to weigh on a single task are listed apart.
    """
    counts = phrase_frequencies(docs, words)
    heavy = counts > counts.sum() / (4 * shuffle_width(docs.sparkSession))
    usual = max(1.0, float(np.median(counts)))
    # 0 for slots that hold nothing unusual, then one level for each doubling
    level = np.where(counts > 4 * usual + 20, np.log2(counts + 1), 0).astype(np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast((level, heavy))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, heavy = shared.value
        for batch, row, phrases in sets_in_batches(batches, words):
            size = np.bincount(row, minlength=batch.num_rows)
            first = np.concatenate([[0], np.cumsum(size)])
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(phrases + np.uint64(k)), dtype=np.uint64)]) for k in (1, 2)]
            digest = np.column_stack([s[first[1:]] - s[first[:-1]] for s in sums])
            sketches = [parity_sketch(phrases[i:j]) for i, j in zip(first, first[1:])]
            rarity = levels[_slot(phrases)]
            order = np.argsort(rarity, kind="stable")
            order = order[np.argsort(row[order].astype(np.uint32), kind="stable")]
            place = np.arange(len(row)) - first[row]
            overlap = -(-percent * size // 100)  # with any similar set
            shortest = size - overlap + 1
            cost = np.bincount(row, weights=np.where(place < shortest[row], rarity[order].astype(float), 0.0), minlength=len(size))
            matches = np.minimum(1 + (cost / np.maximum(shortest, 1)).astype(np.int64), np.clip(overlap, 1, MOST_MATCHES))
            prefix = order[place < (shortest + matches - 1)[row]]
            often = heavy[_slot(phrases[prefix])]
            lists = [_list(np.concatenate([[0], np.cumsum(np.bincount(row[part], minlength=len(size)))]), phrases[part].view(np.int64))
                     for part in (prefix[~often], prefix[often])]
            yield pa.record_batch(
                [batch["doc_id"], pa.array(size), pa.array([d.tobytes() for d in digest], pa.binary()), pa.array(matches),
                 *lists, pa.array(sketches, pa.binary())],
                ["doc_id", "size", "digest", "matches", "prefix", "frequent", "sketch"])

    return docs.mapInArrow(run, "doc_id long, size long, digest binary, matches long, prefix array<long>, frequent array<long>, "
                                "sketch binary")


def _shared_phrases(sets: DataFrame) -> DataFrame:
    """``doc_id`` and its prefix ``phrases`` that several sets have, each with their number, of sets with enough of them."""
    owners = shuffle_width(sets.sparkSession)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefix = batch["prefix"]
            sizes = np.diff(prefix.offsets.to_numpy())
            phrases = prefix.flatten().to_numpy()
            ids, matches = (np.repeat(batch[c].to_numpy(), sizes) for c in ("doc_id", "matches"))
            owner = (mix(phrases.view(np.uint64)) % np.uint64(owners)).astype(np.int64)
            order = np.argsort(owner, kind="stable")
            edges = np.searchsorted(owner[order], np.arange(owners + 1))
            rows = [(o, *(x[order[i:j]].tobytes() for x in (phrases, ids, matches)))
                    for o, (i, j) in enumerate(zip(edges.tolist(), edges[1:].tolist())) if j > i]
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 3))],
                                      ["owner", "phrases", "ids", "matches"])

    def meet(table: pa.Table) -> pa.Table:
        phrases, ids, matches = (np.frombuffer(b"".join(table[c].to_pylist()), np.int64) for c in ("phrases", "ids", "matches"))
        order = np.argsort(phrases, kind="stable")
        phrases, ids, matches = phrases[order], ids[order], matches[order]
        opens = np.flatnonzero(np.concatenate([[True], phrases[1:] != phrases[:-1]]))
        sizes = np.diff(np.concatenate([opens, [len(phrases)]]))
        several = np.repeat(sizes > 1, sizes)
        least = np.repeat(np.minimum.reduceat(matches, opens), sizes)
        return pa.table({"doc_id": ids[several], "phrase": phrases[several], "sets": np.repeat(sizes, sizes)[several],
                         "least": least[several]})

    met = sets.select("doc_id", "prefix", "matches").mapInArrow(
        send, "owner int, phrases binary, ids binary, matches binary").groupBy("owner").applyInArrow(
        meet, "doc_id long, phrase long, sets long, least long")
    # counted before the shuffle, so that no task gathers the documents of a frequent phrase
    frequent = sets.select("doc_id", "matches", F.explode("frequent").alias("phrase"))
    known = settle(frequent.groupBy("phrase").agg(F.count(F.lit(1)).alias("sets"), F.min("matches").alias("least"))
                   .where("sets > 1"), "frequent")
    met = met.union(frequent.join(known, "phrase").select("doc_id", "phrase", "sets", "least"))
    return (met.groupBy("doc_id").agg(F.collect_list(F.struct("phrase", "sets")).alias("phrases"), F.min("least").alias("least"))
            .where("size(phrases) >= least").select("doc_id", "phrases"))


def _random_blocks(met: DataFrame, block: int) -> DataFrame:
    """Add ``spot``, where documents meet: their phrase or, if it has many, a random block of its documents."""
    blocks = F.ceil(F.col("sets") / block)
    part = F.pmod(F.xxhash64("doc_id", "phrase"), blocks)
    return met.withColumn("spot", F.when(blocks > 1, F.xxhash64("phrase", part)).otherwise(F.col("phrase")))


def _facing_blocks(met: DataFrame, block: int) -> DataFrame:
    """Add ``spot`` such that any two documents of different groups that share a phrase meet at one.

    The documents of a common phrase are cut into blocks of its largest group and
    blocks of all others, the guests.  Guests meet every block, the largest
    group's documents meet guests only.
    """
    few = met.where(F.col("sets") <= block).withColumn("spot", F.col("phrase"))
    many = met.where(F.col("sets") > block)
    largest = (many.groupBy("phrase", "root").count().groupBy("phrase")
               .agg(F.max_by("root", F.struct("count", "root")).alias("home"), F.max("count").alias("own"), F.sum("count").alias("all"))
               .where("all > own")
               .select("phrase", "home", F.ceil(F.col("own") / block).alias("homes"),
                       F.ceil((F.col("all") - F.col("own")) / block).alias("guests")))
    at_home = F.col("root") == F.col("home")
    part = F.pmod(F.xxhash64("doc_id"), F.when(at_home, F.col("homes")).otherwise(F.col("guests")))
    homes, guests = (F.sequence(F.lit(0).cast("long"), F.col(c) - 1) for c in ("homes", "guests"))
    with_guests = F.transform(guests, lambda g: F.xxhash64("phrase", F.lit("home"), "part", g))
    with_homes = F.transform(homes, lambda h: F.xxhash64("phrase", F.lit("home"), h, "part"))
    among_guests = F.transform(guests, lambda g: F.xxhash64("phrase", F.lit("guests"), F.least("part", g), F.greatest("part", g)))
    spots = F.when(at_home, with_guests).otherwise(F.concat(with_homes, among_guests))
    spread = many.join(settle(largest, "largest"), "phrase").withColumn("part", part).withColumn("spot", F.explode(spots))
    return few.union(spread.select(few.columns))


def _screened_pairs(met: DataFrame, percent: int, nearest_only: bool) -> DataFrame:
    """Pairs ``a < b`` of different groups that meet at a spot and may be similar by size and sketch.

    ``nearest_only`` gives each document its smallest partner per task only.
    """
    owners = shuffle_width(met.sparkSession)

    def pairs(table: pa.Table) -> pa.Table:
        table = table.sort_by([("spot", "ascending"), ("doc_id", "ascending")])
        spot, ids, size, root = (table[c].to_numpy() for c in ("spot", "doc_id", "size", "root"))
        whole = table["sketch"].to_pylist()
        short = np.array([folded(s, SHORT_BITS) for s in whole])
        # short sets have no long sketch; it is looked at only where both have one
        long = np.array([folded(s, SKETCH_BITS) if 8 * len(s) >= SKETCH_BITS else np.zeros(SKETCH_BITS // 64, np.uint64) for s in whole])
        found: list[np.ndarray] = []
        low = np.arange(len(ids))
        step = 1
        while len(low := low[low + step < len(ids)]) and len(low := low[spot[low] == spot[low + step]]):
            high = low + step
            a, b = size[low], size[high]
            # similar sets differ in at most this many phrases
            most = (a + b) * (100 - percent) // (100 + percent)
            ok = (root[low] != root[high]) & (np.abs(a - b) <= most)
            i, j = low[ok], high[ok]
            most = most[ok]
            near = np.bitwise_count(short[i] ^ short[j]).sum(1) <= most
            i, j, most = i[near], j[near], most[near]
            near = (np.minimum(size[i], size[j]) <= SHORT_SET) | (np.bitwise_count(long[i] ^ long[j]).sum(1) <= most)
            i, j, most = i[near], j[near], most[near]
            wide = np.flatnonzero((size[i] > 2 * SKETCH_BITS) & (size[j] > 2 * SKETCH_BITS))
            far = [k for k in wide.tolist() if sketch_distance(whole[i[k]], whole[j[k]]) > most[k]]
            found.append(np.delete(np.column_stack([ids[i], ids[j]]), far, axis=0))
            step += 1
        both = np.concatenate(found) if found else np.zeros((0, 2), np.int64)
        both = np.unique(both[:, ::-1], axis=0)  # by b, then a
        opens = np.flatnonzero(np.concatenate([[True], both[1:, 0] != both[:-1, 0]]) if len(both) else np.zeros(0, bool))
        if nearest_only:
            both, opens = both[opens], np.arange(len(opens))
        return pa.table({"b": both[opens, 0], "partners": _list(np.concatenate([opens, [len(both)]]), both[:, 1])})

    # pairs travel as one list per document, for the same pair meets at many phrases
    owner = F.pmod(F.xxhash64("spot"), F.lit(owners)).alias("owner")
    return (met.select("spot", "doc_id", "size", "root", "sketch", owner).groupBy("owner")
            .applyInArrow(pairs, "b long, partners array<long>").groupBy("b")
            .agg(F.array_distinct(F.flatten(F.collect_list("partners"))).alias("partners"))
            .select(F.explode("partners").alias("a"), "b"))


def _verified(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar enough.

    Texts are not shuffled for this.  Tasks get a table of fixed size that marks
    the hashes of the wanted ids and make sets of marked documents only; the
    joins then drop the few that were marked by chance.
    """
    pairs = settle(pairs, "pairs")
    mark = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS)).cast("int").alias("mark")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).select(mark).distinct().toArrow()
    marked = np.zeros(MARKS, bool)
    marked[wanted["mark"].to_numpy()] = True
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(marked))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = np.unpackbits(shared.value).astype(bool)
        chosen = (batch.filter(pa.array(marked[batch["mark"].to_numpy()])) for batch in batches)
        for batch, row, phrases in sets_in_batches(chosen, words):
            offsets = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=batch.num_rows))])
            yield pa.record_batch([batch["doc_id"], _list(offsets, phrases.view(np.int64))], ["doc_id", "phrases"])

    sets = settle(docs.where("doc_id is not null").select("doc_id", "text", mark)
                  .mapInArrow(run, "doc_id long, phrases array<long>").dropDuplicates(["doc_id"]), "sets")
    first, second = (sets.select(F.col("doc_id").alias(c), F.col("phrases").alias(f"of_{c}")) for c in ("a", "b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(first, "a").join(second, "b").where(
        100 * common >= percent * (F.size("of_a") + F.size("of_b") - common)).select("a", "b")


def group_similar(docs: DataFrame, words: int = 3, percent: int = 90, key: str = "doc_id", text: str = "text",
                  block: int = BLOCK) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    A text's set holds its distinct phrases of ``words`` words, A-Z lower-cased;
    with fewer words the whole text is one phrase.  Two documents are linked when
    their sets share at least ``percent`` per cent of their union, and a component
    is named by its smallest id.  Null and empty texts have an empty set and are
    linked with nothing.  A row with a null id is linked with nothing and has a
    null component; rows that share an id should be repeats of one text.

    Where more than ``block`` sets share a phrase, they are compared in blocks of
    about that size; the result does not depend on it.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    profiles = settle(_profiles(rows, words, percent), "profiles")
    known = profiles.where("size > 0 and doc_id is not null")
    # equal sets are one class, represented by its smallest id
    classes = settle(known.groupBy("digest").agg(F.min(F.struct("doc_id", "size", "matches", "prefix", "frequent", "sketch")).alias("c"))
                     .select("digest", "c.*"), "classes")
    shared = settle(_shared_phrases(classes), "shared")
    met = shared.join(classes.select("doc_id", "size", "sketch"), "doc_id").select(
        F.inline("phrases"), "doc_id", "size", "sketch")
    # near copies agree on most phrases, so also on some of their first; the second round takes all phrases
    first = shared.withColumn("phrases", F.slice(F.array_sort("phrases"), 1, FIRST_PHRASES))
    first = first.join(classes.select("doc_id", "size", "sketch"), "doc_id").select(
        F.inline("phrases"), F.col("doc_id").alias("root"), "doc_id", "size", "sketch")
    alone = _random_blocks(first, block)
    links = settle(_verified(_screened_pairs(alone, percent, True), rows, words, percent), "near")
    roots = connected_components(links)
    grouped = met.join(roots, F.col("doc_id") == F.col("node"), "left").withColumn("root", F.coalesce("root", "doc_id")).drop("node")
    more = _verified(_screened_pairs(_facing_blocks(grouped, block), percent, False), rows, words, percent)
    roots = connected_components(links.union(more))
    named = classes.select("digest", F.col("doc_id").alias("node")).join(roots, "node", "left").select(
        F.col("digest").alias("set"), F.coalesce("root", "node").alias("root"))
    linked = (F.col("digest") == F.col("set")) & (F.col("size") > 0) & F.col("doc_id").isNotNull()
    return profiles.select("doc_id", "size", "digest").join(named, linked, "left").select(
        F.col("doc_id").alias(key), F.col("size").alias("n_shingles"), F.coalesce("root", "doc_id").alias("component_id"))
