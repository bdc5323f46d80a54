"""Group documents that share most of their five-word shingles.

MinHash: the least value of a set under a random hash is the same for two sets with
a chance equal to their similarity. Many such minima, cut into bands, put similar
documents into common buckets. Candidates are compared by their minima first, then
by their whole sets, and links are joined into groups by ``connected_components``.

Documents with equal sets are one node from the start. In each bucket, nodes are
first compared with one hub only, which links a large group of copies without forming
its pairs. Only nodes of a bucket that are then still in different groups are compared
with each other, so no link that joins groups is lost.
"""

from __future__ import annotations

import functools
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionml.llm.components import connected_components
from motionml.llm.fingerprints import Substrings, mix
from motionml.session import ensure_checkpoint_dir, ship_package
from motionml.sources.folder import read_table

WORDS = 5
#: 30 bands of 6 minima miss a pair of similarity 0.85 with a chance below one in a million,
#: and one of similarity 0.8 with about one in ten thousand.
BANDS, ROWS = 30, 6
#: So many nodes of a bucket are compared with each other in one place.
BLOCK = 1000
_random = np.random.default_rng(5)
_FACTORS = _random.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)
_WEIGHTS = _random.integers(0, 2**64, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)


def shingles(text: str, words: int = WORDS) -> np.ndarray:
    """Sorted fingerprints of a text's distinct word runs; A-Z count as a-z.

    A text with fewer words is one run; one without words has none. Words are
    separated by ASCII white space.
    """
    split = text.encode().lower().split()
    if not split:
        return np.zeros(0, np.uint64)
    ends = np.cumsum([len(w) + 1 for w in split]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    count = max(1, len(split) - words + 1)
    ends = ends[words - 1:] if len(split) >= words else ends[-1:]
    return np.unique(Substrings(b" ".join(split)).of(starts[:count], ends))


def minima(members: np.ndarray) -> np.ndarray:
    """The set's least value under each universal hash ``factor * x + shift``."""
    values = (members >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    for begin in range(0, len(values), 2048):
        part = np.multiply.outer(_FACTORS, values[begin:begin + 2048])
        part += _SHIFTS[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    return least


def _buckets(least: np.ndarray) -> np.ndarray:
    bands = (least * _WEIGHTS).reshape(BANDS, ROWS).sum(axis=1, dtype=np.uint64)
    return mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _sketch(batches):
    for batch in batches:
        rows = []
        for text in batch.column(2):
            members = shingles(text.as_py() or "")
            if len(members):
                least = minima(members)
                node = int.from_bytes(blake2b(members.tobytes(), digest_size=8).digest(), "little", signed=True)
                # A byte of each minimum is enough to estimate similarity.
                rows.append((node, len(members), _buckets(least), mix(least.astype(np.uint64)).astype(np.uint8).tobytes()))
            else:
                rows.append((None, 0, None, None))
        node, size, buckets, signature = zip(*rows) if rows else ((),) * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(node, pa.int64()), pa.array(size, pa.int64()),
             pa.array(buckets, pa.list_(pa.int64())), pa.array(signature, pa.binary())],
            names=["doc_id", "text_key", "node", "n_shingles", "buckets", "signature"])


def _least_agreement(percent: int) -> float:
    """Six standard deviations below the minima that pairs at the threshold share on average."""
    share, count = percent / 100, BANDS * ROWS
    return count * share - 6 * (count * share * (1 - share)) ** 0.5


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, BANDS * ROWS)


def _alike_signatures(percent: int):
    def alike(batches):
        for batch in batches:
            agreement = (_signatures(batch.column(2)) == _signatures(batch.column(3))).sum(axis=1)
            yield batch.select([0, 1]).filter(pa.array(agreement >= _least_agreement(percent)))
    return alike


def _sets(batches):
    """Each node's shingles, and the upper halves of their fingerprints."""
    for batch in batches:
        members = [shingles(text.as_py()) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([m.tobytes() for m in members], pa.binary()),
             pa.array([(m >> np.uint64(32)).astype(np.uint32).tobytes() for m in members], pa.binary())],
            names=["node", "members", "halves"])


def _like_pairs(node: np.ndarray, component: np.ndarray, halves: list[bytes], percent: int) -> np.ndarray:
    """Pairs of nodes of different components whose sets are about alike."""
    sets = [np.frombuffer(h, np.uint32) for h in halves]
    sizes = np.array([len(s) for s in sets])
    starts = np.r_[0, np.cumsum(sizes)]
    known, members = np.unique(np.concatenate(sets), return_inverse=True)
    held, pairs = np.zeros(len(known), bool), []
    for i in range(len(sets) - 1):
        own = members[starts[i]:starts[i + 1]]
        held[own] = True
        common = np.add.reduceat(held[members[starts[i + 1]:]], starts[i + 1:-1] - starts[i + 1], dtype=np.int64)
        held[own] = False
        # Half a fingerprint can be shared by chance, so this is a little wider than the threshold.
        like = 100 * common >= (percent - 1) * (sizes[i] + sizes[i + 1:] - common)
        other = node[i + 1:][like & (component[i + 1:] != component[i])]
        pairs.append(np.column_stack([np.maximum(other, node[i]), np.minimum(other, node[i])]))
    return np.concatenate(pairs)


def _alike_in_place(percent: int):
    def alike(batches):
        parts = [[*(batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))]
                 for batch in batches if batch.num_rows]
        if not parts:
            return
        place, *columns = map(np.concatenate, zip(*parts))
        order = np.argsort(place, kind="stable")
        place, columns = place[order], [c[order] for c in columns]
        borders = np.r_[np.flatnonzero(np.r_[True, place[1:] != place[:-1]]), len(place)]
        for begin, end in zip(borders, borders[1:]):
            if end - begin > 1:
                pairs = _like_pairs(*(c[begin:end] for c in columns), percent)
                if len(pairs):
                    yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])
    return alike


def _alike_sets(percent: int):
    def alike(batches):
        for batch in batches:
            linked = []
            for a, b in zip(batch.column(2), batch.column(3)):
                a, b = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
                common = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))
    return alike


def _both(pairs: DataFrame, nodes: DataFrame, value: str) -> DataFrame:
    """Each pair with the value of either node."""
    for end in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("node").alias(end), F.col(value).alias(f"{value}_{end}")), end)
    return pairs.select("a", "b", f"{value}_a", f"{value}_b")


def _with_hub(grouped: DataFrame) -> DataFrame:
    """Pairs of each bucket's hub with its other nodes.

    The hub is the node with most company in all its buckets: of edited copies, that is
    the one nearest to their common origin.
    """
    hubs = grouped.groupBy("bucket").agg(F.min(F.struct(-F.col("company"), "node")).alias("hub"))
    return (grouped.join(hubs, "bucket").filter("node != hub.node")
            .select(F.greatest("node", "hub.node").alias("a"), F.least("node", "hub.node").alias("b")))


def _with_each_other(grouped: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs with like sets among a bucket's nodes that are still in different groups.

    They are compared where the bucket lies, so only like pairs are ever rows. A large
    bucket is cut into blocks, and every two blocks meet in a group of their own.
    """
    split = (grouped.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                           F.ceil(F.count("*") / BLOCK).alias("blocks"))
             .filter("low != high").select("bucket", "blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.expr("if(blocks = 1, array(0L), array_remove(sequence(0L, blocks - 1), own))"))
    return (grouped.join(split, "bucket").withColumn("own", own).withColumn("other", other)
            .withColumn("place", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")))
            .select("place", "node", "component").join(sets, "node")
            .select("place", "node", "component", "halves").repartition("place")
            .mapInArrow(_alike_in_place(percent), "a long, b long"))


def group_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Each document's group of near copies.

    ``docs`` needs ``doc_id`` (an integer) and ``text``; other columns are ignored.
    Two documents are linked if their sets of five-word shingles have at least
    ``percent`` percent of their union in common. Returns for every row ``doc_id``,
    ``n_shingles``, ``component_id`` (the least ``doc_id`` that links lead to) and
    ``kept``, true for that document alone. Texts that are null or have no word are
    linked with nothing. Repeated rows are all returned. Rows without a ``doc_id``
    take part, but only name a group (null) when no other row in it has one.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    sketches = keyed.mapInArrow(_sketch, "doc_id long, text_key long, node long, n_shingles long, "
                                         "buckets array<long>, signature binary").checkpoint()
    nodes = sketches.filter("node is not null").dropDuplicates(["node"])
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n"))
    # Buckets of one node say nothing; few are left after this.
    shared = members.join(sizes.filter("n > 1"), "bucket").checkpoint()
    candidates = nodes.join(shared.groupBy("node").agg(F.sum("n").alias("company")), "node").select(
        "node", "text_key", "signature", "company").checkpoint()
    shared = shared.join(candidates.select("node", "company"), "node").select("bucket", "node", "company").checkpoint()
    sets = (keyed.join(candidates, "text_key").select("node", "text").dropDuplicates(["node"])
            .mapInArrow(_sets, "node long, members binary, halves binary").checkpoint())

    def verified(pairs: DataFrame) -> DataFrame:
        alike = _both(pairs.distinct(), candidates, "signature").mapInArrow(
            _alike_signatures(percent), "a long, b long")
        return _both(alike, sets, "members").mapInArrow(_alike_sets(percent), "a long, b long")

    groups = connected_components(verified(_with_hub(shared)))
    grouped = (shared.join(groups, "node", "left")
               .select("bucket", "node", F.coalesce("component", "node").alias("component")))
    groups = connected_components(groups.union(verified(_with_each_other(grouped, sets, percent))))

    labelled = (sketches.select("doc_id", "node", "n_shingles").join(groups, "node", "left")
                .withColumn("component", F.coalesce("component", "node")))
    names = labelled.groupBy("component").agg(F.min("doc_id").alias("first_id"))
    return (labelled.join(names, "component", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("first_id"))
                    .alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents, with the one that stands for each."""
    return group_near_duplicates(read_table(spark, folder, "documents"))
