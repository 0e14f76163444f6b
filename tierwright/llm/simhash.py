"""Near-duplicate documents by SimHash, linked through a covering code.

A document's 64-bit fingerprint is the bitwise majority of the hashes of its word
shingles, so similar texts differ in few bits. To find all fingerprints within a
few bits of each other without comparing all pairs, anchor points are chosen from
the 64-bit space: the words of a Hamming code over 63 bits with one free bit. Every
64-bit value lies within one bit of an anchor (the covering radius). Two fingerprints
within t bits of each other have a midpoint within ceil(t / 2) bits of both, and that
midpoint has an anchor one bit away at most; so each fingerprint is sent to every
anchor within 1 + ceil(t / 2) bits, and all links meet at some anchor. The threshold
is shared by the two sides, which needs a twentieth of the copies that one side
bearing it alone would need.

Only distinct fingerprints are sent, so copies of a text cost nothing here, and an
anchor can meet no more fingerprints than its ball holds (2,081 for t = 2).
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .store import stored

SEED = 42
BITS = 64


def _fingerprints(texts: pa.Array, shingle: int) -> pa.Array:
    hash64, out = xxhash.xxh64_intdigest, np.zeros(len(texts), np.uint64)
    for i, text in enumerate(texts.cast(pa.large_binary())):
        words = (text.as_py() or b"").lower().split()  # bytes: only A-Z and ASCII white space
        if not words:
            continue
        joined = b" ".join(words)
        ends = list(itertools.accumulate(len(w) + 1 for w in words))
        starts = [0, *ends[:-1]]
        hashes = np.array([hash64(joined[a:b - 1], SEED)
                           for a, b in zip(starts, ends[min(shingle, len(words)) - 1:])], np.uint64)
        ones = np.zeros(BITS, np.int64)
        for at in range(0, len(hashes), 4096):
            bits = np.unpackbits(hashes[at:at + 4096].astype("<u8").view(np.uint8).reshape(-1, 8),
                                 axis=1, bitorder="little")
            ones += bits.sum(axis=0, dtype=np.int64)
        out[i] = np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0]
    return pa.array(out.view(np.int64))


def fingerprint(text: str = "text", shingle: int = 3):
    """Column: the SimHash of a text's lower-cased words as a signed 64-bit number.

    Null and wordless texts have fingerprint 0; a text shorter than one shingle is
    one shingle.
    """
    return F.arrow_udf(lambda t: _fingerprints(t, shingle), "long").asNondeterministic()(F.col(text))


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def anchor_flips(spark: SparkSession, radius: int) -> DataFrame:
    """(syndrome, flip): the bit flips that turn a value of a syndrome into an anchor.

    Bit i has the check value (i + 1) mod 64; a value is an anchor if the check values
    of its set bits XOR to 0. There are sum(C(64, 0..radius)) rows.
    """
    rows = []
    for n in range(radius + 1):
        for bits in itertools.combinations(range(BITS), n):
            syndrome = flip = 0
            for i in bits:
                syndrome ^= (i + 1) % BITS
                flip |= 1 << i
            rows.append((syndrome, _signed(flip)))
    return spark.createDataFrame(rows, "syndrome int, flip long")


def _syndrome(fp: str):
    """Column: XOR of the check values of the set bits, one parity per check bit."""
    parts = []
    for j in range(6):
        mask = sum(1 << i for i in range(BITS) if ((i + 1) % BITS) >> j & 1)
        parity = F.bit_count(F.col(fp).bitwiseAND(F.lit(_signed(mask)))) % 2
        parts.append(parity * (1 << j))
    return sum(parts[1:], parts[0]).cast("int")


def _links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links within each anchor's run of rows; rows arrive sorted by anchor and id.

    All members of a run are compared; of each linked set one star of links is
    returned. The last run of a batch waits for the next batch.
    """
    def star(anchor, fp, node):
        keep = np.zeros(len(anchor), bool)
        same = anchor[1:] == anchor[:-1]
        keep[1:] |= same
        keep[:-1] |= same
        anchor, fp, node = anchor[keep], fp[keep], node[keep]
        left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for lag in range(1, len(anchor)):
            at = np.flatnonzero(anchor[lag:] == anchor[:-lag])
            if not len(at):
                break
            at = at[np.bitwise_count(fp[at] ^ fp[at + lag]) <= distance]
            left.append(at)
            right.append(at + lag)
        a, b = np.concatenate(left), np.concatenate(right)
        low = np.arange(len(anchor))
        while True:
            least = np.minimum(low[a], low[b])
            new = low.copy()
            np.minimum.at(new, a, least)
            np.minimum.at(new, b, least)
            new = new[new]
            if (new == low).all():
                break
            low = new
        moved = np.flatnonzero(low != np.arange(len(low)))
        return pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(node[low[moved]])],
                                          names=["a", "b"])

    held = [np.zeros(0, np.int64)] * 3
    for batch in batches:
        rows = [np.concatenate([h, c.to_numpy(zero_copy_only=False)])
                for h, c in zip(held, batch.columns)]
        if not len(rows[0]):
            continue
        cut = int(np.searchsorted(rows[0], rows[0][-1]))
        held = [r[cut:] for r in rows]
        yield star(*(r[:cut] for r in rows))
    yield star(*held)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, distance: int = 2) -> DataFrame:
    """(id, fingerprint, component_id) of every row of ``docs``.

    Documents whose fingerprints differ in ``distance`` bits or fewer are linked;
    ``component_id`` is the smallest id reachable over links, the document's own
    included. Repeated rows and null ids keep their rows; a row without id has the
    component of its fingerprint. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    prints = stored(docs.select(F.col(id_col).alias("id"),
                                fingerprint(text_col, shingle).alias("fp")), "fingerprints")
    nodes = stored(prints.groupBy("fp").agg(F.min("id").alias("node")), "fingerprint-nodes")
    # bounded: one row for each bit pattern of the radius, whatever the corpus
    flips = F.broadcast(anchor_flips(spark, 1 + (distance + 1) // 2))
    sent = (nodes.where("node is not null").withColumn("syndrome", _syndrome("fp"))
            .join(flips, "syndrome")
            .select(F.col("fp").bitwiseXOR(F.col("flip")).alias("anchor"), "fp", "node"))
    links = (sent.repartition("anchor").sortWithinPartitions("anchor", "node")
             .mapInArrow(lambda b: _links(b, distance), "a long, b long"))
    groups = connected_components(links)
    named = stored(nodes.join(groups, "node", "left")
                   .select("fp", F.coalesce("component", "node").alias("component_id")),
                   "fingerprint-components")
    return (prints.join(named, "fp")
            .select(F.col("id").alias(id_col), F.col("fp").alias("fingerprint"), "component_id"))
