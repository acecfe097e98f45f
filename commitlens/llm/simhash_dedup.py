"""Near-duplicate detection on SimHash fingerprints, with keys from the binary Golay code.

Two texts are near copies when their 64-bit fingerprints differ in at most four
bits. The fingerprint is cut into three segments, and candidates meet by keys:

* The Golay code places a codeword within three bits of every 23-bit word. A
  word halfway between two segments that differ in two bits has such a
  codeword, which lies within four bits of both. So a segment's keys are all
  codewords within four bits of it (one or six), and segments that differ in at
  most two bits share a key.
* Four errors leave either at most two in every segment, so the three segments'
  codewords meet together; or three or more in one, so of the other two one is
  equal and the other's codewords meet.

Fingerprints under one key are compared, and links within the distance join
components. Copies of a fingerprint are one row throughout. Under one key a
spanning forest of links is kept, not all pairs, which leaves components as
they are.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlens.llm.hashing import as_bytes, lower_ascii, single_spaced, word_bounds
from commitlens.llm.repeats import KEYS, NO_ID, whole_rows
from commitlens.llm.tables import read_table
from commitlens.operators.graph import component_roots
from commitlens.session import stored

#: Generator polynomial of the [23, 12] Golay code.
GENERATOR = 0b110001110101
#: Segment offsets and widths in the fingerprint.
SEGMENTS = ((0, 23), (23, 23), (46, 18))
MAX_DISTANCE = 4
_SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """A bit is set when it is set in over half of the shingles' XXH64 hashes; 0 without words."""
    data = single_spaced(lower_ascii(as_bytes(text)))
    starts, ends = word_bounds(data)
    if not len(starts):
        return 0
    raw = data.tobytes()
    n = max(1, len(starts) - shingle + 1)
    spans = list(zip(starts[:n].tolist(), ends[-n:].tolist()))
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, n, _SHINGLES_AT_ONCE):
        hashes = np.array([digest(raw[a:b], 42) for a, b in spans[i:i + _SHINGLES_AT_ONCE]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(_id, _text, fingerprint)`` for every row."""
    def hashed(batches):
        for batch in batches:
            values = [fingerprint(t.as_py(), shingle) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("_id"), batch.column("_text"), pa.array(values, pa.int64())],
                                             ["_id", "_text", "fingerprint"])
    source = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("_id"),
                         F.xxhash64(F.col(text)).alias("_text"), F.col(text).alias("text"))
    return source.mapInArrow(hashed, "_id long, _text long, fingerprint long")


def _parity(message: int) -> int:
    rest = message << 11
    for bit in range(22, 10, -1):
        if rest >> bit & 1:
            rest ^= GENERATOR << (bit - 11)
    return rest


def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Parity of each 12-bit message, and per syndrome the error patterns of up to four bits (padded by repeats)."""
    parity = np.array([_parity(m) for m in range(4096)], np.int64)
    patterns = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            e = sum(1 << b for b in bits)
            patterns[parity[e >> 11] ^ (e & 2047)].append(e)
    return parity, np.array([(p * 6)[:6] for p in patterns], np.int64)


def near_codewords(segment: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """For each 23-bit word, the messages of all codewords within four bits: six columns, repeats where it has one."""
    parity, patterns = tables
    return (segment[:, None] ^ patterns[parity[segment >> 11] ^ (segment & 2047)]) >> 11


def candidate_keys(prints: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """``(row, key)`` of every distinct key of every fingerprint."""
    whole = prints.view(np.uint64)
    parts = [((whole >> np.uint64(at)) & np.uint64((1 << wide) - 1)).astype(np.int64) for at, wide in SEGMENTS]
    near = [near_codewords(p, tables) for p in parts]
    keys = [((near[0][:, :, None, None] << 24) | (near[1][:, None, :, None] << 12) | near[2][:, None, None, :])
            .reshape(len(prints), -1)]
    kind = 1
    for exact in range(3):
        for other in range(3):
            if exact != other:
                keys.append((kind << 40) | (parts[exact][:, None] << 12) | near[other])
                kind += 1
    keys = np.sort(np.concatenate(keys, axis=1), axis=1)
    new = np.ones(keys.shape, bool)
    new[:, 1:] = keys[:, 1:] != keys[:, :-1]
    return np.nonzero(new)[0], keys[new]


def _forest(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links within the distance that connect all fingerprints such links connect."""
    links, rest = [], prints
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = np.bitwise_count(at ^ rest) <= distance
            found = rest[near]
            links += [(at, x) for x in found]
            queue += list(found)
            rest = rest[~near]
    return links


def links_under_keys(keys: np.ndarray, prints: np.ndarray, distance: int) -> np.ndarray:
    """Links between the fingerprints of each key; rows are sorted by key."""
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(np.append(starts, len(keys)))
    twos = starts[sizes == 2]
    pairs = np.stack([prints[twos], prints[twos + 1]], axis=1)
    pairs = pairs[np.bitwise_count(pairs[:, 0] ^ pairs[:, 1]) <= distance]
    more = [link for a, n in zip(starts[sizes > 2], sizes[sizes > 2]) for link in _forest(prints[a:a + n], distance)]
    return np.concatenate([pairs, np.array(more, np.uint64).reshape(-1, 2)])


def fingerprint_links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """``(src, dst)``: links that connect all fingerprints within ``distance`` bits; ``prints`` are distinct."""
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"the keys find up to {MAX_DISTANCE} differing bits")

    def keyed(batches):
        tables = golay_tables()
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                values = batch.column(0).slice(at, 4096).to_numpy(zero_copy_only=False)
                rows, keys = candidate_keys(values, tables)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[rows])], ["key", "fingerprint"])

    def linked(batches):
        keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            keys = np.append(keys, batch.column(0).to_numpy())
            prints = np.append(prints, batch.column(1).to_numpy().view(np.uint64))
            if not len(keys):
                continue
            # The last key may go on in the next batch.
            done = np.searchsorted(keys, keys[-1])
            if done:
                yield edges(keys[:done], prints[:done])
                keys, prints = keys[done:], prints[done:]
        if len(keys):
            yield edges(keys, prints)

    def edges(keys, prints):
        found = np.unique(links_under_keys(keys, prints, distance), axis=0).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["src", "dst"])

    # Each fingerprint yields many keys, so even a small table is spread over all cores first.
    spread = prints.select("fingerprint").repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fingerprint")
    keys = spread.mapInArrow(keyed, "key long, fingerprint long")
    return keys.repartition("key").sortWithinPartitions("key").mapInArrow(linked, "src long, dst long").distinct()


def near_copy_groups(docs: DataFrame, shingle: int = 4, distance: int = MAX_DISTANCE, doc_id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """``(_id, _text, fingerprint, component_id)`` for every row of ``docs``.

    Texts link when their fingerprints differ in at most ``distance`` bits, and
    ``component_id`` is the smallest id that links lead to. Texts without words
    have fingerprint zero, shorter texts than a shingle are one shingle, and
    NULL ids count only in components without any other.
    """
    prints = stored(fingerprints(docs, shingle, doc_id, text), "fingerprints")
    smallest = F.min(F.when(F.col("_id") != NO_ID, F.col("_id"))).alias("least")
    distinct = stored(prints.groupBy("fingerprint").agg(smallest), "distinct-fingerprints")
    roots = component_roots(fingerprint_links(distinct))
    rooted = (distinct.join(roots.withColumnRenamed("id", "fingerprint"), "fingerprint", "left")
              .withColumn("component", F.coalesce("component", "fingerprint")))
    leaders = stored(rooted.groupBy("component").agg(F.min("least").alias("component_id")), "components")
    named = stored(rooted.join(leaders, "component").select("fingerprint", "component_id"), "fingerprint-components")
    return prints.join(named, "fingerprint").select(*KEYS, "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle: int = 4, distance: int = MAX_DISTANCE, doc_id: str = "doc_id",
                           text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near copies: the smallest id, then the smallest text hash."""
    groups = near_copy_groups(docs, shingle, distance, doc_id, text)
    kept = (groups.where(F.col("_id").eqNullSafe(F.coalesce("component_id", F.lit(NO_ID))))
            .groupBy("component_id", "_id").agg(F.min("_text").alias("_text")).select(*KEYS))
    return whole_rows(docs, doc_id, text).join(kept, KEYS).dropDuplicates(KEYS).select("doc.*")


def near_copy_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    groups = near_copy_groups(read_table(spark, data_dir, "documents"))
    return groups.select(F.when(F.col("_id") != NO_ID, F.col("_id")).alias("doc_id"),
                         F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
