"""Near-duplicate texts by SimHash fingerprints.

A text's fingerprint has a bit set where more than half of its shingle hashes
have it.  Texts whose fingerprints differ in few bits are linked, and linked
texts form groups.

Links are found by the generalised pigeonhole principle.  The 64 bits are cut
into parts; if thresholds ``t`` of the parts satisfy ``sum(t + 1) = d + 1``,
two fingerprints within ``d`` bits differ in at most ``t`` bits of some part.
Bits that go together share a part, and a dynamic programme gives each part
the threshold that costs the fewest probes and candidates, so an uneven part
may get a low threshold or no probe at all.  Number of parts, parts and
thresholds follow from the bit statistics of all fingerprints.

Before that, fingerprints that share a neighbour at one bit are joined into
clusters: that takes 65 keys per fingerprint and no pairs, and the search for
the remaining links skips pairs within a cluster.  A dense group of near
copies thus costs as much as its size, not its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sheetcraft.llm.blocks import Block, plain_block, text_blocks, words
from sheetcraft.llm.components import connected_components
from sheetcraft.llm.scratch import Scratch
from sheetcraft.plans.tables import read_table

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
U64 = np.uint64

#: The five primes of XXH64.
XX = [U64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63,
                       0x27D4EB2F165667C5)]


def _rotate(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << U64(bits)) | (x >> U64(64 - bits))


def _round(total: np.ndarray, lane: np.ndarray) -> np.ndarray:
    return _rotate(total + lane * XX[1], 31) * XX[0]


def xxh64(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int = SEED) -> np.ndarray:
    """XXH64 of many spans of one byte array at once."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(U64)
    pairs = padded[:-1] | (padded[1:] << U64(8))
    fours = pairs[:-2] | (pairs[2:] << U64(16))
    eights = fours[:-4] | (fours[4:] << U64(32))
    with np.errstate(over="ignore"):
        seed = U64(seed)
        total = np.full(len(starts), seed + XX[4])
        at = starts.copy()
        long = np.flatnonzero(lengths >= 32)
        if len(long):
            lanes = [np.full(len(long), s) for s in (seed + XX[0] + XX[1], seed + XX[1], seed, seed - XX[0])]
            stripes = lengths[long] // 32
            active = np.arange(len(long))
            for step in range(int(stripes.max())):
                active = active[stripes[active] > step]
                for k in range(4):
                    lanes[k][active] = _round(lanes[k][active], eights[at[long[active]] + 8 * k])
                at[long[active]] += 32
            merged = sum((_rotate(lane, r) for lane, r in zip(lanes[1:], (7, 12, 18))), _rotate(lanes[0], 1))
            for lane in lanes:
                merged = (merged ^ _round(np.zeros_like(lane), lane)) * XX[0] + XX[3]
            total[long] = merged
        total += lengths.astype(U64)
        ends = starts + lengths
        for _ in range(3):
            some = np.flatnonzero(ends - at >= 8)
            lane = _round(np.zeros(len(some), U64), eights[at[some]])
            total[some] = _rotate(total[some] ^ lane, 27) * XX[0] + XX[3]
            at[some] += 8
        some = np.flatnonzero(ends - at >= 4)
        lane = (fours[at[some]] & U64(0xFFFFFFFF)) * XX[0]
        total[some] = _rotate(total[some] ^ lane, 23) * XX[1] + XX[2]
        at[some] += 4
        for _ in range(3):
            some = np.flatnonzero(ends > at)
            total[some] = _rotate(total[some] ^ (padded[at[some]] * XX[4]), 11) * XX[0]
            at[some] += 1
        total = (total ^ (total >> U64(33))) * XX[1]
        total = (total ^ (total >> U64(29))) * XX[2]
        return total ^ (total >> U64(32))


def _majority(hashes: np.ndarray, owner: np.ndarray, texts: int, step: int = 1 << 16) -> np.ndarray:
    """The fingerprint of each text from its shingle hashes, which lie together."""
    ones = np.zeros((texts, BITS), np.int64)
    for k in range(0, len(hashes), step):
        some = owner[k:k + step]
        first = np.flatnonzero(np.diff(some, prepend=-1))
        bits = np.unpackbits(hashes[k:k + step].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones[some[first]] += np.add.reduceat(bits, first, axis=0, dtype=np.int64)
    total = np.bincount(owner, minlength=texts)
    return np.packbits(2 * ones > total[:, None], axis=1, bitorder="little").view(U64).reshape(-1)


def block_fingerprints(block: Block, width: int = SHINGLE_WORDS) -> np.ndarray:
    block = plain_block(block)
    starts, ends, owner = words(block)
    count = np.bincount(owner, minlength=len(block))
    last = np.cumsum(count)[owner]
    number = np.arange(len(owner))
    first_of_text = number == last - count[owner]
    whole = number + width <= last
    first = np.flatnonzero(whole | (first_of_text & (count[owner] < width)))
    final = np.minimum(first + width, last[first]) - 1
    hashes = xxh64(block.data, starts[first], ends[final] - starts[first])
    return _majority(hashes, owner[first], len(block))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 width: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, fingerprint)`` of every row, the fingerprint as a signed 64-bit number.

    A text of fewer words than a shingle is one shingle; a null text or one
    without words has fingerprint zero.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [block_fingerprints(block, width) for block in text_blocks(batch.column(1))]
            values = np.concatenate(found) if found else np.zeros(0, U64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, fingerprint long")


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints and, for each pair of bits, how many have both set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, rows = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            both += bits.T @ bits
            rows += len(values)
        yield pa.RecordBatch.from_pydict({
            "cell": np.arange(BITS * BITS + 1, dtype=np.int32), "n": np.append(both.reshape(-1), rows).astype(np.int64)})

    cells = prints.select("fingerprint").mapInArrow(run, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    found = dict(cells.collect())
    return found.get(BITS * BITS, 0), np.array([found.get(k, 0) for k in range(BITS * BITS)]).reshape(BITS, BITS)


def _parts(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Cut the bits into equal parts, each grown from a free bit by its closest partners."""
    free, made = set(range(BITS)), []
    for k in range(parts):
        size = BITS // parts + (k < BITS % parts)
        part = [min(free)]
        free.discard(part[0])
        while len(part) < size:
            best = max(free, key=lambda b: (correlation[part, b].sum(), -b))
            part.append(best)
            free.discard(best)
        made.append(part)
    return made


def _chances(differ: np.ndarray, most: int) -> np.ndarray:
    """Chance that two fingerprints differ in at most 0, 1, ... ``most`` of the given bits."""
    exactly = np.zeros(most + 1)
    exactly[0] = 1
    for p in differ:
        exactly[1:] = exactly[1:] * (1 - p) + exactly[:-1] * p
        exactly[0] *= 1 - p
    return np.cumsum(exactly)


def plan_probes(count: int, both: np.ndarray, distance: int = MAX_DISTANCE,
                probe_cost: float = 20.0) -> list[tuple[list[int], int]]:
    """Parts of the bits with the threshold each is probed at, cheapest by estimate.

    ``probe_cost`` is the cost of one probe row in candidate comparisons.
    """
    share = np.diag(both) / max(count, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    correlation = np.abs(both / max(count, 1) - np.outer(share, share)) / np.outer(spread, spread)
    best_cost, best = np.inf, []
    for number in range(2, distance + 2):
        parts = _parts(correlation, number)
        budget = distance + 1
        # least[b] after k parts: cheapest way to spend b of the budget, with the thresholds + 1 chosen.
        least: list[tuple[float, list[int]]] = [(0.0, [])] + [(np.inf, [])] * budget
        for part in parts:
            chance = _chances(2 * share[part] * (1 - share[part]), budget)
            cost = [0.0] + [count * count / 2 * chance[t] + probe_cost * count * (
                1 + sum(comb(len(part), k) for k in range(t + 1))) for t in range(budget)]
            least = [min(((least[b - x][0] + cost[x], [*least[b - x][1], x]) for x in range(b + 1)),
                         key=lambda o: o[0]) for b in range(budget + 1)]
        if least[budget][0] < best_cost:
            best_cost = least[budget][0]
            best = [(part, x - 1) for part, x in zip(parts, least[budget][1]) if x]
    return best


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _flipped(part: F.Column, value: F.Column, flips: list[int]) -> F.Column:
    return F.transform(F.lit(flips), lambda flip: F.struct(part.alias("part"), value.bitwiseXOR(flip).alias("key")))


def _keys(plan: list[tuple[list[int], int]], probing: bool) -> F.Column:
    """The keys of a row: a part's bits, for probes with up to the threshold's number of bits flipped."""
    entries = []
    for number, (part, threshold) in enumerate(plan):
        mask = F.lit(_signed(sum(1 << b for b in part)))
        flips = [_signed(sum(1 << b for b in some)) for size in range(threshold + 1 if probing else 1)
                 for some in combinations(part, size)]
        entries.append(_flipped(F.lit(number), F.col("fingerprint").bitwiseAND(mask), flips))
    return F.inline(F.flatten(F.array(*entries)))


def neighbour_links(prints: DataFrame) -> DataFrame:
    """Links between fingerprints that share a neighbour at one bit, so at most two bits apart.

    A 64-bit value has 64 neighbours, which bounds every group here.
    """
    flips = F.lit([0, *(_signed(1 << b) for b in range(BITS))])
    near = prints.select("fingerprint", F.explode(F.transform(flips, F.col("fingerprint").bitwiseXOR)).alias("near"))
    groups = near.groupBy("near").agg(F.collect_list("fingerprint").alias("members")).where("size(members) > 1")
    return groups.select(F.explode("members").alias("u"), F.array_min("members").alias("v")).where("u != v").distinct()


def link_clusters(clusters: DataFrame, plan: list[tuple[list[int], int]], distance: int) -> DataFrame:
    """Links between clusters with two fingerprints within the distance."""
    index = clusters.select("fingerprint", "cluster", _keys(plan, probing=False))
    probes = clusters.select(F.col("fingerprint").alias("other"), F.col("cluster").alias("other_cluster"),
                             _keys(plan, probing=True))
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= distance
    return (probes.join(index, ["part", "key"]).where((F.col("cluster") < F.col("other_cluster")) & near)
            .select(F.col("cluster").alias("u"), F.col("other_cluster").alias("v")).distinct())


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          width: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``(id, fingerprint, component)``: one row per input row with the smallest id of its group.

    Every link of at most ``distance`` differing bits counts.  Texts without
    words share fingerprint zero and are linked like any others.  Repeated
    rows stay; a null id stays null and never names a group unless all are null.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    rows = scratch.keep(fingerprints(docs, id_col, text_col, width), "fingerprints")
    prints = scratch.keep(rows.groupBy("fingerprint").agg(F.min("id").alias("least")), "distinct")
    near = connected_components(neighbour_links(prints), scratch)
    clusters = scratch.keep(prints.join(near, prints.fingerprint == near.node, "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("cluster")), "clusters")
    plan = plan_probes(*bit_statistics(prints), distance)
    linked = connected_components(link_clusters(clusters, plan, distance), scratch)
    groups = clusters.join(linked, clusters.cluster == linked.node, "left").select(
        "fingerprint", "least", F.coalesce("component", "cluster").alias("group"))
    names = groups.groupBy("group").agg(F.min("least").alias("component"))
    return rows.join(groups.join(names, "group").select("fingerprint", "component"), "fingerprint")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"),
                         F.col("component").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of near duplicates, the one with the smallest id, with all columns.

    Ids need not be unique: an id with several texts keeps every text that
    comes first in its group, and equal texts under one id count once.  Rows
    without an id come after all others.
    """
    key = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("name"),
                   F.xxhash64(text_col).alias("text"))
    keyed = docs.withColumn("_key", key)
    later = near_duplicate_groups(keyed, "_key", text_col).where("id != component").select(F.col("id").alias("_later"))
    kept = keyed.join(later.distinct(), F.col("_key") == F.col("_later"), "left_anti")
    return kept.dropDuplicates(["_key"]).drop("_key")
