"""Score texts with a hashed maximum-entropy language model learnt from the corpus.

The softmax over the vocabulary is factored through classes: first the class
of the next token given the tokens before it, then the token within its class.

* The most frequent words have a class each, the end of a text has one, and
  other words share classes by their last two letters, which carry language
  and word form.
* The class factor is a maximum-entropy model.  Its features are the class
  before (a bigram), the class before that (a skip), both together (a trigram)
  and a constant, hashed to rows of a weight matrix.  Tasks compute gradients
  over their share of the context counts of the whole corpus, and each round
  adds them up and takes one step.
* Within a class a token starts from its smoothed relative frequency, which is
  counted and not iterated.
* The words themselves are features too: the word before, alone and with the one
  before that, each together with the token.  Their number grows with the corpus.
  Every token is sent to the bucket of its history, which learns the weights
  there and returns what they add to each text.  Chances add up to one after
  every history.  A bucket that outgrows its size is dealt out to several tasks.

Counts cover all training texts.  A bounded table of the most frequent tokens
goes to every task; the other tokens of a text meet their counts in a join, so
the vocabulary may grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sheetcraft.llm.blocks import LOWER, Block, mixed, prefix_sums, span_hashes, text_blocks, words
from sheetcraft.llm.fitting import learns_from
from sheetcraft.llm.scratch import Scratch
from sheetcraft.llm.word_weights import NUMBER_BITS, START, BaseModel, Events, bucket_of, evidence
from sheetcraft.plans.tables import read_table

CLASSES = 64
FREQUENT = 31  # classes 1 to 31; 0 is the end of a text, the rest are shared
BUCKETS = 1 << 12
FEATURES = 4
ROUNDS = 15
#: Counts that a weight of 1 must be worth, and the least expected count a step is measured by.
DECAY = 4.0
PRIOR = 1.0
#: Tokens in the table that every task holds, at most.
TABLE_TOKENS = 1 << 17
#: Other tokens of a class share this many numbers.
SHARED_NUMBERS = 1 << 14
#: Tokens counted at once in a task.
CHUNK_TOKENS = 1 << 22
#: Tokens whose word histories are learnt together, about; and tokens sent at once.
BUCKET_TOKENS = 1 << 19
SENT_TOKENS = 1 << 20
#: A word with more than this share of a bucket is spread by the word before it.
HEAVY_SHARE = 1 / 8
END = np.uint64(0x5E_4D)
U64 = np.uint64


@dataclass
class Tokens:
    """All tokens of a block's texts in order, each text closed by its end."""

    code: np.ndarray
    spelling: np.ndarray
    owner: np.ndarray


def tokens_of(block: Block) -> Tokens:
    data = LOWER[block.data]
    starts, ends, owner = words(block)
    code = span_hashes(prefix_sums(data), starts, ends)
    last = data[ends - 1].astype(U64) << U64(8) | data[np.maximum(ends - 2, starts)].astype(U64)
    spelling = (mixed(last) % U64(CLASSES - 1 - FREQUENT)).astype(np.int64) + 1 + FREQUENT
    closes = np.searchsorted(owner, np.arange(len(block)), "right")
    return Tokens(np.insert(code, closes, END), np.insert(spelling, closes, 0),
                  np.insert(owner, closes, np.arange(len(block))))


def vocabulary(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(token, spelling, n)``: how often each token occurs; tokens are 64-bit hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            code, spelling = (np.concatenate(x) for x in zip(*held))
            found, first, count = np.unique(code, return_index=True, return_counts=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array(spelling[first].astype(np.int32)), pa.array(count)],
                ["token", "spelling", "n"])

        for batch in batches:
            for block in text_blocks(batch.column(0)):
                tokens = tokens_of(block)
                held.append((tokens.code, tokens.spelling))
                size += len(tokens.code)
                if size >= CHUNK_TOKENS:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    counts = docs.select(text_col).mapInArrow(run, "token long, spelling int, n long")
    return counts.groupBy("token").agg(F.min("spelling").alias("spelling"), F.sum("n").alias("n"))


@dataclass
class FrequentTokens:
    """The tokens that every task knows, sorted by code, with class and count; and the size of each class."""

    code: np.ndarray
    count: np.ndarray
    own_class: np.ndarray
    spelling: np.ndarray
    least: int
    class_size: np.ndarray
    total: int
    distinct: int

    def look_up(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Count of each token (0 if not in the table) and its class."""
        if not len(self.code):
            return np.zeros(len(tokens.code), np.int64), tokens.spelling
        at = np.minimum(np.searchsorted(self.code, tokens.code), len(self.code) - 1)
        known = self.code[at] == tokens.code
        own = self.own_class[at]
        return np.where(known, self.count[at], 0), np.where(known & (own > 0), own, tokens.spelling)

    def ranks(self) -> np.ndarray:
        """Place of each token by falling count."""
        rank = np.empty(len(self.code), np.int64)
        rank[np.lexsort((self.code, -self.count))] = np.arange(len(self.code))
        return rank

    def numbers(self, tokens: Tokens, ranks: np.ndarray) -> np.ndarray:
        """A number for each token: its rank if it is in the table, else one that it shares with others of its class."""
        shared = TABLE_TOKENS + tokens.spelling * SHARED_NUMBERS + (tokens.code % U64(SHARED_NUMBERS)).astype(np.int64)
        if not len(self.code):
            return shared
        at = np.minimum(np.searchsorted(self.code, tokens.code), len(self.code) - 1)
        return np.where(self.code[at] == tokens.code, ranks[at], shared)


def frequent_tokens(counts: DataFrame) -> FrequentTokens:
    """Read the table off the vocabulary: the lowest count that at most ``TABLE_TOKENS`` tokens reach decides."""
    step = F.floor(8 * F.log2("n"))
    ladder = sorted(counts.groupBy(step.alias("step")).agg(F.count("*"), F.min("n")).collect(), reverse=True)
    held, least = 0, 1 << 62
    for _, tokens, lowest in ladder:
        held += tokens
        if held > TABLE_TOKENS:
            break
        least = lowest
    by_class = counts.groupBy("spelling").agg(F.sum("n"), F.count("*")).collect()
    totals = np.zeros((CLASSES, 2), np.int64)
    for spelling, total, distinct in by_class:
        totals[spelling] = total, distinct
    table = counts.where(F.col("n") >= least).toPandas()
    table["code"] = table["token"].to_numpy(np.int64).view(U64)
    table = table.sort_values(["n", "code"], ascending=[False, True], ignore_index=True)
    table["own"] = 0
    top = table.index[table["code"] != END][:FREQUENT]
    table.loc[top, "own"] = np.arange(1, len(top) + 1)
    size = totals.sum(axis=1) + 1
    for row in table.loc[top].itertuples():
        size[row.spelling] -= row.n + 1
        size[row.own] = row.n + 1
    size[0] = max(totals[0, 0] + 1, 1)
    table = table.sort_values("code")
    return FrequentTokens(table["code"].to_numpy(U64), table["n"].to_numpy(np.int64), table["own"].to_numpy(np.int64),
                          table["spelling"].to_numpy(np.int64), least, size, int(totals[:, 0].sum()),
                          int(totals[:, 1].sum()))


def context_keys(classes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """One number for each token's class and the two before it; before a text stand ends."""
    one, two = np.zeros_like(classes), np.zeros_like(classes)
    one[1:] = np.where(owner[1:] == owner[:-1], classes[:-1], 0)
    two[2:] = np.where(owner[2:] == owner[:-2], classes[:-2], 0)
    return (two * CLASSES + one) * CLASSES + classes


def context_counts(docs: DataFrame, frequent: FrequentTokens, text_col: str = "text") -> DataFrame:
    """``(context, next, n)`` over all texts; there are at most ``CLASSES`` ** 3 rows."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES ** 3, np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                tokens = tokens_of(block)
                _, classes = shared.value.look_up(tokens)
                total += np.bincount(context_keys(classes, tokens.owner), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array((seen // CLASSES).astype(np.int32)), pa.array((seen % CLASSES).astype(np.int32)),
             pa.array(total[seen])], ["context", "next", "n"])

    counts = docs.select(text_col).mapInArrow(run, "context int, next int, n long")
    return counts.groupBy("context", "next").agg(F.sum("n").alias("n"))


def feature_rows(context: np.ndarray) -> np.ndarray:
    """Weight rows of a context's features: constant, class before, skip, and both."""
    one, two = context % CLASSES, context // CLASSES
    kinds = np.stack([np.zeros_like(context), 1 + one, 1 + CLASSES + two, 1 + 2 * CLASSES + context], axis=1)
    return (mixed(kinds.astype(U64)) % U64(BUCKETS)).astype(np.int64)


def class_chances(weights: np.ndarray, context: np.ndarray) -> np.ndarray:
    scores = weights[feature_rows(context)].sum(axis=1)
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def feature_counts(contexts: DataFrame, weights: np.ndarray | None = None) -> np.ndarray:
    """How often each class follows each feature: as seen, or as the weights expect it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BUCKETS, CLASSES))
        for batch in batches:
            context, label, n = (column.to_numpy() for column in batch.columns)
            found, place = np.unique(context.astype(np.int64), return_inverse=True)
            counts = np.zeros((len(found), CLASSES))
            np.add.at(counts, (place, label), n)
            if weights is not None:
                counts = counts.sum(axis=1, keepdims=True) * class_chances(weights, found)
            for row in feature_rows(found).T:
                np.add.at(total, row, counts)
        yield pa.RecordBatch.from_pydict({"total": [total.astype(np.float32).tobytes()]})

    total = np.zeros((BUCKETS, CLASSES))
    for part in contexts.select("context", "next", "n").mapInArrow(run, "total binary").toLocalIterator():
        total += np.frombuffer(part[0], np.float32).reshape(total.shape)
    return total


def train_classes(contexts: DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """Weights of the class factor by gradient steps, each summed over all tasks.

    The gradient of a weight is its seen less its expected count, less a decay
    that keeps rare contexts close to the common ones.  The step is the
    logarithm of the relative change it asks for, shared between the features
    of a context, so that it does not overshoot.
    """
    weights = np.zeros((BUCKETS, CLASSES), np.float32)
    seen = feature_counts(contexts)
    for _ in range(rounds):
        expected = feature_counts(contexts, weights)
        slope = (seen - expected - DECAY * weights) / (expected + PRIOR)
        weights = weights + (np.log1p(np.maximum(slope, -0.9)) / FEATURES).astype(np.float32)
    return weights


def class_factor(frequent: FrequentTokens, weights: np.ndarray) -> np.ndarray:
    """Logarithm of each class's chance in each context over the size of the class."""
    every = np.arange(CLASSES * CLASSES)
    return (np.log10(class_chances(weights, every)) - np.log10(frequent.class_size)[None, :]).reshape(-1)


def _summed(docs: DataFrame, frequent: FrequentTokens, factor: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """``(id, text, token, times, value)``: tokens that still need their count, and sums over all others.

    ``text`` is a hash of the text.  Rows with negative ``times`` hold a sum:
    -1 tokens, -2 known tokens, -3 logarithms of counts, -4 of class factors.
    Their ``token`` is the text's hash, which spreads them evenly.
    """
    shared = docs.sparkSession.sparkContext.broadcast((frequent, factor))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, factor = shared.value
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                tokens, texts = tokens_of(block), len(block)
                name = text_names(block).view(U64)
                count, classes = frequent.look_up(tokens)
                known = count > 0
                sums = [np.bincount(tokens.owner, w, minlength=texts) for w in (
                    None, known, np.log10(count + 1.0), factor[context_keys(classes, tokens.owner)])]
                owner, code = tokens.owner[~known], tokens.code[~known]
                _, first, times = np.unique(mixed(code + owner.astype(U64)), return_index=True, return_counts=True)
                row = np.concatenate([owner[first], *[np.arange(texts)] * 4])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(row + block.start)), pa.array(name[row].view(np.int64)),
                    pa.array(np.concatenate([code[first], *[name] * 4]).view(np.int64)),
                    pa.array(np.concatenate([times, np.repeat([-1, -2, -3, -4], texts)]).astype(np.int32)),
                    pa.array(np.concatenate([np.zeros(len(first)), *sums]))],
                    ["id", "text", "token", "times", "value"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, text long, token long, times int, value double")


def base_model(counts: DataFrame, frequent: FrequentTokens, weights: np.ndarray) -> tuple[BaseModel, np.ndarray]:
    """The chances that word histories change, and whether a number is too common for one bucket."""
    spelling, code = F.col("spelling").cast("long"), F.col("token").bitwiseAND(SHARED_NUMBERS - 1)
    shared = (counts.where(F.col("n") < frequent.least)
              .groupBy((F.lit(TABLE_TOKENS) + spelling * SHARED_NUMBERS + code).alias("number"))
              .agg(F.sum(F.col("n") + 1).alias("n")).toPandas())
    size, own_class = np.zeros(START + 1), np.zeros(START + 1, np.int16)
    own_class[TABLE_TOKENS:TABLE_TOKENS + CLASSES * SHARED_NUMBERS] = np.repeat(np.arange(CLASSES), SHARED_NUMBERS)
    size[shared["number"].to_numpy(np.int64)] = shared["n"]
    ranks = frequent.ranks()
    size[ranks] = frequent.count + 1
    own_class[ranks] = np.where(frequent.own_class, frequent.own_class, frequent.spelling)
    size[START] = size[own_class == 0].sum()
    chances = class_chances(weights, np.arange(CLASSES * CLASSES)).astype(np.float32)
    share = (size / frequent.class_size[own_class]).astype(np.float32)
    return BaseModel(chances, own_class, share), size > BUCKET_TOKENS * HEAVY_SHARE


def histories(tokens: Tokens, frequent: FrequentTokens, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of each token, of the token before it and of the one before that; ``START`` where the text begins."""
    number = frequent.numbers(tokens, ranks)
    before, skip = np.full(len(number), START), np.full(len(number), START)
    before[1:] = np.where(tokens.owner[1:] == tokens.owner[:-1], number[:-1], START)
    skip[2:] = np.where(tokens.owner[2:] == tokens.owner[:-2], number[:-2], START)
    return number, before, skip


def large_buckets(texts: DataFrame, known: Broadcast, buckets: int) -> DataFrame:
    """``(bucket, size)`` of the buckets with more than twice the usual tokens: a history there returns very often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, heavy = known.value
        ranks = frequent.ranks()
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                _, before, skip = histories(tokens_of(block), frequent, ranks)
                bucket, n = np.unique(bucket_of(before, skip, heavy, buckets), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(bucket.astype(np.int32)), pa.array(n)], ["bucket", "n"])

    sizes = texts.mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("size"))
    return sizes.where(F.col("size") > 2 * BUCKET_TOKENS)


def _packed(events: Events, text: np.ndarray, heavy: np.ndarray, buckets: int) -> Iterator[tuple[int, int, bytes]]:
    """``(bucket, tokens, payload)``: the events of each bucket as compressed byte planes."""
    bucket = bucket_of(events.before, events.skip, heavy, buckets)
    order = np.argsort(bucket, kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    text = text[order]
    ahead = np.diff(text, prepend=0)
    ahead[starts] = text[starts]
    numbers = (events.token | events.learn.astype(np.int64) << NUMBER_BITS, events.before, events.skip, ahead)
    planes = np.concatenate([(x if x is ahead else x[order]).astype("<u4").view(np.uint8).reshape(-1, 4).T[:size]
                             for x, size in zip(numbers, (3, 3, 3, 4))])
    codec = pa.Codec("zstd", compression_level=1)
    for b, start, stop in zip(found.tolist(), starts.tolist(), [*starts[1:].tolist(), len(order)]):
        yield b, stop - start, codec.compress(planes[:, start:stop].tobytes(), asbytes=True)


def _unpacked(n: int, payload: bytes) -> tuple[Events, np.ndarray]:
    planes = np.frombuffer(pa.Codec("zstd").decompress(payload, 13 * n, asbytes=True), np.uint8).reshape(13, n)

    def number(first: int, stop: int) -> np.ndarray:
        return sum(planes[k].astype(np.uint32) << np.uint32(8 * (k - first)) for k in range(first, stop))

    token = number(0, 3)
    return (Events(token & np.uint32(START), number(3, 6), number(6, 9), token >> np.uint32(NUMBER_BITS) > 0),
            np.cumsum(number(9, 13), dtype=np.int64))


def _word_evidence(docs: DataFrame, learn: Column, counts: DataFrame, frequent: FrequentTokens, weights: np.ndarray,
                   scratch: Scratch, id_col: str, text_col: str) -> DataFrame:
    """``(id, text, token, times, value)`` as in :func:`_summed`; with ``times`` -5, what histories add."""
    buckets = max(1, -(-frequent.total // BUCKET_TOKENS))
    base, heavy = base_model(counts, frequent, weights)
    context = docs.sparkSession.sparkContext
    known, model = context.broadcast((frequent, heavy)), context.broadcast(base)
    kind = docs.schema[id_col].dataType.simpleString()

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, heavy = known.value
        ranks = frequent.ranks()
        held, ids, names, size, texts = [], [], [], 0, 0
        chunk = TaskContext.get().partitionId() << 32

        def sent() -> Iterator[pa.RecordBatch]:
            columns = [np.concatenate(x) for x in zip(*held)]
            owners = pa.concat_arrays(ids).to_pylist()
            for k, (bucket, n, payload) in enumerate(_packed(Events(*columns[:4]), columns[4], heavy, buckets)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([bucket], pa.int32()), pa.array([chunk]), pa.array([n], pa.int32()), pa.array([payload]),
                     pa.array([owners if k == 0 else None], pa.list_(ids[0].type)),
                     pa.array([np.concatenate(names).tobytes() if k == 0 else None], pa.binary())],
                    ["bucket", "chunk", "n", "payload", "ids", "names"])

        for batch in batches:
            learns = batch.column(2).fill_null(False).to_numpy(zero_copy_only=False)
            for block in text_blocks(batch.column(1)):
                tokens = tokens_of(block)
                number, before, skip = histories(tokens, frequent, ranks)
                held.append((number, before, skip, learns[block.start:block.stop][tokens.owner], tokens.owner + texts))
                ids.append(batch.column(0)[block.start:block.stop])
                names.append(text_names(block))
                size, texts = size + len(number), texts + len(block)
                if size >= SENT_TOKENS:
                    yield from sent()
                    held, ids, names, size, texts = [], [], [], 0, 0
                    chunk += 1
        if held:
            yield from sent()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, last = [], None

        def weighed() -> Iterator[pa.RecordBatch]:
            parts = [_unpacked(row["n"], row["payload"]) for row in rows]
            joined = Events(*(np.concatenate([getattr(events, name) for events, _ in parts])
                              for name in ("token", "before", "skip", "learn")))
            values, done = evidence(joined, model.value), 0
            for row, (_, text) in zip(rows, parts):
                found, place = np.unique(text, return_inverse=True)
                sums = np.bincount(place, values[done:done + len(text)])
                done += len(text)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["chunk"]]), pa.array([found.astype("<u4").tobytes()]),
                     pa.array([sums.astype("<f4").tobytes()]), pa.array([row["ids"]], ids_type),
                     pa.array([row["names"]], pa.binary())], ["chunk", "place", "sums", "ids", "names"])

        for batch in batches:
            ids_type = batch.schema.field("ids").type
            for row in batch.to_pylist():
                own = row["bucket"], row["part"]
                if rows and own != last:
                    yield from weighed()
                    rows = []
                last = own
                rows.append(row)
        if rows:
            yield from weighed()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, last = [], None

        def gathered() -> pa.RecordBatch:
            ids, names = next((row["ids"], row["names"]) for row in parts if row["names"] is not None)
            ids, names = pa.array(ids, ids_type), pa.array(np.frombuffer(names, np.int64))
            value = np.zeros(len(names))
            for row in parts:
                value[np.frombuffer(row["place"], "<u4")] += np.frombuffer(row["sums"], "<f4")
            return pa.RecordBatch.from_arrays(
                [ids, names, names, pa.array(np.full(len(names), -5, np.int32)), pa.array(value / np.log(10))],
                ["id", "text", "token", "times", "value"])

        for batch in batches:
            ids_type = batch.schema.field("ids").type.value_type
            for row in batch.to_pylist():
                if parts and row["chunk"] != last:
                    yield gathered()
                    parts = []
                last = row["chunk"]
                parts.append(row)
        if parts:
            yield gathered()

    sent = docs.select(id_col, text_col, learn.alias("learn")).mapInArrow(
        send, f"bucket int, chunk long, n int, payload binary, ids array<{kind}>, names binary")
    # Large buckets are learnt in parts.  Their table is stored, so Spark knows its size before it plans the join.
    large = scratch.keep(large_buckets(docs.select(text_col), known, buckets), "large-buckets")
    part = F.pmod(F.xxhash64("chunk"), F.ceil(F.col("size") / BUCKET_TOKENS))
    dealt = sent.join(large, "bucket", "left").withColumn("part", F.coalesce(part, F.lit(0))).drop("size")
    weighed = dealt.repartition(buckets, "bucket", "part").sortWithinPartitions("bucket", "part", "chunk").mapInArrow(
        weigh, f"chunk long, place binary, sums binary, ids array<{kind}>, names binary")
    return weighed.repartition("chunk").sortWithinPartitions("chunk").mapInArrow(
        gather, f"id {kind}, text long, token long, times int, value double")


def text_names(block: Block) -> np.ndarray:
    """A hash of each text."""
    if not len(block.data):
        return np.zeros(len(block), np.int64)
    return span_hashes(prefix_sums(block.data), block.offsets[:-1], block.offsets[1:]).view(np.int64)


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_tokens, n_known, train_tokens, base_score, score)`` of every row.

    The model learns from the rows where ``learn`` holds.  ``base_score`` is
    the text's log10 probability by smoothed token frequencies alone.  A null
    text is empty and consists of its end.  Repeated rows get equal scores.
    """
    scratch = Scratch(docs.sparkSession, "language-model")
    counts = scratch.keep(vocabulary(docs.where(learn), text_col), "vocabulary")
    frequent = frequent_tokens(counts)
    weights = train_classes(scratch.keep(context_counts(docs.where(learn), frequent, text_col), "contexts"))

    rare = counts.where(F.col("n") < frequent.least).select("token", "n")
    factor = class_factor(frequent, weights)
    added = _word_evidence(docs, learn, counts, frequent, weights, scratch, id_col, text_col)
    found = _summed(docs, frequent, factor, id_col, text_col).join(rare, "token", "left").unionByName(
        added.withColumn("n", F.lit(None).cast("long")))

    def total(kind: int) -> Column:
        return F.sum(F.when(F.col("times") == kind, F.col("value")).otherwise(0.0))

    token = (F.col("times") > 0) & F.col("n").isNotNull()
    rare_logs = F.sum(F.when(token, F.col("times") * F.log10(F.col("n") + 1)).otherwise(0.0))
    sums = found.groupBy("id", "text").agg(
        F.sum((F.col("times") == -1).cast("int")).alias("copies"), total(-1).alias("tokens"),
        (total(-2) + F.sum(F.when(token, F.col("times")).otherwise(0))).alias("known"),
        (total(-3) + rare_logs).alias("logs"), (total(-4) + total(-5)).alias("histories"))
    # Rows with the same id and text were summed together; they are told apart again by their number.
    each = sums.select("id", *(F.expr(f"{c} / copies").alias(c) for c in ("tokens", "known", "logs", "histories")),
                       F.explode(F.sequence(F.lit(1), "copies")))
    norm = float(np.log10(frequent.total + frequent.distinct + 1))
    return each.select(
        "id", F.round("tokens").cast("long").alias("n_tokens"), F.round("known").cast("long").alias("n_known"),
        F.lit(frequent.total).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("tokens") * norm).alias("base_score"),
        (F.col("logs") + F.col("histories")).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document, learnt from six sevenths of them."""
    learn = learns_from("doc_id", 7, 2)
    found = score_texts(read_table(spark, data_dir, "documents"), learn).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", (~learn).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                        "score")
