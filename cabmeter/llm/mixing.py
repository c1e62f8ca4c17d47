"""Language-model scores by online logistic mixing of hashed-context bit predictors.

Texts are spelled byte by byte; every byte is a walk down a code tree.  Each turn is
predicted from several contexts: the word's last bytes, the word so far, that with the
word before it, and what followed where the document itself was last alike.
All predictions are mixed by weights that go on learning while a text is read.
"""

from __future__ import annotations

import heapq
import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.rows import column, stored, with_fields

END = 32  # the byte after each word; alone it ends the text
ORDERS = (2, 3, 5)  # bytes of context, back to the blank before the word; the others are words
INPUTS = len(ORDERS) + 2  # predictors with a table
GUESSES = 1  # predictors that recall the document itself
SLOT_BITS = 20  # at least; more for large vocabularies
MOST_SLOT_BITS = 21  # bounds the memory of a worker
BLOCK_BITS = 16  # slots of one input travel in blocks of this size
LINE_BITS = 6  # slots that lie side by side and hold the common turns of one context
SCALE = 12.0  # tables hold log odds in steps of 1/SCALE
BUCKETS = 48
LIMIT = 10.0
BYTES_PER_STEP = 1 << 15
FIRST_STRETCH, LONGEST_STRETCH = 512, 8192  # bytes of a text read between two changes of its weights
HOLD = 100.0  # how firmly a text starts from the common weights
MEMO_WORDS = 400_000
MIX = np.uint32(0x9E3779B1)
BACK = np.uint32(pow(0x9E3779B1, -1, 1 << 32))
UNSEEN = float(np.log10(0.5))
SCORES = pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()), ("score", pa.float64()),
                    ("bytes", pa.int64()), ("rare", pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int64())])))])


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased, and an empty one for the text's end."""
    return [*(text or "").encode().lower().split(), b""]


def slot_bits(kinds: int) -> int:
    """Bits of a slot number: a slot or more for every distinct word, as far as a worker's memory allows."""
    return min(max(SLOT_BITS, (kinds - 1).bit_length()), MOST_SLOT_BITS)


class BitCode:
    """A prefix code for bytes; each inner node of its tree is one kind of binary decision."""

    def __init__(self, counts: np.ndarray):
        heap = [(int(c) * 256 + 1, i, i) for i, c in enumerate(counts)]
        heapq.heapify(heap)
        children: dict[int, tuple] = {}
        number = 256
        while len(heap) > 1:
            a, b = heapq.heappop(heap), heapq.heappop(heap)
            children[number] = a[2], b[2]
            heapq.heappush(heap, (a[0] + b[0], number, number))
            number += 1
        paths: dict[int, list[tuple[int, int]]] = {}
        waiting = [(heap[0][2], [])]
        while waiting:
            node, path = waiting.pop()
            if node < 256:
                paths[node] = path
            else:
                waiting += [(child, [*path, (node - 256, bit)]) for bit, child in enumerate(children[node])]
        self.lengths = np.array([len(paths[i]) for i in range(256)])
        self.starts = np.append(0, np.cumsum(self.lengths))[:-1]
        self.nodes = np.array([node for i in range(256) for node, _ in paths[i]], np.int64)
        self.bits = np.array([bit for i in range(256) for _, bit in paths[i]], bool)
        self.turns = np.array([turn for i in range(256) for turn in range(len(paths[i]))], np.int16)
        rank = 254 - self.nodes  # the commonest turns come first
        self.nodes = rank & (1 << LINE_BITS) - 1 | (rank >> LINE_BITS) * 0x2F0B4C47 << LINE_BITS
        turns = ["".join(str(bit) for _, bit in paths[i]) for i in range(256)]
        self.shared = np.full((257, 256), -1, np.int16)  # turns that two bytes have in common; the last row is no byte
        for i, one in enumerate(turns):
            for j, other in enumerate(turns):
                self.shared[i, j] = next((n for n, (a, b) in enumerate(zip(one, other)) if a != b), len(one))


def last_alike(context: np.ndarray, text: np.ndarray, byte: np.ndarray) -> np.ndarray:
    """The byte that stood where the same text last had the same context; 256 where it had not."""
    bits = np.uint64(len(byte).bit_length())
    key = (text.astype(np.uint64) << np.uint64(32) | context) << bits | np.arange(len(byte), dtype=np.uint64)
    key.sort()
    place = (key & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    key >>= bits
    again = np.flatnonzero(key[1:] == key[:-1])
    found = np.full(len(byte), 256, np.int16)
    found[place[again + 1]] = byte[place[again]]
    return found


class Reader:
    """Contexts of every byte of some texts, each ended by one more blank; with ``tables``, of those inputs alone."""

    def __init__(self, texts: list[bytes], code: BitCode, slot_size: int, tables: slice | None = None):
        self.code, self.last_slot = code, (1 << slot_size) - 1
        self.byte = byte = np.frombuffer(b"  " + b"   ".join(texts) + b" ", np.uint8)  # two blanks before each
        self.sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        self.starts = np.cumsum(self.sizes + 2) - self.sizes
        wide = byte.astype(np.uint32) + np.uint32(1)
        blank = np.append(True, byte[:-1] == END)
        place = np.arange(len(byte))
        begins = np.maximum.accumulate(np.where(blank, place, 0))
        ended = np.maximum(begins - 1, 0)  # the blank before the word
        running = np.append(np.uint32(0), np.cumsum(
            wide * np.multiply.accumulate(np.full(len(byte), MIX), dtype=np.uint32), dtype=np.uint32)[:-1])
        back = np.multiply.accumulate(np.full(len(byte), BACK), dtype=np.uint32)
        word = (running - running[begins]) * back
        contexts = [(running - running[np.maximum(ended, place - order)]) * back + np.uint32(order) for order in ORDERS]
        contexts += [word, (word ^ word[ended] * np.uint32(0x85EBCA6B)) * MIX + np.uint32(1)]
        top = np.uint32(32 - slot_size)
        self.lines = [((context ^ context >> np.uint32(15)) * MIX >> top)
                      for context in (contexts[tables] if tables else contexts)]
        self.guesses = []
        if tables is None:
            text = np.repeat(np.arange(len(texts)), self.sizes + 2)
            self.guesses.append(last_alike(word, text, byte))

    def stretches(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The next bytes of all texts not yet read to their end: places, those texts, and how many bytes of each."""
        done, length = 0, FIRST_STRETCH
        while len(left := np.flatnonzero(self.sizes > done)):
            sizes = np.minimum(self.sizes[left] - done, length)
            inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            yield np.repeat(self.starts[left] + done, sizes) + inside, left, sizes
            done += length
            length = min(2 * length, LONGEST_STRETCH)

    def decisions(self, places: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray], np.ndarray]:
        """The turns that spell the bytes at ``places``: outcomes, table slots, guesses (1, -1 or none), turns a byte."""
        code, symbols = self.code, self.byte[places]
        lengths = code.lengths[symbols]
        at = np.repeat(np.arange(len(places)), lengths)
        step = np.arange(len(at)) + (code.starts[symbols] - np.cumsum(lengths) + lengths).take(at)
        nodes, bits = code.nodes.take(step) & self.last_slot, code.bits.take(step)
        slots = [line[places].take(at) ^ nodes for line in self.lines]
        guesses, turn, sign = [], code.turns.take(step), bits.view(np.int8) * np.int8(2) - np.int8(1)
        for guess in self.guesses:  # right as long as both bytes share their turns, wrong once, then of no use
            shared = code.shared[guess[places], symbols].take(at)
            guesses.append(((turn < shared).view(np.int8) - (turn == shared).view(np.int8)) * sign)
        return bits, slots, guesses, lengths


class Mixer:
    """Weights of the inputs, and a map that refines the result by the number of contexts seen before."""

    def __init__(self):
        n = INPUTS + GUESSES
        self.weights = np.full(n, 1 / INPUTS, np.float32)
        self.bend = np.eye(n) * 20
        self.refined = np.zeros((n + 1, BUCKETS, 2))

    def inputs(self, tables: np.ndarray, slots: list[np.ndarray], guesses: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """What each predictor says of each decision, as log odds of a set bit, and how many say anything."""
        made = np.empty((INPUTS + GUESSES, len(slots[0])), np.float32)
        gate = np.zeros(len(slots[0]), np.int8)
        for k, said in enumerate([*[table.take(slot, mode="wrap") for table, slot in zip(tables, slots)], *guesses]):
            np.multiply(said, np.float32(1 / SCALE if k < INPUTS else 1), out=made[k])
            gate += (said != 0).view(np.int8)
        return made, gate.astype(np.int64)

    def bucket(self, odds: np.ndarray, gate: np.ndarray) -> np.ndarray:
        return gate * BUCKETS + ((odds + np.float32(LIMIT)) * np.float32((BUCKETS - 1) / (2 * LIMIT)) + np.float32(0.5)).astype(np.int32)

    def learn(self, odds: np.ndarray, inputs: np.ndarray, gate: np.ndarray, bits: np.ndarray) -> None:
        """One Newton step against the coding cost of some decisions, after they have been predicted."""
        p = 1 / (1 + np.exp(-odds))
        self.bend += (inputs * (p * (1 - p))) @ inputs.T
        self.weights += np.linalg.solve(self.bend, inputs @ (bits - p)).astype(np.float32)
        self.refined += np.bincount(self.bucket(odds, gate) * 2 + bits, minlength=self.refined.size).reshape(self.refined.shape)

    def refinement(self) -> np.ndarray:
        """Log odds found where the mixed odds fell into each bucket, drawn towards the bucket's own."""
        own = np.linspace(-LIMIT, LIMIT, BUCKETS)
        p = 1 / (1 + np.exp(-own))
        clear, set_ = self.refined[..., 0] + 20 * (1 - p), self.refined[..., 1] + 20 * p
        return np.log(set_ / clear).astype(np.float32).ravel()


def stretch(counts: np.ndarray) -> np.ndarray:
    """Log odds that each slot's counts of clear and set bits suggest, times SCALE; 0 where nothing was seen."""
    odds = np.log((counts[..., 1] + 0.35) / (counts[..., 0] + 0.35))
    return np.clip(np.rint(SCALE * odds), -127, 127).astype(np.int8)


def groups(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Texts in order, as many at once as are short enough together, or a longer one alone."""
    some, size = [], 0
    for text in texts:
        if some and size + len(text) + 3 > BYTES_PER_STEP:
            yield some
            some, size = [], 0
        some.append(text)
        size += len(text) + 3
    if some:
        yield some


class Speller:
    """Log probability of texts, bit by bit; each starts from the common weights and adapts them as it is read."""

    def __init__(self, code: BitCode, tables: np.ndarray, mixer: Mixer):
        self.code, self.tables, self.mixer = code, tables, mixer
        self.refinement = mixer.refinement()
        self.slot_size = tables.shape[1].bit_length() - 1

    def __call__(self, texts: list[bytes]) -> np.ndarray:
        return -np.concatenate([np.empty(0), *map(self.costs, groups(texts))])

    def costs(self, texts: list[bytes]) -> np.ndarray:
        """What it costs to spell each text, in nats; all are read at once."""
        reader, mixer = Reader(texts, self.code, self.slot_size), self.mixer
        weights = np.tile(mixer.weights, (len(texts), 1))
        bend = np.full(len(texts), HOLD)
        costs = np.zeros(len(texts))
        for places, left, sizes in reader.stretches():
            bits, slots, guesses, lengths = reader.decisions(places)
            begins = (np.cumsum(lengths) - lengths)[np.cumsum(sizes) - sizes]
            parts = [(i, slice(a, b)) for i, a, b in zip(left.tolist(), begins.tolist(), [*begins[1:].tolist(), len(bits)])]
            inputs, gate = mixer.inputs(self.tables, slots, guesses)
            mixed = np.clip(np.concatenate([np.einsum("k,kn->n", weights[i], inputs[:, part]) for i, part in parts]), -LIMIT, LIMIT)
            odds = (mixed + self.refinement.take(mixer.bucket(mixed, gate))) * (np.float32(0.5) - bits)  # of a wrong turn
            costs[left] += np.add.reduceat(np.log1p(np.exp(odds)), begins, dtype=np.float64)
            p = 1 / (1 + np.exp(-mixed))
            error = bits - p
            bend[left] += np.add.reduceat(p * (1 - p) * np.einsum("kn,kn->n", inputs, inputs), begins)
            for i, part in parts:
                weights[i] += np.einsum("kn,n->k", inputs[:, part], error[part]) / bend[i]
        return costs


def count_words(docs: DataFrame, text: str, training: Column, tuning: Column) -> DataFrame:
    """How often each word occurs: (word, fitted, tuned, other).

    ``tuned`` counts the training documents where ``tuning`` holds, ``fitted`` those
    where it does not, and ``other`` the documents that are not learned from.
    """
    parts = "fitted", "tuned", "other"
    schema = pa.schema([("word", pa.binary()), *[(part, pa.int64()) for part in parts]])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = Counter(), Counter(), Counter()

        def drain() -> pa.RecordBatch:
            words = list(set().union(*counters))
            made = pa.record_batch([pa.array(words, pa.binary()), *[pa.array([c[w] for w in words], pa.int64())
                                                                   for c in counters]], schema=schema)
            for counter in counters:
                counter.clear()
            return made

        for batch in batches:
            for text, part in zip(batch["text"], batch["part"].to_pylist()):
                counters[part].update(words_of(text.as_py()))
            if sum(map(len, counters)) > MEMO_WORDS:
                yield drain()
        yield drain()

    part = F.when(training, F.when(tuning, 1).otherwise(0)).otherwise(2)
    rows = docs.select(column(text).alias("text"), part.alias("part"))
    return rows.mapInArrow(count, "word binary, fitted long, tuned long, other long").groupBy("word").agg(
        *[F.sum(part).alias(part) for part in parts])


def _code(counts: DataFrame) -> BitCode:
    """A code after the bytes of all training words, each word as often as it occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = np.zeros(256)
        for batch in batches:
            words, often = batch["word"].to_pylist(), batch["n"].to_numpy()
            if words:
                sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
                symbols += np.bincount(np.frombuffer(b" ".join(words) + b" ", np.uint8), np.repeat(often, sizes), 256)
        yield pa.record_batch([pa.array([symbols.tolist()])], ["symbols"])

    parts = counts.select("word", "n").mapInArrow(count, "symbols array<double>").collect()  # one short row a partition
    return BitCode(1 + np.sum([p.symbols for p in parts], axis=0) if parts else np.ones(256))


def _chosen(docs: DataFrame, text: str, chosen: Column) -> DataFrame:
    """The chosen texts in one partition for each core, so that as many tables are summed, whatever the input's size."""
    return docs.where(chosen).select(column(text).alias("text")).coalesce(docs.sparkSession.sparkContext.defaultParallelism)


def spelled(texts: pa.Array) -> Iterator[bytes]:
    """The words of each text, with a blank behind each word; made one by one, as they take up much more room than the texts."""
    return (b" ".join(words_of(text.as_py())) for text in texts)


def keep_freed_memory() -> None:
    """Have the C library reuse the memory of arrays up to this size, which it else returns to the system each time."""
    np.empty(16 << 20, np.uint8)


def text_scores(texts: pa.Array, speller: Speller, logs: dict[bytes, float]) -> pa.Array:
    """``SCORES`` of each text; the words of a few texts are held at a time.

    ``logs`` says what each common word adds to the unigram score: ``UNSEEN`` if it is not in the training texts.
    """
    made = [pa.array([], SCORES)]
    for some in groups(spelled(texts)):
        n_tokens, known, base, words, times, ends = [], [], [], [], [], [0]
        for text in some:
            bag = text.split(b" ")
            found = list(map(logs.get, bag))
            rare = Counter(word for word, log in zip(bag, found) if log is None)
            here = [log for log in found if log is not None] if rare else found
            n_tokens.append(len(bag))
            known.append(len(here) - here.count(UNSEEN))
            base.append(math.fsum(here))
            words += rare.keys()
            times += rare.values()
            ends.append(len(words))
        kind = SCORES.field("rare").type
        rare = pa.StructArray.from_arrays([pa.array(words, pa.binary()), pa.array(times, pa.int64())], fields=list(kind.value_type))
        made.append(pa.StructArray.from_arrays(
            [pa.array(n_tokens, pa.int64()), pa.array(known, pa.int64()), pa.array(base, pa.float64()),
             pa.array(-speller.costs(some)), pa.array([len(text) + 1 for text in some], pa.int64()),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rare, type=kind)], fields=list(SCORES)))
    return pa.concat_arrays(made)


def _tables(counts: DataFrame, texts: DataFrame, code: BitCode, slot_size: int) -> np.ndarray:
    """Log odds of every slot of each input.

    Contexts inside a word are counted once for each distinct word, times its
    ``fitted`` count; only the one that reaches the word before needs ``texts``.
    """
    schema = pa.schema([("block", pa.int32()), ("data", pa.binary())])

    def counter(tables: slice):
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            keep_freed_memory()
            seen = np.zeros((len(range(INPUTS)[tables]), 2 << slot_size))
            for batch in batches:
                if "text" in batch.schema.names:
                    texts, often = spelled(batch["text"]), np.ones(len(batch))
                else:
                    texts, often = batch["word"].to_pylist(), batch["fitted"].to_numpy().astype(float)
                done = 0
                for some in groups(texts):
                    reader = Reader(some, code, slot_size, tables)
                    for places, left, sizes in reader.stretches():
                        bits, slots, _, lengths = reader.decisions(places)
                        times = np.repeat(np.repeat(often[done + left], sizes), lengths)
                        for table, slot in zip(seen, slots):
                            np.add.at(table, slot * 2 + bits, times)
                    done += len(some)
            first = tables.indices(INPUTS)[0] << slot_size - BLOCK_BITS
            for number, block in enumerate(seen.reshape(-1, 2 << BLOCK_BITS), first):
                if block.any():
                    yield pa.record_batch([pa.array([number], pa.int32()),
                                           pa.array([zlib.compress(block.astype(np.float32), 1)])], schema=schema)
        return count

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, data in zip(batch["block"].to_pylist(), batch["data"]):
                block = np.frombuffer(zlib.decompress(data.as_buffer()), np.float32)
                sums[number] = sums[number] + block if number in sums else block.astype(float)
        for number, block in sums.items():
            made = stretch(block.reshape(-1, 2)).tobytes()
            yield pa.record_batch([pa.array([number], pa.int32()), pa.array([made])], schema=schema)

    tables = np.zeros((INPUTS << slot_size - BLOCK_BITS, 1 << BLOCK_BITS), np.int8)
    words = counts.where("fitted > 0").select("word", "fitted")
    blocks = words.mapInArrow(counter(slice(0, INPUTS - 1)), "block int, data binary").union(
        texts.mapInArrow(counter(slice(INPUTS - 1, INPUTS)), "block int, data binary"))
    for row in blocks.repartition("block").mapInArrow(merge, "block int, data binary").toLocalIterator():
        tables[row.block] = np.frombuffer(row.data, np.int8)
    return tables.reshape(INPUTS, -1)


def _mixer(texts: DataFrame, code: BitCode, tables) -> Mixer:
    """Weights learned online from ``texts``, in each partition on its own, then averaged."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep_freed_memory()
        mixer, total = Mixer(), 0
        slot_size = tables.value.shape[1].bit_length() - 1
        for batch in batches:
            for some in groups(spelled(batch["text"])):
                reader = Reader(some, code, slot_size)
                for places, _, _ in reader.stretches():
                    bits, slots, guesses, _ = reader.decisions(places)
                    inputs, gate = mixer.inputs(tables.value, slots, guesses)
                    mixer.learn(np.clip(mixer.weights @ inputs, -LIMIT, LIMIT), inputs, gate, bits)
                    total += len(bits)
        if total:
            yield pa.record_batch([pa.array([total]), pa.array([mixer.weights.ravel().tolist()]),
                                   pa.array([mixer.refined.ravel().tolist()])], ["total", "weights", "refined"])

    parts = texts.mapInArrow(
        learn, "total long, weights array<double>, refined array<double>").collect()  # one short row a partition
    mixer = Mixer()
    if parts:
        share = np.array([p.total for p in parts], float)
        mixer.weights = np.average([p.weights for p in parts], axis=0, weights=share).astype(np.float32).reshape(
            mixer.weights.shape)
        mixer.refined = np.sum([p.refined for p in parts], axis=0).reshape(mixer.refined.shape)
    return mixer


def score_documents(docs: DataFrame, training: Column, tuning: Column, text: str = "text",
                    common_share: float = 2.0 ** -21) -> DataFrame:
    """Add the log10 probability of each document under a unigram and under the mixing model.

    Only documents where ``training`` holds are learned from; those where
    ``tuning`` holds too set the weights of the predictors, the others their
    tables.  Added: ``n_tokens`` (words and the end), ``n_known`` (seen in
    training), ``train_tokens``, ``base_score`` (unigram with half a count added),
    ``score`` and ``bits_per_byte``.

    At most 1/``common_share`` words can hold that share of the tokens; only their
    counts are sent to all workers, and the others are joined.  A NULL text is
    read as the empty one, whose only token is its end.  Columns called like the
    added ones give way; repeated rows are scored alike.
    """
    spark = docs.sparkSession
    counts = stored(count_words(docs, text, training, tuning), "word_counts").withColumn("n", F.col("fitted") + F.col("tuned"))
    met = F.col("n") + F.col("other")
    total, all_met, kinds = (x or 0 for x in counts.agg(F.sum("n"), F.sum(met), F.count_if(F.col("n") > 0)).first())
    code = _code(counts)
    tuned = F.coalesce(tuning, F.lit(False))
    tables = spark.sparkContext.broadcast(_tables(counts, _chosen(docs, text, training & ~tuned), code, slot_bits(kinds)))
    mixer = _mixer(_chosen(docs, text, training & tuned), code, tables)
    common = counts.where(met >= max(1, all_met * common_share)).select("word", "n").toPandas()
    shared = spark.sparkContext.broadcast((list(map(bytes, common["word"])), common["n"].to_numpy()))

    @F.arrow_udf("struct<n_tokens: long, n_known: long, base: double, score: double, bytes: long, "
                 "rare: array<struct<word: binary, times: long>>>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, often = shared.value
        logs = dict(zip(known, np.log10(often + 0.5).tolist()))
        speller = Speller(code, tables.value, mixer)
        keep_freed_memory()
        for batch in batches:
            yield text_scores(batch, speller, logs)

    names = ["n_tokens", "n_known", "base", "score", "bytes", "rare"]
    made = with_fields(docs, score(column(text)), names, [c for c in docs.columns if c != text])
    made = stored(made.withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = made.select("row", F.explode("rare").alias("r")).select("row", "r.word", "r.times")
    rare = rare.join(counts.select("word", "n"), "word").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.col("n") + 0.5)).alias("more"),
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("rare_known"))
    norm = float(np.log10(total + 0.5 * (kinds + 1)))
    whole_score = F.col("score") / float(np.log(10))
    return made.join(rare, "row", "left").withColumns({
        "n_known": F.col("n_known") + F.coalesce("rare_known", F.lit(0)), "train_tokens": F.lit(total).cast("long"),
        "base_score": F.col("base") + F.coalesce("more", F.lit(0.0)) - F.col("n_tokens") * norm,
        "score": whole_score, "bits_per_byte": -whole_score * float(np.log2(10)) / F.col("bytes"),
    }).drop("row", "rare", "more", "rare_known", "base", "bytes")
