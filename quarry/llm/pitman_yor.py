"""Log-probabilities of texts under a hierarchical Pitman-Yor language model.

Each word is a context with a Chinese restaurant of its own, whose customers are the words
that follow it; all of these restaurants share one parent, which serves words without regard
to context. A table in a context sends one customer to the parent. For the predictions only
the number of tables matters that serve a word in a context. Gibbs sampling starts from one
table for each word in a context. In each round all customers of a word in a context leave and
their number of tables is drawn anew, given the parent's shares of the words as its current
tables imply them; then the parent's own tables are drawn anew, given the customers sent to it.
Given these shares and one gamma draw for each context, the pairs don't depend on each other,
so all are drawn at once and a round exchanges only totals of words. The score averages the
predictive probabilities of several independent seatings.

Texts are held as blocks of packed arrays. To look up or add up numbers of words and word
pairs over the corpus, a block sends its distinct keys, sorted and cut into buckets by their
leading bits, and gets back the totals in the same order. Each block thus holds only the part
of the model that its texts need, however large the whole is, and a frequent word is one key
of a block like any other. A draw depends on the pair and the model alone, so all blocks that
hold a pair see the same tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import delete_written, release, saved, written
from quarry.llm.words import as_bytes, mix, text_slices, word_codes
from quarry.session import scratch_path

END = np.uint64(1)
BLOCK_BYTES = 16 << 20
#: Strengths to choose from by leave-one-out likelihood.
STRENGTHS = np.array([0.1, 1, 10, 100, 1e3, 1e4, 1e5])
EXACT = 64


def packed(values: np.ndarray) -> bytes:
    """An array with the n-th bytes of all numbers side by side, compressed."""
    values = np.ascontiguousarray(values)
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def unpacked(data: bytes, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(width, -1).T).view(kind).ravel()


@lru_cache(maxsize=8)
def _partitions(discount: float) -> np.ndarray:
    """Log weight of all ways to seat ``n`` customers at ``t`` tables, for n up to EXACT."""
    out = np.full((EXACT + 1, EXACT + 1), -np.inf)
    out[1, 1] = 0
    for n in range(1, EXACT):
        t = np.arange(1, n + 1)
        out[n + 1, 1 : n + 1] = out[n, 1 : n + 1] + np.log(n - discount * t)
        out[n + 1, 2 : n + 2] = np.logaddexp(out[n + 1, 2 : n + 2], out[n, 1 : n + 1])
    return out


def draw_tables(customers: np.ndarray, weight: np.ndarray, discount: float, keys: np.ndarray, seating: int) -> np.ndarray:
    """Tables that serve each dish, drawn given its customers and the weight of a new table.

    Up to EXACT customers the draw is exact; beyond, one table is certain and the
    others follow the normal approximation of a Poisson law.
    """
    tables = np.minimum(customers, 1)
    chance = (mix(keys + np.uint64(2 * seating + 1)) >> np.uint64(11)) * 2.0**-53
    log_weight = np.log(np.maximum(weight, 1e-300))
    for n in range(2, EXACT + 1):
        rows = np.flatnonzero(customers == n)
        if len(rows):
            odds = _partitions(discount)[n, 1 : n + 1] + log_weight[rows, None] * np.arange(1, n + 1)
            odds = np.cumsum(np.exp(odds - odds.max(1, keepdims=True)), 1)
            tables[rows] = 1 + (odds[:, :-1] < (chance[rows] * odds[:, -1])[:, None]).sum(1)
    rows = np.flatnonzero(customers > EXACT)
    if len(rows):
        n, a, rest = customers[rows], weight[rows], np.full(len(rows), 0.5)
        low, high = np.zeros(len(rows)), np.ones(len(rows))
        for _ in range(50):  # the saddle point: a * (1 - rest) * rest ** (discount - 1) = n
            above = a * (1 - rest) > n * rest ** (1 - discount)
            low, high = np.where(above, rest, low), np.where(above, high, rest)
            rest = (low + high) / 2
        likely = a / discount * (1 - rest**discount)
        turn = (mix(keys[rows] + np.uint64(2 * seating + 2)) >> np.uint64(11)) * 2.0**-53
        noise = np.sqrt(-2 * np.log(np.maximum(chance[rows], 1e-300))) * np.cos(2 * np.pi * turn)
        tables[rows] = np.clip(1 + np.rint(likely + np.sqrt(likely) * noise), 1, n)
    return tables


def draw_masses(shapes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Gamma draws with the given shapes, by the method of Marsaglia and Tsang."""
    chance = lambda at, turn: ((mix(keys[at] + np.uint64(turn)) >> np.uint64(11)) + np.uint64(1)) * 2.0**-53
    size, left = shapes + 2 / 3, np.arange(len(shapes))
    out = size * chance(left, 0) ** (1 / np.maximum(shapes, 1e-9))
    for turn in range(1, 31, 3):  # each turn accepts 19 of 20 at least
        noise = np.sqrt(-2 * np.log(chance(left, turn))) * np.cos(2 * np.pi * chance(left, turn + 1))
        cube = np.maximum(1 + noise / np.sqrt(9 * size[left]), 1e-9) ** 3
        good = np.log(chance(left, turn + 2)) < noise**2 / 2 + size[left] * (1 - cube + np.log(cube))
        out[left[good]] *= cube[good]
        left = left[~good]
        if not len(left):
            break
    return out


def pair_codes(words: np.ndarray, context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """56 bits tell the pairs apart and leave a byte less to send."""
    return mix(mix(words[context]) + words[word]) & ~np.uint64(255)


class Block:
    """The texts of a block, its distinct words and its distinct pairs of neighbours."""

    def __init__(self, data: dict[str, bytes]):
        self.words, self.tokens = unpacked(data["words"], "<u8"), unpacked(data["tokens"], "<u4")
        self.sizes, self.trained = unpacked(data["sizes"], "<u4"), unpacked(data["trained"], "<u1").astype(bool)
        self.learned = np.repeat(self.trained, self.sizes)
        before = np.empty_like(self.tokens)
        before[1:] = self.tokens[:-1]
        # A text starts in the context that the end of a text leaves.
        before[np.concatenate([[0], np.cumsum(self.sizes[:-1])]).astype(np.int64)] = np.searchsorted(self.words, END)
        codes = pair_codes(self.words, before, self.tokens)
        self.pairs, first, self.pair_of = np.unique(codes, return_index=True, return_inverse=True)
        self.context, self.word = before[first], self.tokens[first]

    def counted(self, tokens: np.ndarray, length: int) -> np.ndarray:
        return np.bincount(tokens[self.learned], minlength=length)


def _asked(kind: str, block: int, keys: np.ndarray, sums: list[np.ndarray], bits: int) -> list[dict]:
    """Rows that send sorted keys and numbers to be added up to their buckets."""
    cuts = np.searchsorted(keys >> np.uint64(64 - bits), np.arange(2**bits + 1)) if bits else [0, len(keys)]
    return [{"bucket": b, "kind": kind, "block": block, "keys": packed(keys[i:j]), "sums": [packed(own[i:j].astype("<u8")) for own in sums]}
            for b, (i, j) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if i < j]


_ASKED = pa.schema([("bucket", pa.int32()), ("kind", pa.string()), ("block", pa.int64()), ("keys", pa.binary()), ("sums", pa.list_(pa.binary()))])
_ANSWER = pa.schema([("block", pa.int64()), ("kind", pa.string()), ("bucket", pa.int32()), ("data", pa.list_(pa.binary())), ("first", pa.binary()),
                     ("facts", pa.list_(pa.int64()))])
_ANSWERED = "block bigint, kind string, bucket int, data array<binary>, first binary, facts array<bigint>"


def _add_up(table: pa.Table, parent: Callable[[np.ndarray, list[np.ndarray]], list[np.ndarray]] | None = None) -> pa.Table:
    """Totals of the keys of a bucket, sent back to each block that asked.

    ``first`` marks the keys for which the block is the first to ask, so that sums over blocks
    count each key once. ``facts`` holds, once per bucket and number, how many keys have a
    total, a total of one and of two, and the sum. ``parent`` derives the numbers to send back
    from the keys and their totals."""
    rows = sorted(table.to_pylist(), key=lambda row: row["block"])
    if rows[0]["kind"] == "fit":  # one short array from each block
        fit = np.sum([np.frombuffer(row["keys"], float) for row in rows], 0)
        return pa.Table.from_pylist([{"block": -1, "kind": "fit", "bucket": 0, "data": [fit.tobytes()]}], _ANSWER)
    keys = [unpacked(row["keys"], "<u8") for row in rows]
    known, first, at = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    leads = np.zeros(len(at), bool)
    leads[first] = True
    totals = [np.bincount(at, np.concatenate([unpacked(row["sums"][i], "<u8") for row in rows])).astype(np.int64) for i in range(len(rows[0]["sums"]))]
    totals = parent(known, totals) if parent else totals
    facts = [int(fact) for own in totals for fact in ((own > 0).sum(), (own == 1).sum(), (own == 2).sum(), own.sum())]
    bounds = np.cumsum([0, *map(len, keys)])
    out = [{"block": row["block"], "kind": row["kind"], "bucket": row["bucket"], "data": [packed(own[at[i:j]].astype("<u8")) for own in totals],
            "first": packed(leads[i:j].astype("<u1")), "facts": facts if i == 0 else None} for row, i, j in zip(rows, bounds[:-1], bounds[1:], strict=True)]
    return pa.Table.from_pylist(out, _ANSWER)


def _facts(answers: DataFrame, kind: str) -> list[int]:
    rows = answers.where((F.col("kind") == kind) & F.col("facts").isNotNull()).select(F.posexplode("facts").alias("i", "n"))
    return [int(row[1]) for row in rows.groupBy("i").agg(F.sum("n")).orderBy("i").collect()]


def _estimate(ones: int, twos: int) -> float:
    """The usual estimate of a discount from how many things were seen once and twice."""
    return min(max(ones / (ones + 2 * twos), 0.05), 0.95) if ones else 0.5


def score_texts(docs: DataFrame, trained: str, seatings: int = 3, rounds: int = 5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probability of every whole text, under a model of the rows where ``trained`` holds.

    ``trained`` is an SQL condition on the columns of ``docs``; null counts as false. Words are
    runs of bytes other than ASCII white space, with A-Z lower-cased; each text ends with one end
    token, and a null or empty text is that token alone. Returns for every row its id,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (add-one estimate without context) and ``score``. Rows with null or repeated
    ids are scored like any other; other columns are ignored. Without training rows every token
    is unknown. ``seatings`` are drawn independently, each in ``rounds`` (at least one) rounds of Gibbs
    sampling.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.expr(trained), F.lit(False)).alias("trained"), F.col(text_column).alias("text"))

    def blocks_of(batches):
        number, waiting, held = TaskContext.get().partitionId() << 32, [], 0

        def block():
            ids, flags, codes, sizes = (list(part) for part in zip(*waiting, strict=True))
            words, tokens = np.unique(np.concatenate([*codes, [END]]), return_inverse=True)
            arrays = {"words": words.astype("<u8"), "tokens": tokens[:-1].astype("<u4"), "sizes": np.concatenate(sizes).astype("<u4"),
                      "trained": np.concatenate(flags).astype("<u1")}
            return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([pa.concat_arrays(ids).to_pylist()], pa.list_(ids[0].type)),
                                               *(pa.array([packed(own)], pa.binary()) for own in arrays.values())], names=["block", "ids", *arrays])

        for batch in batches:
            texts, flags = as_bytes(batch.column(2)), batch.column(1).to_numpy(zero_copy_only=False)
            for first, end in text_slices(texts):
                codes, at = word_codes(texts[first:end])
                codes = np.insert(codes, at[1:], END)  # the end of each text
                waiting.append((batch.column(0).slice(first, end - first), flags[first:end], codes, np.diff(at) + 1))
                held += sum(map(len, texts[first:end]))
                if held >= BLOCK_BYTES:
                    yield block()
                    number, waiting, held = number + 1, [], 0
        if waiting:
            yield block()

    texts = saved(rows.mapInArrow(blocks_of, f"block bigint, ids array<{kind}>, words binary, tokens binary, sizes binary, trained binary"))
    count = texts.count()
    bits = max(count - 1, 0).bit_length()
    held = texts.select("block", F.array("words", "tokens", "sizes", "trained").alias("data"), F.lit("text").alias("kind"), F.lit(0).alias("bucket"), F.lit(None).cast("binary").alias("first"))

    def as_block(data: list[bytes]) -> Block:
        return Block(dict(zip(("words", "tokens", "sizes", "trained"), data, strict=True)))

    def count_all(batches):
        for batch in batches:
            for row in batch.to_pylist():
                own = as_block(row["data"])
                asked = _asked("word", row["block"], own.words, [own.counted(own.tokens, len(own.words))], bits)
                asked += _asked("pair", row["block"], own.pairs, [own.counted(own.pair_of, len(own.pairs))], bits)
                yield pa.RecordBatch.from_pylist(asked, _ASKED)

    asked_type = "bucket int, kind string, block bigint, keys binary, sums array<binary>"
    counts = saved(held.select("block", "data").mapInArrow(count_all, asked_type).groupBy("bucket", "kind").applyInArrow(lambda table: _add_up(table), _ANSWERED))
    release(docs.sparkSession)
    vocabulary, _, _, tokens = _facts(counts, "word") or [0] * 4
    types, ones, twos, _ = _facts(counts, "pair") or [0] * 4
    discount = _estimate(ones, twos)
    gathered = held.unionByName(counts.drop("facts"))

    def parts(table: pa.Table) -> tuple[list[bytes], dict[str, list[np.ndarray]], dict[str, np.ndarray]]:
        """What the block holds, and the totals that came back for its words and pairs."""
        answers, held = {}, []
        for row in sorted(table.select(["kind", "bucket", "data", "first"]).to_pylist(), key=lambda row: row["bucket"]):
            if row["kind"] in ("text", "held"):
                held = row["data"]
            else:
                answers.setdefault(row["kind"], []).append(row)
        totals = {name: [np.concatenate(own).astype(np.int64) for own in zip(*([unpacked(d, "<u8") for d in row["data"]] for row in found), strict=True)]
                  for name, found in answers.items()}
        return held, totals, {name: np.concatenate([unpacked(row["first"], "<u1") for row in found]).astype(bool) for name, found in answers.items()}

    def prepare(table: pa.Table) -> pa.Table:
        """Keeps the pairs whose tables are to be drawn, and seats every pair at one table."""
        data, totals, first = parts(table)
        own, (seen,), (pairs,) = as_block(data), totals["word"], totals["pair"]
        use, block = first["pair"] & (pairs > 0), table["block"][0].as_py()
        sums = [np.bincount(at[use], minlength=len(own.words)) for at in (own.word, own.context)]
        asked = _asked("seated", block, own.words, sums, bits)
        many, once = np.flatnonzero(use & (pairs > 1)), use & (pairs == 1)
        many = many[np.lexsort((own.word[many], own.context[many]))]  # in this order they take little space
        alone = [np.bincount(at[once], minlength=len(own.words)) for at in (own.word, own.context)]
        numbers = [own.context[many], own.word[many], pairs[many], *alone]
        asked.append({"bucket": -1, "kind": "held", "block": block, "keys": packed(own.words), "sums": [packed(n.astype("<i8")) for n in numbers]})
        # How well each strength predicts a pair from all others.
        n, visits, chance = pairs[use], seen[own.context[use]], seen[own.word[use]] / max(tokens, 1)
        fits = [float((n * np.log((np.maximum(n - 1 - discount, 0) + (s + discount * visits * types / max(tokens, 1)) * chance) / (s + visits - 1))).sum())
                for s in STRENGTHS]
        asked.append({"bucket": -1, "kind": "fit", "block": block, "keys": np.array(fits).tobytes(), "sums": []})
        return pa.Table.from_pylist(asked, _ASKED)

    def one_table(_, totals: list[np.ndarray]) -> list[np.ndarray]:
        return [*totals, np.minimum(totals[0], 1)] * seatings

    sent = saved(gathered.groupBy("block").applyInArrow(prepare, asked_type))
    release(docs.sparkSession)
    folder = scratch_path(docs.sparkSession, f"seatings-{uuid.uuid4().hex}")
    seated = written(sent.where("kind <> 'held'").groupBy("bucket", "kind").applyInArrow(lambda table: _add_up(table, one_table), _ANSWERED), f"{folder}/0")
    fit = seated.where("kind = 'fit'").select(F.element_at("data", 1)).first()
    strength = float(STRENGTHS[np.argmax(np.frombuffer(fit[0], float))]) if fit else 1.0
    seated = seated.where("kind = 'seated'")
    drawn = sent.where("kind = 'held'").select("block", F.concat(F.array("keys"), "sums").alias("data"), "kind", "bucket", F.lit(None).cast("binary").alias("first"))

    def parents(seated: DataFrame) -> list[tuple[float, int, int]]:
        """For each seating the parent's discount, its customers and its tables."""
        facts = np.array(_facts(seated, "seated") or [0] * 12 * seatings).reshape(seatings, 3, 4).tolist()
        return [(_estimate(served[1], served[2]), served[3], tables[3]) for served, _, tables in facts]

    def draws(parent: list[tuple[float, int, int]], turn: int) -> tuple[Callable, Callable, Callable]:
        """The steps of a round, given the parent of the round before."""
        salts = [np.uint64(4 * (turn * seatings + seating)) for seating in range(seatings)]

        def seat(words: np.ndarray, pairs: np.ndarray, context: np.ndarray, word: np.ndarray, customers: np.ndarray, before: list[np.ndarray], seating: int) -> np.ndarray:
            served, opened, tables = before[3 * seating : 3 * seating + 3]
            (less, visits, laid), salt = parent[seating], salts[seating]

            def masses(at: np.ndarray, shapes: np.ndarray, step: int) -> np.ndarray:
                out, use = np.zeros(len(words)), np.flatnonzero(np.bincount(at, minlength=len(words)))
                out[use] = draw_masses(shapes[use], mix(words[use] + salt + np.uint64(step)))
                return out[at]

            share = (masses(word, served - less * tables, 1) + (1 + less * laid) / (vocabulary + 1)) / (1 + visits)
            return draw_tables(customers, discount * masses(context, strength / discount + opened, 2) * share, discount, mix(pairs + salt), seating)

        def send(table: pa.Table) -> pa.Table:
            data, totals, _ = parts(table)
            words, (context, word, customers, *alone) = unpacked(data[0], "<u8"), (unpacked(own, "<i8") for own in data[1:])
            pairs, sums = pair_codes(words, context, word), []
            for seating in range(seatings):
                tables = seat(words, pairs, context, word, customers, totals["seated"], seating)
                sums += [fixed + np.bincount(at, tables, len(words)) for at, fixed in zip((word, context), alone, strict=True)]
            return pa.Table.from_pylist(_asked("seated", table["block"][0].as_py(), words, sums, bits), _ASKED)

        def seat_parent(words: np.ndarray, totals: list[np.ndarray]) -> list[np.ndarray]:
            out = []
            for seating, ((less, _, laid), salt) in enumerate(zip(parent, salts, strict=True)):
                served, opened = totals[2 * seating : 2 * seating + 2]
                weight = less * draw_masses(np.array([1 / less + laid]), mix(np.array([salt])))[0] / (vocabulary + 1)
                out += [served, opened, draw_tables(served, np.full(len(served), weight), less, mix(words + salt + np.uint64(3)), seating)]
            return out

        return seat, send, lambda table: _add_up(table, seat_parent)

    release(docs.sparkSession)
    parent = parents(seated)
    for turn in range(rounds):
        before, (seat, send, add_up) = seated, draws(parent, turn)
        # No name for the rows between: it would keep their shuffle alive.
        seated = written(drawn.unionByName(before.drop("facts")).groupBy("block").applyInArrow(send, asked_type).groupBy("bucket", "kind").applyInArrow(add_up, _ANSWERED),
                         f"{folder}/{turn + 1}")
        parent = parents(seated)
        release(docs.sparkSession)
        if turn:  # the scores need the last two rounds only
            delete_written(docs.sparkSession, f"{folder}/{turn - 1}")

    del sent, drawn
    release(docs.sparkSession)

    def scored(table: pa.Table) -> pa.Table:
        data, totals, _ = parts(table)
        own, (seen,), (pairs,) = as_block(data), totals["word"], totals["pair"]
        visits, chance, many = seen[own.context], np.zeros(len(own.pairs)), np.flatnonzero(pairs > 1)
        for seating, (less, customers, laid) in enumerate(parent):
            served, opened, tables = totals["seated"][3 * seating : 3 * seating + 3]
            taken = np.minimum(pairs, 1)
            taken[many] = seat(own.words, own.pairs[many], own.context[many], own.word[many], pairs[many], totals["before"], seating)
            share = (served - less * tables + (1 + less * laid) / (vocabulary + 1)) / (1 + customers)
            chance += (pairs - discount * taken + (strength + discount * opened[own.context]) * share[own.word]) / (strength + visits)
        ends = np.cumsum(own.sizes)[:-1]
        add = lambda values: np.array([part.sum() for part in np.split(values, ends)])
        base = np.log10((seen + 1) / (tokens + vocabulary + 1))
        n = len(own.sizes)
        ids = next(names for names in table["ids"].to_pylist() if names is not None)
        return pa.table({"id": pa.array(ids, table.schema.field("ids").type.value_type), "held_out": ~own.trained, "n_tokens": own.sizes.astype(np.int64),
                         "n_known": add((seen > 0)[own.tokens].astype(np.int64)), "train_tokens": np.full(n, tokens), "base_score": add(base[own.tokens]),
                         "score": add(np.log10(chance / seatings)[own.pair_of])})

    names = texts.select("block", F.lit("text").alias("kind"), "ids")
    last = before.withColumn("kind", F.lit("before")).unionByName(seated).drop("facts")
    everything = gathered.unionByName(last).join(names, ["block", "kind"], "left")
    schema = f"id {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return everything.groupBy("block").applyInArrow(scored, schema).withColumnRenamed("id", id_column)
