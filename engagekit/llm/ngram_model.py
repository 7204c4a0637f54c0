"""Scoring texts with a word bigram model by deleted interpolation.

P(word | previous) mixes three estimates: the bigram's and the word's relative frequency
in the training texts, and a uniform share. The weights depend on how often the previous
word was seen, and are learned by expectation-maximisation on training documents whose
own counts are taken out first.

The most frequent words and bigrams are counted in one table that every task gets. Other
counts are exchanged like this: documents are grouped into blocks of bounded size, each
block asks for its distinct words and bigrams once, and counters that each own a range of
hashes answer with totals. So no table of all counts is ever held whole, and no counter
answers for a word that every block asks for.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.llm.storage import map_arrow, stored
from engagekit.llm.texthash import hashed_runs, hashed_texts, mixed
from engagekit.session import ship_package

BLOCK_BYTES = 4 << 20
#: Text whose words and bigrams one counter answers for.
COUNTER_BYTES = 8 << 20
#: Words and bigrams counted in the table for all tasks, 16 bytes each.
FREQUENT = 1 << 17
#: Bits of a hash within its counter's range. Of the million or two hashes there, one agrees
#: with another one with a probability of less than 1 in 10^8.
KEY_BITS = 48
#: Training documents whose number modulo FOLDS is TUNING_FOLD also teach the weights.
FOLDS, HELD_OUT_FOLD, TUNING_FOLD = 7, 2, 3

#: Stands for the end of a text, and before its first word.
_END = np.uint64(0x5851F42D4C957F2D)


def _planes(values: np.ndarray) -> bytes:
    """Whole numbers byte by byte, with as many bytes as the largest needs.

    Sorted or small ones leave runs that compress well.
    """
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return values.astype(np.uint64).view(np.uint8).reshape(len(values), 8).T[:width].tobytes()


def _from_planes(data: bytes, count: int) -> np.ndarray:
    width = len(data) // max(count, 1)
    out = np.zeros((count, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(width, count).T
    return out.view(np.int64).ravel()


def _with_bigrams(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of texts that each end with _END, and of their bigrams."""
    return words, mixed(words + np.concatenate([[_END], words[:-1]]) * np.uint64(3))


def _block_keys(texts: pa.ChunkedArray) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
    """Word and bigram hashes of all texts, and the texts' bounds."""
    words = [np.append(w, _END) for w in hashed_texts(texts.combine_chunks())]
    return _with_bigrams(np.concatenate(words)), np.cumsum([0, *map(len, words)])


def _run_keys(batches, column: int = 0):
    """Word and bigram hashes for one run of texts after the other."""
    for batch in batches:
        for _, words, at in hashed_runs(batch.column(column)):
            yield _with_bigrams(np.insert(words, at[1:], _END))


def _largest(keys: list[np.ndarray], counts: list[np.ndarray], keep: int):
    """The ``keep`` keys with the largest summed counts, and these."""
    keys, at = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(at, np.concatenate(counts), len(keys)).astype(np.int64)
    top = np.argsort(-total, kind="stable")[:keep]
    return keys[top], total[top]


class _Frequent:
    """Counts of the most frequent words and bigrams, by their sorted hashes."""

    def __init__(self, keys: np.ndarray, totals: np.ndarray | None = None, types: int = 0):
        self.keys, self.totals, self.types = keys, totals, types

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each hash's place among the keys, and whether it is there."""
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return at, self.keys[at] == hashes


def _count_frequent(train: DataFrame) -> _Frequent:
    """Find the FREQUENT largest counts, then count these exactly.

    Tasks hand on only what is frequent in them. A word missed by that is left to the counters.
    """
    def candidates(batches):
        keys, counts = [], []
        for kinds in _run_keys(batches):
            found, n = np.unique(np.concatenate(kinds), return_counts=True)
            keys.append(found[n > 1])
            counts.append(n[n > 1])
            if sum(map(len, keys)) > 16 * FREQUENT:
                keys, counts = ([x] for x in _largest(keys, counts, 2 * FREQUENT))
        if keys:
            found, n = _largest(keys, counts, FREQUENT)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["key", "n"])

    top = (map_arrow(train, candidates, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "key").limit(FREQUENT).select("key").toArrow())
    table = _Frequent(np.union1d(top["key"].to_numpy().view(np.uint64), [_END]))
    shared = train.sparkSession.sparkContext.broadcast(table)

    def count(batches):
        table = shared.value
        totals = np.zeros((2, len(table.keys)), np.int64)
        for kinds in _run_keys(batches):
            for kind, hashes in enumerate(kinds):
                at, here = table.find(hashes)
                totals[kind] += np.bincount(at[here], minlength=len(table.keys))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(table.keys))), *map(pa.array, totals)],
                                         ["at", "words", "bigrams"])

    found = (map_arrow(train, count, "at long, words long, bigrams long").groupBy("at")
             .agg(F.sum("words").alias("words"), F.sum("bigrams").alias("bigrams")).orderBy("at").toArrow())
    if not len(found):
        return _Frequent(table.keys, np.zeros(len(table.keys), np.int64))
    words, bigrams = found["words"].to_numpy(), found["bigrams"].to_numpy()
    return _Frequent(table.keys, words + bigrams, int((words > 0).sum()))


def _edges(count: int) -> np.ndarray:
    """Where the range of hashes of each counter begins."""
    return (np.arange(count, dtype=np.float64) * (2.0 ** 64 / count)).astype(np.uint64)


def _answers(asked: list[np.ndarray], counts: list[np.ndarray]) -> tuple[list[np.ndarray], int]:
    """For each list of keys their counts summed over all lists, and how many sums are not 0."""
    keys, at = np.unique(np.concatenate(asked), return_inverse=True)
    total = np.bincount(at, np.concatenate(counts), len(keys)).astype(np.int64)
    return np.split(total[at], np.cumsum([len(a) for a in asked])[:-1]), int((total > 0).sum())


def _counted(docs: DataFrame, blocks: int, counters: int, frequent: _Frequent) -> DataFrame:
    """Each document with the training counts of its words and bigrams, in order."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)
    drop = np.uint64(max(0, 64 - KEY_BITS - (counters.bit_length() - 1)))

    def ask(table: pa.Table) -> pa.Table:
        kinds, bounds = _block_keys(table["text"])
        train = np.repeat(~table["held_out"].to_numpy(), np.diff(bounds))
        edges, rows = _edges(counters), []
        for kind, hashes in enumerate(kinds):
            keys, at = np.unique(hashes, return_inverse=True)
            counts = np.bincount(at, train, len(keys)).astype(np.int64)
            rare = ~shared.value.find(keys)[1]
            keys, counts = keys[rare], counts[rare]
            cuts = np.append(np.searchsorted(keys, edges), len(keys))
            rows += [(table["block"][0].as_py(), kind, shard, cuts[shard + 1] - cuts[shard],
                      _planes((keys[cuts[shard]:cuts[shard + 1]] - edges[shard]) >> drop),
                      _planes(counts[cuts[shard]:cuts[shard + 1]]))
                     for shard in np.flatnonzero(np.diff(cuts))]
        columns = zip(*rows) if rows else [()] * 6
        return pa.table([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 4 + [pa.binary()] * 2)],
                        ["block", "kind", "shard", "n", "keys", "counts"])

    def answer(table: pa.Table) -> pa.Table:
        n = table["n"].to_pylist()
        asked, counts = ([_from_planes(x, size) for x, size in zip(table[c].to_pylist(), n)]
                         for c in ("keys", "counts"))
        replies, known = _answers(asked, counts)
        types = np.zeros(len(asked), np.int64)
        types[0] = known if table["kind"][0].as_py() == 0 else 0
        return pa.table({"block": table["block"], "kind": table["kind"], "shard": table["shard"], "n": table["n"],
                         "totals": pa.array([_planes(r) for r in replies], pa.binary()),
                         "types": types})

    def attach(texts: pa.Table, replies: pa.Table) -> pa.Table:
        kinds, bounds = _block_keys(texts["text"])
        replies = replies.sort_by([("kind", "ascending"), ("shard", "ascending")])
        of_kind = replies["kind"].to_numpy()
        totals, own = [], []
        tuning = np.repeat(texts["tuning"].to_numpy(), np.diff(bounds))
        document = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(bounds))
        for kind, hashes in enumerate(kinds):
            mine = replies.filter(pa.array(of_kind == kind))
            keys, at = np.unique(hashes, return_inverse=True)
            place, often = shared.value.find(keys)
            known = shared.value.totals[place]
            known[~often] = np.concatenate([np.empty(0, np.int64), *map(
                _from_planes, mine["totals"].to_pylist(), mine["n"].to_pylist())])
            totals.append(known[at])
            within = np.zeros(len(hashes), np.int64)
            inside = mixed(hashes[tuning] + document[tuning] * np.uint64(0x9E3779B97F4A7C15))
            _, at, n = np.unique(inside, return_inverse=True, return_counts=True)
            within[tuning] = n[at]
            own.append(within)
        cut = list(zip(bounds[:-1], bounds[1:]))
        types = np.zeros(len(texts), np.int64)
        types[0] = sum(replies["types"].to_pylist())
        return pa.table({
            "doc_id": texts["doc_id"], "held_out": texts["held_out"], "tuning": texts["tuning"],
            "n_tokens": np.diff(bounds), "types": types,
            "counts": pa.array([_planes(np.concatenate([t[a:b] for t in totals]))
                                for a, b in cut], pa.binary()),
            "own": pa.array([_planes(np.concatenate([o[a:b] for o in own])) if t else b""
                             for (a, b), t in zip(cut, texts["tuning"].to_pylist())], pa.binary())})

    ship_package(docs.sparkSession)
    rows = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", F.length("text")),
                                           F.lit(blocks)).cast("long"))
    requests = rows.groupBy("block").applyInArrow(
        ask, "block long, kind long, shard long, n long, keys binary, counts binary")
    replies = requests.groupBy("kind", "shard").applyInArrow(
        answer, "block long, kind long, shard long, n long, totals binary, types long")
    return rows.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(
        attach, "doc_id long, held_out boolean, tuning boolean, n_tokens long, types long, "
                "counts binary, own binary")


def _estimates(word: np.ndarray, pair: np.ndarray, before: np.ndarray, total: int):
    """Relative frequencies of the word and the bigram, and the context's bucket."""
    bucket = np.frexp(before.astype(np.float64))[1]
    return word / max(total, 1), pair / np.maximum(before, 1), bucket


def _split(counts: bytes, n: int) -> tuple[np.ndarray, np.ndarray]:
    both = _from_planes(counts, 2 * n)
    return both[:n], both[n:]


def _weights(seen: DataFrame, total: int, types: int, ends: int, rounds: int = 30) -> np.ndarray:
    """Weights (uniform, word, bigram) of each context bucket, by expectation-maximisation.

    Tokens of the tuning documents are counted by rounded estimates (an eighth of a power of
    two), a table whose size does not depend on the corpus.
    """
    def tally(batches):
        for batch in batches:
            keys = []
            for counts, own, n in zip(*(batch.column(c).to_pylist()
                                        for c in ("counts", "own", "n_tokens"))):
                (word, pair), (mine, mine_pair) = _split(counts, n), _split(own, n)
                word, pair = word - mine, pair - mine_pair
                before = np.concatenate([[ends - 1], word[:-1]])
                single, double, bucket = _estimates(word, pair, before, total - n)
                with np.errstate(divide="ignore"):
                    grid = [np.where(p > 0, np.round(8 * np.log2(p)) + 500, 0).astype(np.int64)
                            for p in (single, double)]
                keys.append((bucket.astype(np.int64) << 32) | (grid[0] << 16) | grid[1])
            if keys:
                key, n = np.unique(np.concatenate(keys), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(n)], ["key", "n"])

    table = (map_arrow(seen.filter("tuning").select("counts", "own", "n_tokens"), tally,
                       "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
             .orderBy("key").toArrow())
    key, n = table["key"].to_numpy(), table["n"].to_numpy().astype(np.float64)
    bucket = key >> 32
    grid = np.stack([np.zeros_like(key), (key >> 16) & 0xFFFF, key & 0xFFFF], 1)
    chance = np.where(grid > 0, 2.0 ** ((grid - 500) / 8), 0)
    chance[:, 0] = 1 / (types + 1)
    weights = np.tile([0.1, 0.6, 0.3], (65, 1))
    weights[0] = [0.1, 0.9, 0]                  # a context never seen has no bigrams
    for _ in range(rounds):
        share = weights[bucket] * chance
        share *= (n / share.sum(1))[:, None]
        # One count of each estimate keeps unknown words possible in every context.
        gained = np.stack([np.bincount(bucket, share[:, k], 65) for k in range(3)], 1) + [1, 1, 0]
        weights = gained / gained.sum(1, keepdims=True)
    return weights


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text with a model of the documents outside the held-out fold.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (log10, words alone with one added to each count)
    and score (log10, the mixed model). Null and empty texts are one end token. Repeated rows
    count as often as they occur; an empty table gives an empty result.
    """
    fold = F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(FOLDS))
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       F.coalesce(fold == HELD_OUT_FOLD, F.lit(False)).alias("held_out"),
                       F.coalesce(fold == TUNING_FOLD, F.lit(False)).alias("tuning"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    frequent = _count_frequent(docs.filter("NOT held_out").select("text"))
    seen = stored(_counted(docs, size // BLOCK_BYTES + 1, size // COUNTER_BYTES + 1, frequent), "counts")
    total, types, ends = seen.agg(
        F.sum(F.when(~F.col("held_out"), F.col("n_tokens"))), F.sum("types"),
        F.sum((~F.col("held_out")).cast("long"))).first()
    total, types, ends = total or 0, (types or 0) + frequent.types, ends or 0
    weights = docs.sparkSession.sparkContext.broadcast(_weights(seen, total, types, ends))

    def score(batches):
        for batch in batches:
            known, base, full = [], [], []
            for n, counts in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                word, pair = _split(counts, n)
                known.append(int((word > 0).sum()))
                base.append(float(np.log10((word + 1) / (total + types + 1)).sum()))
                before = np.concatenate([[ends], word[:-1]])
                single, double, bucket = _estimates(word, pair, before, total)
                mix = weights.value[bucket]
                full.append(float(np.log10(mix[:, 0] / (types + 1) + mix[:, 1] * single
                                           + mix[:, 2] * double).sum()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(known, pa.int64()),
                 pa.array([total] * len(batch), pa.int64()), pa.array(base, pa.float64()),
                 pa.array(full, pa.float64())],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return map_arrow(seen.select("doc_id", "held_out", "n_tokens", "counts"), score,
                     "doc_id long, held_out boolean, n_tokens long, n_known long, "
                     "train_tokens long, base_score double, score double")
