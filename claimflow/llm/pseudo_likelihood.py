"""Scores of texts by a network that predicts every token from the tokens on both sides.

Tokens are the most common words of the corpus; other words and marks are spelled in bytes, so every
text has a probability.  The network sees ``SIDE`` tokens before and after a masked one.  It predicts
the token's group first and then the token in the group, which costs far less than comparing all.

Words are counted over all texts first.  The network is taught in rounds, straight from the texts: each
core improves its own copy on its part of a round's texts, and Spark averages the copies, so the driver
gets one network a round.  The rounds together take every text equally often.

A text's score is the sum of the log-probabilities of its tokens, each given its surroundings: its
pseudo-likelihood.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.byte_text import COUNTED_BYTES, SYMBOLS as SPELLING, SpanHasher, blocks, bound_batches, word_spans

SIDE = 2
HIDDEN = 48
ROUNDS = 6
#: Windows that one step learns from.
BATCH = 4096
STEP = 0.01
WINDOW = 2 * SIDE + 1
#: Bits of a token, so that a window fits into one number. The first 256 tokens are bytes.
BITS = 12
GROUP = 64
TOKENS = 1 << BITS
#: Numbers of a network that are averaged in one row.
SLICE = 1 << 14
#: Scores are kept within this, so that the sum of their exponentials is neither 0 nor too large.
MOST = np.float32(80)
_BLANK = np.zeros(256, bool)
_BLANK[[0, 0x20, *range(0x09, 0x0E)]] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _log_shares(scores: np.ndarray) -> np.ndarray:
    scores = scores - scores.max(axis=-1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=-1, keepdims=True))


def _sums(rows: np.ndarray) -> np.ndarray:
    """The sum of each row; a product is faster than adding up short rows."""
    return rows @ np.ones(rows.shape[1], rows.dtype)


def _log_share(scores: np.ndarray, chosen: np.ndarray | int) -> np.ndarray:
    """``_log_shares`` of one column for each row. The scores are overwritten."""
    np.clip(scores, -MOST, MOST, out=scores)
    own = scores[np.arange(len(scores)), chosen]
    return own - np.log(_sums(np.exp(scores, out=scores)))


def _errors(scores: np.ndarray, right: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """How far each row's shares are from the right column's having all, times its weight. The scores are overwritten."""
    np.clip(scores, -MOST, MOST, out=scores)
    np.exp(scores, out=scores)
    scores *= (weights / _sums(scores))[:, None]
    scores[np.arange(len(right)), right] -= weights
    return scores


def _sorted(tokens: np.ndarray) -> np.ndarray:
    """The order of small numbers; 16 bits are sorted without comparing."""
    return np.argsort(tokens.astype(np.uint16), kind="stable")


def _by_group(tokens: np.ndarray) -> list[tuple[int, slice]]:
    """Each group that occurs in sorted tokens, with the rows of its tokens."""
    ends = np.searchsorted(tokens, np.arange(0, TOKENS + 1, GROUP)).tolist()
    return [(g, slice(a, b)) for g, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]


@dataclass
class Network:
    """``inside``: what each token at each place adds to the hidden layer; the rest leads to the groups
    and to the tokens of each.  ``words``: sorted hashes of the words that are tokens, and their tokens."""

    inside: np.ndarray
    bias: np.ndarray
    groups: np.ndarray
    groups_rest: np.ndarray
    out: np.ndarray
    rest: np.ndarray
    words: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fresh(cls, words: tuple[np.ndarray, np.ndarray]) -> Network:
        draw = np.random.default_rng(11)
        small = lambda *shape: draw.normal(0, 0.1, shape).astype(np.float32)
        n = TOKENS // GROUP
        return cls(small(2 * SIDE, TOKENS, HIDDEN), small(HIDDEN), small(HIDDEN, n), small(n), small(n, HIDDEN, GROUP), small(n, GROUP), words)

    def arrays(self) -> list[np.ndarray]:
        return [self.inside, self.bias, self.groups, self.groups_rest, self.out, self.rest]

    def hidden(self, around: np.ndarray) -> np.ndarray:
        out = self.inside[0].take(around[:, 0], axis=0)
        for i in range(1, 2 * SIDE):
            out += self.inside[i].take(around[:, i], axis=0)
        out += self.bias
        return np.tanh(out, out=out)

    def within(self, hidden: np.ndarray, groups: list[tuple[int, slice]]) -> np.ndarray:
        """The scores of the tokens of each row's group."""
        out = np.empty((len(hidden), GROUP), np.float32)
        for g, rows in groups:
            np.matmul(hidden[rows], self.out[g], out=out[rows])
            out[rows] += self.rest[g]
        return out

    def forward(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hidden layer, and the log-probability of every token, in each surrounding."""
        hidden = self.hidden(around)
        within = _log_shares(np.einsum("nh,ght->ngt", hidden, self.out) + self.rest)
        return hidden, (_log_shares(hidden @ self.groups + self.groups_rest)[:, :, None] + within).reshape(len(around), -1)

    def log_of(self, around: np.ndarray, masked: np.ndarray, most: int = 4096) -> np.ndarray:
        """The log-probability of the masked token alone in each surrounding."""
        logs = np.zeros(len(masked), np.float32)
        order = _sorted(masked)
        for at in range(0, len(order), most):
            part = order[at : at + most]
            own, hidden = masked[part], self.hidden(around[part])
            logs[part] = _log_share(hidden @ self.groups + self.groups_rest, own // GROUP) + _log_share(self.within(hidden, _by_group(own)), own % GROUP)
        return logs

    def learner(self) -> Learner:
        return Learner(self, [np.zeros_like(a) for a in self.arrays()], [np.zeros_like(a) for a in self.arrays()])


@dataclass
class Learner:
    """Improves a network with steps scaled by the mean and the spread of past slopes (Adam)."""

    network: Network
    means: list[np.ndarray]
    squares: list[np.ndarray]
    steps: int = 0

    def learn(self, windows: np.ndarray, weights: np.ndarray, batch: int) -> None:
        """Take the windows once, in a fixed random order."""
        order = np.random.default_rng(self.steps).permutation(len(windows))
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            around, masked = _split(windows[rows])
            by_token = _sorted(masked)
            self._step(around[by_token], masked[by_token], (weights[rows[by_token]] / weights[rows].sum()).astype(np.float32))

    def _step(self, around: np.ndarray, masked: np.ndarray, share: np.ndarray) -> None:
        """Learn from windows that are sorted by the masked token."""
        net, groups = self.network, _by_group(masked)
        hidden = net.hidden(around)
        wrong = _errors(hidden @ net.groups + net.groups_rest, masked // GROUP, share)
        parts = _errors(net.within(hidden, groups), masked % GROUP, share)
        back = wrong @ net.groups.T
        out, rest = np.zeros_like(net.out), np.zeros_like(net.rest)
        for g, rows in groups:
            back[rows] += parts[rows] @ net.out[g].T
            np.matmul(hidden[rows].T, parts[rows], out=out[g])
            rest[g] = parts[rows].sum(0)
        back *= 1 - hidden * hidden
        self.steps += 1
        # A batch holds few of all tokens: only what these add to the hidden layer changes.
        for i in range(2 * SIDE):
            here = np.bincount(around[:, i], minlength=TOKENS) > 0
            place = (np.cumsum(here) - 1).take(around[:, i]) * HIDDEN
            slope = np.bincount((place[:, None] + np.arange(HIDDEN)).ravel(), back.ravel())
            self._improve(0, (i, np.flatnonzero(here)), slope.astype(np.float32).reshape(-1, HIDDEN))
        for which, slope in enumerate([back.sum(0), hidden.T @ wrong, wrong.sum(0), out, rest], 1):
            self._improve(which, ..., slope)

    def _improve(self, which: int, at, slope: np.ndarray) -> None:
        mean, square, values = self.means[which][at], self.squares[which][at], self.network.arrays()[which]
        change = slope * slope
        change -= square
        change *= np.float32(0.01)
        square += change
        slope -= mean
        slope *= np.float32(0.1)
        mean += slope
        if at is not ...:
            self.means[which][at], self.squares[which][at] = mean, square
        np.sqrt(square, out=change)
        change *= np.float32((1 - 0.99**self.steps) ** -0.5)
        change += np.float32(1e-8)
        np.divide(mean, change, out=change)
        change *= np.float32(STEP / (1 - 0.9**self.steps))
        values[at] -= change


def _words(data: np.ndarray, offsets: np.ndarray, hasher: SpanHasher) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each word. Chinese, Japanese and Korean characters are words of their own."""
    starts, ends, _ = word_spans(_LETTER[data], offsets)
    alone = np.flatnonzero((data >= 0xE3) & (data <= 0xED))
    if len(alone):
        cuts = np.concatenate([alone, np.minimum(alone + 3, len(data))])
        cuts = cuts[np.searchsorted(starts, cuts, side="right") > np.searchsorted(ends, cuts, side="right")]
        starts, ends = np.unique(np.concatenate([starts, cuts])), np.unique(np.concatenate([ends, np.setdiff1d(cuts, starts)]))
    return starts, ends, hasher(SPELLING[data], starts, ends).view(np.int64)


def _tokens(data: np.ndarray, offsets: np.ndarray, words: tuple[np.ndarray, np.ndarray], hasher: SpanHasher) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all texts, and each text's offset in them with the end of the last."""
    tokens, keep = data.astype(np.int64), ~_BLANK[data]
    hashes, numbers = words
    if len(hashes) and len(data):
        starts, ends, found = _words(data, offsets, hasher)
        at = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
        known = hashes[at] == found
        starts, ends = starts[known], ends[known]
        inside = np.zeros(len(data) + 1, np.int64)
        np.add.at(inside, starts, 1)
        np.add.at(inside, ends, -1)
        keep &= np.cumsum(inside)[:-1] == 0
        keep[starts], tokens[starts] = True, numbers[at[known]]
    return tokens[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]


def _windows(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The window around each token in one number, the first token highest. Beyond a text's ends it is 0."""
    out = np.zeros(len(tokens), np.int64)
    filled = np.diff(offsets) > 0
    first, last = offsets[:-1][filled], offsets[1:][filled]
    for shift in range(-SIDE, SIDE + 1):
        part = np.roll(tokens, -shift)
        for i in range(abs(shift)):
            edge = first + i if shift < 0 else last - 1 - i
            part[edge[(edge >= 0) & (edge < len(tokens))]] = 0
        out = out << BITS | part
    return out


def _split(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Surrounding tokens and the masked one of each window."""
    at = lambda place: windows >> BITS * (WINDOW - 1 - place) & (TOKENS - 1)
    return np.stack([at(i) for i in range(WINDOW) if i != SIDE], axis=1), at(SIDE)


def _common_words(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the most common words of all texts, and a token for each, common ones first."""

    def count(batches):
        hasher = SpanHasher()
        for batch in batches:
            for _, data, offsets in blocks(batch.column("text")):
                if len(data):
                    found, n = np.unique(_words(data, offsets, hasher)[2], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n, pa.int64())], ["word", "n"])

    counted = texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).filter("n > 1")
    words = np.array([r["word"] for r in counted.orderBy(F.desc("n"), "word").limit(TOKENS - 256).collect()], np.int64)
    order = np.argsort(words)
    return words[order], 256 + order


def train(docs: DataFrame, text: str = "text", rounds: int = ROUNDS, passes: int = 1, batch: int = BATCH) -> Network:
    """A network taught with every window of every text, ``passes`` times. Null and empty texts add nothing.

    ``rounds``: how often the copies are averaged in a pass.  A small corpus needs more passes and
    smaller batches than a large one to be learned as well.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    texts = docs.select(F.col(text).alias("text")).filter("text != ''")
    words = _common_words(texts)
    network = Network.fresh(words)
    cores = spark.sparkContext.defaultParallelism
    for i in range(rounds * passes):
        shared = spark.sparkContext.broadcast(network)

        def improve(batches, shared=shared):
            known, hasher = shared.value, SpanHasher()
            learner = Network(*[a.copy() for a in known.arrays()], known.words).learner()
            seen = 0.0
            for rows in batches:
                for _, data, offsets in blocks(rows.column("text"), COUNTED_BYTES):
                    found, n = np.unique(_windows(*_tokens(data, offsets, known.words, hasher)), return_counts=True)
                    # Common windows count more, but not in full proportion, so that rare ones are learned too.
                    weights = np.sqrt(n)
                    learner.learn(found, weights, batch)
                    seen += weights.sum()
            if seen:
                copy = np.concatenate([a.ravel() for a in learner.network.arrays()])
                for at in range(0, len(copy), SLICE):
                    yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([seen]), pa.array([copy[at : at + SLICE].astype(np.float64)])], ["at", "seen", "part"])

        turn = texts.filter(F.pmod(F.xxhash64("text"), F.lit(rounds)) == i % rounds)
        # One copy a core: more of them would learn less each.
        copies = turn.coalesce(cores).mapInArrow(improve, "at long, seen double, part array<double>")
        mean = copies.groupBy("at").agg(Summarizer.mean(array_to_vector("part"), F.col("seen")).alias("part"))
        parts = [np.array(r["part"]) for r in mean.select("at", vector_to_array("part").alias("part")).orderBy("at").collect()]
        if parts:
            ends = np.cumsum([a.size for a in network.arrays()])[:-1]
            network = Network(*[p.reshape(a.shape).astype(np.float32) for p, a in zip(np.split(np.concatenate(parts), ends), network.arrays())], words)
        shared.unpersist()
    return network


def score_texts(docs: DataFrame, network: Network, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text: its key, ``n_bytes``, ``log_likelihood`` (the sum over its tokens) and ``mean``,
    the sum per byte.

    Null and empty texts have a sum of 0 and no mean.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(network)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def score(batches):
        known, hasher = shared.value, SpanHasher()
        for batch in batches:
            sums, sizes = np.zeros(len(batch)), np.zeros(len(batch), np.int64)
            for row, data, offsets in blocks(batch.column("text"), COUNTED_BYTES):
                tokens, ends = _tokens(data, offsets, known.words, hasher)
                found, which = np.unique(_windows(tokens, ends), return_inverse=True)
                logs = np.zeros(len(found))
                for at in range(0, len(found), 1 << 17):
                    logs[at : at + (1 << 17)] = known.log_of(*_split(found[at : at + (1 << 17)]))
                passed = np.concatenate([[0.0], np.cumsum(logs[which])])
                sums[row : row + len(offsets) - 1] = passed[ends[1:]] - passed[ends[:-1]]
                sizes[row : row + len(offsets) - 1] = np.diff(offsets)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(sizes), pa.array(sums)], ["key", "n_bytes", "log_likelihood"])

    kind = rows.schema["key"].dataType.simpleString()
    found = rows.mapInArrow(score, f"key {kind}, n_bytes long, log_likelihood double")
    return found.select(F.col("key").alias(key), "n_bytes", "log_likelihood", F.try_divide("log_likelihood", "n_bytes").alias("mean"))
