"""Document scores from a small masked language model.

A network sees two words on either side of a hidden word and predicts it.  A
document's score is the sum of the log-probabilities of all its words, each
predicted from both sides (pseudo-log-likelihood).  The network is trained where the
text is: every part of the corpus trains a copy on all of its words, the copies are
averaged by Spark, and the next share of the documents continues from the average.

The network tells a fixed number of symbols apart.  The most frequent words have one
each and the others share some.  A table of all words' counts, which grows with the
corpus, divides the probability of a shared symbol among its words, so every word has
a probability of its own.  The counts of up to KNOWN_WORDS frequent words are broadcast;
only the occurrences of rarer ones are joined with the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlepath.llm.tables import broadcast_if_small, keyed_rows
from candlepath.llm.words import find_words, slices, tidy
from candlepath.session import materialize, read_table

#: Words are predicted in two steps, first one of CLASSES classes and then one of its CLASSES members.
CLASSES = 64
SYMBOLS = CLASSES**2
#: So many symbols are shared by the words that aren't among the most frequent.
SHARED = 512
REACH = (-2, -1, 1, 2)
HIDDEN = 24
#: Shares of the documents, with an averaging after each; step size; words per step.
ROUNDS, STEP, BATCH = 3, 0.1, 1024
#: Words are scored in blocks of this size, which fit the processor's cache.
SCORED = 4096
#: A word that the corpus doesn't hold counts as so many.
UNSEEN = 0.5
#: The counts of at most so many words are sent to every task, in 12 bytes each.
KNOWN_WORDS = 2_000_000
#: Parameters travel in blocks of this size.
BLOCK = 4096


@dataclass
class Vocabulary:
    """Symbols of words by their hash, in descending order of frequency, and the frequency of each symbol.

    ``unseen`` is the log-share of an unseen word in each symbol, 0 for symbols of one
    word.  ``known`` and ``gains`` are the frequent words' hashes and how much likelier than an
    unseen word each is; ``counts`` is the table of the other words (``word``, ``n``), which stays
    in Spark and is None if there are none.
    """

    hashes: np.ndarray
    symbols: np.ndarray
    shared: np.ndarray
    share: np.ndarray
    unseen: np.ndarray
    known: np.ndarray
    gains: np.ndarray
    counts: DataFrame | None = None

    def of(self, words: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return self.shared[words % np.uint64(SHARED)]
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        return np.where(self.hashes[at] == words, self.symbols[at], self.shared[words % np.uint64(SHARED)])

    def gain(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How much likelier than an unseen word each is, and which of them aren't known here."""
        if not len(self.known):
            return np.zeros(len(words), np.float32), np.ones(len(words), bool)
        at = np.minimum(np.searchsorted(self.known, words), len(self.known) - 1)
        found = self.known[at] == words
        return np.where(found, self.gains[at], np.float32(0)), ~found


@tidy
def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words, counts = np.unique(find_words(batch.column("text"), fold_case=True).hashes, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])


def _frequent_words(counts: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Hashes and counts of all words above a count that at most ``limit`` words reach, and that count."""
    # one row for each different count, so the running total has few rows even for a very large corpus
    levels = counts.groupBy("n").agg(F.count("*").alias("words"))
    reached = levels.select("n", F.sum("words").over(Window.orderBy(F.desc("n"))).alias("reached"))
    least = reached.where(F.col("reached") <= limit).agg(F.min("n")).first()[0]
    if least is None:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.iinfo(np.int64).max
    found = counts.where(F.col("n") >= least).select("word", "n").toArrow()
    words, n = (found.column(c).to_numpy() for c in ("word", "n"))
    order = np.argsort(words.view(np.uint64))
    return words.view(np.uint64)[order], n[order], least


def learn_vocabulary(texts: DataFrame, known_words: int = KNOWN_WORDS) -> Vocabulary:
    """Count all words of column ``text``; the most frequent get symbols of their own.

    The counts of up to ``known_words`` words are held in memory, the others in a table.
    """
    counts = texts.mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = materialize(counts, texts.sparkSession, "word-counts")
    top = counts.orderBy(F.desc("n"), "word").limit(SYMBOLS - SHARED).collect()
    # a long reads as an unsigned number modulo a power of two just as well
    rest = counts.groupBy(F.expr(f"word & {SHARED - 1}").alias("part")).agg(F.sum("n").alias("n")).collect()
    own = np.array([r["word"] for r in top], np.int64).view(np.uint64)
    seen = np.zeros(SYMBOLS)
    for r in rest:
        seen[r["part"]] = r["n"]
    np.subtract.at(seen, (own % np.uint64(SHARED)).astype(int), [r["n"] for r in top])
    seen[:SHARED] += UNSEEN
    unseen = np.zeros(SYMBOLS)
    unseen[:SHARED] = np.log(UNSEEN / seen[:SHARED])
    seen[SHARED : SHARED + len(top)] = [r["n"] for r in top]
    rank = np.empty(SYMBOLS, np.int64)
    by_count = np.argsort(-seen, kind="stable")
    rank[by_count] = np.arange(SYMBOLS)
    order = np.argsort(own)
    share = np.maximum(seen[by_count], UNSEEN)
    known, n, least = _frequent_words(counts, known_words)
    gains = np.log(n / UNSEEN).astype(np.float32)
    others = counts.where(F.col("n") < least) if least > 1 else None
    return Vocabulary(own[order], rank[SHARED : SHARED + len(top)][order], rank[:SHARED], share / share.sum(), unseen[by_count], known, gains, others)


def _by_class(words: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """An order that puts words of one class side by side, and each class found with its first and last place."""
    group = (words // CLASSES).astype(np.uint8)
    order = np.argsort(group, kind="stable")
    cuts = np.searchsorted(group[order], np.arange(CLASSES + 1)).tolist()
    return order, [(c, a, b) for c, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]


def _softmax(x: np.ndarray) -> np.ndarray:
    """Shares of the exponentials in each row; overwrites ``x``."""
    x -= x.max(1, keepdims=True)
    np.exp(x, out=x)
    x /= x @ np.ones((x.shape[1], 1), np.float32)
    return x


class WindowNetwork:
    """The network's parameters, with prediction and training."""

    def __init__(self, share: np.ndarray):
        """Start from the words' frequencies, whatever their neighbours."""
        random = np.random.default_rng(7)
        by_class = share.reshape(CLASSES, CLASSES)
        self.inputs = random.normal(0, 0.1, (len(REACH) * (SYMBOLS + 1), HIDDEN)).astype(np.float32)
        self.classes = np.zeros((CLASSES, HIDDEN + 1), np.float32)
        self.classes[:, -1] = np.log(by_class.sum(1))
        self.members = np.zeros((CLASSES, CLASSES, HIDDEN + 1), np.float32)
        self.members[:, :, -1] = np.log(by_class / by_class.sum(1, keepdims=True))

    def parameters(self) -> np.ndarray:
        return np.concatenate([x.ravel() for x in (self.inputs, self.classes, self.members)])

    def load(self, values: np.ndarray) -> WindowNetwork:
        at = 0
        for name in ("inputs", "classes", "members"):
            shape = getattr(self, name).shape
            setattr(self, name, values[at : (at := at + int(np.prod(shape)))].reshape(shape).astype(np.float32))
        return self

    def hidden(self, context: np.ndarray) -> np.ndarray:
        total = self.inputs[context[:, 0]]
        for column in range(1, context.shape[1]):
            total += self.inputs[context[:, column]]
        return np.column_stack([np.tanh(total), np.ones(len(total), np.float32)])

    def _member_scores(self, hidden: np.ndarray, spans: list[tuple[int, int, int]]) -> np.ndarray:
        scores = np.empty((len(hidden), CLASSES), np.float32)
        for c, a, b in spans:
            np.dot(hidden[a:b], self.members[c].T, out=scores[a:b])
        return scores

    def log_probability(self, context: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Log-probability of each symbol given its neighbours; over all symbols the probabilities sum to one."""
        order, spans = _by_class(words)
        hidden, words, each = self.hidden(context[order]), words[order], np.arange(len(words))
        found = np.zeros(len(words))
        for scores, wanted in ((hidden @ self.classes.T, words // CLASSES), (self._member_scores(hidden, spans), words % CLASSES)):
            scores -= scores.max(1, keepdims=True)
            own = scores[each, wanted]
            np.exp(scores, out=scores)
            found[order] += own - np.log(scores @ np.ones(CLASSES, np.float32))
        return found

    def train(self, batches: Iterator[tuple[np.ndarray, np.ndarray]]) -> int:
        """Adagrad steps over batches of neighbours and words; returns the number of words."""
        past = [np.full(x.shape, 0.1, np.float32) for x in (self.inputs[:, :1], self.classes, self.members)]
        total = 0
        for context, words in batches:
            total += len(words)
            order, spans = _by_class(words)
            context, words, each = context[order], words[order], np.arange(len(words))
            hidden = self.hidden(context)
            error = _softmax(hidden @ self.classes.T)
            error[each, words // CLASSES] -= 1
            back = error @ self.classes
            self._move(self.classes, past[1], error.T @ hidden / len(words))
            error = _softmax(self._member_scores(hidden, spans))
            error[each, words % CLASSES] -= 1
            gradient, inner = np.zeros_like(self.members), np.empty_like(back)
            for c, a, b in spans:
                np.dot(error[a:b], self.members[c], out=inner[a:b])
                np.dot(error[a:b].T, hidden[a:b], out=gradient[c])
            rows = np.bincount(words // CLASSES, minlength=CLASSES).astype(np.float32)
            self._move(self.members, past[2], gradient / np.maximum(rows, 1)[:, None, None])
            back = (back + inner)[:, :-1] * (1 - hidden[:, :-1] ** 2)
            times = np.bincount(context.ravel(), minlength=len(self.inputs))
            used = np.flatnonzero(times)
            place = np.zeros(len(times), np.int64)
            place[used] = np.arange(len(used)) * HIDDEN
            cells = place[context][:, :, None] + np.arange(HIDDEN)
            sums = np.bincount(cells.ravel(), np.broadcast_to(back[:, None], cells.shape).ravel()).reshape(-1, HIDDEN)
            sums = (sums / times[used, None]).astype(np.float32)
            past[0][used] += np.einsum("ij,ij->i", sums, sums)[:, None] / HIDDEN
            self.inputs[used] -= STEP * sums / np.sqrt(past[0][used])
        return total

    def _move(self, values: np.ndarray, past: np.ndarray, gradient: np.ndarray) -> None:
        past += gradient**2
        values -= STEP * gradient / np.sqrt(past)


def contexts(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Input rows of the neighbours of every word; beyond the ends of a text there is an empty symbol."""
    gap = max(map(abs, REACH))
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    place = np.arange(len(symbols)) + gap * (doc + 1)
    padded = np.full(len(symbols) + gap * (len(bounds) + 1), SYMBOLS, np.uint16)
    padded[place] = symbols
    return np.stack([padded[place + r] + np.uint16(i * (SYMBOLS + 1)) for i, r in enumerate(REACH)], axis=1)


def training_batches(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every word of column ``text`` once with its neighbours, shuffled within slices of the column."""
    random = np.random.default_rng(11)
    for batch in slices(batches, "text"):
        words = find_words(batch.column("text"), fold_case=True)
        symbols = vocabulary.of(words.hashes)
        context = contexts(symbols, words.bounds)
        order = random.permutation(len(symbols))
        for start in range(0, len(order), BATCH):
            chosen = order[start : start + BATCH]
            yield context[chosen], symbols[chosen]


def _train(shared: Broadcast):
    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, values = shared.value
        network = WindowNetwork(vocabulary.share).load(values)
        total = network.train(training_batches(batches, vocabulary))
        if total:
            values = network.parameters()
            blocks = [values[i : i + BLOCK] for i in range(0, len(values), BLOCK)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int32()), pa.array([float(total)] * len(blocks)), pa.array(blocks, pa.list_(pa.float32()))], names=["block", "words", "values"])

    return run


def train_network(texts: DataFrame) -> tuple[Vocabulary, WindowNetwork]:
    """Train on every word of column ``text`` once, in ROUNDS shares of the rows."""
    vocabulary = learn_vocabulary(texts)
    network = WindowNetwork(vocabulary.share)
    symbols = replace(vocabulary, known=vocabulary.known[:0], gains=vocabulary.gains[:0], counts=None)
    for number in range(ROUNDS):
        shared = texts.sparkSession.sparkContext.broadcast((symbols, network.parameters()))
        part = texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == number)
        trained = part.mapInArrow(_train(shared), "block int, words double, values array<float>")
        mean = trained.groupBy("block").agg(Summarizer.mean(array_to_vector("values"), F.col("words")).alias("mean")).collect()
        if mean:
            network.load(np.concatenate([r["mean"].toArray() for r in sorted(mean, key=lambda r: r["block"])]))
    return vocabulary, network


def score_documents(docs: DataFrame, vocabulary: Vocabulary, network: WindowNetwork, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pseudo-log-likelihood of every text.

    Returns ``row`` (a struct of the other columns of ``docs``), ``n_words``,
    ``log_likelihood`` (the sum over all words) and ``score`` (the mean).  Texts that
    are NULL or hold no words have a likelihood of 0 and no score.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((replace(vocabulary, counts=None), network))

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, network = shared.value
        for batch in slices(batches, "text"):
            words = find_words(batch.column("text"), fold_case=True)
            symbols = vocabulary.of(words.hashes)
            sums = np.zeros(len(symbols) + 1)
            context = contexts(symbols, words.bounds)
            rest = [np.zeros(0, np.int64)]
            for start in range(0, len(symbols), SCORED):
                part = slice(start, start + SCORED)
                unseen = vocabulary.unseen[symbols[part]]
                sums[1:][part] = network.log_probability(context[part], symbols[part]) + unseen
                sharing = start + np.flatnonzero(unseen)
                gain, left = vocabulary.gain(words.hashes[sharing])
                sums[1 + sharing] += gain
                rest.append(sharing[left])
            rest = np.concatenate(rest)
            others = pa.ListArray.from_arrays(np.searchsorted(rest, words.bounds).astype(np.int32), words.hashes[rest].view(np.int64))
            sums = np.cumsum(sums)[words.bounds]
            count = np.diff(words.bounds)
            total = np.where(count > 0, np.diff(sums), 0.0)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("row", "k1", "k2")), pa.array(count), pa.array(total), others], names=["row", "k1", "k2", "n_words", "total", "others"])

    rows = keyed_rows(docs, id_col, text_col)
    scored = rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, k1 long, k2 long, n_words long, total double, others array<long>")
    if vocabulary.counts is None:
        scored = scored.select("row", "n_words", F.col("total").alias("log_likelihood"))
    else:
        # so far the words that aren't known in memory count as unseen; seen ones gain by their counts
        scored = materialize(scored, spark, "scored-documents")
        words = scored.select("k1", "k2", F.posexplode("others").alias("place", "word"))
        gain = F.coalesce(F.log(F.col("n") / UNSEEN), F.lit(0.0))
        # rows with equal keys have equal texts, and each of them adds the whole gain
        gains = words.join(broadcast_if_small(vocabulary.counts), "word", "left").groupBy("k1", "k2").agg((F.sum(gain) / F.count_if(F.col("place") == 0)).alias("gain"))
        scored = scored.join(gains, ["k1", "k2"], "left").select("row", "n_words", (F.col("total") + F.coalesce("gain", F.lit(0.0))).alias("log_likelihood"))
    return scored.withColumn("score", F.expr("try_divide(log_likelihood, n_words)"))


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Train on all documents and score each by how well its words fit their neighbours."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    vocabulary, network = train_network(docs.where("text is not null").select("text"))
    return score_documents(docs, vocabulary, network).select("row.doc_id", "n_words", "log_likelihood", "score")
