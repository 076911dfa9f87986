"""Scoring texts with an n-gram model in the form of a weighted backoff automaton.

A state is a history of words that was seen in training.  It has an arc for every
word that followed it there, weighted with the word's log-probability, and one
failure arc to the shorter history, weighted with the share of probability that is
left for other words.  A text is scored in one pass from left to right: the state is
carried along, failure arcs are followed until the next word has an arc, and the
weights add up.

The counts come from the whole corpus, but no task ever holds the whole model: each
chunk of documents asks for the counts of its own n-grams (see ``chunks``) and builds
the part of the automaton that its texts can reach, with exactly the full model's
weights.

Probabilities are smoothed by counting the shorter history's estimate as ``prior``
more observations; below single words lies the add-one estimate.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradecast.llm.chunks import bucket_count, gathered, groups, packed, unpacked, with_place
from tradecast.llm.text import pieces
from tradecast.session import cut_lineage

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
END = b""


def tokens_of(text: str) -> list[bytes]:
    """The words of a text between white space, A-Z lower-cased, and one end token."""
    return [*text.encode("utf-8", "surrogatepass").translate(LOWER).split(), END]


class Grams(NamedTuple):
    """The distinct n-grams of one length in a chunk.

    ``at`` gives the n-gram that ends at each token (-1 where the text is too short),
    ``head`` and ``tail`` the shorter n-grams without its last and its first word.
    """

    at: np.ndarray
    key: np.ndarray
    head: np.ndarray
    tail: np.ndarray
    word: np.ndarray


def grams_of(words: np.ndarray, keys: np.ndarray, lengths: np.ndarray, order: int) -> list[Grams]:
    """The n-grams of all lengths up to ``order`` in texts given as word numbers."""
    zeros = np.zeros(len(keys), np.int64)
    found = [Grams(words, keys, zeros, zeros, np.arange(len(keys)))]
    place = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    for n in range(1, order):
        last = found[-1]
        ends = np.flatnonzero(place >= n)
        pair = last.at[ends - 1] * len(keys) + words[ends]
        _, first, number = np.unique(pair, return_index=True, return_inverse=True)
        at = np.full(len(words), -1, np.int64)
        at[ends] = number
        one = ends[first]
        head, tail, word = last.at[one - 1], last.at[one], words[one]
        mixed = (last.key[head] ^ (last.key[head] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + keys[word]
        found.append(Grams(at, mixed ^ (mixed >> np.uint64(32)), head, tail, word))
    return found


class Automaton:
    """The part of the backoff automaton that a chunk's texts can reach."""

    def __init__(self, grams: list[Grams], counts: list[np.ndarray], total: int, distinct: int, prior: float):
        base = np.log10(counts[0] + 1) - np.log10(total + distinct + 1)
        self.n_words = len(counts[0])
        # State 0 is the empty history; every seen n-gram below the longest is a state.
        number, n_states = [], 1
        for count in counts[:-1] or [np.zeros(self.n_words)]:
            seen = count > 0
            number.append(np.where(seen, n_states + np.cumsum(seen) - 1, 0))
            n_states += int(seen.sum())
        self.fail = np.zeros(n_states, np.int64)
        self.fail_weight = np.zeros(n_states)
        self.start = 0
        log, arcs, weights, targets = base, [np.arange(self.n_words)], [base], [number[0]]
        for n in range(1, len(grams)):
            g, count, history = grams[n], counts[n], counts[n - 1][grams[n].head]
            log = np.log10((count + prior * 10 ** log[g.tail]) / (history + prior))
            seen = count > 0
            arcs.append((number[n - 1][g.head] * self.n_words + g.word)[seen])
            weights.append(log[seen])
            target = number[n] if n < len(grams) - 1 else number[n - 1][g.tail]
            targets.append(target[seen])
        for n, count in enumerate(counts[:-1]):
            seen = count > 0
            states = number[n][seen]
            self.fail_weight[states] = np.log10(prior / (count[seen] + prior))
            if n:
                self.fail[states] = number[n - 1][grams[n].tail[seen]]
        arcs = np.concatenate(arcs)
        order = np.argsort(arcs)
        self.arcs = arcs[order]
        self.weights = np.concatenate(weights)[order]
        self.targets = np.concatenate(targets)[order]

    def score(self, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The log10 probability of each text; all texts advance by one word at a time."""
        order = np.argsort(-lengths, kind="stable")
        begin = (np.cumsum(lengths) - lengths)[order]
        state, total = np.zeros(len(lengths), np.int64), np.zeros(len(lengths))
        longest = int(lengths.max()) if len(lengths) else 0
        active = np.searchsorted(-lengths[order], -np.arange(longest), side="left")
        for step, n in enumerate(active.tolist()):
            word, left = words[begin[:n] + step], np.arange(n)
            while len(left):
                wanted = state[left] * self.n_words + word[left]
                arc = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
                found = self.arcs[arc] == wanted
                hit, arc = left[found], arc[found]
                total[hit] += self.weights[arc]
                state[hit] = self.targets[arc]
                left = left[~found]
                total[left] += self.fail_weight[state[left]]
                state[left] = self.fail[state[left]]
        out = np.empty(len(lengths))
        out[order] = total
        return out


def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up each n-gram's counts over all chunks and answer every chunk that asked."""
    for group in groups(batches, "bucket"):
        keys = [np.frombuffer(k, np.uint64) for k in group.column("keys").to_pylist()]
        own = [unpacked(c) for c in group.column("own").to_pylist()]
        both = np.concatenate(own)
        _, first, number = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        sums = np.bincount(number, both >> 1).astype(np.int64)
        single = (both[first] & 1) * (sums > 0)
        answers = np.split(sums[number], np.cumsum([len(k) for k in keys])[:-1])
        once = [0] * (len(keys) - 1)
        yield pa.RecordBatch.from_arrays(
            [group.column("chunk").combine_chunks(), group.column("bucket").combine_chunks(),
             pa.array([packed(a, 8) for a in answers], pa.binary()),
             pa.array([int(single.sum()), *once], pa.int64()), pa.array([int(sums @ single), *once], pa.int64())],
            names=["chunk", "bucket", "data", "distinct", "total"])


def score_texts(docs: DataFrame, learn: Column, order: int = 2, prior: float = 2.0, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Learn from the rows where ``learn`` holds and score every row.

    Returns the id column, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-one single-word model) and ``score`` (the
    automaton), both log10.  A NULL or empty text is its end token alone.  ``docs``
    should be a stored table: it is read twice and must give the same batches both
    times; a difference ends the run.
    """
    n_buckets = bucket_count(docs)
    kind = docs.schema[id_column].dataType.simpleString()

    def questions(grams: list[Grams]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All n-gram keys of a chunk, their buckets, and their order by bucket."""
        keys = np.concatenate([g.key for g in grams])
        bucket = (keys % np.uint64(n_buckets)).astype(np.int32)
        return keys, bucket, np.argsort(bucket, kind="stable")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = 0
        for batch in batches:
            for piece in pieces(batch):
                numbers: dict[bytes, int] = {}
                texts = [[numbers.setdefault(w, len(numbers)) for w in tokens_of(t or "")]
                         for t in piece.column(1).to_pylist()]
                lengths = np.array([len(t) for t in texts])
                words = np.array([w for t in texts for w in t], np.int64)
                keys = np.array([xxhash.xxh3_64_intdigest(w) for w in numbers], np.uint64)
                grams = grams_of(words, keys, lengths, order)
                learned = np.repeat(np.array(piece.column(2).to_pylist(), bool), lengths)
                own = np.concatenate([np.bincount(g.at[learned & (g.at >= 0)], minlength=len(g.key)) for g in grams])
                keys, bucket, by_bucket = questions(grams)
                # Single words are marked, because only they count for the totals.
                single = by_bucket < len(numbers)
                used, first = np.unique(bucket[by_bucket], return_index=True)
                cut = lambda values, first=first: np.split(values, first[1:])
                rows = piece.num_rows
                ends = np.cumsum(lengths)
                # The words' keys go with the texts, so that the n-grams can be numbered again.
                data = [packed(words[e - k:e]) for e, k in zip(ends.tolist(), lengths.tolist(), strict=True)]
                name, n = f"{piece.column(3)[0]}-{n}", n + 1
                none = [None] * (rows + 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * (len(used) + rows + 1)),
                     pa.array([*used.tolist(), n_buckets, *([n_buckets + 1] * rows)], pa.int32()),
                     pa.array([k.tobytes() for k in cut(keys[by_bucket])] + none, pa.binary()),
                     pa.array([packed(c * 2 + s) for c, s in zip(cut(own[by_bucket]), cut(single), strict=True)] + none, pa.binary()),
                     pa.concat_arrays([pa.nulls(len(used) + 1, piece.column(0).type), piece.column(0)]),
                     pa.array([None] * len(used) + [keys[:len(numbers)].tobytes(), *data], pa.binary())],
                    names=["chunk", "bucket", "keys", "own", "id", "data"])

    texts = docs.select(F.col(id_column), F.col(text_column).cast("string").alias("_text"),
                        F.coalesce(learn, F.lit(False)).alias("_learn"))
    cut = with_place(texts).mapInArrow(
        count, f"chunk string, bucket int, keys binary, own binary, id {kind}, data binary")
    answers = cut_lineage(gathered(cut.where(F.col("bucket") < n_buckets).select("chunk", "bucket", "keys", "own"), "bucket")
                          .mapInArrow(add_up, "chunk string, bucket int, data binary, distinct long, total long"))
    totals = answers.agg(F.sum("total"), F.sum("distinct")).first()
    total, distinct = totals[0] or 0, totals[1] or 0

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in groups(batches, "chunk"):
            part = chunk.column("bucket")
            rows = chunk.filter(pc.greater(part, n_buckets))
            keys = np.frombuffer(chunk.filter(pc.equal(part, n_buckets)).column("data")[0].as_py(), np.uint64)
            texts = [unpacked(d) for d in rows.column("data").to_pylist()]
            lengths = np.array([len(t) for t in texts])
            words = np.concatenate(texts)
            grams = grams_of(words, keys, lengths, order)
            _, _, by_bucket = questions(grams)
            sums = np.concatenate([unpacked(d, 8) for d in chunk.filter(pc.less(part, n_buckets)).column("data").to_pylist()])
            if len(sums) != len(by_bucket):
                raise RuntimeError("the documents changed between two reads")
            counts = np.empty(len(sums), np.int64)
            counts[by_bucket] = sums
            counts = np.split(counts, np.cumsum([len(g.key) for g in grams])[:-1])
            starts = np.cumsum(lengths) - lengths
            base = np.log10((counts[0] + 1) / (total + distinct + 1))
            scores = Automaton(grams, counts, total, distinct, prior).score(words, lengths)
            yield pa.RecordBatch.from_arrays(
                [rows.column("id").combine_chunks(), pa.array(lengths, pa.int64()),
                 pa.array(np.add.reduceat((counts[0] > 0)[words].astype(np.int64), starts)),
                 pa.array(np.full(len(lengths), total, np.int64)),
                 pa.array(np.add.reduceat(base[words], starts)), pa.array(scores)],
                names=[id_column, "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    asked = cut.where(F.col("bucket") >= n_buckets).select("chunk", "bucket", "id", "data")
    return gathered(answers.select("chunk", "bucket", "data").unionByName(asked, allowMissingColumns=True),
                    "chunk", "bucket").mapInArrow(
        score, f"`{id_column}` {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
