"""Scoring texts with a small attention model on subword ids, learned from all training texts.

The model predicts each subword's class; within a class subwords follow their share of the training
texts.  Three predictions are mixed: what usually follows the last subword, what usually follows its
class after subwords like the one before it, and what followed the same subword earlier in the window,
to which the model attends.  The window reaches back between ``HALF`` and ``WINDOW`` - 1 places.

Everything is counted over all training texts, with no sample.  The weights of the three predictions are those under
which the training texts are likeliest when each place is predicted from the counts of all others.

A word's probability is a fixed blend of its spelling's and its share of the whole training
corpus, so the small model need not spell the words it has seen.  A spelling ends where the next word or
the end of the text begins; the chance of that counts in, so the probabilities of all texts sum to 1 at most.

The baseline is a unigram model of words with counts from all training documents.  The counts of
frequent words are at hand where the texts are; only the others are joined with the stored counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.llm.stages import staged_result
from staffline.llm.text import mixed, text_slices, word_hashes
from staffline.llm.tokens import TextEncoder
from staffline.operators.materialize import materialize

WINDOW = 32
HALF = WINDOW // 2
OWN_ENTRY = 4095      # subwords with a row of followers of their own
OWN_CLASS = 464       # subwords that are a class by themselves
CLASSES = 512
GROUPS = 16           # kinds of classes, told apart by what follows them
#: Earlier places with the same subword that are told apart by number; more count as so many.
MATCHES = 3
#: Steps in which the three predictions are compared: two for each doubling.
STEPS = 32
FREQUENT_WORDS = 200_000
#: Numbers in a subword's profile, by which rare subwords are put in classes.
PROFILE = 16
#: The part of a word's probability that comes from its share of the corpus.
BLEND = 0.4
#: The hash that stands for the end of a text among the words.
END = 0x1B873593CC9E2D51
_LOG10 = np.log(10)


def spaced_words(text: str | None) -> str:
    """The text in lower case (A-Z only) with one space before each word."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    return (b" " + b" ".join(words)).decode() if words else ""


@dataclass
class AttentionModel:
    entry: np.ndarray         # subword id -> row of ``pairs``; the last id is the end of a text
    cls: np.ndarray           # subword id -> class
    within: np.ndarray        # log of a subword's share of its class
    entry_class: np.ndarray   # row of ``pairs`` -> class
    group: np.ndarray         # class -> kind of class; one more row for no class
    pairs: np.ndarray         # entry x class: chance of the class after the entry
    triples: np.ndarray       # (class, kind of the class before it) x class: chance of the class after both
    weights: np.ndarray       # matches x last class x prediction: the parts that are mixed

    def forward(self, entries: np.ndarray, queries: int) -> tuple[np.ndarray, np.ndarray]:
        """Log chances of all classes after each of the last ``queries`` positions of windows of entries (-1: nothing there).

        The second result says how many earlier places each position attends to.
        """
        at, places = np.arange(WINDOW - queries, WINDOW), np.arange(WINDOW)
        last, before = np.maximum(entries[:, at], 0), np.where(at > 0, entries[:, at - 1], -1)
        cls = self.entry_class[last]
        same = (entries[:, at, None] == entries[:, None]) & (entries >= 0)[:, None] & (places < at[:, None])
        matches = same.sum(axis=2)
        followed = np.eye(CLASSES)[self.entry_class[np.maximum(np.roll(entries, -1, axis=1), 0)]]
        copied = same @ followed / np.maximum(matches, 1)[:, :, None]
        kind = self.group[np.where(before < 0, CLASSES, self.entry_class[before])]
        weights = self.weights[np.minimum(matches, MATCHES), cls][..., None]
        chances = weights[:, :, 0] * self.pairs[last] + weights[:, :, 1] * self.triples[cls * (GROUPS + 1) + kind] + weights[:, :, 2] * copied
        with np.errstate(divide="ignore"):  # classes without subwords have no chance
            return np.log(chances), matches

    def predictions(self, stream: np.ndarray, place: np.ndarray, masses: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
        """The three predictions of each next subword's class, with the number of matches and the last class.

        ``stream`` has all texts in a row, as :func:`_stream` gives them, and ``place`` each position's place in its text.
        With ``masses``, a share of each class, the fourth to sixth row predict that any of these shares comes next.
        """
        entry, cls = self.entry[stream].astype(np.int16), self.cls[stream].astype(np.int16)
        reach = np.minimum(place, place % HALF + HALF).astype(np.int8)
        last, after = cls[:-1].astype(np.int64), cls[1:].astype(np.int64)
        found = np.zeros((3 if masses is None else 6, len(last)), np.float32)
        context = last * (GROUPS + 1) + self.group[np.where(place > 0, np.roll(last, 1), CLASSES)]
        row = entry[:-1].astype(np.int64)
        found[0] = self.pairs.ravel().take(row * CLASSES + after)
        found[1] = self.triples.ravel().take(context * CLASSES + after)
        matches = np.zeros(len(last), np.int8)
        for gap in range(1, min(WINDOW, len(last))):
            at = np.flatnonzero(entry[gap:-1] == entry[:-1 - gap]) + gap
            at = at[reach[at] >= gap]
            followed = cls[at - gap + 1]
            matches[at] += 1
            found[2, at] += followed == cls[at + 1]
            if masses is not None:
                found[5, at] += masses[followed]
        found[2::3] /= np.maximum(matches, 1)
        if masses is not None:
            found[3], found[4] = (self.pairs @ masses)[row], (self.triples @ masses)[context]
        return found, np.minimum(matches, MATCHES), last

    def log_probabilities(self, ids: np.ndarray, bounds: np.ndarray, begins: np.ndarray | None = None) -> np.ndarray:
        """Natural log of the probability of every id and, after each text's ids, of its end.

        With ``begins``, which marks the ids that begin a word, there is a second row: the log of the chance
        that a word or an end comes at that place.
        """
        stream, masses = _stream(ids, bounds, len(self.entry) - 1), None
        if begins is not None:
            marked = np.append(begins, True)
            masses = np.bincount(self.cls[marked], np.exp(self.within[marked].astype(np.float64)), minlength=CLASSES).astype(np.float32)
        found, matches, last = self.predictions(stream, _places(bounds), masses)
        weights = self.weights.reshape(-1, 3).take(matches * np.int64(CLASSES) + last, axis=0).T
        result = np.log((found.reshape(-1, 3, len(last)) * weights).sum(axis=1), dtype=np.float64)
        result[0] += self.within[stream[1:]]
        if begins is None:
            return result[0]
        result[1] = np.minimum(result[1], 0)
        return result


def _places(bounds: np.ndarray) -> np.ndarray:
    """The place in its text of every subword and of the end before it, which has place 0."""
    lengths = np.diff(bounds) + 1
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _profiles(ids: np.ndarray, bounds: np.ndarray, vocabulary: int) -> np.ndarray:
    """For every subword and the end of a text: how often it occurs, and its profile.

    A profile is the sum of vectors of the texts that hold the subword.  All numbers are whole,
    so sums over parts of a corpus are the same however it is cut.
    """
    lengths = np.diff(bounds)
    text = np.repeat(np.arange(len(lengths)), lengths)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(ids.astype(np.uint64) + np.uint64(1)), dtype=np.uint64)])
    bits = mixed(total[bounds[1:]] - total[bounds[:-1]])[:, None] >> np.arange(PROFILE, dtype=np.uint64)
    held = np.bincount(text * PROFILE + ids % PROFILE, minlength=len(lengths) * PROFILE).reshape(-1, PROFILE)
    vectors = 64 - 128 * (bits & np.uint64(1)).astype(np.int64) + 256 * held // np.maximum(lengths, 1)[:, None]
    result = np.zeros((vocabulary + 1, 1 + PROFILE), np.int64)
    result[:-1, 0] = np.bincount(ids, minlength=vocabulary)
    result[-1, 0] = len(lengths)
    for k in range(PROFILE):
        result[:-1, 1 + k] = np.bincount(ids, np.repeat(vectors[:, k].astype(np.float64), lengths), minlength=vocabulary)
    return result


def _classes(counts: np.ndarray, profile: np.ndarray) -> np.ndarray:
    """A class for every subword: frequent ones alone, others with those found in the same texts."""
    order = np.argsort(-counts, kind="stable")
    cls = np.empty(len(counts), np.int64)
    cls[order[:OWN_CLASS]] = np.arange(min(OWN_CLASS, len(order)))
    groups = CLASSES - OWN_CLASS
    profile = profile / (np.linalg.norm(profile, axis=1, keepdims=True) + 1e-6)
    rest = order[OWN_CLASS:]
    known = rest[counts[rest] > 0]
    if len(known) < groups:
        cls[rest] = OWN_CLASS + np.arange(len(rest)) % groups
        return cls
    centres = _centres(profile[known], counts[known], groups)
    cls[rest] = OWN_CLASS + (profile[rest] @ centres.T).argmax(axis=1)
    return cls


def _centres(rows: np.ndarray, counts: np.ndarray, groups: int) -> np.ndarray:
    """Directions around which rows of length 1 gather; they start from the first rows."""
    centres = rows[:groups]
    for _ in range(8):
        nearest = (rows @ centres.T).argmax(axis=1)
        centres = np.stack([np.bincount(nearest, counts * column, minlength=len(centres)) for column in rows.T], axis=1)
        centres /= np.linalg.norm(centres, axis=1, keepdims=True) + 1e-6
    return centres


def _entries(counts: np.ndarray, cls: np.ndarray) -> np.ndarray:
    """The row of every subword in the model's tables: frequent ones have their own, others their class's."""
    order = np.argsort(-counts, kind="stable")
    entry = OWN_ENTRY + cls
    entry[order[:OWN_ENTRY]] = np.arange(min(OWN_ENTRY, len(order)))
    return entry


def _stream(ids: np.ndarray, bounds: np.ndarray, vocabulary: int) -> np.ndarray:
    """All texts in a row, with an end before every text and after the last."""
    return np.insert(ids.astype(np.int64), bounds, vocabulary)


def _followers(ids: np.ndarray, bounds: np.ndarray, entry: np.ndarray, cls: np.ndarray) -> np.ndarray:
    """For every place, the cell of its entry and the class that follows."""
    stream = _stream(ids, bounds, len(cls) - 1)
    return entry[stream[:-1]] * CLASSES + cls[stream[1:]]


def _kinds(pairs: np.ndarray, entry_class: np.ndarray) -> np.ndarray:
    """The kind of every class by what follows it; no class is a kind of its own."""
    followers = np.zeros((CLASSES, CLASSES))
    np.add.at(followers, entry_class, pairs)
    counts = followers.sum(axis=1)
    # Roots of shares have length 1.
    shares = np.sqrt(followers / np.maximum(counts, 1)[:, None])
    order = np.argsort(-counts, kind="stable")
    return np.append((shares @ _centres(shares[order], counts[order], GROUPS).T).argmax(axis=1), GROUPS)


def _triples(ids: np.ndarray, bounds: np.ndarray, cls: np.ndarray, group: np.ndarray) -> np.ndarray:
    """For every place, the cell of its class with the kind of the one before it, and the class that follows."""
    stream, place = _stream(ids, bounds, len(cls) - 1), _places(bounds)
    last = cls[stream[:-1]]
    context = last * (GROUPS + 1) + group[np.where(place > 0, np.roll(last, 1), CLASSES)]
    return context * CLASSES + cls[stream[1:]]


def _chances(counts: np.ndarray, usual: np.ndarray, weight: float, own: int = 0) -> np.ndarray:
    """Shares of each row's counts, drawn to the usual ones; ``own`` occurrences of each cell are left out."""
    total = np.maximum(counts.sum(axis=1, keepdims=True) - own, 0)
    chances = np.maximum(counts - own, 0).astype(np.float32)
    chances += (weight * usual).astype(np.float32)
    chances /= (total + weight).astype(np.float32)
    return chances


def _compared(ids: np.ndarray, bounds: np.ndarray, model: AttentionModel) -> np.ndarray:
    """For every place, the cell of its matches and last class, and of how many times the first prediction the others are."""
    (first, second, third), matches, last = model.predictions(_stream(ids, bounds, len(model.cls) - 1), _places(bounds))
    seconds = np.clip(np.rint(2 * np.log2(second / first)) + STEPS // 2, 0, STEPS - 1)
    thirds = np.where(third > 0, np.clip(np.rint(2 * np.log2(np.maximum(third, 1e-9) / first)) + STEPS // 4, 1, STEPS - 1), 0)
    return ((matches * np.int64(CLASSES) + last) * STEPS + seconds.astype(np.int64)) * STEPS + thirds.astype(np.int64)


def _weights(compared: np.ndarray, steps: int) -> np.ndarray:
    """The parts of the three predictions under which the compared places are likeliest, by expectation maximisation."""
    usual = np.full((len(compared), 3), 1 / 3)
    usual[:CLASSES] = [0.5, 0.5, 0]  # without matches there is no third prediction
    context, cell = np.nonzero(compared)
    times, seconds, thirds = compared[context, cell], cell // STEPS, cell % STEPS
    chances = np.stack([np.ones(len(cell)), 2.0 ** ((seconds - STEPS // 2) / 2), np.where(thirds > 0, 2.0 ** ((thirds - STEPS // 4) / 2), 0)])
    weights = usual
    for _ in range(steps):
        parts = weights[context].T * chances
        parts *= times / parts.sum(axis=0)
        weights = np.stack([np.bincount(context, part, minlength=len(compared)) for part in parts], axis=1) + usual
        weights /= weights.sum(axis=1, keepdims=True)
    return weights.reshape(MATCHES + 1, CLASSES, 3).astype(np.float32)


def _add(total: np.ndarray, found: np.ndarray) -> None:
    """Add a table to the total, or 1 for each cell in a row of cells."""
    if found.ndim > 1:
        total += found
    else:
        np.add.at(total.reshape(-1), found, 1)


#: Adds up over all training texts what a function finds in texts, given as ids and bounds, in a table of whole numbers.
Summed = Callable[[Callable[[np.ndarray, np.ndarray], np.ndarray], tuple[int, int]], np.ndarray]


def _fitted(summed: Summed, vocabulary: int, steps: int) -> AttentionModel:
    found = summed(partial(_profiles, vocabulary=vocabulary), (vocabulary + 1, 1 + PROFILE))
    counts, cls = found[:, 0], _classes(found[:, 0], found[:, 1:])
    entry = _entries(counts, cls)
    entry_class = np.append(np.zeros(OWN_ENTRY, np.int64), np.arange(CLASSES))
    entry_class[entry] = cls
    pairs = summed(partial(_followers, entry=entry, cls=cls), (OWN_ENTRY + CLASSES, CLASSES))
    group = _kinds(pairs, entry_class)
    triples = summed(partial(_triples, cls=cls, group=group), (CLASSES * (GROUPS + 1), CLASSES))
    mass = np.bincount(cls, counts + 0.1, minlength=CLASSES)
    usual = (mass / mass.sum())[None]
    after_class = _chances(triples.reshape(CLASSES, -1, CLASSES).sum(axis=1), usual, 30)
    after_class = np.repeat(after_class, GROUPS + 1, axis=0)

    def model(weights: np.ndarray, own: int) -> AttentionModel:
        return AttentionModel(entry, cls, np.log((counts + 0.1) / mass[cls]).astype(np.float32), entry_class, group,
                              _chances(pairs, usual, 30, own), _chances(triples, after_class, 10, own), weights)

    shape = ((MATCHES + 1) * CLASSES, STEPS**2)
    weights = _weights(np.zeros((shape[0], 1)), 0)
    if steps:
        # Each place is predicted from the counts of all others.
        weights = _weights(summed(partial(_compared, model=model(weights, 1)), shape), steps)
    return model(weights, 0)



def fit_attention(ids: np.ndarray, bounds: np.ndarray, vocabulary: int, steps: int = 50) -> AttentionModel:
    """Fit the model to texts given as ids; ``vocabulary`` is one more than the largest possible id."""
    def summed(table: Callable[[np.ndarray, np.ndarray], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
        total = np.zeros(shape, np.int64)
        _add(total, table(ids, bounds))
        return total

    return _fitted(summed, vocabulary, steps)


def blended_scores(subwords: np.ndarray, parted: np.ndarray, begins: np.ndarray, first: np.ndarray, shares: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log10 probability of each text, word by word, and the natural log of each word's probability by its spelling.

    ``subwords`` has the natural logs of the subwords' probabilities, ``parted`` those of a word or an
    end coming at their place, ``begins`` marks those that begin a word (or are an end) and
    ``first`` each text's first; ``shares`` has the words' shares of the corpus and ``bounds``
    each text's first word.

    A word is spelled by its subwords, given that a word begins there, and by another one or the end following.
    """
    # Where words are not told apart by subwords, the spelled part of the whole text is left of the blend, which
    # never exceeds the blend itself; these words have no log of their own (NaN).
    aligned = np.add.reduceat(begins.astype(np.int64), first[:-1]) == np.diff(bounds)
    by_subword = np.repeat(aligned, np.diff(first))
    alone = (np.add.reduceat(subwords, first[:-1]) - parted[first[:-1]]) / _LOG10 + np.diff(bounds) * np.log10(1 - BLEND)
    by_word = np.repeat(aligned, np.diff(bounds))
    by_spelling = np.full(len(by_word), np.nan)
    if not aligned.any():
        return alone, by_spelling
    begin = np.flatnonzero(begins & by_subword)
    spelled = np.add.reduceat(subwords[by_subword], np.flatnonzero(begins[by_subword])) - parted[begin]
    last = np.zeros(len(by_word), bool)
    last[bounds[1:] - 1] = True
    spelled[:-1] += np.where(last[by_word][:-1], 0, parted[begin[1:]])
    by_spelling[by_word] = spelled
    with np.errstate(divide="ignore"):
        words = np.logaddexp(np.log(BLEND * shares[by_word]), np.log(1 - BLEND) + spelled) / _LOG10
    text = np.repeat(np.arange(len(aligned)), np.diff(bounds))[by_word]
    return np.where(aligned, np.bincount(text, words, minlength=len(aligned)), alone), by_spelling


def _flat(subwords: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, and each text's first id (one more at the end)."""
    offsets = subwords.offsets.to_numpy()
    return subwords.flatten().to_numpy().astype(np.int64), offsets - offsets[0]


def _with_subwords(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``docs`` (doc_id, text, learn) with the ids of every text."""
    encoder = TextEncoder(tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for at, encoded in text_slices(texts):
                n = len(encoded)
                ids, bounds = encoder.encode([spaced_words(t) for t in texts[at:at + n]])
                subwords = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*batch.slice(at, n).columns, subwords], names=["doc_id", "text", "learn", "subwords"])

    return docs.mapInArrow(run, "doc_id long, text string, learn boolean, subwords array<int>")


def _summed(training: DataFrame, table: Callable[[np.ndarray, np.ndarray], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """The sum of a table of whole numbers over all training texts; its size does not depend on theirs."""
    shared = training.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                _add(total, shared.value(*_flat(batch.column(0).slice(at, 200))))
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])], names=["cell", "n"])

    cells = training.select("subwords").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    shared.destroy()
    result = np.zeros(shape, np.int64)
    result.ravel()[cells["cell"].to_numpy(np.int64)] = cells["n"]
    return result


def train_attention(training: DataFrame, vocabulary: int, steps: int = 50) -> AttentionModel:
    """Fit the model to all subwords of all rows of ``training`` (subwords).

    ``steps`` rounds improve the weights of its predictions; without them all weigh the same.
    """
    return _fitted(lambda table, shape: _summed(training, table, shape), vocabulary, steps)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of all texts with their numbers, added up within the task as far as memory allows."""
    def added() -> tuple[np.ndarray, np.ndarray]:
        words, at = np.unique(np.concatenate([w for w, _ in held]), return_inverse=True)
        return words, np.bincount(at, np.concatenate([n for _, n in held])).astype(np.int64)

    def result(words: np.ndarray, numbers: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(numbers)], names=["word", "n"])

    held, size = [], 0
    for batch in batches:
        for _, encoded in text_slices(batch.column(0).to_pylist()):
            words, _ = word_hashes(encoded)
            held.append(np.unique(np.append(words, np.full(len(encoded), END, np.uint64)), return_counts=True))
            size += len(held[-1][0])
            if size > 2_000_000:
                held = [added()]
                size = len(held[0][0])
                if size > 1_000_000:
                    yield result(*held[0])
                    held, size = [], 0
    if held:
        yield result(*added())


def score_texts(docs: DataFrame, tokenizer_file: str, learn: Column | None = None, sample_docs: int | None = None,
                steps: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of every whole text under the attention model and the word baseline.

    Words are lower-cased (A-Z) runs without ASCII white space, and a text's end counts as a
    token.  ``learn`` is a condition on ``docs`` that training rows meet.  Returns one row
    per row of ``docs``: doc_id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (unigram with one added to every count and one unseen word) and score.  A
    null text counts as empty.  Null ids and repeated rows are kept; other columns are ignored.
    ``sample_docs`` is accepted for older callers and changes nothing: the model learns from all training texts.
    """
    spark = docs.sparkSession
    encoder = TextEncoder(tokenizer_file)
    vocabulary, edge = encoder.size(), encoder.after_space()

    def scored() -> DataFrame:
        learned = F.coalesce(learn, F.lit(False)) if learn is not None else F.lit(True)
        texts = materialize(_with_subwords(docs.select(
            F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), learned.alias("learn")), tokenizer_file))
        training = texts.filter("learn")
        model = spark.sparkContext.broadcast(train_attention(
            training.filter("text is not null").select("subwords"), vocabulary, steps))
        counts = materialize(training.select("text").mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
        tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toPandas().sort_values("word")
        frequent = spark.sparkContext.broadcast((top["word"].to_numpy(np.int64), np.append(np.log10(top["n"].to_numpy() + 1.0), 0)))
        share = float(np.log10(tokens + distinct + 1))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            common, logs = frequent.value
            for batch in batches:
                ids, texts = batch.column(0), batch.column(1).to_pylist()
                for at, encoded in text_slices(texts):
                    words, bounds = word_hashes(encoded)
                    n = len(encoded)
                    words = np.insert(words, bounds[1:], np.uint64(END)).view(np.int64)
                    bounds = bounds + np.arange(n + 1)
                    place = np.searchsorted(common, words)
                    known = (np.append(common, 0)[place] == words) & (place < len(common))
                    sums = np.add.reduceat(np.where(known, logs[place], 0), bounds[:-1])
                    offsets = pa.array(np.concatenate([[0], np.cumsum(~known)])[bounds].astype(np.int32))
                    subwords, ends = _flat(batch.column(2).slice(at, n))
                    scores, spelled = blended_scores(
                        *model.value.log_probabilities(subwords, ends, edge), np.insert(edge[subwords], ends[1:], True),
                        ends + np.arange(n + 1), np.where(known, 10 ** logs[place] - 1, 0) / max(tokens, 1), bounds)
                    yield pa.RecordBatch.from_arrays([
                        ids.slice(at, n), pa.array(np.diff(bounds)), pa.array(np.add.reduceat(known.astype(np.int64), bounds[:-1])),
                        pa.array(sums), pa.array(scores),
                        pa.ListArray.from_arrays(offsets, pa.array(words[~known])), pa.ListArray.from_arrays(offsets, pa.array(spelled[~known])),
                    ], names=["doc_id", "n_tokens", "n_known", "logs", "score", "rare", "spelled"])

        rows = materialize(texts.select("doc_id", "text", "subwords").mapInArrow(
            run, "doc_id long, n_tokens long, n_known long, logs double, score double, rare array<long>, spelled array<double>")
            .withColumn("row", F.monotonically_increasing_id()))
        # So far these words count as unseen; their share of the corpus is blended in here.
        own, corpus = F.col("spelled") + float(np.log(1 - BLEND)), F.log(F.col("n") * (BLEND / max(tokens, 1)))
        gain = F.greatest(own, corpus) + F.log1p(F.exp(-F.abs(own - corpus))) - own
        others = (rows.select("row", F.explode(F.arrays_zip("rare", "spelled")).alias("w"))
                  .select("row", F.col("w.rare").alias("word"), F.col("w.spelled").alias("spelled"))
                  .join(counts, "word").groupBy("row")
                  .agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"),
                       F.sum(F.when(~F.isnan("spelled"), gain / float(_LOG10)).otherwise(0.0)).alias("gain")))
        return rows.drop("rare", "spelled").join(others, "row", "left").select(
            "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
            F.lit(tokens).cast("long").alias("train_tokens"),
            (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * share).alias("base_score"),
            (F.col("score") + F.coalesce("gain", F.lit(0.0))).alias("score"))

    return staged_result(spark, scored)
