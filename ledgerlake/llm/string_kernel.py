"""Toxicity by a support vector machine with a subsequence string kernel and Nystroem landmarks."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import checkpoint

ALPHABET = 64
GAPS = {(1, 2): 0, (1, 3): 1, (2, 3): 1, (1, 4): 2, (2, 4): 2, (3, 4): 2}
DECAY = 0.6
SPAN = 8
NORM = (SPAN * sum(DECAY ** (2 * gap) for gap in GAPS.values())) ** 0.5
GAP = " " * (SPAN + 4)
DISGUISE = re.compile(r"[^\w\s](?<=\w.)(?=\w)|\W(?<=\b\w.)(?=\w\b)", re.DOTALL)
ROUNDS = 5
LANDMARKS = 768
TRAIN_TOXIC = 1500
TRAIN_CLEAN = 3000
TRAIN_CHARS = 20_000
CHARS_AT_ONCE = 1_000_000


def symbol_table() -> np.ndarray:
    """A number below ``ALPHABET`` for each character code: 0 for white space, 1 to 26 for a to z, then shared ones."""
    table = 37 + np.arange(0x110000, dtype=np.int32) % 26
    table[[code for code in range(0x3001) if chr(code).isspace()]] = 0
    table[ord("a"):ord("z") + 1] = np.arange(1, 27)
    table[ord("0"):ord("9") + 1] = np.arange(27, 37)
    table[[ord(c) for c in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"]] = 63
    return table


SYMBOLS = symbol_table()


def undisguised(text: str) -> str:
    """The text in lower case, without what stands inside words or between single letters to disguise them."""
    return DISGUISE.sub("", text.lower())


class Passages:
    """Texts as numbers, with the three-character subsequences that each place begins.

    A passage is what begins at ``SPAN`` places in a row, white space included.
    A subsequence may skip up to two characters and weighs ``DECAY`` for each,
    so an insult with inserted or missing characters keeps most of them.
    """

    def __init__(self, texts: list[str]) -> None:
        parts = [undisguised(text) for text in texts]
        codes = np.frombuffer(GAP.join([*parts, ""]).encode("utf-32-le", "surrogatepass"), "<u4")
        self.symbols = np.r_[SYMBOLS[codes], np.zeros(SPAN + 4, np.int32)]
        self.sizes = np.array([len(part) + len(GAP) for part in parts], np.int64)
        self.firsts = np.r_[0, np.cumsum(self.sizes)[:-1]]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """The dot product of the passage at each place with ``weights``, one for each subsequence."""
        size = len(self.symbols) - 4
        total = np.zeros(size + 1)
        for decay, found in subsequences(self.symbols):
            total[1:] += decay * weights[found]
        np.cumsum(total, out=total)
        return (total[SPAN:] - total[:-SPAN])[:self.sizes.sum()] / NORM

    def at(self, places: np.ndarray) -> np.ndarray:
        """The symbols of the passages at ``places``, one row each."""
        return self.symbols[places[:, None] + np.arange(SPAN + 4)].astype(np.uint8)


def subsequences(symbols: np.ndarray):
    """For each kind of gap: its weight and the subsequence begun at each place of the last axis but four."""
    size = symbols.shape[-1] - 4
    first = symbols[..., :size].astype(np.int32) * ALPHABET
    for (second, third), gap in GAPS.items():
        yield DECAY ** gap, (first + symbols[..., second:second + size]) * ALPHABET + symbols[..., third:third + size]


class KernelMachine:
    """A support vector machine over passages, folded into one weight for each subsequence."""

    def __init__(self) -> None:
        self.weights = np.zeros(ALPHABET ** 3, np.float32)
        self.bias, self.curve = -1.0, np.array([0.0, 0.0, 0.0, -4.0])

    def fit(self, landmarks: np.ndarray, passages: np.ndarray, labels: np.ndarray, ridge: float = 1e-4) -> None:
        """Squared-hinge machine on the landmark features of ``passages``; labels are 1 and -1."""
        found = list(subsequences(landmarks))
        used = np.unique(np.concatenate([codes.ravel() for _, codes in found]))
        used = used[used > 0]
        place = np.full(ALPHABET ** 3, len(used), np.int32)
        place[used] = np.arange(len(used))
        vectors = np.zeros((len(used) + 1, len(landmarks)), np.float32)
        for decay, codes in found:
            np.add.at(vectors, (place[codes], np.arange(len(landmarks))[:, None]), decay / NORM)
        vectors[-1] = 0

        def kernel(part: np.ndarray) -> np.ndarray:
            total = np.zeros((len(part), len(landmarks)), np.float32)
            for decay, codes in subsequences(part):
                for column in place[codes].T:
                    total += np.float32(decay / NORM) * vectors[column]
            return total

        values, basis = np.linalg.eigh(kernel(landmarks).astype(np.float64))
        keep = values > 1e-3
        whiten = basis[:, keep] / np.sqrt(values[keep])
        blocks = range(0, len(passages), 2000)
        x = [np.c_[kernel(passages[i:i + 2000]) @ whiten, np.ones(len(passages[i:i + 2000]))].astype(np.float32) for i in blocks]
        weight = np.where(labels > 0, 0.5 / max(1, (labels > 0).sum()), 0.5 / max(1, (labels < 0).sum()))
        w = np.zeros(x[0].shape[1])
        for _ in range(12):
            left, right = ridge * np.diag([*[1.0] * (len(w) - 1), 1e-3]), np.zeros(len(w))
            for i, part in zip(blocks, x, strict=True):
                active = labels[i:i + 2000] * (part @ w) < 1
                part = part[active].astype(np.float64)
                weighted = part * weight[i:i + 2000][active, None]
                left += weighted.T @ part
                right += weighted.T @ labels[i:i + 2000][active]
            w = np.linalg.solve(left, right)
        self.weights = np.zeros(ALPHABET ** 3, np.float32)
        self.weights[used] = vectors[:-1] @ (whiten @ w[:-1])
        self.bias = float(w[-1])

    def strongest(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The passage of each text that looks most toxic, and its margin."""
        rows, margins = [], []
        for part in portions(texts):
            passages = Passages(part)
            scores = passages.scores(self.weights)
            best = np.array([a + scores[a:a + n].argmax() for a, n in zip(passages.firsts, passages.sizes, strict=True)])
            rows.append(passages.at(best))
            margins.append(scores[best] + self.bias)
        return np.concatenate(rows), np.concatenate(margins)

    def evidence(self, texts: list[str]) -> np.ndarray:
        """For each text: the margin of its most toxic passage, how many places look toxic, and its length, both as logarithms."""
        passages = Passages(texts)
        margins = passages.scores(self.weights) + self.bias
        return np.c_[np.clip(np.maximum.reduceat(margins, passages.firsts), -1.5, 1.5),
                     np.log1p(np.add.reduceat(np.clip(margins + 0.5, 0, 1), passages.firsts)),
                     np.log(passages.sizes), np.ones(len(texts))]

    def chances(self, texts: list[str]) -> np.ndarray:
        """The probability that each text is toxic."""
        return 1 / (1 + np.exp(-np.clip(self.evidence(texts) @ self.curve, -30, 30)))

    def calibrate(self, texts: list[str], labels: np.ndarray) -> None:
        """Turn a text's evidence into a probability by a logistic curve."""
        x = np.concatenate([self.evidence(part) for part in portions(texts)])
        w = np.zeros(x.shape[1])
        for _ in range(40):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            w += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 0.1 * np.eye(len(w)), x.T @ (labels - p) - 0.1 * w)
        self.curve = w


def portions(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """The texts in lists of about ``CHARS_AT_ONCE`` characters; null counts as empty."""
    part, size = [], 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1])
        if size > CHARS_AT_ONCE:
            yield part
            part, size = [], 0
    if part:
        yield part


def texts_with(texts: list[str]) -> np.ndarray:
    """In how many of the texts each subsequence occurs."""
    total = np.zeros(ALPHABET ** 3)
    for part in portions(texts):
        passages = Passages(part)
        found = [codes for _, codes in subsequences(passages.symbols)]
        for first, size in zip(passages.firsts, passages.sizes, strict=True):
            seen = np.zeros(len(total), bool)
            for codes in found:
                seen[codes[first:first + size]] = True
            total += seen
    return total


def telling_words(toxic: list[str], clean: list[str]) -> list[str]:
    """Words that toxic texts hold too often for chance.

    A word counts once in a text.  In toxic texts it counts no more often than
    it has different words before it, so that copies of one toxic text don't
    make all its words telling.
    """
    contexts: dict[str, set[str]] = defaultdict(set)
    plain: Counter[str] = Counter()
    found_in: Counter[str] = Counter()
    for text in clean:
        plain.update(set(text.lower().split()))
    for text in toxic:
        words = text.lower().split()
        for before, word in zip(["", *words], words, strict=False):
            contexts[word].add(before)
        found_in.update(set(words))
    share = len(toxic) / (len(toxic) + len(clean))
    names = [w for w, c in contexts.items() if len(c) > 2]
    seen = np.array([min(len(contexts[w]), found_in[w]) for w in names], float)
    there = seen + [plain[w] for w in names]
    rate = np.clip(seen / np.maximum(there, 1), 1e-9, 1 - 1e-9)
    surprise = there * (rate * np.log(rate / share) + (1 - rate) * np.log((1 - rate) / (1 - share)))
    telling = (rate > max(0.5, 2 * share)) & (surprise > np.log(100 * (len(contexts) + 1)))
    return [names[i] for i in np.argsort(-surprise, kind="stable") if telling[i]]


def train(toxic: list[str], clean: list[str], odds: float | None = None, seed: int = 7) -> KernelMachine:
    """Train on toxic and clean texts.

    Only some passage of a toxic text is toxic, and none of a clean one.  The
    first positive example of each toxic text is the passage whose
    subsequences occur most in toxic and least in clean texts; from then on it
    is the one that looks most toxic to the machine.  Words that tell toxic
    texts from clean ones are examples throughout, where there are any.
    Negative examples are passages of clean texts, at random and those that
    look most toxic.
    ``odds`` are those of toxic to clean texts where these come from, when they
    are samples of different shares; the probabilities hold for them.  Without
    toxic or clean texts every text gets a low score.
    """
    machine = KernelMachine()
    if not toxic or not clean:
        return machine
    random = np.random.default_rng(seed)
    others = []
    for part in portions(clean):
        passages = Passages(part)
        places = passages.firsts[:, None] + random.random((len(part), 4)) * (passages.sizes - len(GAP))[:, None]
        others.append(passages.at(places.astype(int).ravel()))
    negative = random.permutation(np.concatenate(others))
    machine.weights = np.log((texts_with(toxic) + 0.5) / (len(toxic) + 1) / (texts_with(clean) + 0.5) * (len(clean) + 1)).astype(np.float32)
    words = Passages([f" {word} " for word in telling_words([undisguised(t) for t in toxic], [undisguised(t) for t in clean])])
    known = words.at(words.firsts)
    positive = np.concatenate([known, machine.strongest(toxic)[0]])
    found, margins = machine.strongest(clean)
    hard = found[np.argsort(-margins)][:len(positive)]
    for _ in range(ROUNDS):
        marks = [known[:LANDMARKS // 4], random.permutation(positive)[:LANDMARKS // 4], hard[:LANDMARKS // 4], negative[:LANDMARKS // 4]]
        passages = np.concatenate([positive, hard, negative])
        machine.fit(np.concatenate(marks), passages, np.where(np.arange(len(passages)) < len(positive), 1.0, -1.0))
        found, margins = machine.strongest(clean)
        hard = np.concatenate([found[np.argsort(-margins)][:(margins > -0.7).sum()], hard])
        found, margins = machine.strongest(toxic)
        positive = np.concatenate([known, found[margins > min(-0.5, margins.max() - 0.1)]])
    machine.calibrate([*toxic, *clean], np.r_[np.ones(len(toxic)), np.zeros(len(clean))])
    if odds:
        machine.curve[-1] += np.log(odds * len(clean) / len(toxic))
    return machine


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 toxic_rows: int = TRAIN_TOXIC, clean_rows: int = TRAIN_CLEAN) -> KernelMachine:
    """Train on at most so many different texts with each label, of at most ``TRAIN_CHARS`` characters, chosen by a hash.

    ``labels`` has ``id_col`` and ``label_col`` (0 or 1).  Rows are chosen by
    the hashes of their texts alone; only the texts chosen leave the executors.
    """
    hashed = docs.filter(F.length(text_col) <= TRAIN_CHARS).withColumn("_hash", F.xxhash64(text_col))
    known = checkpoint(hashed.select(id_col, "_hash").join(labels.select(id_col, F.col(label_col).cast("int").alias("_label")), id_col)
                       .select("_hash", "_label").distinct())
    there = dict(known.groupBy("_label").count().collect())
    chosen = (known.filter("_label = 1").orderBy("_hash").limit(toxic_rows)
              .unionByName(known.filter("_label = 0").orderBy("_hash").limit(clean_rows)))
    rows = (hashed.select("_hash", F.col(text_col).alias("_text")).join(F.broadcast(chosen), "_hash")
            .groupBy("_label", "_hash").agg(F.first("_text").alias("text")).orderBy("_label", "_hash").collect())
    odds = there[1] / there[0] if there.get(0) and there.get(1) else None
    return train([r.text for r in rows if r[0] == 1], [r.text for r in rows if r[0] == 0], odds)


def score_toxicity(docs: DataFrame, machine: KernelMachine, text_col: str = "text") -> DataFrame:
    """Add ``score`` to every row: the probability, from 0 to 1, that its whole text is toxic.

    Null counts as the empty text, which gets the lowest score.  Repeated
    rows get equal scores.  A column named ``score`` is replaced, others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    @F.pandas_udf("double")
    def scored(texts):
        import pandas as pd

        out = [shared.value.chances(part) for part in portions(texts)]
        return pd.Series(np.concatenate(out) if out else [], dtype="float64")

    return docs.withColumn("score", scored(F.col(text_col)))
