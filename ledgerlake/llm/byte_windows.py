"""Language identification by a convolutional network over bytes, trained in numpy."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import checkpoint

WINDOW = 128
FILTERS = {2: 8, 3: 8, 4: 8}
TRAIN_ROWS = 3000
LEAST_ROWS = 20
TRAIN_CHARS = 20_000
TRAIN_WINDOWS = 32
WINDOWS_AT_ONCE = 2048
LETTER = re.compile(r"[^\W\d_]")
UNKNOWN = "und"


def windows_of(text: str) -> bytes:
    """The text's bytes, padded with NUL to whole windows."""
    data = text.encode("utf-8", "replace")
    return data.ljust(-(-len(data) // WINDOW) * WINDOW, b"\0")


class ByteNetwork:
    """Filters of several widths over a window's bytes, the largest answer of each, then a softmax layer.

    A filter of width ``w`` is a table of one weight per position and byte, so
    its answer at a place is a sum of ``w`` looked-up weights.
    """

    def __init__(self, languages: list[str], seed: int = 7) -> None:
        random = np.random.default_rng(seed)
        self.languages = languages
        self.filters = {w: random.normal(0, 0.3, (w, 256, n)).astype(np.float32) for w, n in FILTERS.items()}
        self.layer = random.normal(0, 0.3, (sum(FILTERS.values()), len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)
        self.pairs: tuple[np.ndarray, ...] | None = None

    def train(self, windows: np.ndarray, labels: np.ndarray, steps: int = 900, batch: int = 128,
              rate: float = 0.02, seed: int = 7) -> None:
        """Fit by Adam on shuffled batches, each language drawn equally often."""
        random = np.random.default_rng(seed)
        weights = [*self.filters.values(), self.layer, self.bias]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        chance = 1.0 / np.bincount(labels)[labels]
        chance /= chance.sum()
        for step in range(1, steps + 1):
            pick = random.choice(len(windows), batch, p=chance)
            x, y = windows[pick], labels[pick]
            places, answers = [], []
            for width, table in self.filters.items():
                out = sum(table[j][x[:, j:WINDOW - width + 1 + j]] for j in range(width))
                places.append(out.argmax(axis=1))
                answers.append(out.max(axis=1))
            hidden = np.maximum(np.concatenate(answers, axis=1), 0)
            logits = hidden @ self.layer + self.bias
            wrong = np.exp(logits - logits.max(axis=1, keepdims=True))
            wrong /= wrong.sum(axis=1, keepdims=True)
            wrong[np.arange(batch), y] -= 1
            wrong /= batch
            back = (wrong @ self.layer.T) * (hidden > 0)
            grads, at = [], 0
            for (width, table), place in zip(self.filters.items(), places, strict=True):
                grad, count = np.zeros_like(table), table.shape[2]
                for j in range(width):
                    seen = np.take_along_axis(x, place + j, axis=1)
                    np.add.at(grad[j], (seen, np.arange(count)), back[:, at:at + count])
                grads.append(grad)
                at += count
            grads += [hidden.T @ wrong, wrong.sum(axis=0)]
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for w, g, m, v in zip(weights, grads, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        self.pairs = None

    def tables(self) -> tuple[np.ndarray, ...]:
        """Weights of two neighbouring bytes in one table, to look up half as often."""
        if self.pairs is None:
            two, three, four = (self.filters[w] for w in (2, 3, 4))

            def pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
                return (a[:, None] + b[None]).reshape(65536, -1)

            self.pairs = (np.concatenate([pair(two[0], two[1]), pair(three[0], three[1]), pair(four[0], four[1])], axis=1),
                          three[2], pair(four[2], four[3]))
        return self.pairs

    def log_chances(self, windows: np.ndarray) -> np.ndarray:
        """Log probabilities of the languages for each window."""
        start, third, end = self.tables()
        a, b = FILTERS[2], FILTERS[2] + FILTERS[3]
        codes = windows[:, :-1].astype(np.int32) * 256 + windows[:, 1:]
        begun = start[codes]
        hidden = np.concatenate([begun[:, :, :a].max(axis=1),
                                 (begun[:, :-1, a:b] + third[windows[:, 2:]]).max(axis=1),
                                 (begun[:, :-2, b:] + end[codes[:, 2:]]).max(axis=1)], axis=1)
        logits = np.maximum(hidden, 0) @ self.layer + self.bias
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """The language and its probability for each text: the mean of its windows' log probabilities decides."""
        data = [windows_of(text) for text in texts]
        counts = np.array([len(d) // WINDOW for d in data])
        windows = np.frombuffer(b"".join(data), np.uint8).reshape(-1, WINDOW)
        if not len(windows):
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        logs = np.concatenate([self.log_chances(windows[i:i + WINDOWS_AT_ONCE])
                               for i in range(0, len(windows), WINDOWS_AT_ONCE)])
        filled = (windows != 0).mean(axis=1, keepdims=True)
        starts = np.r_[0, np.cumsum(counts)[:-1]]
        sums = np.add.reduceat(np.r_[logs * filled, np.zeros((1, logs.shape[1]))], starts)
        total = np.add.reduceat(np.r_[filled, np.zeros((1, 1))], starts)
        chances = np.exp(sums / np.maximum(total, 1e-9))
        chances /= chances.sum(axis=1, keepdims=True)
        best = chances.argmax(axis=1)
        known = [bool(n) and LETTER.search(text) is not None for n, text in zip(counts, texts, strict=True)]
        return ([self.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)],
                [float(c[b]) if k else 0.0 for c, b, k in zip(chances, best, known, strict=True)])


def shares_of(counts: dict[str, int], rows: int) -> dict[str, float]:
    """The share of each language's texts to take for about ``rows`` in all: equally many of each, or all it has."""
    shares = {}
    for number, (lang, count) in enumerate(sorted(counts.items(), key=lambda c: (c[1], c[0]))):
        taken = min(count, max(LEAST_ROWS, rows // (len(counts) - number)))
        shares[lang] = taken / count
        rows -= taken
    return shares


def sample_texts(docs: DataFrame, text_col: str, lang_col: str, rows: int) -> list[tuple[str, str]]:
    """About ``rows`` different texts with their languages, chosen by a hash, equally many of each language if it has them.

    Copies count as one text, in the language that most of them name.
    """
    usable = (F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}") & (F.length(text_col) <= TRAIN_CHARS))
    found = docs.filter(usable).select(F.xxhash64(text_col).alias("_hash"), F.col(text_col).alias("_text"),
                                       F.col(lang_col).alias("_lang"))
    texts = checkpoint(found.groupBy("_hash", "_lang").agg(F.count(F.lit(1)).alias("n"))
                       .groupBy("_hash").agg(F.max(F.struct("n", "_lang")).alias("most")).select("_hash", "most._lang"))
    shares = shares_of(dict(texts.groupBy("_lang").count().collect()), rows)
    if not shares:
        return []
    wanted = docs.sparkSession.createDataFrame([*shares.items()], "_lang string, _share double")
    place = F.shiftrightunsigned("_hash", 11) / F.lit(2.0 ** 53)
    chosen = texts.join(F.broadcast(wanted), "_lang").filter(place < F.col("_share")).select("_hash", "_lang")
    picked = (found.select("_hash", "_text").join(F.broadcast(chosen), "_hash")
              .groupBy("_hash").agg(F.first("_text").alias("text"), F.first("_lang").alias("lang")).collect())
    return [(r.text, r.lang) for r in sorted(picked, key=lambda r: r[0])]


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  rows: int = TRAIN_ROWS) -> ByteNetwork | None:
    """Train on about ``rows`` labelled texts of at most ``TRAIN_CHARS`` characters (:func:`sample_texts`); None without labels.

    Of a text with more than ``TRAIN_WINDOWS`` windows, up to that many are
    taken at equal distances from its beginning to its end.
    """
    sample = sample_texts(docs, text_col, lang_col, rows)
    if not sample:
        return None
    languages = sorted({r[1] for r in sample})
    windows, labels = [], []
    for text, lang in sample:
        found = np.frombuffer(windows_of(text), np.uint8).reshape(-1, WINDOW)
        windows.append(found[::-(-len(found) // TRAIN_WINDOWS)])
        labels += [languages.index(lang)] * len(windows[-1])
    network = ByteNetwork(languages)
    network.train(np.concatenate(windows), np.array(labels))
    return network


def predict_languages(docs: DataFrame, network: ByteNetwork | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, from the whole text.

    A null text, or one without a letter, is ``und`` with score 0, as is every
    text when there is no ``network``.  Repeated rows get equal results.
    Columns of those names are replaced, others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts):
        import pandas as pd

        values = [t or "" for t in texts]
        model = shared.value
        names, scores = [], []
        for i in range(0, len(values), 500):
            part = values[i:i + 500]
            found = model.predict(part) if model else ([UNKNOWN] * len(part), [0.0] * len(part))
            names += found[0]
            scores += found[1]
        return pd.DataFrame({"lang_pred": names, "score": scores})

    return (docs.drop("lang_pred", "score").withColumn("_found", predicted(F.col(text_col)))
            .select("*", "_found.lang_pred", "_found.score").drop("_found"))


def held_out(id_col: Column | str) -> Column:
    """Whether a row is kept out of training: one in three, by the CRC-32 of its id's digits."""
    return F.coalesce(F.pmod(F.crc32((F.col(id_col) if isinstance(id_col, str) else id_col).cast("string")), F.lit(3)) == 1,
                      F.lit(False))
