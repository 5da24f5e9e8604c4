"""Toxic documents by a support vector machine on a gapped string kernel."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillshare.llm.ordering import checkpointed

# Subsequences of three characters, at most two others between them: distances of the second and third from the first.
_STEPS = [(a, b) for b in (2, 3, 4) for a in range(1, b)]
_DECAY = 0.6
_LETTERS = 64
# Characters compared at once: bounds the memory that long texts take.
_CHARS_AT_ONCE = 1 << 19
# Characters read again after a cut where a text has no white space to cut at.
_OVERLAP = 64
# A text is judged by its three highest word scores and by how many words lie above these.
_COUNTED = (0.8, 0.4)
_SHAPES = 5
_COST = 0.1


def stretches(text: str, most: int = _CHARS_AT_ONCE) -> Iterator[str]:
    """The text in stretches of at most ``most`` characters, cut at white space where there is any."""
    at = 0
    while len(text) - at > most:
        space = max(text.rfind(c, at + 1, at + most) for c in " \n\t")
        yield text[at : space if space > 0 else at + most]
        at = space if space > 0 else at + most - _OVERLAP
    yield text[at:]


def letter_codes(text: str) -> np.ndarray:
    """Codes 1 to 63 for letters in lower case, 0 once between words; other characters are dropped.

    Dropping them undoes insertions such as full stops between the letters of a word.
    """
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4")
    codes = np.where(points < 128, np.array(_ASCII, np.uint8)[np.minimum(points, 127)], 27 + points % 37).astype(np.uint8)
    codes = codes[codes != 255]
    return codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]


def with_gapped_words(codes: np.ndarray) -> np.ndarray:
    """The codes, followed by what runs of three or more very short words spell together.

    Runs of single letters are read by themselves, and once more where words of two letters join them.
    """
    ends = codes == 0
    length = np.diff(np.flatnonzero(ends)) - 1
    found = [codes]
    for most in (1, 2):
        short = np.concatenate([[False], length <= most, [False]])
        inner = np.concatenate([[False], short[:-2] & short[1:-1] & short[2:], [False]])
        run = inner[1:-1] | inner[:-2] | inner[2:]
        first = run & ~np.concatenate([[False], run[:-1]])
        number = np.cumsum(first)
        run &= np.bincount(number, run & (length == most), number.max(initial=0) + 1)[number] > 0
        if run.any():
            word = np.cumsum(ends[:-1]) - 1
            found += [codes[:-1][run[word] & (~ends[:-1] | first[word])][1:], codes[-1:]]
    return np.concatenate(found)


_ASCII = [0 if chr(i).isspace() else ord(chr(i).lower()) - 96 if chr(i).isalpha() else 255 for i in range(128)]


def word_values(codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Per word: the weights of its subsequences, decayed by their span, over the word's own norm.

    Word ends count as characters, so beginnings and endings weigh in.
    """
    ends = codes == 0
    word = np.cumsum(ends)
    total, norm = np.zeros(len(codes), np.float32), np.zeros(len(codes), np.float32)
    padded = np.concatenate([codes.astype(np.int32), np.zeros(5, np.int32)])
    words = np.concatenate([word, np.full(5, -1)])
    n = len(codes)
    for a, b in _STEPS:
        inside = words[b - 1 : b - 1 + n] == word
        inside &= words[b : b + n] >= 0
        code = (padded[:n] * _LETTERS + padded[a : a + n]) * _LETTERS + padded[b : b + n]
        value = np.float32(_DECAY**b)
        total += np.where(inside, weights[code] * value, 0)
        norm += np.where(inside, value * value, 0)
    starts = np.flatnonzero(ends)[:-1]
    if not len(starts):
        return np.zeros(0, np.float32)
    return np.add.reduceat(total, starts)[: len(starts)] / np.sqrt(np.maximum(np.add.reduceat(norm, starts)[: len(starts)], 1e-9))


def word_map(word: str) -> dict[int, float]:
    """A word's subsequences and their values, at unit length by the same norm as ``word_values``."""
    codes = letter_codes(word).tolist()
    mapped: dict[int, float] = {}
    norm = 0.0
    for i in range(len(codes)):
        for a, b in _STEPS:
            if i + b < len(codes) and all(codes[i + 1 : i + b]):
                code = (codes[i] * _LETTERS + codes[i + a]) * _LETTERS + codes[i + b]
                mapped[code] = mapped.get(code, 0.0) + _DECAY**b
                norm += _DECAY ** (2 * b)
    return {code: value / norm**0.5 for code, value in mapped.items()}


def with_inserted_letters(harmful: dict[str, int], most: int) -> dict[str, float]:
    """The words and up to ``most`` variants with one letter put in, which share their word's count."""
    places = [(word, i) for word in harmful if len(word) > 3 for i in range(1, len(word))][:most]
    letters = np.array(list("abcdefghijklmnopqrstuvwxyz"))
    each = min(len(letters), most // max(1, len(places)))
    random, found = np.random.Generator(np.random.PCG64(48)), dict[str, float](harmful)
    for word, i in places:
        for letter in random.permutation(letters)[:each]:
            found.setdefault(word[:i] + str(letter) + word[i:], harmful[word] / (each * (len(word) - 1)))
    return found


def _support_vector_machine(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Weights, the last one for the constant, of a linear machine with squared hinge loss (Newton steps)."""
    x = np.column_stack([x, np.ones(len(x))])
    w, active = np.zeros(x.shape[1]), np.ones(len(x), bool)
    for _ in range(50):
        some = x[active] * cost[active, None]
        w = np.linalg.solve(np.eye(x.shape[1]) + some.T @ x[active], some.T @ y[active])
        now = y * (x @ w) < 1
        if (now == active).all():
            break
        active = now
    return w


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights, the last one for the constant, of a slightly regularised logistic regression."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + 0.1 * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), slope)
    return w


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` score a word by its subsequences; ``calibration`` turns a text's highest words into a probability."""

    weights: np.ndarray
    offset: float
    calibration: np.ndarray

    def shapes(self, texts: list[str]) -> np.ndarray:
        """For each text: its three highest word scores and how many words lie above ``_COUNTED`` (logarithms)."""
        found = np.full((len(texts), _SHAPES), 0.0)
        for i, text in enumerate(texts):
            best, counts = np.full(3, -2.0), np.zeros(2)
            for stretch in stretches(text):
                values = word_values(with_gapped_words(letter_codes(stretch)), self.weights) + self.offset
                best = np.sort(np.concatenate([best, np.partition(values, -3)[-3:] if len(values) > 3 else values]))[-3:]
                counts += [(values > c).sum() for c in _COUNTED]
            found[i] = [*np.clip(best, -2, 2), *np.log1p(counts)]
        return found

    def score(self, text: Column) -> Column:
        """Probability, 0 to 1, that a text is toxic; NULL and empty texts score as texts without words."""
        weights, offset, calibration = self.weights, self.offset, self.calibration

        @F.pandas_udf("double")
        def scores(texts: pd.Series) -> pd.Series:
            x = ToxicityModel(weights, offset, calibration).shapes([t or "" for t in texts])
            return pd.Series(1 / (1 + np.exp(-np.clip(x @ calibration[:-1] + calibration[-1], -30, 30))), dtype="float64")

        return scores(text)


def drawn_by_hash(rows: DataFrame, most: int, *keys: str) -> DataFrame:
    """All rows if there are at most ``most``; else about that many, those whose keys have the lowest hashes.

    The draw is a filter, so no task sees more than its own rows, and rows with equal keys stay together.
    """
    count = rows.count()
    return rows if count <= most else rows.where(F.pmod(F.xxhash64(*keys), F.lit(1 << 40)) < int((1 << 40) * most / count))


def train_toxicity(labelled: DataFrame, landmarks: int = 320, words: int = 8_000, most_documents: int = 20_000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from documents labelled 0 or 1; rows with a NULL label are left out.

    At most about ``most_documents`` labelled rows are used, drawn by a hash of their ids.  Every word of
    theirs is a labelled example: harmful if it occurs in toxic documents far more often than
    chance allows, harmless if it is as common in the others.  Harmful words are also learnt with a letter
    put in.  The most telling harmful and most common
    harmless words are the landmarks of a Nyström map of the string kernel, on which the machine is
    trained; harmless words that it takes for harmful are then added to the examples and it is
    trained again.  Because the map is linear in subsequences, the machine becomes one weight per
    subsequence.  Without both labels, every text scores the share of toxic documents.
    """
    rows = drawn_by_hash(labelled.where(F.col(label_col).isin(0, 1)), most_documents, id_col)
    rows = checkpointed(rows.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic")))
    n = dict(rows.groupBy("toxic").count().collect())
    toxic, clean = n.get(1, 0), n.get(0, 0)
    if not toxic or not clean:
        rate = (toxic + 1) / (toxic + clean + 2)
        return ToxicityModel(np.zeros(_LETTERS**3, np.float32), 0.0, np.array([0.0] * _SHAPES + [np.log(rate / (1 - rate))]))
    plain = F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\s]", "")
    seen = rows.select("toxic", F.explode(F.array_distinct(F.split(plain, r"\s+"))).alias("word")).where("word <> ''")
    seen = seen.groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    rate = (F.col("bad") + F.col("good")) / (toxic + clean)
    lift = (F.col("bad") / toxic - F.col("good") / clean) / F.sqrt(rate * (1 - rate + 1e-9) * (1 / toxic + 1 / clean))
    seen = checkpointed(seen.withColumn("lift", lift))
    purer = F.col("bad") / toxic > 4 * F.col("good") / clean
    telling = seen.where((F.col("lift") > 4) & (F.col("bad") > 2) & purer)
    harmful = {r["word"]: r["bad"] for r in telling.orderBy(F.desc("lift"), "word").limit(words).collect()}
    examples = with_inserted_letters(harmful, words // 2)
    harmless = seen.where((F.col("lift") < 1) & (F.col("good") > 0))
    common = {r["word"]: r["good"] for r in harmless.orderBy(F.desc("good"), "word").limit(words // 2).collect()}
    rare = {r["word"]: r["good"] for r in harmless.orderBy(F.xxhash64("word")).limit(words // 2).collect()}
    points = (list(harmful)[: landmarks // 2] + list(common))[:landmarks]
    mapped = [word_map(p) for p in points]
    used = np.array(sorted({code for m in mapped for code in m}))
    maps = np.array([[m.get(code, 0.0) for code in used.tolist()] for m in mapped], np.float32)
    values, vectors = np.linalg.eigh((maps @ maps.T).astype(float))
    kept = values > 1e-4
    root = vectors[:, kept] / np.sqrt(values[kept])

    def spread(some: np.ndarray) -> np.ndarray:
        weights = np.zeros(_LETTERS**3, np.float32)
        weights[used] = some
        return weights

    def fitted(good: dict[str, int]) -> tuple[np.ndarray, float]:
        codes = letter_codes(" ".join([*examples, *good]))
        near = np.column_stack([word_values(codes, spread(m)) for m in maps]) @ root
        y = np.concatenate([np.ones(len(examples)), -np.ones(len(good))])
        cost = np.sqrt(np.array([*examples.values(), *good.values()], float))
        cost[y > 0] *= cost[y < 0].sum() / max(1.0, cost[y > 0].sum())
        w = _support_vector_machine(near, y, _COST * cost)
        return spread(maps.T @ (root @ w[:-1])), float(w[-1])

    good = common | rare
    weights, offset = fitted(good)
    first, first_offset = weights, offset

    @F.pandas_udf("double")
    def taken_for_harmful(some: pd.Series) -> pd.Series:
        return pd.Series(word_values(letter_codes(" ".join(some)), first) + first_offset, dtype="float64")

    hard = harmless.select("word", "good", taken_for_harmful("word").alias("value")).orderBy(F.desc("value"), "word").limit(words // 2)
    weights, offset = fitted(good | {r["word"]: r["good"] for r in hard.collect()})
    model = ToxicityModel(weights, offset, np.zeros(_SHAPES + 1))

    @F.pandas_udf("array<double>")
    def shapes(texts: pd.Series) -> pd.Series:
        return pd.Series(list(model.shapes([t or "" for t in texts])))

    known = rows.select("toxic", shapes("text").alias("x")).toPandas()
    return ToxicityModel(weights, offset, _logistic(np.stack(known["x"]), known["toxic"].to_numpy(float)))
