"""Document quality from two views that teach each other.

One classifier reads what a text says and how it is written, the other only what is known about the
page: its language, source and length. Both start from labelled documents. In each round, each view
labels every unlabelled document that it is sure of, and the other view learns from them. In the end
both are calibrated on labelled documents held back from training, and their evidence is added up.

A view is a ridge regression, so all that it needs to know about its documents is how often each two of
their features occur together. These sums are built inside the tasks and have the same size for any
number of documents: no document is left out of a round, and only sums reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kibble.llm.scratch import stored
from kibble.llm.text import words

#: Bound on the labelled documents that calibrate the views; they are one in ``HELD`` of all labelled ones.
CALIBRATION_ROWS, HELD = 2000, 5
BUCKETS = 512
ROUNDS = 3
#: Probability from which a view is sure of a label.
SURE = 0.95
KEEP_FROM = 0.5
PENALTY = 1e-4
#: Tasks that add up what all others found.
ADDERS = 8
#: Buckets of the page view: language, source, and length in powers of two.
LANGUAGES, SOURCES, LENGTHS = 32, 256, 40
VIEWS = {"words": BUCKETS, "page": LANGUAGES + SOURCES + LENGTHS}


def text_buckets(text: Column) -> Column:
    """Buckets of a text's words and of their shapes: runs of small letters, capitals and digits."""
    shape = F.regexp_replace(F.regexp_replace(text, r"\p{Ll}+", "a"), r"\p{Lu}{2,}", "AA")

    def bucket(seed: int):
        return lambda word: F.pmod(F.xxhash64(F.lit(seed), word), F.lit(BUCKETS)).cast("int")

    return F.concat(F.transform(words(F.lower(text)), bucket(1)), F.transform(words(shape), bucket(2)))


def page_buckets(lang: Column, source: Column, size: Column) -> Column:
    """One bucket each for language, source and length; NULL has its own."""
    length = F.least(F.floor(F.log2(F.greatest(F.coalesce(size, F.lit(0)), F.lit(0)) + 1)), F.lit(LENGTHS - 1))
    return F.array(F.pmod(F.xxhash64(lang), F.lit(LANGUAGES)).cast("int"),
                   (F.pmod(F.xxhash64(source), F.lit(SOURCES)) + LANGUAGES).cast("int"),
                   (length + LANGUAGES + SOURCES).cast("int"))


@dataclass(frozen=True)
class View:
    """A linear model over the shares of buckets, with its calibration."""

    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def evidence(self, shares: np.ndarray) -> np.ndarray:
        """Calibrated log odds."""
        return self.slope * (shares @ self.weights[:-1] + self.weights[-1]) + self.shift


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def together(shares: np.ndarray) -> np.ndarray:
    """Sums of products of each two features; the last feature is 1, so the last row has plain sums."""
    rows = np.hstack([shares, np.ones((len(shares), 1))])
    return rows.T @ rows


def fit(good: np.ndarray, bad: np.ndarray) -> View:
    """Ridge regression from the sums of good and of bad documents."""
    sums, difference = good + bad, good[-1] - bad[-1]
    count = sums[-1, -1]
    # The floor keeps rare buckets, which are mostly noise, from weighing as much as common ones.
    scale = np.append(np.sqrt(np.diag(sums)[:-1] / count) + 0.03, 1.0)
    inner = sums / count / np.outer(scale, scale) + PENALTY * np.eye(len(scale))
    return View(np.linalg.solve(inner, difference / count / scale) / scale)


def calibrate(view: View, shares: np.ndarray, good: np.ndarray) -> View:
    """Fit the slope and shift of a view's log odds to held-back labels, by Newton's method."""
    x = np.column_stack([shares @ view.weights[:-1] + view.weights[-1], np.ones(len(good))])
    line = np.zeros(2)
    for _ in range(30):
        chance = _sigmoid(x @ line)
        slope = x.T @ (chance - good) + 0.1 * line
        line = line - np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + 0.1 * np.eye(2), slope)
    return View(view.weights, *map(float, line))


def packed_shares(buckets: pa.ListArray, size: int) -> pa.Array:
    """Per row, the share of each of ``size`` buckets, in a short form that ``shares_of`` reads.

    These rows are shuffled and stored. Counts of one or two bytes tell the same as shares and take less
    room; only where a bucket occurs more often do the shares stand themselves, as 32-bit floats.
    """
    lengths = np.diff(buckets.offsets.to_numpy())
    at = np.repeat(np.arange(len(lengths)), lengths) * size + buckets.flatten().to_numpy()
    rows = []
    for counts in np.bincount(at, minlength=len(lengths) * size).reshape(-1, size):
        short = np.min_scalar_type(counts.max())
        rows.append((counts.astype(short) if short.itemsize <= 2 else (counts / counts.sum()).astype(np.float32)).tobytes())
    return pa.array(rows, pa.binary())


def shares_of(packed: pa.Array, size: int) -> np.ndarray:
    """Per row, the share of each bucket: from counts of one or two bytes, or as 32-bit floats."""
    kinds = {1: np.uint8, 2: np.uint16, 4: np.float32}
    rows = [np.frombuffer(row, kinds[len(row) // size]) for row in packed.to_pylist()]
    shares = np.array(rows, float).reshape(-1, size)
    counted = np.array([row.dtype != np.float32 for row in rows], bool)
    shares /= np.where(counted, np.maximum(shares.sum(axis=1), 1), 1)[:, None]
    return shares.astype(np.float32).astype(float)


def _features(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``blank``, and both views' shares in their short form."""
    raw = docs.select("doc_id", text_buckets(F.coalesce("text", F.lit(""))).alias("words"),
                      page_buckets(F.col("lang"), F.col("source"), F.col("n_chars")).alias("page"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):  # bounds what one step holds
                part = batch.slice(at, 1024)
                views = [packed_shares(part[view], size) for view, size in VIEWS.items()]
                blank = pa.array(np.diff(part["words"].offsets.to_numpy()) == 0)
                yield pa.RecordBatch.from_arrays([part["doc_id"], blank, *views], ["doc_id", "blank", *VIEWS])

    return raw.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, blank boolean, "
                               "words binary, page binary")


def class_sums(features: DataFrame, teachers: dict[str, View] | None = None) -> dict[tuple[str, int], np.ndarray]:
    """``together`` of each view's good (1) and bad (0) documents.

    Without ``teachers`` these are the rows by their label ``good``. With them, a view gets every row
    that the other view is sure of.
    """
    keys = [(view, label) for view in VIEWS for label in (1, 0)]

    def empty() -> dict[tuple[str, int], np.ndarray]:
        return {(view, label): np.zeros((VIEWS[view] + 1,) * 2) for view, label in keys}

    def packed(sums: dict[tuple[str, int], np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([k[0] for k in keys]), pa.array([k[1] for k in keys], pa.int32()),
                                           pa.array([sums[k].tobytes() for k in keys])], ["view", "label", "sums"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = empty()
        for batch in batches:
            shares = {view: shares_of(batch[view], size) for view, size in VIEWS.items()}
            for pupil, other in (("words", "page"), ("page", "words")):
                if teachers is None:
                    good = batch["good"].to_numpy(zero_copy_only=False)
                else:
                    good = _sigmoid(teachers[other].evidence(shares[other]))
                for label, chosen in ((1, good >= SURE), (0, good <= 1 - SURE)):
                    sums[pupil, label] += together(shares[pupil][chosen])
        yield packed(sums)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = empty()
        for batch in batches:
            for row in batch.to_pylist():
                key = row["view"], row["label"]
                sums[key] += np.frombuffer(row["sums"]).reshape(sums[key].shape)
        yield packed(sums)

    schema = "view string, label int, sums binary"
    total = empty()
    for row in features.mapInArrow(build, schema).repartition(ADDERS).mapInArrow(add, schema).toLocalIterator():
        key = row["view"], row["label"]
        total[key] += np.frombuffer(bytes(row["sums"])).reshape(total[key].shape)
    return total


def co_train(features: DataFrame) -> tuple[dict[str, View], float] | None:
    """Both views and the log odds of good documents overall; None without labels of both kinds.

    ``features`` has ``good`` (1, 0, or NULL for unlabelled rows) besides the columns of ``_features``.
    """
    known, free = features.where("good is not null"), features.where("good is null")
    order = F.xxhash64(F.lit(3), "doc_id")
    for held in (F.pmod(order, F.lit(HELD)) == 0, F.lit(True)):  # too few labels to hold some back: use all twice
        rows = known.where(held).orderBy(order, "good").limit(CALIBRATION_ROWS).select("good", *VIEWS).toArrow().combine_chunks()
        good = rows["good"].to_numpy()
        if {0.0, 1.0} <= set(good):
            break
    else:
        return None
    shares = {view: shares_of(rows[view], size) for view, size in VIEWS.items()}
    labelled = class_sums(known.where(~held))
    if any(labelled["words", label][-1, -1] == 0 for label in (1, 0)):
        labelled = class_sums(known)

    def learned(sums: dict[tuple[str, int], np.ndarray]) -> dict[str, View]:
        return {v: calibrate(fit(sums[v, 1], sums[v, 0]), shares[v], good) for v in VIEWS}

    views = learned(labelled)
    for _ in range(ROUNDS):
        taught = class_sums(free, views)
        # Taught documents count in full up to the number of labelled ones of their class, then less each.
        views = learned({k: own + taught[k] * min(1.0, own[-1, -1] / max(1.0, taught[k][-1, -1]))
                         for k, own in labelled.items()})
    n_good, n_bad = (labelled["words", label][-1, -1] for label in (1, 0))
    return views, float(np.log((n_good + 1) / (n_bad + 1)))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``text_score``, ``page_score``, ``quality`` (probabilities) and ``kept``.

    ``docs`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; ``labels`` has ``doc_id``
    and ``quality`` (1 good, 0 bad; of several labels the worst counts). Every row of ``docs`` is scored,
    rows with equal or NULL ids each by themselves. NULL and blank texts have no content to judge and
    aren't kept. Without labels of both kinds all other documents are kept.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(
        F.min("quality").cast("double").alias("good"))
    features = stored(_features(docs).join(known, "doc_id", "left"), "quality-features")
    trained = co_train(features)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = [np.zeros(batch.num_rows)] * 2
            prior = 0.0
            if trained:
                views, prior = trained
                odds = [views[view].evidence(shares_of(batch[view], size)) for view, size in VIEWS.items()]
            # Each view's log odds hold the overall odds, which must count once.
            quality = _sigmoid(odds[0] + odds[1] - prior)
            kept = ~batch["blank"].to_numpy(zero_copy_only=False) & (quality >= KEEP_FROM)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, (_sigmoid(odds[0]), _sigmoid(odds[1]), quality, kept))],
                ["doc_id", "text_score", "page_score", "quality", "kept"])

    return features.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_score double, "
                                    "page_score double, quality double, kept boolean")
