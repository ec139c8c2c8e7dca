"""Document quality classifier: logistic regression on hashed word n-grams, trained with FTRL.

Training uses FTRL-Proximal (follow-the-regularised-leader; McMahan et al., 2013). Its updates are
sequential, so the examples are partitioned into shards: in every epoch each shard trains from the same
broadcast state, and Spark averages the updates. Only the fixed-size model state is collected to the driver.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, pmod, xxhash64

from stintwise.llm.arrow import elementwise, iter_tuples, with_computed_fields
from stintwise.llm.words import ngram_hashes, to_utf8, word_hashes
from stintwise.llm.workspace import workspace

_SHARD_EXAMPLES = 5_000
_REPEATED_WORD_HASH = word_hashes([b"the same again"])[0]
_WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.ascii_lowercase + string.digits).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"a" * 26 + b"0" * 10 + b"a" * 128,
)


@dataclass(frozen=True)
class Features:
    """Feature hasher that maps n-grams of up to `order` words to 2^`bits` slots, plus one for the intercept.

    N-grams are built from both raw words and word shapes (`Word,` becomes `Aa,`), which generalise to
    unseen words. A word that repeats the previous one gets a special shape. Each feature value is the
    square root of the slot's relative n-gram frequency, which normalises for document length.
    """

    order: int = 2
    bits: int = 20

    @property
    def size(self) -> int:
        return 2**self.bits + 1

    def of(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse feature vector for `text` as (slot indices, values)."""
        char_classes = np.frombuffer(text.translate(_WORD_SHAPE_TABLE), np.uint8)
        words = word_hashes(text.split())
        shapes = ~word_hashes(
            char_classes[np.diff(char_classes, prepend=np.uint8(32)) != 0]
            .tobytes()
            .split()
        )
        shapes[1:][words[1:] == words[:-1]] = _REPEATED_WORD_HASH
        ngrams = np.concatenate(
            [
                ngram_hashes(hashes, n + 1)
                for hashes in (words, shapes)
                for n in range(self.order)
            ]
        )
        slots, counts = np.unique(
            (ngrams >> (64 - self.bits)).astype(np.int32), return_counts=True
        )
        values = np.sqrt(counts / max(len(ngrams), 1))
        return np.append(slots, np.int32(2**self.bits)), np.append(values, 1).astype(
            np.float32
        )


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser.

    Each weight's learning rate is `alpha` / (`beta` + the L2 norm of its past gradients).
    """

    alpha: float = 8.0
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the adjusted gradient sums `z` and the sums of squared gradients `n`."""
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(
        self,
        z: np.ndarray,
        n: np.ndarray,
        slots: np.ndarray,
        values: np.ndarray,
        label: float,
    ) -> None:
        """Update `z` and `n` in place with one example."""
        old_n = n[slots]
        weights = self.weights(z[slots], old_n)
        gradient = (_sigmoid(weights @ values) - label) * values.astype(np.float64)
        n[slots] = new_n = old_n + gradient**2
        z[slots] += gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights


@dataclass(frozen=True)
class QualityModel:
    """Trained logistic regression model with one weight per feature slot."""

    features: Features
    weights: np.ndarray

    def score(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add or replace a `score` column with the predicted probability of label 1.

        Each text is scored in full and independently, without a shuffle. Null or empty texts are scored
        using only the intercept.
        """
        features = self.features
        weights = documents.sparkSession.sparkContext.broadcast(self.weights)

        def predict_probability(content: bytes) -> tuple[float]:
            slots, values = features.of(content)
            return (_sigmoid(weights.value[slots] @ values),)

        return with_computed_fields(
            documents,
            to_utf8(text),
            pa.schema({"score": pa.float64()}),
            elementwise(predict_probability),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet directory."""
        row = (
            self.features.order,
            self.features.bits,
            self.weights.astype("<f8").tobytes(),
        )
        spark.createDataFrame([row], "`order` int, bits int, weights binary").coalesce(
            1
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by `save`."""
        order, bits, weights = spark.read.parquet(path).first()
        return cls(Features(order, bits), np.frombuffer(weights, "<f8"))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 50_000,
    epochs: int = 5,
    features: Features = Features(),
    ftrl: Ftrl = Ftrl(),
) -> QualityModel:
    """Train a model to predict the binary `label` column of `labels` from document `text`, joined on `doc_id`.

    At most `max_examples` labelled documents are sampled by a hash of their id, so the model does not
    depend on the cluster. Null ids and labels that are null or neither 0 nor 1 are ignored. If a document
    has conflicting labels, their mean is used; if it has several texts, the lexicographically smallest
    is used. With no training examples, every score is 0.5.
    """
    z = np.zeros(features.size)
    n = np.zeros(features.size)
    valid_labels = labels.select(
        "doc_id", col(label).try_cast("double").alias("label")
    ).filter("label IN (0, 1)")
    mean_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .join(documents, "doc_id", "semi")
    )
    sampled_labels = (
        mean_labels.withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw", "doc_id")
        .limit(max_examples)
    )

    with workspace(documents.sparkSession) as work:
        sampled_labels = work.table(sampled_labels)
        num_shards = math.ceil(sampled_labels.count() / _SHARD_EXAMPLES)
        if num_shards:
            texts = documents.select("doc_id", "text").join(
                broadcast(sampled_labels), "doc_id"
            )
            examples = work.table(_build_examples(texts, features, num_shards))
            for epoch in range(epochs):
                _train_epoch(examples, num_shards, epoch, ftrl, z, n)
    return QualityModel(features, ftrl.weights(z, n))


def _build_examples(texts: DataFrame, features: Features, num_shards: int) -> DataFrame:
    deduplicated = texts.groupBy("draw", "label").agg(F.min("text").alias("text"))
    encode_features = elementwise(
        lambda text: [array.tobytes() for array in features.of(text)]
    )
    vectors = with_computed_fields(
        deduplicated,
        to_utf8("text"),
        pa.schema({"slots": pa.binary(), "values": pa.binary()}),
        encode_features,
    )
    return vectors.drop("text").withColumn("shard", pmod("draw", lit(num_shards)))


def _train_epoch(
    examples: DataFrame,
    num_shards: int,
    epoch: int,
    ftrl: Ftrl,
    z: np.ndarray,
    n: np.ndarray,
) -> None:
    """Run one training pass over each shard and add the mean deltas to `z` and `n` in place."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast((z, n))

    def train_shard(shard: pa.Table) -> pa.Table:
        initial_z, initial_n = broadcast_state.value
        local_z = initial_z.copy()
        local_n = initial_n.copy()
        rows = list(iter_tuples(shard.sort_by("draw"), "slots", "values", "label"))
        for index in np.random.default_rng(epoch).permutation(len(rows)):
            slots, values, label = rows[index]
            ftrl.learn(
                local_z,
                local_n,
                np.frombuffer(slots, np.int32),
                np.frombuffer(values, np.float32),
                label,
            )
        updated_slots = np.flatnonzero(local_z != initial_z)
        z_delta, n_delta = np.array(
            [local_z - initial_z, local_n - initial_n], np.float32
        )[:, updated_slots]
        return pa.table({"slot": updated_slots, "z": z_delta, "n": n_delta})

    by_shard = examples.repartition(num_shards, "shard").groupBy("shard")
    deltas = by_shard.applyInArrow(train_shard, "slot long, z float, n float")
    delta_sums = (
        deltas.groupBy("slot")
        .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
        .toArrow()
    )
    broadcast_state.destroy()
    slots = delta_sums["slot"].to_numpy()
    z[slots] += delta_sums["z"].to_numpy() / num_shards
    n[slots] += delta_sums["n"].to_numpy() / num_shards


def _sigmoid(margin: float) -> float:
    return 0.5 + 0.5 * math.tanh(margin / 2)
