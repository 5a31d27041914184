"""Quality classifier using pooled word vectors, a two-layer network and temperature scaling."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from trackcast.functions.arrays import from_matrix, to_matrix
from trackcast.llm.frames import sanitize_text
from trackcast.llm.labelled import fit_calibration, sample_labelled_docs, sigmoid
from trackcast.llm.network import Network
from trackcast.llm.word_vectors import WordVectors
from trackcast.llm.words import iter_chunk_slices

# Every fifth labelled text is held out from network training to calibrate the temperature.
_CALIBRATION_EVERY = 5
_TEMPERATURE_BOUNDS = (0.2, 5.0)


@dataclass(frozen=True)
class QualityModel:
    vectors: WordVectors
    network: Network
    temperature: float

    def score(
        self, docs: DataFrame, text_col: str = "text", out: str = "score"
    ) -> DataFrame:
        """Add the predicted probability of label 1 for each full text, without a shuffle.

        The score depends only on the text, so duplicate rows get the same score. Null text is
        treated as empty. An existing ``out`` column is replaced, and empty input returns no rows.
        """
        broadcast_table = docs.sparkSession.sparkContext.broadcast(self.vectors.table)
        network = self.network
        temperature = self.temperature

        @arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            vectors = WordVectors(broadcast_table.value)
            logits = [
                network.logits(vectors.pool(texts[chunk]))
                for chunk in iter_chunk_slices(texts)
            ]
            return pa.array(sigmoid(np.concatenate([[], *logits]) / temperature))

        # Mark as nondeterministic so a score filter is not pushed down, which would duplicate the UDF.
        return docs.withColumn(
            out, predict_probability.asNondeterministic()(sanitize_text(text_col))
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_labelled_rows: int = 40_000,
    slots: int = 32_768,
    dimensions: int = 64,
    hidden_units: int = 32,
    training_steps: int = 2_000,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit word vectors on all ``docs`` and train the network on those that have ``labels``.

    At most ``max_labelled_rows`` labelled rows are used, and only their pooled vectors are
    collected to the driver. Null labels are ignored. With a single class, all scores are biased
    towards it; with no labels, all scores are 0.5.
    """
    vectors = WordVectors.fit(
        docs.select(sanitize_text(text_col).alias("text")), slots, dimensions, seed
    )
    broadcast_table = docs.sparkSession.sparkContext.broadcast(vectors.table)

    @arrow_udf("array<double>")
    def pool_vectors(texts: pa.Array) -> pa.Array:
        local_vectors = WordVectors(broadcast_table.value)
        return from_matrix(
            np.vstack(
                [local_vectors.pool(texts[chunk]) for chunk in iter_chunk_slices(texts)]
            )
        )

    sample = (
        sample_labelled_docs(
            docs, labels, label_col, max_labelled_rows, id_col, text_col
        )
        .select(
            "label",
            xxhash64("text").alias("digest"),
            pool_vectors("text").alias("inputs"),
        )
        .toArrow()
        .sort_by([("label", "ascending"), ("digest", "ascending")])
    )
    broadcast_table.destroy()
    features = to_matrix(sample["inputs"], vectors.pooled_width)
    targets = sample["label"].to_numpy()

    # Numbering distinct texts in label order stratifies the split and keeps duplicates together.
    text_rank = np.cumsum(np.diff(sample["digest"].to_numpy(), prepend=0) != 0)
    is_holdout = text_rank % _CALIBRATION_EVERY == 0
    network = Network.fit(
        features[~is_holdout], targets[~is_holdout], hidden_units, training_steps, seed
    )
    (slope,) = fit_calibration(
        network.logits(features[is_holdout])[:, None], targets[is_holdout], [1.0]
    )
    min_temp, max_temp = _TEMPERATURE_BOUNDS
    return QualityModel(
        vectors, network, float(1 / np.clip(slope, 1 / max_temp, 1 / min_temp))
    )
