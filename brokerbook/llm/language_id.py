"""Language identification using a small byte-level convolutional network.

Each text is split into fixed-length windows. Filters of several widths are convolved over each window's byte
embeddings, followed by max pooling and a softmax layer. The predicted language is the one with the highest mean
probability across the text's windows, weighted by window length.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerbook.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    rebatch_texts,
)
from brokerbook.llm.corpus import hash_fraction, text_or_empty

UNDETERMINED = "und"
MAX_EXAMPLES = 8_000
EXCERPT_CHARS = 1024

_WINDOW_BYTES = 128
_PADDING_ID = 256
_EMBEDDING_DIM = 8
# Filter widths: twelve filters each of 1, 2, 3 and 5 bytes.
_FILTER_WIDTHS = np.repeat([1, 2, 3, 5], 12)
_MAX_FILTER_WIDTH = int(_FILTER_WIDTHS.max())
_WINDOWS_PER_BATCH = 48
_LEARNING_RATE = 0.02


@dataclass(frozen=True)
class LanguageModel:
    """Byte-level CNN language classifier.

    Each column of `filters` spans `_MAX_FILTER_WIDTH` byte embeddings and is zero beyond that filter's own width.
    """

    languages: list[str]
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, languages: list[str], rng: np.random.Generator
    ) -> "LanguageModel":
        def init_weights(scale: float, *shape: int) -> np.ndarray:
            return scale * rng.standard_normal(shape, np.float32)

        filters = (
            init_weights(0.2, _MAX_FILTER_WIDTH * _EMBEDDING_DIM, len(_FILTER_WIDTHS))
            * _filter_mask()
        )
        output_layer = init_weights(
            0.05, len(_FILTER_WIDTHS), len(languages)
        ), init_weights(0, len(languages))
        return cls(
            languages,
            init_weights(0.5, _PADDING_ID + 1, _EMBEDDING_DIM),
            filters,
            init_weights(0, len(_FILTER_WIDTHS)),
            *output_layer,
        )

    @property
    def weights(self) -> tuple[np.ndarray, ...]:
        return (
            self.embeddings,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per language."""
        data, lengths = flatten_bytes(texts)
        window_counts = np.maximum(1, -(-lengths // _WINDOW_BYTES))
        text_indices = lengths_to_parent_indices(window_counts)
        window_offsets = concat_ranges(0, window_counts) * _WINDOW_BYTES
        sizes = np.minimum(lengths[text_indices] - window_offsets, _WINDOW_BYTES)
        windows = _extract_windows(
            _pad_bytes(data),
            lengths_to_offsets(lengths)[text_indices] + window_offsets,
            sizes,
        )
        batches = np.array_split(windows, -(-len(windows) // _WINDOWS_PER_BATCH))
        window_probs = np.concatenate([self.classify(batch) for batch in batches])
        sums = np.add.reduceat(
            window_probs * np.maximum(sizes, 1)[:, None],
            lengths_to_offsets(window_counts)[:-1],
        )
        return sums / sums.sum(axis=1, keepdims=True)

    def classify(self, windows: np.ndarray) -> np.ndarray:
        """Return the language probabilities for each window."""
        _, activations = self._convolve(windows)
        return self._softmax(self._pool(activations))

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the gradients of the mean cross-entropy loss, in the same order as `weights`.

        Because of max pooling, gradients flow only through the position of each filter's maximum activation.
        """
        patches, activations = self._convolve(windows)
        features = self._pool(activations)
        rows = np.arange(len(labels))
        grad_logits = self._softmax(features)
        grad_logits[rows, labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = (grad_logits @ self.output.T) * (features > 0)
        max_patches = patches[activations.argmax(axis=0), rows[:, None]]
        inputs = self.embeddings[max_patches].reshape(*grad_pooled.shape, -1)
        grad_embeddings = np.zeros_like(self.embeddings)
        np.add.at(
            grad_embeddings,
            max_patches.ravel(),
            (grad_pooled[:, :, None] * self.filters.T).reshape(-1, _EMBEDDING_DIM),
        )
        grad_filters = np.einsum("wfi,wf->if", inputs, grad_pooled) * _filter_mask()
        return (
            grad_embeddings,
            grad_filters,
            grad_pooled.sum(axis=0),
            features.T @ grad_logits,
            grad_logits.sum(axis=0),
        )

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input byte patches and the filter activations, both indexed by position and window."""
        patches = sliding_window_view(windows.T, _MAX_FILTER_WIDTH, axis=0)
        inputs = self.embeddings.take(patches, axis=0).reshape(-1, len(self.filters))
        return patches, (inputs @ self.filters).reshape(*patches.shape[:2], -1)

    def _pool(self, activations: np.ndarray) -> np.ndarray:
        return np.maximum(activations.max(axis=0) + self.filter_bias, 0)

    def _softmax(self, features: np.ndarray) -> np.ndarray:
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_language_model(
    labelled: DataFrame, max_examples: int = MAX_EXAMPLES, steps: int = 800
) -> LanguageModel:
    """Train on rows with a non-null `lang` and a letter in their text. If there are none, every prediction is `und`.

    Training uses a sample of up to `max_examples` documents, stratified equally by language. Each contributes an
    excerpt of `EXCERPT_CHARS` characters from a pseudorandom offset. Sampling is deterministic for the same input rows.
    """
    sample = _sample_examples(labelled, max_examples)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(0)
    model = LanguageModel.untrained(list(languages), rng)
    if len(languages) > 1:
        _fit(
            model,
            _training_batches(sample["excerpt"].combine_chunks(), labels, rng),
            steps,
        )
    return model


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and its probability (`score`) per row. Texts with no letters get `und` and 0."""

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in rebatch_texts(batches):
            probs = model.probabilities(texts)
            predicted_langs = pa.array(model.languages).take(probs.argmax(axis=1))
            yield pa.StructArray.from_arrays(
                [predicted_langs, probs.max(axis=1)], ["lang_pred", "score"]
            )

    prediction = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    if model.languages:
        prediction = F.when(_has_letter(), predict(text_or_empty())).otherwise(
            prediction
        )
    return documents.select("doc_id", prediction.alias("prediction")).select(
        "doc_id", "prediction.*"
    )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _sample_examples(labelled: DataFrame, max_examples: int) -> pa.Table:
    text = text_or_empty()
    start = (
        F.floor(
            hash_fraction(text, "doc_id")
            * F.greatest(F.length(text) - EXCERPT_CHARS, F.lit(0))
        )
        + 1
    )
    eligible = labelled.filter(F.col("lang").isNotNull() & _has_letter()).select(
        F.col("lang").cast("string"),
        hash_fraction("doc_id", text).alias("draw"),
        F.substr(text, start.cast("int"), F.lit(EXCERPT_CHARS)).alias("excerpt"),
    )
    lang_counts = (
        eligible.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(max_examples)
        .toArrow()
    )
    quota = max_examples / max(len(lang_counts), 1)
    with_counts = eligible.join(
        F.broadcast(labelled.sparkSession.createDataFrame(lang_counts)), "lang"
    )
    sampled = with_counts.withColumn("place", F.col("draw") * F.col("count")).filter(
        F.col("place") < quota
    )
    return (
        sampled.orderBy("place", "lang", "excerpt")
        .limit(max_examples)
        .select("lang", "excerpt")
        .toArrow()
    )


def _training_batches(
    excerpts: pa.Array, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield class-balanced batches of random windows and labels. Some windows are short, like a text's last window."""
    data, lengths = flatten_bytes(excerpts)
    data = _pad_bytes(data)
    offsets = lengths_to_offsets(lengths)
    sample_weights = lengths / np.bincount(labels, lengths)[labels]
    while True:
        rows = rng.choice(
            len(labels), _WINDOWS_PER_BATCH, p=sample_weights / sample_weights.sum()
        )
        sizes = np.minimum(
            rng.integers(_WINDOW_BYTES // 8, 3 * _WINDOW_BYTES, len(rows)),
            np.minimum(lengths[rows], _WINDOW_BYTES),
        )
        yield _extract_windows(
            data, offsets[rows] + rng.integers(lengths[rows] - sizes + 1), sizes
        ), labels[rows]


def _fit(
    model: LanguageModel, batches: Iterator[tuple[np.ndarray, np.ndarray]], steps: int
) -> None:
    """Train the model in place using Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in model.weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weight, m, v, gradient in zip(
            model.weights,
            first_moments,
            second_moments,
            model.gradients(*next(batches)),
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)


def _filter_mask() -> np.ndarray:
    return (
        np.arange(_MAX_FILTER_WIDTH * _EMBEDDING_DIM)[:, None]
        < _FILTER_WIDTHS * _EMBEDDING_DIM
    )


def _pad_bytes(data: np.ndarray) -> np.ndarray:
    return np.pad(data, (0, _WINDOW_BYTES + _MAX_FILTER_WIDTH))


def _extract_windows(
    padded: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return one row of bytes per window, right-padded so that the widest filter can be applied at the last byte."""
    width = _WINDOW_BYTES + _MAX_FILTER_WIDTH - 1
    return np.where(
        np.arange(width) < sizes[:, None],
        sliding_window_view(padded, width)[starts],
        np.int16(_PADDING_ID),
    )
