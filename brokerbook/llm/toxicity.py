"""Toxicity scoring with two Kneser-Ney bigram models, one for toxic text and one for ordinary text.

A text's evidence is its per-word log-likelihood ratio between the toxic and ordinary models. Independently trained
models would differ by chance on every rare n-gram, and that noise would mask a few insults in a long text. Both models
therefore back off to shared counts: an n-gram uses class-specific counts only if it is significantly associated with
toxic text, and pooled counts otherwise. Rare words are further pooled by stem.

Spark counts words and bigrams over all labelled documents and estimates the full model as tables. Tasks keep the
entries with the highest document frequency in memory. The rest stay in tables and are looked up with joins.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brokerbook.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    rebatch_rows,
    run_starts,
    mix_hashes,
    rebatch_texts,
)
from brokerbook.llm.corpus import DOC, document_key, valid_utf8_text
from brokerbook.llm.weights import BatchMap, map_and_sum_weights
from brokerbook.llm.words import Words, alphanumeric_mask
from brokerbook.operators.joins import (
    broadcast_if_small,
    join_lookup,
    bloom_semi_join,
    bloom_anti_join,
)
from brokerbook.sources.location import Location
from brokerbook.sources.workspace import materialize, scratch_folder, scratch_scope

THRESHOLD = 0.7

# Token ids: the text boundary (start and end), a word whose stem is also out of vocabulary, then the vocabulary.
_BOUNDARY, _UNKNOWN, _FIRST_TERM = range(3)
_CLASS_NAMES = ("ordinary", "toxic")
_COUNT_COLUMNS = (*_CLASS_NAMES, "ordinary_docs", "toxic_docs")
_KEY_COUNT_COLUMNS = ("key", *_COUNT_COLUMNS, "surroundings")
_COUNT_BATCH_BYTES = 2**20
_EVIDENCE_UNIT = 0.02
_EVIDENCE_DECIMALS = 2
# Sizes in bits of the Bloom filter (a prime) and of one Spark bitmap.
_FILTER_BITS = 2**26 - 5
_BITMAP_BITS = 2**15


@dataclass(frozen=True)
class ModelSettings:
    """Frequency cutoff, per-task memory limits, and thresholds for associating an n-gram with toxic text.

    The model includes every word, stem and bigram found in at least `min_documents` documents. Tasks keep up to
    `max_terms` words and stems and `max_bigrams` bigrams in memory and join the rest; neither limit affects scores.
    An n-gram is toxicity-associated if the odds that a document containing it is toxic are at least `min_odds_ratio`
    times the baseline odds, and the log-likelihood ratio against chance is at least `min_surprise`.
    """

    max_terms: int = 1_000_000
    max_bigrams: int = 200_000
    min_documents: int = 4
    stem_chars: int = 5
    discount: float = 0.75
    min_odds_ratio: float = 12.0
    min_surprise: float = 8.0


@dataclass(frozen=True)
class Vocabulary:
    """Hashes of known words and stems: the top `terms` in memory, and any `others` in a `key`/`token` table."""

    terms: pd.Index
    stem_chars: int
    size: int
    others: DataFrame | None = None

    def for_tasks(self) -> "Vocabulary":
        return replace(self, others=None)

    def with_other_terms(self, df: DataFrame) -> DataFrame:
        """Add `other_terms`, the terms in each row's `text` that are not in memory. No-op if all terms are."""
        if self.others is None:
            return df
        task_vocabulary = self.for_tasks()

        @F.arrow_udf("array<long>")
        def find_missing_keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            alphabet = alphanumeric_mask()
            for texts in rebatch_texts(batches):
                hashes, counts = _hash_words_and_stems(
                    Words.of(texts, alphabet), task_vocabulary.stem_chars
                )
                is_missing = (
                    task_vocabulary.terms.get_indexer(hashes.ravel()).reshape(
                        hashes.shape
                    )
                    < 0
                )
                yield _select_keys_by_text(hashes, is_missing & is_missing[0], counts)

        keyed = df.withColumn("digest", F.unhex(F.sha2("text", 256)))
        lookup_keys = keyed.select(
            "digest",
            F.explode(F.array_distinct(find_missing_keys("text"))).alias("key"),
        )
        matched = join_lookup(
            bloom_semi_join(lookup_keys, self.others.select("key")),
            self.others,
            "key",
            "inner",
        )
        terms_by_digest = matched.groupBy("digest").agg(
            F.collect_set(F.struct("key", "token")).alias("other_terms")
        )
        joined = join_lookup(keyed, terms_by_digest, "digest").drop("digest")
        return joined.withColumn("other_terms", F.coalesce("other_terms", F.array()))

    def bigrams(
        self, words: Words, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bigrams encoded as integers, and each text's bigram count (its word count plus one)."""
        (word_hashes, stem_hashes), counts = _hash_words_and_stems(
            words, self.stem_chars
        )
        term_ids = self._tokens(word_hashes, batch)
        term_ids[term_ids == _UNKNOWN] = self._tokens(
            stem_hashes[term_ids == _UNKNOWN], batch
        )
        tokens = np.full(len(term_ids) + len(counts) + 1, _BOUNDARY)
        tokens[concat_ranges(lengths_to_offsets(counts + 1)[:-1] + 1, counts)] = (
            term_ids
        )
        return tokens[:-1] * self.size + tokens[1:], counts + 1

    def _tokens(self, keys: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
        indices = self.terms.get_indexer(keys)
        tokens = np.where(indices < 0, _UNKNOWN, indices + _FIRST_TERM)
        if "other_terms" in batch.schema.names:
            other_terms = (
                pa.RecordBatch.from_struct_array(batch["other_terms"].flatten())
                .to_pandas()
                .drop_duplicates()
            )
            tokens[indices < 0] = other_terms.set_index("key")["token"].reindex(
                keys[indices < 0], fill_value=_UNKNOWN
            )
        return tokens


@dataclass(frozen=True)
class KneserNey:
    """Bigram model with P(word | context) = `seen[bigram] + backoff[context] * continuation[word]`.

    `seen` ends with a sentinel 0, used for every bigram that is not in memory. `backoff` and `continuation` end with a
    sentinel 1, used for every token that is not in memory.
    """

    seen: np.ndarray
    backoff: np.ndarray
    continuation: np.ndarray

    def probabilities(
        self, bigram: np.ndarray, context: np.ndarray, word: np.ndarray
    ) -> np.ndarray:
        return self.seen[bigram] + self.backoff[context] * self.continuation[word]


@dataclass(frozen=True)
class Remainder:
    """Model entries that are not kept in memory: a `log_ratio` per `key` (a bigram or a negated token id).

    `bits` is a single-hash Bloom filter over the keys, which prunes most non-matching keys before the join.
    """

    table: DataFrame
    bits: np.ndarray

    @classmethod
    def of(cls, table: DataFrame) -> "Remainder | None":
        bit = F.pmod("key", _FILTER_BITS)
        bitmaps = (
            table.groupBy(F.floor(bit / _BITMAP_BITS))
            .agg(F.bitmap_construct_agg(bit % _BITMAP_BITS))
            .collect()
        )
        bits = np.zeros((_FILTER_BITS // _BITMAP_BITS + 1, _BITMAP_BITS // 8), np.uint8)
        for bucket, bitmap in bitmaps:
            bits[bucket] = np.frombuffer(bitmap, np.uint8)
        return cls(table, bits.ravel()) if bitmaps else None

    def added_to(
        self, df: DataFrame, map_batches: BatchMap, schema: StructType
    ) -> DataFrame:
        """Apply `map_batches`, then add the log ratios of each row's unresolved `keys` to its partial `log_ratio`."""
        weighted = map_and_sum_weights(
            df, map_batches, schema, self.table.withColumnRenamed("log_ratio", "weight")
        )
        return weighted.withColumn("log_ratio", F.col("log_ratio") + F.col("weight"))


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models and the logistic calibration that converts their evidence to a probability."""

    vocabulary: Vocabulary
    bigrams: pd.Index
    ordinary: KneserNey
    toxic: KneserNey
    remainder: Remainder | None = None
    slope: float = 0.0
    intercept: float = -np.inf

    def evidence(self, df: DataFrame) -> DataFrame:
        """Replace the `text` column with `evidence`, the log-likelihood ratio per token."""
        vocabulary = self.vocabulary.for_tasks()
        bigram_index = self.bigrams
        ordinary = self.ordinary
        toxic = self.toxic
        bits = self.remainder.bits if self.remainder else None
        passthrough_cols = df.drop("text").columns
        n_in_memory = len(vocabulary.terms) + _FIRST_TERM

        def sum_log_ratios(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            alphabet = alphanumeric_mask()
            for batch in rebatch_rows(batches, "text"):
                bigrams, counts = vocabulary.bigrams(
                    Words.of(batch["text"], alphabet), batch
                )
                positions, (context, word) = bigram_index.get_indexer(
                    bigrams
                ), np.divmod(bigrams, vocabulary.size)
                indices = (
                    positions,
                    np.minimum(context, n_in_memory),
                    np.minimum(word, n_in_memory),
                )
                log_ratios = np.log(
                    toxic.probabilities(*indices) / ordinary.probabilities(*indices)
                )
                needs_lookup = np.stack(
                    [
                        (positions < 0) & _might_contain(bigrams, bits),
                        word >= n_in_memory,
                    ]
                )
                lookup_keys = _select_keys_by_text(
                    np.stack([bigrams, -word]), needs_lookup, counts
                )
                columns = [
                    *batch.select(passthrough_cols).columns,
                    np.add.reduceat(log_ratios, lengths_to_offsets(counts)[:-1]),
                    counts,
                ]
                yield pa.record_batch(
                    [*columns, lookup_keys],
                    [*passthrough_cols, "log_ratio", "tokens", "keys"],
                )

        added_fields = StructType.fromDDL(
            "log_ratio double, tokens long, keys array<long>"
        )
        texts = self.vocabulary.with_other_terms(df)
        schema = StructType([*df[passthrough_cols].schema, *added_fields])
        sums = (
            self.remainder.added_to(texts, sum_log_ratios, schema)
            if self.remainder
            else texts.mapInArrow(sum_log_ratios, schema)
        )
        return sums.select(
            *passthrough_cols, (F.col("log_ratio") / F.col("tokens")).alias("evidence")
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Replace the `text` column with its toxicity `score`."""
        score = 1 / (
            1
            + F.exp(
                -(self.slope * _dampen_evidence(F.col("evidence")) + self.intercept)
            )
        )
        return self.evidence(df).withColumn("score", score).drop("evidence")


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, settings: ModelSettings = ModelSettings()
) -> ToxicityModel:
    """Train on documents whose `doc_id` has a non-null `toxic` in `labels`. Conflicting labels resolve to toxic.

    Training needs examples of both classes; otherwise the model scores every text as 0.
    """
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.bool_or(F.col("toxic").cast("boolean")).alias("is_toxic"))
        .dropna()
    )
    texts = bloom_semi_join(
        documents.select("doc_id", "text"), doc_labels.select("doc_id")
    )
    labelled = join_lookup(texts, broadcast_if_small(doc_labels), "doc_id", "inner")
    # Keep only the model tables after training. The examples and their counts are much larger.
    model_folder = scratch_folder(documents.sparkSession)
    with scratch_scope():
        examples = _materialize_compressed(
            labelled.select(valid_utf8_text().alias("text"), "is_toxic")
        )
        n_examples, n_toxic = examples.agg(F.count("*"), F.count_if("is_toxic")).first()
        leans_toxic = _leans_toxic((n_toxic + 0.5) / (n_examples + 1), settings)
        with scratch_scope():
            model = _build_ngram_model(examples, leans_toxic, settings, model_folder)
        return _calibrate(model, examples) if 0 < n_toxic < n_examples else model


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1) and `predicted` per row. An empty text is scored on its end token alone."""
    scored = model.score(documents.select("doc_id", valid_utf8_text().alias("text")))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns."""
    scored = model.score(
        documents.select(document_key(), valid_utf8_text().alias("text"))
    )
    toxic_keys = materialize(
        scored.filter(F.col("score") >= threshold).select(DOC).distinct()
    )
    keyed = documents.select(document_key(), F.struct("*").alias("row"))
    bloom_false_positives = join_lookup(
        bloom_semi_join(keyed, toxic_keys),
        broadcast_if_small(toxic_keys),
        DOC,
        "left_anti",
    )
    return bloom_false_positives.unionByName(bloom_anti_join(keyed, toxic_keys)).select(
        "row.*"
    )


def _might_contain(keys: np.ndarray, bits: np.ndarray | None) -> np.ndarray:
    if bits is None:
        return np.zeros(len(keys), bool)
    bit = keys % _FILTER_BITS
    return (bits[bit >> 3] >> (bit & 7) & 1).astype(bool)


def _select_keys_by_text(
    keys: np.ndarray, mask: np.ndarray, counts: np.ndarray
) -> pa.ListArray:
    """Group the keys selected by `mask` by text. `keys` is 2-D, with `counts[i]` columns for text `i`."""
    return to_list_array(
        keys.T[mask.T],
        np.diff(lengths_to_offsets(mask.sum(axis=0))[lengths_to_offsets(counts)]),
    )


def _hash_words_and_stems(
    words: Words, stem_chars: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a two-row array of word hashes and stem hashes, and each text's word count."""
    starts, ends, counts = words.spans()
    hashes = words.hashes(
        starts, np.stack([ends, np.minimum(ends, starts + stem_chars)])
    ).view(np.int64)
    hashes[1] = ~hashes[1]
    return hashes, counts


def _count(
    examples: DataFrame,
    extract_keys: Callable[[Words, pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Count occurrences and documents per `key` and class, pre-aggregating in each task before the shuffle.

    `surroundings` is a 64-bit sketch: each pair of neighbours that the key has in a toxic document sets one bit.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alphabet = alphanumeric_mask()
        for batch in rebatch_rows(batches, "text", _COUNT_BATCH_BYTES):
            sequences, counts = extract_keys(Words.of(batch["text"], alphabet), batch)
            doc_indices = lengths_to_parent_indices(counts)
            is_toxic = batch["is_toxic"].to_numpy(zero_copy_only=False)[doc_indices]
            yield from (
                _count_keys(keys, doc_indices, is_toxic)
                for keys in np.atleast_2d(sequences)
            )

    partial_counts = examples.mapInArrow(
        count_batches, ", ".join(f"{name} long" for name in _KEY_COUNT_COLUMNS)
    )
    sums = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    return partial_counts.groupBy("key").agg(
        *sums, F.bit_or("surroundings").alias("surroundings")
    )


def _count_keys(
    keys: np.ndarray, doc_indices: np.ndarray, is_toxic: np.ndarray
) -> pa.RecordBatch:
    codes, unique_keys = pd.factorize(keys)
    key_class_codes = codes + is_toxic * len(unique_keys)
    occurrences = np.sort(key_class_codes << 32 | doc_indices)
    unique_per_doc = occurrences[run_starts(occurrences)] >> 32
    counts = [
        np.bincount(values, minlength=2 * len(unique_keys))
        for values in (key_class_codes, unique_per_doc)
    ]

    prev_keys = np.roll(keys, 1) * (np.diff(doc_indices, prepend=-1) == 0)
    next_keys = np.roll(keys, -1) * (np.diff(doc_indices, append=-1) == 0)
    context_bits = np.zeros(len(unique_keys), np.uint64)
    np.bitwise_or.at(
        context_bits,
        codes[is_toxic],
        1 << mix_hashes((3 * prev_keys + next_keys)[is_toxic].view(np.uint64)) % 64,
    )
    columns = [
        unique_keys,
        *np.split(np.concatenate(counts), len(_COUNT_COLUMNS)),
        context_bits.view(np.int64),
    ]
    return pa.record_batch(columns, list(_KEY_COUNT_COLUMNS))


def _leans_toxic(toxic_prior: float, settings: ModelSettings) -> Column:
    """Test whether an n-gram is associated with toxic text, using a likelihood-ratio test on its document counts.

    The effective sample size is limited by the n-gram's distinct contexts, so duplicates of one text cannot dominate.
    """
    toxic = F.col("toxic_docs")
    ordinary = F.col("ordinary_docs")

    def log_ratio_term(observed: Column, prior: float) -> Column:
        return F.coalesce(
            observed * F.log(observed / (prior * (toxic + ordinary))), F.lit(0)
        )

    distinct_fraction = F.least(toxic, F.bit_count("surroundings")) / F.greatest(
        toxic, F.lit(1)
    )
    log_ratio = distinct_fraction * (
        log_ratio_term(toxic, toxic_prior) + log_ratio_term(ordinary, 1 - toxic_prior)
    )
    meets_odds_ratio = (
        toxic * (1 - toxic_prior) >= settings.min_odds_ratio * ordinary * toxic_prior
    )
    return meets_odds_ratio & (log_ratio >= settings.min_surprise)


def _find_frequent_keys(
    counts: DataFrame, leans_toxic: Column, settings: ModelSettings
) -> DataFrame:
    """Return keys that meet `min_documents`, with their `documents` count and toxicity-association flag `leans`."""
    doc_frequency = (F.col("ordinary_docs") + F.col("toxic_docs")).alias("documents")
    frequent = counts.filter(doc_frequency >= settings.min_documents)
    return frequent.select(
        "key", *_CLASS_NAMES, doc_frequency, leans_toxic.alias("leans")
    )


def _assign_token_ids(terms: DataFrame) -> tuple[DataFrame, int]:
    """Assign consecutive `token` ids by descending document frequency. Return the terms and the vocabulary size."""
    position_cols = {
        "part": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    sorted_terms = materialize(
        terms.orderBy(F.desc("documents"), "key")
        .select("key", "leans")
        .withColumns(position_cols)
    )
    offsets, vocab_size = {-1: 0}, _FIRST_TERM
    for partition_id, first_id, count in sorted(
        sorted_terms.groupBy("part").agg(F.min("place"), F.count("*")).collect()
    ):
        offsets[partition_id], vocab_size = vocab_size - first_id, vocab_size + count
    offset = F.map_from_arrays(F.lit([*offsets]), F.lit([*offsets.values()]))[
        F.col("part")
    ]
    return (
        sorted_terms.select("key", "leans", (F.col("place") + offset).alias("token")),
        vocab_size,
    )


def _materialize_compressed(df: DataFrame, folder: Location | None = None) -> DataFrame:
    """Write `df` as zstd-compressed Parquet and read it back. Uses a new scratch folder by default."""
    folder = folder or scratch_folder(df.sparkSession) / "rows"
    df.write.parquet(folder.path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def _build_ngram_model(
    examples: DataFrame,
    leans_toxic: Column,
    settings: ModelSettings,
    model_folder: Location,
) -> ToxicityModel:
    term_counts = _count(
        examples, lambda words, _: _hash_words_and_stems(words, settings.stem_chars)
    )
    terms, vocab_size = _assign_token_ids(
        _find_frequent_keys(term_counts, leans_toxic, settings)
    )
    n_in_memory = min(vocab_size, settings.max_terms + _FIRST_TERM)
    is_in_memory = F.col("token") < n_in_memory
    keys = terms.filter(is_in_memory).toArrow().sort_by("token")["key"].to_numpy()
    other_terms = (
        _materialize_compressed(
            terms.filter(~is_in_memory).drop("leans"), model_folder / "terms"
        )
        if n_in_memory < vocab_size
        else None
    )
    vocabulary = Vocabulary(
        pd.Index(keys), settings.stem_chars, vocab_size, other_terms
    )

    bigram_counts = _materialize_compressed(
        _count(vocabulary.with_other_terms(examples), vocabulary.for_tasks().bigrams)
    )
    tokens = _compute_continuation_probs(
        bigram_counts, terms, vocab_size, settings.discount
    )
    tokens, bigrams = _fit_kneser_ney(
        tokens,
        _find_frequent_keys(bigram_counts, leans_toxic, settings),
        vocab_size,
        settings.discount,
    )

    eligible_bigrams = bigrams.filter(F.greatest("context", "word") < n_in_memory)
    top_bigrams = eligible_bigrams.orderBy(F.desc("documents"), "key").limit(
        settings.max_bigrams
    )
    in_memory_bigrams = top_bigrams.select(
        "key", "documents", *(f"{label}_seen" for label in _CLASS_NAMES)
    ).toArrow()
    if len(in_memory_bigrams):
        cutoff_docs, cutoff_key = (
            in_memory_bigrams[name][-1].as_py() for name in ("documents", "key")
        )
        is_past_cutoff = (F.col("documents") < cutoff_docs) | (
            (F.col("documents") == cutoff_docs) & (F.col("key") > cutoff_key)
        )
        bigrams = bigrams.filter(
            is_past_cutoff | (F.greatest("context", "word") >= n_in_memory)
        )
    ordinary, toxic = (
        F.col(f"{label}_backoff") * F.col(f"{label}_continuation")
        for label in _CLASS_NAMES
    )
    # Each token occurrence is the word of one bigram and the context of the next, so both factors apply once.
    other_tokens = tokens.filter(~is_in_memory).select(
        -F.col("token"), F.log(toxic / ordinary)
    )
    remainder = Remainder.of(
        _materialize_compressed(
            bigrams.select("key", "log_ratio").union(other_tokens),
            model_folder / "remainder",
        )
    )

    factors = tokens.filter(is_in_memory).toArrow().sort_by("token")

    def build_class_model(label: str) -> KneserNey:
        backoff, continuation = (
            np.append(factors[f"{label}_{name}"], 1)
            for name in ("backoff", "continuation")
        )
        return KneserNey(
            np.append(in_memory_bigrams[f"{label}_seen"], 0), backoff, continuation
        )

    return ToxicityModel(
        vocabulary,
        pd.Index(in_memory_bigrams["key"].to_numpy()),
        *map(build_class_model, _CLASS_NAMES),
        remainder,
    )


def _compute_continuation_probs(
    bigram_counts: DataFrame, terms: DataFrame, vocab_size: int, discount: float
) -> DataFrame:
    """Return each `token` with its `leans` flag and per-class occurrence counts and continuation probabilities."""
    word_counts = bigram_counts.groupBy((F.col("key") % vocab_size).alias("token")).agg(
        F.count("*").alias("contexts"),
        *(
            F.count_if(F.col(label) > 0).alias(f"{label}_contexts")
            for label in _CLASS_NAMES
        ),
        *(F.sum(label).alias(label) for label in _CLASS_NAMES),
    )
    special_tokens = bigram_counts.sparkSession.range(
        _FIRST_TERM, numPartitions=1
    ).select("id", F.lit(False))
    tokens = materialize(
        terms.select("token", "leans")
        .union(special_tokens)
        .join(word_counts, "token", "left")
        .fillna(0)
    )
    pooled_total, *class_totals = _collect_sums(
        tokens, "contexts", *(f"{label}_contexts" for label in _CLASS_NAMES)
    )
    context_counts = [
        F.when(
            F.col("leans"), F.col(f"{label}_contexts") * (pooled_total / max(total, 1))
        ).otherwise(F.col("contexts"))
        for label, total in zip(_CLASS_NAMES, class_totals)
    ]
    discounted = [F.greatest(count - discount, F.lit(0)) for count in context_counts]
    totals, discounted_totals = np.reshape(
        _collect_sums(tokens, *context_counts, *discounted), (2, -1)
    ).tolist()
    probabilities = (
        (count / max(total, 1) + (1 - mass / max(total, 1)) / vocab_size).alias(
            f"{label}_continuation"
        )
        for label, count, total, mass in zip(
            _CLASS_NAMES, discounted, totals, discounted_totals
        )
    )
    return tokens.select("token", "leans", *_CLASS_NAMES, *probabilities)


def _fit_kneser_ney(
    tokens: DataFrame, bigrams: DataFrame, vocab_size: int, discount: float
) -> tuple[DataFrame, DataFrame]:
    """Fit both models: `backoff` and `continuation` per token, and `seen` and its `log_ratio` contribution per bigram.

    Class-specific counts are scaled to the pooled total so that they can be mixed with pooled counts.
    """

    def per_class(name: str, build_expr: Callable[[str], Column]) -> list[Column]:
        return [build_expr(label).alias(f"{label}_{name}") for label in _CLASS_NAMES]

    def discounted_count(label: str) -> Column:
        return F.greatest(F.col(f"{label}_count") - discount, F.lit(0))

    class_totals = dict(zip(_CLASS_NAMES, _collect_sums(tokens, *_CLASS_NAMES)))
    pooled = F.col("ordinary") + F.col("toxic")
    scales = {
        label: sum(class_totals.values()) / max(class_totals[label], 1)
        for label in _CLASS_NAMES
    }
    total_cols, backoff_cols, continuation_cols = (
        [f"{label}_{name}" for label in _CLASS_NAMES]
        for name in ("total", "backoff", "continuation")
    )
    words = tokens.select(
        F.col("token").alias("word"),
        F.col("leans").alias("word_leans"),
        *continuation_cols,
    )
    toxic_contexts = tokens.filter("leans").select(
        F.col("token").alias("context"), F.col("leans").alias("context_leans")
    )
    pairs = bigrams.withColumns(
        {"context": F.expr(f"key div {vocab_size}"), "word": F.col("key") % vocab_size}
    )
    # A bigram that starts with a toxic word inherits its association from that word, so it is not extra evidence.
    is_informative = F.col("word_leans") | (F.col("leans") & F.isnull("context_leans"))
    counts = per_class(
        "count",
        lambda label: F.when(is_informative, F.col(label) * scales[label]).otherwise(
            pooled
        ),
    )
    pairs = materialize(
        join_lookup(
            join_lookup(pairs, words, "word"), toxic_contexts, "context"
        ).select("*", *counts)
    )

    context_sums = pairs.groupBy(F.col("context").alias("token")).agg(
        *per_class("extra", lambda label: F.sum(F.col(f"{label}_count") - pooled)),
        *per_class("mass", lambda label: F.sum(discounted_count(label))),
    )
    tokens = materialize(
        tokens.join(context_sums, "token", "left")
        .fillna(0)
        .select(
            "*",
            *per_class(
                "total",
                lambda label: F.greatest(pooled + F.col(f"{label}_extra"), F.lit(1)),
            ),
        )
        .select(
            "*",
            *per_class(
                "backoff",
                lambda label: 1 - F.col(f"{label}_mass") / F.col(f"{label}_total"),
            ),
        )
        .select("token", *total_cols, *backoff_cols, *continuation_cols)
    )
    contexts = tokens.select(
        F.col("token").alias("context"), *total_cols, *backoff_cols
    )
    seen_probs = per_class(
        "seen", lambda label: discounted_count(label) / F.col(f"{label}_total")
    )
    ordinary, toxic = (
        F.log1p(s / (F.col(b) * F.col(c)))
        for s, b, c in zip(seen_probs, backoff_cols, continuation_cols)
    )
    weighted_bigrams = join_lookup(pairs, contexts, "context").select(
        "key",
        "context",
        "word",
        "documents",
        *seen_probs,
        (toxic - ordinary).alias("log_ratio"),
    )
    return tokens.drop(*total_cols), materialize(weighted_bigrams)


def _collect_sums(df: DataFrame, *columns: Column | str) -> tuple:
    return tuple(df.agg(*map(F.sum, columns)).first())


def _dampen_evidence(evidence: Column) -> Column:
    """Apply asinh (linear near zero, logarithmic in the tails) so that outliers do not flatten the logistic curve."""
    return F.asinh(evidence / _EVIDENCE_UNIT)


def _calibrate(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit the logistic calibration to a histogram of all examples' evidence using Newton's method."""
    rounded = F.round(_dampen_evidence(F.col("evidence")), _EVIDENCE_DECIMALS)
    bins = (
        model.evidence(examples)
        .select(rounded.alias("evidence"), "is_toxic")
        .groupBy("evidence")
    )
    evidence, n_examples, n_toxic = np.array(
        sorted(bins.agg(F.count("*"), F.count_if("is_toxic")).collect())
    ).T
    features = np.column_stack([evidence, np.ones(len(evidence))])
    # Weak L2 regularization keeps the coefficients finite when the classes are perfectly separable.
    penalty = 0.03 * np.eye(2)
    coefficients = np.zeros(2)
    for _ in range(100):
        probs = 0.5 + 0.5 * np.tanh(features @ coefficients / 2)
        hessian = features.T * (n_examples * probs * (1 - probs)) @ features + penalty
        coefficients += 0.5 * np.linalg.solve(
            hessian,
            features.T @ (n_toxic - n_examples * probs) - penalty @ coefficients,
        )
    return replace(
        model, slope=float(coefficients[0]), intercept=float(coefficients[1])
    )
