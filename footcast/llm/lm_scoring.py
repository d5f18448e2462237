"""Score documents with a maximum-entropy language model trained on the corpus itself.

Texts are ASCII-lowercased, split into words and terminated with an end token. Each training token has its own symbol
(integer ID), used as both target and context, and its count is smoothed by adding 0.5. Symbols are grouped by the
token's last byte, and each group reserves a pseudocount of 0.5 for out-of-vocabulary (OOV) tokens. The previous token's
suffix is an additional feature, which stays informative after a rare or OOV word.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    shiftright,
    struct,
    xxhash64,
)

from footcast.llm.arrays import (
    flat,
    rebatch_by_size,
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    sum_segments,
    slice_batches,
    to_string_array,
    to_utf8_buffers,
)
from footcast.llm.corpus import DOCUMENT_KEY, select_texts
from footcast.llm.maxent import WIDTH, MaxentModel, Sequences
from footcast.llm.tasks import (
    Batches,
    WorkerCachedBroadcast,
    releasing_memory,
    small_batches,
    sum_over_partitions,
)
from footcast.runtime import (
    ScratchSpace,
    materialize,
    hint_shuffle_join,
    releasing_shuffles,
)

SMOOTHING = 0.5

# The first _N_GROUPS symbols are reserved for OOV tokens, one per group.
_N_GROUPS = WIDTH
_N_ENDINGS = 2**16
_ROW_ID_BITS = 33
_MAX_BROADCAST_TOKEN_BYTES = 64
_HASHING_SLICE_BYTES = 2**23
_TOKENS_PER_UPDATE = 4_000_000


@dataclass(frozen=True)
class CorpusModel:
    """A fitted language model and its vocabulary.

    ``counts`` is the materialized count and symbol of every training token, and ``commonest`` is a bounded subset of
    the most frequent ones. Symbol counts are run-length encoded in ``run_starts`` and ``run_counts``. ``training``
    holds the encoded training rows, if they were retained.
    """

    counts: DataFrame
    commonest: pa.Table
    n_tokens: int
    n_distinct: int
    run_starts: np.ndarray
    run_counts: np.ndarray
    maxent: MaxentModel
    training: DataFrame | None = None

    def score(self, documents: DataFrame, with_training: bool = False) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens) and two log10 probabilities per row.

        ``score`` comes from the model, and ``base_score`` is a smoothed unigram baseline. A null or empty text consists
        of just the end token. ``with_training`` also scores the retained training rows, without re-encoding them.
        """
        if with_training and self.training is None:
            raise ValueError(
                "the training rows were not kept; fit the model with keep_in"
            )
        spark = documents.sparkSession
        maxent = self.maxent
        starts = self.run_starts
        run_log_probs = np.log10(self.run_counts + SMOOTHING) - log10(
            self.n_tokens + SMOOTHING * (self.n_distinct + 1)
        )
        codebook = _build_codebook(self.commonest)

        def get_unigram_log_probs(symbols: np.ndarray) -> np.ndarray:
            return run_log_probs[starts.searchsorted(symbols, "right") - 1]

        def score_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
            model, worker_codebook, code_log_probs = model_bc.get()
            for batch in rebatch_by_size(batches):
                symbols, offsets, _ = sequences = _decode_sequences(
                    batch, worker_codebook
                )
                codes, _, rare_indices = _flatten_codes(batch)
                unigram_log_probs = code_log_probs.take(codes)
                unigram_log_probs[rare_indices] = get_unigram_log_probs(
                    symbols[rare_indices]
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_tokens": np.diff(offsets),
                        "n_known": sum_segments(symbols >= _N_GROUPS, offsets),
                        "base_score": sum_segments(unigram_log_probs, offsets),
                        "score": sum_segments(
                            model.log_probabilities(sequences), offsets
                        )
                        / log(10),
                    }
                )

        schema = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
        with ScratchSpace() as scratch, releasing_shuffles(spark), small_batches(spark):
            encoded_df = _encode(
                select_texts(documents), self.counts, self.commonest, scratch
            )
            if with_training:
                encoded_df = self.training.unionByName(encoded_df)
            with closing(
                WorkerCachedBroadcast(
                    spark,
                    lambda: (
                        maxent.aligned(),
                        codebook,
                        get_unigram_log_probs(codebook[0]),
                    ),
                )
            ) as model_bc:
                return materialize(
                    encoded_df.mapInArrow(score_partition, schema), "scores"
                )


def fit_corpus_model(
    documents: DataFrame,
    mixing_steps: int = 2,
    hash_bits: int = 18,
    broadcast_tokens: int = 2**18,
    keep_in: ScratchSpace | None = None,
) -> CorpusModel:
    """Build the vocabulary and train on every token of the documents, including duplicate rows.

    Documents are split by hash into ``mixing_steps`` shards. For each shard, every task trains a copy of the weights on
    its partition, and the copies are averaged. The model has ``2 ** hash_bits`` weight rows. Symbols for up to
    ``broadcast_tokens`` short tokens are broadcast, and the rest are looked up with a join. With empty input, every
    token is OOV. If ``keep_in`` is given, the encoded documents are retained for scoring until that context exits.
    """
    spark = documents.sparkSession
    texts_df = select_texts(documents)
    vocab_df = _build_vocabulary(texts_df)
    # Small enough to collect: a group with N token occurrences has fewer than sqrt(2 N) distinct counts.
    runs = sorted(vocab_df.groupBy("group", "count").agg(count("*")).collect())
    groups, run_counts, run_lengths = np.array(
        [(group, 0, 1) for group in range(_N_GROUPS)] + runs
    ).T
    n_tokens = int(run_counts @ run_lengths)
    n_distinct = int(run_lengths.sum()) - _N_GROUPS
    top_tokens = _collect_top_tokens(vocab_df.drop("group"), broadcast_tokens)
    model = MaxentModel.from_frequencies(
        run_counts + SMOOTHING, hash_bits, run_lengths, groups
    )
    # Each task returns a full-size model update, so it needs enough tokens to justify the transfer.
    n_partitions = max(
        n_tokens // (mixing_steps * _TOKENS_PER_UPDATE),
        spark.sparkContext.defaultParallelism,
    )
    with ScratchSpace() as scratch, small_batches(spark):
        with ScratchSpace() as lookup_scratch, releasing_shuffles(spark):
            encoded_df = (keep_in or scratch).table(
                _encode(texts_df, vocab_df, top_tokens, lookup_scratch),
                "training-symbols",
            )
        for step in range(mixing_steps):
            shard_df = encoded_df.where(
                pmod(xxhash64(*DOCUMENT_KEY), lit(mixing_steps)) == step
            )
            model = _run_mixing_step(
                model, shard_df.coalesce(n_partitions), _build_codebook(top_tokens)
            )
    training_df = encoded_df if keep_in else None
    return CorpusModel(
        vocab_df,
        top_tokens,
        n_tokens,
        n_distinct,
        lengths_to_offsets(run_lengths)[:-1],
        run_counts,
        model,
        training_df,
    )


def _run_mixing_step(
    model: MaxentModel, encoded_df: DataFrame, codebook: np.ndarray
) -> MaxentModel:
    model_bc = WorkerCachedBroadcast(encoded_df.sparkSession, lambda: (model, codebook))

    def train_partition(batches: Batches) -> np.ndarray:
        initial_model, worker_codebook = model_bc.get()
        return initial_model.local_update(
            _decode_sequences(batch, worker_codebook)
            for batch in rebatch_by_size(batches)
        )

    with closing(model_bc):
        return model.mixed(
            sum_over_partitions(
                encoded_df,
                train_partition,
                np.empty((len(model.seen), WIDTH + 1), np.float32),
            )
        )


def _build_vocabulary(rows: DataFrame) -> DataFrame:
    """Return each ``token`` with its ``group``, ``count`` and ``symbol``, numbered in (group, count, token) order."""
    with ScratchSpace() as scratch, releasing_shuffles(rows.sparkSession):
        partial_counts_df = rows.select("text").mapInArrow(
            _count_tokens, "token string, count bigint, group bigint"
        )
        counts_df = partial_counts_df.groupBy("token", "group").agg(
            F.sum("count").alias("count")
        )
        with small_batches(rows.sparkSession):
            counts_df = scratch.table(counts_df, "token-counts")
        sorted_df = counts_df.orderBy("group", "count", "token").withColumn(
            "id", monotonically_increasing_id()
        )
        sorted_df = materialize(sorted_df, "vocabulary")
    # monotonically_increasing_id puts the partition ID in the upper bits and the row index within it in the lower bits.
    partition_id = shiftright("id", _ROW_ID_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    partition_offsets = _N_GROUPS + lengths_to_offsets(
        [partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))]
    )
    return sorted_df.withColumn(
        "symbol", lit(partition_offsets)[partition_id] + col("id") % 2**_ROW_ID_BITS
    ).drop("id")


def _encode(
    rows: DataFrame, counts: DataFrame, commonest: pa.Table, scratch: ScratchSpace
) -> DataFrame:
    """Encode each ``text`` as a sequence of 32-bit token codes.

    A token in ``commonest`` is encoded as ``_N_ENDINGS`` plus its rank, and any other token as its suffix. For
    in-vocabulary tokens outside ``commonest``, ``rare_places`` holds the positions and ``rare_symbols`` the symbols.
    """
    top_tokens_bc = WorkerCachedBroadcast(
        rows.sparkSession, lambda: commonest.combine_chunks()
    )

    @releasing_memory
    def encode_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        top_tokens = top_tokens_bc.get()
        # Each lookup rebuilds the hash table of top tokens, so use large batches to amortize the cost.
        for batch in rebatch_by_size(batches, _HASHING_SLICE_BYTES):
            tokens, offsets = _tokens(batch["text"])
            ranks = _lookup_token_ranks(tokens, top_tokens)
            codes = (_N_ENDINGS + ranks).astype(np.int32, copy=False)
            rare_indices = np.flatnonzero(ranks < 0)
            rare_tokens = tokens.take(rare_indices)
            rare_offsets = rare_indices.searchsorted(offsets)
            codes[rare_indices] = _encode_suffixes(rare_tokens)
            encoded_batch = pa.record_batch(
                {
                    **{key: batch[key] for key in DOCUMENT_KEY},
                    "text": to_string_array(codes, offsets * codes.itemsize).view(
                        pa.binary()
                    ),
                    "places": to_list_array(
                        rare_indices - offsets[offsets_to_segment_ids(rare_offsets)],
                        rare_offsets,
                    ),
                    "tokens": to_list_array(rare_tokens, rare_offsets),
                }
            )
            yield from slice_batches([encoded_batch])

    schema = "doc_id bigint, text_hash bigint, text binary, places array<bigint>, tokens array<string>"
    encoded_df = rows.mapInArrow(encode_partition, schema).withColumn(
        "row", monotonically_increasing_id()
    )
    with closing(top_tokens_bc):
        encoded_df = scratch.table(encoded_df, "head-symbols")
    rare_df = (
        encoded_df.select("row", "places", posexplode("tokens").alias("at", "token"))
        .select("row", "token", col("places")[col("at")].alias("place"))
        .join(hint_shuffle_join(counts), "token")
        .repartition("row")
        .groupBy("row")
        .agg(collect_list(struct("place", "symbol")).alias("rare"))
    )
    rare_cols = col("rare.place").alias("rare_places"), col("rare.symbol").alias(
        "rare_symbols"
    )
    return encoded_df.join(hint_shuffle_join(rare_df), "row", "left").select(
        *DOCUMENT_KEY, "text", *rare_cols
    )


def _build_codebook(commonest: pa.Table) -> np.ndarray:
    """Build a lookup table from code to symbol (row 0) and suffix (row 1). Suffix-only codes map to OOV symbols."""
    suffixes = np.arange(_N_ENDINGS)
    top_token_entries = commonest["symbol"].to_numpy(), _encode_suffixes(
        commonest["token"].combine_chunks()
    )
    return np.hstack([(suffixes % _N_GROUPS, suffixes), top_token_entries])


def _flatten_codes(
    encoded_batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened codes, their row offsets, and the flat indices of the rare symbols."""
    data, offsets = to_utf8_buffers(encoded_batch["text"])
    codes, (rare_positions, rare_offsets) = data.view(np.int32), flat(
        encoded_batch["rare_places"]
    )
    offsets = offsets // codes.itemsize
    return (
        codes,
        offsets,
        offsets[offsets_to_segment_ids(rare_offsets)] + rare_positions,
    )


def _decode_sequences(encoded_batch: pa.RecordBatch, codebook: np.ndarray) -> Sequences:
    codes, offsets, rare_indices = _flatten_codes(encoded_batch)
    symbols, suffixes = codebook.take(codes, axis=1)
    symbols[rare_indices] = flat(encoded_batch["rare_symbols"])[0]
    return symbols, offsets, suffixes


def _collect_top_tokens(counts: DataFrame, size: int) -> pa.Table:
    """Collect the most frequent short tokens in descending order, prefiltering by count to keep the sort small."""
    short_tokens_df = counts.where(octet_length("token") <= _MAX_BROADCAST_TOKEN_BYTES)
    histogram = (
        short_tokens_df.groupBy(floor(log2("count")).alias("magnitude"))
        .agg(F.min("count"), count("*"))
        .collect()
    )
    min_count = n_candidates = 0
    for _, min_count, n_tokens in sorted(histogram, reverse=True):
        if (n_candidates := n_candidates + n_tokens) >= size:
            break
    return (
        short_tokens_df.where(col("count") >= min_count)
        .orderBy(desc("count"), "token")
        .limit(size)
        .toArrow()
    )


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens and per-text offsets. The end token is the empty string, which cannot be a word."""
    # The split produces the end token: trailing whitespace and empty texts both yield an empty string.
    terminated_texts = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(pc.ascii_lower(texts.cast(pa.string())), "", " ")
    )
    tokens = pc.ascii_split_whitespace(terminated_texts)
    return tokens.flatten(), lengths_to_offsets(tokens.value_lengths().to_numpy())


@releasing_memory
def _count_tokens(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, _HASHING_SLICE_BYTES):
        tokens, counts = _tokens(batch["text"])[0].value_counts().flatten()
        groups = _encode_suffixes(tokens).astype(np.int64) % _N_GROUPS
        yield pa.record_batch({"token": tokens, "count": counts, "group": groups})


def _lookup_token_ranks(tokens: pa.Array, commonest: pa.Table) -> np.ndarray:
    return pc.index_in(tokens, commonest["token"]).fill_null(-1).to_numpy()


def _encode_suffixes(tokens: pa.Array) -> np.ndarray:
    """Pack the last two bytes of each token into a 16-bit integer."""
    data, offsets = to_utf8_buffers(tokens)
    data = np.pad(data, (0, 2))
    ends = offsets[1:]
    lengths = np.diff(offsets)
    return (data[ends - 2] * (lengths > 1)).astype(np.uint16) << 8 | data[ends - 1] * (
        lengths > 0
    )
