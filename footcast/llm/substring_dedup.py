"""Exact substring deduplication across a corpus using suffix automata.

Documents are split into *passages* with a fixed number of sliding windows. Source passages, whose text is repeated
later, form the reference set. This set is partitioned into shards, each indexed by a suffix automaton, and passages
are matched against the automata. Wherever the matching statistics reach the threshold, the maximal span is removed.

Matching every passage against every shard would be quadratic, so a shuffle of window hashes first links each passage
to its candidate sources. The hashes are only used for routing; the automata find the spans by comparing words.
Automata are broadcast if the reference set is small enough. Otherwise, each is shuffled only to the tasks that need it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise, repeat

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    floor,
    inline,
    lit,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from footcast.llm.arrays import (
    TokenizedBatch,
    hash_columns,
    lengths_to_offsets,
    ranges,
    run_starts,
    slice_batches,
    window_hashes,
)
from footcast.llm.corpus import (
    WHITESPACE_PATTERN,
    DOCUMENT_KEY,
    WORD_PATTERN,
    doc_id_sort_key,
    select_texts,
    apply_results,
    split_words,
)
from footcast.llm.suffix_automaton import SuffixAutomaton, build_automaton
from footcast.llm.tasks import Batches
from footcast.runtime import (
    ScratchSpace,
    materialize,
    hint_shuffle_join,
    releasing_shuffles,
)

PASSAGE_WINDOWS = 128
SHARD_PASSAGES = 256

# An automaton uses under 60 bytes per word, excluding the words themselves, so this caps a broadcast at 124 MiB.
MAX_BROADCAST_REFERENCE_BYTES = 2**22

# Each row holds all of a batch slice's windows for one bucket. More buckets than this require another shuffle.
MAX_FAN_OUT = 2**14

_BUCKET_SCHEMA = "bucket bigint, hashes binary, passages binary"
_ROUTING_SLICE_BYTES = 2**22
_TEXT_BYTES_PER_BUCKET = 2**22
_NEIGHBOURS_PER_SHARD = 8

# Passage sort order: document sort key, passage index within the document, and text hash as a tiebreaker.
_PASSAGE = ["place", "part", "text_hash"]


def remove_repeated_spans(
    documents: DataFrame,
    min_words: int = 20,
    passage_windows: int = PASSAGE_WINDOWS,
    shard_passages: int = SHARD_PASSAGES,
) -> DataFrame:
    """Remove every word covered by a sequence of ``min_words`` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same document. Matching uses the original
    input. Every row is returned with its deduplicated ``text``, ``n_words`` (before removal), ``n_removed`` and
    ``removed_spans``, the maximal spans as word offsets ``[start, stop)``. Remaining words keep trailing whitespace.

    Null text stays null and has no words. Duplicate rows count as one document and get the same result. Null ids sort
    last. Different texts that share an id are ordered by passage index, then by text hash. Other columns pass through
    unless their names collide with an output column, and empty input gives no rows. Long texts are split into
    passages; ``passage_windows`` and ``shard_passages`` set the passage and shard sizes.
    """
    spans = _materialize_removed_spans(
        documents, _SpanSearch(min_words, passage_windows, shard_passages)
    )
    removed_spans = coalesce("result.removed_spans", array())
    return apply_results(
        documents,
        spans,
        text=_text_without_spans(),
        n_words=coalesce(regexp_count("document.text", lit(WORD_PATTERN)), lit(0)).cast(
            "bigint"
        ),
        n_removed=aggregate(
            removed_spans,
            lit(0).cast("bigint"),
            lambda acc, span: acc + span.stop - span.start,
        ),
        removed_spans=removed_spans,
    )


def drop_repeated_text(documents: DataFrame, min_words: int = 20) -> DataFrame:
    """Deduplicate like ``remove_repeated_spans``, but add no columns and drop rows whose words are all removed."""
    spans = _materialize_removed_spans(
        documents, _SpanSearch(min_words, PASSAGE_WINDOWS, SHARD_PASSAGES)
    )
    first_span = col("result.removed_spans")[0]
    keep_row = (
        first_span.isNull()
        | (first_span.start > 0)
        | (first_span.stop < regexp_count("document.text", lit(WORD_PATTERN)))
    )
    return apply_results(documents, spans, keep_row, text=_text_without_spans())


def _materialize_removed_spans(documents: DataFrame, search: _SpanSearch) -> DataFrame:
    """Compute and materialize ``removed_spans`` for the documents that contain repeated text."""
    documents = select_texts(documents).withColumn("place", doc_id_sort_key())
    with ScratchSpace() as scratch, releasing_shuffles(documents.sparkSession):
        links = scratch.table(
            search.links(documents.select("place", "text")), "passage-links"
        )
        passage_groups = search.with_automata(
            scratch.table(search.passages(documents, links), "passages")
        )
        spans = passage_groups.mapInArrow(
            search.stream, "doc_id bigint, text_hash bigint, start bigint, stop bigint"
        )
        return materialize(_merge_spans(spans), "repeated-spans")


@dataclass(frozen=True)
class _SpanSearch:
    min_words: int
    passage_windows: int
    shard_passages: int

    def __post_init__(self) -> None:
        if min(self.min_words, self.passage_windows, self.shard_passages) < 1:
            raise ValueError(
                "min_words, passage_windows and shard_passages must be positive"
            )

    def links(self, documents: DataFrame) -> DataFrame:
        """Return (passage, source) pairs such that each repeated window occurs earlier in one of the linked sources."""
        text_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 0
        n_partitions = int(
            documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_buckets = max(2 * n_partitions, text_bytes // _TEXT_BYTES_PER_BUCKET)
        n_initial_buckets = min(n_buckets, MAX_FAN_OUT)

        def bucket_windows(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, _ROUTING_SLICE_BYTES):
                words = TokenizedBatch(batch["text"])
                hashes, bounds = window_hashes(
                    words.hashes(), words.bounds, self.min_words
                )
                window_counts = np.diff(bounds)
                doc_keys = np.repeat(batch["place"].to_numpy(), window_counts)
                passages = np.stack(
                    [doc_keys, ranges(0, window_counts) // self.passage_windows]
                )
                # Deduplicate map-side so a hot window is shuffled only once per slice. Each local link is
                # emitted as a synthetic hash shared only by its two passages.
                is_first, links = _find_first_occurrences(hashes, passages)
                hashes = np.concatenate(
                    [hashes[is_first], hash_columns(*links), hash_columns(*links)]
                )
                yield _pack_buckets(
                    hashes,
                    np.hstack([passages[:, is_first], links[:2], links[2:]]),
                    n_initial_buckets,
                )

        def find_links(bucket: pa.Table) -> pa.Table:
            _, links = _find_first_occurrences(*_unpack_bucket(bucket))
            return pa.table(
                list(links), names=["place", "part", "source_place", "source_part"]
            )

        return (
            _split_buckets(
                documents.mapInArrow(bucket_windows, _BUCKET_SCHEMA),
                n_initial_buckets,
                n_buckets,
            )
            .groupBy("bucket")
            .applyInArrow(
                find_links,
                "place bigint, part bigint, source_place bigint, source_part bigint",
            )
            .distinct()
        )

    def passages(self, documents: DataFrame, links: DataFrame) -> DataFrame:
        """Return each linked passage's text, its ``home`` shard if it is a source, and the ``shards`` to search."""
        n_shards = (
            links.select("source_place", "source_part").distinct().count()
            // self.shard_passages
            + 1
        )
        source_block = floor(col("source_part") / _NEIGHBOURS_PER_SHARD)
        shard = pmod(xxhash64("source_place", source_block), lit(n_shards))
        sources = links.select("source_place", "source_part", shard).toDF(
            "place", "part", "home"
        )
        shard_assignments = (
            links.select("place", "part", shard.alias("shard"))
            .unionByName(sources, allowMissingColumns=True)
            .groupBy("place", "part")
            .agg(
                F.max("home").alias("home"),
                sort_array(collect_set("shard")).alias("shards"),
            )
            .groupBy("place")
            .agg(collect_list(struct("part", "home", "shards")).alias("parts"))
        )
        start_position = (col("part") * self.passage_windows + 1).cast("int")
        text = array_join(
            F.slice("words", start_position, self.passage_windows + self.min_words - 1),
            " ",
        )
        return (
            documents.join(shard_assignments, "place")
            .withColumn("words", split_words(col("text")))
            .select("doc_id", "place", "text_hash", "words", inline("parts"))
            .select("doc_id", *_PASSAGE, "home", "shards", text.alias("text"))
        )

    def with_automata(self, passages: DataFrame) -> DataFrame:
        """Group passages by shard and join each group to its automaton. Hot shards are salted to reduce skew."""
        sources = passages.where(col("home").isNotNull()).select(
            col("home").alias("shard"), *_PASSAGE, "text"
        )
        automata = (
            sources.distinct()
            .groupBy("shard")
            .applyInArrow(_build_shard, _SHARD_SCHEMA)
        )

        lookups = passages.select(
            explode("shards").alias("shard"), "doc_id", *_PASSAGE, "text"
        )
        salt_counts = lookups.groupBy("shard").agg(
            ceil(F.count("*") / (4 * self.shard_passages)).alias("n_bundles")
        )
        passage_groups = (
            lookups.join(salt_counts, "shard")
            .groupBy("shard", pmod(xxhash64(*_PASSAGE), "n_bundles").alias("bundle"))
            .agg(collect_set(struct("doc_id", *_PASSAGE, "text")).alias("passages"))
        )
        if (
            sources.agg(F.sum(octet_length("text"))).first()[0] or 0
        ) <= MAX_BROADCAST_REFERENCE_BYTES:
            return passage_groups.join(broadcast(automata), "shard")
        salt = explode(sequence(lit(0), col("n_bundles") - 1))
        replicated_automata = automata.join(salt_counts, "shard").withColumn(
            "bundle", salt
        )
        return passage_groups.join(
            hint_shuffle_join(replicated_automata), ["shard", "bundle"]
        )

    def stream(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Match each passage group against its automaton and yield the maximal spans that also occur earlier."""
        schema = pa.schema(
            dict.fromkeys(["doc_id", "text_hash", "start", "stop"], pa.int64())
        )
        for group in (
            batch.slice(row, 1).to_pylist()[0]
            for batch in batches
            for row in range(len(batch))
        ):
            automaton = SuffixAutomaton(group["automaton"])
            spans = []
            source_keys = list(
                zip(group["places"], group["parts"], group["text_hashes"])
            )
            for passage in group["passages"]:
                key = tuple(passage[name] for name in _PASSAGE)
                rank = bisect_left(source_keys, key)
                # A passage can match earlier sources and, if it is itself a source, its own earlier words.
                limits = (count if source_keys[rank : rank + 1] == [key] else repeat)(
                    group["offsets"][rank]
                )
                match_lengths = automaton.matching_statistics(
                    passage["text"].encode().split(), limits
                )
                first_stop = passage["part"] * self.passage_windows + 1
                spans += [
                    passage | {"start": stop - length, "stop": stop}
                    for stop, (length, next_length) in enumerate(
                        pairwise([*match_lengths, 0]), first_stop
                    )
                    if length >= self.min_words and next_length <= length
                ]
            yield pa.RecordBatch.from_pylist(spans, schema)


_SHARD_SCHEMA = (
    "shard bigint, places array<bigint>, parts array<bigint>, text_hashes array<bigint>, offsets array<bigint>, "
    "automaton binary"
)


def _build_shard(sources: pa.Table) -> pa.Table:
    """Return one row with the automaton of a shard's sources in corpus order, plus each source's key and offset."""
    sources = sources.sort_by([(name, "ascending") for name in _PASSAGE])
    passages = [text.encode().split() for text in sources["text"].to_pylist()]
    shard = {
        "shard": sources["shard"][0].as_py(),
        "places": sources["place"].to_pylist(),
        "parts": sources["part"].to_pylist(),
        "text_hashes": sources["text_hash"].to_pylist(),
        "offsets": lengths_to_offsets(np.array([len(words) + 1 for words in passages])),
        "automaton": build_automaton(passages),
    }
    return pa.Table.from_pylist([shard])


def _find_first_occurrences(
    hashes: np.ndarray, passages: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of each window hash's first occurrence and the distinct (duplicate, source) passage links."""
    order = np.argsort(hashes)
    duplicate_positions = np.flatnonzero(np.diff(hashes[order]) == 0)
    is_first = np.ones(len(hashes), bool)
    is_first[order[duplicate_positions]] = is_first[order[duplicate_positions + 1]] = (
        False
    )
    non_unique = np.flatnonzero(~is_first)
    non_unique = non_unique[
        np.lexsort(
            (passages[1, non_unique], passages[0, non_unique], hashes[non_unique])
        )
    ]
    starts = run_starts(hashes[non_unique])
    is_first[non_unique[starts]] = True
    sources = np.repeat(non_unique[starts], np.diff(starts, append=len(non_unique)))
    is_duplicate = non_unique != sources
    links = np.vstack(
        [passages[:, non_unique[is_duplicate]], passages[:, sources[is_duplicate]]]
    )
    return is_first, links[:, np.unique(hash_columns(*links), return_index=True)[1]]


def _split_buckets(
    buckets: DataFrame, n_buckets: int, n_target_buckets: int
) -> DataFrame:
    """Recursively split buckets, in groups the size of a batch slice, until there are at least ``n_target_buckets``."""
    if n_buckets >= n_target_buckets:
        return buckets
    split_factor = -(-n_target_buckets // n_buckets)
    n_sub_buckets = n_buckets * min(split_factor, MAX_FAN_OUT)
    salted_groups = buckets.withColumn(
        "portion", pmod(xxhash64("hashes"), lit(split_factor))
    ).groupBy("bucket", "portion")
    sub_buckets = salted_groups.applyInArrow(
        lambda group: pa.table(_pack_buckets(*_unpack_bucket(group), n_sub_buckets)),
        _BUCKET_SCHEMA,
    )
    return _split_buckets(sub_buckets, n_sub_buckets, n_target_buckets)


def _pack_buckets(
    hashes: np.ndarray, passages: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Serialize one row per bucket. Adjacent passage keys are close, so their deltas compress to about a byte each."""
    buckets = ((hashes >> 16) % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    buckets = buckets[order]
    hashes = hashes[order]
    passages = passages.take(order, axis=1)
    starts = run_starts(buckets)
    packed_hashes = []
    packed_passages = []
    compressor = zstandard.ZstdCompressor(1)
    for start, stop in pairwise([*starts, len(order)]):
        deltas = np.diff(passages[:, start:stop], prepend=0)
        packed_hashes.append(hashes[start:stop].tobytes())
        packed_passages.append(
            compressor.compress(
                deltas.ravel().view(np.uint8).reshape(-1, 8).T.tobytes()
            )
        )
    columns = [
        buckets[starts].astype(np.int64),
        pa.array(packed_hashes, "binary"),
        pa.array(packed_passages, "binary"),
    ]
    return pa.record_batch(columns, names=["bucket", "hashes", "passages"])


def _unpack_bucket(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    passages = []
    for packed in bucket["passages"].to_pylist():
        deltas = (
            np.frombuffer(decompressor.decompress(packed), np.uint8)
            .reshape(8, -1)
            .T.ravel()
            .view(np.int64)
        )
        passages.append(deltas.reshape(2, -1).cumsum(axis=1))
    return np.frombuffer(b"".join(bucket["hashes"].to_pylist()), np.uint64), np.hstack(
        passages
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into a sorted array per document."""
    document_window = Window.partitionBy(DOCUMENT_KEY).orderBy("start")
    max_previous_stop = F.max("stop").over(
        document_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens",
            when(col("start") > coalesce(max_previous_stop, lit(-1)), col("start")),
        )
        .withColumn("start", F.max("opens").over(document_window))
        .groupBy(*DOCUMENT_KEY, "start")
        .agg(F.max("stop").alias("stop"))
        .groupBy(DOCUMENT_KEY)
        .agg(sort_array(collect_list(struct("start", "stop"))).alias("removed_spans"))
    )


def _text_without_spans() -> Column:
    text = col("document.text")
    spans = col("result.removed_spans")

    def join_remaining_words(words: Column) -> Column:
        starts = array_prepend(spans.stop, 0)
        stops = array_append(spans.start, size(words))
        segments = zip_with(
            starts, stops, lambda start, stop: F.slice(words, start + 1, stop - start)
        )
        return array_join(flatten(segments), "")

    # Bind the words to a lambda argument with transform() so the regex is evaluated only once.
    words = regexp_extract_all(text, lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0)
    return when(spans.isNull(), text).otherwise(
        transform(array(words), join_remaining_words)[0]
    )
