"""Detect benchmark contamination in documents, including items whose numbers, names or units were changed.

Documents and items are normalised to a *template*: lowercase tokens with a typed placeholder for each number, name and
unit. The two sides are joined on hashes of sliding windows over the template. The windows that align a document span
with an item must then fill the item's slots consistently: original and substituted values must map one-to-one.
Consecutive spans are chained and evaluated together, so a longer value or an inserted word does not split a match.

This module uses only built-in Spark functions, so no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_max,
    array_min,
    array_remove,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    exists,
    explode,
    flatten,
    get,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from footcast.llm.corpus import (
    DOCUMENT_KEY,
    drop_documents,
    select_texts,
    apply_results,
)
from footcast.runtime import (
    ScratchSpace,
    broadcast_if_small,
    materialize,
    hint_shuffle_join,
    releasing_shuffles,
)

# Matches a number (including separators), a word or a unit symbol. All other punctuation is dropped.
TOKEN = r"[0-9]++(?:[.,][0-9]++)*+|[\p{L}\p{M}\p{N}&&[^0-9]]++|[%°\p{Sc}]"
NAME = r"^\p{Lu}\p{M}*\p{Ll}"
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, speed, money, temperature and proportion.
UNITS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres centimeter centimeters
    inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
    ml l liter liters litre litres cup cups pint pints gallon gallons
    ms sec second seconds min minute minutes hr hour hours day days week weeks month months year years
    mph kph $ € £ ¥ dollar dollars euro euros cent cents ° degree degrees celsius fahrenheit % percent
""".split()

# Windows with fewer non-placeholder words than this (e.g. a row of numbers) are too generic, so values must match too.
MIN_PLAIN_WORDS = 3
MAX_BROADCAST_HASHES = 20_000_000

_NUMBER = "<number>"
_NAME = "<name>"
_UNIT = "<unit>"
_ITEM = ["item_id", "item_hash", "item_tokens"]
_PAIR = [*DOCUMENT_KEY, *_ITEM]


def benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, window: int = 8, min_tokens: int = 13
) -> DataFrame:
    """Find occurrences of benchmark items (``item_id``, ``text``) in the documents and materialise the result.

    A match covers at least ``min_tokens`` tokens of the item, or all of a shorter item, with windows of ``window``
    tokens. The windows form spans that follow the item's order and start within twice its length, which allows
    insertions and deletions between spans. A match is either ``verbatim``, ignoring case and punctuation, or has
    consistent slot substitutions. The other columns are ``doc_id``, ``text_hash``, ``item_id``, ``first_token``,
    ``n_tokens`` and ``coverage``, the fraction of the item matched.

    Null texts have no tokens. Items shorter than a window match only in full and verbatim, and items without tokens
    never match. Duplicate documents and items count once. Texts are never truncated, other columns are ignored, and
    the result is empty if either input is empty.
    """
    if not 1 <= window <= min_tokens:
        raise ValueError(
            f"the window must have from 1 to {min_tokens} tokens, not {window}"
        )
    with ScratchSpace() as scratch, releasing_shuffles(documents.sparkSession):
        items = _tokenize_benchmark_items(benchmark)
        tokens = _tokens(select_texts(documents), DOCUMENT_KEY)
        index = scratch.table(_build_item_windows(items, window), "benchmark-windows")
        n_windows = index.count()
        candidates = _add_slot_values(
            _filter_indexed_windows(
                _build_token_windows(tokens, DOCUMENT_KEY, window), index, n_windows
            )
        )
        window_pairs = candidates.drop("is_slot").join(
            broadcast_if_small(index, n_windows), ["template", "fixed_values"]
        )
        matches = _filter_matching_chains(
            _chain_spans(_group_aligned_spans(window_pairs, window)), min_tokens
        )
        short_items = items.where(col("item_tokens").between(1, window - 1))
        if counts_by_length := dict(
            short_items.groupBy("item_tokens").count().collect()
        ):
            matches = matches.unionByName(
                _find_exact_matches(tokens, short_items, counts_by_length)
            )
        return materialize(matches, "benchmark-matches")


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 8, min_tokens: int = 13
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag, sorted ``item_ids`` and the maximum ``coverage`` for every row.

    ``reparameterised`` is true if any item matched only with substituted values. See ``benchmark_matches``.
    """
    match_summary = (
        benchmark_matches(documents, benchmark, window, min_tokens)
        .groupBy(*DOCUMENT_KEY, "item_id")
        .agg(F.max("coverage").alias("coverage"), bool_or("verbatim").alias("verbatim"))
        .groupBy(DOCUMENT_KEY)
        .agg(
            sort_array(collect_list("item_id")).alias("item_ids"),
            F.max("coverage").alias("coverage"),
            (~bool_and("verbatim")).alias("reparameterised"),
        )
    )
    return apply_results(
        documents.select("doc_id", "text"),
        match_summary,
        contaminated=col("coverage").isNotNull(),
        item_ids=coalesce("item_ids", array()),
        coverage=coalesce("coverage", lit(0.0)),
        reparameterised=coalesce("reparameterised", lit(False)),
    ).drop("text")


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 8, min_tokens: int = 13
) -> DataFrame:
    """Return the rows with no match in ``benchmark_matches``, preserving duplicates."""
    return drop_documents(
        documents, benchmark_matches(documents, benchmark, window, min_tokens)
    )


def _tokens(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(*keys, regexp_extract_all("text", lit(TOKEN), 0).alias("tokens"))


def _normalize_token(token: Column) -> Column:
    """Replace a number, unit or name with its placeholder and lowercase the rest. Any capitalised word may be a name."""
    lowered = lower(token)
    return (
        when(token.between("0", ":") | lowered.isin(NUMBER_WORDS), _NUMBER)
        .when(lowered.isin(UNITS), _UNIT)
        .when((token != lowered) & token.rlike(NAME), _NAME)
        .otherwise(lowered)
    )


def _build_token_windows(df: DataFrame, keys: list[str], window: int) -> DataFrame:
    """Return one row per sliding window, with its start position, ``template`` hash and ``tokens``.

    ``around`` holds the tokens plus up to one window of context on each side; ``lead`` is the left context's length.
    """
    start = col("at")
    last_start = size("tokens") - window
    n_preceding = least(start, lit(window))
    return (
        df.select(
            *keys,
            "tokens",
            transform("tokens", lambda token: xxhash64(_normalize_token(token))).alias(
                "hashes"
            ),
        )
        .withColumn("at", explode(when(last_start >= 0, sequence(lit(0), last_start))))
        .select(
            *keys,
            start,
            xxhash64(
                *(col("hashes")[start + offset] for offset in range(window))
            ).alias("template"),
            F.slice("tokens", start + 1, window).alias("tokens"),
            F.slice("tokens", start + 1 - n_preceding, n_preceding + 2 * window).alias(
                "around"
            ),
            n_preceding.alias("lead"),
        )
    )


def _add_slot_values(windows: DataFrame) -> DataFrame:
    is_slot = transform(
        "tokens", lambda token: _normalize_token(token).isin(_NUMBER, _NAME, _UNIT)
    )
    windows = windows.withColumns(
        {"values": transform("tokens", lambda token: lower(token)), "is_slot": is_slot}
    )
    needs_exact_match = size(array_remove("is_slot", True)) < MIN_PLAIN_WORDS
    return (
        windows.withColumn(
            "fixed_values", when(needs_exact_match, xxhash64("values")).otherwise(0)
        )
        .withColumn(
            "kinds",
            when(
                array_contains("is_slot", True), transform("around", _normalize_token)
            ),
        )
        .withColumn(
            "runs",
            transform(
                "is_slot",
                lambda slot, offset: when(slot, _token_run_at(col("lead") + offset)),
            ),
        )
        .drop("tokens", "around", "lead", "kinds")
    )


def _token_run_at(place: Column) -> Column:
    """Return the run of same-type tokens in ``around`` that contains index ``place``, e.g. a two-word name."""
    token_types = col("kinds")
    other_positions = transform(
        token_types, lambda token_type, pos: when(token_type != token_types[place], pos)
    )
    start = coalesce(
        array_max(F.filter(other_positions, lambda pos: pos < place)) + 1, lit(0)
    )
    stop = coalesce(
        array_min(F.filter(other_positions, lambda pos: pos > place)), size(token_types)
    )
    return transform(
        F.slice("around", start + 1, stop - start), lambda token: lower(token)
    )


def _filter_indexed_windows(
    windows: DataFrame, index: DataFrame, n_windows: int
) -> DataFrame:
    """Return the windows whose ``template`` is in the index."""
    # The hashes alone can be broadcast even when the full index is too large, and filter out most windows pre-shuffle.
    hashes = index.select("template")
    hashes = (
        broadcast(hashes)
        if n_windows <= MAX_BROADCAST_HASHES
        else hint_shuffle_join(hashes)
    )
    return windows.join(hashes, "template", "left_semi")


def _tokenize_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Tokenize each item in both its original and lowercase form, so that lowercased copies also match."""
    text = col("text").cast("string")
    variants = benchmark.select(
        col("item_id").cast("bigint"),
        xxhash64(text).alias("item_hash"),
        explode(array(text, lower(text))).alias("text"),
    )
    return _tokens(variants, ["item_id", "item_hash"]).withColumn(
        "item_tokens", size("tokens")
    )


def _build_item_windows(items: DataFrame, window: int) -> DataFrame:
    windows = _add_slot_values(_build_token_windows(items, _ITEM, window))
    return windows.withColumnsRenamed(
        {"at": "item_at", "values": "item_values", "runs": "item_runs"}
    ).distinct()


def _find_exact_matches(
    tokens: DataFrame, items: DataFrame, counts_by_length: dict[int, int]
) -> DataFrame:
    """Match each item verbatim as a single window. ``counts_by_length`` maps length in tokens to item count."""
    values = transform("tokens", lambda token: lower(token)).alias("values")
    n_items = sum(counts_by_length.values())
    index = (
        items.select(*_ITEM, values)
        .distinct()
        .withColumn("template", xxhash64("values"))
    )
    last_start = size("values") - col("n_tokens")
    windows = (
        tokens.select(*DOCUMENT_KEY, values)
        .withColumn("n_tokens", explode(lit(sorted(counts_by_length))))
        .withColumn(
            "first_token", explode(when(last_start >= 0, sequence(lit(0), last_start)))
        )
        .withColumn(
            "values", F.slice("values", col("first_token") + 1, col("n_tokens"))
        )
        .withColumn("template", xxhash64("values"))
    )
    matches = _filter_indexed_windows(windows, index, n_items).join(
        broadcast_if_small(index, n_items), ["template", "values"]
    )
    exact_match_columns = lit(1.0).alias("coverage"), lit(True).alias("verbatim")
    return matches.select(
        *DOCUMENT_KEY, "item_id", "first_token", "n_tokens", *exact_match_columns
    )


def _group_aligned_spans(window_pairs: DataFrame, window: int) -> DataFrame:
    """Group window pairs into spans by their ``shift`` relative to the item, which bounds group size by item length."""
    offset = col("step")
    item_pos = col("item_at") + offset
    slot_fields = {
        "old": "item_values",
        "new": "values",
        "old_run": "item_runs",
        "new_run": "runs",
    }
    slot = struct(
        item_pos.alias("place"),
        *(col(column)[offset].alias(name) for name, column in slot_fields.items()),
    )
    return (
        window_pairs.withColumn("shift", col("at") - col("item_at"))
        .withColumn("is_verbatim", col("values") == col("item_values"))
        .withColumn("step", explode(lit(list(range(window)))))
        .groupBy(*_PAIR, "shift")
        .agg(
            F.min(item_pos).alias("first"),
            F.max(item_pos).alias("last"),
            collect_set(item_pos).alias("places"),
            collect_set(when(col("is_verbatim"), item_pos)).alias("verbatim_places"),
            collect_set(when(col("is_slot")[offset], slot)).alias("slots"),
        )
    )


def _chain_spans(spans: DataFrame) -> DataFrame:
    """Emit a single-span ``chain`` for each span, plus a chain extended with any nearby spans that continue it."""

    def extend_chain(chain: Column, span: Column) -> Column:
        previous = element_at(chain, -1)
        item_delta = least(
            *(span[bound] - previous[bound] for bound in ("first", "last"))
        )
        document_delta = item_delta + span["shift"] - previous["shift"]
        return when(
            (item_delta > 0) & (document_delta > 0), array_append(chain, span)
        ).otherwise(chain)

    # The struct's field order sorts spans by document position, breaking ties by descending length.
    longest_first = (col("first") - col("last")).alias("order")
    current_span = struct(
        "first_token",
        longest_first,
        "shift",
        "first",
        "last",
        "places",
        "verbatim_places",
        "slots",
    )
    lookahead_window = (
        Window.partitionBy(_PAIR)
        .orderBy(col("first_token") / col("item_tokens"))
        .rangeBetween(0, 2)
    )
    singleton = array_append(F.slice("nearby", 1, 0), col("own"))
    return (
        spans.withColumn("first_token", col("first") + col("shift"))
        .withColumn("own", current_span)
        .withColumn("nearby", sort_array(collect_list("own").over(lookahead_window)))
        .withColumn(
            "chain",
            explode(
                array_distinct(
                    array(singleton, aggregate("nearby", singleton, extend_chain))
                )
            ),
        )
        .select(*_PAIR, "first_token", "chain")
    )


def _filter_matching_chains(chains: DataFrame, min_tokens: int) -> DataFrame:
    """Return the chains that qualify as matches, keeping only the longest of those ending in the same span."""
    first_span = element_at("chain", 1)
    last_span = element_at("chain", -1)

    def get_resized_slot(place: Column) -> Column:
        return get(
            F.filter(
                "slots", lambda slot: (slot["place"] == place) & _is_resized(slot)
            ),
            0,
        )

    required_tokens = least("item_tokens", lit(min_tokens))
    has_consistent_tokens = _is_one_to_one(
        transform("slots", lambda slot: _substitution(slot["old"], slot["new"]))
    )
    is_match = col("verbatim") | (
        (col("n_tokens") >= required_tokens)
        & (has_consistent_tokens | _has_consistent_slot_runs())
    )
    return (
        chains.withColumn("slots", flatten("chain.slots"))
        .withColumns(
            {
                "n_tokens": _count_covered_tokens("places"),
                "verbatim": _count_covered_tokens("verbatim_places") >= required_tokens,
            }
        )
        .withColumns(
            {
                "opening": get_resized_slot(first_span["first"]),
                "closing": get_resized_slot(last_span["last"]),
            }
        )
        .groupBy(*_PAIR, last_span["shift"].alias("shift"))
        .agg(
            F.max(when(is_match, struct("n_tokens", "verbatim", "first_token"))).alias(
                "match"
            )
        )
        .where(col("match").isNotNull())
        .select(
            *DOCUMENT_KEY,
            "item_id",
            "match.first_token",
            "match.n_tokens",
            (col("match.n_tokens") / col("item_tokens")).alias("coverage"),
            "match.verbatim",
        )
    )


def _count_covered_tokens(places: str) -> Column:
    """Count the tokens a chain covers, without double-counting phrases repeated in the item or the document."""
    doc_positions = transform(
        "chain", lambda span: transform(span[places], lambda pos: pos + span["shift"])
    )
    return least(
        *(
            size(array_distinct(flatten(positions)))
            for positions in (col("chain")[places], doc_positions)
        )
    )


def _has_consistent_slot_runs() -> Column:
    """Return whether the ``slots`` map one-to-one when each resized run is treated as a single value.

    A resized run at a chain's ``opening`` or ``closing`` may extend into the surrounding text, so every suffix or
    prefix, respectively, is tried.
    """
    opening = col("opening")
    closing = col("closing")

    def is_in_run(slot: Column, boundary: Column) -> Column:
        is_near = F.abs(slot["place"] - boundary["place"]) < size(slot["old_run"])
        return boundary.isNotNull() & is_near & (slot["old_run"] == boundary["old_run"])

    def to_token_substitution(slot: Column) -> Column:
        return _substitution(array(slot["old"]), array(slot["new"]))

    def to_run_substitution(slot: Column) -> Column:
        return when(
            _is_resized(slot), _substitution(slot["old_run"], slot["new_run"])
        ).otherwise(to_token_substitution(slot))

    def build_candidates(boundary: Column, from_end: bool) -> Column:
        run = boundary["new_run"]
        candidates = transform(
            run,
            lambda _, n: _substitution(
                boundary["old_run"], F.slice(run, -n - 1 if from_end else 1, n + 1)
            ),
        )
        return coalesce(
            array_append(candidates, to_token_substitution(boundary)), array(lit(None))
        )

    interior = transform(
        F.filter(
            "slots", lambda slot: ~is_in_run(slot, opening) & ~is_in_run(slot, closing)
        ),
        to_run_substitution,
    )

    def has_consistent_closing(first: Column) -> Column:
        return exists(
            build_candidates(closing, False),
            lambda last: _is_one_to_one(concat(interior, array(first, last))),
        )

    return exists(build_candidates(opening, True), has_consistent_closing)


def _is_resized(slot: Column) -> Column:
    return size(slot["old_run"]) != size(slot["new_run"])


def _substitution(old: Column, new: Column) -> Column:
    return struct(old.alias("old"), new.alias("new"))


def _is_one_to_one(substitutions: Column) -> Column:
    distinct_counts = (
        size(array_distinct(substitutions[field])) for field in ("old", "new")
    )
    return least(*distinct_counts) == size(array_distinct(substitutions))
