"""Test auditing, rewriting, sampling and exporting example shards."""

import gzip
import json
import math
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, spark_partition_id

from footcast.feature_spec import CENSUS
from footcast.operators import sampling
from footcast.plans import census_sql, examples, store_examples
from footcast.plans.training_data_sql import FORECAST_TRAINING_TABLE
from footcast.sources.storage import Storage
from footcast.sources.tfrecord import (
    MODES,
    ExampleSchema,
    ExampleStore,
    Feature,
    good_records,
    reading,
)
from tests import plain_tfrecord as plain
from tests.support import (
    assert_matches_sql,
    read_csv_rows,
    get_data_file_mtimes,
    collect_sorted_rows,
    run_sql,
    stopping_at,
    read_table_rows,
)

ALL_TABLES = pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
ID_SCHEMA = ExampleSchema((Feature("id", "INT"),))


def read_shard_files(directory):
    return [
        (name, Path(directory, name).read_bytes())
        for name in get_data_file_mtimes(directory)
        if "_transformed/" in name
    ]


def assert_csv_matches(directory, expected_rows):
    header, csv_rows = read_csv_rows(directory)
    assert header == plain.FEATURES
    parsed = [
        (*map(np.float32, row[:4]), *map(int, row[4:12]), np.float32(row[12]))
        for row in csv_rows
    ]
    assert sorted(parsed) == sorted(row[-13:] for row in expected_rows)


@pytest.fixture
def awkward_files(spark, awkward, tmp_path):
    """Write the edge-case shards and their schema to a working directory and return its path."""
    work_dir = tmp_path / "work"
    for path, content in read_table_rows(awkward, "example_shards"):
        (work_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (work_dir / path).write_bytes(content)
    CENSUS.example_schema().save(Storage(spark), str(work_dir))
    return str(work_dir)


@ALL_TABLES
def test_audit_matches_reference_reader(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    for path, content in read_table_rows(data_dir, "example_shards"):
        valid_records, error_counts, end_status, unread_bytes = plain.read_shard(
            content
        )
        counts = len(valid_records), error_counts["checksum"], error_counts["schema"]
        expected.append(
            (path, path.split("_")[0], len(content), *counts, end_status, unread_bytes)
        )
    assert collect_sorted_rows(examples.example_shard_audit(spark, data_dir)) == sorted(
        expected
    )


@ALL_TABLES
def test_full_export_contains_all_valid_test_records(spark, request, tables, out):
    data_dir = request.getfixturevalue(tables)
    exported = collect_sorted_rows(
        examples.example_export_full(spark, data_dir, output_dir=out)
    )
    assert exported == plain.expected_export_rows(
        read_table_rows(data_dir, "example_shards"), "test"
    )
    assert_csv_matches(out, exported)


def test_fixed_export_has_exact_size_and_reports_invalid_records(spark, awkward, out):
    exported = collect_sorted_rows(
        examples.example_export_fixed(spark, awkward, output_dir=out)
    )
    assert (
        len(
            {*exported}
            & {
                *plain.expected_export_rows(
                    read_table_rows(awkward, "example_shards"), "train"
                )
            }
        )
        == len(exported)
        == 3
    )
    assert_csv_matches(out, exported)
    counts = json.loads(Path(out, "record_counts.json").read_text())
    assert counts == {
        "good": 607,
        "bad_checksum": 1,
        "bad_schema": 9,
        "clean": 3,
        "bad_length": 1,
        "cut_off": 0,
    }


def test_file_and_table_sources_produce_same_sample(spark, awkward, awkward_files, out):
    table_sample = collect_sorted_rows(
        examples.example_export_fraction(spark, awkward, output_dir=out)
    )
    assert_csv_matches(out, table_sample)
    assert abs(len(table_sample) - 60.7) <= 3 + 1.8 * math.sqrt(607)
    assert (
        collect_sorted_rows(
            examples.export_examples(spark, work_dir=awkward_files, sample_size=0.1)
        )
        == table_sample
    )
    audit = examples.example_shard_audit
    assert collect_sorted_rows(
        audit(spark, work_dir=awkward_files)
    ) == collect_sorted_rows(audit(spark, awkward))
    assert (
        examples.export_examples(spark, awkward, mode="eval", sample_size=100).count()
        == 6
    )


def test_splitting_shards_preserves_records(spark, awkward, awkward_files, monkeypatch):
    def collect_records(data_dir):
        return collect_sorted_rows(
            examples.load_records(spark, data_dir, awkward_files, MODES)[0]
        )

    unsplit_records = collect_records(None)
    monkeypatch.setattr(reading, "MAX_FILE_PIECE_BYTES", 3000)
    monkeypatch.setattr(reading, "TABLE_PIECE_BYTES", 1)
    assert collect_records(None) == collect_records(awkward) == unsplit_records


def test_large_shard_is_decoded_by_multiple_tasks(spark, awkward_files, monkeypatch):
    monkeypatch.setattr(reading, "MAX_FILE_PIECE_BYTES", 20_000)
    large_shard_df = (
        ExampleStore(spark, awkward_files)
        .read()
        .where(col("shard_path").endswith("/large"))
    )
    partition_counts = Counter(
        collect_sorted_rows(large_shard_df.select(spark_partition_id()))
    )
    assert partition_counts.total() == 601 and max(partition_counts.values()) < 200


@ALL_TABLES
def test_large_sample_is_exactly_one_third_of_train_records(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    candidates = plain.expected_export_rows(
        read_table_rows(data_dir, "example_shards"), "train"
    )
    sampled = collect_sorted_rows(examples.example_sample_large(spark, data_dir))
    assert len({*sampled} & {*candidates}) == len(sampled) == len(candidates) // 3


@pytest.mark.parametrize("size", [1, 2, 7_000, 19_999, 20_000, 20_001])
def test_histogram_sampling_matches_sort_based_sampling(spark, monkeypatch, size):
    monkeypatch.setattr(sampling, "MAX_SORTED_ROWS", 10**6)
    expected = collect_sorted_rows(
        sampling.sample(spark.range(20_000, numPartitions=2), size, ["id"], seed=5)
    )
    monkeypatch.setattr(sampling, "MAX_SORTED_ROWS", 1)
    assert (
        collect_sorted_rows(
            sampling.sample(spark.range(19_999, -1, -1, 7), size, ["id"], seed=5)
        )
        == expected
    )
    assert len({*expected}) == min(size, 20_000)


@pytest.mark.parametrize("size", [0.25, 25_000])
def test_samples_are_uniform_and_seeds_are_independent(spark, size):
    df = spark.range(100_000).select(
        (col("id") % 20).cast("string").alias("shard"), F.expr("id div 20 AS number")
    )
    first, second = (
        {*collect_sorted_rows(sampling.sample(df, size, df.columns, seed))}
        for seed in (1, 2)
    )
    for bucket_counts in (
        Counter(shard for shard, _ in first),
        Counter(number // 250 for _, number in first),
    ):
        assert len(bucket_counts) == 20 and all(
            abs(count - 1250) < 150 for count in bucket_counts.values()
        )
    assert abs(len(first & second) - 6250) < 400


@pytest.mark.parametrize("size", [0.1, 3])
def test_prefilter_keeps_sampled_and_ineligible_rows(spark, size):
    df = spark.range(5000)
    is_eligible = col("id") >= 10
    prefiltered = collect_sorted_rows(
        sampling.prefilter_for_sample(df, is_eligible, size, ["id"], seed=2)
    )
    assert prefiltered == collect_sorted_rows(
        df.where(~is_eligible)
    ) + collect_sorted_rows(sampling.sample(df.where(is_eligible), size, ["id"], 2))


@pytest.mark.parametrize("size", [-1, 2.5])
def test_rejects_invalid_sample_sizes(spark, size):
    with pytest.raises(ValueError):
        sampling.sample(spark.range(3), size, ["id"], seed=1)


@ALL_TABLES
def test_rewritten_shards_are_valid_and_preserve_examples(spark, request, tables, out):
    def decode_shards(shards):
        return sorted(
            (p.split("_")[0], *row)
            for p, content in shards
            for row in plain.read_shard(content)[0].values()
        )

    data_dir = request.getfixturevalue(tables)
    actual = collect_sorted_rows(
        examples.example_shard_rewrite(spark, data_dir, output_dir=out)
    )
    assert (
        actual
        == decode_shards(read_table_rows(data_dir, "example_shards"))
        == decode_shards(read_shard_files(out))
    )
    assert all(
        plain.read_shard(content)[1:] == (Counter(), "clean", 0)
        for _, content in read_shard_files(out)
    )


def test_write_overwrites_shards_only_on_success(spark, out):
    store = ExampleStore(spark, out)
    store.write(
        spark.range(30_000, numPartitions=2),
        ID_SCHEMA,
        mode=lit("train"),
        shard_bytes=1000,
    )
    assert len(read_shard_files(out)) > 2
    store.write(spark.range(5, numPartitions=1), ID_SCHEMA, mode=lit("train"))
    committed_shards = read_shard_files(out)

    with pytest.raises(Exception, match="every example needs"):
        store.write(
            spark.range(9, numPartitions=3).select(nullif("id", lit(8)).alias("id")),
            ID_SCHEMA,
            lit("train"),
        )
    assert read_shard_files(out) == committed_shards
    assert collect_sorted_rows(good_records(store.read()).select("id")) == [
        (n,) for n in range(5)
    ]


def test_task_retry_does_not_duplicate_examples(spark, out):
    def fail_on_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 2 and TaskContext.get().attemptNumber() == 0:
                raise OSError("lost on purpose")
            yield batch

    store = ExampleStore(spark, out)
    store.write(
        spark.range(60_000, numPartitions=2).mapInArrow(
            fail_on_first_attempt, "id bigint"
        ),
        ID_SCHEMA,
        mode=lit("train"),
    )
    assert collect_sorted_rows(good_records(store.read()).select("id")) == [
        (n,) for n in range(60_000)
    ]


def test_rejects_rewriting_shards_into_source_directory(spark, awkward_files):
    original_shards = read_shard_files(awkward_files)
    with pytest.raises(ValueError, match="shards from elsewhere"):
        examples.example_shard_rewrite(
            spark, work_dir=awkward_files, output_dir=awkward_files
        )
    assert read_shard_files(awkward_files) == original_shards


def test_read_rejects_partially_committed_shards(spark, out):
    store = ExampleStore(spark, out)
    with stopping_at(ExampleSchema, "save", lambda *_: True):
        store.write(spark.range(5), ID_SCHEMA, mode=lit("test"))
    assert not store.is_complete()
    with pytest.raises(RuntimeError, match="partly in place"):
        store.read()


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_census_pipeline_exports_csv_and_reuses_shards_on_rerun(
    spark, request, tables, out
):
    data_dir = request.getfixturevalue(tables)
    train_sql = f"SELECT * EXCLUDE (line_id, dataset) REPLACE (label[1] AS label) FROM ({census_sql.CENSUS_PREPROCESS})"
    train_rows = [
        tuple(row.values())
        for row in run_sql(data_dir, f"{train_sql} WHERE dataset = 'train'").to_pylist()
    ]
    sampled = collect_sorted_rows(
        examples.census_to_sampled_csv(spark, data_dir, output_dir=out)
    )
    assert Counter(sampled) <= Counter(train_rows)
    assert abs(len(sampled) - len(train_rows) / 10) <= 3 + 1.8 * math.sqrt(
        len(train_rows)
    )
    assert_csv_matches(out, sampled)

    shard_mtimes = get_data_file_mtimes(f"{out}/train_transformed")
    assert collect_sorted_rows(
        examples.census_to_sampled_csv(spark, data_dir, sample_size=0, output_dir=out)
    ) == sorted(train_rows)
    assert get_data_file_mtimes(f"{out}/train_transformed") == shard_mtimes


def test_export_supports_file_pattern_and_column_selection(
    spark, awkward, awkward_files, out
):
    options = {
        "pattern": "tr*/larg?",
        "features": ["sex", "age"],
        "labels": ["capital-gain"],
    }
    exported_df = examples.export_examples(
        spark, work_dir=awkward_files, output_dir=out, **options
    )
    large_shard_rows = [
        row
        for row in plain.expected_export_rows(
            read_table_rows(awkward, "example_shards"), "train"
        )
        if row[0].endswith("large")
    ]
    assert collect_sorted_rows(exported_df) == [
        (*row[:2], row[12], row[2], row[3]) for row in large_shard_rows
    ]
    header, csv_rows = read_csv_rows(out)
    assert header == ["sex", "age", "capital-gain"] and len(csv_rows) == len(
        large_shard_rows
    )


def test_missing_input_or_unknown_column_preserves_previous_export(
    spark, awkward_files, tmp_path, out
):
    examples.export_examples(spark, work_dir=awkward_files, output_dir=out)
    original_mtimes = get_data_file_mtimes(out)
    CENSUS.example_schema().save(Storage(spark), str(tmp_path / "no shards"))
    with pytest.raises(FileNotFoundError):
        examples.export_examples(
            spark, work_dir=str(tmp_path / "no shards"), output_dir=out
        )
    with pytest.raises(FileNotFoundError):
        examples.export_examples(
            spark, work_dir=awkward_files, pattern="*/nothing*", output_dir=out
        )
    with pytest.raises(ValueError, match="shoe-size"):
        examples.export_examples(
            spark, work_dir=awkward_files, features=["shoe-size"], output_dir=out
        )
    assert get_data_file_mtimes(out) == original_mtimes


def test_rejects_compressed_shard(spark, awkward_files):
    shard = Path(awkward_files, "train_transformed", "large")
    shard.write_bytes(gzip.compress(shard.read_bytes()))
    with pytest.raises(Exception, match="is compressed"):
        examples.export_examples(spark, work_dir=awkward_files)


@ALL_TABLES
def test_store_day_examples_round_trip_through_shards(spark, request, tables, out):
    def min_max_scale(expr):
        min_sql, max_sql = (
            f"{agg}(if(dataset = 'train', {expr}, NULL)) OVER ()"
            for agg in ("min", "max")
        )
        return f"if({min_sql} = {max_sql}, 0.5, ({expr} - {min_sql}) / ({max_sql} - {min_sql}))::FLOAT"

    sql = rf"""
    WITH days AS (
        SELECT t.*, coalesce(nullif(regexp_replace(site_name, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'), ''), '?') AS token
        FROM ({FORECAST_TRAINING_TABLE}) t LEFT JOIN poi_mapping USING (poi_id, provider_id)
    ),
    ids AS (
        SELECT token, row_number() OVER (ORDER BY count(*) DESC, encode(token) DESC) - 1 AS id
        FROM days WHERE dataset = 'train' GROUP BY token
    )
    SELECT poi_id, provider_id, calendar_dt - DATE '1970-01-01' + 719163 AS day_ordinal,
           coalesce(id, (SELECT count(*) FROM ids)) AS site_name, {min_max_scale("dayofyear(calendar_dt)")} AS day_of_year,
           {min_max_scale("coalesce(days_until_next, 0)")} AS days_until_next,
           {min_max_scale("coalesce(days_since_last, 0)")} AS days_since_last,
           COLUMNS('spring|summer|autumn|winter')::FLOAT, customers
    FROM days LEFT JOIN ids USING (token)"""
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        store_examples.store_day_examples(spark, data_dir, output_dir=out),
        data_dir,
        sql,
    )
    assert len(ExampleStore(spark, out).schema().features) == 15
