"""Tests for reading census files and for fitting, saving and applying the feature transform."""

import json
import random
import string
from collections import Counter
from itertools import product
from pathlib import Path

import pytest
from pyspark.ml import Pipeline

from footcast import cli
from footcast.feature_spec import FeatureSpec
from footcast.functions.text import normalize_delimiters
from footcast.models.feature_transform import FeatureTransform
from footcast.operators import vocabulary
from footcast.plans import census, census_sql
from footcast.sources.text_files import read_lines
from tests import plain_tfrecord as plain
from tests.awkward import make_census_line
from tests.support import (
    assert_matches_sql,
    get_data_file_mtimes,
    make_dataframe,
    collect_sorted_rows,
    run_sql,
    read_table_rows,
    write_warehouse,
)


def read_vocabularies(directory):
    def read_tokens(feature_dir):
        (file,) = feature_dir.glob("part-*")
        return file.read_bytes().decode().split("\n")[:-1]

    return {
        path.name.removeprefix("feature="): read_tokens(path)
        for path in Path(directory, "vocabularies").glob("feature=*")
    }


def expected_vocabularies(data_dir):
    sql = f"SELECT feature, list(token ORDER BY token_id) FROM ({census_sql.CENSUS_VOCABULARY}) GROUP BY feature"
    return dict(zip(*run_sql(data_dir, sql).to_pydict().values()))


def test_preprocess_files_writes_shards_and_is_idempotent(spark, tmp_path, out):
    # Synthetic census records.
    (tmp_path / "people.data").write_text(
        "20, Private, 1000, HS-grad, 9, Never-married, Sales, Own-child, White, Male, 0, 0, 20, Canada, <=50K\n"
        "60, ?, 2000, Masters, 14, Divorced, ?, Unmarried, Black, Female, 5000, 0, 60, Canada, >50K\n\n"
    )
    (tmp_path / "people.test").write_text(
        "header line\n"
        "70, State-gov, 3000, Masters, , Divorced, Sales, Unmarried, White, Male, 2500, 0, 40, Peru, >50K.\n"
    )
    input_paths = {
        "train_files": str(tmp_path / "*.data"),
        "test_files": str(tmp_path / "people.test"),
    }
    census.preprocess_files(spark, **input_paths, output_dir=out)
    encoded_rows = collect_sorted_rows(
        census.preprocess_files(spark, **input_paths, output_dir=out).drop("line_id")
    )

    assert encoded_rows[0] == (
        "test",
        1.25,
        0.5,
        0.5,
        0.5,
        2,
        0,
        1,
        0,
        0,
        0,
        0,
        1,
        [1.0, 0.0],
    )
    stored_rows = [
        (name.split("_")[0], *values)
        for name in get_data_file_mtimes(out)
        if "_transformed/" in name
        for values in plain.read_shard(Path(out, name).read_bytes())[0].values()
    ]
    assert sorted(stored_rows) == encoded_rows and len(encoded_rows) == 3
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/rejected_lines").select("line_no", "reason")
    ) == [(3, "blank")]
    assert read_vocabularies(f"{out}/transform")["education"] == ["Masters", "HS-grad"]


def test_normalize_delimiters_only_trims_whitespace_around_fields(spark):
    lines = [
        "".join(chars)
        for length in range(6)
        for chars in product("a, \t\x0b\u00a0", repeat=length)
    ]
    lines_df = make_dataframe(spark, "line string", [(line,) for line in lines])
    expected = {
        line: ",".join(field.strip(string.whitespace) for field in line.split(","))
        for line in lines
    }
    assert (
        dict(
            collect_sorted_rows(
                lines_df.select("line", normalize_delimiters(lines_df.line))
            )
        )
        == expected
    )


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "700")
    configure("spark.sql.files.openCostInBytes", "1")
    for name, count in (("long", 2000), ("short", 3), ("tiny", 1)):
        (tmp_path / name).write_text(
            "\n".join(str(line_no) for line_no in range(1, count + 1))
        )
    lines = read_lines(
        spark, {"train": str(tmp_path), "test": str(tmp_path / "short")}
    ).collect()
    assert len({line.line_id for line in lines}) == len(lines) == 2007
    assert all(line.line_no == int(line.line) for line in lines)


def test_writes_one_vocabulary_file_per_feature_in_id_order(spark, awkward, out):
    census.census_vocabulary(spark, awkward, output_dir=out)
    assert read_vocabularies(out) == expected_vocabularies(awkward)
    assert len(get_data_file_mtimes(out)) == 8


def test_vocabularies_exceeding_task_and_broadcast_limits_produce_same_ids(
    spark, sample, monkeypatch, out
):
    monkeypatch.setattr(vocabulary, "MAX_TOKENS_PER_TASK", 5)
    monkeypatch.setattr(vocabulary, "MAX_BROADCAST_BYTES", 1000)
    assert_matches_sql(
        census.census_preprocess(spark, sample, output_dir=out),
        sample,
        census_sql.CENSUS_PREPROCESS,
    )
    assert read_vocabularies(f"{out}/transform") == expected_vocabularies(sample)


def test_saved_transform_requires_all_artifacts_but_no_training_data(
    spark, awkward, tmp_path, out
):
    encoded_rows = collect_sorted_rows(
        census.census_apply_saved_transform(spark, awkward, output_dir=out)
    )
    test_lines = [
        line for line in read_table_rows(awkward, "census_lines") if line[1] == "test"
    ]
    test_only_dir = write_warehouse(tmp_path / "later", census_lines=test_lines)
    assert (
        collect_sorted_rows(
            census.encode_test_lines(spark, test_only_dir, work_dir=out)
        )
        == encoded_rows
    )

    for name in get_data_file_mtimes(out):
        content = Path(out, name).read_bytes()
        Path(out, name).unlink()
        with pytest.raises(FileNotFoundError):
            census.encode_test_lines(spark, test_only_dir, work_dir=out)
        Path(out, name).write_bytes(content)


def test_all_tokens_are_out_of_vocabulary_without_training_data(spark, tmp_path):
    data_dir = write_warehouse(
        tmp_path, census_lines=[(1, "test", "a.test", 2, make_census_line())]
    )
    for job_name in (
        "census_preprocess",
        "census_scale_optional",
        "census_test_coverage",
    ):
        assert_matches_sql(
            getattr(census, job_name)(spark, data_dir),
            data_dir,
            getattr(census_sql, job_name.upper()),
        )


def test_out_of_vocabulary_tokens_hash_evenly_into_buckets(spark, tmp_path):
    train_lines = [make_census_line(f6=token) for token in ("b", "a", "a")]
    test_lines = [
        make_census_line(f6=f"job {n}", f13=f"job {n}") for n in range(800)
    ] + [make_census_line(f6="b")] * 2
    lines = [("train", line) for line in train_lines] + [
        ("test", line) for line in test_lines
    ]
    data_dir = write_warehouse(
        tmp_path,
        census_lines=[
            (n, split, split, n + 2, line) for n, (split, line) in enumerate(lines)
        ],
    )
    result = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(census.census_unseen_buckets(spark, data_dir))
    }

    assert result["occupation", "b"] == (2, 1, 1) and result["sex", "Male"] == (
        802,
        0,
        0,
    )
    buckets = [result["occupation", f"job {n}"][2] - 2 for n in range(800)]
    assert [result["native-country", f"job {n}"] for n in range(800)] == [
        (1, None, 1 + bucket) for bucket in buckets
    ]
    assert (
        sorted(Counter(buckets)) == list(range(8))
        and min(Counter(buckets).values()) > 60
    )


def test_feature_transform_works_as_ml_pipeline_stage(spark):
    spec = FeatureSpec(
        ["size", "extra", "colour", "kind"],
        ["size"],
        ["colour"],
        "kind",
        ["a", "b", "c"],
        ["extra"],
        4,
    )
    schema = "id int, size double, extra double, colour string, kind string"
    rows = [
        (1, 2.0, 8.0, "red", "a"),
        (2, 4.0, None, " red\t", "c."),
        (3, 6.0, 4.0, "blue", None),
    ]
    model = Pipeline(stages=[FeatureTransform(spec)]).fit(
        make_dataframe(spark, schema, random.Random(1).sample(rows, 3))
    )
    *train_rows, unseen_row = collect_sorted_rows(
        model.transform(
            make_dataframe(spark, schema, [*rows, (4, 10.0, -8.0, "green", "b")])
        )
    )

    assert train_rows == [
        (1, 0.0, 1.0, 0, [1, 0, 0]),
        (2, 0.5, 0.0, 0, [0, 0, 1]),
        (3, 1.0, 0.5, 1, [0, 0, 0]),
    ]
    assert unseen_row[:3] == (4, 2.0, -1.0) and 2 <= unseen_row[3] <= 5
    assert [feature.max_id for feature in model.stages[0].schema.features] == [
        None,
        None,
        5,
        None,
    ]


def test_cli_preprocesses_files_with_custom_feature_spec(spark, tmp_path, out):
    fields = ["id", "size", "colour", "price"]
    spec = {
        "fields": fields,
        "numeric": ["size"],
        "categories": ["colour"],
        "label": "price",
    }
    (tmp_path / "spec").write_text(
        json.dumps(spec | {"passed_through": {"id": "INT", "price": "FLOAT"}})
    )
    (tmp_path / "train-files").write_text(
        "9007199254740993, 2, red, 1.5\n2, 6, blue, 2\nx, 4, red, 1\n"
    )
    (tmp_path / "test-files").write_text("1, 2, red, 1.\n3, 3, green, 4.\n")
    path_args = [
        f"--{name}={tmp_path / name}"
        for name in ("spec", "train-files", "test-files", "save-result")
    ]
    cli.main(["preprocess_files", *path_args, "--output-dir", out])
    encoded_df = spark.read.parquet(str(tmp_path / "save-result")).select(
        spec["fields"]
    )
    assert collect_sorted_rows(encoded_df) == [
        (2, 1.0, 1, 2.0),
        (3, 0.25, 2, 4.0),
        (9007199254740993, 0.0, 0, 1.5),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/rejected_lines").select("reason", "field_name")
    ) == [("bad_number", "id")]
