"""Sharded TFRecord files of ``Example`` protocol buffers, the input format for model training."""

from footcast.sources.tfrecord.reading import (
    GOOD,
    RECORD_KEY,
    STATUSES,
    audit_shards,
    count_statuses,
    good_records,
    read_table_records,
    status_counts,
)
from footcast.sources.tfrecord.schema import ExampleSchema, Feature
from footcast.sources.tfrecord.store import (
    MODES,
    ExampleStore,
    mode_folder,
    mode_of_shard,
)

__all__ = [
    "GOOD",
    "MODES",
    "RECORD_KEY",
    "STATUSES",
    "ExampleSchema",
    "ExampleStore",
    "Feature",
    "audit_shards",
    "count_statuses",
    "good_records",
    "mode_folder",
    "mode_of_shard",
    "read_table_records",
    "status_counts",
]
