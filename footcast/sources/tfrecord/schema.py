"""Feature schema for TFRecord examples. Shards do not embed a schema, so it is stored in a sidecar file."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from footcast.runtime import create_local_dataframe
from footcast.sources.storage import Storage

SCHEMA_FILE = "schema.json"

_SPARK_TYPES = {"BYTES": "binary", "FLOAT": "float", "INT": "bigint"}


def column_name(feature: str) -> str:
    """Replace hyphens in a feature name with underscores, so the column name needs no quoting in SQL."""
    return feature.replace("-", "_")


@dataclass(frozen=True)
class Feature:
    """A required fixed-length feature. Categorical features hold IDs from 0 to ``max_id``."""

    name: str
    value_type: str
    num_values: int = 1
    max_id: int | None = None

    def __post_init__(self) -> None:
        if self.value_type not in _SPARK_TYPES or self.num_values < 1:
            raise ValueError(
                f"a feature needs at least one value of a type in {list(_SPARK_TYPES)}, got {self}"
            )

    @property
    def column(self) -> str:
        return column_name(self.name)

    @property
    def spark_type(self) -> str:
        element_type = _SPARK_TYPES[self.value_type]
        return element_type if self.num_values == 1 else f"array<{element_type}>"


@dataclass(frozen=True)
class ExampleSchema:
    features: tuple[Feature, ...]

    @classmethod
    def load(cls, storage: Storage, folder: str) -> ExampleSchema:
        return cls(
            tuple(
                Feature(**fields)
                for fields in storage.read_json(f"{folder}/{SCHEMA_FILE}")
            )
        )

    def save(self, storage: Storage, folder: str) -> None:
        storage.write_json(
            f"{folder}/{SCHEMA_FILE}", [asdict(feature) for feature in self.features]
        )

    def select(self, names: Sequence[str]) -> ExampleSchema:
        """Return a schema of the features with the given stored names, in the order requested."""
        features_by_name = {feature.name: feature for feature in self.features}
        if not names or len(features_by_name.keys() & names) < len(names):
            raise ValueError(
                f"expected distinct names among {list(features_by_name)}, got {list(names)}"
            )
        return ExampleSchema(tuple(features_by_name[name] for name in names))

    @property
    def columns(self) -> list[str]:
        return [feature.column for feature in self.features]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{feature.column}` {feature.spark_type}" for feature in self.features
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature with its type, length, minimum presence fraction and ID range."""
        return create_local_dataframe(
            spark,
            "feature string, value_type string, num_values int, min_fraction double, is_categorical boolean, "
            "min_id bigint, max_id bigint",
            feature=[feature.name for feature in self.features],
            value_type=[feature.value_type for feature in self.features],
            num_values=[feature.num_values for feature in self.features],
            min_fraction=[1.0] * len(self.features),
            is_categorical=[feature.max_id is not None for feature in self.features],
            min_id=[None if feature.max_id is None else 0 for feature in self.features],
            max_id=[feature.max_id for feature in self.features],
        )
