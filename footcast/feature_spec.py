"""Feature specifications that define raw input fields and their preprocessing, including the census dataset spec."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path

from footcast.sources.tfrecord import ExampleSchema, Feature


@dataclass(frozen=True)
class FeatureSpec:
    """The ordered ``fields`` of an input line or table, and their roles. Fields without a role are ignored.

    Numeric fields are scaled using their training range; missing optional values default to 0. Categorical fields are
    encoded as IDs, with ``unseen_buckets`` extra IDs for out-of-vocabulary tokens; ``missing_token`` replaces null and
    empty tokens. The label is one-hot encoded. Fields in ``passed_through`` are stored unchanged as ``INT``,
    ``FLOAT`` or ``BYTES``. A label without classes must be passed through.
    """

    fields: Sequence[str]
    numeric: Sequence[str]
    categories: Sequence[str]
    label: str
    classes: Sequence[str] = ()
    optional_numeric: Sequence[str] = ()
    unseen_buckets: int = 1
    missing_token: str | None = None
    passed_through: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_file(cls, path: str) -> FeatureSpec:
        """Load a spec from a local JSON file whose keys match this class's attributes."""
        return cls(**json.loads(Path(path).read_text(encoding="utf-8")))

    def __post_init__(self) -> None:
        unknown_fields = {
            *self.scaled,
            *self.categories,
            *self.passed_through,
            self.label,
        } - set(self.fields)
        if unknown_fields:
            raise ValueError(f"{sorted(unknown_fields)} are not among the fields")
        if bool(self.classes) == (self.label in self.passed_through):
            raise ValueError(
                f"the label {self.label} must either have classes or be passed through"
            )
        if self.unseen_buckets < 1:
            raise ValueError(
                f"unseen tokens need at least one bucket, got {self.unseen_buckets}"
            )

    @property
    def scaled(self) -> list[str]:
        return [*self.numeric, *self.optional_numeric]

    @property
    def unchanged(self) -> list[Feature]:
        return [
            Feature(name, value_type)
            for name, value_type in self.passed_through.items()
        ]

    def example_schema(
        self, vocabulary_sizes: Mapping[str, int] | None = None
    ) -> ExampleSchema:
        """Return the encoded feature schema, with the label last. ID ranges require ``vocabulary_sizes``."""
        max_ids = {
            name: size + self.unseen_buckets - 1
            for name, size in (vocabulary_sizes or {}).items()
        }
        features = [
            *self.unchanged,
            *(Feature(name, "FLOAT") for name in self.scaled),
            *(
                Feature(name, "INT", max_id=max_ids.get(name))
                for name in self.categories
            ),
            *(
                [Feature(self.label, "FLOAT", num_values=len(self.classes))]
                if self.classes
                else []
            ),
        ]
        return ExampleSchema(
            tuple(sorted(features, key=lambda feature: feature.name == self.label))
        )


# Census income dataset: all columns in file order, the feature columns, and the two income classes.
CENSUS = FeatureSpec(
    fields=(
        "age",
        "workclass",
        "fnlwgt",
        "education",
        "education-num",
        "marital-status",
        "occupation",
        "relationship",
        "race",
        "sex",
        "capital-gain",
        "capital-loss",
        "hours-per-week",
        "native-country",
        "label",
    ),
    numeric=("age", "capital-gain", "capital-loss", "hours-per-week"),
    categories=(
        "workclass",
        "education",
        "marital-status",
        "occupation",
        "relationship",
        "race",
        "sex",
        "native-country",
    ),
    label="label",
    classes=(">50K", "<=50K"),
)
