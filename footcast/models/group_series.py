"""Daily counts per gender-age group, used as labels for a network with one output per group."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count_distinct,
    from_json,
    inline,
    isnotnull,
    lit,
    transform,
    try_element_at,
    when,
)

from footcast.functions.numbers import total, zero_if_null
from footcast.functions.seasons import SEASONS
from footcast.keys import POI_KEY
from footcast.models.network import Network
from footcast.models.training_set import Examples, TrainingSet, training_set
from footcast.operators import grid
from footcast.operators.cells import get_latest_non_null_counts
from footcast.operators.seasonality import build_seasonal_features
from footcast.period import Period
from footcast.runtime import collect_bounded, materialize, run_concurrently


@dataclass(frozen=True)
class GroupSeries:
    """Daily time series with seasonal features and a ``label`` array of each group's mean count per reporting POI."""

    days: DataFrame
    group_ids: list[int]

    @classmethod
    def of(
        cls, trackings: DataFrame, target_groups: DataFrame, period: Period
    ) -> GroupSeries:
        groups = target_groups.select("target_group_id")
        group_ids = sorted(
            row[0]
            for row in collect_bounded(groups, grid.MAX_TARGET_GROUPS, "target groups")
        )
        trackings = trackings.where(period.holds())
        reporting_pois = trackings.groupBy("calendar_dt").agg(
            count_distinct(*POI_KEY).alias("pois")
        )
        group_totals = (
            get_latest_non_null_counts(trackings)
            .groupBy("calendar_dt", "target_group_id")
            .agg(total("num_tracking").alias("people"))
            .where(col("target_group_id").isin(group_ids))
        )
        mean_per_poi = transform(
            _id_array(group_ids),
            lambda group: zero_if_null(try_element_at("people", group)) / col("pois"),
        )
        days = (
            build_seasonal_features(grid.date_spine(trackings.sparkSession, period))
            .join(reporting_pois, "calendar_dt", "left")
            .join(
                grid.pack_by_group(group_totals, ["calendar_dt"], "people"),
                "calendar_dt",
                "left",
            )
            .select(
                "calendar_dt",
                *SEASONS,
                when(isnotnull("pois"), mean_per_poi).alias("label"),
            )
        )
        return cls(materialize(days, "group-series"), group_ids)

    def training_sets(self, *conditions: Column) -> list[TrainingSet]:
        labelled = self.days.dropna(subset="label").withColumns(
            {"weight": lit(1.0), "scatter": lit(0.0)}
        )
        loaders = [
            partial(training_set, labelled.where(cond), SEASONS, len(self.group_ids))
            for cond in conditions
        ]
        return run_concurrently(self.days.sparkSession, loaders)

    def predict(self, networks: Mapping[str, Network]) -> DataFrame:
        """Return one row per date and group, with its ``label`` and a prediction column for each network."""
        scored = self.days.withColumn("target_group_id", _id_array(self.group_ids))
        for name, network in networks.items():
            scored = network.score_all(scored, SEASONS, name)
        per_group = arrays_zip(
            "target_group_id", coalesce("label", array()).alias("label"), *networks
        )
        return scored.select("calendar_dt", inline(per_group))


def compute_share_ratios(before: TrainingSet, after: TrainingSet) -> np.ndarray:
    """Return each group's label share after a distribution shift divided by its share before, or 1 if undefined."""
    old, new = (
        data.sum(lambda examples: examples.weights @ examples.labels)
        for data in (before, after)
    )
    return np.divide(
        new * old.sum(),
        old * new.sum(),
        out=np.ones_like(old),
        where=old * new.sum() > 0,
    )


def restate_labels(changes: np.ndarray, examples: Examples) -> Examples:
    """Reweight each group's labels by its share ratio in ``changes``, preserving daily totals."""
    weighted = examples.labels * changes
    old = examples.labels.sum(axis=1, keepdims=True)
    new = weighted.sum(axis=1, keepdims=True)
    return replace(
        examples,
        labels=np.divide(
            weighted * old, new, out=examples.labels.copy(), where=new > 0
        ),
    )


def _id_array(ids: list[int]) -> Column:
    return from_json(lit(str(ids)), "array<bigint>")
