"""Hourly forecaster that models the expected count of each cell as a product of four factors.

* The *day factor* comes from a small network over the date's seasonal and weekday features.
* The *hour factor* is the intraday profile.
* The *level* is the POI's baseline traffic.
* The *group factor* is the relative weight of a target group at that POI.

The first three act as the base layers, mapping date, hour and POI to one expected count. The group factors are
the output layer, and the only one that a refit updates.

Each factor is a ratio of observed to expected counts, so fitting takes only a few aggregations. Estimates for POIs or
groups with little data are shrunk towards the global prior, and unseen ones fall back to it.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count,
    get,
    greatest,
    lit,
    rint,
    transform,
    try_divide,
    try_element_at,
)

from footcast.functions.dates import HOURS_PER_DAY, WEEKDAYS, weekday_index
from footcast.functions.numbers import total
from footcast.functions.seasons import SEASONS
from footcast.keys import CELL_KEY, POI_KEY
from footcast.models.network import Network
from footcast.models.training import fit
from footcast.models.training_set import training_set
from footcast.operators import grid
from footcast.operators.seasonality import (
    join_calendar_features,
    build_seasonal_features,
)
from footcast.period import Period
from footcast.runtime import (
    broadcast_lookup_if_small,
    collect_bounded,
    materialize,
    run_concurrently,
)
from footcast.sources.storage import Storage

# Weight of the prior, as a pseudo-count of cells.
PRIOR_CELLS = 5.0

_WEEKDAY_FLAGS = [f"weekday_{index}" for index in WEEKDAYS]
_DAY_INPUTS = [*SEASONS, *_WEEKDAY_FLAGS]
_HIDDEN_UNITS, _EPOCHS = 12, 200
_MIN_DAY_FACTOR = 0.05

_POI_SCHEMA = "poi_id bigint, provider_id bigint, level double, own_group_factor map<bigint, double>"
_GROUP_SCHEMA = "target_group_id bigint, group_factor double"


@dataclass(frozen=True)
class TimeProfile:
    """Day and hour factors shared by all POIs and groups."""

    day_network: Network
    hour_factors: list[float]

    def join_days(self, df: DataFrame, period: Period) -> DataFrame:
        """Add ``day_factor`` to rows whose dates fall within the period."""
        days = self.day_network.score(
            _build_day_features(df.sparkSession, period), _DAY_INPUTS, "score"
        )
        factors = days.select(
            "calendar_dt", greatest("score", lit(_MIN_DAY_FACTOR)).alias("day_factor")
        )
        return join_calendar_features(df, factors)

    def factor(self) -> Column:
        return col("day_factor") * get(lit(self.hour_factors), "hour_local")


@dataclass(frozen=True)
class HourlyForecaster:
    """A fitted forecaster. The per-POI and per-group tables remain distributed."""

    profile: TimeProfile
    general_level: float
    pois: DataFrame
    groups: DataFrame

    @classmethod
    def fit(
        cls, counts: DataFrame, seed: int, shift_date: date | None = None
    ) -> HourlyForecaster:
        """Fit on one non-null count per cell.

        If ``shift_date`` marks a shift in the group distribution, the group factors use only counts from that date
        onwards, provided there are any. The other factors always use the full history.
        """
        counts = materialize(counts, "counts")
        profile, general_level, history = _fit_profile(counts, seed)
        is_recent = col("calendar_dt") >= (
            shift_date if shift_date and shift_date <= history.last else history.first
        )
        observed = col("num_tracking")
        expected = col("expected")
        poi_window = Window.partitionBy(POI_KEY)
        totals = materialize(
            profile.join_days(counts, history)
            .withColumn("expected", profile.factor())
            .groupBy(*POI_KEY, "target_group_id")
            .agg(
                total(observed).alias("people"),
                total(expected).alias("cells"),
                total(observed, is_recent).alias("recent_people"),
                total(expected, is_recent).alias("recent_cells"),
            )
            .withColumn(
                "level",
                _shrink_to_prior(
                    F.sum("people").over(poi_window),
                    F.sum("cells").over(poi_window),
                    lit(general_level),
                ),
            ),
            "poi-group-sums",
        )
        return cls(profile, general_level, *_fit_output_layer(totals))

    def refit(self, counts: DataFrame, period: Period) -> HourlyForecaster:
        """Refit only the group factors on the period's counts. Returns the model unchanged if there are none."""
        levels = self.pois.select(*POI_KEY, "level")
        totals = materialize(
            self.profile.join_days(counts.where(period.holds()), period)
            .groupBy(*POI_KEY, "target_group_id")
            .agg(
                total("num_tracking").alias("recent_people"),
                total(self.profile.factor()).alias("recent_cells"),
            )
            .join(levels, POI_KEY, "left")
            .fillna(self.general_level, "level"),
            "poi-group-sums",
        )
        if totals.isEmpty():
            return self
        pois, groups = _fit_output_layer(totals)
        unobserved = self.groups.join(groups, "target_group_id", "left_anti")
        return replace(
            self,
            pois=levels.join(pois.drop("level"), POI_KEY, "full"),
            groups=groups.union(unobserved),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str, name: str) -> HourlyForecaster:
        path = f"{path}/models/{name}"
        state = Storage(spark).read_json(f"{path}/model.json")
        if not state["complete"]:
            raise FileNotFoundError(f"the model in {path} was not saved to its end")
        return cls(
            TimeProfile(
                Network.from_lists(state["day_network"]), state["hour_factors"]
            ),
            state["general_level"],
            spark.read.schema(_POI_SCHEMA).parquet(f"{path}/pois"),
            spark.read.schema(_GROUP_SCHEMA).parquet(f"{path}/groups"),
        )

    def save(self, path: str, name: str) -> None:
        path, spark = f"{path}/models/{name}", self.pois.sparkSession
        storage = Storage(spark)
        storage.write_json(f"{path}/model.json", {"complete": False})
        run_concurrently(
            spark,
            [
                lambda: self.pois.write.parquet(f"{path}/pois", mode="overwrite"),
                lambda: self.groups.write.parquet(f"{path}/groups", mode="overwrite"),
            ],
        )
        state = {
            "complete": True,
            "day_network": self.profile.day_network.to_lists(),
            "hour_factors": self.profile.hour_factors,
            "general_level": self.general_level,
        }
        storage.write_json(f"{path}/model.json", state)

    def predict(self, cells: DataFrame, period: Period) -> DataFrame:
        """Add ``prediction`` to cells whose dates fall within the period."""
        joined = cells.join(self.pois, POI_KEY, "left").join(
            broadcast_lookup_if_small(self.groups), "target_group_id", "left"
        )
        poi_group_factor = try_element_at("own_group_factor", col("target_group_id"))
        return self.profile.join_days(joined, period).select(
            *cells.columns, self._prediction(poi_group_factor)
        )

    def predict_grid(
        self, scheduled_pois: DataFrame, groups: DataFrame, period: Period
    ) -> DataFrame:
        """Predict every open cell for the POIs and groups. Each factor is joined at its own grain, before fan-out.

        Cells are sorted by date within each partition, which enables data skipping when reading the saved table.
        """
        groups = groups.select("target_group_id")
        group_rows = collect_bounded(groups, grid.MAX_TARGET_GROUPS, "target groups")
        group_ids = lit([row.target_group_id for row in group_rows]).cast(
            "array<bigint>"
        )
        # Map lookups are linear scans, so convert each POI's factors to an array once and index into it per cell.
        factor_array = transform(
            group_ids, lambda group: try_element_at("own_group_factor", group)
        )
        pois = scheduled_pois.join(
            self.pois.withColumn("own_group_factor", factor_array), POI_KEY, "left"
        )
        days = grid.live_days(
            pois, period, scheduled_pois.count() * period.num_days
        ).where(col("open_mask") != 0)
        slots = grid.expand_open_slots(
            self.profile.join_days(days, period).sortWithinPartitions("calendar_dt")
        )
        indexed_groups = groups.withColumn(
            "place", array_position(group_ids, col("target_group_id")).cast("int")
        )
        cells = grid.expand_groups(
            slots, indexed_groups.join(self.groups, "target_group_id", "left")
        )
        return cells.select(
            *CELL_KEY,
            self._prediction(try_element_at("own_group_factor", col("place"))),
        )

    def _prediction(self, poi_group_factor: Column) -> Column:
        """Build the prediction column, rounded to two decimal places.

        This is precise enough, and the lower cardinality keeps stored forecasts small.
        """
        group_factor = coalesce(poi_group_factor, "group_factor", lit(1.0))
        prediction = (
            self.profile.factor()
            * coalesce("level", lit(self.general_level))
            * group_factor
        )
        return (rint(prediction * 100) / 100).alias("prediction")


def _fit_output_layer(totals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit the per-POI and per-group factor tables from each POI's ``level`` and its recent totals per group."""
    global_factor = try_divide(
        F.sum("recent_people"), F.sum(col("recent_cells") * col("level"))
    )
    groups = totals.groupBy("target_group_id").agg(
        coalesce(global_factor, lit(1.0)).alias("group_factor")
    )
    groups = materialize(groups, "group-factors")
    poi_group_factor = _shrink_to_prior(
        try_divide("recent_people", "level"), col("recent_cells"), col("group_factor")
    )
    per_group = totals.join(
        broadcast_lookup_if_small(groups), "target_group_id"
    ).withColumn("own_group_factor", poi_group_factor)
    return (
        grid.pack_by_group(per_group, [*POI_KEY, "level"], "own_group_factor"),
        groups,
    )


def _fit_profile(counts: DataFrame, seed: int) -> tuple[TimeProfile, float, Period]:
    """Fit the time profile and return it with the mean count and the period covered by the counts.

    Counts are normalized by their POI's mean to avoid bias from POIs reporting at different times.
    """
    poi_means = counts.groupBy(POI_KEY).agg(avg("num_tracking").alias("poi_mean"))
    hourly_totals = materialize(
        counts.join(poi_means, POI_KEY)
        .groupBy("calendar_dt", "hour_local")
        .agg(
            F.sum("num_tracking").alias("people"),
            F.sum("poi_mean").alias("expected"),
            count("*").alias("cells"),
        ),
        "hourly-totals",
    )
    ratio = coalesce(try_divide(F.sum("people"), F.sum("expected")), lit(1.0))
    hour_stats = hourly_totals.groupBy("hour_local").agg(
        ratio.alias("factor"),
        F.sum("people").alias("people"),
        F.sum("cells").alias("cells"),
        F.min("calendar_dt").alias("first"),
        F.max("calendar_dt").alias("last"),
    )
    hour_stats = collect_bounded(hour_stats, HOURS_PER_DAY, "hours of the day")
    factor_by_hour = {row.hour_local: row.factor for row in hour_stats}
    hour_factors = [factor_by_hour.get(hour, 1.0) for hour in range(HOURS_PER_DAY)]

    daily_labels = (
        hourly_totals.withColumn(
            "expected", col("expected") * get(lit(hour_factors), "hour_local")
        )
        .groupBy("calendar_dt")
        .agg(
            ratio.alias("label"),
            F.sum("expected").alias("weight"),
            lit(0.0).alias("scatter"),
        )
    )
    history = Period.covering(Period(row.first, row.last) for row in hour_stats)
    examples = join_calendar_features(
        daily_labels, _build_day_features(counts.sparkSession, history)
    )
    day_network, _ = fit(
        training_set(examples, _DAY_INPUTS), [_HIDDEN_UNITS], _EPOCHS, seed
    )
    mean_count = sum(row.people for row in hour_stats) / max(
        sum(row.cells for row in hour_stats), 1
    )
    return TimeProfile(day_network, hour_factors), mean_count, history


def _build_day_features(spark: SparkSession, period: Period) -> DataFrame:
    weekday = weekday_index("calendar_dt")
    flags = {
        name: (weekday == index).cast("double")
        for index, name in enumerate(_WEEKDAY_FLAGS)
    }
    return build_seasonal_features(grid.date_spine(spark, period)).withColumns(flags)


def _shrink_to_prior(observed: Column, num_cells: Column, prior: Column) -> Column:
    """Return the observed mean per cell, smoothed with ``PRIOR_CELLS`` pseudo-observations of ``prior``."""
    return (observed + PRIOR_CELLS * prior) / (num_cells + PRIOR_CELLS)
