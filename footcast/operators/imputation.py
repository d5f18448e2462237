"""Imputation of cells for which a model has no prediction.

Open cells are imputed with the peer average, rounded to an integer, or 0 if there are no peers. Any prediction within
its own POI's regular hours counts as a peer, even if that POI is inactive or has a special day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
    when,
)

from footcast.functions.dates import HOURS_PER_DAY, year_month
from footcast.functions.numbers import total
from footcast.functions.opening import in_regular_hours, is_live, is_open
from footcast.keys import PEER_KEY
from footcast.operators.grid import (
    expand_groups,
    join_packed_cells,
    expand_open_slots,
    pack_by_group,
)
from footcast.operators.schedule import filter_regular_hours
from footcast.runtime import broadcast_lookup_if_small, broadcast_if_small

_PEER_SLOT_KEY = ["calendar_dt", "hour_local", "provider_id"]


def peer_mean(prediction: Column | str) -> Column:
    """Return an aggregate for the mean, rounded to the nearest integer with ties away from zero."""
    return F.round(avg(prediction))


def compute_peer_averages(
    predictions: DataFrame, opening_hours: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``num_peers`` and ``avg_prediction`` per date, hour, provider and group from deduplicated predictions."""
    return (
        filter_regular_hours(predictions, opening_hours)
        .groupBy(*by, *PEER_KEY)
        .agg(
            count("prediction").alias("num_peers"),
            peer_mean("prediction").alias("avg_prediction"),
        )
    )


def prediction_type(prediction: Column | str) -> Column:
    """Label the source of a value: ``prediction`` for model output, ``average`` for any imputed value."""
    return when(isnull(prediction), "average").otherwise("prediction")


def impute_prediction(prediction: Column | str) -> Column:
    """Return the model's prediction, falling back to ``avg_prediction`` if ``is_open`` is set, and then to 0."""
    return coalesce(
        prediction, when(col("is_open") == 1, col("avg_prediction")), lit(0.0)
    )


def mask_closed(measure: Column) -> Column:
    """Return the measure, including nulls, where ``is_open`` is set, and 0 elsewhere."""
    return when(col("is_open") == 1, measure).otherwise(0)


def impute_grid(
    slots: DataFrame,
    groups: DataFrame,
    predictions: DataFrame,
    opening_hours: DataFrame,
    num_provider_days: int,
) -> DataFrame:
    """Expand slots to cells and fill them from one model's deduplicated predictions, imputing missing values.

    ``num_provider_days`` is the number of providers times the number of days that the predictions cover. It bounds the
    size of the peer averages table, which does not grow with the number of POIs.
    """
    peer_avgs = pack_by_group(
        compute_peer_averages(predictions, opening_hours),
        _PEER_SLOT_KEY,
        "avg_prediction",
    )
    peer_avgs = broadcast_if_small(
        peer_avgs, num_provider_days * HOURS_PER_DAY * groups.count()
    )
    packed_slots = join_packed_cells(slots, predictions, "prediction").join(
        peer_avgs, _PEER_SLOT_KEY, "left"
    )
    return (
        expand_groups(packed_slots, groups, packed=["prediction", "avg_prediction"])
        .withColumns(
            {
                "prediction_type": prediction_type("prediction"),
                "prediction": impute_prediction("prediction"),
            }
        )
        .withColumn("masked_prediction", mask_closed(col("prediction")))
    )


def count_imputation_sources(
    cells: DataFrame, days: DataFrame, groups: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Count open cells per model and month by value source: model prediction, peer average or zero fill.

    ``cells`` holds deduplicated non-null predictions with their POI's schedule and go-live date, and ``days`` holds the
    grid's live days. The full grid is never built: if a date, hour and group has any peer, all POIs open in that hour
    are covered, so only the count of open POIs is needed.
    """
    pois_per_mask = days.groupBy("calendar_dt", "provider_id", "open_mask").agg(
        count("*").alias("open_pois")
    )
    open_pois = (
        expand_open_slots(pois_per_mask)
        .groupBy(_PEER_SLOT_KEY)
        .agg(F.sum("open_pois").alias("open_pois"))
    )
    prediction_counts = (
        cells.where(in_regular_hours())
        .join(broadcast_lookup_if_small(groups), "target_group_id", "left_semi")
        .groupBy("model_name", *_PEER_SLOT_KEY)
        .agg(
            count_distinct("target_group_id").alias("groups"),
            count_if(is_live() & is_open()).alias("own"),
        )
    )
    covered_cells = total(col("open_pois") * col("groups"))
    open_cells = F.sum("open_pois") * groups.count()
    return (
        open_pois.withColumn(
            "model_name", explode(lit(list(models)).cast("array<string>"))
        )
        .join(prediction_counts, ["model_name", *_PEER_SLOT_KEY], "left")
        .groupBy("model_name", year_month("calendar_dt").alias("year_month"))
        .agg(
            open_cells.alias("open_cells"),
            total("own").alias("own_cells"),
            (covered_cells - total("own")).alias("peer_cells"),
            (open_cells - covered_cells).alias("zero_cells"),
        )
        .where(col("open_cells") > 0)
    )
