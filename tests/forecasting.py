"""Shared helpers for the forecasting tests."""

import numpy as np
import pandas as pd

from footcast.plans.holidays_sql import SERIES
from footcast.plans.seasons_sql import four_seasons
from footcast.sources.warehouse import SCHEMAS
from tests.support import collect_sorted_rows, read_table_rows, write_warehouse

HIDDEN_WEIGHTS = np.sin(np.outer([1, 2, 3, 4], [1, 2, 3, 4, 5]))
OUTPUT_WEIGHTS = np.cos([1, 2, 3, 4, 5])


def labelled(train_filter="dataset = 'train'"):
    return f"""(
    WITH {SERIES}
    SELECT *, customers / avg(customers) FILTER ({train_filter}) OVER (PARTITION BY poi_id, provider_id) AS label
    FROM series JOIN {four_seasons()} USING (calendar_dt)
    WHERE customers > 0 QUALIFY label IS NOT NULL)"""


TEST_LABELS_SQL = f"SELECT poi_id, provider_id, calendar_dt, label FROM {labelled()} WHERE dataset = 'test'"


def to_pandas(table) -> pd.DataFrame:
    return (table.toArrow() if hasattr(table, "toArrow") else table).to_pandas(
        date_as_object=False
    )


def mse(left, right) -> float:
    return float(np.mean(np.asarray(left - right) ** 2))


def write_with_later_counts_tripled(
    data_dir, output_dir, table_name, date_idx, count_idx, since
):
    tables = {name: read_table_rows(data_dir, name) for name in SCHEMAS}
    tables[table_name] = [
        (
            (*row[:count_idx], row[count_idx] * 3, *row[count_idx + 1 :])
            if row[count_idx] and row[date_idx] >= since
            else row
        )
        for row in reversed(tables[table_name])
    ]
    return write_warehouse(output_dir, **tables)


def collect_predictions(df, *prediction_cols):
    key_cols = [
        name
        for name, dtype in df.dtypes
        if dtype != "double" and name not in ("customers", "num_tracking")
    ]
    return np.array(
        [
            row[len(key_cols) :]
            for row in collect_sorted_rows(df.select(*key_cols, *prediction_cols))
        ]
    )
