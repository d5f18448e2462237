"""DuckDB reference query for the lines encoded by ``training_examples``, identical to the batch encoding query."""

from footcast.plans.census_sql import CENSUS_APPLY_SAVED_TRANSFORM

STREAM_CENSUS_ENCODE = CENSUS_APPLY_SAVED_TRANSFORM
