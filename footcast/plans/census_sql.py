"""DuckDB reference queries for the ``census`` jobs with their default settings."""

from footcast.feature_spec import CENSUS
from footcast.sources.tfrecord.schema import column_name

_TEXTS = [*CENSUS.categories, CENSUS.label]


def _field(name: str) -> str:
    return f"fields[{CENSUS.fields.index(name) + 1}]"


def _is_number(name: str) -> str:
    return rf"regexp_full_match({_field(name)}, '-?[0-9]{{1,9}}(\.[0-9]+)?')"


def _strip(text: str) -> str:
    return f"trim({text}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def _min_max_scale(column: str) -> str:
    low, high = (
        f"{bound}({column}) FILTER (dataset = 'train') OVER ()"
        for bound in ("min", "max")
    )
    return f"if({low} = {high}, 0.5, ({column} - {low}) / ({high} - {low}))::FLOAT AS {column}"


def _token_id(name: str) -> str:
    from_clause = f"FROM vocabulary WHERE feature = '{name}'"
    column = column_name(name)
    return f"coalesce((SELECT token_id {from_clause} AND token = p.{column}), (SELECT count(*) {from_clause})) AS {column}"


def _unpivot(names: tuple[str, ...], value: str) -> str:
    return " UNION ALL ".join(
        f"SELECT dataset, '{name}' AS feature, {column_name(name)} AS {value} FROM parsed"
        for name in names
    )


_LINES = rf"""
split AS (
    SELECT *, list_transform(
        string_split(if(dataset = 'test', regexp_replace(line, '\.\z', ''), line), ','), lambda f: {_strip("f")}
    ) AS fields
    FROM census_lines WHERE dataset = 'train' OR line_no <> 1
),
checked AS (
    SELECT *,
           CASE {" ".join(f"WHEN NOT {_is_number(name)} THEN '{name}'" for name in CENSUS.numeric)} END AS bad_number,
           CASE {" ".join(f"WHEN {_field(name)} = '' THEN '{name}'" for name in _TEXTS)} END AS empty_field,
           CASE WHEN fields = [''] THEN 'blank' WHEN len(fields) <> 15 THEN 'field_count'
                WHEN bad_number IS NOT NULL THEN 'bad_number' WHEN empty_field IS NOT NULL THEN 'empty_field'
           END AS reason
    FROM split
),
parsed AS (
    SELECT line_id, dataset,
           {", ".join(f"TRY_CAST({_field(name)} AS DOUBLE) AS {column_name(name)}" for name in CENSUS.numeric)},
           {", ".join(f"{_field(name)} AS {column_name(name)}" for name in _TEXTS)},
           if({_is_number("education-num")}, TRY_CAST({_field("education-num")} AS DOUBLE), NULL) AS optional
    FROM checked WHERE reason IS NULL
),
numbers AS ({_unpivot(CENSUS.numeric, "number")}),
tokens AS ({_unpivot(CENSUS.categories, "token")}),
vocabulary AS (
    SELECT feature, token,
           row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, token DESC) - 1 AS token_id,
           count(*) AS num_rows
    FROM tokens WHERE dataset = 'train'
    GROUP BY feature, token
)"""

_CLEAN_LABEL = _strip("replace(label, '.', '')")

CENSUS_PREPROCESS = f"""
WITH {_LINES}
SELECT line_id, dataset, {", ".join(_min_max_scale(column_name(name)) for name in CENSUS.numeric)},
       {", ".join(_token_id(name) for name in CENSUS.categories)},
       [({_CLEAN_LABEL} = '>50K')::FLOAT, ({_CLEAN_LABEL} = '<=50K')::FLOAT] AS label
FROM parsed p
"""

CENSUS_APPLY_SAVED_TRANSFORM = (
    f"SELECT * EXCLUDE (dataset) FROM ({CENSUS_PREPROCESS}) WHERE dataset = 'test'"
)

CENSUS_PARSE = f"""
WITH {_LINES}
SELECT * EXCLUDE (optional) REPLACE ({", ".join(f"{c}::FLOAT AS {c}" for c in map(column_name, CENSUS.numeric))})
FROM parsed
"""

CENSUS_REJECTED_LINES = f"""
WITH {_LINES}
SELECT line_id, file_name, line_no, line, len(fields)::INT AS num_fields, reason,
       CASE reason WHEN 'bad_number' THEN bad_number WHEN 'empty_field' THEN empty_field END AS field_name
FROM checked WHERE reason IS NOT NULL
"""

CENSUS_FEATURE_RANGES = f"""
WITH {_LINES}
SELECT feature, min(number)::FLOAT AS min_value, max(number)::FLOAT AS max_value, count(number) AS num_rows
FROM (SELECT unnest({list(CENSUS.numeric)}) AS feature)
LEFT JOIN (FROM numbers WHERE dataset = 'train') USING (feature)
GROUP BY feature
"""

CENSUS_VOCABULARY = f"WITH {_LINES} FROM vocabulary"

CENSUS_TRANSFORMED_SCHEMA = f"""
WITH {_LINES}
SELECT feature, if(is_categorical, 'INT', 'FLOAT') AS value_type, if(feature = 'label', 2, 1) AS num_values,
       1::DOUBLE AS min_fraction, is_categorical, if(is_categorical, 0, NULL)::BIGINT AS min_id,
       if(is_categorical, count(token), NULL) AS max_id
FROM (
    SELECT feature, list_contains({list(CENSUS.categories)}, feature) AS is_categorical
    FROM (SELECT unnest({[*CENSUS.numeric, *_TEXTS]}) AS feature)
)
LEFT JOIN vocabulary USING (feature)
GROUP BY feature, is_categorical
"""

CENSUS_SCALE_OPTIONAL = f"""
WITH {_LINES}
SELECT line_id, dataset, optional IS NULL AS was_missing, {_min_max_scale("education_num")}
FROM (SELECT *, coalesce(optional, 0) AS education_num FROM parsed)
"""

CENSUS_TEST_COVERAGE = f"""
WITH {_LINES},
judged AS (
    SELECT feature, (number + 0)::TEXT AS value,
           coalesce(number BETWEEN min(number) FILTER (dataset = 'train') OVER same_feature
                               AND max(number) FILTER (dataset = 'train') OVER same_feature, false) AS covered
    FROM numbers WINDOW same_feature AS (PARTITION BY feature) QUALIFY dataset = 'test'
    UNION ALL
    SELECT feature, token, token_id IS NOT NULL
    FROM tokens LEFT JOIN vocabulary USING (feature, token) WHERE dataset = 'test'
)
SELECT feature, count(value) AS test_rows, count(*) FILTER (NOT covered) AS uncovered_rows,
       count(DISTINCT value) FILTER (NOT covered) AS uncovered_values
FROM (SELECT unnest({[*CENSUS.numeric, *CENSUS.categories]}) AS feature) LEFT JOIN judged USING (feature)
GROUP BY feature
"""
