"""Reference SQL for the queries in :mod:`countwise.queries.preparation`."""

from countwise.queries.sql_parts import (
    COUNTS,
    IS_COUNT,
    IS_PROBABILITY,
    TEST,
    TRAIN,
    model_entries_sql,
    parsed_records_sql,
    build_statement,
)


def _entry_validation_sql(table: str, is_valid_expr: str) -> str:
    return f"""SELECT '{table}' AS source, finding, count(*) AS n, min(line_id) AS first_line_id
    FROM (
        SELECT line_id, CASE
            WHEN pos IS NULL THEN 'bad_shape'
            WHEN ({is_valid_expr}) IS NOT TRUE THEN 'bad_number'
            WHEN label IN (SELECT label FROM {model_entries_sql(table)} WHERE pos = -1 AND {is_valid_expr})
                THEN 'ok'
            ELSE 'no_class_line'
        END AS finding
        FROM {table} LEFT JOIN {model_entries_sql(table)} USING (line_id)
    )
    GROUP BY finding"""


CONVERT_COMMA_RECORDS = """
SELECT regexp_extract(line, '(?s)^(.*),([^,]*)$', 1) AS attributes,
       regexp_extract(line, '(?s)^(.*),([^,]*)$', 2) AS label
FROM comma_lines WHERE contains(line, ',') AND length(line) > 1
"""

LOAD_LABELED_RECORDS = """
SELECT line_id,
       CASE WHEN line IS NULL THEN 'null_line' WHEN fields = [''] THEN 'blank'
            WHEN len(fields) = 1 THEN 'one_field' ELSE 'ok' END AS status,
       CASE WHEN len(fields) >= 2 THEN fields[:-2] END AS features,
       CASE WHEN len(fields) >= 2 THEN fields[-1] END AS label
FROM (SELECT *, string_split(rtrim(line, chr(9)), chr(9)) AS fields FROM train_lines)
"""

CHECK_INPUT_LINES = build_statement(
    TRAIN,
    """lines AS (
        SELECT *, string_split(rtrim(line, chr(9)), chr(9)) AS fields, len(fields) >= 2 AS is_record
        FROM (SELECT 'train_lines' AS source, line_id, line FROM train_lines
              UNION ALL SELECT 'test_lines', line_id, line FROM test_lines)
    )""",
    "usual AS (SELECT len(fields) FROM train GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)",
    """marked AS (
        SELECT source, line_id, unnest([
            if(line IS NULL, 'null_line', NULL),
            if(NOT is_record, 'too_few_fields', NULL),
            if(is_record AND ends_with(line, chr(9)), 'trailing_tab', NULL),
            if(is_record AND list_contains(fields, ''), 'empty_attribute', NULL),
            if(is_record AND list_contains(fields, 'CLASS'), 'class_marker', NULL),
            if(is_record AND len(fields) <> (FROM usual), 'odd_width', NULL),
            if(is_record AND fields[-1] NOT IN (SELECT label FROM train), 'unknown_label', NULL)
        ]) AS finding FROM lines
    )""",
    """wanted AS (
        SELECT source, unnest(['null_line', 'too_few_fields', 'trailing_tab', 'empty_attribute',
                               'class_marker', 'odd_width', 'unknown_label']) AS finding
        FROM (VALUES ('train_lines'), ('test_lines')) AS sources(source)
    )""",
    """SELECT source, finding, count(line_id) AS n, min(line_id) AS first_line_id
    FROM wanted LEFT JOIN marked USING (source, finding) GROUP BY ALL""",
)

CHECK_MODEL_FILES = f"""{_entry_validation_sql("count_lines", IS_COUNT)}
UNION ALL {_entry_validation_sql("model_lines", IS_PROBABILITY)}"""

LABEL_CONSISTENCY = f"""
SELECT attributes, count(*) AS n, count(DISTINCT label) AS n_labels, n_labels = 1 AS consistent
FROM {parsed_records_sql("train_lines")} GROUP BY attributes
"""

ACCURACY_CEILING = " UNION ALL ".join(f"""
    SELECT '{table}' AS source, coalesce(sum(list_sum(sizes)), 0)::BIGINT AS n_records,
           count(*) AS n_vectors, count(*) FILTER (len(sizes) > 1) AS n_conflicting,
           coalesce(sum(list_max(sizes)), 0)::BIGINT AS n_reachable,
           n_reachable / nullif(n_records, 0) AS best_accuracy
    FROM (SELECT map_values(histogram(label)) AS sizes FROM {parsed_records_sql(table)} GROUP BY features)
    """ for table in ("train_lines", "test_lines"))

UNSEEN_VALUE_REPORT = build_statement(
    TRAIN,
    TEST,
    COUNTS,
    "seen AS (SELECT pos, value, list(label) AS labels FROM counts GROUP BY ALL)",
    """SELECT pos, c.label, count(*) AS n_cells,
           count(*) FILTER (labels IS NULL OR NOT list_contains(labels, c.label)) AS n_unseen,
           count(*) FILTER (labels IS NULL) AS n_unseen_by_all
    FROM test_cells JOIN classes c USING (scope) LEFT JOIN seen USING (pos, value) GROUP BY ALL""",
)

ATTRIBUTE_DRIFT_BY_MONTH = build_statement(
    TRAIN,
    TEST,
    """before AS (
        SELECT pos, value, count(*) / sum(count(*)) OVER (PARTITION BY pos) AS old_share
        FROM train_cells GROUP BY pos, value
    )""",
    """monthly AS (
        SELECT date_trunc('month', recorded_at)::DATE AS month_start, pos, value, count(*) AS n
        FROM test_cells JOIN test USING (rid) WHERE recorded_at IS NOT NULL GROUP BY ALL
    )""",
    "now AS (SELECT *, n / sum(n) OVER (PARTITION BY month_start, pos) AS new_share FROM monthly)",
    "expected AS (FROM (SELECT DISTINCT month_start, pos FROM now) JOIN before USING (pos))",
    """gaps AS (
        SELECT *, abs(coalesce(new_share, 0) - coalesce(old_share, 0)) / 2 AS gap
        FROM now FULL JOIN expected USING (month_start, pos, value)
    )""",
    """SELECT month_start, pos, sum(n)::BIGINT AS n,
           coalesce(sum(n) FILTER (old_share IS NULL), 0)::BIGINT AS n_unseen,
           CASE WHEN count(old_share) > 0 THEN if(sum(gap) < 1e-12, 0, sum(gap)) END AS distance
    FROM gaps GROUP BY month_start, pos""",
)
