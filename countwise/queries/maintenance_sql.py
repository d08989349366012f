"""Reference SQL for the queries in :mod:`countwise.queries.maintenance`."""

from countwise.queries.classification_sql import (
    CLASSIFY_WITH_STORED_MODEL,
    PREDICT_TEST_RECORDS,
)
from countwise.queries.sql_parts import (
    COUNT_TABLE,
    COUNTS,
    STORED_COUNTS,
    STORED_PROBABILITIES,
    TRAIN,
    parsed_records_sql,
    records,
    build_statement,
)
from countwise.queries.training_sql import TRAIN_MODEL

_TRAINING_COUNTS = build_statement(TRAIN, COUNTS, COUNT_TABLE)

COMPARE_STORED_MODEL = build_statement(
    STORED_PROBABILITIES,
    f"fresh AS ({TRAIN_MODEL})",
    """SELECT pos, value, label, stored.p AS stored_p, fresh.p AS fresh_p,
           CASE WHEN stored.p IS NULL THEN 'added' WHEN fresh.p IS NULL THEN 'dropped'
                ELSE 'both' END AS status
    FROM stored FULL JOIN fresh USING (pos, value, label)""",
)

MERGE_RECORDS_INTO_COUNTS = build_statement(
    STORED_COUNTS,
    f"delivered AS ({_TRAINING_COUNTS})",
    """SELECT pos, value, label, coalesce(s.n, 0) AS n_before,
           coalesce(s.n, 0) + coalesce(d.n, 0) AS n_after,
           CASE WHEN s.n IS NULL THEN 'inserted' WHEN d.n IS NULL THEN 'unchanged'
                ELSE 'updated' END AS status
    FROM stored_counts s FULL JOIN delivered d USING (pos, value, label)""",
)

APPLY_LABEL_FIXES = build_statement(
    """latest AS (
        SELECT line_id, kind, label AS new_label FROM label_fixes
        WHERE kind = 'withdraw' OR kind = 'relabel' AND label <> ''
        QUALIFY row_number() OVER (
            PARTITION BY line_id ORDER BY fixed_at DESC NULLS LAST, fix_id DESC
        ) = 1
    )""",
    f"""fixed AS (
        SELECT features, coalesce(new_label, label) AS label
        FROM {parsed_records_sql("train_lines")} LEFT JOIN latest USING (line_id)
        WHERE kind IS DISTINCT FROM 'withdraw'
    )""",
    f"before AS ({_TRAINING_COUNTS})",
    f"after AS ({build_statement(records('train', 'fixed'), COUNTS, COUNT_TABLE)})",
    """SELECT pos, value, label, coalesce(before.n, 0) AS n_before, coalesce(after.n, 0) AS n_after
    FROM before FULL JOIN after USING (pos, value, label) WHERE n_before <> n_after""",
)

RESCORE_AFTER_RETRAINING = f"""
SELECT line_id, a.prediction AS old_prediction, b.prediction AS new_prediction
FROM ({CLASSIFY_WITH_STORED_MODEL}) a JOIN ({PREDICT_TEST_RECORDS}) b USING (line_id)
WHERE a.prediction IS DISTINCT FROM b.prediction
"""

RELEASE_MODEL_IF_BETTER = f"""
SELECT *, row_number() OVER (ORDER BY n_right DESC, model = 'fresh') = 1 AS in_use
FROM (
    SELECT 'stored' AS model, count(*) AS n_test, count(*) FILTER (correct) AS n_right
    FROM ({CLASSIFY_WITH_STORED_MODEL})
    UNION ALL SELECT 'fresh', count(*), count(*) FILTER (correct) FROM ({PREDICT_TEST_RECORDS})
)
"""
