"""Reference SQL for the queries in :mod:`countwise.queries.classification`."""

from countwise.queries.inputs import CATEGORIES_AND_AGE
from countwise.queries.sql_parts import (
    IS_COUNT,
    PLAIN_RULE,
    PRODUCTS,
    STORED_MODEL,
    STORED_RULE,
    TEST,
    TRAIN,
    respondent_records_sql,
    model_entries_sql,
    parsed_records_sql,
    posteriors,
    records,
    build_statement,
)

_TALLY = "SELECT correct, count(*) AS n FROM predictions GROUP BY correct"
_VERDICTS = "SELECT line_id, label, prediction, correct FROM predictions"
_DOCUMENT_MARKER_FEATURES = """(
    SELECT doc_id, lang AS label,
           [contains(text, w)::VARCHAR FOR w IN [' the ', ' der ', ' le ', ' los ']] AS features
    FROM documents WHERE lang IS NOT NULL
)"""

TRAIN_CLASSIFY_TALLY = build_statement(TRAIN, TEST, PLAIN_RULE, _TALLY)

CLASSIFY_WITH_STORED_MODEL = build_statement(TEST, STORED_RULE, _VERDICTS)

WRITE_KEY_ORDERED_FILES = build_statement(
    TRAIN,
    TEST,
    PLAIN_RULE,
    """written (file, line_key, line_value) AS (
    SELECT 'classes', concat_ws(chr(9), 'CLASS', label), n::VARCHAR FROM classes
    UNION ALL
    SELECT 'attributes', concat_ws(chr(9), value, 'attr' || pos, label), n::VARCHAR FROM counts
    UNION ALL SELECT 'verdicts', attributes, correct::VARCHAR FROM predictions
    UNION ALL SELECT 'tally', correct::VARCHAR, count(*)::VARCHAR FROM predictions GROUP BY correct
)""",
    "SELECT *, rank() OVER (PARTITION BY file ORDER BY line_key) AS first_line FROM written",
)

CLASSIFY_WITH_CLASS_LIST = build_statement(
    TEST,
    STORED_MODEL,
    PRODUCTS,
    f"""listed AS (
    SELECT label AS candidate, min(line_id) AS place FROM {model_entries_sql("count_lines")}
    WHERE pos = -1 AND {IS_COUNT} GROUP BY label
)""",
    """SELECT line_id, candidate AS prediction, score, coalesce(candidate = label, false) AS correct
    FROM test LEFT JOIN (
        SELECT * FROM products JOIN listed USING (candidate) WHERE score > 0
        QUALIFY row_number() OVER (PARTITION BY rid ORDER BY score DESC, place) = 1
    ) USING (rid)""",
)

CLASS_SCORES = build_statement(
    TRAIN,
    TEST,
    PLAIN_RULE,
    """SELECT line_id, candidate, score, (len(features) - len(terms) + 1)::INT AS n_skipped
    FROM products JOIN test USING (rid)""",
)

PREDICT_TEST_RECORDS = build_statement(TRAIN, TEST, PLAIN_RULE, _VERDICTS)

PREDICT_UNLABELED_ROWS = build_statement(
    records(
        "train",
        f"{respondent_records_sql(*CATEGORIES_AND_AGE)} WHERE label IS NOT NULL",
    ),
    records(
        "test", f"{respondent_records_sql(*CATEGORIES_AND_AGE)} WHERE label IS NULL"
    ),
    PLAIN_RULE,
    "SELECT respondent_id, prediction, score FROM predictions",
)

CLASSIFY_WIDE_RECORDS = build_statement(
    records("train", "wide_records WHERE NOT held_out AND label IS NOT NULL"),
    records("test", "wide_records WHERE held_out"),
    PLAIN_RULE,
    posteriors("SELECT rid, candidate, ln(unnest(terms)) AS term FROM products"),
    """SELECT p.record_id, prediction, candidate AS stable_prediction, top AS log_score
    FROM predictions p LEFT JOIN (FROM posteriors WHERE chosen) USING (rid)""",
)

DOCUMENT_LANGUAGE_TALLY = build_statement(
    records("train", f"{_DOCUMENT_MARKER_FEATURES} WHERE doc_id % 5 <> 0"),
    records("test", f"{_DOCUMENT_MARKER_FEATURES} WHERE doc_id % 5 = 0"),
    PLAIN_RULE,
    _TALLY,
)

TALLY_VERDICTS = f"SELECT label AS verdict, count(*) AS n FROM {parsed_records_sql('verdict_lines')} GROUP BY 1"

VERIFY_OUTSIDE_PREDICTIONS = build_statement(
    "pooled AS (SELECT line FROM test_lines UNION ALL SELECT line FROM predicted_lines)",
    f"""SELECT attributes, count(DISTINCT label) = 1 AS consistent
    FROM {parsed_records_sql("pooled")} GROUP BY attributes""",
)

AUDIT_OUTSIDE_PREDICTIONS = f"""
SELECT consistent, count(*) AS n FROM ({VERIFY_OUTSIDE_PREDICTIONS}) GROUP BY consistent
"""

OUTSIDE_PREDICTION_OUTCOMES = build_statement(
    *(f"""{cte_name} AS (
            SELECT attributes, count(*) AS n, list(DISTINCT label) AS labels
            FROM {parsed_records_sql(table)} GROUP BY attributes
        )""" for cte_name, table in (("t", "test_lines"), ("p", "predicted_lines"))),
    """SELECT CASE WHEN p.n IS NULL THEN 'not_predicted'
                   WHEN t.n IS NULL THEN 'not_in_truth'
                   WHEN len(t.labels) > 1 THEN 'conflicting_truth'
                   WHEN t.labels = p.labels THEN 'agree'
                   ELSE 'disagree' END AS outcome,
           count(*) AS n_vectors, coalesce(sum(t.n), 0)::BIGINT AS n_true,
           coalesce(sum(p.n), 0)::BIGINT AS n_predicted
    FROM t FULL JOIN p USING (attributes) GROUP BY outcome""",
)

AUDIT_STORED_MODEL = build_statement(
    TEST,
    STORED_RULE,
    """pooled AS (
    SELECT attributes, unnest([label, coalesce(prediction, '<none>')]) AS label FROM predictions
)""",
    "vectors AS (SELECT count(DISTINCT label) = 1 AS consistent FROM pooled GROUP BY attributes)",
    "SELECT consistent, count(*) AS n FROM vectors GROUP BY consistent",
)
