"""SQL equivalents of :mod:`countwise.queries.streams`. Most results match those of a batch job."""

from countwise.queries.classification_sql import CLASSIFY_WITH_STORED_MODEL
from countwise.queries.sql_parts import (
    LIKELIHOODS,
    PREDICTIONS,
    PRODUCTS,
    STORED_RULE,
    TEST,
    parsed_records_sql,
    records,
    build_statement,
)
from countwise.queries.training_sql import TRAIN_MODEL

STREAM_TRAIN_MODEL = TRAIN_MODEL

STREAM_CLASSIFY_RECORDS = CLASSIFY_WITH_STORED_MODEL

STREAM_TEST_THEN_TRAIN = build_statement(
    records("test", parsed_records_sql("train_lines"), "arrived_at::DATE"),
    "days AS (SELECT DISTINCT scope FROM test)",
    "daily_classes AS (SELECT scope, label, count(*) AS k FROM test GROUP BY ALL)",
    "daily_counts AS (SELECT scope, pos, value, label, count(*) AS k FROM test_cells GROUP BY ALL)",
    """classes AS (
        SELECT d.scope, label, sum(k) AS n, n / sum(n) OVER (PARTITION BY d.scope) AS prior
        FROM days d JOIN daily_classes c ON c.scope < d.scope GROUP BY d.scope, label
    )""",
    """counts AS (
        SELECT d.scope, pos, value, label, sum(k) AS n
        FROM days d JOIN daily_counts c ON c.scope < d.scope GROUP BY ALL
    )""",
    LIKELIHOODS,
    PRODUCTS,
    PREDICTIONS,
    """SELECT scope AS arrived_on,
           (SELECT coalesce(sum(n), 0) FROM classes c WHERE c.scope = p.scope)::BIGINT AS n_train,
           count(*) AS n_test, count(*) FILTER (correct) AS n_right
    FROM predictions p GROUP BY scope""",
)

STREAM_DAILY_TALLY = build_statement(
    TEST,
    STORED_RULE,
    """SELECT recorded_at::DATE AS recorded_on, count(*) FILTER (correct) AS n_right,
           count(*) FILTER (NOT correct) AS n_wrong
    FROM predictions WHERE recorded_at IS NOT NULL GROUP BY 1""",
)

STREAM_VERIFY_PREDICTIONS = build_statement(
    """pooled AS (
        SELECT line, true AS is_true FROM test_lines
        UNION ALL SELECT line, false FROM predicted_lines
    )""",
    f"""SELECT attributes, count(*) FILTER (is_true) AS n_true,
           count(*) FILTER (NOT is_true) AS n_predicted, count(DISTINCT label) = 1 AS consistent
    FROM {parsed_records_sql("pooled")} GROUP BY attributes""",
)
