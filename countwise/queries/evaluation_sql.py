"""Reference SQL for the queries in :mod:`countwise.queries.evaluation`.

Where Spark derives multiple models from one set of counts, these queries train each from scratch.
"""

from countwise.queries.sql_parts import (
    COUNTS,
    LIKELIHOODS,
    PLAIN_RULE,
    PREDICTIONS,
    PRODUCTS,
    TEST,
    TRAIN,
    parsed_records_sql,
    records,
    build_statement,
)

_TRAIN_RECORDS = parsed_records_sql("train_lines")
_TEST_RECORDS = parsed_records_sql("test_lines")
_FOLD = "((line_id % 5 + 5) % 5)::INT"
_MONTH = "date_trunc('month', recorded_at)::DATE"
_OFFICE = "coalesce('=' || office, 'none')"
_HISTORY_MONTHS = "unnest([1, 3, 6, 12])"
_MIN_COUNTS = "unnest([1, 2, 5, 20, 100])"
_POSITIONS = (
    f"unnest(range(-1, (SELECT max(len(features)) FROM {_TRAIN_RECORDS})))::INT"
)
_PER_SCOPE = """per_scope AS (
    SELECT scope, (SELECT count(*) FROM train WHERE train.scope = p.scope) AS n_train,
           count(*) AS n_test, count(*) FILTER (correct) AS n_right, n_right / n_test AS accuracy
    FROM predictions p GROUP BY scope
)"""


def _replicate_per_variant(source: str, variants_expr: str) -> str:
    return f"(SELECT *, {variants_expr} AS variant FROM {source})"


def _mask_each_position(source: str) -> str:
    features = (
        "list_transform(features, lambda value, i: if(i - 1 = variant, NULL, value))"
    )
    return f"(SELECT variant, label, {features} AS features FROM {_replicate_per_variant(source, _POSITIONS)})"


CONFUSION_MATRIX = build_statement(
    TRAIN,
    TEST,
    PLAIN_RULE,
    """SELECT label, prediction, count(*) AS n, n / sum(n) OVER (PARTITION BY label) AS share
    FROM predictions GROUP BY label, prediction""",
)

CLASS_PRECISION_RECALL = build_statement(
    TRAIN,
    TEST,
    PLAIN_RULE,
    """tallies AS (
        SELECT label,
               (SELECT count(*) FROM predictions p WHERE p.label = l.label) AS n_true,
               (SELECT count(*) FROM predictions p WHERE prediction = l.label) AS n_predicted,
               (SELECT count(*) FROM predictions p WHERE p.label = l.label AND correct) AS n_right
        FROM (SELECT label FROM train UNION SELECT label FROM test) l
    )""",
    """SELECT *, n_right / nullif(n_predicted, 0) AS class_precision,
           n_right / nullif(n_true, 0) AS class_recall,
           2 * n_right / nullif(n_true + n_predicted, 0) AS f1
    FROM tallies""",
)

ACCURACY_BY_ATTRIBUTE_VALUE = build_statement(
    TRAIN,
    TEST,
    PLAIN_RULE,
    """SELECT pos, value, count(*) AS n, count(*) FILTER (correct) AS n_right,
           n_right / n AS accuracy
    FROM test_cells JOIN predictions USING (rid) GROUP BY pos, value""",
)

CROSS_VALIDATE = build_statement(
    records(
        "train",
        f"{_replicate_per_variant(_TRAIN_RECORDS, 'unnest(range(5))')} WHERE variant <> {_FOLD}",
        "variant",
    ),
    records("test", _TRAIN_RECORDS, _FOLD),
    PLAIN_RULE,
    _PER_SCOPE,
    "SELECT * RENAME (scope AS fold) FROM per_scope",
)

LEAVE_ONE_OUT_PREDICTIONS = build_statement(
    TRAIN,
    "test AS (FROM train)",
    COUNTS,
    "class_cells AS (SELECT label, sum(n) AS n_cells FROM counts GROUP BY label)",
    """rest AS (
        SELECT rid, c.label AS candidate, (c.label = t.label)::INT AS own,
               (n - own) / nullif((SELECT count(*) - 1 FROM train), 0) AS prior,
               n_cells - own * len(features) AS divisor
        FROM test t JOIN (FROM classes JOIN class_cells USING (label)) c USING (scope)
    )""",
    """factors AS (
        SELECT rid, candidate, list((n - own) / divisor ORDER BY t.pos) AS factors
        FROM rest JOIN train_cells t USING (rid)
        JOIN counts k ON k.pos = t.pos AND k.value = t.value AND k.label = candidate
        WHERE n > own GROUP BY ALL
    )""",
    """products AS (
        SELECT rid, candidate,
               list_reduce(list_prepend(prior, coalesce(factors, [])), lambda a, b: a * b) AS score
        FROM rest LEFT JOIN factors USING (rid, candidate)
    )""",
    PREDICTIONS,
    "SELECT line_id, label, prediction, correct FROM predictions",
)

MONTHLY_BACKTEST = build_statement(
    f"dated AS (FROM {_TRAIN_RECORDS} WHERE recorded_at IS NOT NULL)",
    records(
        "train",
        _replicate_per_variant("dated", "unnest([1, 2, 3])"),
        f"({_MONTH} + to_months(variant))::DATE",
    ),
    records("test", "dated", _MONTH),
    PLAIN_RULE,
    _PER_SCOPE,
    "SELECT * RENAME (scope AS month_start) FROM per_scope WHERE n_train > 0",
)

HISTORY_LENGTH_SWEEP = build_statement(
    f"""aged AS (
        SELECT *, date_diff('month', recorded_at, max(recorded_at) OVER ()) AS age
        FROM {_TRAIN_RECORDS}
    )""",
    records(
        "train",
        f"{_replicate_per_variant('aged', _HISTORY_MONTHS)} WHERE age < variant",
        "variant",
    ),
    records("test", _replicate_per_variant(_TEST_RECORDS, _HISTORY_MONTHS), "variant"),
    PLAIN_RULE,
    _PER_SCOPE,
    "SELECT * RENAME (scope AS months) FROM per_scope",
)

PER_OFFICE_MODELS = build_statement(
    f"shared AS ({build_statement(TRAIN, TEST, PLAIN_RULE, 'FROM predictions')})",
    records("train", _TRAIN_RECORDS, _OFFICE),
    records("test", _TEST_RECORDS, _OFFICE),
    PLAIN_RULE,
    _PER_SCOPE,
    f"""SELECT office, n_train, n_test, n_right AS n_right_own,
           count(*) FILTER (correct) AS n_right_shared
    FROM per_scope JOIN shared ON per_scope.scope = {_OFFICE} GROUP BY ALL""",
)

ATTRIBUTE_ABLATION = build_statement(
    records("train", _mask_each_position(_TRAIN_RECORDS), "variant"),
    records("test", _mask_each_position(_TEST_RECORDS), "variant"),
    PLAIN_RULE,
    """hits AS (
        SELECT scope AS pos, count(*) FILTER (correct) AS n_right
        FROM (SELECT DISTINCT scope FROM classes) LEFT JOIN predictions USING (scope) GROUP BY 1
    )""",
    """SELECT *, n_right - (SELECT n_right FROM hits WHERE pos = -1) AS gain
    FROM hits WHERE pos >= 0""",
)

PRUNING_SWEEP = build_statement(
    records("train", _replicate_per_variant(_TRAIN_RECORDS, _MIN_COUNTS), "variant"),
    records("test", _replicate_per_variant(_TEST_RECORDS, _MIN_COUNTS), "variant"),
    COUNTS,
    f"""likelihoods AS (
        FROM ({build_statement(LIKELIHOODS, "FROM likelihoods")})
        QUALIFY sum(n) OVER (PARTITION BY scope, pos, value) >= scope
    )""",
    PRODUCTS,
    PREDICTIONS,
    f"""SELECT min_count,
           (SELECT count(*) FROM likelihoods WHERE scope = min_count) AS n_likelihoods,
           (SELECT count(*) FROM predictions WHERE scope = min_count) AS n_test,
           (SELECT count(*) FROM predictions WHERE scope = min_count AND correct) AS n_right
    FROM (SELECT {_MIN_COUNTS} AS min_count)""",
)
