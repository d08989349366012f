"""Reference SQL for the non-iterative queries in :mod:`countwise.queries.smoothing`."""

from countwise.queries.inputs import CATEGORIES_AND_AGE
from countwise.queries.sql_parts import (
    COUNTS,
    PLAIN_RULE,
    SMOOTHED_RULE,
    TEST,
    TRAIN,
    respondent_records_sql,
    parsed_records_sql,
    posteriors,
    records,
    smoothed,
    build_statement,
)

_ALPHAS = "unnest([0.01, 0.1, 0.5, 1, 2, 10]::DOUBLE[]) AS alpha"

SMOOTHED_POSTERIORS = build_statement(
    TRAIN,
    TEST,
    SMOOTHED_RULE,
    "SELECT line_id, candidate, posterior, chosen FROM posteriors",
)

EXPLAIN_PREDICTIONS = build_statement(
    TRAIN,
    TEST,
    SMOOTHED_RULE,
    "winners AS (SELECT rid, candidate AS prediction, log_score FROM posteriors WHERE chosen)",
    """seconds AS (
        SELECT rid, min(candidate) AS runner_up, arg_min(log_score, candidate) AS second_score
        FROM (FROM posteriors WHERE NOT chosen
              QUALIFY log_score >= max(log_score) OVER (PARTITION BY rid) - 1e-9)
        GROUP BY rid
    )""",
    """ratios AS (
        SELECT rid, t.pos, t.value, a.p / b.p AS ratio
        FROM test_cells t JOIN winners USING (rid) JOIN seconds USING (rid)
        JOIN smoothed a ON a.pos = t.pos AND a.value = t.value AND a.label = prediction
        JOIN smoothed b ON b.pos = t.pos AND b.value = t.value AND b.label = runner_up
        QUALIFY ratio >= max(ratio) OVER (PARTITION BY rid) * (1 - 1e-9)
    )""",
    """tops AS (
        SELECT rid, min(pos) AS top_pos, arg_min(value, pos) AS top_value, max(ratio) AS top_ratio
        FROM ratios GROUP BY rid
    )""",
    """SELECT line_id, prediction, runner_up, exp(log_score - second_score) AS odds,
           top_pos, top_value, top_ratio
    FROM test LEFT JOIN winners USING (rid) LEFT JOIN seconds USING (rid)
    LEFT JOIN tops USING (rid)""",
)

COMPARE_SCORING_RULES = build_statement(
    TRAIN,
    TEST,
    PLAIN_RULE,
    smoothed(),
    posteriors(),
    """SELECT p.label, correct AS plain_correct,
           coalesce(candidate = p.label, false) AS smoothed_correct, count(*) AS n
    FROM predictions p LEFT JOIN (FROM posteriors WHERE chosen) USING (rid) GROUP BY ALL""",
)

SMOOTHING_SWEEP = build_statement(
    records(
        "train",
        f"(SELECT *, {_ALPHAS} FROM {parsed_records_sql('train_lines')})",
        "alpha",
    ),
    records(
        "test",
        f"(SELECT *, {_ALPHAS} FROM {parsed_records_sql('test_lines')})",
        "alpha",
    ),
    COUNTS,
    smoothed(alpha="scope"),
    posteriors(),
    "truths AS (SELECT rid, chosen, log_posterior FROM posteriors WHERE candidate = label)",
    f"""SELECT alpha, count(rid) AS n_test, count(*) FILTER (chosen) AS n_right,
           avg(-log_posterior) AS log_loss
    FROM (SELECT {_ALPHAS}) LEFT JOIN test USING (alpha) LEFT JOIN truths USING (rid)
    GROUP BY alpha""",
)

ROC_AUC_BY_CLASS = build_statement(
    TRAIN,
    TEST,
    SMOOTHED_RULE,
    """ranks AS (
        SELECT candidate AS label, candidate = posteriors.label AS positive,
               (rank() OVER upwards + count(*) OVER upwards) / 2 AS mid_rank
        FROM posteriors WINDOW upwards AS (PARTITION BY candidate ORDER BY round(posterior, 9))
    )""",
    """SELECT label, count(*) FILTER (positive) AS n_positive,
           count(*) FILTER (NOT positive) AS n_negative,
           (sum(mid_rank) FILTER (positive) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * n_negative, 0) AS auc
    FROM classes LEFT JOIN ranks USING (label) GROUP BY label""",
)

CALIBRATION_TABLE = build_statement(
    TRAIN,
    TEST,
    SMOOTHED_RULE,
    """bins AS (
        SELECT least(floor(round(posterior, 9) * 10), 9)::INT AS bin, count(*) AS n,
               avg(round(posterior, 9)) AS mean_confidence,
               count(*) FILTER (candidate = label) AS n_right
        FROM posteriors WHERE chosen GROUP BY 1
    )""",
    """SELECT bin, n, mean_confidence, n_right / n AS accuracy,
           sum(n) OVER downwards / sum(n) OVER () AS coverage,
           sum(n_right) OVER downwards / sum(n) OVER downwards AS covered_accuracy
    FROM bins WINDOW downwards AS (ORDER BY bin DESC)""",
)

_TRAIN_FILTER = "label IS NOT NULL AND respondent_id % 5 <> 0"

CONFORMAL_CLASS_SETS = build_statement(
    records(
        "train", f"{respondent_records_sql(*CATEGORIES_AND_AGE)} WHERE {_TRAIN_FILTER}"
    ),
    records(
        "test",
        f"{respondent_records_sql(*CATEGORIES_AND_AGE)} WHERE NOT ({_TRAIN_FILTER})",
    ),
    SMOOTHED_RULE,
    """own AS (
    SELECT coalesce(posterior, 0) AS p
    FROM test t LEFT JOIN posteriors s ON s.rid = t.rid AND s.candidate = t.label
    WHERE t.label IS NOT NULL
)""",
    "cut AS (SELECT coalesce(list(p ORDER BY p)[(count(*) + 1) // 10], 0) AS threshold FROM own)",
    """likely AS (
    SELECT rid, list(candidate ORDER BY candidate) AS labels FROM posteriors, cut
    WHERE posterior >= threshold * (1 - 1e-9) GROUP BY rid
)""",
    """SELECT respondent_id, coalesce(labels, []) AS classes, threshold
    FROM test LEFT JOIN likely USING (rid), cut WHERE label IS NULL""",
)
