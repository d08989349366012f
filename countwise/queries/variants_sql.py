"""SQL equivalents of the non-iterative queries in :mod:`countwise.queries.variants`."""

from countwise.queries.inputs import CATEGORIES, MEASUREMENTS
from countwise.queries.sql_parts import (
    COUNTS,
    LOG_TERMS,
    SMOOTHED_RULE,
    TEST,
    TRAIN,
    VOCABULARY,
    respondent_records_sql,
    posteriors,
    records,
    smoothed,
    build_statement,
)


def _numbers(name: str) -> str:
    return f"""{name}_numbers AS (
        FROM (SELECT rid, label, unnest([0, 1, 2]) AS i, unnest([age, weekly_hours, rent]) AS x
              FROM {name})
        WHERE isfinite(x)
    )"""


def _decile_sql(name: str) -> str:
    bin_edges = f"""(
        SELECT list_distinct([sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)])
        FROM (SELECT list({name}::DOUBLE ORDER BY {name}) AS sorted FROM respondents
              WHERE label IS NOT NULL AND isfinite({name}))
    )"""
    bin_index = f"(SELECT count(*) FROM unnest({bin_edges}) t(cut) WHERE cut < {name})"
    return f"if(isfinite({name}), {bin_index}, NULL)"


def _predictions_sql(id_col: str) -> str:
    return f"""SELECT test.{id_col}, candidate AS prediction, posterior
    FROM test LEFT JOIN (FROM posteriors WHERE chosen) USING (rid)"""


MIXED_NUMERIC_PREDICTIONS = build_statement(
    records("train", f"{respondent_records_sql(*CATEGORIES)} WHERE label IS NOT NULL"),
    records("test", f"{respondent_records_sql(*CATEGORIES)} WHERE label IS NULL"),
    COUNTS,
    smoothed(),
    _numbers("train"),
    _numbers("test"),
    """normals AS (
        SELECT i, label, avg(x) AS mean, greatest(var_pop(x), 1e-9) AS variance
        FROM train_numbers GROUP BY i, label
        QUALIFY count(*) OVER (PARTITION BY i) = (SELECT count(*) FROM classes)
    )""",
    posteriors(f"""{LOG_TERMS} UNION ALL
        SELECT rid, normals.label, -ln(2 * pi() * variance) / 2 - pow(x - mean, 2) / (2 * variance)
        FROM test_numbers JOIN normals USING (i)"""),
    _predictions_sql("respondent_id"),
)

_BINNED_RESPONDENTS = respondent_records_sql(
    *CATEGORIES, *map(_decile_sql, MEASUREMENTS)
)

BINNED_NUMERIC_PREDICTIONS = build_statement(
    records("train", f"{_BINNED_RESPONDENTS} WHERE label IS NOT NULL"),
    records("test", f"{_BINNED_RESPONDENTS} WHERE label IS NULL"),
    SMOOTHED_RULE,
    _predictions_sql("respondent_id"),
)

ONE_DEPENDENCE_PREDICTIONS = build_statement(
    TRAIN,
    TEST,
    COUNTS,
    VOCABULARY,
    """pairs AS (
        SELECT a.pos AS i, a.value AS value_i, b.pos AS j, b.value AS value_j,
               a.label AS candidate, count(*) AS n_ij
        FROM train_cells a JOIN train_cells b ON a.rid = b.rid AND a.pos <> b.pos GROUP BY ALL
    )""",
    """known AS (
        SELECT rid, pos, value, k.label AS candidate, n, n_values
        FROM test_cells JOIN all_counts k USING (pos, value)
    )""",
    """links AS (
        SELECT rid, candidate, a.pos AS i, a.value AS value_i, b.pos AS j, b.value AS value_j,
               a.n AS n_i, b.n_values AS v_j
        FROM known a JOIN known b USING (rid, candidate)
    )""",
    """estimates AS (
        SELECT rid, candidate, fsum(ln(if(
                   i = j,
                   (n_i + 1) / (SELECT sum(n) + count(*) * v_j FROM classes),
                   (coalesce(n_ij, 0) + 1) / (n_i + v_j)
               ))) AS estimate,
               max(estimate) OVER (PARTITION BY rid, candidate) AS largest
        FROM links LEFT JOIN pairs USING (candidate, i, value_i, j, value_j)
        GROUP BY rid, candidate, i
    )""",
    posteriors(
        """SELECT rid, candidate, largest + ln(sum(exp(estimate - largest))) AS term
        FROM estimates GROUP BY rid, candidate, largest
        UNION ALL SELECT rid, c.label, ln(prior) FROM test JOIN classes c USING (scope)
        WHERE rid NOT IN (SELECT rid FROM known)"""
    ),
    _predictions_sql("line_id"),
)
