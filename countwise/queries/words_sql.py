"""SQL equivalents of the queries in :mod:`countwise.queries.words` that have exact results."""

from countwise.queries.sql_parts import (
    COUNTS,
    VOCABULARY,
    parsed_records_sql,
    posteriors,
    records,
    build_statement,
)

_PRIOR_TERMS = """SELECT rid, c.label AS candidate, ln(prior) AS term
    FROM test JOIN classes c USING (scope)"""


def _words(name: str, condition: str, quantifier: str) -> str:
    """Build message CTEs with all tokens at position 0; ``quantifier`` is ALL or DISTINCT."""
    message_ctes = records(
        f"{name}_placed", f"{parsed_records_sql('token_lines')} WHERE {condition}"
    )
    return f"""{message_ctes},
    {name} AS (FROM {name}_placed),
    {name}_cells AS (SELECT {quantifier} * REPLACE (0 AS pos) FROM {name}_placed_cells)"""


def _word_count_ctes(quantifier: str = "ALL") -> str:
    train = _words("train", "NOT held_out", quantifier)
    test = _words("test", "held_out", quantifier)
    return ",\n".join((train, test, COUNTS, VOCABULARY))


def _best(score_alias: str) -> str:
    return f"""SELECT test.line_id, candidate AS prediction, top AS {score_alias}
    FROM test LEFT JOIN (FROM posteriors WHERE chosen) USING (rid)"""


POSITION_FREE_TOP_CLASSES = build_statement(
    _word_count_ctes(),
    """smoothed AS (
        SELECT *, (n + 1) / (sum(n) OVER (PARTITION BY label) + n_values) AS p FROM all_counts
    )""",
    posteriors(),
    """SELECT line_id,
           row_number() OVER (PARTITION BY rid ORDER BY round(log_score, 6) DESC, candidate)::INT
               AS place,
           candidate, log_score
    FROM posteriors QUALIFY place <= 3""",
)

PRESENCE_MODEL_PREDICTIONS = build_statement(
    _word_count_ctes("DISTINCT"),
    "chances AS (SELECT *, (n + 1) / (n_class + 2) AS q FROM all_counts)",
    "silence AS (SELECT scope, label, fsum(ln(1 - q)) AS term FROM chances GROUP BY ALL)",
    posteriors(
        f"""{_PRIOR_TERMS}
        UNION ALL SELECT rid, s.label, term FROM test JOIN silence s USING (scope)
        UNION ALL SELECT rid, c.label, ln(q) - ln(1 - q)
        FROM test_cells JOIN chances c USING (value)""",
        tolerance="1e-6",
    ),
    _best("log_score"),
)

COMPLEMENT_MODEL_PREDICTIONS = build_statement(
    _word_count_ctes(),
    """chances AS (
        SELECT *, (n_all - n + 1) / (sum(n_all - n) OVER (PARTITION BY label) + n_values) AS q
        FROM all_counts
    )""",
    posteriors(
        f"""SELECT * REPLACE (0::DOUBLE AS term) FROM ({_PRIOR_TERMS})
        UNION ALL SELECT rid, c.label, -ln(q) FROM test_cells JOIN chances c USING (value)"""
    ),
    _best("score"),
)
