"""DuckDB common table expressions (CTEs) shared by the ``*_sql`` modules.

These are direct, unoptimized reference implementations used to validate the Spark jobs. Each record
has a ``scope`` key, and a test record is scored by the model trained on records with the same
scope. Single-model queries use scope 0 for all records.
"""


def build_statement(*parts: str) -> str:
    """Build a SQL statement from CTEs followed by a final ``SELECT``."""
    *ctes, select = parts
    return "WITH " + ",\n".join(ctes) + "\n" + select


def parsed_records_sql(table: str, separator: str = "chr(9)") -> str:
    """Return a subquery that parses a table of delimited lines into records."""
    return f"""(
    SELECT *, fields[:-2] AS features, fields[-1] AS label,
           array_to_string(fields[:-2], chr(9)) AS attributes
    FROM (SELECT *, string_split(rtrim(line, {separator}), {separator}) AS fields FROM {table})
    WHERE len(fields) >= 2
)"""


def records(cte_name: str, source: str, scope: str = "0") -> str:
    """Return CTEs for the numbered records and their exploded, non-null feature values.

    The CTEs are named ``<cte_name>`` and ``<cte_name>_cells``. ``source`` is the ``FROM`` clause.
    """
    return f"""{cte_name} AS MATERIALIZED (
    SELECT *, {scope} AS scope, row_number() OVER () AS rid FROM {source}
),
{cte_name}_cells AS (
    SELECT * FROM (
        SELECT scope, rid, label, (generate_subscripts(features, 1) - 1)::INT AS pos,
               unnest(features) AS value
        FROM {cte_name}
    )
    WHERE value IS NOT NULL
)"""


def model_entries_sql(table: str) -> str:
    """Return a subquery parsing count or probability lines into a key and a string ``number``."""
    return f"""(
    SELECT line_id, if(len(fields) = 3, -1, try_cast(fields[2][5:] AS INT)) AS pos,
           fields[1] AS value, fields[-2] AS label, fields[-1] AS number
    FROM {parsed_records_sql(table)}
    WHERE len(fields) = 3 AND fields[1] = 'CLASS'
       OR len(fields) = 4 AND regexp_full_match(fields[2], 'attr[0-9]{{1,9}}')
)"""


def respondent_records_sql(*columns: str) -> str:
    """Return a subquery over ``respondents`` that assembles ``columns`` into a feature array."""
    features = ", ".join(f"{column}::VARCHAR" for column in columns)
    return f"(SELECT *, [{features}] AS features FROM respondents)"


TRAIN = records("train", parsed_records_sql("train_lines"))
TEST = records("test", parsed_records_sql("test_lines"))

COUNTS = """classes AS (
    SELECT scope, label, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY scope) AS prior
    FROM train GROUP BY scope, label
),
counts AS (SELECT scope, pos, value, label, count(*) AS n FROM train_cells GROUP BY ALL)"""

LIKELIHOODS = """likelihoods AS (
    SELECT *, n / sum(n) OVER (PARTITION BY scope, label) AS p FROM counts
)"""

COUNT_TABLE = """SELECT -1 AS pos, 'CLASS' AS value, label, n FROM classes
UNION ALL SELECT pos, value, label, n FROM counts"""

PROBABILITY_TABLE = """SELECT -1 AS pos, 'CLASS' AS value, label, n, prior AS p FROM classes
UNION ALL SELECT pos, value, label, n, p FROM likelihoods"""

IS_COUNT = "regexp_full_match(number, '[0-9]{1,15}') AND try_cast(number AS BIGINT) > 0"
IS_PROBABILITY = "try_cast(number AS DOUBLE) > 0 AND try_cast(number AS DOUBLE) <= 1"

STORED_COUNTS = f"""stored_counts AS (
    SELECT pos, value, label, sum(number::BIGINT)::BIGINT AS n FROM {model_entries_sql("count_lines")}
    WHERE {IS_COUNT}
    GROUP BY ALL
)"""

STORED_PROBABILITIES = f"""stored AS (
    SELECT 0 AS scope, pos, value, label, arg_max(number::DOUBLE, line_id) AS p
    FROM {model_entries_sql("model_lines")}
    WHERE {IS_PROBABILITY}
    GROUP BY pos, value, label
)"""

STORED_MODEL = f"""{STORED_PROBABILITIES},
classes AS (SELECT scope, label, p AS prior FROM stored WHERE pos = -1),
likelihoods AS (SELECT * FROM stored WHERE pos >= 0)"""

PRODUCTS = """factors AS (
    SELECT rid, l.label AS candidate, list(p ORDER BY pos) AS factors
    FROM test_cells JOIN likelihoods l USING (scope, pos, value) GROUP BY ALL
),
products AS (
    SELECT rid, candidate, list_prepend(prior, coalesce(factors, [])) AS terms,
           list_reduce(list_prepend(prior, coalesce(factors, [])), lambda a, b: a * b) AS score
    FROM (SELECT rid, c.label AS candidate, prior FROM test JOIN classes c USING (scope))
    LEFT JOIN factors USING (rid, candidate)
)"""

PREDICTIONS = """predictions AS (
    SELECT test.*, candidate AS prediction, score, coalesce(candidate = label, false) AS correct
    FROM test LEFT JOIN (
        SELECT * FROM products WHERE score > 0
        QUALIFY row_number() OVER (PARTITION BY rid ORDER BY score DESC, candidate) = 1
    ) USING (rid)
)"""

PLAIN_RULE = ",\n".join((COUNTS, LIKELIHOODS, PRODUCTS, PREDICTIONS))
STORED_RULE = ",\n".join((STORED_MODEL, PRODUCTS, PREDICTIONS))

VOCABULARY = """vocabulary AS (
    SELECT scope, pos, value, sum(n) AS n_all, count(*) OVER (PARTITION BY scope, pos) AS n_values
    FROM counts GROUP BY scope, pos, value
),
all_counts AS (
    SELECT scope, pos, value, label, coalesce(k.n, 0) AS n, c.n AS n_class, n_all, n_values
    FROM vocabulary JOIN classes c USING (scope) LEFT JOIN counts k USING (scope, pos, value, label)
)"""


def smoothed(alpha: str = "1") -> str:
    """Return CTEs that compute ``smoothed`` likelihoods for every class and vocabulary value."""
    likelihood = f"(n + {alpha}) / (n_class + {alpha} * n_values)"
    return f"{VOCABULARY},\nsmoothed AS (SELECT *, {likelihood} AS p FROM all_counts)"


LOG_TERMS = """SELECT rid, c.label AS candidate, ln(prior) AS term
    FROM test JOIN classes c USING (scope)
    UNION ALL
    SELECT rid, s.label, ln(p) FROM test_cells JOIN smoothed s USING (scope, pos, value)"""


def posteriors(log_terms_sql: str = LOG_TERMS, tolerance: str = "1e-9") -> str:
    """Return CTEs that compute ``posteriors`` per record and class from summed log-score terms."""
    return f"""log_scores AS (
    SELECT rid, candidate, fsum(term) AS log_score, max(fsum(term)) OVER (PARTITION BY rid) AS top
    FROM ({log_terms_sql}) GROUP BY rid, candidate
),
posteriors AS (
    SELECT *, log_score - top - ln(sum(exp(log_score - top)) OVER own) AS log_posterior,
           exp(log_score - top) / sum(exp(log_score - top)) OVER own AS posterior,
           candidate = min(candidate) FILTER (log_score >= top - {tolerance}) OVER own AS chosen
    FROM log_scores JOIN test USING (rid) WINDOW own AS (PARTITION BY rid)
)"""


SMOOTHED_RULE = ",\n".join((COUNTS, smoothed(), posteriors()))
