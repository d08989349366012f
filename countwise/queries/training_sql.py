"""SQL equivalents of :mod:`countwise.queries.training`."""

from countwise.queries.inputs import CATEGORIES_AND_AGE
from countwise.queries.sql_parts import (
    COUNTS,
    LIKELIHOODS,
    PROBABILITY_TABLE,
    STORED_COUNTS,
    TRAIN,
    VOCABULARY,
    respondent_records_sql,
    parsed_records_sql,
    records,
    smoothed,
    build_statement,
)

COUNT_CLASSES = build_statement(TRAIN, COUNTS, "SELECT label, n FROM classes")

COUNT_ATTRIBUTE_VALUES = build_statement(
    TRAIN, COUNTS, "SELECT pos, value, label, n FROM counts"
)

BUILD_PROBABILITY_TABLE = build_statement(
    STORED_COUNTS,
    "classes AS (SELECT *, n / sum(n) OVER () AS prior FROM stored_counts WHERE pos = -1)",
    "counts AS (SELECT *, 0 AS scope FROM stored_counts WHERE pos >= 0)",
    LIKELIHOODS,
    PROBABILITY_TABLE,
)

TRAIN_MODEL = build_statement(TRAIN, COUNTS, LIKELIHOODS, PROBABILITY_TABLE)

TRAIN_FROM_COMMA_RECORDS = build_statement(
    records("train", parsed_records_sql("comma_lines", "','")),
    COUNTS,
    LIKELIHOODS,
    PROBABILITY_TABLE,
)

TRAIN_FROM_NAMED_COLUMNS = build_statement(
    records(
        "train",
        f"{respondent_records_sql(*CATEGORIES_AND_AGE)} WHERE label IS NOT NULL",
    ),
    COUNTS,
    LIKELIHOODS,
    PROBABILITY_TABLE,
)

TRAIN_SMOOTHED_MODEL = build_statement(
    TRAIN, COUNTS, smoothed(), "likelihoods AS (FROM smoothed)", PROBABILITY_TABLE
)

TRAIN_POSITION_FREE_MODEL = build_statement(
    records("train", parsed_records_sql("token_lines")),
    COUNTS,
    """SELECT 'prior' AS kind, 'CLASS' AS value, label, n, prior AS p FROM classes
    UNION ALL SELECT 'rate', value, label, count(*), count(*) / n
    FROM train_cells JOIN classes USING (label) GROUP BY value, label, n""",
)

BINNED_NUMERIC_COUNTS = build_statement(
    """numbers AS (
        FROM (
            SELECT label, unnest(['age', 'weekly_hours', 'rent']) AS attribute,
                   unnest([age, weekly_hours, rent]) AS value
            FROM respondents WHERE label IS NOT NULL
        ) WHERE isfinite(value)
    )""",
    "sorted AS (SELECT attribute, list(value ORDER BY value) AS v FROM numbers GROUP BY ALL)",
    """cuts AS (
        SELECT attribute, list_sort(list(DISTINCT v[(k * len(v) + 9) // 10])) AS cuts
        FROM (SELECT *, unnest(range(1, 10)) AS k FROM sorted) GROUP BY attribute
    )""",
    """binned AS (
        SELECT *, len(list_filter(cuts, lambda cut: cut < value))::INT AS bin
        FROM numbers JOIN cuts USING (attribute)
    )""",
    """SELECT attribute, bin, label, cuts[bin + 1] AS upper_cut, count(*) AS n
    FROM binned GROUP BY ALL""",
)

ATTRIBUTE_RELEVANCE = build_statement(
    TRAIN,
    COUNTS,
    VOCABULARY,
    """grid AS (
        SELECT *, n_all * sum(n) OVER (PARTITION BY pos, label)
                  / sum(n) OVER (PARTITION BY pos) AS expected
        FROM all_counts
    )""",
    """sums AS (
        SELECT pos, sum(n)::BIGINT AS n_records, n_values,
               fsum(if(n > 0, n * log2(n / expected), 0)) / sum(n) AS bits,
               fsum((n - expected) ** 2 / expected) AS chi
        FROM grid WHERE expected > 0 GROUP BY pos, n_values
    )""",
    """SELECT pos, n_records AS n, n_values, if(bits < 1e-12, 0, bits) AS information,
           if(bits < 1e-12, 0, chi) AS chi_square
    FROM sums""",
)

ATTRIBUTE_DEPENDENCE = build_statement(
    TRAIN,
    """pairs AS (
        SELECT a.pos AS pos_a, b.pos AS pos_b, a.value AS a, b.value AS b, a.label, count(*) AS k
        FROM train_cells a JOIN train_cells b ON a.rid = b.rid AND a.pos < b.pos GROUP BY ALL
    )""",
    """terms AS (
        SELECT *, k * log2(k * sum(k) OVER (PARTITION BY pos_a, pos_b, label)
                           / sum(k) OVER (PARTITION BY pos_a, pos_b, label, a)
                           / sum(k) OVER (PARTITION BY pos_a, pos_b, label, b)) AS term
        FROM pairs
    )""",
    """SELECT pos_a, pos_b, sum(k)::BIGINT AS n,
           if(fsum(term) / n < 1e-12, 0, fsum(term) / n) AS information
    FROM terms GROUP BY pos_a, pos_b""",
)

TOP_EVIDENCE_VALUES = build_statement(
    TRAIN,
    COUNTS,
    VOCABULARY,
    """ratios AS (
        SELECT label, pos, value, n, (n_all - n)::BIGINT AS n_other,
               ((n + 1) / (n_class + n_values))
               / ((n_other + 1) / ((SELECT count(*) FROM train) - n_class + n_values)) AS ratio
        FROM all_counts WHERE n > 0
    )""",
    """SELECT label,
           row_number() OVER (PARTITION BY label ORDER BY round(ratio, 9) DESC, pos, value)::INT
               AS place,
           pos, value, n, n_other, ratio
    FROM ratios QUALIFY place <= 10""",
)
