"""Small test datasets. All data is synthetic, including the malformed lines."""

import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from countwise.operators.records import parse_records
from countwise.sources.tables import create_literal_df

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_LINES = {"line_id": _ID, "line": _TEXT}
_LINES_WITH_METADATA = _LINES | {
    "office": _TEXT,
    "recorded_at": _TIME,
    "arrived_at": _TIME,
}
SCHEMAS = {
    "train_lines": _LINES_WITH_METADATA,
    "test_lines": _LINES_WITH_METADATA,
    "predicted_lines": _LINES,
    "comma_lines": _LINES,
    "verdict_lines": _LINES,
    "count_lines": _LINES,
    "model_lines": _LINES,
    "token_lines": _LINES | {"held_out": pa.bool_()},
    "wide_records": {
        "record_id": _ID,
        "held_out": pa.bool_(),
        "features": pa.list_(_TEXT),
        "label": _TEXT,
    },
    "respondents": {
        "respondent_id": _ID,
        "sector": _TEXT,
        "schooling": _TEXT,
        "dwelling": _TEXT,
        "members": pa.int32(),
        "has_vehicle": pa.bool_(),
        "age": pa.int32(),
        "weekly_hours": pa.float64(),
        "rent": pa.float64(),
        "label": _TEXT,
    },
    "label_fixes": {
        "fix_id": _ID,
        "line_id": _ID,
        "fixed_at": _TIME,
        "kind": _TEXT,
        "label": _TEXT,
    },
    "documents": {"doc_id": _ID, "text": _TEXT, "lang": _TEXT},
}

# The last two labels sort differently by UTF-8 bytes than by UTF-16 code units.
LABELS = ("low", "Low", "CLASS", "it's \\ {k}", "\uff5e", "\U0001f600")
EDGE_CASE_VALUES = (
    "",
    "?",
    " a",
    "A",
    '"a"',
    "CLASS",
    "40",
    "40.0",
    "é",
    "e\u0301",
    "\ufeffa",
)
MALFORMED_LINES = (
    None,
    "",
    "\t\t",
    "alone",
    "alone\t\t",
    "\tlow",
    " \t ",
    "x" * 5000 + "\tlow",
)
MALFORMED_ENTRIES = (
    "CLASS\tlow",
    "a\tatr0\tlow\t1",
    "a\tattr\tlow\t1",
    "a\tattr0\tlow\t1\t1",
)
VERDICTS = ("true", "false", "TRUE", "true ")
COUNTS = ("1", "7", "007", "5000000000", "0", "-3", "1.5", "9" * 16)
PROBABILITIES = ("0.5", "0.25", "1.5E-4", "1", ".5", "0", "NaN", "0,04", "2")
FIRST_DAY = datetime(2024, 11, 20)


def lines(spark: SparkSession, *texts: str | None) -> DataFrame:
    """Create a DataFrame of lines with IDs starting at 0."""
    return create_literal_df(spark, enumerate(texts), "line_id bigint, line string")


def records(spark: SparkSession, *texts: str) -> DataFrame:
    """Parse space-delimited lines into records with IDs starting at 0."""
    return parse_records(lines(spark, *texts), " ")


def write_text(path: Path, *texts: str) -> str:
    """Write a text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{text}\n" for text in texts), encoding="utf-8")
    return str(path)


def write_rows(path: Path, table_name: str, rows: Iterable[Sequence]) -> str:
    """Write a Parquet file using the given table's schema. Omitted columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    row_dicts = [dict(zip(SCHEMAS[table_name], row)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(row_dicts, pa.schema(SCHEMAS[table_name])), path
    )
    return str(path)


def write_tables(tables: Mapping[str, Iterable[Sequence]], data_dir: Path) -> str:
    """Write all tables to a directory and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, ()))
    return str(data_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(seed)
    train = _generate_lines_with_metadata(rng, 240, LABELS)
    test = _generate_lines_with_metadata(rng, 90, (*LABELS[:-1], "new", ""))
    test_lines = [row[1] for row in test]
    comma_lines = [line and line.replace("\t", ",") for line in test_lines]
    return {
        "train_lines": train + train[:20],
        "test_lines": [*test, (999, "new\tnew\tlow", "opened later", None, FIRST_DAY)],
        "predicted_lines": list(
            enumerate(test_lines[::2] + _generate_labeled_lines(rng, 40, LABELS))
        ),
        "comma_lines": list(enumerate([*comma_lines, ",", "a\t,b"])),
        "verdict_lines": list(enumerate(_generate_labeled_lines(rng, 40, VERDICTS))),
        "count_lines": _entries(rng, COUNTS),
        "model_lines": _entries(rng, PROBABILITIES),
        "token_lines": _generate_messages(rng),
        "wide_records": _generate_questionnaires(rng),
        "respondents": _generate_respondents(rng),
        "label_fixes": _generate_label_fixes(rng),
        "documents": _generate_documents(rng),
    }


def _generate_labeled_lines(
    rng: random.Random, size: int, labels: Sequence[str]
) -> list[str | None]:
    """Generate ragged lines with label-correlated features. About a third share one vector."""
    texts = []
    for _ in range(size):
        k = rng.randrange(len(labels))
        values = [
            f"v{(k + rng.choice((0, 0, 0, 1, 2))) % (pos + 2)}" for pos in range(5)
        ]
        values[2] = rng.choice((values[0], values[2], rng.choice(EDGE_CASE_VALUES)))
        values[3] = rng.choice((values[3], f"rare{rng.randrange(60)}"))
        features = (
            ["v0"] * 4
            if rng.random() < 1 / 3
            else values[: rng.choice((1, 3, 4, 4, 4, 5))]
        )
        texts.append(
            "\t".join([*features, labels[k]]) + rng.choice(("", "", "", "\t", "\t\t"))
        )
    return [*texts, *MALFORMED_LINES]


def _generate_lines_with_metadata(
    rng: random.Random, size: int, labels: Sequence[str]
) -> list[tuple]:
    rows = []
    for i, line in enumerate(_generate_labeled_lines(rng, size, labels)):
        arrived_at = FIRST_DAY + timedelta(days=i // 12 * 9, hours=rng.randrange(24))
        recorded_at = rng.choice(
            (arrived_at, arrived_at, arrived_at - timedelta(days=200), None)
        )
        office = rng.choice(("north", "south", "", None))
        rows.append((i - 7, line, office, recorded_at, arrived_at))
    return rows


def _entries(rng: random.Random, numbers: Sequence[str]) -> list[tuple]:
    """Generate count or probability lines with duplicate keys. One label has no CLASS line."""
    keys = [f"CLASS\t{label}" for label in LABELS[1:] * 4]
    for _ in range(200):
        value = rng.choice(("v0", "v1", "v2", rng.choice(EDGE_CASE_VALUES)))
        pos = rng.choice(("0", "1", "2", "03", "4", "999999999", "1234567890"))
        keys.append(f"{value}\tattr{pos}\t{rng.choice(LABELS)}")
    texts = [
        f"{key}\t{rng.choice(numbers)}" + rng.choice(("", "", "\t")) for key in keys
    ]
    return list(enumerate([*texts, *MALFORMED_ENTRIES, *MALFORMED_LINES]))


def _generate_messages(rng: random.Random) -> list[tuple]:
    texts = []
    for _ in range(120):
        k = rng.randrange(4)
        vocabulary = [
            "the",
            "the",
            f"own{k}",
            f"w{rng.randrange(90)}",
            rng.choice(EDGE_CASE_VALUES),
        ]
        words = rng.choices(vocabulary, k=rng.choice((1, 4, 9, 300)))
        texts.append("\t".join([*words, LABELS[k]]))
    texts = ["never\tseen\tlow", *texts, *texts[:5], *MALFORMED_LINES]
    return [(line_id, text, line_id % 4 == 0) for line_id, text in enumerate(texts)]


def _generate_questionnaires(rng: random.Random) -> list[tuple]:
    rows = []
    for record_id in range(90):
        label = rng.choice(("a", "b", "c", "c", None))
        answers = rng.choices(
            ("a", "b", "c", "", label, None), k=rng.choice((0, 3, 40, 400))
        )
        rows.append(
            (
                record_id,
                record_id % 3 == 0,
                None if record_id % 14 == 0 else answers,
                label,
            )
        )
    return rows


def _generate_respondents(rng: random.Random) -> list[tuple]:
    rows = []
    for respondent_id in range(150):
        k = rng.randrange(3)
        answers = (
            rng.choice((f"sector{k}", "sector0", "", "with\ttab")),
            rng.choice((f"school{k}", "school1")),
            rng.choice(("owner", "tenant", f"rare{respondent_id}")),
            rng.choice((k, 2, -1)),
            rng.random() < k / 2,
            rng.choice((20 + 10 * k + rng.randrange(15), -1)),
            rng.choice((40.0, 40.0, rng.gauss(30 + 5 * k, 6), math.nan, math.inf)),
            rng.choice((0.0, -0.0, rng.gauss(500 * k, 200), 1e7, -math.inf)),
        )
        with_nulls = [
            None if respondent_id % 31 == 0 or rng.random() < 0.1 else answer
            for answer in answers
        ]
        rows.append(
            (respondent_id, *with_nulls, LABELS[k] if respondent_id % 2 else None)
        )
    return rows


def _generate_label_fixes(rng: random.Random) -> list[tuple]:
    rows = [
        (
            fix_id,
            rng.choice((None, 10**12, *range(-7, 30))),
            rng.choice((None, FIRST_DAY, FIRST_DAY + timedelta(days=1))),
            rng.choice(("relabel", "relabel", "withdraw", "comment", None)),
            rng.choice((*LABELS[:3], "new", "", None)),
        )
        for fix_id in range(90)
    ]
    return rows + rows[:10]


def _generate_documents(rng: random.Random) -> list[tuple]:
    articles = {"en": "the", "de": "der", "fr": "le", "es": "los"}
    rows = []
    for doc_id in range(-5, 100):
        lang = rng.choice(("en", *articles))
        text = " ".join(
            rng.choices((articles[lang], f"wort{lang}", "The", "le", "42"), k=12)
        )
        nullable_text = rng.choice((*[text] * 6, "", None))
        rows.append((doc_id, nullable_text, None if doc_id % 9 == 0 else lang))
    return rows
