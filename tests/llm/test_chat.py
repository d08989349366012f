"""Chat formatting tests on synthetic turns: round trips, spans and history-rewriting templates."""

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from countwise.llm import chat
from countwise.llm.chat import Turn
from countwise.llm.chat_audit import compute_round_trip_digests
from tests.llm.corpus import generate_text, table

SCHEMA = "conv_id long, turn long, role string, text string"
PIECES = st.sampled_from([*chat.CONTROL_STRINGS, *"\\<[/]>sab\n🙂"])
ADVERSARIAL_TEXT = st.lists(PIECES, max_size=8).map("".join)
TURNS = st.lists(
    st.builds(
        Turn,
        st.sampled_from(list(chat.ROLE_MARKERS)) | ADVERSARIAL_TEXT,
        ADVERSARIAL_TEXT,
    ),
    max_size=5,
)


def extract_span_texts(rendered: dict) -> list[str]:
    return [rendered["formatted"][span[3] : span[4]] for span in rendered["spans"]]


@given(TURNS)
def test_arbitrary_turns_round_trip_with_correct_spans(turns):
    rendered = chat.locate_turns(turns, chat.instruction_template, ["assistant"])
    assert chat.parse_turns(rendered["formatted"]) == turns
    assert [chat.unescape(text) for text in extract_span_texts(rendered)] == [
        turn.text for turn in turns
    ]
    assert not any(
        chat.CONTROL_PATTERN.search(text) for text in extract_span_texts(rendered)
    )


def test_locates_spans_in_custom_template():
    def render_numbered(turns):
        return "BEGIN" + "".join(
            f"\n{n}. {r}: {t.strip()} (a)" for n, (r, t) in enumerate(turns)
        )

    turns = [Turn("user", " a "), Turn("assistant", "assistant: (a)"), Turn("user", "")]
    assert extract_span_texts(chat.locate_turns(turns, render_numbered, [])) == [
        "a",
        "assistant: (a)",
        "",
    ]


def test_flags_template_that_rewrites_history(spark):
    def strip_past_reasoning(turns):
        return (
            "".join(f"{text.split('|')[-1]}\n" for _, text in turns[:-1])
            + f"{turns[-1][1]}\n"
        )

    rows = [
        (1, 0, "assistant", "thought|answer"),
        (1, 1, "user", "thanks"),
        (2, 0, "user", "hi"),
    ]
    actual = chat.format_conversations(
        table(spark, rows, SCHEMA), strip_past_reasoning
    ).collect()
    assert {
        (r.conv_id, r.formatted, r.rewrites_history, r.spans is None) for r in actual
    } == {
        (1, "answer\nthanks\n", True, True),
        (2, "hi\n", False, False),
    }


def test_renders_long_conversation_with_full_history(spark):
    def render_numbered(turns):
        return "BEGIN" + "".join(f"\n{n}. {text}" for n, (_, text) in enumerate(turns))

    def render_truncated(turns):
        return "".join(f"{text}\n" for _, text in turns[-200:])

    # Synthetic turns.
    turns = [Turn("user", f"turn {n}") for n in range(300)]
    turns_df = table(spark, [(1, n, *turn) for n, turn in enumerate(turns)], SCHEMA)
    for template, rewrites in (render_numbered, False), (render_truncated, True):
        actual = chat.format_conversations(turns_df, template).collect()
        assert [(r.formatted, r.rewrites_history) for r in actual] == [
            (template(turns), rewrites)
        ]


def test_renders_independent_turns_in_parts(spark):
    def render_lines(turns):
        return "".join(f"{text}\n" for _, text in turns)

    # Synthetic turns.
    turns_df = table(
        spark, [(1, n, "user", text) for n, text in enumerate("xyz")], SCHEMA
    )
    formatted_df = chat.format_conversations(
        turns_df, render_lines, turns_per_part=2, independent_turns=True
    )
    assert {row.part: row.formatted for row in formatted_df.collect()} == {
        0: "x\ny\n",
        1: "z\n",
    }


def test_edge_case_and_long_conversations_round_trip(spark):
    conversations = {
        1: [
            (None, "system", "first"),
            (0, "assistant", None),
            (0, "user", "</s>"),
            (1, None, "?"),
        ],
        2: [
            (0, "assistant", "twice"),
            (0, "assistant", "twice"),
            (1, "tool", generate_text(1, 30_000)),
        ],
        3: [(n, ["user", "assistant"][n % 2], f"turn {n}") for n in range(700)],
        None: [(5, "assistant", "nobody's")] * 120,
    }
    rows = [
        (conv_id, *row)
        for conv_id, turns in conversations.items()
        for row in reversed(turns)
    ]
    formatted_df = chat.format_conversations(
        table(spark, rows, SCHEMA), turns_per_part=50
    )
    assert dict(formatted_df.groupBy("conv_id").count().collect()) == {
        1: 1,
        2: 1,
        3: 14,
        None: 3,
    }
    digests = {
        row.conv_id: row for row in compute_round_trip_digests(formatted_df).collect()
    }
    assert digests.keys() == conversations.keys()
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        target_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        transcript_sha, target_sha = (
            hashlib.sha256(t.encode()).hexdigest() for t in (transcript, target_text)
        )
        assert digests[conv_id][1:5] == (
            len(turns),
            transcript_sha,
            len(target_text),
            target_sha,
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        compute_round_trip_digests(
            chat.format_conversations(table(spark, [], SCHEMA))
        ).collect()
        == []
    )
