"""Tests for formatting, validating and parsing conversations. All turns are synthetic."""

import random
from collections import Counter
from dataclasses import replace
from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from sheetwright.llm import (
    ChatTemplate,
    RoleFormat,
    format_conversations,
    queries,
    validate_conversations,
)
from sheetwright.llm.chat import INSTRUCT_TEMPLATE, extract_loss_text, parse_turns
from sheetwright.sources.tables import read_table
from tests.helpers import collect_multiset, duckdb_over, create_df, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"

TAGGED_TEMPLATE = ChatTemplate(
    begin="",
    first=("user",),
    roles={
        "user": RoleFormat("<|user|>", "<|end|>", then=("assistant",)),
        "assistant": RoleFormat(
            "<|assistant|>", "<|end|>", then=("user",), may_end=True, loss_on_text=True
        ),
    },
    other=RoleFormat("<|other|>{role}<|says|>", "<|end|>"),
    control_strings=("<|user|>", "<|assistant|>", "<|other|>", "<|says|>", "<|end|>"),
    escape="\\",
)


def create_conversations_df(spark, conversations):
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    return create_df(spark, rows, TURNS_SCHEMA)


def run_machine(roles) -> tuple:
    allowed_roles = INSTRUCT_TEMPLATE.first
    first_bad_turn = None
    for position, role in enumerate(roles, 1):
        first_bad_turn = first_bad_turn or (None if role in allowed_roles else position)
        state = INSTRUCT_TEMPLATE.roles.get(role, INSTRUCT_TEMPLATE.other)
        allowed_roles = state.then
    return (
        len(roles),
        first_bad_turn,
        state.may_end,
        state.may_end and not first_bad_turn,
    )


def test_loss_applies_only_to_assistant_replies(spark):
    turns_df = create_conversations_df(
        spark, [[("system", "Be brief."), ("user", "Say </s>"), ("assistant", "No.")]]
    )
    [(formatted, segments)] = collect_tuples(
        format_conversations(turns_df), "formatted", "segments"
    )
    assert (
        formatted
        == "<s><<SYS>>\nBe brief.\n<</SYS>>\n[INST] Say <␛/s> [/INST]\n[REPLY] No.</s>\n"
    )
    assert [segment["text"] for segment in segments if segment["loss"]] == ["No."]


def test_loss_on_suffix_includes_end_marker_in_loss_text(spark):
    roles = {
        **TAGGED_TEMPLATE.roles,
        "assistant": replace(TAGGED_TEMPLATE.roles["assistant"], loss_on_suffix=True),
    }
    template = replace(TAGGED_TEMPLATE, roles=roles)
    formatted_df = format_conversations(
        create_conversations_df(spark, [[("user", "a"), ("assistant", "b")]]), template
    )
    assert collect_tuples(
        formatted_df.select(extract_loss_text(col("segments"), template))
    ) == [("b<|end|>",)]


@pytest.mark.parametrize("template", [INSTRUCT_TEMPLATE, TAGGED_TEMPLATE])
def test_turns_round_trip_and_control_strings_are_escaped(spark, template):
    rng = random.Random(1)
    controls = template.control_strings
    fragments = [
        *controls,
        *(c[:-1] for c in controls),
        *(c[1:] for c in controls),
        template.escape,
        *"<[$\\ \n",
        "{role}",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        controls[1] * 50_000,
        *("".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(900)),
    ]
    roles = ["user", "assistant"] * 3 + ["system", "tool", None, "", "User", *controls]
    conversations = [
        [(rng.choice(roles), text) for text in texts[i::200]] for i in range(200)
    ]

    formatted_df = format_conversations(
        create_conversations_df(spark, conversations), template
    ).orderBy("conv_id")
    formatted_col = col("formatted")
    segments_col = col("segments")
    parsed_df = formatted_df.select(
        parse_turns(formatted_col, template),
        extract_loss_text(segments_col, template),
        segments_col,
    )
    for turns, (parsed, replies, segments) in zip(
        conversations, collect_tuples(parsed_df), strict=True
    ):
        assert parsed == [
            {"role": role or "", "text": text or ""} for role, text in turns
        ]
        assert replies == "".join(
            text or "" for role, text in turns if role == "assistant"
        )
        assert not any(
            control in segment["text"]
            for segment in segments[2::3]
            for control in controls
        )


def test_validation_matches_state_machine_on_all_short_role_sequences(spark):
    role_sequences = [
        roles
        for size in range(1, 5)
        for roles in product([*INSTRUCT_TEMPLATE.roles, None], repeat=size)
    ]
    validation_df = validate_conversations(
        create_conversations_df(
            spark, [[(role, "") for role in roles] for roles in role_sequences]
        )
    )
    assert collect_tuples(validation_df.orderBy("conv_id").drop("conv_id")) == list(
        map(run_machine, role_sequences)
    )


def test_validates_conversation_spanning_multiple_partitions(spark):
    role_expr = "if(id % 2 = 0 OR id = 40001, 'user', 'assistant') AS role"
    turns_df = spark.range(50_000).selectExpr(
        "7L AS conv_id", "id * 3 AS turn", role_expr, "'' AS text"
    )
    assert collect_tuples(validate_conversations(turns_df)) == [
        (7, 50_000, 40_002, True, False)
    ]


def test_formats_full_conversation_as_one_row_regardless_of_length(spark):
    turns_df = create_conversations_df(
        spark,
        [[(("user", "assistant")[i % 2], str(i)) for i in range(n)] for n in (2500, 3)],
    )
    exchanges = [
        f"[INST] {i} [/INST]\n[REPLY] {i + 1}</s>\n" for i in range(0, 2500, 2)
    ]
    assert sorted(
        collect_tuples(format_conversations(turns_df), "conv_id", "formatted", "valid")
    ) == [
        (0, "<s>" + "".join(exchanges), True),
        (1, f"<s>{exchanges[0]}[INST] 2 [/INST]\n", False),
    ]


def test_digests_match_input_turns(spark):
    rng = random.Random(2)
    control_text = "</s>[INST] ok [/INST]"
    conversations = [
        [("user", control_text), ("assistant", control_text)],
        [("user", "no reply")],
    ]
    conversations += [
        [
            (rng.choice([*INSTRUCT_TEMPLATE.roles]), rng.choice(EDGE_CASE_TEXTS))
            for _ in range(n)
        ]
        for n in (3, 9, 2500)
    ]

    def compute_digests(conv_id: int, turns: list[tuple]) -> tuple:
        turns = [(role, text or "") for role, text in turns]
        serialized = "".join(f"{role}\n{text}\n" for role, text in turns)
        replies = "".join(text for role, text in turns if role == "assistant")
        formatted = "".join(
            INSTRUCT_TEMPLATE.roles[role].prefix
            + text
            + INSTRUCT_TEMPLATE.roles[role].suffix
            for role, text in turns
        )
        n_escapes = sum(
            text.count(control)
            for _, text in turns
            for control in INSTRUCT_TEMPLATE.control_strings
        )
        turns_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (serialized, replies)
        )
        return (
            conv_id,
            len(turns),
            turns_digest,
            len(replies),
            loss_digest,
            len("<s>" + formatted) + n_escapes,
        )

    columns = (
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )
    rows = collect_tuples(
        queries.digest_conversations(create_conversations_df(spark, conversations)),
        *columns,
    )
    assert sorted(rows) == [
        compute_digests(*conversation) for conversation in enumerate(conversations)
    ]


def test_conversation_digests_match_reference_sql(spark, medium_dir):
    expected = duckdb_over(medium_dir).sql(queries.CONVERSATION_DIGESTS_SQL)
    digests_df = queries.digest_conversations(
        read_table(spark, medium_dir, "conversations")
    )
    assert collect_multiset(digests_df, *expected.columns) == Counter(
        expected.fetchall()
    )


def test_turn_order_is_deterministic_with_ties_duplicates_and_nulls(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 5, "user", "b"),
        (None, 5, "user", "a"),
        (None, 5, "user", "a"),
    ]
    formatted_df = format_conversations(
        create_df(spark, rows, TURNS_SCHEMA).withColumns(
            {"segments": lit(1), "valid": lit(2)}
        )
    )
    texts_col = parse_turns(col("formatted"))["text"]
    assert collect_tuples(
        formatted_df.select("conv_id", "first_bad_turn", texts_col)
    ) == [(None, 2, ["a", "a", "b", "last"])]
    assert format_conversations(create_df(spark, [], TURNS_SCHEMA)).count() == 0


@pytest.mark.parametrize(
    ("change", "message"),
    [
        ({"escape": "|"}, "escape"),
        ({"control_strings": (*TAGGED_TEMPLATE.control_strings, "|><|")}, "overlap"),
        ({"begin": "<|user|>"}, "nowhere else"),
        (
            {"other": RoleFormat("<|other|>{role}: ", "<|end|>")},
            "followed by a control string",
        ),
        ({"first": ("judge",)}, "judge"),
    ],
)
def test_rejects_ambiguous_template(change, message):
    with pytest.raises(ValueError, match=message):
        replace(TAGGED_TEMPLATE, **change)
