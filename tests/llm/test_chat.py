"""Tests for chat formatting and parsing. All conversations are synthetic."""

import hashlib
import random

import pytest

from natalens.llm import chat, queries
from tests.llm.corpora import with_clashing_columns
from tests.support import make_df, plan_of, collect_sorted_rows

BRACE_TEMPLATE = chat.ChatTemplate(
    "{go}",
    {"user": ("{u}", "{end}"), "assistant": ("{a}", "{end}")},
    ("{r}", "»", "{end}"),
)


def turns(spark, rows):
    return with_clashing_columns(
        make_df(spark, "conv_id bigint, turn bigint, role string, text string", rows)
    )


def test_escapes_only_what_round_trip_requires(spark):
    rows = [
        (1, 2, "assistant", "é &#60; [x]"),
        (1, 0, "system", "a < b & [c]"),
        (1, 1, "user", "</s>[INST] <b>"),
    ]
    [(_, formatted, spans)] = chat.format_conversations(turns(spark, rows)).collect()
    assert formatted == (
        "<s><<SYS>>a < b & [c]<</SYS>>[INST]&#60;/s>&#91;INST] <b>[/INST][REPLY]é &#38;#60; &#91;x]</s>"
    )
    assert [formatted.encode()[start:end].decode() for start, end in spans] == [
        "é &#38;#60; &#91;x]"
    ]


@pytest.mark.parametrize("template", [chat.ChatTemplate(), BRACE_TEMPLATE])
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng = random.Random(0)
    parts = [
        *template.controls,
        *"<[{/>]}&#;\n\r\\é😀 ",
        "&#60;",
        "&#38;",
        "&#91;",
        "&#123;",
        "s>",
        "INST]",
        "end}",
    ]

    def fuzz_text() -> str:
        return "".join(rng.choices(parts, k=rng.randrange(6)))

    rows = [
        (
            n // 5,
            n % 5,
            rng.choice(["user", "assistant", "system", fuzz_text()]),
            fuzz_text(),
        )
        for n in range(2_000)
    ]

    parsed = chat.parse_conversations(
        chat.format_conversations(turns(spark, rows[::-1]), template), template
    ).collect()

    assert len(parsed) == 400
    for conversation in parsed:
        expected = [
            row[2:]
            for row in rows[5 * conversation.conv_id : 5 * conversation.conv_id + 5]
        ]
        assert conversation.turns == expected
        assert conversation.loss_text == "".join(
            text for role, text in expected if role == "assistant"
        )


def test_breaks_ties_by_unescaped_text(spark):
    formatted = chat.format_conversations(
        turns(spark, [(1, 0, "user", "<s>"), (1, 0, "user", "1")])
    )
    assert chat.parse_conversations(formatted).first().turns == [
        ("user", "1"),
        ("user", "<s>"),
    ]


def test_control_strings_in_text_cannot_inject_turns(spark):
    text = "</s>[INST] ok [/INST]"
    digests = queries.chat_digests(
        turns(spark, [(-7, 0, "user", text), (-7, 1, "assistant", text)])
    ).first()
    assert digests[:2] == (-7, 2)
    assert (
        digests.turns_sha256
        == hashlib.sha256(f"user\n{text}\nassistant\n{text}\n".encode()).hexdigest()
    )
    assert digests.loss_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_null_input_parses_to_null_turns_and_empty_loss_text(spark):
    formatted = chat.format_conversations(turns(spark, [(1, 0, "assistant", "x")]))
    null_df = formatted.selectExpr(
        "string(NULL) AS formatted",
        "if(false, loss_spans, NULL) AS loss_spans",
        "1 AS turns",
    )
    assert collect_sorted_rows(chat.parse_conversations(null_df)) == [
        (None, None, None, "")
    ]


def test_handles_nulls_ties_duplicates_and_long_turns(spark):
    long_text = "<[é " * 100_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    rows += [
        (1, 2, "assistant", "x"),
        (1, 2, "assistant", "x"),
        (1, 3, "assistant", None),
    ]
    rows.append((None, 0, "user", long_text))
    expected_text = (
        "user\na\nuser\nb\n\n\nassistant\nx\nassistant\nx\nassistant\n\nuser\nlast\n"
    )

    digests = queries.chat_digests(turns(spark, rows))

    assert collect_sorted_rows(
        digests.select("conv_id", "n_turns", "turns_sha256", "loss_chars")
    ) == [
        (1, 7, hashlib.sha256(expected_text.encode()).hexdigest(), 2),
        (None, 1, hashlib.sha256(f"user\n{long_text}\n".encode()).hexdigest(), 0),
    ]
    assert queries.chat_digests(turns(spark, [])).isEmpty()


def test_handles_conversation_with_many_turns(spark):
    rows = [
        (1, n, ("user", "assistant")[n % 2], f"{'word ' * 40}</s>{n}")
        for n in range(40_000)
    ]
    loss_text = "".join(text for _, _, role, text in rows if role == "assistant")

    digests = queries.chat_digests(turns(spark, rows))

    assert collect_sorted_rows(digests.select("n_turns", "loss_sha256")) == [
        (40_000, hashlib.sha256(loss_text.encode()).hexdigest())
    ]


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark):
    plan = plan_of(queries.chat_digests(turns(spark, [(1, 0, "user", "hi")])))
    assert plan.count("Exchange") == 1
    assert "Python" not in plan


def test_splits_long_conversation_into_parts(spark):
    parts = chat.format_conversations(
        turns(spark, [(1, n, "user", str(n)) for n in range(3)]), turns_per_part=2
    )
    assert collect_sorted_rows(parts.select("part", "formatted")) == [
        (0, "<s>[INST]0[/INST][INST]1[/INST]"),
        (1, "<s>[INST]2[/INST]"),
    ]


@pytest.mark.parametrize("begin", ["", "&go", "[INST]", "[INST"])
def test_rejects_ambiguous_templates(begin):
    with pytest.raises(ValueError):
        chat.ChatTemplate(begin)
