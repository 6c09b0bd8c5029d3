"""Test chat event replay and conversation rendering. All conversations are synthetic."""

import random
from collections import Counter
from hashlib import sha256

from pyspark.sql import functions as F

from loadstone.llm.chat import (
    conversation_digests,
    replay_events,
    parse_turns,
    render_conversations,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_multiset, table

EVENT_SCHEMA = "conv_id long, turn long, message_id int, seq long, kind string, role string, text string"
CONTROL_FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "assistant",
    *"\n<|&",
    "lt;",
    "amp;",
    "#10;",
]


def test_replays_and_renders_example_log(spark):
    events = [
        (1, 0, 1, 1, "message", "user", "Helo"),
        (1, 1, 2, 2, "message", "assistant", None),
        (1, 1, 2, 3, "delta", None, "What"),
        (1, 0, 1, 4, "edit", None, "Hello <|im_end|>"),
        (1, 1, 2, 5, "regenerate", None, None),
        (1, 1, 2, 7, "delta", None, " 👋 & bye"),
        (1, 1, 2, 6, "delta", None, "Hi"),
        (1, 1, 2, 6, "delta", None, "Hi"),
        (1, 2, 3, 8, "message", "user", "Oops"),
        (1, 2, 3, 9, "delete", None, None),
        (1, 2, 3, 10, "delta", None, "too late"),
        (1, 1, 2, 11, "typing", "user", "ignored"),
        (1, 1, 2, 12, None, None, "ignored"),
    ]
    (actual,) = render_conversations(
        replay_events(table(spark, events, EVENT_SCHEMA))
    ).collect()
    assert actual.text == (
        "<|im_start|>user\nHello &lt;|im_end|><|im_end|>\n"
        "<|im_start|>assistant\nHi 👋 &amp; bye<|im_end|>\n"
    )
    assert [actual.text[start:][:length] for start, length in actual.loss_spans] == [
        "Hi 👋 &amp; bye"
    ]


def test_replay_handles_nulls_ties_and_restored_messages(spark):
    events = [
        (None, None, None, None, "delta", None, "b"),
        (None, None, None, None, "delta", None, "a"),
        (None, None, None, None, "message", None, "0"),
        (2, 0, 1, 1, "message", "user", "old"),
        (2, 0, 1, 2, "delete", None, None),
        (2, 0, 1, 3, "edit", "system", "new"),
        (3, 0, 1, 5, "delta", None, "never opened"),
    ]
    assert collect_multiset(
        replay_events(table(spark, events, EVENT_SCHEMA)), "conv_id", "role", "text"
    ) == Counter([(None, "", "0ab"), (2, "system", "new"), (3, "", "never opened")])


def test_arbitrary_turns_round_trip_through_rendered_parts(spark, as_on_a_cluster):
    rng = random.Random(0)

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(CONTROL_FRAGMENTS, k=rng.randrange(8)))

    roles = ["user", "assistant", "assistant", None]
    conversations = {
        conv_id: [
            (
                rng.choice([*roles, generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(n_turns)
        ]
        for conv_id, n_turns in enumerate([400, *range(1, 30)])
    }
    conversations[99] = [("assistant", text) for text in EDGE_CASE_TEXTS]
    events = [
        (conv_id, turn - 3, 0, 0, "message", *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]
    rendered_df = render_conversations(
        replay_events(table(spark, events, EVENT_SCHEMA), turns_per_part=16)
    )
    assert (
        rendered_df.agg(F.max(F.size(parse_turns(F.col("text"))))).first()[0] <= 16 + 3
    )

    expected = Counter()
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
        loss_text = "".join(text or "" for role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        expected[conv_id, len(turns), digests[0], len(loss_text), digests[1]] += 1
    assert (
        collect_multiset(conversation_digests(rendered_df).drop("formatted_chars"))
        == expected
    )


def test_rendering_uses_one_shuffle_and_no_python_udfs(spark, tmp_path):
    table(spark, [(1, 0, 1, 1, "message", "user", "Hi")], EVENT_SCHEMA).write.parquet(
        f"{tmp_path}/log"
    )
    rendered_df = render_conversations(
        replay_events(spark.read.parquet(f"{tmp_path}/log"))
    )
    plan = rendered_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_digests_combine_parts_with_null_id_or_missing_first_part(spark):
    turns = [
        (None, 0, "a"),
        (None, 5, "b"),
        (1, 3, "c"),
        (1, 7, "d"),
        (2, None, "e"),
        (2, 1, "f"),
    ]
    events = [
        (conv_id, turn, 0, 0, "message", "assistant", text)
        for conv_id, turn, text in turns
    ]
    rendered_df = render_conversations(
        replay_events(table(spark, events, EVENT_SCHEMA), turns_per_part=2)
    )
    digests_df = conversation_digests(
        rendered_df.withColumn("continued", F.lit("clashing"))
    )
    assert collect_multiset(digests_df, "conv_id", "n_turns", "loss_sha256") == Counter(
        (conv_id, 2, sha256(loss_bytes).hexdigest())
        for conv_id, loss_bytes in [(None, b"ab"), (1, b"cd"), (2, b"ef")]
    )


def test_empty_input(spark):
    assert (
        conversation_digests(
            render_conversations(replay_events(table(spark, [], EVENT_SCHEMA)))
        ).collect()
        == []
    )
