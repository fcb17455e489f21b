"""All chat turns in these tests are synthetic, including the turn injection attempts."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from orderlake.llm import chat
from tests.llm.corpora import sort_rows, with_conflicting_columns

MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"


def replay_events(events):
    """Apply the distinct events in sequence order, assuming unique sequence numbers."""
    conversations = defaultdict(dict)
    for conv_id, _, message_id, kind, role, text in sorted(
        set(events), key=lambda e: e[1]
    ):
        messages = conversations[conv_id]
        message = messages.setdefault(
            message_id, {"role": None, "text": "", "abandoned": False}
        )
        message["role"] = role if message["role"] is None else message["role"]
        message["text"] = (message["text"] if kind == chat.DELTA else "") + (text or "")
        message["deleted"] = (
            message.get("deleted") if kind == chat.DELTA else kind == chat.DELETE
        )
        if kind in (chat.EDIT, chat.REGENERATE):
            for later_id in list(messages)[list(messages).index(message_id) + 1 :]:
                messages[later_id]["abandoned"] = True
    for conv_id, messages in conversations.items():
        active_messages = [
            m for m in messages.values() if not m["abandoned"] and not m["deleted"]
        ]
        yield from (
            (conv_id, turn, m["role"] or "", m["text"])
            for turn, m in enumerate(active_messages)
        )


def run_reconstruct(spark, events, **options):
    events_df = with_conflicting_columns(
        spark.createDataFrame(events, chat.EVENT_SCHEMA)
    )
    return sort_rows(chat.reconstruct(events_df, **options).collect())


@pytest.mark.parametrize(
    "hot_from", [100_000, 60], ids=["in place", "hot conversation split"]
)
def test_reconstruct_matches_sequential_replay(spark, hot_from):
    rng, events = random.Random(0), []
    for conv_id, n_events in [
        (None, 20),
        (0, 900),
        *((n, rng.randrange(25)) for n in range(1, 60)),
    ]:
        for seq in range(n_events):
            (kind,) = rng.choices(chat.EVENT_KINDS, [3, 1, 1, 12, 1])
            role = rng.choice(["user", "assistant", None])
            text = rng.choice([f"<{seq}>", None])
            events.append(
                (conv_id, seq, seq // 3 - rng.choice([0, 0, 0, 1, 2]), kind, role, text)
            )
    events += rng.sample(events, 200)
    rng.shuffle(events)
    actual = run_reconstruct(spark, events, hot_conversation_events=hot_from)
    assert actual == sort_rows(replay_events(events))


def test_reconstruct_truncates_after_edit_and_handles_edge_cases(spark):
    events = [
        (1, 0, 10, "message", "user", "Hlelo"),
        (1, 1, 11, "message", "assistant", "Pardon?"),
        (1, 2, 10, "edit", None, "Hello"),
        (1, 3, None, "delta", None, "b"),
        (1, 3, None, "delta", None, "a"),
        (1, 3, None, "message", "assistant", "Hi "),
        (1, None, None, "delta", None, "!"),
        (1, 4, None, "typing", None, "..."),
        (2, 0, 20, None, "user", "lost"),
    ]
    assert run_reconstruct(spark, events) == [
        (1, 0, "user", "Hello"),
        (1, 1, "assistant", "Hi ab!"),
    ]
    assert run_reconstruct(spark, []) == []


def test_render_applies_chat_template_and_loss_mask(spark):
    messages = spark.createDataFrame(
        [(1, 1, "assistant", "ok"), (1, 0, "user", "<|x|>")], MESSAGE_SCHEMA
    )
    row = chat.render(messages, train_on_turn_end=True).first()
    assert row.formatted == (
        "<|im_start|>user\n<\\|x|><|im_end|>\n<|im_start|>assistant\nok<|im_end|>\n"
    )
    assert [row.formatted[start:stop] for start, stop in row.loss_spans] == [
        "ok<|im_end|>"
    ]
    assert chat.render(messages.limit(0)).collect() == []


def test_arbitrary_roles_and_texts_round_trip(spark):
    rng = random.Random(1)
    parts = [chat.TURN_START, chat.TURN_END, *"<|\\\n +%$", "assistant", "\U0001f600"]

    def make_adversarial_text():
        return "".join(rng.choices(parts, k=rng.randrange(8)))

    turns = [
        (
            rng.choice(["assistant", make_adversarial_text(), None]),
            make_adversarial_text(),
        )
        for _ in range(400)
    ]
    turns += [("assistant", None), ("assistant", "<" + "\\" * 300_000 + "|")]
    messages = spark.createDataFrame(
        [(1, i, *turn) for i, turn in enumerate(turns)], MESSAGE_SCHEMA
    )
    formatted = col("formatted")
    spans = col("loss_spans")
    parsed_rows = (
        chat.render(with_conflicting_columns(messages), turns_per_part=50)
        .orderBy("part")
        .select(
            chat.parse_turns(formatted), chat.extract_trained_texts(formatted, spans)
        )
        .collect()
    )
    expected = [(role or "", text or "") for role, text in turns]
    assert [tuple(turn) for parsed, _ in parsed_rows for turn in parsed] == expected
    trained_texts = [text for _, texts in parsed_rows for text in texts]
    assert trained_texts == [text for role, text in expected if role == "assistant"]
