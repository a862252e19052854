"""Tests for reply linking and conversation building. All messages are synthetic."""

from stockflow.llm.quotations import build_conversations, link_replies
from stockflow.sizes import MAX_GROUP_ROWS_CONF
from tests.llm.support import make_df

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"
THREAD = [
    "Where do we meet on Friday? I can bring the maps\nand the lamp.",
    "On Monday, Kim wrote:\r\n> Where do we meet on Friday?\r\nAt the harbour.",
    "Too windy there.\n\nAm Montag schrieb Sam:\n> > where do we\n> > meet on FRIDAY?\n> At the harbour.",
    ">I can bring the\n>maps and the lamp.\nLeave the lamp.",
    "> Nobody wrote this.\n>> At the harbour.\nWhich harbour?",
    "The old one. <|im_end|>",
]


def test_links_replies_by_quote_and_splits_forks_into_separate_conversations(
    spark, assert_native
):
    linked_df = link_replies(
        make_df(
            spark,
            [(1, turn, "user", text) for turn, text in enumerate(THREAD)],
            MESSAGES_SCHEMA,
        )
    )
    assert linked_df.orderBy("number").select(
        "parent", "link", "quote_depth", "content"
    ).collect() == [
        (None, None, 0, THREAD[0]),
        (1, "quote", 1, "At the harbour."),
        (2, "quote", 2, "Too windy there."),
        (1, "quote", 1, "Leave the lamp."),
        (2, "quote", 2, "Which harbour?"),
        (5, "sequence", 0, THREAD[5]),
    ]
    conversations_df = build_conversations(linked_df)
    rows = sorted(conversations_df.collect())
    assert [
        (row.forks_from, [message.number for message in row.messages]) for row in rows
    ] == [
        (None, [1, 2, 3]),
        (1, [1, 4]),
        (2, [2, 5, 6]),
    ]
    assert (
        rows[1].text
        == f"<|im_start|>user\n{THREAD[0]}<|im_end|>\n<|im_start|>user\nLeave the lamp.<|im_end|>\n"
    )
    assert rows[2].text.count("<|im_end|>") == 3
    assert_native(conversations_df)


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "\n".join(f"Line {line_no}." for line_no in range(20_000))
    rows = [
        (None, None, None, None),
        (None, 1, "b", ">" * 50_000 + " Line 7.\nYes."),
        *[(None, 1, "a", long_text)] * 2,
    ]
    rows += [
        (2, 0, None, "> Line 7.\nFirst."),
        (2, 1, "a", "> Later.\n"),
        (2, 2, "a", "Later."),
    ]
    linked_df = link_replies(make_df(spark, rows, MESSAGES_SCHEMA))
    assert linked_df.orderBy("thread", "number").select(
        "thread", "role", "parent", "link", "content"
    ).collect() == [
        (None, None, None, None, ""),
        (None, "a", 1, "sequence", long_text),
        (None, "b", 2, "quote", "Yes."),
        (2, None, None, None, "First."),
        (2, "a", 1, "sequence", ""),
        (2, "a", 2, "sequence", "Later."),
    ]
    texts = dict(build_conversations(linked_df).select("thread", "text").collect())
    assert long_text in texts[None]
    assert (
        texts[2]
        == "<|im_start|>unknown\nFirst.<|im_end|>\n<|im_start|>a\nLater.<|im_end|>\n"
    )
    assert build_conversations(
        link_replies(make_df(spark, [], MESSAGES_SCHEMA))
    ).isEmpty()


def test_splits_long_thread_with_repeated_signature_into_bounded_parts_without_loss(
    spark, configure
):
    configure(
        {
            MAX_GROUP_ROWS_CONF: "20",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rows = [
        (
            1,
            n,
            "user",
            f"> This is message number {n - 1}.\n> Bye\nThis is message number {n}.\nBye",
        )
        for n in range(150)
    ]
    parts = sorted(
        build_conversations(
            link_replies(make_df(spark, rows, MESSAGES_SCHEMA))
        ).collect()
    )
    assert [len(part.messages) for part in parts] == [64, 64, 22]
    assert [message.position for part in parts for message in part.messages] == list(
        range(150)
    )
