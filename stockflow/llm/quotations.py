"""Reconstruct conversations from email or forum threads, using quoted text to identify each reply's parent.

Lines are grouped by quote depth. Quoted passages are normalised, hashed and joined to the hashes of each message's
unquoted text. Each message is linked to the message it quotes, and the reply tree is split into linear
conversations with the quotes removed. Only DataFrame operations are used, and a whole thread is never collected
into a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from stockflow.llm.arrays import let
from stockflow.llm.frames import workspace
from stockflow.operators.joins import join_on, union_by_name
from stockflow.operators.ordered import OrderedGroups
from stockflow.storage import MaterializeFn, stage

_QUOTE_PREFIX_PATTERN = r"^(?:[ \t]{0,3}+>)*+"
# Matches a line such as "On Monday, Kim wrote:" directly before a quote, in English, German, French or Spanish.
_ATTRIBUTION_PATTERN = r"(?dm)^(?=[^\n]{0,300}?\b(?:wrote|writes|schrieb|a écrit|escribió))[^\n]{1,300}:[ \t]*+\n(?=\s{0,9}+>)"
_SENTENCE_END_PATTERN = r"(?<=[.!?。])\s"
_MESSAGE_KEY = ["thread", "number"]


def link_replies(
    messages: DataFrame,
    thread_col: str = "conv_id",
    order_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Return ``thread, number, position, role, content, parent, link, quote_depth`` for each distinct message.

    Messages are numbered from 1 within each thread by ``order_col``, which is returned as ``position``. ``content``
    is the text with quotes and their attribution lines removed. Each quoted line or sentence is matched to the
    latest earlier message in the thread that contains it unquoted, ignoring case, punctuation and line wrapping.
    ``parent`` is the number of the message that matches the most text at the shallowest quote depth with a match,
    with ties going to the later message, and ``link`` is then ``quote``. If no quote matches, ``parent`` falls back
    to the previous message and ``link`` is ``sequence``. Both are null for the first message.

    Null text is treated as empty, and null roles are preserved. Messages with a null thread are grouped into one
    thread. Null positions sort first, and ties are broken by role and text. Identical rows are deduplicated. Other
    columns are ignored, and empty input gives an empty result.
    """
    text = regexp_replace(coalesce(messages[text_col], lit("")), r"\r\n?", "\n")
    normalised = messages.select(
        messages[thread_col], messages[order_col], messages[role_col], text
    )
    normalised = normalised.toDF("thread", "position", "role", "text").distinct()
    with workspace(messages.sparkSession) as materialize:
        numbered = (
            OrderedGroups.of(normalised, ["thread"], ["position", "role", "text"])
            .row_number("number")
            .to_frame()
        )
        parsed = materialize(
            numbered.withColumn("levels", split_by_quote_depth(col("text"))).drop(
                "text"
            )
        )
        linked = join_on(parsed, _find_quoted_parents(parsed), _MESSAGE_KEY, "left")
        unquoted_text = get(
            F.filter("levels", lambda level: level["depth"] == 0)["text"], 0
        )
        previous_number = nullif(col("number") - 1, lit(0))
        return stage(
            linked.select(
                *_MESSAGE_KEY,
                "position",
                "role",
                btrim(coalesce(unquoted_text, lit("")), lit(" \t\n")).alias("content"),
                coalesce("quoted", previous_number).alias("parent"),
                when(isnotnull("quoted"), "quote")
                .when(isnotnull(previous_number), "sequence")
                .alias("link"),
                array_max("levels.depth").alias("quote_depth"),
            )
        )


def build_conversations(linked: DataFrame, max_messages: int = 64) -> DataFrame:
    """Split the output of :func:`link_replies` into conversations in which each message replies to the previous one.

    The columns are ``thread, branch, part, forks_from, messages, text``. The first reply to a message continues its
    branch. Each later reply starts a new branch, identified by the reply's number and prefixed with the parent
    message given in ``forks_from``. Long branches are split into parts of ``max_messages`` rather than truncated.
    ``text`` is the ChatML rendering, in which a null role becomes ``unknown`` and messages with no unquoted text
    are omitted.
    """
    with workspace(linked.sparkSession) as materialize:
        branch_positions = _assign_branch_positions(linked, materialize)
        forks = join_on(
            linked.select(*_MESSAGE_KEY, "parent"),
            branch_positions.where("place = 0"),
            _MESSAGE_KEY,
        ).where("parent > 0")
        fork_parents = forks.selectExpr(
            "thread", "parent AS number", "branch", "-1L AS place"
        )
        message = struct("place", "number", "position", "role", "content", "link")
        parts = (
            join_on(union_by_name(branch_positions, fork_parents), linked, _MESSAGE_KEY)
            .groupBy(
                "thread",
                "branch",
                expr(f"greatest(place, 0) div {int(max_messages)}").alias("part"),
            )
            .agg(sort_array(collect_list(message)).alias("messages"))
        )
        first_message = col("messages")[0]
        return stage(
            parts.select(
                "thread",
                "branch",
                "part",
                when(first_message["place"] < 0, first_message["number"]).alias(
                    "forks_from"
                ),
                transform("messages", lambda turn: turn.dropFields("place")).alias(
                    "messages"
                ),
                array_join(transform("messages", _format_chat_markup), "").alias(
                    "text"
                ),
            )
        )


def split_by_quote_depth(text: Column) -> Column:
    """Group lines by their number of leading ``>`` markers into an array of ``depth, text``, stripping the markers."""

    def parse_line(line: Column) -> Column:
        depth = regexp_count(regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0), lit(">"))
        return struct(
            depth.alias("depth"),
            regexp_replace(line, _QUOTE_PREFIX_PATTERN, "").alias("text"),
        )

    def group_by_depth(lines: Column) -> Column:
        def build_level(depth: Column) -> Column:
            lines_at_depth = F.filter(lines, lambda line: line["depth"] == depth)
            return struct(
                depth.alias("depth"),
                array_join(lines_at_depth["text"], "\n").alias("text"),
            )

        return transform(array_distinct(lines["depth"]), build_level)

    return let(
        transform(
            split(regexp_replace(text, _ATTRIBUTION_PATTERN, ""), "\n"), parse_line
        ),
        group_by_depth,
    )


def _format_chat_markup(message: Column) -> Column:
    """Format a message as ChatML, escaping special tokens in the role and content to prevent turn injection."""
    turn = concat_ws(
        "\n",
        coalesce(message["role"].cast("string"), lit("unknown")),
        message["content"],
    )
    escaped = replace(turn, lit("<|im_"), lit("< |im_"))
    return when(
        message["content"] != "",
        concat(lit("<|im_start|>"), escaped, lit("<|im_end|>\n")),
    )


def _extract_passages(text: Column) -> Column:
    """Return distinct lines and sentences as lowercase alphanumerics. Sentences still match after line re-wrapping."""
    passages = concat(split(text, "\n"), split(text, _SENTENCE_END_PATTERN))
    normalised = transform(
        passages, lambda passage: regexp_replace(lower(passage), r"[^\p{L}\p{N}]+", "")
    )
    return array_remove(array_distinct(normalised), "")


def _find_quoted_parents(parsed: DataFrame) -> DataFrame:
    """Return the key of each message with a matched quote, and the quoted message's number as ``quoted``."""
    passages = (
        parsed.select(*_MESSAGE_KEY, inline("levels"))
        .select(
            *_MESSAGE_KEY,
            "depth",
            explode(_extract_passages(col("text"))).alias("passage"),
        )
        .selectExpr(
            *_MESSAGE_KEY,
            "depth",
            "depth = 0 AS is_own",
            "xxhash64(passage) AS hash",
            "length(passage) AS weight",
        )
    )
    # As-of join quotes to their sources, so a signature repeated in every message gives one match per quote, not all pairs.
    by_passage = OrderedGroups.of(
        passages, ["thread", "hash"], ["number", "is_own", "depth"]
    )
    with_source = by_passage.last_seen(
        "quoted", when(col("is_own"), col("number"))
    ).to_frame()
    match_weights = (
        with_source.where("NOT is_own AND quoted IS NOT NULL")
        .groupBy(*_MESSAGE_KEY, "depth", "quoted")
        .sum("weight")
    )
    best_match = F.max(struct(-col("depth"), "`sum(weight)`", "quoted"))
    return match_weights.groupBy(*_MESSAGE_KEY).agg(
        best_match["quoted"].alias("quoted")
    )


def _assign_branch_positions(
    linked: DataFrame, materialize: MaterializeFn
) -> DataFrame:
    """Assign each message a ``branch`` and zero-based ``place`` by pointer jumping; each pass quadruples the jump."""
    first_replies = (
        linked.groupBy("thread", "parent")
        .agg(F.min("number").alias("number"))
        .where("parent > 0")
    )
    pointers = materialize(
        join_on(
            linked.select(_MESSAGE_KEY), first_replies, _MESSAGE_KEY, "left"
        ).selectExpr(
            *_MESSAGE_KEY,
            "coalesce(parent, number) AS branch",
            "bigint(parent IS NOT NULL) AS place",
            "parent IS NULL AS done",
        )
    )
    while not pointers.where("NOT done").isEmpty():
        next_pointers = pointers.toDF(
            "thread", "branch", "next_branch", "next_place", "next_done"
        )
        for _ in range(3):
            pointers = join_on(
                pointers, next_pointers, ["thread", "branch"]
            ).selectExpr(
                *_MESSAGE_KEY,
                "next_branch AS branch",
                "place + next_place AS place",
                "next_done AS done",
            )
        pointers = materialize(pointers)
    return pointers.drop("done")
