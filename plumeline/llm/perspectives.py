"""Dialogues seen by each of their speakers, for training on every side of a conversation.

For every participant the whole dialogue is rendered with that speaker as the
assistant and all others as users with their names. Masks say which characters
the assistant wrote. System messages stay what they are and are nobody's side.

Each side of a dialogue is one text with all its messages, however many there
are. Only a dialogue of over :data:`ROW_CHARS` characters, too long to be held in
one row, comes in segments, as does one that has more messages than the caller
wants in a text. Every side has all segments, so no message is missing from it.
Each further segment repeats the system messages that opened the dialogue and
the messages just before it, so the assistant never speaks without context;
masks leave out what is repeated, so every message is trained on once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.llm.tables import read
from plumeline.operators.keys import dense_ids
from plumeline.sources.tables import materialize

SYSTEM = "system"
#: Characters of a dialogue that one row holds at most, and how many a message has besides its text and speaker.
ROW_CHARS, MARKUP_CHARS = 1 << 24, 23
#: Messages whose masks are gathered at a time.
MASK_BLOCK = 500
#: Long dialogues whose ids are broadcast at most.
BROADCAST_ROWS = 1_000_000


def _same_dialogue() -> Column:
    return F.col("conv_id").eqNullSafe(F.col("conv"))


def _too_long(said: DataFrame, segment: int | None, context: int | None, row_chars: int) -> DataFrame:
    """``conv`` of dialogues that need segments, their ``size``, ``context`` and ``last`` one, and who speaks in them."""
    count, chars = F.col("count"), F.col("chars")
    # On average new messages fill half a row, and repeated ones half of that.
    size = F.when(chars > row_chars, F.greatest(F.lit(1), F.floor(count * (row_chars / 2) / chars))).otherwise(count)
    size = (size if segment is None else F.least(F.lit(segment), size)).cast("long")
    repeated = F.col("size") / 2 if context is None else F.least(F.lit(context), F.col("size"))
    return said.groupBy(F.col("conv_id").alias("conv")).agg(
        F.count("*").alias("count"), F.sum((F.length("said") + F.length("role") + MARKUP_CHARS).cast("long")).alias("chars"),
        F.array_remove(F.collect_set("role"), SYSTEM).alias("everyone"),
    ).withColumn("size", size).where(count > F.col("size")).select(
        "conv", "size", repeated.cast("long").alias("context"), F.floor(count / F.col("size")).alias("last"), "everyone")


def _in_segments(said: DataFrame, long: DataFrame) -> DataFrame:
    """Messages of ``long`` dialogues with their ``place``, each ``segment`` that shows them and whether they are ``new`` there."""
    kept = said.join(long.drop("everyone"), _same_dialogue()).drop("conv").distinct()
    numbered = dense_ids(kept, ["turn", "role", "said"], "place", ["conv_id"]).withColumn("place", F.col("place") - 1)
    place, size, context = F.col("place"), F.col("size"), F.col("context")
    own = F.floor(place / size)
    opening = (F.col("role") == SYSTEM) & (place < context)
    shown = (F.when(opening, F.sequence(F.lit(0).cast("long"), "last"))
             .when(place % size >= size - context, F.array(own, own + 1)).otherwise(F.array(own)))
    return numbered.select("*", F.explode(shown).alias("segment")).withColumn(
        "new", F.col("segment") == own).drop("size", "context", "last")


def rotate_perspectives(messages: DataFrame, segment: int | None = None, context: int | None = None,
                        row_chars: int = ROW_CHARS) -> DataFrame:
    """``conv_id``, ``speaker``, ``segment``, ``text``, ``mask`` and ``n_messages`` for each side of a dialogue.

    ``messages`` has ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``;
    other columns are ignored. ``mask`` lists start and length, in characters, of
    what the speaker wrote in ``text``. A message sent twice, the same in all four
    columns, counts once, unless it has no turn; different messages of one turn
    follow by speaker and text. Messages without a speaker come from ``unknown``,
    without a turn they come first, without a text they are empty. A conversation
    of system messages alone has no side to take and gives no rows. An empty table
    gives no rows.

    A dialogue has one segment, 0, unless it has over ``row_chars`` characters or
    over ``segment`` messages, if that is given. ``context`` is how many messages a
    further segment repeats, at most ``segment``; by default half as many as are new.
    """
    said = messages.select(
        "conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("said"),
        F.when(F.col("turn").isNull(), F.monotonically_increasing_id()).alias("row"))
    parts = said.select("*", F.lit(0).cast("long").alias("place"), F.lit(0).cast("long").alias("segment"), F.lit(True).alias("new"))
    long = materialize(_too_long(said, segment, context, row_chars), "long-dialogues")
    n_long = long.count()
    if n_long:
        long = F.broadcast(long) if n_long <= BROADCAST_ROWS else long
        parts = parts.join(long, _same_dialogue(), "left_anti").unionByName(_in_segments(said, long))
    dialogues = parts.groupBy("conv_id", "segment").agg(
        F.sort_array(F.collect_set(F.struct("place", "turn", "role", "said", "row", "new"))).alias("messages"))
    speakers = F.array_distinct(F.transform(F.filter("messages", lambda m: m.role != SYSTEM), lambda m: m.role))
    if n_long:
        # Copies count once, so the last segment may hold nothing new.
        dialogues = dialogues.where(F.exists("messages", lambda m: m.new)).join(
            long.select("conv", "everyone"), _same_dialogue(), "left")
        speakers = F.coalesce("everyone", speakers)
    sides = dialogues.select("conv_id", "segment", "messages", F.explode(speakers).alias("speaker"))
    seen = sides.withColumn("messages", F.transform("messages", lambda m: F.struct(
        F.when(m.role == F.col("speaker"), "<|assistant|>\n").when(m.role == SYSTEM, "<|system|>\n")
        .otherwise(F.concat(F.lit("<|user name="), m.role, F.lit("|>\n"))).alias("head"),
        m.said.alias("said"), (m.new & (m.role == F.col("speaker"))).alias("own"))))
    rendered = F.array_join(F.transform("messages", lambda m: F.concat(m.head, m.said, F.lit("<|end|>\n"))), "")
    # The assistant also learns to end its turn. Masks grow by copying, so they are gathered in blocks and then joined.
    mask = F.expr(f"""aggregate(
        transform(sequence(0, (size(messages) - 1) div {MASK_BLOCK}), b -> slice(messages, int(b * {MASK_BLOCK} + 1), {MASK_BLOCK})),
        named_struct('at', 0, 'masks', array_repeat(array_repeat(named_struct('start', 0, 'length', 0), 0), 0)),
        (done, block) -> aggregate(block,
            named_struct('at', done.at, 'mask', array_repeat(named_struct('start', 0, 'length', 0), 0)),
            (s, m) -> named_struct(
                'at', s.at + length(m.head) + length(m.said) + 8,
                'mask', IF(m.own, concat(s.mask, array(named_struct(
                    'start', s.at + length(m.head), 'length', length(m.said) + 7))), s.mask)),
            s -> named_struct('at', s.at, 'masks', concat(done.masks, array(s.mask)))),
        done -> flatten(done.masks))""")
    return seen.select("conv_id", "speaker", "segment", rendered.alias("text"), mask.alias("mask"),
                       F.size("messages").alias("n_messages"))


def conversation_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All conversations from each participant's side."""
    return rotate_perspectives(read(spark, sf_dir, "conversations"))
