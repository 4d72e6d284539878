"""Chat examples from dialogues with any number of parties: one for each participant.

Each participant in turn is rendered as the assistant and all others as named users, in ChatML.
Only what the assistant says is trained on, so every turn of a participant is learnt exactly once.

Everything runs in the JVM, on built-in functions.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    pmod,
    replace,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from starsift.functions.columns import record
from starsift.llm.frames import prepare_join_side

# ChatML's markers of the start and the end of a message.
START, END = "<|im_start|>", "<|im_end|>"
UNKNOWN_SPEAKER = "unknown"


def rotate_perspectives(
    turns: DataFrame,
    system_speakers: Collection[str] = ("system",),
    piece_turns: int = 1024,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "speaker",
    text_col: str = "text",
) -> DataFrame:
    """Render each conversation once for each of its participants.

    A row has the conversation's id, the participant as ``assistant``, ``n_turns``, the ``text``,
    and the mask: ``loss_spans`` lists the ``start`` and ``end``, in code points from 0, of each
    of the assistant's messages with its end marker. System speakers keep that role throughout.

    So that no task holds a conversation of unbounded length, turn numbers are cut at multiples
    of ``piece_turns``. Such a conversation has several rows for each participant, which in the
    order of ``first_turn`` and ``piece`` make up the whole text.

    A null text is empty and a null speaker is called ``unknown``. Turns without a number come
    first, and a hash of their content orders turns with the same number. A repeated row is
    rendered once. Turns without a conversation id form one conversation, and one with nothing
    but system turns gives no row. Markers within a text or a name are defused by a space after
    the ``<``. Other columns are ignored.
    """
    rows = turns.select(
        record(id=conv_col).alias("conv"),
        col(turn_col).cast("long").alias("turn"),
        coalesce(col(speaker_col).cast("string"), lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        coalesce(text_col, lit("")).alias("text"),
    )
    rows = rows.withColumns(
        {
            "is_system": col("speaker").isin(list(system_speakers)),
            "stretch": greatest(floor(col("turn") / piece_turns), lit(0)),
        }
    )
    crowded = (
        rows.groupBy("conv", "stretch").count().filter(col("count") > 2 * piece_turns)
    )
    crowded = prepare_join_side(crowded, _id_bytes() + 64)
    views = _with_assistants(_chunk_turns(rows, crowded, piece_turns), rows, crowded)
    rendered = views.withColumn("messages", transform("turns", _build_message))
    return rendered.select(
        col("conv.id").alias(conv_col),
        "assistant",
        col("turns")[0]["turn"].alias("first_turn"),
        "piece",
        size("turns").cast("long").alias("n_turns"),
        array_join(transform("messages", _render_message), "").alias("text"),
        _loss_spans("messages").alias("loss_spans"),
    )


def _chunk_turns(rows: DataFrame, crowded: DataFrame, piece_turns: int) -> DataFrame:
    """The ordered ``turns`` of each stretch of turn numbers.

    A stretch that tied numbers have crowded is cut further, by number and by hash of content.
    """
    content = xxhash64("speaker", "text")
    piece = coalesce(pmod(content, ceil(col("count") / piece_turns)), lit(0))
    own_turn = when(isnotnull("count"), col("turn"))
    turn = struct("turn", content.alias("content"), "speaker", "is_system", "text")
    return (
        rows.join(crowded, ["conv", "stretch"], "left")
        .groupBy("conv", "stretch", own_turn, piece.alias("piece"))
        .agg(sort_array(collect_set(turn)).alias("turns"))
    )


def _with_assistants(
    pieces: DataFrame, rows: DataFrame, crowded: DataFrame
) -> DataFrame:
    """Each piece once for each participant of its conversation.

    A conversation in one piece names its participants itself, so only the others are looked up.
    """
    spans = rows.groupBy("conv").agg(count_distinct("stretch").alias("stretches"))
    cut = (
        spans.filter(col("stretches") > 1).select("conv").union(crowded.select("conv"))
    )
    participants = rows.filter(~col("is_system")).select("conv", "speaker").distinct()
    listed = participants.join(cut, "conv", "semi")
    listed = prepare_join_side(listed, _id_bytes() + 48 + octet_length("speaker"))
    own = array_distinct(F.filter("turns", lambda turn: ~turn["is_system"])["speaker"])
    assistants = when(isnull("speaker"), own).otherwise(array("speaker"))
    return pieces.join(listed, "conv", "left").withColumn(
        "assistant", explode(assistants)
    )


def _build_message(turn: Column) -> Column:
    """A turn as the current ``assistant`` sees it: ``head``, ``body``, and whether it's learnt."""
    learnt = turn["speaker"] == col("assistant")
    user = concat(
        lit("user name="),
        translate(_escape_special_tokens(turn["speaker"]), "\r\n", "  "),
    )
    role = when(learnt, "assistant").when(turn["is_system"], "system").otherwise(user)
    return record(
        head=concat(lit(START), role, lit("\n")),
        body=concat(_escape_special_tokens(turn["text"]), lit(END)),
        learnt=learnt,
    )


def _render_message(message: Column) -> Column:
    return concat(message["head"], message["body"], lit("\n"))


def _loss_spans(messages: str) -> Column:
    def advance(state: Column, message: Column) -> Column:
        start = state["length"] + length(message["head"])
        end = start + length(message["body"])
        extended = array_append(state["spans"], record(start=start, end=end))
        spans = when(message["learnt"], extended).otherwise(state["spans"])
        return record(length=end + 1, spans=spans)

    nothing = record(
        length=lit(0), spans=array().cast("array<struct<start:int,end:int>>")
    )
    return aggregate(messages, nothing, advance, lambda state: state["spans"])


def _escape_special_tokens(text: Column) -> Column:
    return replace(text, lit("<|im_"), lit("< |im_"))


def _id_bytes() -> Column:
    return octet_length(col("conv").cast("string"))
