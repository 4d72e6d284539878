"""Parse the text of tab-separated review files into typed reviews, in two dialects.

The *unquoted* dialect treats each line as a record and quotes as literal characters. The *quoted*
dialect allows a field that starts with a quote to contain tabs and newlines. Both drop records
that do not fully match the review schema.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    format_string,
    isnotnull,
    isnull,
    lag,
    lit,
    octet_length,
    posexplode,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    when,
)

from starsift.execution import broadcast_if_small
from starsift.functions.columns import with_pushdown_barrier
from starsift.functions.fields import get_validation_error, cast_fields
from starsift.functions.text import occurrences
from starsift.sources.storage import Materialize, checkpointed
from starsift.sources.tables import REVIEW_SCHEMA

HEADER_LINE = 1
LINES_PER_CHUNK = 5_000
# Chunk metadata is broadcast for up to this many chunks. Chunk text is never broadcast.
MAX_BROADCAST_CHUNKS = 500_000
# Limit the record size, since a task holds several copies of a record in memory while parsing it.
MAX_RECORD_BYTES = 256 * 2**20

# Possessive quantifiers keep the regex engine from recursing on long texts.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^\t\n]*+'
# A mid-field quote is a literal character; any other opens a quoted string that must be closed.
_QUOTE_TOKEN_PATTERN = rf'(?<=[^\t\n])"|"{_QUOTED_TEXT_PATTERN}"'
_RECORD_PATTERN = rf'(?:[^"\n]++|{_QUOTE_TOKEN_PATTERN})*+\n'
_BALANCED_QUOTES_PATTERN = rf'\A(?:[^"]++|{_QUOTE_TOKEN_PATTERN})*+\z'
_QUOTED_FIELD_PATTERN = rf'(?<![^\t])"{_QUOTED_TEXT_PATTERN}"?'


def data_lines(lines: DataFrame) -> DataFrame:
    """Filter out each file's header from the numbered lines."""
    return lines.filter(col("line_no") != HEADER_LINE)


def parse_unquoted_reviews(lines: DataFrame, *keep: str) -> DataFrame:
    """Parse each well-formed ``line_text`` into a typed review, with the ``keep`` columns first."""
    return _cast_to_review_schema(lines, split("line_text", "\t"), *keep)


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines ``parse_unquoted_reviews`` drops, with ``reason`` and ``field_count``."""
    fields = col("fields")
    reason = when(col("line_text") == "", "empty_line").otherwise(
        get_validation_error(fields, REVIEW_SCHEMA)
    )
    return (
        lines.withColumn("fields", with_pushdown_barrier(split("line_text", "\t")))
        .withColumns({"reason": reason, "field_count": size(fields)})
        .filter(col("reason").isNotNull())
        .drop("fields")
    )


def chunk_lines(lines: DataFrame, chunk_key: Column) -> DataFrame:
    """Concatenate lines into chunks for ``parse_quoted_reviews``.

    ``chunk_key`` must group each file into short ranges of consecutive lines.
    """
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))["line_text"]
    text = concat(array_join(sorted_lines, "\n"), lit("\n"))
    return lines.groupBy("file_id", chunk_key.alias("chunk")).agg(text.alias("text"))


def parse_quoted_reviews(
    chunks: DataFrame, store: Materialize = checkpointed
) -> DataFrame:
    """Parse each well-formed quoted-dialect record into a typed review, with ``file_id`` first.

    A field that starts with a quote extends to the next unescaped quote, and doubled quotes inside
    it are unescaped. If the field ends there, the enclosing quotes are stripped; otherwise they are
    kept and the rest is appended verbatim. A record left unterminated at end of file is dropped.

    Spark's multi-line CSV source reads each file in a single task. Here a file is passed as rows of
    ``file_id``, ``chunk`` and ``text``, where ``chunk`` is the sort key and each text ends with a
    newline. An initial job finds the few records that span chunk boundaries. Only those records
    are shuffled, and only if they have the expected field count, which avoids reassembling the
    text consumed by a stray quote. ``chunks`` is read multiple times and must be deterministic.
    ``store`` materializes the metadata about the spanning records.

    Records are never dropped because of their size. A record larger than ``MAX_RECORD_BYTES``
    fails the job with an error that reports its file and position.
    """
    records = _reassemble_records(chunks, store)
    return _cast_to_review_schema(
        records, _split_quoted_fields(col("piece")), "file_id"
    )


def parse_reviews_with_line_numbers(
    chunks: DataFrame, store: Materialize = checkpointed
) -> DataFrame:
    """Parse like ``parse_quoted_reviews``, adding each record's ``line_no`` and ``last_line_no``.

    ``chunk`` must be the line number of the chunk's first line.
    """
    line_no = col("chunk") + col("position")
    line_columns = {
        "line_no": line_no,
        "last_line_no": line_no + occurrences("piece", "\n") - 1,
    }
    records = _reassemble_records(chunks, store).withColumns(line_columns)
    return _cast_to_review_schema(
        records, _split_quoted_fields(col("piece")), "file_id", *line_columns
    )


def _reassemble_records(chunks: DataFrame, store: Materialize) -> DataFrame:
    """Return each record's full text as ``piece``, with its starting ``chunk`` and ``position``."""
    record_keys = ["file_id", "crossing"]
    boundaries = broadcast_if_small(
        _find_quoted_chunk_boundaries(chunks), MAX_BROADCAST_CHUNKS, store
    )
    pieces = _split_at_record_boundaries(
        chunks.join(boundaries, ["file_id", "chunk"], "left")
    )
    complete_records = pieces.filter(isnull("crossing")).select(
        "file_id", "chunk", "position", "piece"
    )
    if boundaries.isEmpty():
        return complete_records

    boundary_pieces = _split_at_record_boundaries(
        chunks.join(boundaries, ["file_id", "chunk"])
    )
    terminated_pieces = boundary_pieces.filter(
        col("crossing") < col("closed_crossings")
    )
    start = F.min(struct("chunk", "position")).alias("start")
    size_error = format_string(
        "File %d has a record of %d bytes at %s; it may have a stray quote",
        "file_id",
        "bytes",
        to_json("start"),
    )
    size_check = when(col("bytes") <= MAX_RECORD_BYTES, True).otherwise(
        raise_error(size_error)
    )
    valid_keys = (
        terminated_pieces.groupBy(record_keys)
        .agg(
            F.sum("tabs").alias("tabs"),
            F.sum(octet_length("piece")).alias("bytes"),
            start,
        )
        .filter(when(col("tabs") == len(REVIEW_SCHEMA) - 1, size_check))
        .select(record_keys)
    )
    sorted_pieces = sort_array(collect_list(struct("chunk", "piece")))["piece"]
    return complete_records.unionByName(
        terminated_pieces.join(
            broadcast_if_small(valid_keys, MAX_BROADCAST_CHUNKS, store),
            record_keys,
            "semi",
        )
        .groupBy(record_keys)
        .agg(start, array_join(sorted_pieces, "").alias("piece"))
        .select("file_id", "start.*", "piece")
    )


def _find_quoted_chunk_boundaries(chunks: DataFrame) -> DataFrame:
    """Find the chunks that begin or end inside a quoted field.

    Records that span chunks are numbered from 0 within each file. ``incoming`` is the record the
    chunk continues, ``outgoing`` is the one it leaves open, and ``closed_crossings`` counts those
    that are eventually terminated.

    A chunk's initial quote state depends on all preceding text, so each chunk is first evaluated
    for both states. If its final state is the same in both cases, it resets the state; otherwise
    it preserves or toggles it. A quote is therefore open if the number of toggles since the last
    reset is odd.
    """
    text = col("text")
    transitions = chunks.withColumn(
        "text", with_pushdown_barrier(_reduce_to_quote_structure(text))
    ).select(
        "file_id",
        "chunk",
        (~text.rlike(_BALANCED_QUOTES_PATTERN)).alias("open_if_closed"),
        (~_prepend_opening_quote(text).rlike(_BALANCED_QUOTES_PATTERN)).alias(
            "open_if_open"
        ),
        _prepend_opening_quote(text).rlike(rf"\A{_RECORD_PATTERN}").alias("can_close"),
    )
    file_window = Window.partitionBy("file_id")
    ordered_window = file_window.orderBy("chunk")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    toggle = col("open_if_closed").cast("int")
    toggle_count = col("flips")
    resets_state = col("open_if_closed") == col("open_if_open")
    toggles_before_reset = F.max(
        when(resets_state, toggle_count - toggle).otherwise(0)
    ).over(running_window)
    begins_open = col("begins_open")
    ends_open = col("ends_open")
    closes_record = (begins_open & col("can_close")).cast("int")
    return (
        transitions.withColumn("flips", F.sum(toggle).over(running_window))
        .withColumn("ends_open", (toggle_count - toggles_before_reset) % 2 == 1)
        .withColumn("begins_open", lag(ends_open, default=False).over(ordered_window))
        .filter(begins_open | ends_open)
        .select(
            "file_id",
            "chunk",
            when(
                begins_open, F.sum(closes_record).over(running_window) - closes_record
            ).alias("incoming"),
            when(ends_open, F.sum(closes_record).over(running_window)).alias(
                "outgoing"
            ),
            F.sum(closes_record).over(file_window).alias("closed_crossings"),
        )
    )


def _reduce_to_quote_structure(text: Column) -> Column:
    """Reduce text to a much shorter string with the same quote structure.

    For each segment between quotes, only its ending and whether it contains a newline matter.
    """

    def reduce_segment(segment: Column) -> Column:
        newline = when(segment.contains("\n"), "\n")
        ends_field = segment.endswith("\t") | segment.endswith("\n")
        return concat_ws("", newline, when(ends_field, "\t").when(segment != "", "x"))

    return array_join(transform(split(text, '"'), reduce_segment), '"')


def _split_at_record_boundaries(chunks: DataFrame) -> DataFrame:
    """Split chunks into one row per ``piece``: a complete record or part of a spanning record.

    ``crossing`` identifies the spanning record, ``position`` is the piece's line offset within
    the chunk, and ``tabs`` counts its field delimiters.
    """

    def pad_to_line_count(piece: Column) -> Column:
        padding = array_repeat(lit(None).cast("string"), occurrences(piece, "\n") - 1)
        return concat(array(piece), padding)

    text, incoming = col("text"), col("incoming")
    parseable_text = when(incoming.isNull(), text).otherwise(
        _prepend_opening_quote(text)
    )
    pieces = regexp_extract_all(parseable_text, lit(f"(?s){_RECORD_PATTERN}|.+"), 0)
    pieces_by_line = flatten(transform(pieces, pad_to_line_count))
    position = col("position")
    piece = col("piece")
    is_continuation = (position == 0) & incoming.isNotNull()
    is_last = position + occurrences(piece, "\n") == col("line_count")
    ends_open = isnotnull("outgoing") & is_last
    return (
        chunks.withColumn("line_count", occurrences(text, "\n"))
        .select("*", posexplode(pieces_by_line).alias("position", "piece"))
        .filter(piece.isNotNull())
        .select(
            "file_id",
            "chunk",
            position,
            "closed_crossings",
            when(is_continuation, incoming)
            .when(ends_open, col("outgoing"))
            .alias("crossing"),
            occurrences(regexp_replace(piece, _QUOTED_FIELD_PATTERN, ""), "\t").alias(
                "tabs"
            ),
            when(is_continuation, substr(piece, lit(2)))
            .otherwise(piece)
            .alias("piece"),
        )
    )


def _prepend_opening_quote(text: Column) -> Column:
    """Prepend a quote so a chunk that begins inside a quoted field can be parsed independently."""
    return concat(lit('"'), text)


def _split_quoted_fields(record: Column) -> Column:
    raw_fields = regexp_extract_all(record, lit(rf"({_FIELD_PATTERN})[\t\n]"))
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(substring_index(record, "\n", 1), "\t")
    )


def _unquote(field: Column) -> Column:
    quote = lit('"')
    pattern = rf'(?s)\A"({_QUOTED_TEXT_PATTERN})"(.*)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), quote)
    suffix = regexp_extract(field, pattern, 2)
    return (
        when(~field.startswith(quote), field)
        .when(suffix == "", unescaped)
        .otherwise(concat(quote, unescaped, quote, suffix))
    )


def _cast_to_review_schema(records: DataFrame, fields: Column, *keep: str) -> DataFrame:
    return (
        records.select(*keep, with_pushdown_barrier(fields).alias("fields"))
        .filter(get_validation_error(col("fields"), REVIEW_SCHEMA).isNull())
        .select(*keep, *cast_fields(col("fields"), REVIEW_SCHEMA))
    )
