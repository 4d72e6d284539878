"""Removing lines that repeat an earlier line of the corpus, exactly or but for a few words.

Two lines are within ``k`` edits of each other only if deleting at most ``k`` words from each can
make them equal (Bocek et al., 2007). So each line emits a hash for every such variant, lines with
an equal variant are joined, and the edit distance is verified on their words. A variant is joined
only to the earliest line that has it, which keeps the work linear however many lines are alike.

Everything runs in the JVM, on built-in functions.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_max,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_list,
    contains,
    count,
    count_if,
    explode,
    getbit,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from starsift.functions.columns import with_pushdown_barrier, record
from starsift.llm.frames import (
    join_by_key,
    document_key,
    prepare_join_side,
    estimate_key_bytes,
    explode_lines,
    remove_lines,
)
from starsift.sources.storage import Materialize, checkpointed, scratch_tables


def find_duplicate_lines(
    docs: DataFrame,
    max_edits: int = 1,
    min_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row for each line that lies within ``max_edits`` of an earlier line.

    An edit inserts, deletes or replaces one word, a run between ASCII white space. Lines of fewer
    than ``min_words`` words match only equal ones, and blank lines nothing. Lines are ordered by
    document id, null first, and then by position; a hash orders texts that share an id.

    The row has the document's id, ``line_no`` (from 0), ``earlier_id``, ``earlier_line_no`` and
    ``edits``. It names the first equal line if there is one, and else the first similar line,
    which may be a duplicate itself. Lines of any length are compared whole. Repeats of a row are
    one document.
    """
    with scratch_tables(docs.sparkSession) as store:
        found = _find_duplicates(docs, max_edits, min_words, id_col, text_col, store)
        return checkpointed(
            found.select(
                col("place.key.id").alias(id_col),
                "place.line_no",
                col("earlier.key.id").alias("earlier_id"),
                col("earlier.line_no").alias("earlier_line_no"),
                "edits",
            )
        )


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 1,
    min_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``clean_text``, the text without the lines that ``find_duplicate_lines`` reports.

    ``removed_lines`` holds their positions, and ``n_near_lines`` counts those without an equal
    earlier line. Every row is returned: a null text stays null, and one that loses all its lines
    becomes empty. Columns with the three names are replaced and all others pass through.
    """
    with scratch_tables(docs.sparkSession) as store:
        found = _find_duplicates(docs, max_edits, min_words, id_col, text_col, store)
        by_document = found.groupBy(col("place.key").alias("key")).agg(
            sort_array(collect_list("place.line_no")).alias("removed_lines"),
            count_if(col("edits") > 0).alias("n_near_lines"),
        )
        removed = prepare_join_side(
            by_document, estimate_key_bytes("key") + 32 + 4 * size("removed_lines")
        )
    return join_by_key(docs, document_key(id_col, text_col), removed).withColumns(
        {
            "removed_lines": coalesce("removed_lines", array()),
            "n_near_lines": coalesce("n_near_lines", lit(0)),
            "clean_text": remove_lines(text_col, "removed_lines"),
        }
    )


def _find_duplicates(
    docs: DataFrame,
    max_edits: int,
    min_words: int,
    id_col: str,
    text_col: str,
    store: Materialize,
) -> DataFrame:
    """The ``place`` of each duplicate line, the ``earlier`` place it matches, and the ``edits``."""
    if not 0 <= max_edits < min_words:
        raise ValueError("max_edits must be at least 0 and less than min_words")
    keyed = docs.select(document_key(id_col, text_col), text_col).toDF("key", "text")
    lines = keyed.select("key", explode_lines("text")).select(
        struct("key", "line_no").alias("place"), "line"
    )
    digest = record(high=xxhash64("line"), low=xxhash64(lit(1), "line"))
    hashed = store(
        lines.withColumn("line", with_pushdown_barrier(_normalise_whitespace("line")))
        .filter(col("line") != "")
        .withColumn("size", _count_spaces("line") + 1)
        .select(
            "place",
            digest.alias("digest"),
            _blocking_keys(max_edits, min_words).alias("ends"),
        )
    )
    repeated = (
        hashed.groupBy("digest")
        .agg(F.min("place").alias("earlier"), count("*").alias("count"))
        .filter(col("count") > 1)
    )
    equal = (
        hashed.join(
            prepare_join_side(repeated, estimate_key_bytes("earlier.key") + 64, store),
            "digest",
        )
        .filter(col("earlier") < col("place"))
        .select("place", "earlier", lit(0).alias("edits"))
        .distinct()
    )
    if max_edits == 0:
        return equal
    suspects = store(
        lines.join(_find_candidate_positions(hashed, store), "place", "semi")
        .dropDuplicates(["place"])
        .withColumn("line", _normalise_whitespace("line"))
    )
    return equal.unionByName(_find_similar_lines(suspects, max_edits, store))


def _normalise_whitespace(line: str) -> Column:
    """The words of a line with one space between them. Most lines need no regular expression."""
    odd = [contains(line, lit(space)) for space in ("  ", "\t", "\v", "\f", "\r")]
    tidied = when(reduce(or_, odd), regexp_replace(line, r"\s+", " "))
    return trim(tidied.otherwise(col(line)))


def _count_spaces(line: str) -> Column:
    return octet_length(line) - octet_length(replace(line, lit(" ")))


def _blocking_keys(max_edits: int, min_words: int) -> Column:
    """Hashes of which two lines within the bound are sure to share one.

    One edit leaves the first or the second half of a line as it was. The halves are rounded both
    ways, as the other line may be a word longer. More edits can touch both, so all lines qualify.
    """
    halves = [shiftright(col("size") + extra, 1) for extra in (0, 1)]
    ends = [
        xxhash64(
            lit(side), call_function("substring_index", "line", lit(" "), side * half)
        )
        for half in halves
        for side in (1, -1)
    ]
    hashes = array_distinct(array(*ends)) if max_edits == 1 else array(lit(0))
    return when(col("size") >= min_words, hashes)


def _find_candidate_positions(hashed: DataFrame, store: Materialize) -> DataFrame:
    """The first place of each line that may be near another. No other line needs its variants."""
    ends = hashed.select("place", "digest", explode("ends").alias("end"))
    differ = F.min("digest.high") != F.max("digest.high")
    shared = (
        ends.groupBy("end").agg(differ.alias("shared")).filter("shared").select("end")
    )
    firsts = (
        ends.join(prepare_join_side(shared, 16, store), "end", "semi")
        .groupBy("digest")
        .agg(F.min("place").alias("place"))
    )
    return prepare_join_side(
        firsts.select("place"), estimate_key_bytes("place.key") + 24, store
    )


def _generate_deletion_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """A ``variant`` hash for each way to delete up to ``max_edits`` words, and the ``gaps`` left.

    A gap is a position among the remaining words. The hash is the exclusive or of all words'
    hashes with their positions. The last deletion moves the words after it by one place, so its
    variants all come from one running total, in time linear in the length of the line.
    """
    gaps, position = col("gaps"), col("position")
    in_order = position >= coalesce(array_max(gaps), lit(0))
    levels = [
        lines.select(
            "place",
            array().cast("array<int>").alias("gaps"),
            split("line", " ").alias("words"),
        )
    ]
    for _ in range(max_edits - 1):
        choices = levels[-1].select("*", posexplode("words").alias("position", "word"))
        rest = F.filter("words", lambda _, index: index != position)
        shortened = choices.filter(in_order).select(
            "place", array_append(gaps, position), rest
        )
        levels.append(shortened.toDF("place", "gaps", "words"))

    # Deleting an empty word at the end stands for deleting nothing more. It adds to no hash.
    is_end = col("word") == ""
    words = (
        reduce(DataFrame.union, levels)
        .repartition("place", "gaps")
        .select(
            "place",
            gaps,
            posexplode(array_append("words", "")).alias("position", "word"),
        )
        .select(
            "place",
            gaps,
            position,
            is_end.alias("is_end"),
            xxhash64("word", position).alias("in_place"),
            when(is_end, 0).otherwise(xxhash64("word", position - 1)).alias("moved"),
        )
    )
    line = Window.partitionBy("place", "gaps").orderBy("position")
    so_far = line.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = line.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    put_back = bit_xor(col("in_place").bitwiseXOR(col("moved"))).over(so_far)
    variant = (
        bit_xor("moved").over(whole).bitwiseXOR(put_back).bitwiseXOR(col("in_place"))
    )
    all_gaps = when(col("is_end"), gaps).otherwise(array_append(gaps, position))
    hashed = words.withColumn("variant", variant).filter(in_order)
    return hashed.select("place", "variant", all_gaps.alias("gaps"))


def _find_similar_lines(
    lines: DataFrame, max_edits: int, store: Materialize
) -> DataFrame:
    """For each of the distinct ``lines`` that is near an earlier one, the earliest such line."""
    pairs = store(
        _candidate_pairs(
            _generate_deletion_variants(lines, max_edits), max_edits, store
        )
    )
    earlier_lines = lines.toDF("earlier", "earlier_line")
    confirmed = (
        pairs.join(earlier_lines, "earlier")
        .join(lines, "place")
        .filter(
            _remaining_words("line", "gaps")
            == _remaining_words("earlier_line", "earlier_gaps")
        )
    )
    first = F.min(struct("earlier", "edits"))
    return (
        confirmed.groupBy("place").agg(first.alias("first")).select("place", "first.*")
    )


def _candidate_pairs(
    variants: DataFrame, max_edits: int, store: Materialize
) -> DataFrame:
    """Lines with an equal variant, with the gaps that line them up in the fewest ``edits``.

    A gap in both lines is one replacement, and any other gap one insertion or deletion. A variant
    is therefore filed under each subset of its gaps, taken as the replacements. Lines filed alike
    with as many gaps are equally far from any partner, so the earliest can stand for them all.
    """
    shared = (
        variants.groupBy("variant").count().filter(col("count") > 1).select("variant")
    )
    subsets = transform(
        sequence(lit(0), lit(2**max_edits - 1)),
        lambda chosen: F.filter("gaps", lambda _, index: getbit(chosen, index) == 1),
    )
    filed = store(
        variants.join(
            prepare_join_side(shared, 16, store), "variant", "semi"
        ).withColumn("replaced", explode(array_distinct(subsets)))
    )
    earliest = store(
        filed.groupBy("variant", "replaced", size("gaps"))
        .agg(F.min(record(earlier="place", earlier_gaps="gaps")).alias("first"))
        .select("variant", "replaced", "first.*")
    )
    return (
        filed.join(earliest, ["variant", "replaced"])
        .withColumn("edits", size("gaps") + size("earlier_gaps") - size("replaced"))
        .filter((col("earlier") < col("place")) & (col("edits") <= max_edits))
        .groupBy("place", "earlier")
        .agg(F.min(struct("edits", "gaps", "earlier_gaps")).alias("best"))
        .select("place", "earlier", "best.*")
    )


def _remaining_words(line: str, gaps: str) -> Column:
    """The words of a line without those whose deletion left the gaps."""
    deleted = transform(gaps, lambda gap, deleted_before: gap + deleted_before)
    return F.filter(split(line, " "), lambda _, index: ~array_contains(deleted, index))
