"""Quality rules that remove lines repeated across a host's documents and reject documents with little content left.

Only built-in Spark expressions are used. Lines are counted and shuffled as hashes. The text itself goes through a
single join with the lines to remove, and is pruned from that join if the caller doesn't select the cleaned text.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    explode,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
)

from tillmart.functions.names import unique_column_name
from tillmart.llm.workers import sanitize_text
from tillmart.operators.lookup import lookup
from tillmart.sources.scratch import materialize

_SYMBOLS = "#*$%&|<>"
_WINDOW_WORDS = 8
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Maximum words and characters in a short phrase. The character limit handles scripts written without spaces.
_PHRASE_WORDS = 3
_PHRASE_CHARS = 30

# Length of the prefix or suffix used to match edited variants of a line.
_END_CHARS = 32


class QualityThresholds(NamedTuple):
    """Thresholds for removing boilerplate lines and rejecting documents.

    A line is removed if it appears in more than ``line_documents`` of its host's documents, regardless of host size.
    Short phrases (up to three words and 30 characters) recur by chance, so they must also appear in more than
    ``line_share`` of those documents. A document fails the base rules if it has fewer than ``min_words`` words or more
    than ``repeat_percent`` of them are in repeated windows. It is flagged as ``depleted`` if more than
    ``removed_share`` of the characters in its normalised lines are removed.
    """

    line_documents: int = 5
    line_share: float = 0.001
    min_words: int = 20
    repeat_percent: int = 30
    removed_share: float = 0.7


def with_quality_rules(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics and rule results for each ``text``.

    ``n_words``, ``word_chars``
        Number of words, split on ASCII whitespace, and their total length in code points.
    ``n_symbols``
        Number of characters from the set ``#*$%&|<>``.
    ``n_dup_lines``
        Number of non-blank lines that duplicate an earlier line.
    ``n_repeat_words``
        Number of words covered by eight-word windows that occur more than once in the text.
    ``base_failed``, ``depleted``, ``kept``
        See `QualityThresholds`. A document is kept if neither failure flag is set. Null and empty texts have all-zero
        metrics and fail.
    ``n_removed_lines``, ``clean_text``
        Number of boilerplate lines, and the text with those lines removed.

    Lines are compared after normalising case, whitespace and numbers; blank lines are never removed. Rows with a null
    host are grouped as one host. Exact duplicates within a host count as one document, so that heavily duplicated
    texts are left to deduplication, which keeps one copy, instead of losing every copy here. Similarly, lines that
    exceed the threshold only because of near-duplicates are retained in one of them. A near-duplicate is a document
    that would be ``depleted`` after removing the frequent lines and all lines sharing a prefix or suffix with them.
    """
    joined, results, temp_cols = _evaluate_rules(docs, host, limits)
    return joined.withColumns(results).drop(*temp_cols)


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass `with_quality_rules`, with boilerplate removed from ``text`` and no columns added."""
    joined, results, temp_cols = _evaluate_rules(docs, host, limits)
    return (
        joined.filter(results["kept"])
        .withColumn("text", results["clean_text"])
        .drop(*temp_cols)
    )


def _evaluate_rules(
    docs: DataFrame, host: str, limits: QualityThresholds
) -> tuple[DataFrame, dict[str, Column], list[str]]:
    """Return ``docs`` with temporary columns, the result expressions over them, and the temporary column names."""
    key_col, base_col, removal_col = temp_cols = [
        unique_column_name(docs, name) for name in ("_key", "_base", "_removal")
    ]
    text = sanitize_text("text")
    size = octet_length(text).alias("size")
    doc_key = struct(xxhash64(host).alias("host"), xxhash64(text).alias("hash"), size)
    hashed = materialize(
        docs.select(doc_key.alias(key_col), _hash_lines(text).alias("lines"))
    )
    removals = materialize(
        _find_boilerplate(hashed.toDF("document", "lines"), limits).toDF(
            key_col, removal_col
        )
    )

    # Wrap the metrics in a generator so they are computed once, rather than again in each pushed-down filter.
    with_metrics = docs.withColumn(
        base_col, explode(array(_compute_base_metrics(text)))
    ).withColumn(key_col, doc_key)
    metrics = {name: col(base_col)[name] for name in _METRIC_COLUMNS}
    removal = col(removal_col)
    too_repetitive = (
        100 * metrics["n_repeat_words"] > limits.repeat_percent * metrics["n_words"]
    )
    base_failed = (metrics["n_words"] < limits.min_words) | too_repetitive
    depleted = coalesce(removal["share"] > limits.removed_share, lit(False))
    results = metrics | {
        "base_failed": base_failed,
        "depleted": depleted,
        "kept": ~base_failed & ~depleted,
        "n_removed_lines": coalesce(array_size(removal["places"]), lit(0)).cast(
            "bigint"
        ),
        "clean_text": when(removal.isNull(), text).otherwise(
            _remove_lines(text, removal["places"])
        ),
    }
    return (
        lookup(with_metrics, removals, key_col, "left", like=hashed),
        results,
        temp_cols,
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it for every array element."""
    return transform(array(value), lambda bound: func(bound))[0]


def _hash_lines(text: Column) -> Column:
    """Return each normalised line's hash, length, prefix and suffix hashes, and ``is_phrase`` flag."""

    def fingerprint_line(line: Column) -> Column:
        is_phrase = (length(line) <= _PHRASE_CHARS) & (
            substring_index(line, " ", _PHRASE_WORDS) == line
        )
        return struct(
            xxhash64(line).alias("hash"),
            length(line).alias("chars"),
            xxhash64(substring(line, 1, _END_CHARS)).alias("head"),
            xxhash64(substring(line, -_END_CHARS, _END_CHARS)).alias("tail"),
            is_phrase.alias("is_phrase"),
        )

    single_spaced = regexp_replace(
        text, r"[\x20\x09\x0B-\x0D]{2,}|[\x09\x0B-\x0D]", " "
    )
    lines = split(regexp_replace(lower(single_spaced), "[0-9]+", "0"), "\n")
    return transform(transform(lines, lambda line: trim(line)), fingerprint_line)


def _find_boilerplate(hashed: DataFrame, limits: QualityThresholds) -> DataFrame:
    """For each document with frequent lines, return the line positions to remove and their share of its characters."""
    deduped = materialize(hashed.dropDuplicates(["document"])).withColumn(
        "host", col("document.host")
    )
    occurrences = materialize(
        _find_occurrences(
            deduped, materialize(_find_frequent_lines(deduped, limits)), limits
        )
    )

    # A line is treated as content if it is within the threshold when near-duplicates count as one document.
    # The top-ranked near-duplicate becomes its owner.
    other_doc_count = count_distinct(when(col("copy_rank").isNull(), col("document")))
    owners = occurrences.groupBy("host", "hash").agg(
        other_doc_count.alias("others"), F.min("copy_rank").alias("claimant")
    )
    owners = owners.filter(col("others") + 1 <= limits.line_documents).drop("others")

    def sum_chars(condition: Column) -> Column:
        return F.sum(when(condition, col("chars")).otherwise(0))

    def agg_removals(should_remove: Column) -> Column:
        positions = collect_list(when(should_remove, col("place")))
        return struct(
            positions.alias("places"),
            (sum_chars(should_remove) / F.max("total")).alias("share"),
        )

    has_owner = col("claimant").isNotNull()
    is_canonical = 2 * sum_chars(col("claimant") == col("copy_rank")) > sum_chars(
        has_owner
    )
    by_document = lookup(occurrences, owners, ["host", "hash"], "left").groupBy(
        "document"
    )
    return by_document.agg(
        when(is_canonical, agg_removals(~has_owner)).otherwise(agg_removals(lit(True)))
    )


def _find_frequent_lines(deduped: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return ``host``, ``hash``, ``head`` and ``tail`` for lines above the per-host document frequency thresholds."""

    def deduplicate_lines(sorted_lines: Column) -> Column:
        """Drop blank lines and adjacent duplicates, avoiding the quadratic struct comparisons of ``array_distinct``."""
        return F.filter(
            sorted_lines,
            lambda line, i: (line["chars"] > 0)
            & ~line.eqNullSafe(get(sorted_lines, i - 1)),
        )

    doc_lines = deduped.select(
        "host", inline(_let(sort_array("lines"), deduplicate_lines))
    )
    line_counts = doc_lines.groupBy("host", "hash", "head", "tail", "is_phrase").count()
    repeated = materialize(line_counts.filter(col("count") > limits.line_documents))
    host_sizes = materialize(deduped.groupBy("host").agg(count("*").alias("documents")))
    is_incidental_phrase = col("is_phrase") & (
        col("count") <= limits.line_share * col("documents")
    )
    return (
        lookup(repeated, host_sizes, "host")
        .filter(~is_incidental_phrase)
        .select("host", "hash", "head", "tail")
    )


def _find_occurrences(
    deduped: DataFrame, frequent_lines: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """Return one row per occurrence of a frequent line, with its document's ``total`` characters and ``copy_rank``.

    Only near-duplicates are ranked. They are ordered by fewest repeated lines, then by descending length, to prefer
    the documents most likely to pass the base rules.
    """

    def sum_array(col_name: str) -> Column:
        return aggregate(col_name, lit(0), lambda acc, x: acc + x)

    affix_hash = explode(array_distinct(array("head", "tail"))).alias("end")
    lines = deduped.withColumn("total", sum_array("lines.chars"))
    lines = lines.select(
        "document", "host", "total", posexplode("lines").alias("place", "line")
    )
    lines = lines.select("document", "host", "total", "place", "line.*").filter(
        col("chars") > 0
    )
    affixes = lines.select(
        "document", "host", "total", "place", "hash", "chars", affix_hash
    )
    matched = lookup(
        affixes,
        frequent_lines.select("host", affix_hash).distinct(),
        ["host", "end"],
        "left_semi",
    )
    matched = matched.groupBy("document", "host", "total").agg(
        collect_set(struct("place", "hash", "chars")).alias("lines")
    )

    duplicate_count = F.size("lines") - F.size(array_distinct("lines.hash"))
    rank = struct(
        duplicate_count.alias("repeats"), (-col("total")).alias("brevity"), "document"
    )
    ranked = matched.withColumn(
        "copy_rank",
        when(sum_array("lines.chars") / col("total") > limits.removed_share, rank),
    )
    candidates = ranked.select(
        "document", "host", "total", "copy_rank", inline("lines")
    )
    return lookup(
        candidates,
        frequent_lines.select("host", "hash"),
        ["host", "hash"],
        "left_semi",
        like=lines,
    )


def _remove_lines(text: Column, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = array_except(
            sequence(lit(0), F.size(lines) - 1), positions
        )
        return array_join(
            transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    return _let(split(text, "\n"), join_remaining_lines)


def _compute_base_metrics(text_col: Column) -> Column:
    def build_metrics(text: Column, words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
        values = (
            F.size(words),
            length(concat_ws("", words)),
            octet_length(regexp_replace(text, f"[^{_SYMBOLS}]+", "")),
            _let(
                lines,
                lambda non_blank: F.size(non_blank) - F.size(array_distinct(non_blank)),
            ),
            when(F.size(words) > _WINDOW_WORDS, _count_repeated_words(words)).otherwise(
                0
            ),
        )
        return struct(
            *(
                value.cast("bigint").alias(name)
                for name, value in zip(_METRIC_COLUMNS, values)
            )
        )

    # Spark regexes treat only ASCII whitespace as whitespace.
    pattern = lit(r"\S+")
    return _let(
        text_col,
        lambda text: _let(
            regexp_extract_all(text, pattern, 0),
            lambda words: build_metrics(text, words),
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows.

    Most texts have no duplicate window hashes. Windows that share a hash are compared by text to rule out collisions.
    """

    def build_window(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start + 1, _WINDOW_WORDS)).alias("words"),
            start.alias("at"),
        )

    def count_from_hashes(hashes: Column) -> Column:
        # Pack the hash into the high 32 bits of a bigint and the window start into the low 32 to sort them together.
        packed = transform(
            hashes, lambda value, start: shiftleft(value.cast("bigint"), 32) + start
        )
        candidates = _filter_duplicate_entries(
            packed, lambda entry: shiftright(entry, 32)
        )
        windows = transform(
            candidates,
            lambda entry: build_window(entry.bitwiseAND(0xFFFFFFFF).cast("int")),
        )
        starts = sort_array(
            _filter_duplicate_entries(windows, lambda window: window["words"])["at"]
        )
        return when(
            F.size(array_distinct(hashes)) < F.size(hashes),
            _let(starts, _count_covered_words),
        ).otherwise(0)

    return _let(
        F.slice(
            _window_hashes(words, _WINDOW_WORDS), 1, F.size(words) - (_WINDOW_WORDS - 1)
        ),
        count_from_hashes,
    )


def _window_hashes(words: Column, size: int) -> Column:
    """Hash the ``size``-word window at each position by combining its two halves. ``size`` must be a power of two."""
    if size == 1:
        return words
    return _let(
        _window_hashes(words, size // 2),
        lambda halves: transform(
            halves, lambda half, i: F.hash(half, get(halves, i + size // 2))
        ),
    )


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key occurs more than once. Entries must sort by their key first."""

    def keep_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda entry, i: (key(entry) == key(get(ordered, i - 1)))
            | (key(entry) == key(get(ordered, i + 1))),
        )

    return _let(sort_array(entries), keep_duplicates)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at ascending ``starts``, counting overlapping words only once."""
    word_counts = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, lit(_WINDOW_WORDS))
    )
    return aggregate(word_counts, lit(0), lambda acc, x: acc + x)
