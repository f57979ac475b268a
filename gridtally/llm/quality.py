"""Quality filtering based on how far a document diverges from typical text in a language.

Each document is reduced to a character-class histogram and a common-word histogram. Aggregating
these per language gives the reference distributions, and a document is scored by its
Jensen-Shannon distance to the nearest reference. Only built-in Spark SQL functions are used, and
the text is scanned once.
"""

import string
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    array_position,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    explode,
    get,
    greatest,
    hypot,
    inline,
    least,
    length,
    lit,
    log2,
    lower,
    percentile,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from gridtally.llm.frames import bind_once, sanitize_text
from gridtally.llm.languages import COMMON_WORDS
from gridtally.session import checkpoint

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# References are inlined into the query plan. A column with more distinct values than this is
# assumed not to hold language labels.
MAX_LANGUAGES = 1000

_WHITESPACE = r"\x20\x09-\x0D"
_SYMBOLS = "#*$%&|<>"
_REPEAT_WINDOW = 5
# Uppercase letters, letters of caseless scripts, digits and prose punctuation. The histogram
# also has bins for lowercase letters, whitespace and all other characters.
_RARE_CLASSES = (
    r"\p{Lu}\p{Lt}",
    r"\p{Lo}\p{Lm}\p{M}",
    r"\p{N}",
    r""".,;:?'"()\p{Pd}\p{Pi}\p{Pf}""",
)
# Frequencies are quantized to integers before aggregation, so references do not depend on row order.
_RESOLUTION = 10_000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules. Distances range from 0 to 1.

    To allow for sampling noise in short texts, `slack / n_words` is added to each squared distance
    threshold, and the word histogram check is skipped below `min_histogram_words`.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_character_distance: float = 0.25
    max_word_distance: float = 0.25
    slack: float = 3.0
    min_histogram_words: int = 50
    min_reference_documents: int = 5
    common_words: Sequence[str] = COMMON_WORDS


@dataclass(frozen=True)
class LanguageReference:
    """A language's reference distributions over character classes and words.

    `words` holds the combined frequency of all other words, followed by that of each common word.
    """

    lang: str
    characters: tuple[float, ...]
    words: tuple[float, ...]


def score_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: Sequence[LanguageReference] | None = None,
) -> DataFrame:
    """Return counts, distances and a `kept` flag for each row of `docs` (doc_id, text, lang).

    `base_failed` flags documents with too few words, or too many words in repeated 5-grams. These
    are rejected, as are documents too far from their `nearest_lang` in either histogram.
    `references` are fitted on `docs` by default. If there are none, only the base rules apply.

    Null text counts as zero words. `lang` is only used to fit references, so a null or incorrect
    value does not penalize a document. `rules.common_words` should include words from every
    language. Distance ties are broken by language name. Rows with null or duplicate ids are scored
    normally, and other columns are ignored.
    """
    return _evaluate_quality(docs, rules, references).drop("row_key")


def filter_by_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: Sequence[LanguageReference] | None = None,
) -> DataFrame:
    """Return the rows of `docs` that `score_quality` marks as `kept`, preserving all columns."""
    passing_keys = (
        _evaluate_quality(docs, rules, references).filter("kept").select("row_key")
    )
    return docs.join(
        passing_keys, _row_key(docs) == passing_keys["row_key"], "left_semi"
    )


def fit_references(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> list[LanguageReference]:
    """Fit one reference per language from its deduplicated texts that pass the base rules.

    Character frequencies are medians, which are robust to a minority of low-quality documents.
    Word frequencies are means, with every text weighted equally.
    """
    return _fit_from_profiles(checkpoint(_compute_profiles(docs, rules)), rules)


def _row_key(docs: DataFrame) -> Column:
    """Build a join key from the id and text hash. Struct equality also matches null ids."""
    return struct(docs["doc_id"].alias("id"), xxhash64(docs["text"]).alias("text_hash"))


def _compute_profiles(docs: DataFrame, rules: QualityRules) -> DataFrame:
    texts = docs.select(
        _row_key(docs).alias("row_key"),
        col("lang").cast("string"),
        sanitize_text("text").alias("text"),
    )
    tokenized = texts.select(
        "*",
        length("text").alias("n_chars"),
        _words(col("text")).alias("words"),
        _extract_lookup_words(col("text")).alias("letter_runs"),
        F.filter(
            split("text", "\n"), lambda line: line.rlike(f"[^{_WHITESPACE}]")
        ).alias("lines"),
        _extract_rare_characters(col("text")).alias("rare"),
    )
    word_chars = length(concat_ws("", "words")).cast("long")
    metrics = tokenized.withColumn("word_chars", word_chars).select(
        "row_key",
        "lang",
        size("words").cast("long").alias("n_words"),
        "word_chars",
        _count_characters(col("rare"), _SYMBOLS).cast("long").alias("n_symbols"),
        (size("lines") - size(array_distinct("lines")))
        .cast("long")
        .alias("n_dup_lines"),
        bind_once(col("words"), _count_repeated_words)
        .cast("long")
        .alias("n_repeat_words"),
        _character_histogram("n_chars", "word_chars", "rare").alias("characters"),
        _word_histogram("letter_runs", rules.common_words).alias("common"),
    )
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    return metrics.withColumn(
        "base_failed", (col("n_words") < rules.min_words) | too_repetitive
    )


def _words(text: Column) -> Column:
    """Split text on whitespace. Splitting on a literal character is twice as fast as on a regex."""
    for whitespace_char in "\t\n\v\f\r":
        text = replace(text, lit(whitespace_char), lit(" "))
    return array_remove(split(text, " "), "")


def _extract_lookup_words(text: Column) -> Column:
    """Lowercase the text and extract runs of letters for common-word lookup."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def _extract_rare_characters(text: Column) -> Column:
    """Remove lowercase letters and whitespace, leaving a short string that is cheap to rescan.

    Java matches explicitly listed characters with a single table lookup, unlike ranges and
    classes, so those are removed first.
    """
    stripped = regexp_replace(text, f"[{string.ascii_lowercase} ]+", "")
    return regexp_replace(stripped, rf"[\p{{Ll}}{_WHITESPACE}]+", "")


def _count_characters(text: Column, character_class: str) -> Column:
    return length(regexp_replace(text, f"[^{character_class}]+", ""))


def _array_sum(values: Column, zero: int | float = 0) -> Column:
    return aggregate(values, lit(zero), lambda acc, x: acc + x)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram, comparing n-grams by their 64-bit hashes.

    The trailing n-grams are each truncated to a different length, so they never match another.
    """

    def hash_ngram(word: Column, index: Column) -> Column:
        return xxhash64(
            word, *[get(words, index + offset) for offset in range(1, _REPEAT_WINDOW)]
        )

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def equals_neighbour(entry: Column, index: Column) -> Column:
            return entry["hash"].isin(
                [get(sorted_ngrams, index + offset)["hash"] for offset in (-1, 1)]
            )

        return sort_array(F.filter(sorted_ngrams, equals_neighbour)["start"])

    def count_covered_words(starts: Column) -> Column:
        def non_overlapping_length(start: Column, index: Column) -> Column:
            return least(get(starts, index + 1) - start, lit(_REPEAT_WINDOW))

        return _array_sum(transform(starts, non_overlapping_length))

    def count_from_hashes(hashes: Column) -> Column:
        starts = sequence(lit(1), size(hashes))
        ngrams = arrays_zip(hashes.alias("hash"), starts.alias("start"))
        has_repeats = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_repeats,
            bind_once(
                bind_once(sort_array(ngrams), find_repeat_starts), count_covered_words
            ),
        )

    return coalesce(bind_once(transform(words, hash_ngram), count_from_hashes), lit(0))


def _histogram_bin(bin_index: Column, count: Column, total: Column) -> Column:
    share = coalesce(try_divide(count, total), lit(0.0))
    return struct(bin_index.cast("int").alias("bin"), share.alias("share"))


def _character_histogram(
    n_chars_col: str, word_chars_col: str, rare_col: str
) -> Column:
    def build_histogram(class_counts: Column) -> Column:
        n_lowercase = col(word_chars_col) - length(rare_col)
        n_whitespace = col(n_chars_col) - col(word_chars_col)
        counts = concat(
            array(
                n_lowercase, n_whitespace, length(rare_col) - _array_sum(class_counts)
            ),
            class_counts,
        )
        return transform(
            counts,
            lambda count, bin_index: _histogram_bin(bin_index, count, col(n_chars_col)),
        )

    rare_counts = [
        _count_characters(col(rare_col), character_class)
        for character_class in _RARE_CLASSES
    ]
    return bind_once(array(*rare_counts), build_histogram)


def _word_histogram(words: str, common_words: Sequence[str]) -> Column:
    """Build a sparse histogram of the common words present in the text. Bin 0 holds all other words."""
    vocabulary = lit(list(common_words)).cast("array<string>")
    total = size(words)

    def build_histogram(sorted_words: Column) -> Column:
        def build_bins(run_ends: Column) -> Column:
            def run_to_bin(end: Column, index: Column) -> Column:
                count = end - coalesce(get(run_ends, index - 1), lit(-1))
                return _histogram_bin(
                    array_position(vocabulary, sorted_words[end]), count, total
                )

            return transform(run_ends, run_to_bin)

        def index_if_run_end(word: Column, index: Column) -> Column:
            return when(~word.eqNullSafe(get(sorted_words, index + 1)), index)

        run_ends = F.filter(
            transform(sorted_words, index_if_run_end), lambda end: end.isNotNull()
        )
        return concat(
            array(_histogram_bin(lit(0), total - size(sorted_words), total)),
            bind_once(run_ends, build_bins),
        )

    matched_words = F.filter(words, lambda word: word.isin(*common_words))
    return bind_once(sort_array(matched_words), build_histogram)


def _fit_from_profiles(
    profiles: DataFrame, rules: QualityRules
) -> list[LanguageReference]:
    distinct_profiles = (
        profiles.filter(~col("base_failed") & col("lang").isNotNull())
        .select("lang", "row_key.text_hash", "characters", "common")
        .dropDuplicates(["lang", "text_hash"])
    )
    histograms = create_map(lit("characters"), "characters", lit("words"), "common")
    exploded = distinct_profiles.select(
        "lang", explode(histograms).alias("kind", "bins")
    )
    language_stats = (
        exploded.select("lang", "kind", inline("bins"))
        .groupBy(
            "lang", "kind", "bin", F.round(col("share") * _RESOLUTION).alias("parts")
        )
        .count()
        .groupBy("lang", "kind", "bin")
        .agg(
            F.sum("count").alias("texts"),
            percentile("parts", 0.5, col("count")).alias("median"),
            F.sum(col("parts").cast("long") * col("count")).alias("sum"),
        )
        .groupBy("lang")
        .agg(
            F.max("texts").alias("texts"),
            collect_list(struct("kind", "bin", "median", "sum")).alias("bins"),
        )
        .filter(col("texts") >= rules.min_reference_documents)
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(language_stats) > MAX_LANGUAGES:
        raise ValueError(f"The column lang names more than {MAX_LANGUAGES} languages")

    def normalize(weights: dict[int, float], n_bins: int) -> tuple[float, ...]:
        total = sum(weights.values()) or 1
        return tuple(weights.get(bin_index, 0) / total for bin_index in range(n_bins))

    references = []
    for lang, _, bins in language_stats:
        weights = defaultdict(dict)
        for kind, bin_index, median, total in bins:
            weights[kind][bin_index] = median if kind == "characters" else total
        character_shares = normalize(weights["characters"], len(weights["characters"]))
        word_shares = normalize(weights["words"], len(rules.common_words) + 1)
        references.append(LanguageReference(lang, character_shares, word_shares))
    return references


def jensen_shannon(histogram: Column, reference_shares: Column) -> Column:
    """Compute the base-2 Jensen-Shannon distance between a sparse histogram and a dense reference.

    `histogram` is an array of (bin, share), and `reference_shares` is indexed by bin. Disjoint
    histograms are at distance 1 and each shared bin reduces the distance, so bins missing from the
    document can be skipped.
    """

    def overlap_term(entry: Column) -> Column:
        p = entry["share"]
        q = reference_shares[entry["bin"]]
        bits = p * log2(1 + q / p) + q * log2(1 + p / q)
        return when((p > 0) & (q > 0), bits).otherwise(0.0)

    return sqrt(
        greatest(1 - _array_sum(transform(histogram, overlap_term), 0.0) / 2, lit(0.0))
    )


def _nearest_reference(references: Sequence[LanguageReference]) -> Column:
    def compute_distances(reference: LanguageReference) -> Column:
        character_distance = jensen_shannon(
            col("characters"), lit(list(reference.characters))
        )
        word_distance = jensen_shannon(col("common"), lit(list(reference.words)))
        lang = lit(reference.lang)
        return bind_once(
            array(character_distance, word_distance),
            lambda distances: struct(
                hypot(distances[0], distances[1]), lang, distances[0], distances[1]
            ),
        )

    schema = "apart double, nearest_lang string, character_distance double, word_distance double"
    return array_min(
        array(*map(compute_distances, references)).cast(f"array<struct<{schema}>>")
    )


def _evaluate_quality(
    docs: DataFrame, rules: QualityRules, references: Sequence[LanguageReference] | None
) -> DataFrame:
    profiles = checkpoint(_compute_profiles(docs, rules))
    nearest = _nearest_reference(
        _fit_from_profiles(profiles, rules) if references is None else references
    )
    # The generator blocks predicate pushdown, so a filter on `kept` cannot duplicate the distance
    # expressions in its condition.
    scored = profiles.select(
        "row_key", *COUNT_COLUMNS, "base_failed", inline(array(nearest))
    )

    def exceeds_threshold(distance_col: str, threshold: float) -> Column:
        max_squared_distance = threshold**2 + try_divide(lit(rules.slack), "n_words")
        return coalesce(col(distance_col) ** 2 > max_squared_distance, lit(False))

    is_character_outlier = exceeds_threshold(
        "character_distance", rules.max_character_distance
    )
    is_word_outlier = exceeds_threshold("word_distance", rules.max_word_distance)
    is_outlier = is_character_outlier | (
        is_word_outlier & (col("n_words") >= rules.min_histogram_words)
    )
    return scored.select(
        "row_key",
        col("row_key.id").alias("doc_id"),
        *COUNT_COLUMNS,
        "base_failed",
        (~col("base_failed") & ~is_outlier).alias("kept"),
        "nearest_lang",
        "character_distance",
        "word_distance",
    )
