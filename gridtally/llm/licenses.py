"""License detection: match passages against templates by the Dice coefficient of word bigrams.

The scan is a single projection of Spark SQL functions and needs no shuffle. Templates are supplied
by the caller and embedded in the query plan as literals.
"""

import json
import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_contains,
    array_distinct,
    array_intersect,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    create_map,
    exists,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from gridtally.llm.frames import bind_once, sanitize_text
from gridtally.llm.license_templates import TEMPLATES

# Synonyms mapped to a canonical form, and stop words that are optional in notices.
_CANONICAL_WORDS = {
    "licence": "license",
    "licenced": "licensed",
    "released": "licensed",
    "distributed": "licensed",
    "published": "licensed",
    "available": "licensed",
    "gplv": "gpl",
}
_STOP_WORDS = ("a", "an", "the", "this", "is", "of", "terms", "v", "version")

# Matches URLs, and copyright statements with a year through to the end of the holder's name.
_VARIABLE_TEXT_PATTERN = (
    r"\bhttps?://\S+|(?:\bcopyright\b|©|\(c\))[ ©]*+(?:\(c\) *+)?\d{4}[^\n.]*"
)
_WORD_PATTERN = r"\p{L}+|\p{N}+"
# Delimiters for paragraphs (including those in comment blocks), lines and sentences.
_PASSAGE_DELIMITERS = (r"\n[^\p{L}\p{N}\n]*+\n", r"\n", r"(?<=[.!?])\s++(?!\d)")

_TEMPLATES_SCHEMA = (
    "array<struct<license string, bigrams array<string>, needed int, reach int>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the best `license`, its `dice` score and all matched `licenses` for each input row.

    `templates` are (license, text) pairs. A document's passages are its full text, paragraphs,
    lines and sentences. Each passage matches its most similar template if the Dice coefficient is
    at least `threshold`. Each template is also compared with runs of consecutive words up to
    `2 / threshold - 1` times its own length, which finds a notice inside a sentence or a
    multi-paragraph license inside a long text. Among runs that mostly overlap, the one that exceeds
    the threshold by the most bigrams is kept. A document's best match is the one with the most
    shared bigrams. Ties are broken by license name.

    If nothing matches, as with null or empty text, `license` and `dice` are null and `licenses` is
    empty. Rows are scanned independently, even if their ids are null or duplicated. Other columns
    are ignored, as are templates with fewer than two words.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    min_dice = max(Fraction(threshold).limit_denominator(1000), Fraction(1, 1000))
    prepared = _prepare_templates(docs.sparkSession, templates, min_dice)
    anchors = _select_anchor_words(prepared, min_dice)
    templates_literal = from_json(lit(json.dumps(prepared)), _TEMPLATES_SCHEMA)
    vocabulary = sorted(
        {bigram for template in prepared for bigram in template["bigrams"]}
    )

    def find_matches(text: Column) -> Column:
        def match_templates(templates_col: Column) -> Column:
            return concat(
                transform(
                    _split_passages(text),
                    lambda passage: _best_match(passage, templates_col, min_dice),
                ),
                bind_once(
                    _normalized_bigrams(text),
                    lambda bigrams: _match_runs(
                        bigrams, templates_col, vocabulary, min_dice
                    ),
                ),
            )

        has_anchor = exists(
            _extract_words(lower(text)), lambda word: word.isin(anchors)
        )
        matches = F.filter(
            bind_once(templates_literal, match_templates),
            lambda match: match.isNotNull(),
        )
        return when(has_anchor, matches).otherwise(F.array())

    # The explode stops predicate pushdown from duplicating the scan in a downstream filter.
    scanned = docs.select(
        col(id_column).alias("doc_id"),
        explode(transform(F.array(sanitize_text(text_column)), find_matches)).alias(
            "matches"
        ),
    )
    ranked = transform(
        "matches",
        lambda match: struct(-match["shared"], -match["dice"], match.alias("match")),
    )
    best = array_min(ranked)["match"]
    return scanned.select(
        "doc_id",
        best["license"].alias("license"),
        best["dice"].alias("dice"),
        sort_array(array_distinct("matches.license")).alias("licenses"),
    )


def word_bigrams(text: Column) -> Column:
    """Return the distinct word bigrams of `text` after normalizing a notice's variable wording."""
    return array_distinct(_normalized_bigrams(text))


def _normalized_bigrams(text: Column) -> Column:
    synonyms = create_map(
        *[lit(word) for pair in _CANONICAL_WORDS.items() for word in pair]
    )
    raw_words = _extract_words(regexp_replace(lower(text), _VARIABLE_TEXT_PATTERN, " "))
    words = transform(
        F.filter(raw_words, lambda word: ~word.isin(*_STOP_WORDS)),
        lambda word: coalesce(try_element_at(synonyms, word), word),
    )

    def to_bigrams(words: Column) -> Column:
        space = lit(" ")
        bigrams = transform(
            words, lambda word, pos: concat(word, space, get(words, pos + 1))
        )
        return F.filter(bigrams, lambda bigram: bigram.isNotNull())

    return bind_once(words, to_bigrams)


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def _split_passages(text: Column) -> Column:
    return array_distinct(
        concat(F.array(text), *[split(text, sep) for sep in _PASSAGE_DELIMITERS])
    )


def _subarray(array: Column, start: Column, end: Column) -> Column:
    """Return `array[start:end]`, which must be non-empty.

    Avoids `slice`, which would copy the whole array first when used inside a lambda.
    """
    return transform(sequence(start, end - 1), lambda pos: array[pos])


def _best_match(passage: Column, templates: Column, min_dice: Fraction) -> Column:
    """Return (license, dice, shared) for the passage's most similar template, or null."""

    def select_best(bigrams: Column) -> Column:
        def total_size(template: Column) -> Column:
            return (F.size(bigrams) + F.size(template["bigrams"])).cast("long")

        def meets_threshold(shared: Column, template: Column) -> Column:
            return (
                shared.cast("long") * 2 * min_dice.denominator
                >= total_size(template) * min_dice.numerator
            )

        def passes_length_filter(template: Column) -> Column:
            return meets_threshold(
                least(F.size(bigrams), F.size(template["bigrams"])), template
            )

        def score_template(template: Column) -> Column:
            def build_ranked_match(shared: Column) -> Column:
                name = template["license"]
                dice = 2 * shared / total_size(template)
                match = struct(
                    name.alias("license"), dice.alias("dice"), shared.alias("shared")
                )
                return when(
                    meets_threshold(shared, template),
                    struct(-dice, match.alias("match")),
                )

            return bind_once(
                F.size(array_intersect(bigrams, template["bigrams"])),
                build_ranked_match,
            )

        return array_min(
            transform(F.filter(templates, passes_length_filter), score_template)
        )["match"]

    return bind_once(word_bigrams(passage), select_best)


def _match_runs(
    bigrams: Column, templates: Column, vocabulary: list[str], min_dice: Fraction
) -> Column:
    """Return (license, dice, shared) for each run of `bigrams` that matches a template.

    `vocabulary` holds the bigrams of all templates.
    """

    def find_runs(positions: Column) -> Column:
        def find_template_runs(template: Column) -> Column:
            template_hits = F.filter(
                positions, lambda pos: array_contains(template["bigrams"], bigrams[pos])
            )
            starts = bind_once(
                template_hits, lambda hits: _find_run_starts(bigrams, hits, template)
            )
            return transform(
                starts, lambda start: _find_best_run(bigrams, start, template, min_dice)
            )

        candidates = F.filter(
            templates, lambda template: template["needed"] <= F.size(positions)
        )
        return F.filter(
            flatten(transform(candidates, find_template_runs)),
            lambda run: run["deficit"] <= 0,
        )

    hit_positions = transform(
        bigrams, lambda bigram, pos: when(bigram.isin(vocabulary), pos)
    )
    runs = bind_once(F.filter(hit_positions, lambda pos: pos.isNotNull()), find_runs)
    return bind_once(sort_array(runs), _suppress_overlaps)["match"]


def _find_run_starts(bigrams: Column, hits: Column, template: Column) -> Column:
    """Filter `hits`, the positions of the template's bigrams, to those that can start a best run.

    Enough hits must follow within the maximum run length. A run that starts right after a hit
    scores no worse by including that hit, unless it is already at the maximum length.
    """

    def is_candidate_start(pos: Column, index: Column) -> Column:
        last_pos = pos + template["reach"] - 1
        follows_hit = get(hits, index - 1).eqNullSafe(pos - 1)
        may_be_max_length = array_contains(template["bigrams"], get(bigrams, last_pos))
        return (get(hits, index + template["needed"] - 1) <= last_pos) & (
            ~follows_hit | may_be_max_length
        )

    return F.filter(hits, is_candidate_start)


def _find_best_run(
    bigrams: Column, start: Column, template: Column, min_dice: Fraction
) -> Column:
    """Return (start, end, deficit, match) for the run from `start` with the smallest deficit.

    The deficit measures how far a run falls short of `min_dice`. A run smaller than the template
    is penalized by one extra bigram, for the word where the text diverges from it. Otherwise a
    notice for a different version would match by stopping just before the version number.
    """
    window = _subarray(
        bigrams, start, least(start + template["reach"], F.size(bigrams))
    )
    template_size = F.size(template["bigrams"])

    def score_run(size: Column, shared: Column) -> Column:
        total_size = (size + (size < template_size).cast("int") + template_size).cast(
            "long"
        )
        deficit = (
            total_size * min_dice.numerator
            - shared.cast("long") * 2 * min_dice.denominator
        )
        return struct(
            deficit.alias("deficit"), total_size.alias("sizes"), shared.alias("shared")
        )

    def make_state(size: Column, shared: Column, best: Column) -> Column:
        return struct(size.alias("size"), shared.alias("shared"), best.alias("best"))

    def scan_window(shared_bigrams: Column) -> Column:
        # The distinct bigrams and the shared bigrams are both ordered by first occurrence.
        def extend_run(acc: Column, bigram: Column) -> Column:
            size = acc["size"] + 1
            shared = acc["shared"]
            best = acc["best"]
            hit_state = make_state(
                size, shared + 1, least(best, score_run(size, shared + 1))
            )
            is_hit = bigram == get(shared_bigrams, shared)
            return when(is_hit, hit_state).otherwise(make_state(size, shared, best))

        def finalize_run(acc: Column) -> Column:
            deficit, total_size, shared = (
                acc["best"][name] for name in ("deficit", "sizes", "shared")
            )
            end = start + array_position(window, get(shared_bigrams, shared - 1))
            name = template["license"]
            dice = 2 * shared / total_size
            match = struct(
                name.alias("license"), dice.alias("dice"), shared.alias("shared")
            )
            fields = {"start": start, "end": end, "deficit": deficit, "match": match}
            return struct(*[value.alias(field) for field, value in fields.items()])

        initial_state = make_state(lit(0), lit(0), score_run(lit(0), lit(0)))
        return aggregate(
            array_distinct(window), initial_state, extend_run, finalize_run
        )

    return bind_once(array_intersect(window, template["bigrams"]), scan_window)


def _suppress_overlaps(runs: Column) -> Column:
    """Drop runs that mostly overlap a better, retained run. `runs` must be sorted by start.

    Related licenses share most of their wording, so only the closest match should be reported.
    Each cluster of overlapping runs is resolved separately to avoid quadratic time on a text with
    many notices.
    """

    def with_sort_key(run: Column) -> Column:
        match = run["match"]
        return struct(
            run["deficit"], -match["dice"], match["license"], run.alias("run")
        )

    def append_unless_overlapping(acc: Column, run: Column) -> Column:
        def mostly_overlaps(other: Column) -> Column:
            overlap = least(run["end"], other["end"]) - greatest(
                run["start"], other["start"]
            )
            return 2 * overlap > least(
                run["end"] - run["start"], other["end"] - other["start"]
            )

        return when(exists(acc, mostly_overlaps), acc).otherwise(array_append(acc, run))

    def find_cluster_starts(ends: Column) -> Column:
        def index_if_start(run: Column, index: Column) -> Column:
            return when((index == 0) | (run["start"] >= get(ends, index - 1)), index)

        return F.filter(
            transform(runs, index_if_start), lambda index: index.isNotNull()
        )

    def resolve_clusters(starts: Column) -> Column:
        def select_best_runs(start: Column, index: Column) -> Column:
            cluster = _subarray(
                runs, start, coalesce(get(starts, index + 1), F.size(runs))
            )
            ranked_runs = sort_array(transform(cluster, with_sort_key))["run"]
            return bind_once(
                ranked_runs,
                lambda ranked: aggregate(
                    ranked, F.array(ranked[0]), append_unless_overlapping
                ),
            )

        return flatten(transform(starts, select_best_runs))

    return bind_once(
        bind_once(sort_array(runs["end"]), find_cluster_starts), resolve_clusters
    )


def _prepare_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]], min_dice: Fraction
) -> list[dict]:
    """Compute each template's bigrams with the same expression that is applied to documents.

    `needed` is the minimum number of shared bigrams for a match, and `reach` is the maximum run
    length in bigrams.
    """
    texts = lit([text for _, text in templates]).cast("array<string>")
    bigram_lists = (
        spark.range(1).select(transform(texts, _normalized_bigrams)).first()[0]
    )
    return [
        {
            "license": name,
            "bigrams": list(dict.fromkeys(bigrams)),
            "needed": math.ceil(len(set(bigrams)) * min_dice / (2 - min_dice)),
            "reach": math.floor(len(bigrams) * (2 - min_dice) / min_dice),
        }
        for (name, _), bigrams in zip(templates, bigram_lists)
        if bigrams
    ]


def _select_anchor_words(templates: list[dict], min_dice: Fraction) -> list[str]:
    """Return prefilter words: a text must contain at least one of them to match any template.

    A match can miss only a bounded number of a template's bigrams, so it must contain one from any
    larger subset. Choosing the bigrams with the longest words skips most documents without
    introducing false negatives.
    """
    anchors = set()
    for template in templates:
        words = [max(bigram.split(" "), key=len) for bigram in template["bigrams"]]
        max_missing = len(words) - template["needed"]
        anchors.update(sorted(words, key=len, reverse=True)[: max_missing + 1])
    return sorted(
        anchors
        | {variant for variant, word in _CANONICAL_WORDS.items() if word in anchors}
    )
