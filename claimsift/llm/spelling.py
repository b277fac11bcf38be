"""Map misspellings and rare variants to a more frequent canonical form at edit distance 1.

1. Each word's letter multiset is encoded as a binary vector with one dimension per (letter, k-th occurrence).
   An insertion or deletion changes one dimension, and a substitution changes two.
2. Anagrams share a vector, so they are deduplicated first. PartEnum then joins the distinct vectors (``part_enum``).
3. A single edit leaves the first or second half of a word unchanged. To avoid a cross join, the words of candidate
   vector pairs are joined on prefix and suffix keys, and the matches are verified with an exact edit check.

No neighbour is missed and group sizes are not capped. All joins salt their hot keys, and only DataFrame functions are
used. Every table here grows with the vocabulary, so none is broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    floor,
    inline,
    isnotnull,
    least,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from claimsift.llm.columns import ascii_lower, column, sanitize_text
from claimsift.llm.part_enum import N_PARTS, find_candidate_pairs
from claimsift.operators.joins import attach_results, never_broadcast, salted_join
from claimsift.runtime.workspace import (
    Store,
    interim_tables,
    observe_aggregates,
    stored,
)

# Regex character class body: ASCII letters and the upper quarter of Latin-1.
LATIN_LETTERS = r"A-Za-zÀ-ÿ"


@dataclass(frozen=True)
class SpellingRule:
    """Thresholds for grouping spellings. Eligible words need ``min_length`` code points and ``min_count`` occurrences.

    A word is a variant of its most frequent neighbour if that neighbour occurs at least ``dominance`` times as often.
    """

    min_length: int = 5
    min_count: int = 3
    dominance: float = 2

    def __post_init__(self) -> None:
        if self.min_length < 1 or not self.dominance > 1:
            raise ValueError(
                "a word needs a letter, and a form must be more frequent than its variants"
            )


DEFAULT_RULE = SpellingRule()


def extract_word_occurrences(
    docs: DataFrame,
    min_length: int = 1,
    letters: str = LATIN_LETTERS,
    key: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and the ASCII-lowercased ``word`` for each maximal run of at least ``min_length`` letters.

    Texts are not truncated. Null and empty texts yield no rows, duplicate rows are not deduplicated, and null ids are
    preserved. Other columns are ignored.
    """
    words = regexp_extract_all(
        sanitize_text(text_col), lit(f"[{letters}]{{{max(min_length, 1)},}}+"), 0
    )
    occurrences = docs.select(column(key).alias("doc_id"), explode(words).alias("word"))
    return occurrences.withColumn("word", ascii_lower(col("word")))


def group_spellings(
    occurrences: DataFrame,
    rule: SpellingRule = DEFAULT_RULE,
    word_col: str = "word",
    n_parts: int = N_PARTS,
) -> DataFrame:
    """Return one row per distinct eligible word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``n`` is the word's row count in ``occurrences``, and ``n_near`` its number of neighbours: words exactly one code
    point insertion, deletion or substitution away. ``form`` is the most frequent neighbour, with ties going to the
    first in code point order, or null if it falls below ``rule.dominance``. ``root`` is the end of the ``form`` chain.

    Words may have any length and any characters. Null and empty words and other columns are ignored, and empty input
    yields no rows. ``n_parts`` trades signature count against candidate count and does not affect the result.
    """
    counts = occurrences.groupBy(sanitize_text(word_col).alias("word")).agg(
        count("*").alias("n")
    )
    # A single predicate stops the optimiser pushing the length filter below the aggregate, to run per occurrence.
    eligible_words = counts.where(
        least(length("word") - rule.min_length, col("n") - rule.min_count) >= 0
    )
    sorted_letters = array_join(sort_array(split("word", "")), "")
    with interim_tables(occurrences.sparkSession) as store:
        vocabulary = store(eligible_words.withColumn("letters", sorted_letters))
        word_forms = store(
            _with_canonical_forms(
                vocabulary,
                store(_find_near_pairs(vocabulary, n_parts, store)),
                rule.dominance,
            )
        )
        with_roots = word_forms.join(
            never_broadcast(_resolve_roots(word_forms, store)), "word", "left"
        )
        return stored(
            with_roots.select(
                "word",
                "form",
                coalesce("root", "word").alias("root"),
                "n",
                "n_near",
                "form_n",
            )
        )


def is_one_edit_apart(first: Column, second: Column) -> Column:
    """Return whether two strings differ by exactly one code point insertion, deletion or substitution.

    Spark's ``levenshtein`` takes quadratic time on long words even with a threshold, so the first mismatch is found
    by binary search instead.
    """

    def extend_prefix(prefix_length: Column, bit: Column) -> Column:
        new_length = prefix_length + call_function("shiftleft", lit(1), bit)
        return when(
            left(first, new_length) == left(second, new_length), new_length
        ).otherwise(prefix_length)

    def suffixes_match(prefix_length: Column) -> Column:
        def get_suffix(word: Column, other: Column) -> Column:
            return substr(
                word, prefix_length + 1 + (length(word) >= length(other)).cast("int")
            )

        return get_suffix(first, second) == get_suffix(second, first)

    bits = sequence(floor(log2(length(first) + 1.5)).cast("int"), lit(0), lit(-1))
    return (first != second) & aggregate(bits, lit(0), extend_prefix, suffixes_match)


def _find_near_pairs(vocabulary: DataFrame, n_parts: int, store: Store) -> DataFrame:
    """Return each pair of words at edit distance 1 once, as ``word``, ``n``, ``other`` and ``other_n``."""
    multiset_id = xxhash64("letters")
    size = length("letters")
    # Order each pair so that the multiset with fewer words comes first, since its words are replicated as probes.
    item = struct(
        count("*").alias("n_words"), multiset_id.alias("id"), size.alias("size")
    )
    items = (
        vocabulary.groupBy("letters")
        .agg(item.alias("item"))
        .withColumn("vector", _to_count_vector(col("letters")))
    )
    multiset_pairs = find_candidate_pairs(items, store, n_parts).where(
        F.abs(col("first.size") - col("second.size")) <= 1
    )
    candidate = struct("second.id", least("first.size", "second.size").alias("shorter"))
    candidates = multiset_pairs.groupBy(col("first.id").alias("multiset")).agg(
        collect_set(candidate).alias("partners")
    )

    words = vocabulary.select("word", "n", multiset_id.alias("multiset"))
    with_candidates = attach_results(
        words, never_broadcast(store(candidates)), "multiset", "inner"
    )
    exploded = with_candidates.select("word", "n", inline("partners"))
    probes = exploded.select(
        "word",
        "n",
        explode(array(*_prefix_suffix_keys(col("id"), col("shorter")))).alias("half"),
    )
    target_keys = [
        key
        for length_diff in (0, 1)
        for key in _prefix_suffix_keys(col("multiset"), length("word") - length_diff)
    ]
    targets = words.select("word", "n", explode(array_distinct(array(*target_keys))))
    word_pairs = salted_join(
        targets.toDF("other", "other_n", "half"), never_broadcast(probes), "half"
    )
    return (
        word_pairs.where(is_one_edit_apart(col("word"), col("other")))
        .select("word", "n", "other", "other_n")
        .distinct()
    )


def _to_count_vector(letters: Column) -> Column:
    """Encode sorted letters as dimension ids: code point in the high 32 bits, occurrence number in the low 32."""

    def to_dimensions(letter_run: Column) -> Column:
        high_bits = shiftleft(F.ascii(letter_run).cast("bigint"), 32)
        return sequence(high_bits + 1, high_bits + length(letter_run))

    return flatten(
        transform(regexp_extract_all(letters, lit(r"(?s)(.)\1*+"), 0), to_dimensions)
    )


def _prefix_suffix_keys(multiset_id: Column, shorter_length: Column) -> list[Column]:
    """Build join keys from a prefix and suffix of ``word`` whose lengths sum to that of the pair's shorter word."""
    prefix_length = shiftright(shorter_length, 1)
    affixes = [
        left("word", prefix_length),
        right("word", shorter_length - prefix_length),
    ]
    return [
        xxhash64(multiset_id, lit(side), affix) for side, affix in enumerate(affixes)
    ]


def _with_canonical_forms(
    vocabulary: DataFrame, pairs: DataFrame, min_frequency_ratio: float
) -> DataFrame:
    neighbours = pairs.select("word", "other", "other_n").union(
        pairs.select("other", "word", "n")
    )
    most_frequent = F.min(struct((-col("other_n")).alias("rank"), "other", "other_n"))
    neighbour_stats = neighbours.groupBy("word").agg(
        count("*").alias("n_near"), most_frequent.alias("best")
    )
    canonical_form = when(
        col("best.other_n") >= min_frequency_ratio * col("n"), col("best")
    )
    return vocabulary.join(never_broadcast(neighbour_stats), "word", "left").select(
        "word",
        "n",
        coalesce("n_near", lit(0)).alias("n_near"),
        canonical_form["other"].alias("form"),
        canonical_form["other_n"].alias("form_n"),
    )


def _resolve_roots(word_forms: DataFrame, store: Store) -> DataFrame:
    """Return ``word`` and ``root`` for each variant. Pointer jumping doubles the distance covered per iteration."""
    roots = word_forms.where(isnotnull("form")).select(
        "word", col("form").alias("root")
    )
    while True:
        next_hops = never_broadcast(roots.toDF("root", "further"))
        joined, get_update_count = observe_aggregates(
            attach_results(roots, next_hops, "root"), count("further")
        )
        roots = store(joined.select("word", coalesce("further", "root").alias("root")))
        if get_update_count() == [0]:
            return roots
