r"""Format canonical turns as training text with a loss mask, and parse that text back into turns.

Markers are escaped to prevent turn injection: a marker inside a role or text gets a backslash after its first
character, so ``</turn>`` becomes ``<\/turn>``. Sequences that already look escaped get an extra backslash, which makes
the escaping reversible. All other text, including backslashes, is unchanged.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    floor,
    isnull,
    left,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from claimsift.functions.columns import with_optimizer_barrier
from claimsift.llm.chat_layouts import ASSISTANT, canonical_turns
from claimsift.llm.chunks import arrow_schema, chunk_slices
from claimsift.llm.columns import let, sanitize_text
from claimsift.operators.copies import (
    COPY_NO,
    N_COPIES,
    deduplicate_with_counts,
    expand_copies,
)
from claimsift.operators.joins import split_by_duplicate_keys
from claimsift.operators.ordering import make_range_bucketizer, running_sums
from claimsift.runtime.workspace import stored

CHARS_PER_PART = 2**20

# Length of the role and text prefixes used as range boundaries when bucketing a long conversation.
_CHARS_IN_BOUNDARIES = 200
# Worst-case expansion of JSON input: in a message list like [0,0,0], every two bytes yield 20 characters of markup.
_MAX_CHARS_PER_BYTE = 10


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``start``, role, ``body``, text, ``end`` and a line feed. Loss applies to ``loss_roles`` text.

    The three markers must start with the same character and contain it nowhere else, so that no marker can form
    accidentally at the boundary between text and a marker.
    """

    start: str = "<turn>"
    body: str = "<says>"
    end: str = "</turn>"
    loss_roles: tuple[str, ...] = (ASSISTANT,)

    def __post_init__(self) -> None:
        markers = (self.start, self.body, self.end)
        prefix = self.start[:1]
        well_formed = all(
            len(marker) > 1 and marker[0] == prefix and prefix not in marker[1:]
            for marker in markers
        )
        has_prefix_conflict = sum(
            marker.startswith(other) for marker in markers for other in markers
        ) > len(markers)
        if not well_formed or has_prefix_conflict or "\\" in "".join(markers):
            raise ValueError(
                "markers must differ, have no backslash and share a first character that none repeats"
            )

    def escape(self, text: Column) -> Column:
        return _replace_if_contains(
            text,
            self.start[0],
            rf"({re.escape(self.start[0])})(?=\\*+{self._tails})",
            r"$1\\",
        )

    def unescape(self, text: Column) -> Column:
        pattern = rf"({re.escape(self.start[0])})\\(?=\\*+{self._tails})"
        return let(
            text,
            lambda value: _replace_if_contains(
                value, f"{self.start[0]}\\", pattern, "$1"
            ),
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of ``role`` and ``text`` structs."""

        def parse_turn(raw_turn: Column) -> Column:
            role, text = (
                self.unescape(substring_index(raw_turn, self.body, side))
                for side in (1, -1)
            )
            return struct(role.alias("role"), text.alias("text"))

        start, end, prefix = map(re.escape, (self.start, self.end, self.start[0]))
        # Equivalent to ".*?", but only checks for the end marker where its first character occurs.
        turn_pattern = f"[^{prefix}]*(?:(?!{end}){prefix}[^{prefix}]*)*+"
        return transform(
            regexp_extract_all(formatted, lit(f"{start}({turn_pattern}){end}"), 1),
            parse_turn,
        )

    def masked_text(self, formatted: Column, spans: Column) -> Column:
        """Return the unescaped text of all loss spans, concatenated without separators."""
        texts = transform(
            spans,
            lambda span: self.unescape(
                substr(formatted, span["start"] + 1, span["length"])
            ),
        )
        return array_join(texts, "")

    @property
    def _tails(self) -> str:
        return f"(?:{'|'.join(re.escape(marker[1:]) for marker in (self.start, self.body, self.end))})"


DEFAULT_TEMPLATE = ChatTemplate()


def format_records(
    records: DataFrame, order: str | None = None, chars_per_part: int = CHARS_PER_PART
) -> DataFrame:
    """Apply ``canonical_turns`` and ``format_conversations`` to ``records`` with the default layouts and template.

    Computing a conversation's formatted length requires an extra conversion of its records, so it is skipped when the
    raw size guarantees that the conversation fits in one part.
    """
    sizes = records.groupBy("conv_id").agg(
        F.sum(octet_length(sanitize_text("record"))).alias("n_bytes")
    )
    large = stored(sizes.where(col("n_bytes") * _MAX_CHARS_PER_BYTE > chars_per_part))
    if not (n_large := large.count()):
        return format_conversations(
            canonical_turns(records, order=order), chars_per_part=None
        )
    small_conv_turns, large_conv_turns = (
        canonical_turns(df, order=order)
        for df in split_by_duplicate_keys(records, large, "conv_id", n_large)
    )
    single_part = format_conversations(small_conv_turns, chars_per_part=None)
    return single_part.union(
        format_conversations(large_conv_turns, chars_per_part=chars_per_part)
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    chars_per_part: int | None = CHARS_PER_PART,
) -> DataFrame:
    """Format the output of ``canonical_turns``, scanning it an extra time to compute conversation lengths.

    Returns ``conv_id``, ``part_no``, ``n_turns``, the ``formatted`` text and its ``loss_spans``, each with a zero-based
    ``start`` and a ``length`` in code points. A conversation of up to ``chars_per_part`` characters produces one row,
    regardless of turn numbering, and is shuffled once. Longer ones are split at turn boundaries into rows of about that
    size, built in parallel and sequenced by ``part_no``. ``chars_per_part=None`` skips the length check and splitting.

    Turns are ordered by record number (nulls last) and position within the record, with ties broken by role and text.
    Duplicate and empty turns are preserved, null is treated as a regular conversation id, and empty input produces no
    rows. Other columns are ignored.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    rows = turns.select(
        "conv_id",
        isnull("record_no").alias("is_unnumbered"),
        "record_no",
        "turn_no",
        role,
        text,
    )
    header = concat(
        lit(template.start), template.escape(col("role")), lit(template.body)
    )
    escaped_text = template.escape(col("text"))
    footer = f"{template.end}\n"
    numbered = _with_part_numbers(
        rows, F.length(header) + F.length(escaped_text) + len(footer), chars_per_part
    )
    rendered = numbered.repartition("conv_id", "part_no").withColumns(
        {"head": header, "said": escaped_text}
    )

    window = Window.partitionBy("conv_id", "part_no").orderBy(*rows.columns[1:])
    length = F.length("head") + F.length("said") + len(footer)
    offset = (
        F.sum(length).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - length
    )
    span = struct(
        (col("at") + F.length("head")).alias("start"),
        F.length("said").cast("bigint").alias("length"),
    )
    segment = struct("at", concat("head", "said", lit(footer)).alias("text"))
    return (
        rendered.withColumn("at", offset)
        .groupBy("conv_id", "part_no")
        .agg(
            count("*").alias("n_turns"),
            array_join(sort_array(collect_list(segment))["text"], "").alias(
                "formatted"
            ),
            sort_array(
                collect_list(when(col("role").isin(*template.loss_roles), span))
            ).alias("loss_spans"),
        )
    )


def compute_conversation_digests(
    formatted: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Compute digests from only the formatted text and loss mask, to validate the training input against the source.

    Returns one row per conversation: ``n_turns``, ``turns_sha256`` over each turn's role, LF, text and LF,
    ``loss_chars`` and ``loss_sha256`` of the masked text, and ``formatted_chars``. ``formatted`` is scanned several
    times, so materialize it first. Single-part conversations are hashed within their current partition. SHA-256 is
    sequential, so the parts of a longer conversation are streamed in order through one task, a few rows at a time.
    """
    multipart_ids = stored(formatted.groupBy("conv_id").count().where(col("count") > 1))
    parts = formatted.select("conv_id", "part_no", "formatted", "loss_spans")
    single_part, multipart = split_by_duplicate_keys(
        parts, multipart_ids, "conv_id", multipart_ids.count()
    )
    sorted_parts = multipart.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part_no"
    )
    single_part_digests = _parse_formatted_parts(single_part, template).select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("masked").cast("bigint").alias("loss_chars"),
        sha2("masked", 256).alias("loss_sha256"),
        col("n_chars").cast("bigint").alias("formatted_chars"),
    )
    ddl = single_part_digests.schema.toNullable().toDDL()
    schema = arrow_schema(ddl)

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for chunk in chunk_slices(batch["masked"])
            for row in batch[chunk].to_pylist()
        )
        summaries = (
            _summarize_conversation(conv_id, group)
            for conv_id, group in groupby(rows, itemgetter("conv_id"))
        )
        return (
            pa.RecordBatch.from_pylist(chunk, schema)
            for chunk in batched(summaries, 10_000)
        )

    return single_part_digests.union(
        _parse_formatted_parts(sorted_parts, template).mapInArrow(compute_digests, ddl)
    )


def _replace_if_contains(
    text: Column, substring: str, pattern: str, replacement: str
) -> Column:
    """Replace a pattern that requires ``substring`` to match. The substring check is much cheaper than the regex."""
    return when(
        text.contains(substring), regexp_replace(text, pattern, replacement)
    ).otherwise(text)


def _with_part_numbers(
    rows: DataFrame, length: Column, chars_per_part: int | None
) -> DataFrame:
    """Add ``part_no`` based on each turn's character offset in its conversation. Columns must be in sort key order."""
    # A plain literal would be constant-folded out of some downstream keys, causing a second shuffle.
    first_part = with_optimizer_barrier(lit(0).cast("bigint"))
    if chars_per_part is None:
        return rows.withColumn("part_no", first_part)
    sizes = rows.groupBy("conv_id").agg(F.sum(length).alias("n_chars"))
    oversized = stored(sizes.where(col("n_chars") > chars_per_part))
    if not (n_oversized := oversized.count()):
        return rows.withColumn("part_no", first_part)
    single_part, to_split = split_by_duplicate_keys(
        rows, oversized, "conv_id", n_oversized
    )
    deduped = stored(deduplicate_with_counts(to_split, rows.columns))
    role, text = (left(name, lit(_CHARS_IN_BOUNDARIES)) for name in ("role", "text"))
    bucketizer = make_range_bucketizer(
        deduped,
        [*rows.columns[:-2], role, when(F.length(role) < _CHARS_IN_BOUNDARIES, text)],
    )
    cumulative = running_sums(
        deduped,
        ["conv_id"],
        rows.columns[1:],
        {"through": length * col(N_COPIES)},
        bucketizer,
    )
    expanded = expand_copies(cumulative, deduped.agg(F.max(N_COPIES)).first()[0])
    part_no = floor((col("through") - (col(COPY_NO) + 1) * length) / chars_per_part)
    return single_part.withColumn("part_no", first_part).union(
        expanded.select(*rows.columns, part_no)
    )


def _parse_formatted_parts(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    turns = template.parse(col("formatted"))
    return parts.select(
        "conv_id",
        transform(
            turns, lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
        ).alias("turns"),
        template.masked_text(col("formatted"), col("loss_spans")).alias("masked"),
        F.length("formatted").alias("n_chars"),
    )


def _summarize_conversation(
    conv_id: object, parts: Iterator[dict]
) -> dict[str, object]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = Counter()
    for part in parts:
        turns_hash.update("".join(part["turns"]).encode())
        loss_hash.update(part["masked"].encode())
        totals.update(
            n_turns=len(part["turns"]),
            loss_chars=len(part["masked"]),
            formatted_chars=part["n_chars"],
        )
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **totals,
    }
