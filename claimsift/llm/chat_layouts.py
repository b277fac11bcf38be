"""Normalize chat records with different layouts into canonical turns.

A record's fingerprint is a hash of its nested field paths, such as ``messages[].role``. Each distinct fingerprint is
matched once to a layout: a declarative mapping from fields to turns that is compiled to column expressions. To support
another dataset, add a layout. Records are never partially converted: one that no layout fully maps either fails the
job or is quarantined.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    format_string,
    from_json,
    isnotnull,
    isnull,
    lit,
    posexplode,
    raise_error,
    schema_of_variant,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)
from xxhash import xxh3_64_hexdigest

from claimsift.llm.chunks import map_chunks, python_values
from claimsift.llm.columns import column, let, sanitize_text, with_struct_fields
from claimsift.runtime.locations import PathLike
from claimsift.sources.tables import write_table

log = logging.getLogger(__name__)

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"

# Role aliases and the field names that datasets use for questions, answers and message lists.
ROLE_NAMES = {"human": USER, "gpt": ASSISTANT, "bot": ASSISTANT, "model": ASSISTANT}
QUESTION_FIELDS = ("instruction", "prompt", "question")
ANSWER_FIELDS = ("output", "completion", "answer", "response")
MESSAGE_LIST_FIELDS = ("messages", "conversations", "conversation")
# Fields that hold dialogue content at any nesting level, and metadata fields that never hold an answer.
DIALOGUE_FIELDS = frozenset(
    (
        *QUESTION_FIELDS,
        *ANSWER_FIELDS,
        *MESSAGE_LIST_FIELDS,
        "chosen",
        "history",
        "tool_calls",
    )
)
METADATA_FIELDS = frozenset(
    ("id", "source", "category", "lang", "language", "tags", "meta", "metadata")
)

_TURNS_SCHEMA = "array<struct<role: string, text: string>>"
# By default, Spark's JSON reader fails silently on strings longer than 20 million characters.
_JSON_PARSE_OPTIONS = {"maxStringLen": str(2**31 - 1), "mode": "FAILFAST"}
_UNREADABLE_RECORD_MESSAGE = "a record of conversation %s cannot be read whole (%s, fingerprint %s); add a layout or name a quarantine"


@dataclass(frozen=True)
class Fields:
    """Maps the fields at ``paths``, joined by blank lines, to one turn with a fixed role if any of them is present.

    Lists of strings are joined with newlines.
    """

    role: str
    paths: tuple[str, ...]

    def turns(self, record: Column) -> Column:
        is_present = coalesce(
            *(_get_at_path(record, path, "variant") for path in self.paths)
        ).isNotNull()
        texts = [
            coalesce(
                _get_text_at_path(record, f"{path}[]"), _get_text_at_path(record, path)
            )
            for path in self.paths
        ]
        text = array_join(array_remove(array(*texts), ""), "\n\n")
        return when(is_present, array(_build_turn(lit(self.role), text)))


@dataclass(frozen=True)
class Messages:
    """Maps each item of the list at ``path`` to a turn, taking its text from the first of ``texts`` that is present."""

    path: str
    role: str = "role"
    texts: tuple[str, ...] = ("content[].text", "content")
    role_names: Mapping[str, str] = field(default_factory=ROLE_NAMES.copy)

    @property
    def paths(self) -> tuple[str, ...]:
        return tuple(
            f"{self.path}[].{subpath}" if self.path else subpath
            for subpath in (self.role, *self.texts)
        )

    def turns(self, record: Column) -> Column:
        def to_turn(item: Column) -> Column:
            role = _get_text_at_path(item, self.role)
            mapped_roles = [
                when(role == alias, canonical)
                for alias, canonical in self.role_names.items()
            ]
            return _build_turn(
                coalesce(*mapped_roles, role),
                coalesce(*(_get_text_at_path(item, path) for path in self.texts)),
            )

        return transform(
            (
                _get_at_path(record, self.path, "array<variant>")
                if self.path
                else array(record)
            ),
            to_turn,
        )


@dataclass(frozen=True)
class Layout:
    """Maps records that contain all ``required`` paths to turns by applying ``parts`` in order."""

    name: str
    required: tuple[str, ...]
    parts: tuple[Fields | Messages, ...]

    def unmapped(self, paths: frozenset[str]) -> list[str]:
        """Return the record paths where this layout would drop or corrupt dialogue content.

        These are unmapped fields with a known dialogue field name, and fields nested in a value read as plain text. If
        the record has none of the layout's answer paths, all other top-level fields except known metadata are also
        reported, since they may hold the answer.
        """
        mapped_paths = {path for part in self.parts for path in part.paths} & paths
        ancestors = {
            ancestor for path in mapped_paths for ancestor in _ancestor_paths(path)
        }
        answer_parts = [
            part
            for part in self.parts
            if isinstance(part, Messages) or part.role == ASSISTANT
        ]
        lacks_answer = answer_parts and not any(
            mapped_paths.intersection(part.paths) for part in answer_parts
        )
        return sorted(
            path
            for path in paths - mapped_paths - ancestors
            if path.rpartition(".")[2] in DIALOGUE_FIELDS
            or (mapped_paths - ancestors).intersection(_ancestor_paths(path))
            or (lacks_answer and "." not in path and path not in METADATA_FIELDS)
        )


_SYSTEM = Fields(SYSTEM, ("system", "system_prompt"))
_ANSWER = Fields(ASSISTANT, ANSWER_FIELDS)
_LIST_PATHS = (*MESSAGE_LIST_FIELDS, "data.messages")

LAYOUTS = (
    *(
        Layout(path, (f"{path}[].role", f"{path}[].content"), (_SYSTEM, Messages(path)))
        for path in _LIST_PATHS
    ),
    Layout(
        "speakers",
        ("conversations[].from", "conversations[].value"),
        (_SYSTEM, Messages("conversations", "from", ("value",))),
    ),
    Layout(
        "prompt_messages",
        ("prompt[].role", "prompt[].content"),
        (_SYSTEM, Messages("prompt"), _ANSWER),
    ),
    Layout(
        "prompt_and_completion_messages",
        (
            "prompt[].role",
            "prompt[].content",
            "completion[].role",
            "completion[].content",
        ),
        (_SYSTEM, Messages("prompt"), Messages("completion")),
    ),
    *(
        Layout(
            name, (name,), (_SYSTEM, Fields(USER, (name, "input", "context")), _ANSWER)
        )
        for name in QUESTION_FIELDS
    ),
    # An empty path treats the record itself as the only message. It is already canonical, so its role is not remapped.
    Layout(
        "single_turn",
        ("role",),
        (Messages("", texts=("content[].text", "content", "text"), role_names={}),),
    ),
)


def to_json_record(*fields: Column | str) -> Column:
    """Serialize columns to a JSON record, preserving null fields so that all rows of a table share one fingerprint."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def match_layouts(
    records: DataFrame,
    record_col: str = "record",
    layouts: Sequence[Layout] = LAYOUTS,
    pinned: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add or replace the ``fingerprint``, ``layout`` name and ``defect`` columns for each JSON record.

    ``pinned`` maps fingerprints to layout names and bypasses their validation. Other records get the matching layout
    with the most required paths, or the first on a tie. The defect is ``not a JSON object``, ``no layout`` or
    ``unmapped`` followed by the first unmapped path. All three columns are null for null or empty records, which have
    no content to lose.
    """
    by_specificity, pinned = sorted(
        layouts, key=lambda layout: -len(layout.required)
    ), dict(pinned or {})
    if unknown := set(pinned.values()) - {layout.name for layout in layouts}:
        raise ValueError(f"there is no layout {', '.join(sorted(unknown))}")
    result_type = "struct<fingerprint: string, layout: string, defect: string>"
    return with_struct_fields(
        records,
        map_chunks(
            sanitize_text(record_col),
            result_type,
            lambda: _build_layout_matcher(by_specificity, pinned),
        ),
    )


def count_records_by_layout(
    records: DataFrame, record_col: str = "record", layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return ``n_records`` per ``fingerprint``, ``layout`` and ``defect``, for profiling a new dataset."""
    matched = match_layouts(
        records.select(column(record_col).alias("record")), "record", layouts
    )
    return matched.groupBy("fingerprint", "layout", "defect").agg(
        count("*").alias("n_records")
    )


def canonical_turns(
    records: DataFrame,
    key: str = "conv_id",
    record_col: str = "record",
    order: str | None = None,
    layouts: Sequence[Layout] = LAYOUTS,
    pinned: Mapping[str, str] | None = None,
    quarantine: PathLike | None = None,
) -> DataFrame:
    """Return one row per turn: ``conv_id``, ``record_no``, ``turn_no`` within the record, ``role`` and ``text``.

    A conversation may span several records, sequenced by the integer column ``order``. A record with a defect (see
    ``match_layouts``) fails the job unless ``quarantine`` is set, in which case such records are written to that table
    and their count is logged. A record over Spark's 128 MB variant limit always fails the job. No shuffle is needed.

    Null roles and texts become empty strings, while null keys and record numbers stay null. Duplicate records produce
    duplicate turns. Null records, empty records and empty input produce no rows. Other columns are ignored.
    """
    record_no = (column(order) if order else lit(0)).cast("bigint")
    rows = records.select(
        column(key).alias("conv_id"),
        record_no.alias("record_no"),
        column(record_col).alias("record"),
    )
    matched = match_layouts(rows, "record", layouts, pinned)
    if quarantine is not None:
        n_records = write_table(matched.where(isnotnull("defect")), quarantine).count()
        log.log(
            logging.WARNING if n_records else logging.INFO,
            "Quarantined %d records in %s",
            n_records,
            quarantine,
        )
        matched = matched.where(isnull("defect"))

    def extract_turns(parsed: Column) -> Column:
        def add_layout_branch(acc: Column, layout: Layout) -> Column:
            parts = [
                coalesce(part.turns(parsed), array().cast(_TURNS_SCHEMA))
                for part in layout.parts
            ]
            return when(col("layout") == layout.name, concat(*parts)).otherwise(acc)

        return reduce(add_layout_branch, layouts, lit(None).cast(_TURNS_SCHEMA))

    defect_error = raise_error(
        format_string(
            _UNREADABLE_RECORD_MESSAGE,
            col("conv_id").cast("string"),
            "defect",
            "fingerprint",
        )
    )
    record_variant = from_json(sanitize_text("record"), "variant", _JSON_PARSE_OPTIONS)
    parsed = when(isnotnull("defect"), defect_error).when(
        isnotnull("layout"), record_variant
    )
    exploded = matched.select(
        "conv_id",
        "record_no",
        posexplode(let(parsed, extract_turns)).alias("turn_no", "turn"),
    )
    return exploded.select("conv_id", "record_no", "turn_no", "turn.*")


def extract_field_paths(record: object) -> frozenset[str]:
    """Return all field paths in a parsed JSON value, using ``[]`` for list items."""
    paths, stack = set(), [("", record)]
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            fields = [
                (f"{path}.{name}" if path else name, item)
                for name, item in value.items()
            ]
            paths.update(name for name, _ in fields)
            stack += fields
        elif isinstance(value, list):
            stack += [(f"{path}[]", item) for item in value]
    return frozenset(paths)


def _ancestor_paths(path: str) -> list[str]:
    return [
        path[:index].rstrip("[]")
        for index, character in enumerate(path)
        if character == "."
    ]


def _build_layout_matcher(
    layouts: list[Layout], pinned: dict[str, str]
) -> Callable[[pa.Array], pa.Array]:
    @lru_cache(2**12)
    def resolve_layout(paths: frozenset[str]) -> tuple[str | None, ...]:
        fingerprint = xxh3_64_hexdigest(json.dumps(sorted(paths)).encode())
        if fingerprint in pinned:
            return fingerprint, pinned[fingerprint], None
        layout = next(
            (layout for layout in layouts if paths.issuperset(layout.required)), None
        )
        if layout is None:
            return fingerprint, None, "no layout"
        return (
            fingerprint,
            layout.name,
            next(
                (f"unmapped {json.dumps(path)}" for path in layout.unmapped(paths)),
                None,
            ),
        )

    decoder = json.JSONDecoder(
        object_pairs_hook=_reject_duplicate_keys, parse_constant=_raise_invalid_json
    )

    def match_record(text: str) -> tuple[str | None, ...]:
        try:
            record = decoder.decode(text)
        except (ValueError, RecursionError):
            record = None
        if isinstance(record, dict):
            return resolve_layout(extract_field_paths(record))
        return None, None, "not a JSON object" if text else None

    result_type = pa.struct(
        [(name, pa.string()) for name in ("fingerprint", "layout", "defect")]
    )
    return lambda texts: pa.array(map(match_record, python_values(texts)), result_type)


def _reject_duplicate_keys(fields: list[tuple[str, object]]) -> dict[str, object]:
    """Build a dict, raising on duplicate keys. Spark cannot parse such objects, so they must not match a layout."""
    record = dict(fields)
    return (
        record
        if len(record) == len(fields)
        else _raise_invalid_json("a repeated field")
    )


def _raise_invalid_json(what: str) -> None:
    raise ValueError(f"{what} is not JSON")


def _get_at_path(value: Column, path: str, data_type: str) -> Column:
    return try_variant_get(value, f"$.{path}" if path else "$", data_type)


def _get_text_at_path(value: Column, path: str) -> Column:
    """Extract the text at ``path``. List items along the path are joined with newlines and may be plain strings."""
    list_path, is_list, item_path = path.partition("[]")
    if not is_list:
        return _get_at_path(value, path, "string")
    items = _get_at_path(value, list_path, "array<variant>")

    def get_item_text(item: Column) -> Column:
        is_string = schema_of_variant(item) == "STRING"
        return coalesce(
            _get_text_at_path(item, item_path.removeprefix(".")),
            when(is_string, _get_text_at_path(item, "")),
        )

    return array_join(transform(items, get_item_text), "\n")


def _build_turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )
