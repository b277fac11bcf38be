"""All conversations in these tests are synthetic."""

import json
import random
import re
from hashlib import sha256
from itertools import batched

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, repeat, spark_partition_id, struct

from claimsift.llm import chat_format
from claimsift.llm.chat_format import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    compute_conversation_digests,
    format_conversations,
    format_records,
)
from claimsift.llm.chat_layouts import (
    Fields,
    Layout,
    to_json_record,
    canonical_turns,
    count_records_by_layout,
    match_layouts,
)
from claimsift.llm.queries import chat_round_trip
from claimsift.runtime.session import session_settings
from claimsift.runtime.workspace import stored
from tests.helpers import with_read_counter, executed_plan, collect_sorted, sql_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, with_clashing_columns

TURN_FIELDS = "conv_id long, record_no long, turn_no int, role string, text string"
EXCHANGE = [("user", "Hi"), ("assistant", "Hello")]
MESSAGES = [{"role": role, "content": text} for role, text in EXCHANGE]
RECORDS = [
    ({"messages": MESSAGES, "id": 1}, EXCHANGE),
    (
        {
            "messages": [
                {"role": "user", "content": [{"text": "a"}, {"text": "b"}]},
                {"role": None, "content": None},
            ]
        },
        [("user", "a\nb"), ("", "")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Hello"},
            ]
        },
        EXCHANGE,
    ),
    (
        {"instruction": "Add", "input": "1 2", "output": 3},
        [("user", "Add\n\n1 2"), ("assistant", "3")],
    ),
    ({"instruction": "Hi", "input": "", "output": "Hello"}, EXCHANGE),
    (
        {"system": "Be brief", "prompt": "Hi", "completion": "Hello"},
        [("system", "Be brief"), *EXCHANGE],
    ),
    ({"prompt": "Hi", "completion": None}, [("user", "Hi"), ("assistant", "")]),
    ({"prompt": "Hi"}, EXCHANGE[:1]),
    (
        {"question": "Hi", "answer": "Hello", "meta": {"tags": [{"name": "x"}]}},
        EXCHANGE,
    ),
    ({"role": "tool", "text": "42"}, [("tool", "42")]),
    ({"conversations": MESSAGES}, EXCHANGE),
    ({"data": {"messages": MESSAGES}}, EXCHANGE),
    (
        {
            "messages": [
                {"role": "human", "content": ["Hi"]},
                {"role": "gpt", "content": "Hello"},
            ]
        },
        EXCHANGE,
    ),
    ({"prompt": "Hi", "output": "Hello"}, EXCHANGE),
    ({"instruction": "Hi", "answer": "Hello", "rating": 5}, EXCHANGE),
    ({"prompt": MESSAGES[:1], "completion": "Hello"}, EXCHANGE),
    ({"prompt": MESSAGES[:1], "completion": MESSAGES[1:]}, EXCHANGE),
    ({"prompt": ["a", "b"], "id": 3}, [("user", "a\nb")]),
]
UNPARSABLE_RECORDS = [
    None,
    "",
    "[1]",
    '{"prompt": "cut',
    '{"prompt": "a", "prompt": "b"}',
    '{"prompt": NaN}',
]
INVALID_RECORDS = [
    ({"title": "no chat"}, "no layout"),
    ({"messages": []}, "no layout"),
    ({"prompt": "Hi", "solution": "Hello"}, 'unmapped "solution"'),
    ({"prompt": {"en": "Hi"}, "completion": "Hello"}, 'unmapped "prompt.en"'),
    ({"prompt": "Hi", "completion": MESSAGES[1:]}, 'unmapped "completion[].content"'),
    ({"messages": MESSAGES[:1], "response": "Hello"}, 'unmapped "response"'),
    (
        {"messages": [{"role": "assistant", "content": None, "tool_calls": []}]},
        'unmapped "messages[].tool_calls"',
    ),
]


def make_records_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "conv_id long, record string")


def expected_digests(conv_id, turns):
    content = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    masked = "".join(text or "" for role, text in turns if role == "assistant")
    return (
        conv_id,
        len(turns),
        sha256(content.encode()).hexdigest(),
        len(masked),
        sha256(masked.encode()).hexdigest(),
    )


def collect_digests(formatted, template=DEFAULT_TEMPLATE):
    return collect_sorted(
        compute_conversation_digests(formatted, template).drop("formatted_chars")
    )


def test_all_layouts_convert_to_canonical_turns(spark):
    records = make_records_df(
        spark, [json.dumps(record) for record, _ in RECORDS] + [None, ""]
    )
    actual = canonical_turns(
        with_clashing_columns(records, "layout", "fingerprint", "role", "turn")
    )
    expected = [
        (n, 0, turn_no, *turn)
        for n, (_, turns) in enumerate(RECORDS)
        for turn_no, turn in enumerate(turns)
    ]
    assert collect_sorted(actual) == expected


def test_invalid_records_raise_or_are_quarantined(spark, tmp_path, caplog):
    defects = {json.dumps(record): defect for record, defect in INVALID_RECORDS}
    defects |= dict.fromkeys(filter(None, UNPARSABLE_RECORDS), "not a JSON object")
    records = make_records_df(spark, ['{"prompt": "Hi"}', *defects])
    with pytest.raises(PySparkException, match="cannot be read whole"):
        canonical_turns(records).collect()
    assert collect_sorted(canonical_turns(records, quarantine=tmp_path)) == [
        (0, 0, 0, "user", "Hi")
    ]
    assert (
        dict(spark.read.parquet(str(tmp_path)).select("record", "defect").collect())
        == defects
    )
    assert f"Quarantined {len(defects)} records" in caplog.text


def test_very_long_text_is_preserved(spark):
    record = to_json_record(
        repeat(col("id").cast("string"), 21_000_000).alias("prompt")
    )
    turns = canonical_turns(
        spark.range(1).select(col("id").alias("conv_id"), record.alias("record"))
    )
    assert collect_sorted(turns.select(F.length("text"))) == [(21_000_000,)]


def test_fingerprint_depends_only_on_field_paths(spark):
    texts = [
        '{"a": [{"b": 1}], "c": 2}',
        '{"c": "x", "a": [{"b": null}, {}]}',
        '{"a": {"b": 1}, "c": 2}',
        *UNPARSABLE_RECORDS,
    ]
    first, reordered, non_array, *unparsable = [
        row[2] for row in collect_sorted(match_layouts(make_records_df(spark, texts)))
    ]
    assert first == reordered != non_array
    assert set(unparsable) == {None}
    assert sorted(
        row.n_records
        for row in count_records_by_layout(make_records_df(spark, texts)).collect()
    ) == [1, 2, 2, 4]


def test_pinned_fingerprint_selects_its_layout(spark):
    records = spark.createDataFrame(
        [(1, "q", "r")], "conv_id long, ask string, tell string"
    )
    records = records.withColumn(
        "record", to_json_record("ask", struct("tell").alias("reply"))
    )
    layouts = [
        Layout("asked", ("ask",), (Fields("user", ("ask",)),)),
        Layout("told", ("missing",), (Fields("assistant", ("reply.tell",)),)),
    ]
    pinned = {match_layouts(records, layouts=layouts).first().fingerprint: "told"}
    assert collect_sorted(canonical_turns(records, layouts=layouts)) == [
        (1, 0, 0, "user", "q")
    ]
    assert collect_sorted(canonical_turns(records, layouts=layouts, pinned=pinned)) == [
        (1, 0, 0, "assistant", "r")
    ]
    with pytest.raises(ValueError, match="no layout told"):
        match_layouts(records, pinned=pinned)


def test_template_delimits_turns_and_loss_spans_cover_assistant_text(spark):
    rows = [
        (1, 0, 1, "assistant", r"\ a</turn> <\turn>"),
        (1, 0, 0, "user", "1 < 2 \N{SEEDLING}"),
    ]
    [row] = format_conversations(spark.createDataFrame(rows, TURN_FIELDS)).collect()
    answer = r"\ a<\/turn> <\\turn>"
    assert (
        row.formatted
        == f"<turn>user<says>1 < 2 \N{SEEDLING}</turn>\n<turn>assistant<says>{answer}</turn>\n"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == [answer]


@pytest.mark.parametrize(
    "template", [DEFAULT_TEMPLATE, ChatTemplate("[|start.]", "[$]", "[|end]")]
)
def test_arbitrary_roles_and_texts_round_trip(spark, template):
    rng = random.Random(5)
    fragments = [
        template.start,
        template.body,
        template.end,
        template.end[0],
        template.end[1:],
        "\\",
        "\n",
        "$1",
        "a",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(400)
    ]
    turns = [
        (
            rng.choice(
                ["user", "assistant", "assistant", None, rng.choice(texts[20:])]
            ),
            text,
        )
        for text in texts
    ]
    turns_df = spark.createDataFrame(
        [(n % 40, n, 0, *turn) for n, turn in enumerate(turns)], TURN_FIELDS
    )
    formatted = format_conversations(
        with_clashing_columns(turns_df, "head", "at", "formatted"), template
    )
    assert collect_digests(formatted, template) == [
        expected_digests(n, turns[n::40]) for n in range(40)
    ]


def test_parse_skips_unclosed_turns_and_handles_many_marker_characters(spark):
    cases = {
        "<turn>a<says>b</turn>\n<turn>c<says>cut off": [("a", "b")],
        "x</turn><turn>a<turn>b<says></turn></turn>": [("a<turn>b", "")],
        f"<turn><says>{'<\n' * 200_000}</turn>": [("", "<\n" * 200_000)],
        "": [],
        None: None,
    }
    texts = make_records_df(spark, cases)
    parsed = collect_sorted(
        texts.select("conv_id", DEFAULT_TEMPLATE.parse(col("record")))
    )
    assert parsed == list(enumerate(cases.values()))


def test_text_without_marker_prefix_skips_regexp_replace(spark):
    text = col("record")
    result = make_records_df(spark, ["plain", None]).select(
        DEFAULT_TEMPLATE.escape(text), DEFAULT_TEMPLATE.unescape(text)
    )
    assert collect_sorted(result) == [(None, None), ("plain", "plain")]
    assert (
        len(
            re.findall(
                r"WHEN Contains\([^()]*\) THEN regexp_replace", executed_plan(result)
            )
        )
        == 2
    )


def test_turn_order_is_deterministic_with_ties_duplicates_and_nulls(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "assistant", "z"),
        (None, 1, "user", "a"),
    ]
    rows += [(None, 1, "user", "a"), (None, -5_000, "system", "first")]
    formatted = format_conversations(
        spark.createDataFrame([(*row[:2], 0, *row[2:]) for row in rows], TURN_FIELDS)
    )
    ordered = [
        ("system", "first"),
        ("assistant", "z"),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert collect_digests(formatted) == [expected_digests(None, ordered)]


def test_short_conversation_yields_one_row_regardless_of_record_numbers(spark):
    record_nos = [-(2**63), 1_023, 1_024, 1_700_000_000_000, None]
    formatted = format_conversations(
        spark.createDataFrame(
            [(1, n, 0, "user", str(n)) for n in record_nos], TURN_FIELDS
        )
    )
    assert [row.formatted for row in formatted.collect()] == [
        "".join(f"<turn>user<says>{n}</turn>\n" for n in record_nos)
    ]
    assert executed_plan(formatted).count("Exchange") == 1


@pytest.mark.parametrize("is_numbered", [True, False])
def test_large_conversation_is_split_into_bounded_parts_across_partitions(
    spark, is_numbered
):
    turns = [
        (["user", "assistant"][n % 2], f"turn {n if n % 3 else 0}")
        for n in range(3_000)
    ]
    rows = [
        (7, n if is_numbered else None, 0, *turn) for n, turn in enumerate(turns)
    ] + [(8, 0, 0, "user", "Hi")]
    formatted = format_conversations(
        spark.createDataFrame(rows, TURN_FIELDS), chars_per_part=1_000
    )
    ordered = turns if is_numbered else sorted(turns)
    assert collect_digests(stored(formatted)) == [
        expected_digests(7, ordered),
        expected_digests(8, EXCHANGE[:1]),
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        parts = formatted.select(F.length("formatted"), spark_partition_id()).collect()
    assert (
        max(length for length, _ in parts) < 1_100
        and len({partition_id for _, partition_id in parts}) > 4
    )
    assert re.search(
        r"windowspecdefinition\(conv_id#\d+L, _slice#", executed_plan(formatted)
    )


def test_chat_round_trip(spark, sample_tables):
    query = "SELECT conv_id, list((role, text) ORDER BY turn, role, text) FROM conversations GROUP BY 1 ORDER BY 1"
    conversations = sql_rows(sample_tables, query)
    records = []
    for conv_id, turns in conversations:
        name, role, text = [
            ("messages", "role", "content"),
            ("conversations", "from", "value"),
        ][conv_id % 2]
        for record_no, batch in enumerate(batched(turns, 3)):
            records.append(
                (
                    conv_id,
                    record_no,
                    json.dumps(
                        {name: [{role: turn[0], text: turn[1]} for turn in batch]}
                    ),
                )
            )
    digests = chat_round_trip(
        spark.createDataFrame(records, "conv_id long, turn int, record string")
    )
    assert collect_sorted(digests.drop("formatted_chars")) == [
        expected_digests(*conv) for conv in conversations
    ]


def test_short_conversation_records_are_converted_once(spark, monkeypatch):
    counters = []

    def spy_canonical_turns(records, **options):
        records, reads = with_read_counter(records)
        counters.append(reads)
        return canonical_turns(records, **options)

    monkeypatch.setattr(chat_format, "canonical_turns", spy_canonical_turns)
    records = make_records_df(
        spark, [json.dumps(record) for record, _ in RECORDS]
    ).withColumn("turn", lit(0))
    assert chat_round_trip(records).count() == len(RECORDS)
    assert sum(reads.value for reads in counters) == len(RECORDS)


def test_format_records_yields_same_parts_as_format_conversations(spark):
    # Worst case for size expansion during formatting.
    padded = json.dumps({"messages": [MESSAGES[0], *[0] * 88]}, separators=(",", ":"))
    rows = [(None, None, json.dumps(record)) for record, _ in RECORDS * 3] + [
        (1, 0, padded)
    ]
    rows += [
        (2, 0, json.dumps({"prompt": "x" * 500})),
        (3, 0, None),
        (4, 0, ""),
        (5, 0, None),
    ]
    rows += [(5, None, '{"prompt": "Hi"}')] * 2
    records = spark.createDataFrame(rows, "conv_id long, turn int, record string")
    expected = collect_sorted(
        format_conversations(
            canonical_turns(records, order="turn"), chars_per_part=1_700
        )
    )
    assert [row[0] for row in expected] == [None, None, 1, 1, 2, 5]
    assert (
        collect_sorted(
            format_records(with_clashing_columns(records, "n_bytes"), "turn", 1_700)
        )
        == expected
    )


def test_empty_input_returns_no_conversations(spark):
    assert (
        collect_digests(
            format_conversations(canonical_turns(make_records_df(spark, [])))
        )
        == []
    )
    assert collect_digests(format_records(make_records_df(spark, []))) == []


@pytest.mark.parametrize(
    "markers",
    [("<a>", "<b>", "[c]"), ("<a<", "<b>", "<c>"), ("<a", "<ab", "<c"), ("", "", "")],
)
def test_rejects_markers_vulnerable_to_injection(markers):
    with pytest.raises(ValueError, match="markers must"):
        ChatTemplate(*markers)
