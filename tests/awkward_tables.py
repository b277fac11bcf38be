"""Small standard tables that satisfy only the documented guarantees and cover as many edge cases as possible.

All claims, replies and malformed files are synthetic. Most tables are skewed: one group of duplicates or one hot key
accounts for about a third of the rows.
"""

import csv
import io
import json
import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
NEW_YEAR = datetime(2025, 1, 1, tzinfo=UTC)
IDS = [-7, 0, 2**62, *range(100, 700, 2)]
HOT_ID = 100
RUN_TYPES = [
    "baseline",
    "baseline ",
    "Baseline",
    'retry, "tuned"',
    "two\nlines",
    "run_type",
    "",
    "baseline",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    "  ",
    "NA",
    "null",
    "007",
    "#1 first",
    '"',
    '""',
    'a \\"quoted\\" word, then a backslash\\',
    " padded\t",
    "one\ntwo\r\nthree\rfour\n",
    "{text} {0} 100% $1",
    "SOLAR  Panel\r\non a roof",
    "snake_case fac\N{COMBINING CEDILLA}ade ÄÖÜ 装置 CO₂ \N{MATHEMATICAL ITALIC SMALL ALPHA}",
    "long " * 7_000 + "wind",
]
GREEN_WORDS = "solar wind battery recycled hybrid turbine".split()
OTHER_WORDS = "cache parser valve hinge display gear".split()

# Maps each label's raw JSON to its expected parsed value, or None if the label is invalid.
LABELS = {
    "0": 0,
    "1": 1,
    '"1"': 1,
    '"007"': 7,
    "1.0": 1,
    "1e0": 1,
    "true": 1,
    "false": 0,
    "7": 7,
    "-1": -1,
    "2147483647": 2147483647,
    "2147483648": None,
    "1.5": None,
    '"yes"': None,
    '"1.0"': None,
    '"true"': None,
    '" 1"': None,
    '""': None,
    "null": None,
    "[1]": None,
    '{"value": 1}': None,
}


def reply_text(label="1", confidence='"high"', rationale='"fine"'):
    return f'{{"llm_green_suggested": {label}, "llm_confidence": {confidence}, "llm_rationale": {rationale}}}'


NON_OBJECT_REPLIES = [
    None,
    "",
    " ",
    "null",
    "3",
    '"text"',
    "It is green.",
    reply_text()[:-5],
    f"```json\n{reply_text()}\n```",
    f"[{reply_text()}]",
    f"{reply_text()} Hope this helps!",
    f"{reply_text()}{reply_text()}",
    f"{reply_text()},{reply_text()}",
    f"{reply_text()}]",
    reply_text().replace('"', "'"),
]


def write_edge_case_tables(folder):
    rng = random.Random(7)
    claims = [_make_claim(rng, claim_id) for claim_id in IDS]
    tables = {
        "patent_claims": _table(
            rng, claims, _CLAIM_TYPES, hot=claims[IDS.index(HOT_ID)]
        ),
        "working_claims": _make_working_claims(rng, claims),
        "claim_vectors": _make_claim_vectors(rng, claims),
        "saved_models": _make_saved_models(rng),
        "scoring_runs": _make_scoring_runs(),
        "claim_scores": _make_claim_scores(rng),
        "evaluation_log": _make_evaluation_log(),
        "review_queue": _make_review_queue(rng),
        "queue_files": _make_queue_files(rng),
        "judge_replies": _make_judge_replies(rng),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")


_CLAIM_TYPES = {
    "id": pa.int64(),
    "source_split": pa.string(),
    "applicant_id": pa.int64(),
    "published_at": TIMESTAMP_TYPE,
    "text": pa.string(),
    "f02d": pa.int32(),
    "y02a": pa.int32(),
    "y02b": pa.int32(),
    "y02c": pa.float64(),
    "y02d": pa.bool_(),
    "y02e": pa.int32(),
    "y02p": pa.int32(),
    "y02t": pa.int32(),
    "y02w": pa.float64(),
    "y04s": pa.int32(),
}


def _table(rng, rows, column_types, hot):
    rows = rows + rng.sample(rows, len(rows) // 10) + [hot] * (len(rows) // 2)
    rng.shuffle(rows)
    return pa.Table.from_pylist(rows, pa.schema(column_types))


def _infer_types(rows):
    return {name: pa.array([row[name] for row in rows]).type for name in rows[0]}


def _random_time_near_new_year(rng):
    return NEW_YEAR + timedelta(
        minutes=30 * rng.randint(-8, 8), microseconds=rng.choice([0, 0, 0, 1, -1])
    )


def _make_claim(rng, claim_id):
    is_green = rng.random() < 0.35
    words = rng.choices(
        GREEN_WORDS + OTHER_WORDS,
        [3 if is_green else 1] * 6 + [2] * 6,
        k=rng.randint(3, 12),
    )
    return {
        "id": claim_id,
        "source_split": (
            "train"
            if claim_id == HOT_ID
            else rng.choice(["train"] * 6 + ["test", "Train", "train "])
        ),
        "applicant_id": rng.choice([None, 1, 1, 1, 1, 1, 2, claim_id]),
        "published_at": rng.choice(
            [None, _random_time_near_new_year(rng), _random_time_near_new_year(rng)]
        ),
        "text": (
            rng.choice(EDGE_CASE_TEXTS)
            if claim_id != HOT_ID and rng.random() < 0.2
            else " ".join(words)
        ),
        "f02d": 1,
        "y02a": int(is_green),
        "y02b": rng.choice([0] * 12 + [None, -1, 1]),
        "y02c": rng.choice([0.0] * 12 + [None, math.nan, 0.5, -0.5]),
        "y02d": rng.choice([False] * 12 + [None, True]),
        "y02e": rng.choice([0] * 20 + [2, -1]),
        "y02p": 0,
        "y02t": None,
        "y02w": math.nan,
        "y04s": rng.randint(0, 1),
    }


def _make_working_claims(rng, claims):
    orphan_claims = [
        {"id": claim_id, "text": "solar wind", "y02a": 1}
        for claim_id in (101, 103, 105)
    ]
    rows = [
        {
            "id": claim["id"],
            "text": claim["text"],
            "is_green_silver": claim["y02a"],
            "split": split,
        }
        for claim in claims[:280] + orphan_claims
        for split, fraction in [
            ("train_silver", 0.6),
            ("eval_silver", 0.3),
            ("pool_unlabeled", 0.5),
        ]
        if claim["id"] == HOT_ID or rng.random() < fraction
    ]
    column_types = {
        "id": pa.int64(),
        "text": pa.string(),
        "is_green_silver": pa.int32(),
        "split": pa.string(),
    }
    return _table(
        rng, rows, column_types, hot=next(row for row in rows if row["id"] == HOT_ID)
    )


def _make_claim_vectors(rng, claims):
    edge_case_vectors = [None, [], [1.0] * 63, [1.0] * 65, [0.0] * 64]
    edge_case_vectors += [
        [invalid_value, *[0.5] * 63]
        for invalid_value in (None, math.nan, math.inf, -math.inf)
    ]
    ids = [claim["id"] for claim in claims[:290]] + [101, 103, 999]
    vectors = [
        [rng.gauss(0.05 * claim["y02a"], 0.25) for _ in range(64)]
        for claim in claims[: len(ids)]
    ]
    vectors[10 : 10 + len(edge_case_vectors)] = edge_case_vectors
    return pa.table(
        {
            "id": pa.array(ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        }
    )


def _make_saved_models(rng):
    weights = [rng.gauss(0.1, 0.1) for _ in range(64)]
    return pa.table(
        {
            "model_id": [5, 2**40, 3, 4],
            "intercept": [-0.1, -0.1, 0.0, 900.0],
            "weights": [weights] * 2 + [[0.0] * 64] * 2,
        }
    )


def _make_scoring_runs():
    start_times = [
        NEW_YEAR - timedelta(microseconds=1),
        datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
        *[NEW_YEAR] * 6,
    ]
    return pa.table(
        {
            "run_id": range(1, 9),
            "run_type": RUN_TYPES,
            "started_at": pa.array(start_times, TIMESTAMP_TYPE),
        }
    )


def _make_claim_scores(rng):
    edge_case_scores = [None, math.nan, math.inf, -0.1, 1.1, 0.0, 0.5, 1.0, 0.25, 0.75]
    rows = [
        {
            "id": claim_id,
            "run_id": run_id,
            "split": rng.choice(["eval_silver", "pool_unlabeled", "pool_unlabeled"]),
            "p_green": rng.choice(
                [
                    rng.choice(edge_case_scores),
                    round(rng.random(), 1),
                    rng.random(),
                    rng.random(),
                ]
            ),
            "scored_at": _random_time_near_new_year(rng),
        }
        for run_id, fraction in [
            (1, 1.0),
            (2, 0.5),
            (3, 0.2),
            (4, 0.01),
            (7, 0.1),
            (8, 0.1),
            (99, 0.1),
        ]
        for claim_id in [*IDS, 101, 103]
        if rng.random() < fraction
    ]
    return _table(
        rng,
        rows,
        _infer_types(rows),
        hot=next(row for row in rows if row["p_green"] == 0.5),
    )


def _make_evaluation_log():
    metrics = [0.0, 0.0001, 0.7812, 1.0] * 4
    columns = dict.fromkeys(["precision_score", "recall_score", "f1_score"], metrics)
    return pa.table(
        {
            "logged_at": ["2024-05-01 10:00:00"] * 16,
            "run_type": RUN_TYPES * 2,
            **columns,
        }
    )


def _make_review_queue(rng):
    rows = []
    for _ in range(150):
        p_green = rng.choice(
            [None, math.nan, 0.5, 1.5, 1e-300, rng.random(), rng.random(), rng.random()]
        )
        rows.append(
            {
                "doc_id": rng.choice(
                    [HOT_ID, rng.choice(IDS[:70]), rng.choice(IDS[:70])]
                ),
                "text": rng.choice(
                    [rng.choice(EDGE_CASE_TEXTS), "x" * rng.randint(1, 60)]
                ),
                "p_green": p_green,
                "u": None if p_green is None else 1 - 2 * abs(p_green - 0.5),
                "human_label_is_green": rng.choice([None, "", "1.0", "007", " 0"]),
                "human_notes": rng.choice(
                    [None, "", "ask\nagain", 'says "efficient" ']
                ),
                "queue_id": rng.choice([1, 1, 2, 3, 2**40]),
                "queued_at": _random_time_near_new_year(rng),
            }
        )
    return _table(
        rng,
        rows,
        _infer_types(rows),
        hot=next(row for row in rows if (row["text"] or "").startswith("x")),
    )


def _make_queue_files(rng):
    header = "doc_id,text,p_green,u,human_label_is_green,human_notes"

    def render_csv(**dialect):
        buffer = io.StringIO()
        records = [
            [doc_id, text, rng.random(), 1e-7, "", "NA"]
            for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        ]
        csv.writer(buffer, **dialect).writerows(records)
        return buffer.getvalue()

    csv_texts = [
        None,
        "",
        header,
        f"{header}\r\n{render_csv()}",
        f"\N{BYTE ORDER MARK}\n\r\n{header}\n\n{render_csv(quoting=csv.QUOTE_ALL, lineterminator='\n\n')}",
        f'{header}\n1,a,.5,5.,,\n1,a,.5,5.,,\n007,5" pipe,"0,5",NaN, ,\n2,b,-1E+3, 1,"",last',
        f'{header}\n1,few\n2,a,1,1,,,many\n,a,1,1,,\n2.0000E+10,a,1,1,,\n-1,a,1,1,,\n{2**63},a,1,1,,\n \n""\n',
        f'{header}\n{2**63 - 1},good,1,1,,\n2,a,1,1,,"cut off ""here""\n3,swallowed,1,1,,\n',
    ]
    ids = range(len(csv_texts))
    return pa.table(
        {
            "file_id": ids,
            "file_name": [f"{file_id}.csv" for file_id in ids],
            "csv_text": csv_texts,
        }
    )


def _make_judge_replies(rng):
    rationales = [
        'It says "SOLAR" and "wind  gear".',
        'Says "" and "cache" and "hinge',
        "",
        'A " " or "ÄÖÜ", "äöü"',
    ]
    rows = []
    for reply_id in rng.sample(range(1_000), 400):
        label = rng.choice(["0", "1", rng.choice(list(LABELS))])
        confidence = rng.choice(
            ['"low"', '"medium"', '"high"'] * 4 + ['"High"', '"certain"', "null"]
        )
        rationale = rng.choice([*map(json.dumps, rationales * 3), "3", '["a"]'])
        rows.append(
            {
                "reply_id": reply_id,
                "doc_id": rng.choice(
                    [HOT_ID, rng.choice(IDS[10:120]), rng.choice([*IDS[10:120], 101])]
                ),
                "replied_at": _random_time_near_new_year(rng),
                "raw_response": (
                    rng.choice(NON_OBJECT_REPLIES)
                    if rng.random() < 0.15
                    else reply_text(label, confidence, rationale)
                ),
                "error": rng.choice(
                    [None] * 14 + ["timeout", "", 'status 500: "stopped"\nretry']
                ),
            }
        )
    return _table(rng, rows, _infer_types(rows), hot=rows[0])
