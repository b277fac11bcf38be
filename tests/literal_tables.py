"""Build standard tables from a few literal rows for tests with hand-computed results. All rows are synthetic."""

from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from claimsift.schemas import EVAL
from tests.awkward_tables import TIMESTAMP_TYPE, NEW_YEAR, reply_text

_NUMBER = pa.int64()
_TEXT = pa.string()
_SHARE = pa.float64()
_SMALL = pa.int32()
_SCHEMAS = {
    "patent_claims": dict(
        id=_NUMBER,
        y02a=_SMALL,
        y02c=_SHARE,
        applicant_id=_NUMBER,
        published_at=TIMESTAMP_TYPE,
        text=_TEXT,
    ),
    "working_claims": dict(id=_NUMBER, text=_TEXT, is_green_silver=_SMALL, split=_TEXT),
    "claim_vectors": dict(id=_NUMBER, embedding=pa.list_(pa.float32())),
    "claim_scores": dict(
        id=_NUMBER,
        p_green=_SHARE,
        run_id=_NUMBER,
        split=_TEXT,
        scored_at=TIMESTAMP_TYPE,
    ),
    "review_queue": dict(
        doc_id=_NUMBER, p_green=_SHARE, queue_id=_NUMBER, human_label_is_green=_TEXT
    ),
    "queue_files": dict(file_id=_NUMBER, csv_text=_TEXT),
    "judge_replies": dict(
        reply_id=_NUMBER,
        doc_id=_NUMBER,
        replied_at=TIMESTAMP_TYPE,
        raw_response=_TEXT,
        error=_TEXT,
    ),
}


def write_literal_tables(folder, **tables):
    for name, rows in tables.items():
        records = [dict(zip(_SCHEMAS[name], row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(_SCHEMAS[name])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def claim(claim_id, y02a, y02c=0.0, applicant=None, at=None, text=None):
    return claim_id, y02a, y02c, applicant, at, text


def score(claim_id, p_green, run=1, split=EVAL, minute=0):
    return claim_id, p_green, run, split, NEW_YEAR + timedelta(minutes=minute)


def queued(claim_id, p_green=0.5, queue=1, cell=None):
    return claim_id, p_green, queue, cell


def reply(
    reply_id,
    claim_id,
    label="1",
    minute=0,
    confidence="high",
    rationale='"fine"',
    error=None,
):
    response = reply_text(label, f'"{confidence}"', rationale)
    return reply_id, claim_id, NEW_YEAR + timedelta(minutes=minute), response, error
