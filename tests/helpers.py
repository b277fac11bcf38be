"""Result comparison helpers and single-machine reference implementations of the library's Spark computations."""

import csv
import hashlib
import math
import re
import unicodedata
from collections import Counter
from datetime import datetime
from itertools import groupby
from pathlib import Path

import duckdb
import numpy as np
import pytest

csv.field_size_limit(2**30)


def connect(tables_dir):
    """Return a DuckDB connection with a view for each Parquet table in ``tables_dir``."""
    connection = duckdb.connect()
    for path in Path(tables_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def sql_rows(tables_dir, query):
    with connect(tables_dir) as connection:
        return connection.sql(query).fetchall()


def collect_sorted(df):
    return sorted(map(tuple, df.collect()), key=_sort_key)


def row_multiset(df):
    return Counter(map(tuple, df.collect()))


def assert_same_rows(actual, expected, tolerance=1e-12):
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        if tuple(actual_row) != tuple(expected_row):
            approx_row = [
                (
                    pytest.approx(v, abs=tolerance, nan_ok=True)
                    if isinstance(v, float | list)
                    else v
                )
                for v in expected_row
            ]
            assert list(actual_row) == approx_row


def assert_matches_sql(df, tables_dir, query):
    """Assert that ``df`` matches the query's column names, types and rows. Timestamps are compared as naive UTC."""
    with connect(tables_dir) as connection:
        expected = connection.sql(query).to_arrow_table()
    actual = df.toArrow()
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(_arrow_rows(actual), _arrow_rows(expected))


def _column_types(table):
    return [
        (field.name, str(field.type).split("[")[0].split("<")[0])
        for field in table.schema
    ]


def _arrow_rows(table):
    rows = zip(*table.to_pydict().values(), strict=True)
    return [
        tuple(v.replace(tzinfo=None) if isinstance(v, datetime) else v for v in row)
        for row in rows
    ]


def _sort_key(row):
    return [
        (
            (0, 0)
            if v is None
            else (2, 0) if isinstance(v, float) and math.isnan(v) else (1, v)
        )
        for v in row
    ]


def read_csv_files(folder):
    """Return the records of each CSV file under ``folder`` in path order, parsed with Python's ``csv`` module."""
    records_by_file = []
    for path in sorted(Path(folder).rglob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records_by_file.append(list(csv.reader(file)))
    return records_by_file


def file_contents(folder):
    return {path: path.read_bytes() for path in Path(folder).rglob("part-*")}


def executed_plan(df):
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def with_read_counter(df):
    """Return an instrumented ``df`` and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def metric_values(df, node_pattern, metric):
    """Execute ``df`` and return ``metric`` for each plan node whose name and output columns match ``node_pattern``."""
    df.collect()
    pending = [df._jdf.queryExecution().executedPlan()]
    values = []
    while pending:
        node = pending.pop()
        if node.nodeName() == "AdaptiveSparkPlan" or node.nodeName().endswith(
            "QueryStage"
        ):
            pending.append(
                node.plan()
                if node.nodeName().endswith("QueryStage")
                else node.executedPlan()
            )
        elif re.match(node_pattern, f"{node.nodeName()} {node.output().mkString(' ')}"):
            values.append(node.metrics().apply(metric).value())
        pending += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return values


def hashed_vector(text, n_features=64):
    vector = np.zeros(n_features)
    for is_token, characters in groupby(
        (text or "").lower(), lambda c: unicodedata.category(c)[0] in "LN"
    ):
        if is_token:
            vector[
                int(hashlib.md5("".join(characters).encode()).hexdigest()[:8], 16)
                % n_features
            ] += 1
    return vector / (np.linalg.norm(vector) or 1)


def newton_fit(vectors, labels, c=1.0):
    """Fit L2-regularised logistic regression with Newton's method.

    Returns the intercept and weights that minimise ``c`` times the total log loss plus half the sum of squared weights.
    """
    x = np.column_stack([np.ones(len(labels)), np.array(vectors, dtype=float)])
    penalty = np.diag([0.0] + [1 / c] * (x.shape[1] - 1))
    coefs = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ coefs))
        step = np.linalg.solve(
            (x.T * p * (1 - p)) @ x + penalty,
            x.T @ (p - np.array(labels)) + penalty @ coefs,
        )
        coefs -= step
        if abs(step).max() < 1e-11:
            return coefs
    raise AssertionError("Newton's method did not converge")


def predict_probabilities(coefs, vectors):
    return 1 / (
        1
        + np.exp(-(coefs[0] + (np.array(vectors, dtype=float) * coefs[1:]).sum(axis=1)))
    )


def quality(labels, probabilities):
    """Return log loss, precision, recall and F1."""
    actual = np.array(labels) == 1
    predicted = probabilities > 0.5
    tp = (actual & predicted).sum()
    loss = -np.log(np.where(actual, probabilities, 1 - probabilities)).mean()
    return (
        loss,
        tp / max(predicted.sum(), 1),
        tp / max(actual.sum(), 1),
        2 * tp / max(actual.sum() + predicted.sum(), 1),
    )
