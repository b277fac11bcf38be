"""Active learning: alternate training and triage, adding the most uncertain pool claims to the training set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from claimsift.operators.classifier import fit_classifier, predict_probability
from claimsift.operators.copies import N_COPIES
from claimsift.operators.joins import broadcast_if_small
from claimsift.operators.review import top_uncertain, with_uncertainty
from claimsift.operators.working_set import filter_split
from claimsift.runtime.locations import PathLike
from claimsift.runtime.workspace import cached
from claimsift.schemas import POOL, QUEUE_SIZE, TRAIN
from claimsift.sources.versioned import VersionedTable


def run_active_learning(
    examples: DataFrame, picks_path: PathLike, turns: int = 3, k: int = QUEUE_SIZE
) -> DataFrame:
    """Fit a classifier, move the ``k`` most uncertain pool claims and their labels to the training set, and repeat.

    Returns each selected claim with its ``round_no`` and its ``p_green`` and ``u`` from that round. Selections are
    saved after every round, and a restart resumes from the first incomplete round.
    """
    if turns < 1:
        raise ValueError(f"there must be at least one turn, not {turns}")
    picks_table = VersionedTable(examples.sparkSession, picks_path)
    with cached(examples.where(col("split").isin(TRAIN, POOL))) as df:
        for round_no in range(max(picks_table.numbers(), default=0) + 1, turns + 1):
            train, pool = filter_split(df, TRAIN), filter_split(df, POOL)
            selected = picks_table.read()
            if selected is not None:
                train = train.unionByName(selected.select(*train.columns))
                pool = pool.join(
                    broadcast_if_small(selected.select("id"), k * round_no),
                    "id",
                    "left_anti",
                )
            scored = with_uncertainty(
                predict_probability(pool, fit_classifier(train, weight=N_COPIES))
            )
            training_cols = {N_COPIES: lit(1).cast("bigint"), "round_no": lit(round_no)}
            picks_table.append(
                top_uncertain(scored, k=k).withColumns(training_cols), round_no
            )
    return picks_table.read(before=turns + 1).select("id", "round_no", "p_green", "u")
