"""Metrics and ground-truth labels for evaluating models on a holdout period."""

from __future__ import annotations

import numpy as np
import pandas as pd

from basketcast.operators.pairs import PAIR_KEYS
from tests import samples
from tests.compare import query_indexed
from tests.samples import LAST_DAY, line


def auc(scores: pd.Series, labels: pd.Series) -> float:
    n_positives = labels.sum()
    u_statistic = scores.rank()[labels == 1].sum() - n_positives * (n_positives + 1) / 2
    return u_statistic / (n_positives * (len(labels) - n_positives))


def log_loss(scores, labels) -> float:
    return -np.log(np.where(labels == 1, scores, 1 - scores)).mean()


def get_known_pairs(data_dir: str, days_back: int) -> pd.DataFrame:
    """Return purchase-day counts and labels for household-commodity pairs seen by the cutoff.

    The cutoff is ``days_back`` days before the last day in the data.
    """
    sql = f"""
        WITH aged AS (
            SELECT *, last_day - {days_back} - day AS age
            FROM lines LEFT JOIN product USING (product_id), calendar
        )
        SELECT
            household_key, commodity_desc,
            count(DISTINCT day) FILTER (age BETWEEN 0 AND 29) AS days_cmd_30d,
            count(DISTINCT day) FILTER (age BETWEEN 0 AND 59) AS days_cmd_60d,
            count(DISTINCT day) FILTER (age BETWEEN 0 AND 89) AS days_cmd_90d,
            count(DISTINCT day) FILTER (age BETWEEN 335 AND 364) AS days_cmd_1yr,
            max(days_90d) AS days_90d,
            max(if(age BETWEEN -30 AND -1, 1, 0)) AS purchased
        FROM aged
        JOIN (
            SELECT household_key, count(DISTINCT day) FILTER (age BETWEEN 0 AND 89) AS days_90d
            FROM aged GROUP BY ALL
        ) USING (household_key)
        WHERE commodity_desc IS NOT NULL
        GROUP BY ALL HAVING max(age) >= 0
    """
    return query_indexed(data_dir, sql, PAIR_KEYS)


def write_tables_with_altered_holdout(output_dir, holdout_days: int) -> str:
    """Write the edge-case tables with different purchases and no redemptions in the holdout."""
    tables = samples.make_edge_case_tables()
    for name in ("transaction_data", "coupon_redempt"):
        tables[name] = [
            row
            for row in tables[name]
            if (row.get("day") or 0) <= LAST_DAY - holdout_days
        ]
    tables["transaction_data"] += [
        line(LAST_DAY, 2),
        line(LAST_DAY + 1 - holdout_days, 500),
    ]
    return samples.write_tables(output_dir, **tables)
