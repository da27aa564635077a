"""Reference computations for the model tests, implemented without Spark."""

import pandas as pd

from tests.comparison import run_reference_sql
from txnrisk.queries.definitions import IS_COMPLETE
from txnrisk.queries.layers import SILVER_SQL


def usable_payments(data_dir: str) -> pd.DataFrame:
    """Return the rows eligible for training, with their features and class weight."""
    condition = f"class_label IN (0, 1) AND amount > -1 AND {IS_COMPLETE}"
    payments = run_reference_sql(
        f"FROM ({SILVER_SQL}) WHERE {condition}", data_dir
    ).to_pandas()
    return payments.rename(columns={"class_weight": "weight"})


def auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute the area under the ROC curve from the score ranks of the fraud rows."""
    fraud_ranks = scores.rank()[labels == 1]
    return (fraud_ranks.mean() - (len(fraud_ranks) + 1) / 2) / (
        len(scores) - len(fraud_ranks)
    )
