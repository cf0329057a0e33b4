"""Dense, in-memory ridge regression, used as a reference implementation in tests."""

from typing import NamedTuple

import numpy as np
import pandas as pd

from tests.support import run_sql
from timepoint.plans.shared_sql import CALENDAR_FEATURES
from timepoint.regression.features import LATENESS_FEATURES as SPEC


def load_usable_calls(data_dir: str) -> pd.DataFrame:
    """Load the labelled stop calls with no missing numeric inputs, ordered by ``row_id``."""
    calls = run_sql(
        f"SELECT *, {CALENDAR_FEATURES} FROM labelled_stops ORDER BY row_id", data_dir
    ).to_pandas()
    return calls.dropna(subset=[SPEC.ordinal, *SPEC.scaled, SPEC.label]).set_index(
        "row_id"
    )


def build_design_matrix(
    train_df: pd.DataFrame, df: pd.DataFrame, onehot: tuple = SPEC.onehot
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``df`` with encoders fitted on ``train_df``; return the dense matrix and each feature's input column."""
    features = []
    for name in onehot:
        levels = sorted(
            set(train_df[name]), key=lambda level: (level is None, level or "")
        )
        features += [(name, df[name].to_numpy() == level) for level in levels[1:]]
    ordinal_codes = {
        value: code for code, value in enumerate(sorted(set(train_df[SPEC.ordinal])))
    }
    features.append((SPEC.ordinal, df[SPEC.ordinal].map(ordinal_codes).fillna(-1)))
    for name in SPEC.scaled:
        std = train_df[name].std(ddof=0) if train_df[name].nunique() > 1 else 1
        features.append((name, (df[name] - train_df[name].mean()) / std))
    input_names, columns = zip(*features)
    return np.array(columns, dtype=float).T, np.array(input_names)


class DenseFit(NamedTuple):
    """The exact ridge regression solution for a training set."""

    train: pd.DataFrame
    intercept: float
    coefficients: np.ndarray
    onehot: tuple

    def residuals(self, df: pd.DataFrame) -> pd.Series:
        """Return actual minus predicted values."""
        return (
            df[SPEC.label]
            - self.intercept
            - build_design_matrix(self.train, df, self.onehot)[0] @ self.coefficients
        )

    def rmse(self, df: pd.DataFrame) -> float:
        """Return the root mean squared error."""
        return float(np.sqrt((self.residuals(df) ** 2).mean()))

    def r2(self, df: pd.DataFrame) -> float:
        """Return R², using the mean label of ``df`` as the baseline."""
        return 1 - self.rmse(df) ** 2 / df[SPEC.label].var(ddof=0)


def fit_dense_ridge(
    train_df: pd.DataFrame,
    alpha: float,
    fit_intercept: bool = True,
    without: tuple = (),
    onehot: tuple = SPEC.onehot,
) -> DenseFit:
    """Fit ridge regression by least squares on a design matrix augmented with L2 penalty rows."""
    x, input_names = build_design_matrix(train_df, train_df, onehot)
    x = np.column_stack(
        [np.full(len(x), float(fit_intercept)), x * ~np.isin(input_names, without)]
    )
    penalty = np.sqrt(alpha * len(x)) * np.eye(x.shape[1])[1:]
    y = np.append(train_df[SPEC.label], np.zeros(len(penalty)))
    solution = np.linalg.lstsq(np.vstack([x, penalty]), y, rcond=1e-9)[0]
    return DenseFit(train_df, solution[0], solution[1:], onehot)
