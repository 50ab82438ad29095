"""Principal component analysis of the factors, to show how many independent signals they contain."""

import numpy as np
from pyspark.sql import DataFrame

from factorloom.functions.sql import select_columns
from factorloom.operators.evaluation import compute_column_correlations
from factorloom.operators.factors import get_factor_names
from factorloom.operators.panel import drop_missing
from factorloom.sources.scratch import create_local_df

_LOADINGS_SCHEMA = {
    "component": "int",
    "factor": "string",
    "eigenvalue": "double",
    "loading": "double",
}


def principal_components(factors: DataFrame) -> DataFrame:
    """Return the eigenvectors of the correlation matrix over complete rows, by descending eigenvalue.

    Each vector's largest-magnitude entry is made positive. The result is empty if any factor is constant.
    """
    factor_names = get_factor_names(factors)
    corr_matrix = np.eye(len(factor_names))
    for pair in compute_column_correlations(
        drop_missing(select_columns(factors, *factor_names))
    ).collect():
        i = factor_names.index(pair.factor_a)
        j = factor_names.index(pair.factor_b)
        corr_matrix[i, j] = corr_matrix[j, i] = pair.correlation

    records = []
    if np.isfinite(corr_matrix).all():
        eigenvalues, eigenvectors = np.linalg.eigh(corr_matrix)
        for component, index in enumerate(np.argsort(-eigenvalues), start=1):
            loadings = eigenvectors[:, index] * np.sign(
                max(eigenvectors[:, index], key=abs)
            )
            for name, loading in zip(factor_names, loadings.tolist(), strict=True):
                records.append((component, name, float(eigenvalues[index]), loading))
    return create_local_df(factors.sparkSession, records, _LOADINGS_SCHEMA)
