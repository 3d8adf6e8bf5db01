"""Test categorical encoding, sparse column removal, imputation and scaling."""

import numpy as np
import pytest

from tests.by_hand import make_cases_df, reference_chained_imputation, collect_as_numpy
from tests.support import run_sql
from wardrisk.plans.exchange_sql import ACCEPTED_ROWS_SQL
from wardrisk.preprocessing import Standardizer
from wardrisk.studies.definition import ATTRIBUTES, ID_COLUMNS


def test_standardizer_uses_population_stddev_and_zeroes_constant_columns(spark):
    df = make_cases_df(spark, np.array([[1, 0.1], [2, 0.1], [3, 0.1]]))
    scaler = Standardizer().fit(df)
    assert collect_as_numpy(scaler.transform(df), "f0") == pytest.approx(
        [-(1.5**0.5), 0, 1.5**0.5]
    )
    assert collect_as_numpy(
        scaler.transform(make_cases_df(spark, np.array([[2, 7]]))), "f0", "f1"
    ).tolist() == [[0, 0]]
    with pytest.raises(ValueError, match="f1"):
        scaler.transform(df.drop("f1"))


@pytest.fixture(scope="module")
def prepared_by_hand(data_dir):
    """Preprocess the extract (ordered by stay_id) and accepted rows (by line_id), fitting on the extract only."""
    extract_pdf = run_sql("FROM feature_extract ORDER BY stay_id", data_dir).to_pandas()
    accepted_pdf = run_sql(
        f"{ACCEPTED_ROWS_SQL} ORDER BY line_id", data_dir
    ).to_pandas()
    for name in ATTRIBUTES:
        category_codes = {
            value: code
            for code, value in enumerate(sorted(set(extract_pdf[name].fillna("nan"))))
        }
        for pdf in (extract_pdf, accepted_pdf):
            pdf[name] = (
                pdf[name].fillna("nan").map(category_codes).fillna(len(category_codes))
            )
    features_pdf = extract_pdf.drop(columns=[*ID_COLUMNS, "aki_outcome"])
    selected_cols = [
        name
        for name in features_pdf
        if 5 * features_pdf[name].isna().sum() <= len(features_pdf)
    ]
    imputed = reference_chained_imputation(
        extract_pdf[selected_cols].to_numpy(float),
        accepted_pdf[selected_cols].to_numpy(float),
    )
    return (
        selected_cols,
        extract_pdf,
        imputed[: len(extract_pdf)],
        imputed[len(extract_pdf) :],
    )
