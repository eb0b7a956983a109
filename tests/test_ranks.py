"""Check rank correlations against their definitions, including ties and missing values."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crowdtape.functions import ranks

VALUES = st.sampled_from([np.nan, -1.5, 0.0, 0.0, 1.0, 2.0, 7.0]) | st.integers(
    -50, 50
).map(float)
FIRST = np.array([0, 0, 0, 1])
SECOND = np.array([0, 1, 2, 2])


def cosine(a, b):
    norm_product = np.linalg.norm(a) * np.linalg.norm(b)
    return np.dot(a, b) / norm_product if norm_product else np.nan


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(VALUES, VALUES, VALUES), min_size=1, max_size=40))
def test_rank_correlations_match_brute_force(rows):
    pdf = pd.DataFrame(rows)
    x, y, n = ranks.paired_ranks(pdf.to_numpy().T, FIRST, SECOND)
    for i, j, count, spearman, kendall in zip(
        FIRST, SECOND, n, ranks.spearman(x, y), ranks.kendall(x, y)
    ):
        complete_pdf = pdf.dropna(subset=[i, j])
        centred_ranks = [
            complete_pdf[k].rank() - (len(complete_pdf) + 1) / 2 for k in (i, j)
        ]
        signs = [
            [np.sign(a - b) for a, b in combinations(complete_pdf[k], 2)]
            for k in (i, j)
        ]
        assert count == len(complete_pdf)
        assert spearman == pytest.approx(cosine(*centred_ranks), abs=1e-12, nan_ok=True)
        assert kendall == pytest.approx(cosine(*signs), abs=1e-12, nan_ok=True)
