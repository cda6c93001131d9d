"""Tests for the NumPy routines used in matrix factorisation."""

import numpy as np
import pytest

from offerloom.models.factors import _ProductSide


@pytest.mark.parametrize("size", [1, 4])
def test_short_basket_solver_matches_full_normal_equations(size):
    rng = np.random.default_rng(size)
    factors = rng.random((9, size, 15))
    ratings = rng.uniform(1, 5, (9, size))
    product_side = _ProductSide(
        np.arange(size), factors[0], regularisation=0.06, nonnegative=True
    )
    expected = product_side.solve(
        factors.mT @ factors, np.einsum("rp,rpf->rf", ratings, factors), np.array(size)
    )
    assert product_side.solve_short(factors, ratings) == pytest.approx(
        expected, abs=1e-12
    )
