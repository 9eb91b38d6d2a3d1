"""Factors for viewers who came after the fit."""

import itertools

import numpy as np
import pytest

from marquee.operators.factors import fold_in, non_negative_solutions


def best_by_faces(a, b):
    """Least value over all sets of coordinates that may be positive, each solved directly."""
    best = 0.0
    for size in range(1, len(b) + 1):
        for face in itertools.combinations(range(len(b)), size):
            x = np.linalg.solve(a[np.ix_(face, face)], b[list(face)])
            if (x >= 0).all():
                best = min(best, -0.5 * b[list(face)] @ x)
    return best


def test_solutions_are_as_good_as_the_best_face():
    rng = np.random.default_rng(3)
    factors = rng.random((40, 12, 5)) * rng.choice([0.01, 1.0], (40, 1, 5))
    a = factors.transpose(0, 2, 1) @ factors + 0.1 * np.eye(5)
    b = rng.normal(size=(40, 5)) * 3
    x = non_negative_solutions(a, b)
    assert (x >= 0).all()
    for own, left, right in zip(x, a, b):
        assert 0.5 * own @ left @ own - right @ own == pytest.approx(best_by_faces(left, right), abs=1e-6)


def test_new_viewers_fit_their_ratings(spark):
    shows = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [0.0, 2.0])], "show_id string, features array<float>")
    ratings = spark.createDataFrame([(1, "a", 4.0), (1, "b", 2.0), (2, "a", 3.0), (3, "unknown", 5.0)], "user_id long, show_id string, rating double")
    got = {r.user_id: r.features for r in fold_in(ratings, shows, "user_id", "show_id", reg=0.1).collect()}
    assert set(got) == {1, 2}
    assert got[1] == pytest.approx([4 / 1.2, 4 / 4.2]) and got[2] == pytest.approx([3 / 1.1, 0])
