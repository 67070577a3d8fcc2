"""Encoding, scaling and feature-selection jobs against their reference SQL."""

import pytest

from relfeat.plans import encode_jobs as ej
from tests.conftest import assert_same_rows

CASES = [
    (ej.ordinal_encode, ej.ORDINAL_ENCODE_SQL, ["imp_id"]),
    (ej.one_hot_encode, ej.ONE_HOT_ENCODE_SQL, ["imp_id"]),
    (ej.one_hot_apply, ej.ONE_HOT_APPLY_SQL, ["imp_id"]),
    (ej.prune_unscored_levels, ej.PRUNE_UNSCORED_LEVELS_SQL, ["c_04"]),
    (ej.multi_hot_encode, ej.MULTI_HOT_ENCODE_SQL, ["imp_id"]),
    (ej.multi_hot_apply, ej.MULTI_HOT_APPLY_SQL, ["imp_id"]),
    (ej.tfidf_top_terms, ej.TFIDF_TOP_TERMS_SQL, ["imp_id", "term"]),
    (ej.z_score, ej.Z_SCORE_SQL, ["imp_id"]),
    (ej.min_max_scale, ej.MIN_MAX_SCALE_SQL, ["imp_id"]),
    (ej.polynomial_features, ej.POLYNOMIAL_FEATURES_SQL, ["imp_id"]),
    (ej.top_k_crosses, ej.TOP_K_CROSSES_SQL, ["rank"]),
    (ej.apply_crosses, ej.APPLY_CROSSES_SQL, ["imp_id", "candidate"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql, key):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), sql, base, key)


def test_one_hot_apply_unseen_error(spark, sf001):
    with pytest.raises(ValueError):
        ej.one_hot_apply(spark, sf001, unseen="error").count()
