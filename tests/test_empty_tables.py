import re

import pytest

from gaugeloom.catalog import jobs

# The generic jobs cover their fixed-method variants, except for variants with a custom implementation.
CUSTOM_MODEL_JOBS = {name for name in jobs() if re.search("_nb_|pooled|bagging", name)}
STANDARD_MODEL_JOBS = {
    name for name in jobs() if name.endswith(("_regression", "_classification"))
} - CUSTOM_MODEL_JOBS


@pytest.mark.parametrize(
    "name",
    sorted(
        set(jobs()) - STANDARD_MODEL_JOBS - {"store_columns", "predict_unseen_days"}
    ),
)
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_jobs_return_no_rows_for_empty_tables(result, request, name, tables):
    assert result(name, request.getfixturevalue(tables)).empty
