"""Edge jobs against their expected-result SQL, on generated and odd tables."""

import pytest

from orgweave.plans import edge_jobs as j
from tests.oracle import assert_same

CASES = [
    (j.acquired_alumni_at_acquirer, j.ACQUIRED_ALUMNI_AT_ACQUIRER_SQL),
    (j.employment_status, j.EMPLOYMENT_STATUS_SQL),
    (j.acquired_edges, j.ACQUIRED_EDGES_SQL),
    (j.works_at_edges, j.WORKS_AT_EDGES_SQL),
    (j.ex_employee_edges, j.EX_EMPLOYEE_EDGES_SQL),
    (j.edge_view, j.EDGE_VIEW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_expected_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)
