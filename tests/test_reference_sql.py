"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

import os

import pytest

from oracle import compare
from tabloom.oracle import reference_sql
from tabloom.plans import listing, passengers, quotes, telemetry, text, training, upload
from tabloom.streaming import feeds

JOBS = {}
for module in (telemetry, training, listing, passengers, quotes, text, upload, feeds):
    for name in dir(module):
        if name in reference_sql():
            JOBS[name] = getattr(module, name)

CASES = sorted(reference_sql())


def test_every_statement_has_a_job():
    assert set(CASES) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    base = os.path.join(data_dir, folder)
    problems = compare(JOBS[name](spark, base), reference_sql()[name], base)
    assert not problems, problems
