"""Every job with reference SQL returns exactly the rows its SQL states,
on the smallest data folder and on the copy with nulls, repeated rows and
repeated keys."""

import os

import pytest

from squall.queries import checks, layers, loads, oversight, profile, reports
from tests import compare

MODULES = [layers, reports, profile, checks, loads, oversight]
CASES = [
    (m, name[: -len("_SQL")].lower())
    for m in MODULES
    for name in dir(m)
    if name.endswith("_SQL") and not name.startswith("_") and hasattr(m, name[: -len("_SQL")].lower())
]
FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("module,job", CASES, ids=[c[1] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, module, job):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} folder")
    con = compare.duck(data_dir)
    df = getattr(module, job)(spark, data_dir)
    problem = compare.diff(df, con, getattr(module, job.upper() + "_SQL"))
    assert not problem, problem
