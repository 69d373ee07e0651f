"""Each named query against its reference SQL, run by DuckDB on the same tables."""

import pytest

from campaignlens.plans import jobs, queries
from campaignlens.streaming import jobs as stream_jobs
from campaignlens.plans.oracles import oracle_sql_texts
from conftest import data_dir
from compare import differences, duck

ORACLES = oracle_sql_texts()


def _query(name):
    for module in (queries, jobs, stream_jobs):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    df = _query(name)(spark, folder)
    con = duck(folder)
    result = con.execute(ORACLES[name])
    expected = result.fetchall()
    assert df.columns == [d[0] for d in result.description]
    problems = differences(df.collect(), expected)
    assert not problems, "\n".join(problems)
