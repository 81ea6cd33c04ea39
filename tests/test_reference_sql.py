"""Jobs over the typed drops and the snapshot, compared with reference SQL run by DuckDB."""

import datetime as dt
import os

import duckdb
import pytest

from fieldnote.plans import jobs

TABLES = ["obs_landing", "collection_landing", "context_snapshot", "obs_log"]


def canon(value):
    if isinstance(value, dict):
        return tuple(sorted((k, canon(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if isinstance(value, dt.datetime):
        return (value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)).timestamp()
    return value


def spark_rows(df, cols):
    return sorted((canon([r.asDict(recursive=True)[c] for c in cols]) for r in df.collect()),
                  key=repr)


def duck_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = [dict(zip(cols, r)) for r in cur.fetchall()]
    return cols, sorted((canon([r[c] for c in cols]) for r in rows), key=repr)


CASES = [
    ("project_observations", jobs.project_observations, jobs.PROJECT_OBSERVATIONS_SQL),
    ("wrap_parent_ref", jobs.wrap_parent_ref, jobs.WRAP_PARENT_REF_SQL),
    ("expire_context_snapshot", jobs.expire_context_snapshot, jobs.EXPIRE_CONTEXT_SNAPSHOT_SQL),
    ("lookup_context", jobs.lookup_context, jobs.LOOKUP_CONTEXT_SQL),
    ("project_components", jobs.project_components_job, jobs.PROJECT_COMPONENTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_dir, scale, name, job, sql):
    folder = os.path.join(data_dir, scale)
    cols, want = duck_rows(folder, sql)
    assert spark_rows(job(spark, folder), cols) == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_landing_collection_reasons(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    cols, want = duck_rows(folder, jobs.VALIDATE_LANDING_COLLECTIONS_SQL)
    got = jobs.validate_landing(spark, folder).where("source = 'collection_landing'")
    assert spark_rows(got, cols) == want
