"""Tasks that find current entries stay small, however the session is set."""

import pytest

from furlong.plans import jobs
from furlong.session import small_tasks

SPLIT = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def session(spark):
    """The session with its default splits."""
    before = spark.conf.get(SPLIT, None)
    spark.conf.unset(SPLIT)
    yield spark
    spark.conf.unset(SPLIT) if before is None else spark.conf.set(SPLIT, before)


@pytest.mark.parametrize(("given", "used"), [(None, 32 << 20), ("128m", 32 << 20), ("1GB", 32 << 20), ("300k", 300 << 10), ("5000", 5000)])
def test_files_are_read_in_small_splits(session, given, used):
    if given:
        session.conf.set(SPLIT, given)
    with small_tasks(session):
        assert session.conf.get(SPLIT) == f"{used}b"
    assert session.conf.get(SPLIT, None) == given


@pytest.mark.parametrize("job", [jobs.feature_projection, jobs.prob_and_label, jobs.raw_score, jobs.eligible_rows, jobs.entry_issues])
def test_jobs_find_current_entries_in_small_splits(session, small_dir, monkeypatch, job):
    splits = []
    monkeypatch.setattr(jobs, "stored", lambda df, name: splits.append(session.conf.get(SPLIT)) or df)
    job(session, small_dir)
    assert splits == [f"{32 << 20}b"]


def test_holdout_is_scored_in_small_splits(session, small_dir, monkeypatch):
    splits = {}
    monkeypatch.setattr(jobs, "stored", lambda df, name: splits.update({name: session.conf.get(SPLIT)}) or df)
    jobs.holdout_predictions(session, small_dir)
    assert splits["predictions"] == f"{32 << 20}b"
