"""Tests for the operational tables, using an embedded database."""

import dataclasses

import pytest

from skirmish import schemas
from skirmish.scratch import materialize
from skirmish.session import setting
from skirmish.sources.database import ALERTS, Database
from skirmish.sources.sandbox import DATABASE_SETTING, scratch_database
from tests.made_up import alert
from tests.support import make_df, get_physical_plan, collect_rows


def ids(df) -> list[int]:
    return sorted(row[0] for row in collect_rows(df))


def restore(database: Database, *row_ids: int) -> None:
    database.restore(
        make_df(database.spark, schemas.ALERTS, map(alert, row_ids)), ALERTS
    )


@pytest.fixture
def two_alerts(spark):
    return make_df(spark, schemas.NEW_ALERTS, [alert(0), alert(0)])


def test_read_partitions_by_id_and_pushes_down_filters(database):
    restore(database, -5, 1, 2, 70_000, 2**62)
    assert ids(database.read(ALERTS)) == [-5, 1, 2, 70_000, 2**62]
    assert ids(database.read(ALERTS, above=2**62)) == []

    recent_df = database.read(ALERTS, above=1, up_to=70_000)
    assert ids(recent_df) == [2, 70_000]
    assert "GreaterThanOrEqual(ID,2)" in get_physical_plan(
        recent_df
    ) and "numPartitions=2" in get_physical_plan(recent_df)


def test_read_excludes_rows_inserted_later(database, two_alerts):
    restore(database, 7)
    snapshot_df = database.read(ALERTS)
    assert database.append_once(two_alerts, ALERTS, "job", None, 0) == 2
    assert ids(snapshot_df) == [7] and ids(database.read(ALERTS)) == [7, 8, 9]


def test_append_once_rejects_stale_job_position(database, two_alerts):
    database.append_once(two_alerts, ALERTS, "it's a job", None, 0)
    database.append_once(two_alerts, ALERTS, "it's a job", 0, 1)
    with pytest.raises(RuntimeError, match="another run"):
        database.append_once(two_alerts, ALERTS, "it's a job", 0, 1)
    assert (
        database.read(ALERTS).count(),
        database.position("it's a job"),
        database.position("other"),
    ) == (4, 1, None)


def test_constraint_violation_rolls_back_and_drops_staging_table(spark, database):
    alerts_df = make_df(spark, schemas.NEW_ALERTS, [alert(0), alert(0, ts=None)])
    with pytest.raises(Exception, match="NULL"):
        database.append_once(alerts_df, ALERTS, "job", None, 0)
    assert database.read(ALERTS).isEmpty() and database.position("job") is None
    with database.transaction() as transaction:
        assert transaction.table_names() == {"alerts", "combat_results", "job_progress"}


def test_task_retry_does_not_duplicate_rows(database, two_alerts, monkeypatch):
    original_insert = Database._insert
    attempt_counts = iter([2, 1])

    def insert_with_retry(*args) -> int:
        return [original_insert(*args) for _ in range(next(attempt_counts))][-1]

    monkeypatch.setattr(Database, "_insert", insert_with_retry)
    assert database.append_once(two_alerts, ALERTS, "job", None, 0) == 2


def test_purge_keeps_lower_id_committed_after_read(database):
    restore(database, 1, 3)
    archived_df = materialize(database.read(ALERTS))
    restore(database, 2, 4)
    assert database.purge(ALERTS, archived_df) == 2
    assert ids(database.read(ALERTS)) == [2, 4]


def test_truncate_does_not_reset_id_sequence(database, two_alerts):
    restore(database, 5)
    database.truncate(ALERTS)
    database.create_tables()
    database.append_once(two_alerts, ALERTS, "job", None, 0)
    assert ids(database.read(ALERTS)) == [6, 7]


def test_sandbox_tables_are_isolated_in_shared_database(spark, database):
    restore(database, 1)
    with setting(spark, DATABASE_SETTING, database.url):
        sandbox = scratch_database(spark)
    restore(sandbox, 2)
    assert (ids(database.read(ALERTS)), ids(sandbox.read(ALERTS))) == ([1], [2])


def test_repr_omits_credentials(database):
    # Dummy password used only in this test.
    assert "hunter2" not in repr(
        dataclasses.replace(database, options={"password": "hunter2"})
    )


def test_rejects_unsupported_jdbc_dialect(spark):
    with pytest.raises(ValueError, match="postgresql"):
        Database(spark, "jdbc:other:game").create_tables()
