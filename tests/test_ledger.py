"""Tests for incremental updates of the root data ledger, using event histories with hand-computed data times."""

from datetime import date, datetime

import pytest

from tablewise.operators.history.events import MATERIALIZATION, OBSERVATION
from tablewise.operators.history.tags import DATA_VERSION, INPUT_POINTER_PREFIX
from tablewise.operators.lineage import ledger as ledger_module
from tablewise.operators.lineage.ledger import RootDataLedger
from tablewise.sources.outputs import OutputFolder
from tablewise.sources.releases import ReleaseLog
from tests.support import assert_rows_equal, table
from tests.test_lineage import make_assets, at, built, make_deps, make_history


def seen(version):
    return "s", OBSERVATION, {DATA_VERSION: version}


def test_update_is_incremental_and_recovers_from_failed_publish(
    spark, tmp_path, monkeypatch
):
    forward_ref_event = "p", MATERIALIZATION, {INPUT_POINTER_PREFIX + "a": "8"}
    initial_events = [
        seen("1"),
        built("a"),
        built("b"),
        built("c"),
        built("u"),
        forward_ref_event,
        built("q"),
    ]
    log, tags = make_history(
        spark, *initial_events, seen("2"), built("a"), built("c"), built("a")
    )
    update_args = (
        tags,
        make_assets(spark, "sabcupq", s={"is_source": True}),
        make_deps(spark, "sb ab bc au ap pq"),
        at(23),
    )
    ledger = RootDataLedger(spark, str(tmp_path))
    folder = OutputFolder(spark, str(tmp_path))

    def make_expected_rows(s_hours, a_hours):
        times = [
            (n, root, hour)
            for root, hours in (("s", s_hours), ("a", a_hours))
            for n, hour in hours.items()
        ]
        return [(n, root, "sabcupqsaca"[n], at(hour)) for n, root, hour in times]

    ledger.update(log.filter("id < 7"), *update_args)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ReleaseLog, "publish", lambda *_: 1 / 0)
        ledger.update(log, *update_args)
    assert ledger.position() == 6
    assert_rows_equal(
        ledger.read(), make_expected_rows({2: 23, 3: 23}, dict.fromkeys(range(1, 7), 1))
    )

    join_inputs = []
    original_join = ledger_module.asof_join
    monkeypatch.setattr(
        ledger_module,
        "asof_join",
        lambda left, *args: join_inputs.append(left) or original_join(left, *args),
    )
    for _ in range(2):
        ledger.update(log.filter("id >= 7"), *update_args)
    assert_rows_equal(
        ledger.read(),
        make_expected_rows(
            {2: 7, 3: 7, 9: 7}, {1: 1, 2: 1, 3: 1, 4: 1, 5: 8, 6: 8, 8: 8, 9: 1, 10: 10}
        ),
    )
    assert_rows_equal(
        folder.read("retraced").select("id"), [(0,), (2,), (3,), (5,), (6,)]
    )
    assert_rows_equal(
        *[left.select("id", "parent") for left in join_inputs], [(5, "a"), (9, "b")]
    )
    assert (ledger.position(), folder.releases.record()["release_no"]) == (10, 2)


def test_advancing_as_of_includes_early_write_and_wipe_rebuilds_ledger(spark, tmp_path):
    keys = [("a", "2021-12-31"), ("b", None), ("a", "2022-01-01"), ("b", None)]
    log = table(
        spark,
        "event_logs",
        [(n, "r", MATERIALIZATION, at(n), None, *key) for n, key in enumerate(keys)],
    )
    daily = {"grain": "daily", "start_date": date(2021, 12, 31)}
    days = [datetime(2022, 1, day) for day in (1, 2)]
    ledger = RootDataLedger(spark, str(tmp_path))

    def update_and_read(as_of, **overrides):
        assets = make_assets(spark, "rab", a=daily, **overrides)
        ledger.update(
            log,
            table(spark, "asset_event_tags", []),
            assets,
            make_deps(spark, "ra ab"),
            as_of,
        )
        return ledger.read().filter("asset_key = 'b'").drop("asset_key")

    assert_rows_equal(update_and_read(at(23)), [(1, "r", days[0]), (3, "r", days[0])])
    assert_rows_equal(update_and_read(days[1]), [(1, "r", days[0]), (3, "r", days[1])])
    assert_rows_equal(
        OutputFolder(spark, str(tmp_path)).read("retraced").select("id"), [(2,), (3,)]
    )
    assert_rows_equal(
        update_and_read(days[1], b={"wipe_timestamp": at(1)}), [(3, "r", days[1])]
    )
