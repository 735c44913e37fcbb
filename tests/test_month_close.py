"""Test that event-time month close and order-independent forecast pairing lose no rows."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import date_format

from demandloom.operators import month_close, pairing
from demandloom.sources.workspace import Workspace
from demandloom.streaming import closing, closing_sql, demand, demand_sql
from tests.building import NOON, month, panel_row, make_table_df, values, write_tables
from tests.comparing import assert_same_rows, run_sql

JANUARY, FEBRUARY = month(84), month(85)


def forecast(forecast_id, predicted, model="champion", region="r"):
    return (forecast_id, NOON, model, JANUARY, "A", region, predicted, None, None)


def update(update_id, received_at, sales, sales_date=JANUARY, region="r"):
    return (update_id, received_at, *panel_row(sales_date, region=region, sales=sales))


def test_update_is_due_at_first_run_strictly_after_arrival_and_closing_day(spark):
    run_time = datetime(2025, 2, 17, 8)
    cases = [
        (JANUARY, datetime(2025, 1, 3), date(2025, 2, 10)),
        (JANUARY, run_time - timedelta(microseconds=1), date(2025, 2, 17)),
        (JANUARY, run_time, date(2025, 2, 24)),
        # The 8th is a Tuesday in April and a Monday in September.
        (month(86), datetime(2025, 4, 1), date(2025, 4, 14)),
        (month(91), datetime(2025, 9, 1), date(2025, 9, 8)),
    ]
    rows = [
        update(i, received_at, 1, sales_date)
        for i, (sales_date, received_at, _) in enumerate(cases)
    ]
    scheduled_df = make_table_df(spark, "demand_updates", rows).withColumn(
        "run", month_close.due_run_date()
    )
    assert [run_date for _, run_date in values(scheduled_df, "update_id", "run")] == [
        case[2] for case in cases
    ]


def test_runs_are_published_once_by_event_time_and_corrected_by_late_rows(
    spark, tmp_path, output_dir
):
    data_dir = write_tables(
        tmp_path, forecast_log=[forecast(1, 90.0), forecast(2, 100.0, region="s")]
    )
    log = closing.month_close_log_table(Workspace(spark, output_dir))
    seen = set()

    def process_updates(*updates, has_more_input=True):
        """Stream the updates and return the newly appended log entries."""
        write_tables(tmp_path, demand_updates=updates)
        closing.stream_month_close(
            spark, data_dir, output_dir=output_dir, more_to_come=has_more_input
        )
        columns = ["edition", "cause", "revision", "mape", "previous.mape"]
        entries = (
            log.read().select(date_format("run_date", "MM-dd"), *columns).collect()
        )
        new_entries = sorted(set(map(tuple, entries)) - seen)
        seen.update(new_entries)
        assert len(entries) == len(seen)
        return new_entries

    first_update = update(1, datetime(2025, 2, 10, 7, 59, 59), 100)
    assert process_updates(first_update) == []
    assert process_updates(update(5, datetime(2025, 2, 10, 8), 90), first_update) == [
        ("02-10", 0, "run_closed", 0, 10, None)
    ]
    assert process_updates(update(6, datetime(2025, 3, 1), 1, FEBRUARY)) == [
        ("02-17", 0, "run_closed", 1, 0, None)
    ]
    state = spark.read.format("statestore").load(f"{output_dir}/_streams/month_close")
    assert values(state.select("key.*"), "date", "run_date") == [
        (FEBRUARY, date(2025, 3, 10))
    ]

    late_update = update(2, datetime(2025, 2, 3), 50, region="s")
    assert process_updates(late_update, first_update, has_more_input=False) == [
        ("02-10", 1, "late_rows", 0, 55, 10),
        ("02-17", 1, "late_rows", 1, 50, 0),
        ("03-10", 0, "input_ended", 0, None, None),
    ]
    result = closing.stream_month_close(spark, data_dir, output_dir=output_dir)
    assert_same_rows(result, run_sql(closing_sql.MONTH_REVISIONS, data_dir))
    assert log.read().count() == len(seen)


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 2, 1, 0)])
def test_forecasts_and_actuals_are_paired_in_any_arrival_order(
    spark, tmp_path, output_dir, order
):
    batches = [
        {"demand_updates": [update(1, NOON, 50), update(2, NOON, 0, region="lonely")]},
        {"forecast_log": [forecast(1, 40.0), forecast(2, -5.0, "challenger")]},
        {"demand_updates": [update(3, NOON, 80), update(4, NOON, 1, date(2025, 1, 2))]},
        {"forecast_log": [forecast(3, None), forecast(4, 7.0, region="early")]},
    ]
    data_dir = write_tables(tmp_path, demand_updates=[], forecast_log=[])
    for batch_index in order:
        write_tables(tmp_path, **batches[batch_index])
        pairs = demand.stream_pair_forecasts(spark, data_dir, output_dir=output_dir)
        assert_same_rows(pairs, run_sql(demand_sql.FORECAST_ACTUAL_PAIRS, data_dir))
    assert values(pairs, "region", "model", "state", "residual") == [
        ("early", "champion", "awaiting_actual", None),
        ("lonely", None, "awaiting_forecast", None),
        ("r", "challenger", "paired", 80),
        ("r", "champion", "paired", None),
    ]
    workspace = Workspace(spark, output_dir)
    demand.compact_live_tables(workspace)
    assert_same_rows(workspace.table("forecast_pairs").read(), pairs.toArrow())
    assert_same_rows(pairing.pair_up(pairs), pairs.toArrow())
