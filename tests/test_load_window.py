"""Tests for resolving the load window from run options."""

from __future__ import annotations

from datetime import date

import pytest

from farelake import DateRange, RunOptions
from tests.rows import jan

TODAY = date(2022, 3, 31)


@pytest.mark.parametrize(
    ("last_loaded", "start", "end"),
    [
        (None, "2022-01-01", "2022-01-31"),
        (date(2022, 1, 31), "2022-02-01", "2022-03-03"),
        (date(2022, 3, 20), "2022-03-21", "2022-03-31"),
    ],
)
def test_incremental_window_covers_up_to_31_days_after_last_loaded_date(
    last_loaded, start, end
):
    assert RunOptions(today=TODAY).window(last_loaded) == DateRange.of(start, end)


def test_window_is_empty_when_target_is_up_to_date():
    window = RunOptions(today=TODAY).window(TODAY)
    assert not window and list(window) == [] and TODAY not in window


def test_option_precedence_is_custom_range_then_reprocess_date_then_process_all():
    kwargs = {"today": TODAY, "process_all": True}
    assert RunOptions(**kwargs).window(jan(20)) == DateRange(jan(1), TODAY)
    kwargs["reprocess_date"] = jan(9)
    assert RunOptions(**kwargs).window(jan(20)) == DateRange(jan(9), jan(9))
    kwargs |= {"custom_range": True, "start_date": jan(3), "end_date": jan(4)}
    assert RunOptions(**kwargs).window(jan(20)) == DateRange(jan(3), jan(4))


def test_process_all_respects_initial_load_date_and_end_date():
    options = RunOptions(process_all=True, initial_load_date=jan(5), end_date=jan(6))
    assert options.window(None) == DateRange(jan(5), jan(6))


def test_single_day_job_uses_window_start_date():
    assert RunOptions(process_all=True).day(jan(20)) == jan(1)
    assert RunOptions().day(jan(20)) == jan(21)


@pytest.mark.parametrize("given", [{}, {"start_date": jan(1)}, {"end_date": jan(1)}])
def test_custom_range_requires_start_and_end_dates(given):
    with pytest.raises(ValueError, match="both"):
        RunOptions(custom_range=True, **given)


def test_split_covers_each_date_once():
    period = DateRange(jan(1), jan(10))
    assert [len(chunk) for chunk in period.split(4)] == [4, 4, 2]
    assert [day for chunk in period.split(4) for day in chunk] == list(period)
