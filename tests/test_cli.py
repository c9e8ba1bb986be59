"""The command-line runner finds every job and documents it."""

from docketflow.__main__ import jobs


def test_jobs_are_listed_with_descriptions():
    found = jobs()
    for name in ("daily_intake", "regional_monthly_statistics", "overlay_weights", "collapse_cases",
                 "missing_report_dates", "demographic_layers"):
        assert name in found
    assert all((fn.__doc__ or "").strip() for fn in found.values())
