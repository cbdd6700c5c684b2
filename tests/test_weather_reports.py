"""Weather reports against plain Python over all observations."""

from collections import defaultdict

import pytest

from feedline.plans import downloads, weather_reports


@pytest.fixture(scope="module")
def observations(spark, sf001):
    return downloads.weather_by_year(spark, sf001).collect()


def test_anomalies(spark, sf001, observations):
    readings = {(r.station, r.element, r.obs_date, r.value) for r in observations
                if r.element in ("TMAX", "TMIN", "TAVG") and r.value not in (None, -9999) and r.obs_date and r.qflag is None}
    by_month, by_normal = defaultdict(list), defaultdict(list)
    for station, element, day, value in readings:
        by_month[station, element, day.year, day.month].append(value)
        by_normal[station, element, day.month].append(value)
    got = {(r.station, r.element, r.year, r.month): r for r in weather_reports.temperature_anomalies(spark, sf001).collect()}
    assert got.keys() == by_month.keys() and got
    for (station, element, year, month), values in by_month.items():
        row, normal = got[station, element, year, month], by_normal[station, element, month]
        assert row.readings == len(values)
        assert row.mean_value == pytest.approx(sum(values) / len(values)) and row.normal == pytest.approx(sum(normal) / len(normal))
        assert row.anomaly == pytest.approx(row.mean_value - row.normal)


def test_coverage(spark, sf001, observations):
    promised, observed = defaultdict(set), defaultdict(set)
    for r in downloads.weather_inventory(spark, sf001).collect():
        promised[r.station, r.element] |= set(range(max(r.first_year, 1991), min(r.last_year, 2017) + 1))
    for r in observations:
        if r.value not in (None, -9999):
            observed[r.station, r.element].add(r.year)
    want = {k: (len(promised[k]), len(observed[k]), sorted(promised[k] - observed[k]), sorted(observed[k] - promised[k]))
            for k in {*promised, *observed} if promised[k] or observed[k]}
    got = {(r.station, r.element): tuple(r)[2:] for r in weather_reports.weather_coverage(spark, sf001).collect()}
    assert got == want and got
