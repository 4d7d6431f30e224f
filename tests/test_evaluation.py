from __future__ import annotations
from seriesguard.operators.cleaning import clean_readings


def test_every_detector_is_measured_on_the_same_spikes(spark, small_tables):
    from seriesguard import jobs

    got = {}
    for r in jobs.compare_detectors(spark, small_tables).collect():
        got.setdefault(r.station_id, {})[r.method] = r
    alone = {r.station_id: r for r in jobs.evaluate_detector(spark, small_tables).collect()}
    assert got.keys() == alone.keys()
    for station, methods in got.items():
        assert len(methods) == 6 and len({(r.n_injected, r.n_other) for r in methods.values()}) == 1
        assert tuple(methods["rollz_anom"])[2:] == tuple(alone[station])[2:]
