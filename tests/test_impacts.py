import datetime as dt
from decimal import Decimal

import pytest

from fixtures import IMPACTS, impact_frame
from plumeline.plans import impacts as I

D = Decimal


def test_typed_impacts_match_hand_results(spark):
    got = [tuple(r) for r in I.cda_impacts(impact_frame(spark)).orderBy("seq").collect()]
    assert got == [
        (1, 11, dt.datetime(2005, 1, 1, 0, 2, 42), dt.date(2005, 1, 1), None, None, D("9.0501"),
         D("59.70"), D("1.00"), D("-2.00"), D("3.00"), D("0.0"), D("0.0")),
        (2, 12, dt.datetime(2005, 3, 9, 9, 8, 2), dt.date(2005, 3, 9), 7, 7, D("9.0613"),
         D("3.95"), D("-6.67"), D("12.50"), D("0.00"), D("0.1"), D("0.0")),
        (3, 13, None, None, None, None, None, None, None, None, None, None, None),
    ]


@pytest.mark.parametrize("column, value", [("counter_number", "**"), ("particle_mass", "999.95"),
                                           ("event_id", "1.0")])
def test_bad_text_stops_the_job(spark, column, value):
    from plumeline.schemas import CDA_COLUMNS

    row = list(IMPACTS[0])
    row[CDA_COLUMNS.index(column)] = value
    with pytest.raises(Exception, match=column):
        I.cda_impacts(impact_frame(spark, [tuple(row)])).collect()
    reported = I.cda_quarantine(impact_frame(spark, [tuple(row)])).collect()
    assert [(r.column_name, r.value) for r in reported] == [(column, value)]


def test_quarantine_is_empty_for_good_rows(spark):
    assert I.cda_quarantine(impact_frame(spark)).count() == 0


def test_repeated_ids_tell_copies_from_versions(spark):
    rows = IMPACTS + [IMPACTS[0], IMPACTS[1][:13] + ("0.5", "0.0")]
    got = sorted(tuple(r) for r in I.cda_repeated_event_ids(impact_frame(spark, rows)).collect())
    assert got == [("11", 2, 2), ("12", 2, 1)]
