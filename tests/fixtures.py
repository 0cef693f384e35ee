"""Small hand-made feeds. Every row here is made up for the tests; none is
mission data."""

from __future__ import annotations

from plumeline.schemas import CDA_COLUMNS, INMS_COLUMNS, PLAN_COLUMNS, text_schema

PLAN_CSV = '''start_time_utc,duration,date,team,spass_type,target,request_name,library_definition,title,description
2005-068T09:00:00,000T01:00:00,9-Mar-05,INMS,Prime,Enceladus,REQ_A,Flyby,Plume scan,"Thermal scans of the plume, south pole"
2005-02-17 03:00:00,,,CIRS,Rider,Enceladus,REQ_B,Mapping,Thermal map,
2005-03-09 23:30:00-05:00,,,CDA,,Enceladus,REQ_A,,Dust count,No type given
2005-04-01 00:00:00,,,INMS,Prime,Titan,REQ_C,Flyby,"Haze ""T4""","Line one
line two"
2005-05-01 00:00:00,,,"",Prime,ENCELADUS,REQ_C,Flyby,Upper case,Different target
2005-06-01 00:00:00,,,CDA,Rider,,,Mapping,,
'''

# (sclk, target, alt_t); the fourth row repeats the header line.
TELEMETRY = [
    ("2005-048T03:30:00", "ENCELADUS", "1300.5"),
    ("2005-048T03:30:10", "ENCELADUS", "1272.0751"),
    ("2005-048T03:30:14", "ENCELADUS", "1272.0749"),
    ("sclk", "target", "alt_t"),
    (None, None, None),
    ("2005-03-09 09:08:00", "ENCELADUS", "500.370"),
    ("2005-03-09 09:08:01", "ENCELADUS", None),
    ("2005-03-09 09:08:02", "TITAN", "1.0"),
    ("2005-03-09 09:08:03", "Enceladus", "2.0"),
    ("2008-01-02 00:00:00", "ENCELADUS", "50"),
    ("2008-12-30 00:00:00", "ENCELADUS", "50"),
    ("2009-11-02 07:00:00.000000", "ENCELADUS", "98.9"),
    ("2009-11-02 07:00:00.000005", "ENCELADUS", "98.9"),
    ("2009-11-21 09:08:00", "ENCELADUS", "500.37"),
]

IMPACTS = [
    ("12", "2005-068T09:08:02", None, None, None, None, None, "9.06125", "3.945", "-6.665",
     "12.5", "0.004", "7", "1.2E-15", "0.05"),
    ("11", "2005-01-01 00:02:42", None, None, None, None, None, "9.0501", "59.7", "1", "-2",
     "3", "** ", "0.0", "0.0"),
    ("13",) + (None,) * 14,
]


def telemetry_frame(spark, rows=TELEMETRY):
    """A 76-column telemetry feed holding sclk, target and alt_t at their positions."""
    full = []
    for sclk, target, alt in rows:
        values = [None] * len(INMS_COLUMNS)
        values[INMS_COLUMNS.index("sclk")] = sclk
        values[INMS_COLUMNS.index("target")] = target
        values[INMS_COLUMNS.index("alt_t")] = alt
        full.append(tuple(values))
    return spark.createDataFrame(full, text_schema(INMS_COLUMNS))


def impact_frame(spark, rows=IMPACTS):
    return spark.createDataFrame(rows, text_schema(CDA_COLUMNS))


def plan_frame(spark, tmp_dir):
    from plumeline.sources.feeds import read_feed_csv

    path = f"{tmp_dir}/plan.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(PLAN_CSV)
    return read_feed_csv(spark, path, "master_plan", multiline=True)


__all__ = ["PLAN_COLUMNS", "telemetry_frame", "impact_frame", "plan_frame"]
