"""plumeline: batch jobs that turn raw mission feeds into clean, queryable tables.

Three feeds come in as text: an activity plan, ion-mass-spectrometer
telemetry and dust-analyser impacts. The jobs stage them with fixed schemas,
normalise the plan into a star schema with dense keys and integrity checks,
index event text for keyword search, type the telemetry and find each week's
closest approach, and type the impact records. Everything runs as Spark
DataFrame plans; see the README for the job list.
"""
