-- The telemetry feed staged as it came, shown by its first columns and altitude.
select sclk, uttime, target, time_ca, alt_t from inms
