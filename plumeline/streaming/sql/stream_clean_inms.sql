-- The cleaned telemetry a stream builds: every row but junk, shown by its first columns.
select sclk, uttime, target, time_ca, alt_t from inms where sclk is not null and sclk <> 'sclk'
