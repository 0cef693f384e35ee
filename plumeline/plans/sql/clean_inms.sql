-- Telemetry rows without repeated headers or a missing reading time.
select sclk, uttime, target, time_ca, alt_t from inms where sclk is not null and sclk <> 'sclk'
