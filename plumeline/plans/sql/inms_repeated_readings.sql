-- Telemetry rows re-sent identically, with their number of copies.
select sclk, uttime, target, time_ca, alt_t, copies from (
    select *, count(*) as copies
    from inms where sclk is not null and sclk <> 'sclk'
    group by all
) where copies >= 2
