-- Typed altitude series of every telemetry target, untypeable rows left out.
with parsed as (
    select target, sclk, alt_t,
        case
            when regexp_full_match(sclk, '\d{4}-\d{3}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                then try_strptime(sclk, ['%Y-%jT%H:%M:%S.%f', '%Y-%jT%H:%M:%S'])
            when regexp_full_match(sclk, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                then try_strptime(sclk, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S',
                                         '%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S'])
        end as ts0,
        try_cast(alt_t as decimal(10,3)) as altitude
    from inms
    where sclk is not null and sclk <> 'sclk'
), typed as (
    select target, sclk, alt_t, altitude,
        case when year(ts0) = try_cast(substr(sclk, 1, 4) as int) then ts0 end as time_stamp
    from parsed
), alts as (
    select target, time_stamp, cast(year(time_stamp) as int) as year,
        cast(weekofyear(time_stamp) as int) as week, altitude
    from typed
    where alt_t is not null and time_stamp is not null and altitude is not null
)
select target, time_stamp, year, week, altitude from alts
