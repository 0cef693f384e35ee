-- Weekly lowest altitude with its nadir time, numbered and named in time order.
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
    select time_stamp, cast(year(time_stamp) as int) as year,
        cast(weekofyear(time_stamp) as int) as week, altitude
    from typed
    where target = 'ENCELADUS' and alt_t is not null
), lows as (select year, week, min(altitude) as altitude from alts group by year, week),
nadirs as (
    select a.year, a.week, min(a.altitude) as altitude, make_timestamp(epoch_us(min(time_stamp)) + (epoch_us(max(time_stamp)) - epoch_us(min(time_stamp))) // 2
        + case when (epoch_us(max(time_stamp)) - epoch_us(min(time_stamp))) % 2 = 1
                and ((epoch_us(max(time_stamp)) - epoch_us(min(time_stamp))) // 2) % 2 = 1 then 1 else 0 end) as time_stamp
    from alts a join lows l on a.year = l.year and a.week = l.week and a.altitude = l.altitude
    group by a.year, a.week
), numbered as (
    select *, row_number() over (order by time_stamp, year, week) as id from nadirs
)
select cast(id as bigint) as id, time_stamp, altitude, 'E-' || cast(id - 1 as varchar) as name,
    cast(null as timestamptz) as start_time, cast(null as timestamptz) as end_time
from numbered
