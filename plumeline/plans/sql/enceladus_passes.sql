-- Low Enceladus readings grouped into passes split by gaps of over 12 hours.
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
), low as (select * from alts where altitude < 10000),
marked as (
    select *, case when lag(time_stamp) over (order by time_stamp) is null
        or epoch_us(time_stamp) - epoch_us(lag(time_stamp) over (order by time_stamp)) > 43200000000
        then 1 else 0 end as starts
    from low
), numbered as (
    select *, sum(starts) over (order by time_stamp rows between unbounded preceding and current row) as pass_no
    from marked
), fixed as (
    select *, max(pass_no) over (partition by time_stamp) as p from numbered
), lows as (select p, min(altitude) as altitude from fixed group by p),
spans as (select p, min(time_stamp) as first_time, max(time_stamp) as last_time, count(*) as readings from fixed group by p),
nadirs as (
    select a.p, make_timestamp(epoch_us(min(time_stamp)) + (epoch_us(max(time_stamp)) - epoch_us(min(time_stamp))) // 2
        + case when (epoch_us(max(time_stamp)) - epoch_us(min(time_stamp))) % 2 = 1
                and ((epoch_us(max(time_stamp)) - epoch_us(min(time_stamp))) // 2) % 2 = 1 then 1 else 0 end) as nadir from fixed a join lows l on a.p = l.p and a.altitude = l.altitude group by a.p
)
select cast(s.p as bigint) as pass_no, s.first_time, s.last_time, l.altitude, n.nadir, cast(s.readings as bigint) as readings
from spans s join lows l on s.p = l.p join nadirs n on n.p = s.p
