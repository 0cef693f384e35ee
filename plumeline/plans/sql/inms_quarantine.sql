-- Raw telemetry rows set aside, with the first reason that applies.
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
), judged as (
    select case
            when i.sclk is null or i.sclk = 'sclk' then 'junk'
            when i.alt_t is null then null
            when t.time_stamp is null then 'bad_time'
            when t.altitude is null then 'bad_altitude'
        end as reason, i.sclk, i.target, i.alt_t
    from inms i
    left join (select distinct sclk, time_stamp, alt_t, altitude from typed) t
        on t.sclk = i.sclk and t.alt_t = i.alt_t
)
select reason, sclk, target, alt_t from judged where reason is not null
