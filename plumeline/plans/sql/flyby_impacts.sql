-- Dust impacts in the same calendar-year and ISO-week bucket as an Enceladus flyby.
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
),
impact_typed as (
    select
        cast(event_id as integer) as id,
        case
            when regexp_full_match(impact_event_time, '\d{4}-\d{3}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                then try_strptime(impact_event_time, ['%Y-%jT%H:%M:%S.%f', '%Y-%jT%H:%M:%S'])
            when regexp_full_match(impact_event_time, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                then try_strptime(impact_event_time, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S',
                                                      '%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S'])
        end as time_stamp,
        case when counter_number = '** ' then null else cast(counter_number as integer) end as counter,
        cast(spacecraft_sun_distance as decimal(6,4)) as sun_distance_au,
        cast(spacecraft_saturn_distance as decimal(8,2)) as saturn_distance_rads,
        cast(spacecraft_x_velocity as decimal(6,2)) as x_velocity,
        cast(spacecraft_y_velocity as decimal(6,2)) as y_velocity,
        cast(spacecraft_z_velocity as decimal(6,2)) as z_velocity,
        cast(particle_charge as decimal(4,1)) as particle_charge,
        cast(particle_mass as decimal(4,1)) as particle_mass
    from cda
), impacts as (
    select cast(row_number() over (order by time_stamp nulls last, id, cast(time_stamp as date), counter,
            sun_distance_au, saturn_distance_rads, x_velocity, y_velocity, z_velocity,
            particle_charge, particle_mass) as bigint) as seq,
        id, time_stamp, cast(time_stamp as date) as impact_date, counter, counter as counter_number,
        sun_distance_au, saturn_distance_rads, x_velocity, y_velocity, z_velocity,
        particle_charge, particle_mass
    from impact_typed
)
select cast(f.id as bigint) as flyby_id, 'E-' || cast(f.id - 1 as varchar) as flyby_name,
    i.seq, i.id, i.time_stamp, i.particle_mass, i.particle_charge
from numbered f
join impacts i on year(i.time_stamp) = f.year and weekofyear(i.time_stamp) = f.week
