-- Telemetry rows and impacts recorded while each planned activity ran.
with activities as (
    select id, time_stamp, epoch_us(time_stamp) as start, epoch_us(time_stamp) + 1000000 * cast(case when regexp_full_match(duration, '\d{3}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d') then
        cast(substr(duration, 1, 3) as int) * 86400 + cast(substr(duration, 5, 2) as int) * 3600
        + cast(substr(duration, 8, 2) as int) * 60 + cast(substr(duration, 11, 2) as int) end as bigint) as "end"
    from (
        with pairs as (
            select 'event_types' as lookup, library_definition as description from master_plan
            union all select 'requests', request_name from master_plan
            union all select 'spass_types', spass_type from master_plan
            union all select 'targets', target from master_plan
            union all select 'teams', team from master_plan
        ), lookups as (
            select lookup, description,
                cast(row_number() over (partition by lookup order by description nulls last) as bigint) as id
            from (select distinct lookup, description from pairs)
        ), split as (
            select *,
                regexp_extract(start_time_utc, '(Z|[+-]\d{2}(:?\d{2})?)$') as zone,
                regexp_replace(start_time_utc, '(Z|[+-]\d{2}(:?\d{2})?)$', '') as local_text
            from master_plan
        ), parsed as (
            select *,
                case
                    when regexp_full_match(local_text, '\d{4}-\d{3}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                        then try_strptime(local_text, ['%Y-%jT%H:%M:%S.%f', '%Y-%jT%H:%M:%S'])
                    when regexp_full_match(local_text, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                        then try_strptime(local_text, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S',
                                                       '%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S'])
                end as wall,
                case when zone in ('', 'Z') then 0
                    else (case when zone like '-%' then -1 else 1 end)
                        * (cast(substr(zone, 2, 2) as int) * 3600
                           + coalesce(try_cast(nullif(substr(replace(zone, ':', ''), 4, 2), '') as int), 0) * 60)
                end as offset_seconds
            from split
        ), typed as (
            select *,
                cast(wall - to_seconds(offset_seconds) as timestamptz) as time_stamp,
                case when length(title) > 500 then substr(title, 1, 500) else title end as stored_title
            from parsed
        ), numbered as (
            select *, cast(row_number() over (order by time_stamp, stored_title, description, start_time_utc,
                duration, date, team, spass_type, target, request_name, library_definition, title,
                description) as bigint) as id
            from typed
        )
        select * from numbered
    )
), readings as (
    select epoch_us(ts0) as moment from (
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
        )
        select ts0 from parsed where year(ts0) = try_cast(substr(sclk, 1, 4) as int)
    )
), hits as (
    select epoch_us(time_stamp) as moment from (
        with typed as (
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
            from typed
        )
        select * from impacts
    ) where time_stamp is not null
)
select id, time_stamp, make_timestamptz("end") as end_time,
    case when "end" is not null then (select count(*) from readings where moment >= start and moment < "end") end as readings,
    case when "end" is not null then (select count(*) from hits where moment >= start and moment < "end") end as impacts
from activities
