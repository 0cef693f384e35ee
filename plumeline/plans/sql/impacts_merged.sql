-- Each impact once, with the one value that its versions give for each column.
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
        cast(particle_charge as double) as particle_charge,
        cast(particle_mass as double) as particle_mass
    from cda
)
select id, count(*) as versions,
    case when count(distinct time_stamp) = 1 then max(time_stamp) end as time_stamp,
    case when count(distinct counter) = 1 then max(counter) end as counter,
    case when count(distinct sun_distance_au) = 1 then max(sun_distance_au) end as sun_distance_au,
    case when count(distinct saturn_distance_rads) = 1 then max(saturn_distance_rads) end as saturn_distance_rads,
    case when count(distinct x_velocity) = 1 then max(x_velocity) end as x_velocity,
    case when count(distinct y_velocity) = 1 then max(y_velocity) end as y_velocity,
    case when count(distinct z_velocity) = 1 then max(z_velocity) end as z_velocity,
    case when count(distinct particle_mass) = 1 then max(particle_mass) end as particle_mass,
    case when count(distinct particle_charge) = 1 then max(particle_charge) end as particle_charge,
    list_filter([case when count(distinct counter) > 1 then 'counter' end, case when count(distinct particle_charge) > 1 then 'particle_charge' end, case when count(distinct particle_mass) > 1 then 'particle_mass' end, case when count(distinct saturn_distance_rads) > 1 then 'saturn_distance_rads' end, case when count(distinct sun_distance_au) > 1 then 'sun_distance_au' end, case when count(distinct time_stamp) > 1 then 'time_stamp' end, case when count(distinct x_velocity) > 1 then 'x_velocity' end, case when count(distinct y_velocity) > 1 then 'y_velocity' end, case when count(distinct z_velocity) > 1 then 'z_velocity' end], lambda x: x is not null) as disputed
from typed
group by id
