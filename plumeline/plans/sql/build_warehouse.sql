-- Row counts of the fourteen tables a warehouse build writes.
with lk as (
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
)
select lookup, description, id from lookups
), te as (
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
), events as (
    select n.id, n.time_stamp, n.stored_title as title, n.description,
        et.id as event_type_id, sp.id as spass_type_id, tg.id as target_id, tm.id as team_id,
        rq.id as request_id
    from numbered n
    left join (select * from lookups where lookup = 'event_types') et on et.description = n.library_definition
    left join (select * from lookups where lookup = 'spass_types') sp on sp.description = n.spass_type
    left join (select * from lookups where lookup = 'targets') tg on tg.description = n.target
    left join (select * from lookups where lookup = 'teams') tm on tm.description = n.team
    left join (select * from lookups where lookup = 'requests') rq on rq.description = n.request_name
), chosen as (
    select e.id, e.title, e.description, e.time_stamp,
        cast(timezone('UTC', e.time_stamp) as date) as date, et.description as event
    from events e
    join (select * from lookups where lookup = 'event_types') et on et.id = e.event_type_id
    where e.target_id = (select id from lookups where lookup = 'targets' and description = 'Enceladus')
)
select id, title, description, time_stamp, date, event,
    cast(row_number() over (order by time_stamp, id) as bigint) as pos
from chosen
), fa as (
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
)
select time_stamp, year, week, altitude from alts
), fb as (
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
)
select 'staged_master_plan' as table_name, count(*) as row_count from master_plan
union all select 'staged_inms', count(*) from inms
union all select 'staged_cda', count(*) from cda
union all select lookup, count(*) from lk group by lookup
union all select 'events', count(*) from master_plan
union all select 'enceladus_events', count(*) from te
union all select 'cleaned_inms', count(*) from inms where sclk is not null and sclk <> 'sclk'
union all select 'flyby_altitudes', count(*) from fa
union all select 'flybys', count(*) from fb
union all select 'impacts', count(*) from cda
