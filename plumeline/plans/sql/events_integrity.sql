-- Broken rules in the built events and lookups; empty for a sound build.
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
), lookup_ids as (
    select lookup, id, count(*) as n from lookups group by lookup, id
)
select 'events' as table_name, 'duplicate_id' as violation, id as row_id, cast(null as varchar) as column_name
from events group by id having count(*) > 1 or id is null
union all
select lookup, 'duplicate_id', id, null from lookup_ids where n > 1 or id is null
union all
select 'events', 'missing_parent', e.id, 'event_type_id' from events e
where e.event_type_id is not null and e.event_type_id not in (select id from lookups where lookup = 'event_types')
union all
select 'events', 'missing_parent', e.id, 'spass_type_id' from events e
where e.spass_type_id is not null and e.spass_type_id not in (select id from lookups where lookup = 'spass_types')
union all
select 'events', 'missing_parent', e.id, 'target_id' from events e
where e.target_id is not null and e.target_id not in (select id from lookups where lookup = 'targets')
union all
select 'events', 'missing_parent', e.id, 'team_id' from events e
where e.team_id is not null and e.team_id not in (select id from lookups where lookup = 'teams')
union all
select 'events', 'missing_parent', e.id, 'request_id' from events e
where e.request_id is not null and e.request_id not in (select id from lookups where lookup = 'requests')
union all
select 'events', 'null_time_stamp', id, null from events where time_stamp is null
union all
select 'events', 'title_too_long', id, null from events where length(title) > 500
