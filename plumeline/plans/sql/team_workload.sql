-- How busy each team was every month, by comparing every activity with every start.
with runs as (
    select id, team, epoch_us(time_stamp) as start, epoch_us(time_stamp) + 1000000 * cast(case when regexp_full_match(duration, '\d{3}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d') then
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
), months as (
    select cast(month as date) as month, epoch_us(month) as first, epoch_us(month + interval 1 month) as last
    from range(timestamp '1990-01-01', timestamp '2030-01-01', interval 1 month) t(month)
), parts as (
    select id, team, month, greatest(start, first) as start, least("end", last) as "end"
    from runs join months on start < last and "end" > first
    where "end" > start
), moments as (
    select distinct team, month, start as moment from parts union select distinct team, month, "end" from parts
), spans as (
    select *, lead(moment) over (partition by team, month order by moment) as until from moments
), running as (
    select s.team, s.month, s.moment, s.until, count(*) as n
    from spans s join parts p on s.team is not distinct from p.team and s.month = p.month and p.start <= s.moment and p."end" > s.moment
    group by all
), busy as (
    select team, month, max(n) as peak, sum(until - moment) as busy from running group by all
)
select p.team, p.month, count(*) as activities, any_value(peak) as peak,
    cast(any_value(busy) // 1000000 as bigint) as busy_seconds, cast(sum("end" - start) // 1000000 as bigint) as planned_seconds
from parts p join busy b on p.team is not distinct from b.team and p.month = b.month
group by p.team, p.month
