-- The five plan lookups: distinct values with ids by code point order, NULL last.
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
