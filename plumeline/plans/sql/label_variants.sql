-- Labels that differ only in case or surrounding white space, per source column.
with labels as (
    select 'master_plan.team' as source, team as label from master_plan
    union all select 'master_plan.spass_type', spass_type from master_plan
    union all select 'master_plan.target', target from master_plan
    union all select 'master_plan.request_name', request_name from master_plan
    union all select 'master_plan.library_definition', library_definition from master_plan
    union all select 'inms.target', target from inms
), counted as (
    select source, label, count(*) as row_count,
        lower(regexp_replace(label, '^\s+|\s+$', '', 'g')) as folded
    from labels where label is not null group by source, label
)
select source, folded, label, row_count from counted
where (source, folded) in (
    select source, folded from counted group by source, folded having count(*) >= 2
)
