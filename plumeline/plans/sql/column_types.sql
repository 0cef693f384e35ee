-- What the text columns of the three feeds hold.
with cells as (
    select 'master_plan' as feed, column_name, value from master_plan unpivot include nulls (value for column_name in (columns(*)))
    union all
    select 'inms', column_name, value from (from inms where sclk is not null and sclk <> 'sclk')
        unpivot include nulls (value for column_name in (columns(*)))
    union all
    select 'cda', column_name, value from cda unpivot include nulls (value for column_name in (columns(*)))
), read as (
    select feed, column_name, nullif(value, '') as value,
        regexp_full_match(value, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') as number,
        regexp_full_match(value, '[+-]?\d+') as integer,
        regexp_replace(value, '(Z|[+-]\d{2}(:?\d{2})?)$', '') as local_text
    from cells
), judged as (
    select *, case when number then cast(coalesce(nullif(regexp_extract(value, '[eE]([+-]?\d+)', 1), ''), '0') as int) end as power,
        regexp_extract(value, '^[+-]?(\d*)', 1) as before, regexp_extract(value, '\.(\d*)', 1) as after,
        case when regexp_full_match(local_text, '\d{4}-\d{3}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                then try_strptime(local_text, ['%Y-%jT%H:%M:%S.%f', '%Y-%jT%H:%M:%S']) is not null
            when regexp_full_match(local_text, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                then try_strptime(local_text, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S',
                                               '%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) is not null
            else false end as time
    from read
), sized as (
    select *, case when number then ltrim(before || after, '0') = '' end as zero,
        length(before) + power - (length(before || after) - length(ltrim(before || after, '0'))) as whole,
        length(rtrim(before || after, '0')) - length(before) - power as scale
    from judged
)
select feed as table_name, cast(any_value(column_index) as int) as pos, s.column_name,
    count(*) filter (integer) as integers, count(*) filter (number and not integer) as decimals, count(*) filter (time) as times,
    count(*) filter (value is not null and not number and not time) as others,
    cast(max(case when zero then 0 when number then greatest(whole, 0) end) as int) as whole_digits,
    cast(max(case when zero then 0 when number then greatest(scale, 0) end) as int) as scale,
    cast(max(length(value)) as int) as longest
from sized s join duckdb_columns() d on d.table_name = feed and d.column_name = s.column_name
group by feed, s.column_name
