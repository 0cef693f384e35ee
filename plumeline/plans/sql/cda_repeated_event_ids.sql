-- Impact ids on two or more rows, with row counts and distinct versions.
with versions as (select *, count(*) as n from cda group by all)
select event_id, cast(sum(n) as bigint) as row_count, count(*) as versions
from versions group by event_id having sum(n) >= 2
