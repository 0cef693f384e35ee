-- Plan rows occurring more than once, with their number of copies.
select start_time_utc, duration, date, team, spass_type, target, request_name,
    library_definition, title, description, count(*) as copies
from master_plan
group by all
having count(*) >= 2
