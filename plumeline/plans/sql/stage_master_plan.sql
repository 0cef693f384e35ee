-- The plan feed staged as it came: ten text columns.
select * from master_plan
