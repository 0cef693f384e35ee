-- The impact feed staged as it came: fifteen text columns.
select * from cda
