WITH
{{changed_records}}
SELECT set_id, elements, change_id FROM changed_records
