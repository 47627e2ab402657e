WITH
{{prefixes}}
SELECT element, id AS set_id, size AS set_size FROM prefixes
