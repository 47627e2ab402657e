newest AS (
    FROM set_changes
    QUALIFY row_number() OVER (PARTITION BY set_id ORDER BY changed_at DESC, change_id DESC) = 1
),
changed_records AS (
    SELECT set_id,
        list_sort(list_distinct([e FOR e IN coalesce(elements, []) IF e <> ''])) AS elements,
        change_id
    FROM (
        SELECT set_id, elements, NULL AS change_id FROM set_records ANTI JOIN newest USING (set_id)
        UNION ALL
        SELECT set_id, elements, change_id FROM newest WHERE NOT removed
    )
)
